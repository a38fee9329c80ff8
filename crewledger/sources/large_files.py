"""Parallel reads of very large CSV files whose cells may contain line breaks.

Most files have one record per line. A single scan identifies those files, and their lines are
then parsed without a shuffle.

Other files are processed in chunks of whole lines. A mid-file chunk may or may not start inside a
quoted cell, so it is split speculatively for both cases. Chaining the state transitions, one small
row per chunk, then resolves each chunk's actual start state and the number of preceding records.
"""

import functools
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    get,
    lag,
    last,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from crewledger.functions import csv_text
from crewledger.operators.skew import lookup_join
from crewledger.workspace import materialize_and_measure

# A chunk has up to 2**13 lines.
_CHUNK_BITS = 13

_CHUNK_KEY = ["file_name", "block", "chunk_no"]


def _concat_in_order(sort_cols: list[str], text_col: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(*sort_cols, text_col)))[text_col], separator
    )


def numbered_lines(text_df: DataFrame) -> DataFrame:
    """Select each scanned line's ``value`` with its ``file_name``, ``block`` and ``line_no``.

    A retried task reads the same lines in the same order, so the numbering is deterministic.
    """
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        "value",
    )


def _chunks(lines: DataFrame) -> DataFrame:
    """Group numbered lines into chunks, each with a ``text`` that ends in a line feed."""
    return (
        lines.withColumn("chunk_no", shiftright("line_no", _CHUNK_BITS))
        .groupBy(_CHUNK_KEY)
        .agg(
            concat(_concat_in_order(["line_no"], "value", "\n"), lit("\n")).alias(
                "text"
            )
        )
    )


def _split_chunk_records(starts_inside: Column) -> Column:
    """Split a chunk into records, prepending a quote if it starts inside a quoted cell."""
    opening_quote = when(starts_inside, '"').otherwise("")
    return csv_text.split_records(concat(opening_quote, "text"), col("quoting"))


def _is_incomplete_record(segment: Column) -> Column:
    """Check for the chunk's trailing line feed, which only an unclosed quoted cell retains."""
    return segment.endswith("\n").eqNullSafe(True)


def _chunk_transitions(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's final quote state and completed record count for both start states."""
    records_by_state = {
        "if_outside": _split_chunk_records(lit(False)),
        "if_inside": _split_chunk_records(lit(True)),
    }
    transition_cols = []
    for state in records_by_state:
        ends_inside = _is_incomplete_record(try_element_at(state, lit(-1))).cast("int")
        completed_count = size(state) - ends_inside
        transition_cols += [
            ends_inside.alias(state),
            completed_count.alias(f"ended_{state}"),
        ]
    first_record = get("if_outside", 0).alias("first_record")
    return chunks.withColumns(records_by_state).select(
        *_CHUNK_KEY, *transition_cols, first_record
    )


def _resolve_chunk_states(transitions: DataFrame) -> DataFrame:
    """Resolve each chunk's start and end quote states, preceding record count and header line.

    A chunk that ends in the same state for both start states resets the state. Any other chunk
    preserves or flips it, so the current state is the last reset value, toggled for each later flip.
    """
    file_window = Window.partitionBy("file_name").orderBy("block", "chunk_no")
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    flips = col("flips")
    last_reset = last(
        when(if_outside == if_inside, if_outside + flips), ignorenulls=True
    )
    completed_count = when(col("starts_inside"), col("ended_if_inside")).otherwise(
        col("ended_if_outside")
    )
    return (
        transitions.withColumn(
            "flips", count_if(if_outside > if_inside).over(file_window)
        )
        .withColumn(
            "ends_inside",
            (coalesce(last_reset.over(file_window), lit(0)) + flips) % 2 == 1,
        )
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .select(
            *_CHUNK_KEY,
            "starts_inside",
            "ends_inside",
            (F.sum(completed_count).over(file_window) - completed_count).alias(
                "records_before"
            ),
            first("first_record", ignorenulls=True).over(file_window).alias("header"),
        )
    )


def records_from_lines(lines: DataFrame, metadata_cols: dict[str, Column]) -> DataFrame:
    """Assemble ``numbered_lines``, split on line feeds, into numbered CSV records.

    ``metadata_cols`` are derived from ``file_name`` and must include ``quoting``. The text is
    shuffled once, as chunks. Only records that cross a chunk boundary are shuffled again.
    """
    chunks = _chunks(lines).withColumns(metadata_cols)
    resolved = chunks.join(
        _resolve_chunk_states(_chunk_transitions(chunks)), _CHUNK_KEY
    )
    record_key = ["file_name", *metadata_cols, "header", "record_no"]
    segment = col("piece")
    starts_inside = col("starts_inside")
    is_continuation = starts_inside & (col("at") == 0)
    is_fragment = is_continuation | _is_incomplete_record(segment)

    def explode_records(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "header", csv_text.header_names(col("header"), col("quoting"))
            )
            .select(
                "*",
                posexplode(_split_chunk_records(starts_inside)).alias("at", "piece"),
            )
            .withColumn("record_no", col("records_before") + col("at"))
            .withColumn(
                "record",
                when(is_continuation, substr(segment, lit(2))).otherwise(segment),
            )
        )

    fragments = explode_records(
        resolved.filter(starts_inside | col("ends_inside"))
    ).filter(is_fragment)
    reassembled_record = _concat_in_order(["block", "chunk_no"], "record", "").alias(
        "record"
    )
    complete_records = (
        explode_records(resolved).filter(~is_fragment).select(*record_key, "record")
    )
    return complete_records.unionByName(
        fragments.groupBy(record_key).agg(reassembled_record)
    )


def _contains_column_name(line: Column, columns: Sequence[str]) -> Column:
    contains_any = functools.reduce(operator.or_, map(line.contains, columns))
    return contains_any & line.rlike(
        f'(^|,)"?({"|".join(map(re.escape, columns))})"?(,|$)'
    )


def unnumbered_records(
    lines: DataFrame, metadata_cols: dict[str, Column], columns: Sequence[str]
) -> list[DataFrame]:
    """Like ``records_from_lines``, but ``record_no`` only distinguishes the header (0) from data.

    A file's text is not shuffled if it has no multiline cells and its header is the only line that
    names any of the ``columns``, so that the header can be identified without numbering records.
    """
    value = col("value")
    record = col("record")
    is_header = col("is_header")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    non_empty_lines = (
        lines.withColumn("record", line)
        .filter(~value.isin("", "\r"))
        .withColumn("is_header", _contains_column_name(record, columns))
    )
    first_is_header = F.min(when(is_header, col("line_no"))) == F.min("line_no")
    is_plain = (
        ~bool_or("spans_lines")
        & (F.sum("headers") == 1)
        & min_by("opens_with_header", "block")
    )
    layouts = (
        non_empty_lines.groupBy("file_name", "block")
        .agg(
            bool_or(
                csv_text.ends_inside_quotes(record, metadata_cols["quoting"])
            ).alias("spans_lines"),
            count_if(is_header).alias("headers"),
            first_is_header.eqNullSafe(True).alias("opens_with_header"),
        )
        .groupBy("file_name")
        .agg(is_plain.alias("is_plain"))
    )
    layouts, file_counts = materialize_and_measure(
        layouts, "files", plain=count_if("is_plain"), other=count_if(~col("is_plain"))
    )
    record_dfs = []
    if file_counts["other"]:
        fallback_lines = lookup_join(
            lines, layouts.filter("not is_plain"), file_counts["other"], "file_name"
        )
        record_dfs.append(records_from_lines(fallback_lines, metadata_cols))
    if file_counts["plain"]:
        headers = (
            non_empty_lines.filter(is_header)
            .join(layouts.filter("is_plain"), "file_name")
            .withColumns(metadata_cols)
            .withColumn("header", csv_text.header_names(record, col("quoting")))
            .select("file_name", *metadata_cols, "header")
        )
        records = non_empty_lines.select(
            "file_name", (~is_header).cast("bigint").alias("record_no"), record
        )
        record_dfs.append(
            lookup_join(records, headers, file_counts["plain"], "file_name")
        )
    return record_dfs
