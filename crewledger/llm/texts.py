"""Utilities for batching text by size and for vectorised word splitting and hashing in NumPy."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.filesystem import is_input_smaller_than
from crewledger.llm import ragged

# Processing a slice takes tens of bytes of memory per byte of text. Longer texts are never split.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14

# Below this input size per core, Spark's scan creates too few tasks to use every core.
_SCAN_BYTES_PER_CORE = 4 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use all cores. Larger inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if is_input_smaller_than(df, cores * _SCAN_BYTES_PER_CORE)
        else df
    )


def _compute_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    _, offsets = ragged.from_binary(texts)
    slice_ids = offsets[:-1] // slice_bytes + np.arange(len(texts)) // SLICE_ROWS
    return itertools.starmap(
        slice, itertools.pairwise(ragged.run_offsets(slice_ids).tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in _compute_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of text. Return ``keep_cols`` plus the ``result_ddl`` columns."""
    input_df = repartition_if_small(df.select(*keep_cols, sanitize_text()))
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            for field, values in zip(arrow_schema, func(batch["text"]), strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch.drop_columns("text")

    schema = StructType([*input_df.drop("text").schema, *result_schema])
    return input_df.mapInArrow(process_batches, schema)


def filter_by_text(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return rows whose text satisfies ``predicate``, unchanged. Only text is sent to Python."""

    @arrow_udf("boolean")
    def apply_predicate(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for row_slice in _compute_slices(texts, SLICE_BYTES):
            mask[row_slice] = predicate(texts[row_slice])
        return pa.array(mask)

    return df.where(apply_predicate(sanitize_text()))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and length in bytes, and the offsets that group words by text."""
    in_word = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte chunks."""
    num_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * ragged.ranges(0, num_chunks)
    remaining = np.repeat(lengths, num_chunks) - chunk_offsets
    chunks = (
        uint64_windows(data)[np.repeat(starts, num_chunks) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = splitmix64_hash(
        splitmix64_hash(chunks) + remaining.astype(np.uint64)
    )
    return ragged.segment_sums(chunk_hashes, ragged.lengths_to_offsets(num_chunks))
