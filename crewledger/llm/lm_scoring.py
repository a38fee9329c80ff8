"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Both models are tables that grow with the corpus and stay in Spark. The first pass counts every
word and byte n-gram. The second scores each text within its partition. Entries with a relative
frequency of at least 1 / ``common_one_in`` are shipped with the tasks, and there can be at most
``common_one_in`` of them. All other entries are looked up with a join. The frequency threshold for
long words scales with their length, which also bounds the bytes shipped. Texts are never shuffled,
and the join has no hot keys.
"""

import collections
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from crewledger.llm import context_tree, corpus, ragged, texts
from crewledger.workspace import materialize

# Additive smoothing, applied to every word's count and to a single unknown-word entry.
SMOOTHING = 0.1

# Never occurs in UTF-8. Marks the end of each text and pads the context before its start.
BOUNDARY_BYTE = 0xFF

_SLICE_BYTES = 3 * texts.SLICE_BYTES
_MAX_BUFFERED_COUNTS = 1 << 21
_BYTES_PER_ENTRY = 16


def _tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty end-of-text token."""
    _, lengths, word_offsets = texts.find_word_spans(data, offsets)
    bounds = ragged.lengths_to_offsets(np.insert(lengths, word_offsets[1:], 0))
    return ragged.to_binary(
        data[texts.is_word_byte(data)], bounds
    ), word_offsets + np.arange(len(offsets))


def _extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Extract one n-gram per byte of each text, plus one for its end-of-text marker."""
    text_idx = np.arange(len(offsets))
    padded = np.insert(data, np.repeat(offsets, depth), BOUNDARY_BYTE)
    is_gram_start = np.ones(len(padded), bool)
    is_gram_start[(offsets + depth * text_idx)[1:, None] - np.arange(1, depth)] = False
    is_gram_start[-depth:] = False
    grams = texts.uint64_windows(padded)[is_gram_start].view(np.int64)
    grams &= (1 << 8 * depth + 8) - 1
    return pa.array(grams), offsets + text_idx


def _count_batch_keys(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[str, pa.Table]]:
    """Yield the word counts and n-gram counts for one batch."""
    for is_train in (True, False):
        split_texts = batch["text"].filter(pc.not_equal(batch["held_out"], is_train))
        flat = ragged.from_binary(pc.ascii_lower(split_texts))
        words = pc.value_counts(_tokenize(*flat)[0]).flatten()
        grams = np.unique(_extract_ngrams(*flat, depth)[0], return_counts=True)
        for kind, (keys, counts) in (("word", words), ("gram", grams)):
            yield kind, pa.table(
                {kind: keys, "seen": counts, "trained": np.asarray(counts) * is_train}
            )


def _merge_counts(kind: str, partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_key = pa.concat_tables(partial_counts).group_by(kind, use_threads=False)
    sums = by_key.aggregate([("seen", "sum"), ("trained", "sum")])
    null_keys = {
        "word": pa.nulls(len(sums), pa.binary()),
        "gram": pa.nulls(len(sums), pa.int64()),
    }
    columns = {
        kind: sums[kind],
        "seen": sums["seen_sum"],
        "trained": sums["trained_sum"],
    }
    return pa.table(null_keys | columns).to_batches(1 << 16)


def _count_words_and_ngrams(docs: DataFrame, depth: int) -> DataFrame:
    """Count each ``word`` and ``gram`` in all rows (``seen``) and training rows (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = collections.defaultdict(list)
        for batch in texts.slice_batches(batches, _SLICE_BYTES):
            for kind, counts in _count_batch_keys(batch, depth):
                buffers[kind].append(counts)
                if sum(map(len, buffers[kind])) >= _MAX_BUFFERED_COUNTS:
                    yield from _merge_counts(kind, buffers.pop(kind))
        for kind, partial_counts in buffers.items():
            yield from _merge_counts(kind, partial_counts)

    return (
        texts.repartition_if_small(docs.select("held_out", texts.sanitize_text()))
        .mapInArrow(count_partition, "word binary, gram long, seen long, trained long")
        .groupBy("gram", "word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def _look_up_common_keys(keys: pa.Array, offsets: np.ndarray, lookup: pa.Table) -> list:
    """Return each text's unmatched keys, then each value column's sum over its matched keys."""
    indices = pc.index_in(keys, lookup.column(0)).fill_null(-1).to_numpy()
    missing = np.flatnonzero(indices < 0)
    rare_keys = ragged.to_lists(keys.take(missing), np.searchsorted(missing, offsets))
    values = (np.append(column.to_numpy(), 0) for column in lookup.columns[1:])
    return [
        rare_keys,
        *(ragged.segment_sums(column[indices], offsets) for column in values),
    ]


def _score_common(
    docs: DataFrame, words: pa.Table, grams: pa.Table, depth: int
) -> DataFrame:
    def score_batch(text_batch: pa.Array) -> list:
        data, offsets = ragged.from_binary(pc.ascii_lower(text_batch))
        tokens, token_offsets = _tokenize(data, offsets)
        return [
            np.diff(offsets) + 1,
            np.diff(token_offsets),
            *_look_up_common_keys(tokens, token_offsets, words),
            *_look_up_common_keys(*_extract_ngrams(data, offsets, depth), grams),
        ]

    schema = """
        n_bytes long, n_tokens long, rare_words array<binary>, n_known long, log_count double,
        rare_grams array<long>, bits double
    """
    scored = texts.map_texts(
        docs, ["doc_id", "held_out"], score_batch, schema, _SLICE_BYTES
    )
    return scored.withColumn("row", monotonically_increasing_id())


def _score_rare_keys(
    partial_scores: DataFrame, words: DataFrame, grams: DataFrame
) -> DataFrame:
    word_scores = partial_scores.select(
        "row", explode("rare_words").alias("word")
    ).join(words, "word")
    gram_scores = partial_scores.select(
        "row", explode("rare_grams").alias("gram")
    ).join(grams, "gram")
    return (
        word_scores.unionByName(gram_scores, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            *(
                F.sum(name).alias(f"rare_{name}")
                for name in ("n_known", "log_count", "bits")
            )
        )
    )


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 5, common_one_in: int = 1 << 23
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    ASCII letters are lower-cased, and ``depth`` is the maximum context length in bytes. Returns
    ``doc_id`` and:

    - ``held_out``: the holdout flag, with null treated as false
    - ``n_tokens``: the number of words plus one end-of-text token
    - ``n_known``: the number of those tokens seen in training
    - ``train_tokens``: the total number of training tokens
    - ``base_score``: the text's log10 probability under the smoothed unigram model
    - ``score``: its log10 probability under the context-tree model, including the end marker
    - ``bits_per_byte``: the same score expressed as a mean code length

    A null text is treated as empty, so only its end marker is scored. Duplicate rows are counted
    and scored separately. With no training data, every byte costs 8 bits. Other columns are ignored.
    """
    if depth not in context_tree.DEPTHS:
        raise ValueError(f"depth must be in {context_tree.DEPTHS}")
    docs = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    counts = materialize(_count_words_and_ngrams(docs, depth), "lm-counts")
    is_word = col("gram").isNull()
    total_count = col("seen")
    train_count = col("trained")
    totals = counts.agg(
        F.sum(when(is_word, total_count)),
        F.sum(when(~is_word, total_count)),
        F.sum(when(is_word, train_count)),
        count_if(is_word & (train_count > 0)),
        count_if(~is_word),
    ).first()
    total_tokens, total_grams, train_tokens, vocab_size, distinct_grams = (
        total or 0 for total in totals
    )

    length_factor = greatest(octet_length("word") / _BYTES_PER_ENTRY, lit(1))
    words = counts.filter(is_word).select(
        "word",
        (train_count > 0).cast("long").alias("n_known"),
        log10(train_count + SMOOTHING).alias("log_count"),
        (total_count >= length_factor * total_tokens / common_one_in).alias("common"),
    )
    code_lengths = context_tree.compute_code_lengths(
        counts.filter(~is_word).drop("word"), distinct_grams, depth
    )
    grams = materialize(
        code_lengths.select(
            "gram", "bits", (total_count >= total_grams / common_one_in).alias("common")
        ),
        "lm-code-lengths",
    )
    common_lookups = (
        table.filter("common").drop("common").toArrow() for table in (words, grams)
    )
    partial_scores = materialize(
        _score_common(docs, *common_lookups, depth), "lm-scores"
    )
    rare_scores = _score_rare_keys(
        partial_scores, words.filter("not common"), grams.filter("not common")
    )

    def sum_partials(name: str) -> Column:
        return col(name) + coalesce(f"rare_{name}", lit(0))

    log_normalizer = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        sum_partials("n_known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (sum_partials("log_count") - col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (sum_partials("bits") * -math.log10(2)).alias("score"),
        (sum_partials("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on 90% of the corpus."""
    return score_texts(corpus.load(spark, data_dir, "documents"), corpus.held_out(10))
