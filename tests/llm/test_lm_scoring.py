"""Tests for text scoring against reference bitwise context-tree weighting and unigram models."""

import collections
import functools
import math
import random
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from crewledger.llm import context_tree, lm_scoring
from crewledger.llm.lm_scoring import score_texts
from tests.llm.samples import documents, edge_case_rows, random_sentence, tokenize
from tests.support import assert_same_rows, collect_rows


def count_bit_contexts(text: str | None, depth: int) -> collections.Counter:
    """Count bit values by bit prefix within the byte and preceding bytes (most recent first)."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    bit_counts = collections.Counter()
    ngram_counts = collections.Counter(
        data[i : i + depth + 1] for i in range(len(data) - depth)
    )
    for ngram, count in ngram_counts.items():
        bits = f"{ngram[-1]:08b}"
        for i in range(8):
            bit_counts[bits[:i], ngram[-2::-1], int(bits[i])] += count
    return bit_counts


class ReferenceContextTree:
    """Reference implementation of context-tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.counts = collections.defaultdict(lambda: [0, 0])
        self.estimated = collections.defaultdict(float)
        self.children = collections.defaultdict(set)
        self.weighted = functools.cache(self.weighted)
        for text in texts:
            for (bit_prefix, context, bit), count in count_bit_contexts(
                text, depth
            ).items():
                for length in range(depth + 1):
                    key = bit_prefix, context[:length]
                    self.children[key].add(context[: length + 1])
                    for _ in range(count):
                        self.estimated[key] += self.log_chance(key, bit)
                        self.counts[key][bit] += 1

    def log_chance(self, key: tuple, bit: int) -> float:
        return math.log((self.counts[key][bit] + 0.5) / (sum(self.counts[key]) + 1))

    def weighted(
        self, bit_prefix: str, suffix: bytes, observation: tuple | None = None
    ) -> float:
        key = bit_prefix, suffix
        leaf_logp = self.estimated[key] + (
            self.log_chance(key, observation[1]) if observation else 0
        )
        if len(suffix) == self.depth:
            return leaf_logp
        split_logp = sum(
            self.weighted(bit_prefix, child) for child in self.children[key]
        )
        if observation:
            child = observation[0][: len(suffix) + 1]
            split_logp += self.weighted(bit_prefix, child, observation) - self.weighted(
                bit_prefix, child
            )
        return max(leaf_logp, split_logp) + math.log(
            (1 + math.exp(-abs(leaf_logp - split_logp))) / 2
        )

    def log10_chance(self, text: str | None) -> float:
        return sum(
            count
            * (
                self.weighted(bit_prefix, b"", (context, bit))
                - self.weighted(bit_prefix, b"")
            )
            for (bit_prefix, context, bit), count in count_bit_contexts(
                text, self.depth
            ).items()
        ) / math.log(10)


@pytest.mark.parametrize("depth, common_one_in", [(2, 1), (5, 500), (6, 1 << 22)])
def test_scores_match_reference_models(spark, monkeypatch, depth, common_one_in):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_BUCKET", 100)
    rng = random.Random(0)
    rows = [(doc_id, text and text[:300]) for doc_id, text in edge_case_rows()]
    rows += [(doc_id, random_sentence(rng, 25)) for doc_id in range(24)]
    is_held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    train_texts = [
        text for (_, text), held_out in zip(rows, is_held_out) if not held_out
    ]
    counts = collections.Counter(
        word for text in train_texts for word in [*tokenize(text), None]
    )
    tree = ReferenceContextTree(train_texts, depth)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected_scores(text: str | None) -> tuple:
        frequencies = [counts[word] for word in [*tokenize(text), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
            unigram_score,
            tree.log10_chance(text),
        )

    scored_df = score_texts(
        documents(spark, rows), col("doc_id") % 3 == 0, depth, common_one_in
    )
    assert_same_rows(
        scored_df.drop("bits_per_byte"),
        [
            (row[0], held_out, *compute_expected_scores(row[1]))
            for row, held_out in zip(rows, is_held_out)
        ],
    )


def test_unseen_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(0)
    text = random_sentence(rng, 200)
    rows = [
        (-2, text),
        (-1, "".join(rng.sample(text, len(text)))),
        (0, random_sentence(rng, 100_000)),
    ]
    scored_df = score_texts(documents(spark, rows), col("doc_id") < 0)
    bits_per_byte = dict(collect_rows(scored_df.select("doc_id", "bits_per_byte")))
    assert bits_per_byte[-2] < 2 and bits_per_byte[-1] > 6


def test_oversized_word_is_in_vocabulary_but_not_shipped_with_tasks(spark):
    docs_df = documents(spark, [(1, "a b " + "x" * 20_000)])
    with mock.patch.object(
        lm_scoring, "_score_common", wraps=lm_scoring._score_common
    ) as spy:
        scored_df = score_texts(docs_df, lit(False), common_one_in=500)
    assert sorted(spy.call_args.args[1]["word"].to_pylist()) == [b"", b"a", b"b"]
    assert collect_rows(scored_df.select("n_tokens", "n_known")) == [(4, 4)]


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), lit(True)),
        [(1, True, 3, 0, 0, 0.0, 4 * math.log10(1 / 256), 8.0)],
    )
    assert score_texts(documents(spark, []), lit(False)).isEmpty()
