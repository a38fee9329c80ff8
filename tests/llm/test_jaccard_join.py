"""Tests for near-duplicate clustering against a brute-force, all-pairs reference."""

import functools
import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from crewledger.llm import jaccard_join
from crewledger.llm.jaccard_join import drop_near_duplicates, group_similar_documents
from crewledger.llm.shingles import ShingleSimilarity
from tests.llm.samples import documents, edge_case_rows, random_sentence, tokenize
from tests.support import TINY_LIMITS, assert_same_rows, configured, collect_rows


def edited(draw: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        i = draw.randrange(len(words))
        words[i : i + 1] = [
            f"w{draw.randrange(10**9)}" for _ in range(draw.choice([0, 1, 1, 2]))
        ]
    return " ".join(words)


def brute_force_clusters(
    rows: list[tuple], similarity: ShingleSimilarity
) -> list[tuple]:
    width = similarity.width
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (tokenize(text) for _, text in rows)
    ]
    clusters = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= similarity.threshold * len(
            shingles[a] | shingles[b]
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (
            doc_id,
            len(doc_shingles),
            min({rows[member][0] for member in cluster} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, cluster in zip(rows, shingles, clusters)
    ]


def near_duplicate_rows() -> list[tuple]:
    """Generate variants straddling the threshold, a long edit chain and texts sharing a passage."""
    rng = random.Random(0)
    originals = [random_sentence(rng, num_words) for num_words in (3, 30, 80, 200)]
    passage = random_sentence(rng, 60)
    texts = [
        edited(rng, text, rng.randrange(3)) for text in originals for _ in range(15)
    ]
    texts += itertools.accumulate(
        [texts[-1], *[2] * 25], functools.partial(edited, rng)
    )
    texts += [
        f"{random_sentence(rng, rng.randrange(1, 25))} {passage}" for _ in range(30)
    ]
    texts += [originals[0].upper(), originals[2].replace(" ", "\n\t")]
    return [
        *zip(rng.sample(range(-200, 200), len(texts)), texts),
        *edge_case_rows(),
        (None, texts[20]),
    ]


@pytest.mark.parametrize(
    "similarity, orders, limits",
    [
        (ShingleSimilarity(4, Fraction(85, 100)), 3, {}),
        (ShingleSimilarity(), 1, TINY_LIMITS),
    ],
)
def test_clusters_match_brute_force(spark, similarity, orders, limits):
    with configured(spark, limits):
        actual = collect_rows(
            group_similar_documents(
                documents(spark, near_duplicate_rows()), similarity, orders
            )
        )
    assert_same_rows(actual, brute_force_clusters(near_duplicate_rows(), similarity))


def test_multi_pass_buckets_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PIVOT_GROWTH", 6)
    rng = random.Random(0)
    similarity = ShingleSimilarity(1, 0.75)
    texts = (
        " ".join(rng.sample("abcdefghijklmnopq", rng.randint(5, 8))) for _ in range(250)
    )
    rows = list(enumerate(texts))
    clusters_df = group_similar_documents(
        documents(spark, rows).coalesce(1), similarity
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows, similarity))


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: comparison_counts.append(args[1]) or original_links(*args),
    )
    rng = random.Random(0)
    original = random_sentence(rng, 200)
    texts = [original] * 1_000 + [
        edited(rng, original, rng.randint(1, 12)) for _ in range(2_000)
    ]
    clusters_df = group_similar_documents(documents(spark, enumerate(texts)))
    assert 1_400 < clusters_df.filter("component_id = 0").count() < 2_200
    assert sum(comparison_counts) < 5 * 2_000


def test_extra_prefix_filters_prune_most_low_overlap_pairs():
    rng = random.Random(0)
    similarity = ShingleSimilarity()
    shingles = similarity.sets(
        pa.array([f"{random_sentence(rng, 50)} a b c d e f" for _ in range(20)])
    )
    prefixes = [
        [set(similarity.random_prefix(doc_shingles, order)) for order in (1, 2)]
        for doc_shingles in shingles
    ]
    is_candidate = [
        all(map(set.intersection, a, b)) for a, b in itertools.combinations(prefixes, 2)
    ]
    assert sum(is_candidate) < len(is_candidate) / 4


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    base_text = "a b c d e f g h i j k l"
    expected = [
        (1, base_text, "en", "x"),
        (1, "other"),
        (5, f"z y x {base_text}"),
        (6, None),
        (6, None),
    ]
    row_at_threshold = (2, f"{base_text} m n")
    rows = [
        *expected,
        expected[0],
        row_at_threshold,
        (None, base_text.upper()),
        (9, "OTHER"),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        collect_rows(documents(spark, expected)),
    )
