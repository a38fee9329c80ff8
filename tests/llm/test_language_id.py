"""Tests for rank-order n-gram profiles: parity with a reference and accuracy on unseen texts."""

import collections
import random
import string
import unicodedata

import pytest

from crewledger.llm import corpus
from crewledger.llm.language_id import (
    document_languages,
    identify_languages,
    filter_languages,
    fit_language_profiles,
)
from tests.llm.samples import documents, edge_case_rows, random_sentence
from tests.support import assert_same_rows, collect_rows

SYLLABLES = {
    "en": "the an re on ing st ea ly",
    "de": "sch en ung ein ber ü keit ge",
    "ru": "ст но ра ов ни ко ли пр",
}


def synthetic_documents(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (n, random_sentence(rng, 20, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


def reference_ngram_profile(texts: list[str], profile_size: int) -> dict[str, int]:
    normalized_chars = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
        for c in " ".join(texts)
    )
    counts = collections.Counter(
        f" {word} "[i : i + length]
        for word in "".join(normalized_chars).split()
        for length in (1, 2, 3)
        for i in range(len(word) + 3 - length)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


def test_distances_match_reference_profiles(spark):
    profile_size, train_rows = 30, synthetic_documents(40, seed=0)
    train_rows += [(n, text, "en-twin") for n, text, lang in train_rows if lang == "en"]
    reference_profiles = {
        language: reference_ngram_profile(
            [text for _, text, lang in train_rows if lang == language], profile_size
        )
        for language in [*SYLLABLES, "en-twin"]
    }

    def predict_language(text: str | None) -> tuple[str, float]:
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0
        doc_ranks = reference_ngram_profile([text], profile_size)
        distance, language = min(
            (
                sum(
                    abs(doc_ranks[g] - ranks[g]) if g in ranks else profile_size
                    for g in doc_ranks
                ),
                language,
            )
            for language, ranks in reference_profiles.items()
        )
        return language, 1 - distance / (profile_size * len(doc_ranks))

    profiles = fit_language_profiles(
        documents(spark, [*train_rows, *edge_case_rows(), (7, None, "de")]),
        profile_size,
    )
    rows = [*synthetic_documents(30, seed=1), *edge_case_rows(), (5, "́")]
    assert_same_rows(
        identify_languages(documents(spark, rows), profiles),
        [(row[0], *predict_language(row[1])) for row in rows],
    )


def test_filter_keeps_requested_languages_and_drops_unidentified_texts(spark):
    profiles = fit_language_profiles(documents(spark, synthetic_documents(60, seed=0)))
    clean_rows = synthetic_documents(30, seed=1)
    docs_df = documents(
        spark, [*clean_rows, (-1, None), (-2, "12 34"), (-3, "αβγ δεζ ηθι")]
    )
    assert_same_rows(
        filter_languages(docs_df, profiles), collect_rows(documents(spark, clean_rows))
    )
    german_df = filter_languages(docs_df, profiles, ["de"]).select(
        "doc_id", "text", "lang"
    )
    assert_same_rows(german_df, [row for row in clean_rows if row[2] == "de"])


def test_filter_drops_gibberish_and_unseen_language_but_keeps_short_texts(
    spark, medium_tables
):
    corpus_df = corpus.load(spark, medium_tables, "documents").select(
        "doc_id", "text", "lang"
    )
    train_df = corpus_df.filter("lang != 'es'")
    unseen_rows = collect_rows(corpus_df.filter("lang = 'es'"))
    short_rows = [
        (n, " ".join(text.split()[:5]), "short")
        for n, text, _ in collect_rows(train_df)
    ]
    # Generate synthetic gibberish from random letters.
    rng = random.Random(0)
    letters = string.ascii_lowercase + " " * 5
    gibberish_rows = [
        (n, "".join(rng.choices(letters, k=n)), "none") for n in range(100, 2_000, 100)
    ]
    docs_df = documents(spark, [*short_rows, *unseen_rows, *gibberish_rows])
    retained_counts = dict(
        collect_rows(
            filter_languages(docs_df, fit_language_profiles(train_df))
            .groupBy("lang")
            .count()
        )
    )
    assert retained_counts["short"] == len(short_rows)
    assert "none" not in retained_counts
    assert retained_counts.get("es", 0) < 0.15 * len(unseen_rows)


def test_empty_profiles_identify_no_language_and_drop_no_rows(spark):
    profiles = fit_language_profiles(documents(spark, []))
    docs_df = documents(spark, [(1, "text")])
    assert collect_rows(identify_languages(docs_df, profiles)) == [(1, "und", 0.0)]
    assert filter_languages(docs_df, profiles).count() == 1


def test_exceeding_max_languages_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            documents(spark, synthetic_documents(20, seed=0)), max_languages=2
        )


def test_accuracy_on_held_out_sample_documents(spark, medium_tables):
    ground_truth_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    predictions_df = (
        document_languages(spark, medium_tables)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    matches = [
        is_correct
        for (is_correct,) in collect_rows(predictions_df.selectExpr("lang = lang_pred"))
    ]
    assert len(matches) > 100 and sum(matches) >= 0.98 * len(matches)
