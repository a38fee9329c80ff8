"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or a language, most frequent first.
The out-of-place distance sums the differences between each n-gram's rank in the text and its rank
in the language profile. N-grams missing from the language profile get the maximum penalty.

N-grams have one to three characters and are extracted from lower-cased words padded with a space on
each side. Each n-gram is packed into an integer with 16 bits per character, with the first
character in the high bits.
"""

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from crewledger.llm import corpus, ragged, texts
from crewledger.operators.ordered import top_per_group

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_CHARACTER_BITS = 16
_NGRAM_BITS = _MAX_NGRAM_LENGTH * _CHARACTER_BITS
_SPACE = ord(" ")

# Letters that do not fit in 16 bits are hashed into the surrogate range, which valid text never uses.
_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << _CHARACTER_BITS
        else _SURROGATE_CODE_POINTS[code_point % len(_SURROGATE_CODE_POINTS)]
    )


def _encode_texts(text_batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode space-padded texts, returning character codes, offsets and a has-letter mask."""
    padded = [f" {text}  " for text in text_batch.to_pylist()]
    offsets = ragged.lengths_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    characters = list(map(chr, alphabet.tolist()))
    codes = np.zeros(alphabet[-1] + 1, np.uint16)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    codes[alphabet] = list(map(_encode_character, characters))
    is_letter[alphabet] = list(map(str.isalpha, characters))
    return (
        codes[code_points],
        offsets,
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
    )


def _count_ngrams(codes: np.ndarray, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group. Return group ids, n-grams and counts, sorted by group and n-gram.

    Only the longest n-gram at each position is sorted; the shorter ones are its prefixes.
    """
    first, second = codes[:-2], codes[1:-1]
    third = np.where(second == _SPACE, 0, codes[2:])
    keys = group_ids[:-2].astype(np.int64)
    for characters in (first, second, third):
        keys <<= _CHARACTER_BITS
        keys |= characters
    keys = np.sort(keys[(first != _SPACE) | (second != _SPACE)])
    cumulative_counts = np.arange(len(keys) + 1)
    ngram_keys = []
    counts = []
    for shift, sentinel in (
        (0, 0),
        (_CHARACTER_BITS, 0),
        (2 * _CHARACTER_BITS, _SPACE),
    ):
        offsets = ragged.run_offsets(keys >> shift)
        keys = keys[offsets[:-1]] >> shift << shift
        cumulative_counts = cumulative_counts[offsets]
        is_ngram = (keys >> shift).astype(np.uint16) != sentinel
        ngram_keys.append(keys[is_ngram])
        counts.append(np.diff(cumulative_counts)[is_ngram])
    keys = np.concatenate(ngram_keys)
    order = np.argsort(keys, kind="stable")
    return *np.divmod(keys[order], 1 << _NGRAM_BITS), np.concatenate(counts)[order]


def _top_k_per_group(
    group_ids: np.ndarray, counts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each group's top ``k`` counts. Ties keep their order."""
    stride = int(counts.max(initial=0)) + 1
    order = np.argsort(group_ids * stride - counts, kind="stable")
    ranks = ragged.ranges(0, np.diff(ragged.run_offsets(group_ids)))
    return order[ranks < k], ranks[ranks < k]


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as an inverted index from n-gram to languages and ranks."""

    languages: Sequence[str]
    size: int
    grams: np.ndarray
    offsets: np.ndarray
    listed_by: np.ndarray
    ranks: np.ndarray

    def identify(self, text_batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its score, 1 - distance / maximum distance."""
        num_texts = len(text_batch)
        num_langs = len(self.languages)
        if not num_langs:
            return np.full(num_texts, UNDETERMINED, object), np.zeros(num_texts)
        codes, offsets, has_letter = _encode_texts(text_batch)
        text_ids, ngrams, counts = _count_ngrams(
            codes, ragged.segment_ids(np.diff(offsets))
        )
        top_indices, ranks = _top_k_per_group(text_ids, counts, self.size)
        text_ids = text_ids[top_indices]
        ngrams = ngrams[top_indices]

        ngram_indices = (
            pc.index_in(ngrams, pa.array(self.grams)).fill_null(-1).to_numpy()
        )
        posting_counts = np.append(np.diff(self.offsets), 0)[ngram_indices]
        postings = ragged.ranges(self.offsets[ngram_indices], posting_counts)
        weights = self.size - np.abs(
            np.repeat(ranks, posting_counts) - self.ranks[postings]
        )
        flat_indices = (
            np.repeat(text_ids * num_langs, posting_counts) + self.listed_by[postings]
        )
        similarity = np.bincount(flat_indices, weights, num_texts * num_langs).reshape(
            num_texts, num_langs
        )

        max_distance = self.size * np.maximum(
            np.bincount(text_ids, minlength=num_texts), 1
        )
        predictions = np.array(self.languages, object)[similarity.argmax(axis=1)]
        scores = has_letter * similarity.max(axis=1) / max_distance
        return np.where(has_letter, predictions, UNDETERMINED), scores


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.slice_batches(batches):
        languages = batch["lang"].dictionary_encode()
        codes, offsets, _ = _encode_texts(batch["text"])
        group_ids = np.repeat(languages.indices.to_numpy(), np.diff(offsets))
        language_ids, ngrams, counts = _count_ngrams(codes, group_ids)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(language_ids),
                "gram": ngrams,
                "times": counts,
            }
        )


def fit_language_profiles(
    docs: DataFrame, size: int = 400, max_languages: int = 10_000
) -> LanguageProfiles:
    """Count and rank n-grams per language, using the full ``text`` of every row with a ``lang``.

    Frequency ties are broken by character order, and duplicate rows are counted each time. The
    profiles are sent to every task, so exceeding ``max_languages`` raises a ``ValueError``.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", texts.sanitize_text()
    )
    counts = (
        texts.repartition_if_small(labelled)
        .mapInArrow(_count_batch_ngrams, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
    )
    top_ngrams = top_per_group(counts, ["lang"], [desc("times"), asc("gram")], size)
    entries = top_ngrams.limit(size * max_languages + 1).toArrow().sort_by("gram")
    languages = entries["lang"].unique().sort()
    if len(languages) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    ngrams = entries["gram"].to_numpy()
    offsets = ragged.run_offsets(ngrams)
    language_ids = pc.index_in(entries["lang"], languages).to_numpy()
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        languages.to_pylist(), size, ngrams[offsets[:-1]], offsets, language_ids, ranks
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    keep_columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns``, ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    The score is 1 for identical profiles and 0 for disjoint ones. Ties go to the first language by
    name. Texts that are null or have no letters are labelled ``und`` with a score of 0, as is every
    text if ``profiles`` has no languages. Duplicate rows produce duplicate results.
    """
    return texts.map_texts(
        docs, keep_columns, profiles.identify, "lang_pred string, score double"
    )


def filter_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    allowlist: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows that reach ``min_score`` for a predicted language in ``allowlist`` (default: any).

    Unrelated text in a known script scores about 0.2 by chance and clean text 0.4 or more, so the
    default threshold lies between the two. Very short texts can still reach it by chance.

    Rows are returned unchanged. If ``profiles`` has no languages, there is no basis for filtering
    and all rows are kept.
    """
    if not profiles.languages:
        return docs
    allowed = set(profiles.languages if allowlist is None else allowlist) - {
        UNDETERMINED
    }

    def is_allowed(text_batch: pa.Array) -> np.ndarray:
        languages, scores = profiles.identify(text_batch)
        return (scores >= min_score) & [language in allowed for language in languages]

    return texts.filter_by_text(docs, is_allowed)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on an 80% training split."""
    docs = corpus.load(spark, data_dir, "documents")
    held_out = corpus.held_out(5)
    profiles = fit_language_profiles(docs.filter(~held_out))
    return identify_languages(docs, profiles, ["doc_id", held_out.alias("held_out")])
