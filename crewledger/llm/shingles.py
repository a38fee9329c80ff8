"""Word shingle sets and global orderings for prefix filtering.

If two sets have a Jaccard similarity of at least ``t``, their prefixes of length
``size - ceil(t * size) + 1`` share an element under any global shingle ordering.

Each shingle is a 64-bit key: its inverted byte length in the high bits, then a hash of its words.
Long shingles therefore sort first, and unrelated texts rarely share one by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from crewledger.llm import ragged, texts
from crewledger.workspace import materialize, release

# Frequent shingles are sent to every task. Tracking those in fewer than eight texts saves nothing.
_MAX_FREQUENT_SHINGLES = 1 << 22
_MIN_FREQUENCY_CLASS = 3

_SHINGLES_PER_BATCH = 1 << 22
_HASH_BITS = 58
_MAX_ENCODED_LENGTH = (1 << 64 - _HASH_BITS) - 1


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[ragged.is_run_start(sorted_values)]


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over ``width``-word shingles. Texts match at or above ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies in (0, 1]"
            )

    def sets(self, text_batch: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle set. Texts of 1 to ``width`` words have one shingle."""
        data, offsets = ragged.from_binary(pc.ascii_lower(text_batch))
        starts, lengths, word_offsets = texts.find_word_spans(data, offsets)
        padding = self.width - 1
        word_counts = np.diff(word_offsets)
        spans = (texts.hash_spans(data, starts, lengths), lengths)
        word_hashes, lengths = (
            np.insert(arr, np.repeat(word_offsets[1:], padding), 0) for arr in spans
        )
        hashes = np.zeros(len(word_hashes) - padding, np.uint64)
        sizes = np.zeros(len(word_hashes) - padding, np.int64)
        for shift in range(self.width):
            hashes = texts.splitmix64_hash(hashes + word_hashes[shift:][: len(hashes)])
            sizes += lengths[shift:][: len(hashes)]
        inverted_sizes = _MAX_ENCODED_LENGTH // 2 - np.minimum(
            sizes, _MAX_ENCODED_LENGTH
        )
        keys = inverted_sizes << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)
        set_starts = word_offsets[:-1] + padding * np.arange(len(word_counts))
        set_stops = set_starts + np.maximum(word_counts - padding, word_counts > 0)
        return [
            _sorted_unique(keys[start:stop])
            for start, stop in zip(set_starts.tolist(), set_stops.tolist())
        ]

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees an overlap with any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator + 1

    def holds_for(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap * denominator >= numerator * (len(left) + len(right) - overlap)

    def random_prefix(self, shingles: np.ndarray, seed: int) -> np.ndarray:
        """Return a set's prefix under a seeded random ordering, as 32-bit fingerprints."""
        sorted_hashes = np.sort(texts.splitmix64_hash(shingles.view(np.uint64) + seed))
        return sorted_hashes[: self.prefix_length(len(shingles))].astype(np.int32)


class RarityOrder:
    """Rarest-first shingle ordering: by log2 document frequency class, then by length."""

    def __init__(self, frequent_shingles: np.ndarray, frequency_classes: np.ndarray):
        self._frequent = pd.Index(frequent_shingles)
        self._classes = np.append(frequency_classes, 0).astype(np.uint8)

    def classes(self, shingle_sets: list[np.ndarray]) -> list[np.ndarray]:
        """Return the frequency class of every shingle in each set, or 0 if it is not frequent."""
        flat_classes = self._classes[
            self._frequent.get_indexer(np.concatenate(shingle_sets))
        ]
        return ragged.split(
            flat_classes, ragged.lengths_to_offsets(list(map(len, shingle_sets)))
        )


def fit_rarity_order(docs_df: DataFrame, similarity: ShingleSimilarity) -> RarityOrder:
    """Find the frequent shingles in the corpus without shuffling every shingle.

    Each task emits only shingles that repeat within a batch, so frequencies may be undercounted.
    This is harmless because every ordering yields the same similar pairs.
    """

    def count_duplicates(shingle_sets: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(shingle_sets)
        keys.sort()
        shingles, duplicate_counts = np.unique(
            keys[~ragged.is_run_start(keys)], return_counts=True
        )
        return pa.record_batch({"shingle": shingles, "texts": duplicate_counts + 1})

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in texts.slice_batches(batches):
            buffer.append(np.concatenate(similarity.sets(batch["text"])))
            if sum(map(len, buffer)) >= _SHINGLES_PER_BATCH:
                yield count_duplicates(buffer)
                buffer = []
        if buffer:
            yield count_duplicates(buffer)

    classes_df = materialize(
        docs_df.select(texts.sanitize_text())
        .mapInArrow(count_shingles, "shingle long, texts long")
        .groupBy("shingle")
        .agg(floor(log2(F.sum("texts"))).alias("class"))
        .where(col("class") >= _MIN_FREQUENCY_CLASS),
        "shingle-classes",
    )
    sizes = dict(classes_df.groupBy("class").count().collect())
    top_classes = [
        cutoff
        for cutoff in sizes
        if sum(sizes[c] for c in sizes if c >= cutoff) <= _MAX_FREQUENT_SHINGLES
    ]
    frequent_table = classes_df.where(col("class").isin(top_classes)).toArrow()
    release(classes_df)
    return RarityOrder(
        frequent_table["shingle"].to_numpy(), frequent_table["class"].to_numpy()
    )
