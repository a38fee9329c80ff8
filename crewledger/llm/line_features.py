"""Line-level features for the quality model: character classes, word statistics and repetition."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crewledger.llm import ragged, texts

# The fraction of a line's bytes in each class is a feature. Control bytes form one extra class.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "exclamation": b"!?",
    "pause": b",;:",
    "enclosure": b"\"'()[]",
    "joiner": b"-_/@",
    "bar": b"|",
    "symbol": b"#$%&*+<=>\\^`{}~",
}
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_IDS = {name: class_id for class_id, name in enumerate(_CHAR_CLASSES)}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                _CHAR_CLASS_IDS[name]
                for name, members in _CHAR_CLASSES.items()
                if byte in members
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

NUM_FEATURES = _NUM_CHAR_CLASSES + 9


class LineFeatures(NamedTuple):
    """Features of the lines in a batch that contain a word, grouped into texts by ``offsets``."""

    offsets: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def _count_repeated_hashes(
    hashes: np.ndarray, line_ids: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the duplicate hashes in each line, excluding first occurrences."""
    keys = np.sort(line_ids << 32 | (hashes >> 32).astype(np.int64))
    return np.bincount(keys[~ragged.is_run_start(keys)] >> 32, minlength=num_lines)


def extract_line_features(text_batch: pa.Array) -> LineFeatures:
    """Split texts on line feeds and return each line's 1-based number, byte size and features."""
    data, offsets = ragged.from_binary(text_batch)
    line_bounds = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    word_starts, word_lengths, word_offsets = texts.find_word_spans(data, line_bounds)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    word_counts = np.diff(word_offsets)[nonblank_lines]
    sizes = np.diff(line_bounds)[nonblank_lines]
    word_offsets = ragged.lengths_to_offsets(word_counts)

    classes = _BYTE_TO_CHAR_CLASS[data]
    bins = (
        np.repeat(
            np.arange(len(line_bounds) - 1) * _NUM_CHAR_CLASSES, np.diff(line_bounds)
        )
        + classes
    )
    class_counts = np.bincount(
        bins, minlength=(len(line_bounds) - 1) * _NUM_CHAR_CLASSES
    )
    class_fractions = (
        class_counts.reshape(-1, _NUM_CHAR_CLASSES)[nonblank_lines] / sizes[:, None]
    )

    hashes = texts.hash_spans(data, word_starts, word_lengths)
    line_ids = ragged.segment_ids(word_counts)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[word_offsets[:-1]] = 0
    last_class = classes[(word_starts + word_lengths - 1)[word_offsets[1:] - 1]]
    features = np.column_stack(
        [
            np.sqrt(class_fractions),
            np.log(word_counts) / 4,
            np.log(sizes / word_counts) / 2,
            ragged.segment_sums(word_lengths <= 3, word_offsets, np.int64)
            / word_counts,
            ragged.segment_sums(word_lengths >= 12, word_offsets, np.int64)
            / word_counts,
            ragged.segment_sums(hashes == prev_hashes, word_offsets, np.int64)
            / word_counts,
            _count_repeated_hashes(hashes, line_ids, len(word_counts)) / word_counts,
            _count_repeated_hashes(
                hashes + texts.splitmix64_hash(prev_hashes), line_ids, len(word_counts)
            )
            / word_counts,
            classes[word_starts[word_offsets[:-1]]] == _CHAR_CLASS_IDS["upper"],
            (last_class == _CHAR_CLASS_IDS["stop"])
            | (last_class == _CHAR_CLASS_IDS["exclamation"]),
        ]
    )
    first_lines = np.searchsorted(line_bounds, offsets)
    line_offsets = np.searchsorted(nonblank_lines, first_lines)
    line_numbers = (
        nonblank_lines + 1 - np.repeat(first_lines[:-1], np.diff(line_offsets))
    )
    return LineFeatures(line_offsets, line_numbers, sizes, features)


def add_context_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    The first and last lines of a text use their own features for the missing neighbour.
    """
    line_idx = np.arange(len(features))
    position = ragged.ranges(0, lengths)
    prev_idx = line_idx - (position > 0)
    next_idx = line_idx + (position < np.repeat(lengths, lengths) - 1)
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(line_idx))]
    )
