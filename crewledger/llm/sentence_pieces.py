"""SentencePiece BPE encoding using vectorised merge rounds.

The distinct words of a batch are stored in one flat symbol array. Each round finds every word's
best pair with a segmented minimum, merges its leftmost occurrence in all words at once, and
compacts the array, dropping words with no mergeable pair. Token ids match the ``sentencepiece``
library, which handles model loading, normalisation and decoding.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    sha2,
    size,
)
from sentencepiece import SentencePieceProcessor

from crewledger.llm import corpus, ragged, texts
from crewledger.llm.word_cache import WordCache

# The marker SentencePiece substitutes for a space.
SPACE_MARK = "▁"

DEFAULT_MODEL = "piece_bpe_32k.model"

_NO_MERGE = (1 << 31) - 1

# Vectorised merging is quadratic in word length. Longer words use an equivalent heap-based merge.
_MAX_VECTORIZED_LENGTH = 512


class MergeTable:
    """BPE merge rules mapping symbol pairs to a piece and a rank. Lower ranks merge first.

    A symbol is a piece id, or the code point plus ``size`` for an out-of-vocabulary character.
    """

    def __init__(self, vocab: dict[str, int], scores: np.ndarray):
        self.size = len(scores)
        self._characters = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._results = np.array(list(merges.values()), np.int64)
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._ranks = np.append(ranks[self._results], _NO_MERGE)

    def symbols(self, text: str) -> np.ndarray:
        """Return the symbol for each character."""
        indices, code_points = pd.factorize(
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        )
        unique_symbols = [
            self._characters.get(cp, self.size + cp) for cp in code_points.tolist()
        ]
        return np.array(unique_symbols, np.int64)[indices]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _in_rounds(
        self, merged: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        output_idx = ragged.ranges(starts, lengths)
        symbols = merged[output_idx]
        merged[output_idx] = -1
        pairs = self._find(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = ragged.lengths_to_offsets(lengths)
            pairs[offsets[1:] - 1] = -1
            rank_and_pos = self._ranks[pairs] << 32 | np.arange(len(pairs))
            best = np.minimum.reduceat(rank_and_pos, offsets[:-1])
            has_merge = best >> 32 != _NO_MERGE
            pos = best[has_merge] & 0xFFFFFFFF

            is_active = np.repeat(has_merge, lengths)
            merged[output_idx[~is_active]] = symbols[~is_active]
            symbols[pos] = self._results[pairs[pos]]
            pairs[pos - 1] = self._find(symbols[pos - 1], symbols[pos])
            pairs[pos] = self._find(symbols[pos], symbols.take(pos + 2, mode="clip"))
            is_active[pos + 1] = False
            symbols = symbols[is_active]
            pairs = pairs[is_active]
            output_idx = output_idx[is_active]
            lengths = lengths[has_merge] - 1

    def _by_heap(self, word: np.ndarray) -> list[int]:
        symbols, end = [*word.tolist(), -1], len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap = []

        def push_pair(pos: int) -> None:
            key = symbols[pos] << 32 | symbols[next_pos[pos]] if pos >= 0 else -1
            if key in self._pairs:
                pair = self._pairs.get_loc(key)
                heapq.heappush(
                    heap, (int(self._ranks[pair]), pos, key, int(self._results[pair]))
                )

        for pos in range(end):
            push_pair(pos)
        while heap:
            _, pos, key, piece_id = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if symbols[pos] << 32 | symbols[right_pos] == key:
                symbols[pos], symbols[right_pos] = piece_id, -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return symbols[:end]

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until none remain. Return the symbols and their offsets."""
        merged = symbols.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._in_rounds(merged, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            merged[start : start + length] = self._by_heap(
                symbols[start : start + length]
            )
        is_valid = merged >= 0
        return merged[is_valid], ragged.lengths_to_offsets(is_valid)[offsets]


class PieceModel:
    """A SentencePiece BPE model with byte fallback whose pieces do not span words.

    Loading any other kind of model raises ``ValueError``.
    """

    def __init__(self, model_path: str):
        sp = self._library = SentencePieceProcessor(model_file=model_path)
        ids = range(sp.get_piece_size())
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte)
        vocab = {
            sp.id_to_piece(i): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._merges = MergeTable(vocab, np.array([sp.get_score(i) for i in ids]))
        self._byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._cache = WordCache(self._encode_words)

        piece_texts = [text.replace(SPACE_MARK, " ") for text in vocab]
        samples = [
            "".join(piece_texts[start::4096]) + "\U0010ffff" for start in range(4096)
        ]
        if self.encode(pa.array(samples)).to_pylist() != sp.encode(
            samples, num_threads=1
        ):
            raise ValueError(
                f"{model_path} is not a word-by-word BPE model with byte fallback"
            )
        self._cache = WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        char_symbols = self._merges.symbols(
            ragged.from_binary(words)[0].tobytes().decode()
        )
        lengths = pc.utf8_length(words.cast(pa.string())).to_numpy()
        symbols, offsets = self._merges.merge(
            char_symbols, ragged.lengths_to_offsets(lengths)
        )

        is_oov = symbols >= self._merges.size
        oov_bytes = [
            chr(cp).encode() for cp in (symbols[is_oov] - self._merges.size).tolist()
        ]
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[is_oov] = list(map(len, oov_bytes))
        ids = np.repeat(symbols, id_counts)
        ids[np.repeat(is_oov, id_counts)] = self._byte_ids[
            np.frombuffer(b"".join(oov_bytes), np.uint8)
        ]
        return ids, ragged.lengths_to_offsets(id_counts)[offsets]

    def encode(self, text_batch: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Each run of space markers starts a new word."""
        normalised = [self._library.normalize(text) for text in text_batch.to_pylist()]
        data, offsets = ragged.from_binary(pa.array(normalised, pa.string()))
        first, second, third = SPACE_MARK.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        return ragged.to_lists(*self._cache.encode(data, offsets, is_word_start))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        sequences = ragged.split(*ragged.from_lists(ids))
        return [
            self._library.decode(seq.tolist()) if len(seq) else "" for seq in sequences
        ]


def encode_pieces(
    docs_df: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row's text and return ``keep_cols`` plus ``ids``, without BOS or EOS tokens.

    ``round_trip`` adds a ``decoded`` column in the same pass. Null or empty text yields no ids, and
    duplicate rows are preserved. Ties between pairs are broken by merging the leftmost first.
    """

    def encode(text_batch: pa.Array) -> list:
        ids = model.encode(text_batch)
        return [ids, model.decode(ids)] if round_trip else [ids]

    result_ddl = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return texts.map_texts(
        docs_df, keep_cols, encode, result_ddl, 3 * texts.SLICE_BYTES
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids. Null ids are skipped; a null array yields an empty string."""

    @arrow_udf("string")
    def decoded(sequences: pa.Array) -> pa.Array:
        return pa.array(model.decode(sequences), pa.string())

    return decoded(coalesce(array_compact(ids), array()))


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document and return its token count and digests of ids and decoded text."""
    model = PieceModel(corpus.get_tokenizer_path(DEFAULT_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(
        corpus.load(spark, data_dir, "documents"), model, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
