"""Tokenise a corpus into compressed token files, in document order, and read them back.

The output folder contains numbered ``plane_format`` shards and a Parquet ``manifest``, written
last, that records each shard's global token offset. Texts are shuffled once, to range-partition
them by ``doc_id``; each task streams one shard.
"""

import itertools
import json
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    xxhash64,
)
from tokenizers import Tokenizer

from crewledger import filesystem
from crewledger.llm import corpus, files, ragged
from crewledger.llm.plane_format import SUFFIX, PlaneLayout, PlaneReader, PlaneWriter
from crewledger.llm.texts import SLICE_BYTES, slice_batches, sanitize_text
from crewledger.llm.word_cache import WordCache
from crewledger.operators.ordered import rank_with_running_total
from crewledger.workspace import materialize, scratch_folder

SHARD_TEXT_BYTES = 96 << 20

_MANIFEST = "manifest"
_ROW_OVERHEAD_BYTES = 128
_IDS_PER_BATCH = 1 << 20
_WORDS_PER_CALL = 512

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_SPACE_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _SPACE_LEAD_BYTES
)

# A word starts at the last space or newline before it, or at punctuation that follows a letter.
_GAPS, _MARKS = b" \n", b".,"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def _find_byte_positions(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.flatnonzero(np.logical_or.reduce([data == byte for byte in target_bytes]))


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether this is plain byte-level BPE, which splits at the space before each word."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            set(added_token["content"].encode()) & set(_GAPS + _MARKS)
            or any(
                added_token[option] for option in ("lstrip", "rstrip", "single_word")
            )
            for added_token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encoder that matches ``tokenizers`` output on full texts, without adding special tokens."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache(self._encode_words)
            if _splits_at_spaces(self._tokenizer)
            else None
        )
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._takes_gap = _IS_NON_SPACE_START.copy()
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            # A whitespace run is not split when it precedes an added token.
            self._takes_gap[added_token.content.encode()[0]] = False

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        sequences = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.int32)
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return np.concatenate(sequences), ragged.lengths_to_offsets(
            list(map(len, sequences))
        )

    def _begins_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data), bool)
        space_pos = _find_byte_positions(data[:-1], _GAPS)
        punct_pos = _find_byte_positions(data[1:], _MARKS) + 1
        is_word_start[space_pos] = self._takes_gap[data[space_pos + 1]]
        is_word_start[punct_pos] = _IS_LETTER[data[punct_pos - 1]]
        is_word_start[offsets[offsets > 0] - 1] = False
        return is_word_start

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, then recover word boundaries from the token byte lengths."""
        data, offsets = ragged.from_binary(words)
        is_batch_start = np.append(
            ~self._begins_word(data, offsets)[offsets[:-1]], True
        )
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(ragged.to_binary(data, offsets[is_batch_start]))
        return ids, np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]), offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets."""
        if self._cache is None:
            return self._encode_each(texts)
        data, offsets = ragged.from_binary(texts)
        return self._cache.encode(data, offsets, self._begins_word(data, offsets))


def _partition_into_shards(docs_df: DataFrame, shard_text_bytes: int) -> DataFrame:
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
    total_bytes = docs_df.agg(F.sum(row_bytes)).first()[0] or 1
    min_shards = min(
        docs_df.sparkSession.sparkContext.defaultParallelism, total_bytes // SLICE_BYTES
    )
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    return (
        docs_df.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(
            max(math.ceil(total_bytes / shard_text_bytes), min_shards), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text())
    )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the token ids to a new ``folder``.

    Each row is one document; rows are not deduplicated. Null or empty text yields only ``end_id``.
    Documents are sorted by ``doc_id`` (nulls last), then by text hash. Other columns are ignored,
    and an empty input produces a folder with no shards.
    """
    encoder = TextEncoder(tokenizer_path)
    folder = filesystem.create_folder(docs_df.sparkSession, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, 2 * SLICE_BYTES)
        first_slice = next(slices, None)
        if first_slice is None:
            return
        filename = f"shard-{TaskContext.get().partitionId():08d}{SUFFIX}"
        with files.creating(f"{folder}/{filename}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in itertools.chain([first_slice], slices):
                ids, offsets = encoder.encode(batch["text"])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                writer.append(
                    batch["doc_id"].to_pylist(), ids_with_eos, np.diff(offsets) + 1
                )
            writer.finish()
        yield pa.record_batch(
            {
                "file": [filename],
                "n_docs": [len(writer.lengths)],
                "n_tokens": [sum(writer.lengths)],
            }
        )

    shards_df = _partition_into_shards(docs_df, shard_text_bytes).mapInArrow(
        write_shard, "file string, n_docs long, n_tokens long"
    )
    manifest_df, _ = rank_with_running_total(
        materialize(shards_df, "shards"), [col("file")], "n_tokens", "stop"
    )
    start = (col("stop") - col("n_tokens")).alias("start")
    manifest_df.select("file", "n_docs", "n_tokens", start).write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def _read_shard_documents(path: str, shard_start: int) -> Iterator[pa.RecordBatch]:
    with files.open_input_file(path) as file:
        reader = PlaneReader(file)
        for start, stop in itertools.pairwise(
            ragged.run_offsets(reader.offsets[:-1] // _IDS_PER_BATCH)
        ):
            doc_offsets = reader.offsets[start : stop + 1]
            ids, offsets = (
                reader.read(doc_offsets[0], doc_offsets[-1]),
                doc_offsets - doc_offsets[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(reader.doc_ids[start:stop], pa.int64()),
                    "start": shard_start + doc_offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": list(map(zlib.crc32, ragged.split(ids, offsets))),
                    "ids": ragged.to_lists(ids.view("<i4"), offsets),
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. The checksum is computed over the decoded ids
    as little-endian 32-bit integers.
    """
    folder = filesystem.qualify_path(spark, folder)
    shards_df = spark.read.parquet(f"{folder}/{_MANIFEST}").select(
        concat(lit(f"{folder}/"), "file").alias("path"), "start"
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            for doc_batch in _read_shard_documents(shard["path"], shard["start"]):
                yield doc_batch if with_ids else doc_batch.drop_columns("ids")

    base_ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.repartition_by_file(shards_df).mapInArrow(
        read_shards, f"{base_ddl}, ids array<int>" if with_ids else base_ddl
    )


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    folder = scratch_folder(spark, "token-files")
    tokenizer_path = corpus.get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        corpus.load(spark, data_dir, "documents"), folder, tokenizer_path, end_id=2
    )
    return read_token_files(spark, folder, with_ids=False)
