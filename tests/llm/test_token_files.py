"""Round-trip tests for token files, using the tokenizers library as the reference."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from crewledger.errors import OutputError
from crewledger.llm import corpus, files, ragged
from crewledger.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from crewledger.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.samples import documents, edge_case_rows, random_sentence
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [*" \n\t'sa1.é\x85\xa0 　\x1c漢", "  ", " the", "'ll", "<|endoftext|>"]
FRAGMENTS += [*',!)"', "...", "\n\n", "\r\n", ".com"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return corpus.get_tokenizer_path("byte_bpe_50k.json")


def serialize_token_ids(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    writer.append([1], ids, np.array([len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = corpus.get_tokenizer_path(name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_encodings_match(texts):
        actual = [
            ids.tolist() for ids in ragged.split(*encoder.encode(pa.array(texts)))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_splitting_on_whitespace_or_punctuation_preserves_token_ids(vocabulary):
    fragments = [*" \n'.,s1é\xa0", "<|endoftext|>"]
    texts = [
        "".join(parts)
        for size in range(5)
        for parts in itertools.product(fragments, repeat=size)
    ]
    actual = ragged.split(*TextEncoder(vocabulary).encode(pa.array(texts)))
    expected = Tokenizer.from_file(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_consecutive_whitespace_before_added_token_is_not_split(tmp_path):
    # Synthetic vocabulary in which two spaces or two line feeds merge into one token.
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "ĠĠ", "ĊĊ"]
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(token_to_id, [("Ġ", "Ġ"), ("Ċ", "Ċ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["[end]"])
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    texts = ["a  [end]", "a\n\n[end]  b", "a  [en\n\nb"]
    actual = ragged.split(*TextEncoder(path).encode(pa.array(texts)))
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_range_reads_return_original_token_ids(plane_bits):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [np.zeros(200, int), rng.integers(0, 2**32, 333), [2**32 - 1, 1]]
    )
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_ids(ids, PlaneLayout(plane_bits, block_ids=100))
        )
    )
    for start, stop in [(0, 535), (99, 101), (200, 300), (534, 535)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(530, 536)


def test_plane_format_improves_compression_and_detects_corruption():
    ids = np.random.default_rng(0).zipf(1.1, 200_000) % 50_000
    content = serialize_token_ids(ids, PlaneLayout())
    assert len(content) < 0.9 * len(zstandard.compress(ids.astype("<u4").tobytes()))
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(content[:500] + bytes(9) + content[509:])).read(
            0, 1
        )


@pytest.mark.parametrize(
    "layout", [PlaneLayout(), PlaneLayout(plane_bits=1, block_ids=257)]
)
def test_documents_round_trip_in_id_order_across_shards(
    spark, tmp_path, vocabulary, layout
):
    rng = random.Random(0)
    rows = [
        *edge_case_rows(),
        *((doc_id, random_sentence(rng, 60)) for doc_id in range(100, -100, -1)),
    ]
    output_dir = tmp_path / "token files 100%"
    write_token_files(
        documents(spark, rows), str(output_dir), vocabulary, 2, layout, 40_000
    )
    actual = collect_rows(read_token_files(spark, str(output_dir)).orderBy("start"))

    encode = Tokenizer.from_file(vocabulary).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert_same_rows([(row[0], row[4]) for row in actual], expected)
    assert [row[0] for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert len(list(output_dir.glob("*.planes"))) > 2
    offset = 0
    for _, start, n_tokens, checksum, ids in actual:
        assert (start, n_tokens, checksum) == (
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += n_tokens


def test_empty_input_writes_empty_dataset_and_overwrite_is_rejected(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(OutputError, match="not empty"):
        write_token_files(documents(spark, []), str(tmp_path), vocabulary, 2)


def test_failed_write_leaves_no_partial_file_and_retries_are_idempotent(tmp_path):
    with pytest.raises(InterruptedError), files.creating(
        f"file:{tmp_path}/shard"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with files.creating(f"file:{tmp_path}/shard") as stream:
            stream.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"
