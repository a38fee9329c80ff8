"""Tests for vectorised BPE merges against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from crewledger.llm import corpus, word_cache
from crewledger.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.samples import documents, edge_case_rows, random_sentence
from tests.support import assert_same_rows, create_df, collect_rows

FRAGMENTS = [
    *" \n\t▁=-.*aeéß漢\U0002070e",
    "    ",
    "the",
    "ing",
    "====",
    "<s>",
    "<0x0A>",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(corpus.get_tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=corpus.get_tokenizer_path(DEFAULT_MODEL))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("letters", [" ", "=", "ab", "theinrs", "-=*é"])
def test_ties_merge_leftmost_in_words_of_any_length(model, library, letters):
    rng = random.Random(0)
    lengths = [*range(40), *range(508, 516), 5_000]
    texts = ["".join(rng.choices(letters, k=length)) for length in lengths]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_full_cache_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY", 5)
    small_cache_model = PieceModel(corpus.get_tokenizer_path(DEFAULT_MODEL))
    rng = random.Random(0)
    for text in (random_sentence(rng, 100) for _ in range(3)):
        assert small_cache_model.encode(pa.array([text])).to_pylist() == library.encode(
            [text]
        )


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        encode_pieces(documents(spark, edge_case_rows()), model, round_trip=True),
        [(doc_id, ids, library.decode(ids) if ids else "") for doc_id, ids in encoded],
    )
    assert encode_pieces(documents(spark, []), model).isEmpty()


def test_decodes_token_id_column(spark, model, library):
    ids = library.encode("Zoë\nwrites")
    ids_df = create_df(
        spark, [(ids,), ([1, None, *ids, 2],), ([],), (None,)], "ids array<int>"
    )
    actual = collect_rows(ids_df.select(decode_pieces("ids", model)))
    assert actual == [("Zoë\nwrites",), ("Zoë\nwrites",), ("",), ("",)]
