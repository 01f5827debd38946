"""Tests that compare encoding and decoding with the sentencepiece library."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from epiloom.llm import queries
from epiloom.llm.piece_model import parse_model
from epiloom.llm.sentence_pieces import Decoder, Encoder, decode, encode
from epiloom.llm.word_memo import WordTokenCache
from tests.comparing import bag, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def model() -> str:
    return get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(Path(model).read_bytes())


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(Path(model).read_bytes())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" ▁\r\n-=*.etainsr", max_size=80), min_size=1, max_size=5
    )
)
def test_encode_matches_sentencepiece(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.integers(0, 280) | st.integers(0, 31_999) | st.just(28_705), max_size=12
    )
)
def test_decode_matches_sentencepiece(library, decoder, ids):
    batch = pa.array([[], ids, ids], pa.list_(pa.int32()))
    assert decoder.decode(batch).to_pylist() == ["", *[library.decode(ids)] * 2]


def test_control_token_splits_multibyte_character(library, decoder):
    ids = [3 + 0xC3, 1, 3 + 0xA4, 3 + 0xC3, 3 + 0xA4]
    assert decoder.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_decode_ignores_nulls_and_rejects_out_of_range_ids(decoder):
    assert decoder.decode(pa.array([None, [None, 264, None], [287]])).to_pylist() == [
        "",
        "a",
        "b",
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decoder.decode(pa.array([[32_000]]))


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1)]),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    result = decode(encode(documents(spark, rows, "ids", "row"), model), model)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert Counter(
        (r.doc_id, tuple(r.ids), r.text, r.row) for r in result.collect()
    ) == Counter(
        (doc_id, tuple(ids), library.decode(ids), "row") for doc_id, ids in expected
    )
    assert encode(documents(spark, []), model).collect() == []


def test_job_hashes_full_documents_without_shuffle(spark, corpus_dir, library):
    result = queries.piece_round_trip(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result)
    encoded = {
        doc_id: library.encode(text) for doc_id, text in read_texts(corpus_dir).items()
    }
    assert bag(result) == Counter(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded.items()
    )


def test_parse_model_rejects_non_bpe_model(model):
    unigram_trainer = bytes([2 << 3 | 2, 2, 3 << 3, 1])
    with pytest.raises(ValueError, match="be of type BPE"):
        parse_model(Path(model).read_bytes() + unigram_trainer)


def test_token_cache_encodes_all_words_when_full():
    cache = WordTokenCache(
        lambda words: ([int(word)] * 2 for word in words), capacity=5
    )
    words = pa.array([str(i).encode() for i in range(20)])
    for _ in range(2):
        offsets, ids = cache.encode(words, [0, 3, 20])
        assert offsets.tolist() == [0, 6, 40] and ids[::2].tolist() == list(range(20))
