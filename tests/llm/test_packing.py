import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiloom.llm import packing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return get_tokenizer_path(queries.PACKING_TOKENIZER_FILE)


def expected_pieces(tokenizer_path: str, rows, window: int):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(token_ids), window):
            chunk = token_ids[start : start + window]
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def assert_contiguous_sequences(chunks, window: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= window
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@given(
    st.integers(1, 33).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
def test_capacity_tree_selects_best_fit_sequence(case):
    window, lengths = case
    tree = packing.SequenceCapacityTree(window)
    used_by_sequence = defaultdict(int)
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_by_sequence.values() if used + length <= window),
            default=0,
        )
        sequence_id, offset = tree.place(length)
        assert offset == used_by_sequence[sequence_id] == best_fit_offset
        used_by_sequence[sequence_id] += length


@pytest.mark.parametrize("by_word", [False, True])
def test_packs_and_assembles_edge_cases_without_token_loss(spark, tokenizer, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000, 1),
        *(generate_text(size, size) for size in range(1, 40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    docs = documents(spark, rows, "length", "offset")
    packed_df = packing.pack_best_fit(
        packing.tokenize_and_chunk(docs, tokenizer, 1, 64, by_word), 3, 64
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        expected_pieces(tokenizer, rows, 64)
    )

    sequences = assert_contiguous_sequences(chunks, 64)
    assembled = packing.assemble_sequences(packed_df, pad_id=7, window=64).collect()
    assert len(assembled) == len(sequences)
    for sequence_id, n_tokens, starts, token_ids in assembled:
        sequence_chunks, padding = sequences[sequence_id], (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )
        assert starts == [chunk.offset for chunk in sequence_chunks]
        assert (
            token_ids
            == b"".join(chunk.ids for chunk in sequence_chunks) + b"\7\0\0\0" * padding
        )


def test_packed_documents_preserves_tokens_with_low_padding(
    spark, sample_dir, tokenizer
):
    chunks = queries.packed_documents(spark, sample_dir).collect()
    expected = expected_pieces(tokenizer, read_texts(sample_dir).items(), 2048)
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        (*chunk_span, zlib.crc32(token_ids), doc_tokens)
        for *chunk_span, doc_tokens, token_ids in expected
    )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens > 0.99 * 2048 * len(assert_contiguous_sequences(chunks, 2048))
