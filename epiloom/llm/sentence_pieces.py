"""Backtracking SentencePiece encoder and a decoder, matching the library's output for BPE models.

A piece sequence is the BPE encoding if and only if re-encoding each adjacent pair from its
characters yields the same two pieces. The encoder therefore never runs merges over a whole text. It
picks the longest piece compatible with the previous one, backtracks to shorter pieces on failure,
and records the positions it has backtracked from. Running time is linear in the text length.

Encoding and decoding are both map-only operations. Only the model file is broadcast.
"""

import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epiloom.llm.documents import text_or_empty
from epiloom.llm.piece_model import SPACE_MARK, parse_model
from epiloom.llm.tasks import (
    binary_array,
    get_offsets_and_values,
    list_array,
    counts_to_offsets,
    apply_batch_udf,
    broadcast_model,
)
from epiloom.llm.word_memo import WordTokenCache
from epiloom.llm.words import text_bytes

_PAIR_CACHE_SIZE = 1 << 18
_NO_MERGE = float("-inf")


def encode(docs: DataFrame, model_path: str, output_col: str = "ids") -> DataFrame:
    """Add a column with the token ids of the full `text`, without BOS or EOS tokens.

    Null and empty texts yield an empty array. Rows are encoded independently, regardless of length
    or other columns, so duplicate rows are preserved. An existing `output_col` is replaced.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_model(spark, Encoder, _read_validated_model(model_path))
    ids = apply_batch_udf(
        spark, lambda texts: get_encoder().encode(texts), "array<int>", text_or_empty()
    )
    return docs.withColumn(output_col, ids)


def decode(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode each row's token ids into `output_col`, replacing that column if it exists.

    A null array decodes to an empty string. Null and control ids produce no text, each invalid
    UTF-8 byte becomes U+FFFD, and an out-of-vocabulary id raises an error.
    """
    spark = df.sparkSession
    get_decoder = broadcast_model(spark, Decoder, _read_validated_model(model_path))
    text = apply_batch_udf(
        spark, lambda id_lists: get_decoder().decode(id_lists), "string", ids_col
    )
    return df.withColumn(output_col, text)


def round_trip(
    docs: DataFrame, model_path: str, output_col: str = "pieces"
) -> DataFrame:
    """Add a struct of each text's `ids` and the text `decoded` from them, in a single Python pass.

    Input rows are handled as in `encode`.
    """
    spark = docs.sparkSession
    get_codec = broadcast_model(
        spark, lambda m: (Encoder(m), Decoder(m)), _read_validated_model(model_path)
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    result = apply_batch_udf(
        spark, encode_and_decode, "ids array<int>, decoded string", text_or_empty()
    )
    return docs.withColumn(output_col, result)


def _read_validated_model(path: str) -> bytes:
    model_bytes = Path(path).read_bytes()
    parse_model(model_bytes)
    return model_bytes


class Encoder:
    """Encodes batches of texts with the vocabulary of one model file."""

    def __init__(self, model_bytes: bytes):
        self._model = parse_model(model_bytes)
        # Match in reverse to find pieces by start position rather than by end position.
        self._automaton = ahocorasick.Automaton()
        for piece in self._model.ids:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._shorter = {
            piece: self._longest_proper_prefix(piece) for piece in self._model.ids
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._memo = WordTokenCache(lambda words: map(self._word_ids, words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, splitting words where a run of spaces starts, which no piece spans."""
        offsets, data = text_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._model.dummy_prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + counts_to_offsets(is_nonempty)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(word_offsets, data)
        return list_array(
            *self._memo.encode(words, np.searchsorted(word_offsets, offsets))
        )

    def _word_ids(self, word: str) -> list[int]:
        piece_ids, ids = self._model.ids, []
        for piece in self._backtrack(word):
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids

    def _backtrack(self, word: str) -> list[str]:
        is_compatible = self._compatible
        get_prefix = self._shorter.get
        length = len(word)
        # The automaton reports a position's longest match first.
        get_longest_match = dict(reversed(list(self._automaton.iter(word[::-1])))).get
        failed_bitset = bytearray(length // 8 + 1)
        pieces, pos = [""], 0
        piece = get_longest_match(length - 1) or word[0]
        while True:
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == length:
                    return pieces[1:]
                pos = end
                piece = get_longest_match(length - 1 - pos) or word[pos]
                continue
            while not (piece := get_prefix(piece)):
                # Only one valid sequence ends at each position, so this one never needs a retry.
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE merging (highest score first, then leftmost) reproduces the pair."""
        get_score = self._model.scores.get
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                get_score(first + second, _NO_MERGE)
                for first, second in zip(parts, parts[1:])
            ]
            best_score = max(scores)
            if best_score == _NO_MERGE:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._model.ids:
            prefix = prefix[:-1]
        return prefix


class Decoder:
    """Decodes batches of id lists with the vocabulary of one model file."""

    def __init__(self, model_bytes: bytes):
        model = parse_model(model_bytes)
        initial_surfaces = list(model.surfaces)
        if model.dummy_prefix:
            for piece_id in model.ids.values():
                initial_surfaces[piece_id] = initial_surfaces[piece_id].removeprefix(
                    b" "
                )
        self._size = len(model.surfaces)
        self._visible = np.array([bool(surface) for surface in model.surfaces])
        self._continuations = model.byte_ids[0x80:0xC0]
        self._stray_byte = model.byte_ids[0xFF]
        # The second half holds each piece's start-of-text form, without the dummy prefix.
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        row_offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        values = id_lists.flatten()
        if values.null_count:
            row_offsets = counts_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[row_offsets]
        ids = values.drop_null().to_numpy().astype(np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"token ids must lie between 0 and {self._size - 1}")

        is_visible = self._visible[ids]
        # A multi-byte UTF-8 sequence cannot continue across a control token.
        after_control = np.flatnonzero(~is_visible[:-1]) + 1
        ids[after_control[np.isin(ids[after_control], self._continuations)]] = (
            self._stray_byte
        )
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[
            np.searchsorted(visible_indices, row_offsets[:-1])
        ]
        ids[first_visible[first_visible < row_offsets[1:]]] += self._size
        byte_offsets, data = get_offsets_and_values(self._surfaces.take(ids), np.uint8)
        decoded_bytes = binary_array(byte_offsets[row_offsets], data)
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape")
                for text in decoded_bytes.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])
