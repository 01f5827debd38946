"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


class SentencePieceModel(NamedTuple):
    """A BPE vocabulary whose pieces use plain spaces instead of `SPACE_MARK`."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    dummy_prefix: bool


def parse_model(model_bytes: bytes) -> SentencePieceModel:
    """Parse a BPE model that uses byte fallback and does not normalize its input.

    Raises ValueError for any other model, since text would be encoded incorrectly.
    """
    fields = list(_iter_protobuf_fields(model_bytes))
    fields_by_number = dict(fields)
    trainer_spec, normalizer_spec, denormalizer_spec = (
        dict(_iter_protobuf_fields(fields_by_number.get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    special_surfaces = {
        _UNKNOWN: trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        _CONTROL: b"",
    }
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece in (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ):
        text, piece_type = piece[_TEXT].decode().replace(SPACE_MARK, " "), piece.get(
            _KIND, _NORMAL
        )
        if piece_type == _NORMAL:
            ids[text] = len(surfaces)
            (scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            byte = int(text[1:-1], 16)
            byte_ids[byte] = len(surfaces)
            surfaces.append(bytes([byte]))
        elif piece_type in special_surfaces:
            surfaces.append(special_surfaces[piece_type])
        else:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

    requirements = {
        "be of type BPE": trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back on bytes": len(byte_ids) == 256,
        "rewrite no characters": not normalizer_spec.get(_CHARACTER_MAP)
        and not denormalizer_spec.get(_CHARACTER_MAP),
        "keep all spaces": not normalizer_spec.get(_SQUEEZE_SPACES, 1)
        and normalizer_spec.get(_ESCAPE_SPACES, 1),
        "have spaces only at the front of pieces": not trainer_spec.get(
            _SPACE_AS_SUFFIX
        )
        and not any(" " in text.lstrip(" ") for text in ids),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
    ordered_byte_ids = [byte_ids[byte] for byte in range(256)]
    return SentencePieceModel(
        ids,
        scores,
        ordered_byte_ids,
        surfaces,
        bool(normalizer_spec.get(_DUMMY_PREFIX, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = tag >> 3, tag & 7
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
