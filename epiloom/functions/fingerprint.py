"""Stable 64-bit hash keys for strings: FarmHash Fingerprint64 as a signed integer.

Spark has no built-in for this hash and its checked arithmetic cannot wrap on overflow, so each
Arrow batch is hashed with NumPy, vectorized over one length bucket at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from epiloom.session import register_module_by_value

register_module_by_value(__name__)

# Multipliers and seed from the FarmHash reference implementation.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)
SEED = 81


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a string's UTF-8 bytes, or null for null input."""
    return arrow_udf(fingerprint_batch, LongType())(text)


def fingerprint_batch(texts: pa.Array) -> pa.Array:
    """Fingerprint an Arrow array of strings, hashing each distinct value once."""
    encoded = texts.dictionary_encode()
    distinct_values = encoded.dictionary.cast(pa.large_binary())
    if len(distinct_values) == 0:
        return pa.nulls(len(texts), pa.int64())

    _, offset_buffer, data = distinct_values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(distinct_values) + 1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    # words[i] is the little-endian 64-bit word that begins at byte i.
    words = np.ndarray(data.size + 1, "<u8", data.to_pybytes() + bytes(8), strides=(1,))

    hashes = np.full(len(distinct_values), K2)
    for min_length, max_length, hash_fn in _LENGTH_CLASSES:
        mask = (lengths >= min_length) & (lengths <= max_length)
        if mask.any():
            hashes[mask] = hash_fn(words, starts[mask], lengths[mask])
    return pa.array(hashes.view(np.int64)).take(encoded.indices)


def _rotate_right(value, bits):
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value):
    return value ^ (value >> 47)


def _combine(first, second, mul):
    return _shift_mix((second ^ _shift_mix((first ^ second) * mul)) * mul) * mul


def _length_factor(length):
    return K2 + 2 * length.astype(np.uint64)


def _hash_up_to_3(words, start, length):
    first, middle, last = (
        words[start + offset] & 0xFF for offset in (0, length // 2, length - 1)
    )
    return (
        _shift_mix(
            (first + (middle << 8)) * K2 ^ (length.astype(np.uint64) + (last << 2)) * K0
        )
        * K2
    )


def _hash_up_to_7(words, start, length):
    head, tail = (words[start + offset] & 0xFFFFFFFF for offset in (0, length - 4))
    return _combine(
        length.astype(np.uint64) + (head << 3), tail, _length_factor(length)
    )


def _hash_up_to_16(words, start, length):
    mul = _length_factor(length)
    head = words[start] + K2
    tail = words[start + length - 8]
    return _combine(
        _rotate_right(tail, 37) * mul + head,
        (_rotate_right(head, 25) + tail) * mul,
        mul,
    )


def _mix_four(a, b, c, d, salt, mul):
    mixed = _rotate_right(a + b, 43) + _rotate_right(c, 30) + d
    return mixed, _combine(mixed, a + _rotate_right(b + salt, 18) + c, mul)


def _hash_up_to_32(words, start, length):
    mul, end = _length_factor(length), start + length
    tail = words[end - 8] * mul, words[end - 16] * K2
    return _mix_four(words[start] * K1, words[start + 8], *tail, K2, mul)[1]


def _hash_up_to_64(words, start, length):
    mul, end = _length_factor(length), start + length
    head = words[start] * K2
    tail = (words[end - 8] * mul, words[end - 16] * K2)
    mixed, outer = _mix_four(head, words[start + 8], *tail, K2, mul)
    inner = (mixed + words[end - 32]) * mul, (outer + words[end - 24]) * mul
    return _mix_four(words[start + 16] * mul, words[start + 24], *inner, head, mul)[1]


def _mix_half_block(words, offset, a, b):
    a = a + words[offset]
    total = a + words[offset + 8] + words[offset + 16]
    last = words[offset + 24]
    return total + last, _rotate_right(b + a + last, 21) + _rotate_right(total, 44) + a


def _mix_block(words, offset, state, mul, weight):
    x, y, z, v0, v1, w0, w1 = state
    x = (_rotate_right(x + y + v0 + words[offset + 8], 37) * mul) ^ (w1 * weight)
    y = (
        _rotate_right(y + v1 + words[offset + 48], 42) * mul
        + v0 * weight
        + words[offset + 40]
    )
    z = _rotate_right(z + w0, 33) * mul
    v = _mix_half_block(words, offset, v1 * mul, x + w0)
    w = _mix_half_block(words, offset + 32, z + w1, y + words[offset + 16])
    return z, y, x, *v, *w


def _hash_blocks(words, start, length):
    seed = np.full(len(start), SEED, np.uint64)
    state = np.zeros((7, len(start)), np.uint64)
    state[0] = seed * K2 + words[start]
    state[1] = seed * K1 + 113
    state[2] = _shift_mix(state[1] * K2 + 113) * K2

    num_blocks, remainder = np.divmod(length - 1, 64)
    for block in range(num_blocks.max()):
        mask = num_blocks > block
        state[:, mask] = _mix_block(
            words, start[mask] + 64 * block, state[:, mask], K1, 1
        )

    x, y, z, v0, v1, w0, w1 = state
    mul = K1 + ((z & 0xFF) << 1)
    w0 = w0 + remainder.astype(np.uint64)
    tail_state = x, y, z, v0 + w0, v1, v0 + 2 * w0, w1
    x, y, z, v0, v1, w0, w1 = _mix_block(words, start + length - 64, tail_state, mul, 9)
    low = _combine(v0, w0, mul)
    high = _combine(v1, w1, mul)
    return _combine(low + _shift_mix(y) * K0 + z, high + x, mul)


_LENGTH_CLASSES = (
    (1, 3, _hash_up_to_3),
    (4, 7, _hash_up_to_7),
    (8, 16, _hash_up_to_16),
    (17, 32, _hash_up_to_32),
    (33, 64, _hash_up_to_64),
    (65, np.inf, _hash_blocks),
)
