"""Vectorized word splitting and word and n-gram hashing for batches of texts, using NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epiloom.llm.tasks import (
    expand_group_indices,
    get_offsets_and_values,
    counts_to_offsets,
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """Word spans: word i is `data[starts[i]:ends[i]]`, and text t has words `first[t]:first[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Hash each word to 64 bits, in 8-byte blocks. Different seeds give independent hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        key = mix64(np.array([seed], np.uint64) * GOLDEN_GAMMA)
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ key
        )

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_idx] - 1) // 8
        group_idx, block_idx = expand_group_indices(tail_block_counts)
        word_idx = long_word_idx[group_idx]
        offsets = 8 * (block_idx + 1)
        tails = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tails = mix64(tails ^ mix64(offsets.view(np.uint64) + key))
        hashes[long_word_idx] += np.add.reduceat(
            tails, counts_to_offsets(tail_block_counts)[:-1]
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' offsets and concatenated UTF-8 bytes, treating nulls as empty strings."""
    return get_offsets_and_values(texts.fill_null(""), np.uint8)


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    offsets, data = text_bytes(texts)
    return find_byte_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets, data
    )


def find_byte_runs(mask: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> Words:
    """Return the maximal runs of bytes selected by `mask`, split at text boundaries."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, doubling the window until it reaches that size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
