"""Near-duplicate similarity settings, batch shingling and exact Jaccard similarity checks."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiloom.llm.tasks import expand_group_indices
from epiloom.llm.words import mix64, split_words, window_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word shingle sets is at least `threshold`.

    `miss` bounds the false negative rate of each sketch-based step for a pair exactly at the
    threshold. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss < 1
        ):
            raise ValueError(
                "a shingle needs a word; threshold and miss must be shares above 0"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than `shingle_words` yields one shingle of all its words, if it has any.
        """
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
        offsets = words.first + np.arange(len(words.first)) * (width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        text_indices, word_positions = expand_group_indices(words.counts)
        padded[offsets[text_indices] + word_positions] = words.hashes()
        hashes = mix64(window_hashes(padded, width))
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        return [
            _deduplicate_hashes(hashes[start : start + count])
            for start, count in zip(offsets, counts)
        ]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the threshold, using exact integer arithmetic."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size > 0
            and intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
