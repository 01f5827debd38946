"""SetSketch (Ertl, 2021): a compact, mergeable sketch for estimating set similarity.

Each element generates an exponentially distributed value per register. A register keeps the minimum,
quantized to a power of `BASE`. The probability that two sets have the same register value is at
least their Jaccard similarity, and the element-wise maximum of two sketches is that of the union.
"""

import math

import numpy as np

from epiloom.llm.words import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")

# With these parameters, 16-bit registers cover cardinalities from 1 to 10**18.
BASE = 1.001
RATE = 20.0


def sketch(offsets: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Compute registers for each hash set `elements[offsets[s]:offsets[s + 1]]`; zeros if empty.

    Each element generates ascending values with exponential spacings, each assigned to a random
    register. Values are drawn only up to a bound that is expected to fill all registers for a set
    of that size, and the bound is raised for sets that still have empty registers.
    """
    sizes = np.diff(offsets)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    min_values = np.full((len(sizes), NUM_REGISTERS), np.inf)
    bound_step = NUM_REGISTERS / np.maximum(sizes, 1)
    upper_bound = bound_step * math.log(NUM_REGISTERS)
    rng_state = elements + GOLDEN_GAMMA
    values, register_ids = _draw_exponential_and_register(rng_state)
    while len(set_ids):
        upper_bound += bound_step
        active = np.flatnonzero(values < upper_bound[set_ids])
        while len(active):
            active_set_ids = set_ids[active]
            np.minimum.at(
                min_values.ravel(),
                active_set_ids * NUM_REGISTERS + register_ids[active],
                values[active],
            )
            rng_state[active] += GOLDEN_GAMMA
            spacing, register_ids[active] = _draw_exponential_and_register(
                rng_state[active]
            )
            values[active] += spacing
            active = active[values[active] < upper_bound[active_set_ids]]
        unfilled = np.isinf(min_values.max(axis=1))[set_ids]
        set_ids, rng_state, values, register_ids = (
            arr[unfilled] for arr in (set_ids, rng_state, values, register_ids)
        )
    levels = np.floor(1 - np.log(min_values / (NUM_REGISTERS * RATE)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def choose_band_width(threshold: float, false_negative_rate: float) -> int:
    """Return the most registers per LSH band that satisfy `false_negative_rate` at `threshold`."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_REGISTERS // w) <= false_negative_rate
        ),
        default=1,
    )


class JointLikelihood:
    """Joint likelihood of pairs of sketches as a function of their Jaccard similarity.

    Counts how many registers are greater, smaller and equal. Combined with the set cardinalities,
    this gives a more accurate estimate than the fraction of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._ahead = np.count_nonzero(left > right, axis=-1)
        self._behind = np.count_nonzero(left < right, axis=-1)
        self._share = left_sizes / (left_sizes + right_sizes)
        self._ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's Jaccard similarity.

        Because `BASE` is close to 1, the maximum is at the root of a quadratic equation.
        """
        share_product = self._share * (1 - self._share)
        left_term = self._share**2 * (NUM_REGISTERS - self._ahead)
        right_term = (1 - self._share) ** 2 * (NUM_REGISTERS - self._behind)
        sqrt_discriminant = np.sqrt(
            (left_term - right_term) ** 2
            + 4 * self._ahead * self._behind * share_product**2
        )
        return (left_term + right_term - sqrt_discriminant) / (
            2 * NUM_REGISTERS * share_product
        )

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Flag pairs that may meet `threshold`, missing about `false_negative_rate` of matches."""
        estimate = self.estimate()
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(threshold, self._ceiling)
        )
        is_plausible = threshold_log_likelihood - self._log_likelihood(
            estimate
        ) >= math.log(false_negative_rate)
        return (self._ceiling >= threshold) & ((estimate >= threshold) | is_plausible)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        p_greater = _greater_register_probability(
            self._share - (1 - self._share) * similarity
        )
        p_less = _greater_register_probability(
            1 - self._share - self._share * similarity
        )
        num_equal = NUM_REGISTERS - self._ahead - self._behind
        terms = (
            (self._ahead, p_greater),
            (self._behind, p_less),
            (num_equal, 1 - p_greater - p_less),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in terms)


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union unique to that set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)


def _draw_exponential_and_register(
    rng_state: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a standard exponential value and a register index from each RNG state."""
    bits = mix64(rng_state)
    uniform = ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52
    return -np.log(uniform), (bits % NUM_REGISTERS).view(np.int64)
