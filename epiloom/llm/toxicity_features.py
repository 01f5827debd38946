"""Dense features for toxicity scoring, vectorized over batches of texts."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from epiloom.llm.words import find_byte_runs, text_bytes

# Common English insults and obscenities. Corpus-specific abusive terms are learned from labels.
INSULTS = """
asshole bastard bitch bullshit clown crap creep cretin damn dick disgusting dumb dumbass fool freak
fuck fucking garbage hate idiot idiotic idiots imbecile jerk loser losers moron morons pathetic
prick scum scumbag shit slut stupid trash ugly useless vile whore worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself yourselves u ur du dich dir dein deine euch tu toi vous ton votre tú usted
ustedes
""".split()

# Leetspeak characters used to obfuscate words, and the letters they replace.
DISGUISES, DISGUISED = "013457@$", "oieastas"

# Prefix lengths in bytes. Words are looked up in full and by prefix to match inflected forms.
STEM_BYTES = (5, 7)
PROXIMITY_WINDOW_WORDS = 5

_LEXICONS = ("insult", "word", *(f"stem{size}" for size in STEM_BYTES), "any")
FEATURES = [
    *(
        f"{lexicon}_{measure}"
        for lexicon in _LEXICONS
        for measure in ("density", "peak")
    ),
    *("abusive_words", "second_person_density", "aimed_density", "aimed_share"),
    *("disguised_density", "disguised_abuse_density", "stretched_rate"),
    *("capital_rate", "exclamation_rate", "punctuation_rate", "words"),
]


class Lexicon(NamedTuple):
    """Word and stem hashes with their toxicity weights."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Return the weight of each hash, or 0 if it is not in the lexicon."""
        return np.append(self.weights, 0.0)[pd.Index(self.terms).get_indexer(hashes)]


class TokenizedBatch:
    """A batch of texts tokenized into words, with case and leetspeak normalized."""

    def __init__(self, texts: pa.Array):
        self._offsets, self._raw = text_bytes(texts)
        offsets, lowered = text_bytes(pc.utf8_lower(texts))
        translation_table = np.frombuffer(
            bytes.maketrans(DISGUISES.encode(), DISGUISED.encode()), "u1"
        )
        normalized = translation_table[lowered]
        is_letter = (normalized >= ord("a")) & (normalized <= ord("z")) | (
            normalized >= 0x80
        )
        words = find_byte_runs(is_letter, offsets, normalized)
        substitutions = np.searchsorted(
            words.ends, np.flatnonzero(normalized != lowered), "right"
        )
        substitutions = np.bincount(substitutions, minlength=len(words.ends))
        self._disguised = (substitutions > 0) & (
            words.ends - words.starts - substitutions >= 2
        )
        self._first = words.first
        self.text_of = np.repeat(np.arange(len(texts)), words.counts)
        stems = (
            words._replace(ends=np.minimum(words.ends, words.starts + size)).hashes(
                seed=size
            )
            for size in STEM_BYTES
        )
        self.terms = [hashes.view(np.int64) for hashes in (words.hashes(), *stems)]

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return a feature matrix with one row per text and the columns in `FEATURES`."""
        word_counts = np.diff(self._first)
        # The smoothing constant keeps a single word from dominating a very short text.
        length_norm = 1 / (word_counts + 10)
        word_scores = [self._among(INSULTS), *map(lexicon.weigh, self.terms)]
        max_weight = lexicon.weights.max(initial=1)
        word_scores.append(
            np.maximum.reduce([word_scores[0] * max_weight, *word_scores])
        )
        is_abusive = word_scores[-1] > 0
        is_second_person = self._among(SECOND_PERSON)
        n_abusive = self._total(is_abusive)
        n_targeted = self._total(is_abusive & self._near(is_second_person))

        raw = self._raw
        is_uppercase = (raw >= ord("A")) & (raw <= ord("Z"))
        is_punctuation = np.array([chr(byte) in "!?*#%&$@.,;:" for byte in range(256)])[
            raw
        ]
        is_elongated = np.zeros(len(raw) + 2, bool)
        is_elongated[2:-2] = (
            (raw[2:] == raw[1:-1]) & (raw[2:] == raw[:-2]) & (raw[2:] >= ord("A"))
        )
        is_elongated[self._offsets] = is_elongated[self._offsets + 1] = False
        return np.column_stack(
            [
                *(
                    stat
                    for scores in word_scores
                    for stat in (self._total(scores) * length_norm, self._peak(scores))
                ),
                *(
                    n_abusive,
                    self._total(is_second_person) * length_norm,
                    n_targeted * length_norm,
                    n_targeted / (n_abusive + 1),
                ),
                self._total(self._disguised) * length_norm,
                self._total(self._disguised & is_abusive) * length_norm,
                *map(
                    self._rate,
                    (is_elongated[:-2], is_uppercase, raw == ord("!"), is_punctuation),
                ),
                word_counts,
            ]
        )

    def _among(self, vocabulary: list[str]) -> np.ndarray:
        vocabulary_hashes = TokenizedBatch(pa.array(vocabulary)).terms[0]
        return pd.Index(self.terms[0]).isin(vocabulary_hashes)

    def _near(self, word_mask: np.ndarray) -> np.ndarray:
        """Flag words within `PROXIMITY_WINDOW_WORDS` of a word in `word_mask`, in the same text."""
        is_near = np.zeros(len(word_mask), bool)
        indices = np.flatnonzero(word_mask)
        text_indices = self.text_of[indices]
        for shift in range(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1):
            is_near[
                np.clip(
                    indices + shift,
                    self._first[text_indices],
                    self._first[text_indices + 1] - 1,
                )
            ] = True
        return is_near

    def _total(self, values: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(values)
        return np.bincount(self.text_of[indices], values[indices], len(self._first) - 1)

    def _peak(self, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self._first) - 1)
        indices = np.flatnonzero(values)
        np.maximum.at(max_values, self.text_of[indices], values[indices])
        return max_values

    def _rate(self, byte_mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(byte_mask), self._offsets))
        return counts / np.maximum(np.diff(self._offsets), 1)
