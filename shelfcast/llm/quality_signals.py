"""Text quality signals: votes from heuristic labelling functions, and hashed features."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np

from shelfcast.llm.label_model import ABSTAIN, BAD, GOOD
from shelfcast.llm.words import (
    STOP_WORDS,
    Vocabulary,
    WordSplitter,
    code_points,
    mix64,
    shingle_hashes,
)

FEATURE_BUCKETS = 1 << 13

_KINDS = (
    _SPACE,
    _NEWLINE,
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _PUNCTUATION,
    _EXCLAMATION,
    _SYMBOL,
) = range(8)


class Labeller(NamedTuple):
    """A labelling function that applies thresholds to one metric.

    Votes ``GOOD`` at or below ``good_to`` and ``BAD`` at or above ``bad_from``. Abstains between the two, or when
    the text has fewer than ``min_words`` words.
    """

    measure: str
    good_to: float
    bad_from: float
    min_words: int

    def vote(self, value: float, n_words: int) -> int:
        if n_words < self.min_words:
            return ABSTAIN
        return (
            BAD
            if value >= self.bad_from
            else GOOD if value <= self.good_to else ABSTAIN
        )


# Several labelling functions cover each quality issue, because accuracies are estimated from their agreement.
LABELLERS = (
    Labeller("symbols_per_word", 0.05, 0.3, 3),
    Labeller("symbol_share", 0.01, 0.05, 3),
    Labeller("marks_per_word", 0.4, 0.85, 8),
    Labeller("non_letter_share", 0.12, 0.25, 20),
    Labeller("capital_share", 0.15, 0.5, 5),
    Labeller("exclamations_per_word", 0.05, 0.4, 5),
    Labeller("content_word_share", 0.85, 0.95, 30),
    Labeller("doubled_word_share", 0.08, 0.25, 8),
    Labeller("recent_word_share", 0.25, 0.42, 12),
    Labeller("repeated_phrase_share", 0.15, 0.5, 20),
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character == "!":
        return _EXCLAMATION
    return (
        _PUNCTUATION
        if category[0] == "P" and character not in "#%&*@\\_{}•"
        else _SYMBOL
    )


def _repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the distance from each hash to its previous occurrence, or 0 for a first occurrence."""
    order = np.argsort(
        hashes >> np.uint64(32) << np.uint64(32)
        | np.arange(len(hashes), dtype=np.uint64)
    )
    distances = np.zeros(len(hashes), np.int64)
    distances[order[1:]] = (order[1:] - order[:-1]) * (
        hashes[order[1:]] == hashes[order[:-1]]
    )
    return distances


class TextProfile(NamedTuple):
    """A text's character classes, word hashes, stop word count, and repeat distances for words and word trigrams."""

    kinds: np.ndarray
    words: np.ndarray
    n_stop_words: int
    word_distances: np.ndarray
    phrase_distances: np.ndarray

    def measures(self) -> dict[str, float]:
        """Compute the metrics used by the labelling functions. Higher values indicate lower quality."""
        counts = np.bincount(self.kinds, minlength=len(_KINDS)).tolist()
        n_words = max(len(self.words), 1)
        n_visible = max(sum(counts[_LETTER:]), 1)
        n_letters = counts[_LETTER] + counts[_CAPITAL]
        return {
            "symbols_per_word": counts[_SYMBOL] / n_words,
            "symbol_share": counts[_SYMBOL] / n_visible,
            "marks_per_word": sum(counts[_PUNCTUATION:]) / n_words,
            "non_letter_share": 1 - n_letters / n_visible,
            "capital_share": counts[_CAPITAL] / max(n_letters, 1),
            "exclamations_per_word": counts[_EXCLAMATION] / n_words,
            "content_word_share": 1 - self.n_stop_words / n_words,
            "doubled_word_share": np.count_nonzero(self.word_distances == 1) / n_words,
            "recent_word_share": np.count_nonzero(
                (self.word_distances > 0) & (self.word_distances <= 8)
            )
            / n_words,
            "repeated_phrase_share": np.count_nonzero(self.phrase_distances) / n_words,
        }

    def votes(self) -> list[int]:
        """Return one vote per labelling function in ``LABELLERS``."""
        metrics = self.measures()
        return [
            labeller.vote(metrics[labeller.measure], len(self.words))
            for labeller in LABELLERS
        ]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hash buckets and feature values for words, character class trigrams and repeat distances.

        Values are square roots of relative frequencies, so each feature group has unit L2 norm regardless of
        text length.
        """
        class_trigrams = (
            self.kinds[:-2].astype(np.intp) << 6
            | self.kinds[1:-1] << 3
            | self.kinds[2:]
        )
        word_buckets = (self.words % np.uint64(FEATURE_BUCKETS)).astype(np.intp)
        groups = (
            word_buckets,
            class_trigrams,
            np.frexp(self.word_distances)[1],
            np.frexp(self.phrase_distances)[1],
        )
        feature_ids, frequencies = [], []
        for group_id, group in enumerate(groups, start=1):
            counts = np.bincount(group)
            present = np.flatnonzero(counts > 0)
            feature_ids.append(present + (group_id << 32))
            frequencies.append(counts[present] / max(len(group), 1))
        buckets = mix64(np.concatenate(feature_ids).astype(np.uint64)) % np.uint64(
            FEATURE_BUCKETS
        )
        return buckets.astype(np.int16), np.sqrt(
            np.concatenate(frequencies), dtype=np.float32
        )


class TextProfiler:
    """Builds a ``TextProfile`` from a text."""

    def __init__(self):
        self._split = WordSplitter()
        self._stop_words = Vocabulary(self._split(" ".join(STOP_WORDS)).hashes)
        self._kinds = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
        self._kinds[:0x10000] = list(map(_classify_character, map(chr, range(0x10000))))

    def __call__(self, text: str) -> TextProfile:
        words = self._split(text).hashes
        return TextProfile(
            self._kinds.take(code_points(f" {text} ")),
            words,
            len(self._stop_words.find(words)[0]),
            _repeat_distances(words),
            _repeat_distances(shingle_hashes(words, 3)),
        )
