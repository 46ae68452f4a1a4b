"""Vectorised tokenisation of text into 64-bit word hashes, without creating a Python object per word."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_BASIC_PLANE = 0x10000

# Kana and Chinese characters, which are written without spaces.
_UNSPACED_FROM, _UNSPACED_TO = 0x3040, 0xA000

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the their they this to
    was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nach nicht sich sie sind und
    von wie wird zu
    au avec ce dans de du elle en est et il je la le les mais ne nous par pas plus pour que qui se son sur un une
    vous à
    al como con del el ha las lo los más no o para pero por si su sus una y
    """.split())


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(
    word_hashes: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash every shingle of ``length`` consecutive words, or only those beginning at ``starts``."""
    selection = (
        slice(max(len(word_hashes) - length + 1, 0)) if starts is None else starts
    )
    hashes = word_hashes[selection].copy()
    for offset in range(1, length):
        hashes *= np.uint64(_MULTIPLIER)
        hashes += word_hashes[offset:][selection]
    return mix64(hashes)


class Words(NamedTuple):
    """A tokenised text: word hashes with their start and end offsets in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class JoinedWords(NamedTuple):
    """Concatenated word hashes of several texts. Text n spans ``hashes[bounds[n]:bounds[n + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def whole_runs(self, length: int) -> np.ndarray:
        """Return a mask of the ``length``-word shingles that do not cross a text boundary."""
        text_ids = np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )
        end_text_ids = text_ids[length - 1 :]
        return text_ids[: len(end_text_ids)] == end_text_ids


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _offsets(texts: Sequence[str]) -> list[int]:
    """Return each text's start offset in the space-joined string, plus the offset where the next would start."""
    return list(accumulate((len(text) + 1 for text in texts), initial=0))


@cache
def _case_folding_table(ascii_only: bool) -> np.ndarray:
    """Build a lookup table from code point to lower case, with 0 for separators. Shared by tasks in a process."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = list(map(chr, range(128 if ascii_only else _BASIC_PLANE)))
    table[: len(chars)] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0 for c in chars
    ]
    return table


class WordSplitter:
    """Tokenises text into lower-cased alphanumeric words. Each kana or Chinese character counts as one word.

    With ``ascii_only``, only A-Z are lower-cased and only ASCII characters act as separators.
    """

    def __init__(self, ascii_only: bool = False):
        self._ascii_only = ascii_only
        self._folded = _case_folding_table(ascii_only)
        self._rising = self._falling = np.zeros(0, np.uint64)

    def __call__(self, text: str) -> Words:
        folded = self._folded.take(code_points(f" {text} "))
        if len(folded) > len(self._rising):
            self._rising = _powers(_MULTIPLIER, len(folded))
            self._falling = _powers(pow(_MULTIPLIER, -1, 2**64), len(folded))
        starts, ends = self._bounds(folded)
        prefix_sums = np.cumsum(folded * self._rising[: len(folded)])
        return Words(
            mix64((prefix_sums[ends] - prefix_sums[starts]) * self._falling[starts]),
            starts,
            ends,
        )

    def each(self, texts: Sequence[str]) -> Iterator[Words]:
        """Yield the words of each text in a batch. For short texts this is much faster than one call per text."""
        words = self(" ".join(texts))
        offsets = _offsets(texts)
        for offset, (start, end) in zip(
            offsets, pairwise(np.searchsorted(words.starts, offsets).tolist())
        ):
            yield Words(
                words.hashes[start:end],
                words.starts[start:end] - offset,
                words.ends[start:end] - offset,
            )

    def joined(self, texts: Sequence[str]) -> JoinedWords:
        """Return the word hashes of all texts in a single array for batch processing."""
        words = self(" ".join(texts))
        return JoinedWords(words.hashes, np.searchsorted(words.starts, _offsets(texts)))

    def _bounds(self, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        in_word = folded != 0
        if self._ascii_only or folded.max() < _UNSPACED_FROM:
            boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
            return boundaries[::2], boundaries[1::2]
        in_spaced_word = in_word & (
            (folded < _UNSPACED_FROM) | (folded >= _UNSPACED_TO)
        )
        is_boundary = ~(in_spaced_word[1:] & in_spaced_word[:-1])
        return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
            is_boundary & in_word[:-1]
        )


class Vocabulary:
    """A fixed set of word hashes, indexed in ascending order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the in-vocabulary ``word_hashes`` and their positions in the vocabulary."""
        positions = np.searchsorted(self.hashes[:-1], word_hashes)
        matches = (
            np.flatnonzero(self.hashes[positions] == word_hashes)
            if len(self)
            else positions[:0]
        )
        return matches, positions[matches]
