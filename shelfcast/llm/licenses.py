"""Detect license notices with an exact containment join between text blocks and notice templates.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). The first scan
counts the blocks containing each template word, to rank words by ascending frequency. The second scan performs a
map-side join, so no text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from shelfcast.llm.batches import map_rows, whole_text, with_struct_fields
from shelfcast.llm.license_notices import PHRASES, TEMPLATES
from shelfcast.llm.words import Vocabulary, Words, WordSplitter

MIN_CONTAINMENT = 0.9

# A line break after the end of a sentence, or an empty line. A sentence wrapped over lines stays in one block.
_BLOCK_END = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)")
_LICENSE_SCHEMA = (
    "n_words long, phrases array<struct<label: string, word: long>>, "
    "notices array<struct<label: string, start: long, end: long, containment: double>>"
)

LabelledTexts = Sequence[tuple[str, str]]


class ContainmentIndex:
    """Prefix index that finds all templates with at least a ``threshold`` fraction of their tokens in a block.

    Templates and blocks are sorted lists of distinct token ids, where rarer tokens have smaller ids.
    """

    def __init__(self, templates: Sequence[Sequence[int]], threshold: float):
        self._templates = [frozenset(tokens) for tokens in templates]
        self._needed = [
            math.ceil(round(threshold * len(tokens), 9)) for tokens in templates
        ]
        self._prefixes = defaultdict(list)
        for template_id, (tokens, min_overlap) in enumerate(
            zip(templates, self._needed)
        ):
            for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
                self._prefixes[token].append((template_id, len(tokens) - position))

    @property
    def prefix_tokens(self) -> list[int]:
        """Tokens in the template prefixes. A block must contain at least one to match any template."""
        return list(self._prefixes)

    def matches(self, block: Sequence[int]) -> dict[int, frozenset[int]]:
        """Map the index of each matching template to the tokens it shares with the block."""
        overlaps, seen = {}, set()
        for position, token in enumerate(block):
            for template_id, template_remaining in self._prefixes.get(token, ()):
                min_overlap = self._needed[template_id]
                if template_id in seen or len(block) < min_overlap:
                    continue
                seen.add(template_id)
                # Positional filter: this is the first shared token, so only later tokens can add to the overlap.
                if min(template_remaining, len(block) - position) >= min_overlap:
                    overlap = self._templates[template_id].intersection(
                        block[position:]
                    )
                    if len(overlap) >= min_overlap:
                        overlaps[template_id] = overlap
        return overlaps


class _Blocks(NamedTuple):
    """Block boundary offsets and distinct (block, template token) pairs for one text."""

    bounds: np.ndarray
    blocks: np.ndarray
    tokens: np.ndarray


def _split_blocks(text: str, words: Words, vocabulary: Vocabulary) -> _Blocks:
    bounds = np.array(
        [0, *(match.end() for match in _BLOCK_END.finditer(text)), len(text)]
    )
    in_vocabulary, tokens = vocabulary.find(words.hashes)
    blocks = np.searchsorted(bounds, words.starts[in_vocabulary], side="right") - 1
    pairs = np.unique(blocks << 32 | tokens)
    return _Blocks(bounds, pairs >> 32, pairs & 0xFFFFFFFF)


def _make_token_counter(
    vocabulary: Vocabulary,
) -> Callable[[str], list[tuple[int, int]]]:
    splitter = WordSplitter(ascii_only=True)

    def count_blocks_per_token(text: str) -> list[tuple[int, int]]:
        counts = np.bincount(_split_blocks(text, splitter(text), vocabulary).tokens)
        tokens = np.flatnonzero(counts)
        return list(zip(tokens.tolist(), counts[tokens].tolist()))

    return count_blocks_per_token


def rarity_ranks(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Rank each template word by the number of corpus blocks containing it, starting at 0 for the rarest."""
    counts = map_rows(
        partial(_make_token_counter, vocabulary),
        "array<struct<token: int, blocks: long>>",
        whole_text(),
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    for token, n_blocks in (
        docs.select(inline(counts)).groupBy("token").sum("blocks").collect()
    ):
        frequencies[token] = n_blocks
    return np.argsort(np.argsort(frequencies, kind="stable"))


class _LicenseScanner:
    def __init__(
        self,
        templates: LabelledTexts,
        vocabulary: Vocabulary,
        ranks: np.ndarray,
        threshold: float,
    ):
        self._split = WordSplitter(ascii_only=True)
        self._vocabulary = vocabulary
        self._ranks = ranks
        self._phrases = [
            (label, self._split(phrase).hashes) for label, phrase in PHRASES
        ]
        self._labels = [label for label, _ in templates]
        template_ranks = (
            ranks[vocabulary.find(self._split(text).hashes)[1]] for _, text in templates
        )
        self._templates = [np.unique(tokens).tolist() for tokens in template_ranks]
        self._index = ContainmentIndex(self._templates, threshold)
        self._in_prefix = np.isin(ranks, self._index.prefix_tokens)

    def __call__(self, text: str) -> tuple:
        words = self._split(text)
        return (
            len(words.hashes),
            list(self._find_phrases(words.hashes)),
            list(self._find_notices(text, words)),
        )

    def _find_phrases(self, word_hashes: np.ndarray) -> Iterator[tuple[str, int]]:
        for label, phrase in self._phrases:
            for start in np.flatnonzero(word_hashes == phrase[0]).tolist():
                if np.array_equal(word_hashes[start : start + len(phrase)], phrase):
                    yield label, start

    def _find_notices(
        self, text: str, words: Words
    ) -> Iterator[tuple[str, int, int, float]]:
        bounds, blocks, tokens = _split_blocks(text, words, self._vocabulary)
        for block in np.unique(blocks[self._in_prefix[tokens]]).tolist():
            start, end = np.searchsorted(blocks, [block, block + 1])
            overlaps = self._index.matches(
                sorted(self._ranks[tokens[start:end]].tolist())
            )
            for template_id, overlap in sorted(overlaps.items()):
                if not any(overlap < other for other in overlaps.values()):
                    containment = len(overlap) / len(self._templates[template_id])
                    yield self._labels[template_id], int(bounds[block]), int(
                        bounds[block + 1]
                    ), containment


def with_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add ``n_words`` and the detected license ``phrases`` and ``notices``. Both arrays are empty for null text.

    A phrase has a ``label`` and the index of its first ``word``. A notice is a block of text, from code point
    ``start`` to ``end``, whose ``containment`` of a template's distinct words is at least ``threshold``. If a block's
    overlap with one template is a strict subset of its overlap with another, only the more specific one is reported.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    vocabulary = Vocabulary(
        WordSplitter(ascii_only=True)(" ".join(text for _, text in templates)).hashes
    )
    scanner_factory = partial(
        _LicenseScanner,
        templates,
        vocabulary,
        rarity_ranks(docs, vocabulary),
        threshold,
    )
    return with_struct_fields(
        docs, map_rows(scanner_factory, _LICENSE_SCHEMA, whole_text()), _LICENSE_SCHEMA
    )
