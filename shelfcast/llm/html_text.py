"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block by length, link density and stop-word density. The second resolves ambiguous
blocks from their nearest classified neighbours, as in Pomikálek, "Removing Boilerplate and Duplicate Content from Web
Corpora" (2011). Where available, semantic markup is used to exclude menus and comments and to locate the article.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from shelfcast.llm.batches import map_rows, whole_text
from shelfcast.llm.html_blocks import Block, Page, Role
from shelfcast.llm.words import STOP_WORDS

# Headings that start non-article content, such as comments or related posts.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)(?: \(\d+\)|:)?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds: lengths in characters, and densities as fractions of a block's characters or words."""

    short_chars: int = 70
    long_chars: int = 150
    some_links: float = 0.25
    mostly_links: float = 0.5
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    """First-pass classification of a block. ``LIKELY`` and ``SHORT`` are resolved in the second pass."""

    GOOD = auto()
    LIKELY = auto()
    SHORT = auto()
    NOT_PROSE = auto()
    BAD = auto()


def classify_block(block: Block, rules: BlockThresholds) -> Label:
    """Classify a block without considering its neighbours."""
    link_density = block.link_chars / len(block.text)
    if link_density > rules.mostly_links and block.tag != "h1":
        return Label.BAD
    if block.is_heading:
        return Label.LIKELY
    if len(block.text) < rules.short_chars:
        return Label.SHORT if link_density <= rules.some_links else Label.NOT_PROSE
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density < rules.few_stop_words:
        return Label.NOT_PROSE
    is_confident = (
        stop_density >= rules.many_stop_words and link_density <= rules.some_links
    )
    return (
        Label.GOOD
        if is_confident and len(block.text) >= rules.long_chars
        else Label.LIKELY
    )


def select_blocks_by_context(
    labels: Sequence[Label], within_article: bool
) -> list[bool]:
    """Return a mask of the blocks to keep, based on their neighbours.

    A ``LIKELY`` block needs one good neighbour, and a ``SHORT`` block needs retained prose on both sides. With
    ``within_article``, the article boundaries count as good and one good neighbour is enough, including for
    non-prose blocks such as lists, tables and code.
    """

    def get_neighbour_flags(
        flags: Sequence[bool | None],
    ) -> Iterable[tuple[bool, bool]]:
        def forward_fill(values: Iterable[bool | None]) -> list[bool]:
            return list(
                accumulate(
                    values,
                    lambda acc, x: acc if x is None else x,
                    initial=within_article,
                )
            )[1:]

        return zip(forward_fill(flags), reversed(forward_fill(reversed(flags))))

    label_flags = {
        Label.GOOD: True,
        Label.BAD: False,
        Label.NOT_PROSE: None if within_article else False,
    }
    near_good = [
        before or after
        for before, after in get_neighbour_flags(
            [label_flags.get(label) for label in labels]
        )
    ]
    if within_article:
        return near_good
    flags = [
        None if label is Label.SHORT else keep for label, keep in zip(labels, near_good)
    ]
    return [before and after for before, after in get_neighbour_flags(flags)]


class _Layout:
    """Locates the article and boilerplate from markup. Elements are weighted by their share of non-link text."""

    def __init__(self, page: Page):
        self._page = page
        self._weigh([False] * len(page.blocks))
        self.is_boilerplate = self._boilerplate()
        self._weigh(self.is_boilerplate)

    def article(self) -> list[int]:
        """Return the indices of the article's blocks, or an empty list if the markup does not identify an article.

        Article or main elements qualify if they contain at least a quarter of the text, or the headline and another
        block. Otherwise, fall back to the smallest element with both the headline and a quarter of the text.
        """
        regions = self._page.regions
        for role in (Role.ARTICLE, Role.MAIN):
            spans = [region.blocks for region in regions if region.role is role]
            has_headline = any(
                len(blocks) > 1 and self._has_headline(blocks) for blocks in spans
            )
            if has_headline or sum(map(self._share, spans)) >= 0.25:
                return self._usable(spans)
        candidates = (
            r.blocks
            for r in regions
            if self._has_headline(r.blocks) and self._share(r.blocks) >= 0.25
        )
        return self._usable([min(candidates, key=len, default=range(0))])

    def _boilerplate(self) -> list[bool]:
        """Flag blocks in boilerplate elements, in headers (except the headline), or under a heading like "Comments".

        An element with the headline and most of the text is treated as a page wrapper, even if marked as boilerplate.
        """
        blocks = self._page.blocks
        regions = self._page.regions
        spans = (region.blocks for region in regions if region.role is Role.BOILERPLATE)
        excluded = [
            span
            for span in spans
            if not (self._has_headline(span) and self._share(span) > 0.8)
        ]
        headings = (
            i
            for i, block in enumerate(blocks)
            if block.is_heading and _COMMENTS_HEADING.fullmatch(block.text)
        )
        if comments_start := next(
            (i for i in headings if self._has_headline(range(i))), None
        ):
            ends = (
                r.blocks.stop
                for r in regions
                if comments_start in r.blocks and len(r.blocks) > 1
            )
            excluded.append(range(comments_start, min(ends, default=len(blocks))))
        header_mask = self._within(
            region.blocks for region in regions if region.role is Role.HEADER
        )
        return [
            drop or (in_header and b.tag != "h1")
            for b, drop, in_header in zip(blocks, self._within(excluded), header_mask)
        ]

    def _weigh(self, exclude_mask: list[bool]) -> None:
        included = [
            None if drop else block
            for block, drop in zip(self._page.blocks, exclude_mask)
        ]
        self._text_before = [
            0,
            *accumulate(
                len(block.text) - block.link_chars if block else 0 for block in included
            ),
        ]
        self._headlines_before = [
            0,
            *accumulate(bool(block and block.tag == "h1") for block in included),
        ]

    def _share(self, blocks: range) -> float:
        return (self._text_before[blocks.stop] - self._text_before[blocks.start]) / max(
            self._text_before[-1], 1
        )

    def _has_headline(self, blocks: range) -> bool:
        return (
            self._headlines_before[blocks.stop] > self._headlines_before[blocks.start]
        )

    def _within(self, ranges: Iterable[range]) -> list[bool]:
        deltas = [0] * (len(self._page.blocks) + 1)
        for blocks in ranges:
            deltas[blocks.start] += 1
            deltas[blocks.stop] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _usable(self, ranges: list[range]) -> list[int]:
        return [
            i
            for i, in_range in enumerate(self._within(ranges))
            if in_range and not self.is_boilerplate[i]
        ]


def main_text(source: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """Extract the article text from an HTML page, joining its blocks in order with single spaces."""
    page = Page(source)
    layout = _Layout(page)
    article = layout.article()
    indices = article or range(len(page.blocks))
    labels = [
        Label.BAD if layout.is_boilerplate[i] else classify_block(page.blocks[i], rules)
        for i in indices
    ]
    if Label.GOOD not in labels:
        likely_mask = (
            label is Label.LIKELY and not page.blocks[i].is_heading
            for i, label in zip(indices, labels)
        )
        labels = [
            Label.GOOD if is_likely else label
            for label, is_likely in zip(labels, likely_mask)
        ]
    keep_mask = select_blocks_by_context(labels, within_article=bool(article))
    return " ".join(page.blocks[i].text for i, keep in zip(indices, keep_mask) if keep)


def with_main_text(
    pages: DataFrame, rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the article from ``html``, excluding menus, adverts, forms, scripts and comments.

    Character references are decoded and whitespace is collapsed to single spaces. Unclosed, unmatched and truncated
    tags are tolerated. Null pages and pages without an article produce an empty string.
    """
    return pages.withColumn(
        "text",
        map_rows(lambda: partial(main_text, rules=rules), "string", whole_text("html")),
    )
