"""Fingerprint texts and their spans using polynomial prefix hashes.

A single pass computes a text's prefix sums modulo two primes. Any two spans can then be compared in constant time,
and the longest common extension of two positions is found by binary search. Positions are zero-based code point
offsets. All expressions in this module treat null text as empty and process each row independently.
"""

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.batches import map_rows, whole_text
from shelfcast.llm.words import code_points

# The two largest primes below 2**32, each with a base larger than any code point.
MODULI_AND_BASES = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))


def _powers(modulus: int, base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [
                powers,
                powers
                * np.uint64(pow(base, len(powers), modulus))
                % np.uint64(modulus),
            ]
        )
    return powers


class PrefixHashes:
    """Prefix sums of (code point + 1) * base**position for one text, with one table per prime modulus."""

    def __init__(self, text: str, powers: list[np.ndarray]):
        self.length = len(text)
        values = code_points(text) + np.uint64(1)
        self._tables = []
        for (modulus, _), base_powers in zip(MODULI_AND_BASES, powers):
            terms = values * base_powers[: self.length]
            terms -= terms // np.uint64(modulus) * np.uint64(modulus)
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._tables.append((modulus, sums.data, base_powers.data))

    def fingerprint(self) -> str:
        """Return the text's length and its two hashes as 24 hex digits."""
        return f"{self.length:08x}" + "".join(
            f"{sums[-1] % modulus:08x}" for modulus, sums, _ in self._tables
        )

    def same_span(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether two spans are equal. Out-of-bounds spans never match."""
        if (
            min(start, other_start, length) < 0
            or start + length > self.length
            or other_start + length > other.length
        ):
            return False
        for (modulus, sums, powers), (_, other_sums, other_powers) in zip(
            self._tables, other._tables
        ):
            span_hash = (sums[start + length] - sums[start]) * other_powers[other_start]
            other_hash = (
                other_sums[other_start + length] - other_sums[other_start]
            ) * powers[start]
            if (span_hash - other_hash) % modulus:
                return False
        return True

    def common_extension(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the length, in code points, of the longest match starting at the given offsets."""
        max_length = min(self.length - start, other.length - other_start)
        return _longest_match_length(
            max_length, lambda length: self.same_span(start, other, other_start, length)
        )

    def compare(self, other: "PrefixHashes") -> tuple[int, int, float]:
        """Return the disjoint common prefix and suffix lengths, and their fraction of the longer text (1 if equal)."""
        prefix = self.common_extension(0, other, 0)
        suffix = _longest_match_length(
            min(self.length, other.length) - prefix,
            lambda length: self.same_span(
                self.length - length, other, other.length - length, length
            ),
        )
        max_length = max(self.length, other.length)
        return prefix, suffix, (prefix + suffix) / max_length if max_length else 1.0


def _longest_match_length(max_length: int, is_match: Callable[[int], bool]) -> int:
    if max_length < 1 or not is_match(1):
        return 0
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )


class PrefixHasher:
    """Builds ``PrefixHashes``, caching the power tables across texts."""

    def __init__(self):
        self._powers = [np.ones(1, np.uint64) for _ in MODULI_AND_BASES]

    def __call__(self, text: str) -> PrefixHashes:
        if len(text) >= len(self._powers[0]):
            self._powers = [
                _powers(modulus, base, len(text) + 1)
                for modulus, base in MODULI_AND_BASES
            ]
        return PrefixHashes(text, self._powers)


def _map_prefix_hashes(
    func: Callable, return_type: str, text_cols: list[str], *extra_cols: Column
) -> Column:
    """Apply ``func`` per row to the prefix hashes of ``text_cols``, followed by the values of ``extra_cols``."""

    def make_mapper() -> Callable:
        hasher = PrefixHasher()
        return lambda *values: func(
            *map(hasher, values[: len(text_cols)]), *values[len(text_cols) :]
        )

    return map_rows(make_mapper, return_type, *map(whole_text, text_cols), *extra_cols)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. Equal texts always match; different texts collide with probability 2**-64."""
    return docs.withColumn(
        "fingerprint", _map_prefix_hashes(PrefixHashes.fingerprint, "string", ["text"])
    )


def compare_texts(text: str, *others: str) -> Column:
    """Return a struct with the ``fingerprint`` of ``text`` and a comparison field named after each of ``others``.

    Each comparison holds the other text's ``fingerprint``, the common ``prefix`` and ``suffix`` lengths, and
    ``likeness``, a similarity score from 0 to 1. The texts differ only between the prefix and the suffix.
    """

    def compare_row(hashes: PrefixHashes, *other_hashes: PrefixHashes) -> tuple:
        return hashes.fingerprint(), *(
            (other.fingerprint(), *hashes.compare(other)) for other in other_hashes
        )

    comparison_type = (
        "struct<fingerprint: string, prefix: long, suffix: long, likeness: double>"
    )
    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {comparison_type}" for name in others)]
    )
    return _map_prefix_hashes(compare_row, schema, [text, *others])


def _map_span_queries(
    method: Callable, element_type: str, text: str, other: str, queries_col: str
) -> Column:
    def run_queries(
        hashes: PrefixHashes, other_hashes: PrefixHashes, queries: list | None
    ) -> list:
        validated = (
            None if query is None or None in query else query for query in queries or ()
        )
        return [
            query and method(hashes, query[0], other_hashes, *query[1:])
            for query in validated
        ]

    return _map_prefix_hashes(
        run_queries, f"array<{element_type}>", [text, other], col(queries_col)
    )


def spans_equal(text: str, other: str, spans: str) -> Column:
    """Return whether the texts match at each [start, other start, length] in the ``spans`` column. Nulls propagate."""
    return _map_span_queries(PrefixHashes.same_span, "boolean", text, other, spans)


def common_extensions(text: str, other: str, starts: str) -> Column:
    """Return the longest match length at each [start, other start] in the ``starts`` column. Nulls propagate."""
    return _map_span_queries(PrefixHashes.common_extension, "long", text, other, starts)
