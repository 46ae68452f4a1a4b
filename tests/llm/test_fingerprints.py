"""Tests that check prefix hash results against direct string comparisons."""

from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.fingerprints import (
    MODULI_AND_BASES,
    PrefixHasher,
    common_extensions,
    compare_texts,
    spans_equal,
    with_fingerprints,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS

TEXTS = st.text(st.sampled_from("aa\x00\U0010ffff"), max_size=30)
POSITIONS = st.integers(0, 12)


@given(TEXTS)
def test_fingerprint_is_polynomial_hash_of_code_points(text):
    hashes = (
        sum((ord(c) + 1) * base**n for n, c in enumerate(text)) % modulus
        for modulus, base in MODULI_AND_BASES
    )
    assert PrefixHasher()(text).fingerprint() == "".join(
        f"{value:08x}" for value in (len(text), *hashes)
    )


@given(TEXTS, POSITIONS, TEXTS, POSITIONS, POSITIONS)
def test_same_span_and_common_extension_match_string_comparison(
    left, left_start, right, right_start, length
):
    left_hashes, right_hashes = map(PrefixHasher(), (left, right))
    in_bounds = left_start + length <= len(left) and right_start + length <= len(right)
    prefix_length = len(commonprefix([left[left_start:], right[right_start:]]))
    assert left_hashes.same_span(left_start, right_hashes, right_start, length) == (
        in_bounds and length <= prefix_length
    )
    assert (
        left_hashes.common_extension(left_start, right_hashes, right_start)
        == prefix_length
    )


def test_compare_texts_locates_difference(spark):
    edited = f"{LONG_TEXT[:200_000]}#{LONG_TEXT[200_001:]}"
    pairs = [
        ("abXcd", "abYYcd"),
        ("aaa", "aa"),
        (None, ""),
        ("a", None),
        (LONG_TEXT, edited),
    ]
    comparisons_df = spark.createDataFrame(pairs, "old string, new string").select(
        compare_texts("old", "new")["new"]
    )
    suffix_length = len(edited) - 200_001
    expected = [
        (2, 2, 4 / 6),
        (2, 0, 2 / 3),
        (0, 0, 1),
        (0, 0, 0),
        (200_000, suffix_length, (len(edited) - 1) / len(edited)),
    ]
    assert [comparison[1:] for (comparison,) in comparisons_df.collect()] == expected


def test_evaluates_multiple_span_and_extension_queries_in_one_pass(spark):
    row = (
        "banana",
        "ananas",
        [[1, 0, 5], [0, 0, 1], [1, 0, 6], [0, None, 1], None],
        [[1, 2], [-1, 0], [9, 0]],
    )
    schema = "a string, b string, spans array<array<int>>, starts array<array<int>>"
    df = spark.createDataFrame([row, (None, None, None, None)], schema)
    actual = df.select(
        spans_equal("a", "b", "spans"), common_extensions("a", "b", "starts")
    ).collect()
    assert actual == [([True, False, False, None, None], [3, 0, 0]), ([], [])]


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = with_fingerprints(odd_docs).collect()
    distinct_pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and len(distinct_pairs) == len(
        dict(distinct_pairs)
    ) == len({row.fingerprint for row in rows})
    assert with_fingerprints(no_docs).isEmpty()
