"""Tests for SimHash grouping against a reference that builds fingerprints bit by bit and compares all pairs."""

import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.hamming import pigeonhole_masks
from shelfcast.llm.near_duplicates import (
    choose_num_blocks,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
    simhash,
)
from shelfcast.llm.queries import near_duplicates
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    read_document_texts,
)


def compute_reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    groups = {}
    for component_id in sorted(fingerprints):
        stack = [component_id]
        while stack:
            if (key := stack.pop()) not in groups:
                groups[key] = component_id
                stack += [
                    other
                    for other in fingerprints
                    if (fingerprints[other] ^ fingerprints[key]).bit_count()
                    <= max_distance
                ]
    return groups


@given(st.text(st.sampled_from("aAÉé. \t\x0b\x1c\x85\xa0\n😀")))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text) % 2**64 == compute_reference_simhash(text)


@given(st.integers(5, 9), st.sets(st.integers(0, 63), max_size=4))
def test_fingerprints_within_max_distance_share_a_blocking_key(
    num_blocks, flipped_bits
):
    assert any(
        all(not mask >> bit & 1 for bit in flipped_bits)
        for mask in pigeonhole_masks(num_blocks, 4)
    )


def test_num_blocks_grows_with_corpus_size():
    assert [
        choose_num_blocks(count, 4) for count in (0, 10**6, 10**8, 10**10, 10**11)
    ] == [5, 5, 6, 7, 8]


def test_near_duplicates_query_matches_all_pairs_reference(spark, sample_dir):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in compute_reference_groups(fingerprints).items()
    ]
    assert sorted(near_duplicates(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(4, 512), (4, 8), (0, 8), (7, 2)]
)
def test_grouping_matches_reference_with_oversized_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(2)]
    fingerprints = {
        n: centres[n % 2] ^ sum(1 << bit for bit in rng.sample(range(64), 2 + n % 5))
        for n in range(400)
    }
    df = spark.createDataFrame(
        [(n, value - 2**63) for n, value in fingerprints.items()],
        "key long, fingerprint long",
    )
    actual = (
        group_fingerprints(df, max_distance, bucket_size)
        .select("key", "component_id")
        .collect()
    )
    assert sorted(actual) == sorted(
        compute_reference_groups(fingerprints, max_distance).items()
    )


def test_drops_near_duplicate_and_keeps_distinct_documents(spark):
    docs = make_documents_df(
        spark,
        [
            (3, LONG_TEXT),
            (4, f"A new start. {LONG_TEXT.upper()}"),
            (5, make_prose(300, seed=1)),
        ],
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [3, 5]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = group_near_duplicates(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {
        row.doc_id for row in rows if row.component_id == 1 and row.fingerprint == 0
    } == {1, 2, 3, None}
    assert sorted(row.doc_id for row in rows if row.component_id == 6) == [6, 6, 7]

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    ids = [
        row.doc_id
        for row in deduplicated_df.filter("key = 'mine'").orderBy("doc_id").collect()
    ]
    assert ids == [None, -(2**63), 1, 4, 5, 6, 8, 9, 2**63 - 1]
    assert drop_near_duplicates(no_docs).isEmpty()
