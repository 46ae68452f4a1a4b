"""Tests that detect exact, edited and reformatted benchmark items, and check the index against a brute-force search."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm.decontamination import LeakConfig, drop_contaminated, with_leaks
from shelfcast.llm.queries import benchmark_leaks
from shelfcast.llm.window_index import BitCounts, HammingIndex, window_size, window_step
from tests import brute_force as brute
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    read_document_texts,
    words,
)


def make_benchmark_df(spark, *texts: str | None):
    return make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


def collect_leaks_by_document(docs_df, benchmark_df, **rules) -> dict[int, list]:
    return dict(
        with_leaks(docs_df, benchmark_df, LeakConfig(**rules))
        .select("doc_id", "leaks")
        .collect()
    )


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(50)]
    queries = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), n % 11))
        for n, value in enumerate(indexed * 20)
    ]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    expected = {
        (q, i)
        for q, a in enumerate(queries)
        for i, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }
    assert {pair for pairs in matches for pair in zip(*pairs)} == expected


def test_window_fingerprints_are_correct_when_running_counts_overflow():
    hashes = np.random.default_rng(1).integers(0, 2**64, 3000, np.uint64)
    starts = np.arange(0, 2700, 97)
    windows = (hashes[start : start + 224].tolist() for start in starts)
    expected = [
        sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in window) > 112)
        for window in windows
    ]
    assert BitCounts(hashes).fingerprints(starts, 224).tolist() == expected


def test_full_copy_contains_a_window_at_any_offset():
    assert all(
        1 <= window_size(n) <= n - window_step(window_size(n)) + 1
        for n in range(1, 1000)
    )


def test_detects_full_copies_of_any_length_at_correct_offset(spark):
    items = [words(length, seed=length) for length in (*range(5, 70, 3), 250, 600)]
    rows = [
        (n, " ".join(words(n, seed=900 + n)) + " " + "—\n".join(item).upper())
        for n, item in enumerate(items)
    ]
    leaks = collect_leaks_by_document(
        make_documents_df(spark, rows), make_benchmark_df(spark, *map(" ".join, items))
    )
    assert leaks == {n: [(n, n, len(item), 1.0)] for n, item in enumerate(items)}


def test_detects_edited_copies_without_false_positives(spark):
    rng = random.Random(3)
    items = [words(20 + n % 40, seed=n) for n in range(200)]
    rows = []
    for n, item in enumerate(items):
        position = rng.randrange(len(item))
        edited = (
            item[:position] + ["changed"] * (n % 3 > 0) + item[position + (n % 3 < 2) :]
        )
        rows += [
            (
                n,
                f"{make_prose(n, 500 + n)} {' '.join(edited)} {make_prose(30, 800 + n)}",
            ),
            (-1 - n, make_prose(300, 2000 + n)),
        ]
    leaks = collect_leaks_by_document(
        make_documents_df(spark, rows), make_benchmark_df(spark, *map(" ".join, items))
    )
    assert sum([leak.item_id for leak in leaks[n]] == [n] for n in range(200)) >= 190
    assert not any(leaks[-1 - n] for n in range(200))


def test_truncated_and_heavily_edited_leaks_match_brute_force_scan(spark):
    def get_shingles(text: list[str]) -> set[tuple]:
        return set(zip(text, text[1:], text[2:]))

    # The items and their corrupted copies are synthetic. Every third item starts with the same prefix.
    rng, texts = random.Random(4), []
    items = [
        words(7 * (n % 3 == 0), seed=99) + words(15 + n, seed=n) for n in range(45)
    ]
    for n, item in enumerate(items * 4):
        copy_length = rng.randint(len(item) // 2, len(item)) if n % 2 else len(item)
        copy = item[rng.randint(0, len(item) - copy_length) :][:copy_length]
        for _ in range(rng.randint(0, len(copy) // 5)):
            position = rng.randrange(len(copy))
            copy[position : position + rng.randint(0, 1)] = rng.choice(
                [[], ["changed"], copy[:4]]
            )
        texts.append(
            words(n % 5 * 9, seed=500 + n) + copy + words(n % 3 * 9, seed=800 + n)
        )
    item_counts = Counter(shingle for item in items for shingle in get_shingles(item))
    expected = {}
    for item_id, item in enumerate(items):
        weights = {shingle: 1 / item_counts[shingle] for shingle in get_shingles(item)}
        for n, text in enumerate(texts):
            overlaps = (
                get_shingles(text[start : start + len(item)]) & weights.keys()
                for start in range(len(text))
            )
            if (
                max_similarity := max(
                    sum(map(weights.get, overlap)) for overlap in overlaps
                )
                / sum(weights.values())
            ) >= 0.5:
                expected[n, item_id] = max_similarity
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks = collect_leaks_by_document(
        docs_df, make_benchmark_df(spark, *map(" ".join, items))
    )
    assert 100 < len(expected) < len(texts)
    assert {
        (n, leak.item_id): leak.similarity for n in leaks for leak in leaks[n]
    } == pytest.approx(expected)


def test_ignores_reordered_words_and_shared_boilerplate(spark):
    boilerplate = " ".join(words(30, seed=1))
    questions = [" ".join(words(8, seed=10 + n)) for n in range(20)]
    docs_df = make_documents_df(
        spark,
        [
            (1, " ".join(sorted(f"{boilerplate} {questions[0]}".split()))),
            (2, f"{boilerplate} " * 2),
        ],
    )
    assert collect_leaks_by_document(
        docs_df, make_benchmark_df(spark, *(f"{boilerplate} {q}" for q in questions))
    ) == {1: [], 2: []}


def test_sharded_benchmark_search_matches_unsharded(spark):
    items = [make_prose(30, seed=n) for n in range(6)]
    docs_df = make_documents_df(
        spark,
        [
            (1, " ".join(items)),
            (2, items[3]),
            (2, items[3]),
            (None, items[0]),
            (3, None),
        ],
    )
    unsharded, sharded = (
        sorted(
            map(
                repr,
                with_leaks(
                    docs_df,
                    make_benchmark_df(spark, *items),
                    LeakConfig(index_entries=max_entries),
                ).collect(),
            )
        )
        for max_entries in (10**6, 12_000)
    )
    assert unsharded == sharded and "".join(unsharded).count("item_id") == 9


def test_benchmark_leaks_query_matches_substring_search(spark, sample_dir):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    items = {normalize(row["text"]) for row in brute.table(sample_dir, "benchmark")}
    expected = {
        doc_id: sum(map(normalize(text).__contains__, items))
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    assert any(expected.values())
    assert (
        dict(benchmark_leaks(spark, sample_dir).select("doc_id", "n_items").collect())
        == expected
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    benchmark_df = make_benchmark_df(spark, None, "", "one two", suffix, suffix.upper())
    rows = with_leaks(odd_docs, benchmark_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.row for row in rows} == {"mine"}
    assert [(row.doc_id, row.leaks) for row in rows if row.leaks] == [
        (5, [(3, 59_980, 20, 1.0)])
    ]
    assert (
        drop_contaminated(odd_docs, benchmark_df).filter("leaks = 'mine'").count()
        == len(EDGE_CASE_ROWS) - 1
    )
    assert drop_contaminated(odd_docs, make_benchmark_df(spark)).count() == len(
        EDGE_CASE_ROWS
    )
    assert with_leaks(no_docs, benchmark_df).isEmpty()
