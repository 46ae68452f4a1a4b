"""Tests for license notice detection, including the containment join against an all-pairs reference."""

import re

from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.licenses import ContainmentIndex, rarity_ranks, with_licenses
from shelfcast.llm.queries import license_labels
from shelfcast.llm.words import Vocabulary, WordSplitter
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_document_texts,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
TOKENS = st.sets(st.integers(0, 14))


@given(st.lists(TOKENS.filter(bool), max_size=6), TOKENS, st.integers(1, 10))
def test_containment_index_matches_brute_force(templates, block, threshold_tenths):
    matches = ContainmentIndex(
        [sorted(tokens) for tokens in templates], threshold_tenths / 10
    ).matches(sorted(block))
    assert matches == {
        i: tokens & block
        for i, tokens in enumerate(templates)
        if 10 * len(tokens & block) >= threshold_tenths * len(tokens)
    }


def test_words_are_ranked_by_corpus_block_frequency(spark):
    hashes = WordSplitter(ascii_only=True)("never once twice thrice").hashes
    docs = make_documents_df(
        spark,
        [(1, "once once once thrice.\nthrice twice"), (2, "Twice"), (3, "thrice")],
    )
    assert rarity_ranks(docs, Vocabulary(hashes))[
        Vocabulary(hashes).find(hashes)[1]
    ].tolist() == [0, 1, 2, 3]


def test_detects_wrapped_or_edited_notices_and_prefers_most_specific_license(spark):
    wrapped_notice = (
        "# Permission is hereby granted, free of charge, to anyone obtaining a copy\n# of this software and associated "
        "documentation files, to deal in the Software\n# without restriction."
    )
    cases = {
        wrapped_notice: ["mit"],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": [
            "cc-by-nc",
            "cc-by",
        ],
        "See the GNU Lesser General Public License.": ["lgpl"],
        "Released under the Apache License.": [],
        "Released under the bridge.\nMIT has a license.": [],
        f"{LONG_TEXT}\nlicensed UNDER the apache license version 2.0": ["apache"],
    }
    notices_by_text = dict(
        with_licenses(make_documents_df(spark, enumerate(cases)))
        .select("text", "notices")
        .collect()
    )
    assert [
        [notice.label for notice in notices_by_text[text]] for text in cases
    ] == list(cases.values())
    assert notices_by_text[wrapped_notice] == [("mit", 0, len(wrapped_notice), 22 / 24)]


def test_license_labels_query_matches_naive_phrase_search(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in license_labels(spark, sample_dir).collect()
    }
    for doc_id, text in read_document_texts(sample_dir).items():
        words, row = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        ), rows_by_id.pop(doc_id)
        ngrams = {
            (start, " ".join(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 3)
        }
        labels_by_offset = {
            start: PHRASES[ngram] for start, ngram in ngrams if ngram in PHRASES
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted(set(labels_by_offset.values()))),
        )
        assert set(labels_by_offset.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
        assert ("mit" in row.labels) == ("MIT License" in text)
    assert not rows_by_id


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = with_licenses(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        (row.notices, row.phrases, row.key) == ([], [], "mine") for row in rows
    )
    assert [row.n_words for row in rows[:5]] == [0, 0, 0, 1, 60_000]
    assert with_licenses(no_docs).isEmpty()
