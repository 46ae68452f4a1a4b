"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.label_model import sigmoid
from shelfcast.llm.pii.boosting import fit_boosted_trees, fit_calibration
from shelfcast.llm.pii.examples import generate_synthetic_examples
from shelfcast.llm.pii.formats import find_format_spans
from shelfcast.llm.pii.model import train_span_model
from shelfcast.llm.pii.redaction import (
    redact_personal_data,
    redact_spans,
    with_personal_data,
)
from shelfcast.llm.queries import personal_data
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_document_texts,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()_a0é😀٣",
    "b.c",
    "@d.e",
    "255.",
    "256",
    "1.2.",
    "07.",
    "4111111111111111",
    "+1 555",
    "01 22",
]


@pytest.fixture(scope="module")
def model():
    return train_span_model()


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=6).map("".join))
def test_format_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_format_spans(text)] == find_reference_spans(text)


def test_boosted_trees_learn_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 3))
    true_probs = np.where((features[:, 0] > 0.5) ^ (features[:, 1] > 0.3), 0.9, 0.2)
    labels = rng.random(8000) < true_probs
    margins = fit_boosted_trees(
        features[:4000], labels[:4000], trees=10, depth=3
    ).margins(features[4000:])
    slope, intercept = fit_calibration(3 * margins + 1, labels[4000:])
    assert (
        np.abs(
            sigmoid(slope * (3 * margins + 1) + intercept) - true_probs[4000:]
        ).mean()
        < 0.06
    )


def test_precision_and_recall_on_held_out_examples(model):
    n_correct = n_predicted = n_expected = 0
    for text, spans in generate_synthetic_examples(1500, seed=7):
        predicted = {
            span[1:3] for span in model.find(text)[len(find_format_spans(text)) :]
        }
        expected = {
            s[1:3]
            for s in spans
            if not any(
                f.start <= s.start and s.end <= f.end for f in find_format_spans(text)
            )
        }
        n_correct = n_correct + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert n_correct / n_predicted > 0.93 and n_correct / n_expected > 0.93


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to kim.lee@example.org from 10.0.0.1.", "Write to [EMAIL] from [IP]."),
        ("Or to kim [at] example [dot] org instead", "Or to [CONTACT] instead"),
        ("Phone: 2025550147, order 2025550147.", "Phone: [CONTACT], order 2025550147."),
        (
            "Born 1984-03-12, updated 2004-03-12.",
            "Born [IDENTITY], updated 2004-03-12.",
        ),
        (
            "It was +1 (202) 555-0147 4111111111111112 then",
            "It was [CONTACT] [ACCOUNT] then",
        ),
        (
            f'token = "{"3fa9c1d0" * 5}" in commit {"3fa9c1d0" * 5}',
            f'token = "[SECRET]" in commit {"3fa9c1d0" * 5}',
        ),
        (
            "In 1999-2004 it rose 12.5% to 1,250,000 at 10:30.",
            "In 1999-2004 it rose 12.5% to 1,250,000 at 10:30.",
        ),
        ("+4111111111111111@example.org", "[EMAIL]"),
    ],
)
def test_redacts_based_on_format_and_context(model, text, expected):
    assert redact_spans(text, model.find(text)) == expected


@pytest.mark.parametrize("length", [1000, 6000])
@pytest.mark.parametrize(
    ("form", "prefix", "signs"),
    [
        ('token = "{}" then', "", ""),
        ("Bearer {}", "", "-_"),
        ("Use {} then", "sk-", ""),
        ("password: {}", "", "!$%"),
    ],
)
def test_long_secret_is_fully_redacted(model, form, prefix, signs, length):
    for seed in range(5):
        # Randomly generated test value, not a real credential.
        secret = "".join(
            random.Random(seed).choices(
                string.ascii_letters + string.digits + signs, k=length
            )
        )
        text = form.format(prefix + secret)
        assert redact_spans(text, model.find(text)) == form.format("[SECRET]")


@pytest.mark.parametrize("piece", ["a", "1", "1.", "@", "a@", "+1 ", "a:", "a-1"])
def test_pathological_texts_are_scanned_in_linear_time(model, piece):
    assert model.find(f"{piece * 30_000} kim@example.org")[0].kind == "email"


def test_personal_data_query_matches_reference_regexes(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    for row in personal_data(spark, sample_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert not texts


def test_handles_edge_cases_and_empty_input(spark, model, odd_docs, no_docs):
    assert [row.spans for row in with_personal_data(odd_docs, model).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert redact_personal_data(odd_docs, model).collect() == odd_docs.collect()
    long_doc_df = make_documents_df(spark, [(1, f"😀 {LONG_TEXT} kim@example.org")])
    assert (
        redact_personal_data(long_doc_df, model).first().text
        == f"😀 {LONG_TEXT} [EMAIL]"
    )
    assert with_personal_data(no_docs, model).isEmpty()


def test_training_requires_positive_and_negative_examples():
    with pytest.raises(ValueError, match="look-alikes"):
        train_span_model([("Nothing here.", [])])
