"""Tests for the label model on simulated labelling functions and the quality classifier on held-out labels."""

import numpy as np
import pytest

from shelfcast.llm.label_model import ABSTAIN, fit_label_model
from shelfcast.llm.quality import drop_low_quality, train_quality_model, with_quality
from shelfcast.llm.queries import quality_scores, read_table
from tests import brute_force as brute
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    get_test_data_dir,
)


def assert_agrees_with_labels(scored_df) -> None:
    keep_by_id = dict(scored_df.select("doc_id", "keep").collect())
    labels = brute.table(get_test_data_dir("sf0.01"), "labels")
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        predictions = [
            keep_by_id[row["doc_id"]]
            for row in labels
            if row["quality"] == quality and row["doc_id"] in keep_by_id
        ]
        assert np.mean(np.array(predictions) == quality) >= min_recall


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < 0.2,
        ABSTAIN,
        y_true == (rng.random((50_000, 5)) < accuracies),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true[:, 0])
        > np.mean(majority_vote == y_true[:, 0]) + 0.02
    )


def test_quality_scores_query_agrees_with_labels(spark):
    assert_agrees_with_labels(quality_scores(spark, get_test_data_dir("sf0.01")))


def test_model_trained_on_sample_generalizes_and_is_independent_of_partitioning(spark):
    docs = read_table(spark, get_test_data_dir("sf0.01"), "documents")
    train_df = docs.filter("doc_id % 2 = 0")
    model, repartitioned_model = (
        train_quality_model(df, max_examples=300)
        for df in (train_df, train_df.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    assert_agrees_with_labels(with_quality(docs.filter("doc_id % 2 = 1"), model))


@pytest.mark.parametrize(("n_clean", "n_junk"), [(60, 0), (60, 1), (0, 10)])
def test_drops_low_quality_documents_regardless_of_class_balance(
    spark, n_clean, n_junk
):
    # Synthetic low-quality documents.
    spam = [
        text
        for n in range(n_junk)
        for text in (
            f"buy{n} " * 50,
            make_prose(50, 100 + n).upper().replace(" ", "$$$ "),
        )
    ]
    docs = make_documents_df(
        spark, enumerate([make_prose(2 + 3 * n, n) for n in range(n_clean)] + spam)
    ).coalesce(1)
    assert [
        row.doc_id
        for row in drop_low_quality(docs, train_quality_model(docs)).collect()
    ] == list(range(n_clean))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = train_quality_model(odd_docs)
    rows = with_quality(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.quality_score <= 1 for row in rows
    )
    assert [(row.keep, row.objections) for row in rows[:3]] == [
        (False, ["no_words"])
    ] * 3
    assert all(row.keep for row in rows[4:8])
    assert drop_low_quality(odd_docs, model).filter("keep = 'mine'").count() == sum(
        row.keep for row in rows
    )
    assert with_quality(no_docs, train_quality_model(no_docs)).isEmpty()
