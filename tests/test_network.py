"""Tests for the network's forward and backward passes, its optimiser and the sharding of training sequences."""

import tracemalloc

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.models import network
from shelfcast.models.lstm import LstmForecaster
from shelfcast.models.lstm_training import (
    TrainingSettings,
    TrainingState,
    shard_training_data,
)
from shelfcast.models.scalers import Scalers
from shelfcast.models.tasks import iter_mini_batches, sum_over_partitions
from shelfcast.models.training_set import TrainingSet
from shelfcast.schemas import FEATURES_SCHEMA, WEIGHT_SHAPES
from tests import brute_force as brute
from tests import builders


@pytest.mark.parametrize("count", [0, 1, 129, 300])
def test_forecast_matches_reference_for_any_batch_size(count):
    histories = [
        brute.to_matrix(builders.make_daily_records(seed=seed)) for seed in range(count)
    ]
    forecast = LstmForecaster.from_release(builders.make_release(5)).forecast(
        np.array(histories).reshape(count, 112)
    )
    assert forecast == pytest.approx(
        brute.score(builders.make_release(5), histories), rel=1e-10
    )


@pytest.mark.parametrize("dropout", [0.0, 0.2])
@pytest.mark.parametrize("name", WEIGHT_SHAPES)
def test_gradient_matches_finite_differences(name, dropout):
    rng = np.random.default_rng(0)
    weights = network.initialise_weights(rng).astype(float)
    inputs = rng.normal(size=(6, 112))
    targets = rng.normal(size=6)
    step = np.zeros_like(weights)
    network.unflatten_weights(step)[name][...] = rng.normal(
        0, 1e-6, WEIGHT_SHAPES[name]
    )

    def evaluate(trial_weights):
        return network.Network().loss_and_gradient(
            trial_weights, inputs, targets, dropout, np.random.default_rng(1)
        )

    assert (
        evaluate(weights + step)[0] - evaluate(weights - step)[0]
    ) / 2 == pytest.approx(evaluate(weights)[1] @ step, rel=1e-5)


def test_reused_buffers_do_not_leak_state_between_batches():
    rng = np.random.default_rng(0)
    weights = network.initialise_weights(rng)
    reused_model = network.Network()
    for batch_size in (5, 5, 3):
        batch = rng.normal(size=(batch_size, 112)), rng.normal(size=batch_size)
        gradients = [
            model.loss_and_gradient(weights, *batch, 0.0, rng)[1]
            for model in (reused_model, network.Network())
        ]
        assert np.array_equal(*gradients)


def measure_peak_memory_mb(func) -> float:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_training_stores_derivatives_for_only_one_timestep():
    rng = np.random.default_rng(0)
    weights = network.initialise_weights(rng)
    inputs = rng.normal(size=(2048, 112))
    targets = rng.normal(size=2048)
    assert (
        measure_peak_memory_mb(
            lambda: network.Network().loss_and_gradient(
                weights, inputs, targets, 0.2, rng
            )
        )
        < 125
    )


def test_scoring_stores_activations_for_only_one_timestep():
    rng = np.random.default_rng(0)
    weights = network.initialise_weights(rng)
    inputs = rng.normal(size=(256, 112))
    assert (
        measure_peak_memory_mb(lambda: network.Network().outputs(weights, inputs)) < 2
    )


def test_no_masks_are_sampled_when_dropout_is_disabled():
    rng = np.random.default_rng(0)
    weights = network.initialise_weights(rng)
    inputs = rng.normal(size=(5, 112))
    targets = rng.normal(size=5)
    rng_state_before = rng.bit_generator.state
    network.Network().loss_and_gradient(weights, inputs, targets, 0.0, rng)
    assert rng.bit_generator.state == rng_state_before


def test_shards_are_balanced_and_contain_each_sequence_once(spark):
    rows = [
        {"store_id": length, "date": builders.make_date(2 * index), **record}
        for length in (1, 14, 15, 41, 42, 43, 700)
        for index, record in enumerate(builders.make_daily_records(length, seed=length))
    ]
    series = [
        brute.to_matrix(store_rows)
        for store_rows in brute.group_by_store(rows).values()
    ]
    expected = [
        [*values[n - 14 : n].ravel(), values[n, 0]]
        for values in series
        for n in range(14, len(values))
    ]

    identity_scalers = Scalers((0.0,) * 8, (1.0,) * 8, 0.0, 1.0)
    training_set = TrainingSet.of(
        builders.to_dataframe(spark, rows, FEATURES_SCHEMA), identity_scalers
    )
    settings = TrainingSettings(sequences_per_shard=160)
    shards_df = shard_training_data(
        training_set, TrainingState.starting_from(np.zeros(1), settings), settings
    )
    shards_table = shards_df.withColumn("shard", spark_partition_id()).toArrow()
    actual = []
    for shard_id in range(5):
        record_batches = shards_table.filter(pc.field("shard") == shard_id).to_batches()
        samples = np.vstack(
            [
                np.column_stack(batch)
                for batch in iter_mini_batches(record_batches, identity_scalers, 32)
            ]
        )
        assert 0.1 < len(samples) / training_set.size < 0.3
        actual += samples.tolist()
    assert sorted(actual) == sorted(expected)


def test_adam_step_size_equals_learning_rate_for_constant_gradient():
    state = TrainingState.starting_from(np.zeros(3, np.float32))
    for _ in range(5):
        state = state.after_step(np.float32([4.0, -0.01, 0.0]), learning_rate=0.1)
    assert state.weights == pytest.approx([-0.5, 0.5, 0.0], rel=1e-4)


def test_rejects_release_with_wrong_weight_shape():
    with pytest.raises(ValueError, match="shape"):
        LstmForecaster.from_release(builders.make_release(1) | {"dense_bias": [0.0]})


def test_sum_over_partitions_handles_more_partitions_than_collect_limit(spark):
    def count_and_sum(batches):
        return sum(
            (np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches),
            np.zeros(2),
        )

    df_with_empty_partitions = spark.range(1000, numPartitions=70).filter(
        col("id") >= 100
    )
    assert sum_over_partitions(df_with_empty_partitions, count_and_sum).tolist() == [
        900,
        sum(range(100, 1000)),
    ]
