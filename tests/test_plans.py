"""Tests for the physical plans that determine job cost at scale, and for recovery from task or executor failures."""

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shelfcast.models.forecasting import holdout_samples
from shelfcast.models.lstm import LstmForecaster
from shelfcast.models.lstm_training import (
    TrainingSettings,
    TrainingState,
    shard_training_data,
    train_epoch,
)
from shelfcast.models.training_set import TrainingSet
from shelfcast.operators.daily import aggregate_store_days
from shelfcast.operators.features import feature_rows, build_sorted_features
from shelfcast.operators.joins import BROADCAST_ROWS, join_lookup
from shelfcast.operators.requests import deduplicate_requests
from shelfcast.operators.splits import is_train, with_fixed_split, with_split
from shelfcast.plans.scoring import publish_request_scores, build_scoring_results
from shelfcast.queries import (
    data,
    datasets,
    demand,
    features,
    forecasts,
    requests,
    sales,
)
from shelfcast.queries.catalog import all_queries
from shelfcast.session import get_parallelism
from tests import builders
from tests.comparing import assert_same_rows
from tests.stopping import simulate_executor_loss, simulate_executor_loss_on_write


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def get_pushed_filters(df: DataFrame, filter_type: str = "PushedFilters") -> list[str]:
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(rf"{filter_type}: \[(.*)]", formatted_plan)


def test_feature_job_has_one_window_and_shuffles_only_aggregates(spark, awkward_dir):
    features_df = build_sorted_features(data.load_store_days(spark, awkward_dir))
    plan_nodes = re.findall(
        r"Window|Exchange|partial_sum|FileScan", get_executed_plan(features_df)
    )
    assert plan_nodes == ["Window", "Exchange", "Exchange", "partial_sum", "FileScan"]
    assert "sku_id" not in get_executed_plan(features_df)
    assert "GreaterThanOrEqual(units_sold,0.0)" in get_pushed_filters(features_df)[0]


@pytest.mark.parametrize(
    "query",
    [
        features.gap_filled_features,
        features.series_coverage,
        features.point_in_time_features,
    ],
)
def test_series_operators_reuse_partitioning(spark, awkward_dir, query):
    assert get_executed_plan(query(spark, awkward_dir)).count("Exchange") == 2


def test_cutoff_and_training_rows_share_one_sales_scan(spark, awkward_dir):
    assert "ReusedExchange" in get_executed_plan(
        datasets.training_sequences(spark, awkward_dir)
    )


def test_fixed_cutoff_is_pushed_down_to_materialised_table_scan(spark, awkward_dir):
    train_df = with_fixed_split(data.materialise_features(spark, awkward_dir)).filter(
        is_train()
    )
    assert "LessThanOrEqual(date," in get_pushed_filters(train_df)[0]


def test_latest_row_selection_uses_window_group_limit(spark, awkward_dir):
    assert "WindowGroupLimit" in get_executed_plan(
        forecasts.recursive_week_forecast(spark, awkward_dir)
    )


def test_holdout_scoring_uses_all_cores_for_small_input(spark, awkward_dir):
    samples_df = holdout_samples(with_split(data.features(spark, awkward_dir)))
    assert samples_df.select(spark_partition_id()).distinct().count() >= min(
        8, get_parallelism(spark)
    )


def test_requests_are_parsed_once_and_scored_before_deduplication_shuffle(
    spark, awkward_dir
):
    model = data.load_serving_model(spark, awkward_dir)
    requests_df = data.requests(spark, awkward_dir)
    plan = get_executed_plan(
        deduplicate_requests(build_scoring_results(model, requests_df))
    )
    plan_nodes = re.findall(
        r"^.*?(Exchange hash|ArrowEvalPython|from_json)", plan, re.MULTILINE
    )
    assert plan_nodes == ["Exchange hash", "ArrowEvalPython", "from_json"]


def test_status_filter_does_not_reparse_json(spark, awkward_dir):
    plan = get_executed_plan(requests.request_order_check(spark, awkward_dir))
    assert sum("from_json" in node for node in plan.splitlines()) == 1


@pytest.mark.parametrize(
    ("counted", "broadcast"), [(2, True), (BROADCAST_ROWS + 1, False), (None, False)]
)
def test_join_broadcasts_only_known_small_lookups_and_avoids_hot_key_skew(
    spark, configure, counted, broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_key = when(col("id") > 2, 0).when(col("id") > 0, col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = spark.range(2).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], "id", "left", counted
    ).withColumn("task", spark_partition_id())
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    result = joined_df.toArrow()
    assert (result.num_rows, result["value"].null_count) == (30_000, 2)
    assert np.bincount(result["task"]).max() < 10_000


@pytest.mark.parametrize(
    "query", [demand.fit_store_sku_factors, sales.sales_file_audit]
)
def test_result_is_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, query
):
    broadcast_result_df = query(spark, awkward_dir)
    monkeypatch.setattr("shelfcast.operators.joins.BROADCAST_ROWS", 0)
    assert_same_rows(query(spark, awkward_dir), broadcast_result_df)


def test_small_batch_writes_one_file_per_table_regardless_of_shuffle_partitions(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "500"})
    scores_df = publish_request_scores(
        data.requests(spark, awkward_dir),
        data.load_serving_model(spark, awkward_dir),
        str(tmp_path),
    )
    assert len(scores_df.inputFiles()) == 2
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has yielded all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_epoch_is_deterministic_under_shard_recomputation_and_task_retries(spark):
    model = LstmForecaster.from_release(builders.make_release(1))
    settings = TrainingSettings(batch_size=32)
    features_df = feature_rows(
        aggregate_store_days(
            builders.to_dataframe(spark, builders.make_chain_sales(3, 120))
        )
    )
    initial_state = TrainingState.starting_from(model.weights)
    shards_df = shard_training_data(
        TrainingSet.of(features_df), initial_state, settings
    )
    baseline, retried = (
        train_epoch(df, model.scalers, initial_state, 1, settings)
        for df in (shards_df, fail_first_task_attempt(shards_df))
    )
    assert (
        np.array_equal(baseline[0].weights, retried[0].weights)
        and baseline[1] == retried[1]
    )


def test_executor_loss_triggers_recomputation(spark):
    run_count = spark.sparkContext.accumulator(0)
    cached_rdd = (
        spark.sparkContext.range(1, numSlices=1)
        .map(lambda _: run_count.add(1))
        .repartition(1)
        .cache()
    )
    assert (cached_rdd.count(), cached_rdd.count(), run_count.value) == (1, 1, 1)
    simulate_executor_loss(spark)
    assert (cached_rdd.count(), run_count.value) == (1, 2)


@pytest.mark.parametrize(
    "name",
    [
        "csv_feature_job",
        "inject_defects",
        "fit_store_sku_factors",
        "feature_table_tail",
        "incremental_feature_merge",
    ],
)
def test_result_is_unchanged_after_losing_all_executor_data(spark, awkward_dir, name):
    query = all_queries()[name]
    with simulate_executor_loss_on_write(spark):
        result_df = query(spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, query(spark, awkward_dir))
