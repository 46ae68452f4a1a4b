"""Resumable end-to-end pipeline: build features, train a model, generate payloads and forecast the next day."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg
from pyspark.sql.types import DateType, DoubleType, LongType

from shelfcast.models.forecasting import score_requests
from shelfcast.models.registry import has_forecaster, load_forecaster
from shelfcast.operators.daily import get_latest_rows
from shelfcast.operators.sequences import with_finite_features
from shelfcast.plans.features import publish_features
from shelfcast.plans.scoring import publish_payloads
from shelfcast.plans.training import train_forecaster
from shelfcast.schemas import FEATURES_SCHEMA, HISTORY_ROWS, struct_of
from shelfcast.sources.inputs import read_payloads
from shelfcast.sources.tables import Table, create_small_dataframe, is_write_committed

log = logging.getLogger(__name__)

STORE_FORECASTS_SCHEMA = struct_of(
    store_id=LongType(),
    last_date=DateType(),
    recent_mean=DoubleType(),
    predicted_units_next_day=DoubleType(),
)


def _score_payloads(features: DataFrame, output_dir: str) -> DataFrame:
    """Process the published payloads as regular requests: parse, validate and score with the saved model."""
    spark = features.sparkSession
    model = load_forecaster(spark, f"{output_dir}/model")
    payloads = read_payloads(spark, f"{output_dir}/payloads")
    agg_exprs = F.max("date").alias("last_date"), avg("total_units").alias(
        "recent_mean"
    )
    store_stats = (
        get_latest_rows(features, HISTORY_ROWS).groupBy("store_id").agg(*agg_exprs)
    )
    return score_requests(model, payloads).join(store_stats, "store_id")


def run_all_stages(
    sales: DataFrame, output_dir: str, run_id: str, model_type: str = "linear"
) -> DataFrame:
    """Run the pending stages of ``run_id`` under ``output_dir`` and return the forecasts.

    Each stage reads only committed upstream tables, and is complete once its last table is committed with
    ``run_id``. Reusing an id therefore resumes an interrupted run, and a new id retrains from scratch.
    """
    spark = sales.sparkSession

    def is_stage_pending(last_table: str) -> bool:
        is_committed = is_write_committed(spark, f"{output_dir}/{last_table}", run_id)
        log.info(
            "run %s: %s %s",
            run_id,
            "keeping" if is_committed else "building",
            last_table,
        )
        return not is_committed

    if is_stage_pending("features"):
        publish_features(sales, f"{output_dir}/features", label=run_id)
    features = Table(spark, f"{output_dir}/features", FEATURES_SCHEMA).read()
    if is_stage_pending("report"):
        train_forecaster(features, output_dir, model_type, run_id)
    if is_stage_pending("payloads"):
        publish_payloads(with_finite_features(features), output_dir, run_id)
    forecasts = Table(spark, f"{output_dir}/forecasts", STORE_FORECASTS_SCHEMA)
    if is_stage_pending("forecasts"):
        has_model = has_forecaster(spark, f"{output_dir}/model", run_id)
        forecasts.replace(
            (
                _score_payloads(features, output_dir)
                if has_model
                else create_small_dataframe(spark, STORE_FORECASTS_SCHEMA)
            ),
            run_id,
        )
    return forecasts.read()
