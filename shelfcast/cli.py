"""Run shelfcast jobs. Paths can be on any file system that Spark can access."""

import argparse
import datetime
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfcast.models.lstm import load_deployed_model
from shelfcast.models.lstm_training import TrainingSettings
from shelfcast.models.registry import FORECASTER_TYPES, load_forecaster, read_releases
from shelfcast.operators.requests import SHORT_STORE_ERROR, build_payloads
from shelfcast.plans import (
    cleaning,
    features,
    fine_tuning,
    loading,
    maintenance,
    retraining,
    scoring,
    training,
)
from shelfcast.queries.catalog import all_queries
from shelfcast.schemas import (
    FEATURES_SCHEMA,
    RAW_SALES_SCHEMA,
    REQUESTS_SCHEMA,
    SALE_SCHEMA,
)
from shelfcast.session import build_session
from shelfcast.sources import inputs, tables
from shelfcast.streaming import requests as request_streams
from shelfcast.streaming import sales as sales_streams
from shelfcast.streaming.batches import run_streams
from shelfcast.streaming.closing import DayCloser
from shelfcast.streaming.replay import DELIVERIES, Replay
from shelfcast.streaming.retraining import OnlineTrainer


def _parse_month(text: str) -> datetime.date:
    return datetime.datetime.strptime(text, "%Y-%m").date()


_OPTIONS = {
    "--sales": {"required": True, "help": "sales table or files"},
    "--sales-format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "CSV is read by its headers",
    },
    "--input": {"required": True, "help": "folder of input files"},
    "--features": {"required": True, "help": "feature table"},
    "--requests": {"required": True, "help": "request log as Parquet"},
    "--model": {
        "required": True,
        "help": "a saved model, or a releases table whose latest release is used",
    },
    "--data": {"required": True, "help": "folder with the four input tables"},
    "--output": {"required": True, "help": "where to write"},
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "format of the feature table",
    },
    "--kind": {
        "choices": list(FORECASTER_TYPES),
        "default": "lstm",
        "help": "kind of forecaster",
    },
    "--epochs": {
        "type": int,
        "help": "passes of a network over the data; 12 in training, 3 in fine-tuning",
    },
    "--store": {"required": True, "type": int, "help": "store id"},
    "--month": {
        "required": True,
        "type": _parse_month,
        "metavar": "YYYY-MM",
        "help": "month to rebuild",
    },
    "--load": {
        "required": True,
        "help": "unique name of this load; it is applied at most once",
    },
    "--run-id": {"required": True, "help": "name of this run; give it again to resume"},
    "--one-per-file": {
        "action": "store_true",
        "help": "each file is one payload, rather than each line",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in '5 minutes'; otherwise catch up and stop",
    },
    "--max-files": {
        "type": int,
        "metavar": "N",
        "help": "take at most this many files per batch",
    },
    "--grace-days": {
        "type": int,
        "default": 1,
        "help": "days after its end for which a day stays open",
    },
    "--landing-delay": {
        "default": "0 seconds",
        "help": "how long a file may land after files received later",
    },
    "--deliveries": {
        "type": int,
        "default": DELIVERIES,
        "help": "parts to cut the table into, on the first call",
    },
    "--save-to": {"metavar": "PATH", "help": "also write the whole result here"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
}

Command = Callable[[SparkSession, Namespace], object]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _read_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.sales_format == "csv":
        return loading.read_sales_by_header(spark, args.sales).select(
            *SALE_SCHEMA.names
        )
    return inputs.read_parquet(spark, args.sales, SALE_SCHEMA)


def _read_features(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "csv":
        return inputs.read_feature_csv(spark, args.features)
    return inputs.read_parquet(spark, args.features, FEATURES_SCHEMA)


@_register_command("features", "--sales", "--sales-format", "--output", "--format")
def _build_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean sales, aggregate them by store and day, and write the feature table."""
    return features.run_feature_job(
        _read_sales(spark, args), args.output, args.format
    ).summary


@_register_command("monthly-features", "--sales", "--sales-format", "--output")
def _build_monthly_features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table partitioned by month, as required by backfill."""
    features.publish_monthly_features(_read_sales(spark, args), args.output)


@_register_command("csv-features", "--input", "--output")
def _build_csv_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build feature CSV files from a directory of sales CSV files, quarantining invalid lines."""
    return features.run_csv_feature_job(spark, args.input, args.output).summary


@_register_command("clean", "--sales", "--output")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write valid sales partitioned by month and quarantine invalid rows."""
    sales = inputs.read_parquet(spark, args.sales, RAW_SALES_SCHEMA)
    cleaning.publish_clean_sales(sales, f"{args.output}/clean")
    cleaning.publish_quarantine(sales, f"{args.output}/quarantine")


@_register_command("publish", "--sales", "--output")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite clean_sales, features and features_csv in the output directory as plain files for other tools."""
    paths = (
        f"{args.output}/{name}" for name in ("clean_sales", "features", "features_csv")
    )
    features.publish_for_other_tools(
        inputs.read_parquet(spark, args.sales, RAW_SALES_SCHEMA), *paths
    )


@_register_command("import-sales", "--input", "--output")
def _import_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load sales CSV files with any column order into one typed table."""
    imported = loading.import_sales(spark, args.input, args.output)
    return imported.groupBy("header").agg(
        count("*").alias("lines"), count("unreadable_line").alias("unreadable")
    )


@_register_command("generate", "--sales", "--sales-format", "--output")
def _generate_sales(spark: SparkSession, args: Namespace) -> None:
    """Write four years of synthetic sales CSV for the stores and SKUs in the input sales."""
    loading.generate_history(_read_sales(spark, args), args.output)


@_register_command("spoil", "--sales", "--sales-format", "--output")
def _inject_defects(spark: SparkSession, args: Namespace) -> None:
    """Write sales CSV files with one known defect injected per 500 rows, to test cleaning."""
    cleaning.publish_sales_with_defects(_read_sales(spark, args), args.output)


@_register_command(
    "verify", "--sales", "--sales-format", "--features", "--format", "--output"
)
def _verify(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a feature table against features recomputed from sales; fail if any store has a mismatch."""
    report = features.verify_features(
        _read_sales(spark, args), _read_features(spark, args), args.output
    ).result
    if mismatch_count := report.filter("NOT agrees").count():
        raise SystemExit(f"{mismatch_count} stores disagree; see {args.output}")


@_register_command("merge-features", "--sales", "--sales-format", "--load", "--output")
def _merge_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a sales load into the monthly store-day and feature tables, creating them if needed."""
    changes = maintenance.FeatureTables(spark, args.output).merge_and_list_changes(
        _read_sales(spark, args), args.load
    )
    return changes.groupBy("action").count()


@_register_command("merge-sales", "--sales", "--output")
def _merge_sales(spark: SparkSession, args: Namespace) -> None:
    """Upsert a sales load into a table keyed by date, store and SKU."""
    cleaning.upsert_latest_sales(
        inputs.read_parquet(spark, args.sales, RAW_SALES_SCHEMA), args.output
    )


@_register_command("backfill", "--sales", "--sales-format", "--features", "--month")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one month of a monthly feature table from sales."""
    maintenance.backfill_month(_read_sales(spark, args), args.features, args.month)


@_register_command("train", "--features", "--format", "--kind", "--epochs", "--output")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a forecaster, save it with its scalers, and report holdout metrics."""
    if args.epochs and args.kind != "lstm":
        raise SystemExit("--epochs applies only to --kind lstm")
    options = {"settings": TrainingSettings(epochs=args.epochs)} if args.epochs else {}
    report = training.train_forecaster(
        _read_features(spark, args), args.output, args.kind, **options
    ).report
    if report.first().train_sequences == 0:
        raise SystemExit(
            "no store has a sequence before the holdout, so no model was saved"
        )
    return report


@_register_command(
    "fine-tune", "--features", "--format", "--model", "--epochs", "--output"
)
def _fine_tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fine-tune the deployed LSTM and save it as a new release; rerun to resume."""
    settings = replace(
        fine_tuning.FINE_TUNING_SETTINGS,
        epochs=args.epochs or fine_tuning.FINE_TUNING_SETTINGS.epochs,
    )
    return fine_tuning.fine_tune(
        _read_features(spark, args),
        read_releases(spark, args.model),
        args.output,
        settings,
    )


@_register_command("payload", "--features", "--format", "--store")
def _print_payload(spark: SparkSession, args: Namespace) -> None:
    """Print one store's latest 14 feature rows as a JSON scoring request."""
    row = build_payloads(
        _read_features(spark, args).filter(col("store_id") == args.store)
    ).first()
    if row is None or row.error:
        raise SystemExit(row.error if row else SHORT_STORE_ERROR % 0)
    print(json.dumps(json.loads(row.payload), indent=2))


@_register_command("payloads", "--features", "--format", "--output")
def _write_payloads(spark: SparkSession, args: Namespace) -> None:
    """Write every store's latest 14 feature rows as a JSON scoring request."""
    scoring.publish_payloads(_read_features(spark, args), args.output)


@_register_command("score", "--requests", "--model", "--output")
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a request log, writing responses and rejected requests separately."""
    requests = inputs.repartition_small_scan(
        inputs.read_parquet(spark, args.requests, REQUESTS_SCHEMA)
    )
    return (
        scoring.publish_request_scores(
            requests, load_forecaster(spark, args.model), args.output
        )
        .groupBy("status")
        .count()
    )


@_register_command("score-payloads", "--input", "--one-per-file", "--model", "--output")
def _score_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score JSON payload files."""
    payloads = inputs.read_payloads(spark, args.input, args.one_per_file)
    return scoring.publish_payload_scores(
        payloads, load_forecaster(spark, args.model), args.output
    )


@_register_command("forecast", "--features", "--format", "--model", "--output")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Upsert every store's next-day forecast from the deployed LSTM."""
    model = load_deployed_model(read_releases(spark, args.model))
    scoring.publish_next_day_forecasts(_read_features(spark, args), model, args.output)


@_register_command(
    "retrain", "--sales", "--sales-format", "--kind", "--run-id", "--output"
)
def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the resumable retraining pipeline: features, training, payloads and forecasts."""
    return retraining.run_all_stages(
        _read_sales(spark, args), args.output, args.run_id, args.kind
    )


_STREAM_OPTIONS = ("--input", "--output", "--every", "--max-files")


def _read_input_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return inputs.stream_parquet(spark, args.input, schema, args.max_files)


@_register_command("stream-ingest", *_STREAM_OPTIONS)
def _stream_ingest(spark: SparkSession, args: Namespace) -> list[DataStreamWriter]:
    """Ingest sales CSV files as they arrive."""
    return [
        sales_streams.ingest_csv(
            inputs.stream_lines(spark, args.input, args.max_files), args.output
        )
    ]


@_register_command(
    "stream-close-days",
    "--input",
    "--output",
    "--every",
    "--grace-days",
    "--landing-delay",
)
def _stream_daily_totals(
    spark: SparkSession, args: Namespace
) -> list[DataStreamWriter]:
    """Emit each store's daily total once, after the grace period ends."""
    # Read all available files in each micro-batch. A partial delivery would finalize days before the rest is read.
    sales = inputs.stream_parquet(spark, args.input, RAW_SALES_SCHEMA)
    return [
        DayCloser(spark, args.output, args.grace_days, args.landing_delay).writer(sales)
    ]


@_register_command("stream-features", *_STREAM_OPTIONS)
def _stream_features(spark: SparkSession, args: Namespace) -> list[DataStreamWriter]:
    """Update the store-day and feature tables as sales arrive."""
    return [
        sales_streams.refresh_features(
            _read_input_stream(spark, args, RAW_SALES_SCHEMA), args.output
        )
    ]


@_register_command("stream-forecast", "--model", *_STREAM_OPTIONS)
def _stream_forecast(spark: SparkSession, args: Namespace) -> list[DataStreamWriter]:
    """Update each store's next-day forecast as sales arrive."""
    model = load_forecaster(spark, args.model)
    return [
        sales_streams.refresh_forecasts(
            _read_input_stream(spark, args, RAW_SALES_SCHEMA), model, args.output
        )
    ]


@_register_command("stream-retrain", "--model", *_STREAM_OPTIONS)
def _stream_retrain(spark: SparkSession, args: Namespace) -> list[DataStreamWriter]:
    """Incrementally train the deployed LSTM as sales arrive, publishing a release when it improves."""
    return [
        OnlineTrainer(read_releases(spark, args.model), args.output).writer(
            _read_input_stream(spark, args, RAW_SALES_SCHEMA)
        )
    ]


@_register_command("stream-score", "--model", *_STREAM_OPTIONS)
def _stream_score(spark: SparkSession, args: Namespace) -> list[DataStreamWriter]:
    """Score each incoming request once."""
    model = load_forecaster(spark, args.model)
    return [
        request_streams.score_request_stream(
            _read_input_stream(spark, args, REQUESTS_SCHEMA), model, args.output
        )
    ]


@_register_command("stream-outcomes", *_STREAM_OPTIONS)
def _stream_outcomes(spark: SparkSession, args: Namespace) -> list[DataStreamWriter]:
    """Count accepted and rejected requests per hour as they arrive."""
    return [
        request_streams.count_outcomes(
            _read_input_stream(spark, args, REQUESTS_SCHEMA), args.output
        )
    ]


@_register_command("replay", "--input", "--deliveries", "--output")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the next batch of stored sales or requests in arrival order, to test a stream on historical data."""
    replay = Replay(spark, args.output)
    if not replay.is_staged():
        replay = Replay.of_rows(
            spark.read.parquet(args.input), args.output, args.deliveries
        )
    if not replay.deliver_next():
        raise SystemExit("every delivery has landed")
    print(replay.landing)


@_register_command("query", "name", "--data", "--save-to")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a data directory."""
    result = all_queries()[args.name](spark, args.data)
    return tables.publish(result, args.save_to) if args.save_to else result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, then show the first rows of its DataFrame or run the streams it returns."""
    handler, _ = _COMMANDS[args.command]
    result = handler(spark, args)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        run_streams(spark, result, args.every)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    with build_session(f"shelfcast {args.command}") as spark:
        run(spark, args)
