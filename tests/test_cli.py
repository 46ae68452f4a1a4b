"""End-to-end CLI tests that chain commands as a user would, each reading an earlier command's output."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.queries.catalog import all_queries
from shelfcast.schemas import RAW_SALES_SCHEMA, REQUESTS_SCHEMA
from tests import builders
from tests.comparing import assert_same_rows

SALES = builders.make_chain_sales(2, 110)
FEATURE_ROW_COUNT = 2 * (110 - 7)
LATE_SALE = builders.sale(15, units=500.0)


class Workspace:
    """Directory of input files for running CLI commands. ``@name`` in a command expands to a path inside it."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        requests = [
            builders.make_request(
                1, builders.make_request_body(builders.make_daily_records())
            ),
            builders.make_request(2, "{"),
        ]
        self.put("sales/1.parquet", builders.to_arrow_table(SALES, RAW_SALES_SCHEMA))
        self.put(
            "requests/1.parquet", builders.to_arrow_table(requests, REQUESTS_SCHEMA)
        )
        self.put(
            "csv/1.csv", "\n".join([builders.HEADER, *builders.to_csv_lines(SALES)])
        )
        builders.write_data_folder(folder / "data", sales=SALES)

    def put(self, relative_path: str, content) -> None:
        path = self.folder / relative_path
        path.parent.mkdir(exist_ok=True)
        if isinstance(content, str):
            path.write_text(content)
        else:
            pq.write_table(content, path)

    def run(self, command: str) -> None:
        argv = [arg.replace("@", f"{self.folder}/") for arg in command.split()]
        cli.run(self.spark, cli.build_parser().parse_args(argv))

    def read(self, table: str):
        return self.spark.read.parquet(f"{self.folder}/{table}")


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path)


def test_csv_input_to_scored_payloads_end_to_end(work):
    work.run("csv-features --input @csv --output @built")
    work.run(
        "verify --sales @csv --sales-format csv --features @built/features --format csv --output @verified"
    )
    work.run(
        "verify --sales @sales --features @built/features --format csv --output @verified"
    )
    work.run(
        "train --features @built/features --format csv --epochs 1 --output @trained"
    )
    work.run("payloads --features @built/features --format csv --output @made")
    work.run(
        "score-payloads --input @made/payloads --model @trained/model --output @answers"
    )
    work.run(
        "forecast --features @built/features --format csv --model @trained/model --output @nightly"
    )

    assert work.read("trained/report").first().n == 2 * 60
    columns = ("store_id", "predicted_units_next_day")
    assert work.read("answers").count() == 2
    assert_same_rows(
        work.read("answers").select(*columns),
        work.read("nightly/forecasts").select(*columns),
    )


def test_csv_sales_columns_are_resolved_by_header(work):
    swapped = [
        sale | {"store_id": sale["sku_id"], "sku_id": sale["store_id"]}
        for sale in SALES
    ]
    work.put(
        "swapped/1.csv",
        "\n".join(
            [
                "date,sku_id,store_id,units_sold,promo_flag",
                *builders.to_csv_lines(swapped),
            ]
        ),
    )
    work.run("features --sales @swapped --sales-format csv --output @features")
    work.run("verify --sales @sales --features @features --output @verified")


def test_feature_job_processes_generated_sales(work):
    work.run("generate --sales @sales --output @generated")
    work.run("csv-features --input @generated --output @built")
    n_rows = 2 * 1461
    assert (
        work.spark.read.csv(f"{work.folder}/built/features", header=True).count()
        == n_rows - n_rows // 500 - 2 * 7
    )


def test_single_store_payload_can_be_printed_saved_and_scored(work, capsys):
    work.run("features --sales @sales --output @features")
    capsys.readouterr()
    work.run("payload --features @features --store 1")
    payload = capsys.readouterr().out
    assert [record["total_units"] for record in json.loads(payload)["history"]] == [
        s["units_sold"] for s in SALES[-14:]
    ]

    work.put("saved/payload.json", payload)
    work.run(
        "score-payloads --input @saved --one-per-file --model @data/model_releases.parquet --output @answers"
    )
    assert [row.status for row in work.read("answers").collect()] == ["ok"]
    with pytest.raises(SystemExit, match="expected 14 rows, got 0"):
        work.run("payload --features @features --store 77")


def test_verification_fails_until_stale_months_are_backfilled(work):
    work.run("merge-features --sales @sales --load first --output @tables")
    work.put("sales/2.parquet", builders.to_arrow_table([LATE_SALE], RAW_SALES_SCHEMA))
    for month in ("2024-01", "2024-02"):
        with pytest.raises(SystemExit, match="1 stores disagree"):
            work.run(
                "verify --sales @sales --features @tables/features --output @verified"
            )
        work.run(f"backfill --sales @sales --features @tables/features --month {month}")
    work.run("verify --sales @sales --features @tables/features --output @verified")


def test_training_fails_with_insufficient_history(work):
    work.put(
        "young/1.parquet",
        builders.to_arrow_table(builders.make_chain_sales(1, 40), RAW_SALES_SCHEMA),
    )
    work.run("features --sales @young --output @features")
    with pytest.raises(SystemExit, match="no model was saved"):
        work.run("train --features @features --output @trained")


def test_fine_tuned_release_can_score_requests(work):
    work.run("features --sales @sales --output @features")
    work.run(
        "fine-tune --features @features --model @data/model_releases.parquet --epochs 1 --output @tuned"
    )
    work.run("score --requests @requests --model @tuned/releases --output @scored")
    assert [
        work.read(table).count()
        for table in ("tuned/epochs/12", "scored/responses", "scored/rejects")
    ] == [1] * 3


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("clean --sales @sales", "out/clean", len(SALES)),
        ("monthly-features --sales @sales", "out", FEATURE_ROW_COUNT),
        ("publish --sales @sales", "out/features", FEATURE_ROW_COUNT),
        ("import-sales --input @csv", "out", len(SALES)),
        ("spoil --sales @sales", "out/answer_key", len(SALES)),
        ("merge-sales --sales @sales", "out", len(SALES)),
        ("retrain --sales @sales --kind linear --run-id monday", "out/forecasts", 2),
        (
            "stream-forecast --input @sales --model @data/model_releases.parquet",
            "out/forecasts",
            2,
        ),
        (
            "stream-retrain --input @sales --model @data/model_releases.parquet",
            "out/trials",
            1,
        ),
        (
            "stream-score --input @requests --model @data/model_releases.parquet",
            "out/responses",
            1,
        ),
        ("stream-outcomes --input @requests", "out/hourly_outcomes", 2),
    ],
)
def test_command_writes_output_table(work, command, table, rows):
    work.run(f"{command} --output @out")
    assert work.read(table).count() == rows


def test_days_are_closed_after_grace_period(work):
    work.run("stream-close-days --input @sales --grace-days 3 --output @out")
    assert (
        work.spark.read.parquet(f"{work.folder}/out/closed_days").count()
        == len(SALES) - 2 * 4
    )


def test_historical_sales_can_be_replayed_as_a_stream(work):
    counts = []
    for _ in range(2):
        work.run("replay --input @sales --deliveries 2 --output @replay")
        work.run("stream-features --input @replay/landing --output @out")
        counts.append(work.read("out/features").count())
    assert 0 < counts[0] < counts[1] == FEATURE_ROW_COUNT
    with pytest.raises(SystemExit, match="every delivery"):
        work.run("replay --input @sales --output @replay")


def test_backlog_is_ingested_in_multiple_micro_batches(work):
    work.put("csv/2.csv", builders.to_csv_lines([LATE_SALE])[0])
    work.run("stream-ingest --input @csv --max-files 1 --output @out")
    assert work.read("out/clean").select("load").distinct().count() == 2
    assert work.read("out/clean").count() == len(SALES) + 1


def test_named_query_result_is_saved_to_given_path(work):
    work.run("query store_daily --data @data --save-to @saved")
    assert work.read("saved").count() == len(SALES)


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_module_entry_point_runs_job_in_new_spark_session(work):
    command = [
        "features",
        "--sales",
        f"{work.folder}/sales",
        "--output",
        f"{work.folder}/features",
    ]
    package_parent = Path(cli.__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-m", "shelfcast", *command],
        cwd=package_parent,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (
        result.returncode == 0
        and f"built {FEATURE_ROW_COUNT} feature rows for 2 stores" in result.stderr
    )
