"""Test data builders. All sales, files, requests and models, including their defects, are synthetic."""

import datetime as dt
import json
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schemas import (
    CSV_LINES_SCHEMA,
    RAW_SALES_SCHEMA,
    RELEASES_SCHEMA,
    REQUESTS_SCHEMA,
    WEIGHT_SHAPES,
)

FIRST_DAY = dt.date(2023, 12, 20)
HEADER = "date,store_id,sku_id,units_sold,promo_flag"
NAN, INFINITY = float("nan"), float("inf")


def make_date(day_number: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=day_number)


def make_timestamp(day_number: int, hours: float = 23) -> dt.datetime:
    return dt.datetime.combine(make_date(day_number), dt.time()) + dt.timedelta(
        hours=hours
    )


def sale(day_number, store=1, units=1.0, sku=100, promo=0, received=None) -> dict:
    return {
        "date": None if day_number is None else make_date(day_number),
        "store_id": store,
        "sku_id": sku,
        "units_sold": units,
        "promo_flag": promo,
        "received_at": received or make_timestamp(day_number or 0),
    }


def make_store_sales(
    store: int,
    day_numbers: Iterable[int],
    base_units: float = 100.0,
    skus: Sequence[int] = (100,),
) -> list[dict]:
    """Generate sales with weekend uplift, yearly seasonality, promotions and noise, rounded to 0.25 units."""
    rng, rows = random.Random(store), []
    for day_number in day_numbers:
        seasonality = (1.3 if make_date(day_number).weekday() >= 4 else 0.9) * (
            1 + 0.2 * math.sin(day_number / 58)
        )
        for sku in skus:
            promo = int(rng.random() < 0.05)
            units = (
                base_units
                * seasonality
                * (1 + sku % 3)
                * (1 + 0.5 * promo)
                * rng.uniform(0.7, 1.3)
            )
            rows.append(sale(day_number, store, round(4 * units) / 4, sku, promo))
    return rows


def make_chain_sales(n_stores: int, n_days: int) -> list[dict]:
    return [
        row
        for store in range(n_stores)
        for row in make_store_sales(store, range(n_days), 60 + 25 * store)
    ]


def make_edge_case_sales() -> list[dict]:
    rng, end = random.Random(7), 430
    rows = [
        *make_store_sales(
            0, range(end), 20, skus=range(100, 105)
        ),  # skewed key: over a third of all rows
        *make_store_sales(
            1, (n for n in range(end) if make_date(n).weekday() != 6), skus=(100, 101)
        ),  # closed on Sundays
        *make_store_sales(2, [*range(60), *range(385, end)]),  # reopened after a year
        *make_store_sales(3, range(200), skus=(102,)),  # permanently closed
        *make_store_sales(4, range(end - 30, end)),  # opened during the holdout period
        *make_store_sales(5, range(end - 68, end)),  # one training row
        *make_store_sales(
            6, [*range(100, 130), *range(end - 3, end)]
        ),  # reopened in the last week
        *make_store_sales(-9, range(300, end), 40),
        *make_store_sales(2**40, range(330, 360)),
        *make_store_sales(
            10, (n for n in range(-470, end) if make_date(n).weekday() >= 4)
        ),  # weekends only
        *(
            row
            for length in (1, 7, 8, 20, 21, 22)
            for row in make_store_sales(100 + length, range(90, 90 + length))
        ),
        *(sale(n, 20, 5.0) for n in range(320, end)),  # constant demand
        *(
            sale(n, 21, 0.0, sku=777, promo=n % 2) for n in range(320, end)
        ),  # zero demand
        *(sale(n, 28, [0.0, 1.0, 0.0, 40.0][n % 4]) for n in range(6)),  # lumpy demand
        *(
            sale(n, 28, [0.0, 2.0][n % 2], sku=101) for n in range(6)
        ),  # intermittent demand
        *(sale(n, 28, [1.0, 30.0][n % 2], sku=102) for n in range(6)),  # erratic demand
        *(sale(n, 22, -1.0) for n in range(10)),  # only invalid rows
        *(
            sale(n, 23, 3.0, promo=None) for n in range(400, end)
        ),  # promo_flag is always null
        *(
            sale(n, 24, 1.0 + n % 5, promo=0 if n < 180 or n > 424 else None)
            for n in range(100, end)
        ),
        sale(
            -800, 25, 2.0, sku=None
        ),  # sets the earliest year without forming a series
        sale(50, 1, 8.0, promo=2),
        sale(end + 5, 26, 4.0, received=make_timestamp(100)),  # dated in the future
        sale(
            120, 27, 1.0, received=make_timestamp(122, 0)
        ),  # arrives exactly at its day's lateness cutoff
        sale(
            120, 27, 2.0, received=make_timestamp(122, 0) - dt.timedelta(microseconds=1)
        ),
        sale(30, 3, 9.0, received=make_timestamp(end - 1)),  # arrives over a year late
        sale(
            89, 108, 9.0, received=make_timestamp(end - 1)
        ),  # late-arriving first day: the store's eighth day becomes its ninth
        sale(95, 107, 6.0, received=make_timestamp(end - 2)),
        sale(390, 2, 50.0, received=make_timestamp(end - 2)),
    ]
    corruptions = [
        ("units_sold", invalid_value) for invalid_value in (None, NAN, -1.0, -0.25)
    ]
    corruptions += [
        (name, None) for name in ("date", "store_id", "sku_id", "promo_flag")
    ]
    for row in [row for row in rows if row["store_id"] in (0, 1, 3)]:
        random_value = rng.random()
        late_arrival = min(
            row["received_at"] + dt.timedelta(days=rng.choice([1, 2, 9, 70])),
            make_timestamp(end - 1),
        )
        if random_value < 0.04:
            row.update([rng.choice(corruptions)])
        elif random_value < 0.06:
            rows += [dict(row)] * rng.choice([1, 3])
        elif random_value < 0.08:
            updates = {
                "units_sold": rng.choice([row["units_sold"], 1.5]),
                "promo_flag": rng.choice([None, 1]),
            }
            rows.append(
                {
                    **row,
                    **updates,
                    "received_at": rng.choice([late_arrival, row["received_at"]]),
                }
            )
        elif random_value < 0.14:
            row["received_at"] = late_arrival
    rng.shuffle(rows)
    return rows


PARSEABLE_LINES = [
    "2024-02-29,1,2,3,0",
    ' "2024-03-01" , "1" ,"2", 1.2000e+01 ,"" ',
    "2024-03-02,+1,-2,+.5,-0",
    "2024-03-03,0000000000000000000000001,9223372036854775807,5.,2147483647",
    "2024-03-04,1,,NaN,",
    "2024-03-05,1,2,-1,1",
    "2024-03-06,,2,4E-2,1",
    ",,,,",
    '"", , ,"",',
]
MALFORMED_LINES = [
    " ",
    f" {HEADER}",
    HEADER.upper(),
    "# склад закрыт",
    "2024-03-01,1,2,3",
    "2024-03-01,1,2,3,0,",
    "2024-03-01;1;2;3;0",
    "2023-02-29,1,2,3,0",
    "0000-01-01,1,2,3,0",
    "2024-3-1,1,2,3,0",
    "01/03/2024,1,2,3,0",
    "2024-03-01T10:00,1,2,3,0",
    "2024-03-01,9223372036854775808,2,3,0",
    "2024-03-01,1,2.9E+12,3,0",
    "2024-03-01,١,2,3,0",
    "2024-03-01,1 1,2,3,0",
    "2024-03-01,1,2,3,2147483648",
    "2024-03-01,1,2,3,0.0",
    "2024-03-01,1,2,3,0\r",
    "2024-03-01,1,2,3,0\n",
    "2024-03-01,\t1,2,3,0",
    '2024-03-01," 1",2,3,0',
    '2024-03-01,""1"",2,3,0',
    '2024-03-01,"1,2,3,0',
    '2024-03-01,1,2,"12,5",0',
    *(
        f"2024-03-01,1,2,{units},0"
        for units in ("nan", "-NaN", "Infinity", "12d", "0x1p3", ".", "1e", "1_0")
    ),
    "2024-03-01,1,2," + "9" * 20_000 + "x,0",
]


def make_file_lines(
    file_id: int, texts: Iterable[str], line_numbers: Iterable[int] | None = None
) -> list[dict]:
    numbered_lines = zip(line_numbers or range(1, 2**31), texts)
    file_metadata = {"file_id": file_id, "received_at": make_timestamp(file_id)}
    return [
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def to_csv_lines(sales: Iterable[dict]) -> list[str]:
    return [
        ",".join(
            "" if row[name] is None else str(row[name]) for name in HEADER.split(",")
        )
        for row in sales
    ]


def make_edge_case_lines() -> list[dict]:
    lines = [
        HEADER,
        *to_csv_lines(make_store_sales(0, range(40)) + make_store_sales(50, range(40))),
    ]
    return [
        *make_file_lines(1, lines),
        *make_file_lines(2, [*PARSEABLE_LINES, "", HEADER, *MALFORMED_LINES]),
        *make_file_lines(3, lines),
        *make_file_lines(
            4, lines, range(5, 10**8, 40_000)
        ),  # same lines with non-contiguous line numbers
        *make_file_lines(
            5, [lines[0], lines[2], lines[1], *lines[3:]]
        ),  # same lines in a different order
        *make_file_lines(6, [HEADER]),
        *make_file_lines(7, [HEADER], [0]),
        *make_file_lines(8, [HEADER, "", ""]),
        *make_file_lines(9, ["", HEADER]),
    ]


def make_daily_records(count: int = 14, seed: int = 0) -> list[dict]:
    """Generate consecutive daily records, oldest first."""
    rng = random.Random(seed)
    totals = [float(rng.randrange(50, 400)) for _ in range(28 + count)]
    return [
        {
            "total_units": totals[n],
            "any_promo": rng.randrange(2),
            "dow": (n + seed) % 7 + 1,
            "month": 3,
            "lag_1": totals[n - 1],
            "lag_7": totals[n - 7],
            "roll_mean_7": sum(totals[n - 7 : n]) / 7,
            "roll_mean_28": sum(totals[n - 28 : n]) / 28,
        }
        for n in range(28, 28 + count)
    ]


def make_request_body(history) -> str:
    return json.dumps({"history": history})


def make_body_with_field(field: str, json_text: str, count: int = 14) -> str:
    """Build a well-formed request body, then replace one field of the third record with raw ``json_text``."""
    history = make_daily_records(count)
    history[2][field] = "placeholder"
    return make_request_body(history).replace('"placeholder"', json_text)


def make_edge_case_bodies() -> list[str | None]:
    valid_body = make_request_body(make_daily_records())
    history = json.dumps(make_daily_records())
    values = [
        "true",
        "false",
        '"true"',
        '" 3 "',
        '"3.0"',
        '"+3e0"',
        '".5"',
        '"\\t3"',
        '"3,5"',
        '""',
        '"NaN"',
        '"0x3"',
    ]
    values += [
        "null",
        "3.0",
        "3.5",
        "-7",
        "2147483647",
        "2147483648",
        "1e999",
        '"1e999"',
        "[3]",
        '{"value": 3}',
    ]
    values += [
        "NaN",
        "Infinity",
        "03",
        "+3",
        "3.",
        "'3'",
        '3, "dow": "x"',
        '"x", "dow": 3',
        '3, "dow": null',
    ]
    return [
        *(make_request_body(make_daily_records(seed=seed)) for seed in range(12)),
        *(
            make_request_body(make_daily_records(count))
            for count in (0, 1, 13, 15, 400)
        ),
        *(
            make_body_with_field(field, value)
            for field in ("dow", "lag_7")
            for value in values
        ),
        *(
            make_request_body([*make_daily_records(13), invalid_record])
            for invalid_record in (
                7,
                None,
                "",
                [1, 2],
                {},
                json.dumps(make_daily_records(1)[0]),
            )
        ),
        *(
            None,
            "",
            " ",
            "null",
            "{}",
            "store=1",
            history,
            valid_body[:-1],
            valid_body[:200],
            valid_body.replace('"', "'"),
        ),
        *(
            valid_body + suffix
            for suffix in (
                " x",
                "]",
                ",",
                valid_body,
                ',{"end":true}',
                ',{"end":true}]}',
                "/**/",
                " \r\n",
            )
        ),
        *(
            make_request_body(invalid_history)
            for invalid_history in (None, 3, history, make_daily_records(1)[0])
        ),
        make_body_with_field("dow", '"x"', count=13),
        make_request_body(make_daily_records()[::-1]),
        make_request_body(make_daily_records(15)[:6] + make_daily_records(15)[7:]),
        make_request_body(
            [{**record, "dow": record["dow"] - 1} for record in make_daily_records()]
        ),
        make_request_body(
            [
                {name: str(value) for name, value in reversed(record.items())}
                for record in make_daily_records()
            ]
        ),
        json.dumps(
            {
                "note": 'ok ✅ "quoted" \\',
                "end": 1,
                "history": make_daily_records(),
                "unreadable": 0,
            },
            indent=2,
        ),
        valid_body.replace("history", "History"),
        valid_body.replace("history", " history"),
        valid_body.replace("history", "hist\\u006fry"),
        valid_body.replace('"dow"', '"DOW"', 1),
        valid_body.replace('"dow"', '"DOW": "x", "dow"'),
        valid_body.replace("}]", "},]"),
        '{"history": 5, "history": ' + history + "}",
        '{"history": ' + history + ', "history": 5}',
        '{"note": "a\tb", "history": ' + history + "}",
    ]


def make_request(
    request_id: int, body: str | None, store=1, history_end=None, received=None
) -> dict:
    return {
        "request_id": request_id,
        "store_id": store,
        "history_end": history_end,
        "body": body,
        "received_at": received or make_timestamp(400, request_id / 5),
    }


def make_edge_case_requests() -> list[dict]:
    # The request log spans the start of daylight saving time in New York.
    start = dt.datetime(2024, 3, 9, 20)
    step = dt.timedelta(minutes=10)
    rows = [
        make_request(
            n,
            body,
            [0, 1, None, 999][n % 4],
            None if n % 7 == 6 else make_date(78 + n % 5),
            start + n * step,
        )
        for n, body in enumerate(make_edge_case_bodies())
    ]
    retries = [
        row | {"request_id": -1 - n, "received_at": row["received_at"] + step}
        for n, row in enumerate(rows[:8])
    ]
    return rows + retries + rows[::9] + [rows[0]] * 70


def make_release(model_id: int) -> dict:
    rng = np.random.default_rng(model_id)
    return {
        "model_id": model_id,
        "released_at": make_timestamp(100 - model_id),
        "x_mean": [200.0 + model_id, 0.3, 4.0, 6.5, 201.0, 202.0, 203.0, 204.0],
        "x_scale": [120.0, 0.5, 2.0, 3.4, 121.0, 122.0, 110.0, 100.0 + model_id],
        "y_mean": 20.0 + model_id,
        "y_scale": 125.0,
        **{
            name: rng.normal(0, 0.15, math.prod(shape)).astype(np.float32)
            for name, shape in WEIGHT_SHAPES.items()
        },
    }


def to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = RAW_SALES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_data_folder(
    folder: Path, sales=(), lines=(), requests=(), model_ids=(3, 11, 7)
) -> str:
    tables = {
        "raw_sales": to_arrow_table(sales, RAW_SALES_SCHEMA),
        "sales_csv_lines": to_arrow_table(lines, CSV_LINES_SCHEMA),
        "predict_requests": to_arrow_table(requests, REQUESTS_SCHEMA),
        "model_releases": to_arrow_table(
            [make_release(model_id) for model_id in model_ids], RELEASES_SCHEMA
        ),
    }
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
