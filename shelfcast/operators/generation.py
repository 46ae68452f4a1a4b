"""Synthetic daily sales for a real assortment, used to size and test the jobs before real history is available.

Every random value is derived from a hash of the seed, a stream name and the row key. The output is therefore
deterministic regardless of partitioning, row order or task retries.
"""

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    greatest,
    lit,
    log1p,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from shelfcast.functions.calendar import demand_factor
from shelfcast.operators.defects import inject_defects_by_hash
from shelfcast.schemas import SALE_SCHEMA, STORE_SKU_KEYS

FIRST_DAY = datetime.date(2022, 1, 1)
LAST_DAY = datetime.date(2025, 12, 31)

# Demand model parameters: uniform distribution bounds, noise standard deviation and promotion probability.
STORE_BASE_RANGE = (20.0, 200.0)
SKU_BASE_RANGE = (0.5, 5.0)
PROMOTION_LIFT_RANGE = (1.4, 2.2)
NOISE_STDDEV = 0.15
PROMOTION_PROBABILITY = 0.03

_ROW_KEY = ("date", *STORE_SKU_KEYS)
_TERMS = ("store_base", "sku_base", "factor", "noise", "lift")


def generate_synthetic_sales(
    pairs: DataFrame,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
    seed: int = 42,
) -> DataFrame:
    """Generate one sale per day for each distinct ``store_id`` and ``sku_id``, with its multiplicative demand terms.

    Exactly one row in 500 is then corrupted: half get units of -1 and half get null units.
    """

    def seeded_hash(stream: str, keys: tuple[str, ...] = _ROW_KEY) -> Column:
        return xxhash64(lit(seed), lit(stream), *keys)

    def uniform(
        stream: str,
        keys: tuple[str, ...] = _ROW_KEY,
        bounds: tuple[float, float] = (0.0, 1.0),
    ) -> Column:
        low, high = bounds
        return low + (high - low) * (
            shiftrightunsigned(seeded_hash(stream, keys), 11) / 2.0**53
        )

    standard_normal = sqrt(-2 * log1p(-uniform("noise size"))) * cos(
        2 * math.pi * uniform("noise angle")
    )
    is_promo = uniform("promotion") < PROMOTION_PROBABILITY
    demand_terms = pairs.withColumn(
        "date", explode(sequence(lit(first_day), lit(last_day)))
    ).withColumns(
        {
            "promo_flag": is_promo.cast("int"),
            "store_base": uniform("store", ("store_id",), STORE_BASE_RANGE),
            "sku_base": uniform("article", ("sku_id",), SKU_BASE_RANGE),
            "factor": demand_factor(col("date"), lit(first_day.year)),
            "noise": 1 + NOISE_STDDEV * standard_normal,
            "lift": when(
                is_promo, uniform("lift", bounds=PROMOTION_LIFT_RANGE)
            ).otherwise(1.0),
            "ticket": seeded_hash("defect"),
        }
    )
    units = rint(greatest(math.prod(map(col, _TERMS)), lit(0.0)))
    return inject_defects_by_hash(demand_terms.withColumn("units_sold", units)).select(
        *SALE_SCHEMA.names, *_TERMS
    )
