"""Schemas of the inputs and published tables, and size constants shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Each forecast uses 14 daily records; the last 60 days are held out for testing.
HISTORY_ROWS = 14
HOLDOUT_DAYS = 60

# Key columns that identify a series at each of the two forecast grains.
STORE_KEYS = ("store_id",)
STORE_SKU_KEYS = ("store_id", "sku_id")

# The eight daily model features, in the order used by models and requests.
DAY_RECORD_SCHEMA = struct_of(
    total_units=DoubleType(),
    any_promo=IntegerType(),
    dow=IntegerType(),
    month=IntegerType(),
    lag_1=DoubleType(),
    lag_7=DoubleType(),
    roll_mean_7=DoubleType(),
    roll_mean_28=DoubleType(),
)
FEATURE_NAMES = tuple(DAY_RECORD_SCHEMA.names)
INTEGER_FEATURES = tuple(
    field.name for field in DAY_RECORD_SCHEMA if field.dataType == IntegerType()
)
PAST_DEMAND_FEATURES = ("lag_1", "lag_7", "roll_mean_7", "roll_mean_28")
INPUT_WIDTH = HISTORY_ROWS * len(FEATURE_NAMES)

SALE_SCHEMA = struct_of(
    date=DateType(),
    store_id=LongType(),
    sku_id=LongType(),
    units_sold=DoubleType(),
    promo_flag=IntegerType(),
)
RAW_SALES_SCHEMA = struct_of(SALE_SCHEMA, received_at=TimestampNTZType())
CSV_LINES_SCHEMA = struct_of(
    file_id=LongType(),
    line_no=IntegerType(),
    line_text=StringType(),
    received_at=TimestampNTZType(),
)
REQUESTS_SCHEMA = struct_of(
    request_id=LongType(),
    store_id=LongType(),
    history_end=DateType(),
    body=StringType(),
    received_at=TimestampNTZType(),
)

STORE_DAY_KEY_SCHEMA = struct_of(store_id=LongType(), date=DateType())
STORE_DAYS_SCHEMA = struct_of(
    STORE_DAY_KEY_SCHEMA,
    total_units=DoubleType(),
    any_promo=IntegerType(),
    n_rows=LongType(),
)
FEATURES_SCHEMA = struct_of(STORE_DAY_KEY_SCHEMA, DAY_RECORD_SCHEMA)
EVALUATION_SCHEMA = struct_of(
    n=LongType(),
    **dict.fromkeys(
        ("mae", "rmse", "mape", "naive_mae", "improvement_pct"), DoubleType()
    ),
)

# Released model architecture: two LSTM layers of 64 units with four gates each, 32 ReLU units, one output.
LSTM_UNITS = 64
DENSE_UNITS = 32
WEIGHT_SHAPES = {
    "weight_ih_l0": (4 * LSTM_UNITS, len(FEATURE_NAMES)),
    "weight_hh_l0": (4 * LSTM_UNITS, LSTM_UNITS),
    "bias_ih_l0": (4 * LSTM_UNITS,),
    "bias_hh_l0": (4 * LSTM_UNITS,),
    "weight_ih_l1": (4 * LSTM_UNITS, LSTM_UNITS),
    "weight_hh_l1": (4 * LSTM_UNITS, LSTM_UNITS),
    "bias_ih_l1": (4 * LSTM_UNITS,),
    "bias_hh_l1": (4 * LSTM_UNITS,),
    "dense_weight": (DENSE_UNITS, LSTM_UNITS),
    "dense_bias": (DENSE_UNITS,),
    "output_weight": (DENSE_UNITS,),
    "output_bias": (1,),
}
RELEASES_SCHEMA = struct_of(
    model_id=LongType(),
    released_at=TimestampNTZType(),
    x_mean=ArrayType(DoubleType()),
    x_scale=ArrayType(DoubleType()),
    y_mean=DoubleType(),
    y_scale=DoubleType(),
    **dict.fromkeys(WEIGHT_SHAPES, ArrayType(FloatType())),
)
