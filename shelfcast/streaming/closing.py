"""Close trading days as sales arrive. Every valid sale is counted in one total or recorded as late with a reason.

Days are closed by receipt time rather than sale date, which a mistyped year could push far into the future. The
watermark is kept in a table because Spark's built-in watermarking silently drops late rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, greatest, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StringType

from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.daily import add_store_days, aggregate_store_days
from shelfcast.schemas import RAW_SALES_SCHEMA, STORE_DAYS_SCHEMA, struct_of
from shelfcast.session import cached
from shelfcast.sources.tables import Table, create_small_dataframe, replacing_all
from shelfcast.streaming.batches import for_each_batch

RECEIVED_LATE = "received_late"
LANDED_LATE = "landed_late"
LATE_SALES_SCHEMA = struct_of(RAW_SALES_SCHEMA, reason=StringType())

_WATERMARK_SCHEMA = struct_of(closed_through=DateType())


class DayCloser:
    """Maintains the ``closed_days``, ``open_days`` and ``late_sales`` tables under one directory.

    A day closes ``grace_days`` after it ends, and its totals are then appended once and never updated. A sale
    received from then on is recorded as ``RECEIVED_LATE``, regardless of batch boundaries. If files can land out of
    receipt order, ``landing_delay`` sets the allowed delay, and totals are held back for that long. A sale that was
    received on time but lands after its day has closed is recorded as ``LANDED_LATE``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grace_days: int = 1,
        landing_delay: str = "0 seconds",
    ):
        self._output = output
        self._grace_days = grace_days
        self._landing_delay = landing_delay
        self.closed_days = Table(spark, f"{output}/closed_days", STORE_DAYS_SCHEMA)
        self.open_days = Table(spark, f"{output}/open_days", STORE_DAYS_SCHEMA)
        self.late_sales = Table(spark, f"{output}/late_sales", LATE_SALES_SCHEMA)
        self._clock = Table(spark, f"{output}/clock", _WATERMARK_SCHEMA)

    def writer(self, sales_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that passes each micro-batch of sales to ``take``."""
        return for_each_batch(sales_df, self._output, self.take)

    def take(self, sales_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Each write depends only on tables not yet updated, so retries are idempotent."""
        self.open_days.recover()
        self._clock.recover()
        valid_df = filter_valid_sales(sales_df)
        date = col("date")
        received_at = col("received_at")
        (previous_watermark,) = self._clock.read().first() or (None,)
        receipt_cutoff = F.max(received_at) - lit(self._landing_delay).cast("interval")
        (new_watermark,) = valid_df.agg(
            greatest(
                lit(previous_watermark).cast("date"),
                self._last_closed_at(receipt_cutoff),
            )
        ).first()

        late_reason = when(
            date <= self._last_closed_at(received_at), RECEIVED_LATE
        ).when(date <= previous_watermark, LANDED_LATE)
        self.late_sales.append(
            valid_df.withColumn("reason", late_reason).filter(late_reason.isNotNull()),
            label,
        )
        is_closed = coalesce(date <= new_watermark, lit(False))
        with cached(
            add_store_days(
                self.open_days.read(),
                aggregate_store_days(valid_df.filter(late_reason.isNull())),
            )
        ) as store_days_df:
            self.closed_days.append(store_days_df.filter(is_closed), label)
            self.open_days.upsert(
                store_days_df.filter(~is_closed), replacing_all, label
            )
        self._clock.upsert(
            create_small_dataframe(
                sales_df.sparkSession,
                _WATERMARK_SCHEMA,
                {"closed_through": new_watermark},
            ),
            replacing_all,
            label,
        )

    def _last_closed_at(self, timestamp: Column) -> Column:
        return date_sub(to_date(timestamp), 1 + self._grace_days)
