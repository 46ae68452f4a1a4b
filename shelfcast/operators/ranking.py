"""Global prefix sums and order statistics, computed without moving the table to a single partition."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, shiftright, spark_partition_id

from shelfcast.functions.common import any_of
from shelfcast.session import checkpoint_rows

_BITS_PER_PASS = 14


def with_running_offset(df: DataFrame, order_by: Column, weight_col: str) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight_col`` ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned and summed within each partition. Only one total per partition is collected.
    """
    partitioned = checkpoint_rows(
        df.repartitionByRange(order_by).withColumn("range_no", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("range_no").sum(weight_col).collect())
    offsets = [0]
    for partition_id in range(max(totals, default=0)):
        offsets.append(offsets[-1] + totals.get(partition_id, 0))
    partition_offset = array(*(lit(offset).cast("long") for offset in offsets))[
        col("range_no")
    ]
    local_offset = F.sum(weight_col).over(
        Window.partitionBy("range_no").orderBy(order_by)
    ) - col(weight_col)
    return partitioned.withColumn("offset", partition_offset + local_offset).drop(
        "range_no"
    )


class _Search(NamedTuple):
    """Radix select state: the target is the ``rank``-th smallest of the ``size`` values in ``[low, high]``."""

    low: int
    high: int
    rank: int
    size: float

    def narrowed(self, histogram: Sequence[tuple[int, int]], shift: int) -> "_Search":
        rank = self.rank
        for bucket, size in histogram:
            low = bucket << shift
            if self.low <= low <= self.high:
                if rank <= size:
                    return _Search(low, low + (1 << shift) - 1, rank, size)
                rank -= size
        raise ValueError("a rank exceeds the number of rows")


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list[int]:
    """Return the exact values of a bigint column at the given 1-based ascending ranks, without sorting it.

    Uses radix select: each pass builds a histogram of the next 14 bits and keeps the bucket containing the rank,
    collecting at most 2**14 counts per rank. Uniform values need two passes, or three from 268 million rows up.
    """
    value = col(column)
    searches = [_Search(-(2**63), 2**63 - 1, rank, float("inf")) for rank in ranks]
    shift = 64
    while searches and shift > 0:
        can_collect = all(search.size <= 2**_BITS_PER_PASS for search in searches)
        shift = 0 if can_collect else max(shift - _BITS_PER_PASS, 0)
        candidates = df.filter(
            any_of(value.between(search.low, search.high) for search in searches)
        )
        histogram = sorted(
            candidates.groupBy(shiftright(value, shift)).count().collect()
        )
        searches = [search.narrowed(histogram, shift) for search in searches]
    return [search.low for search in searches]
