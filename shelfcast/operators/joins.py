"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

# Broadcast threshold in rows: tens of megabytes for a table with a few numeric columns.
BROADCAST_ROWS = 1_000_000

_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup`` with one row per key, using an inner, left or semi join.

    If ``lookup_rows`` is given and within the threshold, the lookup is broadcast and ``df`` is not shuffled.
    Otherwise each key is salted into 16 buckets by hashing ``salt_by``, and the lookup is replicated per bucket;
    adaptive query execution splits any partitions that are still too large.
    """
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(join_keys), how)
    salted = df.withColumn("salt", pmod(F.hash(salt_by), lit(_SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")
