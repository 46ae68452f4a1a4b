"""Shared DataFrame utilities: materialized intermediate results, document keys and skew-safe lookups."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    nvl,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfcast.llm.batches import whole_text
from shelfcast.session import create_scratch_dir, get_checkpoint_dir, with_settings
from shelfcast.sources.files import short_lived_folder

Materializer = Callable[[DataFrame], DataFrame]

# One salt for each bit of a positive bigint.
_NUM_SALTS = 63

# Maximum size of a key filter's bitmap, in 64-bit words.
_BITMAP_WORDS = 1 << 18

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet in shared storage and read it back, so the result survives executor loss."""
    return _write_and_reload(df, f"{create_scratch_dir(df.sparkSession)}/rows")


def materialize_compact(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but use zstd compression and clean up upstream shuffle files after the write."""
    with with_settings(df.sparkSession, _LOW_DISK_CONF):
        return materialize(df)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_compact`` whose tables are deleted when the context exits."""
    with short_lived_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        table_ids = count()

        def materialize_temp(df: DataFrame) -> DataFrame:
            with with_settings(spark, _LOW_DISK_CONF):
                return _write_and_reload(df, f"{temp_dir}/rows{next(table_ids)}")

        yield materialize_temp


def document_key() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key of at least 2**62 derived from the text's hash."""
    surrogate_key = shiftrightunsigned(xxhash64(whole_text()), 2).bitwiseOR(1 << 62)
    return coalesce(col("doc_id").cast("long"), surrogate_key)


class BitmapKeyFilter:
    """Filters rows by approximate membership in ``keys``, a single-column DataFrame, without shuffling them.

    Only a bitmap of the hashed keys is broadcast. Its size is bounded, so the false positive rate grows with the
    number of keys.
    """

    def __init__(self, keys: DataFrame):
        key_hash = xxhash64(*keys.columns)
        word = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
        bit = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        self._bitmap = materialize_compact(
            keys.groupBy(word.alias("sieve_word")).agg(bit_or(bit).alias("sieve_bits"))
        )
        self._is_set = (word == col("sieve_word")) & (
            col("sieve_bits").bitwiseAND(bit) != 0
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return df.join(broadcast(self._bitmap), self._is_set, "semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``caught`` excludes."""
        return df.join(broadcast(self._bitmap), self._is_set, "anti")


@dataclass(frozen=True)
class SaltedKey:
    """Aggregates rows by ``keys`` and joins the result back, using salting to handle skewed keys.

    Each key's rows are hashed into 63 salt buckets by ``spread_by``. The aggregate records which salts occur and is
    replicated only for those, so a key with a single row costs no more than in an unsalted join.
    """

    keys: Sequence[str]
    spread_by: str

    def _salted(self, df: DataFrame) -> DataFrame:
        """Add a non-nullable ``salt``. A nullable one would push a filter to the scans and prevent shuffle reuse."""
        return df.withColumn(
            "salt",
            nvl(pmod(xxhash64(self.spread_by), lit(_NUM_SALTS)).cast("int"), lit(0)),
        )

    def aggregate(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per key, with the ``aggregates`` and the ``salts`` bitmask that ``join`` requires."""
        salts = bit_or(expr("shiftleft(1L, salt)")).alias("salts")
        return self._salted(df).groupBy(*self.keys).agg(salts, *aggregates)

    def join(
        self, df: DataFrame, aggregated: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join the input of ``aggregate`` to its output. Either side may be a subset."""
        salts = col("salts")
        decoded_salts = F.filter(
            sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: getbit(salts, salt) == 1
        )
        used_salts = when(bit_count(salts) == 1, array(bit_count(salts - 1))).otherwise(
            decoded_salts
        )
        replicated = aggregated.withColumn("salt", explode(used_salts)).drop("salts")
        return self._salted(df).join(replicated, [*self.keys, "salt"], how).drop("salt")
