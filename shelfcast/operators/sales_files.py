"""Parse and audit delivered CSV files, represented as one ``line_text`` row per line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions import csv_lines
from shelfcast.functions.common import all_of, with_pushdown_barrier
from shelfcast.functions.validity import is_valid_sale, rejection_reason
from shelfcast.operators.joins import join_lookup
from shelfcast.schemas import SALE_SCHEMA
from shelfcast.session import checkpoint_rows

MALFORMED_LINE = "malformed"

# Files are renumbered in blocks of 2**16 line numbers. Line numbers are 32-bit, so a block has at most
# 2**16 lines and a file at most 2**16 blocks, regardless of file size.
_BLOCK_BITS = 16


def with_parsed_sale(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Parse ``column``, adding a ``malformed`` flag and the five sales columns."""
    raw_fields = {
        field.name: col("texts")[index] for index, field in enumerate(SALE_SCHEMA)
    }
    typed_fields = {
        field.name: raw_fields[field.name].try_cast(field.dataType)
        for field in SALE_SCHEMA
    }
    matches_schema = all_of(
        (raw_fields[name] == "") | value.isNotNull()
        for name, value in typed_fields.items()
    )
    sale = when(
        matches_schema,
        struct(*(value.alias(name) for name, value in typed_fields.items())),
    )
    return (
        lines.withColumn("texts", csv_lines.extract_fields(col(column)))
        .withColumn("sale", with_pushdown_barrier(sale))
        .select(*lines.columns, col("sale").isNull().alias("malformed"), "sale.*")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse all lines except headers and blank lines, adding ``malformed`` and the five sales columns.

    All five columns are null for a malformed line, so cleaning drops it like any row without a store.
    """
    return with_parsed_sale(
        lines.filter(~csv_lines.is_blank_or_header(col("line_text")))
    )


def quarantine_entry() -> Column:
    """Return a struct of ``file``, ``line_text`` and ``reason`` for a rejected parsed line, or null for a valid one."""
    reason = when(col("malformed"), MALFORMED_LINE).otherwise(rejection_reason())
    return when(~is_valid_sale(), struct("file", "line_text", reason.alias("reason")))


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the quarantine entries for parsed lines that are not valid sales."""
    return (
        parsed.filter(~is_valid_sale())
        .select(quarantine_entry().alias("entry"))
        .select("entry.*")
    )


def _fingerprint(position: Column) -> Column:
    """Compute an order-sensitive 128-bit hash of a file's lines. XOR allows partial aggregation within each task."""
    hashes = (
        bit_xor(xxhash64(lit(seed), position.cast("long"), "line_text"))
        for seed in (1, 2)
    )
    return struct(
        *(value.alias(f"lane_{index}") for index, value in enumerate(hashes))
    ).alias("fingerprint")


def _renumbered_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint files with gaps in their line numbers, after renumbering the lines consecutively from 1."""
    blocks = lines.withColumn("block", shiftright("line_no", _BLOCK_BITS))
    lines_before = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - col("count")
    block_offsets = (
        blocks.groupBy("file_id", "block")
        .count()
        .withColumn("lines_before", lines_before)
    )
    position_in_block = row_number().over(
        Window.partitionBy("file_id", "block").orderBy("line_no")
    )
    return (
        blocks.join(block_offsets, ["file_id", "block"])
        .withColumn("position", col("lines_before") + position_in_block)
        .groupBy("file_id")
        .agg(_fingerprint(col("position")))
    )


def _count_lines(lines: DataFrame) -> DataFrame:
    skipped = csv_lines.is_blank_or_header(col("line_text"))
    malformed = col("malformed")
    valid = is_valid_sale()
    first_header = F.min(when(col("line_text") == csv_lines.HEADER, col("line_no")))
    return (
        with_parsed_sale(lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(skipped).alias("skipped_lines"),
            count_if(malformed & ~skipped).alias("malformed_lines"),
            count_if(~malformed & ~valid).alias("invalid_lines"),
            count_if(valid).alias("valid_lines"),
            F.sum(when(valid, col("units_sold")).otherwise(0.0)).alias("valid_units"),
            first_header.eqNullSafe(F.min("line_no")).alias("has_header"),
            ((F.min("line_no") != 1) | (F.max("line_no") != count("*"))).alias(
                "has_holes"
            ),
            _fingerprint(col("line_no")),
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count lines by category per ``file_id``, setting ``duplicate_of`` to the first earlier identical file.

    A single pass counts and fingerprints the files, shuffling one row per file and task. A file's lines are
    read again only if its line numbers have gaps.
    """
    file_stats = checkpoint_rows(_count_lines(lines))
    gapped_files = file_stats.filter("has_holes")
    if n_files := gapped_files.count():
        gapped_lines = join_lookup(
            lines,
            gapped_files.select("file_id"),
            ["file_id"],
            "line_no",
            "left_semi",
            n_files,
        )
        corrected = gapped_files.drop("fingerprint").join(
            _renumbered_fingerprints(gapped_lines), "file_id"
        )
        file_stats = file_stats.filter(~col("has_holes")).unionByName(corrected)
    content_keys = ["n_lines", "fingerprint"]
    originals = file_stats.groupBy(*content_keys).agg(
        F.min("file_id").alias("original"), count("*").alias("copies")
    )
    return (
        join_lookup(
            file_stats,
            originals.filter(col("copies") > 1),
            content_keys,
            "file_id",
            "left",
        )
        .withColumn(
            "duplicate_of", when(col("original") < col("file_id"), col("original"))
        )
        .select(*file_stats.drop("has_holes", "fingerprint").columns, "duplicate_of")
    )
