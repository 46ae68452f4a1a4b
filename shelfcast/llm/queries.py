"""Named queries that run the operators with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfcast.llm.decontamination import with_leaks
from shelfcast.llm.html_text import with_main_text
from shelfcast.llm.licenses import with_licenses
from shelfcast.llm.near_duplicates import group_near_duplicates
from shelfcast.llm.packing import place_pieces
from shelfcast.llm.pii.formats import FORMAT_KINDS
from shelfcast.llm.pii.model import train_span_model
from shelfcast.llm.pii.redaction import with_personal_data
from shelfcast.llm.quality import train_quality_model, with_quality
from shelfcast.llm.tokens import split_into_pieces


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's fixed-format PII spans, plus all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_personal_data(
        read_table(spark, data_dir, "documents"), train_span_model()
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ),
        sha2(serialize_spans(filter_spans(*FORMAT_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as 16 hex digits and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions, phrase labels, all labels and max containment as ``score``."""

    def serialize_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    has_phrase = (size("phrases") > 0).cast("double")
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        serialize_labels(col("phrases.label")).alias("base_labels"),
        serialize_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.containment"), has_phrase).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, max similarity and leak positions."""
    docs_with_leaks = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence assignment, with its token ids replaced by their CRC-32 checksum."""
    pieces = split_into_pieces(docs)
    return place_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence, offset within that sequence and token id checksum."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weakly supervised classifier on the documents and return their quality scores and ``keep`` flags."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(docs, train_quality_model(docs))
    return scored.select("doc_id", "keep", "quality_score", "weak_label", "objections")
