"""The five stages together. The documents and what is planted in them are made up for the tests."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfcast.llm.frames import materialize
from tests.llm.texts import make_documents_df, make_prose
from tests.stopping import simulate_executor_loss

BENCHMARK_ITEM = make_prose(30, seed=100)
CLEAN_DOCS = {n: make_prose(80 + n, seed=n) for n in range(30)}
DIRTY_DOCS = {
    40: "BUY!!! " * 60,
    41: CLEAN_DOCS[3].lower(),
    42: f"{make_prose(50, seed=42)} {BENCHMARK_ITEM}",
    43: f"{make_prose(50, seed=43)} Ask kim@example.org.",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    columns = {
        "lang": lit("en"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    docs = make_documents_df(spark, (CLEAN_DOCS | DIRTY_DOCS).items()).withColumns(
        columns
    )
    docs.coalesce(2).write.parquet(f"{base_dir}/documents.parquet")
    make_documents_df(spark, [(1, BENCHMARK_ITEM)]).toDF(
        "item_id", "text"
    ).write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


def test_pipeline_applies_each_stage_and_tolerates_executor_loss(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    schema, dropped_ids = docs.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.schema == schema
        dropped_ids.append(
            sorted(
                (CLEAN_DOCS | DIRTY_DOCS).keys()
                - {row.doc_id for row in docs.collect()}
            )
        )
    assert dropped_ids == [[40], [40, 41], [40, 41, 42], [40, 41, 42]]
    texts = dict(
        docs.filter("n_chars = length(text)").select("doc_id", "text").collect()
    )
    assert texts == CLEAN_DOCS | {
        43: DIRTY_DOCS[43].replace("kim@example.org", "[EMAIL]")
    }

    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path: str) -> None:
        original_write(writer, path)
        simulate_executor_loss(spark)

    with mock.patch.object(DataFrameWriter, "parquet", write_with_executor_loss):
        packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(packed_df.collect()) == sorted(
        corpus_pipeline.pack(spark, docs, corpus_dir).collect()
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        ("quality", 10),
        ("near_duplicates", 9),
        ("decontamination", 15),
        ("personal_data", 15),
    ],
)
def test_stages_handle_edge_cases_and_preserve_columns(
    spark, corpus_dir, odd_docs, stage, n_rows
):
    docs = odd_docs.withColumn("n_chars", lit(None).cast("long"))
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus_dir)
    assert result.columns == docs.columns and len(result.collect()) == n_rows


def test_stages_return_no_rows_for_empty_corpus(spark, corpus_dir, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, corpus_dir).isEmpty()
