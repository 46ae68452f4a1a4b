"""The command line, each command reading what the one before it wrote. The pages are made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

from shelfcast.llm import cli
from shelfcast.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.texts import make_documents_df, make_prose


def test_pipeline_converts_html_pages_to_training_sequence(spark, tmp_path):
    text = make_prose(80, seed=1)
    benchmark_item = make_prose(20, seed=2)
    pages_df = make_documents_df(
        spark,
        enumerate(
            f"<nav>Home</nav><article>{body}</article>"
            for body in (text, text, benchmark_item)
        ),
    )
    pages_df.toDF("doc_id", "html").coalesce(1).write.parquet(f"{tmp_path}/0")
    make_documents_df(spark, [(1, benchmark_item)]).toDF(
        "item_id", "text"
    ).write.parquet(f"{tmp_path}/benchmark")

    commands = (
        "extract",
        "fingerprint",
        "dedup",
        f"decontaminate --benchmark {tmp_path}/benchmark",
        "pack",
    )
    for step, command in enumerate(commands):
        command_line = (
            f"{command} --input {tmp_path}/{step} --output {tmp_path}/{step + 1}"
        )
        cli.run(spark, cli.build_parser().parse_args(command_line.split()))

    (sequence,) = spark.read.parquet(f"{tmp_path}/{len(commands)}").collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    assert (
        tokenizer.decode(
            np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens - 1].tolist()
        )
        == text
    )
