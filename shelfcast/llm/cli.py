"""Run one corpus operator from Parquet to Parquet. Every path may lie on any file system that Spark can reach."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.llm.chats import build_conversations
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.fingerprints import with_fingerprints
from shelfcast.llm.html_text import with_main_text
from shelfcast.llm.licenses import with_licenses
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.packing import assemble_sequences, place_pieces
from shelfcast.llm.passages import remove_repeated_passages
from shelfcast.llm.pii.model import train_span_model
from shelfcast.llm.pii.redaction import redact_personal_data
from shelfcast.llm.quality import drop_low_quality, train_quality_model
from shelfcast.llm.tokens import split_into_pieces
from shelfcast.session import build_session

# Maps each command to its help text and a transform that takes the input DataFrame and the parsed arguments.
COMMANDS = {
    "extract": (
        "Replace each page's html by its main text.",
        lambda df, _: with_main_text(df).drop("html"),
    ),
    "chats": (
        "Turn quoting messages into conversations.",
        lambda df, _: build_conversations(df),
    ),
    "licenses": (
        "Add the license notices of each text.",
        lambda df, _: with_licenses(df),
    ),
    "fingerprint": (
        "Add a fingerprint of each text.",
        lambda df, _: with_fingerprints(df),
    ),
    "filter": (
        "Drop documents of low quality.",
        lambda df, _: drop_low_quality(df, train_quality_model(df)),
    ),
    "dedup": (
        "Keep one document of each group of near copies.",
        lambda df, _: drop_near_duplicates(df),
    ),
    "dedup-passages": (
        "Cut passages that repeat earlier documents.",
        lambda df, _: remove_repeated_passages(df),
    ),
    "decontaminate": (
        "Drop documents that hold benchmark items.",
        lambda df, args: drop_contaminated(
            df, df.sparkSession.read.parquet(args.benchmark)
        ),
    ),
    "redact": (
        "Mask personal data.",
        lambda df, _: redact_personal_data(df, train_span_model()),
    ),
    "pack": (
        "Tokenize documents and pack them into training sequences.",
        lambda df, args: assemble_sequences(
            place_pieces(split_into_pieces(df, args.tokenizer))
        ),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (help_text, _) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument(
            "--output", required=True, help="where to write; it must not exist yet"
        )
    subparsers.choices["decontaminate"].add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    subparsers.choices["pack"].add_argument(
        "--tokenizer", help="tokenizer file; by default one in $TOKENIZER_DIR"
    )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command."""
    _, operator = COMMANDS[args.command]
    operator(spark.read.parquet(args.input), args).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in a dedicated Spark session."""
    args = build_parser().parse_args(argv)
    with build_session(f"shelfcast.llm {args.command}") as spark:
        run(spark, args)
