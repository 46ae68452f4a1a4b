"""Reply order and quote removal. All messages here are made up for the tests."""

import random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from shelfcast.llm.chats import build_conversations, format_conversations, link_replies
from shelfcast.llm.forests import depth_first_order
from tests.llm.texts import LONG_TEXT, make_prose

THREAD = [
    "Shall we meet on Monday? The large room is free all day.",
    "A new topic: the printer is out of paper again.",
    "On Friday, Ana wrote:\r\n> the LARGE room\r\n> is free all day\r\n\r\nThe small one would do as well.",
    "> A new topic: the printer is out of paper again.\nI ordered some.",
    "Agreed, the small one.\n\nBo wrote:\n> Ana wrote:\n>> Shall we meet on Monday?\n> The small one would do as well.",
    " > Shall we meet on Monday?\nNot me.\n > The large room is free all day.\nGood to know.",
    "> A line from a book that nobody here wrote. Not me.\nWhat is 3 > 2?",
]


def make_messages_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_depth_first_order_matches_recursive_traversal(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, expected = random.Random(4), []
    parent_selectors = {
        "deep": lambda n: n - 1,
        "wide": lambda n: 0,
        "mixed": lambda n: rng.choice([None, *range(n)]),
    }
    for id_offset, (forest, select_parent) in zip(
        (0, 1000, 2000), parent_selectors.items()
    ):
        parents = [None, *map(select_parent, range(1, 33 + id_offset // 100))]

        def visit(parent: int | None, depth: int):
            for node in (
                n for n, node_parent in enumerate(parents) if node_parent == parent
            ):
                yield id_offset + node, (
                    None if parent is None else id_offset + parent
                ), depth
                yield from visit(node, depth + 1)

        expected += [
            (forest, node, parent, n, depth)
            for n, (node, parent, depth) in enumerate(visit(None, 0))
        ]
    expected.append(("single", 5000, None, 0, 0))
    nodes_df = spark.createDataFrame(
        [row[:3] for row in expected], "forest string, node int, parent int"
    )
    assert sorted(depth_first_order(nodes_df).collect()) == sorted(expected)


@pytest.mark.parametrize("in_one_task", [1, 100])
def test_links_replies_to_quoted_messages_without_python_udfs(spark, in_one_task):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)] + [
        (2, 9, "user", THREAD[3])
    ]
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan):
        linked_df = link_replies(
            make_messages_df(spark, rows), in_one_task=in_one_task
        ).orderBy("conv_id", "position")
    plans.append(linked_df._jdf.queryExecution().executedPlan().toString())
    assert linked_df.select(
        "position", "turn", "parent_turn", "depth", "text"
    ).collect() == [
        (0, 0, None, 0, THREAD[0]),
        (1, 2, 0, 1, "The small one would do as well."),
        (2, 4, 2, 2, "Agreed, the small one."),
        (3, 5, 0, 1, "Not me.\nGood to know."),
        (4, 1, None, 0, THREAD[1]),
        (5, 3, 1, 1, "I ordered some."),
        (6, 6, None, 0, "What is 3 > 2?"),
        (0, 9, None, 0, "I ordered some."),
    ]
    assert plans and not any(
        operator in plan for plan in plans for operator in ("Python", "Pandas", "Arrow")
    )


def test_single_task_and_distributed_linking_match(spark):
    rng, rows = random.Random(6), []
    for conv_id in range(200):
        texts = []
        for turn in range(rng.randint(1, 7)):
            quotes = [
                "> " + text.replace("\n", "\n> ")
                for text in rng.sample(texts, min(rng.randint(0, 2), turn))
            ]
            texts.append(
                "\n\n".join(
                    [*quotes, make_prose(rng.randint(0, 30), seed=rng.randrange(30))]
                )
            )
            rows += [
                (conv_id, rng.choice([turn, turn, turn, 1, None]), "user", texts[-1])
            ] * rng.randint(1, 2)
    single_task_df, distributed_df = (
        link_replies(make_messages_df(spark, rows), in_one_task=threshold)
        for threshold in (100, 0)
    )
    actual = sorted(single_task_df.collect())
    assert (
        actual == sorted(distributed_df.collect())
        and single_task_df.dtypes == distributed_df.dtypes
    )
    assert max(row.depth for row in actual) > 2


def test_short_conversations_shuffle_texts_and_hashes_once_each(spark):
    parts_df = build_conversations(
        make_messages_df(
            spark, [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
        )
    )
    assert (
        parts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )
    assert [row[:4] for row in parts_df.collect()] == [(1, 0, 7, 4)]


def test_handles_edge_case_rows_and_multipart_conversations(spark):
    rows = [
        *[(1, 0, "user", "Hello?")] * 3,
        (1, None, None, None),
        (1, 1, "assistant", "> Hello?"),
        (None, 0, "user", LONG_TEXT),
        (None, 1, "user", f"> {LONG_TEXT}\nToo long."),
        (2, 0, "user", "Same turn."),
        (2, 0, "assistant", "Same turn."),
    ]
    conflicting_columns = dict.fromkeys(
        ("node", "parent", "level", "position", "forest", "salt"), lit("mine")
    )
    parts_df = format_conversations(
        link_replies(make_messages_df(spark, rows).withColumns(conflicting_columns)),
        messages_per_part=2,
    )
    *actual, tied_turns_row = (
        parts_df.orderBy("conv_id", "part").drop("messages").collect()
    )
    assert actual == [
        (None, 0, 2, 1, f"<|user|>\n{LONG_TEXT}\n<|user|>\nToo long."),
        (1, 0, 2, 0, "<|unknown|>\n\n<|user|>\nHello?"),
        (1, 1, 1, 1, "<|assistant|>\n"),
    ]
    assert tied_turns_row[:4] == (2, 0, 2, 0)
    assert format_conversations(link_replies(make_messages_df(spark, []))).isEmpty()
