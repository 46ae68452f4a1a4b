"""Tests for tokenization, chunking, salted joins and connected components."""

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from shelfcast.llm.batches import CHUNK_BYTES, iter_chunks, map_rows, whole_text
from shelfcast.llm.components import LINK_SCHEMA, connected_components
from shelfcast.llm.frames import SaltedKey
from shelfcast.llm.words import WordSplitter

SPLIT = WordSplitter()
SPLIT_ASCII = WordSplitter(ascii_only=True)


@given(st.text(st.sampled_from("aAbé É_-'9\n日😀\x00")))
def test_tokens_match_reference_regex_and_hash_consistently(text):
    for splitter, pattern, normalize in (
        (SPLIT, r"日|[^\W_日]+", str.lower),
        (
            SPLIT_ASCII,
            r"[A-Za-z0-9\x80-\U0010ffff]+",
            lambda word: word.encode().lower(),
        ),
    ):
        actual, expected = splitter(text), list(
            re.finditer(pattern, text.replace("😀", "ø"))
        )
        assert list(zip(actual.starts, actual.ends)) == [
            match.span() for match in expected
        ]
        word_hash_pairs = {
            (normalize(match[0]), word_hash)
            for match, word_hash in zip(expected, actual.hashes)
        }
        assert (
            len(word_hash_pairs)
            == len(dict(word_hash_pairs))
            == len(set(actual.hashes))
        )


@given(st.lists(st.text(st.sampled_from("aAb é-\n日😀")), max_size=5))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    expected = [[part.tolist() for part in SPLIT(text)] for text in texts]
    assert [
        [part.tolist() for part in words] for words in SPLIT.each(texts)
    ] == expected
    hashes, offsets = SPLIT.joined(texts)
    assert [hashes[start:end].tolist() for start, end in pairwise(offsets)] == [
        words[0] for words in expected
    ]


def test_chunking_preserves_nulls_at_every_nesting_level():
    page = {"source": 2**63 - 1, "places": [1, None], "words": b"\x00a"}
    rows = [[page], None, [], [None, dict.fromkeys(page), page], [page] * 9] * 3
    chunks = [chunk for (chunk,) in iter_chunks([pa.array(rows)[1:]], chunk_bytes=300)]
    assert len(chunks) > 2 and sum(chunks, []) == rows[1:]


def test_chunking_preserves_rows_and_bounds_chunk_size():
    texts = ["a" * size for size in (10, CHUNK_BYTES * 3, 0, *[CHUNK_BYTES // 3] * 7)]
    chunks = [chunk for (chunk,) in iter_chunks([pa.array(texts)])]
    assert sum(chunks, []) == texts and all(
        len("".join(chunk[:-1])) < CHUNK_BYTES for chunk in chunks
    )


def test_invalid_utf8_does_not_fail_task(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        malformed_df.select(
            map_rows(lambda: str.upper, "string", whole_text())
        ).first()[0]
        == "A\ufffdB"
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(9000).withColumn("key", greatest(col("id"), lit(8000)))
    salted_key = SaltedKey(["key"], "id")
    joined_df = salted_key.join(
        df, salted_key.aggregate(df, count("*").alias("n"))
    ).select("n", spark_partition_id())
    key_counts, partition_ids = zip(*joined_df.collect())
    assert (
        Counter(key_counts) == {8001: 8001, 1: 999}
        and max(Counter(partition_ids).values()) < 2500
    )


@pytest.mark.parametrize("few_tasks", ["true", "false"])
def test_connected_components_on_path_star_and_pair_graphs(spark, configure, few_tasks):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": few_tasks})
    nodes = random.Random(5).sample(range(-5000, 5000), 700)
    groups = [nodes[:300], nodes[300:600], *zip(nodes[600::2], nodes[601::2])]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((groups[1][0], leaf) for leaf in groups[1][1:]),
        *groups[2:] * 2,
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], LINK_SCHEMA
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)
