"""Pack document pieces into training sequences to reduce padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The plan is built from a histogram of piece lengths, so its size depends only on the
sequence length. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.llm.frames import materialize
from shelfcast.llm.tokens import ID_TYPE, SEQUENCE_TOKENS
from shelfcast.sources.tables import create_small_dataframe

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` totalling ``tokens``, and the number of ``sequences`` that use it."""

    tokens: int
    lengths: tuple[int, ...]
    sequences: int


def plan_patterns(
    histogram: Mapping[int, int], max_tokens: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest pack, starting a new pack when a piece does not fit."""
    if any(length is None or not 1 <= length <= max_tokens for length in histogram):
        raise ValueError(f"every piece must have from 1 to {max_tokens} tokens")
    packs: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], n_sequences: int) -> None:
        if lengths and n_sequences:
            heapq.heappush(packs, PackingPattern(sum(lengths), lengths, n_sequences))

    for length, count in sorted(histogram.items(), reverse=True):
        while count and packs and packs[0].tokens + length <= max_tokens:
            shortest = heapq.heappop(packs)
            n_assigned = min(count, shortest.sequences)
            push_pattern((*shortest.lengths, length), n_assigned)
            push_pattern(shortest.lengths, shortest.sequences - n_assigned)
            count -= n_assigned
        per_sequence = max_tokens // length
        push_pattern((length,) * per_sequence, count // per_sequence)
        push_pattern((length,) * (count % per_sequence), 1)
    return sorted(packs, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each length in each pattern.

    Each length adds at most two patterns, and a pattern has fewer than sqrt(2 * max_tokens) distinct lengths.
    """
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_sequence = len(list(group))
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * pattern.sequences
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": assigned_counts[length],
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            offset += per_sequence * length
        first_sequence += pattern.sequences


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and its ``rank`` among pieces of that length.

    The n pieces of each length are hashed into sqrt(n) shards, which limits window partitions to about sqrt(n) rows.
    """
    rows = (
        {"length": length, "shards": math.isqrt(count)}
        for length, count in histogram.items()
    )
    shard_counts = create_small_dataframe(
        pieces.sparkSession, StructType.fromDDL("length long, shards long"), *rows
    )
    sharded = (
        pieces.select(
            "length",
            struct("*").alias("piece"),
            xxhash64("doc_id", "start").alias("ticket"),
        )
        .join(broadcast(shard_counts), "length")
        .select("length", "piece", pmod("ticket", "shards").alias("shard"))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("earlier"))
    )
    rank_in_shard = (
        row_number().over(
            Window.partitionBy("length", "shard").orderBy(xxhash64("piece"))
        )
        - 1
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("earlier") + rank_in_shard
    )


def place_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length`` columns.

    Sequences are numbered from 0, fullest first, and filled contiguously from offset 0. Every row, including
    duplicates, is assigned exactly once, and assignments are independent of input partitioning. Other columns are
    preserved; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        pieces.groupBy(when(col("length").between(1, max_tokens), col("length")))
        .count()
        .collect()
    )
    slots = create_small_dataframe(
        pieces.sparkSession,
        StructType.fromDDL(_SLOT_SCHEMA),
        *_iter_slots(plan_patterns(histogram, max_tokens)),
    )
    return (
        _rank_pieces(pieces, histogram)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
        )
    )


def assemble_sequences(
    placed_pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids`` padded to ``max_tokens``, and ``pieces``.

    Sequences whose length is a power of two need no padding and are left as is. Each entry in ``pieces`` has
    ``offset``, ``length``, ``doc_id`` and ``start``, which are used to build attention masks.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    ).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(max_tokens)
        .cast("int")
    )
    padded_ids = rpad(
        ids, padded_length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    pieces = transform("parts", lambda part: part.dropFields("ids"))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.select(
        "sequence_id", "n_tokens", padded_ids.alias("ids"), pieces.alias("pieces")
    )
