"""Detect and remove benchmark contamination in training text, including lightly edited or reformatted copies.

Each text is scanned with sliding windows of roughly an item's size. Candidates are the windows whose SimHash is
within a Hamming radius of one of the item's windows, plus any span that contains enough of the item's shingles.
Each candidate is verified against the exact weighted fraction of the item's shingles that it contains.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.batches import map_chunks, map_rows, whole_text
from shelfcast.llm.frames import SaltedKey, materialize
from shelfcast.llm.window_index import Item, LeakFinder, entries_per_window, window_size
from shelfcast.llm.words import WordSplitter, shingle_hashes
from shelfcast.operators.ranking import with_running_offset

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)
_BY_SHINGLE = SaltedKey(["shingle"], spread_by="digest")

# Memory cost of one indexed shingle, measured in fingerprint index entries.
_ENTRIES_PER_SHINGLE = 4


@dataclass(frozen=True)
class LeakConfig:
    """Leak detection thresholds and the per-task size limit of the benchmark index.

    A shingle shared by n items has weight 1/n, which down-weights boilerplate common to a benchmark's questions.
    Items shorter than ``min_item_words`` words are skipped because they occur in ordinary prose. A benchmark that
    needs more than ``index_entries`` entries (about 12 bytes each) is split into shards, with one scan per shard.
    """

    radius: int = 8
    shingle_words: int = 3
    min_similarity: float = 0.5
    min_item_words: int = 5
    index_entries: int = 20_000_000

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_item_words:
            raise ValueError("shingle_words must be from 1 to min_item_words")


def _make_item_parser(rules: LeakConfig) -> Callable[[str], tuple]:
    splitter = WordSplitter()
    entries = entries_per_window(rules.radius)

    def parse_item(text: str) -> tuple:
        words = splitter(text.casefold()).hashes
        n_windows = len(words) - window_size(len(words)) + 1
        shingles = np.unique(shingle_hashes(words, rules.shingle_words))
        return (
            words.view(np.int64),
            shingles.view(np.int64),
            n_windows * entries + len(shingles) * _ENTRIES_PER_SHINGLE,
        )

    return parse_item


def _weighted_items(benchmark: DataFrame, rules: LeakConfig) -> DataFrame:
    """Return ``digest``, ``item_id``, ``words``, ``weights`` and ``entries`` for each distinct word sequence."""
    schema = "words array<long>, shingles array<long>, entries long"
    items = (
        benchmark.select(
            "item_id",
            inline(
                array(map_rows(partial(_make_item_parser, rules), schema, whole_text()))
            ),
        )
        .filter(size("words") >= rules.min_item_words)
        .groupBy("words", "shingles", "entries")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("digest", xxhash64("words"))
    )
    shingles = items.select("digest", explode("shingles").alias("shingle"))
    weights = (
        _BY_SHINGLE.join(
            shingles, _BY_SHINGLE.aggregate(shingles, (1 / count("*")).alias("weight"))
        )
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("shingle", "weight"))).alias("weights"))
    )
    return materialize(items.drop("shingles").join(weights, "digest"))


def _find_leaks(items: DataFrame, rules: LeakConfig) -> Column:
    """Return a column of the leaks in each text. ``items`` is collected and must fit within ``index_entries``."""
    rows = sorted(items.collect(), key=lambda row: row.digest)
    shard = [
        Item(
            row.item_id,
            np.array(row.words, np.int64).view(np.uint64),
            dict(row.weights),
        )
        for row in rows
    ]
    make_finder = partial(
        LeakFinder, shard, rules.radius, rules.shingle_words, rules.min_similarity
    )
    return map_chunks(make_finder, _LEAKS_SCHEMA, whole_text())


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig
) -> DataFrame:
    items = _weighted_items(benchmark, rules)
    total_entries = items.agg(F.sum("entries")).first()[0] or 0
    row = struct("*").alias("row")
    if total_entries <= rules.index_entries:
        return docs.select(row, sort_array(_find_leaks(items, rules)).alias("leaks"))

    items = materialize(with_running_offset(items, col("digest"), "entries"))
    join_key = struct("doc_id", xxhash64(whole_text()).alias("digest")).alias(
        "identity"
    )

    def match_shard(start: int) -> DataFrame:
        shard = items.filter(
            col("offset").between(start, start + rules.index_entries - 1)
        )
        return materialize(
            docs.select(join_key, explode(_find_leaks(shard, rules)).alias("leak"))
        )

    matches = reduce(
        DataFrame.union, map(match_shard, range(0, total_entries, rules.index_entries))
    )
    leaks = matches.groupBy("identity").agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    joined = docs.select(row, join_key).join(leaks, "identity", "left")
    return joined.select("row", coalesce("leaks", array()).alias("leaks"))


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Add a ``leaks`` array with each matched item's ``item_id``, ``first_word``, ``n_words`` and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. An item matches
    whenever a span of its length reaches ``min_similarity``, and the best span is reported; a full copy scores 1.
    Items with the same words are deduplicated, keeping the smallest id. Null and empty texts never match, on either
    side, and an empty benchmark yields an empty array for every row.
    """
    return _match_benchmark(docs.drop("leaks"), benchmark, rules).select(
        "row.*", "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a leak, leaving the others unchanged."""
    return (
        _match_benchmark(docs, benchmark, rules)
        .filter(size("leaks") == 0)
        .select("row.*")
    )
