"""SimHash near-duplicate detection, based on Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).

Texts are scanned once. Identical fingerprints are deduplicated into one node, nodes that share a pigeonhole block
are compared by Hamming distance, and the resulting edges are grouped into connected components. No step enumerates
the pairs within a group of exact duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
)

from shelfcast.llm.batches import map_rows, whole_text
from shelfcast.llm.components import LINK_SCHEMA, connected_components, merge_links
from shelfcast.llm.frames import SaltedKey, document_key, materialize
from shelfcast.llm.hamming import BITS, pigeonhole_masks

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 512

_HASH_SEED = 42
_COMPARISON_BATCH_SIZE = 1 << 18
_BY_FINGERPRINT = SaltedKey(["fingerprint"], spread_by="key")
_BY_BLOCK = SaltedKey(["mask_no", "block"], spread_by="fingerprint")


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle is treated as a single
    shingle, and text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def choose_num_blocks(
    n_fingerprints: int, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> int:
    """Return the smallest block count at which random collisions fill an average bucket to at most ``bucket_size / 2``.

    More blocks mean longer keys and more masks. This affects the cost of the search but never its results.
    """
    n_blocks = max_distance + 1
    while n_blocks < BITS and 2 * n_fingerprints > bucket_size * 2 ** (
        BITS * (n_blocks - max_distance) / n_blocks
    ):
        n_blocks += 1
    return n_blocks


def _build_tiles(nodes: DataFrame, masks: list[int], bucket_size: int) -> DataFrame:
    """Build tiles of one or two bucket ``slices``, so that any two nodes sharing a block appear in a common tile.

    Most buckets are a single slice. A skewed bucket is split into slices whose size and count grow with the square
    root of its size. Each pair of slices is a separate tile, so no single task holds or compares the whole bucket.
    """
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    blocks = array(
        *(col("fingerprint").bitwiseAND(mask) for mask in signed_masks.tolist())
    )
    node_blocks = nodes.select(
        "node", "fingerprint", posexplode(blocks).alias("mask_no", "block")
    )
    slice_counts = _BY_BLOCK.aggregate(
        node_blocks, ceil(sqrt(count("*") / bucket_size)).alias("n_slices")
    )
    return (
        _BY_BLOCK.join(node_blocks, slice_counts.filter("n_slices > 1"), "left")
        .fillna(1, "n_slices")
        .groupBy(
            "mask_no",
            "block",
            "n_slices",
            pmod(F.hash("fingerprint"), "n_slices").alias("own"),
        )
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        .filter("n_slices > 1 OR size(members) > 1")
        .withColumn("other", explode(sequence(lit(0), col("n_slices") - 1)))
        .groupBy("mask_no", "block", least("own", "other"), greatest("own", "other"))
        .agg(collect_list("members").alias("slices"))
        .select("slices")
    )


def _find_close_pairs(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield node pairs within ``max_distance`` across each tile's first and last slice, which may be the same."""
    for batch in tiles:
        slices = batch["slices"].values
        nodes, fingerprints = (field.to_numpy() for field in slices.values.flatten())
        fingerprints = fingerprints.view(np.uint64)
        offsets = slices.offsets.to_pylist()
        for first, end in pairwise(batch["slices"].offsets.to_pylist()):
            right_hashes = fingerprints[offsets[end - 1] : offsets[end]]
            step = max(_COMPARISON_BATCH_SIZE // len(right_hashes), 1)
            for start in range(offsets[first], offsets[first + 1], step):
                left_hashes = fingerprints[
                    start : min(start + step, offsets[first + 1])
                ]
                rows, columns = np.nonzero(
                    np.bitwise_count(left_hashes[:, None] ^ right_hashes)
                    <= max_distance
                )
                left = nodes[start + rows]
                right = nodes[offsets[end - 1] + columns]
                if (left != right).any():
                    yield pa.record_batch({"node": left, "parent": right})


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to (``key``, ``fingerprint``) rows: the smallest key in each near-duplicate component."""
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, got {max_distance}"
        )
    nodes = materialize(
        _BY_FINGERPRINT.aggregate(fingerprints, F.min("key").alias("node"))
    )
    masks = pigeonhole_masks(
        choose_num_blocks(nodes.count(), max_distance, bucket_size), max_distance
    )
    edges = _build_tiles(nodes, masks, bucket_size).mapInArrow(
        lambda tiles: merge_links(_find_close_pairs(tiles, max_distance)), LINK_SCHEMA
    )
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", "salts", coalesce("component", "node").alias("component_id")
    )
    return _BY_FINGERPRINT.join(fingerprints, components)


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = map_rows(
        lambda: partial(simhash, shingle_words=shingle_words), "long", whole_text()
    )
    fingerprints = materialize(
        docs.select(
            "doc_id", document_key().alias("key"), fingerprint.alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero and are matched like any other.
    Rows with a null id use their ``document_key`` instead. Other columns are ignored.
    """
    return _fingerprint_and_group(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id are deduplicated by keeping the first when ordered by text.
    """
    canonical_keys = (
        _fingerprint_and_group(docs, shingle_words, max_distance)
        .filter("key = component_id")
        .select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
    ranked_docs = docs.select(
        document_key().alias("key"), struct("*").alias("row")
    ).withColumn("version", row_number)
    return (
        ranked_docs.filter("version = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
