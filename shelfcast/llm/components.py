"""Distributed connected components using alternating large-star and small-star contractions.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Between iterations, each
task also merges the edges in its partition, which eliminates most of the iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfcast.llm.frames import SaltedKey, materialize

LINK_SCHEMA = "node long, parent long"

_LINKS_PER_MERGE = 1_000_000
_BY_CENTRE = SaltedKey(["centre"], spread_by="neighbour")


def to_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, buffering about a million edges at a time."""

    def merge_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_links(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= _LINKS_PER_MERGE:
            yield merge_buffer(buffer)
            buffer, count = [], 0
    if count:
        yield merge_buffer(buffer)


def _child_to_parent_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("node").alias("centre"), col("parent").alias("neighbour"))


def _parent_to_child_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("parent").alias("centre"), col("node").alias("neighbour"))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the nodes that still violate the star structure, each with its ``lowest`` neighbour."""
    lowest = F.min("neighbour").alias("lowest")
    highest = F.max("neighbour").alias("highest")
    nodes = _BY_CENTRE.aggregate(
        _child_to_parent_edges(edges).union(_parent_to_child_edges(edges)),
        lowest,
        highest,
    )
    return nodes.filter("lowest < centre AND lowest < highest").drop("highest")


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = _BY_CENTRE.join(_parent_to_child_edges(edges), neighbourhoods, "left")
    return joined.select(
        col("neighbour").alias("node"), coalesce("lowest", "centre").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    parent_edges = _child_to_parent_edges(edges)
    joined = _BY_CENTRE.join(
        parent_edges,
        _BY_CENTRE.aggregate(parent_edges, F.min("neighbour").alias("parent")),
    )
    return joined.selectExpr(
        "IF(neighbour = parent, centre, neighbour) AS node", "parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, given edges from a ``node`` to a smaller ``parent``.

    A component is identified by its smallest node, which has no output row of its own.
    """
    while True:
        edges = materialize(
            edges.distinct()
            .repartitionByRange("parent", "node")
            .mapInArrow(merge_links, LINK_SCHEMA)
        )
        unconverged = materialize(_neighbourhoods(edges))
        if unconverged.isEmpty():
            return edges.distinct().withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges, unconverged))
