"""Compute depth-first order for trees of any size and depth, using only DataFrame operations.

An Euler tour enters and exits every node once. Each step points to its predecessor, and pointer doubling counts
all preceding steps in a logarithmic number of joins, none of which has duplicate join keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    size,
    struct,
)

from shelfcast.llm.frames import SaltedKey, materialize
from shelfcast.operators.ranking import with_running_offset

_BY_FOREST = SaltedKey(["forest"], spread_by="node")


def paths_from_roots(nodes: Column, parents: Column) -> Column:
    """Return root-to-node index paths for a forest that fits in one row. The paths sort in depth-first order.

    ``nodes`` is an array with parents before their children. ``parents`` maps node to parent, or is null if empty.
    """

    def append_path(paths: Column, node: Column) -> Column:
        parent_path = get(paths, (array_position(nodes, parents[node]) - 1).cast("int"))
        return array_append(
            paths, array_append(coalesce(parent_path, array()), size(paths))
        )

    return aggregate(nodes, array().cast("array<array<int>>"), append_path)


def _number_nodes(nodes: DataFrame) -> DataFrame:
    """Assign consecutive ``number`` values to siblings, and add each forest's tour length as ``steps``."""
    with_steps = _BY_FOREST.join(
        nodes, _BY_FOREST.aggregate(nodes, (2 * count("*")).alias("steps"))
    )
    numbered = with_running_offset(
        with_steps.withColumn("one", lit(1)), struct("forest", "parent", "node"), "one"
    )
    return materialize(numbered.withColumnRenamed("offset", "number").drop("one"))


def _build_euler_tour(numbered: DataFrame) -> DataFrame:
    """Build the tour: step 2n enters node n and 2n + 1 exits it. Steps are sequential, except to and from children."""
    parents = numbered.select(col("node").alias("parent"), col("number").alias("above"))
    child_ranges = numbered.groupBy("forest", "parent").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    transitions = child_ranges.join(parents, "parent", "left").selectExpr(
        "stack(2, 2 * first, 2 * above, 2 * above + 1, 2 * last + 1) AS (step, previous)",
        "true AS is_turn",
    )
    steps = numbered.selectExpr(
        "explode(array(2 * number, 2 * number + 1)) AS step", "steps"
    )
    return steps.join(transitions, "step", "left").selectExpr(
        "step",
        "steps",
        "IF(is_turn, previous, step - 1) AS previous",
        "1 - step % 2 AS entered",
        "step % 2 AS exited",
    )


def _double_pointers(tour: DataFrame) -> DataFrame:
    pairs = tour.alias("own").join(
        tour.alias("before"), col("own.previous") == col("before.step")
    )
    doubled = pairs.selectExpr(
        "own.step",
        "own.steps",
        "before.previous",
        "own.entered + before.entered",
        "own.exited + before.exited",
    )
    return tour.filter("previous IS NULL").union(doubled)


def depth_first_order(nodes: DataFrame) -> DataFrame:
    """Add the depth-first ``position`` and ``depth`` to rows of ``forest``, a unique ``node`` and its ``parent``.

    Both are zero-based within each forest. Roots have a null parent. Roots and siblings are ordered by ``node``.
    """
    numbered = _number_nodes(nodes)
    max_steps = numbered.agg(F.max("steps")).first()[0] or 0
    tour = materialize(_build_euler_tour(numbered))
    finished = []
    stride = 1
    while stride < max_steps:
        finished.append(tour.filter(col("steps") <= stride))
        tour = materialize(_double_pointers(tour.filter(col("steps") > stride)))
        stride *= 2
    entries = reduce(DataFrame.union, finished, tour).filter("step % 2 = 0")
    positions = entries.selectExpr(
        "step DIV 2 AS number",
        "entered - 1 AS position",
        "entered - exited - 1 AS depth",
    )
    return numbered.join(positions, "number").select(
        "forest", "node", "parent", "position", "depth"
    )
