"""Graph algorithms that traverse any depth in few iterations, materializing each iteration.

Node ids are unique within ``scope``, the columns shared by both endpoints of an edge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from monthlake.operators.joins import lookup_join
from monthlake.storage.scratch import materialize

# Pointer jumps within an iteration reuse one lookup table, so they are cheaper than extra iterations.
_JUMPS_PER_PASS = 3


def find_forest_roots(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the ``root`` and ``depth`` of every ``node`` in ``edges``, given one ``parent`` each.

    A root is a parent with no parent of its own. A node that never reaches one, as in a cycle,
    has a null root. Pointer jumping multiplies the distance covered on every iteration, so a chain
    of n nodes takes about log n iterations.
    """
    ancestors, num_unrooted = _materialize_ancestors(
        edges.select(
            *scope,
            "node",
            col("parent").alias("ancestor"),
            lit(1).cast("long").alias("depth"),
            lit(False).alias("rooted"),
        )
    )
    prev_num_unrooted = None
    while num_unrooted and num_unrooted != prev_num_unrooted:
        prev_num_unrooted = num_unrooted
        ancestors, num_unrooted = _materialize_ancestors(
            _advance_ancestors(ancestors, scope)
        )
    root = when(col("rooted"), col("ancestor"))
    return ancestors.select(*scope, "node", root.alias("root"), "depth")


def _materialize_ancestors(ancestors: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``ancestors`` and return it with the number of nodes that have no root yet."""
    observation = Observation()
    observed = ancestors.observe(
        observation, count_if(~col("rooted")).alias("unrooted")
    )
    return materialize(observed, "ancestors"), observation.get["unrooted"]


def _advance_ancestors(ancestors: DataFrame, scope: Sequence[str]) -> DataFrame:
    ancestor_lookup = ancestors.select(
        *scope,
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "rooted").alias("onward"),
    )
    updated_cols = [
        coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + zeroifnull("onward.depth")).alias("depth"),
        coalesce("onward.rooted", lit(True)).alias("rooted"),
    ]
    active_nodes = ancestors.filter(~col("rooted"))
    for _ in range(_JUMPS_PER_PASS):
        joined = active_nodes.join(ancestor_lookup, [*scope, "ancestor"], "left")
        active_nodes = joined.select(*scope, "node", *updated_cols)
    return ancestors.filter("rooted").unionByName(active_nodes)


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its component's minimum node, ``leader``, given edges ``a`` to ``b``.

    Leaders and isolated nodes are omitted. This is the alternating star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
    and neighbours are only aggregated to their minimum, so high-degree nodes are not a bottleneck.
    """
    oriented = edges.filter(col("a") != col("b")).select(
        *scope, greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current = materialize(oriented.distinct(), "components")
    while not _is_star_forest(current, scope):
        current = materialize(
            _small_star(_large_star(current, scope), scope), "components"
        )
    return current.select(*scope, col("high").alias("node"), col("low").alias("leader"))


def _min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, scope).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, [*scope, "low"])
    return joined.select(*scope, "high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, scope), [*scope, "high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(
        *scope, new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot(list(scope), ["high", "low"], "end", "node")
    degrees = endpoints.groupBy(*scope, "node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("points_down")
    )
    return degrees.filter(col("points_down") & (col("degree") > 1)).isEmpty()
