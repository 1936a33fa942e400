"""Graph algorithms for nodes connected by a shared key, such as a clicked page or a term.

They operate directly on the bipartite (node, key) edge list. Node pairs are never enumerated, so the cost of a hub is
linear in its edges, and each iteration is an aggregation followed by a many-to-one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.joins import lookup_join, union_by_name
from searchlens.operators.skew import Transform
from searchlens.sources.scratch import Workspace, materialize

_JOINS_PER_PLAN = 4


def _contract_neighbours(edges: DataFrame, via: Sequence[str]) -> DataFrame:
    """Return the edges that still connect distinct nodes, with the ``parent`` that each node is merged into."""
    node_hash = F.xxhash64("node")
    shared_keys = edges.groupBy(*via).agg(
        F.min(node_hash).alias("least"), F.max(node_hash).alias("greatest")
    )
    shared_keys = shared_keys.filter(F.col("least") < F.col("greatest")).drop(
        "greatest"
    )
    active_edges = lookup_join(edges, shared_keys, via, "inner")
    parents = active_edges.groupBy("node").agg(F.min("least").alias("parent"))
    return lookup_join(active_edges, parents, "node", "inner").drop("least")


def _with_component_id(
    df: DataFrame, node: str, depth: int, components: DataFrame | None
) -> DataFrame:
    """Add the final ``group_id`` of each node at iteration ``depth``.

    A node that is absent from ``components`` is never merged again, so it becomes the root of its component.
    """
    root_id = F.struct(F.lit(depth).alias("depth"), F.col(node).alias("id"))
    if components is None:
        return df.withColumn("group_id", root_id)
    joined = lookup_join(df, components.withColumnRenamed("node", node), node)
    return joined.withColumn("group_id", F.coalesce("group_id", root_id))


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    via: Sequence[str],
    checkpoint: Transform = materialize,
) -> DataFrame:
    """Add a ``group_id`` to ``nodes`` identifying each connected component, where shared ``via`` values connect nodes.

    Both tables identify a node by the 64-bit integer ``node``. Uses randomised contraction (Boegeholz, Brand and Todor,
    2020): each iteration hashes the ids and merges every node into the minimum id in its neighbourhood, which shrinks
    the graph by a constant factor regardless of topology. XXH64 is a bijection on one 64-bit value, so ids never collide.
    """
    parent_mappings = []
    while not (contracted := checkpoint(_contract_neighbours(edges, via))).isEmpty():
        parent_mappings.append(contracted.select("node", "parent").distinct())
        edges = contracted.select(F.col("parent").alias("node"), *via).distinct()

    # Propagate component ids from parents to children, starting from the last (smallest) iteration.
    components = None
    for depth in range(len(parent_mappings), 0, -1):
        components = _with_component_id(
            parent_mappings[depth - 1], "parent", depth, components
        ).drop("parent")
        if depth % _JOINS_PER_PLAN == 0:
            components = checkpoint(components)
    return _with_component_id(nodes, "node", 0, components)


def resolve_root_pointers(
    df: DataFrame, node: str, pointer: str, checkpoint: Transform = materialize
) -> DataFrame:
    """Resolve each node's ``pointer`` to its root: a node that points to itself or has no row.

    The input must have no cycles other than self-loops. Pointer jumping halves every path on each iteration, and the
    result is materialized with ``checkpoint``.
    """
    df = checkpoint(df)
    while True:
        next_pointers = (
            df.filter(F.col(node) != F.col(pointer))
            .select(node, pointer)
            .toDF(pointer, "_next")
        )
        joined = checkpoint(lookup_join(df, next_pointers, pointer))
        if joined.filter(F.col("_next").isNotNull()).isEmpty():
            return df
        df = joined.withColumn(pointer, F.coalesce("_next", pointer)).drop("_next")


def find_nearest_seeds(
    seeds: DataFrame, edges: DataFrame, node: str, via: str
) -> DataFrame:
    """Return the ``nearest_seed`` and distance in ``hops`` for each reachable node. Ties go to the smallest seed.

    Runs a multi-source breadth-first search, one iteration per hop. All nodes sharing a ``via`` value are visited within
    one hop of the first, so that value's edges are then pruned and each iteration processes fewer rows.
    """
    with Workspace(seeds.sparkSession) as workspace:
        levels = [
            frontier := workspace.materialize(
                seeds.select(node, F.col(node).alias("nearest_seed"))
            )
        ]
        min_seed = F.min("nearest_seed").alias("nearest_seed")
        while not frontier.isEmpty():
            frontier_keys = (
                lookup_join(edges, frontier, node, "inner").groupBy(via).agg(min_seed)
            )
            labelled_edges = workspace.materialize(
                lookup_join(edges, frontier_keys, via)
            )
            edges = labelled_edges.filter(F.col("nearest_seed").isNull()).drop(
                "nearest_seed"
            )
            neighbours = (
                labelled_edges.filter(F.col("nearest_seed").isNotNull())
                .groupBy(node)
                .agg(min_seed)
            )
            levels.append(
                frontier := workspace.materialize(
                    neighbours.join(frontier, node, "left_anti")
                )
            )
        return materialize(
            union_by_name(
                level.withColumn("hops", F.lit(hops))
                for hops, level in enumerate(levels)
            )
        )
