"""Community detection on a weighted graph using multi-level modularity optimization.

Implements the Louvain method (Blondel et al., 2008) with synchronous node moves. Each iteration runs two joins
and two aggregations, and each level ends by contracting every community to a node. Edges are shuffled once per
iteration, with hub edges pre-aggregated by community. Moves derive from integers and hashes, so are deterministic.
"""

import itertools
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.graphs import (
    with_reverse_edges,
    connected_components,
    with_endpoint_values,
)
from riskloom.operators.joins import (
    hot_keys,
    is_hot,
    lookup,
    repeated_lookup,
    without_broadcasts,
)
from riskloom.session import bind_to_session
from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    short_lived,
)

# Simultaneous moves can cancel each other's gains, so only this fraction of nodes moves per iteration.
# An iteration that fails to improve modularity is rolled back, and the fraction decays by this factor.
_MOVING_SHARE, _CAUTION = 0.8, 0.4

# A level stops after this many consecutive iterations with negligible gain, or no gain even with a small fraction.
_IDLE_PASSES, _SMALL_SHARE = 3, 0.06


class _CommunityAssignment(NamedTuple):
    """An evaluated assignment: each ``node`` with its ``degree``, current ``community`` and best ``target``.

    Attributes:
        promise: The potential modularity gain, summed over all moves as if each were applied in isolation.
        keenest: The ID of the node with the largest gain.
    """

    nodes: DataFrame
    modularity: float
    promise: float
    keenest: int


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(30, 9)")).cast("double")


def _best_communities(neighbors: DataFrame, total: int) -> DataFrame:
    """Return each ``node``'s current (``home``) community and its ``best`` adjacent community."""
    is_loop = F.col("is_loop")
    degree = F.col("degree")
    volume = F.col("volume")
    candidates = neighbors.groupBy("src", degree, "community", volume).agg(
        F.sum(F.when(is_loop, 0).otherwise(F.col("weight"))).alias("links"),
        F.max(F.when(is_loop, F.col("weight"))).alias("loop"),
    )
    is_current = F.col("loop").isNotNull()
    score = (
        F.col("links")
        - degree / total * F.when(is_current, volume - degree).otherwise(volume)
    ).alias("worth")
    return candidates.groupBy(F.col("src").alias("node"), degree).agg(
        F.max(
            F.struct(score, is_current, F.xxhash64("community"), "community", volume)
        ).alias("best"),
        F.max(F.when(is_current, F.struct(score, "community", volume, "loop"))).alias(
            "home"
        ),
    )


def _evaluate_assignment(
    along_arcs: Callable[[DataFrame], DataFrame],
    nodes: DataFrame,
    total: int,
    hubs: list[int],
) -> _CommunityAssignment:
    """Compute the modularity of a community assignment and find each node's best move."""
    degree = F.col("degree")
    is_hub = is_hot(["src"], hubs)
    volumes = nodes.groupBy("community").agg(F.sum(degree).alias("volume"))
    dst_communities = lookup(
        nodes.select(F.col("node").alias("dst"), "community"),
        volumes,
        ["community"],
        "inner",
    )
    neighbors = (
        along_arcs(dst_communities)
        .withColumn("is_loop", F.col("src") == F.col("dst"))
        .drop("dst")
    )
    # Repartition by source so neither aggregation shuffles again. Hubs have too many edges for a single task.
    candidates = _best_communities(neighbors.where(~is_hub).repartition("src"), total)
    if hubs:
        candidates = candidates.unionByName(
            _best_communities(neighbors.where(is_hub), total)
        )

    def sort_key(struct_name: str) -> Column:
        return F.array(f"{struct_name}.volume", F.xxhash64(f"{struct_name}.community"))

    # Two singletons targeting each other would swap indefinitely, so only the one with the lower sort key moves.
    skip_move = (F.col("home.volume") == degree) & (sort_key("best") < sort_key("home"))
    gain = (
        F.when(skip_move, 0.0)
        .otherwise(F.col("best.worth") - F.col("home.worth"))
        .alias("gain")
    )
    target = (
        F.when(skip_move, F.col("home.community"))
        .otherwise(F.col("best.community"))
        .alias("target")
    )
    modularity_term = (
        F.col("home.worth") + F.col("home.loop") - degree / total * degree
    ).alias("merit")
    materialized, (modularity, potential_gain, max_gain_node) = (
        materialize_with_metrics(
            candidates.select(
                "node", degree, "home.community", target, gain, modularity_term
            ),
            [
                _exact_sum(F.col("merit")),
                _exact_sum(F.col("gain")),
                F.max(F.struct("gain", "node"))["node"],
            ],
        )
    )
    return _CommunityAssignment(
        materialized, modularity / total, potential_gain / total, max_gain_node
    )


def _optimize_modularity(
    initial: _CommunityAssignment,
    evaluate: Callable[[DataFrame], _CommunityAssignment],
    tolerance: float,
) -> _CommunityAssignment:
    """Iteratively move nodes between communities until modularity converges."""
    best = initial
    move_fraction = _MOVING_SHARE
    stall_count = 0
    for iteration in itertools.count():
        if best.promise < tolerance or stall_count == _IDLE_PASSES:
            return best
        should_move = (
            F.xxhash64(F.lit(iteration), "node") / 2.0**64 + 0.5 < move_fraction
        ) | (F.col("node") == best.keenest)
        moved = best.nodes.withColumn(
            "community",
            F.when(should_move, F.col("target")).otherwise(F.col("community")),
        )
        candidate = evaluate(moved)
        if candidate.modularity > best.modularity:
            stall_count = (
                stall_count + 1
                if candidate.modularity < best.modularity + tolerance
                else 0
            )
            best, candidate = candidate, best
        else:
            move_fraction, stall_count = move_fraction * _CAUTION, stall_count + (
                move_fraction < _SMALL_SHARE
            )
        release(candidate.nodes)


def _local_moves(
    edges: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singletons and return each ``node``'s ``community`` and the modularity gain."""
    is_loop = F.col("src") == F.col("dst")
    aggregates = F.sum("weight").alias("degree"), F.sum(
        F.when(is_loop, F.col("weight")).otherwise(0)
    ).alias("loop")
    nodes = materialize(edges.groupBy(F.col("src").alias("node")).agg(*aggregates))
    hubs = hot_keys(edges, ["src"])
    non_loops = lookup(
        edges.where(~is_loop),
        nodes.select(F.col("node").alias("src"), "degree"),
        ["src"],
        "inner",
        hubs,
    )
    # Give every node a self-loop so its current community is always a candidate.
    arcs = materialize(
        non_loops.unionByName(
            nodes.selectExpr("node AS src", "node AS dst", "loop AS weight", "degree")
        )
    )
    with repeated_lookup(arcs, ["dst"], hubs) as join_arcs:
        evaluate = partial(_evaluate_assignment, join_arcs, total=total, hubs=hubs)
        initial = evaluate(nodes.withColumn("community", F.col("node")))
        best = _optimize_modularity(initial, evaluate, tolerance)
    release(arcs)
    return best.nodes.select("node", "community"), best.modularity - initial.modularity


def louvain_communities(edges: DataFrame, tolerance: float = 0.003) -> DataFrame:
    """Assign each ``node`` to a connected ``community``, labeled by its smallest node ID, and add its ``size``.

    Args:
        edges: Edges with a positive integer ``weight``, at most one per pair of distinct nodes ``src`` and ``dst``.
        tolerance: The minimum modularity gain required to keep iterating.
    """
    with short_lived(edges.sparkSession) as retain:
        arcs = with_reverse_edges(without_broadcasts(edges)).select(
            "src", "dst", "weight"
        )
        level_edges, (total,) = materialize_with_metrics(arcs, [F.sum("weight")])
        original_edges, members = (
            level_edges,
            level_edges.select(
                F.col("src").alias("node"), F.col("src").alias("community")
            ).distinct(),
        )
        while total:
            merged, gain = _local_moves(level_edges, total, tolerance)
            if not gain:
                break
            members = lookup(
                members, merged.toDF("community", "merged"), ["community"], "inner"
            )
            members = materialize(
                members.select("node", F.col("merged").alias("community"))
            )
            if gain < tolerance:
                break
            contracted = (
                with_endpoint_values(level_edges, merged, "community")
                .groupBy("src_community", "dst_community")
                .sum("weight")
            )
            level_edges = materialize(contracted.toDF("src", "dst", "weight"))
        # Moving a node can disconnect its old community. Splitting it into components can only increase modularity.
        is_internal = F.col("src_community") == F.col("dst_community")
        masked_edges = with_endpoint_values(
            original_edges, members, "community"
        ).withColumn("dst", F.when(is_internal, F.col("dst")))
        components = connected_components(
            masked_edges.withColumn("dst", F.coalesce("dst", "src")).where("src <= dst")
        )
        return retain(
            bind_to_session(
                components.toDF("node", "community", "size"), edges.sparkSession
            )
        )


def describe_communities(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Add each node's ``degree``, its intra-community (``internal``) degree and the overall ``modularity``."""
    internal_weight = F.when(
        F.col("src_community") == F.col("dst_community"), F.col("weight")
    ).otherwise(0)
    by_node = with_endpoint_values(
        with_reverse_edges(edges), communities, "community"
    ).groupBy(F.col("src").alias("node"))
    nodes = communities.join(
        by_node.agg(
            F.sum("weight").alias("degree"), F.sum(internal_weight).alias("internal")
        ),
        "node",
    )
    nodes, (total, internal) = materialize_with_metrics(
        nodes, [F.sum("degree"), F.sum("internal")]
    )
    volumes = nodes.groupBy("community").agg(
        F.sum("degree").cast("decimal(18, 0)").alias("volume")
    )
    sum_of_squares = volumes.agg(F.sum(F.col("volume") * F.col("volume"))).first()[0]
    return nodes.withColumn(
        "modularity",
        F.lit((internal * total - int(sum_of_squares)) / total**2 if total else 0.0),
    )
