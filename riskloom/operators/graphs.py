"""Graph algorithms on edge DataFrames with 64-bit node ids in ``src`` and ``dst``.

Every step is a skew-tolerant join or aggregation, and each iteration is checkpointed to shared
storage, so losing an executor costs at most one iteration. Random node orderings use ``xxhash64``,
which is one-to-one on 64-bit integers, so node ids never collide.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import (
    hot_keys,
    lookup,
    repeated_lookup,
    without_broadcasts,
)
from riskloom.session import bind_to_session
from riskloom.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    materialize_if_needed,
    short_lived,
)


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``forward`` marking the original."""
    directions = (
        F.struct(
            F.col(start).alias("src"),
            F.col(end).alias("dst"),
            F.lit(start == "src").alias("forward"),
        )
        for start, end in (("src", "dst"), ("dst", "src"))
    )
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(F.inline(F.array(*directions)), *other_columns)


def with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, value: str, *shared_keys: str
) -> DataFrame:
    """Inner join both endpoints of each edge to ``nodes``, adding ``src_<value>`` and ``dst_<value>``."""
    result = edges
    for endpoint in ("src", "dst"):
        join_keys = [*shared_keys, endpoint]
        values = nodes.select(
            *shared_keys,
            F.col("node").alias(endpoint),
            F.col(value).alias(f"{endpoint}_{value}"),
        )
        result = lookup(result, values, join_keys, "inner", hot_keys(edges, join_keys))
    return result


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Replace each label with its minimum node id as ``component``, and add the component ``size``."""
    labels = materialize_if_needed(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, ["label"]).select("node", "component", "size")


def _merge_neighbours(edges: DataFrame, level: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``: the lowest-ranked of itself and its neighbours.

    Each ranking is used for two levels: a hub first takes the id of its lowest-ranked neighbour, and then
    its other neighbours merge into it. The first ranking is by id. Later rankings are random, which
    removes a constant fraction of the nodes of any graph, including chains.
    """
    seed = level // 2
    src_rank, dst_rank = (
        F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        for endpoint in ("src", "dst")
    )
    target = F.min_by(
        F.when(src_rank < dst_rank, F.col("src")).otherwise(F.col("dst")),
        F.least(src_rank, dst_rank),
    )
    return materialize(
        with_reverse_edges(edges)
        .groupBy("src")
        .agg(target.alias("into"))
        .toDF("node", "into")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weakly connected ``component`` (minimum node id) and component size.

    The graph is contracted level by level until no edges remain, in a logarithmic number of iterations
    over a shrinking edge set. The final labels are then propagated back through the earlier levels.
    """
    with short_lived(edges.sparkSession) as retain:
        edges, merge_maps = materialize_if_needed(edges.select("src", "dst")), []
        for level in itertools.count():
            merge_maps.append(_merge_neighbours(edges, level))
            cross_edges = (
                with_endpoint_values(edges, merge_maps[-1], "into")
                .select(
                    F.least("src_into", "dst_into").alias("src"),
                    F.greatest("src_into", "dst_into").alias("dst"),
                )
                .where(F.col("src") != F.col("dst"))
            )
            contracted, edge_count = materialize_with_count(cross_edges.distinct())
            release(edges)
            edges = contracted
            if not edge_count:
                break
        labels = merge_maps.pop().toDF("node", "label")
        for merge_map in reversed(merge_maps):
            labelled = lookup(
                merge_map,
                materialize_if_needed(labels).withColumnRenamed("node", "into"),
                ["into"],
            )
            # A merged node with no remaining edges is a complete component.
            labels = labelled.select("node", F.coalesce("label", "into").alias("label"))
        return retain(_relabel_by_min_node(labels))


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges of source and sink nodes until no edges remain or an iteration removes under 10%."""
    previous_count = math.inf
    while True:
        by_node = with_reverse_edges(edges).groupBy(F.col("src").alias("node"))
        interior_nodes = materialize_if_needed(
            by_node.agg((F.min("forward") != F.max("forward")).alias("passes")).where(
                "passes"
            )
        )
        trimmed, edge_count = materialize_with_count(
            with_endpoint_values(edges, interior_nodes, "passes").select("src", "dst")
        )
        release(edges, interior_nodes)
        if not edge_count or edge_count > 0.9 * previous_count:
            return trimmed, edge_count
        edges, previous_count = trimmed, edge_count


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each node ``src``, per direction ``forward``, with the minimum node id that reaches it.

    Each node takes labels from its neighbours and from the node its label points to (pointer jumping),
    so a label crosses a chain in a logarithmic number of iterations. Nodes with no incoming edges get no
    label. Only labels that changed in the previous iteration are sent to neighbours.
    """
    keys, label = ["forward", "src"], F.col("label")
    initial_labels = edges.groupBy("forward", "dst").agg(
        F.least(F.min("src"), F.col("dst"))
    )
    labels = materialize(
        initial_labels.toDF(*keys, "label").withColumn("is_new", F.lit(True))
    )
    with repeated_lookup(edges, keys, hot_keys(edges, keys)) as join_edges:
        while True:
            current_labels = labels.select(*keys, "label")
            shortcuts = current_labels.select(
                label.alias("src"), F.col("src").alias("dst"), "forward"
            )
            messages = join_edges(labels.where("is_new").select(current_labels.columns))
            messages = messages.unionByName(
                lookup(shortcuts, current_labels, keys, "inner")
            )
            previous, candidate = F.min("label"), F.min("offer")
            updated_labels, changed_count = materialize_with_count(
                messages.select(
                    "forward", F.col("dst").alias("src"), label.alias("offer")
                )
                .unionByName(current_labels, allowMissingColumns=True)
                .groupBy(keys)
                .agg(
                    F.least(previous, candidate).alias("label"),
                    (candidate < previous).alias("is_new"),
                ),
                F.col("is_new"),
            )
            release(labels)
            labels = updated_labels
            if not changed_count:
                return labels


def _parts(edges: DataFrame) -> DataFrame:
    """Assign each node a ``part``: its minimum ancestor hash and minimum descendant hash, including itself."""
    hashed = edges.select(
        F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst")
    )
    directions = {"ancestor": F.col("forward"), "descendant": ~F.col("forward")}
    part = F.struct(
        *(
            F.max(F.when(condition, F.col("label"))).alias(name)
            for name, condition in directions.items()
        )
    )
    parts = (
        _propagate_min_labels(with_reverse_edges(hashed))
        .groupBy("src")
        .agg(part.alias("part"))
    )
    nodes = (
        with_reverse_edges(edges)
        .select(F.col("src").alias("node"), F.xxhash64("src").alias("src"))
        .distinct()
    )
    return materialize(nodes.join(parts, "src").drop("src"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its strongly connected ``component`` (minimum node id) and size.

    Nodes in a component share the same ancestors and descendants, so :func:`_parts` partitions the graph
    without splitting any component. A part whose ancestor and descendant labels match is a component.
    The remaining parts are split again in parallel until no edges remain.
    """
    spark = edges.sparkSession
    with short_lived(spark) as retain:
        edges, edge_count = _trim_sources_and_sinks(
            materialize_if_needed(without_broadcasts(edges.select("src", "dst")))
        )
        labelled = [edges.toDF("node", "label").where(F.lit(False))]
        while edge_count:
            parts = _parts(edges)
            is_component = F.col("part.ancestor") == F.col("part.descendant")
            labelled.append(
                parts.where(is_component).select(
                    "node", F.col("part.ancestor").alias("label")
                )
            )
            internal_edges = with_endpoint_values(
                edges, parts.where(~is_component), "part"
            ).where("src_part = dst_part")
            edges, edge_count = _trim_sources_and_sinks(
                materialize(internal_edges.select("src", "dst"))
            )
        components = _relabel_by_min_node(
            reduce(DataFrame.unionByName, labelled)
        ).where(F.col("size") > 1)
        return retain(bind_to_session(components, spark))


def triangles(edges: DataFrame) -> DataFrame:
    """Return all three rotations of every cycle ``a -> b -> c -> a`` within a ``layer``.

    ``load_ab``, ``load_bc`` and ``load_ca`` hold the ``load`` of each edge. A cycle is found from its
    lowest-degree node, using only that node's edges to higher-degree nodes. With m edges in total, no
    node has more than sqrt(2m) of those, which avoids pairing all the neighbours of a hub.
    """
    edges = materialize(edges)
    degrees = (
        with_reverse_edges(edges)
        .groupBy("layer", F.col("src").alias("node"))
        .agg(
            F.count("*").alias("degree"),
            (F.min("forward") != F.max("forward")).alias("passes"),
        )
        .where("passes")
    )
    is_ascending = F.array("src_degree", "src") < F.array("dst_degree", "dst")
    ranked = with_endpoint_values(
        edges, materialize_if_needed(degrees), "degree", "layer"
    )
    ranked = materialize(
        ranked.select("layer", "src", "dst", "load", is_ascending.alias("rises"))
    )

    def alias_edges(start: str, end: str, df: DataFrame) -> DataFrame:
        return df.drop("rises").toDF("layer", start, end, f"load_{start}{end}")

    cycles = (
        alias_edges("c", "a", ranked.where(~F.col("rises")))
        .join(alias_edges("a", "b", ranked.where("rises")), ["layer", "a"])
        .join(alias_edges("b", "c", ranked), ["layer", "b", "c"])
    )
    names = ["a", "b", "c", "load_ab", "load_bc", "load_ca"]
    column_orders = (
        [x, y, z, f"load_{x}{y}", f"load_{y}{z}", f"load_{z}{x}"]
        for x, y, z in ("abc", "bca", "cab")
    )
    rotations = (
        F.struct(*(F.col(old).alias(new) for old, new in zip(order, names)))
        for order in column_orders
    )
    return cycles.select("layer", F.inline(F.array(*rotations)))
