"""Test community detection against planted communities and a sequential Louvain implementation."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from riskloom.operators.communities import describe_communities, louvain_communities
from riskloom.plans.connections import transfer_communities
from riskloom.session import run_concurrently
from riskloom.statements import build_statement
from tests.support import assert_same_rows, create_database, create_df

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def build_graph(edges):
    graph = defaultdict(Counter)
    for src, dst, weight in edges:
        graph[src][dst] += weight
        graph[dst][src] += weight
    return graph


def sequential_modularity(graph):
    degrees = {node: weights.total() for node, weights in graph.items()}
    total = sum(degrees.values())
    labels = {node: node for node in graph}
    volumes = dict(degrees)
    prev_labels = None
    while prev_labels != labels:
        prev_labels = dict(labels)
        for node in sorted(graph):
            volumes[labels[node]] -= degrees[node]
            label_weights = Counter({labels[node]: 0})
            for neighbour in graph[node].keys() - {node}:
                label_weights[labels[neighbour]] += graph[node][neighbour]
            labels[node] = max(
                label_weights,
                key=lambda label: label_weights[label] * total
                - degrees[node] * volumes[label],
            )
            volumes[labels[node]] += degrees[node]
    if len(set(labels.values())) == len(graph):
        return sum(
            graph[node][node] / total - (degrees[node] / total) ** 2 for node in graph
        )
    return sequential_modularity(
        build_graph(
            (labels[a], labels[b], w) for a in graph for b, w in graph[a].items()
        )
    )


def test_sample_communities_are_connected_with_correct_stats_and_near_sequential_modularity(
    spark, samples
):
    sql = create_database(samples / "sf0.01").sql
    graph = build_graph(
        sql(
            f"SELECT sender, receiver, 1 FROM ({build_statement('transfers')})"
        ).fetchall()
    )
    confirmed = {
        client
        for (client,) in sql(
            "SELECT client_id FROM network_investigations WHERE confirmed"
        ).fetchall()
    }
    rows = transfer_communities(spark, samples / "sf0.01").collect()
    communities = defaultdict(set)
    for row in rows:
        communities[row.community_id].add(row.client_id)
    internal_degrees = {
        node: sum(graph[node][other] for other in members)
        for members in communities.values()
        for node in members
    }
    volumes = [
        sum(graph[node].total() for node in members) for members in communities.values()
    ]
    modularity = sum(internal_degrees.values()) / sum(volumes) - sum(
        (volume / sum(volumes)) ** 2 for volume in volumes
    )
    assert (
        internal_degrees.keys() == graph.keys()
        and modularity > sequential_modularity(graph) - 0.02
    )
    assert_same_rows(
        rows,
        [
            (
                node,
                min(members),
                len(members),
                graph[node].total(),
                internal_degrees[node],
                len(members & confirmed),
                modularity,
            )
            for members in communities.values()
            for node in members
        ],
    )
    for members in communities.values():
        visited = [min(members)]
        for node in visited:
            visited += members.intersection(graph[node]).difference(visited)
        assert set(visited) == members


def test_recovers_planted_communities_with_hub_regardless_of_edge_order(
    spark, as_if_large
):
    rng, hub = random.Random(0), 1_000
    pairs = itertools.combinations(range(120), 2)
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in pairs
        if rng.random() < (0.6 if a // 20 == b // 20 else 0.005)
    ]
    edges += [(node, hub, 1) for node in range(120)]
    edge_dfs = create_df(spark, edges, EDGE_SCHEMA), create_df(
        spark, edges[::-1], EDGE_SCHEMA
    ).repartition(5)
    actual, reordered = run_concurrently(
        spark,
        *(lambda df=df: sorted(louvain_communities(df).collect()) for df in edge_dfs),
    )
    assert actual == reordered and [row.community for row in actual[:-1]] == [
        node // 20 * 20 for node in range(120)
    ]


SMALL_GRAPHS = {
    "one link": [(1, 2, 5)],
    "star": [(0, leaf, 1) for leaf in range(1, 9)],
    "ring": [(node, (node + 1) % 16, 1) for node in range(16)],
    "two triangles": [
        (1, 2, 1),
        (2, 3, 1),
        (1, 3, 1),
        (3, 4, 1),
        (4, 5, 1),
        (5, 6, 1),
        (4, 6, 1),
    ],
    "two sides": [(a, b, 1) for a in range(4) for b in range(4, 8)],
}


def test_parallel_moves_converge_on_symmetric_graphs(spark):
    def compute_modularity(edges):
        edges = create_df(spark, edges, EDGE_SCHEMA)
        return (
            describe_communities(edges, louvain_communities(edges)).first().modularity
        )

    actual = run_concurrently(
        spark,
        *(
            lambda edges=edges: compute_modularity(edges)
            for edges in SMALL_GRAPHS.values()
        ),
    )
    assert actual == pytest.approx(
        [sequential_modularity(build_graph(edges)) for edges in SMALL_GRAPHS.values()],
        abs=0.05,
    )
