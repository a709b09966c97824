"""Compare the general-purpose operators with brute-force results on inputs with skew and ties."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import (
    graphs,
    joins,
    matching,
    networks,
    ranks,
    screening,
    similarity,
)
from riskloom.sources.schemas import (
    CLIENTS,
    INVESTIGATIONS,
    SANCTIONS_ENTRIES,
    TRANSACTIONS,
)
from tests.support import (
    assert_same_rows,
    client,
    create_typed_df,
    session_options,
    create_df,
    make_transfer,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    keys = [7] * 300 + [None] * 99 + [*range(40)]
    df = create_df(
        spark, [(key, n % 50) for n, key in enumerate(keys)], "key bigint, n int"
    )
    lookup_df = create_df(
        spark, [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key int, text string"
    )
    assert len(joins.hot_keys(df, ["key"])) == 2
    assert_same_rows(
        joins.lookup(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "copies of one row"]
)
def test_lookup_distributes_hot_key_across_partitions(spark, columns):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = (
        spark.range(0, 300_000, numPartitions=100)
        .withColumn("key", skewed_key)
        .select(columns)
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_options(spark, no_broadcast_or_aqe):
        joined_df = joins.lookup(df, spark.range(-1, 1_000).toDF("key"), ["key"])
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == -1))
            .collect()
        )
    assert max(hot_key_count for _, hot_key_count in partition_counts) < 30_000


def test_percentiles_and_ranks_are_exact(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "dense": [1000 + rng.randrange(300) / 100 for _ in range(400)],
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(101)
        ],
        "tied": [5.0] * 50,
        "pair": [1.0, 4.0],
        "single": [-2.5],
    }
    value_counts = Counter(
        (name, value) for name, values in groups.items() for value in [*values, None]
    )
    weighted_rows = [(*key, count) for key, count in value_counts.items()]
    df = create_df(spark, weighted_rows, "name string, value double, copies bigint")
    levels = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    for method, interpolate in (("linear", True), ("lower", False)):
        actual_df = ranks.percentiles(
            df, ["name"], "value", levels, "copies", interpolate
        )
        quantiles = {
            name: np.quantile(values, list(levels.values()), method=method)
            for name, values in groups.items()
        }
        assert_same_rows(
            actual_df.collect(),
            [(name, len(groups[name]), *q.tolist()) for name, q in quantiles.items()],
        )
        small_groups_df = ranks.percentiles(
            df, ["name"], "value", levels, "copies", interpolate, small_groups=True
        )
        assert sorted(small_groups_df.collect()) == sorted(actual_df.collect())
    for row in ranks.value_ranks(df, ["name"], "value", "copies").collect():
        assert row.below == sum(value < row.value for value in groups[row.name])


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 49), max_size=40),
    st.lists(st.tuples(*[st.integers(0, 49)] * 3), min_size=1),
)
def test_range_min_above_matches_brute_force(values, queries):
    queries = [
        (min(start, len(values)), min(stop, len(values)), threshold)
        for start, stop, threshold in queries
    ]
    expected = [
        min((value for value in values[a:b] if value > threshold), default=50)
        for a, b, threshold in queries
    ]
    assert (
        matching.range_min_above(
            np.array(values, dtype=int), *np.array(queries).T, none=50
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("same_time", [True, False])
def test_match_next_by_amount_finds_matches_across_buckets(
    spark, as_if_large, same_time
):
    rng = random.Random(2)
    events = [
        (
            rng.choice([1, 1, 2]),
            rng.randrange(-9, 9),
            2**62 + n,
            float(rng.randrange(55, 75)),
        )
        for n in range(150)
    ]
    df = create_df(spark, events, "key bigint, time bigint, id bigint, amount double")
    expected = []
    for key, time, event_id, amount in events:
        later_events = (
            other
            for other in events
            if (other[1:3] > (time, event_id) if same_time else other[1] > time)
        )
        candidates = (
            other[1:]
            for other in later_events
            if other[0] == key and other[1] <= time + 3
        )
        if matches := [
            other for other in candidates if 9 * amount <= 10 * other[2] <= 10 * amount
        ]:
            expected.append((key, time, event_id, amount, *min(matches)))
    actual_df = matching.match_next_by_amount(
        df, df, ["key"], 3, (Fraction(9, 10), Fraction(1)), same_time
    )
    assert_same_rows(actual_df.collect(), expected)


def test_similar_sets_matches_brute_force_jaccard(spark, as_if_large):
    rng = random.Random(3)
    sets = {
        owner: {int(rng.paretovariate(0.7)) for _ in range(rng.randrange(1, 14))}
        for owner in range(150)
    }
    sets |= {
        200: set(range(3_000)),
        201: set(range(1_000, 4_000)),
        202: set(range(1_001, 4_001)),
    }
    pairs = [(owner, item) for owner, items in sets.items() for item in items]
    memberships_df = create_df(spark, pairs, "owner bigint, item bigint")
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    )
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in sizes
        if overlap >= 3 and 2 * overlap >= union
    ]
    assert len(expected) > 100
    assert_same_rows(
        similarity.similar_sets(memberships_df, 3, 0.5).collect(), expected
    )


def find_reachable_nodes(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {node: {node} for edge in edges for node in edge}
    for visited in reachable.values():
        frontier = set(visited)
        while (
            frontier := {
                successor for node in frontier for successor in successors[node]
            }
            - visited
        ):
            visited |= frontier
    return reachable


def make_edge_case_graph():
    """Return edges for a long path, a long cycle, a chain of 2-cycles, a hub, extreme IDs and a random subgraph."""
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(60)] + [
        (100 + n, 100 + (n + 1) % 70) for n in range(70)
    ]
    edges += [
        edge
        for n in range(200, 260, 2)
        for edge in ((n, n + 1), (n + 1, n), (n, n + 2))
    ]
    edges += [(300, n) if n % 3 else (n, 300) for n in range(301, 380)] + [(301, 303)]
    edges += [(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63))]
    return edges + [tuple(rng.sample(range(400, 480), 2)) for _ in range(110)]


@pytest.mark.parametrize("is_large", [False, True])
def test_components_match_breadth_first_search(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    edges = make_edge_case_graph()
    edges_df = create_df(spark, edges, "src bigint, dst bigint")
    components = find_reachable_nodes(edges + [edge[::-1] for edge in edges])
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    assert_same_rows(graphs.connected_components(edges_df).collect(), expected)
    reachable = find_reachable_nodes(edges)
    sccs = {
        node: {other for other in targets if node in reachable[other]}
        for node, targets in reachable.items()
    }
    expected = [
        (node, min(members), len(members))
        for node, members in sccs.items()
        if len(members) > 1
    ]
    assert_same_rows(graphs.strong_components(edges_df).collect(), expected)


def test_trace_funds_tracks_earliest_and_shortest_paths_separately(spark):
    def day(offset):
        return date(2025, 1, 1) + timedelta(offset)

    transfers = [
        (1, 2, 1),
        (2, 3, 2),
        (3, 4, 3),
        (1, 4, 9),
        (4, 5, 4),
        (2, 6, 1),
        (4, 1, 5),
        (7, 8, 1),
    ]
    transfers_df = create_typed_df(
        spark,
        TRANSACTIONS,
        [
            make_transfer(n, a, b, day=day(offset))
            for n, (a, b, offset) in enumerate(transfers)
        ],
    )
    investigations = [
        {"client_id": 1, "confirmed": True},
        {"client_id": 7, "confirmed": None},
    ]
    traced_df = networks.trace_funds(
        transfers_df, create_typed_df(spark, INVESTIGATIONS, investigations)
    )
    assert_same_rows(
        traced_df.collect(),
        [(2, day(1), 1), (3, day(2), 2), (4, day(3), 1), (5, day(4), 4)],
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fuzzy_screening_finds_all_names_within_two_edits(spark):
    # Generate names from a small alphabet, including non-ASCII characters, so that many pairs are near matches.
    rng, alphabet = random.Random(5), "abж\U00020000"

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randrange(2) :]
            )
        return name

    watchlist = [
        "".join(rng.choices(alphabet, k=rng.randrange(6, 15))) for _ in range(25)
    ]
    names = [add_typos(name) for name in watchlist for _ in range(20)]
    entries = [
        {"entry_id": n, "full_name": name, "listed_on": date(2020, 1, 1)}
        for n, name in enumerate(watchlist)
    ]
    clients_df = create_typed_df(
        spark,
        CLIENTS,
        [client(client_id, name=name) for client_id, name in enumerate(names)],
    )
    expected = [
        (client_id, entry_id, distance, entry_name)
        for (client_id, name), (entry_id, entry_name) in itertools.product(
            enumerate(names), enumerate(watchlist)
        )
        if (distance := edit_distance(name, entry_name))
        <= (2 if min(len(name), len(entry_name)) >= 8 else 0)
    ]
    actual_df = screening.fuzzy_matches(
        clients_df, create_typed_df(spark, SANCTIONS_ENTRIES, entries), date(2025, 1, 1)
    )
    assert_same_rows(actual_df.collect(), expected)
