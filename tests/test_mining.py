"""Tests that compare rule proposals and sequences preceding confirmed cases with brute-force enumeration."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from riskloom.models import proposals, sequences
from riskloom.plans import learning
from riskloom.session import with_session_options
from riskloom.statements import build_statement
from tests.support import assert_same_rows, create_database, create_df


def brute_force_proposals(traits, labels):
    """Enumerate itemsets frequent among positive clients and compare each one's confidence with its proper subsets."""
    positives = {client for client in labels if labels[client]}
    clients_by_trait = defaultdict(set)
    itemset_stats = {}
    for client, trait in traits:
        clients_by_trait[trait].add(client)

    def extend_itemset(itemset, matched_clients):
        for trait in (
            trait for trait in clients_by_trait if not itemset or trait > itemset[-1]
        ):
            support = len(matched_clients & clients_by_trait[trait] & positives)
            if support >= 3 and 20 * support >= len(positives):
                itemset_stats[*itemset, trait] = (
                    Fraction(support, len(matched_clients & clients_by_trait[trait])),
                    support,
                )
                extend_itemset(
                    (*itemset, trait), matched_clients & clients_by_trait[trait]
                )

    extend_itemset((), set(labels))
    for itemset, (confidence, support) in itemset_stats.items():
        lift = confidence * len(labels) / len(positives)
        subsets = (
            subset
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
        if lift >= 2 and all(
            confidence > itemset_stats[subset][0] for subset in subsets
        ):
            yield "; ".join(itemset), len(itemset), int(
                support / confidence
            ), support, float(confidence), float(lift)


def collect_proposals(spark, traits, labels):
    tables = (traits, "client_id bigint, trait string"), (
        labels.items(),
        "client_id bigint, positive boolean",
    )
    return proposals.propose_rules(
        *(create_df(spark, *table) for table in tables)
    ).collect()


def test_sample_proposals_match_brute_force(spark, samples):
    sql = create_database(samples / "sf0.01").sql
    traits_query = f"""
        SELECT client_id, 'rule:' || label FROM ({build_statement("client_rule_hits")}) WHERE fires
        UNION SELECT client_id, unnest(['type:' || customer_type, 'home:' || country]) FROM kyc_clients
        UNION SELECT client_id, 'to:' || destination_country FROM kyc_transactions
              WHERE origin_country IS DISTINCT FROM destination_country"""
    labels = "SELECT client_id, bool_or(confirmed) FROM investigation_outcomes SEMI JOIN kyc_clients USING (client_id)"
    labels = dict(sql(f"{labels} WHERE confirmed IS NOT NULL GROUP BY 1").fetchall())
    expected = list(
        brute_force_proposals(
            [row for row in sql(traits_query).fetchall() if row[1]], labels
        )
    )
    assert_same_rows(
        learning.rule_proposals(spark, samples / "sf0.01").collect(), expected
    )
    assert max(size for _, size, *_ in expected) >= 3


def test_dense_trait_proposals_match_brute_force_on_large_data_code_path(
    spark, as_if_large
):
    rng = random.Random(0)
    traits_by_client = {
        client: {trait for trait in "abcdZé～😀" if rng.random() < 0.55}
        for client in range(300)
    }
    labels = {
        client: rng.random()
        < (0.9 if {"a", "é", "😀"} <= traits_by_client[client] else 0.08)
        for client in range(280)
    }
    traits = [
        (client, trait)
        for client in traits_by_client
        for trait in traits_by_client[client]
    ]
    expected = list(brute_force_proposals(traits, labels))
    assert_same_rows(collect_proposals(spark, traits, labels), expected)
    assert "a; é; 😀" in {row[0] for row in expected}


def test_many_shared_traits_do_not_cause_combinatorial_explosion(spark):
    traits = [(client, f"t{i:02}") for client in range(4) for i in range(40)] + [
        (4, "t00"),
        (5, "t01"),
    ]
    actual = collect_proposals(
        spark, traits, {client: client < 3 for client in range(10)}
    )
    single_trait_rules = [(f"t{i:02}", 1, 4, 3, 0.75, 2.5) for i in range(2, 40)]
    min_lift_rules = [(trait, 1, 5, 3, 0.6, 2.0) for trait in ("t00", "t01")]
    assert_same_rows(
        actual, [*single_trait_rules, *min_lift_rules, ("t00; t01", 2, 4, 3, 0.75, 2.5)]
    )


def subsequences(history):
    patterns = {()}
    for step in history:
        patterns |= {(*prefix, step) for prefix in patterns if len(prefix) < 5}
    return patterns


def brute_force_sequences(input_dir):
    histories = create_database(input_dir).sql(f"""
        SELECT confirmed, list(transaction_type || CASE WHEN status = 'Failed' THEN ':failed'
                   WHEN transaction_amount > 10000 THEN ':large' ELSE ':plain' END ORDER BY posted_at, transaction_id)
        FROM (FROM investigation_outcomes WHERE confirmed IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY closed_on DESC, investigation_id DESC) = 1) o
        LEFT JOIN (SELECT DISTINCT * FROM ({build_statement("typed_transactions")})) t
            ON t.client_id = o.client_id AND closed_on - posted_at::DATE BETWEEN 1 AND 90
               AND transaction_type IN ('Deposit', 'Withdrawal', 'Transfer', 'Investment')
        GROUP BY o.client_id, confirmed""")
    confirmed_counts = Counter()
    cleared_counts = Counter()
    for outcome, history in histories.fetchall():
        (confirmed_counts if outcome else cleared_counts).update(
            subsequences(filter(None, history))
        )
    return [
        (
            ">".join(pattern),
            len(pattern),
            count,
            cleared_counts[pattern],
            count / confirmed_counts[()],
            cleared_counts[pattern] / cleared_counts[()],
        )
        for pattern, count in confirmed_counts.items()
        if len(pattern) > 1 and count >= 3 and 20 * count >= confirmed_counts[()]
    ]


def test_sample_sequences_match_brute_force(spark, samples):
    expected = brute_force_sequences(samples / "sf0.01")
    assert_same_rows(
        learning.confirmed_case_sequences(spark, samples / "sf0.01").collect(), expected
    )
    assert {size for _, size, *_ in expected} == {2, 3, 4, 5}


def test_sequence_order_is_preserved_across_partitions(spark, as_if_large):
    step_col = F.expr(
        "CASE id WHEN 3 THEN 'a' WHEN 25000 THEN 'b' WHEN 25001 THEN 'a' WHEN 59999 THEN 'c' ELSE 'x' END"
    )
    steps_df = spark.range(60_000).selectExpr(
        "1L client_id", "true confirmed", "0 posted_at", "id transaction_id", "id"
    )
    steps_df = with_session_options(
        steps_df.withColumn("step", step_col),
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    actual = sequences.frequent_patterns(steps_df, "abcx", least=1, longest=5).collect()
    expected_patterns = subsequences("xxxaxxxxxbaxxxxxc") - {()}
    assert_same_rows(
        actual,
        [(">".join(pattern), len(pattern), 1, 0) for pattern in expected_patterns],
    )
