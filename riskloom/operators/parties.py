"""Score related client records as one party to detect activity split across multiple records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.catalog import WINDOWED_COUNT_COLUMNS, Rule
from riskloom.functions.flags import concat_findings
from riskloom.functions.money import money_sum
from riskloom.operators.activity import (
    RECENT_COLUMNS,
    RISK_COUNT_COLUMNS,
    filter_transfers,
)
from riskloom.operators.graphs import with_endpoint_values
from riskloom.operators.rules import NO_RULE, referenced_columns, with_hits
from riskloom.sources.scratch import materialize_if_needed

# Profile metrics that can be summed across the members of a party.
_ADDITIVE_COLUMNS = {
    "total_transactions",
    "total_amount",
    *RISK_COUNT_COLUMNS,
    *RECENT_COLUMNS,
    *WINDOWED_COUNT_COLUMNS.values(),
}


def _score(rules: Sequence[Rule], hits: Sequence[Column]) -> Column:
    weights = F.array(
        *(
            F.when(hit, float(rule.weight)).otherwise(0.0)
            for rule, hit in zip(rules, hits)
        )
    )
    return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)


def _explanation(rules: Sequence[Rule], hits: Sequence[Column]) -> Column:
    return concat_findings(
        (F.when(hit, rule.explanation) for rule, hit in zip(rules, hits)), ", ", NO_RULE
    )


def score_parties(
    profiles: DataFrame, groups: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Score each client group and list the ``hidden_rules`` triggered by the group but by no single member.

    A rule that references only additive metrics is evaluated on the group totals. Any other rule is
    triggered for the party if any member triggers it.
    """
    additive_rules = [
        rule
        for rule in rules
        if referenced_columns(rule.condition) <= _ADDITIVE_COLUMNS
    ]
    hits = [F.col("hits")[index] == 1 for index in range(len(rules))]
    parties = (
        with_hits(profiles, rules)
        .join(groups, "client_id")
        .groupBy("group_id", "group_size")
        .agg(
            F.max(_score(rules, hits)).alias("top_member_score"),
            F.array(*map(F.bool_or, hits)).alias("by_member"),
            *(
                F.sum(name).alias(name)
                for name in profiles.columns
                if name in _ADDITIVE_COLUMNS
            ),
        )
    )
    member_hits = [F.col("by_member")[index] for index in range(len(rules))]
    party_hits = [
        hits[additive_rules.index(rule)] if rule in additive_rules else hit
        for rule, hit in zip(rules, member_hits)
    ]
    return with_hits(parties, additive_rules).select(
        "group_id",
        "group_size",
        _score(rules, party_hits).alias("party_score"),
        _explanation(rules, party_hits).alias("triggered_rules"),
        _explanation(
            rules,
            [hit & ~member_hit for hit, member_hit in zip(party_hits, member_hits)],
        ).alias("hidden_rules"),
        "top_member_score",
    )


def internal_amounts(transactions: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the transfers between members of each group, omitting groups that have none."""
    members = groups.where(F.col("group_size") > 1).select(
        F.col("client_id").alias("node"), "group_id"
    )
    transfers = filter_transfers(transactions).withColumnsRenamed(
        {"client_id": "src", "counterparty_id": "dst"}
    )
    internal = with_endpoint_values(
        materialize_if_needed(transfers), members, "group_id"
    ).where("src_group_id = dst_group_id")
    amount = money_sum(F.col("transaction_amount")).alias("internal_amount")
    return internal.groupBy(F.col("src_group_id").alias("group_id")).agg(amount)
