"""Mine combinations of client traits associated with confirmed offenders, as candidates for new rules.

Itemsets are extended one trait at a time using *projected databases*: for each itemset, the matching
clients are grouped and counted by their suffix of remaining traits (Han, Pei and Yin, "Mining frequent
patterns without candidate generation", 2000). Each level takes a few aggregations and joins, and no
itemsets are collected to the driver.

An itemset is pruned unless each of its traits excludes a cleared client that the other traits match.
Otherwise, dropping that trait is at least as precise, and the same holds for every superset. A few
offenders who share forty traits therefore produce hundreds of itemsets rather than a trillion.
"""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.catalog import Rule
from riskloom.operators.joins import lookup
from riskloom.operators.rules import with_hits
from riskloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    short_lived,
)


def client_traits(
    profiles: DataFrame, rules: Sequence[Rule], rated_transactions: DataFrame
) -> DataFrame:
    """Return distinct ``trait`` rows per client: rule hits, customer type, home country and cross-border destinations."""
    rule_traits = (
        F.when(F.col("hits")[index] == 1, f"rule:{rule.label}")
        for index, rule in enumerate(rules)
    )
    attribute_traits = F.concat(F.lit("type:"), "customer_type"), F.concat(
        F.lit("home:"), "country"
    )
    profile_traits = with_hits(profiles, rules).select(
        "client_id", F.explode(F.array(*rule_traits, *attribute_traits)).alias("trait")
    )
    destination_traits = rated_transactions.where("is_cross_border = 1").select(
        "client_id", F.concat(F.lit("to:"), "destination_country")
    )
    return profile_traits.union(destination_traits).dropna().distinct()


def _initial_projection(
    traits: DataFrame, labels: DataFrame, min_positives: int
) -> DataFrame:
    """Build the empty itemset's projection, dropping traits with fewer than ``min_positives`` positive clients."""
    labelled_traits = materialize(traits.join(labels, "client_id"))
    frequent_traits = materialize(
        labelled_traits.where("positive")
        .groupBy("trait")
        .count()
        .where(F.col("count") >= min_positives)
    )
    baskets = lookup(labelled_traits, frequent_traits, ["trait"], "left_semi").groupBy(
        "client_id", "positive"
    )
    baskets = baskets.agg(F.sort_array(F.collect_list("trait")).alias("later"))
    counts = F.count("*").alias("matched"), F.count_if("positive").alias("positives")
    return materialize(
        baskets.groupBy(F.array().cast("array<string>").alias("traits"), "later").agg(
            *counts
        )
    )


def _extend_projection(projection: DataFrame) -> DataFrame:
    """Return the projection of every itemset formed by appending one trait from the suffix."""
    exploded_df = projection.select("*", F.posexplode("later").alias("place", "trait"))
    suffix = F.slice("later", F.col("place") + 2, F.size("later")).alias("later")
    return exploded_df.select(
        F.array_append("traits", F.col("trait")).alias("traits"),
        suffix,
        "matched",
        "positives",
    )


def _aggregate_support(projection: DataFrame, *keys: str) -> DataFrame:
    return projection.groupBy(*keys).agg(
        F.sum("matched").alias("matched"), F.sum("positives").alias("positives")
    )


def _score_candidates(
    itemsets: DataFrame, previous_level: DataFrame | None
) -> DataFrame:
    """Score itemsets and prune those that cannot lead to a proposal.

    ``rate`` is the itemset's precision and ``to_beat`` is the highest precision among its subsets.
    """
    # 25 decimal places distinguish any two fractions with denominators of up to a trillion clients.
    precision = F.col("positives").cast("decimal(13, 0)") / F.col("matched").cast(
        "decimal(24, 0)"
    )
    itemsets = itemsets.withColumns(
        {"rate": precision, "cleared": F.col("matched") - F.col("positives")}
    )
    if previous_level is None:
        return itemsets.withColumn(
            "to_beat", F.lit(0).cast(itemsets.schema["rate"].dataType)
        )
    subsets = F.explode(
        F.transform("traits", lambda trait: F.array_remove("traits", trait))
    )
    parents = lookup(
        itemsets.select(F.col("traits").alias("whole"), subsets.alias("traits")),
        previous_level,
        ["traits"],
        "inner",
    )
    parents = parents.groupBy(F.col("whole").alias("traits")).agg(
        F.count("*").alias("parents"),
        F.min("cleared").alias("least_cleared"),
        F.max(F.greatest("rate", "to_beat")).alias("to_beat"),
    )
    candidates = itemsets.join(parents, "traits").where(
        "parents = size(traits) AND cleared < least_cleared"
    )
    return candidates.drop("parents", "least_cleared")


def propose_rules(
    traits: DataFrame,
    labels: DataFrame,
    min_matches: int = 3,
    min_support: Fraction = Fraction(1, 20),
    min_lift: Fraction = Fraction(2),
) -> DataFrame:
    """Return the trait itemsets, of any size, that have higher precision than all of their subsets.

    Args:
        traits: Distinct rows of ``client_id`` and ``trait``.
        labels: One row per client to include, with its ``positive`` label.
        min_matches: Minimum number of positive clients an itemset must match.
        min_support: Minimum fraction of all positive clients an itemset must match.
        min_lift: Minimum ratio of an itemset's precision to the overall positive rate.
    """
    with short_lived(traits.sparkSession) as keep:
        labels, (client_count, positive_count) = materialize_with_metrics(
            labels, [F.count("*"), F.count_if("positive")]
        )
        min_positives = max(1, min_matches, math.ceil(min_support * positive_count))
        projection, levels = _initial_projection(traits, labels, min_positives), []
        for size in itertools.count(1):
            frequent_itemsets = materialize(
                _aggregate_support(_extend_projection(projection), "traits").where(
                    F.col("positives") >= min_positives
                )
            )
            candidates = _score_candidates(
                frequent_itemsets, levels[-1] if levels else None
            )
            level, extendable_count = materialize_with_count(
                candidates, F.col("cleared") > 0
            )
            levels.append(level)
            # An itemset at the next level needs size + 1 extendable subsets at this level.
            if extendable_count <= size:
                break
            pruned_projection = lookup(
                _extend_projection(projection),
                level.where("cleared > 0"),
                ["traits"],
                "left_semi",
            )
            next_projection = materialize(
                _aggregate_support(
                    pruned_projection.where("size(later) > 0"), "traits", "later"
                )
            )
            release(projection)
            projection = next_projection
        matches, positive_matches = (
            F.col(name).cast("decimal(13, 0)") for name in ("matched", "positives")
        )
        meets_min_lift = positive_matches * (
            client_count * min_lift.denominator
        ) >= matches * (positive_count * min_lift.numerator)
        proposals = reduce(DataFrame.unionByName, levels).where(
            meets_min_lift & (F.col("rate") > F.col("to_beat"))
        )
        return keep(
            proposals.select(
                F.array_join("traits", "; ").alias("traits"),
                F.size("traits").alias("trait_count"),
                F.col("matched").alias("matched_clients"),
                F.col("positives").alias("positive_matches"),
                (F.col("positives") / F.col("matched")).alias("precision_rate"),
                (
                    F.col("positives")
                    / F.col("matched")
                    * (client_count / max(positive_count, 1))
                ).alias("lift"),
            )
        )
