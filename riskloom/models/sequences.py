"""Sequential pattern mining on the transactions that precede confirmed investigations.

Patterns are extended one step at a time from their earliest match in each client's history (Pei et al.,
"PrefixSpan", 2001). Histories are never collected: each step is a row holding the next position of every
step type, so extending a pattern takes one join, and even the busiest client adds only one row per pattern.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import to_calendar_date
from riskloom.operators.activity import deduplicate_transactions, is_large
from riskloom.operators.joins import lookup
from riskloom.operators.ranks import with_range_buckets
from riskloom.sources.scratch import materialize, materialize_with_metrics, short_lived

TYPES = ("Deposit", "Withdrawal", "Transfer", "Investment")
STEPS = tuple(
    f"{tx_type}:{tag}" for tx_type in TYPES for tag in ("failed", "large", "plain")
)

_HISTORY_KEYS = ["client_id", "confirmed"]
_ORDER_COLUMNS = ["posted_at", "transaction_id"]


def latest_outcomes(investigations: DataFrame) -> DataFrame:
    """Return ``closed_on`` and ``confirmed`` for each client's latest decided investigation."""
    latest = F.max(F.struct("closed_on", "investigation_id", "confirmed")).alias(
        "latest"
    )
    decided = (
        investigations.where(F.col("confirmed").isNotNull())
        .groupBy("client_id")
        .agg(latest)
    )
    return decided.select("client_id", "latest.closed_on", "latest.confirmed")


def _encode_steps(
    transactions: DataFrame, outcomes: DataFrame, lookback_days: int
) -> DataFrame:
    """Encode each transaction in the lookback window before its client's outcome as one of ``STEPS``."""
    tag = (
        F.when(F.col("status") == "Failed", "failed")
        .when(is_large(), "large")
        .otherwise("plain")
    )
    labelled = lookup(
        transactions.where(F.col("transaction_type").isin(*TYPES)),
        outcomes,
        ["client_id"],
        "inner",
    )
    in_window = labelled.where(
        F.datediff("closed_on", to_calendar_date("posted_at")).between(1, lookback_days)
    )
    step = F.concat_ws(":", "transaction_type", tag).alias("step")
    return materialize(
        deduplicate_transactions(in_window, *_HISTORY_KEYS, "posted_at", step)
    )


def _build_successor_tables(
    steps: DataFrame, step_types: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``next`` position of each step type, from the start of each history and after each ``place``."""
    bucket_window = Window.partitionBy("client_id", "stretch")
    preceding_rows = (Window.unboundedPreceding, -1)
    position = F.shiftleft(F.col("stretch").cast("bigint"), 32) + F.row_number().over(
        bucket_window.orderBy(_ORDER_COLUMNS)
    )
    indexed = materialize(
        with_range_buckets(steps, ["client_id", *_ORDER_COLUMNS])
        .withColumn("place", position)
        .drop(*_ORDER_COLUMNS)
    )
    first_positions = [
        F.min(F.when(F.col("step") == step_type, F.col("place")))
        for step_type in step_types
    ]
    bucket_summaries = indexed.groupBy(*_HISTORY_KEYS, "stretch").agg(
        F.array(*first_positions).alias("firsts")
    )
    earliest = [F.min(F.col("firsts")[index]) for index in range(len(step_types))]

    later_buckets = (
        Window.partitionBy("client_id")
        .orderBy(F.desc("stretch"))
        .rowsBetween(*preceding_rows)
    )
    later_steps = bucket_window.orderBy(F.desc("place")).rowsBetween(*preceding_rows)
    across_buckets = bucket_summaries.withColumn(
        "beyond", F.array(*(first.over(later_buckets) for first in earliest))
    )
    within_bucket = indexed.withColumn(
        "within", F.array(*(first.over(later_steps) for first in first_positions))
    )
    next_positions = F.zip_with(
        "within", "beyond", lambda within, across: F.coalesce(within, across)
    ).alias("next")
    successors = within_bucket.join(across_buckets, ["client_id", "stretch"]).select(
        "client_id", "place", next_positions
    )
    return bucket_summaries.groupBy(_HISTORY_KEYS).agg(
        F.array(*earliest).alias("next")
    ), materialize(successors)


def frequent_patterns(
    steps: DataFrame, step_types: Sequence[str], least: int, longest: int
) -> DataFrame:
    """Return each ``pattern`` found in ``least`` or more confirmed histories, with client counts per outcome."""
    starts, successors = _build_successor_tables(steps, step_types)
    prefixes = starts.withColumn("pattern", F.lit(None).cast("string"))
    levels = []
    for length in range(1, longest + 1):
        prefixes = materialize(prefixes)
        candidates = prefixes.select(
            *_HISTORY_KEYS, "pattern", F.posexplode("next").alias("kind", "place")
        ).dropna(subset="place")
        candidates = candidates.withColumn(
            "pattern",
            F.concat_ws(">", "pattern", F.lit(list(step_types))[F.col("kind")]),
        )
        support = candidates.groupBy("pattern", F.lit(length).alias("step_count")).agg(
            F.count_if("confirmed").alias("confirmed_clients"),
            F.count_if(~F.col("confirmed")).alias("cleared_clients"),
        )
        levels.append(materialize(support.where(F.col("confirmed_clients") >= least)))
        prefixes = lookup(
            candidates.drop("kind"), levels[-1], ["pattern"], "left_semi"
        ).join(successors, ["client_id", "place"])
    return reduce(DataFrame.unionByName, levels)


def case_sequences(
    transactions: DataFrame,
    investigations: DataFrame,
    lookback_days: int = 90,
    longest: int = 5,
    min_clients: int = 3,
    min_support: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Find patterns of two to ``longest`` steps, adjacent or not, that are frequent among confirmed clients.

    A client's history covers transactions posted in the ``lookback_days`` before its latest decided
    investigation closed. Shares are relative to all confirmed or all cleared clients, including those with no history.
    """
    with short_lived(transactions.sparkSession) as keep:
        metrics = [F.count_if("confirmed"), F.count_if(~F.col("confirmed"))]
        outcomes, (confirmed_count, cleared_count) = materialize_with_metrics(
            latest_outcomes(investigations), metrics
        )
        min_count = max(1, min_clients, math.ceil(min_support * confirmed_count))
        patterns = frequent_patterns(
            _encode_steps(transactions, outcomes, lookback_days),
            STEPS,
            min_count,
            longest,
        )
        shares = {
            "confirmed_share": F.try_divide(
                "confirmed_clients", F.lit(confirmed_count)
            ),
            "cleared_share": F.try_divide("cleared_clients", F.lit(cleared_count)),
        }
        return keep(patterns.where("step_count > 1").withColumns(shares))
