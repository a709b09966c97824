"""Analyses for tuning rules, thresholds and models.

Each analysis first aggregates the data to a table of bounded size, such as one row per
rule hit pattern, and only explodes or accumulates that small table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.catalog import Rule
from riskloom.functions.dates import truncate_to_month, start_of_day
from riskloom.functions.flags import is_verified, sum_or_zero
from riskloom.functions.money import to_cents
from riskloom.models.features import (
    TRANSACTION_FEATURES,
    feature_bitmask,
    with_transaction_features,
)
from riskloom.operators.activity import deduplicate_transactions
from riskloom.operators.enrichment import with_rated_name
from riskloom.operators.outcomes import (
    client_labels,
    confirmed_clients,
    with_later_outcome,
)
from riskloom.operators.ranks import top_n_per_group
from riskloom.operators.rules import with_hits
from riskloom.operators.schemes import NEAR_THRESHOLD_AMOUNT
from riskloom.sources.scratch import materialize_if_needed


def hit_patterns(df: DataFrame, rules: Sequence[Rule], *keys: str) -> DataFrame:
    """Count rows per ``hits`` pattern, adding an all-zero pattern so that every rule appears in the output."""
    pattern_counts = with_hits(df, rules).groupBy("hits", *keys).count()
    zero_pattern = df.sparkSession.range(1).select(
        F.array_repeat(F.lit(0), len(rules)).alias("hits")
    )
    return pattern_counts.unionByName(zero_pattern, allowMissingColumns=True).fillna(
        0, "count"
    )


def labelled_patterns(
    profiles: DataFrame, rules: Sequence[Rule], investigations: DataFrame
) -> DataFrame:
    """Return :func:`hit_patterns` for clients with a decided investigation, grouped by the ``positive`` label."""
    return hit_patterns(
        profiles.join(client_labels(investigations), "client_id"), rules, "positive"
    )


def _count_where(condition: Column, name: str) -> Column:
    return sum_or_zero(F.when(condition, F.col("count"))).alias(name)


def _labels(rules: Sequence[Rule], *extra_labels: str) -> Column:
    return F.lit([*(rule.label for rule in rules), *extra_labels]).cast("array<string>")


def rule_overlap(df: DataFrame, rules: Sequence[Rule], scope: str) -> DataFrame:
    """For each ordered pair of rules, count how often the first fires in total, with the second, and alone."""
    fires_a = F.col("fires_a") == 1
    fires_b = F.col("fires_b") == 1
    is_sole_hit = F.size(F.array_remove("hits", 0)) == 1
    return (
        hit_patterns(df, rules)
        .select("*", F.posexplode("hits").alias("a", "fires_a"))
        .select("*", F.posexplode("hits").alias("b", "fires_b"))
        .groupBy("a", "b")
        .agg(
            _count_where(fires_a, "hits_a"),
            _count_where(fires_a & fires_b, "hits_both"),
            _count_where(fires_a & is_sole_hit, "sole_hits_a"),
        )
        .select(
            F.lit(scope).alias("scope"),
            _labels(rules)[F.col("a")].alias("rule_a"),
            _labels(rules)[F.col("b")].alias("rule_b"),
            "hits_a",
            "hits_both",
            "sole_hits_a",
            F.try_divide("hits_both", "hits_a").alias("overlap"),
        )
    )


def rule_backtest(
    profiles: DataFrame, rules: Sequence[Rule], investigations: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, precision and recall on investigated clients, per rule and for ``any`` rule."""
    predictions = F.array_append("hits", F.array_contains("hits", 1).cast("int"))
    fires = F.col("fires") == 1
    is_positive = F.col("positive")
    true_positives = F.col("true_positives")
    confusion_counts = (
        labelled_patterns(profiles, rules, investigations)
        .select(
            "positive", "count", F.posexplode(predictions).alias("rule_label", "fires")
        )
        .groupBy("rule_label")
        .agg(
            _count_where(fires & is_positive, "true_positives"),
            _count_where(fires & ~is_positive, "false_positives"),
            _count_where(~fires & is_positive, "false_negatives"),
            _count_where(~fires & ~is_positive, "true_negatives"),
        )
    )
    return confusion_counts.withColumns(
        {
            "rule_label": _labels(rules, "any")[F.col("rule_label")],
            "precision_rate": F.try_divide(
                true_positives, true_positives + F.col("false_positives")
            ),
            "recall_rate": F.try_divide(
                true_positives, true_positives + F.col("false_negatives")
            ),
        }
    )


def verdict_backtest(decided_cases: DataFrame, investigations: DataFrame) -> DataFrame:
    """For each verdict, count the cases followed by a decided investigation of the client, and those confirmed."""
    return (
        with_later_outcome(
            decided_cases.select("client_id", "case_id", "final_decision", "opened_at"),
            investigations,
        )
        .groupBy("final_decision")
        .agg(
            F.count("*").alias("case_count"),
            F.count("confirmed").alias("followed_up"),
            F.count_if("confirmed").alias("confirmed_later"),
        )
        .withColumn("confirmed_share", F.try_divide("confirmed_later", "followed_up"))
    )


def threshold_sweep(
    transactions: DataFrame,
    investigations: DataFrame,
    thresholds: range = range(5_000, 50_001, 1_000),
) -> DataFrame:
    """Compute alert counts, alert amounts and affected clients at each of the ascending amount ``thresholds``.

    Each transaction is counted once, under the highest threshold it exceeds, and each client under the
    highest across its transactions. These few totals are then rolled up into every lower threshold.
    """
    amount = F.col("transaction_amount")
    min_threshold = thresholds.start
    step = thresholds.step
    threshold_index = (
        F.ceil((F.least(amount, F.lit(thresholds[-1] + step)) - min_threshold) / step)
        - 1
    )
    by_client = (
        deduplicate_transactions(
            transactions.where(amount > min_threshold), "client_id", amount
        )
        .groupBy("client_id", (min_threshold + step * threshold_index).alias("passed"))
        .agg(F.count("*").alias("count"), F.sum(to_cents(amount)).alias("cents"))
        .withColumn("highest", F.max("passed").over(Window.partitionBy("client_id")))
        .join(
            confirmed_clients(investigations).withColumn("confirmed", F.lit(True)),
            "client_id",
            "left",
        )
    )
    is_client_max = F.col("client_id").isNotNull() & (
        F.col("passed") == F.col("highest")
    )
    totals = by_client.groupBy("passed").agg(
        F.sum("count").alias("count"),
        F.sum("cents").alias("cents"),
        F.count_if(is_client_max).alias("clients"),
        F.count_if(is_client_max & F.col("confirmed")).alias("confirmed"),
    )
    max_threshold_placeholder = transactions.sparkSession.range(
        thresholds[-1], thresholds[-1] + 1
    ).toDF("passed")
    return (
        totals.unionByName(max_threshold_placeholder, allowMissingColumns=True)
        .withColumn(
            "threshold",
            F.explode(
                F.sequence(
                    F.lit(min_threshold), F.col("passed").cast("int"), F.lit(step)
                )
            ),
        )
        .groupBy("threshold")
        .agg(
            sum_or_zero("count").alias("alert_count"),
            (sum_or_zero("cents") / 100).alias("alert_amount"),
            sum_or_zero("clients").alias("client_count"),
            sum_or_zero("confirmed").alias("confirmed_clients"),
        )
    )


def rerating_impact(
    scored_transactions: DataFrame,
    clients: DataFrame,
    ratings: DataFrame,
    exposure_limit: int = 2,
) -> DataFrame:
    """For each country not rated High, count the alerts and rejections added by rerating only that country as High.

    Args:
        scored_transactions: Transactions with their ratings and current rule score.
        exposure_limit: The number of cross-border payments to high-risk countries above which a client is exposed.
    """
    metric_cols = (
        "transactions_rescored",
        "transactions_newly_flagged",
        "clients_newly_exposed",
        "clients_newly_rejected",
    )
    # Unrated destinations are grouped under null, so the number of ratings bounds the rows per client.
    client_country_totals = (
        with_rated_name(
            scored_transactions.drop("country"),
            ratings,
            "destination_country",
            "country",
        )
        .groupBy("client_id", "country")
        .agg(
            F.count("*").alias("transactions_rescored"),
            F.count_if(F.col("transaction_risk_score") == 0).alias(
                "transactions_newly_flagged"
            ),
            F.sum("is_cross_border").alias("abroad"),
            F.sum("cross_border_to_high_risk").alias("high_risk"),
        )
        .withColumn(
            "exposure", F.sum("high_risk").over(Window.partitionBy("client_id"))
        )
        .join(
            clients.select("client_id", F.lit(True).alias("known")), "client_id", "left"
        )
    )
    is_newly_exposed = (
        F.col("known")
        & (F.col("exposure") <= exposure_limit)
        & (F.col("exposure") + F.col("abroad") > exposure_limit)
    )
    verified_residents = clients.where(is_verified()).select(
        "country", F.lit(1).alias("clients_newly_rejected")
    )
    totals = (
        client_country_totals.withColumn(
            "clients_newly_exposed", is_newly_exposed.cast("int")
        )
        .unionByName(verified_residents, allowMissingColumns=True)
        .groupBy("country")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    candidates = ratings.where(~F.col("risk_level").eqNullSafe("High")).select(
        "country"
    )
    return candidates.join(totals, "country", "left").fillna(0)


def contamination_sweep(
    scored_clients: DataFrame,
    investigations: DataFrame,
    percentages: Sequence[int] = range(5, 51, 5),
) -> DataFrame:
    """Count the clients flagged at each contamination rate and evaluate them against past investigations.

    Forest scores are rounded, which bounds the size of the distinct score table used for the percentiles.
    """
    score = F.col("ml_anomaly_score")
    is_positive = F.col("positive")
    labelled = scored_clients.join(client_labels(investigations), "client_id", "left")
    score_counts = materialize_if_needed(labelled.groupBy(score, is_positive).count())
    cutoffs = score_counts.agg(
        F.percentile(score, [percent / 100 for percent in percentages], F.col("count"))
    ).first()[0]
    metric_structs = []
    for percent, cutoff in zip(percentages, cutoffs or [None] * len(percentages)):
        is_flagged = score < F.lit(cutoff).cast("double")
        metric_structs.append(
            F.struct(
                F.lit(percent).alias("contamination_pct"),
                F.round(F.lit(cutoff).cast("double"), 15).alias("cutoff"),
                _count_where(is_flagged, "flagged_clients"),
                _count_where(is_positive.isNotNull(), "labelled_clients"),
                _count_where(is_positive, "positive_clients"),
                _count_where(is_flagged & is_positive, "true_positives"),
                _count_where(is_flagged & ~is_positive, "false_positives"),
            )
        )
    sweep = score_counts.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )
    return sweep.withColumn(
        "recall_rate", F.try_divide("true_positives", "positive_clients")
    )


def feature_drift(rated_transactions: DataFrame, training_cutoff: date) -> DataFrame:
    """Compute the monthly population stability index (PSI) of the transaction features against the training period."""
    patterns = range(2 ** len(TRANSACTION_FEATURES))
    transaction_patterns = deduplicate_transactions(
        with_transaction_features(rated_transactions),
        truncate_to_month("posted_at").alias("posted_month"),
        (F.col("posted_at") < start_of_day(training_cutoff)).alias("in_training"),
        feature_bitmask(TRANSACTION_FEATURES).alias("pattern"),
    )
    pattern_counts = transaction_patterns.groupBy(
        "posted_month", "in_training", "pattern"
    ).count()
    # Densify to 16 rows per month: one per pattern, whether or not it occurred.
    matches_slot = F.col("pattern") == F.col("slot")
    grid = (
        pattern_counts.withColumn("slot", F.explode(F.lit(list(patterns))))
        .groupBy("posted_month", "slot")
        .agg(
            _count_where(matches_slot, "seen"),
            _count_where(matches_slot & F.col("in_training"), "trained"),
        )
        .withColumn("baseline", F.sum("trained").over(Window.partitionBy("slot")))
    )
    actual_share, expected_share = (
        (F.col(name) + 0.5)
        / (F.sum(name).over(Window.partitionBy("posted_month")) + 0.5 * len(patterns))
        for name in ("seen", "baseline")
    )
    return (
        grid.withColumn(
            "drift",
            (actual_share - expected_share) * F.log(actual_share / expected_share),
        )
        .groupBy("posted_month")
        .agg(
            F.sum("seen").alias("transaction_count"),
            (F.sum(F.when(F.col("slot") > 0, F.col("seen"))) / F.sum("seen")).alias(
                "flagged_share"
            ),
            F.sum("drift").alias("stability_index"),
        )
    )


def unflagged_sample(
    scored_transactions: DataFrame, per_stratum: int = 25, seed: int = 42
) -> DataFrame:
    """Draw a reproducible audit sample of unflagged transactions, stratified by month and amount band.

    Selects the rows in each stratum with the smallest SHA-256 digest of ``<seed>:<transaction_id>``.
    """
    amount = F.col("transaction_amount")
    stratum_cols = ["posted_month", "amount_band"]
    band = (
        F.when(amount.isNull(), "unreadable")
        .when(amount >= NEAR_THRESHOLD_AMOUNT, "near")
        .otherwise("low")
    )
    unflagged = scored_transactions.where(F.col("transaction_risk_score") == 0)
    population = deduplicate_transactions(
        unflagged,
        "client_id",
        amount,
        truncate_to_month("posted_at").alias("posted_month"),
        band.alias("amount_band"),
    )
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("transaction_id").cast("string")), 256
    )
    stratum_sizes = population.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    sample = top_n_per_group(population, stratum_cols, [digest], per_stratum).join(
        stratum_sizes, stratum_cols
    )
    return sample.select(
        *population.columns, "stratum_size", weight.alias("sample_weight")
    )
