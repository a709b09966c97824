"""Final reports and summaries of scored clients and transactions for managers and review teams."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import daily_range_window, start_of_day
from riskloom.functions.flags import is_verified, sum_or_zero
from riskloom.functions.money import money_sum
from riskloom.models.anomaly import (
    CLIENT_SCORE_COLUMNS,
    NO_REASON,
    NORMAL,
    SUSPICIOUS,
    TRANSACTION_SCORE_COLUMNS,
)
from riskloom.operators.activity import filter_dated, is_large, filter_settled
from riskloom.operators.enrichment import with_rated_name, with_rating
from riskloom.operators.joins import lookup
from riskloom.operators.ranks import top_n_per_group
from riskloom.operators.rules import NO_RULE
from riskloom.session import get_expensive_stage_partitions

UNRATED_COUNTRY = "(unrated)"
ALL_COUNTRIES = "(all)"

# Model output columns used by the suspicious transaction list.
LISTED_MODEL_COLUMNS = (
    "transaction_id",
    "client_id",
    "transaction_amount",
    "transaction_type",
    *TRANSACTION_SCORE_COLUMNS,
)


def _null_if_placeholder(name: str) -> Column:
    return F.when(~F.col(name).isin("", NO_RULE, NO_REASON), F.col(name)).alias(name)


def client_report(model_scores: DataFrame, rule_scores: DataFrame) -> DataFrame:
    """Return every model-scored client with its rule score and anomaly score."""
    rule_results = rule_scores.select(
        "client_id", "total_risk_score", "triggered_rules"
    )
    return model_scores.join(rule_results, "client_id", "left").select(
        "client_id",
        "name",
        "country",
        "kyc_status",
        F.col("total_risk_score").alias("risk_score_from_business_rules"),
        *CLIENT_SCORE_COLUMNS,
        _null_if_placeholder("triggered_rules"),
    )


def _have_same_transaction_ids(left: DataFrame, right: DataFrame) -> bool:
    """Compare transaction IDs by row count and checksum to avoid shuffling either table."""
    agg_exprs = F.count("*"), F.sum(
        F.shiftright(F.xxhash64("transaction_id"), 8).cast("decimal(18, 0)")
    )
    left_stats, right_stats = (
        left.agg(*agg_exprs).union(right.agg(*agg_exprs)).collect()
    )
    return left_stats == right_stats


def join_transaction_scores(
    model_scores: DataFrame, rule_scores: DataFrame, same_run: bool = False
) -> DataFrame:
    """Left-join rule scores to model-scored transactions, deduplicating the rule scores to avoid fan-out.

    If both tables contain the same transactions, as ``same_run`` implies, only rows that triggered a
    rule are joined, since all others are known to score 0. Otherwise, missing rule scores stay null.
    """
    model_results = model_scores.select(*LISTED_MODEL_COLUMNS)
    rule_results = rule_scores.select(
        "transaction_id", "transaction_risk_score", "triggered_rules"
    )
    if not same_run and not _have_same_transaction_ids(model_results, rule_results):
        return lookup(model_results, rule_results.distinct(), ["transaction_id"])
    rule_hits = rule_results.where(F.col("triggered_rules") != NO_RULE).distinct()
    return lookup(model_results, rule_hits, ["transaction_id"]).fillna(
        {"transaction_risk_score": 0.0, "triggered_rules": NO_RULE}
    )


def needs_attention() -> Column:
    """Return a predicate that is false only when the model category is normal and the rule score is a non-null 0."""
    return ~(
        F.col("ml_risk_category").eqNullSafe(NORMAL)
        & F.col("transaction_risk_score").eqNullSafe(0.0)
    )


def suspicious_list(scored: DataFrame) -> DataFrame:
    """Return transactions flagged by the model or any rule. The input must include both scores."""
    return scored.where(needs_attention()).select(
        "transaction_id",
        "client_id",
        "transaction_amount",
        "transaction_type",
        F.col("transaction_risk_score").alias("transaction_score_from_business_rules"),
        *(name for name in TRANSACTION_SCORE_COLUMNS if name != "reason"),
        _null_if_placeholder("reason"),
        _null_if_placeholder("triggered_rules"),
    )


def with_rule_alerts(
    clients: DataFrame, suspicious_transactions: DataFrame
) -> DataFrame:
    """Add ``rule_alerts``, each client's count of suspicious transaction rows with a positive rule score."""
    rule_hits = suspicious_transactions.where(
        F.col("transaction_score_from_business_rules") > 0
    )
    alerts = rule_hits.groupBy("client_id").agg(F.count("*").alias("rule_alerts"))
    return clients.join(alerts, "client_id", "left").fillna(0, "rule_alerts")


def filter_audit(scored: DataFrame) -> DataFrame:
    """Count rows kept and dropped by :func:`suspicious_list`, and rule/model overlap, per transaction type.

    Each row of ``scored`` includes both scores and represents ``count`` transactions.
    """
    is_rule_hit = F.col("transaction_risk_score") > 0
    is_model_hit = F.col("ml_risk_category") == SUSPICIOUS
    conditions = {
        "rows_before": F.lit(True),
        "rule_hits": is_rule_hit,
        "model_hits": is_model_hit,
        "both_hits": is_rule_hit & is_model_hit,
        "rows_kept": needs_attention(),
        "rows_dropped": ~needs_attention(),
    }
    counts = (
        sum_or_zero(F.when(condition, F.col("count"))).alias(name)
        for name, condition in conditions.items()
    )
    return scored.groupBy("transaction_type").agg(*counts)


def preview(report: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows of a report, ordered by its first column (the ID)."""
    return report.orderBy(report.columns[0]).limit(num_rows)


def corridor_exposure(transactions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate settled flows by country pair, with origin and destination subtotals and a grand total."""
    flows = filter_settled(transactions, "origin_country", "destination_country")
    flows = with_rated_name(flows, ratings, "origin_country", "origin")
    flows = with_rated_name(flows, ratings, "destination_country", "destination")
    is_flagged = is_large() | (F.col("destination_risk_level") == "High")
    # Pre-aggregate by corridor and client to limit the cost of the cube's fourfold row expansion.
    client_totals = (
        with_rating(flows, ratings, "destination_country", "destination")
        .fillna(UNRATED_COUNTRY, ["origin", "destination"])
        .groupBy("origin", "destination", "client_id")
        .agg(
            F.count("*").alias("count"),
            money_sum(F.col("transaction_amount")).alias("amount"),
            F.count_if(is_flagged).alias("flagged_count"),
            money_sum(F.when(is_flagged, F.col("transaction_amount"))).alias(
                "flagged_amount"
            ),
        )
    )
    corridors = client_totals.cube("origin", "destination").agg(
        F.sum("count").alias("transaction_count"),
        money_sum(F.col("amount")).alias("total_amount"),
        F.count_distinct("client_id").alias("client_count"),
        F.sum("flagged_count").alias("flagged_count"),
        money_sum(F.col("flagged_amount")).alias("flagged_amount"),
    )
    column_mapping = {"origin": "origin_country", "destination": "destination_country"}
    return corridors.fillna(ALL_COUNTRIES, list(column_mapping)).withColumnsRenamed(
        column_mapping
    )


def portfolio_summary(scored_clients: DataFrame) -> DataFrame:
    """Summarize rule-based risk by home country and customer type.

    Scores are sums of a few fixed weights, so their low cardinality keeps exact percentiles cheap.
    """
    score = F.col("total_risk_score")
    return scored_clients.groupBy("country", "customer_type").agg(
        F.count("*").alias("client_count"),
        F.count_if(score > 0).alias("flagged_clients"),
        F.count_if(~is_verified()).alias("unverified_clients"),
        F.avg(score).alias("mean_score"),
        F.percentile(score, 0.5).alias("median_score"),
        F.percentile(score, 0.9).alias("p90_score"),
        money_sum(F.when(score > 0, F.col("total_amount"))).alias("flagged_amount"),
    )


def review_queue(
    scored_clients: DataFrame,
    cases: DataFrame,
    as_of: date,
    queue_size: int = 20,
    cooldown_days: int = 90,
) -> DataFrame:
    """Return each country's highest-risk clients, excluding those referred in the last ``cooldown_days`` days."""
    recent_cases = cases.where(
        F.col("opened_at") >= start_of_day(as_of - timedelta(days=cooldown_days))
    )
    flagged = scored_clients.where(F.col("total_risk_score") > 0)
    candidates = flagged.join(
        recent_cases.select("client_id").distinct(), "client_id", "left_anti"
    )
    order_by = [
        F.round("total_risk_score", 2).desc(),
        F.desc("total_amount"),
        "client_id",
    ]
    return top_n_per_group(candidates, ["country"], order_by, queue_size).select(
        "country",
        F.col("position").alias("queue_position"),
        "client_id",
        "total_risk_score",
        "triggered_rules",
        "total_amount",
    )


def amount_quantiles(transactions: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Estimate amount quantiles per origin and type, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    aggregated = transactions.groupBy("origin_country", "transaction_type").agg(
        F.count("transaction_amount").alias("amount_count"),
        F.percentile_approx(
            "transaction_amount", list(probabilities.values()), accuracy
        ).alias("quantiles"),
    )
    quantiles = {
        name: F.col("quantiles")[index] for index, name in enumerate(probabilities)
    }
    return (
        aggregated.where(F.col("amount_count") > 0)
        .withColumns(quantiles)
        .drop("quantiles")
    )


def active_clients(
    transactions: DataFrame, ratings: DataFrame, days: int = 90, precision: int = 13
) -> DataFrame:
    """Estimate distinct clients paying into each rated country over each day and the preceding ``days`` days.

    Builds a daily theta sketch of the ``2 ** precision`` smallest hashes and merges the sketches over a
    rolling window, so no transaction rows are shuffled. Unlike with HyperLogLog, the estimate depends
    only on the set of clients, not on input order or duplicates.
    """
    rated_countries = ratings.select(F.col("country").alias("destination_country"))
    payments = filter_dated(transactions).select(
        "destination_country", "transaction_date", "client_id"
    )
    daily_sketches = (
        lookup(payments, rated_countries, ["destination_country"], "left_semi")
        .groupBy("destination_country", "transaction_date")
        .agg(
            F.count("*").alias("day_rows"),
            F.theta_sketch_agg("client_id", precision).alias("sketch"),
        )
        .repartition(
            get_expensive_stage_partitions(transactions.sparkSession),
            "destination_country",
        )
    )
    merged_sketch = F.theta_union_agg("sketch").over(
        daily_range_window("destination_country").rangeBetween(-days, 0)
    )
    return daily_sketches.withColumn(
        "clients_90_days", F.theta_sketch_estimate(merged_sketch)
    ).drop("sketch")
