"""Sessionize alerts from multiple detectors into per-client cases."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import daily_range_window


def assign_alerts_to_cases(
    alerts_by_pattern: Mapping[str, DataFrame], gap_days: int = 30
) -> DataFrame:
    """Return each distinct ``pattern``, ``client_id`` and ``alert_date`` with the ``first_date`` of its case.

    A case groups one client's alerts, across all patterns, with at most ``gap_days`` between consecutive
    alerts. Alerts are deduplicated first, so window partitions hold at most one row per day and pattern.

    Args:
        alerts_by_pattern: Maps each pattern name to a two-column DataFrame of client id and alert date.
    """
    tagged_alerts = (
        df.toDF("client_id", "alert_date").withColumn("pattern", F.lit(name))
        for name, df in alerts_by_pattern.items()
    )
    client_window = daily_range_window("client_id", "alert_date")
    alert_date = F.col("alert_date")
    is_new_case = F.coalesce(
        F.datediff(alert_date, F.lag(alert_date).over(client_window)) > gap_days,
        F.lit(True),
    )
    alerts = (
        reduce(DataFrame.unionByName, tagged_alerts)
        .distinct()
        .withColumn("opened_on", F.when(is_new_case, alert_date))
    )
    return alerts.select(
        "pattern",
        "client_id",
        alert_date,
        F.max("opened_on").over(client_window).alias("first_date"),
    )


def summarize_cases(alerts: DataFrame, scored_clients: DataFrame) -> DataFrame:
    """Return one row per case with its dates, patterns and client rule score (null for unknown clients)."""
    patterns = F.sort_array(F.collect_set("pattern"))
    cases = alerts.groupBy("client_id", "first_date").agg(
        F.max("alert_date").alias("last_date"),
        F.count("*").alias("alert_count"),
        F.size(patterns).alias("pattern_count"),
        F.array_join(patterns, ", ").alias("patterns"),
    )
    return cases.join(
        scored_clients.select("client_id", "total_risk_score"), "client_id", "left"
    )
