"""Build dossiers: nested case files that hold all data on a flagged client.

To bound row size, a dossier is split into one or more *parts* with the same schema. Each part repeats the
profile and highest-risk transactions, records the total number of ``parts``, and holds a subset of the
documents and referrals. :func:`merge_dossier_parts` reassembles all entries without truncation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.activity import deduplicate_transactions
from riskloom.operators.enrichment import ENRICHED_CLIENT_COLUMNS
from riskloom.operators.joins import lookup
from riskloom.operators.ranks import top_n_per_group
from riskloom.sources.scratch import materialize_if_needed

# Dossier array columns of unbounded length.
_ARRAY_COLUMNS = ("documents", "referrals")

_ALERT_DETAILS = (
    "transaction_date",
    "transaction_amount",
    "transaction_type",
    "origin_country",
    "destination_country",
    "transaction_risk_score",
    "triggered_rules",
)


def _as_entries(rows: DataFrame, name: str) -> DataFrame:
    entry = F.struct(*(column for column in rows.columns if column != "client_id"))
    return rows.select(
        "client_id", entry.alias(name), F.xxhash64(entry).alias("entry_hash")
    )


def _top_alerts(scored_transactions: DataFrame, max_alerts: int) -> DataFrame:
    flagged = scored_transactions.where(
        (F.col("transaction_risk_score") > 0) & F.col("client_id").isNotNull()
    )
    alerts = materialize_if_needed(
        deduplicate_transactions(flagged, "client_id", *_ALERT_DETAILS)
    )
    order_by = [
        F.round("transaction_risk_score", 9).desc(),
        F.desc_nulls_last("transaction_amount"),
        "transaction_id",
    ]
    entry = F.struct("position", "transaction_id", *_ALERT_DETAILS)
    top_alerts = top_n_per_group(alerts, ["client_id"], order_by, max_alerts).groupBy(
        "client_id"
    )
    totals = alerts.groupBy("client_id").agg(F.count("*").alias("alert_count"))
    return totals.join(
        top_alerts.agg(F.sort_array(F.collect_list(entry)).alias("worst_transactions")),
        "client_id",
    )


def build_dossiers(
    scored_clients: DataFrame,
    documents: DataFrame,
    cases: DataFrame,
    scored_transactions: DataFrame,
    max_alerts: int = 10,
    entries_per_part: int = 5_000,
) -> DataFrame:
    """Build dossier parts for each client with a positive rule score, with its top ``max_alerts`` alerts by risk."""
    profile = F.struct(
        *(name for name in ENRICHED_CLIENT_COLUMNS if name not in ("client_id", "name"))
    )
    flagged = scored_clients.where(F.col("total_risk_score") > 0).withColumn(
        "profile", profile
    )
    flagged = materialize_if_needed(
        flagged.select(
            "client_id", "name", "total_risk_score", "triggered_rules", "profile"
        )
    )
    document_entries, referral_entries = map(
        _as_entries,
        (materialize_if_needed(documents.distinct()), cases),
        _ARRAY_COLUMNS,
    )
    entries = document_entries.unionByName(referral_entries, allowMissingColumns=True)
    part_counts = entries.groupBy("client_id").agg(
        F.ceil(F.count("*") / entries_per_part).alias("parts")
    )
    parts = (
        lookup(
            entries,
            part_counts.join(flagged, "client_id", "left_semi"),
            ["client_id"],
            "inner",
        )
        .groupBy(
            "client_id",
            (F.pmod("entry_hash", F.col("parts")) + 1).alias("part"),
            "parts",
        )
        .agg(
            *(F.sort_array(F.collect_list(name)).alias(name) for name in _ARRAY_COLUMNS)
        )
    )
    headers = flagged.join(
        _top_alerts(scored_transactions, max_alerts), "client_id", "left"
    )
    dossiers = headers.join(parts, "client_id", "left").fillna(
        {"alert_count": 0, "part": 1, "parts": 1}
    )
    return dossiers.withColumns(
        {
            name: F.coalesce(name, F.array())
            for name in ("worst_transactions", *_ARRAY_COLUMNS)
        }
    )


def merge_dossier_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per dossier with all documents and referrals. Intended for a subset of clients."""
    merged_arrays = (
        F.sort_array(F.flatten(F.collect_list(name))).alias(name)
        for name in _ARRAY_COLUMNS
    )
    headers = parts.where(F.col("part") == 1).drop("part", "parts", *_ARRAY_COLUMNS)
    return headers.join(parts.groupBy("client_id").agg(*merged_arrays), "client_id")


def dossier_index(parts: DataFrame) -> DataFrame:
    """Return one flat row per dossier with its stored entry counts and highest-risk transaction IDs."""
    top_alert_ids = F.array_join(
        F.col("worst_transactions.transaction_id").cast("array<string>"), ","
    )
    return parts.groupBy(
        "client_id", "name", "total_risk_score", "triggered_rules"
    ).agg(
        F.sum(F.size("documents")).alias("document_count"),
        F.sum(F.size("referrals")).alias("case_count"),
        F.max("alert_count").alias("alert_count"),
        F.max(top_alert_ids).alias("top_alert_ids"),
    )
