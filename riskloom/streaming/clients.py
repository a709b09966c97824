"""Streams that maintain current per-client state: rule scores, latest verdicts and sanctions hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import activity, enrichment, rules, screening
from riskloom.operators.decisions import REJECT, DECISION_COLUMNS
from riskloom.plans import views
from riskloom.plans.verdicts import AUDIT_TRAIL_COLUMNS, decide_with_audit_trail
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.deliveries import AppendTable, KeyedTable
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENT_UPDATES,
    CLIENTS,
    CORE_TABLES,
    COUNTRY_RATINGS,
    DOCUMENTS,
    REVIEW_CASES,
    SANCTIONS_ENTRIES,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize_if_needed
from riskloom.streaming.running import for_each_batch, deduplicate_within_batch


def stream_client_rule_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the counts and rule score of every client with transactions.

    The state holds one row of running aggregates per client, and each micro-batch rescores only its own clients.
    """
    inputs = Inputs(spark, input_dir).require(*CORE_TABLES)
    outputs = Outputs(spark, output_dir)
    ratings = inputs.read(COUNTRY_RATINGS)
    transactions = enrichment.rate_destinations(
        inputs.stream(TRANSACTIONS, settings.stream.files_per_batch), ratings
    )
    base_profiles = materialize_if_needed(
        enrichment.client_base_profiles(
            inputs.read(CLIENTS), inputs.read(DOCUMENTS), ratings
        )
    )
    scores_table = KeyedTable(spark, outputs.path("live_client_scores"), ["client_id"])
    count_columns = (
        "total_transactions",
        *activity.RISK_COUNT_COLUMNS,
        "large_tx_last_7_days",
    )

    def upsert_scores(delivery_id: str, batch: DataFrame) -> None:
        profiles = base_profiles.join(batch.fillna(0), "client_id")
        scored = rules.score_clients(profiles, settings.client_rules)
        scores_table.upsert(
            delivery_id,
            scored.select(
                "client_id", *count_columns, "total_risk_score", "triggered_rules"
            ),
        )

    client_metrics = views.aggregate_client_metrics(transactions, settings)
    for_each_batch(
        client_metrics, outputs, "live_client_scores", settings.stream, upsert_scores
    )
    return scores_table.read()


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each client's latest verdict with its total and rejected case counts."""
    latest = F.max(
        F.struct("opened_at", "case_id", "final_decision", "average_confidence")
    )
    return activity.aggregate_by_client(
        verdicts,
        *(
            latest[name].alias(name)
            for name in ("case_id", "opened_at", "final_decision", "average_confidence")
        ),
        F.count("*").alias("case_count"),
        F.count_if(F.col("final_decision") == REJECT).alias("rejected_cases"),
    )


def stream_case_verdicts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decide incoming cases and maintain the verdict of each client's latest case.

    The latest verdicts are held in streaming state, so a micro-batch upserts changed rows without reading the table.
    A second stream appends every verdict to the ``verdict_audit`` table with its votes, reasons and timestamp.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    audit_table = AppendTable(spark, outputs.path("verdict_audit"))
    verdicts_table = KeyedTable(spark, outputs.path("standing_verdicts"), ["client_id"])
    decided_cases = decide_with_audit_trail(
        inputs.stream(REVIEW_CASES, settings.stream.files_per_batch), inputs, settings
    )
    verdicts = decided_cases.select(
        "client_id", "case_id", "opened_at", *DECISION_COLUMNS, *AUDIT_TRAIL_COLUMNS
    )
    latest_verdicts = _get_latest_verdicts(verdicts)
    run_concurrently(
        spark,
        lambda: for_each_batch(
            verdicts, outputs, "verdict_audit", settings.stream, audit_table.append
        ),
        lambda: for_each_batch(
            latest_verdicts,
            outputs,
            "standing_verdicts",
            settings.stream,
            verdicts_table.upsert,
        ),
    )
    return verdicts_table.read()


def stream_update_screening(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Screen new and changed client records, and upsert one alert per client and sanctions entry."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    updates = inputs.stream(CLIENT_UPDATES, settings.stream.files_per_batch)
    updates = deduplicate_within_batch(
        updates.select("update_id", "client_id", "changed_at", "operation", "name"),
        "update_id",
    )
    hits = screening.update_hits(
        updates, screening.listed_keys(inputs.read(SANCTIONS_ENTRIES))
    )
    alerts = hits.groupBy("client_id", "entry_id").agg(
        F.min("changed_at").alias("first_hit_at"), F.count("*").alias("hit_count")
    )
    alerts_table = KeyedTable(
        spark, outputs.path("sanctions_alerts"), ["client_id", "entry_id"]
    )
    for_each_batch(
        alerts, outputs, "sanctions_alerts", settings.stream, alerts_table.upsert
    )
    return alerts_table.read()
