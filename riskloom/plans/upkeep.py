"""Incremental jobs that apply corrections, updates and new deliveries to stored tables.

Rerun a job with the same ``output_dir`` to resume from the state stored there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import to_calendar_date
from riskloom.operators import activity, changes, enrichment, intake, rules, versions
from riskloom.plans import views
from riskloom.plans.ingestion import parse_and_quarantine
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.deliveries import AppendTable, KeyedTable
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.postings import read_new_postings
from riskloom.sources.schemas import (
    CLIENT_UPDATES,
    CLIENTS,
    CORE_TABLES,
    COUNTRY_RATINGS,
    DOCUMENTS,
    FILE_LINES,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize, read_partition, short_lived

_INITIAL_LOAD = "opening"


def _content_fingerprint(id_column: str) -> Column:
    """Return an aggregate that fingerprints rows by count and ID hashes; it changes whenever rows are added."""
    digest = F.sum(F.abs(F.xxhash64(id_column).cast("decimal(20, 0)")))
    return F.concat_ws("-", F.count("*"), digest).alias("content")


def _compute_fingerprint(df: DataFrame, id_column: str) -> str:
    return df.agg(_content_fingerprint(id_column)).first().content


def transaction_ledger_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert branch corrections into the stored ledger, writing only the affected rows."""
    inputs = Inputs(spark, input_dir).require(TRANSACTIONS, FILE_LINES)
    outputs = Outputs(spark, output_dir)
    ledger = KeyedTable(spark, outputs.path("ledger"), ["transaction_id"])
    _, latest_df = run_concurrently(
        spark,
        lambda: ledger.replace(
            _INITIAL_LOAD, changes.initial_ledger(inputs.read(TRANSACTIONS))
        ),
        lambda: materialize(
            changes.latest_corrections(parse_and_quarantine(inputs, outputs))
        ),
    )
    ledger.upsert(
        _compute_fingerprint(latest_df, "line_id"),
        changes.ledger_changes(ledger.read_keys(latest_df), latest_df),
    )
    return ledger.read()


def client_master_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored client master in weekly batches.

    Each delivery appends only its latest record per client, and the latest overall is selected at read time
    (merge-on-read). Writes therefore never scan the master, and a week with late-arriving updates can be reprocessed.
    """
    inputs = Inputs(spark, input_dir).require(CLIENTS, CLIENT_UPDATES)
    master = AppendTable(spark, Outputs(spark, output_dir).path("client_master"))
    master.append(_INITIAL_LOAD, changes.master_records(inputs.read(CLIENTS)))
    updates_df = inputs.read(CLIENT_UPDATES).withColumn(
        "week", F.trunc(to_calendar_date("changed_at"), "week")
    )
    weeks = sorted(
        updates_df.groupBy("week").agg(_content_fingerprint("update_id")).collect()
    )
    pending = {
        week: name
        for week, fingerprint in weeks
        if (name := f"{week}-{fingerprint}") not in master.applied
    }
    with short_lived(spark):
        pending_df = materialize(
            updates_df.where(F.col("week").isin(list(pending))), partition_by=["week"]
        )
        for week, delivery_name in pending.items():
            records_df = changes.update_records(pending_df.where(F.col("week") == week))
            master.append(delivery_name, changes.latest_records(records_df))
    return changes.drop_deleted_clients(changes.current_records(master.read()))


def client_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each client's KYC status and country history with validity periods (SCD Type 2)."""
    inputs = Inputs(spark, input_dir)
    history_df = versions.status_history(
        inputs.read(CLIENTS), inputs.read(CLIENT_UPDATES)
    )
    return Outputs(spark, output_dir).write("client_status_history", history_df)


def client_aggregates_incremental(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new postings into the stored client aggregates in monthly batches.

    Only unprocessed files are read. A delivery writes only the affected clients, or rewrites the whole
    table if it is at least a quarter of the table's size. Late-arriving postings for an already merged
    month are included; replayed postings are ignored.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    totals = KeyedTable(
        spark, outputs.path("client_totals"), ["client_id"], rewrite_from=0.25
    )
    postings_df, deliveries = read_new_postings(
        inputs, outputs.path("client_totals_record"), totals.applied
    )
    rated_df = enrichment.rate_destinations(postings_df, inputs.read(COUNTRY_RATINGS))
    monthly_df = activity.partial_aggregates(
        rated_df, [F.max("posted_at").alias("last_posted_at")], by=["month"]
    )
    monthly_df = monthly_df.withColumn("months", F.array(F.col("month").cast("date")))
    with short_lived(spark):
        staged_df = materialize(monthly_df, partition_by=["month"])
        for month, delivery_name in deliveries.items():
            totals.merge(
                delivery_name,
                read_partition(staged_df, "month", month),
                changes.add_totals,
            )
    merged_df = totals.read() if totals.applied else monthly_df
    merged_df = merged_df.withColumn("delivery_count", F.size("months").cast("bigint"))
    return activity.finalize_aggregates(merged_df, "delivery_count", "last_posted_at")


def _build_rule_summary(
    master: DataFrame, ledger_df: DataFrame, inputs: Inputs, settings: Settings
) -> DataFrame:
    ratings_df = inputs.read(COUNTRY_RATINGS)
    metrics_df = views.aggregate_client_metrics(
        enrichment.rate_destinations(ledger_df, ratings_df), settings
    )
    profiles_df = enrichment.enrich_clients(
        master, metrics_df, inputs.read(DOCUMENTS), ratings_df
    )
    return rules.client_summary(profiles_df, settings.client_rules)


def client_score_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rescore clients affected by updates or corrections, update the serving table and return the score changes."""
    inputs = Inputs(spark, input_dir).require(*CORE_TABLES, CLIENT_UPDATES, FILE_LINES)
    outputs = Outputs(spark, output_dir)
    clients_df = inputs.read(CLIENTS)
    updates_df = inputs.read(CLIENT_UPDATES)
    tx_df = inputs.read(TRANSACTIONS)
    lines_df = intake.parse_lines(
        inputs.read_spread(FILE_LINES), inputs.extract.date_format
    )
    scores = KeyedTable(spark, outputs.path("served_client_scores"), ["client_id"])
    _, corrections_df = run_concurrently(
        spark,
        lambda: scores.replace(
            _INITIAL_LOAD,
            _build_rule_summary(
                clients_df, changes.initial_ledger(tx_df), inputs, settings
            ),
        ),
        lambda: materialize(changes.latest_corrections(lines_df)),
    )
    delivery_name = f"{_compute_fingerprint(updates_df, 'update_id')}-{_compute_fingerprint(corrections_df, 'line_id')}"
    if delivery_name not in scores.applied:
        affected_df = materialize(
            changes.affected_clients(updates_df, corrections_df, tx_df)
        )
        master_df = changes.apply_client_updates(affected_df, clients_df, updates_df)
        ledger_df = changes.apply_ledger_corrections(affected_df, tx_df, corrections_df)
        rescored_df = materialize(
            _build_rule_summary(master_df, ledger_df, inputs, settings)
        )
        # Write the score changes before updating the serving table, so a failure in between cannot lose them.
        outputs.write(
            f"score_changes/{delivery_name}",
            changes.score_changes(scores.read_keys(affected_df), rescored_df),
        )
        scores.upsert(
            delivery_name,
            rescored_df,
            deleting=affected_df.join(rescored_df, "client_id", "left_anti"),
        )
    return outputs.read(f"score_changes/{delivery_name}")
