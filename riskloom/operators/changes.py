"""Order-independent, idempotent operations for applying transaction corrections and client updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.money import sum_cents
from riskloom.operators.activity import RISK_COUNT_COLUMNS
from riskloom.operators.intake import accepted_records
from riskloom.operators.joins import lookup
from riskloom.sources.schemas import CLIENTS, TRANSACTION_FIELDS

_CORRECTABLE_COLUMNS = [name for name in TRANSACTION_FIELDS if name != "transaction_id"]


def latest_by(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the latest row per key according to the ``order_by`` columns. Nulls sort lowest."""
    other_columns = [name for name in df.columns if name not in (key, *order_by)]
    latest = df.groupBy(key).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("latest")
    )
    return latest.select(key, "latest.*").select(df.columns)


def initial_ledger(transactions: DataFrame) -> DataFrame:
    """Build a ledger from the deduplicated transaction feed, with no corrections applied."""
    merge_defaults = {
        "line_id": F.lit(None).cast("bigint"),
        "merge_action": F.lit("unchanged"),
    }
    return (
        transactions.select(*TRANSACTION_FIELDS).distinct().withColumns(merge_defaults)
    )


def latest_corrections(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest accepted correction for each transaction."""
    accepted = accepted_records(parsed_lines).select(*TRANSACTION_FIELDS, "line_id")
    return latest_by(accepted, "transaction_id", "line_id")


def ledger_changes(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Filter the latest corrections to those newer than the ``ledger`` rows and add their ``merge_action``."""
    existing = ledger.select(
        "transaction_id",
        F.struct(*_CORRECTABLE_COLUMNS).alias("earlier"),
        F.col("line_id").alias("earlier_line"),
    )
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == F.struct(*_CORRECTABLE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    is_newer = F.col("earlier_line").isNull() | (
        F.col("line_id") > F.col("earlier_line")
    )
    upserts = corrections.join(existing, "transaction_id", "left").where(is_newer)
    return upserts.select(*corrections.columns, action.alias("merge_action"))


def master_records(clients: DataFrame) -> DataFrame:
    """Convert client master rows to change records that sort before any update."""
    null_update_metadata = {
        "changed_at": F.lit(None).cast("timestamp_ntz"),
        "last_update_id": F.lit(None).cast("bigint"),
    }
    return clients.withColumns({**null_update_metadata, "deleted": F.lit(False)})


def update_records(updates: DataFrame) -> DataFrame:
    """Convert updates to change records. Deletes become tombstones so an older update cannot restore the client."""
    deleted = (F.col("operation") == "delete").alias("deleted")
    return updates.select(
        *CLIENTS.columns,
        "changed_at",
        F.col("update_id").alias("last_update_id"),
        deleted,
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each client."""
    return latest_by(records, "client_id", "changed_at", "last_update_id")


def current_records(records: DataFrame) -> DataFrame:
    """Compute :func:`latest_records` for combined master and update records, aggregating only the updates."""
    is_update = F.col("last_update_id").isNotNull()
    updated = latest_records(records.where(is_update))
    return updated.unionByName(
        records.where(~is_update).join(
            updated.select("client_id"), "client_id", "left_anti"
        )
    )


def drop_deleted_clients(records: DataFrame) -> DataFrame:
    """Drop tombstones from the latest records and return the client columns with ``last_update_id``."""
    return records.where(~F.col("deleted")).select(*CLIENTS.columns, "last_update_id")


def affected_clients(
    updates: DataFrame, corrections: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the IDs of clients that have an update or own a corrected transaction before or after its correction."""
    owners = transactions.select("transaction_id", "client_id")
    previous_owners = lookup(
        owners, corrections.select("transaction_id"), ["transaction_id"], "left_semi"
    )
    ids = (
        updates.select("client_id")
        .union(corrections.select("client_id"))
        .union(previous_owners.select("client_id"))
    )
    return ids.dropna().distinct()


def apply_client_updates(
    affected_ids: DataFrame, clients: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the master rows of the :func:`affected_clients` with the updates applied."""
    existing = master_records(clients.join(affected_ids, "client_id", "left_semi"))
    return drop_deleted_clients(
        latest_records(existing.unionByName(update_records(updates)))
    )


def apply_ledger_corrections(
    affected_ids: DataFrame, transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert the corrections into the deduplicated transactions of the :func:`affected_clients`."""
    ledger = initial_ledger(
        lookup(
            transactions.select(*TRANSACTION_FIELDS),
            affected_ids,
            ["client_id"],
            "left_semi",
        )
    )
    uncorrected = ledger.join(corrections, "transaction_id", "left_anti")
    return uncorrected.unionByName(corrections, allowMissingColumns=True)


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge at most two rows of running totals per client, including ``months`` and ``last_posted_at``.

    Squared deviations are combined with the Chan-Golub-LeVeque formula to avoid loss of precision.
    """
    count = F.col("amount_count")
    mean = F.try_divide("cents", count)
    correction_term = (
        (F.max(mean) - F.min(mean)) ** 2
        * F.min(count)
        * F.try_divide(F.max(count), F.sum(count))
    )
    additive_columns = ("total_transactions", "amount_count", *RISK_COUNT_COLUMNS)
    return totals.groupBy("client_id").agg(
        *(F.sum(name).alias(name) for name in additive_columns),
        sum_cents(F.col("cents")).alias("cents"),
        (F.sum("squared_deviations") + F.coalesce(correction_term, F.lit(0.0))).alias(
            "squared_deviations"
        ),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        F.array_union(F.min("months"), F.max("months")).alias("months"),
        F.max("last_posted_at").alias("last_posted_at"),
    )


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two rule summaries and return the clients that were added, removed or trigger different rules."""
    old = old.selectExpr(
        "client_id", "total_risk_score AS old_score", "triggered_rules AS old_rules"
    )
    new = new.selectExpr(
        "client_id", "total_risk_score AS new_score", "triggered_rules AS new_rules"
    )
    old_rules = F.col("old_rules")
    new_rules = F.col("new_rules")
    change_type = (
        F.when(old_rules.isNull(), "added")
        .when(new_rules.isNull(), "removed")
        .otherwise("rescored")
    )
    changed = old.join(new, "client_id", "full").where(~old_rules.eqNullSafe(new_rules))
    return changed.select(
        "client_id",
        change_type.alias("change_type"),
        "old_score",
        old_rules,
        "new_score",
        new_rules,
    )
