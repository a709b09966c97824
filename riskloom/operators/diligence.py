"""Consolidate the findings of all client checks and assign each client a due diligence level."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.flags import is_verified
from riskloom.functions.money import money_sum
from riskloom.operators.activity import filter_transfers
from riskloom.operators.graphs import with_reverse_edges
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize

LISTING = "listing"
NAME = "name"
PAYMENT = "payment"
PARTNER = "partner"
FRAUD = "fraud"
DOCUMENT = "document"

_METRIC_COLUMNS = ("name_hits", "payment_hits", "listed_partners", "listed_amount")
_RECORD_COLUMNS = ("credit_score", "fraud_report_count", "derived_status")


def _sanctioned_transfers(transactions: DataFrame, sanctioned: DataFrame) -> DataFrame:
    """Return transfers to or from a sanctioned ``partner_id``, with the other party as ``client_id``."""
    column_mapping = {"client_id": "src", "counterparty_id": "dst"}
    edges = with_reverse_edges(
        filter_transfers(transactions).withColumnsRenamed(column_mapping)
    )
    matched = lookup(
        edges,
        materialize(sanctioned.select(F.col("client_id").alias("dst")).distinct()),
        ["dst"],
        "left_semi",
    )
    return matched.selectExpr(
        "src AS client_id",
        "transaction_id",
        "dst AS partner_id",
        "transaction_amount AS amount",
    )


def collect_findings(
    records: DataFrame,
    exact_matches: DataFrame,
    fuzzy_matches: DataFrame,
    payment_matches: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Return one row per ``finding`` on a known client, with its source entry, transaction, report or document IDs.

    Args:
        records: Clients with their latest usable bureau report and the status derived from their documents.
        exact_matches: Exact sanctions list matches. A match counts as a listing unless the birth dates differ.
        fuzzy_matches: Name matches that tolerate typos.
        payment_matches: Sanctioned names found in payment text.
    """
    sanctioned = materialize(
        exact_matches.where("birth_date_match IS NOT FALSE").select(
            "client_id", "entry_id"
        )
    )
    findings_by_type = {
        LISTING: sanctioned,
        NAME: fuzzy_matches.select("client_id", "entry_id"),
        PAYMENT: payment_matches.select("client_id", "entry_id", "transaction_id"),
        PARTNER: _sanctioned_transfers(transactions, sanctioned),
        FRAUD: records.where("fraud_report_count > 0").select("client_id", "report_id"),
        DOCUMENT: records.where(~is_verified("derived_status")).select(
            "client_id", "document_id"
        ),
    }
    tagged = (
        df.select(F.lit(finding_type).alias("finding"), "*")
        for finding_type, df in findings_by_type.items()
    )
    findings = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    )
    return lookup(findings, records.select("client_id"), ["client_id"], "left_semi")


def diligence_levels(records: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each client's metrics and diligence level: ``blocked``, ``enhanced``, ``incomplete`` or ``standard``."""
    finding_type = F.col("finding")
    metrics = findings.groupBy("client_id").agg(
        F.bool_or(finding_type == LISTING).alias("listed"),
        F.bool_or(finding_type.isin(NAME, PAYMENT, PARTNER, FRAUD)).alias("is_suspect"),
        F.count_if(finding_type == NAME).alias("name_hits"),
        F.count_distinct(
            F.when(finding_type == PAYMENT, F.col("transaction_id"))
        ).alias("payment_hits"),
        F.count_distinct("partner_id").alias("listed_partners"),
        money_sum(F.col("amount")).alias("listed_amount"),
    )
    level = F.when(F.col("listed"), "blocked").when(F.col("is_suspect"), "enhanced")
    level = (
        level.when(~is_verified("derived_status"), "incomplete")
        .otherwise("standard")
        .alias("diligence_level")
    )
    enriched = records.join(metrics, "client_id", "left").fillna(
        {"listed": False, **dict.fromkeys(_METRIC_COLUMNS, 0)}
    )
    return enriched.select(
        "client_id", "listed", *_METRIC_COLUMNS, *_RECORD_COLUMNS, level
    )
