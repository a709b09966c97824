"""Enrich transactions and client profiles for use as rule and model inputs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import days_before
from riskloom.functions.flags import to_flag
from riskloom.operators.activity import AGGREGATE_COLUMNS, RECENT_COLUMNS
from riskloom.operators.joins import lookup
from riskloom.sources.schemas import CLIENTS, TRANSACTION_FIELDS

_CLIENT_DETAILS = (
    "name",
    "country",
    "age",
    "kyc_status",
    "customer_type",
    "registration_date",
)
_DOCUMENT_DETAILS = ("document_type", "doc_verification_status", "doc_upload_date")

ENRICHED_TRANSACTION_COLUMNS = (
    *TRANSACTION_FIELDS,
    *_CLIENT_DETAILS,
    "origin_risk_level",
    "origin_aml_score",
    "destination_risk_level",
    "destination_aml_score",
    *_DOCUMENT_DETAILS,
    "days_since_transaction",
    "days_since_registration",
    "is_cross_border",
    "cross_border_to_high_risk",
)

ENRICHED_CLIENT_COLUMNS = (
    *CLIENTS.columns,
    *AGGREGATE_COLUMNS,
    "country_orig",
    "client_country_risk_level",
    "client_country_aml_score",
    "doc_verification_status",
    *RECENT_COLUMNS,
)

# Maps each document verification status to a client KYC status.
STATUS_BY_DOCUMENT = {
    "Verified": "Verified",
    "Pending": "Pending",
    "Failed": "Under Review",
}


def with_rating(
    df: DataFrame, ratings: DataFrame, country_col: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>_risk_level`` and ``<prefix>_aml_score`` for a country column, or nulls if it is unrated."""
    rating = ratings.select(
        F.col("country").alias(country_col),
        F.col("risk_level").alias(f"{prefix}_risk_level"),
        F.col("aml_compliance_score").alias(f"{prefix}_aml_score"),
    )
    return lookup(df, rating, [country_col])


def with_rated_name(
    df: DataFrame, ratings: DataFrame, country_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the value of ``country_col`` if the country is rated, or null otherwise."""
    return lookup(
        df,
        ratings.select(
            F.col("country").alias(country_col), F.col("country").alias(output_col)
        ),
        [country_col],
    )


def rate_destinations(transactions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the destination's rating and both cross-border flags. A null country is treated as cross-border."""
    is_domestic = F.col("origin_country") == F.col("destination_country")
    is_cross_border = F.coalesce(~is_domestic, F.lit(True))
    return with_rating(
        transactions, ratings, "destination_country", "destination"
    ).withColumns(
        {
            "is_cross_border": to_flag(is_cross_border),
            "cross_border_to_high_risk": to_flag(
                is_cross_border & (F.col("destination_risk_level") == "High")
            ),
        }
    )


def rate_transactions(transactions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the origin and destination country ratings and the cross-border flags."""
    return rate_destinations(
        with_rating(transactions, ratings, "origin_country", "origin"), ratings
    )


def rate_clients(clients: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the home country rating. ``country_orig`` holds the country name, or null if it is unrated."""
    rating = ratings.select(
        "country",
        F.col("country").alias("country_orig"),
        F.col("risk_level").alias("client_country_risk_level"),
        F.col("aml_compliance_score").alias("client_country_aml_score"),
    )
    return lookup(clients, rating, ["country"])


def document_by_recency() -> Column:
    """Build a document struct ordered by upload date (nulls lowest) and then ID, so ``max`` selects the latest."""
    return F.struct(
        F.col("upload_date").alias("doc_upload_date"),
        "document_id",
        "document_type",
        F.col("verification_status").alias("doc_verification_status"),
    )


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each client, which prevents fan-out in joins on ``client_id``."""
    latest = documents.groupBy("client_id").agg(
        F.max(document_by_recency()).alias("document")
    )
    return latest.where(F.col("client_id").isNotNull()).select(
        "client_id", "document.*"
    )


def client_details(clients: DataFrame, documents: DataFrame) -> DataFrame:
    """Combine master data and the latest document for every client ID in either input, so only one join is needed."""
    client_structs = clients.select(
        "client_id", F.struct(*_CLIENT_DETAILS).alias("client")
    )
    document_structs = documents.select(
        "client_id", document_by_recency().alias("document")
    )
    return (
        client_structs.unionByName(document_structs, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(F.max("client").alias("client"), F.max("document").alias("document"))
        .select(
            "client_id", "client.*", *(f"document.{name}" for name in _DOCUMENT_DETAILS)
        )
    )


def with_client_details(
    transactions: DataFrame, details: DataFrame, as_of: date
) -> DataFrame:
    """Add :func:`client_details` and the number of days since the transaction and since registration."""
    day_counts = {
        "days_since_transaction": days_before(as_of, "transaction_date"),
        "days_since_registration": days_before(as_of, "registration_date"),
    }
    return lookup(transactions, details, ["client_id"]).withColumns(day_counts)


def enrich_transactions(
    transactions: DataFrame, details: DataFrame, ratings: DataFrame, as_of: date
) -> DataFrame:
    """Add client details, ratings, day counts and flags without dropping or duplicating rows."""
    with_client = with_client_details(
        transactions.select(*TRANSACTION_FIELDS), details, as_of
    )
    return rate_transactions(with_client, ratings).select(*ENRICHED_TRANSACTION_COLUMNS)


def with_activity(clients: DataFrame, activity: DataFrame) -> DataFrame:
    """Add per-client activity metrics, defaulting to 0 for missing values and clients without transactions."""
    metric_columns = [name for name in activity.columns if name != "client_id"]
    return clients.join(activity, "client_id", "left").fillna(0, metric_columns)


def client_base_profiles(
    clients: DataFrame, documents: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build the transaction-independent profile columns: master data, home country rating and document status."""
    status = latest_documents(documents).select("client_id", "doc_verification_status")
    return rate_clients(clients, ratings).join(status, "client_id", "left")


def enrich_clients(
    clients: DataFrame, activity: DataFrame, documents: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build one profile per client with master data, ``activity`` metrics, home country rating and document status."""
    profiles = with_activity(
        client_base_profiles(clients, documents, ratings), activity
    )
    extra_columns = [
        name for name in profiles.columns if name not in ENRICHED_CLIENT_COLUMNS
    ]
    return profiles.select(*ENRICHED_CLIENT_COLUMNS, *extra_columns)


def exposure_flags() -> dict[str, Column]:
    """Return the exposure flags for a client profile. ``failed_tx_last_30_days`` spans all dates despite its name."""
    return {
        "tx_from_high_risk_origin": to_flag(
            F.col("client_country_risk_level") == "High"
        ),
        "tx_to_high_risk_dest": to_flag(F.col("high_risk_cross_border_count") > 0),
        "failed_tx_last_30_days": F.col("failed_transaction_count"),
    }


def status_from_documents(clients: DataFrame, documents: DataFrame) -> DataFrame:
    """Derive each client's KYC status from the latest document and compare it with the stored status."""
    doc_status = F.col("doc_verification_status")
    derived = F.coalesce(
        *(
            F.when(doc_status == result, status)
            for result, status in STATUS_BY_DOCUMENT.items()
        )
    )
    return clients.join(latest_documents(documents), "client_id", "left").select(
        "client_id",
        "document_id",
        derived.alias("derived_status"),
        F.col("kyc_status").alias("stored_status"),
        (~derived.eqNullSafe(F.col("kyc_status"))).alias("differs"),
    )


def recomputed_ages(clients: DataFrame, as_of: date) -> DataFrame:
    """Recompute each client's age in whole 365-day years and compare it with the stored age."""
    age = F.floor(days_before(as_of, "date_of_birth") / 365)
    return clients.select(
        "client_id",
        "date_of_birth",
        age.alias("age"),
        F.col("age").alias("stored_age"),
        F.try_subtract(age, F.col("age")).alias("age_gap"),
    )
