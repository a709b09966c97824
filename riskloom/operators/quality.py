"""Data quality checks for raw inputs: column validity, key uniqueness and referential integrity."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import ISO_DATE, parse_amount, parse_date
from riskloom.operators.enrichment import with_rated_name
from riskloom.sources.schemas import CLIENTS, DOCUMENTS, TRANSACTIONS, Table

# Allowed values for each categorical column.
ALLOWED_VALUES = {
    "kyc_status": ("Verified", "Pending", "Under Review"),
    "customer_type": ("Individual", "Business", "Corporate"),
    "document_type": ("Passport", "ID Card", "Utility Bill", "Bank Statement"),
    "verification_status": ("Verified", "Pending", "Failed"),
    "transaction_type": ("Deposit", "Withdrawal", "Transfer", "Investment"),
    "status": ("Completed", "Pending", "Failed"),
}
COUNTRY_COLUMNS = ("country", "origin_country", "destination_country")


def _is_valid(name: str, table: Table, date_format: str) -> Column:
    if name in table.date_texts:
        return parse_date(F.col(name), date_format).isNotNull()
    if name in table.amount_texts:
        return parse_amount(F.col(name)).isNotNull()
    if name in COUNTRY_COLUMNS:
        return F.col(f"rated_{name}").isNotNull()
    return (
        F.col(name).isin(*ALLOWED_VALUES[name])
        if name in ALLOWED_VALUES
        else F.lit(True)
    )


def column_quality(
    raw_df: DataFrame, table: Table, ratings: DataFrame, date_format: str = ISO_DATE
) -> DataFrame:
    """Count a raw table's null, blank and invalid values in a single pass, returning one row per column."""
    enriched = raw_df
    for name in COUNTRY_COLUMNS:
        if name in raw_df.columns:
            enriched = with_rated_name(enriched, ratings, name, f"rated_{name}")
    metrics = []
    for name, dtype in raw_df.dtypes:
        value = F.col(name)
        is_blank = F.trim(value) == "" if dtype == "string" else F.lit(False)
        is_invalid = (
            value.isNotNull() & ~is_blank & ~_is_valid(name, table, date_format)
        )
        metrics.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.count_if(is_blank).alias("blank_count"),
                F.count_if(is_invalid).alias("invalid_count"),
            )
        )
    aggregated = enriched.agg(F.array(*metrics).alias("measures"))
    return aggregated.select(
        F.lit(table.name).alias("table_name"), F.inline("measures")
    )


def _value_counts(df: DataFrame, table: Table, *columns: str) -> DataFrame:
    """Count rows per non-null value in each column. The columns must share a data type."""
    values = df.unpivot([], list(columns), "column_name", "value").where(
        F.col("value").isNotNull()
    )
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
    return counts.withColumn("table_name", F.lit(table.name))


def key_problems(
    clients: DataFrame,
    documents: DataFrame,
    transactions: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Return each value that violates a key or relationship constraint, with its row count.

    Values are aggregated before joining, so hot keys do not skew the joins.
    """
    document_owners = _value_counts(documents, DOCUMENTS, "client_id")
    ids = _value_counts(transactions, TRANSACTIONS, "transaction_id")
    ids = ids.unionByName(_value_counts(documents, DOCUMENTS, "document_id"))
    parties = _value_counts(
        transactions, TRANSACTIONS, "client_id", "counterparty_id"
    ).unionByName(document_owners)
    countries = _value_counts(
        transactions, TRANSACTIONS, "origin_country", "destination_country"
    )
    countries = countries.unionByName(_value_counts(clients, CLIENTS, "country"))
    doc_counts = documents.groupBy(F.col("client_id").alias("value")).agg(
        F.count_distinct("document_id").alias("papers")
    )

    violations = {
        "repeated": ids.where(F.col("row_count") > 1),
        "unknown_client": parties.join(
            clients.select(F.col("client_id").alias("value")), "value", "left_anti"
        ),
        "unknown_country": countries.join(
            ratings.select(F.col("country").alias("value")), "value", "left_anti"
        ),
        "several_documents": document_owners.join(
            doc_counts.where(F.col("papers") > 1), "value", "left_semi"
        ),
        "no_document": _value_counts(clients, CLIENTS, "client_id").join(
            document_owners, "value", "left_anti"
        ),
    }
    violation_dfs = (
        df.select(
            "table_name",
            "column_name",
            F.lit(violation_type).alias("problem"),
            F.col("value").cast("string").alias("key_value"),
            "row_count",
        )
        for violation_type, df in violations.items()
    )
    return reduce(DataFrame.unionByName, violation_dfs)
