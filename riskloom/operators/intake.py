"""Parse the transaction feed and branch CSV lines into typed columns without dropping invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import ISO_DATE, split_csv_line, parse_id, unquote
from riskloom.operators.projection import with_pushdown_barrier
from riskloom.sources.inputs import parse_columns
from riskloom.sources.schemas import TRANSACTION_FIELDS, TRANSACTIONS

LANDED_COLUMNS = (*TRANSACTION_FIELDS, "counterparty_id", "posted_at")


def cast_raw_feed(raw: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Cast the raw feed, setting ``bad_amount`` and ``bad_date`` where a non-null value fails to parse."""
    flag_sources = {"bad_amount": "transaction_amount", "bad_date": "transaction_date"}
    flagged = raw.withColumns(
        {flag: F.col(name).isNotNull() for flag, name in flag_sources.items()}
    )
    error_flags = (
        (F.col(flag) & F.col(name).isNull()).alias(flag)
        for flag, name in flag_sources.items()
    )
    return parse_columns(flagged, TRANSACTIONS, date_format).select(
        *LANDED_COLUMNS, *error_flags
    )


def parse_lines(lines: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Parse each non-empty line after a file's header into eight typed fields or a ``reject_reason``.

    A line is ``malformed`` unless it has exactly eight well-formed fields. It has a ``bad_id`` unless
    its transaction id, and its client id if present, are digit strings that fit in 64 bits.
    """
    record = F.regexp_replace("line_text", r"\r\z", "")
    records = lines.where((F.col("line_no") != 1) & ~F.col("line_text").isin("", "\r"))
    split = with_pushdown_barrier(
        records.withColumn("fields", split_csv_line(record, len(TRANSACTION_FIELDS))),
        "fields",
    )
    raw_fields = {
        name: unquote(F.col("fields")[index])
        for index, name in enumerate(TRANSACTION_FIELDS)
    }
    ids = {name: parse_id(F.col(name)) for name in ("transaction_id", "client_id")}
    has_bad_id = ids["transaction_id"].isNull() | (
        F.col("client_id").isNotNull() & ids["client_id"].isNull()
    )
    reason = F.when(F.col("fields").isNull(), "malformed").when(has_bad_id, "bad_id")
    validated = with_pushdown_barrier(
        split.withColumns(raw_fields).withColumns({"reject_reason": reason, **ids}),
        "reject_reason",
    )
    fields = (
        F.when(F.col("reject_reason").isNull(), F.col(name)).alias(name)
        for name in TRANSACTION_FIELDS
    )
    return parse_columns(validated, TRANSACTIONS, date_format).select(
        *lines.columns, *fields, "reject_reason"
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the transactions accepted by :func:`parse_lines`, with their source line id and file name."""
    return parsed.where(F.col("reject_reason").isNull()).select(
        "line_id", "file_name", *TRANSACTION_FIELDS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_lines`, with the details a branch needs to correct them."""
    rejected = parsed.where(F.col("reject_reason").isNotNull())
    return rejected.select(
        "line_id", "file_name", "line_no", "line_text", "reject_reason"
    )
