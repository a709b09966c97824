"""Schema definitions for all input tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """The raw schema of an input table.

    Attributes:
        name: The file or folder name, without extension.
        columns: An ordered mapping of column names to Spark types.
        date_texts: String columns to parse as dates.
        amount_texts: String columns to parse as amounts.
        optional: Columns that may be missing from the input, in which case only jobs that use them fail.
    """

    name: str
    columns: dict[str, str]
    date_texts: tuple[str, ...] = ()
    amount_texts: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


# Transaction fields shared by the feed, the branch files and the ledger.
TRANSACTION_FIELDS = {
    "transaction_id": "bigint",
    "client_id": "bigint",
    "transaction_amount": "string",
    "transaction_date": "string",
    "transaction_type": "string",
    "status": "string",
    "origin_country": "string",
    "destination_country": "string",
}

TRANSACTIONS = Table(
    "kyc_transactions",
    {
        **TRANSACTION_FIELDS,
        "counterparty_id": "bigint",
        "payment_reference": "string",
        "posted_at": "timestamp_ntz",
    },
    date_texts=("transaction_date",),
    amount_texts=("transaction_amount",),
    optional=("counterparty_id", "payment_reference", "posted_at"),
)

CLIENTS = Table(
    "kyc_clients",
    {
        "client_id": "bigint",
        "name": "string",
        "date_of_birth": "string",
        "age": "bigint",
        "country": "string",
        "email": "string",
        "registration_date": "string",
        "kyc_status": "string",
        "customer_type": "string",
    },
    date_texts=("date_of_birth", "registration_date"),
)

DOCUMENTS = Table(
    "kyc_documents",
    {
        "document_id": "bigint",
        "client_id": "bigint",
        "document_type": "string",
        "verification_status": "string",
        "upload_date": "string",
    },
    date_texts=("upload_date",),
)

COUNTRY_RATINGS = Table(
    "country_ratings",
    {"country": "string", "risk_level": "string", "aml_compliance_score": "bigint"},
)

COMPLIANCE_RULES = Table(
    "compliance_rules",
    {
        "rule_id": "bigint",
        "rule_name": "string",
        "rule_description": "string",
        "rule_condition": "string",
        "risk_weight": "double",
        "active": "boolean",
    },
)

REVIEW_CASES = Table(
    "review_cases",
    {
        "case_id": "bigint",
        "opened_at": "timestamp_ntz",
        "client_id": "bigint",
        "name": "string",
        "country": "string",
        "kyc_status": "string",
        "email": "string",
        "ml_risk_score": "double",
        "risk_score_from_business_rules": "double",
        "cross_border_to_high_risk": "bigint",
        "failed_tx_last_30_days": "bigint",
        "large_tx_last_7_days": "bigint",
    },
)

FILE_LINES = Table(
    "transaction_file_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)

CLIENT_UPDATES = Table(
    "kyc_client_updates",
    {
        "update_id": "bigint",
        "operation": "string",
        "changed_at": "timestamp_ntz",
        **CLIENTS.columns,
    },
    date_texts=CLIENTS.date_texts,
)

SANCTIONS_ENTRIES = Table(
    "sanctions_entries",
    {
        "entry_id": "bigint",
        "full_name": "string",
        "aliases": "array<string>",
        "date_of_birth": "date",
        "country": "string",
        "listed_on": "date",
        "delisted_on": "date",
    },
)

BUREAU_REPORTS = Table(
    "bureau_reports",
    {
        "report_id": "bigint",
        "client_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

INVESTIGATIONS = Table(
    "investigation_outcomes",
    {
        "investigation_id": "bigint",
        "client_id": "bigint",
        "closed_on": "date",
        "confirmed": "boolean",
    },
)

# Outcomes from the team that investigates money laundering networks.
NETWORK_INVESTIGATIONS = Table("network_investigations", INVESTIGATIONS.columns)

# Input tables required by every risk assessment.
CORE_TABLES = (CLIENTS, DOCUMENTS, TRANSACTIONS, COUNTRY_RATINGS)

# Schema of the JSON payload in a bureau report.
BUREAU_RESPONSE_SCHEMA = """struct<
    score: bigint,
    accounts: array<struct<kind: string, balance: bigint, days_late: bigint>>,
    fraud_reports: array<struct<kind: string, reported_on: string>>
>"""
