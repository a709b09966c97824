"""Jobs that export and assess a bank's CSV extract, which uses custom file names and a custom date format."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.parsing import reformat_date
from riskloom.operators import reports
from riskloom.plans.assessment import assess
from riskloom.session import bind_to_session, clone_session, run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import files
from riskloom.sources.inputs import Extract, Inputs
from riskloom.sources.outputs import Destination, Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    CORE_TABLES,
    COUNTRY_RATINGS,
    DOCUMENTS,
    TRANSACTIONS,
    Table,
)
from riskloom.sources.scratch import (
    SHUFFLE_CLEANUP_OPTIONS,
    estimated_bytes,
    small_task_options,
)

# File names and date format of the extract exchanged with other departments.
EXTRACT_NAMES = {
    CLIENTS.name: "parties",
    DOCUMENTS.name: "papers",
    TRANSACTIONS.name: "payments",
    COUNTRY_RATINGS.name: "ratings",
}
EXTRACT_DATE_FORMAT = "dd/MM/yyyy"

# As uncompressed CSV, the extract and output datasets take over 30x the space of the Parquet inputs. They are
# left uncompressed, for easy inspection, only for inputs up to this size.
PLAIN_CSV_INPUT_BYTES = 16 * 1024 * 1024

_PROFILE_COLUMNS = (
    "client_id",
    "name",
    "date_of_birth",
    "registration_date",
    "total_transactions",
    "total_amount",
    "doc_verification_status",
    "tx_last_30",
)


def export_extract(
    inputs: Inputs, extract: Extract, compression: str | None = None
) -> None:
    """Write the four core tables as CSV with headers, using the extract's file names and date format."""

    def export_table(table: Table) -> None:
        formats = inputs.extract.date_format, extract.date_format
        df = inputs.raw(table).withColumns(
            {name: reformat_date(F.col(name), *formats) for name in table.date_texts}
        )
        stem = extract.names.get(table.name, table.name).removesuffix(".csv")
        files.write_csv(df, f"{extract.folder}/{stem}.csv", compression)

    run_concurrently(
        inputs.require(*CORE_TABLES).spark,
        *(partial(export_table, table) for table in CORE_TABLES),
    )


def file_extract_assessment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    extract_names: Mapping[str, str] = EXTRACT_NAMES,
    extract_date_format: str = EXTRACT_DATE_FORMAT,
) -> DataFrame:
    """Export the bank's CSV extract, run the assessment on those files alone, and write every dataset as CSV.

    Returns a per-client summary built from the output files. Files are gzipped when the inputs exceed
    ``PLAIN_CSV_INPUT_BYTES``. Pass a :class:`Destination` to override the output format or compression.
    Use ``risk_scoring_run`` to assess an existing extract.
    """
    tables = list(map(Inputs(spark, input_dir).require(*CORE_TABLES).raw, CORE_TABLES))
    destination = (
        output_dir
        if isinstance(output_dir, Destination)
        else Destination(output_dir, "csv")
    )
    if (
        not destination.csv_compression
        and sum(map(estimated_bytes, tables)) > PLAIN_CSV_INPUT_BYTES
    ):
        destination = replace(destination, csv_compression="gzip")
    session = clone_session(
        spark, SHUFFLE_CLEANUP_OPTIONS | small_task_options(*tables)
    )
    outputs = Outputs(session, destination)
    extract = Extract(outputs.path("extract"), dict(extract_names), extract_date_format)
    export_extract(Inputs(session, input_dir), extract, outputs.csv_compression)
    datasets = assess(Inputs(session, extract), outputs, settings).datasets
    score_columns = "risk_score_from_business_rules", "triggered_rules", "ml_risk_score"
    last_date = F.max("transaction_date").alias("last_transaction_date")
    clients = (
        datasets["enriched_clients"]
        .select(*_PROFILE_COLUMNS)
        .join(
            datasets["client_risk_report"].select("client_id", *score_columns),
            "client_id",
        )
        .join(
            datasets["enriched_transactions"].groupBy("client_id").agg(last_date),
            "client_id",
            "left",
        )
    )
    return bind_to_session(
        reports.with_rule_alerts(clients, datasets["suspicious_transactions"]), spark
    )
