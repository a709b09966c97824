"""Jobs that ingest raw data and report on data quality."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import intake, quality
from riskloom.session import bind_to_session, clone_session
from riskloom.sources import files
from riskloom.sources.inputs import Inputs, parse_columns
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    CORE_TABLES,
    COUNTRY_RATINGS,
    DOCUMENTS,
    FILE_LINES,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize, small_task_options


def ingest_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed as a typed table partitioned by ``transaction_month``, with unparseable values flagged and nulled.

    Rows without a valid date go to the null month partition.
    """
    # Keep tasks small: each one sorts its entire input by month before writing.
    session = clone_session(
        spark, small_task_options(Inputs(spark, input_dir).raw(TRANSACTIONS))
    )
    inputs = Inputs(session, input_dir)
    outputs = Outputs(spark, output_dir)
    observation = Observation()
    typed_df = intake.cast_raw_feed(
        inputs.raw(TRANSACTIONS), inputs.extract.date_format
    )
    with_month_df = typed_df.withColumn(
        "transaction_month", F.trunc("transaction_date", "month")
    )
    counts = F.count_if("bad_amount").alias("unreadable amounts"), F.count_if(
        "bad_date"
    ).alias("unreadable dates")
    written_df = outputs.write(
        "transactions",
        with_month_df.observe(observation, *counts),
        ["transaction_month"],
    )
    outputs.report_counts("transactions", observation.get)
    return bind_to_session(written_df.select(typed_df.columns), spark)


def parse_and_quarantine(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Parse and return all branch file lines, quarantining rejected lines for the branches to correct."""
    parsed = materialize(
        intake.parse_lines(inputs.read_spread(FILE_LINES), inputs.extract.date_format)
    )
    outputs.write("quarantine/file_lines", intake.rejected_lines(parsed))
    return parsed


def ingest_transaction_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid records from branch CSV files, and quarantine malformed lines with a rejection reason."""
    outputs = Outputs(spark, output_dir)
    parsed = parse_and_quarantine(Inputs(spark, input_dir), outputs)
    outputs.write("branch_transactions", intake.accepted_records(parsed))
    return parsed.drop("line_no", "line_text")


def client_csv_roundtrip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the client master as CSV with headers and read it back, to show that the round trip is lossless."""
    inputs = Inputs(spark, input_dir)
    raw_clients = inputs.raw(CLIENTS)
    export_path = Outputs(spark, output_dir).path(f"export/{CLIENTS.name}.csv")
    files.write_csv(raw_clients, export_path)
    return parse_columns(
        files.read_csv(spark, export_path, raw_clients.schema),
        CLIENTS,
        inputs.extract.date_format,
    )


def data_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the null, blank and invalid values in every column of clients, documents and transactions."""
    inputs = Inputs(spark, input_dir).require(*CORE_TABLES)
    ratings = inputs.read(COUNTRY_RATINGS)
    date_format = inputs.extract.date_format
    tables = CLIENTS, DOCUMENTS, TRANSACTIONS
    reports = (
        quality.column_quality(inputs.raw(table), table, ratings, date_format)
        for table in tables
    )
    return reduce(DataFrame.unionByName, reports)


def key_integrity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate IDs, orphaned client and country references, and clients with zero or multiple documents."""
    tables = map(Inputs(spark, input_dir).require(*CORE_TABLES).raw, CORE_TABLES)
    # Keep tasks small: transaction IDs are nearly unique, so the aggregation holds about one count per input row.
    inputs = Inputs(
        clone_session(spark, small_task_options(*tables)), input_dir
    ).require(*CORE_TABLES)
    return bind_to_session(
        materialize(quality.key_problems(*map(inputs.raw, CORE_TABLES))), spark
    )
