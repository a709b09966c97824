"""Screening and enrichment jobs that use external sources: a sanctions list and a credit bureau."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import bureau, diligence, enrichment, screening
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    BUREAU_REPORTS,
    CLIENTS,
    DOCUMENTS,
    SANCTIONS_ENTRIES,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize


def sanctions_screening(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match client names against the names and aliases of active sanctions entries."""
    inputs = Inputs(spark, input_dir)
    return screening.exact_matches(
        inputs.read(CLIENTS), inputs.read(SANCTIONS_ENTRIES), settings.as_of
    )


def sanctions_fuzzy_screening(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match client names against active sanctions entries, up to an edit distance of two."""
    inputs = Inputs(spark, input_dir)
    return screening.fuzzy_matches(
        inputs.read(CLIENTS), inputs.read(SANCTIONS_ENTRIES), settings.as_of
    )


def payment_reference_screening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sanctioned names anywhere in free-text payment references."""
    inputs = Inputs(spark, input_dir)
    return screening.mentions(inputs.read(TRANSACTIONS), inputs.read(SANCTIONS_ENTRIES))


def _latest_reports(inputs: Inputs, outputs: Outputs) -> DataFrame:
    reports = bureau.parse_reports(inputs.read(BUREAU_REPORTS))
    outputs.write(
        "quarantine/bureau_reports",
        reports.where(F.col("problem").isNotNull()).drop("figures"),
    )
    return bureau.with_latest_valid_report(inputs.read(CLIENTS), reports)


def bureau_enrichment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each client with its latest valid bureau report, and quarantine invalid responses."""
    outputs = Outputs(spark, output_dir)
    return outputs.write(
        "bureau_enrichment", _latest_reports(Inputs(spark, input_dir), outputs)
    )


def due_diligence_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the sanctions, bureau and document checks, and assign each client a due diligence level.

    Sanctioned clients are ``blocked``. A fuzzy name match, a sanctioned name in a payment, a transfer with a sanctioned
    client or a fraud report results in ``enhanced``. Clients without a verified latest document are ``incomplete``.
    The evidence is written to ``diligence_findings``, and invalid bureau responses are quarantined.
    """
    inputs = Inputs(spark, input_dir).require(
        CLIENTS, DOCUMENTS, TRANSACTIONS, SANCTIONS_ENTRIES, BUREAU_REPORTS
    )
    outputs = Outputs(spark, output_dir)
    clients, sanctions, transactions = map(
        inputs.read, (CLIENTS, SANCTIONS_ENTRIES, TRANSACTIONS)
    )
    document_statuses = enrichment.status_from_documents(
        clients, inputs.read(DOCUMENTS)
    )
    profiles, *matches = run_concurrently(
        spark,
        lambda: materialize(
            _latest_reports(inputs, outputs).join(document_statuses, "client_id")
        ),
        lambda: screening.exact_matches(clients, sanctions, settings.as_of),
        lambda: screening.fuzzy_matches(clients, sanctions, settings.as_of),
        lambda: screening.mentions(transactions, sanctions),
    )
    findings = outputs.write(
        "diligence_findings",
        diligence.collect_findings(profiles, *matches, transactions),
    )
    return outputs.write(
        "diligence_levels", diligence.diligence_levels(profiles, findings)
    )
