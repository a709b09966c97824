"""Jobs that enrich transactions and build client profiles."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import activity, enrichment
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import CLIENTS, DOCUMENTS


def enriched_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write transactions enriched with client data, latest document, country ratings and cross-border flags."""
    enriched_df = views.enriched_transactions(Inputs(spark, input_dir), settings)
    return Outputs(spark, output_dir).write("enriched_transactions", enriched_df)


def client_aggregates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transaction volume, amount statistics and risk counts per client ID."""
    aggregates_df = activity.client_aggregates(
        views.load_rated_transactions(Inputs(spark, input_dir))
    )
    return Outputs(spark, output_dir).write("client_aggregates", aggregates_df)


def enriched_clients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one profile per client: master data, aggregates, home country rating, document and recent activity."""
    profiles_df = views.build_client_profiles(Inputs(spark, input_dir), settings)
    return Outputs(spark, output_dir).write("enriched_clients", profiles_df)


def client_rule_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each client's domestic and foreign exposure to high-risk countries, and count failed transactions."""
    flags = enrichment.exposure_flags()
    return (
        views.build_client_exposure(Inputs(spark, input_dir))
        .withColumns(flags)
        .select("client_id", *flags)
    )


def kyc_status_from_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the manually maintained KYC status with the status derived from the latest document."""
    inputs = Inputs(spark, input_dir)
    return enrichment.status_from_documents(
        inputs.read(CLIENTS), inputs.read(DOCUMENTS)
    )


def client_age(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute each client's age from the birth date and report the difference from the stored age."""
    return enrichment.recomputed_ages(
        Inputs(spark, input_dir).read(CLIENTS), settings.as_of
    )
