"""Graph analysis jobs over clients and their transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import networks, parties
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    CLIENTS,
    INVESTIGATIONS,
    NETWORK_INVESTIGATIONS,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize


def related_client_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group client records linked transitively by a shared email address, or by name and date of birth."""
    return networks.related_groups(Inputs(spark, input_dir).read(CLIENTS))


def related_party_assessment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each group of related clients as one party to detect activity split to stay under thresholds."""
    inputs = Inputs(spark, input_dir)
    profiles = views.build_client_profiles(inputs, settings)
    groups = materialize(networks.related_groups(inputs.read(CLIENTS)))
    internal_amounts = parties.internal_amounts(inputs.read(TRANSACTIONS), groups)
    party_scores = parties.score_parties(profiles, groups, settings.client_rules)
    return party_scores.join(internal_amounts, "group_id", "left").fillna(
        0.0, "internal_amount"
    )


def transfer_networks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of clients linked by large transfers, and count the confirmed offenders in each."""
    inputs = Inputs(spark, input_dir)
    return networks.transfer_networks(
        inputs.read(TRANSACTIONS), inputs.read(INVESTIGATIONS)
    )


def transfer_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run community detection on the full transfer graph, and count the offenders in each community."""
    inputs = Inputs(spark, input_dir)
    return networks.transfer_communities(
        inputs.read(TRANSACTIONS), inputs.read(NETWORK_INVESTIGATIONS)
    )


def circular_flow_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find strongly connected components of any size in the graph of large transfers."""
    return networks.rings(Inputs(spark, input_dir).read(TRANSACTIONS))


def funds_trace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all clients reachable from confirmed offenders through time-ordered paths of large transfers."""
    inputs = Inputs(spark, input_dir)
    return networks.trace_funds(inputs.read(TRANSACTIONS), inputs.read(INVESTIGATIONS))


def network_risk_propagation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propagate rule scores along transfers to identify low-risk clients funded by high-risk ones."""
    inputs = Inputs(spark, input_dir)
    scores = views.build_scored_clients(inputs, settings).select(
        "client_id", F.col("total_risk_score").alias("own_score")
    )
    return networks.propagate_risk(scores, inputs.read(TRANSACTIONS))
