"""Jobs that monitor client behaviour and detect schemes designed to evade the rules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import alert_cases, behaviour, change_points, schemes
from riskloom.operators.activity import filter_dated
from riskloom.plans import views
from riskloom.session import bind_to_session, run_concurrently, with_session_options
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    CORE_TABLES,
    COUNTRY_RATINGS,
    REVIEW_CASES,
    TRANSACTIONS,
)
from riskloom.sources.scratch import materialize

# Transaction columns required by the scheme detectors.
_MONITORED_COLUMNS = (
    "transaction_id",
    "client_id",
    "counterparty_id",
    "transaction_date",
    "transaction_amount",
    "transaction_type",
    "status",
)

# Keeping a writer open for each of the three ``kind`` partitions lets a task skip the sort before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def client_behaviour_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each client's baseline: typical amounts, payment frequency and usual destination."""
    return behaviour.baselines(Inputs(spark, input_dir).read(TRANSACTIONS))


def amount_deviation_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag transactions more than three standard deviations above the client's trailing 90-day mean."""
    return behaviour.amount_deviations(Inputs(spark, input_dir).read(TRANSACTIONS))


def activity_bursts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which a client's transaction count far exceeds its trailing 90-day rate."""
    return behaviour.detect_bursts(Inputs(spark, input_dir).read(TRANSACTIONS))


def new_destination_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag an established client's first payments to a new destination country."""
    inputs = Inputs(spark, input_dir)
    return behaviour.new_destinations(
        inputs.read(TRANSACTIONS), inputs.read(COUNTRY_RATINGS)
    )


def seasonal_spending_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each client's spending by month of year with bank-wide seasonality."""
    return behaviour.seasonal_profiles(Inputs(spark, input_dir).read(TRANSACTIONS))


def behaviour_shift_after_review(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether a client's activity dropped or surged after a review case was opened."""
    inputs = Inputs(spark, input_dir)
    return behaviour.shifts_after_review(
        inputs.read(TRANSACTIONS), inputs.read(REVIEW_CASES), settings.as_of
    )


def behaviour_change_points(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment each client's past year into periods of steady transaction rate using change point detection."""
    return change_points.rate_periods(
        Inputs(spark, input_dir).read(TRANSACTIONS), settings.as_of
    )


def structuring_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find weeks with three or more deposits just under the large-amount threshold."""
    return schemes.structuring(Inputs(spark, input_dir).read(TRANSACTIONS))


def smurfing_fan_in(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find weeks in which five or more senders, possibly related, transfer small amounts to one account."""
    inputs = Inputs(spark, input_dir)
    return schemes.fan_in(inputs.read(TRANSACTIONS), inputs.read(CLIENTS))


def coordinated_senders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of clients whose small transfers mostly go to the same receivers on the same days."""
    return schemes.coordinated_senders(Inputs(spark, input_dir).read(TRANSACTIONS))


def round_trip_transfers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find transfers where the receiver returns 90% to 100% of the amount within a week."""
    return schemes.round_trips(Inputs(spark, input_dir).read(TRANSACTIONS))


def circular_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cycles of large transfers that return to the sender through two other clients within two weeks."""
    return schemes.circles(Inputs(spark, input_dir).read(TRANSACTIONS))


def _materialize_by_kind(df: DataFrame) -> DataFrame:
    """Materialize transactions partitioned by ``kind``, so that detectors benefit from partition pruning."""
    is_transfer = (F.col("transaction_type") == "Transfer") & (
        F.col("client_id") != F.col("counterparty_id")
    )
    kind = (
        F.when(is_transfer, "transfer")
        .when(schemes.is_near_threshold_deposit(), "near_deposit")
        .otherwise("other")
    )
    partitioned_df = materialize(
        with_session_options(df.withColumn("kind", kind), _CONCURRENT_WRITERS_CONF),
        partition_by=["kind"],
    )
    return bind_to_session(partitioned_df, df.sparkSession)


def _detectors(
    transactions: DataFrame, inputs: Inputs, settings: Settings
) -> dict[str, Callable[[], DataFrame]]:
    """Map each pattern name to a detector function that returns the matching client IDs and dates."""
    transfers, near_deposits = (
        transactions.where(F.col("kind") == kind)
        for kind in ("transfer", "near_deposit")
    )

    def detect_shifts() -> DataFrame:
        shifts = behaviour.shifts_after_review(
            transactions, inputs.read(REVIEW_CASES), settings.as_of
        )
        return shifts.where(F.col("shift").isin("dropped", "surged")).select(
            "client_id", "opened_on"
        )

    return {
        "burst": lambda: behaviour.detect_bursts(transactions).select(
            "client_id", "transaction_date"
        ),
        "circle": lambda: schemes.circles(transfers).select("client_a", "opened_on"),
        "round_trip": lambda: schemes.round_trips(transfers).select(
            "client_id", "transaction_date"
        ),
        "shift": detect_shifts,
        "smurfing": lambda: schemes.fan_in(transfers, inputs.read(CLIENTS)).select(
            "receiver_id", "window_end"
        ),
        "structuring": lambda: schemes.structuring(near_deposits).select(
            "client_id", "window_end"
        ),
    }


def scheme_monitoring_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all scheme detectors, and group their alerts into one case per client and episode.

    The transaction feed is parsed once and shared by all detectors. Each alert is written to ``scheme_alerts``
    with its case, which is keyed by client and start date.
    """
    inputs = Inputs(spark, input_dir).require(*CORE_TABLES, REVIEW_CASES)
    outputs = Outputs(spark, output_dir)
    detectors = _detectors(
        _materialize_by_kind(
            filter_dated(inputs.read(TRANSACTIONS).select(*_MONITORED_COLUMNS))
        ),
        inputs,
        settings,
    )
    alerts_by_pattern = dict(
        zip(detectors, run_concurrently(spark, *detectors.values()))
    )
    alerts = outputs.write(
        "scheme_alerts", alert_cases.assign_alerts_to_cases(alerts_by_pattern)
    )
    return outputs.write(
        "scheme_cases",
        alert_cases.summarize_cases(
            alerts, views.build_scored_clients(inputs, settings)
        ),
    )
