"""A stream that matches referrals to their follow-ups and maintains alerts for overdue referrals.

Follow-ups can arrive arbitrarily late, which rules out a watermarked join. Events are instead stored in a
table partitioned by day, and each micro-batch reads only the partitions near its own events and the
event-time clock. Older partitions are read only when a late-arriving event needs them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import follow_ups
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.deliveries import KeyedTable
from riskloom.sources.inputs import Inputs
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import CLIENT_UPDATES, INVESTIGATIONS, REVIEW_CASES
from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_parameter_table,
)
from riskloom.streaming.alerts import add_to_history
from riskloom.streaming.running import for_each_batch

_FOLLOW_UP_WINDOW = timedelta(follow_ups.DAYS_ALLOWED)


class _ReferralStateStore:
    """The stream's state tables. The clock is written last, so a retried batch sees the same starting clock."""

    def __init__(self, outputs: Outputs) -> None:
        self.statuses = KeyedTable(
            outputs.spark, outputs.path("referral_follow_ups"), ["case_id"]
        )
        self._alerts = KeyedTable(
            outputs.spark, outputs.path("overdue_referral_alerts"), ["case_id"]
        )
        self._clock = KeyedTable(
            outputs.spark, outputs.path("referral_clock"), ["clock"]
        )
        self._history = outputs.path("referral_history")

    def take_in(self, delivery_id: str, batch: DataFrame) -> None:
        """Update referrals that are new, are followed up in this batch, or become due as the clock advances."""
        previous_clock = (
            self._clock.read().first().clock if self._clock.applied else None
        )
        batch, (max_event_date,) = materialize_with_metrics(
            batch.distinct(), [F.max("event_on")]
        )
        clock = max(filter(None, (previous_clock, max_event_date)), default=None)
        nearby_events = add_to_history(
            batch,
            self._history,
            _FOLLOW_UP_WINDOW,
            "event_on",
            also_near=previous_clock,
        )

        batch_statuses = follow_ups.with_follow_ups(
            follow_ups.referrals(nearby_events), batch, clock
        )
        is_newly_due = (F.col("due_on") >= F.lit(previous_clock)) & (
            F.col("due_on") < F.lit(clock)
        )
        followed_up_or_due = batch_statuses.where(
            F.col("followed_up_on").isNotNull() | is_newly_due
        )
        new_referrals = follow_ups.referrals(batch)
        affected_referrals = materialize(
            new_referrals.unionByName(
                followed_up_or_due.select(new_referrals.columns)
            ).distinct()
        )
        updated_statuses = materialize(
            follow_ups.with_follow_ups(affected_referrals, nearby_events, clock)
        )

        self.statuses.upsert(delivery_id, updated_statuses)
        is_overdue = F.col("follow_up_status") == follow_ups.OVERDUE
        retracted_keys = updated_statuses.where(
            ~is_overdue & (F.col("due_on") < F.lit(previous_clock))
        ).select("case_id")
        self._alerts.upsert(
            delivery_id,
            updated_statuses.where(is_overdue).select(new_referrals.columns),
            deleting=retracted_keys,
        )
        self._clock.replace(
            delivery_id,
            create_parameter_table(
                batch.sparkSession, {"clock": [clock]}, "clock date"
            ),
        )


def stream_overdue_referrals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each referral's status and alert on referrals with no follow-up within 45 days.

    A follow-up is any update or closed investigation for the client. The event-time clock is the latest
    date across the three input tables. An alert in ``overdue_referral_alerts`` is retracted if a
    late-arriving follow-up is dated within the deadline.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    tables = REVIEW_CASES, CLIENT_UPDATES, INVESTIGATIONS
    events = follow_ups.referral_events(
        *(inputs.stream(table, settings.stream.files_per_batch) for table in tables)
    )
    state_store = _ReferralStateStore(outputs)
    for_each_batch(
        events, outputs, "referral_follow_ups", settings.stream, state_store.take_in
    )
    return state_store.statuses.read()
