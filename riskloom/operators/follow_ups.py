"""Track whether referred cases were followed up by their due date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import daily_range_window, to_calendar_date
from riskloom.operators.joins import lookup

DAYS_ALLOWED = 45
FOLLOWED_UP = "followed_up"
OVERDUE = "overdue"
OPEN = "open"


def referral_events(
    cases: DataFrame, updates: DataFrame, investigations: DataFrame
) -> DataFrame:
    """Union cases and candidate follow-ups into one batch or streaming DataFrame. Only cases have a ``case_id``."""
    opened = cases.select(
        "case_id", "client_id", to_calendar_date("opened_at").alias("event_on")
    )
    updated = updates.select(
        "client_id", to_calendar_date("changed_at").alias("event_on")
    )
    closed = investigations.select("client_id", F.col("closed_on").alias("event_on"))
    return opened.unionByName(updated.unionByName(closed), allowMissingColumns=True)


def referrals(events: DataFrame, days: int = DAYS_ALLOWED) -> DataFrame:
    """Return the distinct cases with a non-null client ID, with their ``opened_on`` and ``due_on`` dates."""
    cases = events.where("case_id IS NOT NULL AND client_id IS NOT NULL").distinct()
    date_columns = F.col("event_on").alias("opened_on"), F.date_add(
        "event_on", days
    ).alias("due_on")
    return cases.select("case_id", "client_id", *date_columns)


def with_follow_ups(
    cases: DataFrame, events: DataFrame, as_of: date | None, days: int = DAYS_ALLOWED
) -> DataFrame:
    """Add the earliest on-time follow-up date and the status at ``as_of`` to :func:`referrals`.

    Events are aggregated to one row per client and day to avoid a many-to-many join of cases and follow-ups.
    """
    join_keys = ["client_id", "opened_on"]
    follow_ups = events.where(F.col("case_id").isNull()).select(
        "client_id", F.col("event_on").alias("opened_on"), "event_on"
    )
    daily = follow_ups.unionByName(cases.select(join_keys), allowMissingColumns=True)
    daily = daily.groupBy(join_keys).agg(F.min("event_on").alias("act"))
    first_follow_up = F.min("act").over(
        daily_range_window(*join_keys).rangeBetween(0, days)
    )
    matched = lookup(
        cases,
        daily.select(*join_keys, first_follow_up.alias("followed_up_on")),
        join_keys,
    )
    status = F.when(F.col("followed_up_on").isNotNull(), FOLLOWED_UP).when(
        F.col("due_on") < F.lit(as_of), OVERDUE
    )
    return matched.select(
        *cases.columns,
        "followed_up_on",
        status.otherwise(OPEN).alias("follow_up_status")
    )
