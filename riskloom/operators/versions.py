"""SCD Type 2 history of each client's status and country, as versioned validity intervals.

A client's updates are sorted within range buckets, which are then linked through one summary row
each. This avoids skew: even a client with very many updates is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranks import with_range_buckets
from riskloom.sources.scratch import materialize_if_needed

_CLIENT_BUCKET_KEYS = ["client_id", "stretch"]


def _timeline(clients: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each client's ``state`` at every ``valid_from`` (null if deleted), with its range bucket as ``stretch``.

    The master record has a null ``valid_from``, so it sorts before every update.
    """
    state = F.struct("kyc_status", "country")
    changes = updates.groupBy("client_id", F.col("changed_at").alias("valid_from")).agg(
        F.max_by(F.when(F.col("operation") != "delete", state), "update_id").alias(
            "state"
        )
    )
    timeline = changes.unionByName(
        clients.select("client_id", state.alias("state")), allowMissingColumns=True
    )
    return with_range_buckets(timeline, ["client_id", "valid_from"])


def _state_transitions(timeline: DataFrame) -> DataFrame:
    """Keep the first row of each bucket, flagged as ``opens``, and the later rows that change the state.

    ``next_turn`` is the bucket's next transition time; ``versions_within`` is a running version count after its first row.
    """
    state = F.col("state")
    bucket_window = Window.partitionBy(_CLIENT_BUCKET_KEYS).orderBy("valid_from")
    return (
        timeline.withColumns(
            {
                "opens": F.row_number().over(bucket_window) == 1,
                "previous": F.lag(state).over(bucket_window),
            }
        )
        .where(F.col("opens") | ~state.eqNullSafe(F.col("previous")))
        .select(
            *timeline.columns,
            "opens",
            F.lead("valid_from").over(bucket_window).alias("next_turn"),
            F.count(F.when(~F.col("opens"), state))
            .over(bucket_window)
            .alias("versions_within"),
        )
    )


def _link_buckets(transitions: DataFrame) -> DataFrame:
    """Compute each bucket's initial change flag (``opens_anew``), ``opening_version`` and the ``next_change`` after it."""
    is_first = F.col("opens")
    is_last = F.col("next_turn").isNull()

    def get_value_where(condition: Column, name: str) -> Column:
        return F.max(F.when(condition, F.col(name)))

    bucket_summaries = transitions.groupBy(_CLIENT_BUCKET_KEYS).agg(
        get_value_where(is_first, "state").alias("first_state"),
        get_value_where(is_last, "state").alias("last_state"),
        get_value_where(is_first, "valid_from").alias("first_turn"),
        get_value_where(is_first, "next_turn").alias("second_turn"),
        F.max("versions_within").alias("later_versions"),
    )
    client_window = Window.partitionBy("client_id")
    asc_window = client_window.orderBy("stretch")
    later_buckets_window = client_window.orderBy(F.desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A bucket's first row is not a change if its state equals the previous bucket's last state.
    state_changed = ~F.col("first_state").eqNullSafe(
        F.lag("last_state").over(asc_window)
    )
    starts_with_change = F.col("opens_anew")
    later_versions = F.col("later_versions")
    version_count = (starts_with_change & F.col("first_state").isNotNull()).cast(
        "int"
    ) + later_versions
    first_change = F.when(starts_with_change, F.col("first_turn")).otherwise(
        F.col("second_turn")
    )
    return bucket_summaries.withColumn("opens_anew", state_changed).select(
        *_CLIENT_BUCKET_KEYS,
        starts_with_change,
        (F.sum(version_count).over(asc_window) - later_versions).alias(
            "opening_version"
        ),
        F.min(first_change).over(later_buckets_window).alias("next_change"),
    )


def status_history(clients: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one versioned row per interval in which a client's status and country are unchanged."""
    transitions = materialize_if_needed(_state_transitions(_timeline(clients, updates)))
    return (
        transitions.join(_link_buckets(transitions), _CLIENT_BUCKET_KEYS, "left")
        .where(F.col("state").isNotNull() & (~F.col("opens") | F.col("opens_anew")))
        .select(
            "client_id",
            (F.col("opening_version") + F.col("versions_within"))
            .cast("int")
            .alias("version"),
            "state.*",
            "valid_from",
            F.coalesce("next_turn", "next_change").alias("valid_to"),
        )
    )
