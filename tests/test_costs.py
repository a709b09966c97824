"""Check that scan sizes and per-task load scale with the changed data and are not inflated by key skew."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.operators import (
    activity,
    communities,
    graphs,
    joins,
    ranks,
    schemes,
    velocity,
)
from riskloom.plans import ingestion, monitoring
from riskloom.session import bind_to_session, clone_session
from riskloom.sources import files, scratch
from riskloom.sources.deliveries import KeyedTable
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import TRANSACTIONS
from riskloom.streaming.alerts import add_to_history
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    create_df,
    transaction,
    make_transfer,
    write_inputs,
)

NO_BROADCAST_OR_AQE_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
SINGLE_CORE_OPTIONS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


def get_operator_row_counts(df, operator_name, metric="numOutputRows"):
    """Return a row count metric for each matching physical operator of an already executed DataFrame."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        operator = stack.pop()
        stack += [
            operator.children().apply(i) for i in range(operator.children().size())
        ]
        if operator_name in operator.nodeName():
            counts.append(operator.metrics().apply(metric).value())
    return counts


def measure_materialized_steps(monkeypatch, metric_fn):
    """Return a list that accumulates ``metric_fn(df)`` for each later intermediate table, executed separately."""
    original_replacing = scratch.replacing
    metrics = []

    def record_metric(df):
        df._jdf.queryExecution().toRdd().count()
        metrics.append(metric_fn(df))
        return original_replacing(df)

    monkeypatch.setattr(scratch, "replacing", record_metric)
    return metrics


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    session = clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS)
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.replace(
        "opening", session.range(400_000).select(F.xxhash64("id").alias("id"))
    )
    matched_df = table.read_keys(session.range(3).select(F.xxhash64("id").alias("id")))
    assert (
        len(matched_df.collect()) == 3
        and sum(get_operator_row_counts(matched_df, "Scan parquet")) <= 60_000
    )


def test_large_merge_shuffles_once_and_writes_sorted_files(
    spark, tmp_path, monkeypatch
):
    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replacing(df)

    session = clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS)
    original_replacing = files.replacing
    plans = []
    df = session.range(50_000).select(
        F.xxhash64("id").alias("id"), F.lit(1).cast("bigint").alias("value")
    )
    table = KeyedTable(session, str(tmp_path), ["id"], rewrite_from=0.25)
    table.replace("opening", df)
    monkeypatch.setattr(files, "replacing", record_plan)
    table.merge(
        "twice",
        df.union(df),
        lambda combined_df: combined_df.groupBy("id").agg(
            F.sum("value").alias("value")
        ),
    )
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert table.read().groupBy("value").count().collect() == [(3, 50_000)]
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in tmp_path.glob("*-snapshot-twice/*.parquet")
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)


def test_large_upsert_merges_only_affected_key_ranges(spark, tmp_path):
    session = clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS)
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.replace(
        "opening", session.range(400_000).withColumn("value", F.lit(0).cast("bigint"))
    )
    table.upsert(
        "changes", session.range(380_000, 420_000).withColumn("value", F.xxhash64("id"))
    )
    totals_df = table.read().agg(F.count("*"), F.count_if(F.col("value") == 0))
    assert totals_df.collect() == [(420_000, 380_000)] and get_operator_row_counts(
        totals_df, "Join"
    ) == [0]


def test_value_ranks_aggregates_duplicate_values_before_join(spark):
    fees_df = (
        clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS)
        .range(300_000)
        .selectExpr("id % 1 AS client", "id % 1 + 9.5D AS fee")
    )
    ranked_df = ranks.value_ranks(fees_df, ["client"], "fee")
    assert ranked_df.collect() == [
        (0, 9.5, 300_000, 300_000, 0)
    ] and get_operator_row_counts(ranked_df, "Join") == [1]


def test_failures_with_same_timestamp_are_counted_across_tasks(spark):
    noon = datetime(2025, 3, 1, 12)
    columns = [
        "id AS transaction_id",
        "1L AS client_id",
        f"TIMESTAMP_NTZ '{noon}' AS posted_at",
    ]
    failures_df = (
        clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS)
        .range(80_000)
        .selectExpr(*columns)
    )
    bucket_sizes_df = (
        ranks.with_range_buckets(
            failures_df, ["client_id", "posted_at", "transaction_id"]
        )
        .groupBy("stretch")
        .count()
    )
    assert max(size for _, size in bucket_sizes_df.collect()) < 20_000
    is_correct = (F.col("failed_count") == F.col("transaction_id") + 1) & (
        F.col("first_failed_at") == F.col("posted_at")
    )
    assert velocity.failure_alerts(failures_df).groupBy(
        is_correct
    ).count().collect() == [(True, 79_997)]


def test_connected_components_merges_star_graph_in_two_passes(spark, monkeypatch):
    merge_neighbours = graphs._merge_neighbours
    levels = []

    def record_merge_level(edges, level):
        levels.append(level)
        return merge_neighbours(edges, level)

    monkeypatch.setattr(graphs, "_merge_neighbours", record_merge_level)
    components_df = graphs.connected_components(
        spark.range(20_000).selectExpr("id AS src", "20000L AS dst")
    )
    assert components_df.groupBy("component", "size").count().collect() == [
        (0, 20_001, 20_001)
    ] and levels == [0, 1]


def test_strong_components_does_not_broadcast_labels(spark, monkeypatch):
    nodes_df = clone_session(spark, {"spark.sql.adaptive.enabled": "false"}).range(
        60_000
    )
    edges_df = nodes_df.selectExpr(
        "xxhash64(id) AS src", "xxhash64(id - id % 3 + (id + 1) % 3) AS dst"
    )
    broadcast_counts = measure_materialized_steps(
        monkeypatch, lambda df: sum(get_operator_row_counts(df, "BroadcastExchange"))
    )
    scc_df = graphs.strong_components(edges_df)
    assert scc_df.groupBy("size").agg(
        F.count("*"), F.count_distinct("component")
    ).collect() == [(3, 60_000, 20_000)]
    assert (
        sum(broadcast_counts) <= 60_000 and scc_df.sparkSession is nodes_df.sparkSession
    )


def test_louvain_iteration_shuffles_edges_once(spark, monkeypatch):
    def count_iteration_shuffle_rows(df):
        return (
            sum(get_operator_row_counts(df, "Exchange", "shuffleRecordsWritten"))
            if "target" in df.columns
            else 0
        )

    pairs_df = (
        clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS)
        .range(200 * 400)
        .where("id % 20 < id DIV 20 % 20")
    )
    cliques_df = pairs_df.selectExpr(
        "xxhash64(id DIV 400, id % 20)", "xxhash64(id DIV 400, id DIV 20 % 20)", "1L"
    )
    monkeypatch.setattr(scratch, "TINY_BYTES", -1)
    shuffle_counts = measure_materialized_steps(
        monkeypatch, count_iteration_shuffle_rows
    )
    edges_df = graphs.with_reverse_edges(cliques_df.toDF("src", "dst", "weight")).drop(
        "forward"
    )
    edge_count = 200 * 20 * 19
    labels_df, _ = communities._local_moves(edges_df, edge_count, tolerance=1e-6)
    assert [size for _, size in labels_df.groupBy("community").count().collect()] == [
        20
    ] * 200
    assert 0 < max(shuffle_counts) < 1.5 * edge_count


def test_late_posting_loads_only_its_own_history_window(spark, tmp_path):
    def add_batch(*days):
        batch_df = create_df(
            spark,
            [(datetime(2025, 3, day),) for day in days],
            "posted_at timestamp_ntz",
        )
        return add_to_history(batch_df, str(tmp_path), timedelta(days=2))

    add_batch(*range(1, 30))
    assert sorted({posted_at.day for (posted_at,) in add_batch(4, 30).collect()}) == [
        2,
        3,
        4,
        5,
        6,
        28,
        29,
        30,
    ]


def test_detectors_scan_only_relevant_transactions(spark, tmp_path, monkeypatch):
    def instrument_detector(name, detector):
        def record_scan_count(df, *args):
            ids_df = bind_to_session(
                df, clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS)
            ).select("transaction_id")
            ids_df.collect()
            scan_counts[name] = sum(get_operator_row_counts(ids_df, "Scan parquet"))
            return detector(df, *args)

        return record_scan_count

    scan_counts = {}
    for name in ("circles", "round_trips", "fan_in", "structuring"):
        monkeypatch.setattr(
            schemes, name, instrument_detector(name, getattr(schemes, name))
        )
    round_trip = [
        make_transfer(1, 2, 3),
        make_transfer(2, 3, 2),
        make_transfer(2, 3, 2),
    ]
    deposits = [transaction(10 + i, transaction_amount="9500") for i in range(4)]
    edge_cases = [
        make_transfer(20, 4, 4),
        make_transfer(21, 4, None),
        make_transfer(22, None, 4),
        make_transfer(23, 2, 3, day=None),
    ]
    edge_cases += [
        transaction(24, transaction_type=None),
        transaction(25, transaction_amount=None),
    ]
    folder = write_inputs(
        tmp_path,
        kyc_transactions=[
            *round_trip,
            *deposits,
            *edge_cases,
            *map(transaction, range(100, 200)),
        ],
    )
    cases_df = monitoring.scheme_monitoring_run(spark, folder)
    assert assert_matches_statement(cases_df, "scheme_monitoring_run", folder) == 2
    assert scan_counts == {
        "circles": 3,
        "round_trips": 3,
        "fan_in": 3,
        "structuring": 4,
    }


def test_baseline_shuffles_regular_rows_once_and_preaggregates_hot_keys(
    spark, tmp_path, monkeypatch
):
    def make_payment(tx_id, client_id):
        day = (datetime(2025, 1, 1) + timedelta(days=tx_id % 97)).date()
        return transaction(
            tx_id,
            client_id=client_id,
            transaction_amount=str(1 + tx_id % 991),
            transaction_date=str(day),
        )

    monkeypatch.setattr(scratch, "TINY_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1_000)
    feed = [
        make_payment(tx_id, 1 + tx_id % 500 if tx_id < 20_000 else 0)
        for tx_id in range(25_000)
    ]
    folder = write_inputs(tmp_path, kyc_transactions=feed)
    baselines_df = monitoring.client_behaviour_baseline(
        clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS), folder
    )
    assert (
        assert_matches_statement(baselines_df, "client_behaviour_baseline", folder)
        == 501
    )
    large_shuffles = [
        count
        for count in get_operator_row_counts(
            baselines_df, "Exchange", "shuffleRecordsWritten"
        )
        if count >= 5_000
    ]
    assert large_shuffles == [20_000]


@pytest.mark.parametrize("client_tasks", [None, 3])
def test_deduplication_drops_only_exact_duplicates_regardless_of_partitioning(
    spark, client_tasks
):
    unique_rows = [
        (1, 1, "a"),
        (1, 1, None),
        (1, 1, ""),
        (1, 2, "a"),
        (2, 1, "a"),
        (None, 1, "a"),
        (None, None, None),
    ]
    feed_df = spark.createDataFrame(
        unique_rows * 2,
        "transaction_id bigint, client_id bigint, destination_country string",
    )
    for df, expected in ((feed_df, unique_rows), (feed_df.limit(0), [])):
        deduped_df = activity.deduplicate_transactions(
            df, "client_id", "destination_country", client_tasks=client_tasks
        )
        assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
            expected, key=repr
        )


@pytest.mark.parametrize("hot_key_rows", [1, 5, 100])
def test_baseline_handles_edge_cases_regardless_of_hot_key_threshold(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    def make_tx(tx_id, client_id, day, destination, amount="10"):
        fields = {
            "transaction_date": day and f"2025-03-{day:02}",
            "destination_country": destination,
        }
        return transaction(
            tx_id, client_id=client_id, transaction_amount=amount, **fields
        )

    monkeypatch.setattr(scratch, "TINY_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    feed = [
        make_tx(1, 1, 1, None),
        make_tx(2, 1, 1, None),
        make_tx(3, 1, 2, None),
        make_tx(4, 1, 5, "b"),
        make_tx(5, 1, 5, "B", "20"),
    ]
    feed += [
        make_tx(6, 2, 1, None),
        make_tx(7, 2, 1, None),
        make_tx(8, 3, 1, ""),
        make_tx(8, 3, 1, ""),
        make_tx(8, 3, 9, "", "30"),
    ]
    feed += [
        make_tx(9, None, 1, "b"),
        make_tx(10, 4, None, "b"),
        make_tx(11, 4, 1, "b", None),
        make_tx(12, 4, 1, "b", "-1"),
    ]
    folder = write_inputs(tmp_path, kyc_transactions=feed)
    assert sorted(
        monitoring.client_behaviour_baseline(
            clone_session(spark, NO_BROADCAST_OR_AQE_OPTIONS), folder
        ).collect()
    ) == [
        (1, 5, 10.0, 16.0, 3, 2.0, "B", 0.2),
        (2, 2, 10.0, 10.0, 1, None, None, None),
        (3, 2, 20.0, 28.0, 2, 8.0, "", 1.0),
    ]


@pytest.fixture(params=[20_000, 80_000])
def long_feed(request, tmp_path, monkeypatch):
    """Write inputs whose feed contains every transaction twice and is large enough to need many tasks."""
    monkeypatch.setattr(scratch, "TASK_BYTES", 20_000)
    folder = write_inputs(tmp_path / "in")
    feed = create_arrow_table(
        TRANSACTIONS, [transaction(i // 2) for i in range(request.param)]
    )
    pq.write_table(feed, f"{folder}/kyc_transactions.parquet", row_group_size=1_000)
    return folder


def max_rows_per_task(df):
    task_files_df = df.select(F.spark_partition_id(), F.input_file_name()).toDF(
        "task", "file"
    )
    return max(
        row["count"] for row in task_files_df.groupBy("task", "file").count().collect()
    )


def test_ingestion_task_size_stays_bounded_as_input_grows(spark, long_feed):
    ingested_df = ingestion.ingest_transactions(
        clone_session(spark, SINGLE_CORE_OPTIONS), long_feed
    )
    assert (
        assert_matches_statement(ingested_df, "ingest_transactions", long_feed)
        >= 20_000
    )
    assert max_rows_per_task(ingested_df) <= 6_000


def test_key_integrity_report_task_size_stays_bounded_as_input_grows(spark, long_feed):
    report_df = ingestion.key_integrity_report(
        clone_session(spark, SINGLE_CORE_OPTIONS), long_feed
    )
    assert (
        assert_matches_statement(report_df, "key_integrity_report", long_feed) >= 10_000
    )
    assert max_rows_per_task(report_df) <= 4_000
