"""Tests for streaming jobs with multi-file input, out-of-order rows, restarts, and micro-batch replay."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskloom.models import anomaly
from riskloom.plans import views
from riskloom.settings import DEFAULTS, Settings, StreamSettings
from riskloom.sources.deliveries import AppendTable
from riskloom.sources.inputs import Inputs
from riskloom.statements import build_statement
from riskloom.streaming import alerts, clients, running, transactions
from tests.support import (
    ALL_TABLES,
    assert_same_rows,
    create_database,
    transaction,
    write_inputs,
)

ONE_FILE_PER_BATCH = Settings(stream=StreamSettings(files_per_batch=1))

STREAMED_TABLES = {
    "stream_transaction_intake": "kyc_transactions",
    "stream_tx_rule_alerts": "kyc_transactions",
    "stream_client_rule_scores": "kyc_transactions",
    "stream_daily_risk_totals": "kyc_transactions",
    "stream_failed_velocity_alerts": "kyc_transactions",
    "stream_pass_through_alerts": "kyc_transactions",
    "stream_case_verdicts": "review_cases",
    "stream_update_screening": "kyc_client_updates",
}


class Feed:
    """A mirror of an input directory in which one table is shuffled and delivered as three files."""

    def __init__(self, source: Path, input_dir: Path, streamed_table: str) -> None:
        self.folder = input_dir
        self.arrivals = input_dir / f"{streamed_table}.parquet"
        self.arrivals.mkdir(parents=True)
        for table in ALL_TABLES:
            if table.name != streamed_table:
                (input_dir / f"{table.name}.parquet").symlink_to(
                    source / f"{table.name}.parquet"
                )
        self.rows = pq.read_table(source / f"{streamed_table}.parquet")
        self.order = random.Random(0).sample(range(len(self.rows)), len(self.rows))

    def deliver(self, *parts: int) -> Path:
        for part in parts:
            pq.write_table(
                self.rows.take(self.order[part::3]),
                self.arrivals / f"part-{part}.parquet",
            )
        return self.folder


@pytest.fixture
def stop_after_the_second_batch(monkeypatch):
    """Make a stream fail once, after its second micro-batch is written but before Spark commits it."""
    pending_failures = ["batch-1"]

    def for_each_batch(stream_df, outputs, name, stream_settings, process_batch):
        def process_and_fail_once(delivery_id, batch_df):
            process_batch(delivery_id, batch_df)
            if delivery_id in pending_failures:
                raise RuntimeError(f"stopped after {pending_failures.pop()}")

        running.for_each_batch(
            stream_df, outputs, name, stream_settings, process_and_fail_once
        )

    for module in (alerts, clients, transactions):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    source_df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id < 50, id, nullif(id % 2, 0)) AS key"
    )
    source_df.write.parquet(f"{tmp_path}/feed")
    deduped_df = running.without_repeats(
        spark.readStream.schema(source_df.schema).parquet(f"{tmp_path}/feed"), "key"
    )
    query = deduped_df.writeStream.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
    )
    query.awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").collect(),
        [(key,) for key in [None, *range(50)]],
    )
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_sanctioned_client_updates_are_deduplicated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    # The sanctioned person is fictional.
    entry = {"entry_id": 5, "full_name": "Ada Marlo", "listed_on": date(2020, 1, 1)}
    queries = []
    update = {
        "client_id": 1,
        "operation": "update",
        "changed_at": datetime(2025, 7, 1),
        "name": "Marlo, Ada",
    }
    skewed_updates = [{"update_id": 1, **update}] * 90_000 + [
        {"update_id": 2, **update}
    ]

    def run_and_capture_query(writer, checkpoint, _):
        queries.append(
            writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
        )
        queries[0].awaitTermination()

    monkeypatch.setattr(running, "_run", run_and_capture_query)
    input_dir = write_inputs(
        tmp_path, kyc_client_updates=skewed_updates, sanctions_entries=[entry]
    )
    assert clients.stream_update_screening(spark, input_dir).collect() == [
        (1, 5, datetime(2025, 7, 1), 2)
    ]
    state_operators = queries[0].recentProgress[0].stateOperators
    assert (
        0
        < sum(
            operator.customMetrics.get("numDroppedDuplicateRows", 0)
            for operator in state_operators
        )
        < 100
    )


def test_late_and_undated_transactions_are_quarantined(spark, awkward_bank, tmp_path):
    transactions.stream_daily_risk_totals(spark, awkward_bank, tmp_path)
    quarantined_df = (
        AppendTable(spark, f"{tmp_path}/set_aside_transactions")
        .read()
        .select("transaction_id", "reason")
    )
    expected_sql = f"""
        SELECT transaction_id, if(delay_days > 3, 'late', 'undated')
        FROM ({build_statement("stream_transaction_intake")})
        WHERE coalesce(delay_days > 3, true)"""
    assert_same_rows(
        quarantined_df.collect(),
        create_database(awkward_bank).sql(expected_sql).fetchall(),
    )


def test_verdicts_are_written_to_audit_table_exactly_once(
    spark, awkward_bank, tmp_path
):
    for _ in range(2):
        clients.stream_case_verdicts(spark, awkward_bank, tmp_path)
    audit_df = AppendTable(spark, f"{tmp_path}/verdict_audit").read()
    expected = create_database(awkward_bank).sql(build_statement("case_decisions"))
    assert_same_rows(audit_df.select(expected.columns).collect(), expected.fetchall())


def test_model_stream_reuses_initial_model_across_restarts(
    spark, awkward_bank, tmp_path
):
    feed = Feed(awkward_bank, tmp_path / "in", "kyc_transactions")
    training_df = views.load_rated_transactions(Inputs(spark, feed.deliver(0))).where(
        "posted_at < '2025-01-01'"
    )
    model = anomaly.AnomalyModel.fit(
        anomaly.build_transaction_population(training_df), DEFAULTS.transaction_forest
    )
    initial_df = transactions.stream_tx_model_scores(
        spark, feed.folder, tmp_path / "out", ONE_FILE_PER_BATCH
    )
    assert initial_df.where("in_training").selectExpr(
        "percentile(ml_anomaly_score, 0.3)"
    ).first()[0] == pytest.approx(0)

    streamed_df = transactions.stream_tx_model_scores(
        spark, feed.deliver(1, 2), tmp_path / "out", ONE_FILE_PER_BATCH
    )
    batch_df = anomaly.score_transactions(
        views.load_rated_transactions(Inputs(spark, awkward_bank)), model
    )
    expected_df = batch_df.selectExpr(
        "transaction_id", "posted_at < '2025-01-01'", *anomaly.TRANSACTION_SCORE_COLUMNS
    )
    assert_same_rows(streamed_df.collect(), expected_df.collect())


def test_model_stream_returns_null_scores_without_training_data(spark, tmp_path):
    scores_df = transactions.stream_tx_model_scores(
        spark, write_inputs(tmp_path, kyc_transactions=[transaction(1)] * 2)
    )
    assert scores_df.collect() == [(1, False, None, None, None, None, None)] * 2
