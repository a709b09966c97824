"""Tests for the referral stream with out-of-order referrals and follow-ups, and restarts."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.settings import Settings, StreamSettings
from riskloom.sources.deliveries import KeyedTable
from riskloom.sources.schemas import CLIENT_UPDATES, INVESTIGATIONS, REVIEW_CASES
from riskloom.streaming.referrals import stream_overdue_referrals
from tests.support import create_arrow_table, assert_matches_statement, assert_same_rows

TABLES = REVIEW_CASES, CLIENT_UPDATES, INVESTIGATIONS


def deliver(base_dir, table, rows):
    source_dir = base_dir / f"{table.name}.parquet"
    source_dir.mkdir(exist_ok=True)
    pq.write_table(rows, source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet")


def read_alerts(spark, base_dir):
    return KeyedTable(
        spark, f"{base_dir}/out/overdue_referral_alerts", ["case_id"]
    ).read()


def test_alert_is_raised_after_deadline_and_retracted_by_late_arriving_follow_up(
    spark, tmp_path
):
    def to_timestamp(day):
        return datetime(2024, 1, 1, 23, 59) + timedelta(day)

    def run_batch(cases=(), updates=(), closings=()):
        """Process new rows and return the IDs of all alerted cases and of the cases written by this batch."""
        batch_rows = (
            [
                {
                    "case_id": case_id,
                    "client_id": client_id,
                    "opened_at": to_timestamp(day),
                }
                for case_id, client_id, day in cases
            ],
            [
                {
                    "update_id": day,
                    "client_id": client_id,
                    "changed_at": to_timestamp(day),
                }
                for client_id, day in updates
            ],
            [
                {
                    "investigation_id": day,
                    "client_id": client_id,
                    "closed_on": to_timestamp(day).date(),
                }
                for client_id, day in closings
            ],
        )
        for table, rows in zip(TABLES, batch_rows):
            deliver(tmp_path, table, create_arrow_table(table, rows))
        stream_overdue_referrals(spark, tmp_path, tmp_path / "out")
        written_df = spark.read.parquet(
            str(max((tmp_path / "out/referral_follow_ups").iterdir()))
        )
        return tuple(
            {row.case_id for row in df.collect()}
            for df in (read_alerts(spark, tmp_path), written_df)
        )

    assert run_batch([(1, 1, 0), (2, 2, 0), (3, 3, 1)], updates=[(1, -1), (9, 45)]) == (
        set(),
        {1, 2, 3},
    )
    assert run_batch([(4, None, 46)]) == ({1, 2}, {1, 2})
    assert run_batch([(5, 5, 400)], updates=[(2, 46)]) == ({1, 2, 3}, {3, 5})
    assert run_batch([(6, 9, 0)], closings=[(1, 45)]) == ({2, 3}, {1, 6})
    assert run_batch(updates=[(1, 0), (1, 0)]) == ({2, 3}, {1})
    final_statuses = {
        row.case_id: row[-2:]
        for row in stream_overdue_referrals(spark, tmp_path, tmp_path / "out").collect()
    }
    followed_up = {
        1: (date(2024, 1, 1), "followed_up"),
        6: (date(2024, 2, 15), "followed_up"),
    }
    assert final_statuses == {
        2: (None, "overdue"),
        3: (None, "overdue"),
        5: (None, "open"),
        **followed_up,
    }


def test_stream_recovers_from_failure_between_table_writes_in_a_batch(
    spark, samples, tmp_path, monkeypatch
):
    for table in TABLES:
        rows = pq.read_table(samples / "sf0.01" / f"{table.name}.parquet")
        rows = rows.sort_by(
            next(
                name
                for name in ("opened_at", "changed_at", "closed_on")
                if name in table.columns
            )
        )
        chunk_size = len(rows) // 3
        for chunk in (
            (rows[:0], rows)
            if table is CLIENT_UPDATES
            else (rows[chunk_size:-chunk_size], rows[-chunk_size:], rows[:chunk_size])
        ):
            deliver(tmp_path, table, chunk)
    original_upsert = KeyedTable.upsert
    single_file_settings = Settings(stream=StreamSettings(files_per_batch=1))

    def upsert_then_fail(table, delivery, *args, **kwargs):
        original_upsert(table, delivery, *args, **kwargs)
        if delivery == "batch-1":
            raise RuntimeError("stopped halfway")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped halfway"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        stream_overdue_referrals(
            spark, tmp_path, tmp_path / "out", single_file_settings
        )
    statuses_df = stream_overdue_referrals(
        spark, tmp_path, tmp_path / "out", single_file_settings
    )
    assert (
        assert_matches_statement(
            statuses_df, "stream_overdue_referrals", samples / "sf0.01"
        )
        > 0
    )
    overdue_rows = statuses_df.where("follow_up_status = 'overdue'").collect()
    assert_same_rows(
        read_alerts(spark, tmp_path).collect(), [row[:4] for row in overdue_rows]
    )
