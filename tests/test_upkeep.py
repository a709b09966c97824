"""Tests for persisted tables that are updated incrementally across runs."""

import os
import shutil
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.catalog import CLIENT, Rule
from riskloom.operators import dossiers
from riskloom.plans import external, lookback, reporting, rule_scores, upkeep
from riskloom.settings import Settings
from riskloom.sources.deliveries import KeyedTable
from riskloom.sources.outputs import Outputs
from riskloom.sources.postings import DeliveryError
from riskloom.sources.schemas import TRANSACTIONS
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    assert_same_rows,
    collect_by_key,
    client,
    lowered_limits,
    transaction,
    write_inputs,
)


@pytest.fixture
def earlier(awkward_bank, tmp_path):
    """Return a factory that copies the bank dataset and filters the given tables by their conditions."""

    def copy_with_filters(**conditions):
        input_dir = shutil.copytree(awkward_bank, tmp_path / "earlier")
        for table_name, condition in conditions.items():
            path = input_dir / f"{table_name}.parquet"
            pq.write_table(pq.read_table(path).filter(condition), path)
        return input_dir

    return copy_with_filters


def test_ledger_upserts_new_files_and_skips_processed_files(
    spark, awkward_bank, earlier, tmp_path
):
    partial_dir = earlier(transaction_file_lines=pc.field("line_id") < 100)
    for input_dir in (partial_dir, awkward_bank, awkward_bank, partial_dir):
        ledger_df = upkeep.transaction_ledger_upsert(spark, input_dir, tmp_path / "out")
    full_load_df = upkeep.transaction_ledger_upsert(spark, awkward_bank)
    assert_same_rows(
        ledger_df.drop("merge_action").collect(),
        full_load_df.drop("merge_action").collect(),
    )


def test_months_are_aggregated_exactly_once_in_any_order(
    spark, awkward_bank, earlier, tmp_path
):
    recent_months_dir = earlier(
        kyc_transactions=pc.field("posted_at") >= datetime(2025, 6, 1)
    )
    for input_dir in (recent_months_dir, awkward_bank, recent_months_dir):
        aggregates_df = upkeep.client_aggregates_incremental(
            spark, input_dir, tmp_path / "out"
        )
    assert_matches_statement(
        aggregates_df, "client_aggregates_incremental", awkward_bank
    )


def make_posting(tx_id, client_id, month, day):
    return transaction(tx_id, client_id=client_id, posted_at=datetime(2025, month, day))


def run_incremental_totals(spark, input_dir, output_dir):
    """Run the incremental aggregation and return each client's transaction and delivery counts."""
    aggregates_df = upkeep.client_aggregates_incremental(spark, input_dir, output_dir)
    return {
        row.client_id: (row.total_transactions, row.delivery_count)
        for row in aggregates_df.collect()
    }


def test_incremental_run_reads_only_new_files_and_counts_late_rows_once(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(tmp_path / "in")
    output_dir = tmp_path / "out"
    tx_dir = tmp_path / "in" / "kyc_transactions.parquet"
    tx_dir.unlink()
    tx_dir.mkdir()
    pq.write_table(
        create_arrow_table(
            TRANSACTIONS, [make_posting(1, 1, 3, 20), make_posting(2, 2, 3, 21)]
        ),
        tx_dir / "first.parquet",
    )
    assert run_incremental_totals(spark, input_dir, output_dir) == {
        1: (1, 1),
        2: (1, 1),
    }

    # Deliberately corrupt the file, preserving its size and mtime, so that rereading it would fail.
    original_stat = (tx_dir / "first.parquet").stat()
    (tx_dir / "first.parquet").write_bytes(bytes(original_stat.st_size))
    os.utime(
        tx_dir / "first.parquet",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    pq.write_table(
        create_arrow_table(
            TRANSACTIONS, [make_posting(3, 1, 3, 2), make_posting(4, 1, 4, 1)]
        ),
        tx_dir / "second.parquet",
    )
    original_merge = KeyedTable.merge

    def merge_and_interrupt(*args):
        original_merge(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "merge", merge_and_interrupt)
        run_incremental_totals(spark, input_dir, output_dir)
    assert run_incremental_totals(spark, input_dir, output_dir) == {
        1: (3, 2),
        2: (1, 1),
    }
    assert spark.read.parquet(f"{output_dir}/client_totals/*-changes-*").select(
        "client_id"
    ).collect() == [(1,), (1,)]


def list_delivery_types(output_dir):
    return [
        delivery_dir.name.split("-")[1]
        for delivery_dir in sorted((output_dir / "client_totals").iterdir())
    ]


def test_large_deliveries_write_snapshots_and_small_deliveries_write_deltas(
    spark, tmp_path, as_if_large
):
    def make_batch(month, num_clients):
        amounts = {
            client_id: {
                "transaction_amount": str(client_id * 7_919 * month % 100_003 / 100)
            }
            for client_id in range(num_clients)
        }
        return [
            make_posting(12 * client_id + month, client_id, month, 1) | amount
            for client_id, amount in amounts.items()
        ]

    tx_rows = [
        *make_batch(1, 4_000),
        *make_batch(2, 3_000),
        *make_batch(3, 2),
        *make_batch(4, 5_000),
        *make_batch(5, 1),
    ]
    input_dir = write_inputs(tmp_path / "in", kyc_transactions=tx_rows)
    aggregates_df = upkeep.client_aggregates_incremental(
        spark, input_dir, tmp_path / "out"
    )
    assert (
        assert_matches_statement(
            aggregates_df, "client_aggregates_incremental", input_dir
        )
        == 5_000
    )
    assert list_delivery_types(tmp_path / "out") == [
        "snapshot",
        "snapshot",
        "changes",
        "snapshot",
        "changes",
    ]
    assert spark.read.parquet(*aggregates_df.inputFiles()).count() == 5_001


def test_snapshot_and_delta_totals_match_on_edge_cases(spark, tmp_path):
    edge_cases = [
        (1, 1, None),
        (1, 2, "abc"),
        (2, 1, "0.005"),
        (2, 1, "0.02"),
        (3, 1, "1e306"),
        (3, 2, "1e306"),
    ]
    edge_cases += [(None, 3, "5"), (4, 4, "-7.5")]
    tx_rows = [
        make_posting(n, client_id, month, 1) | {"transaction_amount": amount}
        for n, (client_id, month, amount) in enumerate(edge_cases)
    ]
    input_dir = write_inputs(tmp_path / "in", kyc_transactions=[*tx_rows, tx_rows[-1]])
    delta_rows = upkeep.client_aggregates_incremental(
        spark, input_dir, tmp_path / "changed"
    ).collect()
    with lowered_limits(spark):
        for _ in range(2):
            snapshot_rows = upkeep.client_aggregates_incremental(
                spark, input_dir, tmp_path / "rewritten"
            ).collect()
    assert list_delivery_types(tmp_path / "changed") == ["snapshot", *["changes"] * 3]
    assert list_delivery_types(tmp_path / "rewritten") == ["snapshot"] * 4
    assert (
        sorted(map(repr, snapshot_rows)) == sorted(map(repr, delta_rows))
        and len(delta_rows) == 4
    )


def test_input_file_allows_mid_month_appends_but_rejects_backdated_rows(
    spark, tmp_path
):
    def write_and_aggregate(*tx_rows):
        return run_incremental_totals(
            spark,
            write_inputs(tmp_path / "in", kyc_transactions=tx_rows),
            tmp_path / "out",
        )

    assert write_and_aggregate(make_posting(1, 1, 3, 10)) == {1: (1, 1)}
    assert write_and_aggregate(
        make_posting(1, 1, 3, 10), make_posting(2, 1, 3, 25)
    ) == {1: (2, 1)}
    with pytest.raises(DeliveryError, match="2025-03-01"):
        write_and_aggregate(
            make_posting(1, 1, 3, 10),
            make_posting(2, 1, 3, 25),
            make_posting(3, 1, 3, 11),
        )


def test_incremental_score_refresh_matches_full_recompute(
    spark, awkward_bank, earlier, tmp_path
):
    partial_dir = earlier(
        kyc_client_updates=pc.field("update_id") < 20,
        transaction_file_lines=pc.field("line_id") < 30,
    )
    for input_dir in (partial_dir, awkward_bank):
        upkeep.client_score_refresh(spark, input_dir, tmp_path / "out")
    updated_dir = shutil.copytree(awkward_bank, tmp_path / "updated")
    pq.write_table(
        upkeep.client_master_upsert(spark, awkward_bank).toArrow(),
        updated_dir / "kyc_clients.parquet",
    )
    ledger_df = upkeep.transaction_ledger_upsert(spark, awkward_bank)
    pq.write_table(ledger_df.toArrow(), updated_dir / "kyc_transactions.parquet")
    served_df = KeyedTable(
        spark, f"{tmp_path}/out/served_client_scores", ["client_id"]
    ).read()
    assert_same_rows(
        served_df.collect(),
        rule_scores.client_rule_summary(spark, updated_dir).collect(),
    )


def test_backfill_overwrites_only_requested_partition(spark, awkward_bank, tmp_path):
    lookback.client_score_backfill(spark, awkward_bank, tmp_path)
    files_before = set(tmp_path.rglob("part-*"))
    scores_df = lookback.client_score_backfill(
        spark, awkward_bank, tmp_path, days=[date(2025, 5, 31)]
    )
    assert {
        file.parent.name for file in files_before ^ set(tmp_path.rglob("part-*"))
    } == {"as_of=2025-05-31"}
    assert_matches_statement(scores_df, "client_score_backfill", awkward_bank)


def test_backfill_recomputes_aggregates_referenced_by_rules(spark, tmp_path):
    catalog = Rule(CLIENT, "Much", "total_amount > 150", 1.0), Rule(
        CLIENT, "Busy", "tx_last_30 * avg_amount > 0", 0.5
    )
    tx_rows = [make_posting(1, 1, 3, 1), make_posting(2, 1, 4, 1)]
    as_of_dates = [date(2025, 2, 28), date(2025, 3, 31), date(2025, 4, 30)]
    input_dir = write_inputs(
        tmp_path / "in", kyc_clients=[client(1)], kyc_transactions=tx_rows
    )
    lookback.client_score_backfill(
        spark, input_dir, tmp_path / "out", Settings(rules=catalog), as_of_dates
    )
    snapshots_df = (
        Outputs(spark, tmp_path / "out")
        .read("client_score_snapshots")
        .select("as_of", "total_risk_score")
    )
    assert sorted(snapshots_df.collect()) == list(zip(as_of_dates, [0.0, 0.5, 1.0]))


def test_dossier_round_trip_preserves_all_entries_at_any_size(spark, tmp_path):
    doc_counts = {1: 0, 2: 2_500, 3: 12_000}
    input_dir = write_inputs(
        tmp_path / "in",
        kyc_clients=[
            client(client_id, kyc_status="Pending") for client_id in doc_counts
        ],
        kyc_documents=[
            {"document_id": 4 * n + client_id, "client_id": client_id}
            for client_id in doc_counts
            for n in range(doc_counts[client_id])
        ],
        review_cases=[{"case_id": case_id, "client_id": 3} for case_id in range(40)],
        kyc_transactions=[
            transaction(n, client_id=3, transaction_amount=str(20_000 + n))
            for n in range(12)
        ],
    )
    index = collect_by_key(
        reporting.client_case_files(spark, input_dir, tmp_path / "out"), "client_id"
    )
    assert [index[client_id][4:7] for client_id in doc_counts] == [
        (0, 0, 0),
        (2_500, 0, 0),
        (12_000, 40, 12),
    ]
    assert index[3].top_alert_ids == "11,10,9,8,7,6,5,4,3,2"
    parts_df = spark.read.json(f"{tmp_path}/out/case_files")
    assert sorted(parts_df.select("client_id", "parts").collect()) == [
        (1, 1),
        (2, 1),
        *[(3, 3)] * 3,
    ]
    for client_id, dossier in collect_by_key(
        dossiers.merge_dossier_parts(parts_df), "client_id"
    ).items():
        assert [doc.document_id for doc in dossier.documents] == list(
            range(client_id, 4 * doc_counts[client_id], 4)
        )
        assert (len(dossier.referrals), dossier.profile.total_transactions) == (
            (40, 12) if client_id == 3 else (0, 0)
        )


def test_invalid_bureau_responses_are_quarantined_with_raw_payload(spark, tmp_path):
    # The bureau responses are synthetic test data.
    valid_edge_case = '{"score": 1, "accounts": "none", "fraud_reports": null, "extra": {}, "extra": 2}'
    expected_errors = {
        valid_edge_case: None,
        '{"score": 1': "not_json",
        '{"score": "1"}': "no_score",
        None: "missing",
    }
    expected_errors |= dict.fromkeys(
        ['{"score":1}],"x":[2', '{"score":1},"x"', '{"score":1} {}', ""], "not_json"
    )
    reports = [
        {
            "report_id": report_id,
            "client_id": 1,
            "fetched_at": datetime(2025, 1, 1 + report_id),
            "payload": payload,
        }
        for report_id, payload in enumerate(expected_errors)
    ]
    input_dir = write_inputs(
        tmp_path / "in", kyc_clients=[client(1)], bureau_reports=reports * 2
    )
    assert external.bureau_enrichment(spark, input_dir, tmp_path / "out").collect() == [
        (1, 0, 1, 0, 0, 0, 0, 7)
    ]
    quarantined_df = (
        Outputs(spark, tmp_path / "out")
        .read("quarantine/bureau_reports")
        .select("payload", "problem")
    )
    assert_same_rows(
        quarantined_df.collect(), [item for item in expected_errors.items() if item[1]]
    )
