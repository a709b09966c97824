"""Tests for reading inputs, writing outputs, and incrementally updated tables."""

import csv
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.plans import ingestion
from riskloom.sources import files, scratch
from riskloom.sources.deliveries import AppendTable, KeyedTable
from riskloom.sources.files import MissingDataError
from riskloom.sources.inputs import Inputs, SchemaError
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import CLIENTS, CORE_TABLES, TRANSACTIONS
from riskloom.statements import build_statement
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    client,
    session_options,
    transaction,
    write_inputs,
)

# Synthetic strings that exercise edge cases in CSV writing and parsing.
EDGE_CASE_TEXTS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\nend\r",
        "\n",
        " padded ",
        " ",
        "\t",
    ),
    *(
        "#hash",
        "none",
        "null",
        "NaN",
        "name",
        "\N{ZERO WIDTH NO-BREAK SPACE}mark",
        "nul\0",
        "Zoë Жук 🙂",
        "x" * 70_000,
    ),
]


def test_error_lists_all_missing_inputs(spark, tmp_path):
    pq.write_table(create_arrow_table(CLIENTS, []), tmp_path / "kyc_clients.parquet")
    with pytest.raises(
        MissingDataError, match="kyc_documents, kyc_transactions, country_ratings$"
    ):
        Inputs(spark, tmp_path).require(*CORE_TABLES)


def test_input_is_validated_against_declared_schema(spark, tmp_path):
    invalid_table = (
        create_arrow_table(CLIENTS, [client(1)])
        .drop_columns(["email", "age"])
        .append_column("age", [["old"]])
    )
    pq.write_table(invalid_table, tmp_path / "kyc_clients.parquet")
    with pytest.raises(
        SchemaError, match="age is string instead of bigint; email is missing"
    ):
        Inputs(spark, tmp_path).read(CLIENTS)


def test_typed_input_values_are_preserved(spark, tmp_path):
    posted_at = datetime(2025, 3, 1, 23, 30)
    typed_fields = {
        "transaction_amount": Decimal("12.34"),
        "transaction_date": date(2025, 3, 1),
    }
    row = transaction(
        1,
        **typed_fields,
        posted_at=posted_at.replace(tzinfo=UTC),
        unknown_column="ignored",
    )
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "kyc_transactions.parquet")
    with session_options(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = Inputs(spark, tmp_path).read(TRANSACTIONS).first()
    assert (actual.transaction_amount, actual.transaction_date, actual.posted_at) == (
        12.34,
        date(2025, 3, 1),
        posted_at,
    )


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    rows = [
        client(1, name='Ann, "Nan"\nDoe', age="unknown"),
        client(2, date_of_birth="2025-02-30", email=""),
    ]
    with open(tmp_path / "kyc_clients.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, sorted(CLIENTS.columns))
        writer.writeheader()
        writer.writerows(rows)
    clients_df = Inputs(spark, tmp_path).read(CLIENTS)
    clients = collect_by_key(clients_df, "client_id")
    assert clients_df.columns == list(CLIENTS.columns)
    assert (clients[1].name, clients[1].age, clients[1].date_of_birth) == (
        'Ann, "Nan"\nDoe',
        None,
        date(1980, 1, 1),
    )
    assert (clients[2].age, clients[2].date_of_birth, clients[2].email) == (
        45,
        None,
        None,
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    clients = [
        client(n, name=text, customer_type=text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "", None])
    ]
    input_dir = write_inputs(tmp_path / "in", kyc_clients=clients)
    result_df = ingestion.client_csv_roundtrip(spark, input_dir, tmp_path / "out")
    expected = [
        (row["client_id"], row["name"] or None, row["name"] or None) for row in clients
    ]
    assert_same_rows(
        result_df.select("client_id", "name", "customer_type").collect(), expected
    )

    (csv_path,) = (tmp_path / "out" / "export" / "kyc_clients.csv").glob("*.csv")
    with open(csv_path, newline="", encoding="utf-8") as file:
        assert [row["name"] for row in csv.DictReader(file)] == [
            *EDGE_CASE_TEXTS,
            "",
            "",
        ]


def test_csv_round_trip_preserves_sample_client_master(spark, samples):
    input_dir = samples / "sf0.1"
    columns = "name", "country", "email", "kyc_status", "customer_type"
    nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in columns)
    sql = f"SELECT * REPLACE ({nullif_exprs}) FROM ({build_statement('typed_clients')})"
    assert_matches_sql(ingestion.client_csv_roundtrip(spark, input_dir), sql, input_dir)


def test_reports_distinguish_empty_string_from_null(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "", None]))
    report_df = spark.createDataFrame(rows, "id int, text string")
    assert_same_rows(
        Outputs(spark, tmp_path).write_csv("report", report_df).collect(), rows
    )
    assert_same_rows(
        Outputs(spark, tmp_path).write_json("documents", report_df).collect(), rows
    )


def test_reading_missing_or_partially_written_dataset_raises(spark, tmp_path):
    spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/half")
    for name in ("absent", "half"):
        with pytest.raises(MissingDataError, match=name):
            Outputs(spark, tmp_path).read(name)
    with pytest.raises(MissingDataError):
        files.read_csv(spark, f"{tmp_path}/absent", "id int")


def test_ingested_transactions_are_partitioned_by_month(spark, tmp_path, capsys):
    tx_dates = ["2025-03-01", "2025-03-31", "0001-01-01", "9999-12-31", "soon", None]
    tx_rows = [
        transaction(tx_id, transaction_date=tx_date)
        for tx_id, tx_date in enumerate(tx_dates)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        kyc_transactions=[*tx_rows, transaction(9, transaction_amount="much")],
    )
    ingestion.ingest_transactions(spark, input_dir, tmp_path / "out")
    assert (
        ingestion.ingest_transactions(spark, input_dir, tmp_path / "out").count() == 7
    )
    assert "unreadable amounts: 1, unreadable dates: 1" in capsys.readouterr().err
    assert Outputs(spark, tmp_path / "out").counts("transactions") == {
        "unreadable amounts": 1,
        "unreadable dates": 1,
    }

    stored_df = Outputs(spark, tmp_path / "out").read("transactions")
    assert set(
        collect_by_key(stored_df.where("transaction_month IS NULL"), "transaction_id")
    ) == {4, 5}
    march_df = spark.read.parquet(
        f"{tmp_path}/out/transactions/transaction_month=2025-03-01"
    )
    assert set(collect_by_key(march_df, "transaction_id")) == {0, 1, 9}


def test_rejected_lines_are_quarantined_with_source_location(spark, tmp_path):
    # The malformed lines are synthetic test data.
    texts = [
        "a,header",
        "1,2,3.5,2025-07-01,Deposit,Completed,A,B\r",
        '1,"open',
        "x,2,3,4,5,6,7,8",
        "",
    ]
    lines = [
        {"line_id": n, "file_name": "b.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    input_dir = write_inputs(tmp_path / "in", transaction_file_lines=lines)
    ingestion.ingest_transaction_files(spark, input_dir, tmp_path / "out")
    outputs = Outputs(spark, tmp_path / "out")
    accepted = [
        (2, "b.csv", 1, 2, 3.5, date(2025, 7, 1), "Deposit", "Completed", "A", "B")
    ]
    assert_same_rows(outputs.read("branch_transactions").collect(), accepted)
    rejected = [
        (3, "b.csv", 3, texts[2], "malformed"),
        (4, "b.csv", 4, texts[3], "bad_id"),
    ]
    assert_same_rows(outputs.read("quarantine/file_lines").collect(), rejected)


def test_intermediate_tables_are_written_to_shared_directory(spark):
    shared_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    assert all(
        str(shared_dir) in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        scoped_files = scratch.materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        files.exists(spark, file) for file in scoped_files
    )


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    external_df = files.write_table(spark.range(3), str(tmp_path / "table"))
    with scratch.short_lived(spark) as retain:
        retained_df = retain(external_df)
        released_df = retain(external_df)
    scratch.release(external_df, released_df, retained_df.select("id"))
    assert external_df.count() == retained_df.count() == 3 and not any(
        files.exists(spark, file) for file in released_df.inputFiles()
    )


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    expected = {}
    for step in range(6):
        table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=2)
        updates_df = spark.range(step, step + 3).withColumn("step", F.lit(step))
        table.upsert(
            f"step-{step}", updates_df, deleting=spark.range(step - 2, step - 1)
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        expected.pop(step - 2, None)
        assert dict(table.read().collect()) == expected
    assert dict(table.read_keys(spark.range(2, 6)).collect()) == {4: 4, 5: 5}


def test_append_is_idempotent_per_delivery(spark, tmp_path):
    for _ in range(2):
        table = AppendTable(spark, str(tmp_path))
        table.append("first", spark.range(2))
        table.append("second", spark.range(2, 5))
    assert (table.applied, table.read().count()) == (["first", "second"], 5)
    with pytest.raises(ValueError, match="named"):
        table.append("../elsewhere", spark.range(1))


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).replace(
        "opening", spark.range(8).withColumn("value", F.lit("old"))
    )
    failing_df = spark.range(8).withColumn(
        "value", F.when(F.col("id") < 7, "new").otherwise(F.raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        KeyedTable(spark, str(tmp_path), ["id"]).upsert("change", failing_df)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert dict(table.read().collect()) == dict.fromkeys(range(8), "old")
    table.upsert("change", spark.range(8).withColumn("value", F.lit("new")))
    assert dict(table.read().collect()) == dict.fromkeys(range(8), "new")
