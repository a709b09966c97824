"""End-to-end tests for the corrected profile and for extracts with custom file names, date formats and file formats."""

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskloom import cli
from riskloom.functions.parsing import parse_date
from riskloom.plans import assessment, extracts, verdicts
from riskloom.sources.inputs import Extract, Inputs
from riskloom.sources.outputs import Destination, Outputs
from riskloom.sources.schemas import CLIENTS, TRANSACTION_FIELDS, TRANSACTIONS
from tests.support import (
    collect_by_key,
    client,
    session_options,
    create_df,
    transaction,
    write_inputs,
)

RISKY_TRANSACTION_FIELDS = {
    "transaction_amount": "20000",
    "status": "Failed",
    "destination_country": "Highland",
}


def test_corrected_profile_overwrites_default_run_and_can_escalate(spark, tmp_path):
    transactions = [
        transaction(
            n, client_id=1, transaction_date="2025-06-23", **RISKY_TRANSACTION_FIELDS
        )
        for n in range(6)
    ]
    transactions += [
        transaction(10 + n, client_id=2, transaction_date="2025-05-30", status="Failed")
        for n in range(4)
    ]
    transactions += [transaction(20, client_id=3, origin_country="Highland")] * 2
    clients = [*map(client, range(1, 20)), client(20, kyc_status=None)]
    input_dir = write_inputs(
        tmp_path / "in", kyc_clients=clients, kyc_transactions=transactions
    )
    assessment.risk_scoring_run(spark, input_dir, tmp_path / "out")
    outputs = Outputs(spark, tmp_path / "out")
    baseline = collect_by_key(outputs.read("client_risk_report"), "client_id")

    corrected = collect_by_key(
        verdicts.corrected_assessment_run(spark, input_dir, outputs.folder), "client_id"
    )
    assert all(
        row.ml_risk_score == baseline[key].ml_risk_score
        for key, row in corrected.items()
    )
    assert corrected[1].risk_score_from_business_rules == pytest.approx(
        0.6 + 0.7 + 0.6 + 0.9
    )
    assert corrected[1][3:] == (
        100,
        6,
        pytest.approx((100 + 100 * 2.8 / 4.35) / 2),
        "ESCALATE",
        "REVIEW",
    )
    assert (baseline[2].risk_score_from_business_rules, *corrected[2][1:3]) == (
        0.6,
        0.0,
        None,
    )
    assert corrected[3].rule_alerts == 2 and corrected[20][-2:] == ("REJECT", "REJECT")
    stored_decision = collect_by_key(outputs.read("client_decisions"), "client_id")[1]
    assert [vote.decision for vote in stored_decision.votes] == [
        "APPROVE",
        "ESCALATE",
        "APPROVE",
        "ESCALATE",
    ]


def test_extract_assessment_reads_only_extract_files_and_writes_csv(spark, tmp_path):
    raw_dates = ["2025-06-01", "02/06/2025", "2025-06-31", "3/6/2025"]
    transactions = [
        transaction(i, transaction_date=raw_date, transaction_amount="20000")
        for i, raw_date in enumerate(raw_dates)
    ]
    clients = [client(1, name=' A "b",\nc '), client(2, name="", date_of_birth="soon")]
    documents = [
        {
            "document_id": 1,
            "client_id": 1,
            "verification_status": "Failed",
            "upload_date": "2025-02-01",
        }
    ]
    documents += [
        {
            "document_id": 2,
            "client_id": 1,
            "verification_status": "Verified",
            "upload_date": "2025-01-31",
        }
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        kyc_clients=clients,
        kyc_transactions=transactions,
        kyc_documents=documents,
    )
    result_df = extracts.file_extract_assessment(
        spark, input_dir, tmp_path / "out"
    ).drop("ml_risk_score")
    failed_document_risk = 0.85, "Document Verification Failed(0.85)"
    assert sorted(result_df.collect()) == [
        (
            1,
            ' A "b",\nc ',
            date(1980, 1, 1),
            date(2020, 1, 1),
            4,
            80_000,
            "Failed",
            2,
            *failed_document_risk,
            date(2025, 6, 2),
            4,
        ),
        (2, None, None, date(2020, 1, 1), 0, 0, None, 0, 0, None, None, 0),
    ]
    assert (
        "01/06/2025"
        in next((tmp_path / "out/extract/payments.csv").glob("part-*")).read_text()
    )
    assert len({file.parent for file in (tmp_path / "out").glob("*/part-*.csv")}) == 9


def test_large_extract_is_gzipped_with_identical_csv_content(
    spark, tmp_path, monkeypatch
):
    def read_lines_and_size(dir_name, suffix, decompress):
        parts = list((tmp_path / dir_name).rglob(f"part-*{suffix}"))
        lines = sorted(
            (part.parent.name, line)
            for part in parts
            for line in decompress(part.read_bytes()).splitlines()
        )
        return lines, sum(part.stat().st_size for part in parts)

    monkeypatch.setattr(extracts, "PLAIN_CSV_INPUT_BYTES", 1_000)
    clients = [client(1, name=' A "b",\nc '), *map(client, range(2, 20))]
    transactions = [
        transaction(i, client_id=i % 20, **(RISKY_TRANSACTION_FIELDS if i % 3 else {}))
        for i in range(2_000)
    ]
    input_dir = write_inputs(
        tmp_path / "in", kyc_clients=clients, kyc_transactions=transactions
    )
    gzip_df = extracts.file_extract_assessment(spark, input_dir, tmp_path / "packed")
    plain_df = extracts.file_extract_assessment(
        spark, input_dir, Destination(tmp_path / "plain", "csv", "none")
    )
    assert (
        sorted(gzip_df.collect()) == sorted(plain_df.collect())
        and gzip_df.sparkSession is spark
    )
    gzip_lines, gzip_bytes = read_lines_and_size("packed", ".csv.gz", gzip.decompress)
    plain_lines, plain_bytes = read_lines_and_size("plain", ".csv", bytes)
    assert (
        gzip_lines == plain_lines
        and len(dict(gzip_lines)) == 4 + 9
        and gzip_bytes < plain_bytes / 5
    )


def test_custom_date_format_is_parsed_strictly(spark):
    raw_dates = [
        "29.02.2024",
        "29.02.2025",
        "1.02.2024",
        "29x02x2024",
        "2024-02-29",
        "29.02.2024\n",
        "01.01.0000",
        None,
    ]
    parsed_df = create_df(spark, zip(raw_dates), "text string").select(
        parse_date(F.col("text"), "dd.MM.yyyy")
    )
    assert [parsed_date for (parsed_date,) in parsed_df.collect()] == [
        date(2024, 2, 29),
        *[None] * 7,
    ]
    with pytest.raises(ValueError, match="date format"):
        parse_date(F.col("text"), "d MMM yyyy")


def test_cli_accepts_table_names_date_format_and_output_format(spark, tmp_path, capsys):
    (tmp_path / "people.csv").write_text(
        f"{','.join(CLIENTS.columns)}\n1,A,30/06/2015,9,,,,,\n"
    )
    args = [
        "client_age",
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--date-format",
        "dd/MM/yyyy",
    ]
    assert (
        cli.main([*args, "--names", "kyc_clients=people", "--output-format", "csv"])
        == 0
    )
    assert (
        "1,2015-06-30,10,9,1"
        in next((tmp_path / "out/client_age").glob("part-*.csv")).read_text()
    )
    assert cli.main([*args, "--names", "kyc_clients=persons"]) == 1
    assert "persons" in capsys.readouterr().err


def test_cli_accepts_csv_compression_only_for_csv_output(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", kyc_clients=[client(1)])
    args = [
        "client_age",
        "--input",
        input_dir,
        "--output",
        f"{tmp_path}/out",
        "--csv-compression",
        "gzip",
    ]
    assert cli.main([*args, "--output-format", "csv"]) == 0
    (part,) = (tmp_path / "out/client_age").glob("part-*.csv.gz")
    assert gzip.decompress(part.read_bytes()).startswith(b"client_id,")
    with pytest.raises(SystemExit):
        cli.main(args)


@pytest.mark.parametrize("one_record_per_line", [False, True])
def test_single_large_csv_is_parsed_across_multiple_partitions(
    spark, tmp_path, one_record_per_line
):
    lines = (
        f"{i},1,100,2025-03-01,Deposit,Completed,Lowland,Lowland\n"
        for i in range(40_000)
    )
    (tmp_path / "kyc_transactions.csv").write_text(
        ",".join(TRANSACTION_FIELDS) + "\n" + "".join(lines)
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        transactions_df = Inputs(
            spark, Extract(tmp_path, one_record_per_line=one_record_per_line)
        ).read(TRANSACTIONS)
        rows_per_partition = [
            count
            for _, count in transactions_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(rows_per_partition) == 40_000 and max(rows_per_partition) < 20_000
