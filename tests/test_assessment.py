"""End-to-end tests for the risk assessment: datasets, reports, resuming a run and the CLI."""

import csv
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom import cli
from riskloom.jobs import JOBS
from riskloom.models.anomaly import (
    CLIENT_SCORE_COLUMNS,
    TRANSACTION_SCORE_COLUMNS,
    AnomalyModel,
)
from riskloom.models.features import (
    CLIENT_FEATURES,
    TRANSACTION_FEATURES,
    with_transaction_features,
)
from riskloom.operators import reports
from riskloom.plans import anomalies, assessment
from riskloom.settings import DEFAULTS
from riskloom.sources.files import MissingDataError
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import CORE_TABLES
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    collect_by_key,
    make_catalog_row,
    client,
    create_database,
    create_df,
    transaction,
    write_inputs,
)


@pytest.fixture(scope="module")
def folder(awkward_bank):
    return awkward_bank


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    """Run the full pipeline and return its outputs and its summary keyed by dataset."""
    outputs = Outputs(spark, tmp_path_factory.mktemp("run"))
    return outputs, collect_by_key(
        assessment.risk_scoring_run(spark, folder, outputs.folder), "dataset"
    )


def get_data_file_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in path.rglob("part-*")}


def test_stage_datasets_match_reference_sql(run, folder):
    outputs, _ = run
    enriched_datasets = "enriched_transactions", "client_aggregates", "enriched_clients"
    for name in (*enriched_datasets, "client_rule_summary", "tx_rule_summary"):
        assert_matches_statement(outputs.read(name), name, folder)
    clients_df = outputs.read("client_ml_scores").drop(
        "kyc_status_encoded", *CLIENT_SCORE_COLUMNS
    )
    assert_matches_statement(clients_df, "enriched_clients", folder)
    transactions_df = outputs.read("tx_ml_scores").drop(*TRANSACTION_SCORE_COLUMNS)
    assert_matches_statement(transactions_df, "enriched_transactions", folder)


def test_summary_metrics_match_stored_datasets(run):
    outputs, summary = run
    assert len(summary) == 9
    for name, metrics in summary.items():
        stored_pdf = outputs.read(name).toArrow().to_pandas()
        rule_score = stored_pdf.filter(
            regex="^(total|transaction)_risk_score$|business_rules$"
        )
        rule_hits = (
            (rule_score > 0).to_numpy().sum() if len(rule_score.columns) else None
        )
        model_hits = (
            (stored_pdf.ml_anomaly_flag == -1).sum()
            if "ml_anomaly_flag" in stored_pdf
            else None
        )
        assert metrics[1:] == (
            len(stored_pdf),
            stored_pdf.client_id.nunique(),
            rule_hits,
            model_hits,
        )
    assert (
        summary["client_risk_report"].model_hits
        == summary["client_ml_scores"].model_hits
        > 0
    )
    assert (
        summary["suspicious_transactions"].model_hits
        == summary["tx_ml_scores"].model_hits
        > 0
    )
    assert (
        summary["suspicious_transactions"].row_count
        == summary["tx_rule_summary"].rule_hits
    )


def test_transaction_scores_match_saved_model(spark, run):
    outputs, _ = run
    scored_pdf = (
        with_transaction_features(outputs.read("tx_ml_scores")).toArrow().to_pandas()
    )
    flags = scored_pdf[list(TRANSACTION_FEATURES)]
    scores = scored_pdf.ml_anomaly_score
    model = AnomalyModel.load(
        spark, outputs.path(assessment.TRANSACTION_MODEL), TRANSACTION_FEATURES
    )
    assert (
        model.anomaly_scores(flags.to_numpy(float)) == scores
    ).all() and scores.quantile(0.3) == 0
    assert (
        scored_pdf.ml_risk_category == np.where(scores < 0, "Suspicious", "Normal")
    ).all()
    active_features = flags.apply(lambda row: ", ".join(row.index[row == 1]), axis=1)
    assert (scored_pdf.reason == active_features.where(scores < 0, "None")).all()
    assert (
        scored_pdf.ml_risk_score[flags.sum(axis=1) == 0] == 0
    ).all() and scored_pdf.ml_risk_score.max() == 100


def test_client_report_includes_ml_and_rule_scores(spark, run):
    outputs, _ = run
    AnomalyModel.load(spark, outputs.path(assessment.CLIENT_MODEL), CLIENT_FEATURES)
    ml_scores = collect_by_key(outputs.read("client_ml_scores"), "client_id")
    rule_scores = collect_by_key(outputs.read("client_rule_summary"), "client_id")
    expected = [
        (
            *row[:5],
            *ml_scores[client_id][-4:],
            None if row.triggered_rules == "None" else row.triggered_rules,
        )
        for client_id, row in rule_scores.items()
    ]
    assert_same_rows(outputs.read("client_risk_report").collect(), expected)


def test_suspicious_list_includes_ml_and_rule_scores_without_join_fanout(run):
    outputs, _ = run
    rule_scores = collect_by_key(
        outputs.read("tx_rule_summary").distinct(), "transaction_id"
    )
    expected = []
    for row in outputs.read("tx_ml_scores").collect():
        *_, rule_score, triggered_rules = rule_scores[row.transaction_id]
        if rule_score or row.ml_risk_category != "Normal":
            reasons = (
                None if text in ("None", "") else text
                for text in (row.reason, triggered_rules)
            )
            expected.append(
                (*row[:3], row.transaction_type, rule_score, *row[-5:-1], *reasons)
            )
    assert_same_rows(outputs.read("suspicious_transactions").collect(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "client_ml_scores",
        "tx_ml_scores",
        "client_risk_report",
        "suspicious_transactions",
    ],
)
def test_standalone_stage_matches_pipeline_output(spark, run, folder, name):
    standalone_df = JOBS[name](spark, folder)
    pipeline_df = run[0].read(name)
    assert standalone_df.dtypes == pipeline_df.dtypes
    assert_same_rows(standalone_df.collect(), pipeline_df.collect())


def test_reports_show_previews_and_suspicious_list_records_counts(
    spark, tmp_path, capsys
):
    feed = [transaction(i, transaction_amount=str(1_000 * i)) for i in range(1, 31)]
    folder = write_inputs(
        tmp_path / "in",
        kyc_clients=[client(i) for i in range(12)],
        kyc_transactions=feed,
    )
    assessment.client_risk_report(spark, folder)
    assessment.suspicious_transactions(spark, folder, tmp_path / "out")
    stderr = capsys.readouterr().err
    assert (
        "Person 9" in stderr
        and "Person 10" not in stderr
        and "20000.0" in stderr
        and "21000.0" not in stderr
    )
    assert "read: 30, kept: 20, dropped: 10" in stderr
    assert Outputs(spark, tmp_path / "out").counts("suspicious_transactions") == {
        "read": 30,
        "kept": 20,
        "dropped": 10,
    }


def test_filter_audit_reconciles_with_run_summary(spark, run, folder):
    totals = assessment.suspicious_filter_audit(spark, folder).groupBy().sum().first()
    input_stats = run[1]["tx_rule_summary"]
    output_stats = run[1]["suspicious_transactions"]
    dropped_count = input_stats.row_count - output_stats.row_count
    assert totals[:4] == (
        input_stats.row_count,
        input_stats.rule_hits,
        output_stats.model_hits,
        output_stats.model_hits,
    )
    assert totals[4:] == (output_stats.row_count, dropped_count)


def test_model_exports_and_attributions_match_pipeline_output(spark, run, folder):
    outputs, summary = run
    saved_nodes_df = outputs.read(f"{assessment.TRANSACTION_MODEL}/nodes")
    assert_same_rows(
        anomalies.tx_forest_nodes(spark, folder).collect(), saved_nodes_df.collect()
    )

    score_ranges = collect_by_key(
        anomalies.anomaly_score_ranges(spark, folder), "model"
    )
    for model, name in (
        ("client", "client_ml_scores"),
        ("transaction", "tx_ml_scores"),
    ):
        expected_range = (
            outputs.read(name)
            .selectExpr("min(ml_anomaly_score)", "max(ml_anomaly_score)")
            .first()
        )
        assert (
            score_ranges[model].lowest_score,
            score_ranges[model].highest_score,
        ) == expected_range
        assert (
            score_ranges[model].flagged_share
            == summary[name].model_hits / summary[name].row_count
        )

    attributions = anomalies.tx_score_attribution(spark, folder).groupBy(
        "transaction_id"
    )
    flagged_df = (
        outputs.read("tx_ml_scores")
        .where("ml_anomaly_flag = -1")
        .select("transaction_id", "ml_anomaly_score")
    )
    reconstructed_df = attributions.agg(F.sum("contribution") + F.max("baseline_score"))
    assert_same_rows(reconstructed_df.collect(), flagged_df.distinct().collect())


def test_filter_drops_only_normal_transactions_with_zero_score(spark):
    cases = [
        ("Normal", 0.0),
        ("Normal", 0.8),
        ("Normal", None),
        ("Suspicious", 0.0),
        (None, 0.0),
    ]
    df = create_df(
        spark, cases, "ml_risk_category string, transaction_risk_score double"
    )
    assert df.where(reports.needs_attention()).collect() == cases[1:]


def test_suspicious_list_keeps_transaction_with_missing_rule_score(run):
    ml_df = run[0].read("tx_ml_scores")
    rules_df = run[0].read("tx_rule_summary")
    tx_id = rules_df.where("transaction_risk_score = 0").first().transaction_id
    mismatched_df = rules_df.replace(tx_id, -99, "transaction_id")
    actual_df = reports.suspicious_list(
        reports.join_transaction_scores(ml_df, mismatched_df)
    )
    assert {
        row.transaction_id
        for row in actual_df.exceptAll(run[0].read("suspicious_transactions")).collect()
    } == {tx_id}


@pytest.mark.parametrize(
    "publish", [assessment.publish_client_report, assessment.publish_suspicious_list]
)
def test_publish_raises_when_scores_are_missing(spark, tmp_path, publish):
    with pytest.raises(MissingDataError, match="ml_scores"):
        publish(Outputs(spark, tmp_path))


def test_interrupted_run_resumes_and_new_settings_force_recompute(
    spark, run, folder, tmp_path, monkeypatch, capsys
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(assessment, "fit_transaction_model", raise_interrupt)
        assessment.risk_scoring_run(spark, folder, tmp_path)
    partial_run_mtimes = get_data_file_mtimes(tmp_path)
    assert (
        collect_by_key(assessment.risk_scoring_run(spark, folder, tmp_path), "dataset")
        == run[1]
    )
    assert (
        partial_run_mtimes
        and partial_run_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )
    stderr = capsys.readouterr().err
    assert "Preview of suspicious_transactions" in stderr
    assert f"kept: {run[1]['suspicious_transactions'].row_count}," in stderr

    assessment.risk_scoring_run(
        spark, folder, tmp_path, replace(DEFAULTS, as_of=date(2025, 12, 31))
    )
    assert not partial_run_mtimes.keys() & get_data_file_mtimes(tmp_path).keys()


def test_csv_inputs_without_optional_columns_match_parquet_run(
    spark, samples, tmp_path
):
    connection = create_database(samples / "sf0.001")
    for table in CORE_TABLES:
        columns = [name for name in table.columns if name not in table.optional]
        with open(
            tmp_path / f"{table.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [columns, *connection.table(table.name).select(*columns).fetchall()]
            )
    parquet_summary_df = assessment.risk_scoring_run(spark, samples / "sf0.001")
    assert_same_rows(
        assessment.risk_scoring_run(spark, tmp_path).collect(),
        parquet_summary_df.collect(),
    )


def test_cli_writes_job_output(spark, tmp_path, capsys):
    folder = write_inputs(tmp_path / "in", kyc_clients=[client(1)])
    assert (
        cli.main(
            [
                "client_age",
                "--input",
                folder,
                "--output",
                str(tmp_path / "out"),
                "--as-of",
                "1990-01-01",
            ]
        )
        == 0
    )
    assert Outputs(spark, tmp_path / "out").read("client_age").first().age == 10
    assert "stored_age" in capsys.readouterr().out


def test_cli_accepts_rule_catalog_and_reports_missing_inputs(spark, tmp_path, capsys):
    rule = make_catalog_row(1, "age > 17", "CLIENT RULE - Grown", 0.1)
    folder = write_inputs(
        tmp_path / "in", kyc_clients=[client(1)], compliance_rules=[rule]
    )
    out = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "client_rule_summary",
                "--input",
                folder,
                "--output",
                out,
                "--rules",
                folder,
            ]
        )
        == 0
    )
    assert "Grown(0.1)" in capsys.readouterr().out
    assert (
        cli.main(["risk_scoring_run", "--input", str(tmp_path), "--output", out]) == 1
    )
    assert "kyc_clients, kyc_documents" in capsys.readouterr().err
