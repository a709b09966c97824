"""Tests for client profiles, rule score thresholds, and rule catalogs loaded from input tables."""

import math
import threading
from contextlib import suppress
from datetime import date, timedelta

import duckdb
import pytest

from riskloom.catalog import CLIENT, TRANSACTION, Rule
from riskloom.models.features import feature_values
from riskloom.operators import rules
from riskloom.plans import profiles, rule_scores
from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import starters
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import COUNTRY_RATINGS
from riskloom.statements import build_statement
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_catalog_row,
    client,
    create_database,
    transaction,
    write_inputs,
)

PROFILE_SCHEMA = """kyc_status string, doc_verification_status string, failed_transaction_count int,
    large_tx_last_7_days int, cross_border_count int, high_risk_cross_border_count int"""


def test_default_client_rules_trigger_above_thresholds(spark):
    expected = {
        ("Verified", None, 3, 5, 5, 2): (0.0, "None"),
        (None, "failed", 0, 0, 0, 0): (0.7, "Unverified KYC(0.7)"),
        ("Pending", "Pending", 1, 0, 6, 1): (
            0.7 + 0.6,
            "Unverified KYC(0.7), Frequent cross-border transactions(0.6)",
        ),
        ("Verified", "Failed", 0, 0, 0, 0): (
            0.85,
            "Document Verification Failed(0.85)",
        ),
        ("Verified", "Verified", 4, 0, 0, 0): (
            0.6,
            "Multiple Failed Transactions(0.6)",
        ),
        ("Verified", "Verified", 0, 6, 0, 0): (0.7, "Frequent Large Transactions(0.7)"),
        ("Verified", "Verified", 0, 0, 3, 3): (
            0.9,
            "Transactions to high-risk countries(0.9)",
        ),
    }
    scored_df = rules.score_clients(
        spark.createDataFrame(list(expected), PROFILE_SCHEMA), DEFAULTS.client_rules
    )
    assert {
        row[:6]: (row.total_risk_score, row.triggered_rules)
        for row in scored_df.collect()
    } == expected


def test_default_transaction_rules(spark, tmp_path):
    tx_rows = [
        transaction(1, transaction_amount="10000"),
        transaction(2, transaction_amount="10000.01", transaction_type="Withdrawal"),
        transaction(3, origin_country="Highland", destination_country="Highland"),
        transaction(
            4,
            origin_country=None,
            destination_country="Highland",
            transaction_amount="2e4",
        ),
        transaction(
            5,
            origin_country="Highland",
            destination_country=None,
            transaction_amount=None,
        ),
    ]
    input_dir = write_inputs(tmp_path, kyc_transactions=tx_rows)
    scores = collect_by_key(
        rule_scores.tx_rule_summary_corrected(spark, input_dir), "transaction_id"
    )
    assert [scores[tx_id].default_score for tx_id in range(1, 6)] == pytest.approx(
        [0, 0.8, 0.9, 2.6, 0]
    )
    assert [
        scores[tx_id].transaction_risk_score for tx_id in range(1, 6)
    ] == pytest.approx([0, 1.7, 1.8, 2.6, 0.9])


def test_profiles_round_half_to_even_and_look_back_from_as_of_date(spark, tmp_path):
    as_of = date(2024, 2, 10)
    amounts = {
        1: ["38042", *["1"] * 7],
        2: ["0.01", "0.02"],
        3: ["1234.56", "1234.57"],
        4: ["7"],
        5: ["n/a"],
    }
    tx_rows = [
        {"client_id": client_id, "transaction_amount": amount}
        for client_id, values in amounts.items()
        for amount in values
    ]
    tx_rows += [
        {"client_id": 6, "transaction_date": str(as_of - timedelta(days_ago))}
        for days_ago in (-1, 7, 8, 30, 31)
    ]
    statuses = enumerate(["Verified", "Failed"])
    documents = [
        {"document_id": doc_id, "client_id": 1, "verification_status": status}
        for doc_id, status in statuses
    ]
    input_dir = write_inputs(
        tmp_path,
        kyc_clients=[client(client_id) for client_id in range(1, 8)],
        kyc_transactions=[
            transaction(tx_id, **fields) for tx_id, fields in enumerate(tx_rows)
        ],
        kyc_documents=documents,
    )
    rows = collect_by_key(
        profiles.enriched_clients(spark, input_dir, settings=Settings(as_of=as_of)),
        "client_id",
    )
    assert [rows[client_id].avg_amount for client_id in range(1, 6)] == [
        4756.12,
        0.02,
        1234.56,
        7,
        0,
    ]
    assert (
        rows[1].total_transactions,
        rows[1].doc_verification_status,
        rows[4].amount_std,
    ) == (8, "Failed", 0)
    assert (rows[6].tx_last_7, rows[6].tx_last_30, rows[7].total_transactions) == (
        2,
        4,
        0,
    )


def test_half_cents_round_consistently_across_amount_aggregates(spark, tmp_path):
    expected = {
        ("1.015",): (1.02, 1.02, 1.02, 1.02),
        ("1.245",): (1.24, 1.24, 1.24, 1.24),
        ("-2.675", "-2.675", "-2.675"): (-8.02, -2.68, -2.68, -2.68),
        ("0.001", "0.007", "0.007"): (0.02, 0.0, 0.01, 0.0),
    }
    amounts = [
        (client_id, amount)
        for client_id, values in enumerate(expected)
        for amount in values
    ]
    tx_rows = [
        transaction(n, client_id=client_id, transaction_amount=amount)
        for n, (client_id, amount) in enumerate(amounts)
    ]
    aggregates_df = profiles.client_aggregates(
        spark, write_inputs(tmp_path, kyc_transactions=tx_rows)
    )
    assert [row[2:6] for row in sorted(aggregates_df.collect())] == list(
        expected.values()
    )


def test_catalog_check_reports_each_rule_state(spark, tmp_path, caplog):
    invalid = [
        *(
            None,
            "",
            "age >",
            "age > AND",
            "age + 1",
            "shoe_size > 3",
            "transaction_amount > 1",
            "age > 1) OR (true",
        ),
        *(
            "max(age) > 1",
            "rand() < 1",
            "age IN (SELECT 1)",
            "reflect('java.lang.System', 'gc') IS NULL",
        ),
        *(
            "*",
            "age > 1, true",
            "age > 1 name",
            "year(date_of_birth) > 1",
            "age > 1 -- why",
        ),
    ]
    valid = [
        "NOT (age BETWEEN 1 AND 2.5e1)",
        "name = 'it''s -- select'",
        "`AGE` * 2 >= 3",
    ]
    valid += [
        "date_of_birth < DATE '1990-01-01'",
        "registration_date > DATE '2025-06-30' - INTERVAL 30 DAYS",
    ]
    valid += [
        "registration_date < TIMESTAMP '2025-01-01 00:00:00'",
        "age DIV 10 = 4",
        "age % 2 IN(1L, .5)",
    ]
    expected = [
        *((make_catalog_row(0, condition), "bad_condition") for condition in invalid),
        *(
            (make_catalog_row(0, condition, weight=0.0), "usable")
            for condition in valid
        ),
        (make_catalog_row(0, "age >", name="client rule - Lower"), "no_scope"),
        (make_catalog_row(0, "age >", weight=None, active=None), "inactive"),
        *(
            (make_catalog_row(0, "age >", weight=weight), "no_weight")
            for weight in (None, math.nan, -math.inf)
        ),
        (
            make_catalog_row(
                0, "transaction_amount > age", name="TRANSACTION RULE - CLIENT RULE - x"
            ),
            "usable",
        ),
    ]
    catalog = [row | {"rule_id": rule_id} for rule_id, (row, _) in enumerate(expected)]
    results = collect_by_key(
        rule_scores.rule_catalog_check(
            spark, write_inputs(tmp_path, compliance_rules=catalog)
        ),
        "rule_id",
    )
    assert [
        (row, results[rule_id].state) for rule_id, (row, _) in enumerate(expected)
    ] == expected
    assert (results[len(catalog) - 1].scope, results[len(catalog) - 1].label) == (
        "transaction",
        "CLIENT RULE - x",
    )
    assert "Skipping rule 5 (Test): there is no column shoe_size" in caplog.text


def test_rule_does_not_trigger_on_row_evaluation_error(spark, tmp_path):
    catalog = [
        make_catalog_row(
            3, "total_amount / total_transactions > 50", "CLIENT RULE - Mean", 1e-05
        ),
        make_catalog_row(2, "name > 5", "CLIENT RULE - Text as number"),
        make_catalog_row(
            1,
            "age * 9223372036854775807 IS NULL OR age > 0",
            "CLIENT RULE - Overflow",
            2.0,
        ),
        make_catalog_row(0, "email IS NOT NULL", "CLIENT RULE - Weightless", 0.0),
    ]
    input_dir = write_inputs(
        tmp_path,
        compliance_rules=catalog,
        kyc_clients=[client(1), client(2)],
        kyc_transactions=[transaction(1)],
    )
    scores = collect_by_key(
        rule_scores.catalog_client_scores(spark, input_dir), "client_id"
    )
    assert scores[1][1:] == (
        2.00001,
        3,
        "Weightless(0.0), Overflow(2.0), Mean(0.00001)",
    )
    assert scores[2][1:] == (2.0, 2, "Weightless(0.0), Overflow(2.0)")
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_rule_with_missing_column_is_skipped_with_warning(spark, caplog):
    catalog = [
        Rule(CLIENT, "Absent", "shoe_size > 3", 1.0),
        Rule(CLIENT, "Present", "id = 0", 0.25),
    ]
    assert rules.score_clients(spark.range(1), catalog).first()[1:] == (
        0.25,
        1,
        "Present(0.25)",
    )
    assert "Skipping rule Absent" in caplog.text


def test_integer_arithmetic_in_conditions_does_not_overflow(spark):
    expected_hits = {
        "age * 9223372036854775807 < 0": 0,
        "age * 9223372036854775807 > 0": 1,
        "2147483647 + 1 < age": 0,
        "(age + 39) DIV 10 = 4": 1,
        "born + 30 > DATE '2025-06-30' - INTERVAL 30 DAYS AND age * 9223372036854775807 > 0": 1,
    }
    df = spark.sql("SELECT 2L AS age, DATE '2025-05-02' AS born")
    hits = (
        rules.with_hits(
            df, [Rule(CLIENT, "Test", condition, 1.0) for condition in expected_hits]
        )
        .first()
        .hits
    )
    assert dict(zip(expected_hits, hits)) == expected_hits


def test_division_in_conditions_is_not_rounded(spark):
    conditions = [
        "age / 1000000000 > 0",
        "age / 1000000000 * 1 > 0",
        "age / 120 * 100 > 33.333333",
    ]
    conditions += [
        "(age - 1)/13 = 3",
        "age / (age - 40) IS NULL",
        "name = 'a/b' AND age * 2 / 4 = 20",
    ]
    df = spark.sql("SELECT 40L AS age, 'a/b' AS name")
    assert all(
        rules.with_hits(
            df, [Rule(CLIENT, "Test", condition, 1.0) for condition in conditions]
        )
        .first()
        .hits
    )


def test_large_catalog_is_validated_and_scored(spark, tmp_path):
    catalog = [
        make_catalog_row(n, f"age > {n}", f"CLIENT RULE - Over {n}")
        for n in range(1_500)
    ]
    catalog += [make_catalog_row(-n, None) for n in range(1, 1_001)]
    input_dir = write_inputs(
        tmp_path,
        compliance_rules=catalog,
        kyc_clients=[client(n, age=n) for n in (0, 300, 9_999)],
    )
    scores = collect_by_key(
        rule_scores.catalog_client_scores(spark, input_dir), "client_id"
    )
    assert [scores[age][1:3] for age in (0, 300, 9_999)] == [
        (0, 0),
        (150, 300),
        (750, 1_500),
    ]
    assert scores[300].triggered_rules == ", ".join(
        f"Over {n}(0.5)" for n in range(300)
    )
    assert scores[0].triggered_rules == "None"


def test_scoring_does_not_affect_query_planning_in_other_threads(spark):
    df = spark.range(3).toDF("age")
    done = threading.Event()

    def score_until_done():
        while not done.is_set():
            assert (
                rules.score_clients(
                    df, [Rule(CLIENT, "Test", "1 / age > 1", 1.0)]
                ).sparkSession
                is spark
            )

    def build_aggregation_plans():
        try:
            for _ in range(300):
                df.groupBy(*feature_values(["age"])).count()
                assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        finally:
            done.set()

    run_concurrently(spark, score_until_done, build_aggregation_plans)


def test_starter_tables_are_valid_inputs(spark, tmp_path):
    starters.default_rule_catalog(spark).write.parquet(f"{tmp_path}/compliance_rules")
    starters.sample_country_ratings(spark).write.parquet(f"{tmp_path}/country_ratings")
    assert rule_scores.load_rules(spark, tmp_path) == tuple(
        rule for rule in DEFAULTS.rules if rule.active
    )
    assert Inputs(spark, tmp_path).read(COUNTRY_RATINGS).count() == 10


def test_default_rules_can_be_overridden(spark, tmp_path):
    settings = Settings(
        rules=(Rule(TRANSACTION, "Unchecked client", "kyc_status = 'Pending'", 0.3),)
    )
    input_dir = write_inputs(
        tmp_path,
        kyc_clients=[client(1, kyc_status="Pending")],
        kyc_transactions=[transaction(1)],
    )
    summary_df = rule_scores.tx_rule_summary(spark, input_dir, settings=settings)
    assert summary_df.first().triggered_rules == "Unchecked client(0.3)"


@pytest.mark.parametrize(
    ("job", "prefix", "subject", "columns", "score"),
    [
        (
            rule_scores.catalog_client_scores,
            "CLIENT RULE - ",
            "enriched_clients",
            "client_id",
            "total_risk_score",
        ),
        (
            rule_scores.catalog_tx_scores,
            "TRANSACTION RULE - ",
            "enriched_transactions",
            "transaction_id, client_id",
            "transaction_risk_score",
        ),
    ],
)
def test_sample_catalog_scores_match_duckdb(
    spark, samples, job, prefix, subject, columns, score
):
    input_dir = samples / "sf0.01"
    connection = create_database(input_dir)
    relation = connection.sql(build_statement(subject))
    active_rules_sql = f"""
        SELECT rule_name, rule_condition, risk_weight
        FROM compliance_rules
        WHERE starts_with(rule_name, '{prefix}') AND active AND risk_weight IS NOT NULL AND rule_condition IS NOT NULL
        ORDER BY rule_id"""
    weights, labels = [], []
    for name, condition, weight in connection.sql(active_rules_sql).fetchall():
        with suppress(duckdb.Error):
            relation.filter(condition).limit(1).fetchall()
            weights.append(f"CASE WHEN {condition} THEN {weight}::DOUBLE END")
            labels.append(
                f"CASE WHEN {condition} THEN '{name.removeprefix(prefix)}({weight})' END"
            )
    sql = f"""
        SELECT {columns}, coalesce(list_sum([{", ".join(weights)}]), 0) AS {score},
               list_count([{", ".join(weights)}])::INT AS rule_count,
               coalesce(nullif(concat_ws(', ', {", ".join(labels)}), ''), 'None') AS triggered_rules
        FROM ({build_statement(subject)})"""
    assert len(weights) > 3
    assert_matches_sql(job(spark, input_dir), sql, input_dir)
