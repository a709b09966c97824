"""Test the review panel's votes and decisions against hand-computed cases. All client data is synthetic."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators import decisions
from riskloom.operators.decisions import APPROVE, ESCALATE, REJECT, REVIEW, Policy, Vote
from riskloom.plans import verdicts
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import COUNTRY_RATINGS, REVIEW_CASES
from riskloom.statements import build_statement
from tests.support import (
    RATINGS,
    assert_same_rows,
    client,
    create_database,
    create_typed_df,
    write_inputs,
)


def case(ml_score=0.0, rule_score=0.0, patterns=(0, 0, 0), **overrides):
    scores = dict(zip(decisions.SCORE_FIELDS, (ml_score, rule_score)))
    return (
        client(1)
        | scores
        | dict(zip(decisions.PATTERN_FIELDS, patterns))
        | {"case_id": 1}
        | overrides
    )


@pytest.fixture
def decide(spark):
    def collect_decisions(cases, drop_columns=(), **options):
        cases_df = create_typed_df(spark, REVIEW_CASES, cases).drop(*drop_columns)
        return decisions.decide(
            cases_df, create_typed_df(spark, COUNTRY_RATINGS, RATINGS), **options
        ).collect()

    return collect_decisions


def test_votes_final_decision_and_confidence(decide):
    expected = [
        (case(25.5, 0.2), [APPROVE] * 3, APPROVE, 0.92),
        (
            case(78.5, 2.5, (3, 2, 0), country="Highland"),
            [APPROVE, APPROVE, REJECT, REVIEW],
            REJECT,
            0.88,
        ),
        (case(100, 2, (1, 4, 0)), [APPROVE, REVIEW, APPROVE, ESCALATE], REVIEW, 0.86),
        (
            case(100, 50, (0, 4, 6)),
            [APPROVE, ESCALATE, APPROVE, ESCALATE],
            ESCALATE,
            0.9,
        ),
        (case(100, 50, (0, 3, 5)), [APPROVE, ESCALATE, APPROVE, APPROVE], APPROVE, 0.9),
        (case(100, 0, (9, 9, 9)), [APPROVE] * 3, APPROVE, 0.92),
        (
            case(100, 40, (None, None, None)),
            [APPROVE, REVIEW, APPROVE, APPROVE],
            REVIEW,
            0.86,
        ),
        (case(math.nan, 100, email=""), [APPROVE] * 3, APPROVE, 0.92),
        (
            case(patterns=(9, 9, 9), email=None),
            [REVIEW, APPROVE, APPROVE],
            REVIEW,
            0.85,
        ),
        (case(kyc_status=None), [REVIEW, APPROVE, REJECT, APPROVE], REJECT, 0.82),
    ]
    results = decide([input_case for input_case, *_ in expected])
    actual = [
        (
            [vote.decision for vote in row.votes],
            row.final_decision,
            row.average_confidence,
        )
        for row in results
    ]
    assert actual == [tuple(outcome) for _, *outcome in expected]


def test_score_in_reasoning_is_exact_mean_rounded_half_to_even(decide):
    totals = [
        0.01,
        0.03,
        0.25,
        0.75,
        2.01,
        5.35,
        -0.002,
        4000.0,
        math.inf,
        *(n / 100 for n in range(9_001, 9_100, 2)),
    ]
    reasons = [
        row.votes[1].reasoning for row in decide([case(total) for total in totals])
    ]
    assert reasons == [f"Combined risk score: {total / 2:.2f}" for total in totals]


def test_missing_columns_are_reported_or_default_to_zero(decide):
    (row,) = decide(
        [case(100, 4, (9, 9, 9))], drop_columns=["email", "country", "ml_risk_score"]
    )
    assert row.votes[0].reasoning == "Missing or null: country; Missing or null: email"
    assert row.votes[0].confidence == 0.6
    assert row.combined_score == 2


def test_corrected_policy_rescales_scores_and_sends_uncertain_cases_to_review(decide):
    cases = [case(60, 4.35, (1, 4, 0)), case(60, 90), case(None, 0), case(40, 2.175)]
    results = decide(cases, policy=Policy.corrected(DEFAULTS.client_rules))
    assert [row.combined_score for row in results] == [
        pytest.approx(80),
        80,
        None,
        pytest.approx(45),
    ]
    assert [row.final_decision for row in results] == [
        ESCALATE,
        REVIEW,
        REVIEW,
        APPROVE,
    ]


def test_panel_accepts_custom_reviewer(decide):
    email_vote = Vote(
        "postmaster",
        F.when(F.col("email") == "none", REJECT),
        F.lit(0.25),
        F.lit("No address"),
        {},
    )
    results = decide(
        [case(), case(email="none")], panel=[*decisions.standard_panel(), email_vote]
    )
    assert [(row.final_decision, row.average_confidence) for row in results] == [
        (APPROVE, 0.92),
        (REJECT, 0.75),
    ]


def test_audit_trail_records_votes_reasons_evidence_and_timestamps(spark, tmp_path):
    folder = write_inputs(
        tmp_path / "in", review_cases=[case(10, 1, (0, 4, 0), kyc_status="Pending")]
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)
    verdicts.case_decisions(spark, folder, tmp_path / "out")
    verdicts.case_vote_audit(spark, folder, tmp_path / "out")
    outputs = Outputs(spark, tmp_path / "out")
    decision = outputs.read("case_decisions").first()
    last_vote = outputs.read("case_vote_audit").where("vote_no = 4").first()
    assert decision.agent_consensus == {APPROVE: 2, REVIEW: 1, REJECT: 1}
    assert decision.reasoning == [
        "validator_1: All required fields present",
        "analyzer_1: Combined risk score: 5.50",
        "compliance_1: KYC status not verified: Pending",
        "investigator_1: Multiple failed transactions: 4",
    ]
    assert (
        last_vote.evidence["failed_tx_last_30_days"],
        last_vote.evidence["anomalies_count"],
    ) == ("4", "1")
    assert (
        started_at
        <= decision.decided_at
        <= last_vote.decided_at
        <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_client_decisions_match_equivalent_case_decisions(spark, awkward_bank):
    decisions_df = verdicts.client_decisions(spark, awkward_bank)
    connection = create_database(awkward_bank)
    connection.register("decided", decisions_df.toArrow())
    connection.execute(f"""
        CREATE OR REPLACE VIEW review_cases AS
        SELECT client_id AS case_id, client_id, c.name, c.country, c.kyc_status, email, ml_risk_score,
               total_risk_score AS risk_score_from_business_rules, large_tx_last_7_days,
               high_risk_cross_border_count AS cross_border_to_high_risk,
               failed_transaction_count AS failed_tx_last_30_days
        FROM ({build_statement("enriched_clients")}) c
        JOIN ({build_statement("client_rule_summary")}) USING (client_id)
        JOIN decided USING (client_id)""")
    expected_sql = f"""
        SELECT {", ".join(decisions_df.columns)}
        FROM ({build_statement("case_decisions")}) JOIN review_cases USING (case_id, client_id)"""
    assert_same_rows(decisions_df.collect(), connection.sql(expected_sql).fetchall())
    assert decisions_df.count() == len(connection.sql("FROM kyc_clients"))


def test_settings_configure_extra_reviewer_and_escalation_threshold(spark, tmp_path):
    auditor_vote = Vote(
        "auditor_1",
        F.when(F.col("ml_risk_score") > 90, ESCALATE),
        F.lit(0.6),
        F.lit("Top score"),
        {},
    )
    folder = write_inputs(
        tmp_path, review_cases=[case(100, 50, opened_at=datetime(2025, 1, 1))]
    )
    votes = verdicts.case_vote_audit(
        spark, folder, settings=Settings(extra_reviewers=(auditor_vote,))
    ).collect()
    assert max(votes) == (1, 5, "auditor_1", ESCALATE, 0.6, "Top score")
    for threshold, expected_decision in ((2, ESCALATE), (3, APPROVE)):
        settings = Settings(
            extra_reviewers=(auditor_vote,), votes_to_escalate=threshold
        )
        assert (
            verdicts.case_decisions(spark, folder, settings=settings)
            .first()
            .final_decision
            == expected_decision
        )
