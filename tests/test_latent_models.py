"""Tests for peer group clustering, agent reliability estimation and scorer validation."""

import random

import numpy as np
import pytest

from riskloom.models.peers import FEATURES, PeerModel
from riskloom.models.reliability import PanelModel
from riskloom.models.validation import ranking_quality
from riskloom.plans import anomalies, calibration, verdicts
from riskloom.session import run_concurrently
from riskloom.statements import build_statement
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_database,
    create_df,
    transaction,
    write_inputs,
)

PEER_SCHEMA = ", ".join(["client_id bigint", *(f"{name} double" for name in FEATURES)])


def test_peer_model_recovers_clusters_across_partitioning_and_save_load(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    true_clusters = np.repeat([0, 1, 2], [500, 300, 100])
    points = (
        6 * np.eye(4)[true_clusters]
        + rng.normal(size=(900, 4)) * np.array([0.3, 1.0, 0.6])[true_clusters, None]
    )
    points[0, 3] += 2
    features_df = create_df(
        spark,
        [(client_id, *point) for client_id, point in enumerate(points.tolist())],
        PEER_SCHEMA,
    )
    model, repartitioned_model = run_concurrently(
        spark,
        *(
            lambda n=n: PeerModel.fit(features_df.repartition(n), groups=3)
            for n in (1, 3)
        ),
    )
    repartitioned_model.save(spark, str(tmp_path))
    assignments = sorted(model.place(features_df).collect())
    assert_same_rows(
        PeerModel.load(spark, str(tmp_path)).place(features_df).collect(), assignments
    )
    assert [row.peer_group for row in assignments] == np.array([0, 500, 800])[
        true_clusters
    ].tolist()
    assert assignments[0].unusual and sum(row.unusual for row in assignments) < 30


def test_sample_peer_groups_fit_better_than_a_single_gaussian(spark, samples):
    actual_pdf = anomalies.client_peer_groups(spark, samples / "sf0.01").toPandas()
    expected_features = create_database(samples / "sf0.01").sql(f"""
        SELECT client_id, ln(count(*)), avg(ln(transaction_amount)),
               avg(coalesce(origin_country <> destination_country, true)::INT),
               avg(coalesce(transaction_type IN ('Deposit', 'Withdrawal'), false)::INT)
        FROM ({build_statement("settled_transactions")}) GROUP BY 1""")
    assert_same_rows(
        actual_pdf[["client_id", *FEATURES]].itertuples(index=False),
        expected_features.fetchall(),
    )
    points = actual_pdf[list(FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def evaluate_gaussian(mask):
        covariance = np.cov(points[mask].T, bias=True) + 0.01 * np.eye(4)
        centered = points - points[mask].mean(axis=0)
        squared_distances = np.sum(
            centered * np.linalg.solve(covariance, centered.T).T, axis=1
        )
        return np.sqrt(squared_distances) * mask, mask.mean() * np.exp(
            -squared_distances / 2
        ) / np.sqrt(np.linalg.det(covariance))

    groups = actual_pdf.peer_group.to_numpy()
    distances, densities = np.sum(
        [evaluate_gaussian(groups == group_id) for group_id in set(groups)], axis=0
    )
    assert (
        np.log(densities).mean()
        > np.log(evaluate_gaussian(np.ones(len(points), bool))[1]).mean() + 0.45
    )
    assert (
        np.allclose(actual_pdf.peer_distance, distances)
        and (actual_pdf.unusual == (distances > 3.5)).all()
    )
    members = actual_pdf.groupby("peer_group").client_id
    assert (groups == members.transform("min")).all() and (
        actual_pdf.group_size == members.transform("size")
    ).all()


def test_clients_with_identical_features_form_one_group(spark, tmp_path):
    transactions = [
        transaction(i, client_id=7 + i % 3, transaction_amount="0.1") for i in range(9)
    ]
    actual = anomalies.client_peer_groups(
        spark, write_inputs(tmp_path, kyc_transactions=transactions)
    ).collect()
    assert [row[-4:] for row in actual] == [(7, 3, 0.0, False)] * 3


@pytest.mark.parametrize("known", [0, 2_000])
def test_panel_model_recovers_error_rates_and_outperforms_majority_vote(spark, known):
    rng = random.Random(0)
    rates = {
        "keen": (0.97, 0.03),
        "fair": (0.8, 0.15),
        "lax": (0.5, 0.1),
        "shy": (0.7, 0.3),
        "noisy": (0.6, 0.55),
    }

    def simulate_vote(agent, label):
        return {
            "agent": agent,
            "decision": (
                "REVIEW" if rng.random() < rates[agent][not label] else "APPROVE"
            ),
        }

    labels = [rng.random() < 0.3 for _ in range(20_000)]
    cases = [
        [simulate_vote(agent, label) for agent in rates if rng.random() < 0.9]
        for label in labels
    ]
    rows = [
        (case_id, labels[case_id] if case_id < known else None, "REVIEW", votes)
        for case_id, votes in enumerate(cases)
    ]
    votes_schema = "votes array<struct<agent: string, decision: string>>"
    decisions_df = create_df(
        spark,
        rows,
        f"case_id bigint, confirmed boolean, final_decision string, {votes_schema}",
    )
    model = PanelModel.fit(decisions_df, list(rates))
    estimated_rates = {
        row.agent: (row.detection_rate, row.false_alarm_rate)
        for row in model.describe(spark).collect()
    }
    assert estimated_rates == {
        agent: pytest.approx(agent_rates, abs=0.02)
        for agent, agent_rates in rates.items()
    }
    weighted_predictions = [
        row.misconduct_probability >= 0.5
        for row in sorted(model.weigh(decisions_df).collect())
    ]
    majority_predictions = [
        2 * sum(vote["decision"] == "REVIEW" for vote in votes) > len(votes)
        for votes in cases
    ]
    assert (
        np.not_equal(weighted_predictions, labels).mean()
        < 0.6 * np.not_equal(majority_predictions, labels).mean()
    )


def test_sample_vote_counts_and_verdicts_are_consistent_with_audit(spark, samples):
    sql = create_database(samples / "sf0.01").sql
    audit_query = f"SELECT agent, count(*), count_if(decision <> 'APPROVE') FROM ({build_statement('case_vote_audit')}) GROUP BY 1"
    reliability_rows = verdicts.reviewer_reliability(
        spark, samples / "sf0.01"
    ).collect()
    assert_same_rows([row[:3] for row in reliability_rows], sql(audit_query).fetchall())
    weighted_verdicts = verdicts.reliability_weighted_verdicts(
        spark, samples / "sf0.01"
    ).collect()
    expected_decisions = sql(
        f"SELECT case_id, final_decision FROM ({build_statement('case_decisions')})"
    ).fetchall()
    assert_same_rows([row[:2] for row in weighted_verdicts], expected_decisions)
    assert all(
        new == old
        for _, old, _, new in weighted_verdicts
        if {new, old} & {"REJECT", "ESCALATE"}
    )
    approve_probs, review_probs = (
        [row[2] for row in weighted_verdicts if row[3] == verdict]
        for verdict in ("APPROVE", "REVIEW")
    )
    assert max(approve_probs) < min(review_probs)


def pairwise_ranking_metrics(scores, is_positive):
    positive_scores = scores[is_positive, None]
    negative_scores = scores[~is_positive]
    precisions = [is_positive[scores >= score].mean() for score in scores[is_positive]]
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
    ), float(np.mean(precisions))


def test_validation_metrics_match_recomputation_from_stored_scores(
    spark, samples, tmp_path
):
    actual, ensemble_rows = run_concurrently(
        spark,
        lambda: calibration.model_validation_run(
            spark, samples / "sf0.01", tmp_path
        ).collect(),
        lambda: anomalies.client_anomaly_ensemble(spark, samples / "sf0.01")
        .drop("ensemble_flag")
        .collect(),
    )
    stored_df = spark.read.parquet(str(tmp_path / "validation_scores"))
    assert_same_rows(stored_df.drop("rules", "positive").collect(), ensemble_rows)
    summary = (
        create_database(samples / "sf0.01")
        .sql(build_statement("client_rule_summary"))
        .select("client_id, total_risk_score")
    )
    assert_same_rows(
        stored_df.select("client_id", "rules").collect(), summary.fetchall()
    )
    labelled_pdf = stored_df.dropna().toPandas()
    is_positive = labelled_pdf.positive.to_numpy(bool)
    scorers = ["rules", "forest", "local_outlier", "one_class", "ensemble"]
    expected = {
        name: pairwise_ranking_metrics(
            labelled_pdf[name].round(9).to_numpy(), is_positive
        )
        for name in scorers
    }
    counts = len(is_positive), int(is_positive.sum())
    assert_same_rows(
        actual,
        [
            (name, *counts, *metrics, metrics[0] - expected["forest"][0])
            for name, metrics in expected.items()
        ],
    )


def test_near_equal_scores_tie_and_single_class_metrics_are_null(spark):
    rows = [(0.1 + 0.2, True), (0.3, False), (0.9, True), (-1.0, False), (5.0, None)]
    scores_df = create_df(spark, rows, "own double, positive boolean")
    assert_same_rows(
        ranking_quality(scores_df, ["own"]).collect(),
        [("own", 4, 2, 3.5 / 4, (1 + 2 / 3) / 2)],
    )
    assert collect_by_key(
        ranking_quality(scores_df.where("positive"), ["own"]), "scorer"
    )["own"][1:] == (2, 2, None, None)
