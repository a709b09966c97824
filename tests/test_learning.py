"""Tests for models trained on investigation outcomes: convergence, holdout accuracy and data leakage."""

import random
from datetime import date, datetime

import numpy as np
import pytest

from riskloom.models import supervised, triage
from riskloom.operators.enrichment import rate_destinations
from riskloom.plans import calibration, learning
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import (
    CLIENTS,
    COUNTRY_RATINGS,
    DOCUMENTS,
    INVESTIGATIONS,
    TRANSACTIONS,
)
from riskloom.statements import build_statement
from tests.support import (
    RATINGS,
    collect_by_key,
    client,
    create_database,
    create_typed_df,
    create_df,
    transaction,
    make_transfer,
    write_inputs,
)


def area_under_roc(rows):
    positive_scores = np.array(
        [row.probability for row in rows if row.confirmed is True]
    )
    negative_scores = np.array(
        [row.probability for row in rows if row.confirmed is False]
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize("is_awkward", [False, True])
def test_learned_rule_weights_converge_to_zero_gradient(
    spark, samples, awkward_bank, is_awkward
):
    input_dir = awkward_bank if is_awkward else samples / "sf0.01"
    terms = calibration.rule_weight_calibration(spark, input_dir).collect()
    training_query = f"""
        SELECT list(fires ORDER BY rule_no) || [true], positive
        FROM ({build_statement("client_rule_hits")})
        JOIN (SELECT client_id, bool_or(confirmed) AS positive FROM investigation_outcomes GROUP BY ALL)
        USING (client_id)
        WHERE positive IS NOT NULL
        GROUP BY client_id, positive"""
    features, labels = (
        np.array(column, dtype=float)
        for column in zip(*create_database(input_dir).sql(training_query).fetchall())
    )
    weights = np.array([term.learned_weight for term in terms])
    gradient = features.T @ (
        1 / (1 + np.exp(-features @ weights)) - labels
    ) + np.append(weights[:-1], 0)
    assert np.abs(gradient).max() < 1e-6
    assert [term.examples_fired for term in terms] == features.sum(axis=0).tolist()
    assert (terms[0][:2], terms[-1][:2]) == (
        ("Unverified KYC", 0.7),
        ("intercept", None),
    )


def test_learned_weights_are_null_for_single_class_labels(spark, tmp_path):
    outcomes = [
        {"investigation_id": 1, "client_id": 1, "confirmed": True},
        {"investigation_id": 2, "client_id": 2},
    ]
    clients = [client(1, kyc_status=None), client(2)]
    input_dir = write_inputs(
        tmp_path, kyc_clients=clients, investigation_outcomes=outcomes
    )
    terms = calibration.rule_weight_calibration(spark, input_dir).collect()
    assert [(term.examples_fired, term.learned_weight) for term in terms] == [
        (1, None),
        *[(0, None)] * 5,
        (1, None),
    ]


def test_auc_counts_ties_as_half(spark):
    rows = [(0.1, False), (0.4, False), (0.4, True), (0.9, True), (0.9, None)]
    metrics = supervised.quality(
        create_df(spark, rows, "probability double, confirmed boolean")
    ).first()
    assert metrics == pytest.approx((4, 0.5, 0.45, 0.135, 0.875))


def test_triage_ranks_holdout_investigations_and_is_calibrated(
    spark, samples, tmp_path
):
    input_dir = samples / "sf0.1"
    predictions = collect_by_key(
        learning.alert_triage_model(spark, input_dir, tmp_path), "investigation_id"
    )
    holdout_rows = (
        create_database(input_dir)
        .sql("FROM investigation_outcomes WHERE closed_on > DATE '2025-03-31'")
        .fetchall()
    )
    assert {key: row[1:3] for key, row in predictions.items()} == {
        row[0]: (row[1], row[3]) for row in holdout_rows
    }
    metrics = Outputs(spark, tmp_path).read("models/alert_triage_quality").first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(predictions.values()))
    assert (
        metrics.area_under_roc > 0.66
        and abs(metrics.mean_probability - metrics.confirmed_share) < 0.05
    )


def test_triage_features_use_only_data_before_closing_date(spark):
    def build_features(transactions, documents):
        ratings_df = create_typed_df(spark, COUNTRY_RATINGS, RATINGS)
        return triage.investigation_inputs(
            create_typed_df(
                spark,
                INVESTIGATIONS,
                [
                    {
                        "investigation_id": 1,
                        "client_id": 1,
                        "closed_on": date(2025, 3, 2),
                    }
                ],
            ),
            create_typed_df(spark, CLIENTS, [client(1)]),
            create_typed_df(spark, DOCUMENTS, documents),
            rate_destinations(
                create_typed_df(spark, TRANSACTIONS, transactions), ratings_df
            ),
            ratings_df,
        ).first()

    def make_failed_documents(upload_date):
        return [
            {
                "document_id": 1,
                "client_id": 1,
                "verification_status": "Failed",
                "upload_date": upload_date,
            }
        ]

    baseline = build_features([], [])
    assert (
        build_features(
            [transaction(1, posted_at=datetime(2025, 3, 2))],
            make_failed_documents("2025-03-02"),
        )
        == baseline
    )
    assert (
        build_features([transaction(1, posted_at=datetime(2025, 3, 1, 23, 59))], [])
        != baseline
    )
    assert build_features([], make_failed_documents("2025-03-01")) != baseline


def test_holdout_labels_do_not_leak_into_triage_predictions(spark, tmp_path):
    def predict_probabilities(holdout_label):
        train_rows = [(n, date(2025, 3, 31), n % 3 == 0) for n in range(30)]
        holdout_rows = [(n, date(2025, 4, 1), holdout_label) for n in (0, 1, 99)]
        outcomes = [
            dict(zip(INVESTIGATIONS.columns, (i, *row)))
            for i, row in enumerate(train_rows + holdout_rows)
        ]
        clients = [
            client(n, kyc_status="Verified" if n % 3 else "Pending") for n in range(30)
        ]
        input_dir = write_inputs(
            tmp_path / str(holdout_label),
            kyc_clients=clients,
            investigation_outcomes=outcomes,
        )
        return dict(
            learning.alert_triage_model(spark, input_dir)
            .select("client_id", "probability")
            .collect()
        )

    predictions = predict_probabilities(True)
    assert (
        predictions == predict_probabilities(False)
        and predictions[1] < 0.5 < predictions[0]
        and 0 <= predictions[99] <= 1
    )


def test_triage_predicts_constant_probability_for_single_class_labels(spark, tmp_path):
    rows = [
        (1, 1, date(2025, 1, 1), False),
        (2, 2, date(2025, 1, 1), False),
        (3, 1, date(2025, 6, 1), None),
    ]
    input_dir = write_inputs(
        tmp_path,
        investigation_outcomes=[dict(zip(INVESTIGATIONS.columns, row)) for row in rows],
    )
    assert learning.alert_triage_model(spark, input_dir).collect() == [
        (3, 1, None, 0.25)
    ]


@pytest.mark.parametrize(
    "job",
    [learning.transfer_graph_neural_scores, learning.network_participation_scores],
)
def test_gnn_scores_all_clients_and_outperforms_chance(spark, samples, job):
    scores = collect_by_key(job(spark, samples / "sf0.1"), "client_id")
    assert len(scores) == len(
        create_database(samples / "sf0.1").sql("FROM kyc_clients")
    )
    assert (
        area_under_roc([row for row in scores.values() if not row.in_training]) > 0.65
    )


def test_gnn_learns_from_graph_structure(spark, tmp_path):
    """Positive clients differ from negative ones only in receiving funds from an unverified client two hops away."""
    rng = random.Random(0)
    clients = []
    transactions = []
    outcomes = []
    for source in range(0, 900, 3):
        is_positive = rng.random() < 0.4
        clients.append(
            client(source, kyc_status="Pending" if is_positive else "Verified")
        )
        clients += [client(source + 1), client(source + 2)]
        transactions += [
            make_transfer(source, source, source + 1),
            make_transfer(source + 1, source + 1, source + 2),
        ]
        outcomes.append(
            {
                "investigation_id": source,
                "client_id": source + 2,
                "confirmed": is_positive,
            }
        )
    input_dir = write_inputs(
        tmp_path,
        kyc_clients=clients,
        kyc_transactions=transactions,
        investigation_outcomes=outcomes,
    )
    scores = collect_by_key(
        learning.transfer_graph_neural_scores(spark, input_dir), "client_id"
    )
    assert [scores[client_id][1:3] for client_id in range(3)] == [
        (0, 1),
        (1, 1),
        (1, 0),
    ]
    assert (
        area_under_roc([row for row in scores.values() if not row.in_training]) > 0.99
    )
