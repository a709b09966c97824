"""Tests for anomaly model invariants, agreement with single-machine reference implementations, and persistence."""

import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.models import anomaly, explanations
from riskloom.models.anomaly import AnomalyModel
from riskloom.models.features import CLIENT_FEATURES, TRANSACTION_FEATURES, Population
from riskloom.models.forest import NODE_COLUMNS, Forest, expected_depth
from riskloom.models.neighbours import local_outlier_factors
from riskloom.models.one_class import OneClassModel
from riskloom.models.store import ModelError
from riskloom.plans import anomalies, calibration, views
from riskloom.settings import DEFAULTS
from riskloom.sources import files
from riskloom.sources.files import MissingDataError
from riskloom.sources.inputs import Inputs
from tests.support import (
    assert_matches_statement,
    client,
    create_database,
    session_options,
    create_df,
    write_inputs,
)

FEATURES = list(CLIENT_FEATURES)


class FittedForest:
    """Client features, fitted isolation forest and scores for one input directory."""

    def __init__(self, spark, input_dir):
        self.folder = input_dir
        self.clients = views.build_client_features(Inputs(spark, input_dir))
        self.population = Population(self.clients, CLIENT_FEATURES)
        self.model = AnomalyModel.fit(self.population, DEFAULTS.client_forest)
        self.scored = to_pandas_by_client(
            anomaly.score_clients(self.clients, self.model).fillna(0, FEATURES)
        )


@pytest.fixture(scope="module")
def sample(spark, samples):
    """Fit a forest on enough clients for statistical comparisons."""
    return FittedForest(spark, samples / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, awkward_bank):
    """Fit a forest on a few edge-case clients for testing exact invariants."""
    return FittedForest(spark, awkward_bank)


def to_pandas_by_client(df):
    return df.toArrow().to_pandas().set_index("client_id").sort_index(kind="stable")


def reference_isolation_scores(points, num_trees=300):
    """Compute raw scores with a simple recursive isolation forest on standardized points."""
    rng = np.random.default_rng(0)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    path_lengths = np.zeros(len(points))

    def split_node(sample, point_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_features):
            path_lengths[point_indices] += depth + expected_depth(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            split_node(
                sample[compare(sample[:, feature], threshold)],
                point_indices[compare(points[point_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        split_node(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
    return -(2 ** (-path_lengths / num_trees / expected_depth(256)))


def test_raw_scores_match_hand_computed_path_lengths():
    nodes = [(0, 1, 0, "x", 5.0, 8), (0, 3, 1, None, np.nan, 1), (0, 2, 1, "y", 0.5, 7)]
    nodes += [(0, 4, 2, None, np.nan, 5), (0, 5, 2, None, np.nan, 2)]
    forest = Forest.from_nodes(["x", "y"], pd.DataFrame(nodes, columns=NODE_COLUMNS))
    avg_depth_5, avg_depth_8 = (
        2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n for n in (5, 8)
    )
    expected = [
        -(2 ** (-path_length / avg_depth_8)) for path_length in (1, 2 + avg_depth_5, 3)
    ]
    assert forest.raw_scores(np.array([[5.1, 0], [5, 0.5], [0, 1]])) == pytest.approx(
        expected, abs=1e-5
    )


def test_scores_match_reference_isolation_forest(sample):
    scored = sample.scored
    raw_scores = reference_isolation_scores(scored[FEATURES].to_numpy(float))
    assert (
        np.abs(
            raw_scores - np.quantile(raw_scores, 0.2) - scored.ml_anomaly_score
        ).max()
        < 0.08
    )
    assert (
        np.corrcoef(pd.Series(raw_scores).rank(), scored.ml_anomaly_score.rank())[0, 1]
        > 0.97
    )


def test_flags_and_risk_scores_are_derived_from_anomaly_score(awkward):
    scored = awkward.scored
    score = scored.ml_anomaly_score
    assert score.quantile(0.2) == pytest.approx(0, abs=1e-12)
    assert (scored.ml_anomaly_flag == np.where(score < 0, -1, 1)).all()
    assert np.allclose(
        scored.ml_risk_score,
        (100 * (score.max() - score) / np.ptp(score)).round(2),
        rtol=1e-9,
    )
    assert scored.groupby(FEATURES).ml_anomaly_score.nunique().max() == 1


def test_risk_band_boundaries(spark):
    scores = create_df(
        spark,
        [(score,) for score in (0.0, 20.0, 20.01, 60.0, 60.01, 100.0, None)],
        "score double",
    )
    bands = [
        row[0] for row in scores.select(anomaly.risk_band(F.col("score"))).collect()
    ]
    assert bands == [*["Low Risk"] * 2, *["Medium Risk"] * 2, *["High Risk"] * 2, None]


def test_exported_trees_are_well_formed_and_independent_of_partitioning(spark, sample):
    with session_options(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        exported_nodes = (
            anomalies.client_forest_nodes(spark, sample.folder).toArrow().to_pandas()
        )
    pd.testing.assert_frame_equal(
        Forest.from_nodes(FEATURES, exported_nodes).nodes, sample.model.forest.nodes
    )
    nodes = {(node.tree_id, node.node_id): node for node in exported_nodes.itertuples()}
    assert [nodes[tree_id, 1].sample_size for tree_id in range(150)] == [256] * 150
    for (tree_id, node_id), node in nodes.items():
        child_sizes = [
            nodes[tree_id, child_id].sample_size
            for child_id in (2 * node_id, 2 * node_id + 1)
            if (tree_id, child_id) in nodes
        ]
        assert node.depth == node_id.bit_length() - 1 <= 8 and node.sample_size > 0
        assert (len(child_sizes), sum(child_sizes)) == (
            (2, node.sample_size) if node.feature else (0, 0)
        )


def test_sampling_is_without_replacement_and_counts_duplicate_rows(spark):
    df = create_df(spark, [(0,)] * 100 + [(value,) for value in range(1, 201)], "x int")
    sampled = Population(df, ["x"]).samples(200, 150, seed=1).toArrow().to_pandas()
    assert set(sampled.groupby("sample_id").size()) == {150}
    assert not sampled[sampled.x > 0].duplicated().any()
    assert (sampled.x == 0).mean() == pytest.approx(1 / 3, abs=0.01)
    assert sampled[sampled.x > 0].x.value_counts().between(70, 130).sum() == 200


@pytest.mark.parametrize("count", [1, 5])
def test_identical_clients_get_zero_anomaly_score_and_null_risk_score(spark, count):
    df = create_df(spark, [(3, None)] * count, "x int, y int")
    model = AnomalyModel.fit(Population(df, ["x", "y"]), DEFAULTS.client_forest)
    assert model.score(df).distinct().collect() == [(3, None, 0.0, 1, None)]
    assert df.select(*model.scaling.z_columns("ab")).first() == (0, 0)


def test_saved_model_round_trips_and_is_validated_on_load(spark, tmp_path, awkward):
    model, scored = awkward.model, awkward.scored
    with pytest.raises(MissingDataError):
        AnomalyModel.load(spark, str(tmp_path), CLIENT_FEATURES)
    nodes = model.save(spark, str(tmp_path)).toArrow()
    loaded = AnomalyModel.load(spark, str(tmp_path), CLIENT_FEATURES)
    assert (loaded.scaling, loaded.calibration) == (model.scaling, model.calibration)
    assert (
        loaded.anomaly_scores(scored[FEATURES].to_numpy(float))
        == scored.ml_anomaly_score
    ).all()
    with pytest.raises(ModelError, match="takes"):
        AnomalyModel.load(spark, str(tmp_path), TRANSACTION_FEATURES)
    files.write_table(
        spark.createDataFrame(nodes).where("tree_id > 0"), f"{tmp_path}/nodes"
    )
    with pytest.raises(ModelError, match="different fits"):
        AnomalyModel.load(spark, str(tmp_path), CLIENT_FEATURES)


def test_new_clients_are_scored_on_training_scale(spark, awkward):
    clients = awkward.clients
    result = to_pandas_by_client(
        anomalies.saved_model_client_scores(spark, awkward.folder)
    )
    training_clients = clients.where("registration_date < DATE '2025-01-01'")
    reference_model = AnomalyModel.fit(
        anomaly.build_client_population(training_clients), DEFAULTS.client_forest
    )
    columns = list(anomaly.CLIENT_SCORE_COLUMNS)
    expected = to_pandas_by_client(
        anomaly.score_clients(training_clients, reference_model)
    )
    pd.testing.assert_frame_equal(
        result[result.in_training][columns], expected[columns]
    )
    assert (
        len(result) == clients.count() > len(expected)
        and result.ml_risk_score.between(0, 100).all()
    )


def test_scores_outside_training_range_are_clipped(sample):
    model = sample.model
    narrow_range_model = replace(
        model, calibration=replace(model.calibration, lowest=-0.5, highest=-0.45)
    )
    assert narrow_range_model.score(sample.clients).agg(
        F.min("ml_risk_score"), F.max("ml_risk_score")
    ).first() == (0, 100)


def test_single_training_client_yields_null_scores(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, kyc_clients=[client(1), client(2, registration_date="2025-01-01")]
    )
    result = anomalies.saved_model_client_scores(spark, input_dir)
    assert sorted(result.collect()) == [
        (1, True, None, None, None, None),
        (2, False, None, None, None, None),
    ]


def test_attributions_match_brute_force_shapley_values(spark, awkward):
    model, scored = awkward.model, awkward.scored
    result = to_pandas_by_client(
        anomalies.client_score_attribution(spark, awkward.folder)
    )
    baseline = scored[FEATURES].quantile(0.5, interpolation="lower").to_numpy(float)
    (baseline_score,) = model.anomaly_scores(baseline[None])
    assert set(result.baseline_score) == {baseline_score}
    totals = result.groupby("client_id").contribution.sum()
    assert np.allclose(
        totals, scored.ml_anomaly_score - baseline_score, rtol=0, atol=1e-12
    )
    assert not result[result.feature_value == result.baseline_value].contribution.any()
    for client_id in random.Random(0).sample(list(scored.index), 3):
        point, shapley_values = scored.loc[client_id, FEATURES].to_numpy(
            float
        ), np.zeros(5)
        for permutation in itertools.permutations(range(5)):
            coalition_points = [
                np.where(np.isin(range(5), permutation[:size]), point, baseline)
                for size in range(6)
            ]
            shapley_values[list(permutation)] += (
                np.diff(model.anomaly_scores(np.array(coalition_points))) / 120
            )
        contributions = result.loc[client_id].set_index("feature").contribution
        assert contributions[FEATURES].tolist() == pytest.approx(
            shapley_values, abs=1e-12
        )


def test_local_surrogates_cover_flagged_clients_and_approximate_forest(spark, sample):
    scored = sample.scored
    result = to_pandas_by_client(
        anomalies.client_local_surrogates(spark, sample.folder)
    )
    by_client = result.assign(term=result.coefficient * result.feature_value).groupby(
        "client_id"
    )
    assert by_client.ml_anomaly_score.first().equals(
        scored.ml_anomaly_score[scored.ml_anomaly_flag == -1]
    )
    assert np.allclose(
        by_client.term.sum() + by_client.intercept.first(),
        by_client.local_score.first(),
    )
    assert result.local_fit.median() > 0.6
    assert (result.local_score - result.ml_anomaly_score).abs().median() < 0.03


def test_local_surrogate_identifies_injected_outlier_feature(spark):
    rng = random.Random(0)
    inliers = [(n, rng.randrange(5), rng.randrange(5), 1) for n in range(300)]
    df = create_df(
        spark,
        [*inliers, (-1, 2, 40, 1), (-2, 40, 2, 1)],
        "id int, x int, y int, constant int",
    )
    population = Population(df, ["x", "y", "constant"])
    model = AnomalyModel.fit(population, DEFAULTS.client_forest)
    result = explanations.fit_local_surrogates(df, "id", population, model, seed=1)
    assert dict(
        result.where("id < 0")
        .groupBy("id")
        .agg(F.min_by("feature", "effect"))
        .collect()
    ) == {-1: "y", -2: "x"}
    assert result.where("feature = 'constant' AND coefficient <> 0").isEmpty()


@pytest.mark.parametrize("cell_size", [5, 60])
def test_outlier_factors_are_independent_of_cell_size(cell_size, sample):
    population = sample.population
    factors = population.spread(
        local_outlier_factors(population, cell_size=cell_size),
        sample.clients,
        "client_id",
    )
    assert_matches_statement(
        factors.drop(*FEATURES), "client_local_outlier_factor", sample.folder
    )


def test_outlier_factors_with_one_or_two_distinct_points(spark):
    def compute_factors(*values):
        return sorted(
            local_outlier_factors(
                Population(create_df(spark, zip(values), "x int"), ["x"])
            ).collect()
        )

    assert compute_factors(4, 4) == [(4, None, 0, None)]
    assert compute_factors(0, 6) == [(0, 2.0, 1, 1.0), (6, 2.0, 1, 1.0)]


def exact_one_class_scores(points, nu=0.2, gamma=0.2):
    """Compute one-class SVM decision values by solving the dual with SMO on the full kernel matrix."""
    kernel = np.exp(-gamma * ((points[:, None] - points) ** 2).sum(axis=2))
    weights = np.full(len(points), 1 / len(points))
    max_weight = 1 / (nu * len(points))
    gradient = kernel @ weights
    while True:
        i = np.where(weights < max_weight - 1e-15, gradient, np.inf).argmin()
        j = np.where(weights > 0, gradient, -np.inf).argmax()
        if gradient[j] - gradient[i] < 1e-6:
            return gradient - gradient[i]
        step = min(
            (gradient[j] - gradient[i]) / (2 - 2 * kernel[i, j]),
            max_weight - weights[i],
            weights[j],
        )
        weights[[i, j]] += [step, -step]
        gradient += step * (kernel[i] - kernel[j])


def test_one_class_model_approximates_exact_svm(spark, tmp_path, sample):
    result = to_pandas_by_client(
        anomalies.client_one_class_scores(spark, sample.folder, tmp_path)
    )
    points = sample.population.scaling.standardize(
        sample.scored[FEATURES].to_numpy(float)
    )
    exact_scores = exact_one_class_scores(points)
    flagged = (result.svm_flag == -1).to_numpy()
    assert (
        flagged == (result.svm_score < 0)
    ).all() and 0.15 < flagged.mean() <= 0.2 <= (result.svm_score <= 0).mean()
    assert (
        np.corrcoef(exact_scores, result.svm_score)[0, 1] > 0.995
        and (flagged == (exact_scores < -1e-6)).mean() > 0.97
    )
    assert (
        np.linalg.norm(points[flagged], axis=1).mean()
        > np.linalg.norm(points[~flagged], axis=1).mean()
    )

    loaded = OneClassModel.load(
        spark, f"{tmp_path}/models/client_one_class", CLIENT_FEATURES
    )
    assert to_pandas_by_client(loaded.score(sample.clients)).svm_score.equals(
        result.svm_score
    )


def test_ensemble_averages_base_model_ranks(spark, awkward):
    input_dir = awkward.folder
    result = to_pandas_by_client(anomalies.client_anomaly_ensemble(spark, input_dir))
    outlier_scores = {
        "forest_rank": -awkward.scored.ml_anomaly_score,
        "lof_rank": to_pandas_by_client(
            anomalies.client_local_outlier_factor(spark, input_dir)
        ).outlier_factor,
        "svm_rank": -to_pandas_by_client(
            anomalies.client_one_class_scores(spark, input_dir)
        ).svm_score,
    }
    ranks = pd.DataFrame(outlier_scores).round(9).rank(method="min") - 1
    pd.testing.assert_frame_equal(result[list(outlier_scores)], ranks / len(ranks))
    assert np.allclose(result.ensemble_score, ranks.mean(axis=1) / len(ranks))
    assert result.ensemble_flag.equals(
        ranks.sum(axis=1) > ranks.sum(axis=1).quantile(0.8)
    )


def test_contamination_sweep_flags_clients_below_each_percentile(spark, awkward):
    input_dir, scored = awkward.folder, awkward.scored
    outcomes_sql = "SELECT client_id, bool_or(confirmed)::INT AS label FROM investigation_outcomes GROUP BY ALL"
    label = (
        create_database(input_dir)
        .sql(outcomes_sql)
        .df()
        .set_index("client_id")
        .label.reindex(scored.index)
        .fillna(-1)
    )
    sweep = sorted(calibration.contamination_calibration(spark, input_dir).collect())
    assert [row.contamination_pct for row in sweep] == list(range(5, 51, 5)) and sweep[
        3
    ].cutoff == 0
    for row in sweep:
        cutoff = scored.ml_anomaly_score.quantile(row.contamination_pct / 100)
        flagged = scored.ml_anomaly_score < cutoff
        masks = (
            flagged,
            label >= 0,
            label == 1,
            flagged & (label == 1),
            flagged & (label == 0),
        )
        counts = [int(mask.sum()) for mask in masks]
        assert row[1:] == (
            pytest.approx(cutoff, abs=1e-12),
            *counts,
            counts[3] / counts[2],
        )
