"""Tests for physical plan properties that matter at scale: shuffles, scans and Python execution."""

import re

import pytest

from riskloom.jobs import JOBS
from riskloom.models import anomaly
from riskloom.operators import activity
from riskloom.plans import views
from riskloom.settings import DEFAULTS
from riskloom.sources.inputs import Inputs
from tests.support import session_options


@pytest.fixture
def inputs(spark, samples):
    """Yield the largest sample with automatic broadcast joins disabled, so only tiny tables can be broadcast."""
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Inputs(spark, samples / "sf0.1")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        with session_options(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_transactions_are_scored_without_shuffle_or_python_udfs(inputs, plan_of):
    scored_df = views.build_scored_transactions(inputs, DEFAULTS)
    model = anomaly.AnomalyModel.fit(
        anomaly.build_transaction_population(scored_df), DEFAULTS.transaction_forest
    )
    plan = plan_of(anomaly.score_transactions(scored_df, model))
    assert (
        plan.count("BroadcastHashJoin") == 2
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_client_activity_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    inputs, plan_of
):
    plan = plan_of(
        activity.client_activity(views.load_rated_transactions(inputs), DEFAULTS.as_of)
    )
    assert plan.count("kyc_transactions") == plan.count("hashpartitioning") == 1
    assert "partial_count" in plan and "payment_reference" not in plan


def test_enrichment_uses_a_single_salted_sort_merge_join(inputs, plan_of):
    plan = plan_of(views.enriched_transactions(inputs, DEFAULTS))
    assert (
        len(re.findall(r"SortMergeJoin \[client_id#\d+L, salt#", plan))
        == plan.count("SortMergeJoin")
        == 1
    )
    assert "payment_reference" not in plan


def test_filters_are_pushed_down_and_strings_are_parsed_once(inputs, plan_of):
    plan = plan_of(activity.filter_transfers(views.load_rated_transactions(inputs)))
    assert (
        "EqualTo(status,Completed)" in plan
        and "EqualTo(transaction_type,Transfer)" in plan
    )
    assert (
        plan.count("RLIKE(transaction_amount")
        == plan.count("RLIKE(transaction_date")
        == 1
    )


@pytest.mark.parametrize("name", ["review_queue", "below_the_line_sample"])
def test_window_group_limit_is_applied_before_shuffle(inputs, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(JOBS[name](inputs.spark, inputs.folder))
    )
