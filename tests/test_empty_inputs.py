"""Every job runs successfully on empty input tables."""

import pytest

from riskloom.jobs import JOBS
from tests.support import run_selected_jobs, write_inputs

# Reports that return a fixed number of rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "risk_scoring_run": 9,
    "anomaly_score_ranges": 2,
    "data_quality_report": 25,
    "rule_overlap": 61,
    "rule_backtest": 7,
    "rule_weight_calibration": 7,
    "amount_threshold_sweep": 46,
    "contamination_calibration": 10,
    "country_rerating_impact": 3,
    "model_validation_run": 5,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_inputs(tmp_path_factory.mktemp("empty_bank"))
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(empty_results, name):
    assert len(empty_results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
