"""Compare change point detection with an exhaustive search over all segmentations."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from riskloom.operators.change_points import rate_periods
from riskloom.plans.monitoring import behaviour_change_points
from riskloom.sources.schemas import TRANSACTIONS
from riskloom.statements import build_statement
from tests.support import (
    assert_same_rows,
    create_database,
    create_typed_df,
    transaction,
)

AS_OF = date(2025, 6, 30)


def build_segment_rows(client_id, counts, bounds):
    """Yield one row per segment between consecutive bounds, given daily counts ending on ``AS_OF``."""
    previous_rate = None
    first_day = AS_OF - timedelta(len(counts) - 1)
    for start, stop in itertools.pairwise(bounds):
        count = sum(counts[start:stop])
        yield client_id, first_day + timedelta(start), first_day + timedelta(
            stop - 1
        ), count, count / (stop - start), previous_rate
        previous_rate = count / (stop - start)


def brute_force_segmentation(counts, penalty):
    def compute_cost(bounds):
        segments = (
            (sum(counts[start:stop]), stop - start)
            for start, stop in itertools.pairwise(bounds)
        )
        return sum(
            penalty - (count and count * math.log(count / days))
            for count, days in segments
        )

    candidates = (
        splits
        for size in range(len(counts))
        for splits in itertools.combinations(range(1, len(counts)), size)
    )
    costs = {
        (0, *splits, len(counts)): compute_cost((0, *splits, len(counts)))
        for splits in candidates
    }
    min_cost = min(costs.values())
    optimal_bounds = [
        bounds for bounds, cost in costs.items() if cost <= min_cost + 1e-6
    ]
    return min(optimal_bounds, key=lambda bounds: bounds[::-1]), len(optimal_bounds)


@pytest.mark.parametrize("penalty", [1.0, 6.0])
def test_segmentation_is_optimal_and_breaks_ties_by_earliest_last_segment(
    spark, penalty
):
    rng = random.Random(0)
    ids = itertools.count()
    expected = []
    feed = []
    tie_count = 0
    for client_id in range(400):
        counts = [
            rng.randint(1, 3 * int(penalty)),
            *rng.choices([0, 0, 0, 1, 2, 3 * int(penalty)], k=client_id % 5),
        ]
        counts += (
            counts[::-1] if client_id % 2 else rng.choices([0, 0, 4], k=client_id % 4)
        )
        bounds, num_optimal = brute_force_segmentation(counts, penalty)
        expected = [*expected, *build_segment_rows(client_id, counts, bounds)]
        tie_count = tie_count + (num_optimal > 1)
        days = [
            AS_OF - timedelta(days_ago)
            for days_ago, count in enumerate(reversed(counts))
            for _ in range(count)
        ]
        days += [AS_OF + timedelta(1), AS_OF - timedelta(365), "soon"]
        feed += [
            transaction(next(ids), client_id=client_id, transaction_date=str(day))
            for day in days
        ]
    assert_same_rows(
        rate_periods(
            create_typed_df(spark, TRANSACTIONS, feed * 2), AS_OF, penalty=penalty
        ).collect(),
        expected,
    )
    assert len(expected) > 450, tie_count


def test_sample_segments_match_unpruned_dynamic_programming(spark, samples):
    client_histories = create_database(samples / "sf0.001").sql(f"""
        SELECT client_id, list(DATE '2025-06-30' - transaction_date)
        FROM (SELECT DISTINCT * FROM ({build_statement("typed_transactions")}))
        WHERE client_id IS NOT NULL AND transaction_date BETWEEN '2024-07-01' AND '2025-06-30'
        GROUP BY 1""")
    expected = []
    for client_id, day_offsets in client_histories.fetchall():
        counts_by_offset = Counter(day_offsets)
        counts = [
            counts_by_offset[days_ago] for days_ago in range(max(day_offsets), -1, -1)
        ]
        prefix_sums = np.cumsum([0, *counts])
        min_costs = [0.0]
        segmentations = [(0,)]
        for stop in range(1, len(prefix_sums)):
            count = prefix_sums[stop] - prefix_sums[:stop]
            costs = min_costs + (
                6 - count * np.log(np.maximum(count, 1) / (stop - np.arange(stop)))
            )
            min_costs.append(costs.min())
            segmentations.append(
                (*segmentations[np.argmax(costs <= costs.min() + 1e-6)], stop)
            )
        expected += build_segment_rows(client_id, counts, segmentations[-1])
    assert_same_rows(
        behaviour_change_points(spark, samples / "sf0.001").collect(), expected
    )
