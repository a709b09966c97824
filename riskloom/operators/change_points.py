"""Detect change points in each client's transaction rate using optimal partitioning.

See Jackson et al., "An algorithm for optimal partitioning of data on an interval" (2005). A segment of
``d`` days with ``n`` transactions costs a fixed penalty minus ``n * ln(n / d)``, its Poisson log-likelihood.
Transactions are pre-aggregated by day, so the busiest client costs no more than any client that is active daily.
"""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.activity import filter_dated, deduplicate_transactions

# Segmentations whose costs differ by at most this much are treated as tied.
_TIE_TOLERANCE = 1e-6
_CLIENT_BATCH_SIZE = 256

_PERIODS_SCHEMA = "client_id bigint, start bigint, stop bigint, transaction_count bigint, previous_rate double"


def _edges(days: np.ndarray, counts: np.ndarray, horizon: int) -> np.ndarray:
    """Return the candidate segment boundaries and the cumulative transaction count before each.

    Cost is strictly concave in a boundary's position within a run of inactive days, so only the endpoints qualify.
    """
    edges = np.unique(np.concatenate([days, days + 1, [horizon]]))
    return np.array(
        [edges, np.append(0, np.cumsum(counts))[np.searchsorted(days, edges)]]
    )


def _optimal_segmentation(
    edges: np.ndarray, totals: np.ndarray, end_indices: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a mask over ``edges`` marking the boundaries of each row's optimal segmentation up to its end index.

    Ties are broken by the earliest start of the last segment, then of the segment before it, and so on.
    """
    rows = np.arange(len(edges))
    min_costs = np.zeros(edges.shape)

    def compute_costs(stops: np.ndarray | int, width: int) -> np.ndarray:
        """Return the minimum cost up to each row's stop, starting the last segment at each of the first ``width`` edges."""
        days, count = (
            values[rows, stops, None] - values[:, :width] for values in (edges, totals)
        )
        segment_cost = penalty - count * np.log(
            np.maximum(count, 1) / np.maximum(days, 1)
        )
        return np.where(days > 0, min_costs[:, :width] + segment_cost, np.inf)

    for stop in range(1, edges.shape[1]):
        min_costs[:, stop] = compute_costs(stop, stop).min(axis=1)
    is_boundary = np.arange(edges.shape[1]) == end_indices[:, None]
    slack = np.full(len(edges), _TIE_TOLERANCE)
    while end_indices.any():
        excess = (
            compute_costs(end_indices, end_indices.max())
            - min_costs[rows, end_indices, None]
        )
        end_indices = np.argmax(excess <= slack[:, None], axis=1)
        is_boundary[rows, end_indices], slack = True, np.maximum(
            slack - excess[rows, end_indices], 0
        )
    return is_boundary


def _segment_batch(
    batch: pa.RecordBatch, horizon: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield the segments for a batch of clients, processing those with similar active-day counts together."""
    sizes = batch["days"].value_lengths().to_numpy()
    days, counts = (
        np.split(field.to_numpy(), np.cumsum(sizes))
        for field in batch["days"].flatten().flatten()
    )
    order = np.argsort(sizes)
    for clients in (
        order[offset : offset + _CLIENT_BATCH_SIZE]
        for offset in range(0, len(order), _CLIENT_BATCH_SIZE)
    ):
        client_edges = [
            _edges(days[client], counts[client], horizon) for client in clients
        ]
        end_indices = np.array([pair.shape[1] - 1 for pair in client_edges])
        edges, totals = np.stack(
            [
                pair.take(np.arange(end_indices.max() + 1), axis=1, mode="clip")
                for pair in client_edges
            ],
            axis=1,
        )
        rows, boundaries = np.nonzero(
            _optimal_segmentation(edges, totals, end_indices, penalty)
        )
        start_indices = np.flatnonzero(rows[1:] == rows[:-1])
        starts, stops = edges[rows, boundaries][[start_indices, start_indices + 1]]
        segment_counts = np.diff(totals[rows, boundaries])[start_indices]
        previous_rates = pa.array(
            np.roll(segment_counts / (stops - starts), 1),
            mask=boundaries[start_indices] == 0,
        )
        columns = [
            batch["client_id"].take(clients[rows[start_indices]]),
            starts,
            stops,
            segment_counts,
            previous_rates,
        ]
        yield pa.record_batch(
            columns,
            ["client_id", "start", "stop", "transaction_count", "previous_rate"],
        )


def rate_periods(
    transactions: DataFrame, as_of: date, lookback_days: int = 365, penalty: float = 6.0
) -> DataFrame:
    """Segment each client's history, from its first transaction to ``as_of``, into constant-rate periods.

    Args:
        lookback_days: Length of the window ending on ``as_of``. Its transactions are deduplicated and counted
            regardless of status.
        penalty: Log-likelihood gain required to add a segment. Higher values yield fewer change points.
    """
    origin = F.lit(as_of - timedelta(lookback_days - 1))
    deduplicated = deduplicate_transactions(
        filter_dated(transactions),
        "client_id",
        F.datediff("transaction_date", origin).alias("day"),
    )
    daily = (
        deduplicated.where(F.col("day").between(0, lookback_days - 1))
        .groupBy("client_id", "day")
        .count()
    )
    client_series = daily.groupBy("client_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "count"))).alias("days")
    )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _segment_batch(batch, lookback_days, penalty)

    return client_series.mapInArrow(segment_partition, _PERIODS_SCHEMA).select(
        "client_id",
        F.date_add(origin, F.col("start").cast("int")).alias("start_date"),
        F.date_add(origin, F.col("stop").cast("int") - 1).alias("end_date"),
        "transaction_count",
        (F.col("transaction_count") / (F.col("stop") - F.col("start"))).alias(
            "daily_rate"
        ),
        "previous_rate",
    )
