"""Exact nearest neighbours and the local outlier factor (Breunig, Kriegel, Ng and Sander, 2000).

Points are partitioned into Voronoi cells around random pivots. The distance to a point's k-th neighbour
in its home cell bounds its search radius, and only cells within that radius are searched. Each cell
is processed as a separate group, which avoids an all-pairs comparison.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.models.features import Population
from riskloom.session import get_expensive_stage_partitions
from riskloom.sources.scratch import materialize

# Distances within this factor of each other are ties.
_TIE_TOLERANCE_FACTOR = 1 + 1e-9

_MAX_PIVOTS = 20_000
_DISTANCES_PER_BATCH = 2_000_000


def _pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    squared_distances = np.zeros((len(points), len(other_points)))
    for axis in range(points.shape[1]):
        squared_distances += (
            np.subtract.outer(points[:, axis], other_points[:, axis]) ** 2
        )
    return np.sqrt(squared_distances)


def _slices(row_count: int, width: int) -> list[slice]:
    """Split ``row_count`` rows into batches whose distances to ``width`` points fit in memory."""
    batch_size = max(1, _DISTANCES_PER_BATCH // width)
    return [
        slice(start, start + batch_size) for start in range(0, row_count, batch_size)
    ]


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def _stack_coordinates(points: pd.DataFrame) -> np.ndarray:
    return np.stack(points["place"])


def _find_candidate_cells(
    members: pd.DataFrame, pivots: np.ndarray, k: int
) -> pd.DataFrame:
    """Return one row per cell member and ``cell`` that may contain its neighbours, with its search ``radius``."""
    home_cell = members["home"].iat[0]
    coords = _stack_coordinates(members)
    inter_pivot_distances = _pairwise_distances(pivots[[home_cell]], pivots)
    candidates = []
    for rows in _slices(len(coords), max(len(coords), len(pivots))):
        radius = (
            _kth_smallest(_pairwise_distances(coords[rows], coords), k + 1)
            * _TIE_TOLERANCE_FACTOR
        )
        pivot_distances = _pairwise_distances(coords[rows], pivots)
        # The hyperplane halfway between a cell's pivot and the home pivot gives a lower bound on the distance to that cell.
        plane_distances = (
            pivot_distances**2 / _TIE_TOLERANCE_FACTOR
            - pivot_distances[:, [home_cell]] ** 2
        ) / np.maximum(2 * inter_pivot_distances, 1e-300)
        query_idx, cell = np.nonzero(plane_distances <= radius[:, None])
        candidates.append(
            members[rows].iloc[query_idx].assign(cell=cell, radius=radius[query_idx])
        )
    return pd.concat(candidates)


def _search_cell(queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each query point's ``k`` nearest cell members within its search radius, including ties."""
    members = queries[queries["home"] == queries["cell"]]
    member_ids = members["vector_id"].to_numpy()
    coords = _stack_coordinates(members)
    results = []
    for rows in _slices(len(queries), len(members)):
        query_ids = queries["vector_id"].to_numpy()[rows]
        is_not_self = query_ids[:, None] != member_ids
        distances = np.where(
            is_not_self,
            _pairwise_distances(_stack_coordinates(queries[rows]), coords),
            np.inf,
        )
        max_distance = np.minimum(
            queries["radius"].to_numpy()[rows],
            _kth_smallest(distances, k) * _TIE_TOLERANCE_FACTOR,
        )
        query_idx, member_idx = np.nonzero(
            is_not_self & (distances <= max_distance[:, None])
        )
        pairs = {
            "vector_id": query_ids[query_idx],
            "neighbour_id": member_ids[member_idx],
            "distance": distances[query_idx, member_idx],
        }
        results.append(pd.DataFrame(pairs))
    return pd.concat(results)


def nearest_neighbours(
    points: DataFrame, point_count: int, k: int, cell_size: int = 512
) -> DataFrame:
    """Return each point's ``k_distance`` and every ``neighbour_id`` within it with its ``distance``, including ties.

    Args:
        points: Distinct points, each with a ``vector_id`` and its coordinates in ``place``.
        point_count: Number of points. Must be greater than ``k``.
    """
    pivot_sample = points.orderBy(F.xxhash64("place")).limit(
        min(_MAX_PIVOTS, math.ceil(point_count / cell_size))
    )
    pivots = np.array([pivot.place for pivot in pivot_sample.collect()])

    def find_nearest_pivot(batch: pd.Series) -> pd.Series:
        coords = np.stack(batch)
        assignments = [
            _pairwise_distances(coords[rows], pivots).argmin(axis=1)
            for rows in _slices(len(coords), len(pivots))
        ]
        return pd.Series(np.concatenate(assignments))

    def find_candidate_cells(members: pd.DataFrame) -> pd.DataFrame:
        return _find_candidate_cells(members, pivots, k)

    def search_cell(queries: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(queries, k)

    num_partitions = get_expensive_stage_partitions(points.sparkSession)
    candidates = (
        points.withColumn("home", F.pandas_udf(find_nearest_pivot, "int")("place"))
        .repartition(num_partitions, "home")
        .groupBy("home")
        .applyInPandas(
            find_candidate_cells,
            "vector_id bigint, place array<double>, home int, cell int, radius double",
        )
        .repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInPandas(
            search_cell, "vector_id bigint, neighbour_id bigint, distance double"
        )
    )
    distance_window = Window.partitionBy("vector_id").orderBy("distance")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_k_distance = candidates.withColumn(
        "k_distance", F.nth_value("distance", k).over(unbounded_window)
    )
    return with_k_distance.where(
        F.col("distance") <= F.col("k_distance") * _TIE_TOLERANCE_FACTOR
    )


def local_outlier_factors(
    population: Population, k: int = 20, cell_size: int = 512
) -> DataFrame:
    """Return each distinct vector's features, ``k_distance``, ``neighbour_count`` and ``outlier_factor``.

    The factor is the neighbours' mean local reachability density divided by the vector's own,
    computed on standardized features.
    """
    k = min(k, population.vector_count - 1)
    if k < 1:
        null_double = F.lit(None).cast("double")
        default_columns = {
            "k_distance": null_double,
            "neighbour_count": F.lit(0),
            "outlier_factor": null_double,
        }
        return population.vectors.select(*population.features).withColumns(
            default_columns
        )

    coords = F.array(*population.scaling.z_columns(population.features))
    points = population.vectors.select("vector_id", coords.alias("place"))
    pairs = materialize(
        nearest_neighbours(points, population.vector_count, k, cell_size)
    )
    k_distances = pairs.groupBy(F.col("vector_id").alias("neighbour_id")).agg(
        F.max("k_distance").alias("reach")
    )
    densities = (
        pairs.join(k_distances, "neighbour_id")
        .groupBy("vector_id", "k_distance")
        .agg(
            F.count("*").alias("neighbour_count"),
            (1 / F.avg(F.greatest("distance", "reach"))).alias("density"),
        )
    )
    densities = materialize(densities)
    neighbour_densities = (
        pairs.join(
            densities.select(F.col("vector_id").alias("neighbour_id"), "density"),
            "neighbour_id",
        )
        .groupBy("vector_id")
        .agg(F.avg("density").alias("density_around"))
    )
    return (
        population.vectors.join(densities, "vector_id")
        .join(neighbour_densities, "vector_id")
        .select(
            *population.features,
            "k_distance",
            F.col("neighbour_count").cast("int"),
            (F.col("density_around") / F.col("density")).alias("outlier_factor"),
        )
    )
