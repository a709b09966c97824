"""Isolation forest (Liu, Ting and Zhou, 2008) with sampling, training and scoring on Spark.

Rows isolated by only a few random splits are anomalous. Thresholds are drawn uniformly between a
node's minimum and maximum, so standardizing a feature rescales its thresholds and leaves scores
unchanged. Trees therefore use the original feature units, which auditors can interpret.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.models.features import Population, feature_values, feature_bitmask
from riskloom.session import get_expensive_stage_partitions
from riskloom.settings import ForestSettings

NODE_SCHEMA = "tree_id int, node_id int, depth int, feature string, threshold double, sample_size int"
NODE_COLUMNS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]

# Mean path lengths (always below 20 for samples of 256) are rounded to this many decimals. This bounds
# score cardinality regardless of the data, so exact percentiles can be computed in a single aggregate.
_PATH_DECIMALS = 5

_POINTS_PER_BATCH = 512


def expected_depth(sizes: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one row among ``sizes`` rows."""
    clipped_sizes = np.maximum(sizes, 3)
    estimate = (
        2 * (np.log(clipped_sizes - 1) + np.euler_gamma)
        - 2 * (clipped_sizes - 1) / clipped_sizes
    )
    return np.where(np.less(sizes, 3), np.subtract(sizes, 1), estimate)


def grow_tree(tree_id: int, sample: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Build the node table for one tree. Node k has children 2k (values <= its threshold) and 2k + 1."""
    rng = np.random.default_rng([seed, tree_id])
    max_depth = math.ceil(math.log2(len(sample)))
    feature_names = list(sample.columns)
    nodes = []
    stack = [(1, sample.to_numpy(float))]
    while stack:
        node_id, points = stack.pop()
        depth = node_id.bit_length() - 1
        min_values = points.min(axis=0)
        max_values = points.max(axis=0)
        splittable_features = np.flatnonzero(min_values < max_values)
        if depth == max_depth or not len(splittable_features):
            nodes.append((tree_id, node_id, depth, None, np.nan, len(points)))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        max_threshold = np.nextafter(max_values[feature], -np.inf)
        threshold = min(
            rng.uniform(min_values[feature], max_values[feature]), max_threshold
        )
        nodes.append(
            (tree_id, node_id, depth, feature_names[feature], threshold, len(points))
        )
        left_mask = points[:, feature] <= threshold
        stack += [
            (2 * node_id, points[left_mask]),
            (2 * node_id + 1, points[~left_mask]),
        ]
    return pd.DataFrame(nodes, columns=NODE_COLUMNS)


@dataclass(frozen=True, eq=False)
class Forest:
    """A trained isolation forest. Its size is bounded by the settings alone: fewer than two nodes per sampled row."""

    features: tuple[str, ...]
    nodes: pd.DataFrame

    @classmethod
    def from_nodes(cls, features: Sequence[str], nodes: pd.DataFrame) -> "Forest":
        """Build a forest from a node table in any row order."""
        return cls(
            tuple(features),
            nodes.sort_values(["tree_id", "node_id"], ignore_index=True),
        )

    @cached_property
    def _links(self) -> tuple[np.ndarray, ...]:
        """Per-node arrays of feature index, threshold, left child and path length. Leaves point to themselves."""
        nodes = self.nodes
        is_leaf = nodes["feature"].isna().to_numpy()
        node_index = pd.MultiIndex.from_frame(nodes[["tree_id", "node_id"]])
        left = node_index.get_indexer(
            pd.MultiIndex.from_arrays([nodes["tree_id"], 2 * nodes["node_id"]])
        )
        return (
            pd.Index(self.features).get_indexer(nodes["feature"]).clip(min=0),
            np.where(is_leaf, np.inf, nodes["threshold"]),
            np.where(is_leaf, np.arange(len(nodes)), left),
            nodes["depth"].to_numpy() + expected_depth(nodes["sample_size"].to_numpy()),
        )

    def raw_scores(self, points: np.ndarray) -> np.ndarray:
        """Return the negated isolation score of each point, between -1 and 0. Lower is more anomalous."""
        feature, threshold, left, path_length = self._links
        roots = np.flatnonzero(self.nodes["node_id"] == 1)
        unique_points, inverse_indices = np.unique(points, axis=0, return_inverse=True)
        mean_path_lengths = np.empty(len(unique_points))
        for start in range(0, len(unique_points), _POINTS_PER_BATCH):
            batch = unique_points[start : start + _POINTS_PER_BATCH]
            row_offsets = np.arange(len(batch))[:, None] * len(self.features)
            node_idx = np.tile(roots, (len(batch), 1))
            for _ in range(self.nodes["depth"].max()):
                node_idx = left.take(node_idx) + (
                    batch.take(row_offsets + feature.take(node_idx))
                    > threshold.take(node_idx)
                )
            mean_path_lengths[start : start + len(batch)] = path_length.take(
                node_idx
            ).mean(axis=1)
        expected_path_length = max(
            1.0, expected_depth(self.nodes["sample_size"].iat[0])
        )
        return -np.exp2(
            -mean_path_lengths.round(_PATH_DECIMALS) / expected_path_length
        )[inverse_indices]

    def score_column(self) -> Column:
        """Return the raw score column, using a pandas UDF that scores each distinct vector once per Arrow batch."""

        def score(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(self.raw_scores(batch.to_numpy(float)))

        return F.pandas_udf(score, "double")(F.struct(*feature_values(self.features)))

    def flag_score_column(self) -> Column:
        """Return the raw score column for binary features, using a JVM-side lookup table of all patterns."""
        patterns = np.array(
            list(itertools.product((0.0, 1.0), repeat=len(self.features)))
        )
        return F.lit(self.raw_scores(patterns).tolist())[feature_bitmask(self.features)]


def grow_forest(population: Population, settings: ForestSettings) -> Forest:
    """Draw one sample per tree and train the trees in parallel on the executors."""
    features = list(population.features)
    seed = settings.seed
    num_partitions = min(
        settings.trees, get_expensive_stage_partitions(population.spark)
    )

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        return grow_tree(int(sample["sample_id"].iat[0]), sample[features], seed)

    samples = population.samples(
        settings.trees, settings.sample_size, seed
    ).repartition(num_partitions, "sample_id")
    nodes = samples.groupBy("sample_id").applyInPandas(fit_tree, NODE_SCHEMA)
    return Forest.from_nodes(features, nodes.toArrow().to_pandas())
