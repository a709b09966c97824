"""Sample a corpus to target token proportions across multiple dimensions using only DataFrame operations.

Sampling probabilities are computed by raking, or iterative proportional fitting (Deming and Stephan, "On a
least squares adjustment of a sampled frequency table when the expected marginal totals are known", 1940).
"""

import logging
import math
from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.flags import sum_or_zero
from riskloom.llm.rows import get_unused_column_name, text_or_empty
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    short_lived,
)

log = logging.getLogger(__name__)

# A target is met if the expected token count is within this relative tolerance.
TARGET_TOLERANCE = 0.02

# A :class:`NestedTarget` boosts a value to at most this fraction of its tokens, leaving headroom for other targets.
_MAX_REQUESTED_SHARE = 2 / 3

_CELLS_PER_TASK = 1_000_000
_MAX_REPORTED_TARGETS = 10


class NestedTarget(NamedTuple):
    """An exponent target for a column that is mostly nested within a ``parent``, such as topics within languages.

    Tokens are redistributed only within each parent value, so this cannot conflict with the parent's target.
    No value is boosted beyond its available tokens.
    """

    parent: str
    exponent: float


class MixConvergenceError(RuntimeError):
    """Raised when raking does not converge within the maximum number of sweeps."""


# The target for one dimension: a weight per value, or an exponent applied to each value's token count.
# An exponent of 1 preserves the distribution, 0 makes it uniform, and anything in between flattens it.
Target = Mapping[str | None, float] | float | NestedTarget


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")


def _target_weight(target: Target) -> Column:
    """Build the target weight expression from the ``level`` and ``tokens`` columns."""
    if not isinstance(target, Mapping):
        return F.pow("tokens", F.lit(float(target)))
    if any(not weight >= 0 for weight in target.values()):
        raise ValueError("Target weights must not be negative")
    entries = (
        (F.lit(str(level)), F.lit(float(weight)))
        for level, weight in target.items()
        if level is not None
    )
    weights = F.create_map(*chain.from_iterable(entries)).cast("map<string, double>")
    level_weight = F.when(
        F.col("level").isNull(), float(target.get(None, 0))
    ).otherwise(F.try_element_at(weights, "level"))
    return F.coalesce(level_weight, F.lit(0.0))


def _with_level_total(cells: DataFrame, totals: DataFrame, dimension: int) -> DataFrame:
    return cells.join(totals, F.col("cell")[dimension].eqNullSafe(F.col("level"))).drop(
        "level"
    )


def _level_totals(cells: DataFrame, dimension: int, total: Column) -> DataFrame:
    return cells.groupBy(F.col("cell")[dimension].alias("level")).agg(total)


def _with_goal(
    cells: DataFrame, dimension: int, target: Target, budget: float
) -> DataFrame:
    """Add ``goal_<dimension>``, the target token count for each cell's level."""
    levels = _level_totals(cells, dimension, F.sum("tokens").alias("tokens"))
    total_weight = levels.agg(F.sum(_target_weight(target))).first()[0]
    goal = _target_weight(target) * (budget / total_weight if total_weight else 0.0)
    return _with_level_total(
        cells, levels.select("level", goal.alias(f"goal_{dimension}")), dimension
    )


def _with_nested_goal(
    cells: DataFrame, dimension: int, parent: int, exponent: float
) -> DataFrame:
    """Like :func:`_with_goal`, but allocate each parent level's goal across its cells."""
    boosts = _level_totals(
        cells, dimension, F.pow(F.sum("tokens"), exponent - 1.0).alias("lift")
    )
    weighted = _with_level_total(cells, boosts, dimension).withColumn(
        "claim", F.col("tokens") * F.col("lift")
    )
    totals = F.struct(
        F.sum("claim").alias("claims"), F.sum("tokens").alias("tokens")
    ).alias("parent")
    weighted = materialize(
        _with_level_total(weighted, _level_totals(weighted, parent, totals), parent)
    )
    requested = F.col(f"goal_{parent}") * F.col("claim") / F.col("parent.claims")
    capacity = F.col("tokens") * F.greatest(
        F.col(f"goal_{parent}") / F.col("parent.tokens"), F.lit(_MAX_REQUESTED_SHARE)
    )
    # Redistribute the shortfall from capped cells to the others in proportion to their spare capacity.
    allocated = F.least(requested, capacity)
    fill_ratio = F.coalesce(
        F.try_divide(F.sum(requested - allocated), F.sum(capacity - allocated)),
        F.lit(0.0),
    ).alias("filled")
    weighted = _with_level_total(
        weighted, _level_totals(weighted, parent, fill_ratio), parent
    )
    goal = F.sum(allocated + (capacity - allocated) * F.col("filled")).alias(
        f"goal_{dimension}"
    )
    return _with_level_total(cells, _level_totals(weighted, dimension, goal), dimension)


def _with_expected_tokens(cells: DataFrame, dimension: int) -> DataFrame:
    """Add ``reached``, the expected token count for each cell's level under the current probabilities."""
    expected = F.sum(F.col("tokens") * F.col("probability")).alias("reached")
    return _with_level_total(
        cells, _level_totals(cells, dimension, expected), dimension
    )


def _run_raking_sweep(cells: DataFrame, n_dimensions: int) -> DataFrame:
    """Scale the probabilities to each dimension's goals in turn, capping them at 1.

    A cell's ``gap`` is the largest relative error between expected and target tokens across its levels.
    """
    cells = cells.withColumns({"earlier": F.col("probability"), "gap": F.lit(0.0)})
    for dimension in range(n_dimensions):
        factor = F.coalesce(F.try_divide(f"goal_{dimension}", "reached"), F.lit(0.0))
        scaled = F.least(F.col("probability") * factor, F.lit(1.0))
        gap = F.greatest("gap", F.abs(F.try_divide("reached", f"goal_{dimension}") - 1))
        cells = (
            _with_expected_tokens(cells, dimension)
            .withColumns({"probability": scaled, "gap": gap})
            .drop("reached")
        )
    return cells


def _with_unmet_targets(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``unmet_targets``, listing each cell's off-target levels and the percentage of the target reached."""
    cells = cells.withColumn("unmet_targets", F.array().cast("array<string>"))
    for dimension, name in enumerate(columns):
        ratio = F.try_divide("reached", f"goal_{dimension}")
        level = F.col("cell")[dimension]
        unmet = F.when(
            F.abs(ratio - 1) > TARGET_TOLERANCE,
            F.format_string("%s=%s at %.0f%%", F.lit(name), level, 100 * ratio),
        )
        unmet_targets = F.array_compact(F.array_append("unmet_targets", unmet))
        cells = (
            _with_expected_tokens(cells, dimension)
            .withColumn("unmet_targets", unmet_targets)
            .drop("reached")
        )
    return cells


def _rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Compute ``probability`` and ``unmet_targets`` per ``cell`` from its ``tokens``, without collecting the cells."""
    cells = cells.withColumn("probability", F.lit(float(share))).hint("rebalance")
    cells, (total_tokens, n_cells) = materialize_with_metrics(
        cells, [sum_or_zero("tokens"), F.count("*")]
    )
    # There are far fewer cells than documents, so base the partition count for these small stages on the cell count.
    budget = share * total_tokens
    columns = list(targets)
    n_partitions = n_cells // _CELLS_PER_TASK + 1
    for name, target in sorted(
        targets.items(), key=lambda entry: isinstance(entry[1], NestedTarget)
    ):
        cells = cells.coalesce(n_partitions)
        if isinstance(target, NestedTarget):
            cells = materialize(
                _with_nested_goal(
                    cells, *map(columns.index, (name, target.parent)), target.exponent
                )
            )
        else:
            cells = materialize(_with_goal(cells, columns.index(name), target, budget))
    token_delta_expr = sum_or_zero(
        F.col("tokens") * F.abs(F.col("probability") - F.col("earlier"))
    )
    total_gap_expr = sum_or_zero(
        F.greatest(F.col("gap") - TARGET_TOLERANCE, F.lit(0.0))
    )
    converged, previous_gap = False, math.inf
    for _ in range(max_sweeps):
        updated, (token_delta, total_gap) = materialize_with_metrics(
            _run_raking_sweep(cells.coalesce(n_partitions), len(columns)),
            [token_delta_expr, total_gap_expr],
        )
        release(cells)
        cells = updated
        converged = token_delta <= tolerance * budget
        # A small level barely affects the token delta even while it is still converging, so check the gaps too.
        if converged and not 0 < total_gap < (1 - TARGET_TOLERANCE) * previous_gap:
            break
        previous_gap = total_gap
    cells = materialize(_with_unmet_targets(cells.coalesce(n_partitions), columns))
    unmet = (
        cells.select(F.explode("unmet_targets").alias("target"))
        .distinct()
        .orderBy("target")
    )
    unmet_summary = ", ".join(row.target for row in unmet.take(_MAX_REPORTED_TARGETS))
    if not converged:
        raise MixConvergenceError(
            f"The mix has not settled after {max_sweeps} sweeps. Unmet targets: {unmet_summary or 'none'}"
        )
    if unmet_summary:
        log.warning(
            "The documents cannot meet all targets of the mix, among them: %s",
            unmet_summary,
        )
    return cells.select("cell", "probability", "unmet_targets")


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    share: float,
    tokens: Column | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
    most_sweeps: int = 100,
) -> DataFrame:
    """Sample documents to match the target token distributions of all given columns simultaneously.

    Tokens are summed per cell (combination of column values). Cell probabilities are raked to each
    column's target in turn until convergence, and documents are then sampled by hash. Sampling is without
    replacement: a value with too few tokens is sampled almost entirely and misses its target. If targets
    conflict, the last one takes precedence. Both cases are logged and reported in the result.

    Args:
        targets: A :data:`Target` for each column. Null is treated as a regular value. Weights are
            normalized over the values present in the data, and values without a weight are excluded.
        share: The fraction of all tokens to sample.
        tokens: The token count per document. Defaults to the word count. Null counts as zero.
        tolerance: Raking stops once a sweep reallocates at most this fraction of the token budget and
            makes no further progress on unmet targets.
        most_sweeps: The maximum number of sweeps. :class:`MixConvergenceError` is raised if raking has
            not converged by then.

    Returns:
        The documents with ``n_tokens``, ``probability``, ``selected`` and ``unmet_targets``, replacing any
        existing columns with those names. ``unmet_targets`` lists the document's values that miss their
        target by more than 2%, e.g. ``source=books at 61%``. A document with no tokens, such as a null or
        empty text, has probability zero and no unmet targets. The random draw depends only on the seed,
        id and text, so duplicate rows are all counted and are sampled together.
    """
    if not targets or not 0 < share <= 1:
        raise ValueError("A mix needs a target and a share in (0, 1]")
    if any(
        isinstance(targets.get(target.parent, target), NestedTarget)
        for target in targets.values()
        if isinstance(target, NestedTarget)
    ):
        raise ValueError("A parent column needs a plain target of its own")
    cell_col, probability_col, unmet_col = (
        get_unused_column_name(docs, base_name)
        for base_name in ("cell", "chance", "unmet")
    )
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    docs_with_cells = docs.withColumns(
        {
            cell_col: F.array(*(F.col(name).cast("string") for name in targets)),
            "n_tokens": token_count,
        }
    )
    cells = (
        docs_with_cells.groupBy(cell_col)
        .agg(F.sum("n_tokens"))
        .toDF("cell", "tokens")
        .where(F.col("tokens") > 0)
    )
    with short_lived(docs.sparkSession) as keep:
        raked = keep(
            _rake(cells, targets, share, tolerance, most_sweeps).hint("rebalance")
        )
    probability = F.when(F.col("n_tokens") > 0, F.col(probability_col)).otherwise(0.0)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    unmet_targets = F.when(F.col("n_tokens") > 0, F.col(unmet_col)).otherwise(F.array())
    output_columns = {
        "probability": probability,
        "selected": uniform_draw < probability,
        "unmet_targets": unmet_targets,
    }
    return (
        lookup(
            docs_with_cells,
            raked.toDF(cell_col, probability_col, unmet_col),
            [cell_col],
        )
        .withColumns(output_columns)
        .drop(cell_col, probability_col, unmet_col)
    )
