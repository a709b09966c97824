"""Grade text quality using ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each document a latent quality score, and ordered
thresholds divide that scale into grades: ``P(grade >= k) = sigmoid(quality - threshold[k])``. See McCullagh,
"Regression models for ordinal data" (1980).
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import HASH_BASES, mix64, sizes_to_group_ids, mark_run_starts
from riskloom.llm.learning import (
    FEATURES_SCHEMA,
    TrainingExamples,
    SparseRows,
    minimize,
    sigmoid,
    draw_training_sample,
)
from riskloom.llm.rows import text_bytes
from riskloom.llm.texts import NOT_SPACE, TextBuffer, WordSpans, make_text_udf
from riskloom.sources.scratch import short_lived

_HASH_BITS = 18


def _build_byte_shapes() -> np.ndarray:
    """Map each byte to its shape: ``a`` for lowercase or non-ASCII, ``A`` for uppercase, ``0`` for digits, else itself."""
    shapes = bytes(range(256))
    for pattern, shape in (
        (rb"[a-z\x80-\xFF]", b"a"),
        (rb"[A-Z]", b"A"),
        (rb"[0-9]", b"0"),
    ):
        shapes = re.sub(pattern, shape, shapes)
    return np.frombuffer(shapes, np.uint8).astype(np.uint64)


_SHAPES = _build_byte_shapes()


def _extract_word_features(texts: TextBuffer) -> SparseRows:
    """Extract two hashed features per word: the word itself and its shape bigram with the previous word.

    A word shape encodes the character classes of the first and last bytes and whether the word repeats
    the previous one, so it generalizes across languages.
    """
    words = WordSpans(texts, NOT_SPACE)
    data = np.frombuffer(texts.data, np.uint8)
    hashes = words.hashes()
    doc_indices = sizes_to_group_ids(words.counts).astype(np.uint64)
    shapes = (
        _SHAPES[data[words.starts]] << 9
        | _SHAPES[data[words.stops - 1]] << 1
        | ~mark_run_starts(doc_indices, hashes)
    )
    shape_bigrams = mix64(
        ((np.roll(shapes, 1) * ~mark_run_starts(doc_indices)) << 17 | shapes)
        * HASH_BASES[0]
    )
    flat_indices = [
        doc_indices << _HASH_BITS | feature >> (64 - _HASH_BITS)
        for feature in (hashes, shape_bigrams)
    ]
    return SparseRows.counting(np.concatenate(flat_indices), len(texts), _HASH_BITS)


def _thresholds(parameters: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then one per gap) to ascending thresholds."""
    return np.cumsum([*parameters[:1], *np.logaddexp(0, parameters[1:])])


def _fit_cumulative_link(
    examples: TrainingExamples, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood. Ranks must be zero-based."""
    n_thresholds = ranks.max()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params = params[:n_thresholds]
        weights = params[n_thresholds:]
        bounds = np.array([-np.inf, *_thresholds(threshold_params), np.inf])
        latent = examples.times(weights)
        lower_margin = latent - bounds[ranks]
        upper_margin = bounds[ranks + 1] - latent
        # Factor the grade probability into three terms to avoid catastrophic cancellation.
        width = -np.expm1(-np.maximum(np.diff(bounds), 1e-12))[ranks]
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(width)
        )
        grad_lower = sigmoid(-lower_margin) + 1 / width - 1
        grad_upper = 1 - 1 / width - sigmoid(-upper_margin)
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.array(
            [1, *sigmoid(threshold_params[1:])]
        )
        grad_weights = (
            examples.weighted_sum(-grad_lower - grad_upper) + penalty * weights
        )
        return loss + penalty * (weights @ weights) / 2, np.concatenate(
            [grad_threshold_params, grad_weights]
        )

    solution = minimize(objective, np.zeros(n_thresholds + examples.dimension))
    return solution[n_thresholds:], _thresholds(solution[:n_thresholds])


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal model: the training grades in ascending order, their thresholds, and the shared weights."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def _chance_of_at_least(self, grade: int, latent: Column) -> Column:
        if not self.grades:
            return F.lit(None).cast("double")
        rank = int(np.searchsorted(self.grades, grade))
        if rank in (0, len(self.grades)):
            return F.lit(float(rank == 0))
        return 1 / (1 + F.exp(self.thresholds[rank - 1] - latent))

    def grade(
        self, docs: DataFrame, least_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Grade each full text and select the documents that are likely to reach ``least_grade``.

        Returns:
            The documents with ``latent_quality``, ``expected_grade``, ``tail_probability``
            (``P(grade >= least_grade)``) and ``selected`` (``tail_probability >= min_probability``), replacing
            any existing columns with those names. A text that is null or has no words has a latent quality
            of zero and is never selected. A model trained on a single grade assigns it to every text, and
            one trained on none returns null grades and selects nothing. Duplicate rows and null ids have
            no effect.
        """
        score_udf = make_text_udf(
            lambda texts: pa.array(_extract_word_features(texts).times(self.weights)),
            "double",
        )
        latent = F.col("latent_quality")
        increments = (
            (grade - previous) * self._chance_of_at_least(grade, latent)
            for previous, grade in pairwise(self.grades)
        )
        tail_probability = self._chance_of_at_least(least_grade, latent)
        output_columns = {
            "expected_grade": sum(
                increments,
                F.lit(self.grades[0] if self.grades else None).cast("double"),
            ),
            "tail_probability": tail_probability,
            "selected": (
                (tail_probability >= min_probability) & F.col("text").rlike(r"\S")
            ).eqNullSafe(True),
        }
        return docs.withColumn("latent_quality", score_udf(text_bytes())).withColumns(
            output_columns
        )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, sample_size: int = 8_000, penalty: float = 0.01
) -> QualityModel:
    """Fit a quality model on graded documents. Sampling and feature extraction run in Spark.

    Args:
        ratings: ``doc_id`` and an integer ``grade``, where higher is better. Null grades are ignored.
            If an id has multiple ratings, the highest grade is used.
        sample_size: The maximum number of rated documents to train on.
        penalty: The strength of the ridge penalty on the weights.
    """
    features = make_text_udf(
        lambda texts: _extract_word_features(texts).to_arrow(), FEATURES_SCHEMA
    )(text_bytes())
    with short_lived(docs.sparkSession):
        sample = draw_training_sample(
            docs, ratings.select("doc_id", F.col("grade").alias("label")), sample_size
        )
        examples = sample.select("label", features.alias("features")).toArrow()
    grades, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            tuple(grades.tolist()), (), np.zeros(1 << _HASH_BITS, np.float32)
        )
    weights, thresholds = _fit_cumulative_link(
        TrainingExamples(examples["features"], _HASH_BITS), ranks, penalty
    )
    return QualityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), weights.astype(np.float32)
    )
