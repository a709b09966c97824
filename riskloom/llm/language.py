"""Two-stage language identification: one-vs-rest SVMs select the family, then one-vs-one SVMs the language."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, concat_ranges, to_struct_array
from riskloom.llm.learning import (
    FEATURES_SCHEMA,
    TrainingExamples,
    SparseRows,
    minimize,
    sigmoid,
    draw_training_sample,
)
from riskloom.llm.rows import text_bytes, text_or_empty, with_struct_fields
from riskloom.llm.texts import TextBuffer, WordSpans, byte_class, folded, make_text_udf
from riskloom.sources.scratch import create_parameter_table, short_lived

UNDETERMINED = "und"

# Groups of closely related languages by ISO 639-1 code. Each unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_HASH_BITS = 16
_NGRAM_LENGTHS = (2, 3, 4)
_CHUNK_BYTES = 1 << 18
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTERS = byte_class(rb"[a-z\x80-\xFF]")

# Each training document is augmented with excerpts of these lengths to improve accuracy on short texts.
_EXCERPTS = (16, 64)

# The languages in a binary classifier's positive and negative classes.
BinaryProblem = tuple[tuple[str, ...], tuple[str, ...]]


def _hash_byte_ngrams(texts: TextBuffer) -> SparseRows:
    """Extract hashed byte n-gram features from each text after delimiting its words with single spaces."""
    words = WordSpans(texts, _LETTERS)
    is_letter = np.frombuffer(texts.data.translate(_LETTERS), bool)
    normalized = np.where(is_letter, np.frombuffer(texts.data, np.uint8), ord(" "))[
        is_letter | np.roll(is_letter, -1)
    ]
    offsets = sizes_to_offsets(words.stops - words.starts + 1)[words.offsets]
    # Pad each text with spaces so that n-grams do not cross document boundaries.
    normalized = np.insert(normalized, np.repeat(offsets[1:], 4), ord(" "))
    four_grams = np.ndarray(
        len(normalized), "<u4", normalized.tobytes() + bytes(4), strides=(1,)
    )
    four_grams = four_grams[
        concat_ranges(offsets[:-1] + 4 * np.arange(len(texts)), np.diff(offsets))
    ]
    key_dtype = np.promote_types(
        np.uint32, np.min_scalar_type(len(texts) << _HASH_BITS)
    )
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << _HASH_BITS, np.diff(offsets)
    )
    ngram_hashes = (
        (four_grams & np.uint32(256**length - 1)) * _GOLDEN_RATIO >> (32 - _HASH_BITS)
        for length in _NGRAM_LENGTHS
    )
    return SparseRows.counting(
        np.concatenate([row_prefixes | hashes for hashes in ngram_hashes]),
        len(texts),
        _HASH_BITS,
    )


def _fit_svm(training_data: pa.Table, cost: float) -> pa.Table:
    """Fit a linear SVM with squared hinge loss and balanced class weights."""
    examples = TrainingExamples(training_data["features"], _HASH_BITS)
    labels = training_data["side"].to_numpy()
    costs = (
        cost
        * len(labels)
        / (2 * np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0)))
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - labels * examples.times(weights))
        return (
            weights @ weights / 2 + costs @ slack**2,
            weights - examples.weighted_sum(2 * costs * slack * labels),
        )

    weights = minimize(objective, np.zeros(examples.dimension), tolerance=1e-4)
    return pa.table(
        {
            "machine": training_data["machine"][:1],
            "weights": pa.array([weights.astype(np.float32)]),
        }
    )


def _one_vs_rest_problems(families: tuple[tuple[str, ...], ...]) -> list[BinaryProblem]:
    """Return a one-vs-rest problem per family, or an empty list if there is only one family."""
    languages = [language for family in families for language in family]
    problems = [
        (family, tuple(other for other in languages if other not in family))
        for family in families
    ]
    return problems if len(families) > 1 else []


def _one_vs_one_problems(family: tuple[str, ...]) -> list[BinaryProblem]:
    return [
        ((first,), (second,)) for first, second in itertools.combinations(family, 2)
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the trained languages by family and the SVM weights for each binary problem."""

    families: tuple[tuple[str, ...], ...]
    machines: Mapping[BinaryProblem, np.ndarray]

    def _duel(
        self, family: tuple[str, ...], vectors: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's language by one-vs-one voting, and that language's smallest pairwise margin.

        Ties are broken by the sum of the margins.
        """
        margins = np.zeros((len(vectors.sizes), len(family), len(family)))
        for (i, j), problem in zip(
            itertools.combinations(range(len(family)), 2), _one_vs_one_problems(family)
        ):
            margins[:, i, j] = vectors.times(self.machines[problem])
        margins = margins - margins.transpose(0, 2, 1)
        predictions = ((margins > 0).sum(axis=2) + sigmoid(margins.sum(axis=2))).argmax(
            axis=1
        )
        prediction_margins = (margins + np.diag(np.full(len(family), np.inf)))[
            np.arange(len(predictions)), predictions
        ]
        return np.array(family, object)[predictions], prediction_margins.min(axis=1)

    def _identify(
        self, texts: TextBuffer, has_letter: pa.BooleanArray
    ) -> pa.StructArray:
        vectors = _hash_byte_ngrams(texts)
        margins = [
            vectors.times(self.machines[problem])
            for problem in _one_vs_rest_problems(self.families)
        ]
        margins = np.array(margins or [np.full(len(texts), np.inf)])
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for family_idx, family in enumerate(self.families):
            in_family = (margins.argmax(axis=0) == family_idx) & has_letter.to_numpy(
                zero_copy_only=False
            )
            languages[in_family], min_margins = self._duel(
                family, vectors.where(in_family)
            )
            scores[in_family] = sigmoid(4 * margins[family_idx, in_family]) * sigmoid(
                4 * min_margins
            )
        return to_struct_array(
            {"lang_pred": pa.array(languages, pa.string()), "score": scores}
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add each document's predicted language as ``lang_pred`` and a confidence from 0 to 1 as ``score``.

        Predictions depend only on the full text, so duplicate rows and null IDs have no effect. The result
        is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Exact ties are broken alphabetically. Existing columns with either name are replaced.
        """
        identify_udf = make_text_udf(
            self._identify, "lang_pred string, score double", folded, _CHUNK_BYTES
        )
        return with_struct_fields(
            docs, identify_udf(text_bytes(), text_or_empty().rlike(r"\p{L}"))
        )


def _fit_svms(
    sample: DataFrame, problems: list[BinaryProblem], cost: float
) -> dict[BinaryProblem, np.ndarray]:
    """Extract features from the sample and train the SVMs in parallel, each within a single task."""
    class_assignments = [
        (problem_idx, language, sign)
        for problem_idx, problem in enumerate(problems)
        for sign, class_languages in zip((1, -1), problem)
        for language in class_languages
    ]
    columns = dict(zip(("machine", "label", "side"), zip(*class_assignments)))
    class_assignments = create_parameter_table(
        sample.sparkSession, columns, "machine int, label string, side int"
    )
    excerpts = (
        F.substring("text", F.length("text") / (2 + i), size)
        for i, size in enumerate(_EXCERPTS)
    )
    texts = sample.select("label", F.explode(F.array("text", *excerpts)).alias("text"))
    features = make_text_udf(
        lambda chunk: _hash_byte_ngrams(chunk).to_arrow(),
        FEATURES_SCHEMA,
        folded,
        _CHUNK_BYTES,
    )(text_bytes())
    examples = texts.select("label", features.alias("features")).join(
        F.broadcast(class_assignments), "label"
    )
    fitted = examples.groupBy("machine").applyInArrow(
        lambda training_data: _fit_svm(training_data, cost),
        "machine int, weights array<float>",
    )
    return {
        problems[problem_idx.as_py()]: weights.values.to_numpy()
        for problem_idx, weights in zip(*fitted.toArrow().columns)
    }


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    sample_size: int = 1_500,
    cost: float = 2.0,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``. Rows with a null language or ID are ignored.

    Args:
        sample_size: Maximum number of training documents, balanced across languages.
        cost: SVM penalty for margin violations (the C parameter).
    """
    with short_lived(docs.sparkSession):
        labels = docs.select("doc_id", F.col("lang").alias("label"))
        sample = draw_training_sample(docs, labels, sample_size, balanced=True)
        languages = sorted(
            row.label for row in sample.select("label").distinct().collect()
        )
        family_by_language = {
            language: members for members in families.values() for language in members
        }
        sample_families = (
            tuple(
                other
                for other in languages
                if other in family_by_language.get(language, [language])
            )
            for language in languages
        )
        unique_families = tuple(dict.fromkeys(sample_families))
        problems = [
            *_one_vs_rest_problems(unique_families),
            *(
                problem
                for family in unique_families
                for problem in _one_vs_one_problems(family)
            ),
        ]
        return LanguageModel(
            unique_families, _fit_svms(sample, problems, cost) if problems else {}
        )
