"""Test the language, quality and toxicity classifiers against per-document reference scorers and small dense fits."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import language, quality, toxicity
from riskloom.llm.learning import TrainingExamples, SparseRows
from riskloom.llm.texts import TextBuffer
from tests.llm.support import (
    SYLLABLES,
    create_corpus,
    collect_ordered,
    generate_text,
    generate_words,
)
from tests.llm.test_task_algorithms import edit_distance


def logistic(value):
    return 1 / (1 + np.exp(-value))


def as_features(matrix):
    n_rows, n_cols = matrix.shape
    sparse = SparseRows(
        np.full(n_rows, n_cols),
        np.tile(np.arange(n_cols, dtype=np.int32), n_rows),
        matrix.ravel(),
    )
    return pa.chunked_array([sparse.to_arrow()])


def run_gradient_descent(loss, initial_params, learning_rate, steps=3_000):
    """Minimize ``loss`` by gradient descent, using central finite differences."""
    params = np.array(initial_params, float)
    for _ in range(steps):
        params -= (
            learning_rate
            * np.array(
                [
                    loss(params + delta) - loss(params - delta)
                    for delta in 1e-5 * np.eye(len(params))
                ]
            )
            / 2e-5
        )
    return params


def reference_language_prediction(model, text):
    normalized = b"".join(
        b" " + word for word in re.findall(rb"[a-z\x80-\xFF]+", text.lower().encode())
    )
    ngrams = (
        (normalized + b"   ")[i : i + size]
        for i in range(len(normalized))
        for size in (2, 3, 4)
    )
    counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
    )

    def margin(positive, negative):
        if (positive, negative) not in model.machines:
            return -margin(negative, positive)
        return sum(
            float(model.machines[positive, negative][i]) * math.sqrt(n / counts.total())
            for i, n in counts.items()
        )

    all_langs = sum(model.families, ())
    family_margins = {
        langs: margin(langs, tuple(other for other in all_langs if other not in langs))
        for langs in model.families
    }
    family = max(family_margins, key=family_margins.get)
    pairwise_margins = {
        lang: [margin((lang,), (other,)) for other in family if other != lang]
        for lang in family
    }
    predicted = max(
        family,
        key=lambda lang: (
            sum(m > 0 for m in pairwise_margins[lang]),
            sum(pairwise_margins[lang]),
        ),
    )
    return predicted, logistic(4 * family_margins[family]) * logistic(
        4 * min(pairwise_margins[predicted], default=math.inf)
    )


def test_language_predictions_match_reference_voting(spark):
    rng = random.Random(0)
    train_langs = [*SYLLABLES] * 8
    model = language.fit_language_model(
        create_corpus(
            spark,
            [generate_text(rng, 30, lang) for lang in train_langs],
            lang=train_langs,
        )
    )
    texts = [
        ", ".join(
            generate_text(rng, 3, lang) for lang in rng.choices(train_langs, k=2)
        ).title()
        for _ in range(100)
    ]
    actual = collect_ordered(
        model.identify(create_corpus(spark, texts)), "lang_pred", "score"
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(reference_language_prediction(model, text), abs=1e-5)
        for text in texts
    ]


def test_svm_matches_dense_fit():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], [15, 45])
    matrix = (rng.normal(size=(60, 4)) + np.outer(labels, [0.8, -0.4, 0, 0])).astype(
        np.float32
    )
    examples = pa.table(
        {"machine": [0] * 60, "side": labels, "features": as_features(matrix)}
    )
    sample_weights = np.where(labels > 0, 30 / 15, 30 / 45)
    expected = run_gradient_descent(
        lambda w: w @ w / 2
        + sample_weights @ np.maximum(0, 1 - labels * (matrix @ w)) ** 2,
        np.zeros(4),
        0.002,
    )
    assert language._fit_svm(examples, cost=1.0)["weights"][0].as_py()[
        :4
    ] == pytest.approx(expected, abs=0.02)


def test_ordinal_model_matches_dense_fit():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(150, 3)).astype(np.float32)
    ranks = np.searchsorted(
        [-1.5, 0.2, 1.0], matrix @ [1.5, -1, 0] + rng.logistic(size=150)
    )

    def loss(params):
        tail_probs = logistic((matrix @ params[:3])[:, None] - [-50, *params[3:], 50])
        return (
            params[:3] @ params[:3] / 4
            - np.log(-np.diff(tail_probs)[np.arange(150), ranks]).sum()
        )

    fitted = quality._fit_cumulative_link(
        TrainingExamples(as_features(matrix), 2), ranks, penalty=0.5
    )
    assert [*fitted[0][:3], *fitted[1]] == pytest.approx(
        run_gradient_descent(loss, [0, 0, 0, -1, 0, 1], 0.003), abs=0.03
    )


def test_quality_grades_match_reference_distribution(spark):
    rng = random.Random(1)
    weights = np.random.default_rng(2).normal(size=1 << 18).astype(np.float32)
    texts = [f"{generate_text(rng, rng.randrange(30))} So so 42!" for _ in range(50)]
    graded = quality.QualityModel((1, 2, 5), (-0.5, 0.7), weights).grade(
        create_corpus(spark, texts), least_grade=2
    )
    for text, row in zip(
        texts, collect_ordered(graded, "expected_grade", "tail_probability")
    ):
        vector = quality._extract_word_features(TextBuffer([text.encode()]))
        latent = sum(
            float(weights[feature] * value)
            for feature, value in zip(vector.features, vector.values)
        )
        grade_probs = -np.diff([1, logistic(latent + 0.5), logistic(latent - 0.7), 0])
        assert tuple(row) == pytest.approx(
            (grade_probs @ [1, 2, 5], grade_probs[1:].sum()), abs=1e-5
        )


def reference_toxicity_score(model, text):
    tokens = []
    for line in text.lower().split("\n"):
        for word in re.finditer(r"[0-9a-z]+", line):
            in_quotes = (
                line[: word.start()].count('"') % 2 and '"' in line[word.end() :]
            )
            tokens.append((word[0], bool(in_quotes or line.startswith(">"))))
    has_unquoted_context = sum(not quoted for _, quoted in tokens) >= 3
    weights = []
    for i, (word, quoted) in enumerate(tokens):
        candidates = (
            (edit_distance(word, term), min(len(word), len(term)))
            for term in model.terms
        )
        match_distances = [
            edits
            for edits, length in candidates
            if edits <= (length >= 5) + (length >= 9)
        ]
        if match_distances and word not in model.harmless:
            context = {other for other, _ in tokens[max(i - 5, 0) : i + 6]}
            weight = (1.0, 0.5, 0.3)[min(match_distances)]
            weight *= (
                0.2
                if quoted and has_unquoted_context
                else 1.5 if "you" in context else 1
            )
            weights.append(weight * (0.5 if "said" in context else 1))
    features = [
        1,
        math.log1p(sum(weights)),
        max(weights, default=0),
        math.log1p(100 * sum(weights) / (100 + len(tokens))),
    ]
    return logistic(np.dot(features, model.weights))


def test_toxicity_scores_match_reference(spark):
    rng = random.Random(2)
    # Made-up insults, their misspellings, and a harmless word that resembles one.
    model = toxicity.ToxicityModel(
        ("grumbak", "vizzolander", "zog"), harmless=("grumbat",)
    )
    fragments = [*model.terms, "GRUMBKA", "vizolandr", "zug", "grumbat"]
    fragments += ["you", "said", '"', '"', "\n", "\n>", *generate_words(rng, 9)]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    actual = [
        score
        for (score,) in collect_ordered(
            model.score(create_corpus(spark, texts)), "score"
        )
    ]
    assert actual == pytest.approx(
        [reference_toxicity_score(model, text) for text in texts]
    )
