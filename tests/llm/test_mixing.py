"""Test raking (iterative proportional fitting) and sampling of the data mix."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import MixConvergenceError, NestedTarget, mix_to_targets
from riskloom.llm.queries import sample_training_mix
from riskloom.llm.topics import with_topics
from tests.llm.support import create_corpus, collect_ordered, generate_text


def test_mix_meets_three_marginals_and_matches_reference_raking(spark):
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None], [6, 3, 1], k=12_000)
    langs = [
        rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        for source in sources
    ]
    topics = [
        rng.choices(["law", "sport"], [2, 1] if lang == "de" else [1, 3])[0]
        for lang in langs
    ]
    texts = [
        "word " * rng.randint(1, 30 if source == "books" else 10) for source in sources
    ]
    targets = {
        "source": {"web": 2, "books": 7, None: 1},
        "lang": 0.0,
        "topic": {"law": 0.6, "sport": 0.4, "art": 9},
    }
    docs = create_corpus(spark, texts, source=sources, lang=langs, topic=topics)
    mixed = (
        mix_to_targets(docs, targets, share=0.3, tolerance=1e-5)
        .toArrow()
        .to_pandas()
        .fillna("none")
    )

    marginals = {
        "source": {"web": 0.2, "books": 0.7, "none": 0.1},
        "lang": {"en": 0.5, "de": 0.5},
    }
    marginals["topic"] = {"law": 0.6, "sport": 0.4}
    budget = 0.3 * mixed.n_tokens.sum()
    raked = mixed.n_tokens.astype(float)
    for column, target in [*marginals.items()] * 50:
        raked *= (
            budget
            * mixed[column].map(target)
            / raked.groupby(mixed[column]).transform("sum")
        )
    assert np.allclose(mixed.probability, raked / mixed.n_tokens, atol=1e-4)
    for column, target in marginals.items():
        assert dict(
            mixed[mixed.selected].groupby(column).n_tokens.sum() / budget
        ) == pytest.approx(target, abs=0.03)


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    docs = create_corpus(
        spark,
        ["text"] * 4,
        source=["scarce", "ample", "unlisted", "ample"],
        size=["10", "980", "10", None],
    )
    mixed = mix_to_targets(
        docs, {"source": {"scarce": 1, "ample": 1}}, share=0.49, tokens=F.col("size")
    )
    assert [row.probability for row in sorted(mixed.collect())] == pytest.approx(
        [1, 0.25, 0, 0]
    )
    assert collect_ordered(mixed, "unmet_targets") == [
        (["source=scarce at 4%"],),
        ([],),
        ([],),
        ([],),
    ]


def test_non_convergence_raises_error_listing_unmet_targets(spark):
    docs = create_corpus(
        spark,
        ["w " * size for size in (90, 10, 30, 70)],
        source=[*"aabb"],
        lang=["en", "de"] * 2,
    )
    with pytest.raises(MixConvergenceError, match="source=a at 1"):
        mix_to_targets(
            docs, {"source": 0.0, "lang": {"en": 9, "de": 1}}, share=0.1, most_sweeps=1
        )


def test_nested_target_balances_topics_and_preserves_language_shares(spark):
    docs = create_corpus(
        spark,
        ["w " * size for size in (600, 200, 200)],
        lang=["en", "en", "de"],
        topic=[*"xyz"],
    )
    mixed = mix_to_targets(
        docs, {"topic": NestedTarget("lang", 0.0), "lang": 1.0}, share=0.2
    )
    assert collect_ordered(mixed, "probability", "unmet_targets") == [
        (pytest.approx(p), []) for p in (80 / 600, 0.4, 0.2)
    ]


def test_rare_topic_target_does_not_exceed_available_tokens(spark):
    docs = create_corpus(
        spark, ["w " * size for size in (985, 15)], lang=["en"] * 2, topic=[*"xy"]
    )
    mixed = mix_to_targets(
        docs, {"topic": NestedTarget("lang", 0.0), "lang": 1.0}, share=0.5
    )
    assert collect_ordered(mixed, "probability", "unmet_targets") == [
        (pytest.approx(p), []) for p in (490 / 985, 2 / 3)
    ]


def test_raking_continues_while_rare_category_is_converging(spark):
    sizes = {"size": ["1000000", "1000000", "10", "10"]}
    docs = create_corpus(
        spark, ["text"] * 4, source=[*"abab"], topic=[*"xxyy"], **sizes
    )
    targets = {"topic": {"x": 1_000_000, "y": 14}, "source": {"a": 9, "b": 1}}
    assert (
        collect_ordered(
            mix_to_targets(docs, targets, 0.5, tokens=F.col("size")), "unmet_targets"
        )
        == [([],)] * 4
    )


def test_raking_uses_existing_topic_column(spark):
    docs = create_corpus(
        spark,
        ["w " * 900, "w " * 400],
        source=["a"] * 2,
        lang=["en"] * 2,
        topic=["law", "sport"],
    )
    probabilities = [0.4 * 1_300 * 30 / 50 / 900, 0.4 * 1_300 * 20 / 50 / 400]
    assert collect_ordered(sample_training_mix(docs), "topic", "probability") == [
        *zip(["law", "sport"], map(pytest.approx, probabilities))
    ]


def test_distinct_vocabularies_get_distinct_topics_without_python_workers(spark):
    rng = random.Random(1)
    true_topics = [0, 1, 2] * 100
    vocabularies = [
        [generate_text(rng, 4).replace(" ", "") for _ in range(60)] for _ in range(3)
    ]
    texts = [
        f"{generate_text(rng, 60)} {' '.join(rng.choices(vocabularies[topic], k=30))}"
        for topic in true_topics
    ]
    labelled = with_topics(
        create_corpus(spark, [*texts, None, "only short ones"]), topics=3
    )
    *topics, null_text_topic, short_text_topic = (
        topic for (topic,) in collect_ordered(labelled, "topic")
    )
    assert (
        len(set(topics)) == len(set(zip(true_topics, topics))) == 3
        and null_text_topic is short_text_topic is None
    )
    assert "Python" not in labelled._jdf.queryExecution().executedPlan().toString()
