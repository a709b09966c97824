"""Test near-duplicate clustering against an all-pairs reference, and check how it scales with cluster size."""

import itertools
import random

import pytest

from riskloom.llm import crowds, near_dedup
from riskloom.llm.minhash import SimilarityConfig
from riskloom.llm.rows import text_bytes
from riskloom.operators.graphs import connected_components
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus,
    collect_ordered,
    generate_text,
    split,
    generate_words,
)


def near_copy_groups(texts, threshold_percent):
    """Cluster by all-pairs Jaccard similarity and return (shingle count, lowest index in cluster, kept) per text."""
    tokenized = [split(ascii_lower(text)) for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    components = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (len(shingles[i]), component, component == i)
        for i, component in enumerate(components)
    ]


def test_near_duplicate_clusters_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_DOCS", 8)
    rng = random.Random(1)

    def apply_edits(original, n_edits):
        positions = rng.sample(range(len(original)), n_edits)
        return " ".join(
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        )

    chain_words = generate_words(rng, 160)
    original = generate_words(rng, 150, "de")
    boilerplate = generate_text(rng, 60, "es")
    threshold_words = generate_words(rng, 25)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 6)]
    texts += [apply_edits(original, rng.randint(1, 3)) for _ in range(25)]
    suffixes = [generate_words(rng, 14, "fr") for _ in range(120)]
    texts += [
        f"{boilerplate} {' '.join(suffix)}"
        for suffix in [*suffixes, *(suffix[:-1] for suffix in suffixes[:15])]
    ]
    texts += [
        " ".join(threshold_words[:24]),
        " ".join(threshold_words[:21]),
        *texts[:3],
        texts[3].upper(),
        "a b",
        "A\nb",
        "a b c",
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    marked = near_dedup.mark_near_duplicates(
        create_corpus(spark, texts), SimilarityConfig(percent=85)
    )
    assert collect_ordered(
        marked, "n_shingles", "component_id", "kept"
    ) == near_copy_groups(texts, 85)


def test_templated_documents_are_clustered_without_all_pairs_comparison(
    spark, monkeypatch
):
    tile_pairs, pair_counts = crowds._tile_pairs, []

    def tile_pairs_spy(groups):
        pair_counts.append(tile_pairs(groups).count())
        return tile_pairs(groups)

    monkeypatch.setattr(crowds, "TILE_DOCS", 8)
    monkeypatch.setattr(crowds, "_tile_pairs", tile_pairs_spy)
    rng = random.Random(5)
    # Two templated documents are near duplicates if their suffixes total at most 20 words or are nearly identical.
    template = generate_words(rng, 120)
    suffixes = [generate_words(rng, size, "fr") for size in [7, 13, 13, *[14] * 500]]
    texts = [
        " ".join(template + suffix)
        for suffix in [*suffixes, *([*suffix, "more"] for suffix in suffixes[-5:])]
    ]
    texts.append(" ".join(template[:100]))
    rng.shuffle(texts)
    marked = near_dedup.mark_near_duplicates(
        create_corpus(spark, texts), SimilarityConfig(percent=85)
    )
    expected = near_copy_groups(texts, 85)
    assert collect_ordered(marked, "n_shingles", "component_id", "kept") == expected
    assert sum(not kept for *_, kept in expected) >= 7 and sum(pair_counts) < len(texts)


@pytest.mark.parametrize("percent", [60, 80])
def test_pruning_bounds_preserve_components_for_texts_with_shared_passages(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(crowds, "TILE_DOCS", 16)
    rng = random.Random(percent)
    config = SimilarityConfig(percent)
    passages = [generate_text(rng, rng.choice([6, 15, 40])) for _ in range(40)]
    texts = [
        " ".join(
            [
                *rng.sample(passages, rng.randint(1, 4)),
                generate_text(rng, rng.randrange(5)),
            ]
        )
        for _ in range(500)
    ]
    members = create_corpus(spark, texts).withColumn(
        "shingles", config.shingles(text_bytes())
    )
    members = members.selectExpr(
        "doc_id key",
        "doc_id component",
        "bigint(size(shingles)) n_shingles",
        "shingles",
    )
    edges = materialize(crowds.find_cross_component_edges(materialize(members), config))
    components = dict(connected_components(edges).select("node", "component").collect())
    expected = [component for _, component, _ in near_copy_groups(texts, percent)]
    assert [components.get(doc_id, doc_id) for doc_id in range(len(texts))] == expected
    assert 20 < len(set(expected)) < 450


@pytest.mark.parametrize("edits", [1, 4], ids=["near copies", "just too different"])
def test_joined_row_count_scales_linearly_with_group_size(spark, monkeypatch, edits):
    rng, row_counts = random.Random(edits), []
    original = generate_words(rng, 200, "de")

    def lookup_spy(*args):
        row_counts[-1] += lookup(*args).count()
        return lookup(*args)

    def generate_variant():
        positions = rng.sample(range(len(original)), edits)
        replacement = f"x{rng.random()}" if edits == 1 else "x"
        return " ".join(
            replacement if i in positions else word for i, word in enumerate(original)
        )

    for module in (near_dedup, crowds):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    for n_docs in (1_000, 5_000):
        row_counts.append(0)
        marked = near_dedup.mark_near_duplicates(
            create_corpus(spark, [generate_variant() for _ in range(n_docs)]),
            SimilarityConfig(85),
        )
        assert (marked.where("kept").count() == 1) == (edits == 1)
    assert row_counts[1] < 6.5 * row_counts[0], row_counts
