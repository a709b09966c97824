"""Test source divergence against a dense reference that sums over the full vocabulary."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm import divergence
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, create_corpus, generate_text


def reference_audit(rows, min_doc_freq, top_k):
    """Return the ranked source pairs and distinctive terms for (text, language, source) rows."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    pairs = []
    terms = []
    for text, lang, source in rows:
        tokens = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(tokens)
        doc_freqs[lang or ""].update(set(tokens))

    def smoothed_shares(term_counts, vocabulary):
        total = sum(term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocabulary
        }

    def contribution(p, q):
        return (p - q) ** 2 // (p + q)

    def rank_items(group, values):
        ordered = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [
            (*group, item, values[item], rank) for rank, item in enumerate(ordered, 1)
        ]

    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_doc_freq
        ]
        q, p_by_source = smoothed_shares(sum(sources.values(), Counter()), vocab), {
            s: smoothed_shares(sources[s], vocab) for s in sources
        }
        for source, p in p_by_source.items():
            divergences = {
                peer: sum(contribution(p[t], p_by_source[peer][t]) for t in vocab)
                for peer in sources
                if peer != source
            }
            overrepresented = {
                t: contribution(p[t], q[t])
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            pairs += rank_items((lang, source), divergences)
            terms += rank_items((lang, source), overrepresented)[:top_k]
    return sorted(pairs), sorted(terms)


def run_audit(docs, min_doc_freq, top_k):
    profiles = divergence.profile_sources(docs, min_doc_freq)
    terms = profiles.distinctive_terms(top_k).select(
        "lang", "source", "term", "contribution", "rank"
    )
    return sorted(map(tuple, profiles.divergences().collect())), sorted(
        map(tuple, terms.collect())
    )


@pytest.mark.parametrize(("block_sources", "slice_postings"), [(256, 200_000), (3, 40)])
def test_audit_matches_dense_reference_across_tile_sizes(
    spark, monkeypatch, block_sources, slice_postings
):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block_sources)
    monkeypatch.setattr(divergence, "SLICE_POSTINGS", slice_postings)
    rng, sources = random.Random(0), ["web"] * 5 + [
        None,
        "",
        "Z",
        "é",
        "～",
        "😀",
        *"abcd",
    ]
    rows = [
        (generate_text(rng, 50, lang).title(), lang, rng.choice(sources))
        for lang in ["en", "en", "de"] * 100
    ]
    rows += [
        (text, None, source) for text in EDGE_CASE_TEXTS for source in ("a", "b", "c")
    ] + rows[:20]
    rows += [
        (None, "en", "silent"),
        ("12 34", "en", "digits"),
        ("one", "rare", "a"),
        ("two", "rare", "b"),
    ]
    rows += [("tie1knot, TIE_knot", "solo", "only")] * 3 + [
        (generate_text(rng, 150_000), "en", "long")
    ]
    texts, langs, sources = zip(*rows)
    conflicting_columns = dict.fromkeys(
        ["term", "count", "docs", "share", "rank"], langs
    )
    docs = create_corpus(
        spark,
        texts,
        [None] * len(rows),
        lang=langs,
        source=sources,
        **conflicting_columns,
    )
    assert run_audit(docs, 3, 4) == reference_audit(rows, 3, 4)


def test_empty_input_returns_no_rows(spark):
    assert run_audit(
        create_corpus(spark, ["text"], lang=["en"], source=["a"]).limit(0), 10, 10
    ) == ([], [])


def test_smoothed_share_is_exact_for_very_large_counts(spark):
    totals = spark.range(1).selectExpr("30000000000001 AS total", "7L AS vocabulary")
    [(share,)] = totals.select(
        divergence._smoothed_share(F.lit(10**13), "total", 2)
    ).collect()
    assert share == 1 + 10**9 * (10**13 + 2) // (30_000_000_000_001 + 14)
