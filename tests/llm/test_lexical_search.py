"""Test BM25 search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import lexical_search
from riskloom.llm.lexical_search import BM25, build_index
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus,
    generate_words,
)
from tests.support import create_df


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def exhaustive_search(docs, items, top_k=10, k1=8, b=90):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    total_tokens = sum(tf.total() for _, tf in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    query_terms, hits = defaultdict(set), Counter()
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score(tf, terms):
        length_norm = 100 - b + b * tf.total() * len(docs) // total_tokens
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms & tf.keys()
        )

    for item_id, terms in query_terms.items():
        top_docs = sorted(
            (-score(tf, terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, tf in docs
        )[:top_k]
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, *_, doc_id) in enumerate(top_docs, 1)
            if neg_score
        )
    return hits


@pytest.fixture(scope="module")
def docs_and_items():
    """Generate documents and queries with terms in every frequency tier, ties, duplicates, and edge-case texts and IDs."""
    rng = random.Random(0)
    vocabulary = generate_words(rng, 4_000, "de")

    def sample_text(size):
        return " ".join(
            vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(size)
        )

    texts = (
        [sample_text(rng.randint(1, 40)) for _ in range(1_500)]
        + EDGE_CASE_TEXTS
        + [sample_text(100_000)]
        + ["Tied, R2D2!"] * 14
    )
    docs = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    docs += [
        *docs[:30],
        (None, "tied r2d2"),
        (None, "Nameless"),
        (7, "nameless"),
        (7, "nameless ÉÉ"),
    ]
    rng.shuffle(docs)
    items = [(f"item{i}", sample_text(rng.randint(1, 25))) for i in range(25)]
    items += [
        items[0],
        ("item1", "nameless"),
        ("ties", "TIED r2d2 tied"),
        (None, "nameless éé"),
    ]
    return docs, [
        *items,
        ("long", sample_text(20_000)),
        ("null", None),
        ("empty", ""),
        ("unknown", "zzz"),
    ]


def create_search_tables(spark, docs, items):
    ids, texts = zip(*docs)
    conflicting_columns = dict.fromkeys(
        ["term", "shard", "score", "rank", "item_id"], ["extra"] * len(ids)
    )
    items = create_df(
        spark,
        [(*item, 1, 1) for item in items],
        "item_id string, text string, doc_id int, bundle int",
    )
    return create_corpus(spark, texts, ids, **conflicting_columns), items


def test_top_documents_match_exhaustive_search(spark, docs_and_items):
    docs, items = create_search_tables(spark, *docs_and_items)
    hits = build_index(docs, only_for=items).search(items)
    assert Counter(map(tuple, hits.collect())) == exhaustive_search(*docs_and_items)
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("FlatMapCoGroupsInArrow")
        == len(lexical_search.TERM_TIER_THRESHOLDS) + 1
        and "WindowGroupLimit" in plan
    )


def test_full_index_supports_small_shards_multiple_batches_and_custom_parameters(
    spark, monkeypatch, docs_and_items
):
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 7)
    docs, items = create_search_tables(spark, *docs_and_items)
    hits = build_index(docs, shard_bytes=9_000).search(
        items, 3, BM25(k1_tenths=12, b_percent=75)
    )
    assert Counter(map(tuple, hits.collect())) == exhaustive_search(
        *docs_and_items, 3, 12, 75
    )


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 1), (2, 0)])
def test_returns_no_rows_when_documents_or_queries_have_no_terms(
    spark, n_docs, n_items
):
    docs, items = create_search_tables(
        spark, [(1, None), (2, "text")], [("item", "text")]
    )
    hits = build_index(docs.limit(n_docs), only_for=items.limit(n_items)).search(
        items.limit(n_items)
    )
    assert (hits.columns, hits.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )
