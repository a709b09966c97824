"""Test exact, substring and word-window deduplication against brute-force reference implementations."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, substring_dedup
from riskloom.llm.suffix_dedup import remove_repeated_strings
from riskloom.session import run_concurrently, with_session_options
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    collect_ordered,
    generate_text,
    find_contiguous_spans,
    split,
)


def generate_overlapping_texts(seed):
    """Generate texts with exact duplicates, shared passages, within-document repetition and edge cases."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, num_words, "de") for num_words in (8, 19, 20, 21, 60, 300)
    ]
    doc_parts = (
        [
            generate_text(rng, rng.randrange(30), "fr"),
            rng.choice(passages),
            generate_text(rng, 3),
        ]
        for _ in range(90)
    )
    texts = [rng.choice(" \n").join(parts) for parts in doc_parts]
    repeated_passage = generate_text(rng, 50)
    return [
        *texts,
        *texts[:5],
        f"{repeated_passage} and {repeated_passage}",
        generate_text(rng, 9_000) + passages[-1],
        *EDGE_CASE_TEXTS,
    ]


def test_exact_dedup_groups_by_normalized_text(spark):
    rng = random.Random(0)
    base_text = generate_text(rng, 20, "de")[:70]
    texts = [
        base_text[:length] + suffix
        for length in range(0, 70, 3)
        for suffix in ("", "", " ", "\t\r\n", "x")
    ]
    texts += [
        base_text.replace(" ", " \x0b\x0c"),
        base_text,
        base_text.upper(),
        base_text[8:16] + base_text[:8],
        None,
        *[base_text[:40]] * 900,
    ]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    keep_ids = [normalized.index(text) for text in normalized]
    group_sizes = Counter(normalized)
    result = exact_dedup.mark_exact_duplicates(
        create_corpus(spark, texts), block_bytes=8
    )
    expected = [
        (keep_id, group_sizes[normalized[doc_id]], keep_id == doc_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    assert collect_ordered(result, "keep_id", "group_size", "kept") == expected


def test_block_id_assignment_avoids_skew_on_large_duplicate_group(spark):
    text = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.col("id").cast("string")
    )
    texts = spark.range(30_000).select(
        F.col("id").alias("key"), F.col("id").alias("doc_id"), text.alias("text")
    )
    blocks = exact_dedup._split_into_blocks(
        with_session_options(texts, {"spark.sql.adaptive.enabled": "false"}), 64
    )
    partition_counts = (
        exact_dedup._assign_value_ids(blocks)
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("name") < 0))
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 10_000
        and max(count for _, count in partition_counts) < 2_000
    )


def reference_dedup_strings(texts, min_length):
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [
            doc_bytes[pos : pos + min_length]
            for pos in range(len(doc_bytes) - min_length + 1)
        ]
        for doc_bytes in encoded
    ]
    counts = Counter(itertools.chain(*windows_by_doc))
    for doc_bytes, windows in zip(encoded, windows_by_doc):
        duplicate_spans = find_contiguous_spans(
            pos for pos, window in enumerate(windows) if counts[window] > 1
        )
        removed = {
            pos
            for start, stop in duplicate_spans
            for pos in range(start, stop + min_length - 1)
        }
        yield len(doc_bytes), len(removed), find_contiguous_spans(removed), bytes(
            byte for pos, byte in enumerate(doc_bytes) if pos not in removed
        )


def test_suffix_dedup_matches_reference_across_shard_and_block_sizes(spark):
    texts = generate_overlapping_texts(2)

    def check_dedup(min_length, **limits):
        result = remove_repeated_strings(
            create_corpus(spark, texts), min_length, **limits
        )
        expected = list(reference_dedup_strings(texts, min_length))
        assert (
            collect_ordered(
                result, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
            )
            == expected
        )

    small_limits = {"shard_bytes": 4_000, "block_suffixes": 200}
    run_concurrently(
        spark,
        lambda: check_dedup(200),
        lambda: check_dedup(200, **small_limits),
        lambda: check_dedup(17),
    )


def reference_dedup_windows(texts, window):
    seen = set()
    for words in map(split, texts):
        removed = set()
        for pos in range(len(words) - window + 1):
            if (ngram := tuple(words[pos : pos + window])) in seen:
                removed.update(range(pos, pos + window))
            seen.add(ngram)
        yield len(words), len(removed), find_contiguous_spans(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize(("window", "rows_per_batch"), [(20, "10000"), (3, "4")])
def test_window_dedup_keeps_only_first_occurrence(spark, window, rows_per_batch):
    texts = generate_overlapping_texts(3)
    rng = random.Random(4)
    ids = [rng.randrange(-(2**63), 2**63) for _ in texts]
    docs = with_session_options(
        create_corpus(spark, texts, ids),
        {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch},
    )
    result = substring_dedup.remove_repeated_windows(docs, window)
    result = collect_ordered(
        result, "n_words", "n_removed", "removed_spans", "kept_text"
    )
    expected = reference_dedup_windows(
        [text for _, text in sorted(zip(ids, texts))], window
    )
    assert [(*row[:3], split(row.kept_text)) for row in result] == list(expected)


def test_window_dedup_preserves_text_outside_removed_spans(spark):
    result = substring_dedup.remove_repeated_windows(
        create_corpus(spark, ["a b c", "x\n\na  b\tc\ny "]), window=3
    )
    assert collect_ordered(result, "kept_text") == [("a b c",), ("x\n\n\ny ",)]
