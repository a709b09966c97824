"""Tests for benchmark decontamination and license scanning."""

import random
import re
from itertools import pairwise

import pytest

from riskloom.llm import decontamination, licenses
from riskloom.llm.fm_index import FMIndex
from riskloom.llm.license_templates import DEFAULT_TEMPLATES
from riskloom.llm.texts import TextBuffer
from tests.llm.support import (
    ascii_lower,
    create_corpus,
    collect_ordered,
    generate_text,
    find_contiguous_spans,
    generate_words,
)
from tests.support import create_df


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contamination(text, items):
    tokens = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in (
            start
            for start in range(len(tokens))
            if tuple(tokens[start : start + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    remaining = [word for i, word in enumerate(tokens) if i not in hit_positions]
    return (
        len(tokens),
        len(hit_positions),
        bool(hit_positions),
        sorted(map(str, matched_ids - {None})),
        find_contiguous_spans(hit_positions),
        remaining,
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (500, 700)]
)
def test_decontaminate_finds_and_removes_all_benchmark_ngrams(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(0)
    long_items = [generate_words(rng, size, "de") for size in (10, 11, 25, 40, 40)]
    items = [(8 + i, " ".join(item)) for i, item in enumerate(long_items)]
    items += [
        items[0],
        (2, items[2][1]),
        (3, "Two, WORDS"),
        (None, "nameless"),
        (4, None),
        (5, "?!"),
        (6, "la " * 12),
    ]
    excerpts = (
        item[rng.randrange(4) :][: rng.randrange(8, 30)] for item in long_items * 6
    )
    texts = [
        f"{generate_text(rng, 9)} {rng.choice([' ', ', ', '_\n']).join(excerpt)}. {generate_text(rng, 3)}"
        for excerpt in excerpts
    ]
    texts += [
        " ".join(long_items[0][:5]),
        " ".join(long_items[0][5:]),
        items[0][1].upper(),
        "two-words",
        "two wordsÉ",
    ]
    texts += [
        None,
        "",
        "a nameless one",
        "la " * 3_000,
        f"{generate_text(rng, 9_000)} {items[1][1]} {items[2][1]}",
    ]
    benchmark = create_df(spark, items, "item_id bigint, text string")
    result = decontamination.decontaminate(
        create_corpus(spark, texts), benchmark, block_bytes=block_bytes
    )
    rows = collect_ordered(
        result,
        "n_words",
        "n_hit",
        "contaminated",
        "item_ids",
        "removed_spans",
        "kept_text",
    )
    assert [(*row[:5], reference_tokenize(row.kept_text)) for row in rows] == [
        contamination(text, items) for text in texts
    ]


def test_multi_block_benchmark_builds_one_index_per_shard_without_copying_corpus(
    spark, monkeypatch, tmp_path
):
    rng, indexes = random.Random(3), []
    items = [(item_id, generate_text(rng, 30)) for item_id in range(10)]
    benchmark = create_df(spark, items, "item_id bigint, text string")
    texts = [text for _, text in items]
    create_corpus(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert (
        decontamination.decontaminate(docs, benchmark, block_bytes=1).inputFiles()
        == docs.inputFiles()
    )

    files = decontamination._distribute_benchmark(benchmark, block_bytes=1)
    monkeypatch.setattr(
        decontamination,
        "FMIndex",
        lambda *args: indexes.append(FMIndex(*args)) or indexes[-1],
    )
    result = decontamination._search_shard(
        files, 10, TextBuffer([text.encode() for text in texts])
    )
    assert (len(list(decontamination._read_blocks(files))), len(indexes)) == (10, 1)
    assert result.field("item_ids").to_pylist() == [
        [str(item_id)] for item_id in range(10)
    ]


def test_default_templates_match_only_their_own_license_at_every_offset(spark):
    rng = random.Random(1)
    cases = [
        (name, notice, offset)
        for name, notice in DEFAULT_TEMPLATES
        for offset in range(6)
    ]
    texts = [
        f"{generate_text(rng, offset)}\n{notice.upper()}. {generate_text(rng, 5 - offset)}"
        for _, notice, offset in cases
    ]
    rows = collect_ordered(
        licenses.scan_licenses(create_corpus(spark, texts)), "license_matches"
    )
    assert rows == [([(name, 1.0, offset, 1)],) for name, _, offset in cases]


def test_license_match_requires_minimum_containment(spark):
    rng = random.Random(2)
    terms = [f"term{i}" for i in range(21)]

    def replace_terms(*positions):
        return " ".join(
            "other" if position in positions else term
            for position, term in enumerate(terms)
        )

    expected = {
        f"{generate_text(rng, 30_000)} {replace_terms(5, 15)}": [
            ("Long", 0.8, 30_000, 1)
        ],
        replace_terms(5, 15, 20): [],
        f" {generate_text(rng, 30)} ".join(
            " ".join(terms[start : start + 6]) for start in range(0, 20, 5)
        ): [],
        f"Keep out! {replace_terms()} and keep out": [
            ("Long", 1.0, 2, 1),
            ("Short", 1.0, 0, 2),
        ],
        "keep it out": [],
    }
    result = licenses.scan_licenses(
        create_corpus(spark, list(expected)),
        [("Long", replace_terms()), ("Short", "keep out")],
    )
    assert [
        matches for (matches,) in collect_ordered(result, "license_matches")
    ] == list(expected.values())


def test_bands_needed_returns_minimum_for_target_false_negative_rate():
    for shingles, similarity in ((2, 2 / 3), (4, 4 / 7)):
        bands = licenses.bands_needed(shingles, containment=0.8, miss_chance=1e-4)
        assert (1 - similarity**2) ** bands <= 1e-4 < (1 - similarity**2) ** (bands - 1)


def test_similar_licenses_are_not_misidentified(spark):
    cc_prefix = "This work is licensed under a Creative Commons"
    unknown = licenses.UNIDENTIFIED
    expected = {
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        f"{cc_prefix} Attribution-NoDerivatives 4.0 International License": [
            "CC-BY-ND-4.0"
        ],
        "It is licensed under the GNU Lesser General Public License, version 2.1": [
            "LGPL-2.1"
        ],
        "// SPDX-License-Identifier: MIT\nint main": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "Distributed under the GNU General Public License, version 3": ["GPL-3.0"],
        "Licensed under the GNU General Public License, version 1": [unknown],
        # Two fictitious licenses.
        "Licensed under CC BY-XY 4.0": [unknown],
        f"{cc_prefix} Attribution-NoMachines 4.0 International License": [unknown],
    }
    rows = collect_ordered(
        licenses.scan_licenses(create_corpus(spark, list(expected))), "licenses"
    )
    assert {text: names for text, (names,) in zip(expected, rows)} == expected


def test_edited_notices_have_high_recall_against_brute_force(spark, record_property):
    rng = random.Random(4)
    templates = [
        re.findall(r"[^\W_]+", notice.lower()) for _, notice in DEFAULT_TEMPLATES
    ]

    def apply_random_edits(notice):
        for _ in range(rng.randint(1, 1 + len(notice) // 10)):
            position = rng.randrange(len(notice))
            notice = (
                notice[:position]
                + generate_words(rng, rng.randrange(2))
                + notice[position + rng.randrange(2) :]
            )
        return notice

    def contains_template(text, template):
        bigrams = set(pairwise(template))
        windows = (text[start : start + len(template)] for start in range(len(text)))
        return any(
            5 * len(bigrams & set(pairwise(window))) >= 4 * len(bigrams)
            for window in windows
        )

    texts = [
        generate_words(rng, offset)
        + apply_random_edits(template)
        + generate_words(rng, 4)
        for template in templates
        for offset in range(12)
    ]
    rows = collect_ordered(
        licenses.scan_licenses(
            create_corpus(spark, [" ".join(text) for text in texts])
        ),
        "licenses",
    )
    detected = [
        bool(names)
        for text, (names,) in zip(texts, rows)
        if any(contains_template(text, template) for template in templates)
    ]
    record_property("recall", f"{sum(detected)} of {len(detected)}")
    assert len(detected) > 300 and sum(detected) >= 0.99 * len(detected)


def test_scans_large_template_set_without_broadcast(spark, as_if_large):
    rng = random.Random(5)
    templates = [(f"Own-{i}", generate_text(rng, 1_000, "fr")) for i in range(100)]
    texts = [f"{generate_text(rng, 50)} {templates[i][1]}" for i in (0, 57, 99)] + [
        generate_text(rng, 2_000, "fr")
    ]
    rows = collect_ordered(
        licenses.scan_licenses(create_corpus(spark, texts), templates), "licenses"
    )
    assert rows == [(["Own-0"],), (["Own-57"],), (["Own-99"],), ([],)]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="template"):
        licenses.scan_licenses(create_corpus(spark, ["text"]), [("Odd", "single")])
