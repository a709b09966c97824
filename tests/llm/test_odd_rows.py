"""Test every operator and pipeline stage on nulls, extreme texts, duplicates, column name conflicts and empty input."""

import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target

import corpus_pipeline
from riskloom.llm.decontamination import decontaminate
from riskloom.llm.exact_dedup import mark_exact_duplicates
from riskloom.llm.language import fit_language_model
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import mix_to_targets
from riskloom.llm.near_dedup import mark_near_duplicates
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.piece_tokenizer import PieceTokenizer
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.queries import PIECE_MODEL_FILE, read_table
from riskloom.llm.substring_dedup import remove_repeated_windows
from riskloom.llm.suffix_dedup import remove_repeated_strings
from riskloom.llm.toxicity import fit_toxicity_model
from tests.llm.support import create_corpus, generate_text

_rng = random.Random(0)
REPEATED, LEAKED, OTHER = (generate_text(_rng, 40) for _ in range(3))
VERY_LONG_TEXT = (
    f"{generate_text(_rng, 120_000, 'de')} {'x' * 100_000} All rights reserved"
)
# A made-up insult marks the toxic texts.
TOXIC_TEXTS = [f"{generate_text(_rng, 20)} grumbak grumbak" for _ in range(4)]

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, VERY_LONG_TEXT, "de", "b", None),
    *[(4, REPEATED, "en", "a", 1)] * 2,
    (None, REPEATED, "en", None, 1),
    (5, LEAKED, None, "a", 1),
    (5, OTHER, "en", "b", 1),
    (None, "alone", "en", "b", 1),
    *((10 + i, text, "en", "a", 1) for i, text in enumerate(TOXIC_TEXTS)),
]
LABELS = [
    (3, 1, 0),
    (4, 1, 0),
    (4, 1, 0),
    (5, None, None),
    (None, 1, 1),
    *((10 + n, 0, 1) for n in range(4)),
]

# Names that operators use for their intermediate and output columns.
INTERNAL_COLUMN_NAMES = "key Key_0 found_0 salt value name position bytes bucket count label words cell cell_0 level".split()
INTERNAL_COLUMN_NAMES += ["own_2", "words_0"]
RESULT_COLUMN_NAMES = "Kept score n_words removed_spans item_ids licenses selected probability n_tokens is_toxic".split()


def round_trip(docs, *_):
    tokenizer = PieceTokenizer(
        PieceModel.load(f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}")
    )
    return tokenizer.decode(tokenizer.encode(docs))


OPERATORS = {
    "decontamination": lambda docs, labels, benchmark: decontaminate(docs, benchmark),
    "language": lambda docs, *_: fit_language_model(docs).identify(docs),
    "toxicity": lambda docs, labels, _: fit_toxicity_model(docs, labels).score(docs),
    "quality": lambda docs, labels, _: fit_quality_model(docs, labels).grade(
        docs, least_grade=1
    ),
    "exact": lambda docs, *_: mark_exact_duplicates(docs, block_bytes=1 << 18),
    "near": lambda docs, *_: mark_near_duplicates(docs),
    "strings": lambda docs, *_: remove_repeated_strings(docs),
    "licenses": lambda docs, *_: scan_licenses(docs),
    "windows": lambda docs, *_: remove_repeated_windows(docs),
    "mixing": lambda docs, *_: mix_to_targets(docs, {"source": 1.0, "lang": 1.0}, 0.5),
    "pieces": round_trip,
}
STAGES = {f"{name} stage": stage for name, stage in corpus_pipeline.STAGES}


def run_operators_and_stages(spark, data_dir, rows, labels, items):
    """Write the input tables, run all operators and stages concurrently, and return their futures by name."""
    string_type, long_type = pa.string(), pa.int64()
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES, "a.b"], string_type
    )
    tables = {
        "documents": (
            rows,
            dict(
                zip(
                    COLUMNS,
                    (long_type, string_type, string_type, string_type, long_type),
                )
            )
            | extra_columns,
        ),
        "labels": (
            labels,
            {
                "doc_id": long_type,
                "grade": long_type,
                "toxic": long_type,
                "text": string_type,
                "label": string_type,
            },
        ),
        "benchmark": (
            items,
            {"item_id": long_type, "text": string_type, "doc_id": string_type},
        ),
    }
    for name, (table_rows, columns) in tables.items():
        records = [
            dict.fromkeys(columns, "extra") | dict(zip(columns, row))
            for row in table_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    docs, *other_tables = (read_table(spark, data_dir, name) for name in tables)

    @inheritable_thread_target(spark)
    def run(name):
        result = (
            STAGES[name](spark, docs, data_dir)
            if name in STAGES
            else OPERATORS[name](docs, *other_tables)
        )
        return result.columns, result.collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in (*STAGES, *OPERATORS)}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return run_operators_and_stages(
        spark, tmp_path_factory.mktemp("odd"), ROWS, LABELS, [(1, LEAKED), (None, None)]
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return run_operators_and_stages(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd, name):
    columns, rows = odd[name].result()
    assert len({column.lower() for column in columns}) == len(columns)
    assert Counter(row[:5] for row in rows) == Counter(ROWS)
    assert {
        row[column] for row in rows for column in [*INTERNAL_COLUMN_NAMES, "a.b"]
    } == {"extra"}


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_no_rows_with_same_columns(odd, empty, name):
    assert empty[name].result() == (odd[name].result()[0], [])


# For each operator: the columns to check and their expected values, keyed by input text.
EXPECTED_RESULTS = {
    "decontamination": (
        ["n_words", "n_hit", "item_ids"],
        {
            None: [(0, 0, [])],
            "": [(0, 0, [])],
            LEAKED: [(40, 40, ["1"])],
            VERY_LONG_TEXT: [(120_004, 0, [])],
        },
    ),
    "language": (
        ["lang_pred"],
        {
            None: [("und",)],
            "": [("und",)],
            REPEATED: [("en",)] * 3,
            VERY_LONG_TEXT: [("de",)],
        },
    ),
    "toxicity": (
        ["is_toxic", "n_hits"],
        {
            None: [(False, 0)],
            "": [(False, 0)],
            TOXIC_TEXTS[0]: [(True, 2)],
            VERY_LONG_TEXT: [(False, 0)],
        },
    ),
    "quality": (
        ["selected"],
        {
            None: [(False,)],
            "": [(False,)],
            REPEATED: [(True,)] * 3,
            VERY_LONG_TEXT: [(True,)],
        },
    ),
    "exact": (
        ["doc_id", "keep_id", "group_size", "kept"],
        {
            "": [(2, 1, 2, False)],
            REPEATED: [(4, 4, 3, False), (4, 4, 3, True), (None, 4, 3, False)],
            OTHER: [(5, 5, 1, True)],
            "alone": [(None, None, 1, True)],
        },
    ),
    "near": (
        ["doc_id", "n_shingles", "component_id", "kept"],
        {
            None: [(1, 0, 1, True)],
            "": [(2, 0, 2, True)],
            REPEATED: [(4, 36, 4, False), (4, 36, 4, True), (None, 36, 4, False)],
            "alone": [(None, 1, None, True)],
        },
    ),
    "strings": (
        ["n_removed"],
        {
            None: [(0,)],
            REPEATED: [(len(REPEATED),)] * 3,
            OTHER: [(0,)],
            VERY_LONG_TEXT: [(100_000,)],
        },
    ),
    "licenses": (
        ["licenses"],
        {
            None: [([],)],
            "": [([],)],
            VERY_LONG_TEXT: [(["LicenseRef-All-Rights-Reserved"],)],
        },
    ),
    "windows": (
        ["doc_id", "n_removed"],
        {
            None: [(1, 0)],
            REPEATED: [(4, 0), (4, 40), (None, 40)],
            VERY_LONG_TEXT: [(3, 0)],
        },
    ),
    "mixing": (
        ["n_tokens", "probability"],
        {None: [(0, 0.0)], "": [(0, 0.0)], REPEATED: [(40, 0.5)] * 3},
    ),
    "pieces": (
        ["decoded_text"],
        {
            None: [("",)],
            "": [("",)],
            REPEATED: [(REPEATED,)] * 3,
            VERY_LONG_TEXT: [(VERY_LONG_TEXT,)],
        },
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_produce_documented_results(odd, name):
    (_, rows), (columns, expected_by_text) = odd[name].result(), EXPECTED_RESULTS[name]
    for text, expected in expected_by_text.items():
        actual = [
            tuple(row[column] for column in columns) for row in rows if row.text == text
        ]
        assert sorted(actual, key=repr) == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", [9, 10, 11, 12]),
        ("exact_dedup", [1, 4, 5]),
        ("near_dedup", [4, 5]),
        ("decontamination", [6]),
    ],
)
def test_filter_stage_drops_only_matching_rows(odd, name, dropped):
    columns, rows = odd[f"{name} stage"].result()
    assert columns == [*COLUMNS, *INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES, "a.b"]
    assert {value for row in rows for value in row[5:]} == {"extra"}
    assert Counter(row[:5] for row in rows) == Counter(
        row for i, row in enumerate(ROWS) if i not in dropped
    )


def test_mixing_stage_samples_only_non_empty_texts(odd):
    _, rows = odd["mixing stage"].result()
    assert rows and Counter(row[:5] for row in rows) <= Counter(ROWS[2:])
    assert {
        row[column] for row in rows for column in [*INTERNAL_COLUMN_NAMES, "a.b"]
    } == {"extra"}


def test_mixing_stage_balances_sources_and_samples_duplicate_rows_together(spark):
    ids = [*range(3_000)] * 2
    sources = ["large" if doc_id % 4 else None for doc_id in ids]
    constant_columns = dict.fromkeys(["lang", "topic", "url"], ["given"] * len(ids))
    rows = corpus_pipeline.draw_mix(
        spark,
        create_corpus(
            spark, ["two words"] * len(ids), ids, source=sources, **constant_columns
        ),
        "",
    )
    rows = rows.collect()
    assert set(Counter(row.doc_id for row in rows).values()) == {2}
    assert {(row.topic, row.url) for row in rows} == {("given", "given")}
    assert Counter(row.source for row in rows) == pytest.approx(
        {"large": 1_200, None: 1_200}, rel=0.1
    )
