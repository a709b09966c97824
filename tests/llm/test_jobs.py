"""End-to-end tests for the jobs and the pipeline on the sample corpus."""

import hashlib
import os
import re
import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
import sentencepiece
from pyspark import inheritable_thread_target

import corpus_pipeline
from riskloom.llm import queries
from tests.llm.support import create_corpus_database
from tests.llm.test_dedup import reference_dedup_strings, reference_dedup_windows
from tests.llm.test_near_copies import near_copy_groups
from tests.llm.test_scans import contamination
from tests.support import assert_same_rows

JOBS_WITH_SQL = [
    "benchmark_contamination",
    "exact_copies",
    "near_copies",
    "repeated_strings",
    "repeated_windows",
]
JOBS_WITH_SQL += ["source_divergences", "benchmark_search"]
JOBS_WITHOUT_SQL = [
    "document_languages",
    "toxicity_scores",
    "quality_grades",
    "license_notices",
    "source_mix",
]


@pytest.fixture(scope="module")
def results(spark, samples):
    """Run jobs with exact results on the smallest sample, and jobs that train models on one with more labels."""
    run = inheritable_thread_target(spark)(
        lambda job, scale: job(spark, str(samples / scale)).toArrow()
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {"pipeline": pool.submit(run, corpus_pipeline.run, "sf0.01")}
        futures |= {
            name: pool.submit(run, getattr(queries, name), "sf0.01")
            for name in JOBS_WITHOUT_SQL
        }
        exact_jobs = [*JOBS_WITH_SQL, "piece_round_trips"]
        return futures | {
            name: pool.submit(run, getattr(queries, name), "sf0.001")
            for name in exact_jobs
        }


@pytest.fixture
def ask(results, samples):
    """Return a function that runs SQL on the sample tables and a job's output, registered as ``result``."""

    def run_query(name, sql):
        return (
            create_corpus_database(samples / "sf0.01")
            .register("result", results[name].result())
            .sql(sql)
            .fetchall()
        )

    return run_query


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, samples, name):
    actual = results[name].result()
    expected = (
        create_corpus_database(samples / "sf0.001")
        .sql(queries.get_reference_sql(name))
        .to_arrow_table()
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def digest(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def reference_results(name, ids, texts, items):
    """Return a job's expected rows without the ``doc_id`` column. Documents must be sorted by ID."""
    if name == "benchmark_contamination":
        scans = (contamination(text, items) for text in texts)
        return [
            (size, n_hit, len(item_ids), digest(",".join(item_ids)), is_hit)
            for size, n_hit, is_hit, item_ids, *_ in scans
        ]
    if name == "exact_copies":
        normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
        keep_ids = [ids[normalized.index(text)] for text in normalized]
        return [
            (keep_id, normalized.count(text), keep_id == doc_id, digest(text))
            for doc_id, keep_id, text in zip(ids, keep_ids, normalized)
        ]
    if name == "near_copies":
        return [
            (size, ids[component], kept)
            for size, component, kept in near_copy_groups(texts, 85)
        ]
    if name == "repeated_strings":
        deduped = reference_dedup_strings(texts, 200)
        return [
            (size, n_removed, len(spans), digest(remaining))
            for size, n_removed, spans, remaining in deduped
        ]
    if name == "repeated_windows":
        return [
            (size, n_removed, digest(" ".join(remaining)))
            for size, n_removed, _, remaining in reference_dedup_windows(texts, 20)
        ]
    processor = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL_FILE}"
    )
    encoded = processor.encode([text or "" for text in texts])
    return [
        (
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(processor.decode(token_ids)),
        )
        for token_ids in encoded
    ]


@pytest.mark.parametrize("name", [*JOBS_WITH_SQL[:5], "piece_round_trips"])
def test_job_matches_python_reference(results, samples, name):
    database = create_corpus_database(samples / "sf0.001")
    ids, texts = zip(
        *database.sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )
    expected = reference_results(
        name, ids, texts, database.sql("SELECT item_id, text FROM benchmark").fetchall()
    )
    assert sorted(zip(*results[name].result().to_pydict().values())) == [
        (doc_id, *row) for doc_id, row in zip(ids, expected)
    ]


@pytest.mark.parametrize(
    ("name", "folds", "fold", "table", "spoiled"),
    [
        ("document_languages", 3, 1, "documents", {"lang": "xx"}),
        ("toxicity_scores", 5, 0, "labels", {"toxic": 1}),
        ("quality_grades", 5, 0, "labels", {"quality": 0}),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, samples, results, tmp_path, name, folds, fold, table, spoiled
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    for table_name in ("documents", "labels"):
        shutil.copyfile(
            samples / "sf0.01" / f"{table_name}.parquet",
            tmp_path / f"{table_name}.parquet",
        )
    df = create_corpus_database(samples / "sf0.01").table(table).df()
    df.loc[df.doc_id.map(is_held_out), list(spoiled)] = list(spoiled.values())
    df.to_parquet(tmp_path / f"{table}.parquet")
    actual = getattr(queries, name)(spark, str(tmp_path)).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in actual)
    baseline = sorted(zip(*results[name].result().to_pydict().values()))
    assert sorted(map(list, actual)) == [
        [pytest.approx(value, abs=1e-3) for value in row] for row in baseline
    ]


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_one_row_per_document(ask, name):
    assert ask(name, "SELECT doc_id FROM result ORDER BY 1") == ask(
        name, "SELECT doc_id FROM documents ORDER BY 1"
    )


@pytest.mark.parametrize(
    ("name", "truth", "is_right", "least_share"),
    [
        ("document_languages", "documents", "lang_pred = lang", 0.99),
        ("toxicity_scores", "labels", "predicted = toxic", 0.97),
        ("quality_grades", "labels", "selected::INT = quality", 0.97),
    ],
)
def test_held_out_accuracy_meets_threshold(ask, name, truth, is_right, least_share):
    sql = f"SELECT avg(({is_right})::INT) FROM result JOIN {truth} USING (doc_id) WHERE held_out"
    assert ask(name, sql)[0][0] >= least_share


def test_license_notices_match_regex_search(ask):
    sql = """
        SELECT DISTINCT licenses, regexp_extract(text, 'Apache License|BY-NC|GNU General|MIT License|rights reserved')
        FROM result JOIN documents USING (doc_id) ORDER BY ALL"""
    assert ask("license_notices", sql) == [
        ([], ""),
        (["Apache-2.0"], "Apache License"),
        (["CC-BY-NC-4.0"], "BY-NC"),
        (["GPL-3.0"], "GNU General"),
        (["LicenseRef-All-Rights-Reserved"], "rights reserved"),
        (["MIT"], "MIT License"),
    ]


def test_default_mix_balances_tokens_across_sources(ask):
    sql = "SELECT sum(n_tokens * probability) / (SELECT sum(n_tokens) FROM result) FROM result GROUP BY source"
    shares = [share for (share,) in ask("source_mix", sql)]
    assert shares == pytest.approx(
        [queries.MIX_SHARE / len(shares)] * len(shares), rel=0.01
    )
    assert ask("source_mix", "SELECT DISTINCT unnest(unmet_targets) FROM result") == []


def test_pipeline_removes_duplicates_contamination_and_insults(ask):
    """Search for insults directly, since a few junk texts in the sample are labelled toxic but contain none."""
    sql = f"""
        SELECT count(*), count_if(NOT kept), count_if(contaminated), avg(toxic) / (SELECT avg(toxic) FROM labels),
               count_if(regexp_matches(text, 'clown|disgusting|idiot|pathetic|stupid|worthless', 'i'))
        FROM result
        JOIN ({queries.get_reference_sql("exact_copies")}) USING (doc_id)
        JOIN ({queries.get_reference_sql("benchmark_contamination")}) USING (doc_id)
        LEFT JOIN labels USING (doc_id)"""
    [(n_sampled, n_duplicates, n_contaminated, relative_toxic_rate, n_insults)] = ask(
        "pipeline", sql
    )
    assert (
        n_sampled > 250
        and n_duplicates == n_contaminated == n_insults == 0
        and relative_toxic_rate < 0.25
    )
