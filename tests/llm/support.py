"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.sources.scratch import create_parameter_table

SYLLABLES = {
    "en": "th the ing er an on ou ea sh wh ly st ed".split(),
    "de": "sch ung ein ch keit ü ö ß ver ge tz pf ie".split(),
    "nl": "ij oe aa ui sch ge ver kj oo ee lijk tje".split(),
    "fr": "eau è é oi ment que eux ç ai ier ou ê".split(),
    "es": "ción ñ os ll rr ado ue mente í ó ez ja".split(),
    "ka": "ა ბე გი დო ვუ ზა თე კი ლო მუ".split(),
}

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\x00", "ü" * 300, "a" * 1_000, "so " * 400]


def generate_words(
    rng: random.Random, num_words: int, language: str = "en"
) -> list[str]:
    """Generate pseudo-words from the syllables of the given language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate a text of ``num_words`` pseudo-words."""
    return " ".join(generate_words(rng, num_words, language))


def split(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **further,
) -> DataFrame:
    """Create a DataFrame of documents with optional extra string columns. IDs default to a zero-based sequence."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": texts,
        **further,
    }
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} string" for name in ("text", *further))]
    )
    return create_parameter_table(spark, columns, schema)


def collect_ordered(df: DataFrame, *columns: str) -> list[Row]:
    """Collect the given columns, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    return [Row(*columns)(*row[1:]) for row in rows]


def find_contiguous_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    positions = set(positions)
    starts, stops = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [(start, stop + 1) for start, stop in zip(starts, stops)]


def create_corpus_database(directory) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with views over the corpus tables in a directory."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
    return connection
