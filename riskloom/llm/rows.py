"""Helpers for assigning unique document keys and adding result columns to DataFrames with arbitrary schemas."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import materialize, short_lived

# Matches every run of ASCII whitespace except a single space, which avoids one match per word.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty().cast("binary")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count()
        if (name := f"{prefix}_{n}") not in existing_names
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns with the same names."""
    temp_col = get_unused_column_name(df, "found")
    return _flatten_struct(df.withColumn(temp_col, struct), temp_col)


def filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` and return exactly the input columns, preserving any that it would overwrite."""
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"own_{n}"
        for n, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def _has_unique_non_null_ids(docs: DataFrame) -> bool:
    id_counts = docs.select("doc_id").groupBy("doc_id").count()
    return id_counts.where(F.col("doc_id").isNull() | (F.col("count") > 1)).count() == 0


class KeyedDocuments:
    """Documents with a unique, non-null 64-bit ``key`` that increases with ``doc_id``.

    Unique, non-null ids are used directly as keys, at the cost of one scan of that column. Otherwise the
    table is sorted, assigned surrogate keys and materialized, so that keys are stable across task retries.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._key = key_col = get_unused_column_name(docs, "key")
        if _has_unique_non_null_ids(docs):
            self._docs = docs.withColumn(key_col, F.col("doc_id").cast("bigint"))
            return
        with short_lived(docs.sparkSession) as materialize_result:
            numbered_docs = materialize(
                docs.withColumn(key_col, F.monotonically_increasing_id())
            )
            sorted_docs = numbered_docs.orderBy(
                F.asc_nulls_last("doc_id"), F.xxhash64("text"), key_col
            )
            self._docs = materialize_result(
                sorted_docs.withColumn(key_col, F.monotonically_increasing_id())
            )

    @property
    def texts(self) -> DataFrame:
        """A projection of ``key``, ``doc_id`` and ``text``, to avoid column name collisions in operators."""
        return self._docs.select(F.col(self._key).alias("key"), "doc_id", "text")

    def with_findings(self, findings: DataFrame) -> DataFrame:
        """Left join the documents to ``findings``, which must have at most one row per ``key``.

        Findings grow with the corpus, so they are never broadcast. They are the build side of a
        shuffle hash join, which avoids sorting the texts.
        """
        temp_col = get_unused_column_name(self._docs, "found")
        fields = F.struct(*(column for column in findings.columns if column != "key"))
        nested_findings = findings.select(
            F.col("key").alias(self._key), fields.alias(temp_col)
        ).hint("shuffle_hash")
        return _flatten_struct(
            self._docs.join(nested_findings, self._key, "left").drop(self._key),
            temp_col,
        )
