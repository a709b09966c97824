"""Exact deduplication by deterministic ID assignment, using only DataFrame operations.

Texts are split into blocks, and equal blocks are assigned the same integer ID by sorting. Adjacent IDs are
then paired and assigned new IDs until a single ID represents the whole text (Karp, Miller and Rosenberg,
"Rapid identification of repeated patterns in strings, trees and arrays", 1972). Two texts get the same
final ID if and only if they are equal: values are compared directly, so hash collisions cannot cause a match.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import KeyedDocuments, collapse_whitespace, text_or_empty
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize, materialize_with_count, short_lived

# Maximum number of frequent values that get their IDs from a broadcast table. Any other value then
# accounts for under 0.1% of the rows. This affects performance only, not the result.
_MAX_FREQUENT_VALUES = 1_000
# Frequent values are detected in a 1% sample: the documents whose key hashes below this threshold.
_SAMPLE_HASH_THRESHOLD = -(2**63) + 2**64 // 100
_MIN_SAMPLE_OCCURRENCES = 3

_POSITION_COLUMNS = ["key", "doc_id", "position", "last_position"]


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split each normalized text into one ``value`` row per block. An empty text yields one empty block."""
    normalized = texts.select(
        "key",
        "doc_id",
        collapse_whitespace(text_or_empty()).cast("binary").alias("bytes"),
    )
    last_position = F.floor(
        F.greatest(F.length("bytes") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    exploded = normalized.withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_position))
    )
    block = F.col("bytes").substr(
        F.col("position") * block_bytes + 1, F.lit(block_bytes)
    )
    return exploded.withColumns(
        {"last_position": last_position, "value": block}
    ).select(*_POSITION_COLUMNS, "value")


def _pairs(value_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into one ``value``. A trailing unpaired ID is padded with null."""
    parent_positions = [
        F.shiftright(name, 1).alias(name) for name in ("position", "last_position")
    ]
    child_ids = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    return value_ids.groupBy("key", "doc_id", *parent_positions).agg(
        F.array(*child_ids).alias("value")
    )


def _assign_frequent_value_ids(blocks: DataFrame) -> DataFrame:
    """Assign negative IDs to values that are frequent enough to skew the sort."""
    sample_counts = (
        blocks.where(F.xxhash64("key") < _SAMPLE_HASH_THRESHOLD)
        .groupBy("value")
        .count()
    )
    frequent_values = (
        sample_counts.where(F.col("count") >= _MIN_SAMPLE_OCCURRENCES)
        .orderBy(F.desc("count"), "value")
        .limit(_MAX_FREQUENT_VALUES)
    )
    return frequent_values.select(
        "value", (-1 - F.monotonically_increasing_id()).alias("frequent_name")
    )


def _assign_value_ids(blocks: DataFrame) -> DataFrame:
    """Replace each ``value`` with an integer ID in the ``name`` column.

    Frequent values use their broadcast ID, and the rest use the row ID of their first occurrence after
    sorting. That row ID does not depend on the order of equal rows, so task retries produce the same IDs.
    """
    is_rare = F.col("frequent_name").isNull()
    salted = blocks.join(
        F.broadcast(_assign_frequent_value_ids(blocks)), "value", "left"
    )
    salted = salted.withColumns(
        {
            "value": F.when(is_rare, F.col("value")),
            "salt": F.when(~is_rare, F.col("key")),
        }
    )
    sorted_blocks = salted.repartition("value", "salt").sortWithinPartitions(
        "value", "salt"
    )
    numbered = sorted_blocks.withColumn("place", F.monotonically_increasing_id())
    first_row_id = F.min("place").over(Window.partitionBy("value", "salt"))
    return numbered.select(
        *_POSITION_COLUMNS, F.coalesce("frequent_name", first_row_id).alias("name")
    )


def _compute_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return each text's final ID (``name``) and the ``level`` that assigned it.

    Each level halves a text's row count, rounding up.
    """
    blocks = _split_into_blocks(texts, block_bytes)
    finished = []
    has_multiple_blocks = F.col("last_position") > 0
    for level in itertools.count():
        value_ids, pending_count = materialize_with_count(
            _assign_value_ids(blocks), has_multiple_blocks
        )
        finished.append(
            value_ids.where(~has_multiple_blocks).select(
                "key", "doc_id", F.lit(level).alias("level"), "name"
            )
        )
        if not pending_count:
            return materialize(reduce(DataFrame.unionByName, finished))
        blocks = _pairs(value_ids.where(has_multiple_blocks))


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 2_048) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    The text is shuffled once, in blocks, so neither very long documents nor large duplicate groups cause
    task skew. Later levels shuffle only integers.

    Returns:
        The documents with ``keep_id`` (the smallest ID in the group), ``group_size`` and ``kept``,
        replacing any existing columns with those names. Null and empty texts form one group. Exactly one
        row per group is marked as kept, even among identical rows. A row with a null ID is kept only if
        all IDs in its group are null.
    """
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be at least 1, not {block_bytes}")
    keyed_docs = KeyedDocuments(docs)
    with short_lived(docs.sparkSession) as persist_result:
        content_ids = _compute_content_ids(keyed_docs.texts, block_bytes)
        groups = content_ids.groupBy("level", "name").agg(
            F.min("key").alias("first_key"),
            F.min("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        duplicates = lookup(
            content_ids,
            materialize(groups.where(F.col("group_size") > 1)),
            ["level", "name"],
            "inner",
        )
        duplicates = persist_result(
            duplicates.select(
                "key",
                "keep_id",
                "group_size",
                (F.col("key") == F.col("first_key")).alias("kept"),
            )
        )
    singleton_defaults = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1),
        "kept": F.lit(True),
    }
    return keyed_docs.with_findings(duplicates).withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in singleton_defaults.items()
        }
    )
