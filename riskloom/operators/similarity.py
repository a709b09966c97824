"""Exact Jaccard set similarity join that avoids comparing all sets that share a frequent item.

With items ordered by ascending frequency, two similar sets must share an item in their prefixes (prefix
filtering; Bayardo, Ma and Srikant, 2007). A set may still contain only frequent items, such as days
on which a client paid the bank's biggest merchant. Large groups are therefore split by their
members' next shared item, until each group is small or already shares the required overlap.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup
from riskloom.operators.ranks import value_ranks
from riskloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_if_needed,
)

# For groups of up to this many sets, pairwise comparison is cheaper than splitting further.
SMALL_GROUP = 16

_ITEMS_PER_BLOCK = 1024


def _with_count(
    df: DataFrame, keys: Sequence[str], name: str, min_count: int
) -> DataFrame:
    """Add the row count per key as column ``name``, keeping keys with at least ``min_count`` rows."""
    key_counts = (
        df.groupBy(*keys).agg(F.count("*").alias(name)).where(F.col(name) >= min_count)
    )
    return lookup(df, key_counts, keys, "inner")


def _prefixes(
    items: DataFrame, item_cols: Sequence[str], min_shared: int, min_similarity: float
) -> DataFrame:
    """Return each set's prefix: the items that can be among the first ``min_shared`` shared with a similar set.

    ``rarity`` identifies the item and decreases along the sort order. ``spare`` is the number of later
    items, minus the number that must follow the first ``min_shared`` matches to reach the required overlap.
    """
    tiebreak = F.shiftrightunsigned(F.xxhash64(*item_cols), 11) / 2**53
    item_rarity = items.select(
        "owner", "size", (-F.col("frequency") - tiebreak).alias("rarity")
    )
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.col("size") * min_similarity - 1e-9)
    )
    slack = F.col("below") + F.col("weight") - 1 - (min_overlap - min_shared)
    ranked = value_ranks(item_rarity, ["owner", "size"], "rarity")
    return ranked.select(
        "owner", "size", "rarity", "weight", slack.alias("spare")
    ).where(F.col("spare") >= 0)


def _refine_groups(members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Assign each member to one subgroup per subsequent item in its prefix."""
    last_block = F.floor(F.col("spare") / _ITEMS_PER_BLOCK)
    member_blocks = members.select(
        "owner",
        "group",
        F.col("spare").alias("had"),
        F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
    )
    # If items tie on rarity, either may follow the other.
    is_later_item = (F.col("spare") < F.col("had")) | (
        (F.col("spare") == F.col("had")) & (F.col("weight") > 1)
    )
    extended = member_blocks.join(
        prefixes.withColumn("block", last_block), ["owner", "block"]
    ).where(is_later_item)
    return extended.select(
        "owner", "size", F.xxhash64("group", "rarity").alias("group"), "spare"
    )


def _candidate_pairs(
    prefixes: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return a superset of the similar pairs ``a`` < ``b``, with the sum of their set sizes as ``sizes``."""
    members = prefixes.select(
        "owner", "size", F.xxhash64("rarity").alias("group"), "spare"
    )
    pair_dfs = []
    for remaining_overlap in reversed(range(min_shared)):
        members = _with_count(
            materialize_if_needed(members.where(F.col("spare") >= remaining_overlap)),
            ["group"],
            "crowd",
            2,
        )
        needs_split = F.lit(remaining_overlap > 0) & (
            F.col("crowd") > F.greatest(F.lit(SMALL_GROUP), F.col("spare"))
        )
        members, split_count = materialize_with_count(members, needs_split)
        unsplit_members = members.where(~needs_split).select(
            "group", F.struct("owner", "size").alias("other")
        )
        pair_dfs.append(lookup(members, unsplit_members, ["group"], "inner"))
        if not split_count:
            break
        members = _refine_groups(members.where(needs_split), prefixes)
    passes_size_filter = (
        F.least("size", "other.size") / F.greatest("size", "other.size")
        >= min_similarity
    )
    return (
        reduce(DataFrame.unionByName, pair_dfs)
        .where((F.col("owner") != F.col("other.owner")) & passes_size_filter)
        .select(
            F.least("owner", "other.owner").alias("a"),
            F.greatest("owner", "other.owner").alias("b"),
            (F.col("size") + F.col("other.size")).alias("sizes"),
        )
        .distinct()
    )


def similar_sets(
    memberships: DataFrame,
    min_shared: int,
    min_similarity: float,
    *shared_item_aggs: Column
) -> DataFrame:
    """Return all set pairs ``a`` < ``b`` that meet the minimum ``shared`` item count and Jaccard ``similarity``.

    Args:
        memberships: Distinct rows, each with a set's ``owner`` and the columns that identify one of its items.
        shared_item_aggs: Aggregate expressions over the item columns of each pair's shared items.
    """
    item_cols = [name for name in memberships.columns if name != "owner"]
    with_set_size = materialize_if_needed(
        _with_count(materialize_if_needed(memberships), ["owner"], "size", min_shared)
    )
    items = materialize(_with_count(with_set_size, item_cols, "frequency", 2))
    prefixes = materialize(_prefixes(items, item_cols, min_shared, min_similarity))
    candidates = _candidate_pairs(prefixes, min_shared, min_similarity)
    shared_count = F.count("*")
    return (
        lookup(
            items.select(F.col("owner").alias("a"), *item_cols),
            candidates,
            ["a"],
            "inner",
        )
        .join(items.select(F.col("owner").alias("b"), *item_cols), ["b", *item_cols])
        .groupBy("a", "b", "sizes")
        .agg(
            shared_count.alias("shared"),
            (shared_count / (F.col("sizes") - shared_count)).alias("similarity"),
            *shared_item_aggs
        )
        .where(
            (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)
        )
        .drop("sizes")
    )
