"""Exact similarity join over MinHash candidates that pivot comparisons left unconnected.

These candidate groups come from boilerplate and templated text, and most of their pairs are not
near-duplicates. Such pairs are pruned in bulk, using bounds that produce no false negatives:

1. A shingle exclusive to one component cannot link two. Components with too few shared shingles are pruned.
2. Shared shingles are sorted by ascending frequency. The first one that two near-duplicates share is in a
   short *prefix* of both, and its position bounds the size of the match (Xiao, Wang, Lin and Yu,
   "Efficient similarity joins for near duplicate detection", 2008).
3. Documents that share a prefix shingle are compared in tiles of bounded size, skipping comparisons within
   their largest component. Each tile pair emits only the edges that connect components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import mark_duplicate_rows, sizes_to_group_ids, mark_run_starts
from riskloom.llm.minhash import SimilarityConfig
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize

# Approximate tile capacity in documents and shingles; whichever limit is reached first applies.
TILE_DOCS = 1_024
TILE_SHINGLES = 500_000

# Members of a component share most of their shingles, so frequency lookups use batches of this many documents.
_BATCH_DOCS = 128
_BATCH_KEYS = ["component", "batch"]

_COLUMNS_PER_CHUNK = 2_048


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame as one file per core, since shuffles sized for text would leave many small files."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def smallest_member() -> Column:
    """Return an aggregate that selects the ``key`` with the lowest ``n_shingles``, breaking ties consistently across groups."""
    # Pack the ordering into one integer; a struct would force a sort-based aggregation.
    return F.min_by(
        "key", F.shiftleft("n_shingles", 32) + F.pmod("key", F.lit(1 << 32))
    )


def has_multiple_components() -> Column:
    """Return an aggregate that is true if a group has more than one distinct ``component``."""
    return F.min("component") < F.max("component")


def _hash_partition_id(parts: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(parts))


def _load(shingle_count_col: str, max_docs: int) -> Column:
    """Return the fraction of a batch's or tile's capacity that a document uses."""
    return F.greatest(F.col(shingle_count_col) / TILE_SHINGLES, F.lit(1 / max_docs))


def _count_shingles(batches: DataFrame) -> DataFrame:
    """Compute ``frequency`` per ``shingle`` for cross-component shingles, and as a total per ``component`` for the rest."""
    owner = F.when(~has_multiple_components(), F.min("component")).alias("owner")
    by_shingle = batches.select(
        "component", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(F.count("*").alias("frequency"), owner)
    group_keys = F.col("owner").alias("component"), F.when(
        F.col("owner").isNull(), F.col("shingle")
    ).alias("shingle")
    return materialize_compacted(
        by_shingle.groupBy(*group_keys).agg(F.sum("frequency").alias("frequency"))
    )


def _sort_shingles_by_rarity(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Collect each batch's cross-component shingles into ``by_rarity``, pruning components that have too few."""
    all_shingles = F.array_distinct(F.flatten(F.collect_list("shingles"))).alias(
        "shingles"
    )
    min_overlap = config.least_shared(F.min("n_shingles")).alias("needed")
    batches = materialize(members.groupBy(_BATCH_KEYS).agg(all_shingles, min_overlap))
    shingle_counts = _count_shingles(batches)
    exclusive_limits = batches.groupBy("component").agg(
        (F.sum(F.size("shingles")) - F.min("needed")).alias("spare")
    )
    exclusive_counts = shingle_counts.where(F.col("shingle").isNull()).drop("shingle")
    candidates = materialize_compacted(
        exclusive_limits.join(exclusive_counts, "component", "left").where(
            "coalesce(frequency, 0) <= spare"
        )
    )
    batch_shingles = lookup(batches, candidates, ["component"], "left_semi").select(
        *_BATCH_KEYS, F.explode("shingles").alias("shingle")
    )
    shared_shingles = lookup(
        batch_shingles,
        shingle_counts.where(F.col("shingle").isNotNull()).drop("component"),
        ["shingle"],
        "inner",
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    return shared_shingles.groupBy(_BATCH_KEYS).agg(by_rarity.alias("by_rarity"))


def _with_common_shingles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return members that may have a near-duplicate in another component, with their ``common`` shingles, rarest first."""
    batch_counts = members.groupBy("component").agg(
        F.ceil(F.sum(_load("n_shingles", _BATCH_DOCS))).alias("batches")
    )
    members = lookup(
        members, materialize_compacted(batch_counts), ["component"], "inner"
    ).withColumn("batch", _hash_partition_id("batches"))
    common = F.array_intersect("by_rarity", "shingles").alias("common")
    with_common = members.join(
        _sort_shingles_by_rarity(members, config), _BATCH_KEYS
    ).select(*_BATCH_KEYS, "key", "n_shingles", common)
    return materialize(with_common).where(
        F.size("common") >= config.least_shared(F.col("n_shingles"))
    )


def _build_candidate_groups(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build candidate groups that cover every near-duplicate pair, each keyed by its smallest member as ``pivot``."""
    size = F.col("n_shingles")
    position = F.col("place")
    prefix = F.slice(
        "common", 1, (F.size("common") - config.least_shared(size) + 1).cast("int")
    )
    members = members.withColumns(
        {"prefix": prefix, "n_common": F.size("common")}
    ).drop("common")
    prefix_index = materialize_compacted(
        members.select(
            *_BATCH_KEYS,
            "key",
            size,
            "n_common",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy(*_BATCH_KEYS, "shingle")
        .agg(
            smallest_member().alias("key"),
            F.min(size).alias("n_shingles"),
            F.max(config.largest_partner(size, F.col("n_common") - position)).alias(
                "room"
            ),
        )
    )
    buckets = prefix_index.groupBy("shingle").agg(
        smallest_member().alias("pivot"),
        F.min(size).alias("least_size"),
        F.max("room").alias("most_room"),
        has_multiple_components().alias("is_open"),
    )
    buckets = materialize_compacted(
        buckets.where("is_open AND least_size <= most_room")
    )
    size_filtered = lookup(prefix_index, buckets, ["shingle"], "inner").where(
        "least_size <= room AND n_shingles <= most_room"
    )
    pivot_shingles = size_filtered.groupBy(*_BATCH_KEYS, "pivot").agg(
        F.collect_list("shingle").alias("wanted")
    )
    candidates = members.join(pivot_shingles, _BATCH_KEYS).where(
        F.arrays_overlap("prefix", "wanted")
    )
    return materialize_compacted(
        candidates.select("pivot", "key", "component", "n_common")
    )


def _tile_pairs(groups: DataFrame) -> DataFrame:
    """Explode each member into one row per tile pair (``low``, ``high``) in which it must be compared."""
    loads = groups.groupBy("pivot", "component").agg(
        F.sum(_load("n_common", TILE_DOCS)).alias("load")
    )
    tile_counts = loads.groupBy("pivot").agg(
        F.max_by("component", "load").alias("main"),
        F.ceil(F.max("load")).alias("main_tiles"),
        F.ceil(F.sum("load") - F.max("load")).alias("other_tiles"),
    )
    is_main = F.col("component") == F.col("main")
    other_tiles = F.col("other_tiles")
    with_tile_counts = lookup(
        groups,
        materialize_compacted(tile_counts.where(other_tiles > 0)),
        ["pivot"],
        "inner",
    )
    tile = F.when(is_main, other_tiles + _hash_partition_id("main_tiles")).otherwise(
        _hash_partition_id("other_tiles")
    )
    partner_tiles = F.sequence(
        F.lit(0),
        F.when(is_main, other_tiles).otherwise(other_tiles + F.col("main_tiles")) - 1,
    )
    pairs = with_tile_counts.select(
        "pivot",
        "key",
        "component",
        tile.alias("tile"),
        F.explode(partner_tiles).alias("partner"),
    )
    pair_keys = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    return (
        pairs.where(F.col("tile") != F.col("partner"))
        .withColumns(pair_keys)
        .drop("tile", "partner")
    )


def _compute_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are exact."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    is_shared = mark_duplicate_rows(is_run_start)
    rows = sizes_to_group_ids(sets.value_lengths().to_numpy())[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared])
    counts = np.zeros((len(sets), len(sets)), np.int32)
    chunk_starts = np.flatnonzero(mark_run_starts(columns // _COLUMNS_PER_CHUNK))
    for chunk_rows, chunk_columns in zip(
        np.split(rows, chunk_starts)[1:],
        np.split(columns % _COLUMNS_PER_CHUNK, chunk_starts)[1:],
    ):
        incidence = np.zeros((len(sets), chunk_columns[-1] + 1), np.float32)
        incidence[chunk_rows, chunk_columns] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def _find_spanning_edges(tiles: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return spanning edges over the components connected by near-duplicates in a tile pair."""
    sizes = tiles["n_shingles"].to_numpy()
    components = tiles["component"].to_numpy()
    labels = components.copy()
    for i, overlaps in enumerate(
        _compute_intersection_sizes(tiles["common"].combine_chunks())
    ):
        linked_labels = np.append(
            labels[config.links(overlaps.astype(np.int64), sizes + sizes[i])], labels[i]
        )
        if linked_labels.min() < linked_labels.max():
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    changed = labels != components
    return pa.table(
        list(np.unique([components[changed], labels[changed]], axis=1)), ["src", "dst"]
    )


def find_cross_component_edges(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (``src``, ``dst``) edges that connect all components linked by a near-duplicate pair.

    The cost is linear, except where thousands of unlinked documents still share a prefix shingle.

    Args:
        members: A materialized DataFrame of ``key``, ``component``, ``n_shingles`` and the full ``shingles`` set.
    """
    members = _with_common_shingles(members, config)
    tiles = materialize(_tile_pairs(_build_candidate_groups(members, config)))
    return (
        lookup(tiles, members.select("key", "n_shingles", "common"), ["key"], "inner")
        .groupBy("pivot", "low", "high")
        .applyInArrow(
            lambda pair: _find_spanning_edges(pair, config), "src bigint, dst bigint"
        )
    )
