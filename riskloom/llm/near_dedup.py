"""Near-duplicate detection: generate candidates with circulant MinHash LSH and verify them on full shingle sets.

A single LSH bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Documents with identical shingle sets form an equivalence *class* with one representative. Shingle sets
   are materialized once for the classes that share at least one bucket.
2. Bands are processed in two rounds. In each round, one representative per component and bucket is
   verified against the bucket's smallest member, the *pivot*. The first few bands collapse a large group
   of near-duplicates, so it contributes only one row to each remaining band.
3. Components that still share a bucket are passed to :mod:`riskloom.llm.crowds` to find all remaining edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.crowds import (
    find_cross_component_edges,
    materialize_compacted,
    smallest_member,
    has_multiple_components,
)
from riskloom.llm.minhash import SimilarityConfig
from riskloom.llm.rows import KeyedDocuments, text_bytes
from riskloom.operators.graphs import connected_components
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    short_lived,
)

_INITIAL_BANDS = 2


def _explode_lsh_buckets(classes: DataFrame, band_offset: int, bands: int) -> DataFrame:
    """Return one row per class and ``bucket`` for ``bands`` bands, starting at ``band_offset``."""
    return classes.withColumn(
        "bucket", F.explode(F.slice("bands", band_offset + 1, bands))
    ).drop("bands")


def _find_candidates(classes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the classes that share at least one bucket with another class."""
    buckets = _explode_lsh_buckets(classes, 0, config.bands).groupBy("bucket")
    singleton_buckets = buckets.agg(
        F.min("key").alias("key"), F.count("*").alias("members")
    ).where("members = 1")
    isolated_keys = (
        singleton_buckets.groupBy("key").count().where(F.col("count") == config.bands)
    )
    return materialize_compacted(
        classes.join(isolated_keys.hint("shuffle_hash"), "key", "left_anti")
    )


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each component's representative in a bucket (``src``) to the pivot (``dst``)."""
    min_size = F.min("n_shingles")
    representatives = members.groupBy("bucket", "component").agg(
        smallest_member().alias("key"), min_size.alias("n_shingles")
    )
    representatives = materialize_compacted(representatives)
    buckets = representatives.groupBy("bucket").agg(
        smallest_member().alias("pivot"),
        min_size.alias("pivot_size"),
        has_multiple_components().alias("is_open"),
    )
    pairs = lookup(
        representatives,
        materialize_compacted(buckets.where("is_open")),
        ["bucket"],
        "inner",
    ).where("key != pivot")
    pairs = pairs.where(F.col("pivot_size") >= config.least_shared(F.col("n_shingles")))
    pairs = materialize_compacted(pairs.select("key", "pivot").distinct())
    # Join the pivot's shingles last so they are sent to each task once, however many pairs use them there.
    shingle_pairs = lookup(
        shingle_sets.join(pairs, "key"),
        shingle_sets.toDF("pivot", "pivot_shingles"),
        ["pivot"],
        "inner",
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    is_match = config.links(overlap, F.size("shingles") + F.size("pivot_shingles"))
    verified = shingle_pairs.select(
        F.col("key").alias("src"), F.col("pivot").alias("dst"), is_match.alias("linked")
    )
    return materialize_compacted(verified).where("linked").drop("linked")


def _merge_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel each ``component`` that appears as a ``node`` in ``components`` with its merged component."""
    joined = lookup(
        df,
        components.select("node", "component").toDF("component", "merged"),
        ["component"],
    )
    return materialize(
        joined.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    )


def _find_unresolved_classes(classes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the classes whose component shares a bucket with another component."""
    memberships = materialize_compacted(
        _explode_lsh_buckets(classes, 0, config.bands)
        .select("bucket", "component")
        .distinct()
    )
    shared_buckets = materialize_compacted(
        memberships.groupBy("bucket").count().where("count > 1")
    )
    components = (
        lookup(memberships, shared_buckets, ["bucket"], "left_semi")
        .select("component")
        .distinct()
    )
    return lookup(
        classes.drop("bands"),
        materialize_compacted(components),
        ["component"],
        "left_semi",
    )


def _merges(
    classes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Return connected-component mappings that, applied in order, assign each class to its near-duplicate group."""
    classes = _find_candidates(classes, config)
    texts = texts.join(classes.select("key").hint("shuffle_hash"), "key", "left_semi")
    shingle_sets = materialize(
        texts.select("key", config.shingles(text_bytes()).alias("shingles"))
    )
    initial_edges = _find_pivot_edges(
        _explode_lsh_buckets(classes, 0, _INITIAL_BANDS), shingle_sets, config
    )
    contracted = _merge_components(
        classes,
        materialize_compacted(
            initial_edges.groupBy("src").agg(F.min("dst")).toDF("node", "component")
        ),
    )
    remaining_edges = _find_pivot_edges(
        _explode_lsh_buckets(contracted, _INITIAL_BANDS, config.bands),
        shingle_sets,
        config,
    )
    pivot_components = connected_components(initial_edges.unionByName(remaining_edges))
    unresolved, n_unresolved = materialize_with_count(
        shingle_sets.join(
            _find_unresolved_classes(
                _merge_components(classes, pivot_components), config
            ),
            "key",
        )
    )
    release(shingle_sets)
    if not n_unresolved:
        return [pivot_components]
    return [
        pivot_components,
        connected_components(
            materialize_compacted(find_cross_component_edges(unresolved, config))
        ),
    ]


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Every edge is verified on the full shingle sets. Bucket sizes are not capped: every pair that shares a
    band is either verified, already known to be connected, or proven to be below the similarity threshold.

    Returns:
        The documents with ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``,
        replacing any existing columns with those names. A text that is null or has no words has no shingles
        and matches nothing. Exactly one row per group is kept, even among duplicate rows. A row with a
        null id is kept only if no other row in its group has an id.
    """
    keyed = KeyedDocuments(docs)
    with short_lived(docs.sparkSession) as keep:
        sketches = keyed.texts.select(
            "key", "doc_id", config.sketch(text_bytes()).alias("sketch")
        )
        sketches = materialize(sketches.select("key", "doc_id", "sketch.*"))
        non_empty = sketches.where(F.col("n_shingles") > 0)
        representatives = materialize_compacted(
            non_empty.groupBy("digest").agg(F.min("key").alias("component"))
        )
        assignments = materialize(
            lookup(non_empty, representatives, ["digest"], "inner").drop(
                "digest", "doc_id"
            )
        )
        classes = assignments.where(F.col("key") == F.col("component"))
        assignments = assignments.drop("bands")
        for components in _merges(classes, keyed.texts, config):
            assignments = _merge_components(assignments, components)
        with_component_ids = lookup(
            assignments,
            sketches.select("key", "doc_id").toDF("component", "component_id"),
            ["component"],
        )
        results = keep(
            with_component_ids.withColumn(
                "kept", F.col("key") == F.col("component")
            ).drop("component")
        )
    defaults = {
        "n_shingles": F.lit(0),
        "component_id": F.col("doc_id"),
        "kept": F.lit(True),
    }
    return keyed.with_findings(results).withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
