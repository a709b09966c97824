"""Measure vocabulary divergence between sources within each language, and find each source's distinctive terms.

The metric is triangular discrimination, the sum of ``(p - q)**2 / (p + q)`` over smoothed term shares
(relative frequencies). Shares are integers in parts per billion and every division rounds down, so results
are exact and comparable across runs.

The all-pairs comparison is a row-wise sparse matrix product (Gustavson, "Two fast algorithms for sparse
matrices", 1978): each source's terms are looked up in an inverted index and scatter-added into one dense
accumulator per peer, so posting pairs are never emitted. A term missing from a source takes that source's
*baseline* share. The sum is initialized as if all terms were missing from both sources, then corrected for
the terms present in either.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import sizes_to_offsets, concat_ranges
from riskloom.llm.rows import text_bytes
from riskloom.llm.texts import WordSpans, byte_class, chunks
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import materialize, short_lived

SCALE = 1_000_000_000

# A tile compares two blocks of sources on one slice of the vocabulary. These set the approximate number of
# sources per block, and of postings per block in each slice.
BLOCK_SOURCES = 256
SLICE_POSTINGS = 200_000

_LETTERS = byte_class(rb"[a-z\x80-\xFF]")
_CHUNK_BYTES = 8 << 20
_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "low", "high", "slice"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term counts and document frequencies by language and source for each chunk of documents."""
    for batch in batches:
        for texts in chunks(batch["text"], bytes.lower, _CHUNK_BYTES):
            langs, sources = (batch[name][texts.rows] for name in _GROUP_KEYS)
            codes = [
                column.dictionary_encode().indices.to_numpy()
                for column in (langs, sources)
            ]
            _, first_rows, group_ids = np.unique(
                codes, axis=1, return_index=True, return_inverse=True
            )
            vocabulary, term_ids, doc_indices, counts = WordSpans(
                texts, _LETTERS
            ).postings()
            packed_keys, key_indices = np.unique(
                term_ids << 32 | first_rows[group_ids][doc_indices], return_inverse=True
            )
            key_columns = [
                langs.take(packed_keys & 0xFFFFFFFF),
                sources.take(packed_keys & 0xFFFFFFFF),
                vocabulary.take(packed_keys >> 32),
            ]
            totals = [
                np.bincount(key_indices, counts).astype(np.int64),
                np.bincount(key_indices),
            ]
            yield pa.record_batch(
                [*key_columns, *totals], [*_GROUP_KEYS, "term", "count", "docs"]
            )


def _smoothed_share(count: Column, total: str, smoothing: int) -> Column:
    """Return a term's smoothed share in parts per billion (at least 1), using decimals to avoid overflow."""
    smoothed_total = F.greatest(
        F.col(total) + smoothing * F.col("vocabulary"), F.lit(1)
    )
    return 1 + F.call_function(
        "div", (count + smoothing).cast("decimal(19, 0)") * SCALE, smoothed_total
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _one_sided_divergence(
    shares: np.ndarray, baseline: int, peer_baselines: np.ndarray
) -> np.ndarray:
    """Compute the divergence correction per peer, assuming the peer has none of the source's terms.

    Each distinct share is evaluated once and weighted by its count.
    """
    shares, counts = np.unique(shares, return_counts=True)
    return counts @ (
        _triangular_discrimination(shares[:, None], peer_baselines)
        - _triangular_discrimination(baseline, peer_baselines)
    )


def _compare_tile(
    key: tuple[pa.Scalar, ...], roster: pa.Table, postings: pa.Table
) -> pa.Table:
    """Compute one slice's partial divergence for each pair of distinct sources from the low and high blocks."""
    lang, low_block, high_block, slice_id = (part.as_py() for part in key)
    roster = roster.sort_by([("block", "ascending"), ("source", "ascending")])
    source_names = roster["source"]
    blocks = roster["block"].to_numpy()
    baselines = roster["baseline"].to_numpy()
    source_ids = pc.index_in(
        postings["source"], source_names.combine_chunks()
    ).to_numpy()
    shares = postings["share"].to_numpy()
    term_ids = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()

    rows_by_source = np.split(
        np.argsort(source_ids),
        np.cumsum(np.bincount(source_ids, minlength=len(roster)))[:-1],
    )
    one_sided = np.array(
        [
            _one_sided_divergence(shares[rows], baseline, baselines)
            for rows, baseline in zip(rows_by_source, baselines)
        ]
    )
    baseline_divergence = (
        (slice_id == 0)
        * roster["vocabulary"][0].as_py()
        * _triangular_discrimination(baselines[:, None], baselines)
    )
    accumulators = baseline_divergence + one_sided + one_sided.T

    peer_rows = np.flatnonzero(blocks[source_ids] == high_block)
    peer_rows = peer_rows[np.argsort(term_ids[peer_rows])]
    lengths = np.bincount(term_ids[peer_rows], minlength=len(term_ids))
    offsets = sizes_to_offsets(lengths)
    peer_ids = source_ids[peer_rows]
    peer_shares = shares[peer_rows]
    for source_idx in np.flatnonzero(blocks == low_block):
        source_terms = term_ids[rows_by_source[source_idx]]
        p0 = baselines[source_idx]
        matches = concat_ranges(offsets[source_terms], lengths[source_terms])
        p = np.repeat(shares[rows_by_source[source_idx]], lengths[source_terms])
        q = peer_shares[matches]
        q0 = baselines[peer_ids[matches]]
        np.add.at(
            accumulators[source_idx],
            peer_ids[matches],
            _triangular_discrimination(p, q)
            - _triangular_discrimination(p, q0)
            - _triangular_discrimination(p0, q)
            + _triangular_discrimination(p0, q0),
        )

    should_emit = np.outer(blocks == low_block, blocks == high_block) & (
        (accumulators != 0) | (slice_id == 0)
    )
    source_idx, peer_idx = np.nonzero(np.triu(should_emit, 1))
    columns = [
        pa.repeat(lang, len(source_idx)),
        source_names.take(source_idx),
        source_names.take(peer_idx),
        accumulators[source_idx, peer_idx],
    ]
    return pa.table(columns, ["lang", "source", "peer", "divergence"])


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row once per block pair that includes its block."""
    replicated = df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _rank_within_group(df: DataFrame, value: str, name: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(_GROUP_KEYS).orderBy(F.desc(value), name)
        ),
    )


@dataclass(frozen=True)
class SourceProfiles:
    """Term shares by language and source, stored as two materialized tables.

    Attributes:
        groups: One row per ``lang`` and ``source``, with its number of distinct ``terms``, its ``baseline``
            share and the language's ``vocabulary`` size.
        postings: One row per group and ``term``, with the term's ``share`` in the group and its ``lang_share``.
    """

    groups: DataFrame
    postings: DataFrame

    def _layout(self) -> DataFrame:
        """Assign each group a ``block`` and add the number of ``blocks`` and ``slices`` for its language."""
        block_counts = self.groups.groupBy("lang").agg(
            F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks")
        )
        assignments = lookup(self.groups, materialize(block_counts), ["lang"], "inner")
        assignments = assignments.withColumn(
            "block", F.pmod(F.xxhash64("source"), "blocks")
        )
        block_sizes = assignments.groupBy("lang", "block").agg(
            F.sum("terms").alias("postings")
        )
        slice_counts = block_sizes.groupBy("lang").agg(
            (F.floor(F.max("postings") / SLICE_POSTINGS) + 1).alias("slices")
        )
        return materialize(
            lookup(assignments, materialize(slice_counts), ["lang"], "inner")
        )

    def divergences(self) -> DataFrame:
        """Return the ``divergence`` and its ``rank`` for each ``source`` and ``peer`` in the same ``lang``.

        Divergence ranges from 0 for identical shares to about two billion for disjoint vocabularies. Rank 1
        is the most divergent peer, with ties broken by name. A language with a single source yields no rows.
        Each task holds at most one tile at a time, regardless of the number of terms or sources.
        """
        layout = self._layout()
        tile_sources = _replicate_to_tiles(
            layout.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
        )
        postings = lookup(self.postings, layout, _GROUP_KEYS, "inner")
        postings = _replicate_to_tiles(
            postings.withColumn("slice", F.pmod(F.xxhash64("term"), "slices"))
        )
        tiles = (
            materialize(tile_sources)
            .groupBy(_TILE_KEYS)
            .cogroup(
                postings.select(*_TILE_KEYS, "source", "term", "share").groupBy(
                    _TILE_KEYS
                )
            )
        )
        partial_sums = tiles.applyInArrow(
            _compare_tile, "lang string, source string, peer string, divergence bigint"
        )
        pairs = partial_sums.groupBy(*_GROUP_KEYS, "peer").agg(
            F.sum("divergence").alias("divergence")
        )
        reversed_pair = F.struct(
            F.col("peer").alias("source"), F.col("source").alias("peer")
        )
        symmetric_pairs = pairs.select(
            "lang",
            F.inline(F.array(F.struct("source", "peer"), reversed_pair)),
            "divergence",
        )
        return _rank_within_group(symmetric_pairs, "divergence", "peer")

    def distinctive_terms(self, top_n: int = 10) -> DataFrame:
        """Return each source's ``top_n`` overrepresented terms relative to its language.

        Rank 1 has the largest ``contribution``, with ties broken by term in byte order. Each task emits
        only its local top terms.
        """
        p, q = F.col("share"), F.col("lang_share")
        contribution = F.call_function("div", (p - q) * (p - q), p + q).alias(
            "contribution"
        )
        overrepresented = self.postings.where(p > q).select(
            *_GROUP_KEYS, "term", contribution, p, q
        )
        return _rank_within_group(overrepresented, "contribution", "term").where(
            F.col("rank") <= top_n
        )


def profile_sources(
    docs: DataFrame, least_docs: int = 10, smoothing: int = 2
) -> SourceProfiles:
    """Build term frequency profiles by ``lang`` and ``source``.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Counts are
    pre-aggregated per text chunk before the shuffle, so large sources and frequent terms do not become
    hot keys. A null text, language or source is treated as an empty string, and no other columns are read.
    Duplicate rows are counted. A group without terms has only its baseline, and empty input yields no groups.

    Args:
        least_docs: Minimum document frequency for a term to be included in a language's vocabulary.
        smoothing: Pseudocount added to every term count.
    """
    if least_docs < 1 or smoothing < 0:
        raise ValueError(
            "least_docs must be positive, and smoothing must not be negative"
        )
    key_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _GROUP_KEYS
    ]
    schema = "lang string, source string, term binary, count bigint, docs bigint"
    chunk_counts = docs.select(*key_columns, text_bytes().alias("text")).mapInArrow(
        _count_terms, schema
    )
    with short_lived(docs.sparkSession) as persist_result:
        counts = chunk_counts.groupBy(
            *_GROUP_KEYS, F.col("term").cast("string").alias("term")
        )
        counts = materialize(
            counts.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        )
        lang_counts = counts.groupBy("lang", "term").agg(
            F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")
        )
        vocabulary = materialize(
            lang_counts.where(F.col("docs") >= least_docs).drop("docs")
        )
        in_vocab_counts = materialize(
            lookup(counts.drop("docs"), vocabulary, ["lang", "term"], "inner")
        )
        lang_stats = vocabulary.groupBy("lang").agg(F.count("*"), F.sum("lang_count"))
        lang_stats = materialize(lang_stats.toDF("lang", "vocabulary", "lang_total"))
        groups = in_vocab_counts.unionByName(
            docs.select(key_columns), allowMissingColumns=True
        ).groupBy(_GROUP_KEYS)
        groups = materialize(
            groups.agg(F.count("count").alias("terms"), F.sum("count").alias("total"))
        )
        groups = lookup(groups, lang_stats, ["lang"]).fillna(0)
        groups = persist_result(
            groups.withColumn("baseline", _smoothed_share(F.lit(0), "total", smoothing))
        )
        share = _smoothed_share(F.col("count"), "total", smoothing).alias("share")
        lang_share = _smoothed_share(
            F.col("lang_count"), "lang_total", smoothing
        ).alias("lang_share")
        postings = lookup(in_vocab_counts, groups, _GROUP_KEYS, "inner").select(
            *_GROUP_KEYS, "term", share, lang_share
        )
        return SourceProfiles(groups, persist_result(postings))
