"""Exact substring deduplication using suffix arrays over shards of the corpus.

A suffix array of the whole corpus would not fit in one task, and sharding by document would miss
duplicates across shards, so the corpus is sharded by content. A window's *anchor* is its minimizer: the
substring of a fixed, shorter length with the smallest hash. Identical windows have the same anchor, and
adjacent windows usually do too. Texts are split into overlapping *pieces*, one per run of windows with the
same anchor, and Spark shuffles all pieces with that anchor to one shard. Anchor hashes are only used for
partitioning; windows are compared by their bytes. Identical pieces are counted and deduplicated before
sorting, and all other duplicates are found by comparing adjacent entries in the shard's suffix array.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.flags import sum_or_zero
from riskloom.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    mark_run_starts,
    to_struct_array,
)
from riskloom.llm.rows import KeyedDocuments, text_bytes, with_struct_fields
from riskloom.llm.spans import remove_byte_spans, collect_spans
from riskloom.llm.suffix_array import SuffixSorter
from riskloom.llm.texts import TextBuffer, make_text_udf
from riskloom.operators.joins import lookup
from riskloom.session import get_shuffle_partitions
from riskloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    short_lived,
)

# Number of windows per anchor search, chosen to fit in the CPU cache. It also bounds the length of a piece.
_SEGMENT_SIZE = 1 << 15

# Anchor length at each level, as a fraction of the window length. Pieces at each level have about one fifth
# as many windows as those at the previous level.
_ANCHOR_LENGTH_RATIOS = (1 / 3, 0.87, 0.98, 1)

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_RUNS_SCHEMA = (
    "array<struct<anchor: bigint, offset: int, windows: int, sightings: int>>"
)


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and the hashes of the new anchors."""
    hashes = rolling_hashes(_BYTE_HASHES.take(data), anchor_length)
    position_bits = len(hashes).bit_length()
    # Pack the position into the low bits, so a window's minimum identifies its leftmost smallest hash.
    minima = (hashes >> position_bits << position_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_compared = 1
    num_candidates = length - anchor_length + 1
    while step := min(num_compared, num_candidates - num_compared):
        minima = np.minimum(minima[:-step], minima[step:])
        num_compared = num_compared + step
    changes = np.flatnonzero(mark_run_starts(minima))
    return changes, hashes[minima[changes] & ((1 << position_bits) - 1)].view(np.int64)


def _find_anchor_runs(
    length: int, anchor_length: int, texts: TextBuffer
) -> pa.ListArray:
    """Find each text's runs of windows with the same anchor. ``sightings`` counts anchor occurrences per run."""
    data = np.frombuffer(texts.data + bytes(length), np.uint8)
    segment_starts = range(0, len(texts.data), _SEGMENT_SIZE)
    segment_changes = [
        _find_anchor_changes(
            data[start : start + _SEGMENT_SIZE + length - 1], length, anchor_length
        )
        for start in segment_starts
    ]
    changes = np.concatenate(
        [
            start + positions
            for start, (positions, _) in zip(segment_starts, segment_changes)
        ]
    )
    ends = texts.starts + np.maximum(texts.sizes - length + 1, 0)
    boundaries = np.sort(np.concatenate([changes, texts.starts, ends]))
    text_ids = np.searchsorted(texts.starts, boundaries[:-1], "right") - 1
    valid_indices = np.flatnonzero(
        (np.diff(boundaries) > 0)
        & (text_ids == np.searchsorted(ends, boundaries[:-1], "right"))
    )
    text_ids = text_ids[valid_indices]
    starts = boundaries[valid_indices]
    anchors = np.concatenate([hashes for _, hashes in segment_changes])[
        np.searchsorted(changes, starts, "right") - 1
    ]
    run_starts = np.flatnonzero(
        mark_run_starts(text_ids, anchors, starts // _SEGMENT_SIZE)
    )
    runs = {
        "anchor": anchors[run_starts],
        "offset": (starts - texts.starts[text_ids])[run_starts].astype(np.int32),
        "windows": np.add.reduceat(
            boundaries[valid_indices + 1] - starts, run_starts
        ).astype(np.int32),
        "sightings": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }
    return to_list_array(to_struct_array(runs), text_ids[run_starts], len(texts))


def _extract_shared_pieces(
    sources: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Split ``bytes`` into pieces and return those whose anchor occurs more than once.

    Each source row starts at offset ``origin`` in document ``key`` and represents ``copies`` occurrences.
    Anchors are counted before any text is shuffled. An anchor that occurs only once in the corpus cannot
    belong to two identical windows, so its piece can be skipped.
    """
    find_runs = make_text_udf(
        partial(_find_anchor_runs, length, anchor_length), _RUNS_SCHEMA
    )
    runs = materialize(
        sources.select("key", "origin", "copies", F.inline(find_runs("bytes")))
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(F.col("sightings") * F.col("copies")).alias("sightings")
    )
    shared_anchors = materialize(
        anchor_counts.where(F.col("sightings") > 1).select("anchor")
    )
    candidate_runs = lookup(runs, shared_anchors, ["anchor"], "left_semi").groupBy(
        "key", "origin"
    )
    candidate_runs = candidate_runs.agg(
        F.collect_list(F.struct("anchor", "offset", "windows")).alias("runs")
    )
    exploded_runs = sources.join(candidate_runs, ["key", "origin"]).select(
        *sources.columns, F.inline("runs")
    )
    piece_bytes = F.col("bytes").substr(
        F.col("offset") + 1, F.col("windows") + (length - 1)
    )
    pieces = exploded_runs.withColumns(
        {"origin": F.col("origin") + F.col("offset"), "bytes": piece_bytes}
    ).drop("offset", "windows")
    pieces = materialize(
        pieces.withColumns(
            {"size": F.length("bytes"), "digest": F.unhex(F.sha2("bytes", 256))}
        )
    )
    release(runs, shared_anchors)
    return pieces


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces, summing ``copies`` and keeping a position in the first document that contains each."""
    return pieces.groupBy("anchor", "digest", "size", "bytes").agg(
        F.min("key").alias("key"),
        F.min_by("origin", "key").alias("origin"),
        F.sum("copies").alias("copies"),
    )


def _find_duplicate_spans(pieces: DataFrame, distinct_pieces: DataFrame) -> DataFrame:
    """Return the span of every occurrence of a duplicated piece, since all of its windows are duplicates."""
    duplicates = lookup(
        pieces,
        distinct_pieces.where(F.col("copies") > 1).select("digest"),
        ["digest"],
        "left_semi",
    )
    return duplicates.select(
        "key",
        F.col("origin").alias("start"),
        (F.col("origin") + F.col("size")).alias("stop"),
    )


def _find_repeats_in_shard(
    shard: pa.Table, length: int, block_suffixes: int
) -> pa.Table:
    """Return the document spans covered by windows that occur more than once in a shard of distinct pieces."""
    pieces = shard["bytes"].to_pylist()
    text = b"".join(pieces)
    sizes = np.array([len(piece) for piece in pieces])
    piece_offsets = sizes_to_offsets(sizes)[:-1]
    window_counts = sizes - length + 1
    suffixes = concat_ranges(piece_offsets, window_counts)
    is_duplicate = np.zeros(len(text), bool)
    # Duplicated pieces are sorted only once, so flag their windows here; the adjacency check would miss them.
    is_duplicate[suffixes] = np.repeat(shard["copies"].to_numpy() > 1, window_counts)
    window_view = np.ndarray(len(text) - length + 1, f"V{length}", text, strides=(1,))
    previous_suffix = suffixes[:0]
    for block in SuffixSorter(text).blocks(suffixes, block_suffixes):
        block, previous_suffix = np.concatenate([previous_suffix, block]), block[-1:]
        windows = window_view[block]
        match_indices = np.flatnonzero(windows[1:] == windows[:-1])
        is_duplicate[block[match_indices]] = is_duplicate[block[match_indices + 1]] = (
            True
        )
    starts = np.flatnonzero(is_duplicate)
    piece_ids = np.searchsorted(piece_offsets, starts, "right") - 1
    is_span_start = mark_run_starts(piece_ids, starts - np.arange(len(starts)))
    starts = (
        starts - piece_offsets[piece_ids] + shard["origin"].to_numpy()[piece_ids]
    ).astype(np.int32)
    stops = starts[np.roll(is_span_start, -1)] + length
    return pa.table(
        {
            "key": shard["key"].take(piece_ids[is_span_start]),
            "start": starts[is_span_start],
            "stop": stops,
        }
    )


def _partition_pieces_by_anchor(
    sources: DataFrame, length: int, max_anchor_bytes: int
) -> tuple[DataFrame, int, DataFrame]:
    """Split the sources into distinct pieces with at most ``max_anchor_bytes`` per anchor.

    A phrase that is common across many contexts causes skew on its anchor. Those pieces are split again
    with progressively longer anchors, up to the full window length, where only identical pieces share one.

    Returns:
        The distinct pieces, an upper bound on their total size in bytes, and the spans of duplicated pieces.
    """
    piece_dfs, total_bytes, span_dfs = [], 0, []
    for anchor_length in sorted(
        {math.ceil(ratio * length) for ratio in _ANCHOR_LENGTH_RATIOS}
    ):
        pieces = _extract_shared_pieces(sources, length, anchor_length)
        distinct_pieces, (level_bytes,) = materialize_with_metrics(
            _deduplicate_pieces(pieces), [sum_or_zero("size")]
        )
        anchor_sizes = distinct_pieces.groupBy("anchor").agg(
            F.sum("size").alias("size")
        )
        is_skewed = (F.col("size") > max_anchor_bytes) & F.lit(anchor_length < length)
        skewed_anchors, num_skewed = materialize_with_count(
            anchor_sizes.where(is_skewed).select("anchor")
        )
        piece_dfs.append(
            lookup(distinct_pieces, skewed_anchors, ["anchor"], "left_anti").drop(
                "digest"
            )
        )
        span_dfs.append(_find_duplicate_spans(pieces, distinct_pieces))
        total_bytes += level_bytes
        if not num_skewed:
            break
        sources = lookup(
            distinct_pieces, skewed_anchors, ["anchor"], "left_semi"
        ).select(sources.columns)
    return (
        reduce(DataFrame.unionByName, piece_dfs),
        total_bytes,
        reduce(DataFrame.unionByName, span_dfs),
    )


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 1 << 20,
    block_suffixes: int = 1 << 15,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Substrings are matched on
    the UTF-8 input and never cross document boundaries. The result is exact for any values of
    ``shard_bytes`` and ``block_suffixes``.

    Args:
        shard_bytes: Average number of text bytes per suffix array.
        block_suffixes: Number of suffixes to sort at a time within a shard.

    Returns:
        The documents with ``n_bytes``, ``n_removed``, ``removed_spans`` (merged, zero-based byte spans)
        and ``kept_bytes``, overwriting existing columns with those names. ``kept_bytes`` is binary because
        a span may split a multibyte character. Null texts are treated as empty, and texts shorter than
        ``length`` are unchanged. Rows with the same text count as duplicates regardless of their ids.
    """
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    keyed_docs = KeyedDocuments(docs)
    with short_lived(docs.sparkSession) as materialize_result:
        sources = keyed_docs.texts.withColumns(
            {"origin": F.lit(0), "copies": F.lit(1), "bytes": text_bytes()}
        )
        pieces, total_bytes, duplicate_piece_spans = _partition_pieces_by_anchor(
            sources.drop("doc_id", "text"), length, shard_bytes // 4
        )
        num_shards = max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / shard_bytes),
        )
        shards = pieces.withColumn(
            "shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards))
        ).groupBy("shard")
        duplicate_window_spans = shards.applyInArrow(
            lambda shard: _find_repeats_in_shard(shard, length, block_suffixes),
            "key bigint, start int, stop int",
        )
        spans = materialize_result(
            collect_spans(duplicate_window_spans.unionByName(duplicate_piece_spans))
        )
    return with_struct_fields(
        keyed_docs.with_findings(spans), remove_byte_spans(F.col("removed_spans"))
    )
