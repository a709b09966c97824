"""Substring deduplication using Rabin-Karp hashes of sliding word windows."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import HASH_BASES, mix64, rolling_hashes, mark_run_starts
from riskloom.llm.rows import KeyedDocuments, text_bytes, with_struct_fields
from riskloom.llm.spans import Spans, remove_word_spans, collect_spans
from riskloom.llm.texts import NOT_SPACE, WordSpans, chunks
from riskloom.session import get_shuffle_partitions
from riskloom.sources.scratch import materialize

# Windows are first deduplicated map-side in chunks of this size, to reduce shuffling of very common passages.
_COMBINE_CHUNK_BYTES = 4 << 20


class _Windows(NamedTuple):
    """Window occurrences as parallel arrays of hash, document key and first word index."""

    hashes: np.ndarray
    keys: np.ndarray
    starts: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Windows":
        return _Windows(*(column[indexer] for column in self))

    def repeats(self) -> np.ndarray:
        """Return a mask of the occurrences that have the same hash as an earlier one."""
        order = np.argsort(self.hashes)
        counts = np.diff(
            np.flatnonzero(mark_run_starts(self.hashes[order])), append=len(order)
        )
        repeated_indices = order[np.repeat(counts > 1, counts)]
        repeated_indices = repeated_indices[
            np.lexsort(self.take(repeated_indices)[::-1])
        ]
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[repeated_indices] = ~mark_run_starts(self.hashes[repeated_indices])
        return is_duplicate

    def by_bucket(self, buckets: np.ndarray, settled: bool) -> pa.RecordBatch:
        """Pack windows into one row of lists per bucket, which is much cheaper to shuffle than a row per window."""
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
        offsets = np.append(bucket_starts, len(order)).astype(np.int32)
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, column)
            for name, column in self.take(order)._asdict().items()
        }
        bucket_columns = {
            "bucket": buckets[order[bucket_starts]].astype(np.int64),
            "settled": np.full(len(bucket_starts), settled),
        }
        return pa.record_batch(bucket_columns | list_columns)

    def spans(self, window: int) -> pa.RecordBatch:
        """Return the merged word spans covered by these occurrences."""
        merged = Spans(self.keys, self.starts, self.starts + window).merged()
        return pa.record_batch(list(merged), ["key", "start", "stop"])


_BUCKETED_WINDOWS_SCHEMA = "bucket bigint, settled boolean, hashes array<bigint>, keys array<bigint>, starts array<int>"


def _partition_windows(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash every window and assign it to a bucket.

    The first occurrence in a chunk is bucketed by hash. Later occurrences are known duplicates, so they
    are flagged as ``settled`` and bucketed by document key.
    """
    for batch in batches:
        for texts in chunks(batch["text"], size=_COMBINE_CHUNK_BYTES):
            words = WordSpans(texts, NOT_SPACE)
            (text_ids, positions), word_hashes = words.windows(window), words.hashes()
            hashes, bucket_keys = (
                rolling_hashes(word_hashes, window, base)[positions]
                for base in HASH_BASES
            )
            doc_keys = batch["key"][texts.rows].to_numpy()[text_ids]
            windows = _Windows(
                hashes.view(np.int64),
                doc_keys,
                (positions - words.offsets[text_ids]).astype(np.int32),
            )
            is_duplicate = windows.repeats()
            bucket_keys[is_duplicate] = doc_keys[is_duplicate].view(np.uint64)
            bucket_keys = (mix64(bucket_keys) % buckets).astype(
                np.min_scalar_type(buckets)
            )
            yield windows.take(~is_duplicate).by_bucket(
                bucket_keys[~is_duplicate], settled=False
            )
            yield windows.take(is_duplicate).by_bucket(
                bucket_keys[is_duplicate], settled=True
            )


def _unpack_windows(batch: pa.RecordBatch) -> _Windows:
    return _Windows(*(batch[name].flatten().to_numpy() for name in _Windows._fields))


def _find_repeated_spans(bucketed_windows: DataFrame, window: int) -> DataFrame:
    """Stream each bucket to find duplicate spans, compacting state to the first occurrence of each window."""

    def deduplicate(buffered: list[_Windows]) -> tuple[_Windows, pa.RecordBatch]:
        windows = _Windows(*map(np.concatenate, zip(*buffered)))
        is_duplicate = windows.repeats()
        return windows.take(~is_duplicate), windows.take(is_duplicate).spans(window)

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            yield _unpack_windows(batch.filter(batch["settled"])).spans(window)
            buffered.append(_unpack_windows(batch.filter(pc.invert(batch["settled"]))))
            if sum(len(part.keys) for part in buffered) > 2 * len(buffered[0].keys):
                first_occurrences, spans = deduplicate(buffered)
                buffered = [first_occurrences]
                yield spans
        yield deduplicate(buffered)[1]

    return bucketed_windows.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "key bigint, start int, stop int"
    )


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a previously seen word window, keeping first occurrences.

    Text is split on ASCII whitespace without normalization. A window is a duplicate if, in the input, it
    occurs in an earlier document or earlier in the same one. Each window gets two Rabin-Karp hashes: one
    assigns its bucket and the other detects duplicates within the bucket. The number of buckets scales
    with the corpus, so the false positive probability per window stays near 1e-13 at any size.

    Args:
        bucket_bytes: Bytes of input text per bucket, which bounds task memory.

    Returns:
        The documents with ``n_words``, ``n_removed``, ``removed_spans`` (merged, zero-based word spans)
        and ``kept_text``, overwriting existing columns with those names. A null text produces an empty
        ``kept_text``, and texts with fewer than ``window`` words are unchanged. Among duplicate rows, one
        is treated as the original and the others as copies. Rows with a null id are ordered last.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    keyed_docs = KeyedDocuments(docs)
    texts = keyed_docs.texts.select("key", text_bytes().alias("text"))
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(corpus_bytes / bucket_bytes),
    )
    bucketed_windows = texts.mapInArrow(
        partial(_partition_windows, window, num_buckets), _BUCKETED_WINDOWS_SCHEMA
    )
    docs_with_spans = keyed_docs.with_findings(
        materialize(collect_spans(_find_repeated_spans(bucketed_windows, window)))
    )
    return with_struct_fields(
        docs_with_spans, remove_word_spans(F.col("removed_spans"), NOT_SPACE)
    )
