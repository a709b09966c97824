"""Detect and remove benchmark contamination in training text, using one FM-index per shard.

The benchmark is written to shared storage in blocks, which Spark copies to each executor's disk once.
Each task indexes a shard of its documents and streams the blocks against that index, so it holds only
one shard and one block in memory, regardless of corpus and benchmark size.
"""

from collections.abc import Iterator, Sequence
from contextvars import Context
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
    to_struct_array,
)
from riskloom.llm.fm_index import END_SYMBOL, FMIndex
from riskloom.llm.rows import text_bytes, with_struct_fields
from riskloom.llm.spans import SPANS_SCHEMA, Spans, remove_word_spans
from riskloom.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    WordSpans,
    chunks,
    make_text_udf,
)
from riskloom.sources.scratch import materialize

# Each task indexes its documents in shards of about this size.
SHARD_BYTES = 4 << 20

# Symbols for the document separator, a benchmark word outside the shard's vocabulary, and the first word id.
_BREAK, _ABSENT, _FIRST_WORD = range(END_SYMBOL + 1, END_SYMBOL + 4)

_BLOCK_SCHEMA = "item_ids array<string>, lengths array<bigint>, vocabulary array<binary>, words array<int>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, removed_spans {SPANS_SCHEMA}, item_ids array<string>"


def _distribute_benchmark(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Write the benchmark as one row per block, distribute the files and return their ``SparkFiles`` names."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch["text"], bytes.lower, block_bytes):
                words = WordSpans(texts, ALPHANUMERIC)
                encoded = words.to_arrow().cast(pa.binary()).dictionary_encode()
                fields = (
                    batch["item_id"][texts.rows],
                    words.counts,
                    encoded.dictionary,
                    encoded.indices,
                )
                row = [
                    pa.ListArray.from_arrays([0, len(field)], field) for field in fields
                ]
                yield pa.record_batch(
                    row, ["item_ids", "lengths", "vocabulary", "words"]
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    # Use a fresh context so no enclosing ``short_lived`` deletes the files; executors that start later still fetch them.
    files = (
        Context()
        .run(materialize, items.mapInArrow(encode_blocks, _BLOCK_SCHEMA))
        .inputFiles()
    )
    for path in files:
        benchmark.sparkSession.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in files]


def _read_blocks(files: Sequence[str]) -> Iterator[list[pa.Array]]:
    for name in files:
        with pq.ParquetFile(
            SparkFiles.get(name), buffer_size=1 << 20, pre_buffer=False
        ) as parquet_file:
            for block in parquet_file.iter_batches(1, use_threads=False):
                yield [column.flatten() for column in block.columns]


def _extract_padded_windows(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Extract a row of ``length`` symbols at each start, padded with ``END_SYMBOL`` from its stop onward."""
    positions = starts[:, None] + np.arange(length)
    return np.where(
        positions < stops[:, None], symbols.take(positions, mode="clip"), END_SYMBOL
    )


def _find_candidate_windows(
    index: FMIndex, symbols: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the benchmark windows that may occur in the shard, and the item index of each.

    Adjacent windows share a half-window probe. If the probe is not in the shard, all of them are pruned.
    """
    window_counts = np.maximum(lengths - window + 1, lengths > 0)
    offsets = sizes_to_offsets(lengths)
    probe_length = (window + 1) // 2
    item_indices = sizes_to_group_ids(window_counts)
    stride = window - probe_length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    stops = offsets[item_indices + 1]
    probe_starts = starts + (offsets[item_indices] - starts) % stride
    is_run_start = mark_run_starts(probe_starts)
    probes = _extract_padded_windows(
        symbols, probe_starts[is_run_start], stops[is_run_start], probe_length
    )
    probe_found = (probes != _ABSENT).all(axis=1)
    probe_found[probe_found] = index.occurs(probes[probe_found])
    is_candidate = probe_found[np.cumsum(is_run_start) - 1]
    return (
        _extract_padded_windows(
            symbols, starts[is_candidate], stops[is_candidate], window
        ),
        item_indices[is_candidate],
    )


def _search_block(
    index: FMIndex,
    doc_offsets: np.ndarray,
    windows: np.ndarray,
    item_indices: np.ndarray,
) -> tuple:
    """Return the spans matched by the windows, and the matching (document, benchmark item) index pairs."""
    ngrams, inverse, counts = np.unique(
        windows, axis=0, return_inverse=True, return_counts=True
    )
    ngram_ids, positions = index.find(ngrams)
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    starts = positions - doc_offsets[doc_indices]
    hits = Spans(
        doc_indices,
        starts,
        starts + np.count_nonzero(ngrams != END_SYMBOL, axis=1)[ngram_ids],
    )
    doc_indices, ngram_ids = np.unique([doc_indices, ngram_ids], axis=1)
    matched_items = item_indices[np.argsort(inverse)][
        concat_ranges(sizes_to_offsets(counts)[ngram_ids], counts[ngram_ids])
    ]
    return hits, *np.unique(
        [np.repeat(doc_indices, counts[ngram_ids]), matched_items], axis=1
    )


def _search_shard(
    files: Sequence[str], window: int, shard: TextBuffer
) -> pa.StructArray:
    words = WordSpans(shard, ALPHANUMERIC)
    encoded = words.to_arrow().cast(pa.binary()).dictionary_encode()
    doc_offsets = sizes_to_offsets(words.counts + 1)
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _BREAK
    )
    index = FMIndex(symbols, len(encoded.dictionary) + _FIRST_WORD)
    spans = Spans(*np.empty((3, 0), int))
    matched_docs = [np.empty(0, int)]
    matched_item_ids = [pa.array([], pa.string())]
    for item_ids, lengths, vocabulary, item_words in _read_blocks(files):
        vocab_to_symbol = (
            pc.index_in(vocabulary, encoded.dictionary)
            .fill_null(_ABSENT - _FIRST_WORD)
            .to_numpy()
            + _FIRST_WORD
        )
        candidates = _find_candidate_windows(
            index, vocab_to_symbol[item_words.to_numpy()], lengths.to_numpy(), window
        )
        hits, doc_indices, item_indices = _search_block(index, doc_offsets, *candidates)
        spans = Spans(*map(np.concatenate, zip(spans, hits))).merged()
        matched_docs.append(doc_indices)
        matched_item_ids.append(item_ids.take(item_indices))
    order = np.argsort(doc_indices := np.concatenate(matched_docs))
    item_ids = to_list_array(
        pa.concat_arrays(matched_item_ids).take(order), doc_indices[order], len(shard)
    )
    span_fields = {
        "n_hit": spans.covered(len(shard)),
        "removed_spans": spans.to_arrow(len(shard)),
    }
    return to_struct_array(
        {"n_words": words.counts, **span_fields, "item_ids": item_ids}
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Find every occurrence of a benchmark n-gram, to prevent test data from leaking into training.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Each task
    builds one FM-index per shard of its documents, runs a backward search for all n-grams using
    wavelet-tree ranks, locates the matches from sampled suffix positions and merges them. Documents are
    read once and never shuffled, replicated or hashed, so the result is exact and unaffected by skew.

    Args:
        benchmark: A DataFrame of ``item_id`` and ``text``. Items are deduplicated, and those with no words
            match nothing. An item with a null id still matches but is omitted from ``item_ids``.
        block_bytes: Approximate size of the benchmark text a task holds at a time. Does not affect the result.

    Returns:
        The documents with ``n_words``, ``n_hit`` (words covered by a match), ``contaminated``,
        ``item_ids`` (distinct, sorted as strings), ``removed_spans`` (maximal runs of matched words,
        zero-indexed) and ``kept_text`` (the text without those spans). Null and empty texts have no
        words and are never contaminated, nor is any text if the benchmark is empty. Rows are evaluated
        independently, regardless of id; existing columns with these names are overwritten.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    search = partial(
        _search_shard, _distribute_benchmark(benchmark, block_bytes), window
    )
    with_matches = with_struct_fields(
        docs,
        make_text_udf(search, _RESULT_SCHEMA, bytes.lower, SHARD_BYTES)(text_bytes()),
    )
    return with_matches.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": F.col("n_hit") > 0,
            "kept_text": remove_word_spans(F.col("removed_spans"), ALPHANUMERIC)[
                "kept_text"
            ],
        }
    )
