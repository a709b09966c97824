"""Utilities for merging half-open word or byte spans and removing them from texts."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    mark_run_starts,
    to_struct_array,
)
from riskloom.llm.rows import text_bytes
from riskloom.llm.texts import TextBuffer, WordSpans, make_text_udf

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


class Spans(NamedTuple):
    """Half-open spans ``[start, stop)`` as parallel arrays. ``owners`` identifies the text of each span."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans within each text and return them in ascending order."""
        order = np.lexsort((self.starts, self.owners))
        owners, starts, stops = (column[order] for column in self)
        # Offset each text's spans past those of the previous text, so one running maximum handles all texts.
        group_offsets = np.cumsum(mark_run_starts(owners)) << 32
        running_max = np.maximum.accumulate(stops + group_offsets)
        is_span_start = np.ones(len(order), bool)
        is_span_start[1:] = (starts + group_offsets)[1:] > running_max[:-1]
        merged_stops = (running_max - group_offsets)[np.roll(is_span_start, -1)]
        return Spans(
            owners[is_span_start],
            starts[is_span_start].astype(np.int32),
            merged_stops.astype(np.int32),
        )

    def covered(self, num_rows: int) -> np.ndarray:
        """Return the total span length per row. The spans must already be merged."""
        return np.bincount(self.owners, self.stops - self.starts, num_rows).astype(
            np.int64
        )

    def to_arrow(self, num_rows: int) -> pa.ListArray:
        """Convert merged spans to an Arrow array with one list per row."""
        return to_list_array(
            to_struct_array({"start": self.starts, "stop": self.stops}),
            self.owners,
            num_rows,
        )


def flatten_spans(lists: pa.ListArray) -> Spans:
    """Flatten a list column into spans with row indices as ``owners``. Null lists are treated as empty."""
    starts, stops = (field.to_numpy() for field in lists.flatten().flatten())
    return Spans(
        sizes_to_group_ids(lists.value_lengths().fill_null(0).to_numpy()), starts, stops
    )


def collect_spans(spans: DataFrame) -> DataFrame:
    """Collect ``start`` and ``stop`` into one ``removed_spans`` list per ``key``, bounded by document length."""
    return spans.groupBy("key").agg(
        F.collect_list(F.struct("start", "stop")).alias("removed_spans")
    )


def _remove_spans(texts: TextBuffer, buffer_spans: Spans) -> pa.Array:
    """Remove disjoint spans, given as byte offsets into the shared buffer, from the texts."""
    deltas = np.zeros(len(texts.data), np.int8)
    for positions, delta in (
        (texts.starts, 1),
        (texts.starts + texts.sizes, -1),
        (buffer_spans.starts, -1),
        (buffer_spans.stops, 1),
    ):
        deltas[positions] += delta
    remaining_bytes = np.frombuffer(texts.data, np.uint8)[
        deltas.cumsum(dtype=np.int8) > 0
    ]
    offsets = sizes_to_offsets(texts.sizes - buffer_spans.covered(len(texts))).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)],
    )


def _remove_byte_spans(texts: TextBuffer, lists: pa.ListArray) -> pa.StructArray:
    spans = flatten_spans(lists).merged()
    text_offsets = texts.starts[spans.owners]
    remaining_bytes = _remove_spans(
        texts,
        Spans(spans.owners, text_offsets + spans.starts, text_offsets + spans.stops),
    )
    removal_fields = {
        "n_removed": spans.covered(len(texts)),
        "removed_spans": spans.to_arrow(len(texts)),
    }
    return to_struct_array(
        {"n_bytes": texts.sizes, **removal_fields, "kept_bytes": remaining_bytes}
    )


def _remove_word_spans(
    word_bytes: bytes, texts: TextBuffer, lists: pa.ListArray
) -> pa.StructArray:
    spans = flatten_spans(lists).merged()
    words = WordSpans(texts, word_bytes)
    offsets = words.offsets[spans.owners]
    buffer_spans = Spans(
        spans.owners,
        words.starts[offsets + spans.starts],
        words.stops[offsets + spans.stops - 1],
    )
    removal_fields = {
        "n_removed": spans.covered(len(texts)),
        "removed_spans": spans.to_arrow(len(texts)),
    }
    return to_struct_array(
        {
            "n_words": words.counts,
            **removal_fields,
            "kept_text": _remove_spans(texts, buffer_spans).view(pa.string()),
        }
    )


def remove_byte_spans(spans: Column) -> Column:
    """Remove byte spans from ``text``.

    Returns:
        A struct of ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes``.
    """
    schema = f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_SCHEMA}, kept_bytes binary"
    return make_text_udf(_remove_byte_spans, schema)(text_bytes(), spans)


def remove_word_spans(spans: Column, word_bytes: bytes) -> Column:
    """Remove word spans from ``text``.

    Each span is removed from its first word through its last. The surrounding delimiters are preserved.

    Returns:
        A struct of ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.
    """
    schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_SCHEMA}, kept_text string"
    return make_text_udf(partial(_remove_word_spans, word_bytes), schema)(
        text_bytes(), spans
    )
