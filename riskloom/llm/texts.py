"""Flat byte buffers for vectorized tokenization and word hashing over batches of texts."""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    HASH_BASES,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
)

# Approximate amount of text a task processes at a time, which bounds array sizes regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32

# Typographic double quotes, and the non-ASCII Unicode blocks for punctuation, symbols and emoji.
_QUOTES = "«»“”„‟「」"
_PUNCTUATION = re.compile(
    r"[\u0080-\u00bf\u2000-\u2bff\u3000-\u303f\ufe00-\ufe6f\uff01-\uff0f\u00d7\u00f7\ufffd\U0001f000-\U0001faff]"
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def folded(text: bytes) -> bytes:
    """Normalize text to valid lowercase UTF-8, replacing non-ASCII punctuation with an ASCII quote or a space."""
    lowercased = text.decode(errors="replace").lower()
    return _PUNCTUATION.sub(
        lambda match: '"' if match[0] in _QUOTES else " ", lowercased
    ).encode()


class TextBuffer:
    """Texts concatenated into a single ``data`` buffer, with a newline before and after each.

    Attributes:
        rows: Slice of the source batch that contains these texts.
        starts: Byte offset of each text in ``data``.
        sizes: Length of each text in bytes.
    """

    def __init__(self, texts: Sequence[bytes], first_row: int = 0) -> None:
        self.rows = slice(first_row, first_row + len(texts))
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = sizes_to_offsets(self.sizes + 1)[:-1] + 1
        # Pad the buffer so that an eight-byte read from any position in a text stays in bounds.
        self.data = b"\n".join([b"", *texts, b"\n" * 8])

    def __len__(self) -> int:
        return len(self.sizes)


class WordSpans:
    """Word boundaries in a text buffer, where a word is a maximal run of bytes in the ``word_bytes`` class.

    Attributes:
        starts, stops: Byte offsets of each word in the buffer.
        offsets: Number of words before each text, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: TextBuffer, word_bytes: bytes) -> None:
        is_word_byte = np.frombuffer(texts.data.translate(word_bytes), bool)
        self._data = texts.data
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.stops = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.append(
            np.searchsorted(self.starts, texts.starts), len(self.starts)
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``length``-word window within a single text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return sizes_to_group_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self._data))),
            pa.py_buffer(self._data),
        ]
        words_and_delimiters = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_delimiters.take(np.arange(0, len(self._edges), 2))

    def postings(self) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary and its postings: word ids, text ids and term frequencies, sorted by both ids."""
        encoded = self.to_arrow().dictionary_encode()
        pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32
            | sizes_to_group_ids(self.counts)
        )
        run_starts = np.flatnonzero(mark_run_starts(pairs))
        counts = np.diff(run_starts, append=len(pairs))
        pairs = pairs[run_starts]
        return (
            encoded.dictionary.cast(pa.binary()),
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            counts,
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        sizes = self.stops - self.starts
        hashes = sizes.astype(np.uint64) * HASH_BASES[0]
        remaining = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[remaining] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[remaining] - offset, 8)]
            )
            hashes[remaining] = mix64(hashes[remaining] ^ block)
            remaining = np.flatnonzero(sizes > offset + 8)
        for word_index in remaining:
            digest = hashlib.blake2b(
                self._data[self.starts[word_index] : self.stops[word_index]],
                digest_size=8,
            ).digest()
            hashes[word_index] = int.from_bytes(digest)
        return hashes


def chunks(
    column: pa.Array,
    preprocess: Callable[[bytes], bytes] = bytes,
    size: int = CHUNK_BYTES,
) -> Iterator[TextBuffer]:
    """Yield a non-null binary column as one or more chunks of about ``size`` bytes, without splitting texts."""
    buffered_texts = []
    buffered_bytes = 0
    first_row = 0
    for text in column:
        if buffered_bytes >= size:
            yield TextBuffer(buffered_texts, first_row)
            buffered_texts, buffered_bytes, first_row = (
                [],
                0,
                first_row + len(buffered_texts),
            )
        buffered_texts.append(preprocess(text.as_py()))
        buffered_bytes += len(buffered_texts[-1]) + 1
    yield TextBuffer(buffered_texts, first_row)


def make_text_udf(
    chunk_fn: Callable[..., pa.Array],
    schema: str,
    preprocess: Callable[[bytes], bytes] = bytes,
    size: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``chunk_fn`` on each chunk of its first column and the same rows of the others.

    Document columns that are not passed to the UDF stay in the JVM.
    """

    def apply_to_chunks(*columns: pa.Array) -> pa.Array:
        text_chunks = chunks(columns[0], preprocess, size)
        return pa.concat_arrays(
            [
                chunk_fn(texts, *(column[texts.rows] for column in columns[1:]))
                for texts in text_chunks
            ]
        )

    return F.arrow_udf(apply_to_chunks, schema)
