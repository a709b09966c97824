"""Encode documents to SentencePiece token ids and decode them back, in chunks and without a shuffle."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
)
from riskloom.llm.merge_rounds import MergeTable
from riskloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)
from riskloom.llm.rows import text_bytes
from riskloom.llm.texts import TextBuffer, make_text_udf

# Chunk sizes for encoding (bytes) and decoding (ids). BPE merges run once per distinct word in a chunk.
_CHUNK_BYTES = 4 << 20
_CHUNK_IDS = 1 << 20

_REPLACEMENT_CHAR = "�"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

# This byte never occurs in valid UTF-8. It is a sentinel for a control token, which separates the adjacent bytes.
_CONTROL_MARK = b"\xff"


def _replace_invalid_utf8(text: bytes) -> bytes:
    """Replace each invalid UTF-8 byte with the Unicode replacement character."""
    try:
        text.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            _REPLACEMENT_CHAR, text.decode(errors="surrogateescape")
        ).encode()
    return text


def _parse_byte_piece(piece: str) -> int:
    """Parse the byte value from a piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _get_surface_bytes(model: PieceModel, piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([_parse_byte_piece(piece)]).replace(
            _CONTROL_MARK, _REPLACEMENT_CHAR.encode()
        )
    return (
        _CONTROL_MARK
        if kind == CONTROL
        else (model.unknown_surface if kind == UNKNOWN else piece).encode()
    )


class PieceTokenizer:
    """A tokenizer that matches the sentencepiece library exactly, using vectorised BPE merge rounds.

    Its lookup tables (a few megabytes for 32,000 pieces) are serialized with the tasks.
    """

    def __init__(self, model: PieceModel) -> None:
        entries = list(zip(model.pieces, model.kinds))
        self._merges = MergeTable(model)
        self._prefix = " " * model.dummy_prefix
        self._unknown = model.kinds.index(UNKNOWN)
        self._is_control = np.equal(model.kinds, CONTROL)
        byte_to_id = {
            _parse_byte_piece(piece): token_id
            for token_id, (piece, kind) in enumerate(entries)
            if kind == BYTE
        }
        self._byte_ids = np.array([byte_to_id[value] for value in range(256)], np.int32)
        # Split words at any character boundary whose two adjacent bytes never appear consecutively in a piece.
        piece_bytes = np.frombuffer(
            _CONTROL_MARK.join(
                piece.encode() for piece, kind in entries if kind == NORMAL
            ),
            "u1",
        )
        self._parts = np.tile(np.arange(256) >> 6 != 2, (256, 1))
        self._parts[piece_bytes[:-1], piece_bytes[1:]] = False
        # The second half holds each piece's start-of-text form, with the dummy prefix removed.
        surface_entries = [
            *entries,
            *((piece.removeprefix(self._prefix), kind) for piece, kind in entries),
        ]
        self._surfaces = pa.array(
            [_get_surface_bytes(model, *entry) for entry in surface_entries],
            pa.binary(),
        )

    def _normalized(self, text: bytes) -> bytes:
        return text and self._prefix.encode() + _replace_invalid_utf8(text).replace(
            SPACE_SYMBOL.encode(), b" "
        )

    def _word_ids(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. Out-of-vocabulary characters use byte fallback."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(b"", words.type)
        )
        code_points = np.frombuffer(
            joined[0].as_py().decode().encode("utf-32-le"), "<u4"
        )
        sizes = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        symbols, offsets = self._merges.merge_words(
            self._merges.symbols_of(code_points), sizes
        )
        code_points = symbols - self._merges.size
        widths = np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") + 1
        fallback = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, widths)
        ids[ids >= self._merges.size] = self._byte_ids[
            np.frombuffer(fallback, np.uint8)
        ]
        return ids, sizes_to_offsets(widths)[offsets]

    def _encode_chunk(self, texts: TextBuffer) -> pa.ListArray:
        """Encode a chunk of normalized texts, running BPE merges once per distinct word."""
        data = np.frombuffer(texts.data, np.uint8)
        stops = texts.starts + texts.sizes
        is_word_start = np.concatenate(
            [[True], self._parts.take(data[:-1].astype(np.uint16) << 8 | data[1:])]
        )
        is_word_start[texts.starts] = is_word_start[stops] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids, id_offsets = self._word_ids(words.dictionary)
        start_word, stop_word = np.searchsorted(word_offsets, [texts.starts, stops])
        word_indices = words.indices.to_numpy()[
            concat_ranges(start_word, stop_word - start_word)
        ]
        counts = np.diff(id_offsets)[word_indices]
        list_offsets = sizes_to_offsets(counts)[
            sizes_to_offsets(stop_word - start_word)
        ]
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32),
            ids[concat_ranges(id_offsets[word_indices], counts)],
        )

    def _spell(self, id_lists: pa.ListArray) -> list[bytes]:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < self._merges.size), ids.astype(np.int64), self._unknown
        )
        non_control_indices = np.flatnonzero(~self._is_control[ids])
        ids[
            non_control_indices[
                mark_run_starts(sizes_to_group_ids(sizes)[non_control_indices])
            ]
        ] += self._merges.size
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(
                sizes_to_offsets(sizes), self._surfaces.take(ids)
            ),
            b"",
        )
        return [
            b"".join(map(_replace_invalid_utf8, text.split(_CONTROL_MARK)))
            for text in joined.to_pylist()
        ]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each full text, without BOS/EOS tokens or sampling.

        Returns:
            The documents with ``token_ids`` and ``n_tokens``, replacing any existing columns with those names.
            A null or empty text produces no ids. A literal ``<s>`` is encoded as ordinary text, and invalid
            UTF-8 bytes are treated as U+FFFD. On tied scores, the leftmost pair merges first. The result
            depends only on the text, so duplicate rows and null document ids have no effect.
        """
        encoder = make_text_udf(
            self._encode_chunk, "array<int>", self._normalized, _CHUNK_BYTES
        )
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each Python UDF that reads the ids.
        encoded = docs.withColumn(
            "token_ids", encoder.asNondeterministic()(text_bytes())
        )
        return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Decode a column of token id arrays, which need not come from :meth:`encode`.

        Returns:
            The rows with ``decoded_text``, replacing any existing column with that name. Null arrays, empty
            arrays and control ids decode to an empty string. Null and out-of-vocabulary ids decode as the
            unknown piece, and each invalid UTF-8 byte as U+FFFD. An encode/decode round trip preserves any
            text, except that U+2581 becomes a space.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            chunk_indices = (
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())[:-1]
                // _CHUNK_IDS
            )
            bounds = [*np.flatnonzero(mark_run_starts(chunk_indices)), len(id_lists)]
            return pa.array(
                [
                    text
                    for start, stop in zip(bounds, bounds[1:])
                    for text in self._spell(id_lists[start:stop])
                ],
                pa.string(),
            )

        return df.withColumn(
            "decoded_text", F.arrow_udf(decode_batch, "string")(ids_col)
        )
