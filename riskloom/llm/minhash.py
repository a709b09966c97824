"""Shingle sets and their circulant MinHash signatures.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.arrays import HASH_BASES, mix64, rolling_hashes, mark_run_starts
from riskloom.llm.texts import NOT_SPACE, WordSpans, chunks

# The circulant permutation has 2**20 positions. Collisions between shingles can only add candidates.
_CIRCLE_BITS = 20
_SHINGLES_PER_BATCH = 512


def shingle_sets(column: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``words_per_shingle`` produces a single shingle.
    """
    for texts in chunks(column, bytes.lower):
        words = WordSpans(texts, NOT_SPACE)
        padded = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], words_per_shingle - 1), 0
        )
        shingles = rolling_hashes(padded, words_per_shingle)
        starts = words.offsets[:-1] + (words_per_shingle - 1) * np.arange(len(texts))
        for start, count in zip(
            starts, np.maximum(words.counts - words_per_shingle + 1, words.counts > 0)
        ):
            sorted_hashes = np.sort(shingles[start : start + count])
            yield sorted_hashes[mark_run_starts(sorted_hashes)]


class CirculantMinHash:
    """MinHash using two permutations instead of one per signature value.

    The first permutation maps shingles to positions in a circular array. Signature value ``k`` is the
    minimum over those positions of the second permutation, circularly shifted by ``k``, so all hash
    values for a shingle can be read as one contiguous slice.
    """

    def __init__(self, n_hashes: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._scatter = rng.integers(2**64, dtype=np.uint64)
        permutation = rng.permutation(1 << _CIRCLE_BITS).astype(np.int32)
        self._turned = sliding_window_view(
            np.concatenate([permutation, permutation[:n_hashes]]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        positions = (mix64(shingles ^ self._scatter) >> (64 - _CIRCLE_BITS)).view(
            np.int64
        )
        batches = (
            positions[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(positions), _SHINGLES_PER_BATCH)
        )
        return np.minimum.reduce([self._turned[batch].min(axis=0) for batch in batches])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity between shingle sets, in percent so comparisons are exact.
        words_per_shingle: Shingle size. Words are split on ASCII whitespace, with A to Z lowercased.
        band_rows: Number of signature values per band.
        miss_chance: Maximum probability that a pair exactly at the threshold shares no band, which sets
            the number of bands. More similar pairs have a much lower false negative rate.
    """

    percent: int = 80
    words_per_shingle: int = 5
    band_rows: int = 5
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.miss_chance < 1:
            raise ValueError("percent must lie in (0, 100] and miss_chance in (0, 1)")
        if self.words_per_shingle < 1 or self.band_rows < 1:
            raise ValueError("a shingle needs a word and a band needs a row")

    @property
    def bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``miss_chance``."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def links(
        self, n_shared: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether two sets are near duplicates, given their intersection size and the sum of their sizes."""
        return 100 * n_shared >= self.percent * (total_size - n_shared)

    def least_shared(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with a near duplicate."""
        return F.ceil(size * self.percent / 100)

    def largest_partner(self, size: Column, n_shared: Column) -> Column:
        """Return the maximum size of a near duplicate that shares ``n_shared`` shingles with a set of this size."""
        return (
            F.floor(n_shared.cast("bigint") * (100 + self.percent) / self.percent)
            - size
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a ``digest`` of the full shingle set, and per-band hashes in ``bands``."""
        sketch_type = pa.struct(
            {
                "n_shingles": pa.int64(),
                "digest": pa.binary(),
                "bands": pa.list_(pa.int64()),
            }
        )

        def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            shape = (self.bands, self.band_rows)
            hasher = CirculantMinHash(math.prod(shape), self.seed)
            base_powers = np.full(math.prod(shape), HASH_BASES[0], np.uint64).cumprod()

            def sketch_set(shingles: np.ndarray) -> tuple:
                if not len(shingles):
                    return 0, None, None
                band_hashes = (
                    ((hasher.signature(shingles).astype(np.uint64) + 1) * base_powers)
                    .reshape(shape)
                    .sum(axis=1)
                )
                return (
                    len(shingles),
                    hashlib.sha256(shingles).digest(),
                    band_hashes.view(np.int64),
                )

            for batch in batches:
                yield pa.array(
                    [
                        sketch_set(shingles)
                        for shingles in shingle_sets(batch, self.words_per_shingle)
                    ],
                    sketch_type,
                )

        return F.arrow_udf(
            sketch_batches, "n_shingles bigint, digest binary, bands array<bigint>"
        )(text)

    def shingles(self, text: Column) -> Column:
        """Return the text's full shingle set as an array of hashes."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            hash_arrays = [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, self.words_per_shingle)
            ]
            return pa.array(hash_arrays, pa.list_(pa.int64()))

        return F.arrow_udf(compute_shingles, "array<bigint>")(text)
