"""Suffix array construction for a single shard of text.

The blockwise construction follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import mark_duplicate_rows, mark_run_starts

# A difference cover: every residue modulo the period is the difference of two of its members.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_COVERED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_STEP = (
    (_COVERED_AFTER[:, None] & _COVERED_AFTER).argmax(axis=2).astype(np.uint8)
)

_SAMPLES_PER_SPLITTER = 32


def suffix_ranks(prefixes: np.ndarray, step: int) -> np.ndarray:
    """Rank all suffixes by prefix doubling, re-sorting only those that are still tied.

    Args:
        prefixes: A sortable value for the prefix of each suffix.
        step: Index offset such that suffix ``i + step`` starts where the prefix of suffix ``i`` ends.
    """
    count = len(prefixes)
    ranks = np.empty(count, np.int64)
    positions = np.arange(count)
    suffixes = np.argsort(prefixes)
    keys = prefixes[suffixes]
    while len(suffixes):
        is_run_start = mark_run_starts(keys)
        ranks[suffixes] = np.maximum.accumulate(positions * is_run_start)
        tied_indices = np.flatnonzero(mark_duplicate_rows(is_run_start))
        suffixes = suffixes[tied_indices]
        positions = positions[tied_indices]
        next_suffixes = suffixes + step
        # Exhausted suffixes sort before longer ones, shortest first.
        next_ranks = np.where(
            next_suffixes < count,
            count + ranks.take(next_suffixes, mode="clip"),
            count - 1 - suffixes,
        )
        keys = ranks[suffixes] * 2 * count + next_ranks
        order = np.argsort(keys)
        suffixes = suffixes[order]
        keys = keys[order]
        step = 2 * step
    return ranks


class SuffixSorter:
    """Sorts any subset of a text's suffixes, comparing at most ``PERIOD`` bytes of each.

    Ranks are precomputed only for the difference cover sample, about one seventh of all suffixes. Ties
    on the first ``PERIOD`` bytes are broken by comparing two sample ranks, regardless of the length of
    the common prefix.
    """

    def __init__(self, text: bytes) -> None:
        padded = text + bytes(3 * PERIOD)
        self._heads = np.ndarray(
            len(text) + 2 * PERIOD, f"S{PERIOD}", padded, strides=(1,)
        )
        sample = np.add.outer(
            np.arange(0, len(text) + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._sample_ranks = suffix_ranks(
            self._heads[sample], len(DIFFERENCE_COVER)
        ).reshape(-1, len(DIFFERENCE_COVER))
        self._random = np.random.default_rng(0)

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before its right one, assuming equal ``PERIOD``-byte prefixes."""
        step = _COMMON_STEP[left % PERIOD, right % PERIOD]
        left_rank, right_rank = (
            self._sample_ranks[positions // PERIOD, _COVER_INDEX[positions % PERIOD]]
            for positions in (left + step, right + step)
        )
        return left_rank < right_rank

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break all ties with a vectorized quicksort on the sample ranks."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes)
        suffixes = suffixes[order]
        is_run_start = mark_run_starts(prefixes[order])
        positions = np.arange(len(order))
        while (is_tied := mark_duplicate_rows(is_run_start)).any():
            positions = positions[is_tied]
            is_run_start = is_run_start[is_tied]
            tied_suffixes = suffixes[positions]
            run_ids = np.cumsum(is_run_start) - 1
            run_starts = np.flatnonzero(is_run_start)
            pivots = tied_suffixes[
                self._random.integers(
                    run_starts, np.append(run_starts[1:], len(positions))
                )
            ][run_ids]
            partition_ids = (
                3 * run_ids
                + (tied_suffixes == pivots)
                + 2 * self._precedes(pivots, tied_suffixes)
            )
            order = np.argsort(partition_ids, kind="stable")
            suffixes[positions], is_run_start = tied_suffixes[order], mark_run_starts(
                partition_ids[order]
            )
        return suffixes

    def _buckets(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return the bucket index of each suffix: the number of sorted splitters that precede it."""
        prefixes = self._heads[suffixes]
        splitter_prefixes = self._heads[splitters]
        low, high = (
            np.searchsorted(splitter_prefixes, prefixes, side)
            for side in ("left", "right")
        )
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) // 2
            is_greater = self._precedes(splitters[mid], suffixes[unresolved])
            low[unresolved[is_greater]], high[unresolved[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low.astype(np.int32)

    def blocks(self, suffixes: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
        """Lazily yield the suffix array of the given start positions in consecutive blocks of about ``block_size``."""
        num_blocks = -(-len(suffixes) // block_size)
        if not num_blocks:
            return
        sample = np.unique(
            self._random.choice(suffixes, num_blocks * _SAMPLES_PER_SPLITTER)
        )
        splitters = self._sorted(sample)[
            np.arange(1, num_blocks) * len(sample) // num_blocks
        ]
        buckets = np.concatenate(
            [
                self._buckets(chunk, splitters)
                for chunk in np.array_split(suffixes, num_blocks)
            ]
        )
        for bucket in range(num_blocks):
            if len(bucket_suffixes := suffixes[buckets == bucket]):
                yield self._sorted(bucket_suffixes)
