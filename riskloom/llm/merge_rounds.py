"""Vectorized byte-pair encoding (BPE) merges over flat arrays of symbols.

The result is equivalent to merging one pair at a time, always choosing the leftmost pair with the best rank.
A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size.
"""

import numpy as np

from riskloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    mark_run_starts,
)
from riskloom.llm.piece_model import NORMAL, PieceModel

# Sentinels: the rank of a pair that cannot be merged, and the end-of-word symbol, which never merges.
_NO_MERGE_RANK = _WORD_END = np.iinfo(np.int32).max


def _rebase_totals_per_run(totals: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Rebase non-decreasing running totals so that each run starts at zero."""
    return totals - np.maximum.accumulate(np.where(is_run_start, totals, 0))


class MergeTable:
    """Lookup table from each mergeable symbol pair to its piece and rank. Pieces with equal scores share a rank."""

    def __init__(self, model: PieceModel) -> None:
        self.size = len(model.pieces)
        piece_ids = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.kinds[piece_id] == NORMAL
        }
        symbols = {
            char: self.size + ord(char) for char in "".join(piece_ids)
        } | piece_ids
        splits = (
            (piece[:i], piece[i:], piece_id)
            for piece, piece_id in piece_ids.items()
            for i in range(1, len(piece))
        )
        pairs = [
            (symbols[a] << 32 | symbols[b], merged_id)
            for a, b, merged_id in splits
            if a in symbols and b in symbols
        ]
        # Append a sentinel greater than every pair so binary search always returns a valid index.
        self._pairs, self._made = np.array([*sorted(pairs), (2**63 - 1, 0)]).T.copy()
        self._ranks = np.unique(np.negative(model.scores), return_inverse=True)[
            1
        ].astype(np.int32)[self._made]
        char_pieces = sorted(
            (ord(piece), piece_id)
            for piece, piece_id in piece_ids.items()
            if len(piece) == 1
        )
        self._letters, self._letter_ids = np.array([*char_pieces, (2**32, 0)]).T.copy()
        self._widths = np.array([*map(len, model.pieces), 1])
        self._stretch = 4 * max(map(len, piece_ids), default=1)

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its symbol."""
        indices = np.searchsorted(self._letters, code_points)
        return np.where(
            self._letters[indices] == code_points,
            self._letter_ids[indices],
            code_points + self.size,
        ).astype(np.int32)

    def _find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each pair's rank and merged piece id. The id is only valid for mergeable pairs."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return (
            np.where(
                self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE_RANK
            ),
            self._made[indices],
        )

    def _choose(
        self, symbols: np.ndarray, word_ids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select which best-ranked pairs to merge this round, and return their positions and merged piece ids.

        Within each word, non-overlapping pairs are selected left to right. Selection stops after the first
        merge that creates a pair of equal or better rank, because that pair must be merged next.
        """
        indices = np.arange(len(candidates))
        positions = candidates[
            _rebase_totals_per_run(indices, mark_run_starts(candidates - indices)) % 2
            == 0
        ]
        (ranks, merged_ids), is_first_in_word = self._find(
            symbols[positions], symbols[positions + 1]
        ), mark_run_starts(word_ids[positions])
        non_last = np.flatnonzero(~is_first_in_word[1:])
        prev_symbols = np.where(
            positions[non_last - 1] == positions[non_last] - 2,
            merged_ids[non_last - 1],
            symbols[positions[non_last] - 1],
        )
        new_ranks = np.minimum(
            self._find(prev_symbols, merged_ids[non_last])[0],
            self._find(merged_ids[non_last], symbols[positions[non_last] + 2])[0],
        )
        is_deferred = np.zeros(len(positions), bool)
        is_deferred[non_last + 1] = new_ranks <= ranks[non_last]
        is_selected = (
            _rebase_totals_per_run(np.cumsum(is_deferred), is_first_in_word) == 0
        )
        return positions[is_selected], merged_ids[is_selected]

    def _merge(
        self, source: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each range of ``source`` independently, and return the merged symbols and per-range offsets."""
        symbols = np.insert(
            source[concat_ranges(starts, sizes)], np.cumsum(sizes), _WORD_END
        )
        word_ids = sizes_to_group_ids(sizes + 1).astype(np.int32)
        ranks = self._find(symbols, np.roll(symbols, -1))[0]
        finished = [(word_ids[:0], symbols[:0])]
        while len(symbols):
            word_starts = np.flatnonzero(mark_run_starts(word_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_ranks < _NO_MERGE_RANK
            done = np.flatnonzero(~is_active & (symbols != _WORD_END))
            finished.append((word_ids[done], symbols[done]))
            positions, merged_ids = self._choose(
                symbols, word_ids, np.flatnonzero(is_active & (ranks == min_ranks))
            )
            (
                symbols[positions],
                ranks[positions],
                ranks[positions - 1],
                is_active[positions + 1],
            ) = (merged_ids, -1, -1, False)
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._find(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )[0]
        word_ids, symbols = map(np.concatenate, zip(*finished))
        return symbols[np.argsort(word_ids, kind="stable")], sizes_to_offsets(
            np.bincount(word_ids, minlength=len(sizes))
        )

    def _seams(
        self, source: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Find split points in long words that no merge crosses, so the chunks can be merged independently.

        A candidate split is valid if its two adjacent symbols stay separate when re-encoded on their own,
        and the same holds for the word's other splits. Each retry drops the invalid splits and their
        neighbors within a growing radius.
        """
        split_counts = (stops - starts - 1) // self._stretch
        word_ids = sizes_to_group_ids(split_counts)
        radius = 0
        splits = starts[word_ids] + self._stretch * concat_ranges(
            np.ones_like(split_counts), split_counts
        )
        while len(splits):
            chunk_starts = np.union1d(starts, splits)
            merged, offsets = self._merge(
                source, chunk_starts, np.union1d(splits, stops) - chunk_starts
            )
            split_offsets = offsets[np.searchsorted(chunk_starts, splits)]
            left_widths, right_widths = self._widths.take(
                merged[[split_offsets - 1, split_offsets]], mode="clip"
            )
            reencoded, reencoded_offsets = self._merge(
                source, splits - left_widths, left_widths + right_widths
            )
            invalid_cumsum = sizes_to_offsets(
                reencoded[reencoded_offsets[:-1]] != merged[split_offsets - 1]
            )
            if not invalid_cumsum[-1]:
                break
            window_starts = np.maximum(
                np.arange(len(splits)) - radius, np.searchsorted(word_ids, word_ids)
            )
            window_stops = np.minimum(
                np.arange(len(splits)) + radius + 1,
                np.searchsorted(word_ids, word_ids, "right"),
            )
            keep_mask = invalid_cumsum[window_starts] == invalid_cumsum[window_stops]
            splits = splits[keep_mask]
            word_ids = word_ids[keep_mask]
            radius = 8 * radius + 1
        return splits

    def merge_words(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to consecutive words of the given sizes, and return the symbols and word offsets."""
        word_offsets = sizes_to_offsets(sizes)
        is_long = sizes > self._stretch
        chunk_offsets = np.sort(
            np.append(
                word_offsets,
                self._seams(
                    symbols, word_offsets[:-1][is_long], word_offsets[1:][is_long]
                ),
            )
        )
        merged, merged_offsets = self._merge(
            symbols, chunk_offsets[:-1], np.diff(chunk_offsets)
        )
        return merged, merged_offsets[np.searchsorted(chunk_offsets, word_offsets)]
