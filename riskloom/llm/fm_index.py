"""FM-index over a single shard, with batched phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Grossi, Gupta
and Vitter, "High-order entropy-compressed text indexes" (2003).
"""

import numpy as np

from riskloom.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from riskloom.llm.suffix_array import suffix_ranks

# Sentinel that terminates the text and pads shorter phrases in a batch.
END_SYMBOL = 0

# Suffix array sampling interval, in text positions. Locating a suffix takes fewer than this many steps.
SAMPLING_INTERVAL = 16

_LOW_BIT_MASKS = (1 << np.arange(32, dtype=np.uint32)) - 1


class BitVector:
    """Bit vector packed into 32-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 4 + -len(packed) % 4)).view("<u4")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._words[positions >> 5] >> (positions & 31)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 5
        return self._before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 31)
        )


class WaveletTree:
    """Wavelet tree over ``depth``-bit symbols, with each level's nodes concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._smaller = sizes_to_offsets(np.bincount(symbols, minlength=1 << depth))
        self._levels = {}
        for shift in reversed(range(depth)):
            nodes = (symbols >> shift).astype(
                np.min_scalar_type((1 << depth - shift) - 1)
            )
            bits = BitVector((nodes & 1).astype(bool))
            node_starts = self._smaller[: -1 : 2 << shift]
            ones_before = bits.rank(node_starts)
            # Adding these offsets to a position's 0-rank or 1-rank maps it into the left or right child.
            child_offsets = (
                self._smaller[: -1 : 1 << shift]
                - np.column_stack([node_starts - ones_before, ones_before]).ravel()
            )
            self._levels[shift] = bits, child_offsets
            if shift:
                symbols = symbols[np.argsort(nodes, kind="stable")]

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the number of smaller symbols plus the symbol's rank at each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        nodes = 0
        for shift, (bits, child_offsets) in self._levels.items():
            branch_bits = (
                bits.at(positions) if symbols is None else (symbols >> shift) & 1
            )
            ones_before = bits.rank(positions)
            nodes = 2 * nodes + branch_bits
            positions = child_offsets.take(nodes) + np.where(
                branch_bits, ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """Burrows-Wheeler transform and sampled suffix array of a text with symbols in ``[1, alphabet_size)``."""

    def __init__(self, text: np.ndarray, alphabet_size: int) -> None:
        depth = max(1, (alphabet_size - 1).bit_length())
        prefix_length = 63 // depth
        self._size = size = len(text) + 1
        padded = np.pad(
            text.astype(np.min_scalar_type(alphabet_size)),
            (0, prefix_length),
            constant_values=END_SYMBOL,
        )
        packed_prefixes = np.zeros(size, np.int64)
        for offset in range(prefix_length):
            packed_prefixes <<= depth
            packed_prefixes |= padded[offset : offset + size]
        ranks = suffix_ranks(packed_prefixes, prefix_length)
        bwt = np.empty(size, padded.dtype)
        bwt[ranks] = np.roll(padded[:size], 1)
        self._tree = WaveletTree(bwt, depth)
        is_sampled = np.zeros(size, bool)
        is_sampled[ranks[::SAMPLING_INTERVAL]] = True
        self._sampled = BitVector(is_sampled)
        self._samples = SAMPLING_INTERVAL * np.argsort(ranks[::SAMPLING_INTERVAL])

    def _backward_search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the half-open range of suffix array rows that start with each phrase."""
        bounds = np.tile([[0], [self._size]], len(phrases))
        candidates = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            active = candidates[symbols[candidates] != END_SYMBOL]
            bounds[:, active] = self._tree.sorted_place(
                bounds[:, active], symbols[active]
            )
            candidates = candidates[bounds[0, candidates] < bounds[1, candidates]]
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLING_INTERVAL):
            is_sampled = self._sampled.at(rows) == 1
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._tree.sorted_place(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions

    def occurs(self, phrases: np.ndarray) -> np.ndarray:
        """Return whether each phrase occurs in the text, without the cost of locating its matches."""
        return np.less(*self._backward_search(phrases))

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match. ``phrases`` has one row per phrase."""
        starts, stops = self._backward_search(phrases)
        return sizes_to_group_ids(stops - starts), self._locate(
            concat_ranges(starts, stops - starts)
        )
