"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Odd 64-bit constants: two bases for polynomial hashes, and the multipliers of the SplitMix64 finalizer.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(
    symbols: np.ndarray, length: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of each window of ``length`` well-mixed symbols.

    A window's polynomial is the difference of two running sums, shifted back to the power zero, so
    it costs the same whatever the length.
    """
    count = max(0, len(symbols) - length + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * np.full(len(symbols), base, np.uint64).cumprod(), out=sums[1:])
    return (sums[length:] - sums[:count]) * np.full(
        count, pow(base, -1, 2**64), np.uint64
    ).cumprod()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, the group of each member."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def mark_duplicate_rows(opens: np.ndarray) -> np.ndarray:
    """Given :func:`run_starts`, whether each row has an equal neighbour."""
    return ~(opens & np.roll(opens, -1))


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """An Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, rows: int
) -> pa.ListArray:
    """An Arrow list column of so many rows, from values whose ``owners`` are ascending row numbers."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), values
    )
