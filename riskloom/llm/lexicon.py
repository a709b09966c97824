"""Vectorized fuzzy matching of words against a trie of terms, using Levenshtein automata."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges

# A term ending in this wildcard is a stem: it matches any word with that exact prefix.
STEM_WILDCARD = "*"

# An edit is an insertion, deletion, substitution or adjacent transposition. One edit is allowed when
# both the word and the term have at least five characters, and two when both have at least nine.
EDIT_LENGTH_THRESHOLDS = (5, 9)
NO_MATCH = len(EDIT_LENGTH_THRESHOLDS) + 1

_WORDS_PER_BATCH = 2_048


def allowed_edits(lengths: np.ndarray | int) -> np.ndarray:
    """Return the maximum edit distance allowed for each word or term length."""
    return np.searchsorted(EDIT_LENGTH_THRESHOLDS, lengths, "right")


class Lexicon:
    """A trie of terms with nodes numbered breadth-first, so each node's children have consecutive ids."""

    def __init__(self, terms: Iterable[str]) -> None:
        terms = set(terms)
        keys = {term.removesuffix(STEM_WILDCARD) for term in terms}
        if "" in keys:
            raise ValueError("A term must have a letter")
        self._longest = max(map(len, keys), default=0)
        edges, node_by_key, active_keys = {}, dict.fromkeys(keys, 0), sorted(keys)
        for depth in range(self._longest):
            for key in (
                active_keys := [key for key in active_keys if len(key) > depth]
            ):
                node_by_key[key] = edges.setdefault(
                    (node_by_key[key], ord(key[depth])), len(edges) + 1
                )
        parents, code_points = np.array(list(edges), int).reshape(-1, 2).T
        self._children = np.bincount(parents, minlength=len(edges) + 1)
        self._first_child = sizes_to_offsets(self._children)[:-1] + 1
        self._alphabet, self._letters = np.unique(
            np.append(0, code_points), return_inverse=True
        )
        self._ends_term, self._ends_stem = (
            np.isin(
                np.arange(len(edges) + 1),
                [node for key, node in node_by_key.items() if key + suffix in terms],
            )
            for suffix in ("", STEM_WILDCARD)
        )

    def _letter_masks(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return, for each word and alphabet character, a bitmask of the states that character can transition to."""
        # Each state is one bit. Beyond 64 bits, the dtype falls back to arbitrary-precision Python integers.
        masks = np.zeros(
            (len(starts), len(self._alphabet)),
            np.min_scalar_type(1 << int(lengths.max())),
        )
        for position in range(lengths.max()):
            word_ids = np.flatnonzero(lengths > position)
            chars = code_points[starts[word_ids] + position]
            char_ids = np.searchsorted(self._alphabet, chars, "right") - 1
            masks[
                word_ids, np.where(self._alphabet[char_ids] == chars, char_ids, 0)
            ] |= (2 << position)
        return masks

    def _intersect(
        self, masks: np.ndarray, lengths: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Traverse the trie with each word's automaton, pruning branches that have no active states.

        Bit ``i`` of ``states[e]`` is set when the current path is within ``e`` edits of the word's first
        ``i`` characters (Wu and Manber, "Fast text searching allowing errors", 1992). ``swaps[e]`` holds the
        states reachable with one more edit if the next character completes a transposition.
        """
        min_distances = np.full(len(lengths), NO_MATCH)
        word_ids, nodes, depth = np.arange(len(lengths)), np.zeros(len(lengths), int), 0
        states = [
            np.full(len(word_ids), (2 << n_edits) - 1, masks.dtype)
            for n_edits in range(max_edits + 1)
        ]
        swaps = [np.zeros(len(word_ids), masks.dtype)] * max_edits
        lengths = lengths.astype(masks.dtype)
        while len(word_ids):
            parents, depth = sizes_to_group_ids(self._children[nodes]), depth + 1
            word_ids, nodes = word_ids[parents], concat_ranges(
                self._first_child[nodes], self._children[nodes]
            )
            prev_states, match_masks = [state[parents] for state in states], masks[
                word_ids, self._letters[nodes]
            ]
            states = [(prev_states[0] << 1) & match_masks]
            for prev_fewer_edits, prev_same_edits, swap in zip(
                prev_states, prev_states[1:], swaps
            ):
                matched = (prev_same_edits << 1) & match_masks | swap[parents] & (
                    match_masks << 1
                )
                states.append(
                    matched | prev_fewer_edits | (prev_fewer_edits | states[-1]) << 1
                )
            active = np.flatnonzero(states[-1] != 0)
            swaps = [
                (state[active] << 2) & match_masks[active] for state in prev_states[:-1]
            ]
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            min_distances[word_ids[self._ends_stem[nodes] & (states[0] != 0)]] = 0
            terminal = np.flatnonzero(self._ends_term[nodes])
            for n_edits, state in enumerate(states[: allowed_edits(depth) + 1]):
                accepted = word_ids[terminal][
                    (state[terminal] >> lengths[word_ids[terminal]]) & 1 == 1
                ]
                min_distances[accepted] = np.minimum(min_distances[accepted], n_edits)
        return min_distances

    def distances(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to the nearest term, or ``NO_MATCH`` if none is within the limit."""
        words = words.cast(pa.string())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words).to_numpy()
        # Truncate long words: they exceed the edit limit for every term and can only match a stem.
        starts = sizes_to_offsets(lengths)
        lengths = np.minimum(lengths, self._longest + NO_MATCH)
        distances = np.full(len(words), NO_MATCH)
        edit_limits = allowed_edits(lengths)
        length_order = np.argsort(lengths)
        for max_edits in range(NO_MATCH):
            word_ids = length_order[edit_limits[length_order] == max_edits]
            for start in range(0, len(word_ids), _WORDS_PER_BATCH):
                batch = word_ids[start : start + _WORDS_PER_BATCH]
                masks = self._letter_masks(code_points, starts[batch], lengths[batch])
                distances[batch] = self._intersect(masks, lengths[batch], max_edits)
        return distances
