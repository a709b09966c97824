"""What runs inside a task, against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import lexicon, suffix_array
from riskloom.llm.arrays import mix64, rolling_hashes
from riskloom.llm.fm_index import END_SYMBOL, FMIndex
from riskloom.llm.learning import minimize
from riskloom.llm.minhash import CirculantMinHash, SimilarityConfig
from riskloom.llm.spans import Spans
from riskloom.llm.texts import NOT_SPACE, WordSpans, chunks
from tests.llm.support import find_contiguous_spans, split

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)


@deterministic_settings
@given(st.lists(st.text("ab \n\x00é", max_size=90)), st.integers(1, 200))
def test_words_are_split_and_hashed_alike_in_chunks_of_any_size(texts, size):
    texts += ["a" * 40 + "b", "a" * 41, "a" * 41]
    found, hashes, counts = [], [], []
    for chunk in chunks(pa.array(texts, pa.binary()), size=size):
        own = WordSpans(chunk, NOT_SPACE)
        found = found + own.to_arrow().to_pylist()
        hashes = [*hashes, *own.hashes()]
        counts = [*counts, *own.counts]
    assert found == [word.encode() for text in texts for word in split(text)]
    assert counts == [len(split(text)) for text in texts]
    assert len(set(found)) == len(set(hashes)) == len(set(zip(found, hashes)))


@deterministic_settings
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 6))
def test_windows_have_the_same_rolling_hash_precisely_if_they_are_equal(
    symbols, length
):
    windows = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    hashes = rolling_hashes(mix64(np.array(symbols, np.uint64)), length)
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([-(2**63), 0, 2**63 - 1]),
            st.integers(0, 30),
            st.integers(1, 5),
        )
    )
)
def test_spans_merge_into_maximal_ones(spans):
    owners, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (owner, *span)
        for owner in sorted(set(owners))
        for span in find_contiguous_spans(
            start + step
            for own, start, size in spans
            if own == owner
            for step in range(size)
        )
    ]
    assert list(zip(*Spans(owners, starts, starts + sizes).merged())) == expected


def test_the_cover_has_every_difference():
    differences = {
        (a - b) % suffix_array.PERIOD
        for a, b in itertools.product(suffix_array.DIFFERENCE_COVER, repeat=2)
    }
    assert differences == set(range(suffix_array.PERIOD))


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\xff", b"\x00", b"abc"]),
            st.integers(1, 150),
        ),
        max_size=5,
    )
)
def test_blocks_of_sorted_suffixes_form_the_suffix_array(parts):
    text = b"".join(part * times for part, times in parts)
    blocks = suffix_array.SuffixSorter(text).blocks(np.arange(len(text)), 50)
    assert list(itertools.chain(*blocks)) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_blocks_stay_small_although_all_suffixes_agree_for_long():
    blocks = suffix_array.SuffixSorter(b"a" * 50_000).blocks(np.arange(50_000), 1_000)
    assert max(map(len, blocks)) < 2_500


@pytest.mark.parametrize("alphabet", [2, 3, 9, 300, 70_000])
def test_the_fm_index_locates_every_occurrence(alphabet):
    draw = random.Random(alphabet)
    symbols = [1, alphabet - 1, *(draw.randrange(1, alphabet) for _ in range(3))]
    text = draw.choices(symbols, k=200) * 2
    phrases = [draw.choices(symbols, k=draw.randint(1, 5)) for _ in range(50)]
    padded = np.array([phrase + [END_SYMBOL] * (5 - len(phrase)) for phrase in phrases])
    expected = [
        (n, at)
        for n, own in enumerate(phrases)
        for at in range(400)
        if text[at : at + len(own)] == own
    ]
    assert sorted(zip(*FMIndex(np.array(text), alphabet).find(padded))) == expected


def test_circulant_signatures_estimate_the_similarity_and_their_bands_collide_as_assumed():
    hasher = CirculantMinHash(200, seed=1)
    agreeing = []
    for start in range(0, 300_000, 1_000):
        left, right = (
            np.arange(start + shift, start + shift + 90, dtype=np.uint64)
            for shift in (0, 10)
        )
        agreeing.append(hasher.signature(left) == hasher.signature(right))
    assert np.mean(agreeing) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(agreeing, (-1, 5)).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.02
    )
    assert (1 - 0.8**5) ** SimilarityConfig().bands <= 1e-7


def edit_distance(left, right):
    """With a swap of two neighbours as one edit."""
    rows = [list(range(len(right) + 1))]
    for index, letter in enumerate(left):
        row = [index + 1]
        for place, other in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    rows[-1][place + 1] + 1,
                    rows[-1][place] + (letter != other),
                )
            )
            if (
                index
                and place
                and (left[index - 1], letter) == (other, right[place - 1])
            ):
                row[-1] = min(row[-1], rows[-2][place - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


def test_the_automata_find_each_words_nearest_term():
    draw, letters = random.Random(0), "abж\U00020000"

    def misspelled(word):
        for _ in range(draw.randrange(4)):
            place = draw.randrange(len(word) + 1)
            swapped = word[:place] + word[place : place + 2][::-1] + word[place + 2 :]
            edited = (
                word[:place]
                + draw.choice(["", "x", *letters])
                + word[place + draw.randrange(2) :]
            )
            word = draw.choice([swapped, edited, edited])
        return word

    def nearest(word):
        measured = (
            (edit_distance(word, term), min(len(word), len(term))) for term in terms
        )
        near = [
            edits
            for edits, length in measured
            if edits <= (length >= 5) + (length >= 9)
        ]
        return 0 if word.startswith("bжb") else min(near, default=lexicon.NO_MATCH)

    terms = [
        "".join(draw.choices(letters, k=size))
        for size in [*range(1, 14), 5, 9, 9, 16, 28, 31, 63, 64, 90]
    ]
    tried = [misspelled(term) for term in terms for _ in range(25)] + [
        "",
        "bжb" * 30,
        terms[-1] + "aaa",
    ]
    assert lexicon.Lexicon([*terms, "bжb*"]).distances(
        pa.array(tried)
    ).tolist() == list(map(nearest, tried))
    one_by_one = lexicon.Lexicon([*terms, "bжb*"])
    assert [one_by_one.distances(pa.array([word]))[0] for word in tried[::3]] == list(
        map(nearest, tried[::3])
    )
    assert set(lexicon.Lexicon([]).distances(pa.array(tried))) == {lexicon.NO_MATCH}


def test_the_optimizer_finds_the_minimum_of_a_narrow_valley():
    scales = np.logspace(0, 3, 20)
    best = minimize(
        lambda point: (scales @ (point - 1) ** 2, 2 * scales * (point - 1)),
        np.zeros(20),
        1e-12,
    )
    assert best == pytest.approx(np.ones(20), abs=1e-4)
