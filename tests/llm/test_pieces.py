"""Test token IDs against the sentencepiece library, and batched BPE merges against sequential merges."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from riskloom.llm.merge_rounds import MergeTable
from riskloom.llm.piece_model import NORMAL, PieceModel
from riskloom.llm.piece_tokenizer import PieceTokenizer
from riskloom.llm.queries import PIECE_MODEL_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_corpus,
    collect_ordered,
    generate_text,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def tokenizer(model_file):
    return PieceTokenizer(PieceModel.load(model_file))


def reference_merge_pieces(word, scores):
    pieces = list(word)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        i = min(pairs)[1]
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


@pytest.mark.parametrize("seed", range(25))
def test_batched_merges_match_sequential_merges_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    alphabet = "abc"[: 2 + seed % 2]
    pieces = sorted(
        {
            *alphabet,
            *("".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(60)),
        }
    )
    scores = {piece: -rng.randrange(1 + seed) for piece in pieces}
    table = MergeTable(
        PieceModel(pieces, list(scores.values()), [NORMAL] * len(pieces))
    )
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 150))) for _ in range(30)]
    words += [word[:3] + word[3 : 4 + i % 3] * 70 for i, word in enumerate(words[:9])]
    symbols = table.symbols_of(np.array([*map(ord, "".join(words))]))
    merged, offsets = table.merge_words(symbols, np.array([*map(len, words)]))
    actual = [
        [pieces[symbol] for symbol in word_symbols]
        for word_symbols in np.split(merged, offsets[1:-1])
    ]
    assert actual == [reference_merge_pieces(word, scores) for word in words]


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, tokenizer, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    special_strings = [
        *" \t\n\r\x00\xa0▁�﻿0123=-*.é́日本語😀\U0010ffff",
        "  ",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ]
    texts = [
        generate_text(rng, 80, language) for language in SYLLABLES
    ] + EDGE_CASE_TEXTS
    texts += [
        "".join(rng.choices(pool, k=rng.randrange(60)))
        for pool in (pieces, special_strings)
        for _ in range(300)
    ]
    texts += [
        f"{prefix}{pattern * size}x"
        for prefix in ("", "a")
        for pattern in (" ", "=", "ab")
        for size in range(140)
    ]
    texts += [" " * 200_000, "a" * 200_001]
    texts += [
        "".join(rng.choices("acgt", k=100_000)),
        generate_text(rng, 9_000).replace(" ", ""),
    ]
    actual = collect_ordered(
        tokenizer.decode(tokenizer.encode(create_corpus(spark, texts))),
        "token_ids",
        "n_tokens",
        "decoded_text",
    )
    assert actual == [
        (ids, len(ids), library.decode(ids))
        for ids in library.encode([text or "" for text in texts])
    ]
    assert [row.decoded_text for row in actual] == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_encoding_invalid_utf8_matches_sentencepiece(spark, tokenizer, library):
    # Deliberately malformed UTF-8.
    texts = [b"a\xffb", b"\xe2\x96", b"\xed\xa0\x80 x", b"\xc0\xaf\xf4\x90\x80\x80"]
    docs = create_df(spark, enumerate(texts), "doc_id bigint, text binary").withColumn(
        "text", F.expr("string(text)")
    )
    assert collect_ordered(tokenizer.encode(docs), "token_ids") == [
        (library.encode(text),) for text in texts
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, tokenizer, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        258,
        259,
        264,
        28705,
        *(3 + byte for byte in "▁é".encode()),
    ]
    sequences = [
        rng.choices(pool, k=rng.randrange(8))
        for pool in (edge_case_ids, range(400))
        for _ in range(1_500)
    ]
    df = create_df(
        spark,
        enumerate([*sequences, None, [None], [-1], [32_000]]),
        "doc_id bigint, ids array<bigint>",
    )
    expected = [*map(library.decode, sequences), "", *[library.decode([0])] * 3]
    assert [
        text for (text,) in collect_ordered(tokenizer.decode(df, "ids"), "decoded_text")
    ] == expected


def test_round_trip_encodes_once_without_shuffle(spark, tokenizer):
    plan = (
        tokenizer.decode(tokenizer.encode(create_corpus(spark, ["text"])))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("over_chunks(") == 1 and "Exchange" not in plan


def test_load_rejects_unsupported_model(model_file, tmp_path):
    # Append an empty normalizer section, which leaves every option at its default.
    (tmp_path / "other.model").write_bytes(model_file.read_bytes() + b"\x1a\x00")
    with pytest.raises(ValueError, match="removal of spaces"):
        PieceModel.load(tmp_path / "other.model")
