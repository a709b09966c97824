"""Test the language, toxicity and quality models on held-out texts. All texts are synthetic."""

import random

import numpy as np

from riskloom.llm.language import fit_language_model
from riskloom.llm.learning import draw_training_sample
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.support import (
    SYLLABLES,
    create_corpus,
    collect_ordered,
    generate_text,
    generate_words,
)
from tests.support import create_df


def test_balanced_sample_respects_size_limit_and_keeps_rare_label(spark):
    labels = [
        (doc_id, "rare" if doc_id < 10 else "usual") for doc_id in range(2_000)
    ] + [(None, "rare"), (5, None)]
    docs = create_corpus(spark, ["text"] * 2_001, [*range(1_000), *range(1_000), None])
    sample = draw_training_sample(
        docs, create_df(spark, labels, "doc_id bigint, label string"), 50, balanced=True
    ).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 50
    assert sum(row.label == "rare" for row in sample) == 10


def test_language_model_distinguishes_languages_within_and_across_families(spark):
    rng = random.Random(0)
    train_languages = [*SYLLABLES] * 20 + ["en"] * 200
    model = fit_language_model(
        create_corpus(
            spark,
            [generate_text(rng, 40, language) for language in train_languages],
            lang=train_languages,
        )
    )
    assert model.families == (("de", "en", "nl"), ("es", "fr"), ("ka",))
    assert len(model.machines) == 3 + 3 + 1

    test_languages = [*SYLLABLES] * 30
    texts = [generate_text(rng, 8, language).upper() for language in test_languages]
    texts += [
        f"{generate_text(rng, 500, 'en')} {generate_text(rng, 30_000, 'nl')}",
        None,
        "",
        "12 ?! €",
        "日本語",
    ]
    predictions = collect_ordered(
        model.identify(create_corpus(spark, texts)), "lang_pred", "score"
    )
    *short, long, null, empty, no_letters, unseen_language = predictions
    assert (
        np.mean(
            [row.lang_pred == language for row, language in zip(short, test_languages)]
        )
        > 0.97
    )
    assert long.lang_pred == "nl" and null == empty == no_letters == ("und", 0.0)
    assert (
        unseen_language.lang_pred in SYLLABLES
        and 0 <= unseen_language.score < long.score <= 1
    )


def test_toxicity_model_detects_misspellings_and_distinguishes_quotes_from_abuse(spark):
    # Synthetic insults.
    expected = {
        "You are a stupid idiot.": True,
        "you STUP1D idi0t": True,
        "such a disgustng, worthles imbecille": True,
        'What a "genius", 5" tall, you idiot': True,
        'The witness said "you stupid idiot" had been shouted.': False,
        "Le mot «idiot» est ancien.": False,
        "> you idiot\nPlease stay polite.": False,
        "This idiom is studied widely.": False,
        "you stpuid idoit": True,
        "> you stupid worthless idiot": True,
        '"you stupid worthless idiot"': True,
    }
    model = ToxicityModel(
        ("idiot", "stupid", "disgusting", "worthless", "imbecile"), harmless=("idiom",)
    )
    rows = collect_ordered(
        model.score(create_corpus(spark, list(expected))),
        "is_toxic",
        "n_hits",
        "n_quoted",
        "hit_words",
    )
    assert dict(zip(expected, (row.is_toxic for row in rows))) == expected
    assert [row[1:] for row in (rows[1], rows[4], rows[7])] == [
        (2, 0, ["idi0t", "stup1d"]),
        (2, 2, ["idiot", "stupid"]),
        (0, 0, []),
    ]


def test_toxicity_model_learns_lexicon_from_labels_and_ignores_near_duplicates(spark):
    rng = random.Random(1)
    # Synthetic insults: two fixed terms and one stem with many suffixes.
    insults = ["grumbak", "vizzol"] * 10 + [f"plork{i}" for i in range(20)]

    def make_text(is_toxic, num_words=60):
        words = generate_words(rng, num_words) + rng.choices(insults, k=3 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    toxic_flags = [rng.random() < 0.2 for _ in range(300)]
    duplicated_text = f"bystander {make_text(True)}"
    train_texts = [
        *map(make_text, toxic_flags),
        *(f"first{n} {duplicated_text} last{n} of{n}" for n in range(300)),
    ]
    labels = create_df(
        spark,
        enumerate(map(int, toxic_flags + [True] * 300)),
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(create_corpus(spark, train_texts), labels)
    assert {"grumbak", "vizzol", "plork*"} <= set(model.terms)
    assert all(term[:4] in ("grum", "vizz", "plor") for term in model.terms)

    test_texts = [
        *map(make_text, toxic_flags),
        make_text(False, 30_000),
        f"{make_text(False, 30_000)} you vizzol grumbak",
        "you gr0mbak v1zzol",
    ]
    predictions = [
        is_toxic
        for (is_toxic,) in collect_ordered(
            model.score(create_corpus(spark, test_texts)), "is_toxic"
        )
    ]
    assert predictions == [*toxic_flags, False, True, True]


def test_toxicity_model_learns_and_matches_large_lexicon_with_long_terms(spark):
    rng = random.Random(3)
    # Synthetic insults.
    insults = [
        "".join(rng.choices("bcdfgkmpqvxz", k=length))
        for length in [30, 70, *[12] * 6_000]
    ]
    toxic_tokens = [
        term for _ in range(40) for term in rng.sample(insults, len(insults))
    ]
    train_texts = [" ".join(toxic_tokens[start::300]) for start in range(300)] + [
        generate_text(rng, 1_000) for _ in range(900)
    ]
    labels = create_df(
        spark, enumerate([1] * 300 + [0] * 900), "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(create_corpus(spark, train_texts), labels)
    test_texts = [*insults, insults[0][1:], insults[1][1:], generate_text(rng, 100)]
    assert [
        hits
        for (hits,) in collect_ordered(
            model.score(create_corpus(spark, test_texts)), "n_hits"
        )
    ] == [1] * (len(test_texts) - 1) + [0]


def test_quality_model_learns_ordinal_grades(spark):
    rng, scale = random.Random(2), (0, 1, 2, 3, 5)

    def make_text(grade):
        noise_ratio = 1 - scale.index(grade) / 4
        return " ".join(
            f"{word.upper()}$$" if rng.random() < noise_ratio else word
            for word in generate_words(rng, 200)
        )

    grades = [*scale] * 80
    ratings = create_df(spark, enumerate(grades), "doc_id bigint, grade int")
    model = fit_quality_model(
        create_corpus(spark, list(map(make_text, grades))), ratings
    )
    assert model.grades == scale and all(np.diff(model.thresholds) > 0)

    predictions = model.grade(
        create_corpus(spark, list(map(make_text, grades))), least_grade=2
    )
    predicted_grades, tail_probs, selected = np.array(
        collect_ordered(predictions, "expected_grade", "tail_probability", "selected")
    ).T
    assert np.abs(predicted_grades - grades).mean() < 0.3
    assert (
        np.mean(selected == (np.array(grades) >= 2)) > 0.95
        and (selected == (tail_probs >= 0.5)).all()
    )
    assert (np.diff(tail_probs[np.argsort(predicted_grades)]) >= 0).all()
