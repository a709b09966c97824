"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
    rolling_hashes,
    mark_run_starts,
    to_struct_array,
)
from riskloom.llm.learning import minimize, sigmoid, draw_training_sample
from riskloom.llm.lexicon import NO_MATCH, STEM_WILDCARD, Lexicon
from riskloom.llm.rows import text_bytes, with_struct_fields
from riskloom.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    WordSpans,
    folded,
    make_text_udf,
)
from riskloom.sources.scratch import materialize, materialize_with_metrics, short_lived

# Hit weights, indexed by edit distance.
SPELLING_WEIGHTS = (1.0, 0.5, 0.3)

# Context window size (words on each side of a hit) and the weight multiplier for each kind of context.
CONTEXT_WORDS = 5
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5

# Minimum unquoted words in a text for a quotation to count. Otherwise a stray quote mark could mask any abuse.
FRAMING_WORDS = 3

# English, German, French and Spanish words that indicate reported speech or the mention of a word.
REPORTING_WORDS = (
    "called quote quoted quotes reported said says slur term word words writes wrote "
    "begriff nannte sagte schrieb wort zitat "
    "citation déclaré écrit mot terme traité "
    "dijo escribió llamó palabra término"
).split()

# Second-person words in the same languages.
SECOND_PERSON_WORDS = (
    "you your yourself dein deine dich dir toi tu vous eres tú usted".split()
)

# Assumed fraction of a term's occurrences that are in toxic documents. A term is learned if its likelihood ratio
# against chance exceeds _LEAST_ODDS, or if it is the top term in at least _LEAST_EXPLAINED toxic documents.
_TERM_PURITY = 0.85
_LEAST_ODDS = 1e5
_LEAST_EXPLAINED = 4

# Candidate stem lengths, and the minimum number of distinct words that must extend a learned stem.
_STEM_LENGTHS, _LEAST_FORMS = (4, 5, 6, 7), 4

# MinHashes per example. Two examples are treated as near-duplicates if any of them match.
_NUM_MINHASHES = 6

# Intercept and coefficients of the total, maximum and length-normalized hit weight, used when there are no labels.
_PRIOR = (-6.0, 3.0, 3.0, 3.0)

# Text chunk size. Each distinct word is looked up once per chunk.
_CHUNK_BYTES = 4 << 20


def _is_quoted(texts: TextBuffer, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is between double quotes on its line, or on a line starting with ``>``."""
    data = np.frombuffer(texts.data, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    quotes = np.flatnonzero(data == ord('"'))
    lines = np.searchsorted(newlines, positions)
    n_at_start, n_at_pos, n_at_end = (
        np.searchsorted(quotes, pos)
        for pos in (newlines[lines - 1], positions, newlines[lines])
    )
    return ((n_at_pos - n_at_start) % 2 == 1) & (n_at_end > n_at_pos) | (
        data[newlines[lines - 1] + 1] == ord(">")
    )


def _in_quotation(
    texts: TextBuffer, words: WordSpans, hits: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return whether each hit is quoted in a text with at least ``FRAMING_WORDS`` unquoted words."""
    quoted = _is_quoted(texts, words.starts[hits])
    quoting_ids = np.unique(text_ids[quoted])
    is_unquoted = ~_is_quoted(
        texts,
        words.starts[
            concat_ranges(words.offsets[quoting_ids], words.counts[quoting_ids])
        ],
    )
    unquoted_counts = np.bincount(
        np.repeat(quoting_ids, words.counts[quoting_ids])[is_unquoted],
        minlength=len(texts),
    )
    return quoted & (unquoted_counts[text_ids] >= FRAMING_WORDS)


def _is_in_word_list(vocabulary: pa.Array, words: Iterable[str]) -> np.ndarray:
    return pc.is_in(vocabulary, pa.array(words, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _build_vocabulary(words: WordSpans) -> tuple[pa.StringArray, np.ndarray]:
    """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
    encoded = words.to_arrow().dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def _distinct_words_per_text(
    vocabulary: pa.Array, word_ids: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> pa.ListArray:
    pairs = np.sort(text_ids << 32 | word_ids)
    pairs = pairs[mark_run_starts(pairs)]
    return to_list_array(vocabulary.take(pairs & 0xFFFFFFFF), pairs >> 32, num_texts)


def _compute_evidence(
    lexicon: Lexicon, allowlist: Iterable[str], texts: TextBuffer
) -> tuple[np.ndarray, dict]:
    """Return the evidence matrix (one feature row per text) and each text's hit counts and matched words."""
    words = WordSpans(texts, ALPHANUMERIC)
    vocabulary, word_ids = _build_vocabulary(words)
    distances = np.where(
        _is_in_word_list(vocabulary, allowlist), NO_MATCH, lexicon.distances(vocabulary)
    )
    hits = np.flatnonzero((distances < NO_MATCH)[word_ids])
    text_ids = np.searchsorted(words.offsets, hits, "right") - 1
    context = hits[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    context = word_ids[
        context.clip(
            words.offsets[text_ids, None], words.offsets[text_ids + 1, None] - 1
        )
    ]
    quoted = _in_quotation(texts, words, hits, text_ids)
    reported = _is_in_word_list(vocabulary, REPORTING_WORDS)[context].any(axis=1)
    addressed = _is_in_word_list(vocabulary, SECOND_PERSON_WORDS)[context].any(axis=1)
    weights = np.take(SPELLING_WEIGHTS, distances[word_ids[hits]])
    weights = (
        weights
        * QUOTED**quoted
        * REPORTED**reported
        * ADDRESSED ** (addressed & ~quoted)
    )
    total_weight = np.bincount(text_ids, weights, len(texts))
    max_weight = np.zeros(len(texts))
    np.maximum.at(max_weight, text_ids, weights)
    normalized_weight = 100 * total_weight / (100 + words.counts)
    hit_stats = {
        "n_hits": np.bincount(text_ids, minlength=len(texts)),
        "n_quoted": np.bincount(text_ids[quoted], minlength=len(texts)),
        "hit_words": _distinct_words_per_text(
            vocabulary, word_ids[hits], text_ids, len(texts)
        ),
    }
    return (
        np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(total_weight),
                max_weight,
                np.log1p(normalized_weight),
            ]
        ),
        hit_stats,
    )


def _extract_words_and_minhashes(texts: TextBuffer) -> pa.StructArray:
    """Return each text's distinct ``words`` and the MinHashes of its five-word shingles (``kin``, null if none)."""
    words = WordSpans(texts, ALPHANUMERIC)
    text_ids, positions = words.windows(5)
    hashes = rolling_hashes(words.hashes(), 5)[positions]
    signatures = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
    for minhashes in signatures:
        hashes = mix64(hashes)
        np.minimum.at(minhashes, text_ids, hashes.view(np.int64))
    signatures = pa.array(
        signatures.T.tolist(), pa.list_(pa.int64()), mask=words.counts < 5
    )
    return to_struct_array(
        {
            "kin": signatures,
            "words": _distinct_words_per_text(
                *_build_vocabulary(words), sizes_to_group_ids(words.counts), len(texts)
            ),
        }
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Extract ``words`` and drop later near-duplicates, so a repeated toxic text doesn't make all its words look abusive."""
    tokenized = with_struct_fields(
        sample,
        make_text_udf(
            _extract_words_and_minhashes,
            "kin array<bigint>, words array<string>",
            folded,
        )(text_bytes()),
    )
    signature = F.coalesce("kin", F.array_repeat(F.xxhash64("text"), _NUM_MINHASHES))
    tokenized = materialize(tokenized.withColumn("kin", signature).drop("text"))
    canonical_ids = tokenized.select("doc_id", "label", F.posexplode("kin")).groupBy(
        "label", "pos", "col"
    )
    canonical_ids = (
        canonical_ids.agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .where(F.col("count") == _NUM_MINHASHES)
    )
    return tokenized.join(canonical_ids, "doc_id", "left_semi").drop("kin")


def _drop_overlapping_terms(ranked_terms: Iterable[str]) -> list[str]:
    """Drop terms covered by a higher-ranked stem, and stems that cover a higher-ranked term."""
    selected, excluded_stems = {}, set()
    for term in ranked_terms:
        stems = {term[:length] + STEM_WILDCARD for length in _STEM_LENGTHS}
        if term not in excluded_stems and selected.keys().isdisjoint(stems):
            selected[term] = None
            excluded_stems |= stems
    return list(selected)


def _learn_terms(
    examples: DataFrame, vocabulary: DataFrame, base_rate: float
) -> list[str]:
    """Return the words and stems that predict toxic examples, in descending order of log odds.

    A word counts once per document. ``base_rate`` is the fraction of its occurrences expected to be toxic by chance.
    """
    word = F.col("word")
    is_stem = F.col("term").endswith(STEM_WILDCARD)
    stems = (
        F.when(F.length(word) > length, F.concat(word[1:length], F.lit(STEM_WILDCARD)))
        for length in _STEM_LENGTHS
    )
    word_and_stems = F.explode(F.array(word, *stems))
    purity = max(_TERM_PURITY, (1 + base_rate) / 2)
    toxic_log_ratio = math.log(purity / base_rate)
    clean_log_ratio = math.log((1 - purity) / (1 - base_rate))
    candidates = materialize(
        vocabulary.withColumn("term", word_and_stems)
        .dropna()
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.sum(F.sign("toxic")).alias("forms"),
        )
        .withColumn(
            "log_odds",
            F.col("toxic") * toxic_log_ratio + F.col("clean") * clean_log_ratio,
        )
        .where(
            (F.col("log_odds") > toxic_log_ratio)
            & (~is_stem | (F.col("forms") >= _LEAST_FORMS))
        )
    )
    top_term_counts = (
        examples.where(F.col("label") == 1)
        .select("doc_id", F.explode("words").alias("word"))
        .withColumn("term", word_and_stems)
        .join(candidates, "term")
        .groupBy("doc_id")
        .agg(
            F.max_by(
                "term", F.struct("log_odds", ~is_stem, F.length("term"), "term")
            ).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("explained"))
    )
    has_support = (F.col("log_odds") > math.log(_LEAST_ODDS)) | (
        F.col("explained") >= _LEAST_EXPLAINED
    )
    terms = candidates.join(top_term_counts, "term", "left").where(has_support)
    ranked = terms.orderBy(
        F.desc("log_odds"), F.length("term").desc(), "term"
    ).collect()
    return _drop_overlapping_terms(row.term for row in ranked)


def _learn_allowlist(vocabulary: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return words that fuzzy-match a term but appear in too many clean examples to be misspellings."""

    def edit_distance(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.distances(words))

    clean_words = vocabulary.where(F.col("clean") > F.greatest("toxic", F.lit(1)))
    fuzzy_matches = clean_words.where(
        F.arrow_udf(edit_distance, "bigint")("word") < NO_MATCH
    )
    return [row.word for row in fuzzy_matches.collect()]


def _calibrate(
    sample: DataFrame, lexicon: Lexicon, allowlist: Iterable[str]
) -> tuple[float, ...]:
    """Fit a logistic regression of the sample's labels on its evidence, L2-regularized towards the prior."""
    evidence_udf = make_text_udf(
        lambda texts: pa.array(list(_compute_evidence(lexicon, allowlist, texts)[0])),
        "array<double>",
        folded,
    )
    labels, evidence = map(
        np.array, zip(*sample.select("label", evidence_udf(text_bytes())).collect())
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = evidence @ weights
        prior_delta = weights - _PRIOR
        loss = np.logaddexp(0, logits).sum() - labels @ logits
        return (
            loss + prior_delta @ prior_delta / 2,
            (sigmoid(logits) - labels) @ evidence + prior_delta,
        )

    return tuple(minimize(objective, np.array(_PRIOR), tolerance=1e-10).tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights that convert its hits into a probability.

    Attributes:
        terms: Lowercase abusive words. A trailing ``*`` marks a stem.
        harmless: Allowlist of benign words that would otherwise fuzzy-match a term.
        weights: See :meth:`score`. The default is intended for a hand-curated lexicon with no labelled data.
    """

    terms: tuple[str, ...]
    harmless: tuple[str, ...] = ()
    weights: tuple[float, ...] = _PRIOR

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document for toxicity.

        Each word's Levenshtein automaton is intersected with the trie of terms, so ``stup1d`` and
        ``stpuid`` also match. A hit is down-weighted if it is misspelled, quoted within other text or near
        a reported-speech word, and up-weighted near a second-person word. The score is a logistic
        function of the total, maximum and length-normalized hit weight.

        Returns:
            The documents with ``score`` (0 to 1), ``is_toxic`` (a score of at least 0.5), ``n_hits``,
            ``n_quoted`` and the sorted ``hit_words``, replacing any existing columns with those names. Null
            or empty text scores the same as any text with no hits. The score depends only on the text, so
            duplicate rows and null ids do not affect it.
        """
        lexicon = Lexicon(self.terms)

        def score_batch(texts: TextBuffer) -> pa.StructArray:
            evidence, hit_stats = _compute_evidence(lexicon, self.harmless, texts)
            return to_struct_array(
                {"score": sigmoid((evidence * self.weights).sum(axis=1)), **hit_stats}
            )

        schema = "score double, n_hits bigint, n_quoted bigint, hit_words array<string>"
        scored = with_struct_fields(
            docs, make_text_udf(score_batch, schema, folded, _CHUNK_BYTES)(text_bytes())
        )
        return scored.withColumns(
            {"hit_words": F.sort_array("hit_words"), "is_toxic": F.col("score") >= 0.5}
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    sample_size: int = 10_000,
) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled documents.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and an id with conflicting labels
            is treated as toxic. Training is skipped unless both classes are present.
        known_terms: Terms to include in the lexicon regardless of the labels.
        sample_size: Maximum number of labelled documents to train on. This also bounds the size of the
            lexicon, which includes every sufficiently supported term in the sample, of any length.
    """
    with short_lived(docs.sparkSession):
        sample = draw_training_sample(
            docs,
            labels.select("doc_id", F.col("toxic").cast("int").alias("label")),
            sample_size,
        )
        # Estimate the toxic base rate as the larger of the word-level and example-level rates.
        word_level_rate = F.try_divide(
            F.sum(F.col("label") * F.size("words")), F.sum(F.size("words"))
        )
        base_rate_expr = F.greatest(word_level_rate, F.avg("label"))
        examples, (base_rate,) = materialize_with_metrics(
            _deduplicate_examples(sample), [base_rate_expr]
        )
        if base_rate in (None, 0, 1):
            return ToxicityModel(tuple(known_terms))
        by_word = examples.select("label", F.explode("words").alias("word")).groupBy(
            "word"
        )
        vocabulary = materialize(
            by_word.agg(
                F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
            )
        )
        terms = tuple(
            dict.fromkeys(
                [*known_terms, *_learn_terms(examples, vocabulary, base_rate)]
            )
        )
        lexicon = Lexicon(terms)
        allowlist = tuple(
            sorted(set(_learn_allowlist(vocabulary, lexicon)).difference(terms))
        )
        return ToxicityModel(terms, allowlist, _calibrate(sample, lexicon, allowlist))
