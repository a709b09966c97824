"""Detect license notices anywhere in a document using only DataFrame operations.

Notices are much shorter than their documents, so matching is done on passages. Shingles are word bigrams.
Templates are split into *segments*, whose length is limited by the shortest template. Documents are split into
sliding *windows* that overlap enough for every segment-length span to fit within one window. This gives a
lower bound on the Jaccard similarity between a segment and a window that contains it, which determines the
number of MinHash bands. A band collision makes the template a candidate, and the passage around the window is
verified by exact shingle containment. Related licenses can differ by only a word or two, so a license is
identified only if all of its distinguishing phrases are present.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.license_templates import DEFAULT_TEMPLATES
from riskloom.llm.rows import KeyedDocuments, text_or_empty
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_parameter_table,
    short_lived,
)

MAX_SEGMENT_LENGTH = 4
BAND_ROWS = 2

# SPDX value reported for a notice that resembles a template but names a different license or version.
UNIDENTIFIED = "NOASSERTION"

_MATCHES_SCHEMA = "array<struct<license: string, containment: double, first_word: int, occurrences: bigint>>"


def bands_needed(segment_size: int, containment: float, miss_chance: float) -> int:
    """Return the number of LSH bands that bounds the false negative rate by ``miss_chance`` at this containment."""
    min_shared = math.ceil(containment * segment_size)
    window_size = 2 * segment_size - 1
    similarity = min_shared / (window_size + segment_size - min_shared)
    return (
        math.ceil(math.log(miss_chance, 1 - similarity**BAND_ROWS))
        if similarity < 1
        else 1
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _join_padded_words(words: Column) -> Column:
    """Join words with spaces and pad both ends, so substring checks match only on word boundaries."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _bigram_shingles(words: Column) -> Column:
    """Return the distinct word bigrams as strings."""
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.array_distinct(bigrams)


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, int]:
    """Return a table of ``template`` id, ``license``, ``words`` and ``marks``, and the segment size in shingles."""
    columns = {
        "template": range(len(templates)),
        "license": [name for name, _ in templates],
        "text": [text for _, text in templates],
        "marks": [re.findall(r"\{(.*?)\}", text, re.DOTALL) for _, text in templates],
    }
    template_df = create_parameter_table(
        spark, columns, "template int, license string, text string, marks array<string>"
    )
    required_phrases = F.transform(
        "marks", lambda phrase: _join_padded_words(_words(phrase))
    ).alias("marks")
    template_df = template_df.select(
        "template", "license", _words(text_or_empty()).alias("words"), required_phrases
    )
    template_df, (segment_words,) = materialize_with_metrics(
        template_df, [F.least(F.min(F.size("words")), F.lit(MAX_SEGMENT_LENGTH + 1))]
    )
    if segment_words < 2:
        raise ValueError("Each template needs two words")
    return template_df, segment_words - 1


def _explode_shingle_windows(
    df: DataFrame, size: int, step: int, align_last: bool = False
) -> DataFrame:
    """Emit one window every ``step`` words, with the ``hashes`` of ``size`` shingles beginning at ``start``.

    Args:
        align_last: Shift the last window back so it is full, instead of padding it with the last shingle.
    """
    last_index = F.size("words") - 2
    windows = df.withColumn(
        "start",
        F.explode(
            F.when(last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(step)))
        ),
    )
    if align_last:
        windows = windows.withColumn(
            "start", F.least("start", F.greatest(last_index - (size - 1), F.lit(0)))
        )
    positions = (F.least(F.col("start") + offset, last_index) for offset in range(size))
    hashes = (F.xxhash64(F.get("words", i), F.get("words", i + 1)) for i in positions)
    return windows.withColumn("hashes", F.array(*hashes))


def _explode_lsh_bands(windows: DataFrame, size: int, n_bands: int) -> DataFrame:
    """Emit one row per band of each window's MinHash signature, with the band hash in ``band``.

    Bands are rows rather than columns to keep the generated loop small enough to compile.
    """
    # Referencing the hashes here makes codegen compute them before the loop over the bands.
    seeds = F.when(
        F.size("hashes") > 0,
        F.sequence(F.lit(0), F.lit(BAND_ROWS * (n_bands - 1)), F.lit(BAND_ROWS)),
    )
    seeded = windows.withColumn("seed", F.explode(seeds))

    def compute_minhash(band_row: int) -> Column:
        hashes = (
            F.xxhash64(F.get("hashes", i).bitwiseXOR(F.col("seed") + band_row))
            for i in range(size)
        )
        return reduce(F.least, hashes)

    return seeded.withColumn(
        "band", F.xxhash64(*map(compute_minhash, range(BAND_ROWS)))
    ).drop("seed")


def _retrieve_candidates(
    texts: DataFrame,
    templates: DataFrame,
    segment_size: int,
    containment: float,
    n_bands: int,
) -> DataFrame:
    """Return each document's ``candidates``: the ``template``, its ``length``, ``first_word`` and LSH ``collisions``."""
    segments = _explode_shingle_windows(
        templates.select("template", "words"),
        segment_size,
        segment_size,
        align_last=True,
    )
    segments = materialize(
        segments.select("hashes", "template", "start", F.size("words").alias("length"))
    )
    band_index = _explode_lsh_bands(
        segments.select("hashes").distinct(), segment_size, n_bands
    ).withColumnRenamed("hashes", "segment")
    window_size = 2 * segment_size - 1
    windows = _explode_shingle_windows(
        texts.select("key", _words(text_or_empty()).alias("words")),
        window_size,
        segment_size,
    ).drop("words")
    # Most collisions come from a single common shingle, so filter them out before verifying the passage.
    n_shared = sum(
        F.array_contains("hashes", F.get("segment", i)).cast("int")
        for i in range(segment_size)
    )
    collisions = lookup(
        _explode_lsh_bands(windows, window_size, n_bands),
        materialize(band_index),
        ["band"],
        "inner",
    )
    collisions = collisions.where(n_shared >= math.ceil(containment * segment_size))
    # Locate the segment in the text using the first shingle it shares with the window.
    first_shared = F.get(F.array_intersect("segment", "hashes"), 0)
    position = F.col("start") + (
        F.array_position("hashes", first_shared)
        - F.array_position("segment", first_shared)
    ).cast("int")
    segment_hits = materialize(
        collisions.groupBy(
            "key", F.col("segment").alias("hashes"), position.alias("place")
        ).count()
    )
    first_word = F.greatest(F.col("place") - F.col("start"), F.lit(0)).alias(
        "first_word"
    )
    grouped_hits = lookup(segment_hits, segments, ["hashes"], "inner").groupBy(
        "key", "template", "length", first_word
    )
    candidates = F.collect_list(
        F.struct("template", "length", "first_word", "collisions")
    ).alias("candidates")
    return materialize(
        grouped_hits.agg(F.sum("count").alias("collisions"))
        .groupBy("key")
        .agg(candidates)
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, templates: DataFrame, containment: float
) -> DataFrame:
    """Keep candidates that meet the containment threshold; ``is_named`` flags those with all required phrases."""
    tokenized = lookup(texts, candidates, ["key"], "inner", hot=[]).withColumn(
        "words", _words(text_or_empty())
    )
    # Referencing the words here makes codegen tokenize the text before the loop over the candidates.
    exploded = tokenized.select(
        "key", "words", F.inline(F.when(F.size("words") > 0, F.col("candidates")))
    )
    margin = F.ceil((1 - containment) * F.col("length")).cast("int")
    passage = F.slice(
        "words",
        F.greatest(F.col("first_word") - margin, F.lit(0)) + 1,
        F.col("length") + 2 * margin,
    )
    passages = materialize(exploded.withColumn("passage", passage).drop("words"))
    template_shingles = materialize(
        templates.withColumn("wanted", _bigram_shingles(F.col("words"))).drop("words")
    )
    match_columns = {
        "containment": F.size(
            F.array_intersect("wanted", _bigram_shingles(F.col("passage")))
        )
        / F.size("wanted"),
        "is_named": F.forall(
            "marks",
            lambda phrase: _join_padded_words(F.col("passage")).contains(phrase),
        ),
    }
    scored = lookup(passages, template_shingles, ["template"], "inner").withColumns(
        match_columns
    )
    license_id = F.when(F.col("is_named"), F.col("license")).otherwise(UNIDENTIFIED)
    return scored.where(F.col("containment") >= containment).withColumn(
        "license", license_id
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate overlapping matches (e.g. related licenses), ranking by ``is_named``, containment, then length."""
    position_window = Window.partitionBy("key").orderBy("first_word", "template")
    prev_max_end = F.max(F.col("first_word") + F.col("length")).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", F.coalesce(F.col("first_word") >= prev_max_end, F.lit(True))
    )
    notices = flagged.withColumn(
        "notice", F.count_if("opens").over(position_window)
    ).groupBy("key", "notice")
    rank_key = F.struct(
        "is_named",
        "containment",
        "length",
        -F.col("template"),
        "collisions",
        -F.col("first_word"),
    )
    best_match = F.max_by(F.struct("license", "containment", "first_word"), rank_key)
    return notices.agg(best_match.alias("best")).select("key", "best.*")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = DEFAULT_TEMPLATES,
    containment: float = 0.8,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Detect license notices in the full text of each document, so a corpus can be filtered by license.

    Words are lowercased runs of letters and digits. Template bands and candidates are broadcast when small
    enough, which avoids shuffling the text. Larger tables fall back to a shuffle join.

    Args:
        templates: Any number of (license, text) pairs, each with at least two words of text. A passage
            missing any of the template's required phrases (in braces) is reported as ``NOASSERTION``.
        containment: Minimum fraction of a template's shingles that a single passage must contain. A copy
            that meets this threshold has at least one segment that also meets it.
        miss_chance: Maximum probability that such a segment shares no band with its window. Templates
            with several segments have a much lower false negative rate.

    Returns:
        The documents with ``licenses`` (sorted names) and ``license_matches`` (per license, the highest
        ``containment``, the 0-based ``first_word`` of its first notice, and the number of
        ``occurrences``), replacing any existing columns with those names. Both are empty for null or
        empty text. Ties between overlapping matches go to the earlier template. Rows are scanned
        independently, regardless of id.
    """
    if not 0 < containment <= 1 or not 0 < miss_chance < 1:
        raise ValueError("containment must lie in (0, 1] and miss_chance in (0, 1)")
    match_summary = F.struct(
        "license",
        F.max("containment").alias("containment"),
        F.min("first_word").alias("first_word"),
        F.count("*").alias("occurrences"),
    )
    keyed = KeyedDocuments(docs)
    with short_lived(docs.sparkSession) as keep:
        template_df, segment_size = _build_template_table(docs.sparkSession, templates)
        n_bands = bands_needed(segment_size, containment, miss_chance)
        matches = _verify_candidates(
            keyed.texts,
            _retrieve_candidates(
                keyed.texts, template_df, segment_size, containment, n_bands
            ),
            template_df,
            containment,
        )
        by_license = (
            _resolve_overlapping_matches(matches)
            .groupBy("key", "license")
            .agg(match_summary.alias("match"))
        )
        by_document = by_license.groupBy("key").agg(
            F.sort_array(F.collect_list("match")).alias("license_matches")
        )
        by_document = keep(by_document)
    license_matches = F.coalesce("license_matches", F.array().cast(_MATCHES_SCHEMA))
    return keyed.with_findings(by_document).withColumns(
        {"license_matches": license_matches, "licenses": license_matches["license"]}
    )
