"""Sanctions screening of names and payment references using only equi-joins."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import to_calendar_date
from riskloom.functions.names import name_key, words
from riskloom.operators.joins import lookup
from riskloom.operators.projection import with_pushdown_barrier
from riskloom.sources.scratch import materialize, materialize_if_needed

_LISTING_COLUMNS = ("entry_id", "listed_on", "delisted_on")


def is_listed_on(as_of: Column) -> Column:
    """Return a predicate for entries that are listed and not yet delisted on ``as_of``."""
    return (F.col("listed_on") <= as_of) & (
        F.col("delisted_on").isNull() | (F.col("delisted_on") > as_of)
    )


def _listed_names(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per ``listed_name``; ``alias_no`` is 0 for the full name."""
    names = F.concat(F.array("full_name"), F.coalesce("aliases", F.array()))
    birth_date = F.col("date_of_birth").alias("listed_birth_date")
    return entries.select(
        *_LISTING_COLUMNS,
        birth_date,
        F.posexplode(names).alias("alias_no", "listed_name"),
    )


def listed_keys(entries: DataFrame) -> DataFrame:
    """Materialize the normalized ``key`` of every listed name and alias, and filter out empty keys."""
    name_keys = (
        _listed_names(entries)
        .withColumn("key", name_key(F.col("listed_name")))
        .drop("listed_name")
    )
    return materialize(name_keys).where(F.col("key") != "")


def exact_matches(clients: DataFrame, entries: DataFrame, as_of: date) -> DataFrame:
    """Find clients whose name equals a listed name or alias, ignoring case, accents, separators and word order."""
    client_keys = materialize_if_needed(
        clients.select(
            "client_id", "date_of_birth", name_key(F.col("name")).alias("key")
        )
    )
    return (
        lookup(
            client_keys,
            listed_keys(entries.where(is_listed_on(F.lit(as_of)))),
            ["key"],
            "inner",
        )
        .groupBy("client_id", "entry_id")
        .agg(
            F.when(F.min("alias_no") == 0, "name")
            .otherwise("alias")
            .alias("matched_on"),
            F.max(F.col("date_of_birth") == F.col("listed_birth_date")).alias(
                "birth_date_match"
            ),
        )
    )


def fuzzy_matches(
    clients: DataFrame,
    entries: DataFrame,
    as_of: date,
    max_edits: int = 2,
    min_length: int = 8,
) -> DataFrame:
    """Find clients whose name key is within ``max_edits`` of a listed key; short keys must match exactly.

    Each listed key is split into ``max_edits + 1`` segments. In any match, at least one segment is
    unchanged and has no more edits than segments on either side (Pass-Join; Li, Deng, Wang and Feng,
    2011). Each client key probes only the few substrings where such a segment can occur, so no match
    is missed and edit distance is computed only for these candidates.
    """
    length = F.col("length")
    offsets = range(-max_edits, max_edits + 1)

    def hash_segment(index: int, length_diff: int = 0, shift: int = 0) -> Column:
        """Hash a segment of a listed key, extracted from a key that is ``length_diff`` characters longer."""
        start, end = (
            f"((length - {length_diff}) * {boundary} DIV {max_edits + 1})"
            for boundary in (index, index + 1)
        )
        return F.expr(
            f"xxhash64(length - {length_diff}, {index}, substr(key, {start} + {shift + 1}, {end} - {start}))"
        )

    def with_signatures(df: DataFrame, segment_hashes: list[Column]) -> DataFrame:
        signatures = F.when(length >= min_length, F.array(*segment_hashes)).otherwise(
            F.array(F.xxhash64("key"))
        )
        return df.withColumn("length", F.length("key")).withColumn(
            "signature", F.explode(signatures)
        )

    listed_signatures = with_signatures(
        listed_keys(entries.where(is_listed_on(F.lit(as_of)))),
        [hash_segment(index) for index in range(max_edits + 1)],
    ).select("entry_id", F.col("key").alias("matched_key"), "signature")
    probe_hashes = [
        hash_segment(index, length_diff, shift)
        for index in range(max_edits + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    client_keys = materialize_if_needed(
        clients.select("client_id", name_key(F.col("name")).alias("key"))
    )
    meets_min_length = F.least(length, F.length("matched_key")) >= min_length
    candidates = lookup(
        with_signatures(client_keys, probe_hashes),
        listed_signatures,
        ["signature"],
        "inner",
    )
    return (
        with_pushdown_barrier(
            candidates.withColumn(
                "distance", F.levenshtein("key", "matched_key", max_edits)
            ),
            "distance",
        )
        .where((F.col("distance") == 0) | (meets_min_length & (F.col("distance") > 0)))
        .groupBy("client_id", "entry_id")
        .agg(F.min(F.struct("distance", "matched_key")).alias("closest"))
        .select("client_id", "entry_id", "closest.*")
    )


def mentions(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Find payments whose reference contains a multi-word name that was listed on the posting date.

    Each token position is joined on its leading bigram and keeps only as many tokens as the longest
    name has, so the cost grows linearly with the length of the reference.
    """
    names = materialize(
        _listed_names(entries).select(
            *_LISTING_COLUMNS, words(F.col("listed_name")).alias("name")
        )
    )
    names = names.where(F.size("name") >= 2).withColumn(
        "opening", F.xxhash64(F.slice("name", 1, 2))
    )
    max_name_tokens = names.agg(F.max(F.size("name"))).first()[0] or 2

    references = transactions.where(F.col("payment_reference").isNotNull()).select(
        "transaction_id",
        "client_id",
        to_calendar_date("posted_at").alias("day"),
        words(F.col("payment_reference")).alias("text"),
    )
    ngrams = (
        materialize_if_needed(references)
        .withColumn(
            "first_word",
            F.explode(F.sequence(F.lit(1), F.greatest(F.size("text") - 1, F.lit(1)))),
        )
        .withColumn("text", F.slice("text", F.col("first_word"), max_name_tokens))
        .withColumn("opening", F.xxhash64(F.slice("text", 1, 2)))
    )
    return (
        lookup(ngrams, names, ["opening"], "inner")
        .where(
            (F.slice("text", 1, F.size("name")) == F.col("name"))
            & is_listed_on(F.col("day"))
        )
        .groupBy("transaction_id", "entry_id", "client_id")
        .agg(F.min("first_word").alias("first_word"))
    )


def update_hits(updates: DataFrame, sanctions_keys: DataFrame) -> DataFrame:
    """Return distinct name matches between client updates and :func:`listed_keys` entries active on the update date."""
    update_keys = updates.where(F.col("operation") != "delete").select(
        "update_id", "client_id", "changed_at", name_key(F.col("name")).alias("key")
    )
    hits = lookup(update_keys, sanctions_keys, ["key"], "inner").where(
        is_listed_on(to_calendar_date("changed_at"))
    )
    return hits.select("update_id", "client_id", "changed_at", "entry_id").distinct()
