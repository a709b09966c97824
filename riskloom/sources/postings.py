"""Incremental ingestion of postings without rereading files that were already processed.

A month can span several files, and a file can contain several months. Each (file, month) *slice* is
recorded in a manifest when ingested. Slices in a new file count as new postings, including late
arrivals for earlier months. If an ingested file is removed from the feed, its postings may be
redelivered in another file. They are then matched by row count and checksum and counted only once.
"""

import json
import operator
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.dates import truncate_to_month, to_micros
from riskloom.sources import files
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import TRANSACTION_FIELDS, TRANSACTIONS


class DeliveryError(ValueError):
    """Raised when previously ingested postings have changed, so new ones cannot be identified."""


class _FileMonthSlice(NamedTuple):
    """Statistics for one month's postings in one file, plus the number of months in that file."""

    file_version: str
    file_months: int
    rows: int
    checksum: int
    last_micros: int


def _sum_counts_and_checksums(
    slices: Sequence[_FileMonthSlice | Row],
) -> tuple[int, int]:
    return sum(stats.rows for stats in slices), sum(
        int(stats.checksum) for stats in slices
    )


def _is_redelivered(removed: Mapping[str, Sequence[_FileMonthSlice]]) -> Column:
    """Flag postings at or before the latest timestamp in the removed slices for their ``month``."""
    cutoffs = {
        month: max(stats.last_micros for stats in slices)
        for month, slices in removed.items()
        if slices
    }
    conditions = (
        (F.col("month") == month) & (to_micros(F.col("posted_at")) <= cutoff)
        for month, cutoff in cutoffs.items()
    )
    return reduce(operator.or_, conditions, F.lit(False))


def _collect_slice_stats(df: DataFrame) -> list[Row]:
    """Collect the row count, checksum and latest timestamp per month, file and redelivery flag (``again``)."""
    checksum = F.sum(
        F.xxhash64(*TRANSACTION_FIELDS, "posted_at").cast("decimal(20, 0)")
    )
    metrics = (
        F.count("*").alias("rows"),
        checksum.alias("checksum"),
        to_micros(F.max("posted_at")).alias("last"),
    )
    return df.groupBy("month", "file_version", "again").agg(*metrics).collect()


def _merge_slices(
    existing: list[_FileMonthSlice],
    removed: list[_FileMonthSlice],
    incoming: list[Row],
    months_per_file: Counter,
) -> list[_FileMonthSlice]:
    """Merge ``incoming`` slices into a month's manifest, checking that any redelivery matches the removed slices."""
    if redelivered := [stats for stats in incoming if stats.again]:
        if _sum_counts_and_checksums(redelivered) != _sum_counts_and_checksums(removed):
            raise DeliveryError(
                f"Postings of the month from {redelivered[0].month} were changed after they had been taken up. "
                "Deliver late postings in a file of their own beside the earlier ones, or start a new table."
            )
        existing = sorted(set(existing) - set(removed))
    stats_by_file = defaultdict(list)
    for stats in incoming:
        stats_by_file[stats.file_version].append(stats)
    return existing + [
        _FileMonthSlice(
            version,
            months_per_file[version],
            *_sum_counts_and_checksums(file_stats),
            max(stats.last for stats in file_stats),
        )
        for version, file_stats in stats_by_file.items()
    ]


def read_new_postings(
    inputs: Inputs, manifest_folder: str, applied: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Read the postings not yet ingested by the ``applied`` deliveries, as one delivery per month.

    Each delivery's manifest is written immediately, but takes effect only once the caller applies that delivery.

    Returns:
        The parsed postings with a string ``month`` column, and a mapping from month to delivery name.
    """
    spark = inputs.spark
    current_files = inputs.file_versions(TRANSACTIONS)
    manifests = {
        month: [
            _FileMonthSlice(*entry)
            for entry in json.loads(
                files.read_text(spark, f"{manifest_folder}/{delivery}")
            )
        ]
        for month, delivery in {
            name.partition("_")[0]: name for name in applied
        }.items()
    }
    removed = {
        month: [entry for entry in entries if entry.file_version not in current_files]
        for month, entries in manifests.items()
    }
    # A run interrupted between two months can leave files partially ingested.
    ingested_month_counts = Counter(
        (entry.file_version, entry.file_months)
        for entries in manifests.values()
        for entry in entries
    )
    pending_versions = current_files.keys() - {
        version
        for (version, num_months), count in ingested_month_counts.items()
        if count == num_months
    }
    ingested_keys = {
        (month, entry.file_version)
        for month, entries in manifests.items()
        for entry in entries
    }

    df = inputs.read_files(
        TRANSACTIONS, [current_files[version] for version in pending_versions]
    )
    df = df.withColumn(
        "month", truncate_to_month("posted_at").cast("string")
    ).withColumn("again", _is_redelivered(removed))
    slice_stats = _collect_slice_stats(df)
    incoming = defaultdict(list)
    slice_keys = {(stats.month, stats.file_version) for stats in slice_stats}
    for stats in slice_stats:
        if (stats.month, stats.file_version) not in ingested_keys:
            incoming[stats.month].append(stats)

    deliveries = {month: f"{month}_after_{len(applied)}" for month in sorted(incoming)}
    months_per_file = Counter(version for _, version in slice_keys)
    for month, delivery in deliveries.items():
        manifest = _merge_slices(
            manifests.get(month, []),
            removed.get(month, []),
            incoming[month],
            months_per_file,
        )
        files.write_text(spark, f"{manifest_folder}/{delivery}", json.dumps(manifest))
    is_ingested = F.concat_ws(" ", "month", "file_version").isin(
        [" ".join(key) for key in slice_keys & ingested_keys]
    )
    return df.where(~F.col("again") & ~is_ingested), deliveries
