"""Parquet tables updated incrementally in named batches, called deliveries.

Each delivery is written to its own subfolder and is committed only once that folder is complete.
An interrupted write therefore leaves the previous table version readable. The folder names act as a
commit log, so replaying a delivery is idempotent. Concurrent writers are not supported.
"""

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import files
from riskloom.sources.scratch import estimated_bytes, is_broadcastable, materialize

_SNAPSHOT = "snapshot"
_CHANGES = "changes"

# Metadata columns of a keyed table: the delivery sequence number and a tombstone flag for deleted keys.
_SEQUENCE = "delivery_sequence"
_DELETES = "delivery_deletes"

# Maximum number of ranges covering a delivery's keys; range predicates can be pushed down to the scan.
_KEY_RANGES = 64


def _build_key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a range predicate on ``column`` that matches all the given keys with few false positives."""
    partitions = (
        keys_df.select(column)
        .repartitionByRange(_KEY_RANGES, column)
        .groupBy(F.spark_partition_id())
    )
    bounds = partitions.agg(F.min(column), F.max(column)).collect()
    return reduce(
        operator.or_,
        (F.col(column).between(lower, upper) for _, lower, upper in bounds),
        F.lit(False),
    )


class _Delivery(NamedTuple):
    sequence: str
    kind: str
    name: str


class _DeliveryFolder:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._deliveries = [
            _Delivery(*name.split("-", 2))
            for name in files.list_complete_subfolders(spark, folder)
        ]
        self._reader = spark.read

    @property
    def applied(self) -> list[str]:
        """The names of the applied deliveries, oldest first."""
        return [delivery.name for delivery in self._deliveries]

    def _path(self, delivery: _Delivery) -> str:
        return f"{self.folder}/{'-'.join(delivery)}"

    def _store(self, name: str, kind: str, df: DataFrame) -> None:
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"A delivery is named with letters, digits, '.', '_' and '-', not {name!r}"
            )
        if name not in self.applied:
            delivery = _Delivery(f"{len(self._deliveries):09d}", kind, name)
            files.replacing(df).parquet(self._path(delivery))
            self._deliveries.append(delivery)
            self._reader = self.spark.read.schema(df.schema)

    def _load(self, deliveries: Sequence[_Delivery]) -> DataFrame:
        if not deliveries:
            raise files.MissingDataError(f"No finished delivery at {self.folder}")
        return self._reader.parquet(*map(self._path, deliveries))


class AppendTable(_DeliveryFolder):
    """An append-only table that applies each delivery exactly once."""

    def append(self, delivery_name: str, df: DataFrame) -> None:
        """Append ``df``, unless this delivery is already applied."""
        self._store(delivery_name, _CHANGES, df)

    def read(self) -> DataFrame:
        """Return the rows of all applied deliveries."""
        return self._load(self._deliveries)


class KeyedTable(_DeliveryFolder):
    """A merge-on-read table with one row per non-null key: the latest snapshot plus subsequent changes.

    An upsert writes only the changed rows. After ``snapshot_every`` upserts, the table is compacted
    into a new snapshot to keep reads cheap. Each snapshot file is sorted by key, so small lookups
    scan only the relevant key ranges.

    Args:
        rewrite_from: Size threshold, as a fraction of the snapshot size, at which a merge rewrites the whole
            table instead of writing changes that every later merge would also have to read. In that case
            ``combine`` receives all stored rows and must leave the rows of unaffected keys unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        snapshot_every: int = 16,
        rewrite_from: float | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.rewrite_from = rewrite_from

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_deliveries = self._live()
        snapshot_df = self._present(self._load(active_deliveries[:1]))
        if not active_deliveries[1:]:
            return snapshot_df
        changes_df = self._load(active_deliveries[1:])
        if is_broadcastable(changes_df):
            return self._overlay(snapshot_df, self._newest(changes_df))
        in_range = _build_key_range_filter(changes_df, self.key[0])
        return self._overlay(
            snapshot_df.where(in_range), self._newest(changes_df)
        ).unionByName(snapshot_df.where(~in_range))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given distinct keys."""
        versions_df = self._load(self._live())
        if not is_broadcastable(versions_df):
            versions_df = versions_df.where(
                _build_key_range_filter(keys_df, self.key[0])
            )
        return self._present(
            self._newest(
                versions_df.join(keys_df.select(self.key), self.key, "left_semi")
            )
        )

    def replace(self, delivery_name: str, df: DataFrame) -> None:
        """Replace the table contents with ``df``, unless this delivery is already applied."""
        self._store(delivery_name, _SNAPSHOT, self._stamped(df).orderBy(self.key))

    def upsert(
        self, delivery_name: str, df: DataFrame, deleting: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys in ``deleting``; a no-op if already applied."""
        changes_df = self._stamped(df)
        if deleting is not None:
            changes_df = changes_df.unionByName(
                self._stamped(deleting, deletes=True), allowMissingColumns=True
            )
        if not self._deliveries:
            self.replace(delivery_name, df)
        elif len(self._live()) > self.snapshot_every:
            self.replace(
                delivery_name, self._overlay(self.read(), materialize(changes_df))
            )
        else:
            self._store(delivery_name, _CHANGES, changes_df)

    def merge(
        self,
        delivery_name: str,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Combine ``df`` with the matching stored rows and upsert; ``combine`` must return one row per key."""
        if not self._deliveries:
            self.upsert(delivery_name, combine(df))
        elif self._is_worth_a_snapshot(df):
            merged_df = self._stamped(combine(df.unionByName(self.read())))
            # A global sort would evaluate the merge twice (once to sample range bounds) and add a shuffle.
            self._store(
                delivery_name, _SNAPSHOT, merged_df.sortWithinPartitions(self.key)
            )
        else:
            self.upsert(
                delivery_name,
                combine(df.unionByName(self.read_keys(df.select(self.key).distinct()))),
            )

    def _is_worth_a_snapshot(self, df: DataFrame) -> bool:
        active_deliveries = self._live()
        if self.rewrite_from is None or is_broadcastable(self._load(active_deliveries)):
            return False
        return estimated_bytes(df) >= self.rewrite_from * estimated_bytes(
            self._load(active_deliveries[:1])
        )

    def _live(self) -> list[_Delivery]:
        """Return the latest snapshot and all subsequent change deliveries."""
        snapshot_indices = [
            index
            for index, delivery in enumerate(self._deliveries)
            if delivery.kind == _SNAPSHOT
        ]
        return self._deliveries[max(snapshot_indices, default=0) :]

    def _stamped(self, df: DataFrame, deletes: bool = False) -> DataFrame:
        return df.withColumns(
            {_SEQUENCE: F.lit(len(self._deliveries)), _DELETES: F.lit(deletes)}
        )

    def _present(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.where(~F.col(_DELETES)).drop(_SEQUENCE, _DELETES)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*versions_df.columns), _SEQUENCE).alias(
            "newest"
        )
        return versions_df.groupBy(self.key).agg(latest_record).select("newest.*")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._present(changes_df).unionByName(
            base_df.join(changes_df.select(self.key), self.key, "left_anti")
        )
