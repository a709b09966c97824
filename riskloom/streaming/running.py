"""Helpers for deduplicating streams and running checkpointed streaming queries that write to tables."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import get_expensive_stage_partitions, with_session_options
from riskloom.settings import StreamSettings
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize, short_lived

# A duplicate may arrive months after the original, so every ID seen is kept in state. RocksDB stores that
# state on disk instead of the heap, and checkpoints only the changes from each batch.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_within_batch(rows: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key within each Arrow record batch.

    Stateful operators shuffle all rows with the same key to one task. Deduplicating locally first
    prevents a heavily duplicated key from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def without_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream across micro-batches, keeping the first row to arrive for each key."""
    return deduplicate_within_batch(rows, key).dropDuplicates([key])


def _create_stream_writer(rows: DataFrame) -> DataStreamWriter:
    """Create a stream writer in an isolated session so its options do not affect other queries."""
    shuffle_options = {
        "spark.sql.shuffle.partitions": str(
            get_expensive_stage_partitions(rows.sparkSession)
        )
    }
    return with_session_options(rows, _STATE_OPTIONS | shuffle_options).writeStream


def _run(writer: DataStreamWriter, checkpoint_dir: str, pace: StreamSettings) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    rows: DataFrame,
    outputs: Outputs,
    name: str,
    pace: StreamSettings,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the table when the stream stops."""
    writer = (
        _create_stream_writer(rows)
        .format("parquet")
        .option("path", outputs.path(name))
        .partitionBy(*partition_by)
    )
    _run(writer, outputs.path(f"checkpoints/{name}"), pace)
    return outputs.spark.read.schema(rows.schema).parquet(outputs.path(name))


def for_each_batch(
    rows: DataFrame,
    outputs: Outputs,
    name: str,
    pace: StreamSettings,
    handler: Callable[[str, DataFrame], None],
) -> None:
    """Call ``handler`` with a delivery ID and the new or changed rows of every micro-batch.

    After a restart, the last batch is replayed with the same ID, so tables can apply it idempotently.
    Each batch is materialized first: state advances only if it is fully computed, and a handler may skip it.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived(batch.sparkSession):
            handler(f"batch-{batch_id}", materialize(batch))

    writer = _create_stream_writer(rows).outputMode("update").foreachBatch(handle_batch)
    _run(writer, outputs.path(f"checkpoints/{name}"), pace)
