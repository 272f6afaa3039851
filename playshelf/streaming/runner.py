"""Helpers for running streaming queries with exactly-once table writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playshelf.storage.folders import Folder
from playshelf.storage.scratch import scratch_scope, stage
from playshelf.storage.tables import CommittedFolder, Table

BatchHandler = Callable[[DataFrame, int], None]

# Deduplication state never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame, checkpoint: Folder, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_id)` for every micro-batch.

    The query triggers every `interval`. Without one, it processes all available data and stops.

    Each batch is staged first, so streaming state is updated once however often the batch is read, and
    the handler's joins are planned as in a batch job, with size statistics and skew handling. The last
    batch may be replayed after a restart, so handlers must only upsert into keyed tables or use `append_once`.
    """
    spark = checkpoint.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(stage(batch_df, spark), batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
    )
    with _use_rocksdb_state_store(spark):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def run_stream(
    stream: DataFrame, out: Folder, handler: BatchHandler, interval: str | None = None
) -> None:
    """Run a stream to completion. If no batch was ever committed, pass `handler` an empty one to create its tables."""
    checkpoint = out / "checkpoint"
    await_all(start_stream(stream, checkpoint, handler, interval))
    if not (checkpoint / "commits").last_name("[0-9]*"):
        handler(out.spark.createDataFrame([], stream.schema), -1)


def is_new_batch(table: CommittedFolder, batch_id: int) -> bool:
    """Return whether this batch has yet to be written, based on the `batch_id` in the table's commit metadata."""
    last_batch_id = table.note("batch_id")
    return last_batch_id is None or last_batch_id < batch_id


def append_once(table: Table, batch_df: DataFrame, batch_id: int, **metadata) -> None:
    """Append a micro-batch idempotently, skipping it if it is already committed."""
    if is_new_batch(table, batch_id):
        table.append(batch_df, batch_id=batch_id, **metadata)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the user has not configured.

    A query copies the session config at startup, so the settings can be unset once it has started.
    """
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
