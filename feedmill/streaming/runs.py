"""Helpers for starting and stopping streaming queries.

Every job takes a trigger ``interval``. With a value such as '300 seconds', it runs until stopped. With
None, it processes the data that has arrived since its last run and then terminates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedmill import storage
from feedmill.session import default_settings, expected_cores
from feedmill.sinks.keyed import KeyedTable

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
IMMEDIATE_TRIGGER = "0 seconds"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream: DataFrame, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start the ``writer`` for ``stream``, resuming from ``checkpoint``.

    Unless overridden in the session, state is stored in RocksDB so it can outgrow the heap, and
    uses one partition per core because adaptive query execution cannot repartition it later.
    """
    spark = stream.sparkSession
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(expected_cores(spark)),
    }
    with default_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row to Parquet exactly once. Readers of ``path`` see only files from committed batches.

    The sink's metadata log would hide pre-existing files, so a directory containing any is rejected.
    """
    spark = stream.sparkSession
    if not storage.is_stream_output(spark, path) and any(
        storage.list_names(spark, path)
    ):
        raise FileExistsError(f"{path} holds files that the log of a stream would hide")
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return start(stream, writer, checkpoint, interval)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of updated rows. A batch may be replayed after a failure."""
    return start(
        stream,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def upsert_changes(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation after each micro-batch.

    Rows contain totals rather than increments, so the write is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, check=False)

    return for_each_batch(aggregated_df, upsert_batch, checkpoint, interval)


def drain(query: StreamingQuery) -> None:
    """Stop a query with a trigger interval once it has processed all available data."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def finish(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
