"""Jobs that write the delivery stream as raw files, curated records or deduplicated lines."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.columns import text_digest
from feedmill.functions.times import epoch_hour, hour_start
from feedmill.operators.mapping import filter_non_empty
from feedmill.operators.parsing import malformed_lines
from feedmill.operators.partitions import hourly_partitions
from feedmill.operators.skew import deduplicate_within_batch
from feedmill.plans.curation import curated_records
from feedmill.schema import CURATED_SCHEMA, STREAM_SCHEMA
from feedmill.session import observe_metrics
from feedmill.sinks.landing import Landings
from feedmill.sinks.raw_files import hour_folder, write_raw_files
from feedmill.sources.parquet import read_parquet
from feedmill.sources.streams import stream_table
from feedmill.streaming import runs

FLUSH_BYTES = 1024 * 1024
FLUSH_INTERVAL = "300 seconds"

_LINE_COLUMNS = ["line", "record_id", "arrived_at"]


def read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stream_records`` table in ``data_dir`` as a stream."""
    return stream_table(spark, data_dir, "stream_records", STREAM_SCHEMA)


def deliver(
    stream: DataFrame,
    raw_zone: str,
    checkpoint: str,
    interval: str | None = FLUSH_INTERVAL,
    flush_bytes: int = FLUSH_BYTES,
    after_landing: Callable[[Sequence[str]], object] | None = None,
) -> StreamingQuery:
    """Write each unparsed ``line`` exactly once to text files partitioned by the UTC hour of ``arrived_at``.

    If that column is missing, the micro-batch timestamp is used. Files are closed every ``interval``
    and exceed ``flush_bytes`` by at most their last line. The query is stateless and does not shuffle.
    ``after_landing`` is called with each batch's hourly directories, and again if the batch is
    replayed. To flush shards independently, and early when a buffer fills, see ``open_buffers``.
    """
    if "arrived_at" not in stream.columns:
        stream = stream.withColumn("arrived_at", F.current_timestamp())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log = Landings(batch_df.sparkSession, f"{checkpoint}/landings")
        if batch_id >= commit_log.count:
            hours = F.transform(
                F.collect_set(epoch_hour(F.col("arrived_at"))),
                lambda hour: hour_folder(hour_start(hour)),
            )
            batch_df, metrics = observe_metrics(
                batch_df,
                hours=F.to_json(hours),
                n_untimed=F.count_if(F.col("arrived_at").isNull()),
            )
            commit_log.land(
                {
                    raw_zone: lambda path: write_raw_files(
                        batch_df, "arrived_at", path, flush_bytes
                    )
                },
                lambda: {
                    "folders": (
                        [""]
                        if metrics.get["n_untimed"]
                        else json.loads(metrics.get["hours"])
                    )
                },
            )
        if after_landing is not None:
            after_landing(commit_log.note["folders"])

    storage.make_folder(stream.sparkSession, raw_zone)
    return runs.start(
        stream, stream.writeStream.foreachBatch(write_batch), checkpoint, interval
    )


def reject_malformed(
    stream: DataFrame, rejects_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the malformed lines in ``stream`` to ``rejects_path``, with their source record and rejection reason."""
    return runs.append_files(
        malformed_lines(stream), rejects_path, checkpoint, interval
    )


def curate_stream(
    stream: DataFrame,
    target_path: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append the stream's records to ``target_path`` as typed Parquet, bypassing the raw zone."""
    records = curated_records(
        hourly_partitions(stream, "arrived_at"), carry=["record_id"]
    )
    return [
        runs.append_files(records, target_path, f"{checkpoint}/records", interval),
        reject_malformed(stream, rejects_path, f"{checkpoint}/rejects", interval),
    ]


def deduplicate_stream(
    stream: DataFrame, target_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct non-blank line to ``target_path`` once, no matter how late its duplicates arrive.

    With unbounded lateness, state can never be evicted, so it stores a 32-byte digest of each
    line rather than the full text.
    """
    lines = filter_non_empty(stream, "line").select(
        *_LINE_COLUMNS, text_digest("line").alias("text")
    )
    deduplicated_df = (
        deduplicate_within_batch(lines, ["text"]).dropDuplicates(["text"]).drop("text")
    )
    return runs.append_files(deduplicated_df, target_path, checkpoint, interval)


def stream_curate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and cast ``stream_records`` in a streaming query and return the curated Parquet output."""
    folder = storage.work_folder(spark, "stream_curation")
    stream = read_delivery_stream(spark, data_dir)
    target_path = f"{folder}/curated"
    runs.finish(
        *curate_stream(stream, target_path, f"{folder}/rejects", f"{folder}/progress")
    )
    return read_parquet(
        spark, target_path, StructType([stream.schema["record_id"], *CURATED_SCHEMA])
    )


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``stream_records`` by line in a streaming query and return the output."""
    folder = storage.work_folder(spark, "stream_lines_once")
    stream = read_delivery_stream(spark, data_dir)
    target_path = f"{folder}/lines"
    runs.finish(deduplicate_stream(stream, target_path, f"{folder}/progress"))
    return read_parquet(spark, target_path, stream.select(*_LINE_COLUMNS).schema)
