"""Buffered delivery of a live stream, with one buffer per shard that is flushed by size or time.

The records' ``arrived_at`` serves as the clock. Each micro-batch is assigned to buffers together with
the records left unflushed by the previous batch. Full or expired buffers are written as raw files, and
the rest carry over. One shard may hold a third of the stream, so its lines are never collected under a
single state store key. Instead they are processed in blocks (see ``buffering``), and unflushed records
are stored in a table that is committed with the files. Keyed state holds only a timer per shard, for
when the whole stream goes idle and the clock stops advancing.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedmill import storage
from feedmill.operators.skew import deduplicate_within_batch
from feedmill.schema import STREAM_SCHEMA
from feedmill.session import empty_dataframe, observe_metrics, run_concurrently
from feedmill.sinks.landing import Landings
from feedmill.sinks.raw_files import read_flushes, write_flushes
from feedmill.streaming import runs
from feedmill.streaming.buffering import FlushPolicy, assign_buffers

_COLUMNS = ["record_id", "shard", "arrived_at", "line"]
_SHARD_SCHEMA = "shard string, n_flushed long"


def detect_idle_shards(stream: DataFrame, idle_seconds: float) -> DataFrame:
    """Emit a ``shard`` row whenever a shard receives no records for ``idle_seconds`` of processing time."""

    def update_idle_timer(
        key: tuple, _: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"shard": key})
        else:
            state.update((True,))
            state.setTimeoutDuration(max(1, round(1000 * idle_seconds)))

    active_shards = deduplicate_within_batch(stream.select("shard"), ["shard"]).groupBy(
        "shard"
    )
    timeout = GroupStateTimeout.ProcessingTimeTimeout
    return active_shards.applyInPandasWithState(
        update_idle_timer, "shard string", "is_heard boolean", "append", timeout
    )


class BufferedDelivery:
    """Writes each shard's records as one raw file per flush, ordered by ``arrived_at`` and ``record_id``.

    ``record_id``, ``shard`` and ``arrived_at`` must not be null, and ids must be unique. For in-order records
    the output does not depend on micro-batch boundaries; a late record goes into its shard's next flush.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_zone: str,
        checkpoint: str,
        rule: FlushPolicy = FlushPolicy(),
    ) -> None:
        storage.check_paths_disjoint(spark, raw_zone, checkpoint)
        storage.make_folder(spark, raw_zone)
        self.spark = spark
        self.raw_zone = raw_zone
        self.checkpoint = checkpoint
        self.rule = rule
        self._landings = Landings(spark, f"{checkpoint}/landings")
        self._carried = storage.ScratchSpace()

    def start(
        self,
        stream: DataFrame,
        interval: str | None = runs.IMMEDIATE_TRIGGER,
        idle_seconds: float | None = None,
    ) -> StreamingQuery:
        """Start delivering ``stream``. By default batches run back to back, so full buffers flush promptly.

        With ``idle_seconds``, a shard is also flushed after that much processing time without a record.
        This requires a trigger interval, and must be set on either all or none of a checkpoint's runs.
        """
        input_df = stream.select(*_COLUMNS)
        if idle_seconds is not None:
            if interval is None:
                raise ValueError(
                    "a run that ends by itself cannot wait for idle shards"
                )
            input_df = input_df.unionByName(
                detect_idle_shards(stream, idle_seconds), allowMissingColumns=True
            )
        return runs.start(
            input_df,
            input_df.writeStream.foreachBatch(self._deliver),
            self.checkpoint,
            interval,
        )

    def close(self) -> None:
        """Flush all open buffers. Call this after the stream has ended and its query has stopped."""
        self._deliver(empty_dataframe(self.spark, STREAM_SCHEMA), None)

    def open_records(self) -> DataFrame:
        """Return the buffered records that have not been flushed yet."""
        return self._state("records", STREAM_SCHEMA)

    def read(self) -> DataFrame:
        """Read every flushed ``line`` with its ``shard``, ``flush_no``, ``position``, ``closed_by`` and ``folder``."""
        closed_by = (
            F.when(F.col("n_bytes") >= self.rule.max_bytes, "size")
            .otherwise("time")
            .alias("closed_by")
        )
        lines_df = read_flushes(
            self.spark, self.raw_zone, self._state("shards", _SHARD_SCHEMA)
        )
        return lines_df.select(
            "shard", "flush_no", "position", "line", closed_by, "folder"
        )

    @property
    def _progress(self) -> dict:
        return self._landings.note or {"batch_id": -1, "clock": None, "state": None}

    def _state(self, name: str, schema: str) -> DataFrame:
        if (state_dir := self._progress["state"]) is None:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{state_dir}/{name}")

    def _deliver(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Process a batch, flushing all buffers if ``batch_id`` is None. A null ``record_id`` marks an idle shard."""
        self._landings = Landings(self.spark, f"{self.checkpoint}/landings")
        scratch = storage.ScratchSpace()
        last_progress = self._progress
        buffered_df, metrics = observe_metrics(
            batch_df.withColumn("is_new", F.lit(True)).unionByName(
                self.open_records(), allowMissingColumns=True
            ),
            n_new=F.count("is_new"),
            n_records=F.count("record_id"),
            clock=F.greatest(
                F.max(F.unix_micros("arrived_at")), F.lit(last_progress["clock"])
            ),
        )
        # Materialize replayed batches too, because the idle timers must commit their state.
        buffered_df = scratch.store(buffered_df, "buffered")
        if metrics.get["n_records"] and (
            batch_id is None
            or (batch_id > last_progress["batch_id"] and metrics.get["n_new"])
        ):
            progress = {
                "batch_id": last_progress["batch_id"] if batch_id is None else batch_id,
                "clock": metrics.get["clock"],
            }
            self._flush(
                buffered_df,
                metrics.get["n_records"],
                progress,
                batch_id is None,
                scratch,
            )
        scratch.free_all()

    def _flush(
        self,
        df: DataFrame,
        n_records: int,
        progress: dict,
        flush_all: bool,
        scratch: storage.ScratchSpace,
    ) -> None:
        records_df = df.where(F.col("record_id").isNotNull()).select(*_COLUMNS)
        idle_shards_df = df.where(F.col("record_id").isNull()).select(
            "shard", F.lit(True).alias("is_silent")
        )
        assignments_df = scratch.store(
            assign_buffers(records_df, n_records, self.rule, scratch), "buffer_places"
        )

        shards_df = self._state("shards", _SHARD_SCHEMA)
        is_expired = (
            F.min("arrived") + self.rule.max_seconds * 1_000_000 <= progress["clock"]
        )
        should_flush = (
            (F.sum("n_bytes") >= self.rule.max_bytes) | is_expired | F.lit(flush_all)
        )
        flush_no = F.coalesce("n_flushed", F.lit(0)) + F.col("buffer_no")
        buffers_df = (
            assignments_df.groupBy("shard", "buffer_no")
            .agg(
                F.timestamp_micros(F.min("arrived")).alias("opened_at"),
                should_flush.alias("is_over"),
            )
            .join(shards_df, "shard", "left")
            .join(idle_shards_df, "shard", "left")
            .withColumn(
                "flush_no", F.when(F.col("is_over") | F.col("is_silent"), flush_no)
            )
        )
        buffers_df = scratch.store(
            buffers_df.select("shard", "buffer_no", "opened_at", "flush_no"), "buffers"
        )
        flushes_by_shard = (
            buffers_df.select("shard", "flush_no").union(shards_df).groupBy("shard")
        )

        def get_buffer_records(selected_buffers_df: DataFrame) -> DataFrame:
            return records_df.join(
                assignments_df.join(selected_buffers_df, ["shard", "buffer_no"]),
                ["shard", "record_id"],
            )

        state_scratch = storage.ScratchSpace()
        state_dir = state_scratch.folder(
            self.spark, f"{self.checkpoint}/buffers", "open"
        )

        def write_outputs(path: str) -> list[str]:
            unflushed_df = get_buffer_records(
                buffers_df.where("flush_no IS NULL")
            ).select(*_COLUMNS)
            write_steps = [
                partial(
                    write_flushes,
                    get_buffer_records(buffers_df.where("flush_no IS NOT NULL")),
                    path,
                ),
                partial(unflushed_df.write.parquet, f"{state_dir}/records"),
                partial(
                    flushes_by_shard.agg(
                        F.max("flush_no").alias("n_flushed")
                    ).write.parquet,
                    f"{state_dir}/shards",
                ),
            ]
            return run_concurrently(self.spark, write_steps)[0]

        self._landings.land(
            {self.raw_zone: write_outputs}, lambda: {**progress, "state": state_dir}
        )
        self._carried.free_all()
        self._carried = state_scratch
