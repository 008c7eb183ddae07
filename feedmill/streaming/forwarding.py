"""Forward a stream to an external endpoint with idempotency keys, so it can store each record exactly once.

A job can fail between sending and committing, in which case it must resend. Each record therefore
carries a deterministic key (``batch_key``, ``position``). The key depends only on the rows of its
micro-batch, which Spark replays unchanged, and not on how those rows are partitioned.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill import storage
from feedmill.functions.columns import named
from feedmill.functions.times import floor_divide
from feedmill.sinks.endpoint import BATCH_SIZE, EndpointFactory, put_batches
from feedmill.sinks.landing import Landings, read_landed
from feedmill.streaming import runs

# A micro-batch is hashed into buckets (lanes) of about this many batches, each sorted and sent by one task.
BATCHES_PER_LANE = 16

_RECEIPT_SCHEMA = "batch_key string, batch_id long, n_records long, record_ids array<long>, resent array<int>"


def with_delivery_keys(records: DataFrame, prefix: str, batch_size: int) -> DataFrame:
    """Assign each record a deterministic ``batch_key`` and a 0-based ``position`` within that batch."""
    n_buckets = max(1, math.ceil(records.count() / (batch_size * BATCHES_PER_LANE)))
    row_index = (
        F.row_number().over(
            Window.partitionBy("lane").orderBy(
                "record_id", *map(named, records.columns)
            )
        )
        - 1
    )
    key_columns = {
        "batch_key": F.concat_ws(
            "-", F.lit(prefix), "lane", floor_divide(F.col("position"), batch_size)
        ),
        "position": F.col("position") % batch_size,
    }
    bucketed_df = records.withColumn(
        "lane", F.pmod(F.xxhash64("record_id"), F.lit(n_buckets))
    )
    return (
        bucketed_df.withColumn("position", row_index)
        .withColumns(key_columns)
        .drop("lane")
    )


class Forwarder:
    """Sends a stream with a ``record_id`` column in batches, storing its checkpoint and receipts in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        connect: EndpointFactory,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.connect = connect
        self.batch_size = batch_size
        settings = storage.get_or_init_settings(
            spark, f"{folder}/settings", name=storage.unique_name("s"), size=batch_size
        )
        if settings["size"] != batch_size:
            raise ValueError(
                f"{folder} sends batches of {settings['size']}; another size would change the keys"
            )
        self._name = settings["name"]

    def start(
        self, stream: DataFrame, interval: str | None = runs.IMMEDIATE_TRIGGER
    ) -> StreamingQuery:
        """Forward ``stream``. Rejected records are retried once, individually; any other error fails the query."""
        return runs.start(
            stream,
            stream.writeStream.foreachBatch(self._forward),
            f"{self.folder}/progress",
            interval,
        )

    def receipts(self) -> DataFrame:
        """Return one row per batch, with its ``record_ids`` in position order and the ``resent`` positions."""
        return read_landed(self.spark, f"{self.folder}/receipts", _RECEIPT_SCHEMA)

    def send(self, batch_df: DataFrame, batch_id: int, receipts_path: str) -> None:
        """Send one micro-batch and write its receipts to a new directory at ``receipts_path``."""
        keyed_df = with_delivery_keys(
            batch_df, f"{self._name}-{batch_id}", self.batch_size
        )
        passthrough_columns = ["batch_key", "position", "record_id"]
        results = put_batches(
            keyed_df,
            self.connect,
            self.batch_size,
            keep=passthrough_columns,
            presorted=True,
        )
        results.groupBy("batch_key").agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.count("*").alias("n_records"),
            F.sort_array(F.collect_list(F.struct("position", "record_id")))[
                "record_id"
            ].alias("record_ids"),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("error_code").isNotNull(), F.col("position"))
                )
            ).alias("resent"),
        ).write.parquet(receipts_path)

    def _forward(self, batch_df: DataFrame, batch_id: int) -> None:
        """Send a micro-batch, skipping a replayed one whose receipts are already committed."""
        commit_log = Landings(self.spark, f"{self.folder}/landings")
        if batch_id >= commit_log.count:
            commit_log.land(
                {f"{self.folder}/receipts": partial(self.send, batch_df, batch_id)}
            )
