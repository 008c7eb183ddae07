"""Compute the flush boundaries of a delivery stream from a size or time limit, whichever is hit first.

Each flush determines where the next buffer starts, so a shard must be scanned sequentially, but it
can be too large for one task. Shards are therefore split into blocks and processed in three steps:

1. For each record that could open a block's first buffer, compute which buffer would be open at
   the end of the block. Only records in the block's first megabyte are candidates.
2. Scan these small summaries in order within each shard to resolve each block's actual start offset.
3. Split each block into buffers independently, then merge the partial buffers that span blocks.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from feedmill import storage
from feedmill.functions.columns import line_size_bytes
from feedmill.session import expected_cores
from feedmill.sources.parquet import load_table

RECORDS_PER_BLOCK = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = (
    "shard string, block int, n_records long, n_bytes long, arrivals array<long>,"
    " bytes_before array<long>, n_opened array<long>, last_opened array<long>, last_bytes array<long>"
)
_START_SCHEMA = "shard string, block int, start long, buffers_before long"
_ASSIGNED_SCHEMA = (
    "shard string, arrived long, record_id long, n_bytes long, buffer_no long"
)
_PARTIAL_BUFFER_SCHEMA = "shard string, buffer_no long, opened long, first_record_id long, n_records long, n_bytes long"


@dataclass(frozen=True)
class FlushPolicy:
    """Flush a buffer when it reaches ``max_bytes``, or ``max_seconds`` after its first record."""

    max_bytes: int = 1024 * 1024
    max_seconds: int = 300

    def next_start(self, arrivals, bytes_before, opened_at, buffered_bytes):
        """Return the index where the next buffer starts, given the current buffer's open time and size so far."""
        timeout_index = np.searchsorted(
            arrivals, opened_at + self.max_seconds * 1_000_000
        )
        return np.minimum(
            timeout_index,
            np.searchsorted(bytes_before, self.max_bytes - buffered_bytes),
        )


class _Block:
    """A block's sorted records, with the end index of the buffer that each record would open."""

    def __init__(self, records: pa.Table, rule: FlushPolicy) -> None:
        sorted_records = records.sort_by(
            [("arrived", "ascending"), ("record_id", "ascending")]
        )
        self.records = sorted_records
        self.size = len(sorted_records)
        self.ids = sorted_records["record_id"].to_numpy()
        self.arrivals = sorted_records["arrived"].to_numpy()
        self.bytes_before = np.concatenate(
            [[0], np.cumsum(sorted_records["n_bytes"].to_numpy())]
        )
        self.ends = rule.next_start(
            self.arrivals, self.bytes_before, self.arrivals, -self.bytes_before[:-1]
        )

    def outcomes(self) -> tuple[np.ndarray, np.ndarray]:
        """For each possible start offset, return the last buffer's start index and the number of buffers opened."""
        has_next = self.ends < self.size
        last_start = np.where(has_next, self.ends, np.arange(self.size))
        n_hops = has_next.astype(np.int64)
        while n_hops[last_start].any():
            last_start, n_hops = last_start[last_start], n_hops + n_hops[last_start]
        return last_start, n_hops + 1


def _summarise_block(key: tuple, records: pa.Table, rule: FlushPolicy) -> pa.Table:
    block = _Block(records, rule)
    last_start, n_opened = block.outcomes()
    # A buffer carried over from an earlier block ends no later than one opened by this block's first record.
    candidates = slice(0, min(block.ends[0] + 1, block.size))
    return pa.table(
        {
            "shard": [key[0].as_py()],
            "block": pa.array([key[1].as_py()], pa.int32()),
            "n_records": [block.size],
            "n_bytes": [block.bytes_before[-1]],
            "arrivals": [block.arrivals[candidates]],
            "bytes_before": [block.bytes_before[candidates]],
            "n_opened": [n_opened[candidates]],
            "last_opened": [block.arrivals[last_start[candidates]]],
            "last_bytes": [
                block.bytes_before[-1] - block.bytes_before[last_start[candidates]]
            ],
        }
    )


def _compute_block_starts(
    summaries: Iterator[pa.RecordBatch], rule: FlushPolicy
) -> Iterator[pa.RecordBatch]:
    """Resolve start offsets from summaries sorted by shard and block, keeping only the open buffer as state."""
    shard = None
    n_buffers = 0
    opened_at = 0
    buffered_bytes = 0
    for batch in summaries:
        starts, buffers_before = [], []
        for index in range(len(batch)):
            summary = batch.slice(index, 1).to_pylist()[0]
            if summary["shard"] != shard:
                shard, n_buffers, start = summary["shard"], 0, 0
            else:
                start = rule.next_start(
                    summary["arrivals"],
                    summary["bytes_before"],
                    opened_at,
                    buffered_bytes,
                )
            starts.append(start)
            buffers_before.append(n_buffers)
            if start == summary["n_records"]:
                buffered_bytes += summary["n_bytes"]
            else:
                n_buffers += summary["n_opened"][start]
                opened_at = summary["last_opened"][start]
                buffered_bytes = summary["last_bytes"][start]
        yield (
            batch.select(["shard", "block"])
            .append_column("start", pa.array(starts, pa.int64()))
            .append_column("buffers_before", pa.array(buffers_before, pa.int64()))
        )


def _get_buffer_bounds(block: _Block, start_row: dict) -> tuple[list[int], int]:
    """Return the block's buffer boundaries (each start index, then the final end) and its first buffer number."""
    # Records before the start offset belong to the buffer carried over from the previous block.
    bounds = [0] if start_row["start"] == 0 else [0, start_row["start"]]
    while bounds[-1] < block.size:
        bounds.append(block.ends[bounds[-1]])
    return bounds, start_row["buffers_before"] + (start_row["start"] == 0)


def _assign_buffer_numbers(
    records: pa.Table, block_start: pa.Table, rule: FlushPolicy
) -> pa.Table:
    block = _Block(records, rule)
    bounds, first_buffer_no = _get_buffer_bounds(block, block_start.to_pylist()[0])
    buffer_numbers = np.repeat(
        first_buffer_no + np.arange(len(bounds) - 1), np.diff(bounds)
    )
    return block.records.drop_columns("block").append_column(
        "buffer_no", [buffer_numbers]
    )


def _build_partial_buffers(
    records: pa.Table, block_start: pa.Table, rule: FlushPolicy
) -> pa.Table:
    block, (start_row,) = _Block(records, rule), block_start.to_pylist()
    bounds, first_buffer_no = _get_buffer_bounds(block, start_row)
    start_indices = np.array(bounds[:-1])
    return pa.table(
        {
            "shard": pa.repeat(start_row["shard"], len(start_indices)),
            "buffer_no": first_buffer_no + np.arange(len(start_indices)),
            "opened": block.arrivals[start_indices],
            "first_record_id": block.ids[start_indices],
            "n_records": np.diff(bounds),
            "n_bytes": np.diff(block.bytes_before[bounds]),
        }
    )


def _cogroup_blocks_with_starts(
    records: DataFrame,
    n_records: int,
    rule: FlushPolicy,
    block_size: int,
    scratch: storage.ScratchSpace,
) -> PandasCogroupedOps:
    """Range-partition record sizes into blocks and cogroup each block with the start offset of its first buffer."""
    arrival_micros = F.unix_micros("arrived_at").alias("arrived")
    record_sizes = records.select(
        "shard", arrival_micros, "record_id", line_size_bytes("line").alias("n_bytes")
    )
    n_blocks = max(
        expected_cores(records.sparkSession), math.ceil(n_records / block_size)
    )
    partitioned_df = record_sizes.repartitionByRange(
        n_blocks, "shard", "arrived", "record_id"
    )
    blocks = scratch.store(
        partitioned_df.withColumn("block", F.spark_partition_id()), "shard_blocks"
    )

    def summarise(key: tuple, table: pa.Table) -> pa.Table:
        return _summarise_block(key, table, rule)

    block_starts = (
        blocks.groupBy("shard", "block")
        .applyInArrow(summarise, _SUMMARY_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(
            lambda summaries: _compute_block_starts(summaries, rule), _START_SCHEMA
        )
    )
    return blocks.groupBy("shard", "block").cogroup(
        block_starts.groupBy("shard", "block")
    )


def assign_buffers(
    records: DataFrame, n_records: int, rule: FlushPolicy, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return ``shard``, ``arrived`` (microseconds), ``record_id``, ``n_bytes`` and 1-based ``buffer_no`` per record."""
    blocks = _cogroup_blocks_with_starts(
        records, n_records, rule, RECORDS_PER_BLOCK, scratch
    )
    return blocks.applyInArrow(
        lambda table, start: _assign_buffer_numbers(table, start, rule),
        _ASSIGNED_SCHEMA,
    )


def flush_buffers(
    records: DataFrame,
    rule: FlushPolicy = FlushPolicy(),
    block_size: int = RECORDS_PER_BLOCK,
) -> DataFrame:
    """Split each shard into buffers in ``arrived_at``, ``record_id`` order and return one row per buffer."""
    blocks = _cogroup_blocks_with_starts(
        records, records.count(), rule, block_size, storage.ScratchSpace()
    )
    partials = blocks.applyInArrow(
        lambda table, start: _build_partial_buffers(table, start, rule),
        _PARTIAL_BUFFER_SCHEMA,
    )
    return (
        partials.groupBy("shard", "buffer_no")
        .agg(
            F.min(F.struct("opened", "first_record_id")).alias("first"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .select(
            "shard",
            "buffer_no",
            F.timestamp_micros("first.opened").alias("opened_at"),
            "first.first_record_id",
            "n_records",
            "n_bytes",
            F.when(F.col("n_bytes") >= rule.max_bytes, "size")
            .otherwise("time")
            .alias("closed_by"),
        )
    )


def buffer_stream_by_size_or_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shard of ``stream_records`` into buffers that flush at 1 MB or after 300 seconds."""
    return flush_buffers(load_table(spark, data_dir, "stream_records"))
