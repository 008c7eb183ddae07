"""Compare rows pairwise within each block, using matrix products over tiles of bounded size.

``block`` is the blocking key. An oversized block is split into parts, and each pair of parts gets
its own tile, so no task has to hold a whole block and each pair of rows is compared exactly once.
The nullable ``crowd`` column identifies a group of rows that need not be compared with each other:
no tile is created for two parts of the same group.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.arrays import run_starts

PART_ROWS = 512
STRIP_ROWS = 64
TILE_KEY_COLUMNS = ["block", "low", "high"]


def find_oversized_blocks(df: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Return the blocks with more than ``part_rows`` rows and the number of parts to split them into.

    ``core`` is the block's largest ``crowd`` group. It gets ``core_parts`` parts, and the remaining
    rows get ``other_parts``.
    """
    group_size = F.when(F.col("crowd").isNotNull(), F.col("count"))
    block_sizes = df.groupBy("block", "crowd").count().groupBy("block")
    block_sizes = block_sizes.agg(
        F.sum("count").alias("n_rows"),
        F.max_by("crowd", group_size).alias("core"),
        F.coalesce(F.max(group_size), F.lit(0)).alias("n_core"),
    )
    return block_sizes.filter(F.col("n_rows") > part_rows).select(
        "block",
        "core",
        F.ceil(F.col("n_core") / part_rows).alias("core_parts"),
        F.ceil((F.col("n_rows") - F.col("n_core")) / part_rows).alias("other_parts"),
    )


def replicate_to_tiles(
    df: DataFrame, oversized_blocks: DataFrame, key_column: str
) -> DataFrame:
    """Replicate each row to its tiles and repartition by tile. ``key_column`` identifies a row within its block."""
    other_parts = F.coalesce("other_parts", F.lit(1))
    part = F.col("part")
    in_core = F.coalesce(F.col("crowd") == F.col("core"), F.lit(False))
    core_part = other_parts + F.pmod(F.xxhash64(key_column), F.col("core_parts"))
    part_columns = {
        "part": F.when(in_core, core_part).otherwise(
            F.pmod(F.xxhash64(key_column), other_parts)
        ),
        "n_partners": other_parts
        + F.when(in_core, 0).otherwise(F.coalesce("core_parts", F.lit(0))),
    }
    return (
        df.join(oversized_blocks, "block", "left")
        .withColumns(part_columns)
        .filter(F.col("n_partners") > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .select(
            *df.columns,
            part,
            F.least(part, "partner").alias("low"),
            F.greatest(part, "partner").alias("high"),
        )
        .repartition(*TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS, "part")
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with equal values in the integer key ``columns`` share a batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = np.flatnonzero(
            run_starts(*(batch[name].to_numpy() for name in columns))
        )[-1]
        if last_run_start or (
            buffer and any(buffer[-1][name][-1] != batch[name][0] for name in columns)
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_run_start)])
            buffer = []
        buffer.append(batch.slice(last_run_start))
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no tile spans multiple batches, and drop single-row tiles."""
    for batch in rebatch_by_key(batches, TILE_KEY_COLUMNS):
        is_tile_start = run_starts(
            *(batch[name].to_numpy() for name in TILE_KEY_COLUMNS)
        )
        if len(
            multi_row_tiles := batch.filter(
                ~(is_tile_start & np.append(is_tile_start[1:], True))
            )
        ):
            yield multi_row_tiles


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    is_run_start = run_starts(*columns)
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        np.cumsum(is_run_start)
    ]


def find_close_pairs(
    batch: pa.RecordBatch, are_close: Callable[[np.ndarray, slice], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row index pairs for which the matrix ``are_close(left_rows, right_rows)`` is true.

    The matrix is evaluated in strips along its diagonal, so many small tiles share one matrix product.
    """
    block, low, high, part = (
        batch[name].to_numpy() for name in (*TILE_KEY_COLUMNS, "part")
    )
    tile_ends = _run_ends(block, low, high)
    candidate_starts = np.where(
        low == high, np.arange(1, len(batch) + 1), _run_ends(block, low, high, part)
    )
    rows_with_candidates = np.flatnonzero(candidate_starts < tile_ends)
    for start in range(0, len(rows_with_candidates), STRIP_ROWS):
        left_rows = rows_with_candidates[start : start + STRIP_ROWS]
        right_rows = slice(candidate_starts[left_rows[0]], tile_ends[left_rows[-1]])
        left_indices, right_indices = np.nonzero(are_close(left_rows, right_rows))
        left_indices = left_rows[left_indices]
        right_indices = right_indices + right_rows.start
        if (
            is_candidate := (candidate_starts[left_indices] <= right_indices)
            & (right_indices < tile_ends[left_indices])
        ).any():
            yield left_indices[is_candidate], right_indices[is_candidate]
