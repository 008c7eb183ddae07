"""Row numbering within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.times import floor_divide

LINES_PER_BLOCK = 65_536


def block_offsets(
    df: DataFrame, keys: Sequence[str], block_cols: Sequence[str]
) -> DataFrame:
    """Return each block's row count (``block_rows``) and offset within its group (``rows_before``)."""
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, *block_cols)
        .agg(F.count("*").alias("block_rows"))
        .withColumn(
            "rows_before",
            F.coalesce(F.sum("block_rows").over(preceding_blocks), F.lit(0)),
        )
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Add a zero-based ``position`` within each ``keys`` group, ordered by ``block_cols`` and ``order_by``.

    A window over ``keys`` would sort a whole group in one task. Instead, each block is sorted
    separately and only the block row counts are combined. Key and block columns must not be null.

    With ``batch_size``, each batch of that many positions is also placed in a single partition, in order.
    Batches local to one block stay in their partition; only those that span blocks are reshuffled.
    """
    block_keys = [*keys, *block_cols]
    position = F.col("position")
    offsets = block_offsets(df, keys, block_cols)
    if batch_size is None:
        return _assign_positions(df, offsets, block_keys, order_by)

    # Each union branch joins only the blocks it has rows in, so adaptive execution can skip an empty branch.
    # A hash join preserves the window's sort order, which avoids sorting the local rows again.
    offsets = _with_local_batch_range(offsets, keys, block_cols, batch_size).hint(
        "shuffle_hash"
    )
    local_blocks = offsets.filter("stay_rows > 0")
    shuffle_blocks = offsets.filter("stay_rows < block_rows")
    is_local = (position >= F.col("stay_from")) & (
        position < F.col("stay_from") + F.col("stay_rows")
    )
    local_df = (
        _assign_positions(df, local_blocks, block_keys, order_by)
        .filter(is_local)
        .sortWithinPartitions(*block_keys, *order_by)
    )
    shuffled_df = (
        _assign_positions(
            df.join(shuffle_blocks.select(*block_keys), block_keys),
            shuffle_blocks,
            block_keys,
            order_by,
        )
        .filter(~is_local)
        .repartition(*keys, floor_divide(position, batch_size))
        .sortWithinPartitions(*keys, "position")
    )
    return local_df.unionByName(shuffled_df).drop("stay_from", "stay_rows")


def _assign_positions(
    df: DataFrame, offsets: DataFrame, block_keys: list[str], order_by: Sequence[str]
) -> DataFrame:
    position_in_block = (
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(*order_by)) - 1
    )
    return (
        df.withColumn("position", position_in_block)
        .join(offsets.drop("block_rows"), block_keys)
        .withColumn("position", F.col("rows_before") + F.col("position"))
        .drop("rows_before")
    )


def _with_local_batch_range(
    offsets: DataFrame, keys: Sequence[str], block_cols: Sequence[str], batch_size: int
) -> DataFrame:
    """Add the range of batches fully contained in each block: ``stay_rows`` rows from position ``stay_from``.

    Separating these batches from the rest reads the blocks twice. That is only worthwhile if they hold
    most of the rows; otherwise ``stay_rows`` is 0 and every row is reshuffled.
    """
    for name in [*keys, *block_cols]:
        offsets = offsets.filter(F.col(name).isNotNull())
    group_window = Window.partitionBy(*keys).orderBy(*block_cols)
    start = F.col("rows_before")
    n_rows = F.col("block_rows")
    shared_head = F.when(F.lag(start).over(group_window).isNull(), 0).otherwise(
        F.pmod(-start, batch_size)
    )
    shared_tail = F.when(F.lead(start).over(group_window).isNull(), 0).otherwise(
        (start + n_rows) % batch_size
    )
    n_local_rows = F.greatest(n_rows - shared_head - shared_tail, F.lit(0))
    ranges = offsets.withColumns(
        {"stay_from": start + shared_head, "stay_rows": n_local_rows}
    )
    is_mostly_local = ranges.select(2 * F.sum("stay_rows") > F.sum(n_rows)).scalar()
    return ranges.withColumn(
        "stay_rows", F.when(is_mostly_local, F.col("stay_rows")).otherwise(0)
    )


def with_line_block(
    lines: DataFrame, block_size: int = LINES_PER_BLOCK, from_one: bool = False
) -> DataFrame:
    """Add ``line_block``, which splits each file into blocks of at most ``block_size`` consecutive lines.

    Block 0 starts at line 0, or at line 1 if ``from_one`` is set.
    """
    line_no = F.col("line_no")
    if from_one:
        block = F.call_function("div", line_no, F.lit(block_size)) - (
            line_no % block_size <= 0
        ).cast("long")
    else:
        block = floor_divide(line_no, block_size)
    return lines.withColumn("line_block", block)


def with_line_position(
    lines: DataFrame,
    file_column: str = "file_name",
    block_size: int = LINES_PER_BLOCK,
    batch_size: int | None = None,
) -> DataFrame:
    """Add each line's ``position`` in its file, ordered by ``line_no``, which may have gaps.

    See :func:`with_position` for ``batch_size``. When it is set, blocks are aligned to whole batches of
    line numbers (one-based, as in the text reader) so that as few batches as possible span blocks.
    """
    if batch_size is None:
        lines_with_block = with_line_block(lines, block_size)
    else:
        lines_with_block = with_line_block(
            lines, batch_size * max(1, block_size // batch_size), from_one=True
        )
    return with_position(
        lines_with_block, [file_column], ["line_block"], ["line_no"], batch_size
    ).drop("line_block")
