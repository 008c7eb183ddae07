"""Joins and aggregations for skewed data, where one key has a large share of the rows."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.session import shuffle_partitions


def with_group_values(
    df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    minimums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named per-``key`` sums and minimums to every row. ``key`` must not be null.

    Equivalent to a window over ``key``, without moving a whole group to one task. Rows are salted by
    ``salt_cols`` and aggregated per salt, so only the partial aggregates share a task.
    """
    measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
    measures += [(name, F.min, value) for name, value in (minimums or {}).items()]
    salt = F.pmod(F.xxhash64(*salt_cols), shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn("salt", salt)
    partial_df = salted_df.groupBy(key, "salt").agg(
        *[agg(value).alias(name) for name, agg, value in measures]
    )
    totals_df = partial_df.withColumns(
        {name: agg(name).over(Window.partitionBy(key)) for name, agg, _ in measures}
    )
    return salted_df.join(totals_df, [key, "salt"]).drop("salt")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to a ``lookup_df`` with few rows per key.

    Each lookup row is replicated only to the salts its key occurs with, so rare keys add no
    overhead and a hot key is spread over all tasks.
    """
    salt = F.pmod(F.xxhash64(*salt_cols), shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn("salt", salt)
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")


def deduplicate_within_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by ``keys`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so every duplicate of a hot key is shuffled to
    one task. This reduces that to at most one row per batch. Only the keys are sent to Python.
    """

    def is_first_occurrence(batch: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(batch)
        row_indices = np.arange(len(batch))
        groups = table.append_column("_row", [row_indices]).group_by(
            table.column_names, use_threads=False
        )
        return pa.array(
            np.isin(
                row_indices, groups.aggregate([("_row", "min")])["_row_min"].to_numpy()
            )
        )

    return df.filter(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(
            F.struct(*keys)
        )
    )
