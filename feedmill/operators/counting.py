"""Exact distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import named
from feedmill.operators.mapping import filter_non_empty, project
from feedmill.schema import COUNTED_COLUMNS


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return the exact distinct count of ``column`` per group, including empty strings but not nulls.

    Spark deduplicates before each shuffle, and the first shuffle partitions by both keys and value,
    so neither a hot group nor a hot value overloads a task.
    """
    return df.groupBy(*map(named, keys)).agg(
        F.count_distinct(named(column)).alias(alias)
    )


def signal_counts(signals: DataFrame) -> DataFrame:
    """Count distinct organisations per signal, returning ``signal`` and ``orgs_count``.

    Rows without a signal are excluded. A signal whose organisation IDs are all null has a count of 0.
    """
    labelled_df = filter_non_empty(project(signals, COUNTED_COLUMNS), "signal")
    return count_distinct_by(labelled_df, ["signal"], "orgs_bvid", "orgs_count")
