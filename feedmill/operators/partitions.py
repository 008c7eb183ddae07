"""Partition columns derived from file paths or timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnOrName, as_column
from feedmill.functions.paths import folder_names, partition_value
from feedmill.functions.times import hour_partition_columns
from feedmill.schema import DAY_PARTITION_COLUMNS, HOUR_PARTITION_COLUMNS


def path_partitions(df: DataFrame, depth: int = 4, skip: int = 0) -> DataFrame:
    """Add ``partition_0..`` from the folders in ``file_path``, ignoring the first ``skip`` folders.

    Values are assigned by position and kept as strings, preserving leading zeros. A Hive-style
    ``name=value`` folder yields its value, and levels missing from the path are null.
    """
    partition_cols = {
        f"partition_{level}": partition_value(F.get("folders", skip + level))
        for level in range(depth)
    }
    folders_df = df.withColumn("folders", folder_names(F.col("file_path")))
    return folders_df.withColumns(partition_cols).drop("folders")


def raw_zone_partitions(df: DataFrame, path: ColumnOrName = "file_path") -> DataFrame:
    """Add the raw zone's four arrival-time partition columns from a file's ``path``.

    Delivery services write ``2019/12/31/23`` and Spark writes ``partition_0=2019/...``; a zone may
    contain both layouts. Any other folder name is used as is.
    """

    def extract_partition(position: int, name: str) -> Column:
        folder = F.get("folders", position)
        return F.when(folder.startswith(f"{name}="), partition_value(folder)).otherwise(
            folder
        )

    partition_cols = {
        name: extract_partition(position, name)
        for position, name in enumerate(HOUR_PARTITION_COLUMNS)
    }
    folders_df = df.withColumn("folders", folder_names(as_column(path)))
    return folders_df.withColumns(partition_cols).drop("folders")


def day_key() -> Column:
    """Concatenate the three day partition columns into a non-null, '/'-separated key, treating nulls as ''."""
    return F.concat_ws(
        "/", *[F.coalesce(column, F.lit("")) for column in DAY_PARTITION_COLUMNS]
    )


def hourly_partitions(
    df: DataFrame, timestamp: ColumnOrName | None = None
) -> DataFrame:
    """Add the four arrival-time partition columns from the UTC hour of ``timestamp`` (default: now)."""
    return df.withColumns(
        hour_partition_columns(
            F.current_timestamp() if timestamp is None else as_column(timestamp)
        )
    )
