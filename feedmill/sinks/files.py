"""Writers for Parquet and text files."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import named
from feedmill.operators.partitions import hourly_partitions
from feedmill.schema import HOUR_PARTITION_COLUMNS
from feedmill.session import empty_dataframe, observe_metrics
from feedmill.sources.parquet import read_parquet

REPLACE_PARTITIONS = "replace_partitions"

_PART_FILE = re.compile(r"part-.*\.parquet")


def rebalance_partitions(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Shuffle into evenly sized partitions, clustered by ``columns``.

    Unlike ``repartition``, this lets adaptive execution split skewed partitions and coalesce small
    ones, so a write produces few files per directory without one task writing a whole directory.
    """
    return df.hint("rebalance", *map(named, columns))


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    for name in storage.list_names(spark, path):
        if not (
            name.startswith(("_", ".")) or "=" in name or _PART_FILE.fullmatch(name)
        ):
            raise FileExistsError(
                f"{path} holds {name}, so it is not an earlier output to replace"
            )


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    num_files: int | None = None,
    max_rows_per_file: int | None = None,
    rebalance: bool = True,
) -> None:
    """Repartition ``df`` and write it as Parquet, optionally partitioned by ``partition_by``.

    Fails on an existing target unless ``mode`` is 'append', 'overwrite' or 'replace_partitions'
    (dynamic overwrite of only the partitions present in ``df``). 'overwrite' only replaces previous
    Parquet output, to prevent data loss from a mistyped path. ``num_files`` sets the number of
    write tasks. Disable ``rebalance`` to skip the shuffle when partitions are already well sized.
    """
    if mode == "overwrite":
        _check_safe_to_overwrite(df.sparkSession, path)
    elif mode in ("append", REPLACE_PARTITIONS):
        storage.check_no_stream_output(df.sparkSession, path)
    if num_files is not None:
        df = df.repartition(num_files, *map(named, partition_by))
    elif rebalance:
        df = rebalance_partitions(df, partition_by)
    dynamic_overwrite = mode == REPLACE_PARTITIONS
    if dynamic_overwrite and not partition_by:
        raise ValueError(f"{REPLACE_PARTITIONS!r} needs partition_by")
    writer = df.write.mode("overwrite" if dynamic_overwrite else mode)
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    if max_rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def partition_folder(
    spark: SparkSession, path: str, columns: Sequence[str], values: Sequence[str | None]
) -> str:
    """Return Spark's partition directory under ``path`` for the given ``values`` of ``columns``."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return "/".join([path, *map(catalog_utils.getPartitionPathString, columns, values)])


def replace_partitions(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    partitions: Iterable[tuple[str | None, ...]],
) -> None:
    """Overwrite ``partitions``, which must cover all of ``df``, truncating those it has no rows for.

    ``df`` is evaluated once and not shuffled, so each task should span few output partitions. If
    the evaluation fails, no partition is modified.
    """
    observed_df, observation = observe_metrics(
        df, filled=F.to_json(F.collect_set(F.array(*columns)))
    )
    write_parquet(observed_df, path, REPLACE_PARTITIONS, columns, rebalance=False)
    for values in set(partitions) - set(
        map(tuple, json.loads(observation.get["filled"]))
    ):
        if storage.exists(
            df.sparkSession,
            folder := partition_folder(df.sparkSession, path, columns, values),
        ):
            write_parquet(
                empty_dataframe(df.sparkSession, df.drop(*columns).schema),
                folder,
                "overwrite",
                rebalance=False,
            )


def store(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so the result can be reused without recomputation."""
    write_parquet(df, path, mode, partition_by, rebalance=bool(partition_by))
    return read_parquet(df.sparkSession, path, df.schema)


def append_to_raw_zone(lines: DataFrame, timestamp_column: str, raw_zone: str) -> None:
    """Append each ``line`` to the raw zone as text, partitioned by the UTC hour of ``timestamp_column``.

    Files become visible through Spark's commit protocol, so task retries do not create duplicates.
    """
    storage.check_no_stream_output(lines.sparkSession, raw_zone)
    partitioned_df = hourly_partitions(lines, timestamp_column).select(
        *HOUR_PARTITION_COLUMNS, "line"
    )
    partitioned_df.write.mode("append").partitionBy(*HOUR_PARTITION_COLUMNS).text(
        raw_zone
    )
