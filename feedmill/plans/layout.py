"""Storage layout for curated records: day partitions, backfills and runs with differing schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import all_of, all_non_empty
from feedmill.operators.mapping import drop_null_fields
from feedmill.plans.curation import load_crawled_records
from feedmill.schema import (
    COUNTED_COLUMNS,
    CURATED_SCHEMA,
    DAY_PARTITION_COLUMNS,
    RECORD_COLUMNS,
)
from feedmill.sinks.files import REPLACE_PARTITIONS, write_parquet
from feedmill.sources.parquet import load_signals, read_parquet

ROWS_PER_FILE = 5_000_000


def write_by_day(
    records: DataFrame,
    target: str,
    mode: str = "errorifexists",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``records`` partitioned by year, month and day. Null or empty partition values read back as null."""
    write_parquet(
        records, target, mode, DAY_PARTITION_COLUMNS, max_rows_per_file=rows_per_file
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or glob with the full 17-column curated schema, even if its files omit some columns."""
    return read_parquet(spark, path, CURATED_SCHEMA)


def backfill_days(records: DataFrame, target: str, rejects: str) -> None:
    """Overwrite only the day partitions present in ``records``, leaving the others untouched.

    Rows missing a partition value would overwrite the existing null partition, so they go to ``rejects``.
    """
    has_day = F.coalesce(all_non_empty(*DAY_PARTITION_COLUMNS), F.lit(False))
    write_parquet(records.filter(~has_day), rejects, "overwrite", rebalance=False)
    write_by_day(records.filter(has_day), target, REPLACE_PARTITIONS)


def append_run(records: DataFrame, folder: str) -> None:
    """Append a run's records to an unpartitioned folder, dropping columns that are all null in that run."""
    write_parquet(drop_null_fields(records), folder, "append", rebalance=False)


def write_days_without_empty_columns(records: DataFrame, target: str) -> DataFrame:
    """Write each day to a new ``target`` without its all-null columns, and return stats per day and column.

    A write can only have one schema, so days with the same columns are written together from a staging
    copy partitioned by column set. This takes two passes regardless of the number of days.
    """

    def is_stored(column: str) -> Column:
        return F.lit(True) if column in COUNTED_COLUMNS else F.col(column) > 0

    layout_expr = F.concat_ws(
        "-", *[F.when(is_stored(c), F.lit(c)) for c in RECORD_COLUMNS]
    )
    non_null_counts = records.groupBy(*DAY_PARTITION_COLUMNS).agg(
        *[F.count(c).alias(c) for c in RECORD_COLUMNS]
    )
    day_stats = storage.materialize(
        non_null_counts.withColumn("layout", layout_expr), "day_counts"
    )

    join_condition = all_of(
        records[column].eqNullSafe(day_stats[column])
        for column in DAY_PARTITION_COLUMNS
    )
    tagged_df = records.join(day_stats, join_condition).select(
        records["*"], day_stats["layout"]
    )
    staging_dir = storage.work_folder(records.sparkSession, "days_by_layout")
    write_parquet(tagged_df, staging_dir, partition_by=["layout"], rebalance=False)
    staged_df = read_parquet(records.sparkSession, staging_dir, tagged_df.schema)
    for write_no, (layout_key,) in enumerate(
        day_stats.select("layout").distinct().collect()
    ):
        null_columns = set(RECORD_COLUMNS) - set(layout_key.split("-"))
        layout_df = staged_df.filter(F.col("layout") == layout_key).drop(
            "layout", *null_columns
        )
        write_by_day(layout_df, target, "append" if write_no else "errorifexists")

    column_stats = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("n_values"),
            is_stored(c).alias("stored"),
        )
        for c in RECORD_COLUMNS
    ]
    return day_stats.select(*DAY_PARTITION_COLUMNS, F.inline(F.array(*column_stats)))


def repartition_curated_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite ``curated_signals`` as compacted day partitions and read it back."""
    target = storage.work_folder(spark, "by_day")
    write_by_day(load_signals(spark, data_dir), target)
    return read_curated(spark, target)


def backfill_curated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``curated_signals`` partitioned by day, then overwrite the partitions present in ``crawled_rows``."""
    folder = storage.work_folder(spark, "backfill")
    target = f"{folder}/by_day"
    write_by_day(load_signals(spark, data_dir), target)
    backfill_days(load_crawled_records(spark, data_dir), target, f"{folder}/rejects")
    return read_curated(spark, target)


def scan_parquet_uneven_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ``crawled_rows`` and ``curated_signals`` to one folder and read both runs with a common schema."""
    folder = storage.work_folder(spark, "runs")
    append_run(load_crawled_records(spark, data_dir), folder)
    append_run(load_signals(spark, data_dir), folder)
    return read_curated(spark, f"{folder}/*.parquet")


def drop_null_fields_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day of ``crawled_rows`` without its all-null columns, and report which columns were stored."""
    target = storage.work_folder(spark, "trimmed_days")
    return write_days_without_empty_columns(
        load_crawled_records(spark, data_dir), target
    )
