"""Tests for reading text and Parquet files and deriving partition columns from paths and timestamps."""

import datetime

import pytest
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.partitions import (
    hourly_partitions,
    path_partitions,
    raw_zone_partitions,
)
from feedmill.schema import HOUR_PARTITION_COLUMNS
from feedmill.sources import catalog
from feedmill.sources.parquet import read_parquet
from feedmill.sources.text import (
    list_files,
    read_lines,
    read_numbered_lines,
    read_whole_files,
    split_into_lines,
    stream_lines,
)
from feedmill.streaming import runs
from tests.comparing import to_sorted_rows
from tests.files import write_files

FILES = {
    "top.txt": "a\r\n\r\nb",
    "2019/01/by hand/50%+é.txt": "c\rd e\n",
    "2019/empty.txt": "",
}
LINES = [
    ("2019/01/by hand/50%+é.txt", 1, "c"),
    ("2019/01/by hand/50%+é.txt", 2, "d e"),
    ("top.txt", 1, "a"),
    ("top.txt", 2, ""),
    ("top.txt", 3, "b"),
]
UNNUMBERED_LINES = sorted((path, line) for path, _, line in LINES)


@pytest.fixture
def tree(tmp_path):
    return write_files(tmp_path / "a tree", FILES)


def test_reads_all_lines_from_nested_files(spark, tree):
    assert to_sorted_rows(read_lines(spark, tree)) == UNNUMBERED_LINES
    assert to_sorted_rows(read_lines(spark, f"{tree}/top.txt")) == UNNUMBERED_LINES[2:]
    assert to_sorted_rows(read_numbered_lines(spark, tree).drop("modified_at")) == LINES
    assert to_sorted_rows(split_into_lines(read_whole_files(spark, tree))) == LINES
    assert to_sorted_rows(list_files(spark, tree).drop("modified_at")) == [
        (LINES[0][0], 8),
        ("top.txt", 6),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    root = write_files(
        tmp_path,
        {name: [str(line_no) for line_no in range(1, 3001)] for name in ("a", "b")},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = read_numbered_lines(spark, root)
        assert (
            read_lines(spark, root).select(F.spark_partition_id()).distinct().count()
            > 20
        )
        assert (
            lines_df.filter(F.col("line_no") == F.col("line").cast("long")).count()
            == 6000
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_stream_reads_all_lines_across_micro_batches(spark, tree, tmp_path):
    query = runs.append_files(
        stream_lines(spark, tree, max_bytes=1),
        f"{tmp_path}/out",
        f"{tmp_path}/progress",
    )
    runs.finish(query)
    assert query.lastProgress.batchId >= 1
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == UNNUMBERED_LINES


def test_partition_columns_are_derived_from_path(spark):
    paths_df = spark.createDataFrame(
        [("partition_0=2019/m=01/a=b=c/f",), ("f",)], "file_path string"
    )
    assert [row[1:] for row in to_sorted_rows(path_partitions(paths_df))] == [
        (None,) * 4,
        ("2019", "01", "b=c", None),
    ]
    assert to_sorted_rows(raw_zone_partitions(paths_df))[1][1:] == (
        "2019",
        "m=01",
        "a=b=c",
        None,
    )


def test_hourly_partitions_are_zero_padded_and_in_utc(spark):
    timestamps_df = spark.sql(
        "SELECT explode(array(timestamp_micros(-1), timestamp_seconds(1577840400))) AS at"
    )
    assert to_sorted_rows(
        hourly_partitions(timestamps_df, "at").select(*HOUR_PARTITION_COLUMNS)
    ) == [
        ("1969", "12", "31", "23"),
        ("2020", "01", "01", "01"),
    ]
    year = datetime.datetime.now(datetime.timezone.utc).year
    assert hourly_partitions(timestamps_df).first().partition_0 in (
        str(year),
        str(year + 1),
    )


def test_read_parquet_merges_schemas(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/runs")
    spark.range(1).select(F.lit("x").alias("text")).write.mode("append").parquet(
        f"{tmp_path}/runs"
    )
    write_files(tmp_path, {"runs/notes.txt": "not Parquet"})
    merged_df = read_parquet(
        spark, f"{tmp_path}/runs/*.parquet", merge_schema=True
    ).select("id", "text")
    assert to_sorted_rows(merged_df) == [(0, None), (None, "x")]
    assert to_sorted_rows(
        read_parquet(spark, f"{tmp_path}/runs/*.parquet", merged_df.schema)
    ) == to_sorted_rows(merged_df)


def test_bucketed_table_avoids_shuffle_and_leaves_catalog_unchanged(spark):
    databases = to_sorted_rows(spark.sql("SHOW DATABASES"))
    bucketed_df = catalog.materialize_bucketed(
        spark.range(40).selectExpr("id % 4 AS key"), "keys", ["key"], 3
    )
    counts_df = bucketed_df.groupBy("key").count()
    assert to_sorted_rows(spark.sql("SHOW DATABASES")) == databases
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_rows(counts_df) == [(key, 10) for key in range(4)]


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = storage.work_folder(spark, "job")
    second_dir = storage.work_folder(spark, "job")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(
        checkpoint_dir.rstrip("/") + "/job_"
    )
