"""Tests for Parquet output: partitioning, file counts, backfills and overwrite protection."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedmill.plans import layout, versions
from feedmill.plans.curation import load_crawled_records
from feedmill.schema import CURATED_SCHEMA, DAY_PARTITION_COLUMNS
from feedmill.session import empty_dataframe
from feedmill.sinks.files import write_parquet
from feedmill.sources.parquet import load_signals
from tests.comparing import to_sorted_rows
from tests.files import read_visible_files


def test_existing_target_requires_append_or_overwrite_mode(spark, tmp_path, odd_dir):
    records_df = load_signals(spark, odd_dir).filter("partition_2 = '31'")
    target = f"{tmp_path}/days"
    layout.write_by_day(records_df, target)
    with pytest.raises(AnalysisException, match="already exists"):
        layout.write_by_day(records_df, target)
    layout.write_by_day(records_df, target, "append")
    assert layout.read_curated(spark, target).count() == 2 * records_df.count()
    layout.write_by_day(records_df, target, "overwrite", rows_per_file=10)
    assert layout.read_curated(spark, target).count() == records_df.count()
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(target).rglob("*.parquet"))
        == 10
    )


def test_overwrite_rejects_target_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_parquet(spark.range(1), str(path), "overwrite")
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_writes_one_file_per_partition(spark, tmp_path, sample_dir):
    layout.write_by_day(
        load_signals(spark, sample_dir).repartition(16), str(tmp_path / "days")
    )
    files = list((tmp_path / "days").rglob("*.parquet"))
    assert len(files) == len({path.parent for path in files})


def test_num_files_sets_output_file_count(spark, tmp_path):
    write_parquet(spark.range(100), f"{tmp_path}/flat", num_files=3)
    assert len(read_visible_files(tmp_path / "flat")) == 3


def test_backfill_overwrites_only_affected_partitions(spark, tmp_path, odd_dir):
    target = f"{tmp_path}/days"
    rejects_path = f"{tmp_path}/rejects"
    batch_df = load_crawled_records(spark, odd_dir)
    layout.write_by_day(load_signals(spark, odd_dir), target)
    unaffected_files = {
        path: data
        for path, data in read_visible_files(target).items()
        if "partition_2=20/" in path
    }
    results = []
    for _ in range(2):
        layout.backfill_days(batch_df, target, rejects_path)
        results.append(to_sorted_rows(layout.read_curated(spark, target)))
    assert results[0] == results[1]
    assert (
        unaffected_files
        and unaffected_files.items() < read_visible_files(target).items()
    )
    undated_rows = [
        row for row in batch_df.select(*DAY_PARTITION_COLUMNS).collect() if not all(row)
    ]
    assert undated_rows and spark.read.parquet(rejects_path).count() == len(
        undated_rows
    )


def test_partition_schemas_match_column_report(spark, tmp_path, sample_dir):
    records_df = load_crawled_records(spark, sample_dir)
    report_df = layout.write_days_without_empty_columns(
        records_df, str(tmp_path / "days")
    )
    columns_by_day = (
        report_df.filter("stored")
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(F.collect_set("column_name"))
        .collect()
    )
    assert len({frozenset(columns) for *_, columns in columns_by_day}) > 1
    for *day, columns in columns_by_day:
        partition_dirs = [
            f"{key}={value or '__HIVE_DEFAULT_PARTITION__'}"
            for key, value in zip(DAY_PARTITION_COLUMNS, day)
        ]
        (path,) = tmp_path.joinpath("days", *partition_dirs).glob("*.parquet")
        assert set(pq.read_schema(path).names) == {*columns, "partition_3"}
    assert (
        layout.read_curated(spark, str(tmp_path / "days")).count() == records_df.count()
    )


def test_merge_is_idempotent_and_rejects_missing_keys(spark, tmp_path, odd_dir):
    table = versions.open_records_table(spark, f"{tmp_path}/table")
    batch_df = load_crawled_records(spark, odd_dir)
    results = []
    for _ in range(2):
        versions.merge_records(batch_df, "crawled", table, f"{tmp_path}/rejects")
        results.append(to_sorted_rows(table.read()))
    assert results[0] == results[1]
    n_missing_keys = batch_df.filter("row_key IS NULL OR row_key = ''").count()
    assert (
        n_missing_keys
        and spark.read.parquet(f"{tmp_path}/rejects").count() == n_missing_keys
    )


def test_null_and_empty_partition_values_preserve_all_rows(spark, tmp_path):
    # Null and empty partition values are distinct day keys, but Spark writes both to the default partition.
    df = spark.createDataFrame(
        [(1, None, None), (None, "text", "")],
        "id long, title string, partition_2 string",
    )
    records_df = empty_dataframe(spark, CURATED_SCHEMA).unionByName(
        df, allowMissingColumns=True
    )
    layout.write_days_without_empty_columns(records_df, f"{tmp_path}/days")
    written_df = layout.read_curated(spark, f"{tmp_path}/days")
    assert to_sorted_rows(written_df.select("id", "title")) == [
        (1, None),
        (None, "text"),
    ]
