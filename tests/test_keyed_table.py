"""Tests for keyed table upserts and publishing signal counts."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedmill.plans.publishing import open_counts_table, publish_counts, write_if_valid
from feedmill.schema import COUNTS_SCHEMA
from feedmill.sinks.keyed import (
    DELETED,
    KeyedTable,
    KeyViolationError,
    TableMismatchError,
)
from tests.comparing import to_sorted_rows


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), COUNTS_SCHEMA)


def make_signal_orgs_df(spark, *rows):
    return spark.createDataFrame(list(rows), "signal string, orgs_bvid string")


@pytest.fixture
def table(spark, tmp_path):
    counts_table = open_counts_table(spark, f"{tmp_path}/counts")
    assert to_sorted_rows(counts_table.read()) == []
    counts_table.upsert(counts(spark, ("a", 1), ("b", 2)))
    return counts_table


def test_upsert_replaces_by_key_and_is_idempotent(spark, table):
    snapshot_df = table.read()
    for _ in range(2):
        open_counts_table(spark, table.path).upsert(counts(spark, ("a", 0), (" ", 3)))
        assert to_sorted_rows(table.read()) == [(" ", 3), ("a", 0), ("b", 2)]
    assert to_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("rows", [[(None, 1)], [("", 1)], [("c", 1), ("c", 1)]])
def test_invalid_keys_leave_table_unchanged(spark, table, rows):
    updates_df = counts(spark, ("a", 9), *rows)
    with pytest.raises(KeyViolationError):
        table.upsert(updates_df)
    assert write_if_valid(updates_df, table).count() == 1
    assert (table.version, to_sorted_rows(table.read())) == (1, [("a", 1), ("b", 2)])


def test_valid_rows_are_written(spark, table):
    assert write_if_valid(counts(spark, ("a", 9)), table).isEmpty()
    assert to_sorted_rows(table.read()) == [("a", 9), ("b", 2)]


def test_schema_or_key_mismatch_raises(spark, table):
    with pytest.raises(TableMismatchError):
        open_counts_table(spark, table.path, ["signal", "orgs_count"])
    with pytest.raises(TableMismatchError):
        KeyedTable(spark, table.path, "signal string, orgs_count int", ["signal"])
    with pytest.raises(TableMismatchError):
        table.upsert(make_signal_orgs_df(spark, ("a", "x")))


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.upsert(
            counts(spark, ("a", 5)).withColumn(
                "orgs_count", F.raise_error("lost").cast("long")
            )
        )
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_random_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["signal"], max_changes=3)
    expected = {}
    rng = random.Random(0)
    for step in range(9):
        rows = [(key, step, rng.random() < 0.3) for key in rng.sample("abcdefgh", 4)]
        table.upsert(
            spark.createDataFrame(rows, f"{COUNTS_SCHEMA}, {DELETED} boolean"),
            check=False,
        )
        expected.update(
            {key: None if deleted else value for key, value, deleted in rows}
        )
        assert to_sorted_rows(table.read()) == sorted(
            item for item in expected.items() if item[1] is not None
        )
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 4


def test_publish_counts_reads_glob_and_is_idempotent(spark, tmp_path):
    make_signal_orgs_df(
        spark, ("a", "x"), ("a", ""), ("b", None), ("", "x")
    ).write.parquet(f"{tmp_path}/curated")
    (tmp_path / "curated" / "notes.txt").write_text("not Parquet")
    for _ in range(2):
        published_df = publish_counts(
            spark, f"{tmp_path}/curated/*.parquet", f"{tmp_path}/counts"
        )
        assert to_sorted_rows(published_df) == [("a", 2), ("b", 0)]
