"""Tests for dropping expired day partitions and updating the signal counts."""

import datetime

import pytest

from feedmill.operators.counting import signal_counts
from feedmill.plans import publishing
from feedmill.plans.retention import expire_days
from feedmill.schema import DAY_PARTITION_COLUMNS
from feedmill.sources import catalog
from tests.comparing import to_sorted_rows
from tests.files import read_visible_files

CUTOFF = datetime.date(2019, 12, 1)
ROWS = [
    ("fallen", "a", "2019", "11", "30"),
    ("gone", "a", "2019", "11", "30"),
    ("fallen", "b", "2019", "12", "01"),
    ("undated", "c", None, None, None),
]


@pytest.mark.parametrize("is_managed", [True, False])
def test_drops_only_expired_partitions(spark, tmp_path, is_managed):
    database_dir = tmp_path / "store"
    database = catalog.create_work_database(spark, str(tmp_path / "store"))
    df = spark.createDataFrame(ROWS, ["signal", "orgs_bvid", *DAY_PARTITION_COLUMNS])
    options = {} if is_managed else {"path": str(database_dir / "rows")}
    df.write.partitionBy(*DAY_PARTITION_COLUMNS).saveAsTable(
        catalog.quote_table_name(database, "days"), "parquet", **options
    )
    counts_table = publishing.open_counts_table(spark, str(tmp_path / "counts"))
    counts_table.upsert(signal_counts(df))
    original_files = read_visible_files(database_dir)
    retained_files = {
        path: content
        for path, content in original_files.items()
        if "partition_1=11" not in path
    }
    assert len(retained_files) < len(original_files)

    for _ in range(2):
        assert sorted(
            to_sorted_rows(expire_days(spark, database, "days", CUTOFF, counts_table))
        ) == [("fallen", 1), ("undated", 1)]
        assert read_visible_files(database_dir) == (
            retained_files if is_managed else original_files
        )
        assert counts_table.version == 2
