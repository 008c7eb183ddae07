"""Test the end-to-end pipeline after config changes, interruptions and new files.

All input lines are synthetic, and some are intentionally malformed.
"""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from feedmill import storage
from feedmill.feed import Classifier, Curation
from feedmill.plans import curation
from feedmill.plans.end_to_end import PipelineConfig, run_pipeline
from feedmill.plans.publishing import open_counts_table
from feedmill.plans.running_counts import RunningCounts
from feedmill.schema import HOUR_PARTITION_COLUMNS
from tests.comparing import to_sorted_rows
from tests.files import corrupt_file, read_visible_files, write_files

CLASSIFIER = Classifier(("id", "kind", "org"))
RAW_ZONE_FILES = {
    "2020/01/01/00/a": ["id;kind;org", "1;a;x", "", "torn", "n/a;b;x"],
    "2020/01/02/00/b": ["2;a;y"],
}


def mapping(signal_column="col1", org_column="col2"):
    fields = [
        ("col0", "id", "long"),
        (signal_column, "signal", "string"),
        (org_column, "orgs_bvid", "string"),
    ]
    return [
        (source, dtype, target, dtype)
        for source, target, dtype in fields
        + [(c, c, "string") for c in HOUR_PARTITION_COLUMNS]
    ]


@pytest.fixture
def config(tmp_path):
    config = PipelineConfig(
        None, str(tmp_path), storage.unique_name("chain"), classifier=CLASSIFIER
    )
    write_files(Path(config.raw_zone), RAW_ZONE_FILES)
    return replace(config, curation=Curation(mapping()))


def test_config_changes_are_applied_and_failed_run_preserves_output(spark, config):
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 2), ("b", 1)]
    line_counts = storage.Journal(spark, f"{config.curated}/_runs").last()["lines"]
    assert line_counts == {
        "n_lines": 6,
        "n_records": 3,
        "n_rejected": 1,
        "n_headers": 1,
        "n_blank": 1,
    }

    files_before = read_visible_files(config.curated), read_visible_files(
        config.rejects
    )
    with pytest.raises(Exception, match="not a long: n/a"):
        run_pipeline(
            spark, replace(config, curation=Curation(mapping("col2", "col1"), "error"))
        )
    assert (
        read_visible_files(config.curated),
        read_visible_files(config.rejects),
    ) == files_before
    assert to_sorted_rows(open_counts_table(spark, config.counts).read()) == [
        ("a", 2),
        ("b", 1),
    ]

    new_config = replace(
        config,
        classifier=replace(CLASSIFIER, header_mode="absent"),
        curation=Curation(mapping("col2")),
    )
    assert to_sorted_rows(run_pipeline(spark, new_config)) == [
        ("org", 1),
        ("x", 1),
        ("y", 1),
    ]
    assert (
        spark.read.parquet(config.curated).count() == 4
        and spark.read.parquet(config.rejects).count() == 1
    )


def test_incremental_run_skips_processed_files_and_other_days_and_retries_idempotently(
    spark, config, monkeypatch
):
    config, raw_zone = replace(config, append_new_files=True), Path(config.raw_zone)
    run_pipeline(spark, config)
    for path in [
        raw_zone / "2020/01/01/00/a",
        *Path(config.curated).glob("*/*/partition_2=01/*.parquet"),
    ]:
        corrupt_file(path)

    def interrupt(*_, **__):
        raise InterruptedError

    write_files(raw_zone, {"2020/01/02/00/c": ["3;a;z"]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningCounts, "update", interrupt)
        run_pipeline(spark, config)
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 3), ("b", 1)]

    for name in "bc":
        corrupt_file(raw_zone / "2020/01/02/00" / name)
    files_before = read_visible_files(config.curated)
    write_files(raw_zone, {"2020/01/02/01/d": ["4;a;x", "5;c;x"]})
    assert to_sorted_rows(run_pipeline(spark, config, within=["2020/01/02/01"])) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]
    assert files_before.items() < read_visible_files(config.curated).items()
    day_df = spark.read.parquet(
        f"{config.curated}/partition_0=2020/partition_1=01/partition_2=02"
    )
    assert to_sorted_rows(day_df.select("id", "run_no")) == [
        (2, 2),
        (3, 2),
        (4, 3),
        (5, 3),
    ]


def test_count_from_excludes_old_days_without_reading_them_and_is_reversible(
    spark, config, monkeypatch
):
    config, raw_zone = replace(config, append_new_files=True), Path(config.raw_zone)
    write_files(raw_zone, {"undated/e": ["6;u;x"]})
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 2), ("b", 1), ("u", 1)]

    curated_files = read_visible_files(config.curated)
    cutoff_config = replace(config, count_from=date(2020, 1, 2))
    for name in curated_files:
        corrupt_file(Path(config.curated, name))
    assert to_sorted_rows(run_pipeline(spark, cutoff_config)) == [("a", 1), ("u", 1)]
    assert read_visible_files(config.curated).keys() == curated_files.keys()
    for name, content in curated_files.items():
        Path(config.curated, name).write_bytes(content)

    write_files(
        raw_zone, {"2020/01/01/05/late": ["7;c;x"], "2020/01/02/05/new": ["8;a;z"]}
    )
    assert to_sorted_rows(run_pipeline(spark, cutoff_config)) == [("a", 2), ("u", 1)]
    assert to_sorted_rows(run_pipeline(spark, config)) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
        ("u", 1),
    ]

    def update_then_interrupt(*args, original_update=RunningCounts.update, **kwargs):
        original_update(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningCounts, "update", update_then_interrupt)
        run_pipeline(spark, replace(config, count_from=date(2020, 1, 3)))
    assert to_sorted_rows(run_pipeline(spark, config)) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
        ("u", 1),
    ]


def test_run_fails_on_line_count_mismatch(spark, config, monkeypatch):
    monkeypatch.setattr(
        Classifier, "rejects", lambda self, lines: lines.filter("line = 'never'")
    )
    folders = (
        config.raw_zone,
        config.curated,
        config.rejects,
        f"{config.root}/progress",
    )
    with pytest.raises(curation.LineCountMismatchError):
        curation.curate_new_files(spark, *folders, 1, CLASSIFIER, config.curation)
    assert read_visible_files(config.curated) == {}


def test_curation_does_not_materialise_lines_and_keeps_columns_with_leading_nulls(
    spark, tmp_path, monkeypatch
):
    materialised_columns = []
    write_and_read = storage._write_and_read
    monkeypatch.setattr(
        storage,
        "_write_and_read",
        lambda df, path: materialised_columns.append(df.columns)
        or write_and_read(df, path),
    )
    raw_zone = write_files(tmp_path / "raw", {"a": [";a;x"] * 1500 + ["7;a;x"]})
    curation.curate_files(
        spark,
        raw_zone,
        f"{tmp_path}/out",
        f"{tmp_path}/bad",
        CLASSIFIER,
        Curation(mapping()),
    )
    curated_df = spark.read.parquet(f"{tmp_path}/out")
    assert (
        curated_df.columns == ["id", "signal", "orgs_bvid"]
        and curated_df.count() == 1501
    )
    assert materialised_columns == [["folder", "file_path", "n_bytes", "modified_at"]]
