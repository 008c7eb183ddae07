"""File-based tests for the batch stages. The lines are synthetic, and some are intentionally malformed."""

import dataclasses
import gzip
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from feedmill import cli, storage
from feedmill.plans import curation, loading, publishing
from feedmill.plans.end_to_end import PipelineConfig, run_pipeline
from feedmill.schema import HOUR_PARTITION_COLUMNS
from feedmill.sources import catalog
from feedmill.sources.parquet import load_table
from tests.comparing import to_sorted_rows
from tests.files import corrupt_file, read_visible_files, write_files
from tests.odd_tables import HEADER_LINE, NEW_YEAR, record_line, write_tables

A_X = record_line("a", "x")
A_Y = record_line("a", "y")
B_NONE = record_line("b", None)
RAW_ZONE_FILES = {
    "2019/12/31/23/one.txt": [HEADER_LINE, A_X, "", '"open', A_X],
    "2020/01/01/00/two.txt": [A_Y, HEADER_LINE, "too;few"],
    "2020/01/shallow.txt": [B_NONE],
}


@pytest.fixture
def zone(tmp_path):
    return write_files(tmp_path / "raw", RAW_ZONE_FILES)


@pytest.fixture
def database(spark, tmp_path):
    return catalog.create_work_database(spark, str(tmp_path))


def write_exports(root: Path, files: dict) -> str:
    write_files(root, files)
    for name in files:
        os.utime(root / name, (NEW_YEAR.timestamp(), NEW_YEAR.timestamp()))
    return str(root)


def collect_signal_orgs(records_df):
    return to_sorted_rows(records_df.select("signal", "orgs_bvid"))


def test_exported_lines_are_partitioned_by_upload_hour(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path / "exports", {"a.csv": "first\r\n\r\nfirst\r\nno terminator"}
    )
    loading.load_lines(
        loading.read_exports(spark, exports_dir), f"{tmp_path}/raw", batch_size=3
    )
    raw_df = loading.read_raw_zone(spark, f"{tmp_path}/raw").select(
        *HOUR_PARTITION_COLUMNS, "line"
    )
    assert to_sorted_rows(raw_df) == [
        ("2020", "01", "01", "00", line)
        for line in ["", "first", "first", "no terminator"]
    ]


def test_failed_put_batch_writes_no_output(spark, tmp_path):
    class FailingEndpoint:
        def put_batch(self, records):
            if "last" in records["line"].to_pylist():
                raise ConnectionError("no route")
            return [None] * len(records)

    exports_df = loading.read_exports(
        spark, write_exports(tmp_path / "exports", {"a.csv": ["first", "last"]})
    )
    with pytest.raises(Exception, match="no route"):
        loading.load_lines(exports_df, f"{tmp_path}/raw", FailingEndpoint, batch_size=1)
    assert read_visible_files(tmp_path / "raw") == {}


def test_task_retry_resends_lines_but_writes_them_once(spark, tmp_path):
    sent_log_path = tmp_path / "offered"

    class FailOnceEndpoint:
        def put_batch(self, records):
            with sent_log_path.open("a") as log:
                log.writelines(f"{line}\n" for line in records["line"].to_pylist())
            if (
                TaskContext.get().attemptNumber() == 0
                and "last" in records["line"].to_pylist()
            ):
                raise ConnectionError("lost")
            return [None] * len(records)

    exports_dir = write_exports(tmp_path / "exports", {"a.csv": ["first", "last"]})
    loading.load_new_exports(
        spark,
        exports_dir,
        f"{tmp_path}/raw",
        f"{tmp_path}/ledger",
        FailOnceEndpoint,
        batch_size=1,
    )
    assert sent_log_path.read_text().split() == ["first", "last"] * 2
    assert list(read_visible_files(tmp_path / "raw").values()) == [b"first\nlast\n"]


def test_resume_load_sends_only_missing_lines(spark, tmp_path, zone):
    files = {"a.csv": [A_X, "new"], "b.csv": [A_X, "", A_X, ""]}
    exports_df = loading.read_exports(spark, write_exports(tmp_path / "exports", files))
    before = read_visible_files(zone)
    assert to_sorted_rows(loading.resume_load(exports_df, zone)) == [
        ("a.csv", 2, "new"),
        ("b.csv", 3, A_X),
        ("b.csv", 4, ""),
    ]
    after = read_visible_files(zone)
    assert before.items() < after.items()
    assert loading.resume_load(exports_df, zone).isEmpty()
    assert read_visible_files(zone) == after


def test_ledger_prevents_duplicate_export_loads(spark, tmp_path, monkeypatch):
    exports_dir = tmp_path / "exports"
    raw_dir = f"{tmp_path}/raw"

    def load_and_count():
        n_files = loading.load_new_exports(
            spark, str(exports_dir), raw_dir, f"{tmp_path}/ledger"
        )
        return n_files, Counter(
            b"".join(read_visible_files(raw_dir).values()).decode().split()
        )

    write_files(tmp_path / "raw", {"2019/by_hand.txt": ["a"]})
    write_exports(exports_dir, {"one.csv": ["a", "b"]})
    assert load_and_count() == (1, {"a": 1, "b": 1})
    assert load_and_count() == (0, {"a": 1, "b": 1})

    # A new file is sent in full, regardless of duplicate lines or its modification time.
    write_files(exports_dir, {"two.csv": ["a", "c"]})
    os.utime(exports_dir / "two.csv", (0, 0))
    assert load_and_count() == (1, {"a": 2, "b": 1, "c": 1})
    write_exports(exports_dir, {"one.csv": ["a", "b", "grown"]})
    assert load_and_count() == (1, {"a": 2, "b": 1, "c": 1, "grown": 1})

    write_exports(exports_dir, {"one.csv": ["rewritten", "b", "grown", "e"]})
    assert load_and_count() == (
        1,
        {"a": 2, "b": 2, "c": 1, "grown": 2, "rewritten": 1, "e": 1},
    )


@pytest.mark.parametrize("block_size", [1000, 50_000, 10**9])
def test_find_unsent_lines_matches_reference_implementation(spark, odd_dir, block_size):
    exports_df, landed_df = (
        load_table(spark, odd_dir, name) for name in ("export_lines", "landed_lines")
    )
    remaining_counts = Counter(row.line for row in landed_df.collect())
    expected = []
    for row in sorted(exports_df.collect()):
        remaining_counts[row.line] -= 1
        if remaining_counts[row.line] < 0:
            expected.append((row.file_name, row.line_no))
    unsent_df = loading.find_unsent_lines(exports_df, landed_df, block_size).select(
        "file_name", "line_no"
    )
    assert sorted(map(tuple, unsent_df.collect())) == expected


def test_curate_table_drops_empty_columns_and_overwrites_output(
    spark, tmp_path, sample_dir, database
):
    load_table(spark, sample_dir, "crawled_rows").write.saveAsTable(
        catalog.quote_table_name(database, "rows")
    )
    curated_dir = f"{tmp_path}/curated"
    results = [
        to_sorted_rows(
            curation.curate_table(spark, "job", database, "rows", curated_dir)
        )
        for _ in range(2)
    ]
    assert results[0] == results[1]
    assert "corp_ctapproved_exists" not in spark.read.parquet(curated_dir).columns
    with pytest.raises(catalog.MissingTableError):
        curation.curate_table(spark, "job", database, "absent", curated_dir)


def test_mixed_type_columns_are_written_as_structs(spark, tmp_path, sample_dir):
    curation.curate_with_choice_types(
        load_table(spark, sample_dir, "crawled_rows"), f"{tmp_path}/choices"
    )
    types = dict(spark.read.parquet(f"{tmp_path}/choices").dtypes)
    assert (types["id"], types["similarity_score"]) == (
        "struct<long:bigint,string:string>",
        "double",
    )


def test_curate_files_quarantines_malformed_lines(spark, tmp_path, zone):
    curated_dir = f"{tmp_path}/curated"
    rejects_dir = f"{tmp_path}/rejects"
    for _ in range(2):
        records_df = curation.curate_files(spark, zone, curated_dir, rejects_dir)
        assert to_sorted_rows(
            records_df.select("signal", "orgs_bvid", "partition_1", "partition_3")
        ) == [
            ("a", "x", "12", "23"),
            ("a", "x", "12", "23"),
            ("a", "y", "01", "00"),
            ("b", None, "01", None),
        ]
        assert to_sorted_rows(
            spark.read.parquet(rejects_dir).select("file_path", "line")
        ) == [
            ("2019/12/31/23/one.txt", '"open'),
            ("2020/01/01/00/two.txt", "too;few"),
        ]
    with pytest.raises(ValueError, match="within"):
        curation.curate_files(spark, zone, str(tmp_path), rejects_dir)


def test_columns_required_for_counts_are_written_even_if_empty(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"f.txt": ["1" + ";" * 12]})
    curation.curate_files(spark, raw_dir, f"{tmp_path}/curated", f"{tmp_path}/rejects")
    assert spark.read.parquet(f"{tmp_path}/curated").columns == [
        "id",
        "orgs_bvid",
        "signal",
    ]


def test_pipeline_is_idempotent_and_loads_new_exports(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path / "exports", {"a.csv": f"{HEADER_LINE}\n{A_X}\nbad\n{B_NONE}"}
    )
    put_errors_df = spark.createDataFrame(
        [("a.csv", 2, "busy")], "file_name string, line_no long, error_code string"
    )
    put_errors_df.write.parquet(f"{tmp_path}/refusals")
    config = PipelineConfig(
        exports_dir,
        f"{tmp_path}/data",
        storage.unique_name("chain"),
        refusals=f"{tmp_path}/refusals",
    )
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 1), ("b", 0)]
    curated_files = read_visible_files(config.curated)
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 1), ("b", 0)]
    assert read_visible_files(config.curated) == curated_files
    write_exports(tmp_path / "exports", {"b.csv": [A_Y]})
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 2), ("b", 0)]
    assert collect_signal_orgs(spark.read.parquet(config.curated)) == [
        ("a", "x"),
        ("a", "y"),
        ("b", None),
    ]
    assert spark.read.parquet(config.rejects).count() == 1
    assert catalog.read_table(spark, config.database, config.lines_table).count() == 5


def test_pipeline_reads_only_changed_days(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path / "exports", {"old.csv": [A_X, "n/a" + B_NONE[1:]]}
    )
    config = PipelineConfig(
        exports_dir, f"{tmp_path}/data", storage.unique_name("chain")
    )
    run_pipeline(spark, config)
    curated_files = read_visible_files(config.curated)

    # Corrupt the processed day without changing the file listing, so rereading it would change the counts.
    (raw_file,) = Path(config.raw_zone).rglob("part-*")
    corrupt_file(raw_file)

    write_files(Path(config.raw_zone), {"2020/01/02/00/delivered.txt": [A_Y]})
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 2), ("b", 0)]
    assert curated_files.items() < read_visible_files(config.curated).items()

    # Tables are created in a new database, with types inferred from all days, even though no data changed.
    new_db_config = dataclasses.replace(config, database=storage.unique_name("chain"))
    assert to_sorted_rows(run_pipeline(spark, new_db_config)) == [("a", 2), ("b", 0)]
    assert catalog.read_table(spark, new_db_config.database, config.table).dtypes[
        :2
    ] == [
        ("col0", "string"),
        ("col1", "double"),
    ]


def test_pipeline_removes_stale_output_and_skips_writes_when_unchanged(spark, tmp_path):
    config = PipelineConfig(None, str(tmp_path), storage.unique_name("chain"))
    raw_dir = Path(write_files(Path(config.raw_zone), RAW_ZONE_FILES))
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 2), ("b", 0)]
    run_pipeline(spark, config)
    assert publishing.open_counts_table(spark, config.counts).version == 1

    write_files(
        raw_dir,
        {"2019/12/31/23/one.txt": [HEADER_LINE], "2020/01/01/00/two.txt": [A_Y]},
    )
    (raw_dir / "2020/01/shallow.txt").unlink()
    assert to_sorted_rows(run_pipeline(spark, config)) == [("a", 1)]
    assert collect_signal_orgs(spark.read.parquet(config.curated)) == [("a", "y")]
    assert spark.read.parquet(config.rejects).isEmpty()


def test_cli_runs_batch_stages_end_to_end(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    exports_dir = write_exports(tmp_path / "exports", {"a.csv": [A_X, A_Y]})
    raw_dir = f"{tmp_path}/raw"
    curated_dir = f"{tmp_path}/curated"
    database = storage.unique_name("cli")
    cli.main(
        [
            "load",
            exports_dir,
            raw_dir,
            f"{tmp_path}/ledger",
            "--endpoint",
            "feedmill.sinks.endpoint:StandInEndpoint",
        ]
    )
    cli.main(["crawl", raw_dir, database, "raw"])
    cli.main(["curate-table", database, "raw", curated_dir])
    cli.main(["publish", curated_dir, f"{tmp_path}/counts"])
    assert "|a     |2         |" in capsys.readouterr().out


def test_cli_runs_streams_and_reports(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    base_dir = write_tables(
        tmp_path, stream_records=[(1, "s", NEW_YEAR, A_X), (2, "s", NEW_YEAR, A_Y)]
    )
    input_path = f"{base_dir}/stream_records.parquet"
    raw_dir = f"{base_dir}/raw"
    curated_dir = f"{base_dir}/curated"
    cli.main(["deliver", input_path, raw_dir, f"{base_dir}/delivered", "--drain"])
    cli.main(
        [
            "curate-new",
            raw_dir,
            curated_dir,
            f"{base_dir}/rejects",
            f"{base_dir}/taken",
            "1",
        ]
    )
    cli.main(
        [
            "publish",
            curated_dir,
            f"{base_dir}/counts",
            "--store",
            "feedmill.sinks.endpoint:StandInEndpoint",
        ]
    )
    cli.main(["count-live", input_path, f"{base_dir}/live", "--drain"])
    assert capsys.readouterr().out.count("|a     |2         |") == 2
    cli.main(
        [
            "report",
            "feedmill.streaming.delivery:stream_drop_replays",
            base_dir,
            "--out",
            f"{base_dir}/lines",
        ]
    )
    assert spark.read.parquet(f"{base_dir}/lines").count() == 2


def test_cli_runs_streaming_delivery_and_crawls_targets(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    base_dir = write_tables(
        tmp_path,
        stream_records=[(1, "s", NEW_YEAR, "1|a"), (2, "s", NEW_YEAR, "2.5|b")],
    )
    input_path = f"{base_dir}/stream_records.parquet"
    raw_dir = f"{base_dir}/raw"
    cli.main(["forward", input_path, f"{base_dir}/forwarded", "--drain"])
    assert "|0       |2        |[]    |" in capsys.readouterr().out
    cli.main(
        [
            "deliver-buffered",
            input_path,
            raw_dir,
            f"{base_dir}/delivered",
            "--drain",
            "--close",
        ]
    )
    cli.main(
        [
            "crawl-targets",
            storage.unique_name("cli"),
            '[{}, {"header": [], "dialect": {"sep": "|"}}]',
            f"r={raw_dir}",
        ]
    )
    assert (
        "|r     |0       |2         |2     |1     |1       |0       |double       |"
        in capsys.readouterr().out
    )
