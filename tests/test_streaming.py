"""Streaming results match batch results when input arrives incrementally and queries restart after a failed commit."""

import datetime
import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.sql import (
    classify_lines_sql,
    hour_partitions_sql,
    records,
    signal_counts_sql,
)
from feedmill.plans.end_to_end import PipelineConfig, run_streaming_pipeline
from feedmill.plans.loading import load_lines, read_raw_zone
from feedmill.plans.publishing import open_counts_table
from feedmill.schema import CURATED_SCHEMA, HOUR_PARTITION_COLUMNS, STREAM_SCHEMA
from feedmill.sources.parquet import load_table
from feedmill.sources.streams import stream_parquet
from feedmill.sources.text import stream_lines
from feedmill.streaming import bursts, delivery, live_counts, runs, sql
from feedmill.streaming.buffering import FlushPolicy, flush_buffers
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.files import delete_last_commit, read_visible_files, write_files
from tests.odd_tables import NEW_YEAR, record_line, write_tables

MALFORMED_SQL = f"SELECT record_id, line FROM {classify_lines_sql('stream_records')} WHERE kind = 'malformed'"


@pytest.fixture
def restarts(spark, odd_dir, tmp_path):
    """Return a generator function that yields one stream per run. Each run receives another third of the
    rows and simulates the previous run failing between writing its batch and committing it.
    """

    def generate_streams(table="stream_records", schema=STREAM_SCHEMA):
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                input_dir / f"{part}.parquet",
            )
            for commits_dir in tmp_path.rglob("commits"):
                delete_last_commit(commits_dir.parent)
            yield stream_parquet(spark, str(input_dir), schema)

    return generate_streams


def test_delivery_writes_each_line_exactly_once(spark, odd_dir, tmp_path, restarts):
    for stream in restarts():
        runs.finish(
            delivery.deliver(
                stream,
                f"{tmp_path}/raw",
                f"{tmp_path}/progress",
                None,
                flush_bytes=1024,
            )
        )
    expected = run_sql(
        f"SELECT {hour_partitions_sql('arrived_at')}, line FROM stream_records", odd_dir
    )
    assert_same_rows(
        read_raw_zone(spark, f"{tmp_path}/raw").select(*HOUR_PARTITION_COLUMNS, "line"),
        expected,
    )
    assert (
        max(map(size_before_last_line, read_visible_files(tmp_path / "raw").values()))
        < 1024
    )


def size_before_last_line(text):
    return text.rfind(b"\n", 0, -1) + 1


def test_streaming_pipeline_respects_flush_size_with_long_lines_across_restart(
    spark, tmp_path
):
    config = PipelineConfig(
        None, f"{tmp_path}/data", storage.unique_name("chain"), flush_interval=None
    )
    for signal in "ab":
        lines = [
            record_line(signal, f"org{n}").replace("title", "é" * 100_000)
            for n in range(12)
        ]
        input_dir = write_files(tmp_path / "inbox", {f"{signal}.txt": lines})
        runs.finish(run_streaming_pipeline(stream_lines(spark, input_dir), config))
        delete_last_commit(config.stream_progress)
    assert to_sorted_rows(open_counts_table(spark, config.counts).read()) == [
        ("a", 12),
        ("b", 12),
    ]
    file_contents = read_visible_files(config.raw_zone).values()
    assert sum(text.count(b"\n") for text in file_contents) == 24
    assert 800_000 < max(map(size_before_last_line, file_contents)) < config.flush_bytes


def test_delivery_triggers_on_interval_and_defaults_to_processing_time_partitions(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "inbox", {"a.txt": ["one"]})
    query = delivery.deliver(
        stream_lines(spark, input_dir),
        f"{tmp_path}/raw",
        f"{tmp_path}/progress",
        "1 second",
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path / "staged", {"b.txt": ["two"]})
        (tmp_path / "staged" / "b.txt").rename(tmp_path / "inbox" / "b.txt")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    raw_df = read_raw_zone(spark, f"{tmp_path}/raw").filter(
        F.col("partition_0") > "2020"
    )
    assert to_sorted_rows(raw_df.select("line")) == [("one",), ("two",)]


def test_batch_and_stream_share_raw_zone_unless_sink_log_would_hide_files(
    spark, tmp_path
):
    stream = stream_lines(spark, write_files(tmp_path / "inbox", {"a.txt": ["one"]}))
    raw_dir = f"{tmp_path}/raw"
    exports_df = spark.createDataFrame(
        [(NEW_YEAR, "two")], "uploaded_at timestamp, line string"
    )
    load_lines(exports_df, raw_dir)
    runs.finish(delivery.deliver(stream, raw_dir, f"{tmp_path}/progress", None))
    assert to_sorted_rows(read_raw_zone(spark, raw_dir).select("line")) == [
        ("one",),
        ("two",),
    ]

    with pytest.raises(FileExistsError, match="hide"):
        runs.append_files(stream, raw_dir, f"{tmp_path}/refused")
    runs.finish(runs.append_files(stream, f"{tmp_path}/logged", f"{tmp_path}/appended"))
    with pytest.raises(ValueError, match="hide"):
        load_lines(exports_df, f"{tmp_path}/logged")


def test_stream_curation(spark, odd_dir, tmp_path, restarts):
    for stream in restarts():
        runs.finish(
            *delivery.curate_stream(
                stream, f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/progress"
            )
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), run_sql(sql.CURATED_STREAM, odd_dir)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("record_id", "line"),
        run_sql(MALFORMED_SQL, odd_dir),
    )


def assert_each_line_once(deduplicated_df, data_dir):
    rows = set(
        to_sorted_rows(
            run_sql(
                "SELECT line, record_id, arrived_at FROM stream_records WHERE line <> ''",
                data_dir,
            )
        )
    )
    assert set(to_sorted_rows(deduplicated_df)) <= rows
    assert Counter(line for line, *_ in to_sorted_rows(deduplicated_df)) == Counter(
        {line for line, *_ in rows}
    )


def test_deduplication_state_persists_across_restarts(
    spark, odd_dir, tmp_path, restarts
):
    for stream in restarts():
        runs.finish(
            delivery.deduplicate_stream(
                stream, f"{tmp_path}/out", f"{tmp_path}/progress"
            )
        )
    assert_each_line_once(spark.read.parquet(f"{tmp_path}/out"), odd_dir)


def test_replayed_lines_are_deduplicated(spark, data_dir):
    assert_each_line_once(delivery.stream_drop_replays(spark, data_dir), data_dir)


def test_live_counts_never_decrease(spark, odd_dir, tmp_path, restarts):
    snapshots = [
        live_counts.await_and_read(live_counts.count_signals(stream, f"{tmp_path}/job"))
        for stream in restarts()
    ]
    for previous, current in itertools.pairwise(
        dict(to_sorted_rows(snapshot)) for snapshot in snapshots
    ):
        assert all(current[signal] >= count for signal, count in previous.items())
    assert_same_rows(
        snapshots[-1], run_sql(signal_counts_sql(records("stream_records")), odd_dir)
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/job/rejects").select(
        "record_id", "line"
    )
    assert_same_rows(rejects_df, run_sql(MALFORMED_SQL, odd_dir))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (live_counts.count_signals_hourly, sql.HOURLY_COUNTS),
        (live_counts.track_sightings, sql.FIRST_SIGHTINGS),
        (live_counts.monitor_shards, sql.SHARD_HEALTH),
    ],
    ids=["hourly", "sightings", "shards"],
)
def test_live_tables_match_reference_sql(odd_dir, tmp_path, restarts, job, expected):
    snapshots = [
        live_counts.await_and_read(job(stream, f"{tmp_path}/job"))
        for stream in restarts()
    ]
    assert_same_rows(snapshots[-1], run_sql(expected, odd_dir))


def test_late_and_undated_records_are_quarantined(spark, tmp_path):
    day = datetime.timedelta(days=1)
    rows = [
        (1, "s", NEW_YEAR + day, record_line("a", "on the limit")),
        (
            2,
            "s",
            NEW_YEAR + day + datetime.timedelta(microseconds=1),
            record_line("a", "late"),
        ),
        (3, "s", NEW_YEAR, record_line("a", "undated", happened="yesterday")),
        (4, "s", NEW_YEAR - day, record_line("a", "early")),
    ]
    stream = delivery.read_delivery_stream(
        spark, write_tables(tmp_path, stream_records=rows)
    )
    hourly_counts_df = live_counts.await_and_read(
        live_counts.count_signals_hourly(stream, f"{tmp_path}/job")
    )
    assert to_sorted_rows(hourly_counts_df.select("n_records", "orgs_count")) == [
        (2, 2)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/set_aside").select(
        "record_id", "reason"
    )
    assert to_sorted_rows(quarantined_df) == [(2, "late"), (3, "no_event_time")]


def test_later_rows_extend_and_merge_bursts(odd_dir, tmp_path, restarts):
    streams = restarts("curated_signals", CURATED_SCHEMA)
    snapshots = [
        live_counts.await_and_read(bursts.track_bursts(stream, f"{tmp_path}/job"))
        for stream in streams
    ]
    burst_keys = [
        set(to_sorted_rows(snapshot.select("orgs_bvid", "started_at")))
        for snapshot in snapshots
    ]
    assert burst_keys[0] - burst_keys[-1], "no stored burst was replaced"
    final_df = (
        snapshots[-1]
        .withColumn("n_signals", F.size("signals").cast("long"))
        .drop("signals")
    )
    assert_same_rows(final_df, run_sql(sql.ORG_BURSTS, odd_dir))


def test_query_failure_stops_other_queries(spark, tmp_path):
    stream = stream_lines(spark, write_files(tmp_path / "inbox", {"a.txt": ["one"]}))
    long_running_query = runs.append_files(
        stream, f"{tmp_path}/a", f"{tmp_path}/progress/a", "1 second"
    )
    failing_stream = stream.select(
        F.raise_error(F.col("line")).cast("string").alias("line")
    )
    with pytest.raises(Exception, match="one"):
        runs.finish(
            long_running_query,
            runs.append_files(
                failing_stream, f"{tmp_path}/b", f"{tmp_path}/progress/b"
            ),
        )
    assert not long_running_query.isActive


def walk(rows, policy):
    """Compute the expected buffers by applying the flush policy one record at a time."""
    buffers = []
    for record_id, shard, arrived_at, line in sorted(
        rows, key=lambda row: (row[1], row[2], row[0])
    ):
        last = buffers[-1] if buffers and buffers[-1][0] == shard else None
        if (
            not last
            or last[5] >= policy.max_bytes
            or (arrived_at - last[2]).total_seconds() >= policy.max_seconds
        ):
            buffers.append(
                [shard, last[1] + 1 if last else 1, arrived_at, record_id, 0, 0]
            )
        buffers[-1][4] += 1
        buffers[-1][5] += len(line.encode()) + 1
    return sorted(
        (*buffer, "size" if buffer[5] >= policy.max_bytes else "time")
        for buffer in buffers
    )


@pytest.mark.parametrize("block_size", [3, 40, 10_000])
@pytest.mark.parametrize(
    "rule",
    [
        FlushPolicy(1, 300),
        FlushPolicy(400, 300),
        FlushPolicy(5000, 86_400),
        FlushPolicy(10**9, 10**9),
    ],
)
def test_flush_buffers_matches_reference_for_any_block_size(
    spark, odd_dir, rule, block_size
):
    records_df = load_table(spark, odd_dir, "stream_records")
    assert sorted(to_sorted_rows(flush_buffers(records_df, rule, block_size))) == walk(
        to_sorted_rows(records_df), rule
    )
