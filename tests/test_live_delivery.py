"""Tests for stream buffering, forwarding and delivery deadlines, including restarts. Input lines are synthetic."""

import datetime
import os
import time
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.plans import loading
from feedmill.schema import EXPORT_SCHEMA, LANDED_SCHEMA, STREAM_SCHEMA
from feedmill.sinks.endpoint import FolderEndpoint
from feedmill.sources.inbox import InboxReader, stream_inbox
from feedmill.sources.streams import stream_parquet
from feedmill.streaming import runs
from feedmill.streaming.buffering import FlushPolicy
from feedmill.streaming.deadlines import DeadlineMonitor
from feedmill.streaming.forwarding import Forwarder
from feedmill.streaming.open_buffers import BufferedDelivery
from tests.comparing import to_sorted_rows
from tests.files import delete_last_commit, read_visible_files, write_files
from tests.odd_tables import HEADER_LINE, NEW_YEAR, SCHEMAS


def timestamp_at(seconds):
    return NEW_YEAR + datetime.timedelta(seconds=seconds)


def write_inbox_file(inbox, table_name, rows):
    """Atomically write ``rows`` to a new Parquet file in ``inbox`` and return its path."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), schema=pa.schema(SCHEMAS[table_name])),
        inbox / ".writing",
    )
    return (inbox / ".writing").rename(inbox / f"{time.time_ns()}.parquet")


def test_buffers_flush_on_size_or_age_and_recover_after_restart(spark, tmp_path):
    def deliver(*records):
        write_inbox_file(
            tmp_path / "inbox",
            "stream_records",
            [(n, shard, timestamp_at(s), line) for n, shard, s, line in records],
        )
        delivery = BufferedDelivery(
            spark, f"{tmp_path}/raw", f"{tmp_path}/progress", FlushPolicy(10, 300)
        )
        runs.finish(
            delivery.start(
                stream_parquet(spark, f"{tmp_path}/inbox", STREAM_SCHEMA), None
            )
        )
        delete_last_commit(tmp_path / "progress")
        return (
            delivery,
            sorted(read_visible_files(tmp_path / "raw").values()),
            to_sorted_rows(delivery.open_records().select("line")),
        )

    _, files, buffered_rows = deliver(
        (1, "quiet", 0, "q"),
        (3, "busy", 1, "éé"),
        (2, "busy", 1, "abcd"),
        (4, "busy", 2, ""),
    )
    assert (files, buffered_rows) == (["abcd\néé\n".encode()], [("",), ("q",)])
    delivery, files, buffered_rows = deliver(
        (5, "busy", 301, "x"), (6, "busy", 302, "y")
    )
    assert (files, buffered_rows) == (
        [b"\nx\n", "abcd\néé\n".encode(), b"q\n"],
        [("y",)],
    )

    delivery.close()
    assert delivery.open_records().isEmpty()
    assert to_sorted_rows(
        delivery.read().filter("shard = 'busy'").drop("shard", "folder")
    ) == [
        (1, 1, "abcd", "size"),
        (1, 2, "éé", "size"),
        (2, 1, "", "time"),
        (2, 2, "x", "time"),
        (3, 1, "y", "time"),
    ]


def test_idle_timeout_flushes_buffer(spark, tmp_path):
    write_inbox_file(
        tmp_path / "inbox", "stream_records", [(1, "s", NEW_YEAR, "last words")]
    )
    delivery = BufferedDelivery(spark, f"{tmp_path}/raw", f"{tmp_path}/progress")
    query = delivery.start(
        stream_parquet(spark, f"{tmp_path}/inbox", STREAM_SCHEMA),
        "1 second",
        idle_seconds=1,
    )
    try:
        for _ in range(240):
            if list((tmp_path / "raw").glob("2020/*/*/*/*")) or query.awaitTermination(
                1
            ):
                break
    finally:
        query.stop()
    assert list(read_visible_files(tmp_path / "raw").values()) == [b"last words\n"]


def test_retried_lines_are_buffered_per_export_after_their_batch(spark, tmp_path):
    exports_dir = write_files(
        tmp_path / "exports", {"a.csv": list("abcde"), "sub/b.csv": ["z"]}
    )
    rejections_df = spark.createDataFrame(
        [("a.csv", 1, "busy")], "file_name string, line_no long, error_code string"
    )
    output_dirs = (f"{tmp_path}/raw", f"{tmp_path}/ledger")
    settings = {
        "batch_size": 3,
        "rejections": rejections_df,
        "flush_bytes": 4,
        "buffer_per_export": True,
    }
    loading.load_new_exports(spark, exports_dir, *output_dirs, **settings)
    assert to_sorted_rows(
        loading.read_export_lineage(spark, *output_dirs).select(
            "file_name", "flush_no", "position", "line"
        )
    ) == [
        *[("a.csv", n // 2 + 1, n % 2 + 1, line) for n, line in enumerate("bcade")],
        ("sub/b.csv", 1, 1, "z"),
    ]


def test_restart_after_send_reuses_batch_keys_and_stores_receipts_once(spark, tmp_path):
    class CrashingForwarder(Forwarder):
        def send(self, *args):
            super().send(*args)
            raise InterruptedError("stopped")

    def fail_to_connect():
        raise ConnectionError("no route")

    def forward(forwarder_cls, connect, n_partitions):
        stream_df = stream_parquet(
            spark, f"{tmp_path}/inbox", STREAM_SCHEMA
        ).repartition(n_partitions)
        forwarder = forwarder_cls(spark, f"{tmp_path}/job", connect, batch_size=4)
        runs.finish(
            forwarder.start(
                stream_df.withColumn(
                    "refuse_with", F.when(F.col("record_id") < 9, "busy")
                ),
                None,
            )
        )
        return forwarder.receipts()

    endpoint_factory = partial(
        FolderEndpoint, storage.qualify_path(spark, f"{tmp_path}/held")
    )
    write_inbox_file(
        tmp_path / "inbox",
        "stream_records",
        [(n, "s", NEW_YEAR, "same") for n in range(150)],
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        forward(CrashingForwarder, endpoint_factory, 3)
    assert Forwarder(spark, f"{tmp_path}/job", endpoint_factory, 4).receipts().isEmpty()
    forward(Forwarder, endpoint_factory, 5)
    delete_last_commit(tmp_path / "job/progress")
    receipts_df = forward(Forwarder, fail_to_connect, 1)

    accepted_df = spark.read.parquet(f"{tmp_path}/held").filter(
        "is_held AND position < 4"
    )
    assert sorted(to_sorted_rows(accepted_df.select("record_id", "was_refused"))) == [
        (n, n < 9) for n in range(150)
    ]
    acknowledged_df = receipts_df.select("batch_key", F.posexplode("record_ids"))
    assert to_sorted_rows(acknowledged_df) == to_sorted_rows(
        accepted_df.select("batch_key", "position", "record_id")
    )
    with pytest.raises(ValueError, match="change the keys"):
        Forwarder(spark, f"{tmp_path}/job", endpoint_factory, 5)


def test_inbox_reader_resumes_from_single_offset_without_losing_files(tmp_path):
    options = {
        "inbox": f"file:{tmp_path}/inbox",
        "archive": f"file:{tmp_path}/read",
        "max_bytes": "1",
    }
    offset, batches = {"claims": 0}, []
    for i in range(40):
        file = write_inbox_file(
            tmp_path / "inbox", "stream_records", [(i, "s", NEW_YEAR, "")]
        )
        os.utime(file, (0, 0))
        if i % 3 == 0:
            # Simulate a crash after the file is moved but before its claim is committed.
            (tmp_path / f"read/{i:012d}").mkdir(parents=True)
            file.rename(tmp_path / f"read/{i:012d}/{file.name}")
        reader = InboxReader(StructType().add("record_id", "long"), options)
        prev_offset, offset = offset, reader.latestOffset()
        batches += [
            batch.to_pydict()
            for part in reader.partitions(prev_offset, offset)
            for batch in reader.read(part)
        ]
        assert offset == reader.latestOffset() == {"claims": i + 1} and not any(
            (tmp_path / "inbox").iterdir()
        )
    assert batches == [{"record_id": [i]} for i in range(40)]


def test_deadline_monitor_emits_statuses_incrementally_with_bounded_state(
    spark, tmp_path
):
    exports_dir = tmp_path / "exports"
    landed_dir = tmp_path / "landed"
    streams = [
        stream_inbox(spark, str(exports_dir), f"{exports_dir}_read", EXPORT_SCHEMA)
    ]
    streams.append(
        stream_inbox(spark, str(landed_dir), f"{landed_dir}_read", LANDED_SCHEMA)
    )
    monitor = DeadlineMonitor(
        spark, f"{tmp_path}/watch", datetime.timedelta(seconds=60)
    )
    delays = {
        "at once": [0, 5],
        "on the deadline": [60],
        "too late": [61],
        "too early": [-1],
        "never": [],
    }
    query = monitor.start(*streams)
    state_row_counts = []
    expected = []
    try:
        for export_time in range(0, 500, 100):
            lines = [*delays, "at once", "", HEADER_LINE]
            write_inbox_file(
                exports_dir,
                "export_lines",
                [
                    (str(export_time), n, timestamp_at(export_time), line)
                    for n, line in enumerate(lines)
                ],
            )
            write_inbox_file(
                landed_dir,
                "landed_lines",
                [
                    ("f", 1, timestamp_at(export_time + s), line)
                    for line in delays
                    for s in delays[line]
                ],
            )
            query.processAllAvailable()
            state_row_counts.append(
                [
                    p.stateOperators[0].numRowsTotal
                    for p in query.recentProgress
                    if p.stateOperators
                ][-1]
            )
            for n, delay in enumerate([0, 60, None, None, None, 0]):
                landed_at = (
                    None
                    if delay is None
                    else timestamp_at(export_time + delay).replace(tzinfo=None)
                )
                expected.append(
                    (
                        str(export_time),
                        n,
                        "delivered" if landed_at else "overdue",
                        landed_at,
                    )
                )
        assert to_sorted_rows(monitor.verdicts()) == expected[:-6]
        assert 0 < max(state_row_counts) == min(state_row_counts) <= len(delays)

        write_inbox_file(
            exports_dir,
            "export_lines",
            [
                ("stray", 1, timestamp_at(399), "at once"),
                ("untimed", 2, None, "at once"),
            ],
        )
        write_inbox_file(
            landed_dir, "landed_lines", [("stray", 3, timestamp_at(0), "never")]
        )
        monitor.end(query)
    finally:
        query.stop()
    assert to_sorted_rows(monitor.verdicts()) == expected
    expected_late_rows = [
        ("export", "stray", 1),
        ("export", "untimed", 2),
        ("landing", "stray", 3),
    ]
    assert to_sorted_rows(monitor.late_rows().drop("at")) == expected_late_rows
