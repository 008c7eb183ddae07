"""Test streaming ingestion from a growing directory tree of text files.

All input lines are synthetic, and some files are intentionally corrupted.
"""

import gzip
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest

from feedmill import cli, storage
from feedmill.sources.follower import TreeFollower
from feedmill.sources.text import read_lines
from feedmill.streaming import runs
from tests.comparing import to_sorted_rows
from tests.files import delete_last_commit, corrupt_file, write_files


def run_follower(spark, base_dir: Path, max_bytes=None) -> list[tuple]:
    follower = TreeFollower(
        spark, f"{base_dir}/tree", f"{base_dir}/follower", max_bytes
    )
    follower.feed(
        runs.append_files(
            follower.lines(),
            f"{base_dir}/out",
            f"{base_dir}/progress",
            runs.IMMEDIATE_TRIGGER,
        )
    )
    return to_sorted_rows(spark.read.parquet(f"{base_dir}/out"))


def test_reads_hidden_late_and_compressed_files_once_with_constant_size_offsets(
    spark, tmp_path
):
    source_dir = tmp_path / "tree"
    write_files(
        source_dir,
        {f"2020/{n}/a": [f"{n}"] for n in range(6)}
        | {"_retry/.b": "x\r\n\r\ny", "empty": ""},
    )
    initial_rows = to_sorted_rows(read_lines(spark, str(source_dir)))
    assert (
        run_follower(spark, tmp_path, max_bytes=10) == initial_rows
        and len(initial_rows) == 9
    )

    corrupt_file(source_dir / "_retry/.b")
    write_files(source_dir, {"2020/0/late": ["late"], "empty": ["filled"]})
    os.utime(source_dir / "2020/0/late", (0, 0))
    (source_dir / "c.gz").write_bytes(gzip.compress(b"packed"))
    new_rows = [("2020/0/late", "late"), ("c.gz", "packed"), ("empty", "filled")]
    assert run_follower(spark, tmp_path) == sorted(initial_rows + new_rows)

    offset_files = sorted((tmp_path / "progress/offsets").glob("[0-9]*"))
    assert len(offset_files) > 3 and offset_files[-1].read_text().splitlines()[
        -1
    ].startswith('{"claims":')
    assert len({path.stat().st_size for path in offset_files}) == 1


def test_delivers_exactly_once_when_interrupted_before_claim_publish_or_batch_commit(
    spark, tmp_path, monkeypatch
):
    original_append = storage.Journal.append

    def interrupt_claims_append(journal, *args):
        if journal.folder.endswith("/claims"):
            raise InterruptedError
        original_append(journal, *args)

    write_files(tmp_path / "tree", {"a": ["one"]})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage.Journal, "append", interrupt_claims_append)
        run_follower(spark, tmp_path)
    assert run_follower(spark, tmp_path) == [("a", "one")]
    delete_last_commit(tmp_path / "progress")
    write_files(tmp_path / "tree", {"b": ["two"]})
    assert run_follower(spark, tmp_path) == [("a", "one"), ("b", "two")]
    with pytest.raises(ValueError, match="another tree"):
        TreeFollower(spark, f"{tmp_path}/other", f"{tmp_path}/follower")


def test_running_query_picks_up_new_files(spark, tmp_path):
    follower = TreeFollower(
        spark, write_files(tmp_path / "tree", {"a": ["one"]}), f"{tmp_path}/follower"
    )
    received = {"one": Event(), "two": Event()}

    def mark_received(batch_df, _):
        for row in batch_df.collect():
            received[row.line].set()

    query = runs.for_each_batch(
        follower.lines(), mark_received, f"{tmp_path}/progress", runs.IMMEDIATE_TRIGGER
    )
    with ThreadPoolExecutor(1) as pool:
        feed_future = pool.submit(follower.feed, query, 0.2)
        try:
            assert received["one"].wait(60)
            write_files(tmp_path, {"b": ["two"]})
            (tmp_path / "b").rename(tmp_path / "tree/b")
            assert received["two"].wait(60)
        finally:
            query.stop()
        feed_future.result(60)


def test_deliver_files_command_ingests_directory_into_raw_zone(spark, tmp_path):
    source_dir = write_files(tmp_path / "tree", {"_late/a": ["one", "two"]})
    args = cli.build_parser().parse_args(
        ["deliver-files", source_dir, f"{tmp_path}/raw", f"{tmp_path}/progress"]
    )
    args.handler(spark, args)
    assert to_sorted_rows(read_lines(spark, f"{tmp_path}/raw").select("line")) == [
        ("one",),
        ("two",),
    ]
