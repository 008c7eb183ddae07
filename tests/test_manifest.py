"""Tests for distributed file listing and manifest-based scans. Some files are intentionally corrupted."""

import bz2
import gzip
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill import storage
from feedmill.sources import manifest
from feedmill.sources.manifest import Manifest, read_split
from feedmill.sources.text import read_lines, read_whole_files
from tests.comparing import to_sorted_rows
from tests.files import corrupt_file, write_files


@settings(deadline=None, max_examples=300)
@given(st.text("aé\r\n\ufeff", max_size=30), st.integers(1, 12), st.integers(1, 9))
def test_each_line_is_read_once_for_any_split_size(text, split_bytes, read_bytes):
    expected = re.split(r"\r\n|\r|\n", text.removeprefix("\ufeff"))
    data, actual = text.encode(), []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(manifest, "READ_BYTES", read_bytes)
        for start in range(0, len(data), split_bytes):
            for lines in read_split(
                pa.BufferReader(data), start, min(start + split_bytes, len(data))
            ):
                actual += lines.to_pylist()
    assert actual == (expected if expected[-1] else expected[:-1])


def test_reads_hidden_files_but_skips_metadata_and_temp_files(spark, tmp_path):
    data_files = [
        "2020/01/01/00/a",
        "2020/01/01/00/_retry/b",
        "2020/01/01/_late/c",
        ".d/.e",
        "_f",
    ]
    ignored_files = [
        "_SUCCESS",
        "2020/.a.crc",
        "_temporary/0/a",
        "_landing_0123456789ab/a",
        "2020/b._COPYING_",
    ]
    root = write_files(tmp_path, {name: [name] for name in data_files + ignored_files})
    (tmp_path / "g.gz").write_bytes(gzip.compress(b"g.gz\n"))
    (tmp_path / "h.bz2").write_bytes(bz2.compress(b"h.bz2"))
    assert to_sorted_rows(read_lines(spark, root)) == sorted(
        (name, name) for name in [*data_files, "g.gz", "h.bz2"]
    )
    write_files(tmp_path, {"empty.gz": ""})
    contents = {name: f"{name}\n" for name in [*data_files, "g.gz"]} | {
        "h.bz2": "h.bz2",
        "empty.gz": "",
    }
    assert to_sorted_rows(read_whole_files(spark, root)) == sorted(contents.items())


def test_walk_supports_multiple_passes_and_subdirectory_filters(
    spark, tmp_path, monkeypatch
):
    names = sorted(
        f"{a}/{b}/{c}/f" for a in range(3) for b in range(4) for c in range(2)
    )
    root = write_files(tmp_path, dict.fromkeys(names, "x"))
    monkeypatch.setattr(manifest, "FOLDERS_PER_TASK", 3)
    file_manifest = Manifest.walk(spark, root)
    assert to_sorted_rows(file_manifest.files.select("file_path", "folder")) == [
        (name, name[:-2]) for name in names
    ]
    assert (file_manifest.n_files, file_manifest.n_bytes) == (24, 24)
    assert Manifest.walk(spark, root, within=["1/2", "2/0/1", "absent"]).n_files == 3

    monkeypatch.setattr(manifest, "BYTES_PER_STEP", 24)
    batches = [
        to_sorted_rows(batch.files.select("file_path"))
        for batch, _ in file_manifest.steps(storage.ScratchSpace())
    ]
    assert len(batches) == 2 and sorted(sum(batches, [])) == [(name,) for name in names]


def test_scan_opens_only_selected_files_and_omits_file_names_from_plan(spark, tmp_path):
    root = write_files(
        tmp_path, {"open/wanted.txt": ["a"], "finished/old.gz": "unused"}
    )
    corrupt_file(tmp_path / "finished/old.gz")
    file_manifest = Manifest.walk(spark, root)
    lines_df = Manifest.of(
        file_manifest.root,
        file_manifest.files.filter("n_bytes = 2"),
        storage.ScratchSpace(),
    ).lines()
    assert to_sorted_rows(lines_df) == [("a",)]
    assert "wanted" not in lines_df._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    ("change", "error"),
    [
        (Path.unlink, "No such file"),
        (lambda path: path.write_text("grown\n"), "was listed with 2"),
    ],
)
def test_scan_fails_if_file_is_deleted_or_resized_after_listing(
    spark, tmp_path, change, error
):
    lines_df = read_lines(spark, write_files(tmp_path, {"a.txt": ["a"]}))
    change(tmp_path / "a.txt")
    with pytest.raises(Exception, match=error):
        lines_df.count()
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/absent")
