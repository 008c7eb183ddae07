"""Test reading compressed raw files written by Spark. Some are intentionally truncated or corrupted."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.sources.compression import open_decompressed
from feedmill.sources.text import read_lines, read_whole_files

CODECS = ["gzip", "deflate", "bzip2", "snappy", "lz4"]

# Hadoop splits a line that exceeds its 256 KB buffer into multiple chunks within one block.
LINES = [
    "",
    "é;😀",
    random.Random(0).randbytes(350_000).hex(),
    *(f"{n};short" for n in range(40_000)),
    "x" * 600_000,
]


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("compressed")
    lines_df = spark.createDataFrame(pa.table({"line": LINES})).coalesce(1)
    for codec in CODECS:
        lines_df.write.text(f"{root}/{codec}", compression=codec)
        lines_df.limit(0).write.text(f"{root}/{codec}/nothing", compression=codec)
    return root


def test_lines_round_trip_through_every_codec(spark, zone):
    actual = (
        read_lines(spark, str(zone))
        .select(F.substring_index("file_path", "/", 1), "line")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (codec, line) for codec in CODECS for line in LINES
    )
    contents = Counter(
        row.content for row in read_whole_files(spark, str(zone)).collect()
    )
    assert contents == {"\n".join([*LINES, ""]): len(CODECS), "": len(CODECS)}


@pytest.mark.parametrize("codec", CODECS)
@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: data[:3] + b"\xff" * 40 + data[43:]]
)
def test_truncated_or_corrupt_file_raises(zone, codec, damage):
    (path,) = (zone / codec).glob("part-*")
    with pytest.raises(OSError):
        open_decompressed(pa.BufferReader(damage(path.read_bytes())), path.name).read()


def test_extensionless_file_named_after_codec_is_read_as_plain_text(spark, tmp_path):
    for name in ("gz", "snappy"):
        (tmp_path / name).write_text(f"{name}\n")
    assert sorted(map(tuple, read_lines(spark, str(tmp_path)).collect())) == [
        ("gz", "gz"),
        ("snappy", "snappy"),
    ]
