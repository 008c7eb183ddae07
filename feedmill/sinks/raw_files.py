"""Write raw text files into hourly directories from Spark tasks, staged for the landing step.

Spark's text writer cannot control file names or roll files by size, and its committer renames every
file on the driver. Here each task attempt writes to its own directory, and only the directories of
successful attempts are passed to the landing step.
"""

import itertools
import math
import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.times import hour_partition_columns
from feedmill.sources.manifest import Manifest
from feedmill.sources.text import add_line_numbers
from feedmill.task_files import resolve_filesystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLUSH_FILE_PATTERN = r"/flush-([0-9a-f]{32})-([0-9]+)-[^/]*\z"


def hour_folder(timestamp: Column) -> Column:
    """Return the yyyy/MM/dd/HH partition path for the UTC hour of ``timestamp``."""
    return F.concat_ws("/", *hour_partition_columns(timestamp).values())


def _pieces(
    batches: Iterator[pa.RecordBatch], file_bytes: float
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    """Yield text chunks in order, each keyed by the stem and sequence number of its output file."""
    current_stem, file_no, file_size = None, 0, 0
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        stems = pc.run_end_encode(batch["stem"])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        start = 0
        for stem, run_end in zip(stems.values.to_pylist(), stems.run_ends.to_pylist()):
            while start < run_end:
                if stem != current_stem or file_size >= file_bytes:
                    current_stem = stem
                    file_no = file_no + 1
                    file_size = 0
                stop = min(
                    run_end,
                    np.searchsorted(offsets, offsets[start] + file_bytes - file_size),
                )
                yield (stem, file_no), texts.buffers()[2][
                    offsets[start] : offsets[stop]
                ]
                file_size = file_size + offsets[stop] - offsets[start]
                start = stop


def _write_attempt(
    batches: Iterator[pa.RecordBatch], location: str, file_bytes: float
) -> Iterator[pa.RecordBatch]:
    (filesystem, base_path), attempt_id, file_no = (
        resolve_filesystem(location),
        uuid.uuid4().hex,
        0,
    )
    for (stem, file_no), chunks in itertools.groupby(
        _pieces(batches, file_bytes), key=lambda chunk: chunk[0]
    ):
        path = f"{base_path}/{attempt_id}/{stem.lstrip('/')}-{attempt_id}-{file_no}.txt"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, compression=None) as file:
            for _, text in chunks:
                # Readers strip one leading BOM, so write an extra one if the first line starts with a BOM.
                if not file.tell() and text[:3].to_pybytes() == BOM_UTF8:
                    file.write(BOM_UTF8)
                file.write(text)
    if file_no:
        yield pa.record_batch({"attempt": [attempt_id]})


def _write(lines: DataFrame, stem: Column, path: str, file_bytes: float) -> list[str]:
    text_df = lines.select(
        stem.alias("stem"), F.concat_ws("", "line", F.lit("\n")).alias("text")
    )
    write_fn = partial(
        _write_attempt,
        location=storage.qualify_path(lines.sparkSession, path),
        file_bytes=file_bytes,
    )
    return [
        row.attempt for row in text_df.mapInArrow(write_fn, "attempt string").collect()
    ]


def write_raw_files(
    lines: DataFrame, ts_col: str, path: str, flush_bytes: int | None = None
) -> list[str]:
    """Write each ``line`` to the directory for the UTC hour of ``ts_col``, without a shuffle.

    Tasks roll a file once it reaches ``flush_bytes``, so it exceeds the limit by at most its last line.
    """
    df = lines.select(
        hour_folder(F.col(ts_col)), F.monotonically_increasing_id(), "line"
    ).toDF("hour", "no", "line")
    stem = F.concat("hour", F.lit("/part"))
    return _write(
        df.sortWithinPartitions("hour", "no"), stem, path, flush_bytes or math.inf
    )


def write_flushes(records: DataFrame, path: str) -> list[str]:
    """Write one file per ``shard`` and ``flush_no``, named after both, to the hourly directory for ``opened_at``.

    Lines are sorted by ``arrived_at`` and ``record_id``. A shard's files are distributed across all tasks.
    """
    flush_keys = ["shard", "flush_no"]
    sorted_df = records.repartition(*flush_keys).sortWithinPartitions(
        *flush_keys, "arrived_at", "record_id"
    )
    file_prefix = F.concat_ws("-", F.lit("/flush"), F.md5("shard"), "flush_no")
    return _write(
        sorted_df,
        F.concat(hour_folder(F.col("opened_at")), file_prefix),
        path,
        math.inf,
    )


def read_flushes(spark: SparkSession, raw_zone: str, shards_df: DataFrame) -> DataFrame:
    """Read the lines written by :func:`write_flushes`, with their lineage, for the distinct shards in ``shards_df``.

    Each ``line`` has its ``shard``, ``flush_no`` and 1-based ``position``, plus its file's ``folder`` and ``n_bytes``.
    """
    manifest = Manifest.walk(spark, raw_zone)
    columns = ["shard", "flush_no", "folder", "n_bytes"]
    shard_hash, flush_no = (
        F.regexp_extract("file_path", _FLUSH_FILE_PATTERN, group) for group in (1, 2)
    )
    flushes_df = manifest.files.withColumn("flush_no", flush_no.try_cast("long")).join(
        shards_df, shard_hash == F.md5("shard")
    )
    lines, _ = add_line_numbers(
        Manifest.of(manifest.root, flushes_df, storage.ScratchSpace()), *columns
    )
    return lines.select(
        "shard",
        "flush_no",
        F.col("line_no").alias("position"),
        "line",
        "folder",
        "n_bytes",
    )
