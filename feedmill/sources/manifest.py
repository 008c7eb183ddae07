"""Distributed file listing and manifest-driven text scans.

Spark's readers hold file listings in driver memory, need an explicit driver-side path list to read a
subset, and skip names starting with '_' or '.'. None of that works for an incremental job over a
hundred million small files. Here tasks list the directories, a job selects files by joining and
filtering the resulting DataFrame, and tasks read only the selected files.
"""

import itertools
import math
import sys
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.session import expected_cores, max_task_bytes, observe_metrics
from feedmill.sources.compression import SUFFIXES, open_decompressed
from feedmill.task_files import list_entries, resolve_filesystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After listing this many directories, a task defers the remaining ones to the next pass.
FOLDERS_PER_TASK = 512
ENTRIES_PER_BATCH = 10_000

MIN_TASK_BYTES = 1 << 20
SPLITS_PER_TASK = 4
# Estimated cost of opening a file, as the number of bytes a core could parse in the same time.
OPEN_COST_BYTES = 16 << 10
READ_BYTES = 4 << 20
OVERREAD_BYTES = 64 << 10

# Maximum number of bytes that an incremental job processes and commits in one batch.
BYTES_PER_STEP = 1 << 40

_LF, _CR = b"\n\r"
_LISTING_SCHEMA = "folder string, file_path string, n_bytes long, modified_at timestamp"
_LISTING_ARROW_TYPES = {
    "folder": pa.string(),
    "file_path": pa.string(),
    "n_bytes": pa.int64(),
    "modified_at": pa.timestamp("us", "UTC"),
}


class Manifest:
    """A listing of ``files`` under ``root``, with ``folder``, ``file_path``, ``n_bytes`` and ``modified_at`` columns.

    Paths are relative, with '' for the root directory. ``n_files`` and ``n_bytes`` determine scan parallelism.
    Identical listings have the same ``checksum``, so a run with no new data can exit before any join.
    """

    def __init__(
        self,
        root: str,
        files: DataFrame,
        n_files: int,
        n_bytes: int,
        checksum: int | None = None,
    ) -> None:
        self.root = root
        self.files = files
        self.n_files = n_files
        self.n_bytes = n_bytes
        self.checksum = checksum
        spark = files.sparkSession
        scan_cost = n_bytes + n_files * OPEN_COST_BYTES
        self._task_bytes = min(
            max(scan_cost // expected_cores(spark) + 1, MIN_TASK_BYTES),
            max_task_bytes(spark),
        )
        self._n_tasks = scan_cost // self._task_bytes + 1

    @classmethod
    def walk(
        cls,
        spark: SparkSession,
        root: str,
        scratch: storage.ScratchSpace | None = None,
        within: Sequence[str] | None = None,
    ) -> "Manifest":
        """Recursively list ``root``, which may be a file or a directory, including empty and hidden files.

        ``within`` restricts the listing to the given directories, which must not overlap. Each pass is
        a Spark stage that continues from the directories deferred by the previous pass.
        """
        scratch = scratch or storage.ScratchSpace()
        location = storage.qualify_path(spark, root)
        if not storage.exists(spark, root):
            raise FileNotFoundError(location)
        if storage.is_file(spark, root):
            location, _, name = location.rpartition("/")
            within = [name]
        start_paths = F.lit([""] if within is None else list(within)).cast(
            "array<string>"
        )
        pending_df = spark.range(1, numPartitions=1).select(
            F.explode(start_paths).alias("folder")
        )
        file_dfs, totals = [], dict.fromkeys(_build_size_aggregates(), 0)
        while True:
            listing_df = pending_df.mapInArrow(
                partial(_list_directories, root=location, n_folders=FOLDERS_PER_TASK),
                _LISTING_SCHEMA,
            )
            listing_df, observation = observe_metrics(
                listing_df, n_rows=F.count("*"), **_build_size_aggregates()
            )
            listing_df = scratch.store(listing_df, "manifest")
            file_dfs.append(listing_df.dropna(subset="file_path"))
            metrics = observation.get
            totals = {name: total + metrics[name] for name, total in totals.items()}
            if not (n_pending := metrics["n_rows"] - metrics["n_files"]):
                return cls(location, reduce(DataFrame.union, file_dfs), **totals)
            n_tasks = max(
                min(n_pending, expected_cores(spark)),
                math.ceil(n_pending / FOLDERS_PER_TASK),
            )
            pending_df = (
                listing_df.filter(F.col("file_path").isNull())
                .select("folder")
                .repartition(n_tasks, "folder")
            )

    @classmethod
    def of(
        cls, root: str, files: DataFrame, scratch: storage.ScratchSpace
    ) -> "Manifest":
        """Materialize a manifest of ``files`` selected from a listing of ``root``. Extra columns are allowed."""
        files, observation = observe_metrics(files, **_build_size_aggregates())
        return cls(root, scratch.store(files, "manifest"), **observation.get)

    def steps(
        self, scratch: storage.ScratchSpace, max_bytes: int | None = None
    ) -> Iterator[tuple["Manifest", bool]]:
        """Yield the files as ``(batch, is_last)`` pairs. Committing each batch limits the work lost on failure."""
        n_batches = min(
            math.ceil((self.n_bytes + self.n_files) / (max_bytes or BYTES_PER_STEP)),
            self.n_files,
        )
        hash_bucket = F.pmod(F.xxhash64("file_path"), F.lit(n_batches))
        for batch_idx in range(n_batches):
            batch = (
                self
                if n_batches == 1
                else self.of(
                    self.root, self.files.filter(hash_bucket == batch_idx), scratch
                )
            )
            yield batch, batch_idx == n_batches - 1

    def lines(self, *columns: str, facts: DataFrame | None = None) -> DataFrame:
        """Scan only the files in this manifest, returning the requested ``columns`` followed by each ``line``.

        Large files are read in splits; ``start`` identifies the split and ``line_no`` is the 1-based line
        number within it. ``facts`` supplies extra columns, joined on ``file_path`` and, if present, ``start``.

        LF, CRLF and CR all terminate a line, the last line needs no terminator, and a leading BOM is
        stripped. The job fails if a file is unreadable or its size has changed since it was listed.
        """
        if facts is None:
            splits = self.splits
        else:
            join_keys = [key for key in ("file_path", "start") if key in facts.columns]
            splits = self._dealt(self._splits().join(facts, join_keys, "left"))
        full_schema = (
            StructType(list(splits.schema)).add("line_no", "long").add("line", "string")
        )
        schema = StructType([full_schema[name] for name in (*columns, "line")])
        return splits.mapInArrow(
            partial(scan_splits, root=self.root, columns=schema.names), schema
        )

    def contents(self) -> DataFrame:
        """Return the ``file_path`` and full ``content`` of each file. Each file must fit in a single row."""
        files = self._dealt(
            self.files.withColumns({"start": F.lit(0), "end": F.col("n_bytes")})
        )
        return files.mapInArrow(
            partial(_read_file_contents, root=self.root),
            "file_path string, content string",
        )

    def _splits(self) -> DataFrame:
        is_compressed = F.col("file_path").rlike(rf"\.({'|'.join(SUFFIXES)})\z")
        split_size = F.when(is_compressed, F.col("n_bytes")).otherwise(
            self._task_bytes // SPLITS_PER_TASK
        )
        start_offsets = F.explode(
            F.sequence(F.lit(0), F.col("n_bytes") - 1, split_size)
        )
        splits = self.files.filter(F.col("n_bytes") > 0).withColumn(
            "start", start_offsets
        )
        return splits.withColumn("end", F.least(F.col("start") + split_size, "n_bytes"))

    @cached_property
    def splits(self) -> DataFrame:
        """The file splits, as byte ranges from ``start`` to ``end``, with one partition per scan task."""
        return self._dealt(self._splits())

    def _dealt(self, splits: DataFrame) -> DataFrame:
        """Repartition splits into contiguous path ranges of similar size, so each task writes to few partitions."""
        n_blocks = self.n_files // (100 * ENTRIES_PER_BATCH) + 1
        split_cost = (
            F.col("end")
            - F.col("start")
            + F.when(F.col("start") == 0, OPEN_COST_BYTES).otherwise(0)
        )
        preceding_cost = (
            F.sum(split_cost).over(
                Window.partitionBy("block").orderBy("file_path", "start")
            )
            - split_cost
        )
        task_id = F.floor(
            F.col("block") * (self._n_tasks / n_blocks)
            + preceding_cost / self._task_bytes
        )
        blocks_df = splits.coalesce(n_blocks).withColumn(
            "block", F.spark_partition_id()
        )
        partitioned_df = blocks_df.withColumn(
            "task", task_id.cast("int")
        ).repartitionById(self._n_tasks, "task")
        return storage.checkpoint_partitions(partitioned_df.drop("block", "task"))


def _build_size_aggregates() -> dict[str, Column]:
    aggregates = {
        "n_files": "count(file_path)",
        "n_bytes": "sum(n_bytes)",
        "checksum": "bit_xor(nvl2(file_path, xxhash64(file_path, n_bytes, modified_at), 0))",
    }
    return {name: F.expr(f"coalesce({expr}, 0)") for name, expr in aggregates.items()}


def _list_directories(
    batches: Iterator[pa.RecordBatch], root: str, n_folders: int
) -> Iterator[pa.RecordBatch]:
    """List up to ``n_folders`` directories breadth-first. Unvisited ones are returned with a null ``file_path``."""
    filesystem, base_path = resolve_filesystem(root)

    def iter_entries() -> Iterator[tuple]:
        queue = deque(path for batch in batches for path in batch["folder"].to_pylist())
        for _ in itertools.takewhile(lambda _: queue, range(n_folders)):
            info = filesystem.get_file_info(
                f"{base_path}/{queue.popleft()}".rstrip("/")
            )
            for entry in (
                [info] if info.is_file else list_entries(filesystem, info.path)
            ):
                path = entry.path.removeprefix(f"{base_path}/")
                if entry.type == fs.FileType.Directory:
                    queue.append(path)
                elif entry.is_file:
                    yield path.rpartition("/")[
                        0
                    ], path, entry.size, entry.mtime_ns // 1000
        yield from ((folder, None, None, None) for folder in queue)

    for rows in itertools.batched(iter_entries(), ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=pa.schema(_LISTING_ARROW_TYPES))


def _split_lines(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the lines of ``text`` and their start offsets. ``text`` must end with a line terminator."""
    data = np.frombuffer(text, np.uint8)
    is_text = (data != _LF) & (data != _CR)
    breaks = np.flatnonzero(~is_text)
    is_lf_after_cr = (data[breaks] == _LF) & (data[breaks - 1] == _CR) & (breaks > 0)
    ends = breaks[~is_lf_after_cr]
    starts = np.append(0, breaks[:-1][~is_lf_after_cr[1:]] + 1)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    return (
        pa.StringArray.from_buffers(
            len(ends), pa.py_buffer(offsets), pa.py_buffer(data[is_text])
        ),
        starts,
    )


def read_split(stream: pa.NativeFile, start: int, end: float) -> Iterator[pa.Array]:
    """Yield the lines that begin in the byte range ``[start, end)``, a few megabytes at a time.

    After the first split, reading begins one byte early, so the first line read belongs to an earlier split.
    """
    position, remainder = max(start - 1, 0), b""
    if position:
        stream.seek(position)
    while position < end:
        chunk = stream.read(
            max(min(end - position + OVERREAD_BYTES, READ_BYTES), len(remainder))
        )
        text = remainder + chunk
        bom_len = len(BOM_UTF8) if not position and text.startswith(BOM_UTF8) else 0
        if not chunk and text[bom_len:]:
            text += b"\n"
        # Defer a trailing CR to the next read, since it may be the first half of a CRLF.
        last_line_end = max(text.rfind(b"\n"), text.rfind(b"\r", 0, -1)) + 1
        if last_line_end:
            lines, starts = _split_lines(text[bom_len:last_line_end])
            starts[1:] += bom_len
            yield lines[slice(*np.searchsorted(position + starts, [start, end]))]
        if not chunk:
            return
        position = position + last_line_end
        remainder = text[last_line_end:]


@contextmanager
def _open_file(
    filesystem: fs.FileSystem, path: str, n_bytes: int
) -> Iterator[pa.NativeFile]:
    """Open and decompress a file, checking that its size is still ``n_bytes``. Compressed streams are not seekable."""
    with filesystem.open_input_file(path) as file:
        if file.size() != n_bytes:
            raise OSError(
                f"{path} has {file.size()} bytes, but was listed with {n_bytes}"
            )
        yield open_decompressed(file, path)


def _read_file_split(
    filesystem: fs.FileSystem, path: str, split: dict
) -> Iterator[pa.Array]:
    with _open_file(filesystem, path, split["n_bytes"]) as stream:
        yield from read_split(
            stream, split["start"], split["end"] if stream.seekable() else math.inf
        )


def _read_file_contents(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for files in batches:
        start_row, contents, n_bytes = 0, [], 0
        for end_row, file in enumerate(
            files.select(["file_path", "n_bytes"]).to_pylist(), 1
        ):
            with _open_file(
                filesystem, f"{base_path}/{file['file_path']}", file["n_bytes"]
            ) as stream:
                contents.append(stream.read().decode(errors="replace"))
            if (n_bytes := n_bytes + len(contents[-1])) >= READ_BYTES or end_row == len(
                files
            ):
                yield pa.record_batch(
                    {
                        "file_path": files["file_path"][start_row:end_row],
                        "content": contents,
                    }
                )
                start_row, contents, n_bytes = end_row, [], 0


def scan_splits(
    batches: Iterator[pa.RecordBatch], root: str, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read :attr:`Manifest.splits` under ``root`` in a task, yielding line batches with the requested ``columns``."""
    filesystem, base_path = resolve_filesystem(root)

    def build_batch(
        splits: pa.RecordBatch, chunks: list[tuple[int, int, pa.Array]]
    ) -> pa.RecordBatch:
        indices = np.concatenate(
            [np.full(len(lines), split_idx) for split_idx, _, lines in chunks]
        )
        arrays = {
            "line_no": np.concatenate(
                [
                    np.arange(len(lines)) + first_line_no
                    for _, first_line_no, lines in chunks
                ]
            ),
            "line": pa.concat_arrays([lines for _, _, lines in chunks]),
        }
        return pa.record_batch(
            {
                name: arrays[name] if name in arrays else splits[name].take(indices)
                for name in columns
            }
        )

    for splits in batches:
        chunks, n_bytes = [], 0
        for split_idx, split in enumerate(
            splits.select(["file_path", "n_bytes", "start", "end"]).to_pylist()
        ):
            line_no = 1
            for lines in _read_file_split(
                filesystem, f"{base_path}/{split['file_path']}", split
            ):
                chunks.append((split_idx, line_no, lines))
                line_no = line_no + len(lines)
                n_bytes = n_bytes + lines.nbytes
                if n_bytes >= READ_BYTES:
                    yield build_batch(splits, chunks)
                    chunks, n_bytes = [], 0
        if chunks:
            yield build_batch(splits, chunks)
