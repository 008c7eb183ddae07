"""Helpers for the shared work directory and for file operations that the DataFrame API lacks.

Paths are resolved through the Hadoop FileSystem API, so they can point to HDFS, an object store or
a mounted disk. Only ``ScratchSpace`` deletes data, and only tables it wrote itself; other work
directories are left to the shared directory's retention policy.
"""

import bisect
import itertools
import json
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from feedmill.session import default_settings

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for both directories and databases."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A new path inside ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmill-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{unique_name(prefix)}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared work directory and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so the result is broadcast only if it is below the session's threshold.
    """
    return _write_and_read(df, work_folder(df.sparkSession, prefix))


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning. Meant for small DataFrames that assign work to tasks."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Tracks a job's temporary directories so it can delete intermediate tables as soon as it is done with them."""

    def __init__(self) -> None:
        self._made: list[tuple[SparkSession, str, DataFrame | None]] = []

    def store(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialize ``df`` in a new directory that ``free`` can delete."""
        path = work_folder(df.sparkSession, prefix)
        stored_df = _write_and_read(df, path)
        self._made.append((df.sparkSession, path, stored_df))
        return stored_df

    def folder(self, spark: SparkSession, parent: str, prefix: str) -> str:
        """Return a unique temporary output path under ``parent``, and therefore on the same file system."""
        path = f"{qualify_path(spark, parent)}/{unique_name(prefix)}"
        self._made.append((spark, path, None))
        return path

    def free(self, *tables: DataFrame | None) -> None:
        """Delete the files backing ``tables``. DataFrames not returned by ``store`` are ignored."""
        for spark, path, stored_df in self._made:
            if any(stored_df is table for table in tables):
                fs, hadoop_path = _resolve_hadoop_path(spark, path)
                fs.delete(hadoop_path, True)

    def free_all(self) -> None:
        self.free(*(stored_df for _, _, stored_df in self._made))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a directory's direct children, a file's own name, or nothing if ``path`` does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme, resolved against the current working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to the directory at ``path``.

    If ``path`` is a file, return the depth of its parent directory.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth() - fs.isFile(hadoop_path)


def check_paths_disjoint(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any path equals or contains another, so a write cannot overwrite an input."""
    folders = [qualify_path(spark, path).rstrip("/") + "/" for path in paths]
    for outer, inner in itertools.permutations(folders, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must not lie within {outer}")


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a streaming file sink, whose readers see only the files in its metadata log."""
    return exists(spark, f"{path}/_spark_metadata")


def check_no_stream_output(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` is a streaming file sink, where readers would not see external writes."""
    if is_stream_output(spark, path):
        raise ValueError(
            f"{path} is the output of a stream, whose log would hide any other files"
        )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def list_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of non-hidden files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            subpaths = (
                list_data_files(spark, f"{folder}/{name}")
                if status.isDirectory()
                else [None]
            )
            yield from (name if path is None else f"{name}/{path}" for path in subpaths)


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically. Fails if ``path`` already exists."""
    temp_path = f"{path.rpartition('/')[0]}/{unique_name('_pending')}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class Journal:
    """Append-only log of small JSON entries in ``folder``, indexed from 0. Writes are atomic, one writer per index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @property
    def count(self) -> int:
        """The number of entries, found by binary search to avoid listing a large directory."""

        def is_missing(index: int) -> bool:
            return not exists(self.spark, self._path(index))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect(
            range(upper_bound), False, upper_bound // 2, upper_bound - 1, key=is_missing
        )

    def entry(self, index: int) -> dict:
        return json.loads(read_small_file(self.spark, self._path(index)))

    def last(self, default: dict | None = None) -> dict | None:
        return self.entry(count - 1) if (count := self.count) else default

    def append(self, entry: dict, index: int | None = None) -> None:
        """Append ``entry``. If an expected ``index`` is given, fail when another writer has already committed it."""
        create_small_file(
            self.spark,
            self._path(self.count if index is None else index),
            json.dumps(entry),
        )

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index:012d}.json"


def get_or_init_settings(spark: SparkSession, folder: str, **settings) -> dict:
    """Return the ``settings`` persisted by the first call for ``folder``, so they stay fixed across job restarts."""
    journal = Journal(spark, folder)
    if not journal.count:
        journal.append(settings)
    return journal.entry(0)
