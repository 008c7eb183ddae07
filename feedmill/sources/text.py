"""Read text files as unparsed lines."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.paths import relative_path
from feedmill.session import default_settings, expected_cores
from feedmill.sources.manifest import Manifest
from feedmill.sources.streams import file_stream_options

# Roughly the number of bytes one core can parse in the time Spark takes to open a file.
OPEN_COST_BYTES = 128 * 1024


def reads_small_files[**P, T](
    job: Callable[Concatenate[SparkSession, P], T],
) -> Callable[Concatenate[SparkSession, P], T]:
    """Decorate ``job`` to tune Spark's native file scans for many small files. Session settings take precedence.

    By default, Spark launches one listing task per file and estimates the cost of opening a file at 4 MB.
    That effectively packs partitions by file count, so all the large files end up in the first task.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> T:
        settings = {
            "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                expected_cores(spark)
            ),
        }
        with default_settings(spark, settings):
            return job(spark, *args, **kwargs)

    return wrapper


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return a ``file_path`` column relative to ``root``. Filtering on it prunes files from the scan."""
    uri = F.col("_metadata.file_path")
    return relative_path(uri, storage.folder_depth(spark, root)).alias("file_path")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read a file, or a directory recursively, into rows of ``file_path`` and ``line``.

    Paths are relative to ``root``. Hidden names (starting with '_' or '.') are included. See
    :meth:`Manifest.lines` for how lines are delimited.
    """
    return Manifest.walk(spark, root).lines("file_path")


def lines_checksum() -> Column:
    """Return an aggregate checksum of ``line``. It is additive, so partial checksums can be summed."""
    return F.sum(F.xxhash64("line").cast("decimal(28)"))


def add_line_numbers(manifest: Manifest, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Return lines (``file_path``, 1-based ``line_no``, ``columns``) and per-file stats (``n_lines``, ``checksum``).

    Large files stay split across tasks and no text is shuffled or copied: a first pass counts the
    lines in each split, and the running total gives each split its line offset.
    """
    aggs = {"n_lines": F.count("*"), "checksum": lines_checksum()}
    splits = manifest.lines("file_path", "start").groupBy("file_path", "start")
    splits = storage.materialize(
        splits.agg(*[expr.alias(name) for name, expr in aggs.items()]), "split_sizes"
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("start")
    ) - F.col("n_lines")
    split_offsets = splits.select(
        "file_path", "start", line_offset.alias("lines_before")
    )
    lines = manifest.lines(
        "file_path", "line_no", "lines_before", *columns, facts=split_offsets
    )
    lines = lines.withColumn("line_no", F.col("lines_before") + F.col("line_no")).drop(
        "lines_before"
    )
    return lines, splits.groupBy("file_path").agg(
        *[F.sum(name).alias(name) for name in aggs]
    )


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`read_lines`, but add a 1-based ``line_no`` and the file's ``modified_at``."""
    return add_line_numbers(Manifest.walk(spark, root), "modified_at")[0]


def stream_lines(
    spark: SparkSession, root: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the rows of :func:`read_lines`, reading about ``max_bytes`` of files per micro-batch.

    Files must be created atomically, so names starting with '_' or '.' are skipped as in-progress
    writes. Modified files are not reprocessed. The driver lists and tracks every file, so this suits
    a small input directory; use ``sources.follower`` for trees of any size and arbitrary file names.
    """
    options = file_stream_options(spark, max_bytes)
    lines = spark.readStream.options(recursiveFileLookup=True, **options).text(root)
    return lines.select(relative_file_path(spark, root), F.col("value").alias("line"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``file_path``, ``n_bytes`` and ``modified_at`` for non-empty files without opening them."""
    return Manifest.walk(spark, root).files.filter(F.col("n_bytes") > 0).drop("folder")


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each small file as one row of ``file_path`` and ``content``, including empty and hidden files."""
    return Manifest.walk(spark, root).contents()


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per ``line``, with a 1-based ``line_no``.

    LF, CRLF and CR are all line terminators. A trailing terminator does not produce an extra line.
    """
    content = F.col("content")
    body = F.regexp_replace(content, r"(?:\r\n|\r|\n)\z", "")
    lines = F.posexplode(F.split(body, r"\r\n|\r|\n")).alias("line_no", "line")
    return (
        files.filter(content != "")
        .select("*", lines)
        .withColumn("line_no", F.col("line_no").cast("long") + 1)
        .drop("content")
    )
