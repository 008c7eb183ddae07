"""Streaming readers for Parquet files and directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.session import expected_cores
from feedmill.sources.parquet import table_path

BATCH_BYTES_PER_CORE = 1024**3


def resolve_batch_bytes(spark: SparkSession, max_bytes: int | None) -> int:
    """Return ``max_bytes``, defaulting to 1 GiB per core, so a failure in a large backlog reruns only one batch."""
    return (
        expected_cores(spark) * BATCH_BYTES_PER_CORE if max_bytes is None else max_bytes
    )


def file_stream_options(spark: SparkSession, max_bytes: int | None) -> dict[str, str]:
    """Return the options shared by all file streams.

    ``maxFileAge`` is effectively disabled: by default Spark skips files a week older than the newest one,
    which would drop late-arriving files moved in with their original timestamps. As a result, the stream
    tracks every file name; ``sources.inbox`` avoids that state by moving the files instead.
    """
    return {
        "maxBytesPerTrigger": str(resolve_batch_bytes(spark, max_bytes)),
        "maxFileAge": "36500d",
    }


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path`` with an explicit schema, ``max_bytes`` per micro-batch."""
    if storage.is_file(spark, path):
        # File streams require a directory or a glob, so express the single file as a glob.
        parent_dir, _, file_name = storage.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(spark, max_bytes))
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    """Stream ``table`` from ``data_dir``."""
    return stream_parquet(spark, table_path(data_dir, table), schema)
