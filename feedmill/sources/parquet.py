"""Batch readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.functions.columns import quoted


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a Parquet file, directory or glob as a single DataFrame.

    Runs that omit empty columns write files with different schemas, and Spark infers the schema from
    an arbitrary file. Pass ``schema`` to read all columns by name, with nulls where a file lacks them;
    this also preserves leading zeros in partition values. Alternatively, ``merge_schema`` infers the
    full schema at the cost of opening every file.
    """
    if schema is None:
        return spark.read.option("mergeSchema", merge_schema).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table))


def load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``curated_signals`` table from ``data_dir``."""
    return load_table(spark, data_dir, "curated_signals")
