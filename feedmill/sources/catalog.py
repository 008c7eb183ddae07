"""Manage databases, tables, views and partitions in the session catalog."""

import hashlib
import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.columns import sql_literal, quoted
from feedmill.functions.paths import percent_decode

PARTITIONS_PER_STATEMENT = 1000

_SETTINGS_PROPERTY = "feedmill.settings"
_QUERY_HASH_PROPERTY = "feedmill.query_digest"


class MissingTableError(LookupError):
    """Raised when a table does not exist in the catalog."""


def quote_table_name(database: str, table: str) -> str:
    """Return the qualified table name, quoted so that all-digit names are valid."""
    return f"{quoted(database)}.{quoted(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create ``database`` if it does not exist, in the warehouse directory unless ``location`` is given."""
    location_clause = (
        f"LOCATION {sql_literal(storage.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")


def create_work_database(spark: SparkSession, work_dir: str) -> str:
    """Create a uniquely named database for a single run under ``work_dir`` and return its name."""
    database = storage.unique_name("feedmill")
    create_database(spark, database, f"{work_dir}/catalog")
    return database


def get_state_dir(spark: SparkSession, database: str, table: str) -> str:
    """Return the directory for the maintenance state of ``table``, under its database location."""
    metadata = dict(spark.sql(f"DESCRIBE DATABASE {quoted(database)}").collect())
    return f"{metadata['Location']}/{table}.state"


def materialize_bucketed(
    df: DataFrame, label: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize ``df`` in the shared work directory, bucketed so that joins on ``keys`` do not shuffle it.

    Bucketing requires a catalog table. A resolved DataFrame retains the bucket spec, so the external
    table and its database are dropped immediately, leaving the catalog unchanged.
    """
    spark = df.sparkSession
    work_dir = storage.work_folder(spark, label)
    database = create_work_database(spark, work_dir)
    try:
        writer = df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
        writer.option("path", f"{work_dir}/rows").saveAsTable(
            quote_table_name(database, label), format="parquet"
        )
        return spark.table(quote_table_name(database, label))
    finally:
        spark.sql(f"DROP DATABASE {quoted(database)} CASCADE")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(quote_table_name(database, table))


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by database and name. Filters on partition columns prune partitions in the catalog."""
    if not table_exists(spark, database, table):
        raise MissingTableError(f"database {database!r} has no table {table!r}")
    return spark.table(quote_table_name(database, table))


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    file_format: str,
    partition_columns: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> bool:
    """Register the files at ``path`` as an external table. Return True if it was created or replaced.

    If the schema is unchanged, only the table's cached file listing is refreshed. If the schema has
    changed, the table is recreated and its partitions must be added again.
    Data files are never modified, and a table pointing to another location is never replaced.
    """
    full_name = quote_table_name(database, table)
    location = storage.qualify_path(spark, path)
    if table_exists(spark, database, table):
        _validate_external_table(spark, full_name, location)
        spark.catalog.refreshTable(full_name)
        if spark.table(full_name).schema.simpleString() == schema.simpleString():
            return False
        spark.sql(f"DROP TABLE {full_name}")

    columns_sql = ", ".join(
        f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    clauses = [f"CREATE TABLE {full_name} ({columns_sql}) USING {file_format}"]
    if options:
        options_sql = ", ".join(
            f"{sql_literal(key)} {sql_literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if partition_columns:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_columns))})")
    spark.sql(" ".join([*clauses, f"LOCATION {sql_literal(location)}"]))
    return True


def _describe_table(spark: SparkSession, full_name: str) -> dict[str, str]:
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
    }


def _validate_external_table(
    spark: SparkSession, full_name: str, location: str
) -> None:
    metadata = _describe_table(spark, full_name)
    if (
        metadata.get("Type") != "EXTERNAL"
        or storage.qualify_path(spark, metadata["Location"]) != location
    ):
        raise ValueError(
            f"{full_name} exists, but is not an external table over {location}"
        )


def register_view(
    spark: SparkSession, database: str, view: str, query: str, settings: str
) -> bool:
    """Create or replace ``view`` from ``query``, storing ``settings`` for readers. Return True if it changed.

    Only views created by this function are ever replaced.
    """
    full_name = quote_table_name(database, view)
    properties = {
        _SETTINGS_PROPERTY: settings,
        _QUERY_HASH_PROPERTY: hashlib.sha256(query.encode()).hexdigest(),
    }
    if table_exists(spark, database, view):
        existing_properties = _get_table_properties(spark, full_name)
        if _QUERY_HASH_PROPERTY not in existing_properties:
            raise ValueError(f"{full_name} exists, but is not a crawled table")
        if properties.items() <= existing_properties.items():
            return False
    properties_sql = ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {full_name} TBLPROPERTIES ({properties_sql}) AS {query}"
    )
    return True


def get_view_settings(spark: SparkSession, database: str, table: str) -> str | None:
    """Return the settings stored by :func:`register_view`, or None for any other table."""
    if not table_exists(spark, database, table):
        raise MissingTableError(f"database {database!r} has no table {table!r}")
    return _get_table_properties(spark, quote_table_name(database, table)).get(
        _SETTINGS_PROPERTY
    )


def _get_table_properties(spark: SparkSession, full_name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())


def _format_partition_spec(values: Mapping[str, str | None]) -> str:
    spec = ", ".join(
        f"{quoted(key)} = {sql_literal(value) if value else 'NULL'}"
        for key, value in values.items()
    )
    return f"PARTITION ({spec})"


def drop_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    partitions: Iterable[Mapping[str, str]],
) -> None:
    for batch in itertools.batched(partitions, PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {quote_table_name(database, table)} DROP IF EXISTS {', '.join(map(_format_partition_spec, batch))}"
        )


def add_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    partitions: Iterable[tuple[Mapping[str, str | None], str]],
) -> None:
    """Add each ``(values by column, location)`` partition that is not already registered.

    Unlike ``recoverPartitions``, this does not require Hive-style ``name=value`` directories.
    """
    remaining = iter(partitions)
    while batch := list(itertools.islice(remaining, PARTITIONS_PER_STATEMENT)):
        clauses = [
            f"{_format_partition_spec(values)} LOCATION {sql_literal(location)}"
            for values, location in batch
        ]
        spark.sql(
            f"ALTER TABLE {quote_table_name(database, table)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )


def get_partition_values(
    spark: SparkSession, database: str, table: str, column: str
) -> DataFrame:
    """Return the value of ``column`` for each partition registered in the catalog."""
    values = F.str_to_map("partition", F.lit("/"), F.lit("="))
    return spark.sql(f"SHOW PARTITIONS {quote_table_name(database, table)}").select(
        percent_decode(values[column]).alias(column)
    )


def count_partitions(spark: SparkSession, database: str, table: str) -> int:
    return spark.sql(f"SHOW PARTITIONS {quote_table_name(database, table)}").count()
