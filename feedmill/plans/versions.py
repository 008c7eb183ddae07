"""Deduplicate curated records and upsert corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.columns import all_non_empty
from feedmill.plans.curation import load_crawled_records
from feedmill.schema import CURATED_SCHEMA, HOUR_PARTITION_COLUMNS, RECORD_COLUMNS
from feedmill.sinks.files import store, write_parquet
from feedmill.sinks.keyed import KeyedTable
from feedmill.sources.parquet import load_signals


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per distinct record, with ``n_copies`` and its earliest arrival partition.

    Restarts and retries can redeliver a record, possibly in a later hour. Null partition values sort
    last. Partial aggregation combines duplicates before the shuffle, however many a record has.
    """
    nulls_last_keys = []
    for column in HOUR_PARTITION_COLUMNS:
        nulls_last_keys += [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]
    return (
        records.groupBy(*RECORD_COLUMNS)
        .agg(
            F.min(F.struct(*nulls_last_keys)).alias("earliest"),
            F.count("*").alias("n_copies"),
        )
        .select(
            *RECORD_COLUMNS,
            *[f"earliest.{column}" for column in HOUR_PARTITION_COLUMNS],
            "n_copies",
        )
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest row by arrival for each ``row_key``, breaking ties by the greatest field values."""
    value_columns = [column for column in RECORD_COLUMNS if column != "row_key"]
    latest = F.max(F.struct(*HOUR_PARTITION_COLUMNS, *value_columns)).alias("latest")
    latest_df = records.groupBy("row_key").agg(latest).select("row_key", "latest.*")
    return latest_df.select(*CURATED_SCHEMA.names)


def open_records_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open or create the table that holds the latest version of each record."""
    schema = StructType(list(CURATED_SCHEMA)).add("origin", "string")
    return KeyedTable(spark, path, schema, ["row_key"])


def merge_records(
    records: DataFrame, origin: str, table: KeyedTable, rejects_path: str
) -> None:
    """Upsert a batch by ``row_key``, overwriting matching rows. Rows with a null or empty key are rejected."""
    has_key = F.coalesce(all_non_empty("row_key"), F.lit(False))
    write_parquet(
        records.filter(~has_key),
        f"{rejects_path}/origin={origin}",
        "overwrite",
        rebalance=False,
    )
    latest_df = get_latest_versions(records.filter(has_key))
    table.upsert(latest_df.withColumn("origin", F.lit(origin)), check=False)


def drop_replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``curated_signals`` without the duplicates caused by restarts and retries."""
    output_dir = storage.work_folder(spark, "without_copies")
    return store(deduplicate_records(load_signals(spark, data_dir)), output_dir)


def merge_records_by_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a record table from ``curated_signals`` and upsert the corrections in ``crawled_rows``."""
    folder = storage.work_folder(spark, "records")
    table = open_records_table(spark, f"{folder}/table")
    rejects_path = f"{folder}/rejects"
    merge_records(load_signals(spark, data_dir), "curated", table, rejects_path)
    merge_records(load_crawled_records(spark, data_dir), "crawled", table, rejects_path)
    return table.read()
