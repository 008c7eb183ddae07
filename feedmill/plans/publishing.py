"""Publish organisation counts to a keyed table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.operators.counting import signal_counts
from feedmill.operators.mapping import filter_non_empty
from feedmill.schema import COUNTED_COLUMNS, COUNTS_SCHEMA, CURATED_SCHEMA
from feedmill.sinks.endpoint import EndpointFactory, put_batches
from feedmill.sinks.keyed import DELETED, KeyedTable
from feedmill.sources.parquet import load_signals, load_table, read_parquet, table_path

log = logging.getLogger(__name__)

# Key-value stores accept only a small number of items per batch request.
ITEMS_PER_CALL = 25

_PAIR_SCHEMA = StructType([CURATED_SCHEMA[name] for name in COUNTED_COLUMNS])


def open_counts_table(
    spark: SparkSession, path: str, key_columns: Sequence[str] = ("signal",)
) -> KeyedTable:
    """Open or create the result table. With the default key, it holds one current count per signal."""
    return KeyedTable(spark, path, COUNTS_SCHEMA, key_columns)


def count_orgs_in_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Count the distinct organisations per signal in the Parquet files matching ``pattern``."""
    return signal_counts(read_parquet(spark, pattern, _PAIR_SCHEMA))


def replace_counts(counts: DataFrame, table: KeyedTable) -> None:
    """Replace the contents of ``table`` with ``counts`` in one commit, deleting signals absent from ``counts``."""
    updates_df = counts.join(table.read().select("signal"), "signal", "full")
    table.upsert(
        updates_df.withColumn(DELETED, F.col("orgs_count").isNull()), check=False
    )


def publish_counts(spark: SparkSession, pattern: str, path: str) -> DataFrame:
    """Compute counts from the Parquet files matching ``pattern``, upsert by signal and return the table."""
    table = open_counts_table(spark, path)
    table.upsert(count_orgs_in_files(spark, pattern))
    return table.read()


def send_counts(
    counts: DataFrame, connect: EndpointFactory, batch_size: int = ITEMS_PER_CALL
) -> DataFrame:
    """Write ``counts`` to an external key-value store from the executors and return the accepted rows.

    A retried task resends its rows, which is idempotent if the store upserts by key.
    """
    return storage.materialize(
        put_batches(counts, connect, batch_size).drop("error_code"), "sent_counts"
    )


def write_if_valid(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert ``df`` only if all its keys are valid, and return any key violations."""
    violations = storage.materialize(table.violations(df), "violations")
    if violations.isEmpty():
        table.upsert(df, check=False)
    else:
        log.warning(
            "%s is unchanged, because the offered rows violate its key", table.path
        )
    return violations


def publish_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct organisations per signal and publish the counts to a new keyed table."""
    pattern = table_path(data_dir, "curated_signals")
    return publish_counts(spark, pattern, storage.work_folder(spark, "counts"))


def republish_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``published_counts`` by signal, keeping the maximum count, then upsert fresh counts."""
    path = storage.work_folder(spark, "counts")
    published_counts = filter_non_empty(
        load_table(spark, data_dir, "published_counts"), "signal"
    )
    max_counts = published_counts.groupBy("signal").agg(
        F.max("orgs_count").alias("orgs_count")
    )
    open_counts_table(spark, path).upsert(max_counts, check=False)
    return publish_counts(spark, table_path(data_dir, "curated_signals"), path)


def upsert_counts_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fresh counts into ``published_counts`` on the composite key (signal, count), preserving old counts."""
    path = storage.work_folder(spark, "count_history")
    key_columns = ["signal", "orgs_count"]
    published_counts = load_table(spark, data_dir, "published_counts").distinct()
    open_counts_table(spark, path, key_columns).upsert(published_counts, check=False)

    table = open_counts_table(spark, path, key_columns)
    current_counts = table.upsert(signal_counts(load_signals(spark, data_dir)))
    flagged_counts = table.read().join(
        current_counts.withColumn("is_current", F.lit(True)), key_columns, "left"
    )
    return flagged_counts.fillna({"is_current": False})


def check_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to upsert ``curated_signals`` into a table keyed by signal and id, and return any key violations."""
    path = storage.work_folder(spark, "records_by_id")
    table = KeyedTable(spark, path, CURATED_SCHEMA, ["signal", "id"])
    return write_if_valid(load_signals(spark, data_dir), table)
