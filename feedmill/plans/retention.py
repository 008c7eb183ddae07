"""Expire old curated day partitions and update or delete the affected counts."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.times import arrived_before
from feedmill.operators.counting import signal_counts
from feedmill.operators.mapping import filter_non_empty
from feedmill.plans import publishing
from feedmill.schema import DAY_PARTITION_COLUMNS
from feedmill.sinks.files import rebalance_partitions
from feedmill.sinks.keyed import KeyedTable
from feedmill.sources import catalog
from feedmill.sources.parquet import load_signals

CUTOFF = datetime.date(2019, 12, 1)


def expire_days(
    spark: SparkSession,
    database: str,
    table: str,
    cutoff: datetime.date,
    counts_table: KeyedTable,
) -> DataFrame:
    """Drop a table's arrival day partitions before ``cutoff`` and return the updated counts.

    Rows without an arrival day are retained, and other partitions are untouched. The counts are updated
    first, so the next run completes an interrupted one. A run with no expired partitions is a no-op.
    For a managed table the catalog deletes the data files; for an external table they are left to the
    storage system's retention policy.
    """
    df = catalog.read_table(spark, database, table)
    is_expired = arrived_before(cutoff)
    if (
        expired_days := df.filter(is_expired)
        .select(*DAY_PARTITION_COLUMNS)
        .distinct()
        .collect()
    ):
        publishing.replace_counts(signal_counts(df.filter(~is_expired)), counts_table)
        catalog.drop_partitions(
            spark, database, table, [day.asDict() for day in expired_days]
        )
    return counts_table.read()


def expire_old_days(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Copy ``curated_signals`` to a managed table, expire old partitions, and return the counts before and after."""
    folder = storage.work_folder(spark, "retention")
    signals = load_signals(spark, data_dir)
    table_id = (catalog.create_work_database(spark, folder), "curated_signals")
    writer = rebalance_partitions(signals, DAY_PARTITION_COLUMNS).write.partitionBy(
        *DAY_PARTITION_COLUMNS
    )
    writer.saveAsTable(catalog.quote_table_name(*table_id), format="parquet")

    def count_rows_by_signal(count_column: str) -> DataFrame:
        df = filter_non_empty(catalog.read_table(spark, *table_id), "signal")
        return storage.materialize(
            df.groupBy("signal").agg(F.count("*").alias(count_column)), count_column
        )

    counts_table = publishing.open_counts_table(spark, f"{folder}/counts")
    initial_counts = counts_table.upsert(
        signal_counts(catalog.read_table(spark, *table_id)), check=False
    )
    before_df = initial_counts.withColumnRenamed("orgs_count", "orgs_before").join(
        count_rows_by_signal("n_rows"), "signal"
    )
    after_df = expire_days(spark, *table_id, cutoff, counts_table).join(
        count_rows_by_signal("n_kept"), "signal"
    )
    n_kept = F.coalesce("n_kept", F.lit(0))
    return before_df.join(after_df, "signal", "left").select(
        "signal",
        "orgs_before",
        (F.col("n_rows") - n_kept).alias("n_expired"),
        n_kept.alias("n_kept"),
        "orgs_count",
    )
