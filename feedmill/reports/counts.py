"""Reports that count distinct organisations per signal.

Unless a report says otherwise, an empty id ('') counts as one organisation, null ids are not
counted, and strings are compared exactly.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import ascii_lower, ascii_upper, all_non_empty
from feedmill.operators.counting import signal_counts
from feedmill.operators.mapping import filter_non_empty
from feedmill.operators.parsing import parse_records
from feedmill.operators.skew import salted_lookup
from feedmill.schema import COUNTED_COLUMNS
from feedmill.sources.parquet import load_signals, load_table
from feedmill.sources.text import split_into_lines

TOP_ORGS = 10


def orgs_by_signal_and_source(signals: DataFrame) -> DataFrame:
    """Count rows and distinct organisations per signal and source, including unlabelled rows."""
    return signals.groupBy("signal", "source").agg(
        F.count("*").alias("n_rows"), F.count_distinct("orgs_bvid").alias("orgs_count")
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalise ``text`` to Unicode NFC with a pandas UDF, as Spark has no built-in for it."""

    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize_udf(text)


def cleaned_counts(signals: DataFrame) -> DataFrame:
    """Count organisations per signal after normalising spellings and splitting multi-id fields.

    Signal-id pairs are deduplicated before ids are cleaned, and only distinct signal spellings are
    passed to the Python UDF.
    """
    pairs = (
        filter_non_empty(signals.select(*COUNTED_COLUMNS), "signal")
        .distinct()
        .toDF("spelling", "orgs_bvid")
    )
    spellings = pairs.select("spelling").distinct()
    spellings = spellings.withColumn(
        "signal", ascii_lower(F.trim(_normalize_nfc(F.col("spelling"))))
    )
    cleaned = salted_lookup(pairs, spellings, "spelling", ["orgs_bvid"])
    cleaned = cleaned.withColumn("piece", F.explode_outer(F.split("orgs_bvid", ",")))
    org_id = ascii_upper(F.trim("piece"))
    counts = cleaned.groupBy("signal").agg(
        F.count_distinct(F.when(all_non_empty(org_id), org_id)).alias("orgs_count"),
        F.count_distinct("orgs_bvid").alias("raw_orgs_count"),
        F.count_distinct("spelling").alias("n_spellings"),
    )
    return filter_non_empty(counts, "signal")


def rollup_counts(signals: DataFrame) -> DataFrame:
    """Count rows, organisations and approved organisations per sub-signal, per signal and overall.

    Pre-aggregates to one row per organisation and sub-signal, because the grouping sets replicate
    each row for all three levels.
    """
    is_approved = F.col("corp_ctapproved_exists").eqNullSafe(1)
    per_org = (
        filter_non_empty(signals, "signal")
        .groupBy("signal", "sub_signal", "orgs_bvid")
        .agg(F.count("*").alias("n_rows"), F.bool_or(is_approved).alias("approved"))
    )
    level = (
        F.when(F.grouping("signal") == 1, "all")
        .when(F.grouping("sub_signal") == 1, "signal")
        .otherwise("sub_signal")
    )
    grouping_sets = [
        ["orgs_bvid", "signal", "sub_signal"],
        ["orgs_bvid", "signal"],
        ["orgs_bvid"],
    ]
    per_level = per_org.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        F.sum("n_rows").alias("n_rows"),
        F.bool_or("approved").alias("approved"),
    )
    # Ensure the grand total row exists even when the input is empty.
    zero_total = signals.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level"), F.lit(0).alias("n_rows")
    )
    return (
        per_level.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "signal", "sub_signal")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("orgs_bvid").alias("orgs_count"),
            F.count(F.when(F.col("approved"), F.col("orgs_bvid"))).alias(
                "approved_orgs_count"
            ),
        )
    )


def top_orgs(signals: DataFrame, limit: int = TOP_ORGS) -> DataFrame:
    """Return each signal's top organisations by distinct records, with their share of its total.

    Spark applies the rank limit per task before the shuffle, which avoids a full sort per signal.
    """
    per_org = (
        filter_non_empty(signals, "signal", "orgs_bvid", "row_key")
        .groupBy("signal", "orgs_bvid")
        .agg(F.count_distinct("row_key").alias("n_records"))
    )
    totals = per_org.groupBy("signal").agg(F.sum("n_records").alias("total"))
    rank_window = Window.partitionBy("signal").orderBy(F.desc("n_records"), "orgs_bvid")
    share = (F.col("n_records") / F.col("total")).alias("share")
    return (
        per_org.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= limit)
        .join(totals, "signal")
        .select("signal", "rank", "orgs_bvid", "n_records", share)
    )


def exclusive_orgs(signals: DataFrame) -> DataFrame:
    """Count organisations per signal and source: total, exclusive, and remaining without the source."""
    org_window = Window.partitionBy("signal", "orgs_bvid")
    per_source = (
        filter_non_empty(signals, "signal")
        .dropna(subset="orgs_bvid")
        .select("signal", "orgs_bvid", "source")
        .distinct()
        .withColumn("n_sources", F.count("*").over(org_window))
        .withColumn("source_no", F.row_number().over(org_window.orderBy("source")))
        .groupBy("signal", "source")
        .agg(
            F.count("*").alias("orgs_count"),
            F.count_if(F.col("n_sources") == 1).alias("exclusive_orgs"),
            F.count_if(F.col("source_no") == 1).alias("credited"),
        )
    )
    # Each organisation is attributed to one source, so "credited" sums to the signal's distinct count.
    remaining_orgs = F.sum("credited").over(Window.partitionBy("signal")) - F.col(
        "exclusive_orgs"
    )
    return per_source.withColumn("orgs_without", remaining_orgs).drop("credited")


def audit_counts(signals: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile published counts with recomputed counts, returning one ``status`` per signal."""
    current_counts = signal_counts(signals).withColumnRenamed(
        "orgs_count", "current_count"
    )
    published_stats = published.groupBy("signal").agg(
        F.count("*").alias("n_published"),
        F.min("orgs_count").alias("published_min"),
        F.max("orgs_count").alias("published_max"),
    )
    status = (
        F.when(F.col("n_published") == 0, "missing")
        .when(F.col("current_count").isNull(), "orphaned")
        .when(F.col("n_published") > 1, "ambiguous")
        .when(F.col("current_count") == F.col("published_min"), "current")
        .otherwise("stale")
    )
    return (
        current_counts.join(published_stats, "signal", "full")
        .fillna({"n_published": 0})
        .withColumn("status", status)
    )


def watchlist_counts(watchlists: DataFrame, signals: DataFrame) -> DataFrame:
    """Count organisations per signal for each watchlist file (one id per line)."""
    entries = parse_records(
        split_into_lines(watchlists), ["orgs_bvid"], ignore_header_case=True
    )
    members = (
        filter_non_empty(entries, "col0")
        .select("file_path", F.col("col0").alias("orgs_bvid"))
        .distinct()
    )
    org_signals = (
        filter_non_empty(signals, *COUNTED_COLUMNS).select(*COUNTED_COLUMNS).distinct()
    )
    list_sizes = members.groupBy("file_path").agg(F.count("*").alias("list_size"))
    return (
        salted_lookup(members, org_signals, "orgs_bvid", ["file_path"])
        .groupBy("file_path", "signal")
        .agg(F.count("*").alias("orgs_count"))
        .join(list_sizes, "file_path")
    )


def orgs_per_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct organisations per signal in ``curated_signals``."""
    return signal_counts(load_signals(spark, data_dir))


def count_orgs_by_signal_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations per signal and source, without filtering out unlabelled rows."""
    return orgs_by_signal_and_source(load_signals(spark, data_dir))


def orgs_per_signal_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and cleaned counts to show the effect of inconsistent signal spellings and ids."""
    return cleaned_counts(load_signals(spark, data_dir))


def orgs_per_signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations per sub-signal, per signal and overall in one report."""
    return rollup_counts(load_signals(spark, data_dir))


def top_orgs_per_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten organisations by record count for each signal."""
    return top_orgs(load_signals(spark, data_dir))


def source_exclusive_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each signal's count would drop if one source were removed."""
    return exclusive_orgs(load_signals(spark, data_dir))


def audit_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stale, missing, ambiguous and orphaned entries of ``published_counts``."""
    published = load_table(spark, data_dir, "published_counts")
    return audit_counts(load_signals(spark, data_dir), published)


def watchlist_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations per signal for each watchlist in ``side_files``."""
    files = load_table(spark, data_dir, "side_files")
    watchlists = files.where(F.col("file_path").startswith("watchlists/"))
    return watchlist_counts(watchlists, load_signals(spark, data_dir))
