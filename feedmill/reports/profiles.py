"""Summaries per organisation, story and signal.

These reports only collect distinct signals into arrays. Signals are low-cardinality categories, so
the arrays stay small regardless of how many rows an organisation has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import empty_as_null, all_non_empty
from feedmill.functions.times import arrival_day
from feedmill.operators.mapping import filter_non_empty
from feedmill.schema import COUNTED_COLUMNS
from feedmill.sources.parquet import load_signals


def valid_sentiment() -> Column:
    """Return ``sentiment`` if in [-1, 1], else null. Feeds use sentinels like -99 for unknown scores."""
    return F.when(F.col("sentiment").between(-1, 1), F.col("sentiment"))


def _most_common(value_col: str, count_col: str) -> Column:
    """Return the non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value."""
    candidate = F.struct((-F.col(count_col)).alias("rank"), value_col)
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))[value_col]


def org_profiles(signals: DataFrame) -> DataFrame:
    """Return each organisation's most common name, signals, approval and first and last arrival day."""
    partial_aggs = (
        filter_non_empty(signals, *COUNTED_COLUMNS)
        .withColumn("day", arrival_day())
        .groupBy("orgs_bvid", empty_as_null("orgs").alias("name"), "signal")
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(F.col("corp_ctapproved_exists").eqNullSafe(1)).alias("approved"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn(
            "name_rows", F.sum("n_rows").over(Window.partitionBy("orgs_bvid", "name"))
        )
    )
    distinct_signals = F.sort_array(F.collect_set("signal"))
    return partial_aggs.groupBy("orgs_bvid").agg(
        _most_common("name", "name_rows").alias("name"),
        F.sum("n_rows").alias("n_rows"),
        F.size(distinct_signals).cast("long").alias("n_signals"),
        distinct_signals.alias("signals"),
        F.bool_or("approved").alias("approved"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def story_summaries(signals: DataFrame) -> DataFrame:
    """Summarise each similarity cluster with its reach, main signal, lead headline and date range.

    Headlines are long strings, so the lead is selected in a separate aggregation from the distinct counts.
    """
    story_key = "similarity_cluster_id"
    rows = filter_non_empty(signals, story_key)
    score = F.col("similarity_score")
    is_unscored = score.isNull() | F.isnan(score)
    headline = F.struct(
        is_unscored.alias("unscored"),
        F.when(~is_unscored, -score).alias("rank"),
        "title",
    )
    story_stats = (
        rows.withColumn("day", arrival_day())
        .groupBy(story_key)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.when(all_non_empty("title"), headline))["title"].alias(
                "lead_title"
            ),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )

    dimensions = ["orgs_bvid", "source", "signal"]
    dimension_stats = (
        rows.select(story_key, *[empty_as_null(dim).alias(dim) for dim in dimensions])
        .groupingSets([[story_key, dim] for dim in dimensions], story_key, *dimensions)
        .agg(F.count("*").alias("n"))
        .groupBy(story_key)
        .agg(
            F.count("orgs_bvid").alias("n_orgs"),
            F.count("source").alias("n_sources"),
            _most_common("signal", "n").alias("main_signal"),
        )
    )
    return story_stats.join(dimension_stats, story_key).select(
        story_key,
        "n_rows",
        "n_orgs",
        "n_sources",
        "main_signal",
        "lead_title",
        "first_day",
        "last_day",
    )


def pairwise_overlaps(signals: DataFrame) -> DataFrame:
    """Compute the shared organisation count and Jaccard index for each pair of signals.

    Organisations are first grouped by their set of signals, so each distinct set is exploded once
    rather than once per organisation.
    """
    signal_sets = (
        filter_non_empty(signals, *COUNTED_COLUMNS)
        .groupBy("orgs_bvid")
        .agg(F.sort_array(F.collect_set("signal")).alias("mix"))
        .groupBy("mix")
        .agg(F.count("*").alias("n_orgs"))
    )
    # Include self-pairs, which give each signal's own organisation count.
    remaining_signals = F.slice("mix", F.col("index") + 1, F.size("mix"))
    pair_counts = storage.materialize(
        signal_sets.select("*", F.posexplode("mix").alias("index", "signal_a"))
        .select("signal_a", F.explode(remaining_signals).alias("signal_b"), "n_orgs")
        .groupBy("signal_a", "signal_b")
        .agg(F.sum("n_orgs").alias("orgs_both")),
        "signal_pairs",
    )
    is_self_pair = F.col("signal_a") == F.col("signal_b")
    pairs = pair_counts.filter(~is_self_pair)
    for side in "ab":
        totals = pair_counts.filter(is_self_pair).select(
            f"signal_{side}", F.col("orgs_both").alias(f"orgs_{side}")
        )
        pairs = pairs.join(totals, f"signal_{side}")
    jaccard = F.col("orgs_both") / (
        F.col("orgs_a") + F.col("orgs_b") - F.col("orgs_both")
    )
    return pairs.select(
        "signal_a",
        "signal_b",
        "orgs_a",
        "orgs_b",
        "orgs_both",
        jaccard.alias("jaccard"),
    )


def sentiment_summary(signals: DataFrame) -> DataFrame:
    """Compute mean sentiment per signal, both over rows and with organisations weighted equally."""
    per_org = (
        filter_non_empty(signals, "signal")
        .withColumn("usable", valid_sentiment())
        .groupBy(*COUNTED_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("usable").alias("n"),
            F.sum("usable").alias("total"),
        )
    )
    org_mean = F.when(all_non_empty("orgs_bvid"), F.try_divide("total", "n"))
    return per_org.groupBy("signal").agg(
        F.sum("n").alias("n_usable"),
        F.sum(F.col("n_rows") - F.col("n")).alias("n_unusable"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_sentiment"),
        F.count(org_mean).alias("n_orgs"),
        F.avg(org_mean).alias("org_mean_sentiment"),
    )


def org_signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each organisation's signals and its first and last arrival day."""
    return org_profiles(load_signals(spark, data_dir))


def story_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each similarity cluster into one story with its reach and a lead headline."""
    return story_summaries(load_signals(spark, data_dir))


def signal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organisations shared by each pair of signals."""
    return pairwise_overlaps(load_signals(spark, data_dir))


def sentiment_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sentiment per signal, including a mean that high-volume organisations cannot dominate."""
    return sentiment_summary(load_signals(spark, data_dir))
