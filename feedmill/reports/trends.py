"""Time-series reports on signals.

Each report first aggregates to one row per organisation, signal and day or week. Subsequent window
partitions therefore hold at most one row per period, regardless of the feed's volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.times import DAY_SECONDS, arrival_day, event_time, floor_divide
from feedmill.operators.counting import count_distinct_by
from feedmill.operators.mapping import filter_non_empty, with_non_null_column
from feedmill.schema import COUNTED_COLUMNS
from feedmill.sources.parquet import load_signals

WEEK_DAYS = 7
BASELINE_DAYS = 14
SPIKE_FACTOR = 3
SPIKE_MIN_ORGS = 3


def dated_signals(signals: DataFrame) -> DataFrame:
    """Select ``signal``, ``orgs_bvid`` and arrival ``day``, dropping rows with no signal or day."""
    dated_df = with_non_null_column(
        filter_non_empty(signals, "signal"), "day", arrival_day()
    )
    return dated_df.select(*COUNTED_COLUMNS, "day")


def daily_counts(signals: DataFrame) -> DataFrame:
    """Count distinct, first-seen and cumulative organisations per signal and day."""
    first_day = F.min("day").over(Window.partitionBy(*COUNTED_COLUMNS))
    cumulative_window = Window.partitionBy("signal").orderBy("day")
    return (
        dated_signals(signals)
        .distinct()
        .withColumn("new_org", F.when(F.col("day") == first_day, F.col("orgs_bvid")))
        .groupBy("signal", "day")
        .agg(
            F.count("orgs_bvid").alias("orgs_count"),
            F.count("new_org").alias("new_orgs"),
        )
        .withColumn("total_orgs", F.sum("new_orgs").over(cumulative_window))
    )


def rolling_counts(signals: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """Count distinct organisations per signal and calendar day over the trailing ``window_days`` days.

    To avoid duplicating an occurrence into every window that contains it, each one emits +1 on its
    day and -1 when it leaves the window or recurs. A running sum of the deltas gives exact counts.
    """
    day = F.col("day")
    next_seen_day = F.lead("day").over(
        Window.partitionBy(*COUNTED_COLUMNS).orderBy("day")
    )
    weight = F.col("orgs_bvid").isNotNull().cast("long")
    deltas = F.array(
        F.struct(
            day.alias("day"), weight.alias("change"), F.lit(True).alias("has_rows")
        ),
        F.struct(
            F.col("ends").alias("day"),
            (-weight).alias("change"),
            F.lit(False).alias("has_rows"),
        ),
    )
    changes_df = storage.materialize(
        dated_signals(signals)
        .distinct()
        .withColumn("ends", F.least(F.date_add(day, window_days), next_seen_day))
        .select("signal", F.inline(deltas))
        .groupBy("signal", "day")
        .agg(F.sum("change").alias("change"), F.bool_or("has_rows").alias("has_rows")),
        "daily_changes",
    )
    calendar = (
        changes_df.filter("has_rows").agg(F.sequence(F.min(day), F.max(day))).scalar()
    )
    running_total = F.coalesce(
        F.sum("change").over(Window.partitionBy("signal").orderBy("day")), F.lit(0)
    )
    return (
        changes_df.select("signal")
        .distinct()
        .withColumn("day", F.explode(calendar))
        .join(changes_df, ["signal", "day"], "left")
        .select("signal", "day", running_total.alias("orgs_count"))
    )


def spike_days(
    signals: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    factor: int = SPIKE_FACTOR,
    min_orgs: int = SPIKE_MIN_ORGS,
) -> DataFrame:
    """Return the days when a signal's organisation count is at least ``factor`` times its trailing mean."""
    count = F.col("orgs_count")
    daily_df = count_distinct_by(
        dated_signals(signals), ["signal", "day"], "orgs_bvid", "orgs_count"
    )
    daily_df = storage.materialize(daily_df, "daily_counts")
    baseline_window = (
        Window.partitionBy("signal")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    first_eligible_day = daily_df.agg(F.date_add(F.min("day"), baseline_days)).scalar()
    return (
        daily_df.withColumn(
            "earlier", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .filter(F.col("day") >= first_eligible_day)
        .filter(
            (count >= min_orgs) & (count * baseline_days >= factor * F.col("earlier"))
        )
        .select(
            "signal",
            "day",
            "orgs_count",
            (F.col("earlier") / baseline_days).alias("baseline"),
        )
    )


def follow_ups(
    signals: DataFrame, within_seconds: int = WEEK_DAYS * DAY_SECONDS
) -> DataFrame:
    """Count organisations per ordered signal pair where the second follows within ``within_seconds``.

    To avoid a self-join, events are grouped into time buckets of ``within_seconds``, keeping each
    signal's first and last timestamp. A follow-up is any signal after that first timestamp in the
    same bucket, or one that starts in the next bucket within ``within_seconds`` of the last timestamp.
    """
    time_ranges_df = (
        with_non_null_column(
            filter_non_empty(signals, *COUNTED_COLUMNS),
            "at",
            F.unix_seconds(event_time()),
        )
        .groupBy(
            "orgs_bvid",
            floor_divide(F.col("at"), within_seconds).alias("slot"),
            "signal",
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    buckets_df = (
        time_ranges_df.repartition("orgs_bvid")
        .groupBy("orgs_bvid", "slot")
        .agg(F.collect_list(F.struct("signal", "first", "last")).alias("here"))
        .withColumn(
            "next", F.lead("here").over(Window.partitionBy("orgs_bvid").orderBy("slot"))
        )
    )
    same_bucket_matches = F.filter("here", lambda other: other["last"] > F.col("first"))
    next_bucket_matches = F.filter(
        "next", lambda other: other["first"] - F.col("last") <= within_seconds
    )
    # Pair each signal with itself to get its total organisation count, the denominator of the share.
    next_signals = F.concat(
        F.array("signal"),
        same_bucket_matches["signal"],
        F.coalesce(next_bucket_matches["signal"], F.array()),
    )
    counts_df = (
        buckets_df.select("*", F.inline("here"))
        .select(
            "orgs_bvid",
            F.col("signal").alias("first_signal"),
            F.explode(next_signals).alias("next_signal"),
        )
        .distinct()
        .groupBy("first_signal", "next_signal")
        .agg(F.count("*").alias("orgs_count"))
    )
    first_signal_total = F.max("orgs_count").over(Window.partitionBy("first_signal"))
    shares_df = counts_df.withColumn("share", F.col("orgs_count") / first_signal_total)
    return shares_df.filter(F.col("first_signal") != F.col("next_signal"))


def daily_orgs_per_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct, new and cumulative organisation counts per signal and day."""
    return daily_counts(load_signals(spark, data_dir))


def rolling_week_orgs_per_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct organisations per signal and day over a rolling seven-day window."""
    return rolling_counts(load_signals(spark, data_dir))


def signal_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days when a signal's organisation count spikes above its mean for the previous two weeks."""
    return spike_days(load_signals(spark, data_dir))


def signal_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organisations for which one signal is followed by another within a week."""
    return follow_ups(load_signals(spark, data_dir))
