"""Approximate reports that use sketches and sampling to run in bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.sketches import distinct_estimate, distinct_sketch
from feedmill.functions.tokens import TOKEN_TYPES
from feedmill.operators.inference import CLASS_COUNTS, infer_types
from feedmill.operators.mapping import filter_non_empty
from feedmill.operators.parsing import parse_records
from feedmill.reports.trends import dated_signals
from feedmill.schema import RAW_COLUMNS
from feedmill.sinks.files import store
from feedmill.sources.parquet import load_signals, load_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1000

# This many counters keeps the count error below 0.05% of total rows, regardless of row order.
TRACKED_ORGS = 6000
MERGE_TASKS = 64
FREQUENT_SHARE = 0.0045

# At this sample size, an estimated proportion has a standard error below 0.003.
SAMPLE_RECORDS = 30_000


def estimated_counts(signals: DataFrame) -> DataFrame:
    """Count rows and estimate distinct organisations per signal, using one small shuffle."""
    return (
        filter_non_empty(signals, "signal")
        .groupBy("signal")
        .agg(
            F.count("*").alias("n_rows"),
            distinct_estimate(distinct_sketch(F.col("orgs_bvid"))).alias(
                "orgs_estimate"
            ),
        )
    )


def daily_summaries(signals: DataFrame) -> DataFrame:
    """Build an HLL sketch of organisation ids per signal and arrival day."""
    per_day = dated_signals(signals).groupBy("signal", "day")
    return per_day.agg(distinct_sketch(F.col("orgs_bvid")).alias("orgs_sketch"))


def period_estimates(
    daily_sketches: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Merge :func:`daily_summaries` sketches to estimate organisations per signal and calendar period."""
    period_starts = [
        F.struct(
            F.lit(period).alias("period"), F.trunc("day", period).alias("period_start")
        )
        for period in periods
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*period_starts)))
        .groupBy("signal", "period", "period_start")
        .agg(
            F.count("*").alias("n_days"),
            distinct_estimate(F.hll_union_agg("orgs_sketch")).alias("orgs_estimate"),
        )
    )


def score_quantiles(
    signals: DataFrame, measures: Sequence[str] = ("sentiment", "similarity_score")
) -> DataFrame:
    """Estimate quantiles of each measure's finite values per signal, with at most 0.1% rank error."""
    summaries = []
    for measure in measures:
        finite_value = F.when(F.abs(measure) < math.inf, F.col(measure))
        percentiles = F.percentile_approx(
            finite_value, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        summaries.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.count(finite_value).alias("n_values"),
                *[
                    percentiles[index].alias(name)
                    for index, name in enumerate(QUANTILES)
                ],
            )
        )
    return (
        filter_non_empty(signals, "signal")
        .groupBy("signal")
        .agg(F.array(*summaries).alias("summaries"))
        .select("signal", F.inline("summaries"))
        .filter(F.col("n_values") > 0)
    )


def frequent_orgs(signals: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return organisations whose estimated share of rows is at least ``min_share``.

    Each task builds one frequent-items sketch. A two-stage merge avoids combining them all in one task.
    """
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("orgs_bvid"), F.lit(TRACKED_ORGS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(TRACKED_ORGS)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return (
        filter_non_empty(signals, "orgs_bvid")
        .withColumn("merge_task", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("merge_task")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(F.lit(0).alias("everything"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("total_rows"))
        .select(F.inline(top_k), "total_rows")
        .filter(F.col("count") >= min_share * F.col("total_rows"))
        .select(
            F.col("item").alias("orgs_bvid"),
            F.col("count").alias("rows_estimate"),
            "total_rows",
        )
    )


def sampled_token_shares(
    lines: DataFrame, min_records: int = SAMPLE_RECORDS, seed: int = 0
) -> DataFrame:
    """Estimate each token type's share per column from a random sample of at least ``min_records``.

    Only the sampled lines are parsed. If too few of them are records, a larger sample is drawn.
    """
    fraction = min(1.0, 1.25 * min_records / max(lines.count(), 1))
    while True:
        sample = parse_records(
            lines.select("line").sample(fraction=fraction, seed=seed)
        )
        profile = storage.materialize(infer_types(sample, RAW_COLUMNS), "sampled_types")
        n_sampled = profile.first()["n_rows"]
        if n_sampled >= min_records or fraction == 1.0:
            break
        fraction = min(1.0, fraction * 2 * min_records / max(n_sampled, 1))

    counts = dict(zip(TOKEN_TYPES, map(F.col, CLASS_COUNTS)))
    counts = {"missing": F.col("n_rows") - sum(counts.values()), **counts}
    shares = [
        F.try_divide(count, F.col("n_rows")).alias(f"share_{name}")
        for name, count in counts.items()
    ]
    return profile.select("column_name", *shares)


def approx_orgs_per_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organisations per signal, with bounded memory per signal."""
    return estimated_counts(load_signals(spark, data_dir))


def approx_orgs_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per signal and day, then derive weekly and monthly estimates from the sketches."""
    daily_sketches = daily_summaries(load_signals(spark, data_dir))
    return period_estimates(
        store(daily_sketches, storage.work_folder(spark, "daily_sketches"))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of sentiment and similarity scores per signal."""
    return score_quantiles(load_signals(spark, data_dir))


def approx_frequent_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent organisations in the feed without keeping a count for each one."""
    return frequent_orgs(load_signals(spark, data_dir))


def approx_crawl_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token type distribution per column of ``landed_lines`` as a cheap pre-crawl check."""
    return sampled_token_shares(load_table(spark, data_dir, "landed_lines"))
