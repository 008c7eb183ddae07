"""Quality checks on crawled and curated data: column profiles, schema drift, arrival lag and gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import named
from feedmill.functions.times import (
    arrival_day,
    arrival_hour,
    epoch_hour,
    event_time,
    hour_start,
)
from feedmill.operators.inference import infer_types
from feedmill.operators.mapping import with_non_null_column
from feedmill.operators.parsing import drop_header_rows
from feedmill.schema import (
    HOUR_PARTITION_COLUMNS,
    RAW_COLUMNS,
    RECORD_MAPPING,
    FieldMapping,
)
from feedmill.sources.parquet import load_signals, load_table

LATE_HOURS = 24


def column_profiles(df: DataFrame) -> DataFrame:
    """Profile each column with null and exact distinct counts.

    String columns also get empty and space-padded counts and a maximum length.

    A single scan unpivots rows into (column, value) cells. Duplicate cells are aggregated before the
    shuffle, and the metrics are computed from the distinct values.
    """
    dtypes = dict(df.dtypes)
    value_cols = {
        dtype: f"value_{i}"
        for i, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }

    def build_cell(position: int, name: str) -> Column:
        fields = [
            (named(name) if dtype == dtypes[name] else F.lit(None).cast(dtype)).alias(
                value_col
            )
            for dtype, value_col in value_cols.items()
        ]
        return F.struct(
            F.lit(position).alias("position"),
            named(name).isNull().alias("missing"),
            *fields,
        )

    cells = df.select(
        F.inline(F.array(*[build_cell(i, name) for i, name in enumerate(dtypes)]))
    )
    value_counts = cells.groupBy(*cells.columns).agg(F.count("*").alias("n"))
    # Ensure every column appears in the output, even if the table is empty.
    zero_counts = df.sparkSession.range(len(dtypes), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("n")
    )
    text = F.col(value_cols["string"])

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    is_string = F.get(
        F.lit([dtype == "string" for dtype in dtypes.values()]), "position"
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.get(F.lit(list(dtypes)), "position").alias("column_name"),
            F.sum("n").alias("n_rows"),
            count_rows_where(F.col("missing")).alias("n_null"),
            F.count_if(~F.col("missing")).alias("n_distinct"),
            F.when(is_string, count_rows_where(text == "")).alias("n_empty"),
            F.when(
                is_string, count_rows_where(text.startswith(" ") | text.endswith(" "))
            ).alias("n_padded"),
            F.max(F.length(text)).cast("long").alias("max_length"),
        )
        .drop("position")
    )


def schema_drift(
    crawled: DataFrame, mapping: Sequence[FieldMapping] = RECORD_MAPPING
) -> DataFrame:
    """Report the inferred type, type changes and declared-type mismatches per column and arrival day."""
    rows = with_non_null_column(drop_header_rows(crawled), "day", arrival_day())
    declared_type = F.get(F.lit([m.source_type for m in mapping]), "position")
    n_mismatches = (
        F.when(declared_type == "long", F.col("n_double") + F.col("n_string"))
        .when(declared_type == "double", F.col("n_string"))
        .otherwise(0)
    )
    previous_type = F.lag("inferred_type").over(
        Window.partitionBy("column_name").orderBy("day")
    )
    return infer_types(rows, [m.source for m in mapping], by=["day"]).select(
        "day",
        "column_name",
        "inferred_type",
        previous_type.alias("previous_type"),
        F.coalesce(previous_type != F.col("inferred_type"), F.lit(False)).alias(
            "changed"
        ),
        n_mismatches.alias("n_unfit"),
    )


def arrival_lags(signals: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Summarise the lag in hours between event time and arrival for each source.

    The exact median comes from a histogram of whole hours, which avoids sorting each source's rows.
    """
    lag, n = F.col("lag"), F.col("n")
    n_timed = F.when(lag.isNotNull(), n).otherwise(0)
    window = Window.partitionBy("source")
    histogram = (
        signals.groupBy(
            "source", (arrival_hour() - epoch_hour(event_time())).alias("lag")
        )
        .agg(F.count("*").alias("n"))
        .withColumn(
            "past_middle",
            2 * F.sum(n_timed).over(window.orderBy(lag)) >= F.sum(n_timed).over(window),
        )
    )
    return histogram.groupBy("source").agg(
        F.sum(n_timed).alias("n_timed"),
        F.sum(n - n_timed).alias("n_untimed"),
        F.sum(F.when(lag < 0, n).otherwise(0)).alias("n_early"),
        F.sum(F.when(lag >= late_hours, n).otherwise(0)).alias("n_late"),
        F.min(F.when(F.col("past_middle"), lag)).alias("median_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )


def missing_hours(signals: DataFrame) -> DataFrame:
    """Find ranges of hours with no rows between the first and last arrival hour.

    The window is partitioned by month; only each month's first and last hour are compared across months.
    """
    hours = (
        signals.select(*HOUR_PARTITION_COLUMNS)
        .distinct()
        .select(*HOUR_PARTITION_COLUMNS[:2], arrival_hour().alias("hour"))
        .dropna(subset="hour")
    )
    month_window = Window.partitionBy(*HOUR_PARTITION_COLUMNS[:2]).orderBy("hour")
    within_month = hours.select(
        F.col("hour").alias("before"), F.lead("hour").over(month_window).alias("after")
    )
    across_months = (
        hours.groupBy(*HOUR_PARTITION_COLUMNS[:2])
        .agg(F.min("hour").alias("first"), F.max("hour").alias("before"))
        .select("before", F.lead("first").over(Window.orderBy("first")).alias("after"))
    )
    before, after = F.col("before"), F.col("after")
    return (
        within_month.unionByName(across_months)
        .filter(after - before > 1)
        .select(
            hour_start(before + 1).alias("first_missing"),
            hour_start(after - 1).alias("last_missing"),
            (after - before - 1).alias("n_hours"),
        )
    )


def profile_curated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of ``curated_signals`` for nulls, empty strings, cardinality and length."""
    return column_profiles(load_signals(spark, data_dir))


def crawled_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each string column of ``crawled_rows`` from all its tokens."""
    return infer_types(
        drop_header_rows(load_table(spark, data_dir, "crawled_rows")), RAW_COLUMNS
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a column of ``crawled_rows`` changes type or violates its declared type."""
    return schema_drift(load_table(spark, data_dir, "crawled_rows"))


def arrival_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag per source, which shows how long to expect late data for a given day."""
    return arrival_lags(load_signals(spark, data_dir))


def find_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours in which no rows arrived in ``curated_signals``."""
    return missing_hours(load_signals(spark, data_dir))
