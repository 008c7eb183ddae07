"""Keyed tables that are continuously updated from the delivery stream.

These jobs handle arbitrarily late records, so they use no watermark. Their state grows with the
number of groups, while the cost of a micro-batch depends only on the groups it updates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill import storage
from feedmill.functions.columns import pushdown_barrier, line_size_bytes
from feedmill.functions.delimited import FEED_DIALECT
from feedmill.functions.sketches import distinct_estimate, distinct_sketch
from feedmill.functions.times import epoch_hour, event_time, hour_start
from feedmill.operators.mapping import apply_mapping, filter_non_empty
from feedmill.operators.parsing import parse_records
from feedmill.operators.skew import deduplicate_within_batch
from feedmill.schema import COUNTED_COLUMNS, HEADER_NAMES, RECORD_MAPPING
from feedmill.sinks.keyed import KeyedTable
from feedmill.streaming import runs
from feedmill.streaming.delivery import read_delivery_stream, reject_malformed

MAX_DELAY_HOURS = 24

LiveTable = tuple[KeyedTable, list[StreamingQuery]]


def parse_labelled_records(stream: DataFrame) -> DataFrame:
    """Return typed records with a non-empty signal, including ``record_id`` and ``arrived_at``."""
    records_df = apply_mapping(
        parse_records(stream), RECORD_MAPPING, carry=["record_id", "arrived_at"]
    )
    return filter_non_empty(records_df, "signal")


def start_live_table(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Start upserting a streaming aggregation into a keyed table under ``folder``."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, keys
    )
    return table, [
        runs.upsert_changes(aggregated_df, table, f"{folder}/progress/table", interval)
    ]


def await_and_read(live_table: LiveTable) -> DataFrame:
    """Wait for a job started without a trigger interval to finish, then read its table."""
    table, queries = live_table
    runs.finish(*queries)
    return table.read()


def _deduplicate(df: DataFrame) -> DataFrame:
    return deduplicate_within_batch(df, df.columns).dropDuplicates()


def count_signals(
    stream: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the exact count of distinct organisations per signal and quarantine malformed lines.

    Structured Streaming does not support distinct aggregations, so (signal, organisation) pairs
    are deduplicated before counting.
    """
    pairs_df = _deduplicate(parse_labelled_records(stream).select(*COUNTED_COLUMNS))
    counts_df = pairs_df.groupBy("signal").agg(F.count("orgs_bvid").alias("orgs_count"))
    table, queries = start_live_table(counts_df, ["signal"], folder, interval)
    rejects_query = reject_malformed(
        stream, f"{folder}/rejects", f"{folder}/progress/rejects", interval
    )
    return table, [*queries, rejects_query]


def count_signals_hourly(
    stream: DataFrame,
    folder: str,
    interval: str | None = None,
    max_delay_hours: int = MAX_DELAY_HOURS,
) -> LiveTable:
    """Maintain exact counts per signal and event hour, and quarantine late or undated records.

    Lateness is based on each record's arrival time rather than a watermark, so the result does not
    depend on micro-batch boundaries.
    """
    event_ts = F.col("happened_at")
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros(event_ts)
    reject_reason = F.when(event_ts.isNull(), "no_event_time").when(
        delay_micros > max_delay_hours * 3_600_000_000, "late"
    )
    timestamped_df = parse_labelled_records(stream).withColumn(
        "happened_at", pushdown_barrier(event_time())
    )
    records_df = timestamped_df.withColumn("reason", reject_reason)
    keys = ["signal", "hour_start"]
    on_time_df = records_df.filter(F.col("reason").isNull()).withColumn(
        "hour_start", _truncate_to_hour(event_ts)
    )

    # Union all records with the deduplicated organisations to get both counts in one aggregation.
    distinct_orgs_df = _deduplicate(on_time_df.select(*keys, "orgs_bvid"))
    combined_df = on_time_df.select(*keys, F.lit(1).alias("record")).unionByName(
        distinct_orgs_df, allowMissingColumns=True
    )
    counts_df = combined_df.groupBy(*keys).agg(
        F.count("record").alias("n_records"), F.count("orgs_bvid").alias("orgs_count")
    )
    table, queries = start_live_table(counts_df, keys, folder, interval)
    rejected_df = records_df.filter(F.col("reason").isNotNull())
    rejects_query = runs.append_files(
        rejected_df, f"{folder}/set_aside", f"{folder}/progress/set_aside", interval
    )
    return table, [*queries, rejects_query]


def _truncate_to_hour(timestamp: Column) -> Column:
    return hour_start(epoch_hour(timestamp))


def track_sightings(
    stream: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Track the first record to arrive and the latest arrival time per signal and organisation."""
    sightings_df = (
        filter_non_empty(parse_labelled_records(stream), "orgs_bvid")
        .groupBy(*COUNTED_COLUMNS)
        .agg(
            F.min(F.struct("arrived_at", "record_id", "source")).alias("first"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count("*").alias("n_records"),
        )
        .select(
            *COUNTED_COLUMNS,
            *[
                F.col(f"first.{c}").alias(f"first_{c}")
                for c in ("record_id", "arrived_at", "source")
            ],
            "last_arrived_at",
            "n_records",
        )
    )
    return start_live_table(sightings_df, COUNTED_COLUMNS, folder, interval)


def monitor_shards(
    stream: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain volume and parse failure metrics per shard and arrival hour."""
    line = F.col("line")
    has_expected_width = F.col("fits")
    keys = ["shard", "hour_start"]
    lines_df = stream.withColumns(
        {
            "hour_start": _truncate_to_hour(F.col("arrived_at")),
            "fits": FEED_DIALECT.has_width(line, len(HEADER_NAMES)),
        }
    )
    metrics_df = lines_df.groupBy(*keys).agg(
        F.count("*").alias("n_lines"),
        F.sum(line_size_bytes(line)).alias("n_bytes"),
        F.max(line_size_bytes(line)).alias("max_bytes"),
        F.count_if(
            has_expected_width & ~FEED_DIALECT.is_header(line, HEADER_NAMES)
        ).alias("n_records"),
        F.count_if(~has_expected_width & (line != "")).alias("n_malformed"),
    )
    return start_live_table(metrics_df, keys, folder, interval)


def estimate_recent_orgs(
    stream: DataFrame,
    folder: str,
    interval: str | None = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> LiveTable:
    """Maintain approximate distinct organisation counts per signal over sliding arrival-time windows.

    Each window's state is a single HyperLogLog sketch, regardless of cardinality.
    """
    windowed = parse_labelled_records(stream).groupBy(
        "signal", F.window("arrived_at", window_duration, slide_duration)
    )
    estimates_df = windowed.agg(
        F.count("*").alias("n_records"),
        distinct_estimate(distinct_sketch(F.col("orgs_bvid"))).alias("orgs_estimate"),
    ).select(
        "signal",
        F.col("window.start").alias("window_start"),
        "n_records",
        "orgs_estimate",
    )
    return start_live_table(estimates_df, ["signal", "window_start"], folder, interval)


def stream_hourly_orgs_per_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations per signal and event hour in ``stream_records``, excluding records over a day late."""
    folder = storage.work_folder(spark, "hourly_counts")
    return await_and_read(
        count_signals_hourly(read_delivery_stream(spark, data_dir), folder)
    )


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each organisation was first and last seen per signal in ``stream_records``."""
    folder = storage.work_folder(spark, "sightings")
    return await_and_read(
        track_sightings(read_delivery_stream(spark, data_dir), folder)
    )


def stream_shard_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the volume and parse failures of ``stream_records`` per shard and hour."""
    folder = storage.work_folder(spark, "shard_health")
    return await_and_read(monitor_shards(read_delivery_stream(spark, data_dir), folder))


def stream_approx_orgs_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organisations per signal in ``stream_records`` over sliding 24-hour windows."""
    folder = storage.work_folder(spark, "recent_orgs")
    return await_and_read(
        estimate_recent_orgs(read_delivery_stream(spark, data_dir), folder)
    )
