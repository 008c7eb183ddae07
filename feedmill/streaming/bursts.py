"""Sessionize each organisation's signals by event time into bursts of coverage.

Spark's session windows either drop late rows or rewrite every session in every micro-batch. To allow
unbounded lateness, each batch is merged into the stored bursts of only the organisations it contains.
The batch is materialized first so Spark knows when it can broadcast it and avoid shuffling those bursts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.times import HOUR_SECONDS, event_time, floor_divide
from feedmill.operators.mapping import filter_non_empty, with_non_null_column
from feedmill.schema import COUNTED_COLUMNS, CURATED_SCHEMA
from feedmill.sinks.keyed import DELETED, KeyedTable
from feedmill.sources.streams import stream_table
from feedmill.streaming import runs
from feedmill.streaming.live_counts import LiveTable, await_and_read

MAX_GAP_SECONDS = 6 * HOUR_SECONDS

_SCHEMA = (
    "orgs_bvid string, started_at timestamp, ended_at timestamp, n_rows bigint,"
    " signals array<string>"
)


def _aggregate_spans(events: DataFrame, max_gap: int) -> DataFrame:
    """Pre-aggregate events into one span per organisation and tumbling window of ``max_gap`` seconds.

    No gap within a window can split a burst. Spans per organisation are bounded by time range, not row count.
    """
    time_bucket = floor_divide(F.unix_seconds("happened_at"), max_gap).alias("slot")
    return (
        events.groupBy("orgs_bvid", time_bucket)
        .agg(
            F.min("happened_at").alias("started_at"),
            F.max("happened_at").alias("ended_at"),
            F.count("*").alias("n_rows"),
            F.collect_set("signal").alias("signals"),
        )
        .drop("slot")
    )


def _filter_nearby_bursts(
    stored_bursts: DataFrame, spans: DataFrame, max_gap: int
) -> DataFrame:
    """Keep bursts within ``max_gap`` of the time range of ``spans``. Predicate pushdown can then skip older files."""
    start, end = spans.agg(
        F.min(F.unix_seconds("started_at")), F.max(F.unix_seconds("ended_at"))
    ).first()
    earliest, latest = (
        F.timestamp_seconds(F.lit(ts))
        for ts in ((start or 0) - max_gap, (end or 0) + max_gap)
    )
    return stored_bursts.filter(
        (F.col("ended_at") >= earliest) & (F.col("started_at") <= latest)
    )


def compute_burst_changes(
    spans: DataFrame, stored_bursts: DataFrame, max_gap: int
) -> DataFrame:
    """Return upserts for bursts that new ``spans`` create, extend or merge, and tombstones for those they replace."""
    is_new = F.col("is_new")
    existing_bursts = stored_bursts.join(spans, "orgs_bvid", "left_semi").withColumn(
        "is_new", F.lit(False)
    )
    org_window = Window.partitionBy("orgs_bvid").orderBy("started_at", "is_new")
    prev_max_end = F.max("ended_at").over(
        org_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_seconds("started_at") - F.unix_seconds(prev_max_end)
    bursts = (
        spans.withColumn("is_new", F.lit(True))
        .unionByName(existing_bursts)
        .withColumn("opens", gap > max_gap)
        .withColumn("burst_no", F.count_if("opens").over(org_window))
        .groupBy("orgs_bvid", "burst_no")
        .agg(
            F.min("started_at").alias("start"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
            F.array_distinct(F.flatten(F.collect_list("signals"))).alias("signals"),
            F.collect_list(F.when(~is_new, F.col("started_at"))).alias("old_starts"),
            F.bool_or(is_new).alias("changed"),
        )
    )
    return (
        bursts.filter("changed")
        .withColumn(
            "started_at", F.explode(F.array_union(F.array("start"), "old_starts"))
        )
        .withColumn(DELETED, F.col("started_at") != F.col("start"))
        .select(*stored_bursts.columns, DELETED)
    )


def track_bursts(
    signals: DataFrame,
    folder: str,
    interval: str | None = None,
    max_gap: int = MAX_GAP_SECONDS,
) -> LiveTable:
    """Maintain a bursts table from a stream of curated rows. A gap over ``max_gap`` seconds starts a new burst."""
    table = KeyedTable(
        signals.sparkSession, f"{folder}/table", _SCHEMA, ["orgs_bvid", "started_at"]
    )
    timestamped_df = with_non_null_column(
        filter_non_empty(signals, *COUNTED_COLUMNS), "happened_at", event_time()
    )
    events = timestamped_df.select(*COUNTED_COLUMNS, "happened_at")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Row counts are additive, so skip a replayed batch that was committed just before a failure.
        if batch_id > table.last_batch_id:
            scratch = storage.ScratchSpace()
            spans = scratch.store(_aggregate_spans(batch_df, max_gap), "spans")
            table.upsert(
                compute_burst_changes(
                    spans, _filter_nearby_bursts(table.read(), spans, max_gap), max_gap
                ),
                False,
                batch_id,
            )
            scratch.free_all()

    return table, [
        runs.for_each_batch(events, upsert_batch, f"{folder}/progress", interval)
    ]


def stream_org_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ``curated_signals`` stream into bursts per organisation, split at gaps of over 6 hours."""
    signals = stream_table(spark, data_dir, "curated_signals", CURATED_SCHEMA)
    bursts = await_and_read(track_bursts(signals, storage.work_folder(spark, "bursts")))
    return bursts.withColumn("n_signals", F.size("signals").cast("long")).drop(
        "signals"
    )
