"""End-to-end pipeline from exported files or a live stream to published counts."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill import storage
from feedmill.feed import Classifier, Curation
from feedmill.functions.times import arrived_before
from feedmill.operators.partitions import day_key
from feedmill.plans import loading
from feedmill.plans.crawling import Crawler, lines_table
from feedmill.plans.curation import CuratedOutput
from feedmill.plans.publishing import open_counts_table
from feedmill.plans.running_counts import RunningCounts
from feedmill.session import job_description
from feedmill.sinks.endpoint import BATCH_SIZE, EndpointFactory, StandInEndpoint
from feedmill.sources import catalog
from feedmill.streaming import delivery

_INITIAL_STATE = {"run_no": 0, "settings": None, "bookmark": None, "unfinished": []}
_COUNTED_FIELDS = "signal string, orgs_bvid string, run_no int"


@dataclass(frozen=True)
class PipelineConfig:
    """Pipeline settings. Stage paths derive from ``root``, so each stage reads where the previous one wrote.

    If ``exports`` is None, the raw zone is fed by a stream or by external writers. ``refusals`` is an
    optional path to a Parquet rejection log (file_name, line_no, error_code) for the stub endpoint to
    replay. The mapping must produce ``signal``, ``orgs_bvid`` and the three day partition columns.

    With ``buffer_per_export``, each export is written in order to its own raw files. Unless
    ``append_new_files`` is set, a day partition that only gained files is rewritten in full, which
    also compacts its small files.

    Arrival days before ``count_from`` are excluded from the counts, even if they receive late files.
    Records without an arrival day are always counted. The cutoff deletes no files, so it can be moved
    in either direction.
    """

    exports: str | None
    root: str
    database: str = "feedmill"
    table: str = "raw_signals"
    batch_size: int = BATCH_SIZE
    connect: EndpointFactory = StandInEndpoint
    refusals: str | None = None
    classifier: Classifier = Classifier()
    curation: Curation = Curation()
    flush_bytes: int = delivery.FLUSH_BYTES
    flush_interval: str | None = delivery.FLUSH_INTERVAL
    buffer_per_export: bool = False
    append_new_files: bool = False
    count_from: date | None = None

    @property
    def ledger(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def stream_progress(self) -> str:
        return f"{self.root}/delivered"

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/raw"

    @property
    def lines_table(self) -> str:
        return lines_table(self.table)

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"


def load_exports(spark: SparkSession, config: PipelineConfig) -> None:
    """Run only the ingestion stage: send new exports and write them to the raw zone."""
    rejections = (
        None if config.refusals is None else spark.read.parquet(config.refusals)
    )
    paths = (config.exports, config.raw_zone, config.ledger)
    loading.load_new_exports(
        spark,
        *paths,
        config.connect,
        config.batch_size,
        rejections,
        config.flush_bytes,
        config.buffer_per_export,
    )


def run_pipeline(
    spark: SparkSession, config: PipelineConfig, within: Sequence[str] | None = None
) -> DataFrame:
    """Load, crawl, curate, count and publish, then return the result table.

    Runs are incremental and safe to repeat after a failure or when new data arrives. Only new exports
    are sent, and only days with added, modified or deleted raw files are curated and used to update
    the counts. Changing the classifier or curation settings triggers a full rebuild, and a run without
    changes writes nothing. ``within`` optionally lists the only raw folders that may have changed.
    Days that now fall before ``count_from`` are retracted from the counts without being read.
    """
    storage.check_paths_disjoint(
        spark,
        *filter(
            None, [config.exports, config.raw_zone, config.curated, config.rejects]
        ),
    )
    storage.make_folder(spark, config.raw_zone)
    if config.exports is not None:
        with job_description(spark, "load exports"):
            load_exports(spark, config)

    with job_description(spark, "crawl raw zone"):
        catalog.create_database(spark, config.database, f"{config.root}/catalog")
        table_id = (config.database, config.table)
        crawler = Crawler(
            spark,
            config.raw_zone,
            *table_id,
            config.classifier,
            f"{config.root}/crawls",
        )
        crawler.crawl(within if config.exports is None else None, skip_idle=True)

    counts = RunningCounts(
        open_counts_table(spark, config.counts), f"{config.root}/references"
    )
    with job_description(spark, "curate and publish"):
        _process_increment(config, crawler, counts)
    return counts.table.read()


def _process_increment(
    config: PipelineConfig, crawler: Crawler, counts: RunningCounts
) -> None:
    """Curate the changes crawled since the last completed run and apply them to the counts.

    A run journals its day partitions before modifying them, so the next run overwrites any partial
    output, regardless of its settings. The journal is a hidden folder inside the output, so deleting
    the output triggers a full rebuild.
    """
    journal = storage.Journal(crawler.spark, f"{config.curated}/_runs")
    end_bookmark = crawler.bookmark
    last_run = journal.last(_INITIAL_STATE)
    fingerprint = f"{end_bookmark['series']} {config.classifier.to_json()} {config.curation.to_json()}"
    fingerprint = hashlib.sha256(fingerprint.encode()).hexdigest()
    start_bookmark = (
        last_run["bookmark"]
        if last_run["settings"] == fingerprint and counts.is_started
        else None
    )
    changes = crawler.changes_between(start_bookmark, end_bookmark)
    changed_days = changes.days.union(last_run["unfinished"])
    cutoff_days = _days_affected_by_cutoff(crawler, last_run, config.count_from)
    if not changed_days and not cutoff_days:
        return
    can_append = (
        config.append_new_files and start_bookmark is not None and changes.only_added
    )
    can_append = (
        can_append
        and not last_run["unfinished"]
        and changed_days.isdisjoint(cutoff_days)
    )

    journal.append({**last_run, "unfinished": sorted(changed_days | cutoff_days)})
    scratch = storage.ScratchSpace()
    run_no = last_run["run_no"] + 1
    output = CuratedOutput(
        crawler.spark,
        config.curated,
        config.rejects,
        config.classifier,
        config.curation,
    )
    entry = {
        "run_no": run_no,
        "settings": fingerprint,
        "bookmark": end_bookmark,
        "unfinished": [],
    }
    if changed_days:
        manifest = crawler.files_between(
            start_bookmark if can_append else None, end_bookmark, scratch, changed_days
        )
        entry["lines"] = output.write_days(
            manifest, run_no, replacing=None if can_append else changed_days
        )
    new_records = output.read_days(changed_days, _COUNTED_FIELDS).filter(
        F.col("run_no") == run_no
    )
    records = new_records.union(
        output.read_days(cutoff_days - changed_days, _COUNTED_FIELDS)
    )
    records_to_count = records.filter(~arrived_before(config.count_from)).withColumn(
        "day", day_key()
    )
    counts.update(
        records_to_count,
        replacing=cutoff_days if can_append else changed_days | cutoff_days,
    )
    journal.append(
        {**entry, "count_from": config.count_from and config.count_from.isoformat()}
    )
    scratch.free_all()


def _days_affected_by_cutoff(
    crawler: Crawler, last_run: dict, count_from: date | None
) -> set[str]:
    """Return the days newly included or excluded because ``count_from`` changed since the last completed run."""
    previous_cutoff = last_run.get("count_from") and date.fromisoformat(
        last_run["count_from"]
    )
    return (
        set()
        if previous_cutoff == count_from
        else crawler.days_where(
            arrived_before(previous_cutoff) != arrived_before(count_from)
        )
    )


def run_streaming_pipeline(stream: DataFrame, config: PipelineConfig) -> StreamingQuery:
    """Write ``stream`` to the raw zone and run the downstream stages after each micro-batch.

    The first micro-batch after a start lists the whole raw zone. Later ones list only the hour
    partitions they wrote, and append. Counts are published to the table at ``config.counts``. A failed
    micro-batch is retried on restart.
    """
    spark, is_first_batch = stream.sparkSession, True

    def run_downstream_stages(hour_partitions: Sequence[str]) -> None:
        nonlocal is_first_batch
        run_pipeline(
            spark,
            replace(config, append_new_files=True),
            None if is_first_batch else hour_partitions,
        )
        is_first_batch = False

    paths = (config.raw_zone, config.stream_progress)
    return delivery.deliver(
        stream,
        *paths,
        config.flush_interval,
        config.flush_bytes,
        after_landing=run_downstream_stages,
    )
