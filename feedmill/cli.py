"""Command-line interface with subcommands for each stage and for the end-to-end pipeline."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedmill.feed import Classifier, Curation
from feedmill.plans import crawling, curation, loading, publishing, raw_zone, retention
from feedmill.plans.end_to_end import (
    PipelineConfig,
    run_pipeline,
    run_streaming_pipeline,
)
from feedmill.plans.targets import crawl_targets
from feedmill.schema import EXPORT_SCHEMA, LANDED_SCHEMA, STREAM_SCHEMA
from feedmill.session import build_session
from feedmill.sinks.endpoint import BATCH_SIZE, StandInEndpoint
from feedmill.sinks.files import write_parquet
from feedmill.sources import catalog
from feedmill.sources.follower import TreeFollower
from feedmill.sources.inbox import stream_inbox
from feedmill.sources.streams import stream_parquet
from feedmill.streaming import delivery, live_counts, runs
from feedmill.streaming.buffering import FlushPolicy
from feedmill.streaming.deadlines import DEADLINE, DeadlineMonitor
from feedmill.streaming.forwarding import Forwarder
from feedmill.streaming.open_buffers import BufferedDelivery

ParsedArgs = argparse.Namespace


def _read_record_stream(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    if args.archive is None:
        return stream_parquet(spark, args.inbox, STREAM_SCHEMA)
    return stream_inbox(spark, args.inbox, args.archive, STREAM_SCHEMA)


def _run(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Run the batch pipeline: load, crawl, curate, count and publish."""
    config = PipelineConfig(
        args.exports,
        args.root,
        args.database,
        args.table,
        args.batch_size,
        args.endpoint,
    )
    config = replace(
        config, flush_bytes=args.flush_bytes, buffer_per_export=args.buffer_per_export
    )
    config = replace(
        config,
        classifier=args.classifier,
        curation=args.curation,
        count_from=args.count_from,
    )
    return run_pipeline(spark, config)


def _run_stream(spark: SparkSession, args: ParsedArgs) -> None:
    """Ingest a stream of Parquet record files, then crawl, curate, count and publish after each micro-batch."""
    config = PipelineConfig(
        None,
        args.root,
        args.database,
        args.table,
        classifier=args.classifier,
        curation=args.curation,
    )
    config = replace(
        config,
        flush_bytes=args.flush_bytes,
        flush_interval=args.interval,
        count_from=args.count_from,
    )
    runs.finish(run_streaming_pipeline(_read_record_stream(spark, args), config))


def _load_exported_files(spark: SparkSession, args: ParsedArgs) -> None:
    """Load exported files into the raw zone, skipping those the ledger records as already landed."""
    paths = (args.exports, args.raw_zone, args.ledger)
    buffer_options = (args.flush_bytes, args.buffer_per_export)
    loading.load_new_exports(
        spark, *paths, args.endpoint, args.batch_size, None, *buffer_options
    )


def _crawl_raw_zone(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Infer the raw zone's schema and register it as a catalog table."""
    catalog.create_database(spark, args.database)
    return crawling.crawl_records(
        spark, args.raw_zone, args.database, args.table, args.classifier
    )


def _crawl_targets(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Register each target, given as name=folder, using the first matching classifier."""
    catalog.create_database(spark, args.database)
    classifiers = [
        Classifier.from_json(json.dumps(settings))
        for settings in json.loads(args.classifiers)
    ]
    return crawl_targets(
        spark,
        dict(target.split("=", 1) for target in args.targets),
        classifiers,
        args.database,
    )


def _curate_full_refresh(spark: SparkSession, args: ParsedArgs) -> None:
    """Overwrite the curated Parquet output with all records from the raw zone."""
    curation.curate_files(
        spark, args.raw_zone, args.target, args.rejects, args.classifier, args.curation
    )


def _curate_incremental(spark: SparkSession, args: ParsedArgs) -> None:
    """Append records from raw files added since the last run."""
    paths = (args.raw_zone, args.target, args.rejects, args.checkpoint)
    curation.curate_new_files(
        spark, *paths, args.run_no, args.classifier, args.curation
    )


def _curate_table(spark: SparkSession, args: ParsedArgs) -> None:
    """Curate a crawled catalog table to Parquet, as a full refresh or an incremental append of new files."""
    job_args = (spark, args.job_name, args.database, args.table, args.target)
    if args.run_no is None:
        curation.curate_table(*job_args, args.curation, args.rejects)
    else:
        curation.curate_table_increment(
            *job_args, args.run_no, args.rejects, args.curation
        )


def _expire_partitions(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Drop partitions older than the cutoff date from a curated catalog table and update the result table."""
    counts_table = publishing.open_counts_table(spark, args.result_table)
    return retention.expire_days(
        spark, args.database, args.table, date.fromisoformat(args.cutoff), counts_table
    )


def _publish(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Count organisations per signal in curated Parquet and upsert into the result table."""
    counts_df = publishing.publish_counts(spark, args.pattern, args.result_table)
    return (
        counts_df
        if args.store is None
        else publishing.send_counts(counts_df, args.store)
    )


def _compact(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Compact the small files in each raw zone directory."""
    return raw_zone.compact_files(spark, args.raw_zone)


def _deliver(spark: SparkSession, args: ParsedArgs) -> None:
    """Ingest a stream of Parquet record files into the raw zone."""
    stream_df = _read_record_stream(spark, args)
    runs.finish(
        delivery.deliver(
            stream_df, args.raw_zone, args.checkpoint, args.interval, args.flush_bytes
        )
    )


def _deliver_files(spark: SparkSession, args: ParsedArgs) -> None:
    """Watch a directory tree of text files and ingest each line into the raw zone exactly once."""
    follower = TreeFollower(spark, args.tree, f"{args.checkpoint}/files")
    paths = (args.raw_zone, f"{args.checkpoint}/delivered")
    follower.feed(
        delivery.deliver(
            follower.lines(), *paths, runs.IMMEDIATE_TRIGGER, args.flush_bytes
        ),
        args.poll_seconds,
    )


def _deliver_buffered(spark: SparkSession, args: ParsedArgs) -> None:
    """Buffer a stream of Parquet record files by shard and write one raw file per flush."""
    writer = BufferedDelivery(
        spark,
        args.raw_zone,
        args.checkpoint,
        FlushPolicy(args.flush_bytes, args.flush_seconds),
    )
    runs.finish(
        writer.start(_read_record_stream(spark, args), args.interval, args.idle_seconds)
    )
    if args.close:
        writer.close()


def _forward(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Forward a Parquet record stream to an endpoint with stable keys, storing a receipt per batch."""
    forwarder = Forwarder(spark, args.folder, args.endpoint, args.batch_size)
    runs.finish(forwarder.start(_read_record_stream(spark, args), args.interval))
    return forwarder.receipts().drop("record_ids")


def _monitor_delivery_deadlines(spark: SparkSession, args: ParsedArgs) -> None:
    """Check that uploaded lines land by the deadline. Parquet files from both inboxes are archived in the job directory."""
    exports_df = stream_inbox(
        spark, args.exports_inbox, f"{args.folder}/read/exports", EXPORT_SCHEMA
    )
    landings_df = stream_inbox(
        spark, args.landings_inbox, f"{args.folder}/read/landings", LANDED_SCHEMA
    )
    monitor = DeadlineMonitor(
        spark, args.folder, timedelta(seconds=args.deadline_seconds), args.tolerance
    )
    (runs.finish if args.interval else runs.drain)(
        monitor.start(exports_df, landings_df, args.interval or runs.IMMEDIATE_TRIGGER)
    )


def _run_streaming_counts(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Incrementally update the signal counts from a stream of Parquet record files."""
    stream_df = stream_parquet(spark, args.inbox, STREAM_SCHEMA)
    return live_counts.await_and_read(
        live_counts.count_signals(stream_df, args.folder, args.interval)
    )


def _run_report(spark: SparkSession, args: ParsedArgs) -> DataFrame | None:
    """Run a report, given as module:function, on a data directory and show or write the result."""
    report_df = args.function(spark, args.data_dir)
    return report_df if args.out is None else write_parquet(report_df, args.out)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    parser.add_argument(
        "--job-name", default="feedmill", help="the name of the Spark application"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run_cmd = add_command("run", _run, "exports", "root")
    run_stream_cmd = add_command("run-stream", _run_stream, "inbox", "root")
    for cmd in (run_cmd, run_stream_cmd):
        cmd.add_argument("--database", default=PipelineConfig.database)
        cmd.add_argument("--table", default=PipelineConfig.table)
        cmd.add_argument(
            "--count-from",
            type=date.fromisoformat,
            help="leave earlier arrival days uncounted",
        )
    load_cmd = add_command(
        "load", _load_exported_files, "exports", "raw_zone", "ledger"
    )
    for cmd in (run_cmd, load_cmd):
        cmd.add_argument(
            "--buffer-per-export",
            action="store_true",
            help="keep each export's lines in order",
        )
    forward_cmd = add_command("forward", _forward, "inbox", "folder")
    for cmd in (run_cmd, load_cmd, forward_cmd):
        cmd.add_argument("--batch-size", type=int, default=BATCH_SIZE)
        cmd.add_argument(
            "--endpoint",
            type=pkgutil.resolve_name,
            default=StandInEndpoint,
            help="a client, as module:class",
        )
    crawl_cmd = add_command("crawl", _crawl_raw_zone, "raw_zone", "database", "table")
    crawl_targets_cmd = add_command("crawl-targets", _crawl_targets, "database")
    crawl_targets_cmd.add_argument("classifiers", help="a JSON list of classifiers")
    crawl_targets_cmd.add_argument("targets", nargs="+")
    curate_cmd = add_command(
        "curate", _curate_full_refresh, "raw_zone", "target", "rejects"
    )
    curate_new_cmd = add_command(
        "curate-new", _curate_incremental, "raw_zone", "target", "rejects", "checkpoint"
    )
    curate_new_cmd.add_argument("run_no", type=int)
    curate_table_cmd = add_command(
        "curate-table", _curate_table, "database", "table", "target"
    )
    curate_table_cmd.add_argument(
        "--rejects", help="a folder for malformed lines, by default beside the target"
    )
    curate_table_cmd.add_argument(
        "--run-no", type=int, help="append only the new files, stamped with this number"
    )
    for cmd in (run_cmd, run_stream_cmd, crawl_cmd, curate_cmd, curate_new_cmd):
        help_text = "JSON with any of header, header_mode, ignore_header_case and dialect (sep, quote, trim)"
        cmd.add_argument(
            "--classifier",
            type=Classifier.from_json,
            default=Classifier(),
            help=help_text,
        )
    for cmd in (run_cmd, run_stream_cmd, curate_cmd, curate_new_cmd, curate_table_cmd):
        help_text = "JSON with any of mapping (source, type, target, type) and on_mismatch (null, keep, error)"
        cmd.add_argument(
            "--curation", type=Curation.from_json, default=Curation(), help=help_text
        )
    add_command(
        "expire", _expire_partitions, "database", "table", "cutoff", "result_table"
    )
    publish_cmd = add_command("publish", _publish, "pattern", "result_table")
    publish_cmd.add_argument(
        "--store",
        type=pkgutil.resolve_name,
        help="also send the table to a client, as module:class",
    )
    add_command("compact", _compact, "raw_zone")

    deliver_cmd = add_command("deliver", _deliver, "inbox", "raw_zone", "checkpoint")
    deliver_files_cmd = add_command(
        "deliver-files", _deliver_files, "tree", "raw_zone", "checkpoint"
    )
    deliver_files_cmd.add_argument(
        "--poll-seconds",
        type=float,
        help="keep looking for new files; by default look once",
    )
    deliver_buffered_cmd = add_command(
        "deliver-buffered", _deliver_buffered, "inbox", "raw_zone", "checkpoint"
    )
    deliver_buffered_cmd.add_argument(
        "--flush-seconds", type=int, default=FlushPolicy.max_seconds
    )
    deliver_buffered_cmd.add_argument(
        "--idle-seconds",
        type=float,
        help="also flush a shard that is silent for this long",
    )
    deliver_buffered_cmd.add_argument(
        "--close",
        action="store_true",
        help="after --drain, flush the buffers that are open",
    )
    deadlines_cmd = add_command(
        "watch-deadlines",
        _monitor_delivery_deadlines,
        "exports_inbox",
        "landings_inbox",
        "folder",
    )
    deadlines_cmd.add_argument(
        "--deadline-seconds", type=float, default=DEADLINE.total_seconds()
    )
    deadlines_cmd.add_argument(
        "--tolerance",
        default="0 seconds",
        help="how far each stream may be out of order",
    )
    for cmd in (
        run_cmd,
        load_cmd,
        deliver_cmd,
        deliver_files_cmd,
        deliver_buffered_cmd,
        run_stream_cmd,
    ):
        cmd.add_argument("--flush-bytes", type=int, default=delivery.FLUSH_BYTES)
    count_live_cmd = add_command("count-live", _run_streaming_counts, "inbox", "folder")
    periodic_cmds = (deliver_cmd, run_stream_cmd, count_live_cmd)
    for cmd in (*periodic_cmds, deliver_buffered_cmd, forward_cmd, deadlines_cmd):
        cmd.add_argument(
            "--interval",
            default=(
                delivery.FLUSH_INTERVAL
                if cmd in periodic_cmds
                else runs.IMMEDIATE_TRIGGER
            ),
        )
        mode_group = cmd.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--drain",
            dest="interval",
            action="store_const",
            help="take what is there, then end",
        )
        if cmd not in (deadlines_cmd, count_live_cmd):
            mode_group.add_argument(
                "--archive",
                help="move the files that are read to this folder, and remember none",
            )

    report_cmd = add_command("report", _run_report)
    report_cmd.add_argument("function", type=pkgutil.resolve_name)
    report_cmd.add_argument("data_dir")
    report_cmd.add_argument("--out", help="a new folder for the rows, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("feedmill").setLevel(logging.INFO)
    result = args.handler(build_session(args.job_name), args)
    if result is not None:
        result.show(100, truncate=False)
