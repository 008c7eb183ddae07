"""Load exported files into the raw zone through a batch endpoint."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.functions.columns import text_digest, line_size_bytes
from feedmill.operators.numbering import LINES_PER_BLOCK, block_offsets, with_line_block
from feedmill.operators.partitions import raw_zone_partitions
from feedmill.session import observe_metrics
from feedmill.sinks.endpoint import (
    BATCH_SIZE,
    EndpointFactory,
    StandInEndpoint,
    put_batches,
)
from feedmill.sinks.files import append_to_raw_zone, store
from feedmill.sinks.landing import Landings, read_landed
from feedmill.sinks.raw_files import read_flushes, write_flushes, write_raw_files
from feedmill.sources.manifest import Manifest
from feedmill.sources.parquet import load_table
from feedmill.sources.text import (
    lines_checksum,
    add_line_numbers,
    read_lines,
    read_numbered_lines,
)
from feedmill.streaming.buffering import FlushPolicy, assign_buffers

LINE_KEY = ["file_name", "line_no"]

_EXPORT_NAMES = {"file_path": "file_name", "modified_at": "uploaded_at"}
_LEDGER_METADATA_COLUMNS = ["n_bytes", "uploaded_at", "n_lines", "checksum"]
_LEDGER_SCHEMA = "file_name string, n_bytes long, uploaded_at timestamp, n_lines long, checksum decimal(38), load long"


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in ``folder`` as rows of file_name, line_no, uploaded_at and line."""
    return read_numbered_lines(spark, folder).withColumnsRenamed(_EXPORT_NAMES)


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Read every line in the raw zone, with its ``file_path`` and the four arrival partition columns."""
    return raw_zone_partitions(read_lines(spark, raw_zone))


def with_rejections(lines: DataFrame, rejections: DataFrame) -> DataFrame:
    """Flag the lines listed in the ``rejections`` log so that :class:`StandInEndpoint` rejects them."""
    error_codes = rejections.groupBy(*LINE_KEY).agg(
        F.min("error_code").alias("refuse_with")
    )
    return lines.join(error_codes, LINE_KEY, "left")


def load_lines(
    lines: DataFrame,
    raw_zone: str,
    connect: EndpointFactory = StandInEndpoint,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Send all lines and write the accepted ones to the raw zone, partitioned by the hour of ``uploaded_at``.

    The raw zone is created if it does not exist. Sending and writing run in one stage without a shuffle,
    and a failed batch or retry aborts the stage before any file becomes visible.
    """
    accepted_lines = put_batches(
        lines, connect, batch_size, keep=["uploaded_at", "line"]
    )
    append_to_raw_zone(accepted_lines, "uploaded_at", raw_zone)


def find_unsent_lines(
    export_lines: DataFrame, landed: DataFrame, block_size: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return the export lines that are missing from ``landed``.

    Raw files carry no lineage, so lines are matched by content: if a line was loaded ``n`` times, its
    first ``n`` occurrences by file name and line number count as sent. Duplicates are ranked per block
    to avoid skew, even when one repeated line fills entire files.
    """
    block_keys = ["file_name", "line_block"]
    join_keys = ["text", *block_keys]
    hashed_lines = with_line_block(export_lines, block_size).withColumn(
        "text", text_digest("line")
    )
    loaded_counts = landed.groupBy(text_digest("line").alias("text")).agg(
        F.count("*").alias("n_landed")
    )
    pending_blocks = (
        block_offsets(hashed_lines, ["text"], block_keys)
        .join(loaded_counts, "text", "left")
        .withColumn("n_done", F.coalesce("n_landed", F.lit(0)) - F.col("rows_before"))
        .filter(F.col("n_done") < F.col("block_rows"))
        .select(*join_keys, "n_done")
    )
    return (
        hashed_lines.join(pending_blocks, join_keys)
        .withColumn(
            "copy_no",
            F.row_number().over(Window.partitionBy(*join_keys).orderBy("line_no")),
        )
        .filter(F.col("copy_no") > F.col("n_done"))
        .select(*export_lines.columns)
    )


def resume_load(
    export_lines: DataFrame,
    raw_zone: str,
    connect: EndpointFactory = StandInEndpoint,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Load only the export lines missing from ``raw_zone``, and return them.

    Existing files are not modified. This is safe after a load interrupted at any point, and is
    idempotent: running it again sends nothing.
    """
    spark = export_lines.sparkSession
    storage.make_folder(spark, raw_zone)
    unsent_lines = storage.materialize(
        find_unsent_lines(export_lines, read_lines(spark, raw_zone)), "unsent"
    )
    if not unsent_lines.isEmpty():
        load_lines(unsent_lines, raw_zone, connect, batch_size)
    return unsent_lines.select(*LINE_KEY, "line")


def load_new_exports(
    spark: SparkSession,
    folder: str,
    raw_zone: str,
    ledger_path: str,
    connect: EndpointFactory = StandInEndpoint,
    batch_size: int = BATCH_SIZE,
    rejections: DataFrame | None = None,
    flush_bytes: int | None = None,
    buffer_per_export: bool = False,
) -> int:
    """Incrementally load the files in ``folder`` into ``raw_zone`` and return how many were pending.

    Lines and their ledger entries are committed atomically, so an interrupted run is safe to retry
    and only pending files are opened. If a file was appended to, only its new lines are sent; if it was
    rewritten, all of them are. Only the first load into a non-empty raw zone is compared against it
    line by line. ``rejections`` is passed to :func:`with_rejections`.

    A raw file is rolled over once it reaches ``flush_bytes``. By default each task writes its own files
    without a shuffle; for ``buffer_per_export``, see :func:`send_through_buffers`.
    """
    storage.make_folder(spark, raw_zone)
    scratch = storage.ScratchSpace()
    landings = Landings(spark, f"{ledger_path}/landings")
    entries_path = f"{ledger_path}/files"
    manifest = Manifest.walk(spark, folder, scratch)
    if landings.note.get("listing") == manifest.checksum:
        scratch.free_all()
        return 0
    needs_bootstrap = (
        not landings.count
        and next(storage.list_data_files(spark, raw_zone), None) is not None
    )
    entries_by_file = read_landed(spark, entries_path, _LEDGER_SCHEMA).groupBy(
        F.col("file_name").alias("file_path")
    )
    latest_entries = entries_by_file.agg(
        F.max_by(F.struct(*_LEDGER_METADATA_COLUMNS), "load").alias("landed")
    )
    is_loaded = (F.col("landed.n_bytes") == F.col("n_bytes")) & (
        F.col("landed.uploaded_at") == F.col("modified_at")
    )
    pending = (
        manifest.files.filter("n_bytes > 0")
        .join(latest_entries, "file_path", "left")
        .filter(~is_loaded.eqNullSafe(True))
    )
    pending, observation = observe_metrics(pending, n_known=F.count("landed"))
    pending = Manifest.of(manifest.root, pending, scratch)

    for file_batch, is_last in (
        [(pending, True)]
        if needs_bootstrap and pending.n_files
        else pending.steps(scratch)
    ):
        batch_dfs = (file_batch.files, *add_line_numbers(file_batch, "modified_at"))
        files, lines, file_stats = (
            df.withColumnsRenamed(_EXPORT_NAMES) for df in batch_dfs
        )
        if needs_bootstrap:
            lines = find_unsent_lines(lines, read_lines(spark, raw_zone))
        elif observation.get["n_known"]:
            lines = _skip_landed_prefix(lines, files)
        if rejections is not None:
            lines = with_rejections(lines, rejections)
        if buffer_per_export:
            flush_policy = FlushPolicy(flush_bytes or FlushPolicy.max_bytes)
            write_lines = partial(
                send_through_buffers, lines, connect, batch_size, flush_policy
            )
        else:
            accepted_lines = put_batches(
                lines, connect, batch_size, keep=["uploaded_at", "line"]
            )
            write_lines = partial(
                write_raw_files, accepted_lines, "uploaded_at", flush_bytes=flush_bytes
            )
        new_entries = files.join(file_stats, "file_name", "left").withColumn(
            "load", F.lit(landings.count)
        )
        writers = {
            raw_zone: write_lines,
            entries_path: new_entries.to(
                StructType.fromDDL(_LEDGER_SCHEMA)
            ).write.parquet,
        }
        landings.land(
            writers, partial(dict, listing=manifest.checksum if is_last else None)
        )
    scratch.free_all()
    return pending.n_files


def send_through_buffers(
    lines: DataFrame,
    connect: EndpointFactory,
    batch_size: int,
    rule: FlushPolicy,
    path: str,
) -> list[str]:
    """Send each export in line order and write its accepted lines as one raw file per buffer flush.

    Buffers fill in order of acceptance, so retried lines follow the rest of their batch. An export's
    batches and files are both distributed across all tasks. Used as a writer for :meth:`Landings.land`.
    """
    scratch = storage.ScratchSpace()
    keep_columns = ["file_name", "uploaded_at", "batch_no", "position", "line"]
    send_order = 2 * F.col("batch_no") + F.col("error_code").isNotNull().cast("int")
    accepted_lines = put_batches(
        lines, connect, batch_size, file_column="file_name", keep=keep_columns
    ).select(
        F.col("file_name").alias("shard"),
        F.col("uploaded_at").alias("arrived_at"),
        (send_order * batch_size + F.col("position")).alias("record_id"),
        "line",
    )
    accepted_lines, observation = observe_metrics(
        accepted_lines, n_records=F.count("*")
    )
    accepted_lines = scratch.store(accepted_lines, "accepted")
    buffers = assign_buffers(
        accepted_lines, observation.get["n_records"], rule, scratch
    ).withColumnRenamed("buffer_no", "flush_no")
    buffered_lines = accepted_lines.join(buffers, ["shard", "record_id"]).withColumn(
        "opened_at", F.col("arrived_at")
    )
    attempts = write_flushes(buffered_lines, path)
    scratch.free_all()
    return attempts


def read_export_lineage(
    spark: SparkSession, raw_zone: str, ledger_path: str
) -> DataFrame:
    """Read lines loaded through buffers, with their source ``file_name``, ``flush_no``, ``position`` and partition."""
    shards = (
        read_landed(spark, f"{ledger_path}/files", "file_name string")
        .distinct()
        .toDF("shard")
    )
    return read_flushes(spark, raw_zone, shards).withColumnRenamed("shard", "file_name")


def _skip_landed_prefix(lines: DataFrame, pending_files: DataFrame) -> DataFrame:
    """Skip each file's leading lines if their checksum matches the previously loaded version of the file."""
    loaded_files = pending_files.select(
        "file_name", "landed.n_lines", "landed.checksum"
    ).dropna()
    prefixes = (
        lines.join(loaded_files, "file_name")
        .filter(F.col("line_no") <= F.col("n_lines"))
        .groupBy(*loaded_files.columns)
    )
    appended_files = (
        prefixes.agg(lines_checksum().alias("found"))
        .filter("found = checksum")
        .select("file_name", "n_lines")
    )
    lines_with_offsets = lines.join(
        storage.materialize(appended_files, "grown"), "file_name", "left"
    )
    return lines_with_offsets.filter(
        F.col("line_no") > F.coalesce("n_lines", F.lit(0))
    ).drop("n_lines")


def send_with_receipts(
    lines: DataFrame,
    connect: EndpointFactory,
    receipts_path: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Send each file in line order, then write and return one receipt per batch."""
    derived_columns = {"size": line_size_bytes("line")}
    keep_columns = [*LINE_KEY, "batch_no", "size"]
    sent_lines = put_batches(
        lines,
        connect,
        batch_size,
        file_column="file_name",
        keep=keep_columns,
        derived=derived_columns,
    )
    receipts = sent_lines.groupBy("file_name", "batch_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count("*").alias("n_records"),
        F.sum("size").alias("n_bytes"),
        F.count("error_code").alias("n_resent"),
    )
    return store(receipts, receipts_path)


def send_with_resend_log(
    lines: DataFrame,
    connect: EndpointFactory,
    log_path: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Send each file in line order, then write and return one row per retried line."""
    position_columns = [*LINE_KEY, "batch_no", "position"]
    sent_lines = put_batches(
        lines,
        connect,
        batch_size,
        file_column="file_name",
        keep=[*position_columns, "line"],
    )
    retried_lines = sent_lines.filter(F.col("error_code").isNotNull()).select(
        *position_columns, "error_code", "line"
    )
    return store(retried_lines, log_path)


def _load_exports_with_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "export_lines").select(*LINE_KEY, "line")
    return with_rejections(lines, load_table(spark, data_dir, "put_rejections"))


def batch_put_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send ``export_lines`` in batches of 500, replaying ``put_rejections``, and return the stored receipts."""
    receipts_path = storage.work_folder(spark, "receipts")
    return send_with_receipts(
        _load_exports_with_rejections(spark, data_dir), StandInEndpoint, receipts_path
    )


def resend_refused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send ``export_lines``, replaying ``put_rejections``, and return the retried lines."""
    log_path = storage.work_folder(spark, "resends")
    return send_with_resend_log(
        _load_exports_with_rejections(spark, data_dir), StandInEndpoint, log_path
    )
