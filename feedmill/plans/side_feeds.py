"""Crawl and curate feeds of small files with no declared field count, header or column types.

The input is one row per file, with ``file_path`` and ``content``; see ``read_whole_files``.
"""

import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import named
from feedmill.functions.delimited import FEED_DIALECT
from feedmill.functions.paths import first_folder
from feedmill.functions.tokens import TOKEN_TYPES, as_type, infer_token_type
from feedmill.operators.inference import (
    CLASS_COUNTS,
    number_type,
    plain_type,
    type_from_counts,
)
from feedmill.operators.mapping import (
    apply_mapping,
    as_choice,
    drop_null_fields,
    nested_column,
    leaf_fields,
)
from feedmill.operators.parsing import (
    malformed_lines,
    parse_records,
    reject_reason,
    split_fields,
)
from feedmill.schema import HEADER_NAMES, RECORD_FIELDS, FieldMapping
from feedmill.session import empty_dataframe, run_concurrently
from feedmill.sinks.files import store, write_parquet
from feedmill.sources import catalog
from feedmill.sources.parquet import load_table
from feedmill.sources.text import split_into_lines

log = logging.getLogger(__name__)

# Header names of the legacy feed.
OLD_FEED_HEADER = ("ID", "sentiment", "orgs_bvid", "signal")

_FIELD_REPORT_SCHEMA = "feed string, position int, field string, data_type string, n_rows bigint, n_values bigint"


def _with_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``n_fields`` and the parsed ``fields`` array."""
    split_df = split_fields(lines.filter(F.col("line") != ""))
    fields = F.expr(f"transform(raw_fields, raw -> {FEED_DIALECT.value_sql('raw')})")
    return split_df.withColumn("fields", fields).drop("raw_fields")


def _header_indicators() -> tuple[Column, Column, Column]:
    """Return header detection predicates: all fields are known header names, all are strings, any is numeric."""
    all_header_names = F.forall(
        "fields", lambda field: F.coalesce(field.isin(HEADER_NAMES), F.lit(False))
    )
    all_strings = F.forall(
        "fields", lambda field: infer_token_type(field).eqNullSafe("string")
    )
    has_number = F.exists(
        "fields",
        lambda field: F.coalesce(infer_token_type(field) != "string", F.lit(False)),
    )
    return all_header_names.alias("known"), all_strings.alias("only_words"), has_number


def classify_files(files: DataFrame) -> DataFrame:
    """Return each file's ``width``, ``has_header`` flag, and counts of data rows and malformed lines.

    The width is the most common field count. The first line of that width is a header if all its
    fields are known header names, or if they are all strings and a later line contains a number.
    """
    all_header_names, all_strings, has_number = _header_indicators()
    lines = _with_fields(split_into_lines(files))
    width_stats = lines.groupBy("file_path", "n_fields").agg(
        F.count("*").alias("n_lines"),
        F.min(F.struct("line_no", all_header_names, all_strings)).alias("first"),
        F.bool_or(has_number).alias("has_number"),
    )
    has_header = F.col("first.known") | (
        F.col("first.only_words") & F.col("has_number")
    )
    candidate = F.struct(
        (-F.col("n_lines")).alias("rank"), "n_fields", has_header.alias("header")
    )
    file_stats = width_stats.groupBy("file_path").agg(
        F.min(F.when(F.col("n_fields").isNotNull(), candidate)).alias("best"),
        F.sum("n_lines").alias("n_lines"),
    )
    n_valid = F.coalesce(-F.col("best.rank"), F.lit(0))
    file_has_header = F.coalesce("best.header", F.lit(False))
    return (
        files.select("file_path")
        .join(file_stats, "file_path", "left")
        .select(
            "file_path",
            F.col("best.n_fields").alias("width"),
            file_has_header.alias("has_header"),
            (n_valid - file_has_header.cast("long")).alias("n_rows"),
            (F.coalesce("n_lines", F.lit(0)) - n_valid).alias("n_malformed"),
        )
    )


@dataclass(frozen=True)
class DiscoveredFeeds:
    """The stored ``lines`` of all feeds and their inferred ``columns``, one row per feed and position."""

    lines: DataFrame
    columns: DataFrame

    def for_each[T](self, handler: Callable[[str, DataFrame, list[str]], T]) -> list[T]:
        """Call ``handler`` with each feed's name, its rows as named string columns, and their inferred types."""

        def process_feed(feed: str, columns: list[Row]) -> T:
            names = _deduplicate_names([column.column_name for column in columns])
            feed_df = self.lines.filter(
                (F.col("feed") == feed)
                & (F.col("n_fields") == len(columns))
                & ~F.col("is_header")
            )
            select_exprs = [
                F.get("fields", position).alias(name)
                for position, name in enumerate(names)
            ]
            return handler(
                feed,
                feed_df.select(*select_exprs),
                [column.inferred_type for column in columns],
            )

        column_metadata = F.sort_array(
            F.collect_list(F.struct("position", "column_name", "inferred_type"))
        )
        feeds = self.columns.groupBy("feed").agg(column_metadata).toLocalIterator()
        return run_concurrently(
            self.lines.sparkSession, [partial(process_feed, *feed) for feed in feeds]
        )


def discover_feeds(files: DataFrame) -> DiscoveredFeeds:
    """Infer the field count, column names and types of every feed. Each top-level folder is one feed.

    All feeds are profiled together. The stored lines are partitioned by feed, so downstream
    processing of a feed reads only its own partition.
    """
    feed_files = files.withColumn("feed", first_folder(F.col("file_path"))).dropna(
        subset="feed"
    )
    all_header_names, all_strings, has_number = _header_indicators()
    file_width_window = Window.partitionBy("file_path", "n_fields")
    is_header = (F.col("line_no") == F.min("line_no").over(file_width_window)) & (
        all_header_names | (all_strings & F.bool_or(has_number).over(file_width_window))
    )
    lines = (
        _with_fields(split_into_lines(feed_files))
        .dropna(subset="n_fields")
        .select("feed", "n_fields", is_header.alias("is_header"), "fields")
    )
    lines = store(
        lines, storage.work_folder(files.sparkSession, "feeds"), partition_by=["feed"]
    )
    return DiscoveredFeeds(
        lines, storage.materialize(_describe_feeds(lines), "feed_columns")
    )


def _describe_feeds(lines: DataFrame) -> DataFrame:
    header_text = F.when(F.col("is_header"), F.col("token")).alias("header_text")
    token_type = F.when(~F.col("is_header"), infer_token_type(F.col("token"))).alias(
        "kind"
    )
    group_keys = ["feed", "n_fields", "position"]
    tokens = lines.select("*", F.posexplode("fields").alias("position", "token"))
    token_counts = tokens.groupBy(*group_keys, header_text, token_type).agg(
        F.count("*").alias("n")
    )

    header_sort_key = F.struct((-F.col("n")).alias("rank"), "header_text")
    column_stats = token_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_lines"),
        F.min(F.when(F.col("header_text").isNotNull(), header_sort_key))[
            "header_text"
        ].alias("header_text"),
        *[
            F.sum(F.when(F.col("kind") == type_name, F.col("n")).otherwise(0)).alias(
                count_column
            )
            for type_name, count_column in zip(TOKEN_TYPES, CLASS_COUNTS)
        ],
    )
    width_rank_window = Window.partitionBy("feed").orderBy(
        F.desc("n_lines"), "n_fields"
    )
    return (
        column_stats.withColumn("rank", F.rank().over(width_rank_window))
        .filter(F.col("rank") == 1)
        .select(
            "feed",
            "position",
            F.coalesce("header_text", F.concat(F.lit("col"), "position")).alias(
                "column_name"
            ),
            type_from_counts().alias("inferred_type"),
            sum(map(F.col, CLASS_COUNTS)).alias("n_values"),
        )
    )


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make ``names`` unique by suffixing duplicates. Comparison is case-insensitive, as in Spark."""
    unique_names: dict[str, str] = {}
    for position, name in enumerate(names):
        while name.lower() in unique_names:
            name = f"{name}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def feed_table_name(feed: str) -> str:
    """Return a valid table name that is unique to ``feed``."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", feed.lower())
    return (
        sanitized
        if sanitized == feed
        else f"{sanitized}_{hashlib.sha256(feed.encode()).hexdigest()[:8]}"
    )


def crawl_feeds(files: DataFrame, database: str, output_dir: str) -> DataFrame:
    """Write each feed under ``output_dir``, register it as a catalog table, and return the inferred columns."""

    def register_feed(feed: str, df: DataFrame, types: list[str]) -> None:
        typed_df = df.select(
            *[
                as_type(named(c), plain_type(t)).alias(c)
                for c, t in zip(df.columns, types)
            ]
        )
        table = feed_table_name(feed)
        write_parquet(typed_df, f"{output_dir}/{table}", "overwrite", rebalance=False)
        catalog.register_table(
            files.sparkSession,
            database,
            table,
            f"{output_dir}/{table}",
            typed_df.schema,
            "parquet",
        )

    feeds = discover_feeds(files)
    feeds.for_each(register_feed)
    return feeds.columns


def _cast_to_inferred_type(token: Column, inferred_type: str) -> Column:
    if inferred_type == "void":
        return F.lit(None).cast("string")
    if inferred_type in TOKEN_TYPES:
        return as_type(token, inferred_type)
    return as_choice(token, number_type(inferred_type))


def curate_feeds(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each feed under ``output_dir`` with its inferred schema, and report the written fields.

    Columns are cast to their inferred type, mixed-type columns become structs, and all-null columns
    are dropped. The report is computed from the written files, with one row per feed and column or
    struct field. Lines that are unparseable, have the wrong field count or belong to no feed are
    written to ``_rejects/lines`` under ``output_dir``.
    """

    def curate_feed(feed: str, df: DataFrame, types: list[str]) -> DataFrame:
        typed_df = df.select(
            *[
                _cast_to_inferred_type(named(c), t).alias(c)
                for c, t in zip(df.columns, types)
            ]
        )
        written_df = store(
            drop_null_fields(typed_df),
            f"{output_dir}/{feed_table_name(feed)}",
            "overwrite",
        )
        field_stats = [
            F.struct(
                F.lit(feed).alias("feed"),
                F.lit(df.columns.index(path[0])).alias("position"),
                F.lit(".".join(path)).alias("field"),
                F.lit(written_df.select(nested_column(path)).dtypes[0][1]).alias(
                    "data_type"
                ),
                F.count("*").alias("n_rows"),
                F.count(nested_column(path)).alias("n_values"),
            )
            for path in leaf_fields(written_df.schema)
        ]
        return written_df.agg(F.array(*field_stats).alias("fields")).select(
            F.inline("fields")
        )

    feeds = discover_feeds(files)
    reports = feeds.for_each(curate_feed)
    _write_rejects(files, feeds.columns, f"{output_dir}/_rejects/lines")
    return reduce(
        DataFrame.unionByName,
        reports,
        empty_dataframe(files.sparkSession, _FIELD_REPORT_SCHEMA),
    )


def _write_rejects(files: DataFrame, columns: DataFrame, rejects_path: str) -> None:
    """Write rejected lines with a ``reason``, and log the reject count per feed."""
    widths = columns.groupBy("feed").agg(F.count("*").alias("width"))
    lines = split_into_lines(files).withColumn("feed", first_folder(F.col("file_path")))
    lines = (
        split_fields(lines.filter(F.col("line") != ""))
        .drop("raw_fields")
        .join(widths, "feed", "left")
    )
    reason = F.when(F.col("feed").isNull(), "no_feed").otherwise(
        reject_reason(F.col("width"))
    )
    rejected_df = store(
        lines.withColumn("reason", reason).drop("width").dropna(subset="reason"),
        rejects_path,
        "overwrite",
    )
    for feed, n_lines in rejected_df.groupBy("feed").count().toLocalIterator():
        log.info(
            "%d lines of %s are in %s",
            n_lines,
            feed or "files without a feed",
            rejects_path,
        )


def mapping_from_header(header: Sequence[str]) -> list[FieldMapping]:
    """Build a mapping to all record columns from a header with a subset of the fields, in any order."""
    source_columns = {name: f"col{position}" for position, name in enumerate(header)}
    return [
        FieldMapping(
            source_columns.get(name, f"absent_{column}"), data_type, column, data_type
        )
        for name, column, data_type in RECORD_FIELDS
    ]


def map_feed(
    files: DataFrame,
    header: Sequence[str],
    mapping: Sequence[FieldMapping],
    rejects_path: str,
) -> DataFrame:
    """Apply ``mapping`` to lines whose field count matches ``header``; write the rest to ``rejects_path``."""
    lines = split_into_lines(files)
    records = parse_records(lines, header, ignore_header_case=True)
    mapped_df = apply_mapping(records, mapping, carry=["file_path"])
    write_parquet(
        malformed_lines(lines, len(header)), rejects_path, "overwrite", rebalance=False
    )
    return mapped_df


def classify_side_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the field count of each file in ``side_files`` and whether it has a header."""
    return classify_files(load_table(spark, data_dir, "side_files"))


def crawl_side_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the feeds in ``side_files`` into one catalog table each, and list their columns."""
    folder = storage.work_folder(spark, "side_feeds")
    database = catalog.create_work_database(spark, folder)
    return crawl_feeds(
        load_table(spark, data_dir, "side_files"), database, f"{folder}/tables"
    )


def curate_feed_with_discovered_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the feeds in ``side_files`` without a mapping, and list the fields written."""
    output_dir = storage.work_folder(spark, "curated_feeds")
    return curate_feeds(load_table(spark, data_dir, "side_files"), output_dir)


def map_old_feed_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the four-field ``old_signals`` feed in ``side_files`` to the record columns."""
    files = load_table(spark, data_dir, "side_files")
    old_feed = files.filter(F.col("file_path").startswith("old_signals/"))
    rejects_path = storage.work_folder(spark, "old_feed_rejects")
    return map_feed(
        old_feed, OLD_FEED_HEADER, mapping_from_header(OLD_FEED_HEADER), rejects_path
    )
