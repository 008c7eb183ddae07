"""Views and audits of unparsed data: exports, the raw zone and side files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.columns import text_digest, all_non_empty
from feedmill.functions.delimited import FEED_DIALECT
from feedmill.functions.paths import first_folder, folder_names
from feedmill.functions.tokens import is_type_mismatch
from feedmill.operators.parsing import (
    apply_header,
    classify_lines,
    parse_delimited,
    parse_records,
)
from feedmill.operators.partitions import path_partitions, raw_zone_partitions
from feedmill.operators.skew import with_group_values
from feedmill.schema import (
    HEADER_NAMES,
    HOUR_PARTITION_COLUMNS,
    NUMBER_MAPPING,
    FieldMapping,
)
from feedmill.sources.parquet import load_table
from feedmill.sources.text import split_into_lines


def line_reconciliation(lines: DataFrame) -> DataFrame:
    """Report the lines dropped at each stage and the records counted, per raw zone partition."""
    kind = F.col("kind")
    is_record = kind == "record"
    has_signal = F.coalesce(all_non_empty("col9"), F.lit(False))
    has_org = F.col("col2").isNotNull()
    count_conditions = {
        "n_lines": F.lit(True),
        "n_blank": kind == "blank",
        "n_header": kind == "header",
        "n_malformed": kind == "malformed",
        "n_records": is_record,
        "n_no_signal": is_record & ~has_signal,
        "n_no_org": is_record & has_signal & ~has_org,
        "n_counted": is_record & has_signal & has_org,
    }
    per_file = classify_lines(lines).groupBy("file_path")
    file_counts = per_file.agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    return (
        raw_zone_partitions(file_counts)
        .groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_files"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
    )


def audit_load(exports: DataFrame, landed: DataFrame) -> DataFrame:
    """Count each export's distinct lines that never landed or landed more times than they were exported.

    Blank lines and headers are ignored because they appear in every file and cannot confirm a load.
    Both sides are aggregated to counts per digest before they are compared.
    """
    line = F.col("line")
    digest = F.when(
        (line != "") & ~FEED_DIALECT.is_header(line, HEADER_NAMES), text_digest(line)
    )
    # Keep ignored lines under an empty digest so they are still included in the file's line count.
    key = F.coalesce(digest, F.lit(b"")).alias("text")
    counts = (
        exports.select("file_name", key)
        .unionByName(landed.select(key), allowMissingColumns=True)
        .groupBy("text", "file_name")
        .agg(F.count("*").alias("n"))
    )
    is_export = F.col("file_name").isNotNull()
    totals = {
        "n_exported": F.when(is_export, F.col("n")).otherwise(0),
        "n_landed": F.when(~is_export, F.col("n")).otherwise(0),
    }
    has_digest = F.length("text") > 0
    status = (
        F.when(F.col("n_missing") == 0, "complete")
        .when(F.col("n_missing") == F.col("n_texts"), "not_loaded")
        .otherwise("partial")
    )
    return (
        with_group_values(counts, "text", ["file_name"], sums=totals)
        .filter(is_export)
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count_if(has_digest).alias("n_texts"),
            F.count_if(has_digest & (F.col("n_landed") == 0)).alias("n_missing"),
            F.count_if(has_digest & (F.col("n_landed") > F.col("n_exported"))).alias(
                "n_surplus"
            ),
        )
        .withColumn("status", status)
    )


def mapping_mismatches(
    lines: DataFrame, mapping: Sequence[FieldMapping] = NUMBER_MAPPING
) -> DataFrame:
    """List the tokens that ``mapping`` would cast to null, with occurrence counts and the first file."""
    fields = [
        F.struct(
            F.lit(m.target).alias("column_name"),
            F.when(
                is_type_mismatch(F.col(m.source), m.source_type), F.col(m.source)
            ).alias("token"),
            F.lit(m.source_type).alias("declared_type"),
        )
        for m in mapping
    ]
    return (
        parse_records(lines)
        .select("file_path", F.inline(F.array(*fields)))
        .dropna(subset="token")
        .groupBy("column_name", "token", "declared_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("file_path").alias("first_file"),
        )
    )


def folder_levels(files: DataFrame) -> DataFrame:
    """Return each file's feed, the four folder levels below the feed, its depth and its size in bytes."""
    path = F.col("file_path")
    return path_partitions(files, skip=1).select(
        path,
        first_folder(path).alias("feed"),
        *HOUR_PARTITION_COLUMNS,
        F.greatest(F.size(folder_names(path)) - 1, F.lit(0)).alias("depth"),
        F.octet_length("content").cast("long").alias("n_bytes"),
    )


def account_for_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped lines by reason for each partition of ``landed_lines``."""
    return line_reconciliation(load_table(spark, data_dir, "landed_lines"))


def audit_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file of ``export_lines`` with ``landed_lines``."""
    exports = load_table(spark, data_dir, "export_lines")
    return audit_load(exports, load_table(spark, data_dir, "landed_lines"))


def report_mapping_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in ``landed_lines`` that do not match their column's declared type."""
    return mapping_mismatches(load_table(spark, data_dir, "landed_lines"))


def parse_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``export_lines`` into 13 string columns, keeping malformed lines."""
    lines = load_table(spark, data_dir, "export_lines").select(
        "file_name", "line_no", "line"
    )
    return parse_delimited(lines, len(HEADER_NAMES))


def crawled_rows_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``crawled_rows`` as raw strings with the export column names, excluding header rows."""
    return apply_header(load_table(spark, data_dir, "crawled_rows"), HEADER_NAMES)


def split_files_into_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``side_files`` into numbered lines, handling any line ending style."""
    return split_into_lines(load_table(spark, data_dir, "side_files"))


def folder_levels_as_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract partition columns from the plain or ``name=value`` folders of ``side_files``."""
    return folder_levels(load_table(spark, data_dir, "side_files"))
