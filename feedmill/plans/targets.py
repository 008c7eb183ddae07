"""Crawl a list of targets, parsing each with the first matching classifier from an ordered list."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.feed import Classifier
from feedmill.functions.columns import quoted
from feedmill.functions.delimited import Dialect
from feedmill.operators.inference import CLASS_COUNTS, plain_type, count_token_classes
from feedmill.operators.parsing import split_fields
from feedmill.operators.partitions import raw_zone_partitions
from feedmill.plans.crawling import Crawler, tallied_columns
from feedmill.plans.side_feeds import feed_table_name
from feedmill.schema import HOUR_PARTITION_COLUMNS
from feedmill.session import empty_dataframe, run_concurrently
from feedmill.sources import catalog
from feedmill.sources.manifest import Manifest

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "target string, position int, classifier int, n_rows long, n_long long, n_double long, n_string long,"
    " inferred_type string"
)


def find_matching_classifier(
    manifest: Manifest, classifiers: Sequence[Classifier]
) -> tuple[int, Classifier] | None:
    """Find the first classifier that matches the most common field count.

    Returns its 1-based index and the classifier fitted to that field count, or None if none matches.
    """

    @cache
    def get_most_common_width(dialect: Dialect) -> int | None:
        lines = split_fields(manifest.lines().filter(F.col("line") != ""), dialect)
        return lines.agg(F.mode("n_fields", deterministic=True)).collect()[0][0]

    for index, classifier in enumerate(classifiers, 1):
        if fitted := classifier.fitted_to(
            get_most_common_width(replace(classifier.dialect, trim=False))
        ):
            return index, fitted
    return None


def parse_data_rows(manifest: Manifest, classifier: Classifier) -> DataFrame:
    """Parse lines with the expected field count into data columns and the four partition columns.

    The first such line in each file is skipped as its header. Line text is never shuffled.
    """
    line = F.col("line")
    line_position = F.struct("start", "line_no")
    metadata_columns = ["file_path", "start", "line_no"]
    valid_lines = manifest.lines(*metadata_columns).filter(
        (line != "") & classifier.dialect.has_width(line, len(classifier.header))
    )
    lines = manifest.lines(
        *metadata_columns,
        "header",
        facts=valid_lines.groupBy("file_path").agg(
            F.min(line_position).alias("header")
        ),
    )
    records = replace(classifier, header_mode="absent").records(
        lines.filter(line_position > F.col("header"))
    )
    return raw_zone_partitions(records).select(
        *classifier.columns, *HOUR_PARTITION_COLUMNS
    )


def _register_typed_copy(
    manifest: Manifest, classifier: Classifier, database: str, table: str
) -> DataFrame:
    """Register a view over a typed Parquet copy of the files and return its column statistics.

    The copy is needed because a table over text files cannot identify each file's header line.
    """
    spark = manifest.files.sparkSession
    records = parse_data_rows(manifest, classifier)
    column_stats = storage.materialize(
        tallied_columns(count_token_classes(records, classifier.columns)),
        "target_columns",
    )
    types = {
        column.column_name: plain_type(column.inferred_type)
        for column in column_stats.collect()
    }
    records = records.withColumns(
        {name: F.col(name).try_cast(data_type) for name, data_type in types.items()}
    )
    path = (
        f"{catalog.get_state_dir(spark, database, table)}/{storage.unique_name('rows')}"
    )
    records.write.parquet(path)
    catalog.register_view(
        spark, database, table, f"SELECT * FROM parquet.{quoted(path)}", settings=""
    )
    return column_stats


def crawl_targets(
    spark: SparkSession,
    targets: Mapping[str, str],
    classifiers: Sequence[Classifier],
    database: str,
) -> DataFrame:
    """Register each ``{name: folder}`` target as a table in ``database``, named by ``feed_table_name``.

    Returns one row per ``target`` and ``position``, with the ``classifier`` index, row count, token
    counts by type and inferred type. A target with no matching classifier is logged and reported as
    a single row of nulls.
    """

    def crawl_target(name: str, folder: str) -> DataFrame:
        scratch = storage.ScratchSpace()
        table = feed_table_name(name)
        manifest = Manifest.walk(spark, folder, scratch)
        index, classifier = find_matching_classifier(manifest, classifiers) or (
            None,
            None,
        )
        if classifier is None:
            log.warning("no classifier fits the target %s in %s", name, folder)
            column_stats = spark.range(1).select()
        elif classifier.header_mode == "present":
            column_stats = _register_typed_copy(manifest, classifier, database, table)
        else:
            crawler = Crawler(spark, folder, database, table, classifier)
            crawler.crawl()
            column_stats = crawler.columns()
        scratch.free_all()
        return column_stats.withColumns(
            {"target": F.lit(name), "classifier": F.lit(index).cast("int")}
        )

    reports = run_concurrently(
        spark, [partial(crawl_target, *target) for target in targets.items()]
    )
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        reports,
        empty_dataframe(spark, _REPORT_SCHEMA),
    )
    return report.select(
        "target", "position", "classifier", "n_rows", *CLASS_COUNTS, "inferred_type"
    )
