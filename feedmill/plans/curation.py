"""Convert raw text to typed Parquet, as a full or incremental load.

Lines are read and written without a shuffle or an intermediate copy. Row counts are observed during the
writes, so every run can reconcile its output with its input.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.feed import Classifier, Curation
from feedmill.operators.mapping import (
    apply_mapping,
    choice_fields,
    nested_column,
    find_candidate_null_fields,
    drop_fields,
)
from feedmill.operators.parsing import drop_header_rows, parse_records
from feedmill.operators.partitions import raw_zone_partitions
from feedmill.plans.crawling import Crawler, lines_table
from feedmill.plans.line_tables import read_registered_lines
from feedmill.schema import (
    COUNTED_COLUMNS,
    CURATED_MAPPING,
    DAY_PARTITION_COLUMNS,
    HOUR_PARTITION_COLUMNS,
    FieldMapping,
)
from feedmill.session import (
    empty_dataframe,
    job_description,
    observe_metrics,
    run_concurrently,
)
from feedmill.sinks.files import (
    partition_folder,
    replace_partitions,
    store,
    write_parquet,
)
from feedmill.sinks.landing import Landings, Writer, read_landed
from feedmill.sources import catalog
from feedmill.sources.manifest import Manifest
from feedmill.sources.parquet import load_table, read_parquet, table_path
from feedmill.sources.text import read_lines, reads_small_files

log = logging.getLogger(__name__)

# Maps each numeric column to the output prefix and numeric type of its (number, string) column pair.
_CHOICE_PAIRS = {
    "id": ("id", "long"),
    "sentiment": ("sentiment", "double"),
    "corp_ctapproved_exists": ("approved", "long"),
    "similarity_score": ("score", "double"),
}


def map_crawled_rows(
    crawled_df: DataFrame,
    mapping: Sequence[FieldMapping] = CURATED_MAPPING,
    on_mismatch: str = "null",
) -> DataFrame:
    """Convert crawled rows to curated records by dropping header rows, then renaming and casting columns."""
    return apply_mapping(drop_header_rows(crawled_df), mapping, on_mismatch)


def load_crawled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``crawled_rows`` from ``data_dir`` as curated records."""
    return map_crawled_rows(load_table(spark, data_dir, "crawled_rows"))


class LineCountMismatchError(RuntimeError):
    """Raised when a run's written and skipped line counts do not sum to its input line count."""


class LineReconciler:
    """Splits ``lines`` into records and rejects, then verifies that no line was lost or duplicated.

    The two outputs use separate scans and separate patterns, so the totals do not match by construction.
    """

    def __init__(self, lines: DataFrame, classifier: Classifier) -> None:
        self.lines, self.classifier = lines, classifier
        self._seen: list[Observation] = []

    def _counted(self, df: DataFrame, **metrics) -> DataFrame:
        df, observation = observe_metrics(df, **metrics)
        self._seen.append(observation)
        return df

    def records(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the records with ``transform`` applied. Their first action must be the write to reconcile."""
        line = F.col("line")
        header_pattern = self.classifier.header_pattern
        skip_metrics = {
            "n_blank": F.count_if(line == ""),
            "n_headers": F.count_if(line.rlike(header_pattern)),
        }
        lines = self._counted(self.lines, n_lines=F.count("*"), **skip_metrics)
        return self._counted(
            transform(self.classifier.records(lines)), n_records=F.count("*")
        )

    def rejects(self) -> DataFrame:
        """Return the malformed lines. Their first action must be the write to reconcile."""
        return self._counted(
            self.classifier.rejects(self.lines), n_rejected=F.count("*")
        )

    def settle(self) -> dict[str, int]:
        """Return both writes' counts. Raise unless records, rejects, headers and blanks sum to the line count."""
        counts = {
            name: count
            for observation in self._seen
            for name, count in observation.get.items()
        }
        if counts["n_lines"] != sum(
            counts[name] for name in ("n_records", "n_rejected", "n_headers", "n_blank")
        ):
            raise LineCountMismatchError(f"the lines do not add up: {counts}")
        log.info("curated %s", counts)
        return counts


def write_curated(
    records: DataFrame,
    target: str,
    rebalance: bool = True,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``target`` with ``records``, omitting all-null columns, and read it back with the full schema.

    Fields that are null in the first rows are dropped optimistically, and their non-null values are counted
    during the write. The write is repeated only if any are found. ``counted`` optionally supplies the same
    rows with observations attached.
    """
    candidate_fields, _ = find_candidate_null_fields(records, keep=COUNTED_COLUMNS)
    df = records if counted is None else counted
    df = df.hint("rebalance") if rebalance else df
    metrics = {
        f"n_{index}": F.count(nested_column(path))
        for index, path in enumerate(candidate_fields)
    }
    df, observation = observe_metrics(df, n_rows=F.count("*"), **metrics)
    write_parquet(
        drop_fields(df, candidate_fields), target, "overwrite", rebalance=False
    )
    if (
        null_fields := [
            path
            for name, path in zip(metrics, candidate_fields)
            if not observation.get[name]
        ]
    ) != candidate_fields:
        write_parquet(
            drop_fields(records, null_fields), target, "overwrite", rebalance=rebalance
        )
    return read_parquet(records.sparkSession, target, records.schema)


@reads_small_files
def curate_table(
    spark: SparkSession,
    job_name: str,
    database: str,
    table: str,
    target: str,
    settings: Curation = Curation(),
    rejects: str | None = None,
) -> DataFrame:
    """Curate a catalog table into one folder of Parquet files. Rerunning overwrites the output.

    A table registered by a crawler is parsed from its raw lines with that crawler's classifier, so type
    inference alters no values. Its malformed lines go to ``rejects``, by default a sibling of ``target``.
    Any other table must have the string columns ``col0..`` of the signal feed.
    """
    with job_description(spark, job_name):
        crawler = Crawler.of_table(spark, database, table)
        if crawler is None:
            return write_curated(
                settings.apply(
                    drop_header_rows(catalog.read_table(spark, database, table))
                ),
                target,
            )
        lines = read_registered_lines(spark, database, lines_table(table))
        return _curate_lines(
            lines,
            target,
            rejects or f"{target.rstrip('/')}_rejects",
            crawler.classifier,
            settings,
        )


def curated_records(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse ``lines``, which must have the four arrival partition columns, into curated records."""
    return apply_mapping(parse_records(lines), CURATED_MAPPING, carry=carry)


def _curate_lines(
    lines: DataFrame,
    target: str,
    rejects: str,
    classifier: Classifier,
    settings: Curation,
) -> DataFrame:
    storage.check_paths_disjoint(lines.sparkSession, target, rejects)
    reconciler = LineReconciler(lines, classifier)
    records = classifier.records(lines)
    transform = settings.fitted_to(records)
    writes = [
        lambda: write_curated(
            transform(records),
            target,
            rebalance=False,
            counted=reconciler.records(transform),
        ),
        lambda: write_parquet(
            reconciler.rejects(), rejects, "overwrite", rebalance=False
        ),
    ]
    curated_df, _ = run_concurrently(lines.sparkSession, writes)
    reconciler.settle()
    return curated_df


def curate_files(
    spark: SparkSession,
    raw_zone: str,
    target: str,
    rejects: str,
    classifier: Classifier = Classifier(),
    settings: Curation = Curation(),
) -> DataFrame:
    """Overwrite ``target`` with the records in ``raw_zone`` and return them. Malformed lines go to ``rejects``."""
    storage.check_paths_disjoint(spark, raw_zone, target, rejects)
    return _curate_lines(
        raw_zone_partitions(read_lines(spark, raw_zone)),
        target,
        rejects,
        classifier,
        settings,
    )


class CuratedOutput:
    """Manages the ``target`` and ``rejects`` folders of incremental runs, tagging each row with its ``run_no``.

    All-null columns are kept so that all runs share one schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        rejects: str,
        classifier: Classifier,
        settings: Curation,
    ):
        storage.check_paths_disjoint(spark, target, rejects)
        self.spark = spark
        self.target = target
        self.rejects = rejects
        self.classifier = classifier
        self.settings = settings

    def _split(
        self, manifest: Manifest, run_no: int
    ) -> tuple[dict[str, DataFrame], LineReconciler]:
        reconciler = LineReconciler(
            raw_zone_partitions(manifest.lines("file_path")), self.classifier
        )
        outputs = {
            self.target: reconciler.records(self.settings.apply_to_part),
            self.rejects: reconciler.rejects(),
        }
        return {
            folder: df.withColumn("run_no", F.lit(run_no))
            for folder, df in outputs.items()
        }, reconciler

    def append(
        self,
        manifest: Manifest,
        run_no: int,
        landings: Landings,
        extra_writers: dict[str, Writer],
        **metadata,
    ) -> None:
        """Atomically commit the records and rejects of ``manifest`` along with the output of ``extra_writers``."""
        outputs, reconciler = self._split(manifest, run_no)
        writers = {folder: df.write.parquet for folder, df in outputs.items()}
        landings.land(
            writers | extra_writers, lambda: {**reconciler.settle(), **metadata}
        )

    def read(self) -> DataFrame:
        """Read all appended records."""
        input_ddl = ", ".join(
            f"{name} string"
            for name in [*self.classifier.columns, *HOUR_PARTITION_COLUMNS, "file_path"]
        )
        schema = self.settings.apply_to_part(
            empty_dataframe(self.spark, input_ddl)
        ).schema
        return read_landed(
            self.spark, self.target, StructType(list(schema)).add("run_no", "integer")
        )

    def write_days(
        self, manifest: Manifest, run_no: int, replacing: Iterable[str] | None
    ) -> dict[str, int]:
        """Curate ``manifest`` into day partitions, overwriting those in ``replacing`` or appending if it is None.

        A replaced partition with no new rows is cleared. Records are written first, so a value that fails
        the mapping leaves both folders unchanged.
        """
        outputs, reconciler = self._split(manifest, run_no)
        if replacing is None:
            write = partial(
                write_parquet,
                mode="append",
                partition_by=DAY_PARTITION_COLUMNS,
                rebalance=False,
            )
        else:
            write = partial(
                replace_partitions,
                columns=DAY_PARTITION_COLUMNS,
                partitions=list(map(_parse_day_key, replacing)),
            )
        for folder, df in outputs.items():
            write(df, folder)
        return reconciler.settle()

    def read_days(self, days: Iterable[str], fields_ddl: str) -> DataFrame:
        """Read the ``fields_ddl`` and partition columns for ``days``, without listing any other partition."""
        schema = ", ".join(
            [fields_ddl, *(f"{column} string" for column in DAY_PARTITION_COLUMNS)]
        )
        folders = (
            partition_folder(
                self.spark, self.target, DAY_PARTITION_COLUMNS, _parse_day_key(day)
            )
            for day in days
        )
        if existing_paths := [
            storage.escape_glob(folder)
            for folder in folders
            if storage.exists(self.spark, folder)
        ]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.target)
                .parquet(*existing_paths)
            )
        return empty_dataframe(self.spark, schema)


def _parse_day_key(day: str) -> tuple[str | None, ...]:
    return tuple(value or None for value in day.split("/"))


def curate_new_files(
    spark: SparkSession,
    raw_zone: str,
    target: str,
    rejects: str,
    checkpoint_dir: str,
    run_no: int,
    classifier: Classifier = Classifier(),
    settings: Curation = Curation(),
    within: Sequence[str] | None = None,
) -> DataFrame:
    """Curate unprocessed raw files, append their records, and return the whole target.

    ``checkpoint_dir`` tracks files rather than hours, so late-arriving files in old partitions are
    picked up and an interrupted run is safe to retry. Only new files are opened, and file names are
    never collected to the driver. A file is not reprocessed if it changes later. ``within`` limits
    the listing to the folders that may still receive files.
    """
    storage.check_paths_disjoint(spark, raw_zone, target, rejects, checkpoint_dir)
    scratch = storage.ScratchSpace()
    landings = Landings(spark, f"{checkpoint_dir}/landings")
    output = CuratedOutput(spark, target, rejects, classifier, settings)
    manifest = Manifest.walk(spark, raw_zone, scratch, within)
    if landings.note.get("listing") != manifest.checksum:
        new_files = manifest.files.join(
            read_landed(spark, f"{checkpoint_dir}/taken", "file_path string"),
            "file_path",
            "left_anti",
        )
        for file_batch, is_last in Manifest.of(manifest.root, new_files, scratch).steps(
            scratch
        ):
            checkpoint_writers = {
                f"{checkpoint_dir}/taken": file_batch.files.select(
                    "file_path"
                ).write.parquet
            }
            output.append(
                file_batch,
                run_no,
                landings,
                checkpoint_writers,
                listing=manifest.checksum if is_last else None,
            )
    scratch.free_all()
    return output.read()


def curate_table_increment(
    spark: SparkSession,
    job_name: str,
    database: str,
    table: str,
    target: str,
    run_no: int,
    rejects: str | None = None,
    settings: Curation = Curation(),
) -> DataFrame:
    """Curate the files added to a crawled table since ``job_name`` last ran, like :func:`curate_new_files`.

    The crawl history already records those files, so no listing is needed and the job bookmark is a
    crawl number. It is stored in a hidden folder under ``target``. ``rejects`` defaults to a sibling
    of ``target``.
    """
    with job_description(spark, job_name):
        crawler = Crawler.of_table(spark, database, table)
        if crawler is None:
            raise ValueError(f"{database}.{table} was not registered by a crawl")
        rejects = rejects or f"{target.rstrip('/')}_rejects"
        output = CuratedOutput(spark, target, rejects, crawler.classifier, settings)
        scratch = storage.ScratchSpace()
        landings = Landings(spark, f"{target}/_progress/{job_name}")
        start_bookmark = landings.note.get("bookmark")
        end_bookmark = crawler.bookmark
        if crawler.changes_between(start_bookmark, end_bookmark).days:
            output.append(
                crawler.files_between(start_bookmark, end_bookmark, scratch),
                run_no,
                landings,
                {},
                bookmark=end_bookmark,
            )
        scratch.free_all()
        return output.read()


def curate_with_choice_types(crawled_df: DataFrame, target: str) -> DataFrame:
    """Write curated records, storing mixed-type columns as structs so that no value is lost."""
    return store(map_crawled_rows(crawled_df, on_mismatch="keep"), target)


def curate_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``crawled_rows`` in the catalog and curate that table into typed Parquet."""
    folder = storage.work_folder(spark, "curate_table")
    database = catalog.create_work_database(spark, folder)
    table = "crawled_rows"
    schema = load_table(spark, data_dir, table).schema
    catalog.register_table(
        spark, database, table, table_path(data_dir, table), schema, "parquet"
    )
    return curate_table(
        spark, "curate crawled rows", database, table, f"{folder}/curated"
    )


def resolve_choice_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate ``crawled_rows`` losslessly and split each numeric field into a numeric and a string column."""
    crawled_df = load_table(spark, data_dir, "crawled_rows")
    curated_df = curate_with_choice_types(
        crawled_df, storage.work_folder(spark, "choices")
    )
    choice_columns = []
    for column, (prefix, numeric_type) in _CHOICE_PAIRS.items():
        numeric_col, string_col = choice_fields(curated_df, column, numeric_type)
        choice_columns += [
            numeric_col.alias(f"{prefix}_{numeric_type}"),
            string_col.alias(f"{prefix}_string"),
        ]
    return curated_df.select("row_key", *choice_columns)
