"""Incrementally maintain exact distinct organisation counts per signal as days are added or replaced.

Distinct counts are not additive, so this module uses reference counting. Each day references the
(signal, organisation) pairs it contains, and a pair is counted while its reference count is positive.
Signed reference deltas are stored in two layouts: partitioned by day, for retracting a day, and
bucketed by organisation, for pair lookups.

Each update appends a *run* of deltas and compacts it with the latest runs unless they are much
larger. This keeps the number of runs low and rarely rewrites old deltas. A run's bucket count scales
with its size. The result table commits the run list atomically with the counts, so an interrupted
update has no effect, and folders that are no longer in the list are never read again.
"""

import hashlib
import json
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.functions.columns import all_of, all_non_empty
from feedmill.operators.mapping import filter_non_empty
from feedmill.plans.curation import load_crawled_records
from feedmill.plans.publishing import open_counts_table
from feedmill.schema import COUNTED_COLUMNS, DAY_PARTITION_COLUMNS
from feedmill.session import empty_dataframe, observe_metrics, run_concurrently
from feedmill.sinks.files import rebalance_partitions
from feedmill.sinks.keyed import DELETED, KeyedTable
from feedmill.sources.parquet import load_signals

PAIRS_PER_BUCKET = 500_000
# A run is compacted into a newer one unless it is at least this many times larger.
RUN_GROWTH = 2

_PAIR_COLUMNS = list(COUNTED_COLUMNS)
_PAIR_DELTA_SCHEMA = "signal string, orgs_bvid string, change long"
_DAY_DELTA_SCHEMA = f"day string, {_PAIR_DELTA_SCHEMA}"


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("orgs_bvid"), F.lit(n_buckets))


def _net_changes(delta_dfs: Iterable[DataFrame], keys: list[str]) -> DataFrame:
    """Sum the deltas per key and drop keys that net to zero."""
    combined_df = reduce(
        DataFrame.union, [df.select(*keys, "change") for df in delta_dfs]
    )
    return (
        combined_df.groupBy(*keys)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


class RunningCounts:
    """Keep ``table`` equal to a full recount using reference counts stored in ``folder``. Single writer only."""

    def __init__(
        self, table: KeyedTable, folder: str, pairs_per_bucket: int = PAIRS_PER_BUCKET
    ) -> None:
        self.spark = table.spark
        self.table = table
        self.folder = folder
        self.pairs_per_bucket = pairs_per_bucket

    @property
    def is_started(self) -> bool:
        """Whether the current counts were written by ``update``.

        Counts from any other source have no stored references, so the first update replaces them.
        """
        return "runs" in self.table.note

    @property
    def runs(self) -> list[dict]:
        """Metadata for each run, oldest first: folder ``name``, ``n_rows`` and ``n_buckets``."""
        return self.table.note.get("runs", [])

    def update(self, records: DataFrame, replacing: Collection[str] = ()) -> DataFrame:
        """Retract the days in ``replacing`` and add ``records``, which need a ``day`` column, in one commit.

        Returns one row per signal present before or after the update, with ``orgs_before``,
        ``orgs_gained``, ``orgs_lost`` and the new ``orgs_count`` (null if no records remain). Only
        changed counts are written, and lookups read only the replaced days and affected pair buckets.
        Replaying an update leaves the counts unchanged.
        """
        scratch, runs = storage.ScratchSpace(), self.runs
        added = (
            filter_non_empty(records.select("day", *_PAIR_COLUMNS), "signal")
            .distinct()
            .withColumn("change", F.lit(1))
        )
        retracted = self._days(runs, replacing).withColumn("change", -F.col("change"))
        max_buckets = max([1, *(run["n_buckets"] for run in runs)])
        deltas, metrics = observe_metrics(
            _net_changes([retracted, added], ["day", *_PAIR_COLUMNS]),
            n_rows=F.count("*"),
            n_withdrawn=F.count_if(F.col("change") < 0),
            buckets=F.to_json(F.collect_set(_bucket(max_buckets))),
            no_org=F.max(
                F.pmod(F.xxhash64(F.lit(None).cast("string")), F.lit(max_buckets))
            ),
        )
        deltas = scratch.store(deltas, "reference_changes")
        buckets = json.loads(metrics.get["buckets"]) + (
            [metrics.get["no_org"]] if metrics.get["n_withdrawn"] else []
        )

        tasks = [
            lambda: storage.materialize(
                self._effects(deltas, self._pairs(runs, buckets)), "count_changes"
            ),
            lambda: self._appended(runs, deltas, metrics.get["n_rows"]),
        ]
        count_changes, new_runs = run_concurrently(self.spark, tasks)
        updates = count_changes.filter(
            ~F.col("orgs_count").eqNullSafe(F.col("published"))
        ).select("signal", "orgs_count")
        updates = updates.withColumn(DELETED, F.col("orgs_count").isNull())
        self.table.upsert(updates, check=False, note=lambda: {"runs": new_runs})
        scratch.free_all()
        return count_changes.drop("published")

    def _read(self, folders: Iterable[str], schema: str) -> DataFrame:
        existing_paths = [
            path
            for folder in folders
            if storage.exists(self.spark, path := f"{self.folder}/{folder}")
        ]
        if not existing_paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*existing_paths)
        )

    def _days(self, runs: list[dict], days: Collection[str]) -> DataFrame:
        partitions = {
            hashlib.md5(day.encode(), usedforsecurity=False).hexdigest() for day in days
        }
        return self._read(
            [
                f"{run['name']}/by_day/part={partition}"
                for run in runs
                for partition in partitions
            ],
            _DAY_DELTA_SCHEMA,
        )

    def _pairs(self, runs: list[dict], buckets: Collection[int]) -> DataFrame:
        """Read the pair deltas for ``buckets`` from every run.

        Bucket counts are powers of two, so each bucket of the run with the most buckets maps to
        exactly one bucket of every other run.
        """
        folders = {
            f"{run['name']}/by_pair/part={bucket % run['n_buckets']}"
            for run in runs
            for bucket in buckets
        }
        return self._read(folders, _PAIR_DELTA_SCHEMA)

    def _effects(self, deltas: DataFrame, stored_refs: DataFrame) -> DataFrame:
        """Compute how ``deltas`` change each count. ``stored_refs`` must cover at least the affected pairs."""
        # A signal that loses its last organisation keeps a count of 0 while it has a record with a null organisation.
        null_org = F.lit(None).cast("string").alias("orgs_bvid")
        null_org_pairs = (
            deltas.filter(F.col("change") < 0)
            .select("signal", null_org, F.lit(0).alias("change"))
            .distinct()
        )
        lookup_pairs = deltas.select(*_PAIR_COLUMNS, "change").union(null_org_pairs)
        join_condition = all_of(
            F.col(f"stored.{name}").eqNullSafe(F.col(f"asked.{name}"))
            for name in _PAIR_COLUMNS
        )
        matched_refs = stored_refs.alias("stored").join(
            lookup_pairs.alias("asked"), join_condition, "left_semi"
        )
        references = matched_refs.withColumn("before", F.col("change")).union(
            lookup_pairs.withColumn("before", F.lit(0))
        )

        had_refs = F.col("had")
        has_refs = F.col("has")
        has_org = F.col("orgs_bvid").isNotNull()
        pairs = references.groupBy(*_PAIR_COLUMNS).agg(
            (F.sum("before") > 0).alias("had"), (F.sum("change") > 0).alias("has")
        )
        signal_deltas = pairs.groupBy("signal").agg(
            F.count_if(has_org & has_refs & ~had_refs).alias("orgs_gained"),
            F.count_if(has_org & had_refs & ~has_refs).alias("orgs_lost"),
            F.bool_or(has_refs).alias("is_alive"),
        )
        is_started = F.lit(self.is_started)
        published = self.table.read().toDF("signal", "published")
        published = published.withColumn(
            "orgs_before", F.when(is_started, F.col("published"))
        )
        joined_df = published.join(signal_deltas, "signal", "full").fillna(
            0, ["orgs_before", "orgs_gained", "orgs_lost"]
        )
        new_count = F.col("orgs_before") + F.col("orgs_gained") - F.col("orgs_lost")
        has_records = (new_count > 0) | F.coalesce("is_alive", is_started)
        return joined_df.withColumn("orgs_count", F.when(has_records, new_count)).drop(
            "is_alive"
        )

    def _appended(self, runs: list[dict], deltas: DataFrame, n_rows: int) -> list[dict]:
        """Write ``deltas`` as a new run, compacting recent runs into it, and return the updated run list."""
        if not n_rows:
            return runs
        retained_runs, runs_to_compact = list(runs), []
        while retained_runs and retained_runs[-1]["n_rows"] < RUN_GROWTH * n_rows:
            n_rows += retained_runs[-1]["n_rows"]
            runs_to_compact.append(retained_runs.pop()["name"])
        run_name = storage.unique_name("run")
        n_buckets = 1 << (n_rows // self.pairs_per_bucket).bit_length()

        def write_layout(
            layout: str, schema: str, keys: list[str], partition_expr: Column
        ) -> int:
            existing_deltas = self._read(
                [f"{run}/{layout}" for run in runs_to_compact], schema
            )
            df = rebalance_partitions(
                _net_changes([existing_deltas, deltas], keys).withColumn(
                    "part", partition_expr
                ),
                ["part"],
            )
            df, metrics = observe_metrics(
                df.sortWithinPartitions("part", *reversed(_PAIR_COLUMNS)),
                n_rows=F.count("*"),
            )
            df.write.partitionBy("part").parquet(f"{self.folder}/{run_name}/{layout}")
            return metrics.get["n_rows"]

        write_tasks = [
            lambda: write_layout(
                "by_day", _DAY_DELTA_SCHEMA, ["day", *_PAIR_COLUMNS], F.md5("day")
            ),
            lambda: write_layout(
                "by_pair", _PAIR_DELTA_SCHEMA, _PAIR_COLUMNS, _bucket(n_buckets)
            ),
        ]
        n_written, _ = run_concurrently(self.spark, write_tasks)
        return [
            *retained_runs,
            {"name": run_name, "n_rows": n_written, "n_buckets": n_buckets},
        ]


def _encode_day_key() -> Column:
    """Encode the three day partition values as one JSON key that is unambiguous for any values."""
    return F.to_json(F.array(*DAY_PARTITION_COLUMNS))


def _bootstrap_counts(spark: SparkSession, data_dir: str) -> RunningCounts:
    folder = storage.work_folder(spark, "running_counts")
    counts = RunningCounts(
        open_counts_table(spark, f"{folder}/counts"), f"{folder}/references"
    )
    counts.update(load_signals(spark, data_dir).withColumn("day", _encode_day_key()))
    return counts


def replace_delivered_days(counts: RunningCounts, records: DataFrame) -> DataFrame:
    """Replace each day in ``records`` in the running counts. Records missing a day partition value are ignored."""
    dated_records = records.filter(all_non_empty(*DAY_PARTITION_COLUMNS)).withColumn(
        "day", _encode_day_key()
    )
    return counts.update(
        dated_records,
        replacing=[row.day for row in dated_records.select("day").distinct().collect()],
    )


def fold_batch_into_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the counts from ``curated_signals``, then update them incrementally from ``crawled_rows``."""
    batch = load_crawled_records(spark, data_dir).withColumn("day", _encode_day_key())
    count_changes = _bootstrap_counts(spark, data_dir).update(batch)
    return count_changes.select(
        "signal", "orgs_before", F.col("orgs_gained").alias("orgs_added"), "orgs_count"
    )


def retract_corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the counts from ``curated_signals``, then replace the days redelivered in ``crawled_rows``."""
    counts = _bootstrap_counts(spark, data_dir)
    count_changes = replace_delivered_days(
        counts, load_crawled_records(spark, data_dir)
    )
    return count_changes.drop("orgs_count").join(counts.table.read(), "signal", "left")
