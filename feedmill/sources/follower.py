"""Stream lines from a growing directory tree of text files, using a single integer offset.

Spark's file source lists the whole tree on the driver for every batch, keeps every file name in memory
indefinitely, and skips hidden files. Here tasks list the tree, an anti-join against a ledger table finds
the new files, and their splits are stored as a numbered *claim*. The stream offset is the claim count,
and each task reads one partition of a claim. The tree is never modified, so any number of jobs can follow it.
"""

import bisect
import json
import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.sinks.keyed import KeyedTable
from feedmill.sources.manifest import Manifest, scan_splits
from feedmill.sources.streams import resolve_batch_bytes
from feedmill.task_files import list_entries, exists, resolve_filesystem

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CLAIMS = 10**12


class ClaimsReader(DataSourceStreamReader):
    """Stream reader that counts published claims on the driver and reads their lines on executors."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self.columns = schema.names
        self.root = options["root"]
        self.folder = options["folder"]
        self.n_claims = 0

    def initialOffset(self) -> dict:
        return {"claims": 0}

    def latestOffset(self) -> dict:
        filesystem, folder = resolve_filesystem(self.folder)

        def is_unpublished(claim_no: int) -> bool:
            return not exists(filesystem, f"{folder}/claims/{claim_no:012d}.json")

        if not is_unpublished(self.n_claims):
            self.n_claims = bisect.bisect(
                range(MAX_CLAIMS), False, self.n_claims, key=is_unpublished
            )
        return {"claims": self.n_claims}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        """Return one input partition per splits file for the claims in the offset range."""
        (filesystem, folder), splits_files = resolve_filesystem(self.folder), []
        for claim_no in range(start["claims"], end["claims"]):
            with filesystem.open_input_stream(
                f"{folder}/claims/{claim_no:012d}.json"
            ) as claim_file:
                splits_files += list_entries(
                    filesystem,
                    f"{folder}/splits/{json.loads(claim_file.read())['splits']}",
                )
        return [InputPartition(splits_file.path) for splits_file in splits_files]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with resolve_filesystem(self.folder)[0].open_input_file(
            partition.value
        ) as splits_file:
            yield from scan_splits(
                pq.ParquetFile(splits_file).iter_batches(), self.root, self.columns
            )


class ClaimsSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feedmill_claims"

    def schema(self) -> str:
        return "file_path string, line string"

    def streamReader(self, schema: StructType) -> ClaimsReader:
        return ClaimsReader(schema, self.options)


class TreeFollower:
    """Stream each line of the files arriving under ``root`` once, in batches of about ``max_bytes``.

    Start a query on :meth:`lines` and pass it to :meth:`feed`. Files must appear atomically and remain
    until they are read; later modifications are ignored. Hidden files and files with old timestamps are
    included. The ledger and claims are stored in ``folder``, which only one follower may use at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, folder: str, max_bytes: int | None = None
    ) -> None:
        storage.check_paths_disjoint(spark, root, folder)
        if storage.is_file(spark, root):
            raise NotADirectoryError(root)
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.folder = storage.qualify_path(spark, folder)
        self.max_bytes = resolve_batch_bytes(spark, max_bytes)
        if (
            storage.get_or_init_settings(spark, f"{folder}/settings", root=self.root)[
                "root"
            ]
            != self.root
        ):
            raise ValueError(f"{folder} follows another tree than {root}")
        self._ledger = KeyedTable(
            spark, f"{self.folder}/ledger", "file_path string", ["file_path"]
        )
        self._claims = storage.Journal(spark, f"{self.folder}/claims")

    def lines(self) -> DataFrame:
        """Return a streaming DataFrame of ``file_path`` and ``line``. Run its query with a processing-time trigger."""
        self.spark.dataSource.register(ClaimsSource)
        return (
            self.spark.readStream.format(ClaimsSource.name())
            .options(root=self.root, folder=self.folder)
            .load()
        )

    def feed(
        self,
        query: StreamingQuery,
        poll_seconds: float | None = None,
        within: Sequence[str] | None = None,
    ) -> None:
        """Poll for new files every ``poll_seconds`` until ``query`` terminates. If None, poll once and stop the query.

        Each claim is created only after the previous one is processed, so a backlog arrives in bounded batches.
        ``within`` restricts the listing to the directories that may still receive files.
        """
        try:
            self._publish()
            query.processAllAvailable()
            while query.isActive:
                for _ in self._claim_new_files(within):
                    query.processAllAvailable()
                    if not query.isActive:
                        return
                if poll_seconds is None or query.awaitTermination(poll_seconds):
                    return
        finally:
            query.stop()

    def _claim_new_files(self, within: Sequence[str] | None) -> Iterator[None]:
        """Claim new files, yielding after each claim.

        The ledger write is the commit point, so an interruption never causes a file to be claimed twice.
        """
        scratch = storage.ScratchSpace()
        try:
            manifest = Manifest.walk(self.spark, self.root, scratch, within)
            if self._ledger.note.get("listing") == manifest.checksum:
                return
            new_files_df = manifest.files.filter("n_bytes > 0").join(
                self._ledger.read(), "file_path", "left_anti"
            )
            for batch, is_last in Manifest.of(self.root, new_files_df, scratch).steps(
                scratch, self.max_bytes
            ):
                if batch.n_files:
                    self._claim(batch, manifest.checksum if is_last else None)
                    yield
        finally:
            scratch.free_all()

    def _claim(self, manifest: Manifest, listing: int | None) -> None:
        claim_id = storage.unique_name("claim")
        manifest.splits.select("file_path", "n_bytes", "start", "end").write.parquet(
            f"{self.folder}/splits/{claim_id}"
        )
        commit_metadata = {"splits": claim_id, "listing": listing}
        self._ledger.upsert(
            manifest.files.select("file_path"),
            check=False,
            note=lambda: commit_metadata,
        )
        self._publish()

    def _publish(self) -> None:
        """Publish the ledger's committed claims to the stream, including any left by an interrupted run."""
        for claim_no in range(self._claims.count, self._ledger.version):
            self._claims.append(
                {"splits": self._ledger.note_of(claim_no + 1)["splits"]}, claim_no
            )
