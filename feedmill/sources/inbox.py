"""Stream a directory of Parquet files as a queue, using a single integer offset.

Spark's file source tracks every file name it has seen and relists all files for each batch; when
configured to expire old entries, it skips late-arriving files with old timestamps. This source instead
moves pending files, in name order, into a numbered archive directory and commits it as a *claim*.
The offset is the claim count, and the inbox contains only unread files.
"""

import bisect
import itertools
import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.sources.streams import resolve_batch_bytes
from feedmill.task_files import (
    list_entries,
    exists,
    move_idempotent,
    resolve_filesystem,
    write_atomic,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_BYTES = 128 << 20
ROWS_PER_BATCH = 10_000
MAX_CLAIMS = 10**12


class InboxReader(DataSourceStreamReader):
    """Stream reader that claims files on the driver and reads them on executors."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self.schema = to_arrow_schema(schema)
        self.max_bytes = int(options["max_bytes"])
        self.inbox = options["inbox"]
        self.archive = options["archive"]
        self.n_claims = None

    def initialOffset(self) -> dict:
        return {"claims": 0}

    def latestOffset(self) -> dict:
        """Commit a claim if files are pending, first completing any claim left uncommitted by an interrupted run."""
        (filesystem, inbox_dir), (_, archive_dir) = resolve_filesystem(
            self.inbox
        ), resolve_filesystem(self.archive)
        if self.n_claims is None:
            self.n_claims = bisect.bisect(
                range(MAX_CLAIMS),
                False,
                key=lambda n: not exists(
                    filesystem, f"{archive_dir}/{n:012d}/_SUCCESS"
                ),
            )
        claim_dir = f"{archive_dir}/{self.n_claims:012d}"
        claimed = list_entries(filesystem, claim_dir)
        n_bytes = sum(file.size for file in claimed)
        pending = [
            file
            for file in list_entries(filesystem, inbox_dir)
            if file.is_file and file.base_name.endswith(".parquet")
        ]
        for file in sorted(pending, key=lambda file: file.base_name):
            if n_bytes >= self.max_bytes:
                break
            move_idempotent(
                filesystem,
                file.path,
                f"{claim_dir}/{len(claimed):06d}-{file.base_name}",
            )
            claimed.append(file)
            n_bytes += file.size
        if claimed:
            write_atomic(filesystem, f"{claim_dir}/_SUCCESS", b"")
            self.n_claims += 1
        return {"claims": self.n_claims}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        """Return one input partition per file, or several for a large file, split by row group."""
        filesystem, archive_dir = resolve_filesystem(self.archive)
        claims = (
            list_entries(filesystem, f"{archive_dir}/{n:012d}")
            for n in range(start["claims"], end["claims"])
        )
        split_counts = [
            (file.path, file.size // TASK_BYTES + 1)
            for file in itertools.chain.from_iterable(claims)
        ]
        return [
            InputPartition((path, i, n_splits))
            for path, n_splits in split_counts
            for i in range(n_splits)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, split_idx, n_splits = partition.value
        with resolve_filesystem(self.archive)[0].open_input_file(path) as source:
            file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
            for batch in file.iter_batches(
                ROWS_PER_BATCH, range(split_idx, file.num_row_groups, n_splits)
            ):
                yield batch.select(self.schema.names).cast(self.schema)


class InboxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feedmill_inbox"

    def streamReader(self, schema: StructType) -> InboxReader:
        return InboxReader(schema, self.options)


def stream_inbox(
    spark: SparkSession,
    inbox_dir: str,
    archive_dir: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the ``*.parquet`` files arriving in ``inbox_dir`` in name order, in batches of about ``max_bytes``.

    Files must appear atomically. They are moved under ``archive_dir``, which must be on the same filesystem
    and used by only one query. Run that query with a processing-time trigger; ``runs.drain`` stops it once
    all files are read.
    """
    storage.check_paths_disjoint(spark, inbox_dir, archive_dir)
    spark.dataSource.register(InboxSource)
    paths = {
        "inbox": storage.qualify_path(spark, inbox_dir),
        "archive": storage.qualify_path(spark, archive_dir),
    }
    reader = spark.readStream.format(InboxSource.name()).schema(schema)
    return reader.options(
        **paths, max_bytes=resolve_batch_bytes(spark, max_bytes)
    ).load()
