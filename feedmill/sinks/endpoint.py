"""Batched delivery of records from the executors to an external endpoint."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions.times import floor_divide
from feedmill.operators.numbering import with_line_position
from feedmill.task_files import exists, resolve_filesystem, write_atomic

BATCH_SIZE = 500

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Endpoint(Protocol):
    """Client for a delivery service or store. Each task opens its own, and any exception fails the task."""

    def put_batch(self, records: pa.Table) -> Sequence[str | None]:
        """Send a batch and return, for each record in order, an error code or None if accepted."""

    def put_record(self, record: pa.Table) -> str | None:
        """Retry a single-record batch and return an error code, or None if accepted."""


EndpointFactory = Callable[[], Endpoint]


class DeliveryError(RuntimeError):
    """A record was still rejected after all retries, or the response count did not match the batch size."""


class StandInEndpoint:
    """Stub endpoint for loads that run without an external service.

    Accepts everything except the first attempt of a record with a ``refuse_with`` code. This
    allows a dry run that replays the rejections logged by a real service.
    """

    def put_batch(self, records: pa.Table) -> Sequence[str | None]:
        if "refuse_with" not in records.column_names:
            return [None] * len(records)
        return records["refuse_with"].to_pylist()

    def put_record(self, record: pa.Table) -> str | None:
        return None


class FolderEndpoint(StandInEndpoint):
    """File-backed stub of an idempotent service that deduplicates on ``batch_key`` and ``position``.

    Writes one Parquet file per batch under the absolute path ``location``. Records are stored as first
    sent, with the flags ``was_refused`` (rejected on the first attempt) and ``is_held`` (now accepted).
    """

    def __init__(self, location: str) -> None:
        self.system, self.folder = resolve_filesystem(location)

    def put_batch(self, records: pa.Table) -> Sequence[str | None]:
        if exists(self.system, path := self._path(records)):
            self._hold(records)
            return [None] * len(records)
        responses = super().put_batch(records)
        rejected = np.array([response is not None for response in responses])
        self._save(
            records.append_column("was_refused", [rejected]).append_column(
                "is_held", [~rejected]
            ),
            path,
        )
        return responses

    def put_record(self, record: pa.Table) -> str | None:
        self._hold(record)
        return None

    def _path(self, records: pa.Table) -> str:
        return f"{self.folder}/{records['batch_key'][0]}.parquet"

    def _hold(self, records: pa.Table) -> None:
        with pq.ParquetFile(self._path(records), filesystem=self.system) as file:
            batch = file.read(use_threads=False)
        accepted = batch["is_held"].to_numpy() | np.isin(
            batch["position"], records["position"]
        )
        self._save(
            batch.drop_columns("is_held").append_column("is_held", [accepted]),
            self._path(records),
        )

    def _save(self, batch: pa.Table, path: str) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(batch, buffer)
        write_atomic(self.system, path, buffer.getvalue())


def resend_failed(
    endpoint: Endpoint,
    batch: pa.Table,
    responses: Sequence[str | None],
    retries: int = 1,
) -> None:
    """Retry each rejected record in ``batch`` individually, up to ``retries`` times."""
    if len(responses) != len(batch):
        raise DeliveryError(
            f"{len(responses)} answers came back for {len(batch)} records"
        )
    for position, error_code in enumerate(responses):
        attempts = 0
        while error_code is not None:
            if attempts == retries:
                raise DeliveryError(
                    f"record {position} of a batch stays refused: {error_code}"
                )
            error_code = endpoint.put_record(batch.slice(position, 1))
            attempts += 1


def _rebatch(
    chunks: Iterable[pa.RecordBatch], batch_size: int, presorted: bool
) -> Iterator[pa.Table]:
    """Regroup Arrow batches by ``batch_size`` or, if ``presorted``, wherever ``position`` resets to 0."""
    pending = None
    for chunk in chunks:
        table = (
            pa.table(chunk)
            if pending is None
            else pa.concat_tables([pending, pa.table(chunk)])
        )
        if presorted:
            offsets = np.flatnonzero(table["position"].to_numpy() == 0).tolist()
        else:
            offsets = range(0, len(table), batch_size)
        for start, end in zip(offsets, offsets[1:]):
            yield table.slice(start, end - start)
        if offsets:
            pending = table.slice(offsets[-1])
    if pending is not None:
        yield pending


def put_batches(
    records: DataFrame,
    endpoint_factory: EndpointFactory,
    batch_size: int = BATCH_SIZE,
    retries: int = 1,
    file_column: str | None = None,
    keep: Sequence[str] | None = None,
    presorted: bool = False,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Send ``records`` in batches of at most ``batch_size``, retrying any that are rejected.

    Returns the ``keep`` columns of each accepted record, with the ``error_code`` of its first
    attempt. By default each task batches its own partition without a shuffle. With ``file_column``,
    batches follow each file's ``line_no`` order instead, and records get a ``batch_no`` and a
    ``position`` within the batch; a large file is still distributed across tasks in blocks.
    ``presorted`` records are already grouped into batches, each starting at ``position`` 0.
    ``derived`` columns are added just before sending, to keep them out of any shuffle.

    Every evaluation of the result sends the records, so materialize it before reuse. Spark task
    retries also resend records, so delivery is at-least-once.
    """
    if batch_size < 1 or retries < 0:
        raise ValueError("batch_size must be positive and retries must not be negative")
    if file_column is not None:
        presorted, file_position = True, F.col("position")
        batch_columns = {
            "batch_no": floor_divide(file_position, batch_size),
            "position": (file_position % batch_size).cast("int"),
        }
        records = with_line_position(
            records, file_column, batch_size=batch_size
        ).withColumns(batch_columns)
    if derived:
        records = records.withColumns(dict(derived))
    output_columns = list(records.columns if keep is None else keep)

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoint = None
        for batch in _rebatch(chunks, batch_size, presorted):
            endpoint = endpoint_factory() if endpoint is None else endpoint
            responses = list(endpoint.put_batch(batch))
            resend_failed(endpoint, batch, responses, retries)
            error_codes = pa.array(responses, pa.string())
            yield from batch.select(output_columns).append_column(
                "error_code", error_codes
            ).to_batches()

    schema = StructType([records.schema[name] for name in output_columns]).add(
        "error_code", "string"
    )
    return records.mapInArrow(send_partition, schema)
