"""Monitor the upload and landing streams and flag lines that miss their delivery deadline.

Each stream has a watermark, and both are complete up to the minimum of the two. An export line stays
in state until that global watermark passes its first landing or its deadline, and a landing stays until
no earlier upload can arrive. State is therefore bounded to about one deadline interval of data.

A stream-stream join would match every duplicate of a line with every landing of it, and silently drop
late rows. Instead, a stateful operator keyed by hash bucket looks up only the earliest landing and
routes late rows to a side output.
"""

import datetime
import math
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedmill import storage
from feedmill.feed import Classifier
from feedmill.functions.columns import text_digest
from feedmill.session import expected_cores
from feedmill.sinks.landing import read_landed
from feedmill.streaming import runs

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEADLINE = datetime.timedelta(hours=1)
BUCKETS_PER_CORE = 4

_MICROSECOND = datetime.timedelta(microseconds=1)
_MAX_TIMESTAMP_MICROS = 2**62
_DUPLICATE_KEY_COLUMNS = ["text", "at", "is_landing", "file"]
_VERDICT_SCHEMA = (
    "output string, status string, file string, line_nos array<long>, at long"
)
_OUTPUT_SCHEMA = "status string, file string, line_no long, at timestamp, output string"


def _build_line_events(
    lines: DataFrame,
    file_col: str,
    time_col: str,
    is_landing: bool,
    classifier: Classifier,
) -> DataFrame:
    """Key non-blank, non-header lines by digest. Duplicates in a file share a row, so hot keys cost 8 bytes a line."""

    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(_DUPLICATE_KEY_COLUMNS, use_threads=False)
                .aggregate([("line_no", "list")])
            )
            yield from grouped.rename_columns(
                [*_DUPLICATE_KEY_COLUMNS, "line_nos"]
            ).to_batches()

    line = F.col("line")
    data_lines = lines.where((line != "") & ~line.rlike(classifier.header_pattern))
    events = data_lines.select(
        F.substring(text_digest(line), 1, 16),
        F.unix_micros(time_col),
        F.lit(is_landing),
        file_col,
        "line_no",
    )
    schema = (
        "text binary, at long, is_landing boolean, file string, line_nos array<long>"
    )
    return events.toDF(*_DUPLICATE_KEY_COLUMNS, "line_no").mapInArrow(
        merge_duplicates, schema
    )


def evaluate_deadlines(
    pending: pd.DataFrame, watermark: float, deadline: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the delivery statuses that are final as of ``watermark``, and the rows to retain in state.

    Each retained row has a ``due`` time after which it must be re-evaluated. All times are in microseconds.
    """
    pending = pending.sort_values("at")
    landings = pending[pending["is_landing"]].drop_duplicates(["text", "at"])
    landing_times = landings[["text", "at"]].assign(
        landed=landings["at"].astype("Int64")
    )
    exports = pending[~pending["is_landing"]]
    exports = pd.merge_asof(
        exports,
        landing_times,
        on="at",
        by="text",
        direction="forward",
        tolerance=deadline,
    )
    exports["due"] = exports["landed"].fillna(exports["at"] + deadline).astype("int64")

    resolved = exports[exports["due"] < watermark]
    status = resolved["landed"].isna().map({True: "overdue", False: "delivered"})
    events = pd.concat(
        [
            exports.drop(columns="landed"),
            landings.assign(due=landings["at"], file=None, line_nos=None),
        ]
    )
    return (
        resolved.assign(output="verdicts", status=status, at=resolved["landed"]),
        events[events["due"] >= watermark],
    )


def _serialize_state(pdf: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _process_bucket(
    batches: Iterable[pd.DataFrame], state: GroupState, deadline: int
) -> Iterator[pd.DataFrame]:
    # Spark reports 0 until both streams have a watermark.
    watermark = 1000 * state.getCurrentWatermarkMs() or -math.inf
    pending = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
    for pdf in batches:
        is_on_time = pdf["at"] >= watermark
        late_pdf = pdf[~is_on_time].astype({"at": "Int64"})
        yield late_pdf.assign(
            output="late",
            status=late_pdf["is_landing"].map({True: "landing", False: "export"}),
        )
        if is_on_time.any():
            pending.append(
                pdf.loc[is_on_time, [*_DUPLICATE_KEY_COLUMNS, "line_nos"]].astype(
                    {"at": "int64"}
                )
            )
    if pending:
        results_pdf, state_pdf = evaluate_deadlines(
            pd.concat(pending), watermark, deadline
        )
        if state_pdf.empty:
            state.remove()
        else:
            state.update((_serialize_state(state_pdf.drop(columns="due")),))
            state.setTimeoutTimestamp(max(int(state_pdf["due"].min()) // 1000, 1))
        yield results_pdf


class DeadlineMonitor:
    """Appends each export line's delivery status to a table in ``folder``, which also holds the checkpoint.

    A line is delivered if its text lands in any file within ``deadline`` after its upload. Blank
    and header lines are ignored. ``tolerance`` is the watermark delay for each stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: datetime.timedelta = DEADLINE,
        tolerance: str = "0 seconds",
        classifier: Classifier = Classifier(),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tolerance = tolerance
        self.classifier = classifier
        self.deadline = deadline
        n_buckets = BUCKETS_PER_CORE * expected_cores(spark)
        self._n_buckets = storage.get_or_init_settings(
            spark, f"{folder}/settings", n_buckets=n_buckets
        )["n_buckets"]
        storage.make_folder(spark, f"{folder}/end")

    def start(
        self,
        exports: DataFrame,
        landings: DataFrame,
        interval: str | None = runs.IMMEDIATE_TRIGGER,
    ) -> StreamingQuery:
        """Start monitoring export lines (ordered by ``uploaded_at``) and landed lines (ordered by ``landed_at``)."""
        end_marker = self.spark.readStream.schema("at long").json(f"{self.folder}/end")
        deadline_micros = self.deadline // _MICROSECOND

        def build_watermarked_events(
            lines: DataFrame, file_col: str, time_col: str, is_landing: bool
        ) -> DataFrame:
            events = _build_line_events(
                lines, file_col, time_col, is_landing, self.classifier
            )
            events = events.unionByName(end_marker, allowMissingColumns=True)
            return events.withColumn("clock", F.timestamp_micros("at")).withWatermark(
                "clock", self.tolerance
            )

        def update_state(
            _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            for pdf in list(
                filter(len, _process_bucket(batches, state, deadline_micros))
            ):
                yield pdf[["output", "status", "file", "line_nos", "at"]].astype(object)

        all_events = build_watermarked_events(
            exports, "file_name", "uploaded_at", is_landing=False
        )
        all_events = all_events.union(
            build_watermarked_events(
                landings, "file_path", "landed_at", is_landing=True
            )
        )
        # Null out the event-time column after it advances the watermarks, or Spark would drop late rows itself.
        null_event_time = (
            F.lit(None)
            .cast("timestamp")
            .alias("clock", metadata=all_events.schema["clock"].metadata)
        )
        bucket = F.explode(
            F.when(
                F.col("text").isNotNull(),
                F.array(F.pmod(F.xxhash64("text"), self._n_buckets)),
            )
        )
        buckets = all_events.select(
            *_DUPLICATE_KEY_COLUMNS, "line_nos", null_event_time, bucket.alias("bucket")
        ).groupBy("bucket")
        timeout = GroupStateTimeout.EventTimeTimeout
        results = buckets.applyInPandasWithState(
            update_state, _VERDICT_SCHEMA, "rows binary", "append", timeout
        )
        lines = results.withColumns(
            {"line_no": F.explode("line_nos"), "at": F.timestamp_micros("at")}
        ).drop("line_nos")
        return runs.append_files(
            lines,
            f"{self.folder}/table",
            f"{self.folder}/progress",
            interval,
            ["output"],
        )

    def end(self, query: StreamingQuery) -> None:
        """Write a permanent end-of-stream marker so the running ``query`` resolves all pending lines and stops."""
        query.processAllAvailable()
        storage.get_or_init_settings(
            self.spark, f"{self.folder}/end", at=_MAX_TIMESTAMP_MICROS
        )
        runs.drain(query)

    def verdicts(self) -> DataFrame:
        """Return ``file_name``, ``line_no``, ``status`` ('delivered' or 'overdue') and the earliest ``landed_at``."""
        df = self._output("verdicts").select("file", "line_no", "status", "at")
        return df.toDF("file_name", "line_no", "status", "landed_at")

    def late_rows(self) -> DataFrame:
        """Return lines that were not evaluated because they were late or had no timestamp, with their ``stream``."""
        return self._output("late").withColumnRenamed("status", "stream")

    def _output(self, name: str) -> DataFrame:
        return (
            read_landed(self.spark, f"{self.folder}/table", _OUTPUT_SCHEMA)
            .where(F.col("output") == name)
            .drop("output")
        )
