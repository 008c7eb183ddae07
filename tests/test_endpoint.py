"""Test batching and retries against a fake endpoint that logs its calls. All records are synthetic."""

import itertools

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from feedmill.plans.loading import send_with_receipts, send_with_resend_log
from feedmill.plans.publishing import send_counts
from feedmill.sinks.endpoint import (
    DeliveryError,
    StandInEndpoint,
    put_batches,
    resend_failed,
)
from tests.comparing import to_sorted_rows


def make_numbered_lines_df(spark, count):
    line_no = (F.col("id") * 1000).alias("line_no")
    return spark.range(count, numPartitions=1).select(
        F.lit("f").alias("file_name"), line_no, F.lit("x").alias("line")
    )


def make_logging_endpoint(log_path, refused=(), always=False):
    """Return a client class that appends each call's type, record count and first line number to ``log_path``."""

    class LoggingClient:
        def note(self, call_type, records):
            line_numbers = records["line_no"].to_pylist()
            with open(log_path, "a") as file:
                file.write(f"{call_type} {len(line_numbers)} {line_numbers[0]}\n")
            return line_numbers

        def put_batch(self, records):
            return [
                "busy" if line_no in refused else None
                for line_no in self.note("batch", records)
            ]

        def put_record(self, record):
            self.note("record", record)
            return "busy" if always else None

    return LoggingClient


def read_logged_calls(log_path):
    lines = log_path.read_text().splitlines() if log_path.exists() else []
    return sorted(
        (call_type, int(size), int(first_line_no))
        for call_type, size, first_line_no in map(str.split, lines)
    )


@pytest.mark.parametrize("file_column", [None, "file_name"])
@pytest.mark.parametrize(
    ("count", "sizes"),
    [(0, []), (1, [1]), (500, [500]), (501, [500, 1]), (20_250, [500] * 40 + [250])],
)
def test_batches_are_full_and_never_empty(spark, tmp_path, file_column, count, sizes):
    log_path = tmp_path / "calls"
    sent_df = put_batches(
        make_numbered_lines_df(spark, count),
        make_logging_endpoint(log_path),
        file_column=file_column,
    )
    assert len(sent_df.collect()) == count
    assert read_logged_calls(log_path) == sorted(
        ("batch", size, index * 500_000) for index, size in enumerate(sizes)
    )


def test_batches_span_arrow_batch_boundaries(spark, tmp_path):
    log_path = tmp_path / "calls"
    put_batches(
        make_numbered_lines_df(spark, 25_000),
        make_logging_endpoint(log_path),
        7000,
        file_column="file_name",
    ).collect()
    assert [size for _, size, _ in read_logged_calls(log_path)] == [
        4000,
        7000,
        7000,
        7000,
    ]


@pytest.mark.parametrize("batch_size", [7, 500, 70_000])
def test_batches_are_complete_and_ordered_for_any_line_numbering(spark, batch_size):
    files = {
        "plain": range(1, 140_001),
        "from_zero": range(1001),
        "resumed": range(65_000, 67_000),
        "gaps": range(-70_000, 200_000, 23),
        "sparse": range(0, 1_200_000, 1000),
        "repeats": sorted([*range(65_000, 66_000)] * 3),
        "extremes": [-(2**63), 0, 2**63 - 1],
    }

    class EchoEndpoint(StandInEndpoint):
        def put_batch(self, records):
            return [
                f"{index} of {len(records)}: {line}"
                for index, line in enumerate(records["line"].to_pylist())
            ]

    rows = [
        {"file_name": name, "line_no": line_no, "line": str(line_no)}
        for name in files
        for line_no in reversed(files[name])
    ]
    lines_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    keep_columns = ["file_name", "line_no", "batch_no", "position"]
    sent_df = put_batches(
        lines_df, EchoEndpoint, batch_size, file_column="file_name", keep=keep_columns
    )
    assert sorted(to_sorted_rows(sent_df)) == sorted(
        (name, line_no, batch_no, index, f"{index} of {len(batch)}: {line_no}")
        for name, line_numbers in files.items()
        for batch_no, batch in enumerate(itertools.batched(line_numbers, batch_size))
        for index, line_no in enumerate(batch)
    )


@pytest.fixture
def odd_lines(spark):
    rows = [
        ("a", 1, None, "busy"),
        *[("a", 2, "\u00e9", "")] * 2,
        ("a", 3, "", None),
        ("b", None, "no number", "busy"),
        ("b", 1, "x", "busy"),
        ("c", 1, None, None),
        (None, 1, "no file", "busy"),
    ]
    return spark.createDataFrame(
        rows, "file_name string, line_no long, line string, refuse_with string"
    )


def test_resend_log_keeps_duplicates_and_null_lines_but_drops_null_keys(
    odd_lines, tmp_path
):
    assert to_sorted_rows(
        send_with_resend_log(odd_lines, StandInEndpoint, f"{tmp_path}/log", 2)
    ) == [
        ("a", 1, 0, 0, "busy", None),
        ("a", 2, 0, 1, "", "\u00e9"),
        ("a", 2, 1, 0, "", "\u00e9"),
        ("b", 1, 0, 1, "busy", "x"),
    ]


def test_receipts_count_duplicates_and_null_lines_but_exclude_null_keys(
    odd_lines, tmp_path
):
    assert to_sorted_rows(
        send_with_receipts(odd_lines, StandInEndpoint, f"{tmp_path}/receipts", 2)
    ) == [
        ("a", 0, 1, 2, 2, 3, 2),
        ("a", 1, 2, 3, 2, 4, 1),
        ("b", 0, 1, 1, 1, 2, 1),
        ("c", 0, 1, 1, 1, None, 0),
    ]


def test_only_rejected_records_are_retried_and_reading_receipts_does_not_resend(
    spark, tmp_path
):
    log_path = tmp_path / "calls"
    rejected = (0, 7000, 499_000)
    receipts_df = send_with_receipts(
        make_numbered_lines_df(spark, 501),
        make_logging_endpoint(log_path, rejected),
        f"{tmp_path}/receipts",
    )
    for _ in range(2):
        assert to_sorted_rows(receipts_df) == [
            ("f", 0, 0, 499_000, 500, 1000, 3),
            ("f", 1, 500_000, 500_000, 1, 2, 0),
        ]
    assert read_logged_calls(log_path) == [
        ("batch", 1, 500_000),
        ("batch", 500, 0),
        *[("record", 1, line_no) for line_no in rejected],
    ]


def test_counts_are_sent_once_in_small_batches(spark, tmp_path):
    log_path = tmp_path / "log"
    df = make_numbered_lines_df(spark, 30)
    sent_df = send_counts(df, make_logging_endpoint(log_path, refused={1000}))
    assert to_sorted_rows(sent_df) == to_sorted_rows(sent_df) == to_sorted_rows(df)
    assert read_logged_calls(log_path) == [
        ("batch", 5, 25_000),
        ("batch", 25, 0),
        ("record", 1, 1000),
    ]


def test_job_fails_when_retries_are_exhausted(spark, tmp_path):
    endpoint = make_logging_endpoint(tmp_path / "calls", refused=[2000], always=True)
    with pytest.raises(PythonException, match="stays refused: busy"):
        put_batches(make_numbered_lines_df(spark, 5), endpoint).collect()


def test_resend_enforces_retry_limit_and_rejects_incomplete_responses(tmp_path):
    log_path = tmp_path / "calls"
    batch = pa.table({"line_no": [1, 2]})
    client = make_logging_endpoint(log_path, always=True)()
    with pytest.raises(DeliveryError, match="record 1"):
        resend_failed(client, batch, [None, "busy"], retries=3)
    assert read_logged_calls(log_path) == [("record", 1, 2)] * 3
    with pytest.raises(DeliveryError, match="1 answers"):
        resend_failed(client, batch, [None])
