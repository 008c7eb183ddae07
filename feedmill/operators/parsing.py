"""Parsing of delimited lines into positional string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import all_of, pushdown_barrier
from feedmill.functions.delimited import FEED_DIALECT, Dialect
from feedmill.schema import HEADER_NAMES, positional_names

HEADER_MODES = ("unknown", "present", "absent")


def split_fields(lines: DataFrame, dialect: Dialect = FEED_DIALECT) -> DataFrame:
    """Split ``line`` into ``raw_fields`` and add ``n_fields``, which is null if the quoting is invalid."""
    split_df = lines.withColumn(
        "raw_fields", pushdown_barrier(F.expr(dialect.split_sql("line")))
    )
    return split_df.withColumn(
        "n_fields", F.expr(dialect.field_count_sql("raw_fields"))
    )


def _field_values(width: int, dialect: Dialect) -> dict[str, Column]:
    indexed_names = enumerate(positional_names(width))
    return {
        name: F.expr(dialect.value_sql(f"get(raw_fields, {position})"))
        for position, name in indexed_names
    }


def most_common_width(lines: DataFrame, dialect: Dialect = FEED_DIALECT) -> int:
    """Return the most common field count of parseable lines (smallest on a tie), or 1 if there are none."""
    split_df = split_fields(lines.filter(F.col("line") != ""), dialect)
    return split_df.agg(F.mode("n_fields", deterministic=True)).first()[0] or 1


def parse_delimited(
    lines: DataFrame, width: int | None = None, dialect: Dialect = FEED_DIALECT
) -> DataFrame:
    """Replace ``line`` with the string columns ``col0..``, skipping blank lines.

    A line with invalid quoting or the wrong field count is preserved in ``corrupt_line``, with null
    fields. ``width`` defaults to the most common field count, which takes an extra pass over the data.
    """
    if width is None:
        if lines.isStreaming:
            raise ValueError("the width of a stream must be declared")
        width = most_common_width(lines, dialect)
    is_valid = F.col("n_fields").eqNullSafe(width)
    return (
        split_fields(lines.filter(F.col("line") != ""), dialect)
        .withColumn("raw_fields", F.when(is_valid, F.col("raw_fields")))
        .withColumns(
            {
                **_field_values(width, dialect),
                "corrupt_line": F.when(~is_valid, F.col("line")),
            }
        )
        .drop("line", "raw_fields", "n_fields")
    )


def classify_lines(
    lines: DataFrame,
    header: Sequence[str] = HEADER_NAMES,
    dialect: Dialect = FEED_DIALECT,
) -> DataFrame:
    """Add each line's ``kind`` and its fields ``col0..``, which are only meaningful for records.

    ``kind`` is 'blank', 'header', 'record' (any other parseable line with the header's field count)
    or 'malformed'.
    """
    line = F.col("line")
    kind = (
        F.when(line == "", "blank")
        .when(~F.col("n_fields").eqNullSafe(len(header)), "malformed")
        .when(dialect.is_header(line, header), "header")
        .otherwise("record")
    )
    return (
        split_fields(lines, dialect)
        .withColumns({"kind": kind, **_field_values(len(header), dialect)})
        .drop("raw_fields", "n_fields")
    )


def parse_records(
    lines: DataFrame,
    header: Sequence[str] = HEADER_NAMES,
    dialect: Dialect = FEED_DIALECT,
    ignore_header_case: bool = False,
) -> DataFrame:
    """Replace ``line`` with the string columns ``col0..``, dropping header, blank and malformed lines."""
    return parse_rows(
        lines.filter(~dialect.is_header(F.col("line"), header, ignore_header_case)),
        len(header),
        dialect,
    )


def parse_rows(
    lines: DataFrame, width: int, dialect: Dialect = FEED_DIALECT
) -> DataFrame:
    """Replace ``line`` with the string columns ``col0..``, keeping only parseable lines with ``width`` fields."""
    return (
        split_fields(lines.filter(F.col("line") != ""), dialect)
        .filter(F.col("n_fields") == width)
        .withColumns(_field_values(width, dialect))
        .drop("line", "raw_fields", "n_fields")
    )


def is_malformed(
    width: int = len(HEADER_NAMES), dialect: Dialect = FEED_DIALECT
) -> Column:
    """Check whether ``line`` is non-empty and has invalid quoting or a field count other than ``width``."""
    line = F.col("line")
    return (line != "") & ~dialect.has_width(line, width)


def malformed_lines(
    lines: DataFrame, width: int = len(HEADER_NAMES), dialect: Dialect = FEED_DIALECT
) -> DataFrame:
    """Return the malformed lines with their ``n_fields`` and rejection ``reason``."""
    malformed_df = lines.filter(is_malformed(width, dialect))
    return (
        split_fields(malformed_df, dialect)
        .withColumn("reason", reject_reason(width))
        .drop("raw_fields")
    )


def reject_reason(width: int | Column) -> Column:
    """Return a line's rejection reason based on ``n_fields``, or null if the line is valid."""
    n_fields = F.col("n_fields")
    return (
        F.when(n_fields.isNull(), "bad_quote")
        .when(n_fields < width, "too_few_fields")
        .when(n_fields > width, "too_many_fields")
    )


def apply_header(
    df: DataFrame,
    names: Sequence[str] | None = HEADER_NAMES,
    header: str = "unknown",
    rename: bool = True,
) -> DataFrame:
    """Drop header rows and, if ``rename`` is set, rename ``col0..`` to ``names``.

    Files are concatenated during ingestion into the raw zone, so a header can appear anywhere. Unless
    ``header`` is 'absent', every row whose fields equal ``names`` is dropped.
    """
    if header not in HEADER_MODES:
        raise ValueError(f"header must be one of {HEADER_MODES}, not {header!r}")
    if names is None:
        if header == "present":
            raise ValueError("a header can only be recognised by its names")
        return df
    renames = dict(zip(positional_names(len(names)), names))
    if header != "absent":
        # In a column declared as numeric, the header value is read as null.
        dtypes = dict(df.dtypes)
        header_values = {
            column: name if dtypes[column] == "string" else None
            for column, name in renames.items()
        }
        if any(header_values.values()):
            df = df.filter(
                ~all_of(
                    F.col(column).eqNullSafe(value)
                    for column, value in header_values.items()
                )
            )
    return df.withColumnsRenamed(renames) if rename else df


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop the header rows from a crawled signal feed table."""
    return apply_header(df, rename=False)
