"""Column expressions for arrival and event times. All use UTC, regardless of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.schema import DAY_PARTITION_COLUMNS, HOUR_PARTITION_COLUMNS

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_OF_DAY = [f"{hour:02d}" for hour in range(24)]


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide ``dividend`` by ``divisor`` and round down, using exact integer arithmetic."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours from the Unix epoch to ``timestamp``."""
    return floor_divide(F.unix_seconds(timestamp), HOUR_SECONDS)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return F.timestamp_seconds(hour * HOUR_SECONDS)


def hour_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Return the zero-padded year, month, day and hour of ``timestamp``, keyed by partition column."""
    hour = epoch_hour(timestamp)
    day = F.date_from_unix_date(floor_divide(hour, 24).cast("int"))
    parts = [
        (F.year(day), 4),
        (F.month(day), 2),
        (F.dayofmonth(day), 2),
        (F.pmod(hour, 24), 2),
    ]
    return {
        column_name: F.lpad(part.cast("string"), width, "0")
        for column_name, (part, width) in zip(HOUR_PARTITION_COLUMNS, parts)
    }


def arrival_day() -> Column:
    """Parse the arrival date from the yyyy, MM and dd partition columns, or return null if invalid."""
    text = F.concat_ws(
        "-",
        *[F.coalesce(column_name, F.lit("")) for column_name in DAY_PARTITION_COLUMNS],
    )
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def arrived_before(cutoff: datetime.date | None) -> Column:
    """Check whether :func:`arrival_day` is before ``cutoff``. False if the date is null or ``cutoff`` is None."""
    return (
        F.lit(False)
        if cutoff is None
        else F.coalesce(arrival_day() < cutoff, F.lit(False))
    )


def arrival_hour() -> Column:
    """Parse the :func:`epoch_hour` from the four partition columns, or return null if invalid."""
    hour = F.col(HOUR_PARTITION_COLUMNS[3])
    hour_of_day = F.when(hour.isin(_HOURS_OF_DAY), hour.try_cast("long"))
    return F.unix_date(arrival_day()).cast("long") * 24 + hour_of_day


def event_time() -> Column:
    """Parse ``timestamp_text`` strictly as 'yyyy-MM-dd HH:mm:ss', or return null if it is not a valid timestamp."""
    text = F.col("timestamp_text")
    well_formed = text.rlike(rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z")
    return F.when(well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))
