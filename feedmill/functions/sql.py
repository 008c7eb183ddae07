"""Shared DuckDB SQL fragments for the feed's formats.

Each package's ``sql`` module defines its expected results as SQL over the stored tables. That SQL is
a deliberately naive reference implementation, which the tests compare the Spark jobs against. This
module contains the fragments those queries share.
"""

import string

from feedmill.schema import (
    HEADER_NAMES,
    HOUR_PARTITION_COLUMNS,
    RAW_COLUMNS,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";][^;]*|)'
_LONG_PATTERN = "[+-]?(0|[1-9][0-9]*)"
_NUMBER_PATTERN = r"[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

HEADER_SQL = str(HEADER_NAMES)
PARTITION_COLUMNS_SQL = ", ".join(HOUR_PARTITION_COLUMNS)
RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
CURATED_COLUMNS_SQL = f"{RECORD_COLUMNS_SQL}, {PARTITION_COLUMNS_SQL}"


def split_fields_sql(line: str) -> str:
    """Build SQL that parses a line into a list of field values, or null if its quoting is malformed."""
    return f"""CASE WHEN regexp_full_match({line}, '{_FIELD_PATTERN}(;{_FIELD_PATTERN})*') THEN [
        CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
        FOR raw IN regexp_extract_all({line} || ';', '{_FIELD_PATTERN};', 1)] END"""


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def ascii_upper(text: str) -> str:
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def token_type_sql(token: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({token}, '{_LONG_PATTERN}') AND try_cast({token} AS BIGINT) IS NOT NULL
            THEN 'long'
        WHEN regexp_full_match({token}, '{_NUMBER_PATTERN}') AND regexp_matches({token}, '[.eE]')
            THEN 'double'
        WHEN {token} <> '' THEN 'string' END"""


def cast_token_sql(token: str, declared_type: str) -> str:
    if declared_type == "string":
        return token
    accepted_types, sql_type = (
        ("'long'", "BIGINT")
        if declared_type == "long"
        else ("'long', 'double'", "DOUBLE")
    )
    return f"CASE WHEN {token_type_sql(token)} IN ({accepted_types}) THEN try_cast({token} AS {sql_type}) END"


def classify_lines_sql(table: str) -> str:
    """Build a subquery that adds each line's ``kind`` and its fields, both as the list ``f`` and as col0 to col12."""
    columns = ", ".join(
        f"f[{index}] AS {name}" for index, name in enumerate(RAW_COLUMNS, 1)
    )
    return f"""(SELECT *, {columns},
        CASE WHEN line = '' THEN 'blank' WHEN f IS NOT DISTINCT FROM {HEADER_SQL} THEN 'header'
             WHEN len(f) = 13 THEN 'record' ELSE 'malformed' END AS kind
        FROM (SELECT *, {split_fields_sql("line")} AS f FROM {table}))"""


MAPPED_COLUMNS_SQL = ", ".join(
    f"{cast_token_sql(raw_column, declared_type)} AS {name}"
    for raw_column, (_, name, declared_type) in zip(RAW_COLUMNS, RECORD_FIELDS)
)


def records(table: str) -> str:
    """Build a subquery that selects the records from a table of lines, with both raw and mapped columns."""
    return f"(SELECT *, {MAPPED_COLUMNS_SQL} FROM {classify_lines_sql(table)} WHERE kind = 'record')"


CRAWLED_RECORDS = f"(SELECT *, {MAPPED_COLUMNS_SQL} FROM crawled_rows WHERE [{RAW_COLUMNS_SQL}] IS DISTINCT FROM {HEADER_SQL})"

SIDE_LINES = r"""(
    SELECT file_path, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_path, nullif(regexp_extract(file_path, '^([^/]+)/', 1), '') AS feed,
            CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END AS lines
        FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM side_files)))"""

# Aggregates over a ``class`` column that holds the result of ``token_type_sql``.
TYPE_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (class = '{name}') AS n_{name}"
    for name in ("long", "double", "string")
)
INFERRED_TYPE = """CASE
    WHEN bool_or(class = 'string') AND bool_or(class = 'double') THEN 'choice<double,string>'
    WHEN bool_or(class = 'string') AND bool_or(class = 'long') THEN 'choice<long,string>'
    WHEN bool_or(class = 'string') THEN 'string'
    WHEN bool_or(class = 'double') THEN 'double'
    WHEN bool_or(class = 'long') THEN 'long'
    ELSE 'void' END"""


def unpivot_tokens_sql(table: str, *id_columns: str) -> str:
    """Build a subquery that unpivots the raw columns into ``column_name``, ``token`` and ``class``."""
    id_columns_sql = "".join(f"{column}, " for column in id_columns)
    return f"""(SELECT *, {token_type_sql("token")} AS class FROM (
        SELECT {id_columns_sql} unnest({RAW_COLUMNS}) AS column_name, unnest([{RAW_COLUMNS_SQL}]) AS token FROM {table}))"""


PATH_PARTITIONS_SQL = ", ".join(
    f"string_split(file_path, '/')[:-2][{index}] AS {name}"
    for index, name in enumerate(HOUR_PARTITION_COLUMNS, 1)
)


def hour_partitions_sql(timestamp: str) -> str:
    return ", ".join(
        f"strftime(make_timestamp(epoch_us({timestamp})), '{format_code}') AS {name}"
        for format_code, name in zip(("%Y", "%m", "%d", "%H"), HOUR_PARTITION_COLUMNS)
    )


def truncate_to_hour_sql(timestamp: str) -> str:
    return f"date_trunc('hour', make_timestamp(epoch_us({timestamp})))"


_DAY_TEXT = "partition_0 || '-' || partition_1 || '-' || partition_2"
ARRIVAL_DAY = f"""CASE
    WHEN regexp_full_match({_DAY_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND partition_0 <> '0000'
    THEN try_cast({_DAY_TEXT} AS DATE) END"""
ARRIVAL_HOUR = f"""CASE WHEN regexp_full_match(partition_3, '[01][0-9]|2[0-3]')
    THEN ({ARRIVAL_DAY}) + to_hours(try_cast(partition_3 AS INT)) END"""
EVENT_TIME = """CASE
    WHEN regexp_full_match(timestamp_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
        AND NOT starts_with(timestamp_text, '0000')
    THEN try_cast(timestamp_text AS TIMESTAMP) END"""


def signal_counts_sql(table: str) -> str:
    return f"""SELECT signal, count(DISTINCT orgs_bvid) AS orgs_count
        FROM {table} WHERE signal <> '' GROUP BY signal"""
