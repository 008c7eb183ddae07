"""DuckDB reference queries that reproduce the batch job results from the stored tables."""

from feedmill.functions.sql import (
    ARRIVAL_DAY,
    CRAWLED_RECORDS,
    CURATED_COLUMNS_SQL,
    RECORD_COLUMNS_SQL,
    HEADER_SQL,
    INFERRED_TYPE,
    PARTITION_COLUMNS_SQL,
    RAW_COLUMNS_SQL,
    SIDE_LINES,
    ascii_lower,
    token_type_sql,
    classify_lines_sql,
    split_fields_sql,
    records,
    signal_counts_sql,
    cast_token_sql,
)
from feedmill.schema import RECORD_COLUMNS

_FRESH_COUNTS = signal_counts_sql("curated_signals")
_HAS_DAY = (
    "coalesce(partition_0 <> '' AND partition_1 <> '' AND partition_2 <> '', false)"
)
_DAY_PARTITIONED_COLUMNS = f"""{RECORD_COLUMNS_SQL}, nullif(partition_0, '') AS partition_0,
    nullif(partition_1, '') AS partition_1, nullif(partition_2, '') AS partition_2, partition_3"""

_SENT_LINES = """(
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS place,
        (SELECT min(error_code) FROM put_rejections r
         WHERE r.file_name = e.file_name AND r.line_no = e.line_no) AS error_code
    FROM export_lines e)"""

BATCH_RECEIPTS = f"""
SELECT file_name, place // 500 AS batch_no, min(line_no) AS first_line_no,
    max(line_no) AS last_line_no, count(*) AS n_records, sum(strlen(line) + 1)::BIGINT AS n_bytes,
    count(error_code) AS n_resent
FROM {_SENT_LINES} GROUP BY ALL
"""

RESENT_LINES = f"""
SELECT file_name, line_no, place // 500 AS batch_no, (place % 500)::INT AS position, error_code, line
FROM {_SENT_LINES} WHERE error_code IS NOT NULL
"""

CATALOG_DAY = f"""
SELECT {RAW_COLUMNS_SQL}, nullif(partition_3, '') AS partition_3 FROM crawled_rows
WHERE partition_0 = '2019' AND partition_1 = '12' AND partition_2 = '31'
"""

CURATED_CRAWLED_ROWS = f"SELECT {CURATED_COLUMNS_SQL} FROM {CRAWLED_RECORDS}"

CHOICE_PAIRS = f"""
SELECT row_key,
    id AS id_long, CASE WHEN id IS NULL THEN nullif(col0, '') END AS id_string,
    sentiment AS sentiment_double,
    CASE WHEN sentiment IS NULL THEN nullif(col1, '') END AS sentiment_string,
    corp_ctapproved_exists AS approved_long,
    CASE WHEN corp_ctapproved_exists IS NULL THEN nullif(col6, '') END AS approved_string,
    similarity_score AS score_double,
    CASE WHEN similarity_score IS NULL THEN nullif(col11, '') END AS score_string
FROM {CRAWLED_RECORDS}
"""

PUBLISHED_COUNTS = _FRESH_COUNTS

REFRESHED_COUNTS = f"""
WITH fresh AS ({_FRESH_COUNTS})
SELECT * FROM fresh
UNION ALL
SELECT signal, max(orgs_count) FROM published_counts
WHERE signal <> '' AND signal NOT IN (SELECT signal FROM fresh) GROUP BY signal
"""

COUNT_HISTORY = f"""
SELECT signal, orgs_count, bool_or(is_current) AS is_current
FROM (SELECT *, true AS is_current FROM ({_FRESH_COUNTS})
      UNION ALL SELECT signal, orgs_count, false FROM published_counts)
GROUP BY ALL
"""

EXPIRED_COUNTS = f"""
SELECT signal, count(DISTINCT orgs_bvid) AS orgs_before, count(*) FILTER (expired) AS n_expired,
    count(*) FILTER (NOT expired) AS n_kept,
    if(n_kept > 0, count(DISTINCT orgs_bvid) FILTER (NOT expired), NULL) AS orgs_count
FROM (SELECT *, coalesce(({ARRIVAL_DAY}) < DATE '2019-12-01', false) AS expired FROM curated_signals)
WHERE signal <> '' GROUP BY signal
"""

INCREMENTAL_COUNTS = f"""
SELECT signal, count(DISTINCT orgs_bvid) FILTER (old) AS orgs_before,
    count(DISTINCT orgs_bvid) - count(DISTINCT orgs_bvid) FILTER (old) AS orgs_added,
    count(DISTINCT orgs_bvid) AS orgs_count
FROM (SELECT signal, orgs_bvid, true AS old FROM curated_signals
      UNION ALL SELECT signal, orgs_bvid, false FROM {CRAWLED_RECORDS})
WHERE signal <> '' GROUP BY signal
"""

KEY_VIOLATIONS = """
SELECT signal, id,
    CASE WHEN signal IS NULL OR id IS NULL THEN 'null_key' WHEN signal = '' THEN 'empty_key'
         WHEN count(*) > 1 THEN 'repeated_key' END AS violation,
    count(*) AS n_rows
FROM curated_signals GROUP BY signal, id HAVING violation IS NOT NULL
"""

QUARANTINED_LINES = f"""
SELECT file_path, line_no,
    CASE WHEN f IS NULL THEN 'bad_quote' WHEN len(f) < 13 THEN 'too_few_fields'
         ELSE 'too_many_fields' END AS reason,
    len(f)::INT AS n_fields, line
FROM {classify_lines_sql("landed_lines")} WHERE kind = 'malformed'
"""

# A line ends inside a quoted field if it fails to parse but parses once a closing quote is appended.
REJOINED_RECORDS = f"""
WITH neighbours AS (
    SELECT file_name, line_no, line, kind, f,
        lead(line) OVER in_file AS next_line, lead(kind) OVER in_file AS next_kind
    FROM {classify_lines_sql("export_lines")}
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)),
joined AS (
    SELECT file_name, line_no, line || chr(10) || next_line AS line FROM neighbours
    WHERE f IS NULL AND next_kind = 'malformed' AND {split_fields_sql("(line || chr(34))")} IS NOT NULL)
SELECT file_name, line_no, {RECORD_COLUMNS_SQL} FROM {records("joined")}
"""

CURATED_BY_DAY = f"SELECT {_DAY_PARTITIONED_COLUMNS} FROM curated_signals"

BACKFILLED_DAYS = f"""
WITH batch AS (SELECT {CURATED_COLUMNS_SQL} FROM {CRAWLED_RECORDS} WHERE {_HAS_DAY})
SELECT * FROM batch
UNION ALL
SELECT {_DAY_PARTITIONED_COLUMNS} FROM curated_signals ANTI JOIN batch
    USING (partition_0, partition_1, partition_2)
"""

BOTH_RUNS = f"{CURATED_CRAWLED_ROWS} UNION ALL SELECT {CURATED_COLUMNS_SQL} FROM curated_signals"

STORED_COLUMNS_PER_DAY = f"""
SELECT *, n_values > 0 OR column_name IN ('signal', 'orgs_bvid') AS stored
FROM (SELECT partition_0, partition_1, partition_2, unnest({RECORD_COLUMNS}) AS column_name,
          unnest(counts) AS n_values
      FROM (SELECT partition_0, partition_1, partition_2,
                [{", ".join(f"count({column})" for column in RECORD_COLUMNS)}] AS counts
            FROM {CRAWLED_RECORDS} GROUP BY ALL))
"""

DEDUPLICATED_RECORDS = f"""
SELECT {CURATED_COLUMNS_SQL}, count(*) OVER (PARTITION BY {RECORD_COLUMNS_SQL}) AS n_copies FROM curated_signals
QUALIFY row_number() OVER (PARTITION BY {RECORD_COLUMNS_SQL} ORDER BY {PARTITION_COLUMNS_SQL}) = 1
"""

LATEST_RECORDS = f"""
SELECT * FROM (SELECT {CURATED_COLUMNS_SQL}, 'curated' AS origin FROM curated_signals
               UNION ALL SELECT {CURATED_COLUMNS_SQL}, 'crawled' FROM {CRAWLED_RECORDS})
WHERE row_key <> ''
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY origin = 'crawled' DESC,
    {f"{PARTITION_COLUMNS_SQL}, {RECORD_COLUMNS_SQL}".replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1
"""

_SIDE_FIELDS = (
    f"(SELECT *, {split_fields_sql('line')} AS f FROM {SIDE_LINES} WHERE line <> '')"
)


def _with_header_flag(lines_sql: str) -> str:
    return f"""(
    SELECT *, row_number() OVER in_file = 1 AND (
        len([v FOR v IN f IF list_contains({HEADER_SQL}, v)]) = len(f)
        OR (len([c FOR c IN classes IF c = 'string']) = len(f)
            AND coalesce(bool_or(list_has_any(classes, ['long', 'double'])) OVER (
                in_file ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false))) AS is_header
    FROM (SELECT *, [{token_type_sql("v")} FOR v IN f] AS classes FROM {lines_sql})
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no))"""


def _filter_most_common_width(group_key: str) -> str:
    return f"""(
    SELECT * FROM lines SEMI JOIN (
        SELECT {group_key} AS name, len(f) AS width FROM lines WHERE f IS NOT NULL GROUP BY name, width
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, width) = 1
    ) ON {group_key} = name AND len(f) = width)"""


FILE_CLASSES = f"""
WITH lines AS {_SIDE_FIELDS}, good AS {_with_header_flag(_filter_most_common_width("file_path"))}
SELECT file_path, max(len(f))::INT AS width, coalesce(bool_or(is_header), false) AS has_header,
    count(*) FILTER (NOT is_header) AS n_rows,
    (SELECT count(*) FROM lines WHERE lines.file_path = side_files.file_path) - count(f) AS n_malformed
FROM side_files LEFT JOIN good USING (file_path) GROUP BY file_path
"""

FEED_COLUMNS = f"""
WITH lines AS {_SIDE_FIELDS},
tokens AS (
    SELECT feed, is_header, generate_subscripts(f, 1) - 1 AS position, unnest(f) AS token,
        unnest([CASE WHEN NOT is_header THEN c END FOR c IN classes]) AS class
    FROM {_with_header_flag(_filter_most_common_width("feed"))}),
names AS (
    SELECT feed, position, token AS name FROM tokens WHERE is_header GROUP BY feed, position, token
    QUALIFY row_number() OVER (PARTITION BY feed, position ORDER BY count(*) DESC, token) = 1)
SELECT feed, position::INT AS position, coalesce(any_value(name), 'col' || position) AS column_name,
    {INFERRED_TYPE} AS inferred_type, count(class) AS n_values
FROM tokens LEFT JOIN names USING (feed, position) GROUP BY feed, position
"""

OLD_FEED_RECORDS = f"""
SELECT file_path, {cast_token_sql("f[1]", "long")} AS id, {cast_token_sql("f[2]", "double")} AS sentiment,
    f[3] AS orgs_bvid, NULL::TEXT AS sub_signal, NULL::TEXT AS source, NULL::TEXT AS orgs,
    NULL::BIGINT AS corp_ctapproved_exists, NULL::TEXT AS title, NULL::TEXT AS similarity_cluster_id,
    f[4] AS signal, NULL::TEXT AS row_key, NULL::DOUBLE AS similarity_score,
    NULL::TEXT AS timestamp_text
FROM {_SIDE_FIELDS}
WHERE feed = 'old_signals' AND len(f) = 4
    AND [{ascii_lower("v")} FOR v IN f] IS DISTINCT FROM ['id', 'sentiment', 'orgs_bvid', 'signal']
"""

RETRACTED_COUNTS = f"""
WITH delivered AS (
    SELECT signal, orgs_bvid, partition_0, partition_1, partition_2 FROM {CRAWLED_RECORDS}
    WHERE partition_0 <> '' AND partition_1 <> '' AND partition_2 <> ''),
pairs AS (
    SELECT signal, orgs_bvid, bool_or(NOT is_after) AS had, bool_or(is_after) AS has FROM (
        SELECT signal, orgs_bvid, false AS is_after FROM curated_signals
        UNION ALL SELECT signal, orgs_bvid, true FROM delivered
        UNION ALL SELECT signal, orgs_bvid, true
        FROM curated_signals ANTI JOIN delivered USING (partition_0, partition_1, partition_2))
    WHERE signal <> '' GROUP BY ALL)
SELECT signal, count(orgs_bvid) FILTER (had) AS orgs_before, count(orgs_bvid) FILTER (NOT had) AS orgs_gained,
    count(orgs_bvid) FILTER (NOT has) AS orgs_lost, if(bool_or(has), count(orgs_bvid) FILTER (has), NULL) AS orgs_count
FROM pairs GROUP BY signal
"""
