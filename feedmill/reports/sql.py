"""DuckDB SQL defining the expected output of the exact reports over the stored tables."""

from feedmill.functions.sql import (
    ARRIVAL_DAY,
    ARRIVAL_HOUR,
    TYPE_COUNTS_SQL,
    CRAWLED_RECORDS,
    EVENT_TIME,
    INFERRED_TYPE,
    PARTITION_COLUMNS_SQL,
    PATH_PARTITIONS_SQL,
    SIDE_LINES,
    ascii_lower,
    ascii_upper,
    classify_lines_sql,
    split_fields_sql,
    records,
    signal_counts_sql,
    unpivot_tokens_sql,
)
from feedmill.schema import (
    CURATED_MAPPING,
    HEADER_NAMES,
    HOUR_PARTITION_COLUMNS,
    NUMBER_MAPPING,
    RAW_COLUMNS,
)

_SIGNALS = (
    f"(SELECT *, {ARRIVAL_DAY} AS day, {EVENT_TIME} AS happened FROM curated_signals)"
)
_DATED = f"(SELECT DISTINCT signal, orgs_bvid, day FROM {_SIGNALS} WHERE signal <> '' AND day IS NOT NULL)"
_PAIRS = "(SELECT DISTINCT signal, orgs_bvid FROM curated_signals WHERE signal <> '' AND orgs_bvid <> '')"

ORGS_PER_SIGNAL = signal_counts_sql("curated_signals")

ORGS_BY_SIGNAL_AND_SOURCE = """
SELECT signal, source, count(*) AS n_rows, count(DISTINCT orgs_bvid) AS orgs_count
FROM curated_signals GROUP BY ALL
"""

CLEANED_COUNTS = f"""
WITH cleaned AS (
    SELECT {ascii_lower("trim(nfc_normalize(signal), ' ')")} AS name, signal AS spelling, orgs_bvid,
        unnest(string_split(coalesce(orgs_bvid, ''), ',')) AS piece
    FROM curated_signals)
SELECT name AS signal, count(DISTINCT nullif({ascii_upper("trim(piece, ' ')")}, '')) AS orgs_count,
    count(DISTINCT orgs_bvid) AS raw_orgs_count, count(DISTINCT spelling) AS n_spellings
FROM cleaned WHERE name <> '' GROUP BY name
"""

ROLLUP_COUNTS = """
SELECT ['sub_signal', 'signal', 'all'][1 + grouping(signal) + grouping(sub_signal)] AS level,
    signal, sub_signal, count(*) AS n_rows, count(DISTINCT orgs_bvid) AS orgs_count,
    count(DISTINCT orgs_bvid) FILTER (corp_ctapproved_exists = 1) AS approved_orgs_count
FROM curated_signals WHERE signal <> '' GROUP BY ROLLUP (signal, sub_signal)
"""

TOP_ORGS = """
SELECT signal, (row_number() OVER (PARTITION BY signal ORDER BY n_records DESC, orgs_bvid))::INT AS rank,
    orgs_bvid, n_records, n_records / sum(n_records) OVER (PARTITION BY signal) AS share
FROM (SELECT signal, orgs_bvid, count(DISTINCT row_key) AS n_records FROM curated_signals
      WHERE signal <> '' AND orgs_bvid <> '' AND row_key <> '' GROUP BY ALL)
QUALIFY rank <= 10
"""

EXCLUSIVE_ORGS = """
WITH given AS (
    SELECT DISTINCT signal, source, orgs_bvid FROM curated_signals
    WHERE signal <> '' AND orgs_bvid IS NOT NULL),
sources AS (
    SELECT *,
        (SELECT count(DISTINCT orgs_bvid) FROM given g WHERE g.signal = s.signal) AS total,
        (SELECT count(DISTINCT orgs_bvid) FROM given g
         WHERE g.signal = s.signal AND g.source IS DISTINCT FROM s.source) AS orgs_without
    FROM (SELECT signal, source, count(*) AS orgs_count FROM given GROUP BY ALL) s)
SELECT signal, source, orgs_count, total - orgs_without AS exclusive_orgs, orgs_without FROM sources
"""

PUBLISHED_AUDIT = f"""
SELECT signal, fresh.orgs_count AS current_count, count(old.orgs_count) AS n_published,
    min(old.orgs_count) AS published_min, max(old.orgs_count) AS published_max,
    CASE WHEN n_published = 0 THEN 'missing' WHEN current_count IS NULL THEN 'orphaned'
         WHEN n_published > 1 THEN 'ambiguous' WHEN current_count = published_min THEN 'current'
         ELSE 'stale' END AS status
FROM ({ORGS_PER_SIGNAL}) fresh FULL JOIN published_counts old USING (signal)
GROUP BY signal, fresh.orgs_count
"""

WATCHLIST_COUNTS = f"""
WITH members AS (
    SELECT DISTINCT file_path, f[1] AS orgs_bvid
    FROM (SELECT *, {split_fields_sql("line")} AS f FROM {SIDE_LINES} WHERE feed = 'watchlists')
    WHERE len(f) = 1 AND {ascii_lower("f[1]")} NOT IN ('', 'orgs_bvid'))
SELECT file_path, signal, count(*) AS orgs_count,
    (SELECT count(*) FROM members other WHERE other.file_path = members.file_path) AS list_size
FROM members JOIN {_PAIRS} USING (orgs_bvid) GROUP BY file_path, signal
"""

DAILY_COUNTS = f"""
WITH dated AS {_DATED}
SELECT signal, d.day, count(DISTINCT orgs_bvid) FILTER (s.day = d.day) AS orgs_count,
    count(DISTINCT orgs_bvid) - count(DISTINCT orgs_bvid) FILTER (s.day < d.day) AS new_orgs,
    count(DISTINCT orgs_bvid) AS total_orgs
FROM (SELECT DISTINCT signal, day FROM dated) d JOIN dated s USING (signal)
WHERE s.day <= d.day GROUP BY signal, d.day
"""

ROLLING_WEEK_COUNTS = f"""
WITH dated AS {_DATED},
calendar AS (
    SELECT signal, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))::DATE AS day
    FROM (SELECT DISTINCT signal FROM dated))
SELECT c.signal, c.day, count(DISTINCT orgs_bvid) AS orgs_count
FROM calendar c LEFT JOIN dated d ON c.signal = d.signal AND d.day BETWEEN c.day - 6 AND c.day
GROUP BY ALL
"""

SPIKE_DAYS = f"""
WITH daily AS (SELECT signal, day, count(orgs_bvid) AS orgs_count FROM {_DATED} GROUP BY ALL)
SELECT signal, day, orgs_count, earlier / 14 AS baseline
FROM (SELECT *, (SELECT coalesce(sum(orgs_count), 0) FROM daily b
                 WHERE b.signal = d.signal AND b.day BETWEEN d.day - 14 AND d.day - 1) AS earlier
      FROM daily d)
WHERE day >= (SELECT min(day) FROM daily) + 14 AND orgs_count >= 3 AND 14 * orgs_count >= 3 * earlier
"""

FOLLOW_UPS = f"""
WITH timed AS (
    SELECT DISTINCT orgs_bvid, signal, epoch(happened) AS moment FROM {_SIGNALS}
    WHERE signal <> '' AND orgs_bvid <> '' AND happened IS NOT NULL)
SELECT a.signal AS first_signal, b.signal AS next_signal, count(DISTINCT a.orgs_bvid) AS orgs_count,
    orgs_count / (SELECT count(DISTINCT orgs_bvid) FROM timed WHERE signal = a.signal) AS share
FROM timed a JOIN timed b ON a.orgs_bvid = b.orgs_bvid AND a.signal <> b.signal
    AND b.moment > a.moment AND b.moment <= a.moment + 604800
GROUP BY a.signal, b.signal
"""


def _most_common(table: str, key: str, column: str) -> str:
    return f"""(SELECT {key}, {column} AS commonest FROM {table} WHERE {column} <> '' GROUP BY {key}, {column}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1)"""


ORG_PROFILES = f"""
WITH taken AS (SELECT * FROM {_SIGNALS} WHERE signal <> '' AND orgs_bvid <> '')
SELECT orgs_bvid, any_value(commonest) AS name, count(*) AS n_rows,
    count(DISTINCT signal) AS n_signals, list_sort(list(DISTINCT signal)) AS signals,
    count(*) FILTER (corp_ctapproved_exists = 1) > 0 AS approved,
    min(day) AS first_day, max(day) AS last_day
FROM taken LEFT JOIN {_most_common("taken", "orgs_bvid", "orgs")} USING (orgs_bvid) GROUP BY orgs_bvid
"""

STORY_SUMMARIES = f"""
WITH taken AS (SELECT * FROM {_SIGNALS} WHERE similarity_cluster_id <> '')
SELECT similarity_cluster_id, count(*) AS n_rows, count(DISTINCT nullif(orgs_bvid, '')) AS n_orgs,
    count(DISTINCT nullif(source, '')) AS n_sources, any_value(commonest) AS main_signal,
    first(title ORDER BY nullif(similarity_score, 'NaN'::DOUBLE) DESC NULLS LAST, title)
        FILTER (title <> '') AS lead_title,
    min(day) AS first_day, max(day) AS last_day
FROM taken LEFT JOIN {_most_common("taken", "similarity_cluster_id", "signal")} USING (similarity_cluster_id)
GROUP BY similarity_cluster_id
"""

SIGNAL_OVERLAPS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY signal) AS n FROM {_PAIRS})
SELECT a.signal AS signal_a, b.signal AS signal_b, a.n AS orgs_a, b.n AS orgs_b,
    count(*) AS orgs_both, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.orgs_bvid = b.orgs_bvid AND a.signal < b.signal
GROUP BY a.signal, b.signal, a.n, b.n
"""

SENTIMENT_SUMMARY = """
WITH taken AS (
    SELECT signal, orgs_bvid, CASE WHEN sentiment BETWEEN -1 AND 1 THEN sentiment END AS usable
    FROM curated_signals WHERE signal <> ''),
orgs AS (SELECT signal, avg(usable) AS mean FROM taken WHERE orgs_bvid <> '' GROUP BY signal, orgs_bvid)
SELECT signal, count(usable) AS n_usable, count(*) - count(usable) AS n_unusable,
    avg(usable) AS mean_sentiment,
    (SELECT count(mean) FROM orgs WHERE orgs.signal = taken.signal) AS n_orgs,
    (SELECT avg(mean) FROM orgs WHERE orgs.signal = taken.signal) AS org_mean_sentiment
FROM taken GROUP BY signal
"""


def _column_profile_sql(column: str, data_type: str) -> str:
    string_metrics = f"""count(*) FILTER ({column} = '') AS n_empty,
        count(*) FILTER ({column} LIKE ' %' OR {column} LIKE '% ') AS n_padded,
        max(length({column})) AS max_length"""
    null_metrics = (
        "NULL::BIGINT AS n_empty, NULL::BIGINT AS n_padded, NULL::BIGINT AS max_length"
    )
    return f"""SELECT '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
        {string_metrics if data_type == "string" else null_metrics} FROM curated_signals"""


COLUMN_PROFILES = "\nUNION ALL ".join(
    _column_profile_sql(m.target, m.target_type) for m in CURATED_MAPPING
)

CRAWLED_COLUMN_TYPES = f"""
SELECT column_name, position, count(class_row) AS n_rows, {TYPE_COUNTS_SQL}, {INFERRED_TYPE} AS inferred_type
FROM (SELECT unnest({RAW_COLUMNS}) AS column_name, unnest(range(13))::INT AS position)
LEFT JOIN (SELECT *, 1 AS class_row FROM {unpivot_tokens_sql(CRAWLED_RECORDS)}) USING (column_name)
GROUP BY column_name, position
"""

_IS_TYPE_MISMATCH = """(column_name IN ('col0', 'col6') AND class <> 'long')
    OR (column_name IN ('col1', 'col11') AND class = 'string')"""

SCHEMA_DRIFT = f"""
SELECT day, column_name, inferred_type,
    lag(inferred_type) OVER (PARTITION BY column_name ORDER BY day) AS previous_type,
    coalesce(previous_type <> inferred_type, false) AS changed, n_unfit
FROM (SELECT day, column_name, {INFERRED_TYPE} AS inferred_type, count(*) FILTER ({_IS_TYPE_MISMATCH}) AS n_unfit
      FROM {unpivot_tokens_sql(f"(SELECT *, {ARRIVAL_DAY} AS day FROM {CRAWLED_RECORDS})", "day")}
      WHERE day IS NOT NULL GROUP BY day, column_name)
"""

ARRIVAL_LAGS = f"""
SELECT source, count(lag) AS n_timed, count(*) - count(lag) AS n_untimed,
    count(*) FILTER (lag < 0) AS n_early, count(*) FILTER (lag >= 24) AS n_late,
    quantile_disc(lag, 0.5) AS median_lag_hours, max(lag) AS max_lag_hours
FROM (SELECT source, date_diff('hour', date_trunc('hour', happened), {ARRIVAL_HOUR}) AS lag
      FROM {_SIGNALS})
GROUP BY source
"""

MISSING_HOURS = f"""
SELECT present + INTERVAL 1 HOUR AS first_missing,
    lead(present) OVER (ORDER BY present) - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', first_missing, last_missing) + 1 AS n_hours
FROM (SELECT DISTINCT {ARRIVAL_HOUR} AS present FROM curated_signals) QUALIFY n_hours > 0
"""

LINE_RECONCILIATION = f"""
SELECT {PATH_PARTITIONS_SQL}, count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
    count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'header') AS n_header,
    count(*) FILTER (kind = 'malformed') AS n_malformed, count(*) FILTER (kind = 'record') AS n_records,
    count(*) FILTER (kind = 'record' AND coalesce(col9, '') = '') AS n_no_signal,
    count(*) FILTER (kind = 'record' AND col9 <> '' AND col2 IS NULL) AS n_no_org,
    count(*) FILTER (kind = 'record' AND col9 <> '' AND col2 IS NOT NULL) AS n_counted
FROM {classify_lines_sql("landed_lines")} GROUP BY ALL
"""

LOAD_AUDIT = f"""
WITH exported AS (
    SELECT file_name, CASE WHEN kind IN ('record', 'malformed') THEN line END AS line,
        count(*) OVER (PARTITION BY line) AS n_exported
    FROM {classify_lines_sql("export_lines")})
SELECT file_name, count(*) AS n_lines, count(DISTINCT line) AS n_texts,
    count(DISTINCT line) FILTER (n_landed IS NULL) AS n_missing,
    count(DISTINCT line) FILTER (n_landed > n_exported) AS n_surplus,
    CASE WHEN n_missing = 0 THEN 'complete' WHEN n_missing = n_texts THEN 'not_loaded'
         ELSE 'partial' END AS status
FROM exported LEFT JOIN (SELECT line, count(*) AS n_landed FROM landed_lines GROUP BY line) USING (line)
GROUP BY file_name
"""

MAPPING_MISMATCHES = f"WITH taken AS {records('landed_lines')}\n" + "\nUNION ALL ".join(
    f"""SELECT '{m.target}' AS column_name, {m.source} AS token, '{m.source_type}' AS declared_type,
        count(*) AS n_rows, count(DISTINCT file_path) AS n_files, min(file_path) AS first_file
    FROM taken WHERE {m.source} <> '' AND {m.target} IS NULL GROUP BY {m.source}"""
    for m in NUMBER_MAPPING
)

PARSED_LINES = f"""
SELECT file_name, line_no,
    {", ".join(f"CASE WHEN kind <> 'malformed' THEN {c} END AS {c}" for c in RAW_COLUMNS)},
    CASE WHEN kind = 'malformed' THEN line END AS corrupt_line
FROM {classify_lines_sql("export_lines")} WHERE kind <> 'blank'
"""

CRAWLED_ROWS_BY_HEADER = f"""
SELECT {", ".join(f'{raw} AS "{name}"' for raw, name in zip(RAW_COLUMNS, HEADER_NAMES))}, {PARTITION_COLUMNS_SQL}
FROM {CRAWLED_RECORDS}
"""

SIDE_FILE_LINES = (
    f"SELECT file_path, line_no::BIGINT AS line_no, line FROM {SIDE_LINES}"
)

FOLDER_LEVELS = f"""
SELECT file_path, folders[1] AS feed,
    {", ".join(f"regexp_replace(folders[{i}], '^[^=]*=', '') AS {c}" for i, c in enumerate(HOUR_PARTITION_COLUMNS, 2))},
    len(folders[2:])::INT AS depth, strlen(content) AS n_bytes
FROM (SELECT *, string_split(file_path, '/')[:-2] AS folders FROM side_files)
"""

ORG_IDENTITIES = """
WITH RECURSIVE
named AS (SELECT DISTINCT orgs_bvid, nullif(orgs, '') AS name FROM curated_signals WHERE orgs_bvid <> ''),
linked AS (SELECT DISTINCT a.orgs_bvid AS a, b.orgs_bvid AS b FROM named a JOIN named b USING (name)),
reach(orgs_bvid, other) AS (
    SELECT orgs_bvid, orgs_bvid FROM named
    UNION SELECT orgs_bvid, b FROM reach JOIN linked ON other = a)
SELECT reach.orgs_bvid, min(other) AS canonical_bvid, count(DISTINCT other) AS n_ids,
    count(DISTINCT name) AS n_names
FROM reach JOIN named ON other = named.orgs_bvid GROUP BY reach.orgs_bvid
"""

_MENTIONS = """(SELECT DISTINCT orgs_bvid, similarity_cluster_id AS story FROM curated_signals
    WHERE orgs_bvid <> '' AND similarity_cluster_id <> '')"""

EXPOSURE_HOPS = f"""
WITH RECURSIVE mentions AS {_MENTIONS},
reached(orgs_bvid, hops, nearest_bvid) USING KEY (orgs_bvid) AS (
    SELECT DISTINCT orgs_bvid, 0, orgs_bvid FROM curated_signals
    WHERE orgs_bvid <> '' AND signal = 'insolvency'
    UNION ALL
    SELECT b.orgs_bvid, min(hops) + 1, min(nearest_bvid)
    FROM reached JOIN mentions a USING (orgs_bvid) JOIN mentions b ON a.story = b.story
    WHERE b.orgs_bvid NOT IN (SELECT orgs_bvid FROM recurring.reached) GROUP BY b.orgs_bvid)
SELECT orgs_bvid, hops, nearest_bvid
FROM (SELECT DISTINCT orgs_bvid FROM curated_signals WHERE orgs_bvid <> '') LEFT JOIN reached USING (orgs_bvid)
"""

ORG_PAGERANK = f"""
WITH RECURSIVE mentions AS (
    SELECT *, count(*) OVER (PARTITION BY orgs_bvid) AS n_clusters,
        count(*) OVER (PARTITION BY story) AS n_members, count(DISTINCT orgs_bvid) OVER () AS n
    FROM {_MENTIONS}),
scores(step, orgs_bvid, n_clusters, score) AS (
    SELECT DISTINCT 0, orgs_bvid, n_clusters, 1 / n FROM mentions
    UNION ALL
    SELECT step + 1, b.orgs_bvid, b.n_clusters, 0.15 / b.n + 0.85 * sum(score / a.n_clusters / a.n_members)
    FROM scores JOIN mentions a USING (orgs_bvid) JOIN mentions b ON a.story = b.story
    WHERE step < 20 GROUP BY step, b.orgs_bvid, b.n_clusters, b.n)
SELECT orgs_bvid, n_clusters, score FROM scores WHERE step = 20
"""
