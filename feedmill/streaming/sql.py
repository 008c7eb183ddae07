"""DuckDB reference queries over the stored tables, giving the final results of the exact streaming jobs."""

from feedmill.functions.sql import (
    EVENT_TIME,
    RECORD_COLUMNS_SQL,
    classify_lines_sql,
    truncate_to_hour_sql,
    hour_partitions_sql,
    records,
)

_RECORDS = records("stream_records")

CURATED_STREAM = f"SELECT record_id, {RECORD_COLUMNS_SQL}, {hour_partitions_sql('arrived_at')} FROM {_RECORDS}"

HOURLY_COUNTS = f"""
SELECT signal, date_trunc('hour', happened) AS hour_start, count(*) AS n_records,
    count(DISTINCT orgs_bvid) AS orgs_count
FROM (SELECT *, {EVENT_TIME} AS happened FROM {_RECORDS})
WHERE signal <> '' AND epoch_us(arrived_at) <= epoch_us(happened + INTERVAL 24 HOUR) GROUP BY ALL
"""

FIRST_SIGHTINGS = f"""
SELECT signal, orgs_bvid, record_id AS first_record_id, arrived_at AS first_arrived_at,
    source AS first_source, max(arrived_at) OVER pair AS last_arrived_at,
    count(*) OVER pair AS n_records
FROM {_RECORDS} WHERE signal <> '' AND orgs_bvid <> ''
WINDOW pair AS (PARTITION BY signal, orgs_bvid)
QUALIFY row_number() OVER (PARTITION BY signal, orgs_bvid ORDER BY arrived_at, record_id) = 1
"""

SHARD_HEALTH = f"""
SELECT shard, {truncate_to_hour_sql("arrived_at")} AS hour_start, count(*) AS n_lines,
    sum(strlen(line) + 1)::BIGINT AS n_bytes, max(strlen(line) + 1) AS max_bytes,
    count(*) FILTER (kind = 'record') AS n_records, count(*) FILTER (kind = 'malformed') AS n_malformed
FROM {classify_lines_sql("stream_records")} GROUP BY ALL
"""

ORG_BURSTS = f"""
WITH timed AS (
    SELECT orgs_bvid, signal, {EVENT_TIME} AS happened FROM curated_signals
    WHERE signal <> '' AND orgs_bvid <> '' AND happened IS NOT NULL),
gaps AS (
    SELECT *, happened > lag(happened) OVER (PARTITION BY orgs_bvid ORDER BY happened)
        + INTERVAL 6 HOUR AS opens
    FROM timed)
SELECT orgs_bvid, min(happened) AS started_at, max(happened) AS ended_at, count(*) AS n_rows,
    count(DISTINCT signal) AS n_signals
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY orgs_bvid ORDER BY happened) AS burst FROM gaps)
GROUP BY orgs_bvid, burst
"""

FLUSHED_BUFFERS = """
WITH RECURSIVE numbered AS (
    SELECT shard, record_id, arrived_at, strlen(line) + 1 AS size,
        row_number() OVER (PARTITION BY shard ORDER BY arrived_at, record_id) AS place
    FROM stream_records),
walk AS (
    SELECT shard, place, 1::BIGINT AS buffer_no, arrived_at AS opened_at,
        record_id AS first_record_id, size AS held
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT shard, place, buffer_no + opens::INT, if(opens, arrived_at, opened_at),
        if(opens, record_id, first_record_id), if(opens, 0, held) + size
    FROM (SELECT n.*, buffer_no, opened_at, first_record_id, held,
              held >= 1048576 OR epoch_us(arrived_at) - epoch_us(opened_at) >= 300000000 AS opens
          FROM walk w JOIN numbered n ON n.shard = w.shard AND n.place = w.place + 1))
SELECT shard, buffer_no, opened_at, first_record_id, count(*) AS n_records, max(held) AS n_bytes,
    if(max(held) >= 1048576, 'size', 'time') AS closed_by
FROM walk GROUP BY shard, buffer_no, opened_at, first_record_id
"""
