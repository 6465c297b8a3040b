r"""Reference SQL (DuckDB dialect) stating what the click queries return.

``VALID_MESSAGES`` states the decoding rules with DuckDB's own JSON functions:
one row per (topic, partition, offset), a JSON object with a non-empty string
uid, a string os_type, and whole-number event_time and click_count given as
numbers or numeric strings.  Window times are computed on epoch milliseconds.
"""


def _whole(field: str) -> str:
    path = f"'$.{field}'"
    return f"""CASE json_type(js, {path})
           WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(js, {path}) AS BIGINT)
           WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(js, {path}) AS BIGINT)
           WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract(js, {path}) AS DOUBLE)
                                        = floor(CAST(json_extract(js, {path}) AS DOUBLE))
                                   THEN TRY_CAST(CAST(json_extract(js, {path}) AS DOUBLE) AS BIGINT) END
           WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(js, {path}), '^[+-]?[0-9]+(\\.0*)?$')
                                    THEN TRY_CAST(regexp_extract(json_extract_string(js, {path}), '^([+-]?[0-9]+)', 1) AS BIGINT) END
         END"""


VALID_MESSAGES = f"""
distinct_messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
         timezone('UTC', timestamp) AS timestamp
  FROM click_messages),
docs AS (
  SELECT topic, "partition", "offset", timestamp,
         CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
              THEN TRY(decode(value)) END AS js
  FROM distinct_messages),
fields AS (
  SELECT topic, "partition", "offset", timestamp, js,
         CASE WHEN json_type(js, '$.uid') = 'VARCHAR' THEN json_extract_string(js, '$.uid') END AS uid,
         {_whole('event_time')} AS event_time,
         CASE WHEN json_type(js, '$.os_type') = 'VARCHAR' THEN json_extract_string(js, '$.os_type') END AS os_type,
         {_whole('click_count')} AS click_count
  FROM docs),
events AS (
  SELECT uid, event_time, os_type, click_count, topic, "partition", "offset", timestamp
  FROM fields
  WHERE uid IS NOT NULL AND uid <> '' AND event_time IS NOT NULL AND os_type IS NOT NULL
    AND click_count IS NOT NULL)"""

CLICK_MESSAGE_DECODE_SQL = f"WITH {VALID_MESSAGES} SELECT * FROM events"

CLICK_BATCH_SUMS_SQL = f"""
WITH {VALID_MESSAGES}
SELECT make_timestamp((event_time // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((event_time // 5000) * 5000 + 5000) * 1000) AS window_end,
       uid, sum(click_count)::BIGINT AS click_count, count(*)::BIGINT AS messages
FROM events GROUP BY ALL
"""

USER_RUNNING_TOTALS_SQL = f"""
WITH {VALID_MESSAGES}
SELECT uid, sum(click_count)::BIGINT AS click_count, count(*)::BIGINT AS messages
FROM events GROUP BY uid
"""

_WINDOWS = """
windowed AS (
  SELECT os_type, click_count, (event_time // 5000) * 5000 + 5000 AS end_ms FROM events
  UNION ALL
  SELECT os_type, click_count, (event_time // 5000) * 5000 + 10000 AS end_ms FROM events),
window_sums AS (
  SELECT end_ms, os_type, sum(click_count)::BIGINT AS click_count FROM windowed GROUP BY ALL)"""

PLATFORM_SLIDING_WINDOWS_SQL = f"""
WITH {VALID_MESSAGES}, {_WINDOWS}
SELECT make_timestamp((end_ms - 10000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       os_type, click_count
FROM window_sums
"""

PLATFORM_WINDOWS_ZERO_FILLED_SQL = f"""
WITH {VALID_MESSAGES}, {_WINDOWS},
grid AS (
  SELECT os_type, unnest(range(min(end_ms), (SELECT max(end_ms) FROM window_sums) + 1, 5000)) AS end_ms
  FROM window_sums GROUP BY os_type)
SELECT make_timestamp((g.end_ms - 10000) * 1000) AS window_start, make_timestamp(g.end_ms * 1000) AS window_end,
       g.os_type, coalesce(w.click_count, 0)::BIGINT AS click_count
FROM grid g LEFT JOIN window_sums w ON g.end_ms = w.end_ms AND g.os_type = w.os_type
"""

PLATFORM_WINDOW_DOUBLE_TOTALS_SQL = f"""
WITH {VALID_MESSAGES}, {_WINDOWS}
SELECT os_type, sum(click_count)::BIGINT AS click_count FROM window_sums GROUP BY os_type
"""

TOP_CLICKERS_SQL = f"""
WITH {VALID_MESSAGES}
SELECT uid, sum(click_count)::BIGINT AS click_count, count(*)::BIGINT AS messages
FROM events GROUP BY uid ORDER BY click_count DESC, uid ASC LIMIT 10
"""

USER_PLATFORM_TOTALS_SQL = f"""
WITH {VALID_MESSAGES}
SELECT uid, os_type, sum(click_count)::BIGINT AS click_count, count(*)::BIGINT AS messages
FROM events GROUP BY uid, os_type
"""

PLATFORM_MINUTE_TOTALS_SQL = f"""
WITH {VALID_MESSAGES}
SELECT make_timestamp((event_time // 60000) * 60000 * 1000) AS minute, os_type,
       count(*)::BIGINT AS messages, sum(click_count)::BIGINT AS click_count,
       count(DISTINCT uid)::BIGINT AS users
FROM events GROUP BY ALL
"""

CLICK_LATE_ARRIVALS_SQL = f"""
WITH {VALID_MESSAGES},
delays AS (SELECT os_type, epoch_us(timestamp) // 1000 - event_time AS delay_ms FROM events)
SELECT os_type, count(*)::BIGINT AS messages, count(*) FILTER (WHERE delay_ms > 10000)::BIGINT AS late,
       max(delay_ms)::BIGINT AS max_delay_ms_seen,
       (count(*) FILTER (WHERE delay_ms > 10000))::DOUBLE / count(*) AS late_share
FROM delays GROUP BY os_type
"""

CLICK_REJECT_REASONS_SQL = f"""
WITH {VALID_MESSAGES},
reasons AS (
  SELECT f.topic, f."partition",
         CASE WHEN d.value IS NULL THEN 'null value'
              WHEN f.js IS NULL THEN 'not a JSON object'
              WHEN f.uid IS NULL OR f.uid = '' THEN 'bad uid'
              WHEN f.event_time IS NULL THEN 'bad event_time'
              WHEN f.os_type IS NULL THEN 'bad os_type'
              WHEN f.click_count IS NULL THEN 'bad click_count' END AS reason
  FROM fields f
  JOIN distinct_messages d ON f.topic = d.topic AND f."partition" = d."partition" AND f."offset" = d."offset")
SELECT topic, "partition", reason, count(*)::BIGINT AS messages
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
"""
