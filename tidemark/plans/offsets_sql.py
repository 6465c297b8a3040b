"""Reference SQL (DuckDB dialect) for the offset-ledger and totals queries.

Views are named after the input tables (``click_messages``, ``offset_ledger``,
``click_totals``); message validity reuses the click reference decoding.
"""

from tidemark.plans.clicks_sql import VALID_MESSAGES

OFFSET_LEDGER_UPDATE_SQL = """
WITH saved AS (
  SELECT group_id, topic, "partition", max(until_offset) AS until_offset
  FROM offset_ledger GROUP BY group_id, topic, "partition"),
advanced AS (
  SELECT 'click-totals' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
  FROM click_messages GROUP BY topic, "partition")
SELECT coalesce(s.group_id, a.group_id) AS group_id, coalesce(s.topic, a.topic) AS topic,
       coalesce(s."partition", a."partition") AS "partition",
       greatest(coalesce(s.until_offset, a.next_offset), coalesce(a.next_offset, s.until_offset))::BIGINT
         AS until_offset
FROM saved s FULL OUTER JOIN advanced a
  ON s.group_id = a.group_id AND s.topic = a.topic AND s."partition" = a."partition"
"""

RESUME_FROM_LEDGER_SQL = """
WITH starts AS (
  SELECT topic, "partition", max(until_offset) AS start
  FROM offset_ledger WHERE group_id = 'click-totals' GROUP BY topic, "partition"),
distinct_messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
         timezone('UTC', timestamp) AS timestamp
  FROM click_messages)
SELECT d.topic, d."partition", d."offset", d.value, d.timestamp
FROM distinct_messages d LEFT JOIN starts s ON d.topic = s.topic AND d."partition" = s."partition"
WHERE s.start IS NULL OR d."offset" >= s.start
"""

PARTITION_OFFSET_SUMMARY_SQL = f"""
WITH {VALID_MESSAGES},
valid_counts AS (SELECT topic, "partition", count(*) AS valid FROM events GROUP BY topic, "partition")
SELECT m.topic, m."partition", count(*)::BIGINT AS rows, count(DISTINCT m."offset")::BIGINT AS messages,
       (count(*) - count(DISTINCT m."offset"))::BIGINT AS redelivered,
       min(m."offset") AS first_offset, max(m."offset") AS last_offset,
       (max(m."offset") - min(m."offset") + 1 - count(DISTINCT m."offset"))::BIGINT AS missing,
       (count(DISTINCT m."offset") - coalesce(any_value(v.valid), 0))::BIGINT AS invalid,
       timezone('UTC', min(m.timestamp)) AS first_time, timezone('UTC', max(m.timestamp)) AS last_time
FROM click_messages m LEFT JOIN valid_counts v ON m.topic = v.topic AND m."partition" = v."partition"
GROUP BY m.topic, m."partition"
"""

ADDITIVE_UPSERT_TOTALS_SQL = f"""
WITH {VALID_MESSAGES},
deltas AS (SELECT uid, sum(click_count) AS delta FROM events GROUP BY uid),
prior AS (
  SELECT uid, coalesce(max(CASE WHEN regexp_matches(click_count, '^[+-]?[0-9]+(\\.0*)?$')
                               THEN TRY_CAST(regexp_extract(click_count, '^([+-]?[0-9]+)', 1) AS BIGINT) END), 0)
         AS total
  FROM click_totals WHERE uid IS NOT NULL GROUP BY uid)
SELECT coalesce(p.uid, d.uid) AS uid, (coalesce(p.total, 0) + coalesce(d.delta, 0))::BIGINT AS click_count
FROM prior p FULL OUTER JOIN deltas d ON p.uid = d.uid
"""

LOST_CLICK_AUDIT_SQL = f"""
WITH {VALID_MESSAGES},
starts AS (
  SELECT topic, "partition", max(until_offset) AS start
  FROM offset_ledger WHERE group_id = 'click-totals' GROUP BY topic, "partition"),
sums AS (
  SELECT uid, sum(click_count)::BIGINT AS processed
  FROM events e JOIN starts s ON e.topic = s.topic AND e."partition" = s."partition" AND e."offset" < s.start
  GROUP BY uid),
prior AS (
  SELECT uid, max(CASE WHEN regexp_matches(click_count, '^[+-]?[0-9]+(\\.0*)?$')
                       THEN TRY_CAST(regexp_extract(click_count, '^([+-]?[0-9]+)', 1) AS BIGINT) END) AS total
  FROM click_totals WHERE uid IS NOT NULL GROUP BY uid)
SELECT s.uid, coalesce(p.total, 0)::BIGINT AS stored, processed, (processed - coalesce(p.total, 0))::BIGINT AS lost
FROM sums s LEFT JOIN prior p ON s.uid = p.uid
WHERE processed > coalesce(p.total, 0)
"""
