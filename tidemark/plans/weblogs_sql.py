r"""Reference SQL (DuckDB dialect) stating what each access-log query returns.

The views are named after the input tables (``access_lines``).  ``PARSED_LOGS``
is the strict grammar written as an RE2 pattern; each report starts from it.
"""

_FIELDS = (
    "['ip_address', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint', "
    "'protocol', 'response_code', 'content_size']"
)

STRICT_LINE_RE2 = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s+-\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)$'
COMMON_LINE_RE2 = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s+[+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)$'


def _parsed(pattern: str) -> str:
    return f"""
logs AS (
  SELECT r.ip_address, r.client_identd, r.user_id, r.date_time, r.method, r.endpoint, r.protocol,
         CAST(r.response_code AS INTEGER) AS response_code,
         CASE WHEN r.content_size = '-' THEN NULL ELSE CAST(r.content_size AS BIGINT) END AS content_size
  FROM (SELECT regexp_extract(value, '{pattern}', {_FIELDS}) AS r
        FROM access_lines WHERE regexp_matches(value, '{pattern}')))"""


PARSED_LOGS = _parsed(STRICT_LINE_RE2)

ACCESS_LOG_INGEST_SQL = f"WITH {PARSED_LOGS} SELECT * FROM logs"

ACCESS_LOG_INGEST_COMMON_SQL = f"WITH {_parsed(COMMON_LINE_RE2)} SELECT * FROM logs"

CONTENT_SIZE_STATS_SQL = f"""
WITH {PARSED_LOGS}
SELECT sum(content_size)::BIGINT AS total, count(*)::BIGINT AS n, min(content_size) AS smallest,
       max(content_size) AS largest,
       CASE WHEN count(*) > 0 THEN (sum(content_size) // count(*))::BIGINT END AS mean
FROM logs
"""

STATUS_COUNTS_SQL = f"""
WITH {PARSED_LOGS}
SELECT response_code, count(*)::BIGINT AS total
FROM logs GROUP BY response_code ORDER BY response_code LIMIT 100
"""

FREQUENT_CLIENTS_SQL = f"""
WITH {PARSED_LOGS}
SELECT ip_address, count(*)::BIGINT AS total
FROM logs GROUP BY ip_address HAVING count(*) > 10 ORDER BY ip_address LIMIT 100
"""

TOP_ENDPOINTS_SQL = f"""
WITH {PARSED_LOGS}
SELECT endpoint, count(*)::BIGINT AS total
FROM logs GROUP BY endpoint ORDER BY total DESC, endpoint ASC LIMIT 10
"""

REQUESTS_PER_HOUR_SQL = f"""
WITH {PARSED_LOGS},
timed AS (
  SELECT *, try_strptime(regexp_replace(date_time, '\\s+', ' ', 'g'), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM logs)
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*)::BIGINT AS requests, sum(content_size)::BIGINT AS bytes,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599)::BIGINT AS server_errors,
       count(DISTINCT ip_address)::BIGINT AS clients
FROM timed WHERE ts IS NOT NULL
GROUP BY hour
"""

CLIENT_VISITS_SQL = f"""
WITH {PARSED_LOGS},
timed AS (
  SELECT *, timezone('UTC', try_strptime(regexp_replace(date_time, '\\s+', ' ', 'g'), '%d/%b/%Y:%H:%M:%S %z')) AS ts
  FROM logs),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip_address ORDER BY ts) > INTERVAL 30 MINUTE, true)::INT AS opens
  FROM timed WHERE ts IS NOT NULL),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip_address ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked),
bounded AS (
  SELECT *, min(ts) OVER (PARTITION BY ip_address, visit) AS first, max(ts) OVER (PARTITION BY ip_address, visit) AS last
  FROM numbered)
SELECT ip_address, first AS visit_start, last AS visit_end, count(*)::BIGINT AS requests, sum(content_size)::BIGINT AS bytes,
       min(endpoint) FILTER (WHERE ts = first) AS landing_endpoint, min(endpoint) FILTER (WHERE ts = last) AS exit_endpoint
FROM bounded GROUP BY ip_address, visit, first, last
"""

OPEN_VISITS_PER_HOUR_SQL = f"""
WITH visits AS ({CLIENT_VISITS_SQL}),
instants AS (
  SELECT visit_start AS instant FROM visits
  UNION SELECT unnest(generate_series(date_trunc('hour', visit_start) + INTERVAL 1 HOUR, visit_end, INTERVAL 1 HOUR)) FROM visits),
counted AS (
  SELECT instant, count(*) AS n FROM instants JOIN visits ON instant BETWEEN visit_start AND visit_end GROUP BY instant)
SELECT date_trunc('hour', instant) AS hour, max(n)::BIGINT AS peak_visits, arg_max(instant, (n, -epoch(instant))) AS peak_at
FROM counted GROUP BY ALL
"""

CLIENT_TRAFFIC_RANKING_SQL = f"""
WITH {PARSED_LOGS},
clients AS (SELECT ip_address, count(*)::BIGINT AS requests, sum(content_size)::BIGINT AS bytes FROM logs GROUP BY ip_address)
SELECT ip_address, row_number() OVER ranked AS rank, requests, bytes, (sum(bytes) OVER ranked)::BIGINT AS running_bytes,
       CASE WHEN sum(bytes) OVER () > 0 THEN (sum(bytes) OVER ranked)::DOUBLE / sum(bytes) OVER () END AS running_share
FROM clients WINDOW ranked AS (ORDER BY bytes DESC, ip_address)
"""

ENDPOINT_ERROR_RATES_SQL = f"""
WITH {PARSED_LOGS}
SELECT endpoint, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE response_code BETWEEN 400 AND 499)::BIGINT AS client_errors,
       count(*) FILTER (WHERE response_code BETWEEN 500 AND 599)::BIGINT AS server_errors,
       (count(*) FILTER (WHERE response_code BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_share
FROM logs GROUP BY endpoint
"""

LOG_REJECT_REASONS_SQL = f"""
WITH reasons AS (
  SELECT CASE WHEN regexp_matches(value, '{STRICT_LINE_RE2}') THEN NULL
              WHEN value = '' THEN 'empty'
              WHEN regexp_matches(value, '{COMMON_LINE_RE2}')
                   AND regexp_matches(regexp_extract(value, '{COMMON_LINE_RE2}', 4), '\\+\\d{{4}}$') THEN 'zone offset'
              WHEN regexp_matches(value, '{COMMON_LINE_RE2}') THEN 'dash size'
              WHEN regexp_matches(value, '{STRICT_LINE_RE2[:-1]}\\s') THEN 'trailing fields'
              ELSE 'malformed' END AS reason
  FROM access_lines)
SELECT reason, count(*)::BIGINT AS lines FROM reasons WHERE reason IS NOT NULL GROUP BY reason
"""
