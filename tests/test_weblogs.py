"""Access-log parsing and reports."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, table_folder
from tidemark.plans import weblogs, weblogs_sql

CASES = [
    ("access_log_ingest", weblogs.access_log_ingest_job, weblogs_sql.ACCESS_LOG_INGEST_SQL),
    ("access_log_ingest_common", weblogs.access_log_ingest_common_job, weblogs_sql.ACCESS_LOG_INGEST_COMMON_SQL),
    ("content_size_stats", weblogs.content_size_stats_job, weblogs_sql.CONTENT_SIZE_STATS_SQL),
    ("status_counts", weblogs.status_counts_job, weblogs_sql.STATUS_COUNTS_SQL),
    ("frequent_clients", weblogs.frequent_clients_job, weblogs_sql.FREQUENT_CLIENTS_SQL),
    ("top_endpoints", weblogs.top_endpoints_job, weblogs_sql.TOP_ENDPOINTS_SQL),
    ("requests_per_hour", weblogs.requests_per_hour_job, weblogs_sql.REQUESTS_PER_HOUR_SQL),
    ("endpoint_error_rates", weblogs.endpoint_error_rates_job, weblogs_sql.ENDPOINT_ERROR_RATES_SQL),
    ("log_reject_reasons", weblogs.log_reject_reasons_job, weblogs_sql.LOG_REJECT_REASONS_SQL),
    ("open_visits_per_hour", weblogs.open_visits_per_hour_job, weblogs_sql.OPEN_VISITS_PER_HOUR_SQL),
    ("client_traffic_ranking", weblogs.client_traffic_ranking_job, weblogs_sql.CLIENT_TRAFFIC_RANKING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = table_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)


# Python's re module as an independent statement of the two grammars.
STRICT_PY = re.compile(r'(\S+) (\S+) (\S+) \[([\w:/]+\s+-\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)', re.ASCII)
COMMON_PY = re.compile(r'(\S+) (\S+) (\S+) \[([\w:/]+\s+[+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)', re.ASCII)


def _brute_parse(lines, pattern):
    out = []
    for line in lines:
        m = pattern.fullmatch(line)
        if m:
            g = list(m.groups())
            size = None if g[8] == "-" else int(g[8])
            out.append(tuple(g[:7]) + (int(g[7]), size))
    return sorted(out, key=repr)


@pytest.mark.parametrize("grammar,pattern", [("strict", STRICT_PY), ("common", COMMON_PY)])
def test_parse_equals_brute_force(spark, grammar, pattern):
    lines_df = spark.read.parquet(f"{table_folder('odd')}/access_lines.parquet")
    lines = [r.value for r in lines_df.collect()]
    got = sorted((tuple(r) for r in weblogs.parse_access_log(lines_df, grammar).collect()), key=repr)
    assert got == _brute_parse(lines, pattern)


# A made-up log line (documentation address range) and variations of it.
BASE = '192.0.2.1 - u1 [02/Jan/2024:01:02:03 -0800] "GET /a?x=1 HTTP/1.1" 200 10'
VARIANTS = {
    "base": (BASE, True, True),
    "plus_zone": (BASE.replace("-0800", "+0800"), False, True),
    "dash_size": (BASE[:-2] + "-", False, True),
    "trailing_space": (BASE + " ", False, False),
    "referrer_agent": (BASE + ' "http://x.test/" "agent"', False, False),
    "no_protocol": (BASE.replace(" HTTP/1.1", ""), False, False),
    "empty": ("", False, False),
    "truncated": (BASE[:30], False, False),
}


@pytest.mark.parametrize("name", sorted(VARIANTS))
def test_grammar_edge_cases(spark, name):
    line, strict_ok, common_ok = VARIANTS[name]
    df = spark.createDataFrame([(line,)], "value string")
    assert weblogs.parse_access_log(df, "strict").count() == int(strict_ok)
    assert weblogs.parse_access_log(df, "common").count() == int(common_ok)
    assert weblogs.rejected_lines(df, "strict").count() == int(not strict_ok)


REASONS = {
    "base": None, "plus_zone": "zone offset", "dash_size": "dash size", "trailing_space": "trailing fields",
    "referrer_agent": "trailing fields", "no_protocol": "malformed", "empty": "empty", "truncated": "malformed",
}


def test_reject_reasons(spark):
    df = spark.createDataFrame([(VARIANTS[k][0], k) for k in REASONS], "value string, name string")
    from tidemark.functions.logline import reject_reason
    got = {r.name: r.reason for r in df.select("name", reject_reason(F.col("value")).alias("reason")).collect()}
    assert got == REASONS


def test_base_line_fields(spark):
    df = spark.createDataFrame([(BASE,)], "value string")
    row = weblogs.parse_access_log(df).first()
    assert row.endpoint == "/a?x=1"
    assert row.date_time == "02/Jan/2024:01:02:03 -0800"
    assert (row.response_code, row.content_size) == (200, 10)
    dash = weblogs.parse_access_log(spark.createDataFrame([(BASE[:-2] + "-",)], "value string"), "common")
    assert dash.first().content_size is None


def test_content_size_stats_small_cases(spark):
    lines = [BASE, BASE[:-2] + "5"]
    stats = weblogs.content_size_stats(weblogs.parse_access_log(spark.createDataFrame([(x,) for x in lines], "value string")))
    assert tuple(stats.first()) == (15, 2, 5, 10, 7)
    empty = weblogs.content_size_stats(weblogs.parse_access_log(spark.createDataFrame([("",)], "value string")))
    assert tuple(empty.first()) == (None, 0, None, None, None)


def test_frequent_clients_threshold_is_strict(spark):
    rows = [BASE.replace("192.0.2.1", "10.0.0.1")] * 10 + [BASE.replace("192.0.2.1", "10.0.0.2")] * 11
    got = weblogs.frequent_clients(weblogs.parse_access_log(spark.createDataFrame([(x,) for x in rows], "value string")))
    assert [tuple(r) for r in got.collect()] == [("10.0.0.2", 11)]


def test_fail_mode_raises_on_bad_line(spark):
    df = spark.createDataFrame([(BASE,), ("garbage",)], "value string")
    with pytest.raises(Exception, match="does not parse"):
        weblogs.parse_access_log(df, on_error="fail").collect()


def test_quantiles_within_rank_bound(spark):
    folder = table_folder("sf0.01")
    logs = weblogs.access_log_ingest_job(spark, folder)
    sizes = sorted(r.content_size for r in logs.select("content_size").collect())
    n = len(sizes)
    got = weblogs.content_size_quantiles(logs).first()
    for q, value in zip((0.5, 0.9, 0.99), got):
        positions = [i for i, v in enumerate(sizes) if v == value]
        assert positions, f"{value} does not occur"
        assert min(abs(p - q * n) for p in positions) <= 0.01 * n


def test_approx_clients_within_five_percent(spark):
    folder = table_folder("sf0.01")
    logs = weblogs.access_log_ingest_job(spark, folder)
    exact = {r.endpoint: (r.requests, r.clients) for r in logs.groupBy("endpoint").agg(
        F.count("*").alias("requests"), F.countDistinct("ip_address").alias("clients")).collect()}
    got = weblogs.approx_distinct_clients_per_endpoint(logs).collect()
    assert len(got) == len(exact)
    for r in got:
        requests, clients = exact[r.endpoint]
        assert r.requests == requests
        assert abs(r.approx_clients - clients) <= 0.05 * clients


def test_sql_forms_agree_with_dataframe_forms(spark, scratch_dir):
    folder = table_folder("sf0.001")
    lines_dir = f"{scratch_dir}/lines"
    spark.read.parquet(f"{folder}/access_lines.parquet").write.text(lines_dir)
    logs = weblogs.ingest_access_log(spark, lines_dir, f"{scratch_dir}/parsed")
    assert logs.count() == weblogs.access_log_ingest_job(spark, folder).count()
    rejects = weblogs.read_rejected_lines(spark, f"{scratch_dir}/parsed")
    assert rejects.count() + logs.count() == spark.read.text(lines_dir).count()
    for name, fn in [("content_size_stats", weblogs.content_size_stats), ("status_counts", weblogs.status_counts),
                     ("frequent_clients", weblogs.frequent_clients), ("top_endpoints", weblogs.top_endpoints)]:
        a = sorted(tuple(r) for r in spark.sql(weblogs.LOGS_VIEW_REPORTS[name]).collect())
        b = sorted(tuple(r) for r in fn(logs).collect())
        assert a == b, name


def test_quantiles_on_no_lines(spark):
    empty = weblogs.parse_access_log(spark.createDataFrame([("",)], "value string"))
    assert tuple(weblogs.content_size_quantiles(empty).first()) == (None, None, None)


def _requests(spark, endpoints):
    return spark.createDataFrame([(e,) for e in endpoints], "endpoint string").repartition(7)


@pytest.mark.parametrize("share,error", [(0.01, 0.001), (0.2, 0.05)])
def test_heavy_endpoints_keep_their_bounds(spark, share, error):
    # Few endpoints with much traffic, some near the limit, and very many with one request.
    counts = {f"/hot{i}": 150 * i for i in range(1, 9)} | {f"/edge{i}": 190 + i for i in range(20)}
    endpoints = [e for e, n in counts.items() for _ in range(n)] + [f"/once?{i}" for i in range(20_000 - sum(counts.values()))]
    found = {r.endpoint: r.requests for r in weblogs.heavy_endpoints(_requests(spark, endpoints), share, error).collect()}
    n = len(endpoints)
    assert {e for e, c in counts.items() if c >= share * n} <= found.keys()
    for endpoint, requests in found.items():
        assert counts.get(endpoint, 1) >= (share - error) * n
        assert abs(requests - counts[endpoint]) <= error * n


def test_heavy_endpoints_of_no_requests(spark):
    assert weblogs.heavy_endpoints(_requests(spark, [])).count() == 0


def test_open_visits_at_hour_starts_and_touching_ends(spark):
    at = lambda hour, minute, second=0: dt.datetime(2024, 3, 1, hour, minute, second, tzinfo=dt.timezone.utc)
    visits = [(at(9, 50), at(12, 10)), (at(9, 0), at(10, 0)), (at(10, 0), at(10, 0)), (at(12, 10), at(12, 10)), (at(12, 59, 59), at(12, 59, 59))]
    table = spark.createDataFrame(visits, "visit_start timestamp, visit_end timestamp")
    found = [(r.hour.hour, r.peak_visits, (r.peak_at.hour, r.peak_at.minute)) for r in weblogs.open_visits_per_hour(table).orderBy("hour").collect()]
    assert found == [(9, 2, (9, 50)), (10, 3, (10, 0)), (11, 1, (11, 0)), (12, 2, (12, 10))]
