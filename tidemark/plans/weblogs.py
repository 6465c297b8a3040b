"""Web access-log analytics: parsing, traffic statistics and endpoint reports.

Input is one text line per request (``value STRING``).  ``parse_access_log``
turns accepted lines into nine typed columns; every report below starts from
those rows under the strict grammar, counting repeated lines.

All reports are single aggregations.  Partial aggregation runs before the
shuffle, so a hot client or endpoint (a crawler sending a large share of the
traffic) is collapsed map-side and never concentrates raw lines in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.logline import line_matches, line_parts, parsed_fields, reject_reason, request_instant, typed_fields
from tidemark.operators.quarantine import (
    accepted_rows,
    check_on_error,
    fail_on,
    rejected_rows,
    write_routed,
)
from tidemark.operators.ranking import top_k
from tidemark.operators.running import with_running_total, with_running_totals
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources.tables import Tables
from tidemark.sources.textlines import read_lines

LOG_COLUMNS = [
    "ip_address",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]


def parse_access_log(lines: DataFrame, grammar: str = "strict", on_error: str = "reject") -> DataFrame:
    """Typed rows of the lines that follow ``grammar``; other lines are dropped
    (``on_error="reject"``; see ``ingest_access_log`` for the rejects output) or
    fail the job (``on_error="fail"``)."""
    check_on_error(on_error)
    ok = line_matches(F.col("value"), grammar)
    if on_error == "fail":
        checked = fail_on(lines, ~ok, F.concat(F.lit("access-log line does not parse: "), F.col("value")))
    else:
        checked = lines.where(ok)
    return checked.select(*parsed_fields(F.col("value"), grammar))


def rejected_lines(lines: DataFrame, grammar: str = "strict") -> DataFrame:
    """Lines that do not follow ``grammar``, unchanged (empty lines included)."""
    return lines.where(~line_matches(F.col("value"), grammar)).select("value")


def ingest_access_log(
    spark: SparkSession,
    lines_path: str,
    out_path: str,
    grammar: str = "strict",
    on_error: str = "reject",
    view_name: str | None = "logs",
) -> DataFrame:
    """``ingest_log_lines`` for a text log: one file, or a folder of files."""
    return ingest_log_lines(read_lines(spark, lines_path), out_path, grammar, on_error, view_name)


def ingest_log_lines(
    lines: DataFrame,
    out_path: str,
    grammar: str = "strict",
    on_error: str = "reject",
    view_name: str | None = "logs",
) -> DataFrame:
    """Write parsed rows and rejected lines in one pass, and register the parsed
    table as a SQL view.

    Parsed rows land in ``<out_path>/accepted=true`` and rejected lines (column
    ``value``) in ``<out_path>/accepted=false``.  Returns the parsed table.
    """
    check_on_error(on_error)
    ok = line_matches(F.col("value"), grammar)
    if on_error == "fail":
        lines = fail_on(lines, ~ok, F.concat(F.lit("access-log line does not parse: "), F.col("value")))
    # The line is matched and split in a step of its own, so that no field repeats it.
    split = lines.select("value", ok.alias("accepted")).select(
        "value", "accepted", F.when(F.col("accepted"), line_parts(F.col("value"), grammar)).alias("_parts")
    )
    tagged = split.select(
        *typed_fields(F.col("_parts")), F.when(~F.col("accepted"), F.col("value")).alias("value"), "accepted"
    )
    write_routed(tagged, out_path)
    written = lines.sparkSession.read.schema(tagged.schema).parquet(out_path)
    parsed = accepted_rows(written).select(*LOG_COLUMNS)
    if view_name:
        parsed.createOrReplaceTempView(view_name)
    return parsed


def read_rejected_lines(spark: SparkSession, out_path: str) -> DataFrame:
    return rejected_rows(spark.read.parquet(out_path)).select("value")


# ------------------------------------------------------------------------- reports


def log_reject_reasons(lines: DataFrame) -> DataFrame:
    """Data-quality report: lines the strict grammar rejects, per reason."""
    reasons = lines.select(reject_reason(F.col("value")).alias("reason"))
    return reasons.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("lines"))


def content_size_stats(logs: DataFrame) -> DataFrame:
    """Total, count, smallest, largest and truncated integer mean of response sizes."""
    totals = logs.agg(
        F.sum("content_size").alias("total"),
        F.count("*").alias("n"),
        F.min("content_size").alias("smallest"),
        F.max("content_size").alias("largest"),
    )
    return totals.select(
        "total", "n", "smallest", "largest",
        F.when(F.col("n") > 0, F.expr("total div n")).alias("mean"),
    )


def status_counts(logs: DataFrame, limit: int = 100) -> DataFrame:
    """Requests per status code; the ``limit`` smallest codes when more occur."""
    counts = logs.groupBy("response_code").agg(F.count("*").alias("total"))
    return top_k(counts, [F.asc("response_code")], limit)


def frequent_clients(logs: DataFrame, threshold: int = 10, limit: int = 100) -> DataFrame:
    """Addresses with more than ``threshold`` requests; the ``limit`` smallest by text."""
    counts = logs.groupBy("ip_address").agg(F.count("*").alias("total"))
    return top_k(counts.where(F.col("total") > threshold), [F.asc("ip_address")], limit)


def top_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints (query string included), ties by endpoint."""
    counts = logs.groupBy("endpoint").agg(F.count("*").alias("total"))
    return top_k(counts, [F.desc("total"), F.asc("endpoint")], k)


def requests_per_hour(logs: DataFrame) -> DataFrame:
    """Requests, bytes, server errors and distinct clients per UTC hour."""
    seconds = F.unix_seconds(request_instant(F.col("date_time")))
    hour = F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))
    return (
        logs.withColumn("hour", hour)
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count("*").alias("requests"),
            F.sum("content_size").alias("bytes"),
            F.count(F.when(F.col("response_code").between(500, 599), 1)).alias("server_errors"),
            F.countDistinct("ip_address").alias("clients"),
        )
    )


def endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Requests, 4xx, 5xx and the failed share per endpoint."""
    rates = logs.groupBy("endpoint").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("response_code").between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(F.col("response_code").between(500, 599), 1)).alias("server_errors"),
    )
    share = (F.col("client_errors") + F.col("server_errors")).cast("double") / F.col("requests")
    return rates.withColumn("error_share", share)


def approx_distinct_clients_per_endpoint(logs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact requests and an HLL-sketch estimate of distinct client addresses per endpoint."""
    return logs.groupBy("endpoint").agg(
        F.count("*").alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip_address", lg_config_k)).alias("approx_clients"),
    )


def content_size_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response sizes.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most n / accuracy and every answer is a value of the input.
    """
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return logs.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def _joined_visits(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join parts of visits, in order of time within ``keys``, unless more than the gap lies between them."""
    order = Window.partitionBy(*keys).orderBy("first")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_seconds, F.lit(True))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn("_visit", F.sum("_opens").over(order))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min_by("landing_endpoint", "first").alias("landing_endpoint"),
        F.max_by("exit_endpoint", "last").alias("exit_endpoint"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )


def client_visits(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per client address: a visit ends when no request follows within the gap.

    Requests are summed per address and second, joined to visits within each day,
    and only the visits of a day are joined across days.  So an address with much
    of the traffic is spread over its days, and its last step sees visits only.
    """
    at = F.unix_seconds(request_instant(F.col("date_time")))
    seconds = (
        logs.select("ip_address", at.alias("first"), "endpoint", "content_size")
        .where(F.col("first").isNotNull())
        .groupBy("ip_address", "first")
        .agg(F.count("*").alias("requests"), F.sum("content_size").alias("bytes"), F.min("endpoint").alias("landing_endpoint"))
        .withColumns({"last": F.col("first"), "exit_endpoint": F.col("landing_endpoint"), "_day": F.floor(F.col("first") / 86_400)})
    )
    gap = gap_minutes * 60
    visits = _joined_visits(_joined_visits(seconds, ["ip_address", "_day"], gap), ["ip_address"], gap)
    return visits.select(
        "ip_address",
        F.timestamp_seconds("first").alias("visit_start"),
        F.timestamp_seconds("last").alias("visit_end"),
        "requests",
        "bytes",
        "landing_endpoint",
        "exit_endpoint",
    )


def open_visits_per_hour(visits: DataFrame) -> DataFrame:
    """Per UTC hour, the most ``visits`` open at one instant, and the first such instant.

    A visit counts from its first to its last second.  The number open follows
    from a running total over the seconds in which it changes; the start of each
    hour that a visit reaches into is added, since the peak may stand there.
    """
    first, last = F.unix_seconds("visit_start"), F.unix_seconds("visit_end")
    hours = F.floor(last / 3600) - F.floor(first / 3600)
    reached = F.when(hours > 0, F.transform(F.sequence(F.lit(1), F.greatest(hours, F.lit(1))), lambda h: F.struct(((F.floor(first / 3600) + h) * 3600).alias("second"), F.lit(0).alias("change"))))
    ends = F.array(F.struct(first.alias("second"), F.lit(1).alias("change")), F.struct((last + 1).alias("second"), F.lit(-1).alias("change")))
    changes = visits.select(F.inline(F.concat(ends, F.coalesce(reached, F.array())))).groupBy("second").agg(F.sum("change").alias("change"))
    counted = with_running_total(changes, ["second"], "change", "before").select("second", (F.col("before") + F.col("change")).alias("open"))
    peak = F.max(F.struct("open", (-F.col("second")).alias("at")))
    peaks = counted.groupBy(F.floor(F.col("second") / 3600).alias("hour")).agg(peak.alias("peak")).where("peak.open > 0")
    return peaks.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.col("peak.open").alias("peak_visits"),
        F.timestamp_seconds(-F.col("peak.at")).alias("peak_at"),
    )


def client_traffic_ranking(logs: DataFrame) -> DataFrame:
    """All client addresses by bytes served, with the share of all bytes that goes to each and those before it."""
    checkpoint_root(logs.sparkSession)
    clients = logs.groupBy("ip_address").agg(F.count("*").alias("requests"), F.sum("content_size").alias("bytes")).withColumn("_one", F.lit(1)).checkpoint()
    whole = clients.select(F.sum("bytes")).scalar()
    ranked = with_running_totals(clients, [F.desc("bytes"), F.asc("ip_address")], {"_ahead": "_one", "_bytes_ahead": "bytes"})
    running = F.col("_bytes_ahead") + F.col("bytes")
    return ranked.select(
        "ip_address",
        (F.col("_ahead") + 1).alias("rank"),
        "requests",
        "bytes",
        running.alias("running_bytes"),
        F.when(whole > 0, running / whole).alias("running_share"),
    )


def heavy_endpoints(logs: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Endpoints with at least ``share`` of all requests, and about how many they have.

    Every task keeps a frequent-items sketch, whose size depends on ``error``
    alone, and sketches are merged.  Estimates are never too low, and too high by
    at most ``error`` of all requests; an endpoint that close below ``share`` may
    be listed too.
    """
    # A sketch that tracks m items overestimates by 3.5 / m of the input at most; it has room for a third more than it tracks.
    tracked, most = math.ceil(3.5 / error), math.ceil(1 / (share - error)) + 1
    found = logs.agg(F.call_function("approx_top_k", "endpoint", F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("n"))
    items = found.select("n", F.inline("top"))
    return items.where(F.col("count") >= F.col("n") * share).select(F.col("item").alias("endpoint"), F.col("count").alias("requests"))


# SQL forms of the classic reports, run over the ``logs`` view that
# ``ingest_access_log`` registers.  They give the same rows as the DataFrame forms.
LOGS_VIEW_REPORTS = {
    "content_size_stats": (
        "SELECT total, n, smallest, largest, CASE WHEN n > 0 THEN total DIV n END AS mean "
        "FROM (SELECT SUM(content_size) AS total, COUNT(*) AS n, MIN(content_size) AS smallest, "
        "MAX(content_size) AS largest FROM logs)"
    ),
    "status_counts": (
        "SELECT response_code, COUNT(*) AS total FROM logs GROUP BY response_code "
        "ORDER BY response_code LIMIT 100"
    ),
    "frequent_clients": (
        "SELECT ip_address, COUNT(*) AS total FROM logs GROUP BY ip_address "
        "HAVING COUNT(*) > 10 ORDER BY ip_address LIMIT 100"
    ),
    "top_endpoints": (
        "SELECT endpoint, COUNT(*) AS total FROM logs GROUP BY endpoint "
        "ORDER BY total DESC, endpoint ASC LIMIT 10"
    ),
}


def run_logs_report(spark: SparkSession, logs: DataFrame, name: str, view_name: str = "logs") -> DataFrame:
    """Register ``logs`` under ``view_name`` and run one of the SQL reports."""
    logs.createOrReplaceTempView(view_name)
    return spark.sql(LOGS_VIEW_REPORTS[name].replace(" logs", f" {view_name}"))


# ------------------------------------------------------------------ table-level jobs


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_log(Tables(spark, folder).access_lines)


def log_reject_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_reject_reasons(Tables(spark, folder).access_lines)


def access_log_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_log_lines(Tables(spark, folder).access_lines, scratch_path(spark, "access-log"))


def access_log_ingest_common_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).access_lines
    return ingest_log_lines(lines, scratch_path(spark, "access-log"), "common", view_name="common_logs")


def content_size_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return content_size_stats(_logs(spark, folder))


def status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_counts(_logs(spark, folder))


def frequent_clients_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_clients(_logs(spark, folder))


def top_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_endpoints(_logs(spark, folder))


def requests_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return requests_per_hour(_logs(spark, folder))


def endpoint_error_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return endpoint_error_rates(_logs(spark, folder))


def approx_distinct_clients_per_endpoint_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_clients_per_endpoint(_logs(spark, folder))


def content_size_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return content_size_quantiles(_logs(spark, folder))


def client_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_visits(_logs(spark, folder))


def open_visits_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_visits_per_hour(client_visits(_logs(spark, folder)))


def client_traffic_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_traffic_ranking(_logs(spark, folder))


def heavy_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_endpoints(_logs(spark, folder))
