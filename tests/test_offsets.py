"""Offset ledger, resume positions, partition summaries and additive totals."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, table_folder
from tidemark.plans import offsets, offsets_sql

CASES = [
    ("offset_ledger_update", offsets.offset_ledger_update_job, offsets_sql.OFFSET_LEDGER_UPDATE_SQL),
    ("resume_from_ledger", offsets.resume_from_ledger_job, offsets_sql.RESUME_FROM_LEDGER_SQL),
    ("partition_offset_summary", offsets.partition_offset_summary_job, offsets_sql.PARTITION_OFFSET_SUMMARY_SQL),
    ("additive_upsert_totals", offsets.additive_upsert_totals_job, offsets_sql.ADDITIVE_UPSERT_TOTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = table_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)


MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
LEDGER_SCHEMA = "group_id string, topic string, partition int, until_offset bigint"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _msgs(spark, positions):
    """Made-up messages at the given (partition, offset) positions."""
    return spark.createDataFrame([(None, b"{}", "t", p, o, T0) for p, o in positions], MESSAGE_SCHEMA)


def test_ledger_stores_next_offset_and_never_decreases(spark):
    ledger = spark.createDataFrame([("g", "t", 0, 3), ("g", "t", 1, 50), ("other", "t", 0, 1)], LEDGER_SCHEMA)
    processed = _msgs(spark, [(0, o) for o in range(5, 10)] + [(1, 7), (2, 40)])
    got = {(r.group_id, r.partition): r.until_offset for r in offsets.update_ledger(ledger, processed, "g").collect()}
    assert got == {("g", 0): 10, ("g", 1): 50, ("g", 2): 41, ("other", 0): 1}


def test_resume_reads_unknown_partitions_from_the_beginning(spark):
    ledger = spark.createDataFrame([("g", "t", 0, 10)], LEDGER_SCHEMA)
    msgs = _msgs(spark, [(0, o) for o in range(5, 15)] + [(1, o) for o in range(3, 6)] + [(0, 12)])
    got = sorted((r.partition, r.offset) for r in offsets.resume_from_ledger(msgs, ledger, "g").collect())
    assert got == [(0, o) for o in range(10, 15)] + [(1, o) for o in range(3, 6)]


def test_merge_with_empty_deltas_returns_prior(spark):
    totals = spark.createDataFrame([("a", "5"), ("a", "7"), ("b", None), (None, "3"), ("c", "x")], "uid string, click_count string")
    empty = spark.createDataFrame([], "uid string, click_count bigint")
    got = {r.uid: r.click_count for r in offsets.merge_totals(offsets.prior_totals(totals), empty).collect()}
    assert got == {"a": 7, "b": 0, "c": 0}


def test_ledger_join_is_broadcast(spark):
    folder = table_folder("sf0.01")
    plan = offsets.resume_from_ledger_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_merged_totals_are_written(spark, scratch_dir, tiny):
    messages = spark.read.parquet(f"{tiny}/click_messages.parquet")
    totals = spark.read.parquet(f"{tiny}/click_totals.parquet")
    offsets.write_merged_totals(messages, totals, f"{scratch_dir}/totals")
    got, expected = spark.read.parquet(f"{scratch_dir}/totals"), offsets.additive_upsert_totals(messages, totals)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
