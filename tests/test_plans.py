"""Physical-plan checks: work stays in the JVM, top k avoids a global sort,
and filters and column selections reach the scans."""

from __future__ import annotations

import inspect

import pytest

from tidemark.plans import clicks, offsets, ratings, sensors, weblogs

JOBS = [
    (module.__name__.rsplit(".", 1)[1], name, fn)
    for module in (ratings, weblogs, sensors, clicks, offsets)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == module.__name__
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
TOP_K = {
    "popular_in_cohort_job", "top_rated_titles_job", "most_active_raters_job", "status_counts_job",
    "frequent_clients_job", "top_endpoints_job", "top_clickers_job",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("family,name,job", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_evaluation(spark, tiny, family, name, job):
    plan = _plan(job(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", sorted(TOP_K))
def test_top_k_without_global_sort(spark, tiny, name):
    job = dict((n, f) for _, n, f in JOBS)[name]
    plan = _plan(job(spark, tiny))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(ratings.popular_in_cohort_job(spark, tiny))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "GreaterThanOrEqual(age,20)" in plan
    plan = _plan(sensors.sensor_mean_temperature_job(spark, tiny))
    assert "In(qualifier, [Temperature,Time])" in plan


def test_ratings_aggregate_before_dimension_join(spark, tiny):
    plan = _plan(ratings.top_rated_titles_job(spark, tiny))
    join_at = plan.index("Join")
    assert "partial_sum(rating" in plan[join_at:], "ratings must be summed per movie below the join"


def test_replay_guard_broadcasts_small_range_table(spark, tiny):
    from tidemark.operators.offset_ranges import ranges_of, unseen_messages

    messages = spark.read.parquet(f"{tiny}/click_messages.parquet")
    done = ranges_of(messages.where("offset % 2 = 0"))
    plan = _plan(unseen_messages(messages, done))
    joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert len(joins) == 2 and all("BroadcastHashJoin" in line for line in joins)
    assert any("_bucket" in line for line in joins)
