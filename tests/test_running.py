"""Running totals over a whole table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from tidemark.operators.running import with_running_total


def test_totals_before_each_row(spark):
    rows = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("key"), (F.col("id") % 13 - 2).alias("n"))
    found = sorted((r.key, r.n, r.before) for r in with_running_total(rows, [F.desc("key")], "n", "before").collect())[::-1]
    assert [before for _, _, before in found] == [0, *accumulate(n for _, n, _ in found)][:-1]


def test_nulls_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 3), (1, None), (2, 4), (3, 1)], "key int, n long")
    assert {r.key: r.before for r in with_running_total(rows, ["key"], "n", "before").collect()} == {None: 0, 1: 3, 2: 3, 3: 7}
    assert with_running_total(rows.where("n > 9"), ["key"], "n", "before").count() == 0
