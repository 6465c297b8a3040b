"""Differences of two tables by the number of equal rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tidemark.operators.difference import multiset_difference

FIRST = [(1, "a"), (1, "a"), (2, None), (None, None), (3, "c")]
SECOND = [(1, "a"), (2, None), (2, None), (None, None), (4, "d")]


def test_rows_are_compared_by_number(spark):
    first, second = (spark.createDataFrame(rows, "id int, `a.b` string") for rows in (FIRST, SECOND))
    found = {tuple(r)[:2]: (r.n_first, r.n_second) for r in multiset_difference(first, second.select("`a.b`", "id")).collect()}
    counts = Counter(FIRST), Counter(SECOND)
    assert found == {row: (counts[0][row], counts[1][row]) for row in {*FIRST, *SECOND} if counts[0][row] != counts[1][row]}
    assert multiset_difference(first, first).count() == 0


def test_other_columns_are_an_error(spark):
    with pytest.raises(ValueError):
        multiset_difference(spark.range(1), spark.range(1).toDF("other"))
