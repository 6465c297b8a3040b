"""The numeric-text rule against an independent Python statement of it."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.numeric import numeric_value, whole_number

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")


def python_numeric(text):
    if text is None:
        return None
    trimmed = text.strip(" ")
    if not DECIMAL.fullmatch(trimmed):
        return None
    value = float(trimmed)
    return value if math.isfinite(value) else None


def python_whole(text):
    if text is None:
        return None
    if not WHOLE.fullmatch(text):
        # Any other spelling, such as 1e3, counts if its value is whole and fits.
        value = float(text) if DECIMAL.fullmatch(text) else math.nan
        return int(value) if -(2.0**63) <= value < 2.0**63 and value.is_integer() else None
    value = int(text.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


texts = st.lists(st.text(alphabet="0123456789+-.eE aN/x", max_size=12), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_numeric_and_whole_rules_match_python(spark, values):
    values = values + ["21.5", " 21.5 ", "1e999", "NaN", ".5", "5.", "+4", "-0.0e-3", "007", "7.00", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", numeric_value(F.col("t")).alias("n"), whole_number(F.col("t")).alias("w")).collect()
    for row in got:
        expected = python_numeric(row.t)
        assert (row.n is None and expected is None) or math.isclose(row.n, expected, rel_tol=1e-12), row
        assert row.w == python_whole(row.t), row
