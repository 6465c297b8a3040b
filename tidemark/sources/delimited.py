"""Delimited text files with fixed schemas (no header, no quoting).

Lines are split on a literal separator (``::`` by default).  A line is
accepted when it has exactly one field per schema column and every required
or numeric field parses; an empty field becomes null.  Rejected lines keep
their text and their 1-based line number within their file.

Line numbers are computed without funnelling a file through one task: each
file split is read by one task in order, so within a split the rows are
consecutive in ``monotonically_increasing_id``; a small per-split line count,
accumulated over the splits of each file in byte order, gives every split's
first line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.quarantine import check_on_error, fail_on, kept

_INTEGRAL = {"int", "bigint", "smallint", "tinyint"}
_WHOLE = r"^[+-]?[0-9]+$"


def _field(parts: Column, index: int, type_name: str) -> tuple[Column, Column]:
    """(typed value, ok) for one field; an empty field is null and ok."""
    text = F.get(parts, F.lit(index))
    if type_name in _INTEGRAL:
        value = F.when(text.rlike(_WHOLE), text.try_cast(type_name))
        ok = (text == F.lit("")) | value.isNotNull()
        return value, ok
    return F.when(text != F.lit(""), text), F.lit(True)


def split_fields(
    lines: DataFrame,
    columns: Sequence[tuple[str, str]],
    required: Sequence[str] = (),
    sep: str = "::",
) -> DataFrame:
    """Add typed columns and an ``accepted`` flag to (value, ...) lines.

    ``columns`` lists (name, type) in file order; ``required`` names columns that
    may not be empty.  The separator is taken literally.
    """
    pattern = "".join(f"\\{c}" if not c.isalnum() else c for c in sep)
    parts = F.split(F.col("value"), pattern, -1)
    typed, oks = [], [F.size(parts) == F.lit(len(columns))]
    for i, (name, type_name) in enumerate(columns):
        value, ok = _field(parts, i, type_name)
        typed.append(value.alias(name))
        oks.append(ok)
        if name in required:
            oks.append(value.isNotNull())
    accepted = oks[0]
    for ok in oks[1:]:
        accepted = accepted & F.coalesce(ok, F.lit(False))
    return lines.select("*", *typed, accepted.alias("accepted"))


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[tuple[str, str]],
    required: Sequence[str] = (),
    sep: str = "::",
    on_error: str = "reject",
) -> DataFrame:
    """Typed rows of well-formed lines (see ``split_fields``); malformed lines are
    dropped (``on_error="reject"``; ``ingest_delimited`` also keeps them) or fail the job."""
    check_on_error(on_error)
    tagged = split_fields(spark.read.text(path), columns, required, sep)
    if on_error == "fail":
        tagged = fail_on(tagged, ~F.col("accepted"), F.concat(F.lit("malformed line: "), F.col("value")))
    return tagged.where("accepted").select(*[name for name, _ in columns])


def ingest_delimited(
    spark: SparkSession,
    path: str,
    table_path: str,
    rejects_path: str,
    columns: Sequence[tuple[str, str]],
    required: Sequence[str] = (),
    sep: str = "::",
) -> DataFrame:
    """Read delimited files once, write the typed table and the rejects, and return
    the typed table.

    Accepted lines land in ``table_path`` with just the named columns.  Rejected
    lines land in ``rejects_path`` as (file, line_number, value); their numbers
    come from the lines counted in each split.
    """
    names = [name for name, _ in columns]
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    with kept(split_fields(raw, columns, required, sep)) as lines:
        lines.where("accepted").select(*names).write.mode("errorifexists").parquet(table_path)
        splits = lines.groupBy("file", "block").agg(F.count("*").alias("lines"), F.min("row_id").alias("first_id"))
        earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        starts = splits.select(
            "file", "block", "first_id", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")
        )
        line = F.col("before") + (F.col("row_id") - F.col("first_id")) + 1
        rejected = lines.where("not accepted").select("value", "file", "block", "row_id")
        rejected.join(starts, ["file", "block"]).select(
            "file", line.cast("bigint").alias("line_number"), "value"
        ).write.mode("errorifexists").parquet(rejects_path)
    return spark.read.parquet(table_path)
