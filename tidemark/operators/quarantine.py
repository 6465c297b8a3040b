"""Accept / reject routing for ingest jobs.

Bad input is either set aside (a rejects output) or made to fail the job.
Both outputs of an ingest are written in a single pass over the input, in one of
two ways.  ``kept`` holds the parsed rows while each table is written with its
own columns.  ``write_routed`` holds nothing: rows carry an ``accepted`` flag and
the write is partitioned by it, so the accepted table lands under
``<path>/accepted=true`` and the rejects under ``<path>/accepted=false``.  Read
those back with ``accepted_rows`` and ``rejected_rows``, which also work when one
side is empty and its folder was never written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("reject", "fail")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def fail_on(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Raise ``message`` on the first row where ``bad`` holds.

    The check sits in a filter, so Catalyst cannot prune it away the way it
    would prune an unused projected column.
    """
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, held by the executors while several tables are written from them,
    so that their input is read once and each table has just its own columns."""
    held = rows.persist()
    try:
        yield held
    finally:
        held.unpersist()


def write_routed(tagged: DataFrame, path: str, flag: str = "accepted") -> None:
    """Write accepted and rejected rows in one pass, partitioned by ``flag``."""
    tagged.write.mode("errorifexists").partitionBy(flag).parquet(path)


def accepted_rows(written: DataFrame, flag: str = "accepted") -> DataFrame:
    """Accepted rows of a routed table read back whole (the flag comes back as text)."""
    return written.where(F.col(flag).cast("boolean")).drop(flag)


def rejected_rows(written: DataFrame, flag: str = "accepted") -> DataFrame:
    return written.where(~F.col(flag).cast("boolean")).drop(flag)

