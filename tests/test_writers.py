"""Table writers: they write once, never overwrite, and read back what they wrote."""

from __future__ import annotations

import pytest

from tidemark.plans import offsets, ratings, weblogs
from tidemark.session import checkpoint_root, scratch_path


def test_latest_ratings_table(spark, scratch_dir, tiny):
    stars = spark.read.parquet(f"{tiny}/star_ratings.parquet")
    path = f"{scratch_dir}/latest"
    ratings.write_latest_ratings(stars, path, partitions=4)
    written = spark.read.parquet(path)
    expected = ratings.latest_rating_per_pair(stars)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    with pytest.raises(Exception):
        ratings.write_latest_ratings(stars, path)


def test_ledger_table(spark, scratch_dir, tiny):
    ledger = offsets.offset_ledger_update_job(spark, tiny)
    path = f"{scratch_dir}/ledger"
    offsets.write_ledger(ledger, path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == sorted(tuple(r) for r in ledger.collect())


def test_ingest_fail_mode_stops_on_bad_line(spark, scratch_dir):
    lines = f"{scratch_dir}/lines.log"
    with open(lines, "w", encoding="utf-8") as f:
        # Made-up log lines: one valid, one truncated.
        f.write('192.0.2.1 - u1 [02/Jan/2024:01:02:03 -0800] "GET /a HTTP/1.1" 200 10\n192.0.2.1 - u1 [02/Jan\n')
    with pytest.raises(Exception, match="does not parse"):
        weblogs.ingest_access_log(spark, lines, f"{scratch_dir}/out", on_error="fail")
    parsed = weblogs.ingest_access_log(spark, lines, f"{scratch_dir}/out2")
    assert parsed.count() == 1
    assert weblogs.read_rejected_lines(spark, f"{scratch_dir}/out2").count() == 1


def test_scratch_lives_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first.startswith(root) and second.startswith(root) and first != second
