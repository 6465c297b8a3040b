"""Offset range sets: runs, merging and the replay guard, against brute force."""

from __future__ import annotations

import random

from tidemark.operators import offset_ranges as ranges


def _runs(offsets):
    out, start, prev = [], None, None
    for o in sorted(set(offsets)):
        if start is None:
            start = prev = o
        elif o == prev + 1:
            prev = o
        else:
            out.append((start, prev))
            start = prev = o
    if start is not None:
        out.append((start, prev))
    return out


def test_runs_cross_bucket_edges(spark):
    edge = ranges.BUCKET_OFFSETS
    offsets = list(range(edge - 5, edge + 5)) + [edge * 3 + 1, edge * 3 + 2] + [7, 9, 10]
    rows = [("t", 0, o) for o in offsets] + [("t", 1, o) for o in (1, 2, 3)] + [("t", 0, 8)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = sorted((r.partition, r.lo, r.hi) for r in ranges.ranges_of(df).collect())
    expected = sorted([(0, lo, hi) for lo, hi in _runs(offsets + [8])] + [(1, 1, 3)])
    assert got == expected


def test_guard_matches_brute_force(spark):
    rng = random.Random(3)
    seen = {(p, o) for p in range(3) for o in rng.sample(range(0, 3_000_000), 400)}
    done = ranges.ranges_of(spark.createDataFrame([("t", p, o) for p, o in seen], "topic string, partition int, offset bigint"))
    candidates = [(p, o) for p in range(3) for o in rng.sample(range(0, 3_000_000), 400)] + list(seen)[:50]
    msgs = spark.createDataFrame(
        [(None, b"x", "t", p, o, None) for p, o in candidates],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    got = sorted((r.partition, r.offset) for r in ranges.unseen_messages(msgs, done).collect())
    assert got == sorted(set(c for c in candidates if c not in seen))


def test_ranges_before_cover_saved_positions(spark):
    positions = spark.createDataFrame([("t", 0, 5), ("t", 1, 0)], "topic string, partition int, until_offset bigint")
    done = ranges.ranges_before(positions)
    msgs = spark.createDataFrame(
        [(None, b"x", "t", p, o, None) for p in (0, 1) for o in range(8)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    got = sorted((r.partition, r.offset) for r in ranges.unseen_messages(msgs, done).collect())
    assert got == [(0, o) for o in range(5, 8)] + [(1, o) for o in range(8)]


def test_guard_does_not_grow_with_range_length(spark):
    far = 10**12
    done = spark.createDataFrame([("t", 0, 5, far)], ranges.RANGE_SCHEMA)
    offsets = [0, 4, 5, 6, ranges.BUCKET_OFFSETS, far // 2, far - 1, far, far + 1]
    msgs = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets], "topic string, partition int, offset bigint")
    fresh = ranges.unseen_messages(msgs, done)
    assert sorted((r.partition, r.offset) for r in fresh.collect()) == [(0, 0), (0, 4), (0, far + 1)] + [(1, o) for o in offsets]
