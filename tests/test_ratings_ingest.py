"""The '::'-delimited ratings ingest: typed tables, rejects with line numbers, round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import ratings

# Made-up lines: one well-formed row per file plus malformed ones.
USERS = ["1::F::25::4::00501", "2::M::25::7::", "x::M::1::1::1", "3::M::18"]
MOVIES = ["10::Twin (1990)::Drama", '12::"Q": Café, Le (1984)::', "::No id::Drama"]
RATINGS = ["1::10::5::1", "2::10::::2", "3::10::2", "4::x::3::3", "5::11::3::", "1::10::5::1", "6::12::4::7::9"]


def _write(folder, name, lines):
    path = f"{folder}/{name}.dat"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_ingest_routes_malformed_lines(spark, scratch_dir):
    users = _write(scratch_dir, "users", USERS)
    movies = _write(scratch_dir, "movies", MOVIES)
    rates = _write(scratch_dir, "ratings", RATINGS)
    out = f"{scratch_dir}/out"
    got = ratings.ingest_ratings(spark, users, movies, rates, out)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 10, 5, 1), (1, 10, 5, 1), (2, 10, None, 2)]
    rejects = {r.line_number: r.value for r in spark.read.parquet(f"{out}/rejects/ratings").collect()}
    assert rejects == {3: "3::10::2", 4: "4::x::3::3", 5: "5::11::3::", 7: "6::12::4::7::9"}
    user_rejects = sorted(r.line_number for r in spark.read.parquet(f"{out}/rejects/users").collect())
    assert user_rejects == [3, 4]
    movies_rows = spark.read.parquet(f"{out}/movies")
    assert sorted(tuple(r) for r in movies_rows.collect()) == [(10, "Twin (1990)", "Drama"), (12, '"Q": Café, Le (1984)', None)]


def _as_lines(df):
    return df.select(F.concat_ws("::", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value"))


def test_round_trip_of_sample_tables(spark, scratch_dir, tiny):
    paths = {}
    for name in ("raters", "films", "star_ratings"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        paths[name] = f"{scratch_dir}/{name}"
        _as_lines(table).write.text(paths[name])
    out = f"{scratch_dir}/out"
    got = ratings.ingest_ratings(spark, paths["raters"], paths["films"], paths["star_ratings"], out)
    original = spark.read.parquet(f"{tiny}/star_ratings.parquet")
    assert got.exceptAll(original).count() == 0 and original.exceptAll(got).count() == 0
    users = spark.read.parquet(f"{out}/users")
    raters = spark.read.parquet(f"{tiny}/raters.parquet")
    assert users.exceptAll(raters).count() == 0 and raters.exceptAll(users).count() == 0
    assert spark.read.parquet(f"{out}/rejects/ratings").count() == 0


def test_line_numbers_across_many_splits(spark, scratch_dir):
    lines = [f"{i}::{i % 7}::{i % 5 + 1}::{i}" if i % 1000 != 3 else "broken" for i in range(30000)]
    path = _write(scratch_dir, "ratings", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        ratings_fields = ratings.RATING_FIELDS
        from tidemark.sources.delimited import ingest_delimited
        ingest_delimited(spark, path, f"{scratch_dir}/t", f"{scratch_dir}/r", ratings_fields, ["user_id"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted(r.line_number for r in spark.read.parquet(f"{scratch_dir}/r").collect())
    assert got == [i + 1 for i in range(30000) if i % 1000 == 3]


def test_read_delimited_scan_and_fail_mode(spark, scratch_dir):
    import pytest
    from tidemark.sources.delimited import read_delimited

    path = _write(scratch_dir, "ratings", RATINGS)
    rows = read_delimited(spark, path, ratings.RATING_FIELDS, ["user_id", "movie_id", "rated_at"])
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 10, 5, 1), (1, 10, 5, 1), (2, 10, None, 2)]
    with pytest.raises(Exception, match="malformed line"):
        read_delimited(spark, path, ratings.RATING_FIELDS, ["user_id"], on_error="fail").collect()


# Made-up catalogue: two movies share a title, one title has quotes and an accent,
# user 8 is unknown and movie 99 is not catalogued.
C1_USERS = ["1::F::25::4::00501", "2::M::25::7::10001", "3::M::18::0::94110"]
C1_MOVIES = ["10::Twin (1990)::Drama", "11::Twin (1990)::Comedy", '12::"Q": Café, Le (1984)::Drama|War']
C1_RATINGS = ["1::10::5::1", "2::10::4::2", "3::10::2::3", "1::11::2::4", "3::12::5::5", "2::99::5::6", "8::10::3::7"]


def test_small_catalogue_end_to_end(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    rates = ratings.ingest_ratings(
        spark,
        _write(scratch_dir, "users", C1_USERS),
        _write(scratch_dir, "movies", C1_MOVIES),
        _write(scratch_dir, "ratings", C1_RATINGS),
        out,
    )
    users = spark.read.parquet(f"{out}/users")
    movies = spark.read.parquet(f"{out}/movies")
    audience = {(r.gender, r.age): r.views for r in ratings.audience_by_demographic(rates, users, 10).collect()}
    assert audience == {("F", 25): 1, ("M", 25): 1, ("M", 18): 1}
    popular = [tuple(r) for r in ratings.popular_in_cohort(rates, users, movies).collect()]
    assert popular == [("Twin (1990)", 2), ("Twin (1990)", 1)]
    best = [(round(r.avg_rating, 4), r.title) for r in ratings.top_rated_titles(rates, movies).collect()]
    assert best == [(5.0, '"Q": Café, Le (1984)'), (3.2, "Twin (1990)")]
