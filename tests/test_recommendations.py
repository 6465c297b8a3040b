"""Similar films, fair scores and the recommender."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, table_folder
from tidemark.plans import recommendations as rec
from tidemark.plans.recommendations_sql import SIMILAR_FILMS_SQL
from tidemark.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_similar_films_match_reference_sql(spark, scale):
    folder = table_folder(scale)
    assert_same_rows(rec.similar_films_job(spark, folder), folder, SIMILAR_FILMS_SQL)


def test_splitting_busy_users_changes_nothing(spark):
    t = Tables(spark, table_folder("sf0.001"))
    whole, split = (sorted(map(tuple, rec.similar_films(t.star_ratings, t.films, films_per_part=n).collect())) for n in (10_000, 3))
    assert whole == split and whole


def test_pairs_of_many_users_are_added_up_before_they_leave_a_task():
    # 100 users give films 0 to 3 as many stars as their number plus one; parts hold two films.
    lists = pa.chunked_array([pa.array([[film * 8 + film + 1 for film in range(first, 4)]] * 50, pa.list_(pa.int64())) for first in (0, 0, 2, 2)])
    rows = [tuple(r.values()) for batch in rec._add_pairs(lists, 2) for r in batch.to_pylist()]
    assert sorted(rows) == [(a, b, 100 * (a + 1) * (b + 1), 100) for a in range(4) for b in range(a + 1, 4)]


def ratings_of(spark, stars):
    """Ratings table from a matrix of stars, with 0 for none."""
    rows = [(int(u), int(m), int(stars[u, m]), int(37 * u + 17 * m) % 101) for u, m in zip(*np.nonzero(stars))]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")


def films_of(spark, count):
    return spark.range(count).select(F.col("id").alias("movie_id"), F.concat(F.lit("film "), "id").alias("title"))


def test_fair_scores_solve_the_least_squares_problem(spark):
    generator = np.random.default_rng(1)
    stars = generator.integers(1, 6, (30, 12)) * (generator.random((30, 12)) < 0.4)
    stars[0] = 5
    found = {r.movie_id: r for r in rec.film_fair_scores(ratings_of(spark, stars), films_of(spark, 11)).collect()}
    users, films = np.nonzero(stars[:, :11])
    rating = stars[users, films]
    rows = np.zeros((len(rating) + 41, 41))
    rows[np.arange(len(rating)), users] = rows[np.arange(len(rating)), 30 + films] = 1
    rows[len(rating) :] = np.eye(41) * 5**0.5
    solved = np.linalg.lstsq(rows, np.concatenate([rating - rating.mean(), np.zeros(41)]), rcond=None)[0]
    assert set(found) == set(films)
    for film, row in found.items():
        assert row.score == pytest.approx(rating.mean() + solved[30 + film], rel=1e-3)
        assert (row.n_ratings, row.mean_rating) == ((films == film).sum(), pytest.approx(rating[films == film].mean()))


def errors(predicted, rated):
    """Root mean squared errors of the predictions, of the training mean, and of mean deviations."""
    rows = [r.asDict() for r in rated.collect()]
    train = [r for r in rows if not r["newest"]]
    mean = np.mean([r["rating"] for r in train])
    by = {key: {} for key in ("user_id", "movie_id")}
    for key, groups in by.items():
        for r in train:
            groups.setdefault(r[key], []).append(r["rating"] - mean)
    guess = {(r.user_id, r.movie_id): r.prediction for r in predicted}
    held = [r for r in rows if r["newest"]]
    assert len(guess) == len(predicted) == len(held)
    rmse = lambda f: np.sqrt(np.mean([(r["rating"] - f(r)) ** 2 for r in held]))
    return rmse(lambda r: guess[r["user_id"], r["movie_id"]]), rmse(lambda r: mean), rmse(lambda r: mean + sum(np.mean(by[k].get(r[k], [0])) for k in by))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommender_is_no_worse_than_plain_means(spark, scratch_dir, scale):
    t = Tables(spark, table_folder(scale))
    predicted = rec.film_recommender(t.star_ratings, t.films, f"{scratch_dir}/films").collect()
    own, mean, deviations = errors(predicted, rec.newest_of_each_user(rec.starred(t.star_ratings)))
    assert own <= 1.05 * min(mean, deviations)
    found = spark.read.parquet(f"{scratch_dir}/films")
    # A user who has seen nearly all films gets the rest of them.
    seen = t.star_ratings.join(t.films, "movie_id", "left").groupBy("user_id").agg(F.countDistinct(F.when(F.col("title").isNotNull(), F.col("movie_id"))).alias("seen"))
    left = {r.user_id: min(10, t.films.count() - r.seen) for r in seen.collect()}
    per_user = found.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("movie_id").alias("films")).collect()
    assert {r.user_id: r.n for r in per_user} == {r.user_id: r.films for r in per_user} == {u: n for u, n in left.items() if n}
    assert found.join(t.star_ratings, ["user_id", "movie_id"]).count() == 0
    assert found.join(t.films, "movie_id", "left_anti").count() == 0


def test_recommender_learns_taste(spark, scratch_dir):
    # Two kinds of users love opposite kinds of films, so means alone say nothing.
    generator = np.random.default_rng(2)
    users, films = np.arange(120) % 2, np.arange(40) % 2
    stars = np.where(users[:, None] == films, 5, 1) * (generator.random((120, 40)) < 0.5)
    ratings, catalogue = ratings_of(spark, stars), films_of(spark, 41)
    predicted = rec.film_recommender(ratings, catalogue, f"{scratch_dir}/films", k=5).collect()
    own, mean, _ = errors(predicted, rec.newest_of_each_user(rec.starred(ratings)))
    assert own < 0.3 * mean
    best = spark.read.parquet(f"{scratch_dir}/films").where("rank = 1").collect()
    assert np.mean([r.user_id % 2 == r.movie_id % 2 for r in best]) > 0.95


def test_blocks_of_films_give_the_same_list(spark):
    generator = np.random.default_rng(4)
    stars = generator.integers(1, 6, (20, 30)) * (generator.random((20, 30)) < 0.5)
    ratings, catalogue = ratings_of(spark, stars), films_of(spark, 50)
    model = rec.fit_recommender(rec.starred(ratings))
    model.weights = (1.0, 1.0)
    once, blocks = (sorted((r.user_id, r["rank"], r.movie_id) for r in model.recommend(ratings, catalogue, 3, n).collect()) for n in (1000, 7))
    expected = {}
    pairs = ratings.select("user_id").distinct().crossJoin(catalogue.select("movie_id")).join(ratings, ["user_id", "movie_id"], "left_anti")
    for r in model.predict(pairs).collect():
        expected.setdefault(r.user_id, []).append((-round(r.prediction, 4), r.movie_id))
    assert [(u, 1) for u in sorted(expected)] == [(u, k) for u, k, _ in once if k == 1]
    scores = {(u, m): s for u, rows in expected.items() for s, m in rows}
    for found in (once, blocks):
        assert all(abs(scores[u, m] - sorted(expected[u])[k - 1][0]) < 2e-4 for u, k, m in found)


def test_no_ratings(spark, scratch_dir):
    t = Tables(spark, table_folder("sf0.001"))
    none = t.star_ratings.where("user_id is null")
    assert rec.similar_films(none, t.films).count() == rec.film_fair_scores(none, t.films).count() == 0
    assert rec.film_recommender(none, t.films, f"{scratch_dir}/films").count() == 0
