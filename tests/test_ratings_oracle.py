"""Each ratings query equals its reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tidemark.plans import ratings, ratings_sql
from tests.oracle import assert_same_rows, table_folder

CASES = [
    ("audience_by_demographic", ratings.audience_by_demographic_job, ratings_sql.AUDIENCE_BY_DEMOGRAPHIC_SQL),
    ("popular_in_cohort", ratings.popular_in_cohort_job, ratings_sql.POPULAR_IN_COHORT_SQL),
    ("top_rated_titles", ratings.top_rated_titles_job, ratings_sql.TOP_RATED_TITLES_SQL),
    ("movie_rating_stats", ratings.movie_rating_stats_job, ratings_sql.MOVIE_RATING_STATS_SQL),
    ("rating_histogram", ratings.rating_histogram_job, ratings_sql.RATING_HISTOGRAM_SQL),
    ("genre_rating_counts", ratings.genre_rating_counts_job, ratings_sql.GENRE_RATING_COUNTS_SQL),
    ("demographic_mean_rating", ratings.demographic_mean_rating_job, ratings_sql.DEMOGRAPHIC_MEAN_RATING_SQL),
    ("top_rated_per_genre", ratings.top_rated_per_genre_job, ratings_sql.TOP_RATED_PER_GENRE_SQL),
    ("ratings_per_month", ratings.ratings_per_month_job, ratings_sql.RATINGS_PER_MONTH_SQL),
    ("most_active_raters", ratings.most_active_raters_job, ratings_sql.MOST_ACTIVE_RATERS_SQL),
    ("orphan_ratings", ratings.orphan_ratings_job, ratings_sql.ORPHAN_RATINGS_SQL),
    ("latest_rating_per_pair", ratings.latest_rating_per_pair_job, ratings_sql.LATEST_RATING_PER_PAIR_SQL),
    ("films_without_ratings", ratings.films_without_ratings_job, ratings_sql.FILMS_WITHOUT_RATINGS_SQL),
    ("title_collisions", ratings.title_collisions_job, ratings_sql.TITLE_COLLISIONS_SQL),
    ("rater_profiles", ratings.rater_profiles_job, ratings_sql.RATER_PROFILES_SQL),
    ("occupation_rating_summary", ratings.occupation_rating_summary_job, ratings_sql.OCCUPATION_RATING_SUMMARY_SQL),
    ("rating_recency", ratings.rating_recency_job, ratings_sql.RATING_RECENCY_SQL),
    ("rating_subtotals", ratings.rating_subtotals_job, ratings_sql.RATING_SUBTOTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    folder = table_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql)
