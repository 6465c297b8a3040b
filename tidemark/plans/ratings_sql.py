"""Reference SQL (DuckDB dialect) stating what each ratings query returns.

Each constant is run over views named after the input tables (``films``,
``raters``, ``star_ratings``) and must give the same rows as the DataFrame
query of the same name with its default parameters.  The tests compare the two.
"""

AUDIENCE_BY_DEMOGRAPHIC_SQL = """
SELECT r.gender, r.age, count(*)::BIGINT AS views
FROM star_ratings s JOIN raters r ON s.user_id = r.user_id
WHERE s.movie_id = 2144
GROUP BY r.gender, r.age
"""

POPULAR_IN_COHORT_SQL = """
WITH counts AS (
  SELECT s.movie_id, count(*)::BIGINT AS views
  FROM star_ratings s
  WHERE s.user_id IN (SELECT user_id FROM raters WHERE age BETWEEN 20 AND 30)
  GROUP BY s.movie_id)
SELECT f.title, c.views
FROM counts c JOIN films f ON c.movie_id = f.movie_id
ORDER BY c.views DESC, f.title ASC, f.movie_id ASC
LIMIT 10
"""

TOP_RATED_TITLES_SQL = """
WITH per_title AS (
  SELECT f.title, sum(s.rating) AS stars, count(s.rating) AS n
  FROM star_ratings s JOIN films f ON s.movie_id = f.movie_id
  GROUP BY f.title
  HAVING count(s.rating) > 0)
SELECT CAST(stars / n AS FLOAT) AS avg_rating, title
FROM per_title
ORDER BY avg_rating DESC, title ASC
LIMIT 3
"""

MOVIE_RATING_STATS_SQL = """
SELECT f.movie_id, f.title, count(*)::BIGINT AS n_ratings, avg(s.rating)::DOUBLE AS mean_rating,
       min(s.rating) AS min_rating, max(s.rating) AS max_rating
FROM star_ratings s JOIN films f ON s.movie_id = f.movie_id
WHERE s.rating IS NOT NULL
GROUP BY f.movie_id, f.title
"""

RATING_HISTOGRAM_SQL = """
SELECT s.movie_id, s.rating, count(*)::BIGINT AS n
FROM star_ratings s
WHERE s.rating IS NOT NULL AND s.movie_id IN (SELECT movie_id FROM films)
GROUP BY s.movie_id, s.rating
"""

GENRE_RATING_COUNTS_SQL = """
WITH genres AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM films)
  WHERE g <> '')
SELECT g.genre, count(*)::BIGINT AS n_ratings, count(DISTINCT s.movie_id)::BIGINT AS n_movies,
       avg(s.rating)::DOUBLE AS mean_rating
FROM star_ratings s JOIN genres g ON s.movie_id = g.movie_id
WHERE s.rating IS NOT NULL
GROUP BY g.genre
"""

DEMOGRAPHIC_MEAN_RATING_SQL = """
SELECT r.gender, r.age, count(*)::BIGINT AS n_ratings, count(DISTINCT s.user_id)::BIGINT AS n_users,
       avg(s.rating)::DOUBLE AS mean_rating
FROM star_ratings s JOIN raters r ON s.user_id = r.user_id
WHERE s.rating IS NOT NULL
GROUP BY r.gender, r.age
"""

TOP_RATED_PER_GENRE_SQL = """
WITH genres AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM films)
  WHERE g <> ''),
per_movie AS (
  SELECT s.movie_id, avg(s.rating)::DOUBLE AS avg_rating, count(*)::BIGINT AS n_ratings
  FROM star_ratings s JOIN films f ON s.movie_id = f.movie_id
  WHERE s.rating IS NOT NULL
  GROUP BY s.movie_id),
ranked AS (
  SELECT g.genre, p.movie_id, p.avg_rating, p.n_ratings,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY p.avg_rating DESC, p.n_ratings DESC, p.movie_id ASC) AS rank
  FROM per_movie p JOIN genres g ON p.movie_id = g.movie_id)
SELECT r.genre, r.rank::INTEGER AS rank, r.movie_id, f.title, r.avg_rating, r.n_ratings
FROM ranked r JOIN films f ON r.movie_id = f.movie_id
WHERE r.rank <= 3
"""

RATINGS_PER_MONTH_SQL = """
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month,
       count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       avg(rating)::DOUBLE AS mean_rating
FROM star_ratings
GROUP BY month
"""

MOST_ACTIVE_RATERS_SQL = """
SELECT user_id, count(*)::BIGINT AS n_ratings, count(DISTINCT movie_id)::BIGINT AS n_movies
FROM star_ratings
GROUP BY user_id
ORDER BY n_ratings DESC, user_id ASC
LIMIT 10
"""

ORPHAN_RATINGS_SQL = """
SELECT s.user_id, s.movie_id, s.rating, s.rated_at,
       s.user_id NOT IN (SELECT user_id FROM raters) AS missing_user,
       s.movie_id NOT IN (SELECT movie_id FROM films) AS missing_movie
FROM star_ratings s
WHERE s.user_id NOT IN (SELECT user_id FROM raters)
   OR s.movie_id NOT IN (SELECT movie_id FROM films)
"""

LATEST_RATING_PER_PAIR_SQL = """
WITH ordered AS (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC, rating DESC NULLS LAST) AS pos,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_lines
  FROM star_ratings)
SELECT user_id, movie_id, rating, rated_at, n_lines::BIGINT AS n_lines
FROM ordered
WHERE pos = 1
"""

FILMS_WITHOUT_RATINGS_SQL = """
SELECT movie_id, title, genres
FROM films
WHERE movie_id NOT IN (SELECT movie_id FROM star_ratings)
"""

TITLE_COLLISIONS_SQL = """
WITH shared AS (
  SELECT title, count(*)::BIGINT AS n_ids FROM films GROUP BY title HAVING count(*) >= 2)
SELECT sh.title, sh.n_ids,
       (SELECT count(*) FROM star_ratings s JOIN films f ON s.movie_id = f.movie_id
        WHERE f.title = sh.title)::BIGINT AS n_ratings
FROM shared sh
"""

RATER_PROFILES_SQL = """
SELECT r.user_id, r.gender, r.age, r.occupation,
       count(s.user_id)::BIGINT AS n_ratings, count(DISTINCT s.movie_id)::BIGINT AS n_movies,
       avg(s.rating)::DOUBLE AS mean_rating, min(s.rated_at) AS first_rated_at,
       max(s.rated_at) AS last_rated_at
FROM raters r LEFT JOIN star_ratings s ON s.user_id = r.user_id
GROUP BY r.user_id, r.gender, r.age, r.occupation
"""

OCCUPATION_RATING_SUMMARY_SQL = """
WITH per_user AS (
  SELECT user_id, count(*) AS n, sum(rating) AS stars FROM star_ratings
  WHERE rating IS NOT NULL GROUP BY user_id)
SELECT r.occupation, count(*)::BIGINT AS raters, count(p.n)::BIGINT AS active_raters,
       coalesce(sum(p.n), 0)::BIGINT AS n_ratings, (sum(p.stars) / sum(p.n))::DOUBLE AS mean_rating
FROM raters r LEFT JOIN per_user p ON r.user_id = p.user_id
GROUP BY r.occupation
"""

RATING_RECENCY_SQL = """
WITH newest AS (SELECT max(rated_at) AS t FROM star_ratings),
per_movie AS (
  SELECT s.movie_id,
         count(*) FILTER (WHERE s.rated_at > n.t - 30 * 86400)::BIGINT AS recent_ratings,
         count(*) FILTER (WHERE s.rated_at <= n.t - 30 * 86400)::BIGINT AS earlier_ratings
  FROM star_ratings s, newest n GROUP BY s.movie_id)
SELECT p.movie_id, f.title, p.recent_ratings, p.earlier_ratings,
       p.recent_ratings::DOUBLE / (p.recent_ratings + p.earlier_ratings) AS recent_share
FROM per_movie p JOIN films f ON p.movie_id = f.movie_id
"""

RATING_SUBTOTALS_SQL = """
WITH joined AS (
  SELECT user_id, movie_id, rating, gender, age, list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> '')) AS genres
  FROM star_ratings JOIN raters USING (user_id) JOIN films USING (movie_id) WHERE rating IS NOT NULL
), labelled AS (
  SELECT user_id, movie_id, rating, gender, age, NULL AS genre, true AS all_genres FROM joined
  UNION ALL SELECT user_id, movie_id, rating, gender, age, unnest(genres), false FROM joined
)
SELECT gender, age, genre, grouping(gender) = 1 AS all_genders, grouping(age) = 1 AS all_ages, all_genres,
       count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT movie_id)::BIGINT AS n_movies,
       avg(rating) AS mean_rating
FROM labelled
GROUP BY GROUPING SETS ((gender, age, genre, all_genres), (gender, genre, all_genres), (age, genre, all_genres), (genre, all_genres))
"""
