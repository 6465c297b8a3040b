"""Reference SQL for the film queries that SQL can state."""

SIMILAR_FILMS_SQL = """
WITH newest AS (
  SELECT user_id, movie_id, rating FROM star_ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1
), rated AS (
  SELECT * FROM newest WHERE rating BETWEEN 1 AND 5 AND movie_id IN (SELECT movie_id FROM films)
), squares AS (
  SELECT movie_id, sum(rating * rating) AS square FROM rated GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS product, count(*) AS common_users
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
), scored AS (
  SELECT p.movie_id, similar_id, round(product / sqrt(x.square::DOUBLE * y.square), 6) AS similarity, common_users
  FROM pairs p JOIN squares x ON x.movie_id = p.movie_id JOIN squares y ON y.movie_id = similar_id
)
SELECT s.movie_id, row_number() OVER (PARTITION BY s.movie_id ORDER BY similarity DESC, similar_id) AS rank,
       similar_id, f.title AS similar_title, similarity, common_users
FROM scored s JOIN films f ON f.movie_id = similar_id
QUALIFY rank <= 10
"""
