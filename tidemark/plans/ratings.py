"""Movie-ratings analytics: audiences, popularity, rating statistics and data quality.

Inputs are three tables:

* ``films``        (movie_id, title, genres)  -- the catalogue, ids unique;
* ``raters``       (user_id, gender, age, occupation, zip_code) -- ids unique,
  ``age`` is a bucket *code* (1, 18, 25, 35, 45, 50, 56);
* ``star_ratings`` (user_id, movie_id, rating, rated_at) -- the large fact table;
  lines may repeat, a pair may be re-rated, ids may be unknown, ``rating`` may be null.

Plan shape.  The fact table is aggregated to one row per join key *before* it
meets a dimension: partial (map-side) aggregation collapses hot keys such as a
blockbuster movie before the shuffle, and the join then handles one row per
key.  Dimension joins are plain joins; Spark broadcasts the dimension only when
its size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles, with adaptive execution splitting any skewed partition.

Every ``*_job(spark, folder)`` reads the named parquet tables from ``folder``
and runs the query with its default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparts import seconds_to_month
from tidemark.operators.ranking import top_k, top_k_per_group
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources.delimited import ingest_delimited
from tidemark.sources.tables import Tables

# File layouts of the '::'-delimited rating files, fields in file order.
USER_FIELDS = [("user_id", "bigint"), ("gender", "string"), ("age", "int"), ("occupation", "int"), ("zip_code", "string")]
MOVIE_FIELDS = [("movie_id", "bigint"), ("title", "string"), ("genres", "string")]
RATING_FIELDS = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "int"), ("rated_at", "bigint")]


def _rated(ratings: DataFrame) -> DataFrame:
    """Rating lines that carry a star value."""
    return ratings.where(F.col("rating").isNotNull())


def genres_of(films: DataFrame) -> DataFrame:
    """(movie_id, genre): one row per distinct non-empty '|'-separated genre of a film."""
    pieces = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != F.lit("")))
    return films.select("movie_id", F.explode(pieces).alias("genre"))


def per_movie_stars(ratings: DataFrame) -> DataFrame:
    """(movie_id, n, stars): count and sum of non-null ratings per movie id."""
    return _rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )


# --------------------------------------------------------------------------- audiences


def audience_by_demographic(ratings: DataFrame, raters: DataFrame, movie_id: int = 2144) -> DataFrame:
    """Rating rows of one movie (chosen by id) per rater gender and age code.

    Every line counts, star values are ignored, and users missing from
    ``raters`` drop out.  Lines are first counted per user, so the join sees one
    row per user however popular the movie is.
    """
    per_user = ratings.where(F.col("movie_id") == F.lit(movie_id)).groupBy("user_id").count()
    joined = per_user.join(raters.select("user_id", "gender", "age"), "user_id")
    return joined.groupBy("gender", "age").agg(F.sum("count").cast("bigint").alias("views"))


def popular_in_cohort(
    ratings: DataFrame,
    raters: DataFrame,
    films: DataFrame,
    min_age: int = 20,
    max_age: int = 30,
    k: int = 10,
) -> DataFrame:
    """The ``k`` movies most often rated by raters whose age code lies in
    ``[min_age, max_age]`` (compared as numbers, so 20..30 selects only code 25).

    The cohort is applied as a semi join; counts are per movie id and are joined
    to the catalogue before ranking, so unknown ids take no slot.  Ties are broken
    by title, then movie id.
    """
    cohort = raters.where(F.col("age").between(min_age, max_age)).select("user_id")
    views = ratings.join(cohort, "user_id", "left_semi").groupBy("movie_id").agg(
        F.count("*").alias("views")
    )
    titled = views.join(films.select("movie_id", "title"), "movie_id")
    best = top_k(titled, [F.desc("views"), F.asc("title"), F.asc("movie_id")], k)
    return best.select("title", "views")


def top_rated_titles(ratings: DataFrame, films: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` titles with the highest mean star rating (32-bit float).

    Movie ids sharing a title pool their ratings; there is no minimum vote count.
    Sums and counts are taken per movie id first, joined to the catalogue, then
    folded per title.
    """
    per_title = (
        per_movie_stars(ratings)
        .join(films.select("movie_id", "title"), "movie_id")
        .groupBy("title")
        .agg(F.sum("stars").alias("stars"), F.sum("n").alias("n"))
    )
    avg = (F.col("stars") / F.col("n")).cast("float")
    scored = per_title.select(avg.alias("avg_rating"), "title")
    return top_k(scored, [F.desc("avg_rating"), F.asc("title")], k)


def movie_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Count, mean, min and max of the non-null stars of every catalogued movie id."""
    stats = _rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return stats.join(films.select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", "n_ratings", "mean_rating", "min_rating", "max_rating"
    )


def rating_histogram(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Rows per (catalogued movie id, star value); absent pairs have no row."""
    counts = _rated(ratings).groupBy("movie_id", "rating").agg(F.count("*").alias("n"))
    return counts.join(films.select("movie_id"), "movie_id", "left_semi")


def genre_rating_counts(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings, distinct movies and mean stars per genre; a rating counts once per
    distinct genre of its movie."""
    per_genre = per_movie_stars(ratings).join(genres_of(films), "movie_id")
    return per_genre.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_movies"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
    )


def demographic_mean_rating(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Ratings, distinct users and mean stars per (gender, age code) over all movies."""
    per_user = _rated(ratings).groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    joined = per_user.join(raters.select("user_id", "gender", "age"), "user_id")
    return joined.groupBy("gender", "age").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_users"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
    )


def occupation_rating_summary(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Per occupation code: raters, raters with at least one rating, rating lines
    (non-null stars) and mean stars.  Ratings are summed per user before the join."""
    per_user = _rated(ratings).groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    joined = raters.select("user_id", "occupation").join(per_user, "user_id", "left")
    return joined.groupBy("occupation").agg(
        F.count("*").alias("raters"),
        F.count("n").alias("active_raters"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
    )


def rating_recency(ratings: DataFrame, films: DataFrame, days: int = 30) -> DataFrame:
    """Per catalogued movie: rating lines in the last ``days`` days before the newest
    rating in the data, lines before that, and the recent share, to spot rising titles.

    The newest rating time is a scalar subquery, computed once and used as a value.
    """
    newest = ratings.select(F.max("rated_at")).scalar()
    recent = F.col("rated_at") > newest - F.lit(days * 86_400)
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.when(recent, 1)).alias("recent_ratings"),
        F.count(F.when(~recent, 1)).alias("earlier_ratings"),
    )
    titled = per_movie.join(films.select("movie_id", "title"), "movie_id")
    share = F.col("recent_ratings").cast("double") / (F.col("recent_ratings") + F.col("earlier_ratings"))
    return titled.select("movie_id", "title", "recent_ratings", "earlier_ratings", share.alias("recent_share"))


def top_rated_per_genre(ratings: DataFrame, films: DataFrame, k: int = 3) -> DataFrame:
    """Per genre, the ``k`` movie ids with the highest mean stars, ranked by mean
    descending, then number of ratings descending, then id."""
    per_movie = per_movie_stars(ratings).select(
        "movie_id", (F.col("stars") / F.col("n")).alias("avg_rating"), F.col("n").alias("n_ratings")
    )
    candidates = per_movie.join(genres_of(films), "movie_id")
    ranked = top_k_per_group(
        candidates,
        ["genre"],
        [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")],
        k,
    )
    return ranked.join(films.select("movie_id", "title"), "movie_id").select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating", "n_ratings"
    )


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Rows, distinct raters and mean stars per UTC calendar month of ``rated_at``."""
    return (
        ratings.withColumn("month", seconds_to_month(F.col("rated_at")))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_ratings"),
            F.countDistinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def most_active_raters(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` user ids with the most rating lines, with their distinct movies."""
    per_user = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.countDistinct("movie_id").alias("n_movies")
    )
    return top_k(per_user, [F.desc("n_ratings"), F.asc("user_id")], k)


# ----------------------------------------------------------------- data quality


def orphan_ratings(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Rating lines whose user or movie does not exist, flagged by which side is missing."""
    users = raters.select("user_id", F.lit(True).alias("_user_known"))
    movies = films.select("movie_id", F.lit(True).alias("_movie_known"))
    flagged = (
        ratings.join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .select(
            "user_id",
            "movie_id",
            "rating",
            "rated_at",
            F.col("_user_known").isNull().alias("missing_user"),
            F.col("_movie_known").isNull().alias("missing_movie"),
        )
    )
    return flagged.where(F.col("missing_user") | F.col("missing_movie"))


def rating_subtotals(ratings: DataFrame, raters: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings by rater gender, age code and genre, with every subtotal up to the grand total.

    One pass over the ratings sums them per film and per user, within each
    gender and age.  Distinct users and films are then counted from those rows,
    which are far fewer, at all levels at once.
    """
    checkpoint_root(ratings.sparkSession)
    genres = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != F.lit("")))
    joined = _rated(ratings).join(raters.select("user_id", "gender", "age"), "user_id").join(films.select("movie_id", genres.alias("genres")), "movie_id")
    sides = F.array(F.struct(F.lit(True).alias("is_film"), F.col("movie_id").alias("id")), F.struct(F.lit(False).alias("is_film"), F.col("user_id").alias("id")))
    summed = (
        joined.select("gender", "age", "genres", "rating", F.inline(sides))
        .groupBy("is_film", "id", "gender", "age", "genres")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
        .checkpoint()
    )
    # Besides its own genres, each row belongs to all genres together.
    own = F.transform(F.coalesce("genres", F.array().cast("array<string>")), lambda g: F.struct(g.alias("genre"), F.lit(False).alias("all_genres")))
    pooled = F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(True).alias("all_genres")))
    film = lambda value: F.when(F.col("is_film"), value)
    levels = [[*split, "genre", "all_genres"] for split in (["gender", "age"], ["gender"], ["age"], [])]
    return (
        summed.select("is_film", "id", "gender", "age", "n", "stars", F.inline(F.concat(own, pooled)))
        .groupingSets(levels, "gender", "age", "genre", "all_genres")
        .agg(
            F.grouping("gender").cast("boolean").alias("all_genders"),
            F.grouping("age").cast("boolean").alias("all_ages"),
            F.sum(film(F.col("n"))).alias("n_ratings"),
            F.countDistinct(F.when(~F.col("is_film"), F.col("id"))).alias("n_users"),
            F.countDistinct(film(F.col("id"))).alias("n_movies"),
            (F.sum(film(F.col("stars"))) / F.sum(film(F.col("n")))).alias("mean_rating"),
        )
        .where("n_ratings > 0")
        .select("gender", "age", "genre", "all_genders", "all_ages", "all_genres", "n_ratings", "n_users", "n_movies", "mean_rating")
    )


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The newest line of every (user, movie) pair and how many lines it replaces.

    The winner has the largest ``rated_at``; on equal times the higher star wins
    and a null star ranks below any number (struct ordering puts nulls first).
    """
    newest = F.max(F.struct("rated_at", "rating"))
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        newest.alias("_newest"), F.count("*").alias("n_lines")
    )
    return per_pair.select(
        "user_id",
        "movie_id",
        F.col("_newest.rating").alias("rating"),
        F.col("_newest.rated_at").alias("rated_at"),
        "n_lines",
    )


def write_latest_ratings(ratings: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the deduplicated ratings table, clustered by user for later per-user reads."""
    deduped = latest_rating_per_pair(ratings)
    if partitions:
        deduped = deduped.repartition(partitions, "user_id")
    deduped.write.mode("errorifexists").parquet(path)


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rating lines and an estimated distinct-rater count per movie id.

    Distinct raters come from mergeable HLL sketches (relative standard error
    about 1.04 / sqrt(2^lg_config_k), 0.8% at the default), which start in an
    exact list mode for small audiences and keep per-group memory small.
    """
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_raters"),
    )


def films_without_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows that no rating line refers to.  The ids that are referenced
    are reduced to one row each (map-side) before the anti join."""
    referenced = ratings.groupBy("movie_id").agg(F.lit(1).alias("_seen")).select("movie_id")
    return films.select("movie_id", "title", "genres").join(referenced, "movie_id", "left_anti")


def title_collisions(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles held by two or more ids, with the ids' pooled rating lines (0 when none)."""
    shared = films.groupBy("title").agg(F.count("*").alias("n_ids")).where(F.col("n_ids") >= 2)
    shared_ids = films.select("movie_id", "title").join(shared.select("title"), "title", "left_semi")
    lines = ratings.groupBy("movie_id").agg(F.count("*").alias("lines"))
    pooled = lines.join(shared_ids, "movie_id").groupBy("title").agg(F.sum("lines").alias("n_ratings"))
    return shared.join(pooled, "title", "left").select(
        "title", "n_ids", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings")
    )


def rater_profiles(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Per rater: rating lines, distinct movies, mean stars, first and last rating time."""
    per_user = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    profiles = raters.select("user_id", "gender", "age", "occupation").join(per_user, "user_id", "left")
    return profiles.select(
        "user_id",
        "gender",
        "age",
        "occupation",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.coalesce("n_movies", F.lit(0)).alias("n_movies"),
        "mean_rating",
        "first_rated_at",
        "last_rated_at",
    )


# ------------------------------------------------------------------------ ingest


def ingest_ratings(
    spark: SparkSession, users_path: str, movies_path: str, ratings_path: str, out_folder: str
) -> DataFrame:
    """Load the users, movies and ratings files into typed tables and return ratings.

    Typed tables land in ``<out_folder>/<name>``; malformed lines
    (wrong field count, or a missing or non-whole-number id or time) land in
    ``<out_folder>/rejects/<name>`` with their file and line number.
    """
    inputs = [
        ("users", users_path, USER_FIELDS, ["user_id"]),
        ("movies", movies_path, MOVIE_FIELDS, ["movie_id"]),
        ("ratings", ratings_path, RATING_FIELDS, ["user_id", "movie_id", "rated_at"]),
    ]
    loaded = {}
    for name, path, fields, required in inputs:
        loaded[name] = ingest_delimited(
            spark, path, f"{out_folder}/{name}", f"{out_folder}/rejects/{name}", fields, required
        )
    return loaded["ratings"]


# ----------------------------------------------------------------- table-level jobs


def audience_by_demographic_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audience_by_demographic(t.star_ratings, t.raters)


def popular_in_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return popular_in_cohort(t.star_ratings, t.raters, t.films)


def top_rated_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_rated_titles(t.star_ratings, t.films)


def movie_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return movie_rating_stats(t.star_ratings, t.films)


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rating_histogram(t.star_ratings, t.films)


def genre_rating_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return genre_rating_counts(t.star_ratings, t.films)


def demographic_mean_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demographic_mean_rating(t.star_ratings, t.raters)


def top_rated_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_rated_per_genre(t.star_ratings, t.films)


def occupation_rating_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return occupation_rating_summary(t.star_ratings, t.raters)


def rating_recency_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rating_recency(t.star_ratings, t.films)


def ratings_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_per_month(Tables(spark, folder).star_ratings)


def most_active_raters_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_active_raters(Tables(spark, folder).star_ratings)


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_ratings(t.star_ratings, t.raters, t.films)


def latest_rating_per_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated table, after writing it."""
    path = scratch_path(spark, "latest-ratings")
    write_latest_ratings(Tables(spark, folder).star_ratings, path)
    return spark.read.parquet(path)


def approx_distinct_raters_per_movie_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters_per_movie(Tables(spark, folder).star_ratings)


def films_without_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return films_without_ratings(t.films, t.star_ratings)


def title_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return title_collisions(t.films, t.star_ratings)


def rater_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rater_profiles(t.star_ratings, t.raters)


def rating_subtotals_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rating_subtotals(t.star_ratings, t.raters, t.films)
