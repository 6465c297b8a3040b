"""What to watch next: films alike, scores freed of lenient raters, and ten films for every user.

All start from the newest rating of each (user, film) pair with 1 to 5 stars.

A rating is modelled as ``mean + leniency of the user + quality of the film``.
The recommender adds a product of latent factors for what is left, fitted by
alternating least squares.  How far each part is trusted is measured on ratings
that neither part was fitted to, so on data without taste it adds no noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.ranking import top_k_per_group
from tidemark.operators.running import with_running_total
from tidemark.plans.ratings import latest_rating_per_pair
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources.tables import Tables

#: Neighbouring films whose pairs with later films are added up in one task.
FILMS_PER_PART = 1024
#: Ratings of all users above which the pairs of such films are shared by several tasks.
RATINGS_PER_TASK = 1 << 26
#: Ratings that a task pairs at once, 64 MB.
RATINGS_AT_ONCE = 1 << 23
#: Films whose factors are sent to the tasks at once, about 8 MB.
FILMS_AT_ONCE = 1 << 16
#: Users whose scores of such a block are held at once.
USERS_AT_ONCE = 128


def starred(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, rated_at): the newest rating of each pair, if it has 1 to 5 stars."""
    return latest_rating_per_pair(ratings).where(F.col("rating").between(1, 5)).drop("n_lines")


# --------------------------------------------------------------------- similar films


def _add_pairs(lists: pa.ChunkedArray, films_per_part: int) -> Iterator[pa.RecordBatch]:
    """Sums over all ``lists`` (each film * 8 + stars, rising) for the pairs of a film in the part of its list's first one and a later film."""
    lengths = np.asarray(pc.list_value_length(lists)).astype(np.int64)
    rated = np.concatenate([chunk.flatten().to_numpy() for chunk in lists.chunks])
    film, stars = rated >> 3, rated & 7
    ends = np.cumsum(lengths)
    part = film // films_per_part
    own = np.flatnonzero(part == np.repeat(part[ends - lengths], lengths))
    own = own[np.argsort(film[own], kind="stable")]
    end = np.repeat(ends, lengths)[own]
    known, place = np.unique(film, return_inverse=True)
    names, found, size = ["a", "b", "product", "common_users"], [], 0
    bounds = [0, *(np.flatnonzero(np.diff(film[own])) + 1).tolist(), len(own)]
    for low, high in zip(bounds, bounds[1:]):
        one, n = own[low:high], end[low:high] - own[low:high] - 1
        later = np.arange(n.sum()) + np.repeat(end[low:high] - np.cumsum(n), n)
        common = np.bincount(place[later])
        product = np.bincount(place[later], np.repeat(stars[one], n) * stars[later])
        b = np.flatnonzero(common)
        found.append((np.full(len(b), film[one[0]]), known[b], product[b].astype(np.int64), common[b]))
        size += len(b)
        if size > 1 << 16 or high == len(own):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=names)
            found, size = [], 0


def _common_ratings(rated: DataFrame, numbers: DataFrame, films_per_part: int) -> DataFrame:
    """(a, b, product, common_users) for the numbers of all films a < b that a user rated both."""
    part = lambda entry: F.floor(entry / (8 * films_per_part))
    entry = F.col("film").cast("long") * 8 + F.col("rating")
    lists = rated.where("user_id is not null").join(numbers, "movie_id").groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("list"))
    # A part needs a list from its own first film on.
    opens = lambda i: ~part(F.get("list", i - 1)).eqNullSafe(part(F.get("list", i - 2)))
    starts = F.filter(F.sequence(F.lit(1), F.size("list")), opens)
    shares = 1 + rated.count() // RATINGS_PER_TASK
    dealt = (
        lists.select("list", F.pmod(F.xxhash64("user_id"), F.lit(shares)).alias("share"), F.explode(starts).alias("start"))
        .select(part(F.get("list", F.col("start") - 1)).alias("part"), "share", F.slice("list", F.col("start"), F.size("list")).alias("list"))
        .repartition("part", "share")
        .select("list")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0))
            size += len(batch.column(0).flatten())
            if size >= RATINGS_AT_ONCE:
                yield from _add_pairs(pa.chunked_array(held), films_per_part)
                held, size = [], 0
        if size:
            yield from _add_pairs(pa.chunked_array(held), films_per_part)

    sums = dealt.mapInArrow(run, "a long, b long, product long, common_users long")
    return sums.groupBy("a", "b").agg(F.sum("product").alias("product"), F.sum("common_users").alias("common_users"))


def similar_films(ratings: DataFrame, films: DataFrame, k: int = 10, films_per_part: int = FILMS_PER_PART) -> DataFrame:
    """Per film, the ``k`` films whose stars by the same users are most alike (cosine of the rating vectors).

    The pairs of a user grow with the square of the user's films, so they are
    never stored.  Users' lists go to the parts of the catalogue that they rate,
    and each part adds up the pairs of its films.
    """
    checkpoint_root(ratings.sparkSession)
    rated = starred(ratings).join(films.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id", "rating").checkpoint()
    squares = _numbered(rated.groupBy("movie_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("square")), "film")
    products = _common_ratings(rated, squares.select("movie_id", "film"), films_per_part)
    side = lambda name: squares.select(F.col("film").cast("long").alias(name), F.col("movie_id").alias(f"movie_{name}"), F.col("square").alias(f"square_{name}"))
    sized = products.join(side("a"), "a").join(side("b"), "b")
    likeness = F.round(F.col("product") / F.sqrt(F.col("square_a").cast("double") * F.col("square_b")), 6)
    ways = [F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_id")) for x, y in (("movie_a", "movie_b"), ("movie_b", "movie_a"))]
    both = sized.select(F.inline(F.array(*ways)), likeness.alias("similarity"), "common_users")
    best = top_k_per_group(both, ["movie_id"], [F.desc("similarity"), F.asc("similar_id")], k)
    titles = films.select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return best.join(titles, "similar_id").select("movie_id", "rank", "similar_id", "similar_title", "similarity", "common_users")


# ------------------------------------------------------------------ leniency and quality


def leniency_and_quality(rated: DataFrame, mean: float, penalty: float = 5.0, tolerance: float = 1e-4, max_steps: int = 100) -> tuple[DataFrame, DataFrame]:
    """(user_id, leniency) and (movie_id, quality) that fit ``rated`` (user_id, movie_id, rating) best.

    They minimise the squared errors of ``mean + leniency + quality`` plus
    ``penalty`` times all their squares.  Users and films are solved in turn
    until no film moves by more than ``tolerance``.
    """
    checkpoint_root(rated.sparkSession)

    def solved(known: DataFrame, by: str, for_key: str, name: str) -> DataFrame:
        rest = F.col("rating") - mean - F.col(known.columns[1])
        return rated.join(known, by).groupBy(for_key).agg((F.sum(rest) / (F.count("*") + penalty)).alias(name)).checkpoint()

    quality = rated.select("movie_id").distinct().withColumn("quality", F.lit(0.0))
    for _ in range(max_steps):
        leniency = solved(quality, "movie_id", "user_id", "leniency")
        before, quality = quality, solved(leniency, "user_id", "movie_id", "quality")
        moved = quality.join(before.toDF("movie_id", "before"), "movie_id").agg(F.max(F.abs(F.col("quality") - F.col("before")))).first()[0]
        if (moved or 0.0) <= tolerance:
            break
    return leniency, quality


def film_fair_scores(ratings: DataFrame, films: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Per rated film, its mean stars after taking out how lenient its raters are; few ratings move it little."""
    checkpoint_root(ratings.sparkSession)
    rated = starred(ratings).join(films.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id", "rating").checkpoint()
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    _, quality = leniency_and_quality(rated, mean, penalty)
    means = rated.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    scored = means.join(quality, "movie_id").join(films.select("movie_id", "title"), "movie_id")
    return scored.select("movie_id", "title", (F.col("quality") + mean).alias("score"), "n_ratings", "mean_rating")


# ------------------------------------------------------------------------ recommender


class Recommender:
    """Expected stars: ``mean + w0 * (leniency + quality) + w1 * (product of factors)``.

    ``users`` is (user_id, leniency, factors) and ``films`` (movie_id, quality,
    factors).  Both are tables, so the model may be larger than one machine.
    """

    def __init__(self, mean: float, weights: tuple[float, float], users: DataFrame, films: DataFrame):
        self.mean, self.weights, self.users, self.films = mean, weights, users, films

    def _parts(self, pairs: DataFrame) -> tuple[DataFrame, Column, Column]:
        """``pairs`` joined to the model, and both parts of the prediction; what was never rated counts as average."""
        known = pairs.join(self.users.withColumnRenamed("factors", "__u"), "user_id", "left").join(self.films.withColumnRenamed("factors", "__f"), "movie_id", "left")
        product = F.aggregate(F.zip_with("__u", "__f", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
        return known, F.coalesce("leniency", F.lit(0.0)) + F.coalesce("quality", F.lit(0.0)), F.coalesce(product, F.lit(0.0))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (user_id, movie_id, ...) with their ``prediction``."""
        known, base, taste = self._parts(pairs)
        return known.select(*pairs.columns, (self.mean + self.weights[0] * base + self.weights[1] * taste).alias("prediction"))

    def recommend(self, seen: DataFrame, films: DataFrame, k: int = 10, films_at_once: int = FILMS_AT_ONCE) -> DataFrame:
        """(user_id, rank, movie_id, prediction): for every user of ``seen`` (user_id, movie_id), the best ``k`` of ``films`` not seen.

        Films are scored in blocks of bounded size, each against all users by
        matrix products; a user's best of all blocks are then compared.
        """
        w_base, w_taste = self.weights
        lists = seen.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
        users = lists.join(self.users, "user_id", "left").checkpoint()
        blocks = -(-films.count() // films_at_once) or 1
        block = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).alias("block")
        catalogue = films.select("movie_id", block).join(self.films, "movie_id", "left").checkpoint()
        found = [_best_of_block(users, catalogue.where(F.col("block") == i).drop("block"), k, self.mean, w_base, w_taste) for i in range(blocks)]
        together = found[0]
        for more in found[1:]:
            together = together.unionAll(more)
        return top_k_per_group(together, ["user_id"], [F.desc("prediction"), F.asc("movie_id")], k).select("user_id", "rank", "movie_id", "prediction")


def _factor_rows(factors: pa.Array, width: int) -> np.ndarray:
    """Factors as a matrix; rows without any are zero."""
    rows = np.zeros((len(factors), width), np.float32)
    rows[np.asarray(factors.is_valid())] = factors.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return rows


def _best_of_block(users: DataFrame, films: DataFrame, k: int, mean: float, w_base: float, w_taste: float) -> DataFrame:
    table = films.toArrow().sort_by("movie_id").combine_chunks()
    ids, quality = table["movie_id"].to_numpy(), table["quality"].fill_null(0.0).to_numpy()
    known = table["factors"].drop_null()
    width = len(known[0]) if len(known) else 1
    matrix = _factor_rows(table["factors"].combine_chunks(), width) if len(known) else np.zeros((len(ids), width), np.float32)
    block = users.sparkSession.sparkContext.broadcast((ids, quality * w_base + mean, matrix.T * w_taste))
    names = users.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, base, matrix = block.value
        most = min(k, len(ids))
        for batch in batches:
            for low in range(0, batch.num_rows if most else 0, USERS_AT_ONCE):
                rows = batch.slice(low, USERS_AT_ONCE)
                seen, leniency, factors = (rows.column(names.index(c)) for c in ("seen", "leniency", "factors"))
                own = _factor_rows(factors, len(matrix)) if factors.null_count < len(factors) else np.zeros((len(rows), len(matrix)), np.float32)
                scores = own @ matrix + base + leniency.fill_null(0.0).to_numpy(zero_copy_only=False)[:, None] * w_base
                watched, of = seen.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(rows)), np.diff(seen.offsets.to_numpy()))
                at = np.minimum(np.searchsorted(ids, watched), len(ids) - 1)
                hit = ids[at] == watched
                scores[of[hit], at[hit]] = -np.inf
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                values = np.take_along_axis(scores, best, axis=1).ravel()
                unseen = np.isfinite(values)
                user = rows.column(names.index("user_id")).take(pa.array(np.repeat(np.arange(len(rows)), most)[unseen]))
                yield pa.RecordBatch.from_arrays([user, pa.array(ids[best.ravel()[unseen]]), pa.array(values[unseen].astype(np.float64))], names=["user_id", "movie_id", "prediction"])

    return users.mapInArrow(score, StructType([users.schema["user_id"], films.schema["movie_id"], *StructType.fromDDL("prediction double")]))


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """``ids`` with consecutive numbers from 0, since the factor model takes 32-bit ids only."""
    key = ids.columns[0]
    return with_running_total(ids.withColumn("__one", F.lit(1)), [key], "__one", name).withColumn(name, F.col(name).cast("int")).drop("__one").checkpoint()


def fit_recommender(rated: DataFrame, rank: int = 8, regularisation: float = 0.1, steps: int = 8, penalty: float = 5.0) -> Recommender:
    """Fit a ``Recommender`` to ``rated`` (user_id, movie_id, rating).

    A tenth of the ratings, chosen by their ids, only sets the weights.
    """
    checkpoint_root(rated.sparkSession)
    held = F.pmod(F.xxhash64("user_id", "movie_id", F.lit("weights")), F.lit(10)) == 0
    split = rated.select("user_id", "movie_id", "rating", held.alias("held")).checkpoint()
    fitted = split.where("not held")
    mean = fitted.agg(F.avg("rating")).first()[0]
    if mean is None:
        mean = split.agg(F.avg("rating")).first()[0] or 0.0
    leniency, quality = leniency_and_quality(fitted, mean, penalty)
    users, films = _numbered(leniency, "u"), _numbered(quality, "f")
    rest = fitted.join(users, "user_id").join(films, "movie_id").select("u", "f", (F.col("rating") - mean - F.col("leniency") - F.col("quality")).cast("float").alias("rest"))
    none = F.lit(None).cast("array<float>").alias("factors")
    if rest.isEmpty():
        return Recommender(mean, (0.0, 0.0), users.select("user_id", "leniency", none), films.select("movie_id", "quality", none))
    factors = ALS(rank=rank, maxIter=steps, regParam=regularisation, userCol="u", itemCol="f", ratingCol="rest", seed=1).fit(rest)
    users = users.join(factors.userFactors.toDF("u", "factors"), "u", "left").select("user_id", "leniency", "factors").checkpoint()
    films = films.join(factors.itemFactors.toDF("f", "factors"), "f", "left").select("movie_id", "quality", "factors").checkpoint()
    model = Recommender(mean, (1.0, 1.0), users, films)
    known, base, taste = model._parts(split.where("held"))
    parts = known.select((F.col("rating") - mean).alias("y"), base.alias("a"), taste.alias("b"))
    sums = parts.agg(*[F.coalesce(F.sum(F.col(x) * F.col(y)), F.lit(0.0)).alias(x + y) for x, y in ("aa", "ab", "bb", "ay", "by")]).first()
    return Recommender(mean, _weights(sums.aa, sums.ab, sums.bb, sums.ay, sums.by), users, films)


def _weights(aa: float, ab: float, bb: float, ay: float, by: float) -> tuple[float, float]:
    """Least-squares weights of two predictors from their sums of products, each from 0 to 1."""
    single = lambda xx, xy: min(1.0, max(0.0, xy / xx)) if xx > 0 else 0.0
    error = lambda w: w[0] ** 2 * aa + 2 * w[0] * w[1] * ab + w[1] ** 2 * bb - 2 * (w[0] * ay + w[1] * by)
    choices = [(single(aa, ay), 0.0), (0.0, single(bb, by)), (1.0, single(bb, by - ab)), (single(aa, ay - ab), 1.0)]
    determinant = aa * bb - ab * ab
    if determinant > 0:
        free = ((ay * bb - by * ab) / determinant, (by * aa - ay * ab) / determinant)
        choices += [free] if all(0 <= w <= 1 for w in free) else []
    return min(choices, key=error)


def newest_of_each_user(rated: DataFrame) -> DataFrame:
    """``rated`` with ``newest``: whether a row is its user's last rating, for users with two or more (ties go to the larger movie_id)."""
    last = rated.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id")).alias("__last"), F.count("*").alias("__n"))
    is_last = (F.col("__n") > 1) & (F.col("__last.movie_id") == F.col("movie_id"))
    return rated.join(last, "user_id").select(*rated.columns, is_last.alias("newest"))


def film_recommender(ratings: DataFrame, films: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Predictions for each user's newest rating by a model that never saw it; writes ``k`` unseen films per user to ``path``."""
    checkpoint_root(ratings.sparkSession)
    rated = newest_of_each_user(starred(ratings)).checkpoint()
    model = fit_recommender(rated.where("not newest"))
    model.recommend(ratings.select("user_id", "movie_id"), films, k).write.mode("errorifexists").parquet(path)
    return model.predict(rated.where("newest").select("user_id", "movie_id", "rating"))


# ------------------------------------------------------------------------------- jobs


def similar_films_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return similar_films(t.star_ratings, t.films)


def film_fair_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return film_fair_scores(t.star_ratings, t.films)


def film_recommender_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return film_recommender(t.star_ratings, t.films, scratch_path(spark, "recommended-films"))
