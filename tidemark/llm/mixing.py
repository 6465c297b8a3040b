"""Mix documents of several sources to target weights.

Every document gets a fixed pseudo-random key.  Within a source, documents are
taken in key order until the source's word budget is used up, after whole passes
if the budget exceeds the source.  The running word count that this needs is a
distributed prefix sum: keys are cut into ranges of bounded size, each range is
summed on its own, and only the sums are accumulated per source.  So a source
with most of the documents is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_PASSES = 2
#: Documents in one key range, on average.
RANGE_ROWS = 2_000

_SPACE = r"\x20\x09-\x0D"


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """``sources`` (source, source_size) with each source's ``target`` in words.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``max_passes`` times its
    source; what is over is shared again by weight among the others.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1)
    limited = sources.withColumn("__weight", weight).withColumn("__limit", F.col("source_size") * float(max_passes))
    by_need = Window.orderBy(F.col("__limit") / F.col("__weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    used = F.coalesce(F.sum("__limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("__weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # Words per unit of weight if just the sources before this one were full; the largest is the level where all fits.
    level = limited.withColumn("__level", (F.sum("source_size").over(whole) * share - used) / left)
    return level.withColumn("target", F.least("__limit", F.max("__level").over(whole) * F.col("__weight"))).select("source", "source_size", "target")


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document.

    ``size`` counts the words of the text (0 if null) and ``taken`` the words
    that the mix takes, repeats counted.  The document at which a budget ends is
    taken in part.  The same documents always give the same mix.
    """
    checkpoint_root(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(f"[^{_SPACE}]++")), F.lit(0)).cast("long")
    key = F.xxhash64(F.lit("mix"), "doc_id")
    sized = documents.select("doc_id", "source", size.alias("size"), key.alias("key")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, max_passes)
    totals = sources.select(F.col("source").alias("s"), "n").join(targets, F.col("s").eqNullSafe(F.col("source"))).select("s", "n", "source_size", "target")
    part = F.floor((F.col("key") / float(1 << 64) + 0.5) * F.ceil(F.col("n") / RANGE_ROWS))
    placed = sized.join(totals, sized["source"].eqNullSafe(totals["s"])).withColumn("part", part).drop("s")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("upto", F.sum("size").over(inside)).join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")) - (F.col("start") + F.col("upto") - F.col("size"))
    taken = passes * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return running.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: a row for each pass over a document, numbered by ``mix_pass`` from 1.

    Documents that the mix leaves out have no row.  Where a budget ends inside a
    document, that row's text stops after the last word taken.
    """
    mix = mix_sources(documents, weights, share, max_passes).where("taken > 0").select("doc_id", F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    rows = documents.drop("mix_pass").join(mix, "doc_id").withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int"))))
    words = F.least(F.col("__size"), F.col("__taken") - (F.col("mix_pass") - 1) * F.col("__size"))
    start = F.regexp_extract_all("text", F.concat(F.lit(rf"\A(?:[{_SPACE}]*+[^{_SPACE}]++){{"), words.cast("string"), F.lit("}+")), F.lit(0))[0]
    text = F.when(words < F.col("__size"), start).otherwise(F.col("text"))
    return rows.withColumn("text", text).select(*[c for c in documents.columns if c.lower() != "mix_pass"], "mix_pass")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"))
