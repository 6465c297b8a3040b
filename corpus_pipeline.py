"""Clean a text corpus for training: one stage after another over ``documents``.

Each stage reads what the one before kept, and is written before the next
starts.  Run all with ``run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.disclosure import sanitise
from tidemark.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

#: Below this share of known n-grams, no language fits a text.  Held-out texts of learned languages have 0.58 at least, Finnish and Polish 0.44 at most, other scripts about 0.1.
MIN_LIKENESS = 0.5


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Key and text, with the whole row beside them, out of reach of the columns that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that fit no language."""
    found = identify_languages(_whole_rows(docs), fit_language_model(docs), carry=["row"], likeness=True)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("likeness") >= MIN_LIKENESS)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    copies = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_benchmark_passages(_whole_rows(docs), read_table(spark, folder, "benchmark"), carry=["doc_id", "row"])
    return found.where("not contaminated").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data and the words that give it away."""
    return sanitise(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from every source what its weight allows; repeated documents get a row for each pass."""
    return mixed_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each result is written under the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
