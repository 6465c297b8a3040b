"""Find benchmark passages in documents with Wu-Manber search over words.

Every run of 13 words of a benchmark item is a pattern.  A shift table over
short word blocks tells how far a search may jump without missing a pattern, so
most places of a text are never looked at.  Where no jump is possible, patterns
with the same last block are fetched from their bucket and compared word by
word.  Many places of many texts are searched at once.

Patterns are sent to all tasks.  A benchmark larger than ``SHARD_BYTES`` is
searched for in several passes, each with a part of its items, so what a task
holds does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbatch import LETTERS, LOWER, Hasher, mixed, runs, text_blocks, with_text_columns
from tidemark.sources.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words is a hit.
ONE_WORD_IN = 20
SHARD_BYTES = 8 << 20
#: Places searched by one cursor.
STRETCH = 256


def letter_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of letters and digits, and each text's word bounds."""
    small = LOWER[data]
    starts, ends = runs(LETTERS[small], bounds)
    return Hasher(small).of(starts, ends), np.searchsorted(starts, bounds)


class WordSearch:
    """Patterns of one length: shift table, and buckets by the last word block."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        """``starts`` are the places in ``words`` where patterns begin; ``items`` their items."""
        self.words, self.length = words, length
        self.block = min(length, 2 if len(starts) < 50_000 else 3)
        bits = int(np.clip(np.log2(len(starts) * length * 8), 10, 24))
        self.drop = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, length - self.block + 1, np.int64)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self._keys(words, starts + end) >> self.drop, length - 1 - end)
        last = self._keys(words, starts + length - 1)
        order = np.argsort(last, kind="stable")
        self.last, self.starts, self.items = last[order], starts[order], items[order]

    def _keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = words[ends]
        for k in range(1, self.block):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[ends - k]
        return mixed(total)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, item) of every occurrence."""
        low, high = bounds[:-1] + self.length - 1, bounds[1:]
        counts = np.maximum(0, -(-(high - low) // STRETCH))
        text = np.repeat(np.arange(len(counts)), counts)
        place = low[text] + STRETCH * (np.arange(len(text)) - (np.cumsum(counts) - counts)[text])
        limit = np.minimum(place + STRETCH, high[text])
        ends, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while len(place):
            key = self._keys(words, place)
            step = self.shift[key >> self.drop]
            ends.append(place[step == 0])
            keys.append(key[step == 0])
            place = place + np.maximum(step, 1)
            place, limit = place[place < limit], limit[place < limit]
        end, key = np.concatenate(ends), np.concatenate(keys)
        first, after = np.searchsorted(self.last, key, "left"), np.searchsorted(self.last, key, "right")
        size = after - first
        pair = np.repeat(np.arange(len(end)), size)
        pattern = first[pair] + np.arange(len(pair)) - (np.cumsum(size) - size)[pair]
        begin = end[pair] - self.length + 1
        for k in range(self.length):
            same = words[begin + k] == self.words[self.starts[pattern] + k]
            begin, pattern = begin[same], pattern[same]
        return begin, self.items[pattern]


def build_searches(texts: list[str], length: int = WINDOW_WORDS) -> list[WordSearch]:
    """One search per pattern length: ``length``, and the size of each shorter item."""
    blocks = [(low, *letter_words(data, bounds)) for low, _, data, bounds in text_blocks(pa.array(texts, pa.string()))]
    if not blocks:
        return []
    shifts = np.cumsum([0, *(len(words) for _, words, _ in blocks)])
    words = np.concatenate([words for _, words, _ in blocks])
    begin = np.concatenate([bounds[:-1] + shift for (_, _, bounds), shift in zip(blocks, shifts)])
    sizes = np.concatenate([np.diff(bounds) for _, _, bounds in blocks])
    searches = []
    for size in np.unique(np.minimum(sizes, length)):
        chosen = np.flatnonzero(np.minimum(sizes, length) == size)
        counts = sizes[chosen] - size + 1
        item = np.repeat(np.arange(len(chosen)), counts)
        starts = begin[chosen][item] + np.arange(len(item)) - (np.cumsum(counts) - counts)[item]
        if size:
            searches.append(WordSearch(words, starts, chosen[item], int(size)))
    return searches


def _benchmark_shards(benchmark: DataFrame) -> list[list[tuple[str | None, str]]]:
    """Items with a text as (id, text) lists of bounded size, fetched one list at a time."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // SHARD_BYTES)
    for shard in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == shard)
        yield [tuple(row) for row in part.collect()]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``documents`` with n_words, n_hit, items (sorted ids) and contaminated.

    Words are lower-cased runs of letters, digits and non-ASCII characters.  An
    item of fewer than 13 words is one pattern; an item without words is none.
    A word counts as hit once, however many patterns cover it.  Repeated items
    with one id count once; an item without an id makes hits but is not listed.
    A null text has no words.  ``doc_id`` must be unique and is always kept.
    """
    kept = [c for c in (documents.columns if carry is None else carry) if c.lower() not in ("n_words", "n_hit", "items", "contaminated")]
    passes = [_search(documents, shard, kept if i == 0 else ["doc_id"]) for i, shard in enumerate(_benchmark_shards(benchmark))]
    found = passes[0] if passes else _search(documents, [], kept)
    if len(passes) > 1:
        rest = reduce(DataFrame.unionAll, [p.select("doc_id", "__ranges", "__items") for p in passes[1:]]).where("size(__items) > 0 or size(__ranges) > 0")
        rest = rest.groupBy("doc_id").agg(F.flatten(F.collect_list("__ranges")).alias("__more"), F.flatten(F.collect_list("__items")).alias("__others"))
        found = found.join(rest, "doc_id", "left")
        for mine, other in (("__ranges", "__more"), ("__items", "__others")):
            found = found.withColumn(mine, F.when(F.col(other).isNull(), F.col(mine)).otherwise(F.concat(mine, other)))
    covered = F.aggregate(
        F.array_sort("__ranges"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, r: F.struct(
            (done["n"] + F.greatest(F.lit(0), r["stop"] - F.greatest(r["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], r["stop"]).alias("end"),
        ),
    )["n"]
    found = found.withColumn("n_hit", covered).withColumn("items", F.array_sort(F.array_distinct("__items")))
    return found.select(*kept, "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (ONE_WORD_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def _search(documents: DataFrame, items: list[tuple[str | None, str]], carry: list[str]) -> DataFrame:
    """Word count, merged ranges of hit words, and the items found, for every document."""
    ids = np.array([i for i, _ in items], object)
    searches = documents.sparkSession.sparkContext.broadcast(build_searches([text for _, text in items]))

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def search(batch: pa.RecordBatch) -> list[pa.Array]:
            counts, ranges, found = [np.zeros(0, np.int64)], [], []
            for low, high, data, bounds in text_blocks(batch.column(0)):
                words, cuts = letter_words(data, bounds)
                counts.append(np.diff(cuts))
                steps, texts, hits = np.zeros(len(words) + 1, np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for s in searches.value:
                    begin, item = s.find(words, cuts)
                    np.add.at(steps, begin, 1)
                    np.add.at(steps, begin + s.length, -1)
                    texts.append(np.searchsorted(cuts, begin, "right") - 1)
                    hits.append(item)
                pairs = np.unique(np.concatenate(texts) * max(1, len(ids)) + np.concatenate(hits))
                starts, stops = runs(np.cumsum(steps[:-1]) > 0, cuts)
                text = np.searchsorted(cuts, starts, "right") - 1
                spans: list[list] = [[] for _ in range(high - low)]
                names: list[list] = [[] for _ in range(high - low)]
                for t, a, b in zip(text.tolist(), starts.tolist(), stops.tolist()):
                    spans[t].append({"start": a - int(cuts[t]), "stop": b - int(cuts[t])})
                for pair in pairs.tolist():
                    if (name := ids[pair % len(ids)]) is not None:
                        names[pair // len(ids)].append(name)
                ranges += spans
                found += names
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            return [pa.array(np.concatenate(counts), pa.int64()), pa.array(ranges, span), pa.array(found, pa.list_(pa.string()))]

        return search

    return with_text_columns(documents, "n_words long, __ranges array<struct<start: long, stop: long>>, __items array<string>", start, carry)


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document; the item list is given as a digest."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), carry=["doc_id"])
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
