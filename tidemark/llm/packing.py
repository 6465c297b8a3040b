"""Pack tokenised documents into sequences of fixed length with little padding.

Documents are cut only where they exceed a sequence.  The pieces are packed by
their length histogram, shortest pack first: lengths are placed from the
longest down, each into the emptiest sequence if it fits there, else into a
new one.  Equal sequences are handled as one pattern with a count, so the plan
needs the histogram alone, which has one number per length however many
documents there are.  Each piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.tokens import WordEncoder, bounds, spread, string_blocks, tokenizer_file
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
BLOCK_BYTES = 1 << 22


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(vocabulary)


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids) for runs of at most ``capacity`` ids of every text.

    ``tokenizer`` is a file of the ``tokenizers`` library for words without white
    space (by default word_bpe_49k.json in the folder TOKENIZER_DIR).  Every
    document ends with ``end_id``; a null or empty text has just that.  ``ids``
    is binary, with little-endian unsigned 32-bit numbers.
    """
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_file(tokenizer, "word_bpe_49k.json"))
    read = documents.select("doc_id", "text")
    out = StructType([read.schema["doc_id"], *StructType.fromDDL("start long, length long, doc_tokens long, ids binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for low, high, texts in string_blocks(batch.column(1), BLOCK_BYTES):
                found, lengths = encoder.encode(texts)
                total = lengths + 1
                ids = np.full(total.sum(), end_id, "<u4")
                ids[spread(bounds(total)[:-1], lengths)] = found
                pieces = -(-total // capacity)
                start = spread(np.zeros_like(pieces), pieces) * capacity
                of = np.repeat(np.arange(len(total)), pieces)
                length = np.minimum(capacity, total[of] - start)
                stored = pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(bounds(length * 4)), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low).take(pa.array(of)), *map(pa.array, (start, length, total[of])), stored], names=out.names)

    return read.mapInArrow(run, out)


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where runs of equally long pieces go.

    Pieces of a length with ranks from one row's first rank up to the next row's
    go to sequences of rising number, each at the same offset.
    """
    packs: list[tuple[int, int, int]] = []  # tokens, first sequence, number of sequences
    rows, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                filled, first, count = heapq.heappop(packs)
                placed = min(count, left)
                if placed < count:
                    heapq.heappush(packs, (filled, first + placed, count - placed))
            else:
                filled, first, placed = 0, sequences, max(1, left // (capacity // length))  # the others of this length go on top
                sequences += placed
            rows.append((length, rank, first, filled))
            if filled + length < capacity:
                heapq.heappush(packs, (filled + length, first, placed))
            rank, left = rank + placed, left - placed
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their column ``length`` is from 1 to ``capacity``.

    Other columns are kept, but for those of the added names.  Sequences have no
    gaps, and no two pieces overlap.
    """
    checkpoint_root(pieces.sparkSession)
    kept = pieces.select(*[pieces[f"`{c}`"] for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "__part", "__place")])
    names = kept.columns
    at = names.index("length")
    longs = [StructField(c, LongType()) for c in ("__part", "__place")]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(at).to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part)), pa.array(place)], names=[*names, "__part", "__place"])

    ranked = kept.mapInArrow(rank, StructType([*kept.schema, *longs])).checkpoint()
    counts = ranked.groupBy("__part", "length").agg(F.count("*").alias("n"))
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    placed = ranked.join(starts, ["__part", "length"]).select(*[ranked[f"`{c}`"] for c in names], (F.col("__place") + F.col("__before")).alias("__rank"))
    table = pieces.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = table.value
        firsts = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, ranks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at, len(names)))
            row = np.empty(len(length), np.int64)
            for one in np.unique(length):
                here, first = length == one, firsts[one]
                row[here] = first + np.searchsorted(plan[first : firsts[one + 1], 1], ranks[here], "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(plan[row, 2] + ranks - plan[row, 1]), pa.array(plan[row, 3])], names=[*names, "sequence_id", "offset"])

    return placed.mapInArrow(place, StructType([*kept.schema, *StructType.fromDDL("sequence_id long, offset long")]))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids) of packed pieces that carry their ``ids``, ready to be padded and masked."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda found, part: F.concat(found, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, a digest of its ids, and its place."""
    pieces = token_pieces(read_table(spark, folder, "documents")).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces)
