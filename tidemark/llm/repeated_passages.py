"""Remove passages that an earlier document already has, by distributed prefix doubling.

Strings are ranked in two rounds of growing length, and only what may repeat is
ranked again.  Every string of the threshold length has an anchor: of the short
strings inside it, the one with the smallest hash.  Equal strings have equal
anchors, and neighbouring strings mostly share theirs, so anchors are few.  The
first round ranks them and drops those that only one text has.  The others take
along the bytes around them, from which the second round ranks the strings of
the threshold length.  The smallest document of each rank keeps its copy.
Copies of whole texts are settled before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidemark.llm.textbatch import Hasher, mixed, text_blocks, with_text_columns
from tidemark.sources.tables import read_table

MIN_BYTES = 50
#: Anchors travel in this many groups, many to a row, which takes half the space of a row for each.
GROUPS = 2048
#: Text that is hashed at once; its arrays fit a processor's cache.
HASHED_BYTES = 1 << 17


def _anchor_bytes(threshold: int) -> int:
    """Length of an anchor; at most 63 strings share one, so that a long can mark them."""
    return max(1, threshold * 2 // 5, threshold - 62)


def _anchors(data: np.ndarray, bounds: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: its text, its hash, and the first and last start of the strings that have it."""
    size = _anchor_bytes(threshold)
    counts = np.maximum(np.diff(bounds) - threshold + 1, 0)
    if not counts.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hasher = Hasher(data)
    hashes = mixed((hasher.prefix[size:] - hasher.prefix[:-size]) * hasher.down[: len(data) - size + 1])
    # The upper half of a hash, then the place: of equal hashes the first counts.
    least, width, wanted = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1, threshold - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    ends = bounds[:-1] + counts
    edges = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, bounds[:-1][counts > 0], ends[counts > 0]]))
    text = np.searchsorted(bounds, edges[:-1], "right") - 1
    inside = edges[:-1] < ends[text]
    first, last = edges[:-1][inside], edges[1:][inside] - 1
    return text[inside], hashes[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)], first, last


def _of_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mixed(text.astype(np.uint64) + np.uint64(1)) ^ hashes


def _is_copy(text: pa.Scalar, copied: pa.Scalar) -> bool:
    """Whether ``copied``, digests of texts that smaller documents have, holds this text's."""
    return copied.is_valid and text.is_valid and hashlib.sha256(text.as_py().encode()).digest() in copied.as_py()


def _shared_anchors(texts: DataFrame, copies: DataFrame, threshold: int) -> DataFrame:
    """(doc_id, anchors): hashes of a document's anchors that other texts have too; copies of whole texts are left out."""
    kind = texts.schema["doc_id"].dataType
    out = StructType([*StructType.fromDDL("part int, anchor array<long>"), StructField("doc_id", ArrayType(kind))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array([not _is_copy(*row) for row in zip(batch.column(1), batch.column(2))], pa.bool_()))
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for low, _, data, bounds in text_blocks(batch.column(1), HASHED_BYTES):
                text, anchor, _, _ = _anchors(data, bounds, threshold)
                once = np.sort(np.unique(_of_text(text, anchor), return_index=True)[1])
                found.append((low + text[once], anchor[once]))
            text, anchor = map(np.concatenate, zip(*found))
            part = (anchor % np.uint64(GROUPS)).astype(np.int16)
            order = np.argsort(part, kind="stable")
            part = part[order]
            heads = np.flatnonzero(np.diff(part, prepend=-1))
            ends = pa.array(np.append(heads, len(part)).astype(np.int32))
            lists = (pa.ListArray.from_arrays(ends, values) for values in (pa.array(anchor[order].view(np.int64)), batch.column(0).take(pa.array(text[order]))))
            yield pa.RecordBatch.from_arrays([pa.array(part[heads].astype(np.int32)), *lists], names=out.names)

    packed = texts.join(copies, "doc_id", "left").select("doc_id", "text", "copied").mapInArrow(find, out).repartition("part")
    anchors = packed.select("part", F.inline(F.arrays_zip("anchor", "doc_id")))
    same = Window.partitionBy("anchor", "part")  # sorts by the anchor first, which nearly always decides
    shared = anchors.select("doc_id", "anchor", (F.min("doc_id").over(same) < F.max("doc_id").over(same)).alias("shared")).where("shared")
    return shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))


def _surroundings(texts: DataFrame, shared: DataFrame, threshold: int) -> DataFrame:
    """(anchor, doc_id, at, around): for each shared anchor, the bytes of all strings that have it, and the places where a text has just these."""
    out = StructType([*StructType.fromDDL("anchor long"), texts.schema["doc_id"], *StructType.fromDDL("at array<int>, around binary")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            for low, high, data, bounds in text_blocks(batch.column(1), HASHED_BYTES):
                text, anchor, first, last = _anchors(data, bounds, threshold)
                wanted = batch.column(2).slice(low, high - low)
                of = np.repeat(np.arange(high - low), wanted.value_lengths().to_numpy())
                kept = np.isin(_of_text(text, anchor), _of_text(of, wanted.flatten().to_numpy().view(np.uint64)))
                text, anchor, first, last = text[kept], anchor[kept], first[kept], last[kept]
                # A text that repeats itself sends equal surroundings once.
                _, once, which = np.unique(_of_text(text, Hasher(data).of(first, last + threshold)), return_index=True, return_inverse=True)
                order = np.argsort(once)
                once, which = once[order], np.argsort(order)[which]
                at = pa.array((first - bounds[text])[np.argsort(which, kind="stable")].astype(np.int32))
                at = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(once)))]).astype(np.int32)), at)
                text, anchor, first, last = text[once], anchor[once], first[once], last[once]
                lengths = last - first + threshold
                ends = np.concatenate([[0], np.cumsum(lengths)])
                around = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], lengths)]
                around = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(around)])
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), batch.column(0).take(pa.array(low + text)), at, around], names=out.names)

    return texts.join(shared, "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(cut, out)


def _repeated(around: DataFrame, threshold: int) -> DataFrame:
    """(doc_id, found): where strings start that a smaller document has, as places ``at`` with a bit for each of the next starts."""
    # What a smaller document has around the anchor in full needs no rank for each string.
    starts, same = F.length("around") - threshold, Window.partitionBy("rank", "anchor")
    earlier = F.min("doc_id").over(same) < F.col("doc_id")
    known = around.repartition("anchor").withColumn("rank", F.xxhash64("around")).withColumn("known", earlier)
    places = F.when(F.col("known"), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), starts))
    strings = known.select("anchor", "doc_id", "at", "around", F.explode(places).alias("place"))
    string = F.when(F.col("place") < 0, F.col("around")).otherwise(F.expr(f"substring(around, place + 1, {threshold})"))
    ranked = strings.select("anchor", "doc_id", "at", "place", starts.alias("last"), F.xxhash64(string).alias("rank"))
    bits = F.when(F.col("place") < 0, F.expr("shiftleft(2L, last) - 1")).when(earlier, F.expr("shiftleft(1L, place)"))
    marked = ranked.select("anchor", "doc_id", "at", bits.alias("bits")).where("bits is not null")
    runs = marked.groupBy("anchor", "doc_id", "at").agg(F.bit_or("bits").alias("bits"))
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("at", "bits")).alias("found"))


def remove_repeated_passages(documents: DataFrame, threshold: int = MIN_BYTES, carry: list[str] | None = None) -> DataFrame:
    """``documents`` with n_bytes, n_removed, n_spans, kept (the bytes that stay) and kept_sha256.

    A byte goes if it lies in any string of ``threshold`` bytes (UTF-8) that also
    starts in a document with a smaller ``doc_id``; strings are judged on the
    input.  A cut may fall inside a character, so ``kept`` is binary.  A null
    text is empty.  ``doc_id`` must be unique and not null.
    """
    texts = documents.select("doc_id", "text")
    same = Window.partitionBy("digest")
    copies = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).where("digest is not null")
    copies = copies.select("doc_id", "digest", (F.min("doc_id").over(same) < F.col("doc_id")).alias("copy")).where("copy")
    copies = copies.groupBy("doc_id").agg(F.collect_set("digest").alias("copied"))
    found = _repeated(_surroundings(texts, _shared_anchors(texts, copies, threshold), threshold), threshold)
    joined = documents.join(found.withColumnRenamed("found", "__found"), "doc_id", "left").join(copies.withColumnRenamed("copied", "__copied"), "doc_id", "left")

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def cut(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = []
            for text, found, copied in zip(*batch.columns):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                if len(data) >= threshold and _is_copy(text, copied):
                    steps[0] = 1
                elif found.is_valid:
                    at, bits = found.values.flatten()
                    at, bits = at.flatten().to_numpy(), np.repeat(bits.to_numpy(), at.value_lengths().to_numpy())
                    row, place = np.nonzero(bits[:, None] >> np.arange(63) & 1)
                    np.add.at(steps, at[row] + place, 1)
                    np.add.at(steps, at[row] + place + threshold, -1)
                gone = np.cumsum(steps[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), kept, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.string()]
            return [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)]

        return cut

    carry = documents.columns if carry is None else carry
    return with_text_columns(joined, "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string", start, carry, ["text", "__found", "__copied"])


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), carry=["doc_id"]).drop("kept")
