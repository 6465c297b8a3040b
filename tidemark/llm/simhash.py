"""Near duplicates by SimHash fingerprints and distributed vantage-point trees.

A fingerprint has 64 bits; documents are linked when theirs differ in few of
them.  Distances between unrelated fingerprints all lie near 32, where triangle
bounds exclude almost nothing.  So the bits are cut into five blocks, and each
block gets a vantage-point tree of its own with a small radius.  If two
fingerprints differ in at most D bits, then at least one block differs in no
more than its radius, provided that the radii add up to D - 4.

The leaves of a tree are shards.  Every fingerprint goes to the leaf it belongs
to and to each leaf that the triangle bounds cannot exclude within the radius.
Each linked pair therefore meets in at least one shard, where all 64 bits are
compared.  For up to 4 bits all radii are 0, the bounds exclude every leaf but
one, and no shard overlaps another; larger limits make neighbours overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.textbatch import LOWER, PRINTED, runs, text_blocks, with_text_columns
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = 5
#: Where each block of bits begins; the last entry ends the last block.
BLOCK_EDGES = [k * 64 // BLOCKS for k in range(BLOCKS + 1)]
#: Fingerprints that the trees are built from, at most.
TREE_SAMPLE = 1 << 16
#: Sampled fingerprints per leaf, and fingerprints per leaf that are aimed at.
LEAF_SAMPLE, LEAF_SIZE = 8, 64
#: Cells of one distance matrix, which bounds a task's memory.
CELLS = 1 << 22


def fingerprints_of(data: np.ndarray, bounds: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over the XXH64 of its word shingles, repeats included."""
    inside = PRINTED[data]
    starts, ends = runs(inside, bounds)
    cuts = np.searchsorted(starts, bounds)
    sizes = ends - starts
    # All words in a row, with one space between neighbours.
    joined = np.full(len(data) + len(starts) + 1, 0x20, np.uint8)
    word = np.repeat(np.arange(len(starts)), sizes)
    joined[np.arange(len(word)) + word] = LOWER[data[inside]]
    begin = np.cumsum(sizes + 1) - sizes - 1
    n_words = np.diff(cuts)
    counts = np.where(n_words > 0, np.maximum(1, n_words - length + 1), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    first = cuts[:-1][text] + np.arange(len(text)) - offsets[text]
    last = np.minimum(first + length, cuts[1:][text]) - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(begin[first].tolist(), (begin[last] + sizes[last]).tolist())), np.uint64, len(text))
    prints = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Eight one-byte counters are added as one number, over at most 255 shingles at a time.
        parts = -(-counts[filled] // 255)
        first_part = np.cumsum(parts) - parts
        cut = np.repeat(offsets[filled], parts) + 255 * (np.arange(parts.sum()) - np.repeat(first_part, parts))
        counters = np.add.reduceat(bits.view(np.uint64), cut, axis=0).view(np.uint8)
        most = 2 * np.add.reduceat(counters, first_part, axis=0, dtype=np.int64) > counts[filled, None]
        prints[filled] = np.packbits(most, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return prints


def fingerprint_documents(documents: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) of whole texts; one without words, or null, has fingerprint 0."""

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [fingerprints_of(data, bounds, length) for _, _, data, bounds in text_blocks(batch.column(0))]
            return [pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))]

        return compute

    return with_text_columns(documents, "fingerprint long", start, carry=["doc_id"])


@dataclass
class VantageTree:
    """Nodes as arrays; a child of -1 - k is leaf k.  Points within ``reach`` of the vantage go left."""

    block: int
    radius: int
    vantage: np.ndarray
    reach: np.ndarray
    children: np.ndarray

    def shards(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``prints``, leaf) for each leaf that may hold a point within the radius."""
        part = _block(prints, self.block)
        place, node = np.arange(len(part)), np.zeros(len(part), np.int64)
        places, leaves = [], []
        while len(place):
            distance = np.bitwise_count(part[place] ^ self.vantage[node]).astype(np.int64)
            near, far = distance - self.radius <= self.reach[node], distance + self.radius > self.reach[node]
            node = np.concatenate([self.children[node[near], 0], self.children[node[far], 1]])
            place = np.concatenate([place[near], place[far]])
            places.append(place[node < 0])
            leaves.append(-1 - node[node < 0])
            place, node = place[node >= 0], node[node >= 0]
        return np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.int64), *leaves])


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    low, high = BLOCK_EDGES[block : block + 2]
    return ((prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)).astype(np.uint16)


def build_tree(sample: np.ndarray, block: int, radius: int, leaf_size: int) -> VantageTree:
    """Split the sample at median distances until leaves are small or all distances are equal."""
    random = np.random.default_rng(block)
    vantage, reach, children, leaves = [], [], [], 0
    waiting = [(_block(sample, block), None)]
    while waiting:
        points, parent = waiting.pop()
        best = None
        if len(points) > leaf_size or parent is None:
            for candidate in random.choice(points, 4) if len(points) else np.zeros(1, np.uint16):
                distance = np.bitwise_count(points ^ candidate)
                for cut in {int(np.median(distance)), int(np.median(distance)) - 1} if len(points) else {0}:
                    balance = abs(2 * int((distance <= cut).sum()) - len(points))
                    if best is None or balance < best[0]:
                        best = balance, candidate, cut, distance <= cut
        if best is None or (best[0] == len(points) and parent is not None):
            leaves += 1
            number = -leaves
        else:
            number = len(vantage)
            vantage.append(best[1])
            reach.append(best[2])
            children.append([0, 0])
            inner = best[3] if len(points) else np.zeros(0, bool)
            waiting += [(points[inner], (number, 0)), (points[~inner], (number, 1))]
        if parent is not None:
            children[parent[0]][parent[1]] = number
    return VantageTree(block, radius, np.array(vantage, np.uint16), np.array(reach, np.int64), np.array(children, np.int64))


def local_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id of its group) for the groups that links form within one shard.

    A group grows from one member to all that it reaches, and members leave the
    shard as they are found.  So a large group of near copies costs little, and
    gives one link for each member rather than one for each pair.
    """
    left, nodes, roots = np.arange(len(prints)), [], []
    while len(left) > 1:
        chunk = left[: max(1, CELLS // len(left))]
        near = (np.bitwise_count(prints[chunk][:, None] ^ prints[left][None, :]) <= max_bits).sum(axis=1)
        linked = np.flatnonzero(near > 1)
        # Members before the first linked one stand alone.
        left = left[linked[0] if len(linked) else len(chunk) :]
        if not len(linked):
            continue
        group, frontier, left = [left[:1]], left[:1], left[1:]
        while len(frontier) and len(left):
            some, frontier = np.split(frontier, [max(1, min(256, CELLS // len(left)))])
            reached = (np.bitwise_count(prints[some][:, None] ^ prints[left][None, :]) <= max_bits).any(axis=0)
            group.append(left[reached])
            frontier, left = np.concatenate([frontier, left[reached]]), left[~reached]
        members = ids[np.concatenate(group)]
        nodes.append(members)
        roots.append(np.full(len(members), members.min()))
    return np.concatenate([np.zeros(0, np.int64), *nodes]), np.concatenate([np.zeros(0, np.int64), *roots])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all ids of ``prints`` (id, fingerprint) within ``max_bits`` bits.

    Fingerprints must be distinct.  Not every pair is returned, but ids that a
    chain of pairs connects stay connected.
    """
    total = prints.count()
    share = min(1.0, TREE_SAMPLE / max(total, 1))
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30))).select("fingerprint").toPandas()
    sample = np.sort(drawn["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    leaf = max(LEAF_SAMPLE, int(LEAF_SIZE * len(sample) / max(total, 1)))
    spare = max_bits - BLOCKS + 1
    radii = [spare // BLOCKS + (k < spare % BLOCKS) if spare >= 0 else (0 if k <= max_bits else -1) for k in range(BLOCKS)]
    trees = [build_tree(sample, k, radius, leaf) for k, radius in enumerate(radii) if radius >= 0]
    shared = prints.sparkSession.sparkContext.broadcast(trees)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for low in range(0, len(ids), 1 << 14):
                for number, tree in enumerate(shared.value):
                    place, shard = tree.shards(codes[low : low + (1 << 14)].view(np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array(shard * BLOCKS + number), pa.array(ids[low + place]), pa.array(codes[low + place])], names=["shard", "id", "fingerprint"])

    def within_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current = None

        def links(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            ids, codes = (np.concatenate(x) for x in zip(*parts))
            return local_links(codes.view(np.uint64), ids, max_bits)

        for batch in batches:
            shard, ids, codes = (c.to_numpy() for c in batch.columns)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]])
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low < high:
                    if held and shard[low] != current:
                        found.append(links(held))
                        held = []
                    current = shard[low]
                    held.append((ids[low:high], codes[low:high]))
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(held)], names=["a", "b"])

    shards = prints.select("id", "fingerprint").mapInArrow(to_shards, "shard long, id long, fingerprint long")
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(within_shards, "a long, b long").where("a <> b")


def near_duplicate_groups(documents: DataFrame, length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest doc_id that links reach from each document.

    Texts without words have fingerprint 0 and are linked like any other.
    ``doc_id`` must be unique and not null.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprint_documents(documents.select("doc_id", "text"), length).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")).checkpoint()
    groups = connected_components(link_fingerprints(distinct, max_bits))
    labels = distinct.join(groups, distinct["id"] == groups["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
