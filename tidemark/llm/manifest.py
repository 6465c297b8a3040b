"""Merkle manifest of a dataset: one root digest, and a proof for every document.

The documents of a source are the leaves of a tree in order of their ids, and
the roots of all sources are the leaves of the tree above.  A leaf's place is
its rank among the ids of its source.  It is read from a bitmap instead of a
sort of the documents: the ids of a source are kept as 64-bit words, without
the empty ones, and a directory holds the number of ids before each word.

Trees are then reduced in blocks of several levels.  A block's nodes stand in
one array, by place, so a tree of any size takes few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidemark.operators.running import with_running_total
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

#: Nodes that share a parent.
FANOUT = 3
#: Levels that are reduced at once; a block has FANOUT ** LEVELS nodes.
LEVELS = 7

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields: ``-`` for null, else the length in bytes, a colon and the value as text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_digest(leaf: Column | str, proof: Column | str) -> Column:
    """The root that ``leaf`` leads to by ``proof``."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def ranked_in_source(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree`` (the source as a key without nulls), ``place`` (rank of doc_id in it) and ``nodes`` (its size).

    Null comes first, as a source and as an id.  Rows that share an id and a
    source share a place.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    word, bit = F.coalesce(F.shiftright("doc_id", 6), F.lit(-(1 << 57) - 1)), F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int")
    keyed = leaves.withColumns({"tree": tree, "__word": word, "__bit": bit})
    bitmap = keyed.groupBy("tree", "__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    directory = with_running_total(bitmap.withColumn("__n", F.bit_count("__bits")), ["tree", "__word"], "__n", "__before").checkpoint()
    sources = directory.groupBy("tree").agg(F.min("__before").alias("__first"), F.sum("__n").alias("nodes"))
    place = F.col("__before") - F.col("__first") + F.bit_count(F.col("__bits").bitwiseAND(F.expr("~shiftleft(-1L, __bit)")))
    found = keyed.join(directory.join(sources, "tree"), ["tree", "__word"])
    return found.select(*[found[f"`{c}`"] for c in leaves.columns], "tree", place.alias("place"), "nodes")


def _levels(nodes: list[str], count: int, most: int) -> list[list[str]]:
    """The levels of a block from ``nodes`` up, ``most`` steps at most, in a tree that has ``count`` nodes on the lowest of them."""
    levels = [nodes]
    while count > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        count = -(-count // FANOUT)
    return levels


def _slots(rows: pa.StructArray) -> tuple[np.ndarray, list[str]]:
    """Each row's slot in its block, and the smallest digest of each slot."""
    slots, digests = rows.field(0).to_numpy(zero_copy_only=False), rows.field(1).to_pylist()
    nodes: dict[int, str] = {}
    for slot, digest in zip(slots.tolist(), digests):
        nodes[slot] = min(digest, nodes.get(slot, digest))
    return slots, [nodes[slot] for slot in range(len(nodes))]


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, place, nodes, rows): the nodes (tree, place, nodes, digest, ...) of each block as one array; ``place`` is then the block's."""
    rest = [nodes[f"`{c}`"] for c in nodes.columns if c not in ("tree", "place", "nodes", "digest")]
    row = F.struct((F.col("place") % FANOUT**levels).cast("int").alias("slot"), "digest", *rest)
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT**levels).alias("place")).agg(F.max("nodes").alias("nodes"), F.collect_set(row).alias("rows")).checkpoint()


def _block_roots(blocks: DataFrame, levels: int) -> DataFrame:
    """The nodes (tree, place, nodes, digest) that remain of the blocks."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("nodes").to_pylist()
            roots = [_levels(_slots(batch.column("rows")[i].values)[1], n, levels)[-1][0] for i, n in enumerate(counts)]
            left = pa.array([-(-n // FANOUT**levels) for n in counts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("place"), left, pa.array(roots, pa.string())], names=["tree", "place", "nodes", "digest"])

    return blocks.mapInArrow(reduce, "tree string, place long, nodes long, digest string")


def _with_proofs(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The rows of the blocks, each with ``tree``, ``place`` and its ``proof``, given the proofs (tree, place, proof) of the blocks' own roots."""
    rows = blocks.schema["rows"].dataType.elementType
    out = StructType([blocks.schema["tree"], blocks.schema["place"], *rows.fields[1:], StructField("proof", ArrayType(StructType.fromDDL("left string, right string")))])

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = batch.column("rows")[i].values
                slots, nodes = _slots(found)
                rest = [(level["left"], level["right"]) for level in batch.column("proof")[i].as_py()]
                paths = [rest]
                for level in reversed(_levels(nodes, batch.column("nodes")[i].as_py(), levels)[:-1]):
                    runs = [level[k - k % FANOUT : k - k % FANOUT + FANOUT] for k in range(len(level))]
                    paths = [[("".join(run[: k % FANOUT]), "".join(run[k % FANOUT + 1 :])), *paths[k // FANOUT]] for k, run in enumerate(runs)]
                proofs = [paths[slot] for slot in slots.tolist()]
                ends = np.cumsum([0, *map(len, proofs)], dtype=np.int32)
                left, right = ([level[side] for level in chain.from_iterable(proofs)] for side in (0, 1))
                pairs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"])
                tree = pa.array([batch.column("tree")[i].as_py()] * len(slots), pa.string())
                place = pa.array(batch.column("place")[i].as_py() * FANOUT**levels + slots.astype(np.int64))
                yield pa.RecordBatch.from_arrays([tree, place, *found.flatten()[1:], pa.ListArray.from_arrays(pa.array(ends), pairs)], names=out.names)

    return blocks.join(above, ["tree", "place"]).mapInArrow(prove, out)


def _reduced(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every pass over the trees, and the one node that remains of each tree."""
    most = nodes.agg(F.max("nodes")).first()[0] or 1
    passes = []
    while most > 1 or not passes:
        passes.append(_blocks(nodes, levels))
        nodes, most = _block_roots(passes[-1], levels), -(-most // FANOUT**levels)
    return passes, nodes


def prove_documents(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(source, doc_id, leaf, ..., subroot, root, proof) for ``leaves`` (source, doc_id, leaf and any other columns).

    ``subroot`` is the root of the source's tree, ``root`` that of the whole
    dataset.  ``proof`` lists, from the leaf's level up to the root, the digests
    that stand left and right of the node on the way; ``folded_digest`` follows
    it.  Equal rows give one row.  Different rows with the same id and source
    share a place in the tree, which holds the smallest of their digests; the
    others then don't lead to the root.  ``levels`` are reduced in one pass.
    """
    spark = leaves.sparkSession
    checkpoint_root(spark)
    ranked = ranked_in_source(leaves.select(F.struct(*[leaves[f"`{c}`"] for c in leaves.columns]).alias("leaf_row"), "doc_id", "source", F.col("leaf").alias("digest")))
    passes, roots = _reduced(ranked.select("tree", "place", "nodes", "digest", "leaf_row"), levels)
    subroots = roots.select(F.col("tree").alias("source_tree"), "digest").checkpoint()
    placed = with_running_total(subroots.withColumn("one", F.lit(1)), ["source_tree"], "one", "place")
    top = placed.select(F.lit("").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("nodes"), "digest", "source_tree")
    top_passes, root = _reduced(top, levels)
    proofs = root.select("tree", "place", F.expr(f"cast(array() as {_PROOF})").alias("proof"))
    for blocks in reversed(top_passes):
        proofs = _with_proofs(blocks, proofs, levels)
    proofs = proofs.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof")
    for blocks in reversed(passes):
        proofs = _with_proofs(blocks, proofs.select("tree", "place", "proof"), levels)
    named = proofs.join(subroots.select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot")), "tree")
    found = root.first()
    return named.select("leaf_row.*", "subroot", F.lit(found and found["digest"]).cast("string").alias("root"), "proof")


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, and what they make of texts whose line breaks were deleted on the way (every second document)."""
    documents = read_table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", row_digest(*FIELDS).alias("leaf"), row_digest(*FIELDS[:-1], changed).alias("received"))
    proven = prove_documents(leaves).withColumn("folded_root", folded_digest("received", "proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
