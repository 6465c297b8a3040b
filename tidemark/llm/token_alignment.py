"""Align the tokens of two tokenizers over the same bytes, and count what stands for what.

Both tokenizers cut a text's bytes.  Tokens that overlap belong together, and
a group ends where a token of either side ends at the same byte.  Groups are
found by pointer jumping: every token points to the farthest token to its right
that it overlaps, and all pointers are doubled until each leads to the last
token of its group.

A pair of ids is linked as often as such tokens overlap in the whole corpus.
These counts are joined to the blocks of documents that hold a pair, so neither
the corpus' table of pairs nor its tokens are ever gathered or broadcast.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidemark.llm.textbatch import sums
from tidemark.llm.tokens import Lexicon, Lists, bounds, byte_letters, string_blocks, tokenizer_file
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

#: Text of the documents that share a row while pairs are counted.
BLOCK_BYTES = 1 << 20

#: Between two words no token of either tokenizer goes on: a single space with printed characters around it.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _ragged(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(lengths.sum())), lengths


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the last token (of side A) of its group; tokens are given by the bytes where they end."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    to = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b]) if n else np.zeros(0, np.int64)
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to[:n], to[n:]
        to = further


class _Aligner:
    """Aligned words; a word is given without the space before it, which both tokenizers count to it."""

    def __init__(self, vocabulary_a: bytes, vocabulary_b: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_buffer(vocabulary_a), sentencepiece.SentencePieceProcessor(model_proto=vocabulary_b)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        named = {i: token for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.bytes_a = [bytes(letters.get(c, 0x3F) for c in named.get(i, "")) for i in range(max(named) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([*map(len, t)], np.int64) for t in (self.bytes_a, self.bytes_b))
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.lexicon = Lexicon(self._reset, self._learn)

    def _reset(self) -> None:
        self.pairs, self.groups = Lists(np.int64), []
        self.counts = np.zeros((0, 5), np.int64)  # those of _COUNTS, and whether the word has no tokens on one side

    def _learn(self, words: list[str]) -> None:
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        ids_b = self.b.encode(words, num_threads=1)
        for i, word in enumerate(words):
            whole = b" " + word.encode()
            if b"".join(map(self.bytes_a.__getitem__, ids_a[i])) != whole or b"".join(map(self.bytes_b.__getitem__, ids_b[i])) != whole:
                ids_a[i] = ids_b[i] = []
        (flat_a, n_a), (flat_b, n_b) = _ragged(ids_a), _ragged(ids_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[flat_a]), np.cumsum(self.sizes_b[flat_b])
        last_a, last_b = group_ends(ends_a, ends_b)
        links = np.union1d(ends_a, ends_b)  # each stretch between two ends is what one pair shares
        pairs = flat_a[np.searchsorted(ends_a, links)] << 32 | flat_b[np.searchsorted(ends_b, links)]
        word_ends = np.concatenate([[0], ends_a])[bounds(n_a)]
        n_links = np.diff(np.searchsorted(links, word_ends, "right"))
        terminal = last_a == np.arange(len(last_a))
        n_groups = np.diff(bounds(terminal)[bounds(n_a)])
        self.pairs.extend(pairs, n_links)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links, n_a == 0], axis=1)])
        self.groups += self._written(flat_a, last_a, flat_b, last_b, n_groups)

    def _written(self, flat_a: np.ndarray, last_a: np.ndarray, flat_b: np.ndarray, last_b: np.ndarray, n_groups: np.ndarray) -> list[str]:
        """Per word, its groups as ``a1,a2|b1;a3|b2``."""
        side = np.repeat([0, 1], [len(flat_a), len(flat_b)])
        group = np.concatenate([last_a, last_b])
        order = np.lexsort([side, group])
        group, side = group[order], side[order]
        new_group = np.diff(group, append=-1) != 0
        mark = np.where(new_group, ";", np.where(np.diff(side, append=0) != 0, "|", ","))
        names = map(self.names.__getitem__, np.concatenate([flat_a, flat_b])[order].tolist())
        groups = "".join(chain.from_iterable(zip(names, mark.tolist()))).split(";")
        ends = bounds(n_groups).tolist()
        return [";".join(groups[low:high]) for low, high in zip(ends, ends[1:])]


def _packed(lengths: np.ndarray, numbers: np.ndarray) -> bytes:
    """Lists of small numbers, flat, in few bytes: a block is stored once and shuffled once."""
    lists = pa.ListArray.from_arrays(pa.array(bounds(lengths).astype(np.int32)), pa.array(numbers.astype(np.min_scalar_type(numbers.max(initial=0)))))
    batch = pa.RecordBatch.from_arrays([lists], names=["lists"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of all lists, and their numbers."""
    lists = pa.ipc.open_stream(data).read_next_batch().column(0)
    return lists.offsets.to_numpy(), lists.values.to_numpy()


@lru_cache(maxsize=1)
def _aligner(vocabulary_a: bytes, vocabulary_b: bytes) -> _Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Aligner(vocabulary_a, vocabulary_b)


def _aligned_blocks(documents: DataFrame, tokenizer_a: str | None, tokenizer_b: str | None, digests: bool, block_bytes: int) -> DataFrame:
    """One row per block of documents: a list for each result column, the pairs in it, and which document has which of them."""
    context = documents.sparkSession.sparkContext
    vocabularies = context.broadcast((tokenizer_file(tokenizer_a, "byte_bpe_50k.json"), tokenizer_file(tokenizer_b, "piece_bpe_32k.model")))
    read = documents.select("doc_id", "text")
    lists = StructType([StructField("doc_id", ArrayType(read.schema["doc_id"].dataType)), *StructType.fromDDL(", ".join(f"{c} array<long>" for c in _COUNTS) + f", {'groups_sha256' if digests else 'groups'} array<string>")])
    # pairs and links: ids of A and B in one number, and how often they are linked in the block.
    # linked: of each document, the places in ``pairs`` of all its links, packed.
    out = StructType([*lists, *StructType.fromDDL("pairs array<long>, links array<long>, linked binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies.value)
        for batch in batches:
            for low, high, texts in string_blocks(batch.column(1), block_bytes):
                parts = [_CUT.split(text) if text else [] for text in texts]
                upto = bounds(np.fromiter(map(len, parts), np.int64, len(parts)))
                numbers = aligner.lexicon.numbers(list(chain.from_iterable(parts)))
                counts = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(aligner.counts[numbers], axis=0)])
                counts = counts[upto[1:]] - counts[upto[:-1]]
                whole = counts[:, 4] == 0
                counts[~whole] = 0
                used = np.repeat(whole, np.diff(upto))
                groups = [";".join(map(aligner.groups.__getitem__, numbers[i:j].tolist())) if n else "" for n, i, j in zip(counts[:, 0], upto, upto[1:])]
                if digests:
                    groups = [sha256(g.encode()).hexdigest() if g else "" for g in groups]
                flat, _ = aligner.pairs.take(numbers[used])
                pairs, places, links = np.unique(flat, return_inverse=True, return_counts=True)
                column = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                linked = pa.array([_packed(counts[:, 3], places)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [column(batch.column(0).slice(low, high - low)), *[column(pa.array(np.ascontiguousarray(counts[:, k]))) for k in range(4)], column(pa.array(groups, pa.string())),
                     column(pa.array(pairs)), column(pa.array(links)), linked],
                    names=out.names,
                )
        aligner.lexicon.clear()  # the next stages need the memory

    # A checkpoint is read row by row; a Parquet reader would hold many of these large rows at once.
    checkpoint_root(documents.sparkSession)
    return read.mapInArrow(run, out).withColumn("block", F.monotonically_increasing_id()).checkpoint()


def _linked_ids(blocks: DataFrame) -> DataFrame:
    """(pair, count, best): links of each pair in all blocks, and whether none of B's id has more."""
    entries = blocks.select(F.inline(F.arrays_zip("pairs", "links"))).toDF("pair", "links")
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = entries.groupBy("pair").agg(F.sum("links").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_b))


def align_tokenizers(documents: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None, digests: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens, groups and links of every text, and how common its links are in the corpus.

    ``tokenizer_a`` is a byte-level vocabulary file of the ``tokenizers`` library
    that splits words as byte_bpe_50k.json does, ``tokenizer_b`` a
    ``sentencepiece`` model whose pieces have spaces only at their start; by
    default they are taken from the folder TOKENIZER_DIR.  Both read the text
    after one more space.

    Columns: doc_id; n_a, n_b, n_groups and n_links; ``groups``, the ids as
    ``a1,a2|b1;a3|b2``, or their SHA-256 if ``digests``; n_best, the links whose
    pair is the most frequent one of its B id; count_sum, the corpus-wide counts
    of the links' pairs added up.  Texts that are null or empty, or whose bytes a
    tokenizer does not give back, have zeros and no groups.
    """
    blocks = _aligned_blocks(documents, tokenizer_a, tokenizer_b, digests, block_bytes)
    entries = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    found = entries.join(_linked_ids(blocks), "pair").groupBy("block").agg(F.collect_list(F.struct("place", "count", "best")).alias("found"))
    kept = [c for c in blocks.columns if c not in ("block", "pairs", "links", "linked")]
    joined = blocks.select("block", *kept, "linked").join(found, "block", "left").drop("block")
    out = StructType([*[StructField(c, blocks.schema[c].dataType.elementType) for c in kept], *StructType.fromDDL("n_best long, count_sum long")])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ends, places = _unpacked(batch.column("linked")[i].as_py())
                found = batch.column("found")[i].values
                values = [batch.column(c)[i].values for c in kept]
                totals = [pa.array(np.zeros(len(values[0]), np.int64))] * 2
                if found is not None:
                    place, count, best = (x.to_numpy(zero_copy_only=False) for x in found.flatten())
                    for k, value in enumerate((best.astype(np.int64), count)):
                        of_pair = np.zeros(len(found), np.int64)
                        of_pair[place] = value
                        totals[k] = pa.array(sums(of_pair[places], ends))
                yield pa.RecordBatch.from_arrays([*values, *totals], names=out.names)

    return joined.mapInArrow(add_up, out)


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece tokenizer over all documents."""
    return align_tokenizers(read_table(spark, folder, "documents"))
