"""Token alignment, the Merkle manifest and packing against plain Python versions, on small invented rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import manifest, packing, token_alignment, tokens
from tidemark.session import checkpoint_root

# Made up for these tests: white space of all kinds, marks of the vocabularies, long and short texts.
TEXTS = [None, "", " ", "  ", "a  b", "a\n b", "a \n b", "\n\n  x", "x  y", "x  y", "x \x1c y", "▁a", "a ▁ b", "<s> </s> <unk> <0x41>", "<|endoftext|> hi", "don't  you'll\tgo ", "Word, word. WORD... a.b, It's, x1, ,. İ. ß, été, Été. où ñandú 漢字, ΣΑΣ σας e\u0301te\u0301 ǅ ﬁn", "ë ̈x", "\U0001f600 \U0001f600\U0001f600", "a\x00b c", "x" * 5000, "ａ ﬁ", "  lead", "trail  ", "　 a 　", "The quick brown fox jumps over the lazy dog. " * 400]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def walked(ends_a, ends_b):
    """(a, b) of every overlapping pair, and the bytes where both sides end, by walking both sides."""
    a = b = 0
    links, common = [(0, 0)], []
    while True:
        if ends_a[a] == ends_b[b]:
            common.append(ends_a[a])
            if a + 1 == len(ends_a):
                return links, common
            a, b = a + 1, b + 1
        elif ends_a[a] < ends_b[b]:
            a += 1
        else:
            b += 1
        links.append((a, b))


def test_alignment_equals_a_walk_over_both_token_lists(documents):
    first, second = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    aligned, total = {}, Counter()
    for key, text in enumerate(TEXTS):
        ids_a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = second.encode(text) if text else []
        bytes_a = [bytes(tokens.byte_letters()[c] for c in first.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            aligned[key] = ([], [], [], "")
            continue
        ends_a, ends_b = (np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b))
        links, common = walked(ends_a, ends_b)
        of = lambda ids, ends, low, high: ",".join(str(i) for i, e in zip(ids, ends) if low < e <= high)
        groups = ";".join(f"{of(ids_a, ends_a, low, high)}|{of(ids_b, ends_b, low, high)}" for low, high in zip([0, *common], common))
        aligned[key] = (ids_a, ids_b, [(ids_a[a], ids_b[b]) for a, b in links], groups)
        total.update(aligned[key][2])
    highest = {}
    for (_, b), n in total.items():
        highest[b] = max(n, highest.get(b, 0))
    found = {r.doc_id: r for r in token_alignment.align_tokenizers(documents.coalesce(1), digests=False, block_bytes=60).collect()}
    assert len(found) == len(TEXTS) and sum(bool(a[0]) for a in aligned.values()) > 15
    for key, (ids_a, ids_b, links, groups) in aligned.items():
        row = found[key]
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (len(ids_a), len(ids_b), len(links), groups), TEXTS[key]
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (row.n_best, row.count_sum) == (sum(total[x] == highest[x[1]] for x in links), sum(total[x] for x in links))


def test_alignment_stores_less_than_the_texts(spark):
    generator = np.random.default_rng(5)
    # Made-up words of three syllables, most of them rare.
    syllables = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "in", "or", "u")]
    words = np.array(["".join(generator.choice(syllables, 3)) for _ in range(60000)])
    texts = [" ".join(generator.choice(words, 600)) for _ in range(400)]
    folder = Path(urlparse(checkpoint_root(spark)).path)
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = stored()
    token_alignment.align_tokenizers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    assert 0 < stored() - before < sum(map(len, texts))


def test_groups_of_long_chains_converge():
    ends_a, ends_b = np.arange(2, 4002, 2), np.append(np.arange(1, 4000, 2), 4000)
    last_a, last_b = token_alignment.group_ends(ends_a, ends_b)
    assert set(last_a) == set(last_b) == {len(ends_a) - 1}


def merkle(nodes):
    """Root of ``nodes`` and each node's (left, right) siblings up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            path.append(("".join(nodes[k - k % 3 : k]), "".join(nodes[k + 1 : k - k % 3 + 3])))
        at = [k // 3 for k in at]
        nodes = [sha256("".join(nodes[i : i + 3]).encode()).hexdigest() for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 7])
def test_proofs_equal_those_of_plain_trees(spark, levels):
    ids = [-(1 << 63), -65, -64, -1, 0, 1, 62, 63, 64, 65, 4000, (1 << 63) - 1, *range(100, 160)]
    rows = [(i, s, f"text {i} {s}") for k, s in enumerate([None, "", "b", "é", "B"]) for i in ids[: 1 + k * 18]]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").select("doc_id", "source", manifest.row_digest("doc_id", "source", "text").alias("leaf"))
    found = {(r.source, r.doc_id): r for r in manifest.prove_documents(leaves, levels).withColumn("folded", manifest.folded_digest("leaf", "proof")).collect()}
    trees = {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(r[0] for r in rows if r[1] == source)
        trees[source] = own, *merkle([found[source, i].leaf for i in own])
    root, above = merkle([t[1] for t in trees.values()])
    for (source, (own, subroot, paths)), rest in zip(trees.items(), above):
        for i, path in zip(own, paths):
            row = found[source, i]
            assert [tuple(level) for level in row.proof] == path + rest
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
    assert len(found) == len(rows)


def test_leaf_digest_separates_fields(spark):
    row = spark.createDataFrame([(7, None, "aé")], "doc_id long, source string, text string").select(manifest.row_digest("doc_id", "source", "text")).first()
    assert row[0] == sha256("1:7-3:aé".encode()).hexdigest()


def test_rows_that_share_an_id_and_source(spark):
    rows = [(1, "s", "a"), (1, "s", "a"), (1, "s", "b"), (None, "s", "c"), (2, None, "d")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    found = manifest.prove_documents(leaves).withColumn("ok", manifest.folded_digest("leaf", "proof") == F.col("root")).collect()
    assert sorted((r.leaf, r.ok) for r in found) == [("a", True), ("b", False), ("c", True), ("d", True)]


def test_packed_pieces_hold_every_id_once(documents):
    encoder = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces = packing.pack_pieces(packing.token_pieces(documents, capacity=64), 64).cache()
    expected = {k: np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for k, text in enumerate(TEXTS)}
    found, places = {}, {}
    for row in pieces.orderBy("doc_id", "start").collect():
        assert row.start * 4 == len(found.get(row.doc_id, b"")) and row.length * 4 == len(row.ids) and row.doc_tokens * 4 == len(expected[row.doc_id])
        found[row.doc_id] = found.get(row.doc_id, b"") + row.ids
        places.setdefault(row.sequence_id, []).append((row.offset, row.length, bytes(row.ids)))
    assert found == expected
    for place in places.values():
        assert [o for o, _, _ in sorted(place)] == [sum(n for _, n, _ in sorted(place)[:k]) for k in range(len(place))]
        assert sum(n for _, n, _ in place) <= 64
    joined = {r.sequence_id: (r.n_tokens, bytes(r.ids)) for r in packing.packed_sequences(pieces).collect()}
    assert joined == {k: (sum(n for _, n, _ in p), b"".join(ids for _, _, ids in sorted(p))) for k, p in places.items()}


def test_plans_leave_little_padding():
    generator = np.random.default_rng(3)
    for lengths in (generator.integers(1, 2049, 20_000), generator.geometric(0.005, 20_000).clip(1, 2048), np.full(999, 700)):
        histogram = Counter(lengths.tolist())
        plan = packing.plan_sequences(histogram)
        # Place every piece one by one and look for overlaps.
        filled = Counter()
        for length, count in histogram.items():
            rows = plan[plan[:, 0] == length]
            for rank in range(count):
                _, first, sequence, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
                filled[int(sequence + rank - first), int(offset)] = length
        ends = Counter()
        for (sequence, offset), length in sorted(filled.items()):
            assert ends[sequence] == offset
            ends[sequence] += length
        assert len(filled) == len(lengths) and max(ends.values()) <= 2048
        best = -(-sum(lengths) // 2048) if lengths[0] != 700 or len(set(lengths.tolist())) > 1 else 500
        assert len(ends) <= best * 1.01 + 1


def test_a_full_lexicon_starts_anew(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PARTS", 3)
    encoder = tokens.WordEncoder(tokens.tokenizer_file(None, "word_bpe_49k.json"))
    for text in ("one two three four", "five six", "one two", "seven"):
        ids, lengths = encoder.encode([text, None])
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and lengths.tolist() == [len(ids), 0]
