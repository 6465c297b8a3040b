"""Licence notices in documents, by an exact set-similarity join with templates.

Texts are cut into overlapping blocks of words, so that every short passage lies
whole in one of them.  A block matches a template when it holds at least a given
share of the template's distinct words.  Template words are put in order of
their frequency in the whole corpus, rarest first.  A block can only match if it
holds one of the template's first (rarest) words, has enough words, and has
enough of them after the first common one.  Blocks that pass are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import letter_words
from tidemark.llm.textbatch import text_blocks, with_text_columns
from tidemark.sources.tables import read_table

#: Words from one block to the next, at least; a block is twice as long.
STEP_WORDS = 64


@dataclass(frozen=True)
class Template:
    """``share`` of the distinct words must be present; an ``exact`` one must also stand word by word."""

    label: str
    text: str
    share: float = 0.8
    exact: bool = False


#: Phrases that count wherever their words stand next to each other.
PHRASES = (
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
)

#: Opening or key sentences of common licences and notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2.0", 0.9),
    Template("mit", "released under the mit license", 1.0),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3", 0.9),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("cc-by-nc", "licensed under cc by nc 4.0", 1.0),
    Template("cc-by-sa", "licensed under cc by sa 4.0", 1.0),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
)


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return letter_words(data, np.array([0, len(data)]))[0]


class _Vocabulary:
    """Distinct template words, found in texts by their hashes."""

    def __init__(self, templates: Sequence[Template]):
        self.hashes = np.unique(np.concatenate([_words(t.text) for t in templates]))

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of template words in ``words``, and which word each is."""
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        found = np.flatnonzero(self.hashes[at] == words)
        return found, at[found]


def _blocks(cuts: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, end word) of the blocks of all texts; any ``step`` words in a row lie whole in one of them."""
    sizes = np.diff(cuts)
    counts = np.where(sizes > 0, np.maximum(1, -(-sizes // step) - 1), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = cuts[text] + step * (np.arange(len(text)) - (np.cumsum(counts) - counts)[text])
    return text, first, np.minimum(first + 2 * step, cuts[text + 1])


def word_frequencies(documents: DataFrame, templates: Sequence[Template]) -> np.ndarray:
    """How often each template word occurs in all texts."""
    vocabulary = _Vocabulary(templates)

    def count(batches):
        total = np.zeros(len(vocabulary.hashes), np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                total += np.bincount(vocabulary.places(letter_words(data, bounds)[0])[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(vocabulary.hashes), np.int64)
    total[counts["word"].to_numpy(int)] = counts["n"]
    return total


class _Join:
    """Finds the (block, template) pairs whose common words reach the template's share.

    ``templates`` have at most ``step`` words; the words of ``vocabulary`` have these ``frequencies``.
    """

    def __init__(self, templates: Sequence[Template], step: int, vocabulary: _Vocabulary, frequencies: np.ndarray):
        self.templates, self.step, self.vocabulary = templates, step, vocabulary
        self.rank = np.empty(len(frequencies), np.int64)
        self.rank[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies))
        self.sequences = [_words(t.text) for t in templates]
        self.sets = [np.sort(self.rank[np.searchsorted(self.vocabulary.hashes, np.unique(s))]) for s in self.sequences]
        self.needed = [ceil(t.share * len(s) - 1e-9) for t, s in zip(templates, self.sets)]
        self.by_prefix: dict[int, list[tuple[int, int]]] = {}
        for number, (ranks, needed) in enumerate(zip(self.sets, self.needed)):
            for position, rank in enumerate(ranks[: len(ranks) - needed + 1].tolist()):
                self.by_prefix.setdefault(rank, []).append((number, position))
        self.leading = np.isin(np.arange(len(frequencies)), list(self.by_prefix))

    def matches(self, words: np.ndarray, cuts: np.ndarray):
        """(text, first word, end word, template, share of its words) of each match."""
        places, ids = self.vocabulary.places(words)
        ranks = self.rank[ids]
        text, first, end = _blocks(cuts, self.step)
        low, high = np.searchsorted(places, first), np.searchsorted(places, end)
        leads = np.concatenate([[0], np.cumsum(self.leading[ranks])])
        for b in np.flatnonzero(leads[high] > leads[low]).tolist():
            own = np.unique(ranks[low[b] : high[b]])
            tried = set()
            for at, rank in enumerate(own.tolist()):
                for number, position in self.by_prefix.get(rank, ()):
                    needed, ranked = self.needed[number], self.sets[number]
                    if number in tried or len(own) < needed:
                        continue
                    tried.add(number)
                    # No more words can be common than stand from the first common one on, on either side.
                    if min(len(ranked) - position, len(own) - at) < needed:
                        continue
                    common = len(np.intersect1d(ranked, own, assume_unique=True))
                    if common >= needed:
                        yield int(text[b]), int(first[b]), int(end[b]), number, common / len(ranked)


def _joins(templates: Sequence[Template], frequencies: np.ndarray) -> list[_Join]:
    """One join for each size of block, so that long templates don't widen the search for short ones."""
    by_step: dict[int, list[Template]] = {}
    for template in templates:
        by_step.setdefault(max(STEP_WORDS, 1 << (len(_words(template.text)) - 1).bit_length()), []).append(template)
    vocabulary = _Vocabulary(templates)
    return [_Join(group, step, vocabulary, frequencies) for step, group in by_step.items()]


def scan_licenses(documents: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES, carry: list[str] | None = None) -> DataFrame:
    """``documents`` with the licence phrases and notices of each whole text.

    Adds n_words, places (array of the first words of ``phrases``, from 0),
    phrase_labels and labels (sorted and distinct), and score: the largest share
    of a template's words found, 0 without a match.  A null text has no words.
    Templates may have any length, and need at least one word.
    """
    templates = [*phrases, *notices]
    if not all(len(_words(t.text)) for t in templates):
        raise ValueError("a template needs at least one word")
    joins = _joins(templates, word_frequencies(documents, templates))

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def scan(batch: pa.RecordBatch) -> list[pa.Array]:
            sizes, places, phrase_labels, labels, scores = [np.zeros(0, np.int64)], [], [], [], []
            for low, high, data, bounds in text_blocks(batch.column(0)):
                words, cuts = letter_words(data, bounds)
                sizes.append(np.diff(cuts))
                found = [(set(), set(), set(), [0.0]) for _ in range(high - low)]
                for join, (text, first, end, number, share) in ((j, m) for j in joins for m in j.matches(words, cuts)):
                    template, sequence = join.templates[number], join.sequences[number]
                    at, exact, named, shares = found[text]
                    if template.exact:
                        begin = np.arange(first, end - len(sequence) + 1)
                        for k, word in enumerate(sequence):
                            begin = begin[words[begin + k] == word]
                        if not len(begin):
                            continue
                        at.update((template.label, int(p - cuts[text])) for p in begin)
                        exact.add(template.label)
                    named.add(template.label)
                    shares.append(share)
                places += [sorted(p for _, p in f[0]) for f in found]
                phrase_labels += [sorted(f[1]) for f in found]
                labels += [sorted(f[2]) for f in found]
                scores += [max(f[3]) for f in found]
            strings = pa.list_(pa.string())
            return [pa.array(np.concatenate(sizes)), pa.array(places, pa.list_(pa.int64())), pa.array(phrase_labels, strings), pa.array(labels, strings), pa.array(scores, pa.float64())]

        return scan

    return with_text_columns(documents, "n_words long, places array<bigint>, phrase_labels array<string>, labels array<string>, score double", start, carry)


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = scan_licenses(read_table(spark, folder, "documents"), carry=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.concat_ws(",", "phrase_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
