"""Quality rules: text statistics with fixed limits, then a calibrated linear model.

The model is a logistic regression over hashed word n-grams (one and two words)
and character n-grams (one to three bytes, case kept).  Its margins are turned
into probabilities on rows that it was not fitted to, and compared with a fixed
threshold.  Whole texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.textbatch import FIRST_BYTES, PRINTED, Hasher, mixed, runs, sums, text_blocks, windows, with_text_columns
from tidemark.llm.training import calibration, labelled_sample, sigmoid
from tidemark.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Documents whose probability of good quality is below this are not kept.
KEEP_PROBABILITY = 0.2

WORD_SLOTS = 1 << 15
CHAR_SLOTS = 1 << 14

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class TextBlock:
    """Words, lines and hashes of a block of texts, found once for all rules and features."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self.printed = PRINTED[data]
        starts, ends = runs(self.printed, bounds)
        self.hasher = Hasher(data)
        self.words = self.hasher.of(starts, ends)
        self.starts = starts
        #: The words of text i are word_bounds[i] up to word_bounds[i + 1].
        self.word_bounds = np.searchsorted(starts, bounds)
        self.n_words = np.diff(self.word_bounds)

    def inner_windows(self, length: int) -> np.ndarray:
        """Places of windows of ``length`` words that stay within one text."""
        ends = np.repeat(self.word_bounds[1:], self.n_words)
        return np.flatnonzero(np.arange(len(self.words)) + length <= ends)

    def repeated_words(self, length: int = REPEAT_WINDOW) -> np.ndarray:
        """Per text, the words that lie in word windows found twice or more in it."""
        places = self.inner_windows(length)
        if not len(places):
            return np.zeros(len(self.n_words), np.int64)
        text = np.repeat(np.arange(len(self.n_words), dtype=np.uint64), self.n_words)[places]
        keys = windows(self.words, length)[places] ^ mixed(text + np.uint64(1))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        covered = np.zeros(len(self.words), bool)
        if len(twice):
            at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            found = places[twice[at] == keys]
            for k in range(length):
                covered[found + k] = True
        return sums(covered, self.word_bounds)

    def repeated_lines(self) -> np.ndarray:
        """Per text, the lines with a word that equal an earlier line."""
        cuts = np.flatnonzero(self.data == 0x0A)
        filled = np.flatnonzero(np.diff(self.bounds))
        starts = np.sort(np.concatenate([self.bounds[filled], cuts + 1]))
        ends = np.sort(np.concatenate([cuts, self.bounds[filled + 1]]))
        written = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[written], ends[written]
        text = np.searchsorted(self.bounds, starts, "right") - 1
        keys = self.hasher.of(starts, ends) ^ mixed(text.astype(np.uint64) + np.uint64(1))
        first = np.unique(keys, return_index=True)[1]
        size = len(self.n_words)
        return np.bincount(text, minlength=size) - np.bincount(text[first], minlength=size)

    def statistics(self) -> list[np.ndarray]:
        """The columns of ``STATISTICS``."""
        return [
            self.n_words,
            sums(self.printed & FIRST_BYTES[self.data], self.bounds),
            sums(_SYMBOLS[self.data], self.bounds),
            self.repeated_lines(),
            self.repeated_words(),
        ]

    def grams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """(slot, bounds) of each feature group; every occurrence is one entry."""
        words = (self.words >> np.uint64(49)).astype(np.int32)
        places = self.inner_windows(2)
        pairs = (windows(self.words, 2)[places] >> np.uint64(49)).astype(np.int32) if len(places) else np.zeros(0, np.int32)
        groups = [(words, self.word_bounds), (pairs, np.searchsorted(places, self.word_bounds))]
        code = np.zeros(len(self.data), np.uint32)
        for length in (1, 2, 3):
            code = code[: max(0, len(self.data) - length + 1)] * np.uint32(257) + self.data[length - 1 :] + np.uint32(1)
            slots = ((code * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int32) + WORD_SLOTS
            # The few n-grams that reach into the next text count for the text they begin in.
            groups.append((slots, np.minimum(self.bounds, len(slots))))
        return groups


@dataclass
class LinearModel:
    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def probabilities(self, block: TextBlock) -> np.ndarray:
        margin = np.full(len(block.n_words), self.offset)
        for slots, bounds in block.grams():
            margin += sums(self.weights[slots], bounds) / np.maximum(np.diff(bounds), 1)
        return sigmoid(self.slope * margin + self.shift)


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = 3000, steps: int = 40, penalty: float = 1e-5) -> LinearModel:
    """Fit on about ``max_rows`` documents with a 0 or 1 in ``labels.quality``.

    Every fourth row is held back for calibration.  With no labelled row, or
    only one label, the model gives every text the smoothed share of label 1.
    """

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def shares(batch: pa.RecordBatch) -> list[pa.Array]:
            slots, values = [], []
            for _, _, data, bounds in text_blocks(batch.column(0)):
                groups = TextBlock(data, bounds).grams()
                for i in range(len(bounds) - 1):
                    total = np.zeros(WORD_SLOTS + CHAR_SLOTS, np.float32)
                    for found, cuts in groups:
                        own = found[cuts[i] : cuts[i + 1]]
                        total += np.bincount(own, minlength=len(total)) / max(len(own), 1)
                    slots.append(np.flatnonzero(total).astype(np.int32))
                    values.append(total[slots[-1]])
            return [pa.array(slots, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]

        return shares

    sample = labelled_sample(documents.select("doc_id", "text"), labels, "quality", max_rows)
    rows = with_text_columns(sample, "slots array<int>, shares array<float>", start, carry=["doc_id", "__target"]).toArrow().sort_by("doc_id").combine_chunks()
    targets = rows["__target"].to_numpy().astype(np.float64)
    weights = np.zeros(WORD_SLOTS + CHAR_SLOTS, np.float32)
    if len(set(targets)) < 2:
        share = (targets.sum() + 1) / (len(targets) + 2)
        return LinearModel(weights, 0.0, 1.0, float(np.log(share / (1 - share))))
    # Flat arrays of small numbers: the sample has millions of entries, and the driver holds them all.
    slots, shares = (pc.list_flatten(rows[name]).to_numpy() for name in ("slots", "shares"))
    row = np.repeat(np.arange(len(targets), dtype=np.int32), pc.list_value_length(rows["slots"]).to_numpy())
    fitted = np.arange(len(targets)) % 4 != 3
    # Both labels weigh the same, since bad documents are rare.
    weight = np.where(targets > 0, 0.5 / max(1, targets[fitted].sum()), 0.5 / max(1, (1 - targets[fitted]).sum())) * fitted
    offset, squares, offset_squares = 0.0, np.full(len(weights), 1e-12), 1e-12
    for _ in range(steps):
        margin = np.bincount(row, shares * weights[slots], len(targets)) + offset
        error = (sigmoid(margin) - targets) * weight
        gradient = np.bincount(slots, shares * error[row], len(weights)) + penalty * weights
        squares += gradient**2
        offset_squares += error.sum() ** 2
        weights -= (gradient / np.sqrt(squares)).astype(np.float32)
        offset -= 0.3 * error.sum() / np.sqrt(offset_squares)
    margin = np.bincount(row, shares * weights[slots], len(targets)) + offset
    slope, shift = calibration(margin[~fitted], targets[~fitted])
    return LinearModel(weights, offset, slope, shift)


def apply_quality_rules(documents: DataFrame, model: LinearModel, carry: list[str] | None = None, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """``documents`` with text statistics, ``base_failed``, ``quality_probability`` and ``kept``.

    Words are runs of characters other than space and the control characters
    0x09-0x0D.  A text fails the fixed limits with fewer than 10 words, or when
    over a fifth of its words lie in repeated five-word windows.  A null text
    has no words, so it fails.  ``kept`` also asks for the model's probability.
    """

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def judge(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [[np.zeros(0, np.int64)] * 5 + [np.zeros(0)]]
            for _, _, data, bounds in text_blocks(batch.column(0)):
                block = TextBlock(data, bounds)
                found.append([*block.statistics(), model.probabilities(block)])
            *counts, probability = (np.concatenate(x) for x in zip(*found))
            failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
            return [*(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(probability, pa.float64()), pa.array(~failed & (probability >= keep_probability))]

        return judge

    return with_text_columns(documents, f"{STATISTICS}, base_failed boolean, quality_probability double, kept boolean", start, carry)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(documents, read_table(spark, folder, "labels"))
    return apply_quality_rules(documents, model, carry=["doc_id"])
