"""Quality scores from a factorisation machine.

Features are hashed words, binned structure statistics and binned metadata
columns.  Besides one weight each, features have a short factor vector; the dot
product of two vectors is the weight of that pair.  All pairs are summed in
linear time, because twice their sum is the squared sum of the weighted vectors
less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_id import held_out
from tidemark.llm.quality_rules import TextBlock
from tidemark.llm.textbatch import FIRST_BYTES, sums, text_blocks, with_text_columns
from tidemark.llm.training import calibration, labelled_sample, sigmoid
from tidemark.sources.tables import read_table

WORD_SLOTS = 1 << 16
BINS = 24
STATISTICS_USED = 9
FACTORS = 8

_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGIT = np.isin(np.arange(256), range(48, 58))
_MARK = np.isin(np.arange(256), list(b"!#$%&*+/<=>?@[]^_{|}~"))


def _bins(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 in bins that are finer near 0."""
    return np.minimum((np.sqrt(np.clip(share, 0, 1)) * BINS).astype(np.int64), BINS - 1)


def features(data: np.ndarray, bounds: np.ndarray, metadata: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, slot, value) of every feature, sorted by row; each row's word values have length 1."""
    block = TextBlock(data, bounds)
    size = len(bounds) - 1
    text = np.repeat(np.arange(size, dtype=np.int64), block.n_words)
    keys, counts = np.unique(text * WORD_SLOTS + (block.words >> np.uint64(48)).astype(np.int64), return_counts=True)
    row, slot = keys // WORD_SLOTS, keys % WORD_SLOTS
    value = counts / np.sqrt(np.maximum(np.bincount(row, counts.astype(np.float64) ** 2, size), 1))[row]
    n_words, n_bytes = np.maximum(block.n_words, 1), np.maximum(np.diff(bounds), 1)
    levels = [
        _bins(sums(_UPPER[data], bounds) / n_bytes),
        _bins(sums(_DIGIT[data], bounds) / n_bytes),
        _bins(sums(_MARK[data], bounds) / n_bytes),
        _bins(sums(data == 0x0A, bounds) / n_words),
        _bins(block.repeated_words() / n_words),
        _bins(np.bincount(row, minlength=size) / n_words),
        _bins(sums(block.printed & FIRST_BYTES[data], bounds) / n_words / 30),
        np.minimum(np.log2(1 + block.n_words), BINS - 1).astype(np.int64),
        _bins(block.repeated_lines() / np.maximum(1, sums(data == 0x0A, bounds))),
        *(np.where(np.isfinite(m), np.minimum(np.log2(1 + np.maximum(m, 0)), BINS - 2), BINS - 1).astype(np.int64) for m in metadata),
    ]
    rows = np.concatenate([row, np.tile(np.arange(size), len(levels))])
    slots = np.concatenate([slot, *(WORD_SLOTS + k * BINS + level for k, level in enumerate(levels))])
    values = np.concatenate([value, np.full(size * len(levels), 0.5)])
    order = np.argsort(rows, kind="stable")
    return rows[order], slots[order], values[order]


@dataclass
class FactorisationMachine:
    weights: np.ndarray
    factors: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, row: np.ndarray, slot: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
        """Score of each row; every row has at least its structure features."""
        if not size:
            return np.zeros(0)
        starts = np.searchsorted(row, np.arange(size))
        vectors = self.factors[slot] * value[:, None]
        pairs = np.add.reduceat(vectors, starts) ** 2 - np.add.reduceat(vectors**2, starts)
        return self.offset + np.add.reduceat(self.weights[slot] * value, starts) + 0.5 * pairs.sum(axis=1)


def fit_factorisation_machine(documents: DataFrame, labels: DataFrame, target: str = "quality", metadata: Sequence[str] = ("n_chars",), max_rows: int = 4000, epochs: int = 12, allowed=None) -> FactorisationMachine:
    """Fit on about ``max_rows`` documents whose label ``target`` is 0 or 1.

    ``allowed`` (a condition over doc_id) restricts the rows that may teach.
    Every fourth row is held back for calibration.  With only one label or none,
    every text gets the smoothed share of label 1.
    """

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def listed(batch: pa.RecordBatch) -> list[pa.Array]:
            slots, values = [], []
            for low, high, data, bounds in text_blocks(batch.column(0)):
                row, slot, value = features(data, bounds, _numbers(batch, low, high))
                cuts = np.searchsorted(row, np.arange(1, high - low))
                slots += np.split(slot, cuts)
                values += np.split(value, cuts)
            return [pa.array(slots, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.float64()))]

        return listed

    sample = labelled_sample(_inputs(documents, metadata), labels, target, max_rows, allowed)
    names = ["text", *(f"__meta_{i}" for i in range(len(metadata)))]
    rows = with_text_columns(sample, "slots array<bigint>, amounts array<double>", start, ["doc_id", "__target"], names).toPandas().sort_values("doc_id", kind="stable")
    targets, size = rows["__target"].to_numpy(np.float64), len(rows)
    slots_in_all = WORD_SLOTS + (STATISTICS_USED + len(metadata)) * BINS
    random = np.random.default_rng(7)
    model = FactorisationMachine(np.zeros(slots_in_all), random.normal(0, 0.05, (slots_in_all, FACTORS)), 0.0)
    if len(set(targets)) < 2:
        share = (targets.sum() + 1) / (size + 2)
        model.factors[:] = 0
        model.shift = float(np.log(share / (1 - share)))
        return model
    lengths = rows["slots"].str.len().to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths)])
    slots, values = np.concatenate(rows["slots"].to_list()).astype(np.int64), np.concatenate(rows["amounts"].to_list()).astype(np.float64)
    fitted = np.flatnonzero(np.arange(size) % 4 != 3)
    balance = np.where(targets > 0, 0.5 / max(1e-9, targets[fitted].mean()), 0.5 / max(1e-9, 1 - targets[fitted].mean()))
    seen, seen_factors = np.full(slots_in_all, 1e-6), np.full((slots_in_all, FACTORS), 1e-6)

    def taken(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in chosen])
        return np.repeat(np.arange(len(chosen)), lengths[chosen]), slots[places], values[places]

    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(fitted), max(1, len(fitted) // 128)):
            row, slot, value = taken(chosen)
            error = (sigmoid(model.margins(row, slot, value, len(chosen))) - targets[chosen]) * balance[chosen] / len(chosen)
            vectors = model.factors[slot] * value[:, None]
            total = np.add.reduceat(vectors, np.searchsorted(row, np.arange(len(chosen))))
            push = error[row] * value
            used, place = np.unique(slot, return_inverse=True)
            step = np.bincount(place, push, len(used)) + 1e-5 * model.weights[used]
            seen[used] += step**2
            model.weights[used] -= 0.1 * step / np.sqrt(seen[used])
            slopes = push[:, None] * (total[row] - vectors)
            turn = np.stack([np.bincount(place, slopes[:, k], len(used)) for k in range(FACTORS)], axis=1) + 1e-4 * model.factors[used]
            seen_factors[used] += turn**2
            model.factors[used] -= 0.03 * turn / np.sqrt(seen_factors[used])
            model.offset -= 0.1 * error.sum()
    kept_back = np.setdiff1d(np.arange(size), fitted)
    model.slope, model.shift = calibration(model.margins(*taken(kept_back), len(kept_back)), targets[kept_back]) if len(kept_back) else (1.0, 0.0)
    return model


def _inputs(documents: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Key, text and metadata as numbers; a metadata column that is absent counts as unknown."""
    numbers = [(documents[c] if c in documents.columns else F.lit(None)).cast("double").alias(f"__meta_{i}") for i, c in enumerate(metadata)]
    return documents.select("doc_id", "text", *numbers)


def _numbers(batch: pa.RecordBatch, low: int, high: int) -> list[np.ndarray]:
    return [c.slice(low, high - low).fill_null(float("nan")).to_numpy(zero_copy_only=False) for c in batch.columns[1:]]


def score_quality(documents: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """Per doc_id, ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from 0.5 up).

    ``metadata`` must be what the model was fitted with.  A null or empty text is
    scored from its structure features alone.
    """

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        quick = FactorisationMachine(model.weights.astype(np.float32), model.factors.astype(np.float32), model.offset)

        def score(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [np.zeros(0)]
            for low, high, data, bounds in text_blocks(batch.column(0)):
                row, slot, value = features(data, bounds, _numbers(batch, low, high))
                found.append(sigmoid(model.slope * quick.margins(row, slot, value.astype(np.float32), high - low).astype(np.float64) + model.shift))
            scores = np.concatenate(found)
            return [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32), pa.int32())]

        return score

    names = ["text", *(f"__meta_{i}" for i in range(len(metadata)))]
    return with_text_columns(_inputs(documents, metadata), "score double, predicted int", start, ["doc_id"], names)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    documents = read_table(spark, folder, "documents")
    outside = held_out(F.col("doc_id"), 3, 1)
    model = fit_factorisation_machine(documents, read_table(spark, folder, "labels"), allowed=~outside)
    return score_quality(documents, model).select("doc_id", outside.alias("held_out"), "score", "predicted")
