"""Language identification with string kernels.

A text is the set of its letter n-grams of one to three bytes (a blended
spectrum, presence only).  Two texts are compared by the normalised size of
their common set.  Nystroem landmarks, drawn from every language, stand in for
the full kernel matrix; one-versus-rest kernel ridge regression gives each
language a score.  Scoring a batch is two matrix products.

A long text holds nearly every short n-gram of any language, so texts are
compared in pieces of 2,000 bytes.  The scores of all pieces of a text are
averaged by their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbatch import LETTERS, LOWER, text_blocks, with_text_columns
from tidemark.sources.tables import read_table

UNDETERMINED = "und"
GRAM_LENGTHS = (1, 2, 3)
DIMENSIONS = 1 << 14
PIECE_BYTES = 2000
#: Rows of one presence matrix, which bounds a task's memory.
ROWS_AT_ONCE = 512

# Letters keep their lower-case byte; digits, signs and white space become one separator.
_LETTER_BYTES = np.where(LETTERS[LOWER] & ~np.isin(np.arange(256), range(0x30, 0x3A)), LOWER, 0x20).astype(np.uint8)


def pieces(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the pieces of all texts, and each text's first piece; an empty text is one empty piece."""
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-sizes // PIECE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(sizes)), counts)
    part = np.arange(first[-1]) - first[text]
    return np.append(bounds[text] + part * sizes[text] // counts[text], bounds[-1]), first[:-1]


def gram_presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text: 1 for each hashed n-gram that it holds."""
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    letters = _LETTER_BYTES[data].astype(np.uint32)
    found = np.zeros((len(bounds) - 1, DIMENSIONS), np.uint8)
    code = np.zeros(len(letters), np.uint32)
    for length in range(1, max(GRAM_LENGTHS) + 1):
        code = code[: len(letters) - length + 1] * np.uint32(257) + letters[length - 1 :] + np.uint32(1)
        if length not in GRAM_LENGTHS:
            continue
        place = (code * np.uint32(2654435761)) >> np.uint32(18)
        for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            found[row, place[low : max(low, high - length + 1)]] = 1
    return found


def has_letter(texts: pa.Array, data: np.ndarray, bounds: np.ndarray, low: int) -> np.ndarray:
    """True for texts with a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum((LOWER[data] >= 0x61) & (LOWER[data] <= 0x7A))])
    found = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
    for row in np.flatnonzero(~found & (bounds[1:] > bounds[:-1])):
        found[row] = any(map(str.isalpha, texts[low + int(row)].as_py()))
    return found


@dataclass
class LanguageModel:
    """Landmark n-gram sets (packed bits) and one weight column per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """For each row of n-grams: a score per language, then the largest share of them that one landmark holds."""
        landmarks = np.unpackbits(self.landmarks, axis=1).astype(np.float32)
        across = np.ascontiguousarray(landmarks.T)
        sizes = landmarks.sum(axis=1)

        def score(found: np.ndarray) -> np.ndarray:
            alike = kernel(found, across, sizes)
            held = (alike * np.sqrt(sizes)).max(axis=1) / np.sqrt(np.maximum(found.sum(axis=1), 1))
            return np.column_stack([alike @ self.weights, held])

        return score


def kernel(found: np.ndarray, across: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Common n-grams over the geometric mean of both set sizes."""
    found = found.astype(np.float32)
    return (found @ across) / np.sqrt(np.maximum(found.sum(axis=1)[:, None] * sizes[None, :], 1))


def fit_language_model(labelled: DataFrame, rows_per_language: int = 400, landmarks_per_language: int = 32, ridge: float = 1e-3, key: str = "doc_id") -> LanguageModel:
    """Fit on about ``rows_per_language`` rows of ``labelled`` (``key``, text, lang) for each language.

    Rows without text, lang or any letter teach nothing.  The sample depends on
    the key alone, so a rerun fits the same model.  Without labelled rows the
    model has no language and every text stays undetermined.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = usable.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count("*")).alias("__share"))
    drawn = usable.select(key, "lang").join(share, "lang").where(_unit_hash(F.col(key)) < F.col("__share")).select(key).distinct()
    # The drawn keys are few by construction; broadcasting them leaves all texts where they are.
    drawn = usable.join(F.broadcast(drawn), key)

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def packed(batch: pa.RecordBatch) -> list[pa.Array]:
            texts, rows = batch.column(0), []
            for low, _, data, bounds in text_blocks(texts, max_rows=ROWS_AT_ONCE):
                cuts, first = pieces(bounds)
                bits = [np.packbits(gram_presence(data, cuts[i : i + ROWS_AT_ONCE + 1]), axis=1) for i in range(0, len(cuts) - 1, ROWS_AT_ONCE)]
                parts = np.split(np.concatenate(bits), first[1:])
                rows += [b.tobytes() if ok else None for b, ok in zip(parts, has_letter(texts, data, bounds, low))]
            return [pa.array(rows, pa.binary())]

        return packed

    sample = with_text_columns(drawn, "grams binary", start, carry=[key, "lang"]).where("grams is not null").toPandas()
    sample = sample.sort_values(["lang", key], kind="stable")
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, DIMENSIONS // 8), np.uint8), np.zeros((0, 0), np.float32))
    bits = np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(-1, DIMENSIONS // 8)
    spoken = np.repeat(sample["lang"].to_numpy(object), sample["grams"].str.len() // (DIMENSIONS // 8))
    spread = [rows[np.linspace(0, len(rows) - 1, min(len(rows), landmarks_per_language)).astype(int)] for rows in (np.flatnonzero(spoken == x) for x in languages)]
    landmarks = bits[np.concatenate(spread)]
    dense = np.unpackbits(landmarks, axis=1).astype(np.float32)
    across, sizes = np.ascontiguousarray(dense.T), dense.sum(axis=1)
    to_marks = np.concatenate([kernel(np.unpackbits(bits[i : i + ROWS_AT_ONCE], axis=1), across, sizes) for i in range(0, len(bits), ROWS_AT_ONCE)]).astype(np.float64)
    among = kernel(dense, across, sizes).astype(np.float64)
    targets = np.where(spoken[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    weights = np.linalg.lstsq(to_marks.T @ to_marks + ridge * len(bits) * (among + 1e-6 * np.eye(len(among))), to_marks.T @ targets, rcond=None)[0]
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def _unit_hash(column: Column) -> Column:
    """A fixed pseudo-random number from 0 to 1 for each value."""
    return F.pmod(F.xxhash64(column.cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)


def identify_languages(documents: DataFrame, model: LanguageModel, carry: list[str] | None = None, likeness: bool = False) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    The score compares the languages; it does not fall when none of them fits.
    ``likeness`` adds a column that does: the share of a text's n-grams that the
    landmark most like it holds.

    A null text, or one without a letter in any script, is ``und`` with score 0.
    Ties go to the language that sorts first.
    """

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        score = model.scorer()
        names = np.array([*model.languages, UNDETERMINED], object)

        def predict(batch: pa.RecordBatch) -> list[pa.Array]:
            texts, best, values, alike = batch.column(0), [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0)]
            for low, _, data, bounds in text_blocks(texts, max_rows=ROWS_AT_ONCE):
                known = has_letter(texts, data, bounds, low) & bool(model.languages)
                best.append(np.full(len(known), len(model.languages)))
                values.append(np.zeros(len(known)))
                alike.append(np.zeros(len(known)))
                if known.any():
                    cuts, first = pieces(bounds)
                    scores = np.concatenate([score(gram_presence(data, cuts[i : i + ROWS_AT_ONCE + 1])) for i in range(0, len(cuts) - 1, ROWS_AT_ONCE)])
                    sizes = np.maximum(np.diff(cuts), 1)[:, None]
                    scores = (np.add.reduceat(scores * sizes, first) / np.add.reduceat(sizes, first))[known]
                    scores, alike[-1][known] = scores[:, :-1], scores[:, -1]
                    best[-1][known] = scores.argmax(axis=1)
                    values[-1][known] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
            found = [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(values), pa.float64())]
            return [*found, pa.array(np.concatenate(alike), pa.float64())] if likeness else found

        return predict

    return with_text_columns(documents, "lang_pred string, score double" + ", likeness double" * likeness, start, carry)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that training must not see."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def language_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = fit_language_model(documents.where("not held_out"))
    return identify_languages(documents, model, carry=["doc_id", "held_out"])
