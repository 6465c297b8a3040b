"""Bounded samples of labelled documents and calibration, shared by the quality models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, max_rows: int, allowed: Column | None = None) -> DataFrame:
    """About ``max_rows`` documents at most, each with its label as ``__target``.

    Rows without a label, or that ``allowed`` (over doc_id) leaves out, are never
    drawn.  The drawn ids are few by construction, so they are broadcast and the
    texts of other documents are never shuffled.  The draw depends on ids alone.
    """
    usable = labels.where(F.col(target).isNotNull() & (F.lit(True) if allowed is None else allowed))
    usable = usable.select("doc_id", F.col(target).cast("int").alias("__target"))
    total = usable.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_rows / max(total, 1)))
    return documents.join(F.broadcast(usable.where(draw)), "doc_id")


def calibration(margins: np.ndarray, targets: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling by Newton steps)."""
    positive, negative = targets.sum(), len(targets) - targets.sum()
    smooth = np.where(targets > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ theta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x.T @ (p - smooth) + 1e-3 * (theta - [1, 0])), -2, 2)
    return float(theta[0]), float(theta[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
