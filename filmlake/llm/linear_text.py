"""Linear text classifiers on character n-grams scaled by naive Bayes ratios.

A text is the set of hashed n-grams it holds.  Each n-gram is scaled by the log
ratio of its share in the two classes, and a linear hinge-loss model is fitted
to the scaled indicators by dual coordinate descent.  A logistic curve, fitted
on labelled texts that the model has not seen, turns margins into scores.

Fitting uses a bounded sample of labelled texts (`max_training_texts`, chosen by
a hash of `doc_id`) in one task; scoring reads every text whole, one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, texts

SLOT_BITS = 18
BLOCK_BYTES = 1 << 20
FOLDS = 5


@dataclass(frozen=True)
class NgramModel:
    """What a classifier reads from a text and how it is fitted."""

    sizes: tuple[int, ...] = (3, 4, 5)
    lower: bool = True
    repetition: bool = False
    max_training_texts: int = 8000
    cost: float = 1.0
    passes: int = 12

    def slots(self, text: str) -> np.ndarray:
        """The sorted slots of the n-grams that occur in `text`."""
        data = np.frombuffer((text.lower() if self.lower else text).encode("utf-8", "replace"), np.uint8)
        seen = np.zeros((1 << SLOT_BITS) + 12, bool)
        longest = max(self.sizes)
        for start in range(0, len(data), BLOCK_BYTES):
            part = data[start:start + BLOCK_BYTES + longest - 1].astype(np.uint32)
            gram = np.zeros(len(part), np.uint32)
            for n in range(1, longest + 1):
                if len(part) < n:
                    break
                gram = gram[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
                if n in self.sizes:
                    seen[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)] = True
        if self.repetition:
            seen[(1 << SLOT_BITS) + _repetition(text)] = True
        return np.flatnonzero(seen)


def _repetition(text: str) -> int:
    """0 to 10: the share of five-word windows that repeat an earlier one; 11 for texts without any."""
    words = text.split()
    n = len(words) - 4
    if n < 1:
        return 11
    windows = set(zip(words, words[1:], words[2:], words[3:], words[4:], strict=False))
    return int(10 * (n - len(windows)) / n + 0.999)


def _ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    counts = np.ones((2, (1 << SLOT_BITS) + 12))
    for slots, label in zip(rows, y, strict=True):
        counts[int(label > 0), slots] += 1
    shares = counts / np.array([[2 + (y <= 0).sum()], [2 + (y > 0).sum()]])
    return np.log(shares[1] / shares[0])


def _descend(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; returns weights and bias."""
    w, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    norms = np.array([1 + (scale[s] ** 2).sum() for s in rows])
    order = np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            x = scale[rows[i]]
            gradient = y[i] * (w[rows[i]] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if step := (new - alpha[i]) * y[i]:
                w[rows[i]] += step * x
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step) * norms[i])
        if moved < 1e-3:
            break
    return w * scale, bias


def _logistic(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-out margins, with smoothed targets."""
    n_pos, n_neg = (y > 0).sum(), (y <= 0).sum()
    target = np.where(y > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        g, h = p - target, np.maximum(p * (1 - p), 1e-9)
        hessian = np.array([[(h * margins**2).sum() + 1e-6, (h * margins).sum()], [(h * margins).sum(), h.sum() + 1e-6]])
        step = np.linalg.solve(hessian, np.array([(g * margins).sum(), g.sum()]))
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return (float(a), float(b)) if a > 0 else (1.0, 0.0)


def fit(model: NgramModel, sample: list[str], labels: list[int]) -> np.ndarray:
    """Slot weights followed by the bias, scaled so that their sum is a log odds.

    With one class only, or no text, the weights are zero and the bias gives the
    smoothed share of label 1.
    """
    y = np.where(np.array(labels, dtype=float) > 0, 1.0, -1.0)
    size = (1 << SLOT_BITS) + 12
    if len(set(y)) < 2 or len(y) < 2 * FOLDS:
        share = ((y > 0).sum() + 1) / (len(y) + 2)
        return np.append(np.zeros(size), np.log(share / (1 - share))).astype(np.float32)
    rows = [model.slots(t).astype(np.int32) for t in sample]
    apart = np.arange(len(y)) % FOLDS == 0
    kept = [r for r, a in zip(rows, apart, strict=True) if not a]
    w, bias = _descend(kept, y[~apart], _ratios(kept, y[~apart]), model.cost, model.passes)
    margins = np.array([w[r].sum() + bias for r, a in zip(rows, apart, strict=True) if a])
    slope, offset = _logistic(margins, y[apart])
    return np.append(w * slope, bias * slope + offset).astype(np.float32)


def train(model: NgramModel, documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit to the labelled rows (`doc_id`, `label`); null labels and repeated ids count once at most."""
    chosen = (labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(model.max_training_texts))
    rows = texts(documents).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values(["doc_id", "text"])
        yield pd.DataFrame({"weights": [fit(model, data["text"].tolist(), data["label"].tolist()).tobytes()]})

    fitted = map_batches(rows.repartition(1), fit_all, "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else fit(model, [], [])


def score(model: NgramModel, weights: np.ndarray, documents: DataFrame) -> DataFrame:
    """`doc_id` and `score`, the likelihood of label 1, for every row of `documents`."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = shared.value.astype(np.float64)
        for batch in batches:
            odds = np.array([w[model.slots(t)].sum() + w[-1] for t in batch["text"]], dtype=float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    return map_batches(texts(documents), score_all, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def classify(model: NgramModel, documents: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Learn from the labels outside the held-out fifth, then score every document.

    Returns `doc_id`, `held_out`, `score` and `predicted` (1 from `threshold` up).
    Null texts count as empty, repeated rows are each scored, and without any
    label the score is one half.
    """
    weights = train(model, documents, labels.filter(~held_out()))
    return score(model, weights, documents).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
