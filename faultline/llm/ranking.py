"""Document quality learnt from preference pairs (a Bradley-Terry model).

Every document has a strength, a weighted sum of text features. Of two documents, the one
labelled good is preferred with the logistic probability of the difference in strength; the
weights minimise the logistic loss over such pairs. The score maps the strength to 0 to 1
so that the cut-off score lies at the quantile of strengths that splits the labelled
documents by their share of good ones.

The model is fitted on at most ``max_rows`` labelled documents, taken by a hash of their id.
Without good and bad examples every document scores 0.5. Features come from the text alone;
null texts count as empty and get a score as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from faultline.llm import text
from faultline.llm.storage import extended

CUT_OFF = 0.3
PAIRS = 200_000


def features(column: pa.Array) -> np.ndarray:
    """One row of features per text: shares of symbols, marks, capitals and repeats, and sizes."""
    rows = []
    for part in text.slices(column):
        found = text.words(part)
        word = text.hashes(part, found)
        n = np.bincount(found.text, minlength=part.rows).astype(float)
        per_word = np.maximum(n, 1)
        data = part.data
        upper = part.per_text((data >= ord("A")) & (data <= ord("Z")))
        lower = part.per_text((data >= ord("a")) & (data <= ord("z")))
        same = (word[1:] == word[:-1]) & (found.text[1:] == found.text[:-1])
        distinct = np.unique(text.mix(word + text.mix(found.text.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
        rows.append(np.column_stack([
            np.log1p(n),
            np.minimum(text.symbols(part, "#*$%&<>@^~") / per_word, 1),
            np.minimum(text.symbols(part, "|\\/{}[]_=") / per_word, 1),
            np.minimum(text.symbols(part, "!?") / per_word, 1),
            np.minimum(text.symbols(part, ".,;:") / per_word, 1),
            np.minimum(text.symbols(part, "0123456789") / per_word, 3),
            upper / np.maximum(upper + lower, 1),
            np.bincount(found.text[1:][same], minlength=part.rows) / per_word,
            np.bincount(found.text[distinct], minlength=part.rows) / np.sqrt(per_word),
            np.minimum(np.diff(part.offsets) / per_word, 30),
        ]))
    return np.concatenate(rows) if rows else np.zeros((0, 10))


@dataclass
class Ranking:
    """Weights over standardised features and the strength at which the score is ``CUT_OFF``."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -5, 5) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.weights.any():
            return np.full(len(x), 0.5)
        odds = CUT_OFF / (1 - CUT_OFF) * np.exp(np.clip(self.strength(x) - self.cut, -500, 500))
        return odds / (1 + odds)


def fit_pairs(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3, seed: int = 5) -> Ranking:
    """Fit the weights on random pairs of a good and a bad row, by Newton's method."""
    centre = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    scale = np.maximum(x.std(axis=0), 1e-6) if len(x) else np.ones(x.shape[1])
    model = Ranking(centre, scale, np.zeros(x.shape[1]), 0.0)
    if good.all() or not good.any():
        return model
    z = np.clip((x - centre) / scale, -5, 5)
    rng = np.random.default_rng(seed)
    gap = z[rng.choice(np.flatnonzero(good), pairs)] - z[rng.choice(np.flatnonzero(~good), pairs)]
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(gap @ model.weights, -500, 500)))
        slope = gap.T @ wrong / pairs - penalty * model.weights
        bend = (gap * (wrong * (1 - wrong))[:, None]).T @ gap / pairs + penalty * np.eye(len(slope))
        step = np.linalg.solve(bend, slope)
        model.weights = model.weights + step * min(1.0, 5 / max(float(np.abs(step).max()), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    strength = np.sort(model.strength(x))
    bad = int((~good).sum())
    model.cut = float(strength[bad - 1] + strength[bad]) / 2
    return model


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Ranking:
    """Learn from ``labels`` (doc_id, good boolean) over the texts of ``docs``."""
    chosen = (labels.select("doc_id", "good").where("doc_id IS NOT NULL AND good IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(list(x), pa.list_(pa.float64()))],
                                             ["good", "x"])

    # the labels sent to every task are at most max_rows pairs of an id and a flag
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
            .mapInArrow(run, "good boolean, x array<double>").collect())
    rows.sort()
    x = np.array([r["x"] for r in rows]).reshape(len(rows), -1) if rows else np.zeros((0, 10))
    return fit_pairs(x, np.array([r["good"] for r in rows], bool))


def score(docs: DataFrame, model: Ranking) -> DataFrame:
    """``docs`` without its text and with a ``score``; a column of that name is replaced."""
    carried = [c for c in docs.columns if c not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(values)],
                                             [*carried, "score"])

    rest = docs.select(*(f"`{c}`" for c in carried))
    return docs.select(*(f"`{c}`" for c in carried), "text").mapInArrow(run, extended(rest, "score double"))
