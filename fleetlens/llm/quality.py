"""Text quality from positive and unlabelled examples.

Trusted good documents are known, bad ones are not: the rest of the web text is a mixture of both.
The share of good text in that mixture (the class prior) is estimated first; then a logistic model
minimises the non-negative unbiased risk, which replaces the missing negatives by the unlabelled
text less its estimated good part, and never lets that difference fall below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import map_texts

KINDS = ("lower case", "upper case", "digit", "blank", "line end", "sentence mark", "exclamation", "symbol", "other mark", "beyond ASCII")
_KIND = np.full(256, 8)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"()-", b"!?", b"#*$%&|<>")):
    _KIND[list(_chars)] = _kind
_KIND[128:] = 9


def describe(texts: list[str]) -> np.ndarray:
    """A row for each whole text: shares of character kinds, and how long, varied and repetitive its words and lines are."""
    rows = np.zeros((len(texts), len(KINDS) + 6), dtype=np.float32)
    for row, text in zip(rows, texts, strict=True):
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        words, lines = text.split(), text.split("\n")
        n = len(words) or 1
        repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
        row[: len(KINDS)] = np.sqrt(np.bincount(_KIND[raw], minlength=len(KINDS)) / (len(raw) or 1))
        row[len(KINDS) :] = np.log1p(len(words)), np.log(1 + len(text) / n), np.log(len(set(words)) or 1) / np.log(n + 1), len(set(words)) / n, np.sqrt(repeats / n), 1 - len(set(lines)) / len(lines)
    return rows


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def design(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.hstack([np.ones((len(z), 1)), z, z * z])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.design(rows) @ self.weights)


def _sigmoid(f: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(f, -30, 30)))


def _descend(gradient, size: int, steps: int = 600, rate: float = 0.03) -> np.ndarray:
    """Adam with a decaying rate from zero weights."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w) + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled, from the scores of a positive-against-unlabelled model.

    Above any cut, the unlabelled hold at least their share of positives. The smallest ratio of the
    two tails, less the room that sampling noise may take, is where the fewest negatives are left.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    tail = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    noise = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    p, u = tail(positive), tail(unlabelled)
    best = np.argmin((u + noise) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """A model from feature rows of trusted positives and of unlabelled documents."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    blank = QualityModel(mean, scale, np.zeros(2 * len(mean) + 1), 0.5)
    p, u = blank.design(positive), blank.design(unlabelled)
    apart = _descend(lambda w: u.T @ _sigmoid(u @ w) / len(u) - p.T @ _sigmoid(-(p @ w)) / len(p), p.shape[1])
    prior = estimate_prior(p @ apart, u @ apart)

    def risk_gradient(w: np.ndarray) -> np.ndarray:
        fp, fu = p @ w, u @ w
        as_negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        negative = u.T @ _sigmoid(fu) / len(u) - prior * p.T @ _sigmoid(fp) / len(p)
        if as_negative < 0:
            return -negative
        return negative - prior * p.T @ _sigmoid(-fp) / len(p)

    return QualityModel(mean, scale, _descend(risk_gradient, p.shape[1]), prior)


def _sampled(docs: DataFrame, rows: int) -> np.ndarray:
    """Features of about ``rows`` documents, taken evenly by a hash of their id."""
    share = min(1.0, rows / max(1, docs.count()))
    taken = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    found = map_texts(taken, lambda texts: [(row,) for row in describe(texts)], {"features": "array<float>"})
    return np.array([row.features for row in found.select("features").toLocalIterator()], dtype=np.float64).reshape(-1, len(KINDS) + 6)


def train(docs: DataFrame, trusted: DataFrame, max_positive: int = 10_000, max_unlabelled: int = 20_000) -> QualityModel:
    """Fit on documents listed in ``trusted`` (``doc_id``) against the others of ``docs``.

    The model has some thirty weights, so about ``max_positive`` and ``max_unlabelled`` documents,
    spread evenly over the ids, are enough; the counts bound what the driver holds. Without any
    trusted or unlabelled document there is nothing to learn from, and every score is 0.5.
    """
    ids = trusted.select("doc_id").distinct()
    positive, unlabelled = _sampled(docs.join(ids, "doc_id", "left_semi"), max_positive), _sampled(docs, max_unlabelled)
    if not len(positive) or not len(unlabelled):
        width = len(KINDS) + 6
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width + 1), 0.5)
    return fit(positive, unlabelled)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every row; null and empty texts are scored as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: [(float(s),) for s in held.value.score(describe(texts))], {"score": "double"})


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold of ``folds``, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_held_out(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores of all ``docs`` by a model that has seen neither text nor label of the held-out fold."""
    known = docs.where(~held_out(docs.doc_id))
    model = train(known, labels.where((labels.quality == 1) & ~held_out(labels.doc_id)))
    scored = score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
