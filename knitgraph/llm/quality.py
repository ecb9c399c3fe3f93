"""Document quality learned from positives and unlabelled text.

A small neural network is fitted by minimising the non-negative risk estimator of
positive-unlabelled learning: trusted good documents stand for one class, unlabelled web
text stands for the mixture, and the share of good documents in that mixture (the class
prior) separates the two.  Known bad documents serve only to estimate the prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.llm.common import sample_about

_LINES = re.compile(r"[^\n]+")
# Byte classes whose shares describe a text: upper case, lower case, digits, white
# space, sentence punctuation, other ASCII signs, bytes of other alphabets.
_CLASS_OF_BYTE = np.array([
    0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 else 2 if 48 <= b <= 57 else 3 if b <= 32
    else 4 if chr(b) in ".,;:'\"-()?" else 5 if b < 128 else 6 for b in range(256)])


def text_features(text: str | None) -> list[float]:
    """Shape and repetition of a whole text; NULL counts as empty."""
    text = text or ""
    words = text.split()
    lines = _LINES.findall(text)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_CLASS_OF_BYTE, np.bincount(raw, minlength=256), 7) / max(1, len(raw))
    n = max(1, len(words))
    return [
        np.log1p(len(text)), np.log1p(len(words)), min(40.0, len(text) / n), *shares,
        np.log1p(len(set(words))) / np.log1p(n), sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n, sum(map(str.isalnum, words)) / n,
        len(set(lines)) / max(1, len(lines)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted network: standardised features, one hidden layer, one logit."""
    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        hidden_w, hidden_b, out_w, out_b = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        logit = np.tanh(x @ hidden_w + hidden_b) @ out_w + out_b
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            hidden: int = 16, steps: int = 1500, rate: float = 0.01,
                            seed: int = 11) -> QualityModel:
    """Minimise ``prior * E_p[l(g)] + max(0, E_u[l(-g)] - prior * E_p[l(-g)])``.

    ``l`` is the logistic loss and ``g`` the network's logit.  While the second term is
    negative, which it can only be by overfitting, the step goes against its gradient.
    """
    rng = np.random.default_rng(seed)
    x = np.vstack([positive, unlabelled])
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = np.clip((x - mean) / scale, -8, 8)
    n_p, n_u = len(positive), len(unlabelled)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
               rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        h = np.tanh(x @ weights[0] + weights[1])
        g = h @ weights[2] + weights[3]
        up = 1 / (1 + np.exp(-g))  # derivative of l(-g)
        negative_risk = np.logaddexp(0, g[n_p:]).mean() - prior * np.logaddexp(0, g[:n_p]).mean()
        d_negative = np.concatenate([-prior * up[:n_p] / n_p, up[n_p:] / n_u])
        if negative_risk >= 0:
            d = d_negative
            d[:n_p] += prior * (up[:n_p] - 1) / n_p
        else:
            d = -d_negative
        d_h = np.outer(d, weights[2]) * (1 - h * h)
        grads = [x.T @ d_h + 1e-4 * weights[0], d_h.sum(0), h.T @ d + 1e-4 * weights[2], np.array([d.sum()])]
        for w, g1, m, v in zip(weights, grads, first, second, strict=True):
            m += 0.1 * (g1 - m)
            v += 0.001 * (g1 * g1 - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, tuple(weights), prior)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000,
                  prior: float | None = None, seed: int = 5) -> QualityModel | None:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    Positives are documents labelled 1; unlabelled text is every document, whatever its
    label says.  About ``sample_rows`` of each reach the driver, as feature rows.  Where
    ``prior`` is not given it is the share of label 1 among labelled documents.  Without
    any positive there is nothing to learn and the result is None.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    ids = docs.select("doc_id").distinct()
    marked = known.join(ids, "doc_id")
    if prior is None:
        share = marked.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
        prior = min(0.99, max(0.01, share if share is not None else 0.5))
    chosen = (sample_about(marked.where("quality = 1").select("doc_id").distinct(), "doc_id", sample_rows, seed)
              .select("doc_id", F.lit(True).alias("positive"))
              .unionByName(sample_about(ids, "doc_id", sample_rows, seed + 1)
                           .select("doc_id", F.lit(False).alias("positive"))))
    as_features = F.pandas_udf(lambda texts: pd.Series([text_features(t) for t in texts]), "array<double>")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = (texts.select("doc_id", as_features("text").alias("features"))
            .join(chosen, "doc_id").select("doc_id", "positive", "features").orderBy("doc_id", "positive").toPandas())
    positive, unlabelled = (np.array(rows.features[rows.positive == kind].tolist()) for kind in (True, False))
    return fit_positive_unlabelled(positive, unlabelled, prior) if len(positive) else None


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability between 0 and 1 that a text is good; NULL is scored as empty text.
    Without a model every text gets 0.5."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(np.full(len(texts), 0.5))
            else:
                yield pd.Series(model.scores(np.array([text_features(t) for t in texts])))

    return score(text)
