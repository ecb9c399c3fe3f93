"""Toxic spans tagged by a linear-chain conditional random field.

Every word of a text is tagged clean or toxic.  A word's evidence comes from the word
itself and its first letters; neighbouring tags influence each other through learned
transitions.  Forward-backward marginals give each word's probability, which add up to the
document's score and mark the offending offsets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.llm.common import sample_about, without_near_copies

_WORD = re.compile(r"[^\W\d_]+")
_CHAIN = 64
_CONTEXT = 16
_SLOTS = 1 << 18
_WORDS_KEPT = 500_000
_RESULT = "score double, spans array<struct<start: int, end: int, probability: double>>"


def word_features(word: str) -> list[int]:
    """Feature slots of a lower-case word: itself and its first four, five and six letters."""
    return [zlib.crc32(f"{n}{part}".encode("utf-8", "replace")) % _SLOTS
            for n, part in ((0, word), (4, word[:4]), (5, word[:5]), (6, word[:6]))]


def _chains(odds: np.ndarray) -> np.ndarray:
    """Word odds laid out as chains of ``_CHAIN`` words, the last one padded with clean words."""
    padded = np.full(-(-len(odds) // _CHAIN) * _CHAIN, 1e-12)
    padded[:len(odds)] = odds
    return padded.reshape(-1, _CHAIN)


def _overlapping_chains(odds: np.ndarray) -> np.ndarray:
    """The same with ``_CONTEXT`` more words on both sides, so that no phrase meets the end of its
    chain; beyond the text there are clean words."""
    if not len(odds):
        return np.empty((0, _CHAIN + 2 * _CONTEXT))
    padded = np.full(-(-len(odds) // _CHAIN) * _CHAIN + 2 * _CONTEXT, 1e-12)
    padded[_CONTEXT:_CONTEXT + len(odds)] = odds
    return np.lib.stride_tricks.sliding_window_view(padded, _CHAIN + 2 * _CONTEXT)[::_CHAIN]


def forward_backward(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic tag for every word of every chain.

    ``odds`` are each word's own odds (toxic to clean) and ``moves[i, j]`` weighs tag ``j``
    after tag ``i``.  The product of both results is the marginal odds.
    """
    odds = np.ascontiguousarray(odds.T)
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0]
    for t in range(1, len(odds)):
        ahead[t] = odds[t] * (moves[0, 1] + ahead[t - 1] * moves[1, 1]) / (moves[0, 0] + ahead[t - 1] * moves[1, 0])
    for t in range(len(odds) - 2, -1, -1):
        later = odds[t + 1] * back[t + 1]
        back[t] = (moves[1, 0] + moves[1, 1] * later) / (moves[0, 0] + moves[0, 1] * later)
    return ahead.T, back.T


@dataclass
class SpanTagger:
    """Feature weights, tag transitions and the map from toxic words to a document score."""
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def word_odds(self, words: list[str], known: dict[str, float]) -> np.ndarray:
        new = [w for w in set(words) if w not in known]
        if new:
            slots = np.array([word_features(w) for w in new])
            known.update(zip(new, np.exp(np.clip(self.weights[slots].sum(1) + self.weights[-1], -27, 27)).tolist(),
                             strict=True))
        return np.array([known[w] for w in words])

    def word_probabilities(self, texts: list[list[str]], known: dict[str, float]) -> list[np.ndarray]:
        """Marginal probability of the toxic tag for every word of every text."""
        chains = [_overlapping_chains(self.word_odds(words, known)) for words in texts]
        if not chains:
            return []
        ahead, back = forward_backward(np.vstack(chains), self.moves)
        odds = (ahead * back)[:, _CONTEXT:-_CONTEXT]
        p, at, found = odds / (1 + odds), 0, []
        for words, own in zip(texts, chains, strict=True):
            found.append(p[at:at + len(own)].ravel()[:len(words)])
            at += len(own)
        return found

    def evidence(self, probabilities: np.ndarray) -> float:
        """Log of the expected number of toxic words, words that are surely clean left out."""
        return float(np.log(0.1 + probabilities[probabilities > 0.2].sum()))

    def document_score(self, probabilities: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(probabilities) + self.offset, -40, 40))))


def label_words(texts: list[list[str]], toxic: np.ndarray, min_share: float = 0.015,
                min_texts: int = 5, min_ratio: float = 40.0) -> set[str]:
    """Words, and beginnings of words (written with a final ``*``), that mark toxic texts.

    They occur in at least ``min_share`` of the toxic texts and ``min_ratio`` times as often
    there as in clean ones.
    """
    count: dict[str, list[int]] = {}
    for words, kind in zip(texts, toxic, strict=True):
        for part in {p for w in set(words) for p in ((w, w[:5] + "*", w[:4] + "*") if len(w) > 4 else (w,))}:
            count.setdefault(part, [0, 0])[int(kind)] += 1
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (~toxic).sum())
    least = max(min_texts, min_share * n_toxic)
    return {part for part, (clean, bad) in count.items()
            if bad >= least and bad / n_toxic >= min_ratio * (clean + 0.5) / n_clean}


def fit_tagger(texts: list[list[str]], toxic: np.ndarray, whole: np.ndarray | None = None, steps: int = 60, rate: float = 0.3) -> SpanTagger:
    """Maximise the likelihood of the word tags, then fit the document score.

    A word of a toxic text is tagged toxic where ``label_words`` names it or its beginning.  Texts
    that aren't ``whole`` are parts of longer ones; those of toxic texts without a toxic word say
    nothing about scores.
    """
    marks = label_words(texts, toxic)
    words = [w for text in texts for w in text]
    tags = np.array([kind and (w in marks or w[:5] + "*" in marks or w[:4] + "*" in marks)
                     for text, kind in zip(texts, toxic, strict=True) for w in text], bool)
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(words))}
    slots = np.array([[*word_features(w), _SLOTS] for w in vocabulary])
    at = np.array([vocabulary[w] for w in words])
    pad = -len(at) % _CHAIN
    y = np.concatenate([tags, np.zeros(pad, bool)]).reshape(-1, _CHAIN)
    real = np.concatenate([np.ones(len(at)), np.zeros(pad)]).reshape(-1, _CHAIN)
    weights, moves = np.zeros(_SLOTS + 1), np.zeros((2, 2))
    weights[-1] = np.log((tags.sum() + 1) / (len(tags) + 2))
    seen_w, seen_m = np.full(_SLOTS + 1, 1e-6), np.full((2, 2), 1e-6)
    pairs = np.array([[(~y[:, :-1] & ~y[:, 1:]).sum(), (~y[:, :-1] & y[:, 1:]).sum()],
                      [(y[:, :-1] & ~y[:, 1:]).sum(), (y[:, :-1] & y[:, 1:]).sum()]])
    for _ in range(steps):
        word_odds = np.exp(np.clip(weights[slots].sum(1), -27, 27))
        odds = _chains(word_odds[at])
        exp_moves = np.exp(moves)
        ahead, back = forward_backward(odds, exp_moves)
        p = ahead * back / (1 + ahead * back)
        miss = np.bincount(at, ((y - p) * real).ravel()[:len(at)], len(vocabulary))
        grad = np.bincount(slots.ravel(), np.repeat(miss, slots.shape[1]), _SLOTS + 1) - 0.02 * weights
        later = (odds * back)[:, 1:]
        joint = np.array([[np.ones_like(later) * exp_moves[0, 0], exp_moves[0, 1] * later],
                          [ahead[:, :-1] * exp_moves[1, 0], ahead[:, :-1] * exp_moves[1, 1] * later]])
        grad_moves = pairs - (joint / joint.sum((0, 1))).sum((2, 3)) - 0.1 * moves
        seen_w += grad ** 2
        seen_m += grad_moves ** 2
        weights += rate * grad / np.sqrt(seen_w)
        moves += 0.1 * rate * grad_moves / np.sqrt(seen_m)
    tagger = SpanTagger(weights, np.exp(moves))
    x = np.array([tagger.evidence(p) for p in tagger.word_probabilities(texts, {})])
    if whole is not None:
        tagged = np.array([tags[end - len(text):end].any() for text, end in zip(texts, np.cumsum([len(t) for t in texts]), strict=True)])
        telling = whole | ~toxic | tagged
        x, toxic = x[telling], toxic[telling]
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    slope, offset = 1.0, 0.0
    for _ in range(3000):
        miss = weight * (toxic - 1 / (1 + np.exp(-(slope * x + offset))))
        slope, offset = slope + 0.5 * ((miss * x).sum() - 1e-3 * slope), offset + 0.5 * miss.sum()
    tagger.slope, tagger.offset = float(slope), float(offset)
    return tagger


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, sample_chars: int = 6000,
                   seed: int = 3) -> SpanTagger | None:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    About ``sample_rows`` labelled texts of each kind reach the driver, those over
    ``sample_chars`` in parts of that length, each drawn by itself: that bounds the training
    sample.  Near copies count once.  None if either kind is missing.
    """
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / sample_chars).cast("int")))
    known = docs.where("text != ''").select("doc_id", parts.alias("part")).join(
        labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id").distinct().withColumn(
        "key", F.when(F.col("part") == 0, F.xxhash64("doc_id")).otherwise(F.xxhash64("doc_id", "part")))
    chosen = sample_about(known.where("toxic = 1"), "key", sample_rows, seed).unionByName(
        sample_about(known.where("toxic = 0"), "key", sample_rows, seed)).drop("key")
    piece = F.col("text").substr(F.col("part") * sample_chars + 1, F.lit(sample_chars))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "part", "toxic", piece.alias("text"), (F.length("text") <= sample_chars).alias("whole"))
            .orderBy("doc_id", "part", "toxic").collect())
    rows = [rows[i] for i in without_near_copies([r["text"] for r in rows])]
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    if not toxic.any() or toxic.all():
        return None
    return fit_tagger([_WORD.findall(r["text"].lower()) for r in rows], toxic, np.array([r["whole"] for r in rows], bool))


def tag_toxicity(text: Column, tagger: SpanTagger | None, min_probability: float = 0.5) -> Column:
    """``score`` between 0 and 1 and the toxic ``spans`` of each whole text.

    Span offsets count characters, the end excluded.  A NULL text or one without words has
    no spans and the score of a clean text; without a tagger every score is 0.
    """
    @F.pandas_udf(_RESULT)
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 1000):
                part = [t or "" for t in texts.iloc[at:at + 1000]]
                if tagger is None:
                    rows += [(0.0, [])] * len(part)
                    continue
                if len(known) > _WORDS_KEPT:
                    known.clear()
                # Lower-casing word by word keeps the offsets of the text as it is.
                words = [_WORD.findall(t) for t in part]
                found = tagger.word_probabilities([" ".join(w).lower().split(" ") if w else [] for w in words], known)
                for t, p in zip(part, found, strict=True):
                    spans, bad = [], set(np.flatnonzero(p >= min_probability).tolist())
                    if bad:
                        spans = [{"start": m.start(), "end": m.end(), "probability": float(p[i])}
                                 for i, m in enumerate(_WORD.finditer(t)) if i in bad]
                    rows.append((tagger.document_score(p), spans))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return tag(text)
