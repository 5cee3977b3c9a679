"""Toxic passages by maximum-scoring segments over word log-odds.

Each word scores the log-odds of toxic against clean text. Counts are smoothed by Dirichlet
priors centred on the word's own beginning, so an unseen form of a toxic stem scores like the
stem. A linear scan finds every segment whose total no neighbouring words can raise, and
extreme-value statistics turn the totals into the odds of chance in a text of that length.
"""

from __future__ import annotations

import re
from math import exp, log

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.common import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5)
PREDICTION = "struct<score:double, predicted:int, passages:array<struct<start:int,stop:int,total:double>>>"


def terms(word: str) -> list[str]:
    """The word's beginnings, from the shortest, and the word itself, marked as whole."""
    return [word[:k] for k in PREFIXES if len(word) > k] + [word + "$"]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, stop, total) in order, by the scan of Ruzzo and Tompa.

    Runs of words that score alike in sign are added up first, so the scan visits runs.
    """
    at = np.flatnonzero(scores > 0)
    if not len(at):
        return []
    before = np.concatenate([[0.0], np.cumsum(scores)])
    first = at[np.concatenate([[True], np.diff(at) > 1])]
    last = at[np.concatenate([np.diff(at) > 1, [True]])] + 1
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, total before and after, last one that began lower
    for start, stop in zip(first.tolist(), last.tolist()):
        left, right = before[start], before[stop]
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                break
            start, left = found[k][0], found[k][2]
            lower = found[k][4]
            del found[k:]
            k = lower
        found.append((start, stop, left, right, k))
    return [(start, stop, float(right - left)) for start, stop, left, right, _ in found]


class ToxicityModel:
    """Word log-odds, the extreme-value parameters of clean text, and the final calibration."""

    def __init__(self, counts: pd.DataFrame, prior: float = 20.0, cached_words: int = 400_000):
        """``counts``: rows (term, toxic, clean), numbers of texts; the term "" counts all texts."""
        self.counts = {t: (a, b) for t, a, b in zip(counts["term"], counts["toxic"], counts["clean"])}
        self.prior, self.cached_words = prior, cached_words
        toxic, clean = self.counts.get("", (0, 0))
        self.base = (toxic + 0.5) / (toxic + clean + 1)
        self.drift = 0.25  # what each word costs, so that totals fall in clean text
        self.decay, self.rate = 1.0, 1.0
        self.slope, self.bias = 1.0, -1e9  # until calibrated with texts of both labels, no text is toxic
        self.cache: dict[str, float] = {}

    def word_score(self, word: str) -> float:
        share = self.base
        for term in terms(word):
            toxic, clean = self.counts.get(term, (0, 0))
            share = (toxic + self.prior * share) / (toxic + clean + self.prior)
        return log(share / (1 - share)) - log(self.base / (1 - self.base)) - self.drift

    def chunk_score(self, chunk: str) -> float:
        return max(map(self.word_score, WORD.findall(chunk.lower())), default=-self.drift)

    def scores(self, text: str | None) -> np.ndarray:
        chunks = text.split() if text else []
        if len(self.cache) > self.cached_words:
            self.cache.clear()
        for chunk in [c for c in set(chunks) if c not in self.cache]:
            self.cache[chunk] = self.chunk_score(chunk)
        return np.fromiter(map(self.cache.__getitem__, chunks), np.float64, len(chunks))

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], float]:
        """Segments that beat chance, and the evidence of the text in nats.

        Chance reaches a total S in n words about ``rate * n * exp(-decay * S)`` times.
        """
        scores = self.scores(text)
        segments = maximal_segments(scores)
        chance = log(self.rate * max(len(scores), 1))
        beyond = [self.decay * total - chance for _, _, total in segments]
        kept = [s for s, nats in zip(segments, beyond) if nats > 0]
        return kept, sum(nats for nats in beyond if nats > 0)

    def calibrate(self, texts: list[str], labels: list[int]) -> None:
        """Fit the extreme-value parameters on the clean texts, then the step from evidence to score."""
        clean = [self.scores(t) for t, label in zip(texts, labels) if label == 0]
        words = np.concatenate([*clean, np.array([-self.drift])])
        positive = words[words > 0]
        if len(positive):
            low, high = 1e-3, 1.0
            while np.exp(high * words).mean() < 1 and high < 50:
                high *= 2
            for _ in range(60):  # the decay solves E[exp(decay * score)] = 1
                mid = (low + high) / 2
                low, high = (mid, high) if np.exp(mid * words).mean() < 1 else (low, mid)
            self.decay = low
            self.rate = max(len(positive) / len(words), 1e-6)
        else:
            self.decay, self.rate = 1.0, 1 / len(words)
        evidence = np.array([self.passages(t)[1] for t in texts])
        label = np.array(labels)
        if len(set(labels)) == 2:
            cuts = np.unique(evidence)
            middles = np.concatenate([[cuts[0] + 1e-6], (cuts[1:] + cuts[:-1]) / 2])
            ranked = np.sort(evidence[label == 1]), np.sort(evidence[label == 0])
            missed = np.searchsorted(ranked[0], middles) + len(ranked[1]) - np.searchsorted(ranked[1], middles)
            self.bias = -float(middles[missed.argmin()])

    def score(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * (evidence + self.bias)))))


def term_counts(labelled: DataFrame, min_texts: int = 3) -> DataFrame:
    """(term, toxic, clean): numbers of different texts with the term; the term "" counts all.

    Near copies share the smallest hashes of their word pairs under several hash functions. They
    count once, or else the rare words of a much-copied toxic text would pass for toxic words.
    """
    factors = np.random.default_rng(0).integers(1, 1 << 62, (4, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("struct<sketch:array<long>,terms:array<string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = WORD.findall(text.lower()) if text else []
            pairs = pd.util.hash_array(np.array([f"{a} {b}" for a, b in zip(words, words[1:])] or [""], object))
            rows.append(((pairs * factors >> np.uint64(1)).min(1).astype(np.int64), ["", *{t for w in set(words) for t in terms(w)}]))
        return pd.DataFrame(rows, columns=["sketch", "terms"])

    texts = labelled.select("doc_id", "label", of("text").alias("t")).groupBy("label", "t.sketch").agg(F.min_by("t.terms", "doc_id").alias("terms"))
    return (texts.select("label", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count(F.when(F.col("label") == 1, 1)).alias("toxic"), F.count(F.when(F.col("label") == 0, 1)).alias("clean"))
            .filter((F.col("toxic") + F.col("clean") >= min_texts) | (F.col("term") == "")))


def fit(labelled: DataFrame, most_docs: int = 12_000, calibration_docs: int = 3_000) -> ToxicityModel:
    """Learn from (doc_id, text, label) with label 1 for toxic texts.

    The classifier is fitted on a sample of about ``most_docs`` rows and calibrated on about
    ``calibration_docs`` of them. Without rows of both labels no text is toxic.
    """
    sample = bounded_sample(labelled, F.col("doc_id"), most_docs)
    model = ToxicityModel(term_counts(sample).toPandas())
    rows = bounded_sample(labelled, F.col("doc_id"), calibration_docs).select("text", "label").toPandas()
    model.calibrate(list(rows["text"]), list(rows["label"]))
    return model


def prediction(text: Column, model: Broadcast) -> Column:
    """A struct column with the score from 0 to 1, the label it predicts, and the toxic passages.

    A passage gives its first word, the word after its last one, and its total. Null and
    empty texts have no words and hence no passage.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            passages, evidence = model.value.passages(text)
            score = model.value.score(evidence)
            rows.append((score, int(score >= 0.5), [{"start": a, "stop": b, "total": s} for a, b, s in passages]))
        return pd.DataFrame(rows, columns=["score", "predicted", "passages"])

    return predict(text)
