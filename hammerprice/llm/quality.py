"""Text quality by logistic regression over hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates with an L1 penalty, which
leaves most of them at zero. A text is a sparse vector of relative n-gram frequencies, and its
score is the logistic function of the dot product with the weights.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.common import bounded_sample

#: Runs of letters or digits, and runs of one kind of sign, so that "word!!" gives "word" and "!!".
TOKEN = re.compile(r"\w+|([^\w\s])\1*")
PREDICTION = "struct<score:double, predicted:int>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class NgramHasher:
    """Maps each text to hashed unigrams and bigrams of ``2 ** bits`` features.

    A bigram of one word repeated is the same feature whatever the word, since repetition
    marks junk in any vocabulary.
    """

    bits: int = 18
    cached_words: int = 400_000
    hashes: dict[str, bytes] = field(default_factory=dict, repr=False)

    def words(self, text: str | None) -> np.ndarray:
        """One 64-bit hash per token of the text."""
        chunks = text.split() if text else []
        hashes = self.hashes
        if len(hashes) > self.cached_words:
            hashes.clear()
        for chunk in [c for c in set(chunks) if c not in hashes]:
            hashes[chunk] = b"".join(hash_of(m[0]).to_bytes(8, "little") for m in TOKEN.finditer(chunk))
        return np.frombuffer(b"".join(map(hashes.__getitem__, chunks)), np.uint64)

    def features(self, text: str | None) -> np.ndarray:
        """Feature numbers with repetitions; their count is what the frequencies are relative to."""
        one = self.words(text)
        two = np.where(one[1:] == one[:-1], np.uint64(1), one[1:] * np.uint64(31) + one[:-1])
        return ((np.concatenate([one, two]) * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)


def hash_of(word: str) -> int:
    """A 64-bit hash that is the same in every process."""
    value = 14695981039346656037
    for byte in word.encode("utf-8", "replace"):
        value = (value ^ byte) * 1099511628211 & 0xFFFFFFFFFFFFFFFF
    return value


@dataclass
class QualityModel:
    hasher: NgramHasher
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        features = self.hasher.features(text)
        dot = self.weights[features].sum() * scale(len(features)) if len(features) else 0.0
        return float(1 / (1 + np.exp(-np.clip(dot + self.bias, -30, 30))))


def scale(n: int) -> float:
    """What each occurrence of a feature adds to its value in a text of ``n`` features."""
    return 20.0 / max(n, 1)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int, epochs: int = 4, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.05, l2: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and bias from (feature numbers, their counts, label) by follow-the-regularised-leader.

    Examples are visited in a fixed shuffled order; the bias is the last weight and pays no penalty.
    """
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(0)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where((np.abs(z[at]) <= l1) & (at < size), 0.0, w)

    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, counts, label = examples[i]
            at, x = np.append(at, size), np.append(counts * scale(counts.sum()), 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    final = weights(np.arange(size + 1))
    return final[:-1], float(final[-1])


def fit(labelled: DataFrame, most_docs: int = 8_000, bits: int = 18) -> QualityModel:
    """Learn from (doc_id, text, label) with label 1 for good texts.

    The classifier is fitted on a sample of about ``most_docs`` rows, hashed where they lie
    and kept packed until the trainer visits them.
    With no rows at all every text scores 0.5.
    """
    hasher = NgramHasher(bits)

    @F.pandas_udf("struct<at:binary,n:binary>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        pairs = (np.unique(hasher.features(t), return_counts=True) for t in texts)
        return pd.DataFrame([(at.astype(np.int32).tobytes(), n.astype(np.int32).tobytes()) for at, n in pairs], columns=["at", "n"])

    sample = bounded_sample(labelled, F.col("doc_id"), most_docs).select("doc_id", "label", hashed("text").alias("f"))
    rows = sample.select("doc_id", "label", "f.at", "f.n").toPandas().sort_values(["doc_id", "label"])
    examples = [(np.frombuffer(at, np.int32), np.frombuffer(n, np.int32), int(label))
                for at, n, label in zip(rows["at"], rows["n"], rows["label"])]
    weights, bias = train(examples, 1 << bits)
    return QualityModel(NgramHasher(bits), weights, bias)


def prediction(text: Column, model: Broadcast) -> Column:
    """A struct column with the score from 0 to 1 and the label it predicts.

    Null and empty texts have no n-grams and get the score of the bias alone.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        scores = np.array([model.value.score(t) for t in texts], np.float64)
        return pd.DataFrame({"score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    return predict(text)
