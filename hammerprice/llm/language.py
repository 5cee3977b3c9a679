"""Language identification of whole texts, with the spans of mixed-language ones.

Every word, here what stands between white space, is scored per language by its character trigrams. The script of a word first
narrows the languages that can have written it. A Viterbi pass then labels the words, paying
a penalty for every change of language, so that names and loan words do not break a span.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.common import bounded_sample

UNDETERMINED = "und"
PREDICTION = "struct<lang_pred:string, score:double, span_starts:array<int>, span_langs:array<string>>"
WORD = re.compile(r"[^\W\d_]+")

#: First code point of each script's ranges; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "asian"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"),
    (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"),
]
_SCRIPT_STARTS = [start for start, _ in SCRIPTS]


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_SCRIPT_STARTS, ord(word[0])) - 1][1]


def letter_runs(text: str) -> list[str]:
    return [run for run in WORD.findall(text.lower()) if any(map(str.isalpha, run))]


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(word))]


class LanguageModel:
    """Log-probabilities of trigrams per language, and the scripts each language is written in."""

    def __init__(self, counts: pd.DataFrame, switch_penalty: float = 12.0, cached_words: int = 400_000):
        """``counts``: rows (lang, kind, item, n) as made by :func:`language_counts`."""
        self.langs = sorted(counts["lang"].unique())
        self.switch_penalty, self.cached_words = switch_penalty, cached_words
        column = {lang: i for i, lang in enumerate(self.langs)}
        grams = counts[counts["kind"] == "gram"]
        self.grams = {g: i for i, g in enumerate(grams["item"].unique(), 1)}  # 0: never seen
        seen = np.full((len(self.grams) + 1, len(column)), 0.5)
        np.add.at(seen, (grams["item"].map(self.grams).to_numpy(np.int64), grams["lang"].map(column).to_numpy(np.int64)),
                  grams["n"].to_numpy(np.float64))
        self.log_shares = np.log(seen / seen.sum(0))
        letters = counts[counts["kind"] == "script"]
        self.scripts = {s: i for i, s in enumerate(letters["item"].unique(), 1)}  # 0: used by no known language
        used = np.zeros((len(self.scripts) + 1, len(column)))
        np.add.at(used, (letters["item"].map(self.scripts).to_numpy(np.int64), letters["lang"].map(column).to_numpy(np.int64)),
                  letters["n"].to_numpy(np.float64))
        self.candidates = used >= 0.01 * np.maximum(used.sum(0), 1)
        self.candidates[~self.candidates.any(1)] = True
        self.forget()

    def forget(self) -> None:
        """Empty the cache of scored words."""
        self.index: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.langs)))
        self.letters = np.zeros(1024)

    def learn_words(self, words: list[str]) -> None:
        """Score words new to the cache: log-probabilities against those of the best language.

        Languages that don't use the script of a run of letters lose by more than a change costs.
        """
        first, grams, starts, scripts, owners = len(self.index), [], [], [], []
        while first + len(words) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.letters = np.concatenate([self.letters, np.zeros_like(self.letters)])
        for i, word in enumerate(words, first):
            self.index[word] = i
            for run in letter_runs(word):
                starts.append(len(grams))
                scripts.append(self.scripts.get(script_of(run), 0))
                owners.append(i)
                grams += [self.grams.get(g, 0) for g in trigrams(run)]
                self.letters[i] += len(run)
        if grams:
            scores = np.add.reduceat(self.log_shares[grams], starts)
            scores = np.where(self.candidates[scripts], scores, scores.min(1, keepdims=True) - self.switch_penalty)
            np.add.at(self.scores, owners, scores - scores.max(1, keepdims=True))

    def word_ids(self, words: list[str]) -> np.ndarray:
        self.learn_words([word for word in set(words) if word not in self.index])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word, given that each change costs the penalty."""
        best = int(scores.sum(0).argmax())
        others = np.delete(scores, best, axis=1).max(1, initial=-1e6)
        gain = np.concatenate([[0.0], np.cumsum(others - scores[:, best])])
        if (gain - np.minimum.accumulate(gain)).max() <= self.switch_penalty:
            return np.full(len(scores), best)  # no stretch is worth a change, even with the best other language for each word
        penalty, steps = self.switch_penalty, []  # of each word: the best totals before it, by language
        totals = [0.0] * scores.shape[1]
        for word in scores.tolist():
            steps.append(totals)
            changed = max(totals) - penalty
            totals = [(t if t >= changed else changed) + s for t, s in zip(totals, word)]
        label = totals.index(max(totals))
        labels = np.empty(len(scores), np.int64)
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = label
            top = max(steps[i])
            if steps[i][label] < top - penalty:
                label = steps[i].index(top)
        return labels

    def predict(self, text: str | None) -> tuple[str, float, list[int], list[str]]:
        if len(self.index) > self.cached_words:
            self.forget()
        ids = self.word_ids(text.split() if text and self.langs else [])
        if not self.letters[ids].any():
            return UNDETERMINED, 0.0, [], []
        labels = self.label(self.scores[ids])
        letters = np.bincount(labels, weights=self.letters[ids])
        starts = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1])
        top = int(letters.argmax())
        return self.langs[top], float(letters[top] / letters.sum()), starts.tolist(), [self.langs[k] for k in labels[starts]]


def language_counts(docs: DataFrame) -> DataFrame:
    """(lang, kind, item, n): trigrams and letters per script in the texts of each known language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for lang, texts in batch.groupby("lang")["text"]:
                words: Counter = Counter()
                for text in texts:
                    words.update(letter_runs(text))
                for word, n in words.items():
                    found[lang, "script", script_of(word)] += n * len(word)
                    for gram in trigrams(word):
                        found[lang, "gram", gram] += n
            if found:
                yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "kind", "item", "n"])

    known = docs.select("lang", "text").dropna()
    counted = known.mapInPandas(count, "lang string, kind string, item string, n long")
    return counted.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, most_docs: int = 6_000, most_grams: int = 200_000, switch_penalty: float = 12.0) -> LanguageModel:
    """Learn from the texts of ``docs`` whose ``lang`` is known.

    The classifier is fitted on a sample of about ``most_docs`` documents, and keeps the
    ``most_grams`` most frequent trigrams, so that its size does not follow the corpus.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = language_counts(bounded_sample(known, F.col("doc_id"), most_docs))
    return LanguageModel(counts.orderBy(F.desc("n"), "lang", "kind", "item").limit(most_grams).toPandas(), switch_penalty)


def prediction(text: Column, model: Broadcast) -> Column:
    """A struct column with the language, its share of the letters, and the spans by first word.

    ``und`` with score 0 and no span where the text is null or has no letter.
    """

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t) for t in texts],
                            columns=["lang_pred", "score", "span_starts", "span_langs"])

    return predict(text)
