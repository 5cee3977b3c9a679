"""Language-model scores by masked pseudo-likelihood.

A document's score is the sum of the log-probabilities of its words, each given the words on both
sides of it. The probability of a word in a context is its share of the corpus, times exp(fit) of
word and context, over the mean of exp(fit) of all words of the corpus. Shares are counts of the
words themselves, in a table that grows with the corpus and is joined to the documents. The fit comes
from a network of fixed size, trained on every word of every document: each word has a vector
as a neighbour and one as a candidate, both sums of one vector hashed from the word and one from its
ending. The mean adds up the most frequent words one by one and all others in groups of similar vectors, of which every
word of the corpus is a member: the mean of exp(fit) in a group follows from the mean and covariance of its vectors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import deepcopy
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.llm.common import bounded_sample

ENDINGS, WORDS = 1 << 13, 1 << 15  # hash ranges; a token is ending * WORDS + word, and 0 stands between texts
SIDE = 3  # words seen on each side
CACHED_WORDS = 400_000
SINGLE_WORDS = 64  # the most frequent words, which means take one by one
GROUPS = 16  # of all other words


class Tokens(dict):
    """The token of each word, hashed when the word first comes up."""

    def __missing__(self, word: str) -> int:
        plain, ending = word.encode("utf-8", "replace"), word[-3:].encode("utf-8", "replace")
        token = self[word] = (crc32(ending) % (ENDINGS - 1) + 1) * WORDS + crc32(plain) % (WORDS - 1) + 1
        return token


_token_of = Tokens()


def words_of(text: str | None) -> list[str]:
    return text.lower().split() if text else []


def tokens_of(words: list[str]) -> np.ndarray:
    """The hashed words, as positive numbers."""
    if len(_token_of) > CACHED_WORDS:
        _token_of.clear()
    return np.fromiter(map(_token_of.__getitem__, words), np.int64, len(words))


def joined(texts: Iterable[list[str]]) -> np.ndarray:
    """The tokens of all texts in a row, with ``SIDE`` zeros before, between and after them."""
    gap = np.zeros(SIDE, np.int64)
    return np.concatenate([gap, *(part for words in texts for part in (tokens_of(words), gap))])


def pieces(tokens: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Parts of ``size`` tokens at most, each with the ``SIDE`` tokens before and after it."""
    for start in range(0, len(tokens) - 2 * SIDE, size):
        yield tokens[start:start + size + 2 * SIDE]


class MaskedWordNetwork:
    """How well each word fits the words around it, against all words of the corpus."""

    def __init__(self, words: pd.DataFrame, width: int = 16):
        """``words``: rows (word, share) of the most frequent words of the corpus, in order."""
        self.tokens, self.shares = tokens_of(list(words["word"])), words["share"].to_numpy(np.float64)
        self.log_share = dict(zip(words["word"], np.log(self.shares)))
        self.single = set(words["word"][:SINGLE_WORDS])
        self.width, random = width, np.random.default_rng(0)
        self.vectors = np.zeros((WORDS + ENDINGS, 2 * width), np.float32)
        self.vectors[:, :width] = random.normal(0, 0.3, (WORDS + ENDINGS, width))
        self.place = random.normal(0, 0.7, (2 * SIDE + 1, width)).astype(np.float32)
        self.place[SIDE] = 0  # the word itself is masked
        self.squares = np.ones((WORDS + ENDINGS, 2, 1), np.float32)
        self.place_squares = np.ones(self.place.shape, np.float32)
        self.centres = np.zeros((0, width), np.float32)
        self.group_squares, self.group_means, self.group_logs = (np.zeros((n, 0), np.float32) for n in (width * width, width, 1))

    def rivals(self, most: int, others: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that stand for the corpus, and the log of each one's weight: the most frequent words, and a draw of ``others``."""
        first = most if not len(others) else most // 2
        tokens, weights = self.tokens[:first], self.shares[:first]
        if len(others):
            drawn = others[random.integers(0, len(others), most - first)]
            rest = max(1 - weights.sum(), 1e-9) / len(drawn)
            tokens, weights = np.concatenate([tokens, drawn]), np.concatenate([weights, np.full(len(drawn), rest)])
        return tokens, np.log(weights).astype(np.float32)

    def look_up(self, tokens: np.ndarray) -> np.ndarray:
        return self.vectors.take(tokens % WORDS, 0) + self.vectors.take(WORDS + tokens // WORDS, 0)

    def hidden(self, seen: np.ndarray) -> np.ndarray:
        n = len(seen) - 2 * SIDE
        return np.tanh(sum(self.place[k] * seen[k:k + n] for k in range(2 * SIDE + 1) if k != SIDE))

    def candidates(self, tokens: np.ndarray) -> np.ndarray:
        """The vector of each token as a candidate."""
        return self.look_up(tokens)[:, self.width:]

    def place_centres(self, steps: int = 10) -> None:
        """Place the centres of the groups among the vectors of frequent words."""
        vectors = self.candidates(self.tokens[SINGLE_WORDS:] if len(self.tokens) > SINGLE_WORDS else self.tokens)
        self.centres = vectors[::-(-len(vectors) // GROUPS)].copy()
        for _ in range(steps):
            nearest = self.nearest_centres(vectors)
            for group in np.unique(nearest):
                self.centres[group] = vectors[nearest == group].mean(0)

    def nearest_centres(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.centres.T - np.einsum("ij,ij->i", self.centres, self.centres) / 2).argmax(1)

    def group_sums(self, words: pd.DataFrame) -> np.ndarray:
        """Of each group the number of occurrences of its ``words`` (word, n), and the sums of their vectors and of these vectors' products."""
        words = words[~words["word"].isin(self.single)]
        vectors = self.candidates(tokens_of(list(words["word"]))).astype(np.float64)
        member = np.zeros((len(words), len(self.centres)))
        member[np.arange(len(words)), self.nearest_centres(vectors)] = words["n"]
        products = (vectors[:, :, None] * vectors[:, None, :]).reshape(len(words), self.width ** 2)
        return member.T @ np.hstack([np.ones((len(words), 1)), vectors, products])

    def learn_groups(self, sums: np.ndarray, total: int) -> None:
        """Take over the :meth:`group_sums` of all words of the corpus."""
        sums = sums[sums[:, 0] > 0]
        n, w = sums[:, :1], self.width
        means = sums[:, 1:w + 1] / n
        spread = sums[:, w + 1:] / n - (means[:, :, None] * means[:, None, :]).reshape(len(n), w * w)
        self.group_squares, self.group_means, self.group_logs = (
            np.ascontiguousarray(part.T, np.float32) for part in (spread / 2, means, np.log(n / total)))

    def log_means(self, hidden: np.ndarray) -> np.ndarray:
        """The log of the mean of exp(fit) of all words of the corpus, in each context."""
        single = hidden @ self.candidates(self.tokens[:SINGLE_WORDS]).T
        total = np.exp(single, out=single) @ self.shares[:SINGLE_WORDS].astype(np.float32)
        if self.group_logs.size:
            products = (hidden[:, :, None] * hidden[:, None, :]).reshape(len(hidden), self.width ** 2)
            grouped = products @ self.group_squares + hidden @ self.group_means + self.group_logs
            total += np.exp(grouped, out=grouped).sum(1)
        return np.log(total)

    def fits(self, tokens: np.ndarray) -> np.ndarray:
        """Of each joined token without the outer zeros, the log of its probability in its context over its share."""
        out = [np.zeros(0, np.float32)]
        for piece in pieces(tokens, 1024):
            rows = self.look_up(piece)
            hidden = self.hidden(rows[:, :self.width].copy())
            fit = np.einsum("ij,ij->i", hidden, rows[SIDE:-SIDE, self.width:])
            out.append(np.where(piece[SIDE:-SIDE] > 0, fit - self.log_means(hidden), 0))
        return np.concatenate(out)

    def text_fits(self, texts: list[list[str]]) -> np.ndarray:
        """The sum of :meth:`fits` over the words of each text."""
        up_to = np.concatenate([[0.0], np.cumsum(self.fits(joined(texts)), dtype=np.float64)])
        lengths = np.array([len(words) for words in texts], np.int64)
        starts = np.cumsum(lengths + SIDE) - lengths - SIDE
        return up_to[starts + lengths] - up_to[starts]

    def train(self, tokens: np.ndarray, random: np.random.Generator, rate: float = 0.1, rivals: int = 64) -> None:
        """One pass over joined tokens by AdaGrad on the log-probability, with new rivals for each piece."""
        w = self.width
        drawn_from = tokens[(tokens > 0) & ~np.isin(tokens, self.tokens[:rivals // 2])]
        for piece in pieces(tokens, 2048):
            n = len(piece) - 2 * SIDE
            others, weights = self.rivals(rivals, drawn_from, random)
            both = np.concatenate([piece, others])
            rows = self.look_up(both)
            seen, own, other = rows[:len(piece), :w].copy(), rows[SIDE:SIDE + n, w:], rows[len(piece):, w:]
            hidden, real = self.hidden(seen), (piece[SIDE:-SIDE] > 0)[:, None]
            share = hidden @ other.T
            share += weights
            np.exp(share, out=share)
            share *= real / (share @ np.ones((len(others), 1), np.float32))
            inner = (own * real - share @ other) * (1 - hidden * hidden)
            slope, back = np.zeros_like(rows), np.zeros_like(seen)
            slope[SIDE:SIDE + n, w:] = hidden * real
            slope[len(piece):, w:] = -(hidden.T @ share).T
            turn = np.zeros_like(self.place)
            for k in range(2 * SIDE + 1):
                if k != SIDE:
                    back[k:k + n] += self.place[k] * inner
                    turn[k] = np.einsum("ij,ij->j", seen[k:k + n], inner)
            slope[:len(piece), :w] = back
            self.place_squares += turn * turn
            self.place += rate * turn / np.sqrt(self.place_squares)
            for at in (both % WORDS, WORDS + both // WORDS):
                order = np.argsort(at.astype(np.uint16), kind="stable")
                ranked = at[order]
                starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
                step, moved = np.add.reduceat(slope.take(order, 0), starts).reshape(-1, 2, w), ranked[starts]
                squares = self.squares.take(moved, 0)
                squares += np.einsum("ijk,ijk->ij", step, step)[:, :, None] / w
                self.squares[moved] = squares
                step *= rate / np.sqrt(squares)
                self.vectors[moved] += step.reshape(-1, 2 * w)


def word_counts(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """(word, n): how often each lower-cased word comes up in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words_of(text))
                if len(found) > held:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, total: int, most: int) -> pd.DataFrame:
    """(word, share): the ``most`` most frequent words and their shares of the corpus."""
    first = counts.orderBy(F.desc("n"), "word").limit(most).toPandas()
    return first.assign(share=first["n"] / max(total, 1))


def group_all_words(network: MaskedWordNetwork, counts: DataFrame, total: int) -> None:
    """Deal every word of ``counts`` to a group of the trained network."""
    network.place_centres()
    shared = counts.sparkSession.sparkContext.broadcast(network)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"sums": [sum(map(shared.value.group_sums, batches), np.zeros(1)).tobytes()]})

    sums = counts.select("word", "n").mapInPandas(add_up, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums)).treeReduce(np.add)
    network.learn_groups(sums.reshape(len(network.centres), -1), total)


def fit(docs: DataFrame, counts: DataFrame, total: int, common: int = 100_000, first_docs: int = 1_000,
        part_words: int = 4_000_000) -> MaskedWordNetwork:
    """Train on every word of every document.

    The network starts on about ``first_docs`` documents. Then the documents are dealt to parts of about ``part_words`` words, whatever
    tasks they were read in. Each part trains a copy, and the copies are averaged, weighted by their numbers of words.
    """
    network = MaskedWordNetwork(frequent_words(counts, total, common))
    if not total:
        return network
    first = bounded_sample(docs, F.xxhash64("text"), first_docs).select("text").orderBy(F.xxhash64("text")).toPandas()
    start = joined(map(words_of, first["text"]))
    random = np.random.default_rng(1)
    for _ in range(max(1, 400 * 2048 // len(start)) if len(start) > 2048 else 400):
        network.train(start, random)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, n, draws = deepcopy(shared.value), 0, np.random.default_rng(2)
        for batch in batches:
            tokens = joined(map(words_of, batch["text"]))
            own.train(tokens, draws)
            n += int(np.count_nonzero(tokens))
        if n:
            yield pd.DataFrame({"n": [n], "vectors": [own.vectors.tobytes()], "place": [own.place.tobytes()]})

    def average(a: tuple, b: tuple) -> tuple:
        part = np.float32(b[0] / (a[0] + b[0]))
        return a[0] + b[0], *(x + part * (y - x) for x, y in zip(a[1:], b[1:]))

    deal = F.xxhash64("doc_id", "text")
    n_parts = -(-total // part_words)
    # However many partitions the shuffle makes, only so many copies are trained and sent on.
    parts = docs.select("text", deal.alias("deal")).repartition(n_parts, "deal").sortWithinPartitions("deal").coalesce(n_parts)
    trained = parts.select("text").mapInPandas(train, "n long, vectors binary, place binary").rdd
    _, vectors, place = trained.map(lambda r: (r[0], *(np.frombuffer(x, np.float32) for x in r[1:]))).treeReduce(average, depth=3)
    network.vectors, network.place = vectors.reshape(network.vectors.shape), place.reshape(network.place.shape)
    group_all_words(network, counts, total)
    return network


def scores(docs: DataFrame, network: Broadcast, counts: DataFrame, total: int) -> DataFrame:
    """(doc_id, n_tokens, log_likelihood) of every document; both 0 without words.

    The network knows the shares of common words. Those of all others are joined from ``counts``.
    """

    @F.pandas_udf("struct<n_tokens:long,known:double,others:array<string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        split, rows = [words_of(t) for t in texts], []
        for words, fit in zip(split, network.value.text_fits(split)):
            shares = np.fromiter(map(network.value.log_share.get, words, repeat(np.nan)), np.float64, len(words))
            rows.append((len(words), np.nansum(shares) + fit, [words[i] for i in np.flatnonzero(np.isnan(shares))]))
        return pd.DataFrame(rows, columns=["n_tokens", "known", "others"])

    rows = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), of("text").alias("s"))
            .select("doc_id", "row", "s.n_tokens", "s.known", F.explode_outer("s.others").alias("word")))
    # A text of common words only keeps one row. The blank in its key equals no word, and the number spreads such rows.
    rows = rows.withColumn("word", F.coalesce("word", F.concat(F.lit(" "), F.col("row").cast("string"))))
    return (rows.join(counts, "word", "left").groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_tokens").alias("n_tokens"),
                 (F.first("known") + F.coalesce(F.sum(F.log(F.col("n") / total)), F.lit(0.0))).alias("log_likelihood"))
            .drop("row"))
