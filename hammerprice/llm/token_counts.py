"""Token counts under a unigram language model, by dynamic programming over a shared trie.

The tokens of a word are its most probable split into vocabulary pieces. The best split of a
word's beginning does not depend on how the word goes on. So the different words are put
in a trie, each node's score is computed once from those of its ancestors, and the node where a word
ends holds the word's count.
"""

from __future__ import annotations

import base64
import re
from math import log

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before pieces are looked for; no match reaches from a sign or letter over white space.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A word with the white space before it, which can be split on its own.
UNIT = re.compile(r"\s*\S+|\s+")


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, most frequent first; every single byte is among them."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return [piece for _, piece in ranked]


def zipf_scores(pieces: list[bytes]) -> dict[bytes, float]:
    """Log-probabilities that fall with the rank, as word frequencies do."""
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PrefixTrie:
    """The different words seen, with the score and the token count of every beginning.

    Of equally probable splits the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[bytes, float], most_nodes: int = 1_500_000):
        self.scores, self.most_nodes = scores, most_nodes
        self.lengths: dict[bytes, list[int]] = {}  # of the pieces, by their last two bytes
        ends: dict[bytes, set[int]] = {}
        for piece in scores:
            ends.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {end: sorted(found) for end, found in ends.items()}
        self.clear()

    def __reduce__(self):
        return PrefixTrie, (self.scores, self.most_nodes)

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best = [(0.0, 0)]  # log-probability and minus the number of tokens, by node
        self.units: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """The number of tokens of a word, which is added to the trie."""
        path, children, best = [0], self.children, self.best
        for i, byte in enumerate(word, 1):
            key = path[-1] << 8 | byte
            node = children.get(key)
            if node is None:
                found = []
                for length in (1, *self.lengths.get(word[i - 2:i], ())) if i > 1 else (1,):
                    if length <= i and (score := self.scores.get(word[i - length:i])) is not None:
                        before = best[path[i - length]]
                        found.append((before[0] + score, before[1] - 1))
                node = children[key] = len(best)
                best.append(max(found))
            path.append(node)
        return -best[path[-1]][1]

    def count_text(self, text: str | None) -> int:
        """The number of tokens of a text; 0 for null and empty ones."""
        units = UNIT.findall(text) if text else []
        if len(self.best) > self.most_nodes:
            self.clear()
        known = self.units
        for unit in [u for u in set(units) if u not in known]:
            known[unit] = sum(self.count(t.encode("utf-8", "replace")) for t in PRE_TOKEN.findall(unit))
        return sum(map(known.__getitem__, units))


def token_count(text: Column, trie: Broadcast) -> Column:
    """The number of tokens of each text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([trie.value.count_text(t) for t in texts], dtype="int64")

    return of(text)
