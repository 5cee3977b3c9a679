"""Substring joins: pair each text with every dictionary key it contains.

Up to a checked number of keys, one automaton over all of them is broadcast, and each text is read
once, however many keys there are. A larger dictionary stays distributed: every text is cut into its
substrings of each length that occurs among the keys. Either way the keys found are joined to the
dictionary by equality, and both ways give the same pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dictionaries up to this many different keys are broadcast.
BROADCAST_KEYS = 200_000


def _keys_by_automaton(df: DataFrame, text: Column, keys: list[str]) -> Column:
    """The different ``keys`` that each text contains."""
    automaton = ahocorasick.Automaton()
    for key in keys:
        automaton.add_word(key, key)
    automaton.make_automaton()
    shared = df.sparkSession.sparkContext.broadcast(automaton)

    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({key for _, key in shared.value.iter(t)}) if isinstance(t, str) else None)

    return F.pandas_udf(find, "array<string>")(text)


def _keys_by_length(text: Column, lengths: list[int]) -> Column:
    """The different substrings of each text that are as long as some key."""
    def cut_at(n: int):
        return lambda i: text.substr(i, F.lit(n))

    return F.array_distinct(F.flatten(F.array(*[
        F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), cut_at(n)))
        .otherwise(F.array().cast("array<string>")) for n in lengths])))


def contains_join(texts: DataFrame, text_col: str, dictionary: DataFrame, key_col: str,
                  equal: Sequence[tuple[str, str]] = (), max_broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Inner join of rows whose ``text_col`` contains the dictionary's ``key_col``.

    ``equal`` lists further (text column, dictionary column) pairs that must be equal.
    Dictionary keys must be non-empty. The output has the columns of both sides.
    """
    text = F.col(text_col)
    different = dictionary.select(key_col).filter(F.length(key_col) > 0).distinct()
    keys = [r[0] for r in different.limit(max_broadcast_keys + 1).collect()]
    if not keys:
        found = F.array().cast("array<string>")
    elif len(keys) <= max_broadcast_keys:
        found = _keys_by_automaton(texts, text, keys)
    else:
        found = _keys_by_length(text, sorted(r[0] for r in different.select(F.length(key_col)).distinct().collect()))
    cut = texts.withColumn("_found", F.explode(found))
    cond = cut["_found"] == dictionary[key_col]
    for lc, rc in equal:
        cond = cond & (cut[lc] == dictionary[rc])
    return cut.join(dictionary, cond).drop("_found")
