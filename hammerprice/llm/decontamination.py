"""Benchmark decontamination with a positional index of the training corpus.

A benchmark item occurs in a document where one of its windows of consecutive words does. Of
each window only the term that is rarest in the corpus is looked up. Its postings give the
places where the window can stand, and the other terms' positions, shifted by their distance
from the rarest one, are intersected there. So common words, which hold most of the
corpus, are never looked up, and no posting of a text that shares nothing leaves its task.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.session import ensure_checkpoint_dir

#: What stands between words: ASCII signs and controls; all other characters are letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERMS_PER_BROADCAST = 200_000


def words_of(text: Column) -> Column:
    """The words of a text in order, as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def plain(word: Column) -> Column:
    """A word with A-Z in lower case."""
    return F.translate(word, UPPER, LOWER)


def item_words(items: DataFrame) -> DataFrame:
    """(item, item_id, words) of the items that have words; ``item`` tells repeated ids apart."""
    words = F.transform(words_of(F.col("text")), plain)
    return (items.select("item_id", words.alias("words")).filter(F.size("words") > 0)
            .withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item", "item_id"]))


def blocks(rows: DataFrame, key: str, most: int) -> list[DataFrame]:
    """``rows`` in parts of about ``most`` rows, so that each part is small enough to broadcast."""
    n = max(1, ceil(rows.count() / most))
    return [rows if n == 1 else rows.filter(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


def term_frequencies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(term, n): how often each word of the items stands in the corpus; absent words are left out."""
    terms = items.select(F.explode("words").alias("term")).distinct()
    words = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    found = [words.join(F.broadcast(part), plain(F.col("word")) == F.col("term")).groupBy("term").count()
             for part in blocks(terms, "term", TERMS_PER_BROADCAST)]
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    return counts.withColumnRenamed("count", "n")


def anchors(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """For each item the terms to look up, with the words around them that their windows span.

    Neighbouring windows mostly share their rarest term. They become one row with the stretch
    of all of them, the place of the term in it and the length of a window. Windows with a
    word that the corpus lacks cannot occur and have no row.
    """
    length = F.least(F.size("words"), F.lit(window))
    starts = items.select("item", "item_id", "words", length.alias("length"),
                          F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    terms = starts.select("item", "item_id", "start", "length",
                          F.posexplode(F.slice("words", F.col("start") + 1, F.col("length"))).alias("at", "term"))
    rarest = (terms.join(frequencies, "term", "left")
              .groupBy("item", "item_id", "start", "length")
              .agg(F.min_by(F.struct("term", (F.col("start") + F.col("at")).alias("place")),
                            F.struct(F.coalesce("n", F.lit(0)), F.col("start") + F.col("at"))).alias("rarest"),
                   F.min(F.coalesce("n", F.lit(0))).alias("n"))
              .filter("n > 0"))
    spans = rarest.groupBy("item", "item_id", "length", "rarest").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    return spans.join(items, ["item", "item_id"]).select(
        F.col("rarest.term").alias("term"), "item_id", "length", (F.col("rarest.place") - F.col("first")).alias("before"),
        F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("length")).alias("stretch"))


def phrase_matches(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the stretches of ``terms`` stand in each document, at least a window long.

    Every document (row, doc_id, n_words) has a row without a match, and one per match with
    item_id and the matched words from ``lo`` up to but not including ``hi``.
    """
    at, before, size = F.col("at"), F.col("before"), F.size("stretch")
    postings = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
                .select("*", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word")))

    def beside(step: int) -> Column:
        return F.coalesce(plain(F.get("words", at + step)) == F.get("stretch", before + step), F.lit(False))

    # A window holds a neighbour of its rarest term. This first intersection is cheap and leaves few places.
    near = F.col("term").isNotNull() & ((size == 1) | beside(-1) | beside(1))
    places = (postings.join(F.broadcast(terms), plain(F.col("word")) == F.col("term"), "left")
              .withColumn("near", near).filter(F.col("near") | F.coalesce(at == 0, F.lit(True))))
    # "1" where the word at the shifted position is the stretch's, else "0"
    same = F.transform("stretch", lambda word, i: F.when(plain(F.get("words", at - before + i)) == word, "1").otherwise("0"))
    runs = places.withColumn("same", F.when(F.col("near"), F.array_join(same, ""))).withColumns({
        "left": F.length(F.regexp_extract(F.substr("same", F.lit(1), before), "1*$", 0)),
        "right": F.length(F.regexp_extract(F.substr("same", before + 1), "^1*", 0))})
    found = F.coalesce(F.col("left") + F.col("right") >= F.col("length"), F.lit(False))
    return runs.select("row", "doc_id", "n_words", *(F.when(found, value).alias(name) for name, value in (
        ("item_id", F.col("item_id")), ("lo", at - F.col("left")), ("hi", at + F.col("right")))))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """Per document its words, the words inside an occurring window, and the items they come from.

    A document is contaminated if at least ``share`` of its words, and at least one, are hit. Null and
    empty texts have no words and are clean. Items without words never occur. Repeated rows
    of ``docs`` are judged each on its own; other columns are ignored.
    """
    indexed = item_words(items)
    ensure_checkpoint_dir(docs.sparkSession)
    terms = anchors(indexed, term_frequencies(docs, indexed), window).checkpoint()
    parts = [phrase_matches(docs, part) for part in blocks(terms, "term", TERMS_PER_BROADCAST)]
    matches = parts[0]
    for more in parts[1:]:
        matches = matches.unionByName(more)
    spans = F.array_sort(F.collect_set(F.when(F.col("lo").isNotNull(), F.struct("lo", "hi"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reached"))
    covered = F.aggregate("spans", start, lambda sofar, span: F.struct(
        (sofar["n"] + F.greatest(F.lit(0), span["hi"] - F.greatest(span["lo"], sofar["reached"]))).alias("n"),
        F.greatest(span["hi"], sofar["reached"]).alias("reached")))["n"]
    return (matches.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"),
                                       spans.alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
            .select("doc_id", "n_words", covered.alias("n_hit"), "items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))))


def proximity_matches(docs: DataFrame, items: DataFrame, window: int = 13, slack: int = 5) -> DataFrame:
    """(doc_id, item_id): items of which all words of a window stand close together in a document, in any order.

    Close means within ``slack`` words more than the window has. This finds reworded passages that
    no exact phrase gives away. Like there, only the rarest term of each window is looked up.
    """
    indexed = item_words(items)
    ensure_checkpoint_dir(docs.sparkSession)
    terms = anchors(indexed, term_frequencies(docs, indexed), window).checkpoint()
    postings = docs.select("doc_id", words_of(F.col("text")).alias("words")).select("*", F.posexplode("words").alias("at", "word"))
    span = F.col("length") + slack
    first = F.greatest(F.col("at") - span + 1, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), F.size("stretch") - F.col("length")),
                          lambda i: F.slice("stretch", i + 1, F.col("length")))

    def holds_window(words: Column) -> Column:
        return F.exists("windows", lambda window: F.size(F.array_except(window, words)) == 0)

    found = []
    for part in blocks(terms, "term", TERMS_PER_BROADCAST):
        places = (postings.join(F.broadcast(part), plain(F.col("word")) == F.col("term"))
                  .select("doc_id", "item_id", windows.alias("windows"), span.alias("span"), (F.col("at") - first).alias("before"),
                          F.transform(F.slice("words", first + 1, F.col("at") - first + span), plain).alias("around")))
        spans = F.sequence(F.lit(0), F.col("before"))
        found.append(places.filter(holds_window(F.col("around")))
                     .filter(F.exists(spans, lambda i: holds_window(F.slice("around", i + 1, F.col("span"))))))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    return matches.select("doc_id", "item_id").distinct()
