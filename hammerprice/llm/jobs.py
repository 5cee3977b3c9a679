"""Corpus jobs: each reads tables under ``root`` and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm import (collocations, decontamination, genetic_packing, html_text, language, packing, pseudo_likelihood, quality,
                             rotated_codes, simhash, token_counts, toxicity)
from hammerprice.llm.common import fold, labelled_texts
from hammerprice.sources.tables import read_table


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = spark.sparkContext.broadcast(language.fit(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), language.prediction(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    model = spark.sparkContext.broadcast(quality.fit(labelled_texts(spark, root, "quality", folds=3, held_out=1)))
    return (read_table(spark, root, "documents")
            .select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), quality.prediction(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score and toxic passages of every document, learned from four fifths of the labelled ones."""
    model = toxicity_model(spark, root)
    return (read_table(spark, root, "documents")
            .select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity.prediction(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def toxicity_model(spark: SparkSession, root: str) -> Broadcast:
    return spark.sparkContext.broadcast(toxicity.fit(labelled_texts(spark, root, "toxic", folds=5, held_out=0)))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the share of its words that stands in the benchmark, and from which items."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def likelihood_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, root, "documents")
    counts = pseudo_likelihood.word_counts(docs).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    network = spark.sparkContext.broadcast(pseudo_likelihood.fit(docs, counts, total))
    return (pseudo_likelihood.scores(docs, network, counts, total)
            .withColumn("per_token", F.try_divide("log_likelihood", "n_tokens")))


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return (read_table(spark, root, "pages").select("page_id", "url", html_text.main_texts(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces that all documents are packed in, with a checksum of each one's token ids."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it is in."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def neighbours_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = rotated_codes.usable(read_table(spark, root, "embeddings"))
    rotation = rotated_codes.fit(vectors)
    if rotation is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return rotated_codes.nearest(rotated_codes.encode(vectors, rotation), vectors.filter("vec_id % 100 = 0"), rotation, k=10)


def tokens_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The number of unigram-model tokens of every document."""
    scores = token_counts.zipf_scores(token_counts.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    trie = spark.sparkContext.broadcast(token_counts.PrefixTrie(scores))
    return read_table(spark, root, "documents").select("doc_id", token_counts.token_count(F.col("text"), trie).alias("n_tokens"))


def fitted_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in few sequences of 2,048 tokens, with a checksum of each piece's token ids."""
    pieces = genetic_packing.token_pieces(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return genetic_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def phrases_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of two and three words of every language."""
    return collocations.collocations(read_table(spark, root, "documents"))
