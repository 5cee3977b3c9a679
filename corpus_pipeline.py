"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame: the documents it keeps, with the
columns they came with, or for the last stage the packed pieces. ``root`` holds the tables that
stages learn from or compare with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.llm import decontamination, jobs, language, packing, simhash, toxicity
from hammerprice.llm.common import scratch_name
from hammerprice.session import ensure_checkpoint_dir
from hammerprice.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one or more known languages; those without letters go."""
    model = spark.sparkContext.broadcast(language.fit(docs))
    found = scratch_name(docs, "language")
    kept = docs.withColumn(found, language.prediction(F.col("text"), model))
    return kept.filter(F.col(found)["lang_pred"] != language.UNDETERMINED).drop(found)


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    found = scratch_name(docs, "toxicity")
    kept = docs.withColumn(found, toxicity.prediction(F.col("text"), jobs.toxicity_model(spark, root)))
    return kept.filter(F.col(found)["predicted"] == 0).drop(found)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    key = scratch_name(docs, "row_key")
    kept = simhash.near_duplicates(docs).filter("kept").select(F.col("row_key").alias(key))
    return docs.withColumn(key, simhash.row_key()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no benchmark item contaminates."""
    key = scratch_name(docs, "row_key")
    keyed = docs.select(simhash.row_key().alias("doc_id"), "text")
    hit = (decontamination.contamination(keyed, read_table(spark, root, "benchmark"))
           .filter("contaminated").select(F.col("doc_id").alias(key)))
    return docs.withColumn(key, simhash.row_key()).join(hit, key, "left_anti").drop(key)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token sequences, one row for each piece of a document, with a checksum of its ids."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json")).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", identified_language),
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = read_table(spark, root, "documents")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
