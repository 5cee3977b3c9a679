"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.sources.tables import read_table


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(spark: SparkSession, root: str, label: str, folds: int, held_out: int) -> DataFrame:
    """(doc_id, text, label) of the rows a classifier may learn from.

    Rows of the held-out fold, rows without that label and repeated rows are left out.
    """
    labels = (read_table(spark, root, "labels").select("doc_id", F.col(label).alias("label"))
              .filter(F.col("label").isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out)).distinct())
    return read_table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id")


def bounded_sample(rows: DataFrame, key: Column, most: int, n_rows: int | None = None) -> DataFrame:
    """About ``most`` rows at most, picked by a hash of ``key`` so that every run picks the same."""
    n = rows.count() if n_rows is None else n_rows
    if n <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(most / n * (1 << 30)))


def scratch_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name
