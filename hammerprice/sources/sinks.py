"""Sinks: zone CSV per source and day, JSON snapshots per run day, keyed serving tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.sources.json_records import crawl_csv

# Zone CSV: header line, values kept exactly, '\\N' marks null and '""' an empty string.
ZONE_CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                    "nullValue": "\\N"}


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with equal ``cols`` in one task each, over all shuffle partitions.

    A given number keeps adaptive execution from merging small partitions, as one task would then write every folder in turn.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def write_zone_csv(df: DataFrame, path: str, partition_cols=("source", "dt"), sort_cols=()) -> None:
    """CSV with a header per partition; a rerun replaces only the partitions it writes.

    Dynamic partition overwrite rewrites exactly the (source, day) folders present in
    ``df``, and a day without rows writes nothing.
    """
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out = spread(df, *partition_cols)
        if sort_cols:
            out = out.sortWithinPartitions(*sort_cols)
        (out.write.mode("overwrite").partitionBy(*partition_cols)
         .options(**ZONE_CSV_OPTIONS).csv(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def write_crawls(crawls: DataFrame, path: str) -> None:
    """One CSV file per source and day from crawl documents (path, source, dt, arrived_at, body).

    Every file has the header of its own records. Of several crawls of a day the last one with records
    stands. A rerun replaces only the days it holds records of.
    """
    files = crawls.select("source", "dt", F.struct("arrived_at", "path").alias("arrival"), crawl_csv(F.col("body")).alias("value"))
    (files.filter(F.col("value").isNotNull()).groupBy("source", "dt").agg(F.max_by("value", "arrival").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source", "dt").text(path))


def write_json_snapshot(df: DataFrame, path: str, run_day: dt.date, by: str = "report") -> None:
    """JSON Lines snapshot for the run day, one folder per report; reruns replace that day."""
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn("dt", F.lit(run_day.isoformat())).repartition(by, "dt")
         .write.mode("overwrite").partitionBy(by, "dt").json(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def publish_by_key(spark: SparkSession, batch: DataFrame, previous_path: str | None, next_path: str,
                   keys=("report", "pkey")) -> DataFrame:
    """Replace whole rows of a keyed Parquet serving table; keys absent from the batch stay.

    Each publish writes a new version folder from the previous version (None on the
    first publish) plus the batch, so readers of the old version are never disturbed.
    Returns the new version as read back from ``next_path``.
    """
    merged = batch
    if previous_path is not None:
        old = spark.read.parquet(previous_path)
        merged = old.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
    merged.write.mode("overwrite").parquet(next_path)
    return spark.read.parquet(next_path)
