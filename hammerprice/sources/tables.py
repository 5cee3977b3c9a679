"""Parquet tables of the auction warehouse, one file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUCTION_TABLES = (
    "auction_results",
    "auction_schedule",
    "feed_rows",
    "raw_listings",
    "purchase_requests",
    "bid_feedback",
    "listing_pages",
    "brand_aliases",
    "model_aliases",
    "model_classes",
    "crawl_files",
    "feed_files",
    "raw_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).auction_results``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
