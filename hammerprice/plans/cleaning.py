"""Cleaning jobs over raw_listings, and listing identity across schedule and feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.operators import cleaning, names
from hammerprice.sources.tables import Tables


def clean_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_numeric(Tables(spark, root).raw_listings)


def clean_date_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_dates(Tables(spark, root).raw_listings)


def split_compound_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.split_compound(Tables(spark, root).raw_listings)


def conform_raw_listings(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings of every site as 12-field load-file rows (name-normalised, prices in won)."""
    t = Tables(spark, root)
    raw = t.raw_listings.dropDuplicates(["file_name", "row_no"])
    normalized = names.normalize_names(raw, t.brand_aliases, t.model_aliases, t.model_classes)
    return cleaning.conform_sources(normalized)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw listings split into per-site batches carrying only the columns that site fills,
    then appended back into one table with a stable column order."""
    raw = Tables(spark, root).raw_listings
    cols = [c for c in raw.columns if c != "source"]
    filled = raw.groupBy("source").agg(*[F.count(c).alias(c) for c in cols]).collect()
    batches = []
    for row in sorted(filled, key=lambda r: r.source):
        keep = ["source"] + [c for c in cols if row[c] > 0]
        batches.append(raw.filter(F.col("source") == row.source).select(*keep))
    return cleaning.union_batches(batches, preferred=["source", "file_name", "row_no"])


def distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cleaning.distinct_listings(t.auction_schedule, t.bid_feedback)


DISTINCT_LISTINGS_SQL = """
WITH u AS (
  SELECT lower(trim(auction_house)) AS auction_house, trim(listing_id) AS listing_id, true AS s, false AS f
  FROM auction_schedule
  UNION ALL
  SELECT lower(trim(auction_house)), trim(listing_id), false, true FROM bid_feedback)
SELECT auction_house, listing_id, bool_or(s) AS in_schedule, bool_or(f) AS in_feedback
FROM u WHERE auction_house IS NOT NULL AND listing_id IS NOT NULL GROUP BY 1, 2"""

SPLIT_COMPOUND_COLUMNS_SQL = """
WITH r AS (SELECT DISTINCT file_name, row_no, fuel, transmission, fuel_transmission, year_text FROM raw_listings),
s AS (
  SELECT file_name, row_no, year_text,
    CASE WHEN fuel_transmission IS NOT NULL THEN
           CASE WHEN contains(fuel_transmission, '/') THEN trim(split_part(fuel_transmission, '/', 1)) END
         ELSE fuel END AS f0,
    CASE WHEN fuel_transmission IS NOT NULL THEN
           CASE WHEN contains(fuel_transmission, '/')
                THEN trim(substr(fuel_transmission, strpos(fuel_transmission, '/') + 1))
                ELSE trim(fuel_transmission) END
         ELSE transmission END AS transmission
  FROM r)
SELECT file_name, row_no, trim(split_part(f0, '(', 1)) AS fuel, transmission,
  CASE WHEN contains(year_text, '/') THEN trim(split_part(year_text, '/', 1)) ELSE trim(year_text) END AS year_part,
  CASE WHEN contains(year_text, '/') THEN trim(substr(year_text, strpos(year_text, '/') + 1)) END AS gear_part
FROM s"""
