"""Feature jobs over auction_results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.operators import features as feat
from hammerprice.sources.tables import Tables


def calendar_age_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_age_features(Tables(spark, root).auction_results)


def winsorized_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.winsorized_features(Tables(spark, root).auction_results)


def quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    return feat.quantile_bins(Tables(spark, root).auction_results)


def category_crosses(spark: SparkSession, root: str) -> DataFrame:
    return feat.category_crosses(Tables(spark, root).auction_results)


def collapse_rare(spark: SparkSession, root: str) -> DataFrame:
    return feat.collapse_rare(Tables(spark, root).auction_results)


def oof_target_encoding(spark: SparkSession, root: str, stat: str = "median") -> DataFrame:
    r = Tables(spark, root).auction_results
    return feat.oof_target_encoding(feat.collapse_rare(r), r, stat)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return feat.time_split(Tables(spark, root).auction_results)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    r = Tables(spark, root).auction_results
    rows = feat.collapse_rare(r).join(feat.time_split(r).select("result_id"), "result_id")
    return feat.label_codes(rows)


CALENDAR_AGE_FEATURES_SQL = """
SELECT result_id, year(auction_date) AS sale_year, month(auction_date) AS sale_month,
  quarter(auction_date) AS quarter, isodow(auction_date) - 1 AS weekday, auction_date = last_day(auction_date) AS is_month_end,
  CASE WHEN year IS NOT NULL THEN 2025 - least(greatest(year, 1990), 2025) END AS age,
  year(auction_date) - year AS age_at_sale,
  CASE WHEN year(auction_date) - year + 1 > 0 THEN mileage_km / (year(auction_date) - year + 1) END AS annual_km
FROM auction_results"""

CATEGORY_CROSSES_SQL = """
SELECT result_id, coalesce(brand, 'unknown') || '_' || coalesce(model, 'unknown') AS brand_model,
  coalesce(fuel, 'unknown') || '_' || coalesce(transmission, 'unknown') AS fuel_transmission,
  coalesce(brand, 'unknown') || '_' || coalesce(color, 'unknown') AS brand_color
FROM auction_results"""

_FILLED = """(SELECT result_id, coalesce(brand, 'unknown') AS brand, coalesce(model, 'unknown') AS model,
  coalesce(fuel, 'unknown') AS fuel, coalesce(transmission, 'unknown') AS transmission,
  coalesce(color, 'unknown') AS color,
  coalesce(brand, 'unknown') || '_' || coalesce(model, 'unknown') AS brand_model,
  coalesce(fuel, 'unknown') || '_' || coalesce(transmission, 'unknown') AS fuel_transmission,
  coalesce(brand, 'unknown') || '_' || coalesce(color, 'unknown') AS brand_color FROM auction_results)"""

COLLAPSE_RARE_SQL = "SELECT result_id, " + ", ".join(
    f"CASE WHEN count(*) OVER (PARTITION BY {c}) < 30 THEN '__RARE__' ELSE {c} END AS {c}"
    for c in feat.CATEGORICAL) + f" FROM {_FILLED}"

TIME_SPLIT_SQL = """
SELECT result_id, CASE WHEN row_number() OVER (ORDER BY auction_date, result_id)
                            <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'valid' END AS split
FROM auction_results WHERE winning_price IS NOT NULL"""

QUANTILE_BINS_SQL = """
WITH e AS (SELECT list_distinct(quantile_cont(mileage_km::DOUBLE, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS edges
           FROM auction_results),
i AS (SELECT CASE WHEN len(edges) >= 3 THEN list_sort(edges)[2:len(edges) - 1]
                  ELSE [50000.0, 100000.0, 200000.0, 300000.0] END AS inner_edges FROM e)
SELECT result_id, CASE WHEN mileage_km IS NOT NULL
  THEN CAST(len(list_filter(inner_edges, lambda x: x < mileage_km)) AS INTEGER) END AS km_bin
FROM auction_results, i"""
