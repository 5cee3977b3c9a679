"""Segmentation jobs over auction_results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hammerprice.operators import segments as seg
from hammerprice.sources.tables import Tables


def segment_labels(spark: SparkSession, root: str) -> DataFrame:
    return seg.segment_labels(Tables(spark, root).auction_results)


def segment_coverage(spark: SparkSession, root: str) -> DataFrame:
    return seg.segment_coverage(Tables(spark, root).auction_results)


def rank_segmentations(spark: SparkSession, root: str) -> DataFrame:
    return seg.rank_segmentations(Tables(spark, root).auction_results)


def dynamic_segments(spark: SparkSession, root: str) -> DataFrame:
    return seg.dynamic_segments(Tables(spark, root).auction_results)


def compare_segments(spark: SparkSession, root: str) -> DataFrame:
    return seg.compare_segments(Tables(spark, root).auction_results)


SEGMENT_LABELS_SQL = """
WITH bm AS (SELECT brand, quantile_cont(winning_price, 0.5) AS m FROM auction_results GROUP BY brand),
c AS (SELECT quantile_cont(m, 0.8) AS c8, quantile_cont(m, 0.6) AS c6, quantile_cont(m, 0.4) AS c4 FROM bm),
t AS (SELECT brand, CASE WHEN m >= c8 THEN 'Luxury' WHEN m >= c6 THEN 'Premium' WHEN m >= c4 THEN 'Mid-range'
                         ELSE 'Economy' END AS tier FROM bm, c)
SELECT r.result_id, t.tier,
  CASE WHEN displacement_cc IS NULL THEN 'Unknown' WHEN displacement_cc < 1000 THEN 'Mini'
       WHEN displacement_cc < 1600 THEN 'Compact' WHEN displacement_cc < 2000 THEN 'Mid-size'
       WHEN displacement_cc < 3000 THEN 'Full-size' ELSE 'Large' END AS size_class,
  CASE WHEN (SELECT max(year) FROM auction_results) - year <= 3 THEN 'New'
       WHEN (SELECT max(year) FROM auction_results) - year <= 7 THEN 'Recent'
       WHEN (SELECT max(year) FROM auction_results) - year <= 15 THEN 'Mature' ELSE 'Classic' END AS age_segment
FROM auction_results r LEFT JOIN t USING (brand)"""

DYNAMIC_SEGMENTS_SQL = """
WITH s AS (SELECT brand, model, count(*) AS n FROM auction_results GROUP BY brand, model),
p AS (SELECT brand, sum(n) AS pool FROM s WHERE n < 30 GROUP BY brand)
SELECT r.result_id, CASE WHEN s.n >= 30 THEN r.brand || '/' || r.model WHEN p.pool >= 30 THEN r.brand
                         ELSE 'Others' END AS segment
FROM auction_results r JOIN s USING (brand, model) LEFT JOIN p USING (brand)"""
