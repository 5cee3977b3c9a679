"""Bid-cap jobs over auction_results and auction_schedule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.config import DEFAULT_AS_OF, CapOptions
from hammerprice.operators import pricing
from hammerprice.sources.tables import Tables


def exclude_month(spark: SparkSession, root: str, opts: CapOptions = CapOptions()) -> DataFrame:
    """History without the excluded month (default 2025-08)."""
    t = Tables(spark, root)
    return pricing.exclude_month(t.auction_results, opts.exclude_year, opts.exclude_month).select(
        "result_id", "auction_date", "winning_price")


def binned_cells(spark: SparkSession, root: str, opts: CapOptions = CapOptions()) -> DataFrame:
    """Price cell of every history row."""
    t = Tables(spark, root)
    return pricing.with_bins(t.auction_results, opts.disp_bin, opts.mile_bin).select(
        "result_id", *pricing.CELL)


def trim_outliers(spark: SparkSession, root: str, opts: CapOptions = CapOptions()) -> DataFrame:
    """History rows kept after dropping each cell's price extremes."""
    t = Tables(spark, root)
    hist = pricing.with_bins(pricing.exclude_month(t.auction_results, opts.exclude_year, opts.exclude_month),
                             opts.disp_bin, opts.mile_bin)
    return pricing.trim_outliers(hist, opts.clip_lower, opts.clip_upper).select(
        "result_id", *pricing.CELL, "winning_price")


def cap_levels(spark: SparkSession, root: str, opts: CapOptions = CapOptions()) -> DataFrame:
    """Price quantile and trade count at the five grouping levels."""
    t = Tables(spark, root)
    return pricing.cap_levels(t.auction_results, opts)


def nearest_price_cell(spark: SparkSession, root: str, opts: CapOptions = CapOptions()) -> DataFrame:
    """Nearest history cell of each scheduled lot within tolerance."""
    t = Tables(spark, root)
    levels = pricing.cap_levels_multi(pricing.prepared_history(t.auction_results, opts), [opts.quantile])
    lots = pricing.with_bins(t.auction_schedule, opts.disp_bin, opts.mile_bin)
    near = pricing.nearest_cells(lots, levels.filter(F.col("level") == "cell"), opts)
    return near.select("schedule_id", "cell_year", "cell_disp_bin", "cell_mile_bin", "distance",
                       F.col("caps")[0].alias("cap"), "cap_n")


def bid_caps(spark: SparkSession, root: str, opts: CapOptions = CapOptions()) -> DataFrame:
    """Highest bid for every scheduled lot from the most specific level with history."""
    t = Tables(spark, root)
    capped = pricing.bid_caps(t.auction_results, t.auction_schedule, opts)
    return capped.select("schedule_id", "listing_id", "auction_house", "bid_cap", "cap_n", "cap_level")


def bid_cap_backtest(spark: SparkSession, root: str, opts: CapOptions = CapOptions()) -> DataFrame:
    """How often caps from the other months would have won the lots of the excluded month, and by what margin."""
    results = Tables(spark, root).auction_results
    month = F.year("auction_date") * 100 + F.month("auction_date") == opts.exclude_year * 100 + opts.exclude_month
    lots = results.filter(month).withColumnRenamed("result_id", "schedule_id")
    cap = F.round("bid_cap", 4)
    won = F.coalesce(cap >= F.col("winning_price"), F.lit(False))
    return (pricing.bid_caps(results, lots, opts).groupBy("cap_level")
            .agg(F.count("*").alias("lots"), F.count_if(won).alias("won_lots"),
                 F.avg(F.when(won, cap - F.col("winning_price"))).alias("mean_margin"))
            .select("cap_level", "lots", "won_lots", (F.col("won_lots") / F.col("lots")).alias("win_rate"), "mean_margin"))


def upcoming_lots(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Schedule rows of yesterday and the next 30 days, and history rows of the month to date."""
    t = Tables(spark, root)
    yesterday = as_of - dt.timedelta(days=1)
    month_start = as_of.replace(day=1)
    sched = t.auction_schedule.select(F.col("schedule_id").alias("row_id"), "auction_date")
    d = F.col("auction_date")
    y = sched.filter(d == F.lit(yesterday)).withColumn("slice", F.lit("yesterday"))
    n = sched.filter((d >= F.lit(as_of)) & (d <= F.lit(as_of + dt.timedelta(days=29)))).withColumn(
        "slice", F.lit("next_30"))
    m = (t.auction_results.select(F.col("result_id").alias("row_id"), "auction_date")
         .filter((d >= F.lit(month_start)) & (d <= F.lit(yesterday)))
         .withColumn("slice", F.lit("month_to_date")))
    return (y.withColumn("table_name", F.lit("auction_schedule"))
            .unionByName(n.withColumn("table_name", F.lit("auction_schedule")))
            .unionByName(m.withColumn("table_name", F.lit("auction_results")))
            .select("slice", "table_name", "row_id", "auction_date"))


_HISTORY_SQL = """
h AS (
  SELECT result_id, brand, model, year, winning_price,
         CAST(floor(displacement_cc / 500.0) * 500 AS INTEGER) AS disp_bin,
         CAST(floor(mileage_km / 5000.0) * 5000 AS INTEGER) AS mile_bin
  FROM auction_results
  WHERE auction_date IS NULL OR auction_date < DATE '2025-08-01' OR auction_date >= DATE '2025-09-01'
),
hk AS (SELECT * FROM h WHERE year IS NOT NULL AND disp_bin IS NOT NULL AND mile_bin IS NOT NULL),
bounds AS (
  SELECT brand, model, year, disp_bin, mile_bin, count(*) AS n,
         round(quantile_cont(winning_price, 0.01), 4) AS lo, round(quantile_cont(winning_price, 0.99), 4) AS hi
  FROM hk GROUP BY brand, model, year, disp_bin, mile_bin
),
t AS (
  SELECT hk.* FROM hk JOIN bounds USING (brand, model, year, disp_bin, mile_bin)
  WHERE n < 2 OR (winning_price >= lo AND winning_price <= hi)
)"""

TRIM_OUTLIERS_SQL = f"""WITH {_HISTORY_SQL}
SELECT result_id, brand, model, year, disp_bin, mile_bin, winning_price FROM t"""

EXCLUDE_MONTH_SQL = """SELECT result_id, auction_date, winning_price FROM auction_results
WHERE auction_date IS NULL OR auction_date < DATE '2025-08-01' OR auction_date >= DATE '2025-09-01'"""

BINNED_CELLS_SQL = """SELECT result_id, brand, model, year,
  CAST(floor(displacement_cc / 500.0) * 500 AS INTEGER) AS disp_bin,
  CAST(floor(mileage_km / 5000.0) * 5000 AS INTEGER) AS mile_bin
FROM auction_results"""

CAP_LEVELS_SQL = f"""WITH {_HISTORY_SQL}
SELECT 'cell' AS level, brand, model, year, disp_bin, mile_bin,
       quantile_cont(winning_price, 0.85) AS cap, count(*) AS cap_n
FROM t GROUP BY brand, model, year, disp_bin, mile_bin
UNION ALL
SELECT 'bmy', brand, model, year, NULL, NULL, quantile_cont(winning_price, 0.85), count(*) FROM t GROUP BY brand, model, year
UNION ALL
SELECT 'bm', brand, model, NULL, NULL, NULL, quantile_cont(winning_price, 0.85), count(*) FROM t GROUP BY brand, model
UNION ALL
SELECT 'b', brand, NULL, NULL, NULL, NULL, quantile_cont(winning_price, 0.85), count(*) FROM t GROUP BY brand
UNION ALL
SELECT 'global', NULL, NULL, NULL, NULL, NULL, quantile_cont(winning_price, 0.85), count(*) FROM t"""

_CAPS_SQL = f"""{_HISTORY_SQL},
cell AS (SELECT brand, model, year, disp_bin, mile_bin, quantile_cont(winning_price, 0.85) AS cap, count(*) AS cap_n
         FROM t GROUP BY brand, model, year, disp_bin, mile_bin),
bmy AS (SELECT brand, model, year, quantile_cont(winning_price, 0.85) AS cap, count(*) AS cap_n FROM t GROUP BY brand, model, year),
bm AS (SELECT brand, model, quantile_cont(winning_price, 0.85) AS cap, count(*) AS cap_n FROM t GROUP BY brand, model),
b AS (SELECT brand, quantile_cont(winning_price, 0.85) AS cap, count(*) AS cap_n FROM t GROUP BY brand),
g AS (SELECT quantile_cont(winning_price, 0.85) AS cap FROM t),
lots AS (
  SELECT schedule_id, listing_id, auction_house, brand, model, year,
         CAST(floor(displacement_cc / 500.0) * 500 AS INTEGER) AS disp_bin,
         CAST(floor(mileage_km / 5000.0) * 5000 AS INTEGER) AS mile_bin
  FROM auction_schedule
),
cand AS (
  SELECT l.schedule_id, c.year AS cell_year, c.disp_bin AS cell_disp_bin, c.mile_bin AS cell_mile_bin,
         abs(l.year - c.year) + abs(l.disp_bin - c.disp_bin) / 500.0 + abs(l.mile_bin - c.mile_bin) / 5000.0 AS distance,
         c.cap, c.cap_n
  FROM lots l JOIN cell c ON l.brand = c.brand AND l.model = c.model
   AND abs(l.year - c.year) <= 2 AND abs(l.disp_bin - c.disp_bin) <= 1000 AND abs(l.mile_bin - c.mile_bin) <= 10000
),
near AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY schedule_id
              ORDER BY distance, cap_n DESC, cell_year, cell_disp_bin, cell_mile_bin) AS rn FROM cand)
  WHERE rn = 1
)"""

NEAREST_PRICE_CELL_SQL = f"""WITH {_CAPS_SQL}
SELECT schedule_id, cell_year, cell_disp_bin, cell_mile_bin, distance, cap, cap_n FROM near"""

BID_CAPS_SQL = f"""WITH {_CAPS_SQL}
SELECT l.schedule_id, l.listing_id, l.auction_house,
  CASE WHEN n.schedule_id IS NOT NULL THEN n.cap WHEN y.brand IS NOT NULL THEN y.cap
       WHEN m.brand IS NOT NULL THEN m.cap WHEN b.brand IS NOT NULL THEN b.cap ELSE (SELECT cap FROM g) END AS bid_cap,
  CASE WHEN n.schedule_id IS NOT NULL THEN n.cap_n WHEN y.brand IS NOT NULL THEN y.cap_n
       WHEN m.brand IS NOT NULL THEN m.cap_n WHEN b.brand IS NOT NULL THEN b.cap_n END AS cap_n,
  CASE WHEN n.schedule_id IS NOT NULL THEN 'tolerance' WHEN y.brand IS NOT NULL THEN 'bmy'
       WHEN m.brand IS NOT NULL THEN 'bm' WHEN b.brand IS NOT NULL THEN 'b' ELSE 'global' END AS cap_level
FROM lots l
LEFT JOIN near n ON n.schedule_id = l.schedule_id
LEFT JOIN bmy y ON y.brand = l.brand AND y.model = l.model AND y.year = l.year
LEFT JOIN bm m ON m.brand = l.brand AND m.model = l.model
LEFT JOIN b ON b.brand = l.brand"""

UPCOMING_LOTS_SQL = """
SELECT 'yesterday' AS slice, 'auction_schedule' AS table_name, schedule_id AS row_id, auction_date
FROM auction_schedule WHERE auction_date = DATE '2025-09-14'
UNION ALL
SELECT 'next_30', 'auction_schedule', schedule_id, auction_date
FROM auction_schedule WHERE auction_date BETWEEN DATE '2025-09-15' AND DATE '2025-10-14'
UNION ALL
SELECT 'month_to_date', 'auction_results', result_id, auction_date
FROM auction_results WHERE auction_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-14'"""
