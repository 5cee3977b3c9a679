"""Market reports: price summaries per brand and model, per house and brand, per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def brand_model_stats(results: DataFrame, min_trades: int = 10) -> DataFrame:
    """Mean, median, 90th percentile, trades, mean mileage and last date per brand and model."""
    return (results.groupBy("brand", "model").agg(
        F.avg("winning_price").alias("avg_price"),
        F.percentile("winning_price", [0.5, 0.9]).alias("_q"),
        F.count(F.lit(1)).alias("trades"),
        F.avg("mileage_km").alias("avg_mileage"),
        F.max("auction_date").alias("last_date"))
        .filter(F.col("trades") >= min_trades)
        .select("brand", "model", "avg_price", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p90_price"),
                "trades", "avg_mileage", "last_date"))


def house_brand_stats(results: DataFrame) -> DataFrame:
    return results.groupBy("auction_house", "brand").agg(
        F.avg("winning_price").alias("avg_price"), F.count(F.lit(1)).alias("trades"),
        F.max("auction_date").alias("last_date"))


def monthly_avg(results: DataFrame) -> DataFrame:
    return results.groupBy(F.date_format("auction_date", "yyyy-MM").alias("month")).agg(
        F.avg("winning_price").alias("avg_price"), F.count(F.lit(1)).alias("trades"))


def market_reports(results: DataFrame, min_trades: int = 10) -> DataFrame:
    """The three reports in one keyed table: report, pkey, avg_price, trades, last_date."""
    bm = brand_model_stats(results, min_trades).select(
        F.lit("brand_model").alias("report"), F.concat_ws("#", "brand", "model").alias("pkey"),
        "avg_price", "trades", "last_date")
    hb = house_brand_stats(results).select(
        F.lit("house_brand").alias("report"), F.concat_ws("#", "auction_house", "brand").alias("pkey"),
        "avg_price", "trades", "last_date")
    mo = monthly_avg(results).select(
        F.lit("monthly").alias("report"), F.col("month").alias("pkey"), "avg_price", "trades",
        F.lit(None).cast("date").alias("last_date"))
    return bm.unionByName(hb).unionByName(mo)
