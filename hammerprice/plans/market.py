"""Market statistics jobs over auction_results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hammerprice.operators import market
from hammerprice.session import ensure_checkpoint_dir, run_folder
from hammerprice.sources import sinks
from hammerprice.sources.tables import Tables


def brand_model_stats(spark: SparkSession, root: str, min_trades: int = 10) -> DataFrame:
    return market.brand_model_stats(Tables(spark, root).auction_results, min_trades)


def house_brand_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.house_brand_stats(Tables(spark, root).auction_results)


def monthly_avg(spark: SparkSession, root: str) -> DataFrame:
    return market.monthly_avg(Tables(spark, root).auction_results)


def market_stats_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The three reports as one keyed table, after a snapshot by run day, published by key in a new folder."""
    return refresh_and_publish(spark, root, run_folder(spark, "market-stats"), dt.date.today())


def refresh_and_publish(spark: SparkSession, root: str, out_dir: str, run_day: dt.date,
                        previous_serving: str | None = None) -> DataFrame:
    """Daily refresh: snapshot the reports for the run day, then upsert them by key into a
    new serving version built from ``previous_serving``."""
    ensure_checkpoint_dir(spark)
    reports = market.market_reports(Tables(spark, root).auction_results).checkpoint()
    sinks.write_json_snapshot(reports, f"{out_dir}/snapshots", run_day)
    return sinks.publish_by_key(spark, reports, previous_serving, f"{out_dir}/serving/v={run_day.isoformat()}")


BRAND_MODEL_STATS_SQL = """
SELECT brand, model, avg(winning_price) AS avg_price, quantile_cont(winning_price, 0.5) AS p50_price,
       quantile_cont(winning_price, 0.9) AS p90_price, count(*) AS trades, avg(mileage_km) AS avg_mileage,
       max(auction_date) AS last_date
FROM auction_results GROUP BY brand, model HAVING count(*) >= 10"""

HOUSE_BRAND_STATS_SQL = """
SELECT auction_house, brand, avg(winning_price) AS avg_price, count(*) AS trades, max(auction_date) AS last_date
FROM auction_results GROUP BY auction_house, brand"""

MONTHLY_AVG_SQL = """
SELECT strftime(auction_date, '%Y-%m') AS month, avg(winning_price) AS avg_price, count(*) AS trades
FROM auction_results GROUP BY 1"""

MARKET_STATS_REFRESH_SQL = f"""
SELECT 'brand_model' AS report, brand || '#' || model AS pkey, avg_price, trades, last_date FROM ({BRAND_MODEL_STATS_SQL})
UNION ALL
SELECT 'house_brand', auction_house || '#' || brand, avg_price, trades, last_date FROM ({HOUSE_BRAND_STATS_SQL})
UNION ALL
SELECT 'monthly', month, avg_price, trades, NULL FROM ({MONTHLY_AVG_SQL})"""
