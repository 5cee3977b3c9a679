"""Crawl health jobs over crawl_files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hammerprice.config import DEFAULT_AS_OF
from hammerprice.operators import health
from hammerprice.sources.tables import Tables


def partition_health(spark: SparkSession, root: str, end: dt.date | None = None, days: int = 7) -> DataFrame:
    end = end or DEFAULT_AS_OF - dt.timedelta(days=1)
    return health.partition_health(Tables(spark, root).crawl_files, end, days)


def health_summary(spark: SparkSession, root: str) -> DataFrame:
    return health.health_summary(partition_health(spark, root))


PARTITION_HEALTH_SQL = """
WITH d AS (SELECT s.site, g.dt::DATE AS dt FROM (SELECT DISTINCT site FROM crawl_files) s,
           generate_series(DATE '2025-09-08', DATE '2025-09-14', INTERVAL 1 DAY) g(dt)),
f AS (SELECT site, dt, max(csv_size) AS c, max(csv_line_count) AS l, max(log_size) AS g FROM crawl_files GROUP BY 1, 2),
j AS (SELECT d.site, d.dt, coalesce(c, 0) AS c, coalesce(l, 0) AS l, coalesce(g, 0) AS g
      FROM d LEFT JOIN f ON d.site = f.site AND d.dt = f.dt)
SELECT site, dt, CASE WHEN c >= 200 AND l >= 2 AND g >= 1 THEN 'pass' WHEN c < 200 AND g < 1 THEN 'miss'
                      ELSE 'fail' END AS status FROM j"""

HEALTH_SUMMARY_SQL = f"""
WITH h AS ({PARTITION_HEALTH_SQL}),
s AS (SELECT site, count(*) FILTER (status = 'pass') AS pass, count(*) FILTER (status = 'fail') AS fail,
             count(*) FILTER (status = 'miss') AS miss, list(status ORDER BY dt) AS statuses FROM h GROUP BY site)
SELECT * FROM s UNION ALL
SELECT 'ALL', sum(pass)::BIGINT, sum(fail)::BIGINT, sum(miss)::BIGINT, []::VARCHAR[] FROM s"""
