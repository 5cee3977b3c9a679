"""Daily crawl file checks: pass, fail or miss per monitored site and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A day passes with a CSV of at least 200 bytes and 2 lines and a non-empty log.
MIN_CSV_BYTES, MIN_CSV_LINES, MIN_LOG_BYTES = 200, 2, 1


def partition_health(files: DataFrame, end: dt.date, days: int = 7) -> DataFrame:
    start = end - dt.timedelta(days=days - 1)
    grid = files.select("site").distinct().withColumn(
        "dt", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))))
    # Repeated (site, day) rows are copies; one of each is used.
    seen = files.filter((F.col("dt") >= F.lit(start)) & (F.col("dt") <= F.lit(end))).groupBy("site", "dt").agg(
        F.max("csv_size").alias("csv_size"), F.max("csv_line_count").alias("lines"), F.max("log_size").alias("log"))
    j = grid.join(seen, ["site", "dt"], "left").fillna(0, subset=["csv_size", "lines", "log"])
    status = (F.when((F.col("csv_size") >= MIN_CSV_BYTES) & (F.col("lines") >= MIN_CSV_LINES)
                     & (F.col("log") >= MIN_LOG_BYTES), "pass")
              .when((F.col("csv_size") < MIN_CSV_BYTES) & (F.col("log") < MIN_LOG_BYTES), "miss").otherwise("fail"))
    return j.select("site", "dt", status.alias("status"))


def health_summary(health: DataFrame) -> DataFrame:
    per = health.groupBy("site").agg(
        F.count_if(F.col("status") == "pass").alias("pass"), F.count_if(F.col("status") == "fail").alias("fail"),
        F.count_if(F.col("status") == "miss").alias("miss"),
        F.transform(F.array_sort(F.collect_list(F.struct("dt", "status"))), lambda x: x["status"]).alias("statuses"))
    total = per.agg(F.lit("ALL").alias("site"), F.sum("pass").alias("pass"), F.sum("fail").alias("fail"),
                    F.sum("miss").alias("miss"), F.array().cast("array<string>").alias("statuses"))
    return per.unionByName(total)
