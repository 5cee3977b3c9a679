"""Source, day and zone of raw and load files from their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SOURCE, '-' or '_', eight digits, '-' or '_', a suffix starting with a non-digit, '.csv'.
# SOURCE is greedy, so the date group is the last one followed by a separator and a non-digit.
FILE_NAME_PATTERN = r"^(.+)[-_]([0-9]{8})[-_]([^0-9][^/]*)\.csv$"


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parse_file_name(path: Column) -> Column:
    """Struct of source, dt, zone and ok for a file path; null parts when it does not parse."""
    name = base_name(path)
    src = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    day = F.try_to_date(F.regexp_extract(name, FILE_NAME_PATTERN, 2), "yyyyMMdd")
    zone = F.regexp_extract(name, FILE_NAME_PATTERN, 3)
    ok = (src != "") & day.isNotNull()
    return F.struct(
        F.when(ok, src).alias("source"), F.when(ok, day).alias("dt"), F.when(ok, zone).alias("zone"),
        F.coalesce(ok, F.lit(False)).alias("ok"))


def file_lineage(*tables: DataFrame) -> DataFrame:
    """One row per distinct file_name across the tables, with its parse and row count."""
    names = None
    for t in tables:
        part = t.select("file_name")
        names = part if names is None else names.unionByName(part)
    counts = names.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    p = parse_file_name(F.col("file_name"))
    return counts.select("file_name", p["source"].alias("source"), p["dt"].alias("dt"), p["zone"].alias("zone"),
                         p["ok"].alias("ok"), "rows")
