"""Name jobs over raw_listings and the alias and class dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.operators import names
from hammerprice.session import run_folder
from hammerprice.sources.lineage import parse_file_name
from hammerprice.sources.sinks import write_zone_csv
from hammerprice.sources.tables import Tables

OUTPUT_COLUMNS = ["file_name", "row_no", "source", "name_text", "brand_hint", "brand", "model", "vehicle_class"]


def alias_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return names.alias_tables(t.brand_aliases, t.model_aliases)


def clean_text_columns(spark: SparkSession, root: str) -> DataFrame:
    return names.clean_text_columns(Tables(spark, root).raw_listings)


def match_brand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    raw = t.raw_listings
    texts = raw.select(F.col("name_text").alias("text")).unionByName(raw.select(F.col("brand_hint").alias("text")))
    return names.match_brand_keys(texts.filter(F.col("text").isNotNull()),
                                  names.alias_tables(t.brand_aliases, t.model_aliases))


def match_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keys = names.alias_tables(t.brand_aliases, t.model_aliases)
    raw = t.raw_listings
    texts = raw.select(F.col("name_text").alias("text")).unionByName(raw.select(F.col("brand_hint").alias("text")))
    brands = names.match_brand_keys(texts.filter(F.col("text").isNotNull()), keys).select("text", "brand")
    pairs = (raw.join(brands.select(F.col("text").alias("brand_hint"), F.col("brand").alias("_h1")), "brand_hint", "left")
             .join(brands.select(F.col("text").alias("name_text"), F.col("brand").alias("_h2")), "name_text", "left")
             .select("name_text", F.coalesce("_h1", "_h2").alias("hint_brand")))
    return names.match_model_keys(pairs, keys, t.model_aliases)


def vehicle_class(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    models = t.auction_results.select("model").unionByName(t.auction_schedule.select("model"))
    return names.vehicle_class(models, t.model_classes)


def normalize_listing_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw listing with its canonical names, after the named zone is written to a new folder."""
    t = Tables(spark, root)
    raw = t.raw_listings.dropDuplicates(["file_name", "row_no"])
    run = run_folder(spark, "listing-names")
    out = names.normalize_names(raw, t.brand_aliases, t.model_aliases, t.model_classes).checkpoint()
    write_name_zone(out, f"{run}/zone")
    return out.select(*OUTPUT_COLUMNS)


def write_name_zone(normalized: DataFrame, path: str) -> None:
    """The name-normalised zone as CSV, one folder per source and day; days without rows keep what they have."""
    day = parse_file_name(F.col("file_name"))["dt"]
    columns = ["file_name", "row_no", "name_text", "brand_hint", "brand", "model", "vehicle_class"]
    write_zone_csv(normalized.select("source", day.alias("dt"), *columns), path, sort_cols=("source", "dt", "file_name", "row_no"))


def fuzzy_names(spark: SparkSession, root: str, agg: str = "mean") -> DataFrame:
    t = Tables(spark, root)
    return names.fuzzy_names(t.raw_listings, t.model_aliases, agg)


VEHICLE_CLASS_SQL = """
WITH c AS (SELECT model, vehicle_class, row_number() OVER () AS rn FROM model_classes),
last AS (SELECT model, arg_max(vehicle_class, rn) AS vehicle_class FROM c GROUP BY model),
m AS (SELECT model FROM auction_results UNION SELECT model FROM auction_schedule)
SELECT m.model, coalesce(last.vehicle_class, '미분류') AS vehicle_class FROM m LEFT JOIN last USING (model)"""

CLEAN_TEXT_COLUMNS_SQL = """
SELECT DISTINCT file_name, row_no,
  upper(regexp_replace(coalesce(name_text, ''), '[^0-9A-Za-z가-힣]', '', 'g')) AS name_key,
  upper(regexp_replace(coalesce(brand_hint, ''), '[^0-9A-Za-z가-힣]', '', 'g')) AS hint_key,
  trim(regexp_replace(name_text, '\\s+', ' ', 'g')) AS name_clean,
  CASE WHEN trim(brand_hint) = '' OR lower(trim(brand_hint)) = 'nan' THEN NULL ELSE trim(brand_hint) END AS hint,
  CASE WHEN trim(color) = '' THEN NULL ELSE trim(color) END AS color_clean
FROM raw_listings"""
