"""Ingest jobs: load-file rows to the result and schedule tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hammerprice.operators import cleaning, ingest, names
from hammerprice.plans.names import write_name_zone
from hammerprice.session import ensure_checkpoint_dir, run_folder
from hammerprice.sources.csv_files import RAW_ALIASES, field_named, parse_headed_csv
from hammerprice.sources.tables import Tables

log = logging.getLogger(__name__)


def results_ingest(spark: SparkSession, root: str) -> DataFrame:
    """auction_results merged with every valid results load-file row, last arrival winning.

    The merged table and the rejected rows are written to a new folder, from which the table is read.
    """
    return _ingested(spark, root, "results", run_folder(spark, "results-ingest"))


def schedule_ingest(spark: SparkSession, root: str) -> DataFrame:
    """auction_schedule merged with every valid schedule load-file row; written and read as in :func:`results_ingest`."""
    return _ingested(spark, root, "schedule", run_folder(spark, "schedule-ingest"))


def _ingested(spark: SparkSession, root: str, kind: str, folder: str) -> DataFrame:
    t = Tables(spark, root)
    n = ingest_to_table(spark, t.feed_rows, t.auction_results if kind == "results" else t.auction_schedule, kind,
                        f"{folder}/table", f"{folder}/rejects")
    log.info("%s: %d valid input rows merged into %s/table", kind, n, folder)
    return spark.read.parquet(f"{folder}/table").select(*ingest.table_columns(kind))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load-file rows failing coercion or validation, with every reason."""
    return ingest.rejects(Tables(spark, root).feed_rows)


def ingest_to_table(spark: SparkSession, feed_rows: DataFrame, existing: DataFrame, kind: str,
                    table_path: str, quarantine_path: str) -> int:
    """Batch load of the feed rows of one kind; see :func:`load_table`."""
    return load_table(ingest.feed_of(feed_rows, kind), existing, kind, table_path, quarantine_path)


def load_table(rows: DataFrame, existing: DataFrame, kind: str, table_path: str, quarantine_path: str) -> int:
    """Write the merged table partitioned by auction month, quarantine rejected rows with their
    reasons, and return the number of valid input rows."""
    seen = Observation()
    coerced = ingest.coerce(rows, kind).observe(seen, F.count_if(F.size("reasons") == 0).alias("valid"))
    (coerced.filter(F.size("reasons") > 0).select("file_name", "row_no", F.lit(kind).alias("kind"), "reasons")
     .write.mode("overwrite").parquet(quarantine_path))
    merged = ingest.merge_rows(existing, rows, kind).withColumn("auction_month", F.date_format("auction_date", "yyyy-MM"))
    ingest.by_month(merged).write.mode("overwrite").partitionBy("auction_month").parquet(table_path)
    return seen.get["valid"]


#: Where the fields of a raw listing stand: the canonical header names first, then those of some sites only.
SITE_NAMES = {
    "brand_hint": [*RAW_ALIASES["brand"], "제조사"],
    "name_text": [*RAW_ALIASES["model"], "차량정보", "차량명"],
    "year_text": [*RAW_ALIASES["year"], "연식"],
    "displacement_text": RAW_ALIASES["displacement_cc"],
    "mileage_text": RAW_ALIASES["mileage_km"],
    "price_text": [*RAW_ALIASES["winning_price"], "낙찰가(만원)"],
    "date_text": [*RAW_ALIASES["auction_date"], "경매일"],
    "transmission": ["변속기"],
    "fuel": ["연료"],
    "color": ["색상"],
}


def listings_of_files(raw_files: DataFrame) -> DataFrame:
    """The records of raw CSV files of every site as raw listings, their texts unchanged."""
    rows = parse_headed_csv(raw_files, keep=("source", "arrived_at"))
    return rows.select("source", F.col("path").alias("file_name"), F.col("line_no").alias("row_no"), "arrived_at",
                       *(field_named(*names).alias(c) for c, names in SITE_NAMES.items()),
                       F.lit(None).cast("string").alias("reserve_text"))


def load_rows(normalized: DataFrame) -> DataFrame:
    """Name-normalised listings of :func:`listings_of_files` as load-file rows with their arrival."""
    numbers = cleaning.numeric_columns()
    day = cleaning.parse_site_date(F.col("date_text"), F.col("arrived_at"))["auction_date"]
    return normalized.select(
        *ingest.STAMP, "brand", "model", F.col("vehicle_class").alias("trim"), numbers["year"].cast("string").alias("year"),
        "transmission", "fuel", *(numbers[c].cast("string").alias(c) for c in ("displacement_cc", "mileage_km")), "color",
        numbers["price_won"].cast("string").alias("price"), F.col("source").alias("auction_house"),
        F.date_format(day, "yyyy-MM-dd").alias("auction_date"))


def ingest_raw_files(spark: SparkSession, root: str, folder: str) -> int:
    """Take the raw CSV files of all sites through naming, conforming and validation into the result table.

    Writes the name-normalised zone as CSV per source and day, the rejected rows with their reasons
    and the merged table under ``folder`` (``zone``, ``rejects``, ``results``), and returns the number
    of valid input rows. A rerun replaces what it writes.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    normalized = names.normalize_names(listings_of_files(t.raw_files), t.brand_aliases, t.model_aliases,
                                       t.model_classes).checkpoint()
    write_name_zone(normalized, f"{folder}/zone")
    return load_table(load_rows(normalized), t.auction_results, "results", f"{folder}/results", f"{folder}/rejects")


def raw_files_ingest(spark: SparkSession, root: str) -> DataFrame:
    """auction_results merged with the raw CSV files of all sites, through a run of :func:`ingest_raw_files`."""
    folder = run_folder(spark, "raw-ingest")
    ingest_raw_files(spark, root, folder)
    return spark.read.parquet(f"{folder}/results").select(*ingest.table_columns("results"))


_COERCE_SQL = """
  SELECT file_name, row_no, arrived_at, brand, model, trim, transmission, fuel, color, auction_house,
    CASE WHEN regexp_matches(year, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(year) AS BIGINT) END AS y,
    CASE WHEN regexp_matches(displacement_cc, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')
         THEN CAST(trunc(CAST(trim(displacement_cc) AS DECIMAL(38, 10))) AS BIGINT) END AS cc,
    CASE WHEN regexp_matches(mileage_km, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')
         THEN CAST(trunc(CAST(trim(mileage_km) AS DECIMAL(38, 10))) AS BIGINT) END AS km,
    CASE WHEN {blank_price} THEN {blank_value}
         WHEN regexp_matches(price, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')
         THEN CAST(trunc(CAST(trim(price) AS DECIMAL(38, 10))) AS BIGINT) END AS p,
    CASE WHEN regexp_matches(trim(auction_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?$')
           THEN TRY_CAST(left(trim(auction_date), 10) AS DATE)
         WHEN regexp_matches(trim(auction_date), '^[0-9]{{8}}$') THEN TRY_STRPTIME(trim(auction_date), '%Y%m%d')::DATE
    END AS d
  FROM feed_rows WHERE starts_with(file_name, '{prefix}')"""

_REASONS_SQL = """
  SELECT *, list_sort(list_filter([
    CASE WHEN brand IS NULL OR trim(brand) = '' THEN 'missing_brand' END,
    CASE WHEN model IS NULL OR trim(model) = '' THEN 'missing_model' END,
    CASE WHEN auction_house IS NULL OR trim(auction_house) = '' THEN 'missing_house' END,
    CASE WHEN y IS NULL OR y < 1950 OR y > 2026 THEN 'bad_year' END,
    CASE WHEN cc IS NULL OR cc < 0 THEN 'bad_cc' END,
    CASE WHEN km IS NULL OR km < 0 THEN 'bad_km' END,
    CASE WHEN p IS NULL OR p < 0 THEN 'bad_price' END,
    CASE WHEN d IS NULL THEN 'bad_date' END], lambda x: x IS NOT NULL)) AS reasons
  FROM c"""


def _coerced(prefix, blank_price="false", blank_value="NULL"):
    return _COERCE_SQL.format(prefix=prefix, blank_price=blank_price, blank_value=blank_value)


INGEST_REJECTS_SQL = f"""
WITH c AS ({_coerced('results/')}), r AS ({_REASONS_SQL})
SELECT file_name, row_no, 'results' AS kind, reasons FROM r WHERE len(reasons) > 0
UNION ALL
SELECT file_name, row_no, 'schedule', reasons FROM (
  WITH c AS ({_coerced('schedule/', "price IS NULL OR trim(price) = ''", '0')}), r AS ({_REASONS_SQL})
  SELECT * FROM r) WHERE len(reasons) > 0"""

RESULTS_INGEST_SQL = f"""
WITH c AS ({_coerced('results/')}), r AS ({_REASONS_SQL}),
v AS (SELECT * FROM r WHERE len(reasons) = 0),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, y, cc, km, auction_house, d
                     ORDER BY arrived_at DESC, file_name DESC, row_no DESC) AS rn FROM v) WHERE rn = 1)
SELECT coalesce(o.result_id, 0) AS result_id_or_new,
  coalesce(w.brand, o.brand) AS brand, coalesce(o.model, w.model) AS model,
  CASE WHEN w.model IS NOT NULL THEN w.trim ELSE o.trim END AS trim,
  coalesce(o.year, w.y) AS year,
  CASE WHEN w.model IS NOT NULL THEN w.transmission ELSE o.transmission END AS transmission,
  CASE WHEN w.model IS NOT NULL THEN w.fuel ELSE o.fuel END AS fuel,
  coalesce(o.displacement_cc, w.cc) AS displacement_cc, coalesce(o.mileage_km, w.km) AS mileage_km,
  CASE WHEN w.model IS NOT NULL THEN w.color ELSE o.color END AS color,
  coalesce(w.p, o.winning_price) AS winning_price,
  coalesce(o.auction_house, w.auction_house) AS auction_house, coalesce(o.auction_date, w.d) AS auction_date,
  coalesce(o.created_at, w.arrived_at) AS created_at
FROM auction_results o FULL OUTER JOIN w
  ON o.model = w.model AND o.year = w.y AND o.displacement_cc = w.cc AND o.mileage_km = w.km
 AND o.auction_house = w.auction_house AND o.auction_date = w.d"""
