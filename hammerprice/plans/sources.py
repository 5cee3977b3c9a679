"""Source-side jobs: file lineage, record batches and JSON records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hammerprice.session import ensure_checkpoint_dir
from hammerprice.sources import csv_files, sinks
from hammerprice.sources.lineage import file_lineage as lineage_of
from hammerprice.sources.tables import Tables, read_table


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Source, day and zone of every raw and load file, with its row count."""
    t = Tables(spark, root)
    return lineage_of(t.raw_listings, t.feed_rows)


def read_positional_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the stored load files as text, with its file and line."""
    return csv_files.parse_positional_csv(read_table(spark, root, "feed_files"))


def read_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the raw listing files as text, with its file's header, its file and line."""
    return csv_files.parse_headed_csv(read_table(spark, root, "raw_files"))


def canonical_columns(spark: SparkSession, root: str) -> DataFrame:
    """The raw records of every site under the same nine column names."""
    return csv_files.canonical_columns(read_raw_csv(spark, root))


def crawled_zone(spark: SparkSession, root: str) -> DataFrame:
    """Write the crawled JSON documents as one CSV file per source and day, and read all records back."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/zones/crawled-{uuid.uuid4().hex[:12]}"
    sinks.write_crawls(read_table(spark, root, "json_files"), path)
    return csv_files.read_crawls(spark, path)


FILE_LINEAGE_SQL = r"""
WITH f AS (SELECT file_name FROM raw_listings UNION ALL SELECT file_name FROM feed_rows),
c AS (SELECT file_name, count(*) AS rows FROM f GROUP BY file_name),
p AS (SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM c),
m AS (SELECT *, regexp_extract(base, '^(.+)[-_]([0-9]{8})[-_]([^0-9][^/]*)\.csv$', 1) AS s,
             TRY_STRPTIME(regexp_extract(base, '^(.+)[-_]([0-9]{8})[-_]([^0-9][^/]*)\.csv$', 2), '%Y%m%d')::DATE AS d,
             regexp_extract(base, '^(.+)[-_]([0-9]{8})[-_]([^0-9][^/]*)\.csv$', 3) AS z FROM p)
SELECT file_name, CASE WHEN s <> '' AND d IS NOT NULL THEN s END AS source,
       CASE WHEN s <> '' AND d IS NOT NULL THEN d END AS dt,
       CASE WHEN s <> '' AND d IS NOT NULL THEN z END AS zone,
       coalesce(s <> '' AND d IS NOT NULL, false) AS ok, rows
FROM m"""
