"""CSV files held as rows (path, bytes): headerless load files, and raw listings with a header of their own.

A file holds one auction house's rows for one day, so one task parses a whole file.
Fields may be quoted and then hold commas, line breaks and doubled quotes. Each record keeps
its file and the number of the line it starts on, by which the last record of a file wins.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.functions.text import strip
from hammerprice.operators.ingest import LOAD_COLUMNS

RECORDS = "array<struct<line_no:int,fields:array<string>>>"

#: Canonical columns of a raw listing file, with the header names that each goes by, first choice first.
RAW_ALIASES = {
    "brand": ["brand", "브랜드", "브랜드(제조사)"],
    "model": ["model", "모델", "모델명"],
    "year": ["year", "연도", "모델연도"],
    "displacement_cc": ["displacement_cc", "배기량", "엔진배기량"],
    "mileage_km": ["mileage_km", "주행거리", "주행거리(km)"],
    "winning_price": ["winning_price", "낙찰가"],
    "auction_date": ["auction_date", "경매종료일"],
    "auction_house": ["auction_house", "경매사", "경매장"],
    "listing_id": ["listing_id", "매물ID", "id"],
}


def records(data: bytes | None) -> list[dict]:
    """The records of a UTF-8 file with their line numbers; blank lines are skipped, but count."""
    lines = csv.reader(io.StringIO(bytes(data or b"").decode("utf-8-sig", "replace"), newline=""))
    found, start = [], 1
    for fields in lines:
        if fields:
            found.append({"line_no": start, "fields": fields})
        start = lines.line_num + 1
    return found


def csv_records(data: Column) -> Column:
    """:func:`records` of a column of files."""

    @F.pandas_udf(RECORDS)
    def parse(files: pd.Series) -> pd.Series:
        csv.field_size_limit(2**31 - 1)
        return pd.Series([records(data) for data in files], dtype=object)

    return parse(data)


def parse_positional_csv(files: DataFrame, columns: list[str] = LOAD_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """path, line_no and ``columns`` as text, and the columns of the file named in ``keep``.

    Repeated paths are one file. Missing fields are empty, fields beyond the columns are dropped,
    and so are records of empty fields alone.
    """
    rows = (files.select("path", *keep, "bytes").dropDuplicates(["path"])
            .select("path", *keep, F.explode(csv_records(F.col("bytes"))).alias("_r"))
            .filter(F.exists("_r.fields", lambda field: field != "")))
    return rows.select("path", "_r.line_no", *keep, *(
        F.coalesce(F.get("_r.fields", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns)))


def read_positional_csv(spark: SparkSession, path: str, columns: list[str] = LOAD_COLUMNS) -> DataFrame:
    """:func:`parse_positional_csv` of every file under ``path``."""
    files = spark.read.format("binaryFile").load(path).select("path", F.col("content").alias("bytes"))
    return parse_positional_csv(files, columns)


def parse_headed_csv(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """path, line_no, header and fields of every record below a file's header, and the file's columns in ``keep``.

    ``fields`` has as many texts as ``header``: missing ones are null and surplus ones are dropped.
    """
    parsed = (files.select("path", *keep, "bytes").dropDuplicates(["path"])
              .select("path", *keep, csv_records(F.col("bytes")).alias("_all")))
    rows = parsed.select("path", *keep, F.get("_all", F.lit(0))["fields"].alias("header"),
                         F.explode(F.filter("_all", lambda _, i: i > 0)).alias("_r"))
    return rows.select("path", "_r.line_no", *keep, "header",
                       F.transform("header", lambda _, i: F.get("_r.fields", i)).alias("fields"))


def read_crawls(spark: SparkSession, path: str) -> DataFrame:
    """source, dt, row_no, header and fields of every record in a zone of one headed file per source and day."""
    if "source" not in spark.read.text(path).columns:  # nothing was written yet
        return spark.createDataFrame([], "source string, dt date, row_no int, header array<string>, fields array<string>")
    files = spark.read.schema("value string, source string, dt date").text(path, wholetext=True)
    rows = (files.select("source", "dt", csv_records(F.col("value").cast("binary")).alias("_all"))
            .select("source", "dt", F.get("_all", F.lit(0))["fields"].alias("header"), F.posexplode("_all").alias("row_no", "_r")))
    return rows.filter("row_no > 0").select("source", "dt", "row_no", "header", "_r.fields")


def field_named(*names: str) -> Column:
    """The field under the first of ``names`` that the header has, ignoring case and outer white space.

    Of equal header names the last one counts. Null if the header has none of them.
    """
    from_end = F.reverse(F.transform("header", lambda name: F.lower(strip(name))))
    value = F.lit(None).cast("string")
    for name in reversed(names):
        at = F.array_position(from_end, name.lower())
        value = F.when(at > 0, F.get("fields", (F.size("header") - at).cast("int"))).otherwise(value)
    return value


def canonical_columns(rows: DataFrame) -> DataFrame:
    """The records of :func:`parse_headed_csv` under the canonical column names."""
    return rows.select("path", "line_no", *(field_named(*names).alias(c) for c, names in RAW_ALIASES.items()))
