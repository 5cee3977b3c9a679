"""Raw records stored as JSON in three shapes: a list, an object of objects, or {"data": [...]}."""

from __future__ import annotations

import csv
import io
import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def records_from_text(files: DataFrame, schema: StructType | str, text_col: str = "value") -> DataFrame:
    """Rows of every record in each JSON document; list items that are not objects are dropped."""
    t = F.trim(F.col(text_col))
    data = F.get_json_object(t, "$.data")
    as_list = F.when(t.startswith("["), F.from_json(t, "array<string>"))
    as_data = F.when(t.startswith("{") & (F.json_array_length(data).isNotNull()), F.from_json(data, "array<string>"))
    as_map = F.when(t.startswith("{") & F.json_array_length(data).isNull(),
                    F.map_values(F.from_json(t, "map<string,string>")))
    items = F.coalesce(as_list, as_data, as_map)
    exploded = files.select("*", F.posexplode(items).alias("record_no", "_item"))
    objects = exploded.filter(F.json_object_keys(F.col("_item")).isNotNull())
    return objects.select(*[c for c in files.columns if c != text_col], "record_no",
                          F.from_json("_item", schema).alias("_r")).select("*", "_r.*").drop("_r")


def read_json_records(spark: SparkSession, path: str, schema: StructType | str,
                      document_per_file: bool = False) -> DataFrame:
    """Read JSON record documents under ``path`` into rows.

    By default every line is one document (JSON Lines of documents), which splits like
    any text file. With ``document_per_file`` each file is one, possibly pretty-printed,
    document read whole; a crawl output file is of bounded size.
    """
    reader = spark.read.option("wholetext", True) if document_per_file else spark.read
    files = reader.text(path).withColumn("source_file", F.col("_metadata.file_path"))
    return records_from_text(files, schema)


def crawled_records(body: str | None) -> list[dict]:
    """The records of one crawl document with numbers as written; none if it is broken.

    Records are the items of a list, the values of an object that holds objects only, or else
    the items of an object's "data" list. Items that are not objects are dropped.
    """
    try:
        found = json.loads(body or "", parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return []
    if isinstance(found, dict):
        found = list(found.values()) if all(isinstance(v, dict) for v in found.values()) else found.get("data")
    return [r for r in found if isinstance(r, dict)] if isinstance(found, list) else []


def records_as_csv(records: list[dict]) -> str | None:
    """CSV text with a header line: the first record's keys in their order, then all others sorted.

    Null and missing values are empty. None if no record has a key.
    """
    keys = list(records[0]) if records else []
    keys += sorted({key for record in records for key in record}.difference(keys))
    if not keys:
        return None
    out = io.StringIO()
    rows = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
    rows.writerow(keys)
    for record in records:
        values = (record.get(key) for key in keys)
        rows.writerow(["" if v is None else v if isinstance(v, str) else json.dumps(v, ensure_ascii=False) for v in values])
    return out.getvalue().removesuffix("\n").encode("utf-8", "replace").decode()


def crawl_csv(body: Column) -> Column:
    """The records of each crawl document as CSV text; null for crawls without records."""

    @F.pandas_udf("string")
    def convert(bodies: pd.Series) -> pd.Series:
        return pd.Series([records_as_csv(crawled_records(body)) for body in bodies], dtype=object)

    return convert(body)
