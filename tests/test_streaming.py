import datetime as dt

from pyspark.sql import functions as F
from hammerprice.plans import names as name_jobs
from hammerprice.streaming import names as name_stream
from hammerprice.sources.csv_files import parse_positional_csv
from tests.helpers import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_name_stream_equals_batch(spark, tmp_path):
    root = data_root("sf0.001")
    raw = spark.read.parquet(f"{root}/raw_listings.parquet")
    landing, zone, ckpt = (str(tmp_path / x) for x in ["landing", "zone", "ckpt"])
    raw.repartition(4, "file_name").write.parquet(landing)
    name_stream.start_name_stream(spark, landing, root, zone, ckpt, 1).awaitTermination()
    raw.filter(F.col("source") == "baram").repartition(1).write.mode("append").parquet(landing)
    name_stream.start_name_stream(spark, landing, root, zone, ckpt, 1).awaitTermination()
    got = name_stream.read_zone(spark, zone)
    want = name_jobs.normalize_listing_names(spark, root)
    assert _rows(got) == _rows(want)


def test_a_file_in_two_batches_keeps_all_rows(spark, tmp_path):
    root = data_root("sf0.001")
    raw = spark.read.parquet(f"{root}/raw_listings.parquet").filter(F.col("source") == "baram")
    landing, zone, ckpt = (str(tmp_path / x) for x in ["landing", "zone", "ckpt"])
    for part in (0, 1):
        raw.filter(F.col("row_no") % 2 == part).coalesce(1).write.mode("append").parquet(landing)
        name_stream.start_name_stream(spark, landing, root, zone, ckpt).awaitTermination()
    want = name_jobs.normalize_listing_names(spark, root).filter(F.col("source") == "baram")
    assert _rows(name_stream.read_zone(spark, zone)) == _rows(want)
