"""Streaming name normalisation of raw listing files into the next zone.

Each micro-batch re-reads the dictionaries, so edits take effect from the next batch,
normalises every row of the batch and writes the zone as CSV partitioned by source, day
and batch. A replayed batch overwrites its own partitions and nothing else, so no earlier row
is lost when a file arrives in parts. Rows delivered again are merged when the zone is read.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hammerprice.operators import names
from hammerprice.sources.lineage import parse_file_name
from hammerprice.sources.sinks import ZONE_CSV_OPTIONS, spread

RAW_SCHEMA = ("source string, file_name string, row_no int, record_id string, brand_hint string, "
              "name_text string, year_text string, transmission string, fuel string, fuel_transmission string, "
              "displacement_text string, mileage_text string, color string, price_text string, "
              "reserve_text string, date_text string, fetched_at timestamp")
ZONE_COLUMNS = ["file_name", "row_no", "source", "name_text", "brand_hint", "brand", "model", "vehicle_class"]


def normalize_batch(batch: DataFrame, dictionaries: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
                    zone_path: str, batch_key: str) -> None:
    brand_aliases, model_aliases, model_classes = dictionaries()
    rows = batch.dropDuplicates(["file_name", "row_no"])
    out = names.normalize_names(rows, brand_aliases, model_aliases, model_classes).select(*ZONE_COLUMNS)
    out = out.withColumns({
        "dt": F.date_format(F.coalesce(parse_file_name(F.col("file_name"))["dt"], F.to_date(F.lit("1970-01-01"))),
                            "yyyyMMdd"),
        "batch": F.lit(batch_key),
        "zone_source": F.col("source"),
    })
    spark = batch.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (spread(out, "zone_source", "dt").sortWithinPartitions("zone_source", "dt", "file_name", "row_no")
         .write.mode("overwrite").partitionBy("zone_source", "dt", "batch")
         .options(**ZONE_CSV_OPTIONS).csv(zone_path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def start_name_stream(spark: SparkSession, landing: str, dictionaries_root: str, zone_path: str,
                      checkpoint: str, max_files_per_trigger: int = 4) -> StreamingQuery:
    """Stream raw-listing Parquet files from ``landing``; dictionaries are read from
    ``dictionaries_root`` (brand_aliases, model_aliases, model_classes) at every batch."""
    from hammerprice.sources.tables import read_table

    def dictionaries():
        return (read_table(spark, dictionaries_root, "brand_aliases"),
                read_table(spark, dictionaries_root, "model_aliases"),
                read_table(spark, dictionaries_root, "model_classes"))

    src = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    stream = f"{crc32(checkpoint.encode()):08x}"  # batches of another stream into this zone have other names
    return (src.writeStream.foreachBatch(lambda df, bid: normalize_batch(df, dictionaries, zone_path, f"{stream}-{bid}"))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_zone(spark: SparkSession, zone_path: str) -> DataFrame:
    """The rows of the zone; of a row delivered more than once, the one written last."""
    schema = ("file_name string, row_no int, source string, name_text string, brand_hint string, brand string, "
              "model string, vehicle_class string")
    rows = spark.read.schema(schema).options(multiLine=True, **ZONE_CSV_OPTIONS).csv(zone_path)
    written = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    latest = rows.groupBy("file_name", "row_no").agg(F.max_by(F.struct(*ZONE_COLUMNS), written).alias("_row"))
    return latest.select("_row.*")
