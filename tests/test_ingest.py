import datetime as dt
import tempfile

from pyspark.sql import functions as F
from hammerprice.plans import ingest as jobs
from hammerprice.sources.csv_files import parse_headed_csv
from tests.helpers import assert_matches_sql, data_root, duck, rows_of

FEED_SCHEMA = ("file_name string, row_no int, arrived_at timestamp, brand string, model string, trim string, "
               "year string, transmission string, fuel string, displacement_cc string, mileage_km string, "
               "color string, price string, auction_house string, auction_date string")
RESULT_SCHEMA = ("result_id long, brand string, model string, trim string, year int, transmission string, "
                 "fuel string, displacement_cc int, mileage_km int, color string, winning_price long, "
                 "auction_house string, auction_date date, created_at timestamp")


def test_rejects_match_reference_sql(spark):
    root = data_root()
    assert_matches_sql(jobs.ingest_rejects(spark, root), jobs.INGEST_REJECTS_SQL, root)


def test_results_ingest_matches_reference_sql(spark):
    root = data_root()
    got = jobs.results_ingest(spark, root).withColumn("result_id_or_new", F.lit(0))
    want = duck(root).execute(jobs.RESULTS_INGEST_SQL).df()
    cols = [c for c in want.columns if c != "result_id_or_new"]
    assert rows_of(got.toPandas(), cols) == rows_of(want, cols)


def _feed(spark, rows):
    t0 = dt.datetime(2025, 8, 4, 10)
    return spark.createDataFrame(
        [(f, n, t0 + dt.timedelta(hours=h), "B", "M", None, y, "A", "G", cc, km, None, p, "h", d)
         for f, n, h, y, cc, km, p, d in rows], FEED_SCHEMA)


def test_raw_prices_follow_the_unit_of_the_site(spark):
    # Made-up listing files of two sites.
    files = [("raw/s/saebyeok-20240526-raw.csv", "saebyeok", "경매일,브랜드,차량정보,연식,낙찰가(만원),연료\n2024.05.26,B,M,2021년식,\"2,287\",LPG"),
             ("raw/h/haneul-20240526-raw.csv", "haneul", "브랜드,차량명,낙찰가,경매종료일\nB,M,\"6,480,000원\",2024-05-26 15:00")]
    files = spark.createDataFrame([(p, s, dt.datetime(2024, 5, 27), bytearray(b.encode())) for p, s, b in files],
                                  "path string, source string, arrived_at timestamp, bytes binary")
    named = jobs.listings_of_files(files).withColumns({c: F.lit("x") for c in ("brand", "model", "vehicle_class")})
    got = {r.auction_house: r for r in jobs.load_rows(named).collect()}
    assert (got["saebyeok"].price, got["saebyeok"].year, got["saebyeok"].fuel) == ("22870000", "2021", "LPG")
    assert (got["haneul"].price, got["haneul"].auction_date, got["haneul"].fuel) == ("6480000", "2024-05-26", None)


def test_load_reads_its_rows_twice_at_most(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(brand):
        read.add(1)
        return brand

    rows = [("results/a.csv", i, 0, "2020" if i else "?", "1000", str(i), "5", f"2024-0{i % 3 + 1}-05") for i in range(10)]
    feed = _feed(spark, rows).repartition(1).withColumn("brand", counted.asNondeterministic()("brand"))
    old = spark.createDataFrame([], RESULT_SCHEMA)
    assert jobs.load_table(feed, old, "results", f"{tmp_path}/table", f"{tmp_path}/rejects") == 9
    assert read.value <= 2 * len(rows)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 9 and spark.read.parquet(f"{tmp_path}/rejects").count() == 1
    assert all(len(list(month.glob("*.parquet"))) == 1 for month in (tmp_path / "table").glob("auction_month=*"))
