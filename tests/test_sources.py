import datetime as dt

import pytest

from hammerprice.plans import sources as jobs
from hammerprice.sources import sinks
from hammerprice.sources.csv_files import read_crawls
from hammerprice.sources.lineage import parse_file_name
from tests.helpers import assert_matches_sql, data_root


def test_file_lineage_matches_reference_sql(spark):
    root = data_root()
    assert_matches_sql(jobs.file_lineage(spark, root), jobs.FILE_LINEAGE_SQL, root)


@pytest.mark.parametrize("name,expect", [
    ("shard03/auto-hub-20250803-raw.csv", ("auto-hub", "2025-08-03", "raw", True)),
    ("results/shard03/baram_20250803_normal.csv", ("baram", "2025-08-03", "normal", True)),
    ("x-20250803-normal-r1.csv", ("x", "2025-08-03", "normal-r1", True)),
    ("x-20251332-raw.csv", (None, None, None, False)),
    ("x-2025080-raw.csv", (None, None, None, False)),
    ("a-20250101-b-20250803-raw.csv", ("a-20250101-b", "2025-08-03", "raw", True)),
])
def test_parse_file_name(spark, name, expect):
    from pyspark.sql import functions as F
    r = spark.createDataFrame([(name,)], "f string").select(parse_file_name(F.col("f")).alias("p")).first().p
    got = (r.source, r.dt.isoformat() if r.dt else None, r.zone, r.ok)
    assert got == expect


def test_crawls_become_one_file_per_source_and_day(spark, tmp_path):
    # Crawl documents made up for the test.
    day, other = dt.date(2025, 8, 3), dt.date(2025, 8, 4)
    at = dt.datetime(2025, 8, 5)
    schema = "path string, source string, dt date, arrived_at timestamp, body string"
    crawls = [
        ("a1", "baram-b01", day, at, '[{"old": 1}]'),
        ("a2", "baram-b01", day, at, '[{"b": "x,\\"y\\"\\n z", "a": 1.50}, 7, {"a": null, "d": "", "c": 3}]'),
        ("a3", "baram-b01", day, at, '[{"cut": '),
        ("b1", "haneul-b02", day, at, '{"12가": {"p": 1}, "34나": {"p": "  "}}'),
        ("c1", "haneul-b02", other, at, '{"date": "x", "data": [{"p": 10000000000000000000000}]}'),
        ("d1", "none", day, at, "[]"), ("d2", "none", day, at, None), ("d3", "none", day, at, '{"data": 5}'),
    ]
    zone = str(tmp_path / "zone")
    sinks.write_crawls(spark.createDataFrame(crawls, schema), zone)

    def rows():
        return sorted(tuple(r) for r in read_crawls(spark, zone).collect())

    stands = [
        ("baram-b01", day, 1, ["b", "a", "c", "d"], ['x,"y"\n z', "1.50", "", ""]),
        ("baram-b01", day, 2, ["b", "a", "c", "d"], ["", "", "3", ""]),
        ("haneul-b02", day, 1, ["p"], ["1"]), ("haneul-b02", day, 2, ["p"], ["  "]),
        ("haneul-b02", other, 1, ["p"], ["10000000000000000000000"]),
    ]
    assert rows() == stands
    assert len(list((tmp_path / "zone").glob("source=*/dt=*/part-*"))) == 3
    again = [("e1", "haneul-b02", day, at, '[{"q": ""}]'), ("e2", "haneul-b02", other, at, "[]")]
    sinks.write_crawls(spark.createDataFrame(again, schema), zone)
    assert rows() == stands[:2] + [("haneul-b02", day, 1, ["q"], [""]), stands[4]]
    sinks.write_crawls(spark.createDataFrame([], schema), str(tmp_path / "empty"))
    assert read_crawls(spark, str(tmp_path / "empty")).count() == 0
