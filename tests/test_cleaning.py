import datetime as dt

import pytest

from hammerprice.operators import cleaning
from hammerprice.plans import cleaning as jobs
from hammerprice.sources.json_records import read_json_records
from tests.helpers import assert_matches_sql, data_root

RAW = ("source string, file_name string, row_no int, year_text string, displacement_text string, "
       "mileage_text string, price_text string, reserve_text string, date_text string, fetched_at timestamp, "
       "fuel string, transmission string, fuel_transmission string")


@pytest.mark.parametrize("name", ["distinct_listings", "split_compound_columns"])
def test_matches_reference_sql(spark, name):
    root = data_root()
    assert_matches_sql(getattr(jobs, name)(spark, root), getattr(jobs, name.upper() + "_SQL"), root)


def _raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(source="haneul", year_text=None, displacement_text=None, mileage_text=None, price_text=None,
                 reserve_text=None, date_text=None, fetched_at=dt.datetime(2025, 8, 4), fuel=None,
                 transmission=None, fuel_transmission=None)
        d.update(r)
        full.append((d["source"], "f", i, d["year_text"], d["displacement_text"], d["mileage_text"], d["price_text"],
                     d["reserve_text"], d["date_text"], d["fetched_at"], d["fuel"], d["transmission"],
                     d["fuel_transmission"]))
    return spark.createDataFrame(full, RAW)


def test_numbers(spark):
    df = _raw(spark, [
        dict(price_text="1,2**만원", displacement_text="1,598cc", mileage_text="45,200km", year_text="2019/수동"),
        dict(price_text="1회 5,000원", displacement_text="1598", mileage_text="없음"),
        dict(source="saebyeok", price_text="1,582", reserve_text=" "),
        dict(price_text="12,500,000원", reserve_text="1,250만원"),
    ])
    got = {r.row_no: r for r in cleaning.clean_numeric(df).collect()}
    assert (got[0].price_won, got[0].displacement_cc, got[0].mileage_km, got[0].year) == (12000000, 1598, 45200, 2019)
    assert (got[1].price_won, got[1].displacement_cc, got[1].mileage_km) == (5000, 1598, None)
    assert (got[2].price_won, got[2].reserve_won) == (15820000, None)
    assert (got[3].price_won, got[3].reserve_won) == (12500000, 12500000)


def test_dates(spark):
    df = _raw(spark, [
        dict(date_text="2025년 8월 3일"),
        dict(date_text="12월 31일", fetched_at=dt.datetime(2026, 1, 1, 3)),
        dict(date_text="2025-08-03 14:05"),
        dict(date_text="202508031400"),
        dict(date_text="2025.02.30"),
        dict(date_text="8월 3일", fetched_at=dt.datetime(2025, 12, 31, 16)),
    ])
    got = {r.row_no: (r.auction_date, r.auction_time) for r in cleaning.clean_dates(df).collect()}
    assert got[0] == (dt.date(2025, 8, 3), None)
    assert got[1] == (dt.date(2025, 12, 31), None)
    assert got[2] == (dt.date(2025, 8, 3), "14:05")
    assert got[3] == (dt.date(2025, 8, 3), "14:00")
    assert got[4] == (None, None)
    # 16:00 UTC on Dec 31 is already Jan 1 in Korea, so December/January rule does not apply to August.
    assert got[5] == (dt.date(2026, 8, 3), None)


def test_compound(spark):
    df = _raw(spark, [dict(fuel_transmission="가솔린(무연)/오토", year_text="2019/수동"),
                      dict(fuel_transmission="오토"), dict(fuel="디젤 (유로6)", transmission="수동", year_text="2020")])
    got = {r.row_no: (r.fuel, r.transmission, r.year_part, r.gear_part) for r in cleaning.split_compound(df).collect()}
    assert got == {0: ("가솔린", "오토", "2019", "수동"), 1: (None, "오토", None, None), 2: ("디젤", "수동", "2020", None)}


def test_union_batches_order(spark):
    a = spark.createDataFrame([(1, "x")], "id int, b string")
    b = spark.createDataFrame([(2, 3.0, "y")], "id int, z double, a string")
    out = cleaning.union_batches([a, b], drop=["z"])
    assert out.columns == ["id", "b", "a"] and out.count() == 2


def test_json_shapes_round_trip(spark, tmp_path):
    p = tmp_path / "docs"
    p.mkdir()
    (p / "a.json").write_text('[{"k": 1, "v": "a"}, 7, {"k": 2, "v": "b"}]\n{"data": [{"k": 3, "v": "c"}]}\n')
    (p / "b.json").write_text('{"x": {"k": 4, "v": "d"}, "y": {"k": 5, "v": "e"}}\n')
    got = sorted((r.k, r.v) for r in read_json_records(spark, str(p), "k int, v string").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
