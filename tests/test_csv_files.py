"""Headerless load files: blank lines, short and long records, quoting and line numbers."""
from hammerprice.sources.csv_files import canonical_columns, parse_headed_csv, parse_positional_csv, read_positional_csv

# Made-up load-file lines for the test.
TEXT = (
    "한울,소린,미분류,2019,자동,가솔린,1598,45200,흰색,12500000,baram,2025-08-03\r\n"
    "\n"
    "한울,\"소린, \"\"뉴\"\"\n두 줄\",,2020, 자동\n"
    ",,,\n"
    "a,b,c,d,e,f,g,h,i,j,k,l,extra1,extra2"
)


# Made-up raw listing file: byte-order mark, aliases side by side, repeated names, quoting, short and long records.
RAW = ('﻿ Brand ,모델,MODEL,연도,year,낙찰가,낙찰가 ,note\r\n'
       '한울,가,"소린, ""뉴""\n두 줄",2018,2019,1,2,x\r\n'
       '\r\n'
       'DX,,DX3\r\n'
       ',,,,,,,,surplus')


def test_headed_files_keep_header_and_texts(spark):
    files = [("a.csv", RAW.encode()), ("head.csv", b"brand,model\n"), ("empty.csv", b""), ("null.csv", None)]
    rows = parse_headed_csv(spark.createDataFrame(files, "path string, bytes binary"))
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [2, 5, 6]
    assert got[2].header == [" Brand ", "모델", "MODEL", "연도", "year", "낙찰가", "낙찰가 ", "note"]
    assert got[2].fields == ["한울", "가", '소린, "뉴"\n두 줄', "2018", "2019", "1", "2", "x"]
    assert got[5].fields == ["DX", "", "DX3"] + [None] * 5 and got[6].fields == [""] * 8


def test_canonical_columns_take_the_first_alias_present(spark):
    rows = parse_headed_csv(spark.createDataFrame([("a.csv", RAW.encode())], "path string, bytes binary"))
    got = {r.line_no: r for r in canonical_columns(rows).collect()}
    assert (got[2].brand, got[2].model, got[2].year, got[2].winning_price) == ("한울", '소린, "뉴"\n두 줄', "2019", "2")
    assert got[2].listing_id is None and got[5].year is None and got[5].model == "DX3"
