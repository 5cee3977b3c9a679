"""Cleaning of raw site records: numbers, dates, compound fields, and the site-to-load-file mapping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.dates import make_date_or_null
from hammerprice.functions.numbers import NUMBER, digits_of, money_won
from hammerprice.functions.text import strip
from hammerprice.operators.ingest import LOAD_COLUMNS

# Sites whose bare price numbers are in units of 10,000 won.
MAN_WON_SOURCES = ("saebyeok",)
KST_OFFSET_HOURS = 9


def unit_number(col: Column, unit: str) -> Column:
    """Digits of the first number before ``unit`` (separators removed), else all digits of the text."""
    m = F.regexp_extract(col, NUMBER + r"\s*" + unit, 1)
    return F.when(m != "", F.regexp_replace(m, ",", "").try_cast("bigint")).otherwise(digits_of(col))


def numeric_columns() -> dict[str, Column]:
    """Prices in won, cc, km and year from the site texts of a raw listing."""
    mult = F.when(F.col("source").isin(*MAN_WON_SOURCES), F.lit(10000)).otherwise(F.lit(1))
    year = F.regexp_extract(F.col("year_text"), r"([0-9]{4})", 1)
    return {
        "price_won": money_won(F.col("price_text"), mult),
        "reserve_won": money_won(F.col("reserve_text"), mult),
        "displacement_cc": unit_number(F.col("displacement_text"), "cc").try_cast("int"),
        "mileage_km": unit_number(F.col("mileage_text"), "km").try_cast("int"),
        "year": F.when(year != "", year.cast("int")),
    }


def clean_numeric(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["file_name", "row_no"]).select(
        "file_name", "row_no", *(value.alias(c) for c, value in numeric_columns().items()))


def _hhmm(h: Column, m: Column) -> Column:
    ok = (h.cast("int") <= 23) & (m.cast("int") <= 59)
    return F.when(ok, F.format_string("%02d:%02d", h.cast("int"), m.cast("int")))


def parse_site_date(text: Column, fetched_at: Column) -> Column:
    """Struct (auction_date, auction_time) from the site's date text."""
    g = F.regexp_extract_all(text, F.lit(r"([0-9]+)"), 1)
    g0 = F.get(g, 0)
    n = F.size(g)
    colon = F.regexp_extract(text, r"([0-9]{1,2}):([0-9]{2})", 0)
    colon_time = F.when(colon != "", _hhmm(F.regexp_extract(text, r"([0-9]{1,2}):([0-9]{2})", 1),
                                           F.regexp_extract(text, r"([0-9]{1,2}):([0-9]{2})", 2)))
    fetched_kst = fetched_at + F.expr(f"INTERVAL {KST_OFFSET_HOURS} HOURS")
    long_run = F.length(g0) >= 8
    full = (F.length(g0) == 4) & (n >= 3)
    md = (F.length(g0) <= 2) & (n >= 2)
    md_year = F.year(fetched_kst) - F.when((g0.try_cast("int") == 12) & (F.month(fetched_kst) == 1), 1).otherwise(0)
    day = (F.when(long_run, make_date_or_null(F.substring(g0, 1, 4), F.substring(g0, 5, 2), F.substring(g0, 7, 2)))
           .when(full, make_date_or_null(g0, F.get(g, 1), F.get(g, 2)))
           .when(md, make_date_or_null(md_year, g0, F.get(g, 1))))
    time = (F.when(long_run & (F.length(g0) >= 12), _hhmm(F.substring(g0, 9, 2), F.substring(g0, 11, 2)))
            .when(~long_run, colon_time))
    return F.struct(day.alias("auction_date"), F.when(day.isNotNull(), time).alias("auction_time"))


def clean_dates(raw: DataFrame) -> DataFrame:
    p = parse_site_date(F.col("date_text"), F.col("fetched_at"))
    return raw.dropDuplicates(["file_name", "row_no"]).select(
        "file_name", "row_no", p["auction_date"].alias("auction_date"), p["auction_time"].alias("auction_time"))


def _split2(col: Column, sep: str = "/"):
    parts = F.split(col, sep, 2)
    return strip(F.get(parts, 0)), strip(F.get(parts, 1))


def compound_columns() -> dict[str, Column]:
    """Fuel, transmission, year and gear from fields in which sites join two of them by a slash."""
    ft, yt = F.col("fuel_transmission"), F.col("year_text")
    ft_a, ft_b = _split2(ft)
    y_a, y_b = _split2(yt)
    fuel = F.when(ft.isNotNull(), F.when(ft.contains("/"), ft_a)).otherwise(F.col("fuel"))
    return {
        "fuel": strip(F.substring_index(fuel, "(", 1)),
        "transmission": F.when(ft.isNotNull(), F.when(ft.contains("/"), ft_b).otherwise(strip(ft))).otherwise(F.col("transmission")),
        "year_part": F.when(yt.contains("/"), y_a).otherwise(strip(yt)),
        "gear_part": F.when(yt.contains("/"), y_b),
    }


def split_compound(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["file_name", "row_no"]).select(
        "file_name", "row_no", *(value.alias(c) for c, value in compound_columns().items()))


def conform_sources(normalized: DataFrame, price_field: str = "price_won") -> DataFrame:
    """Name-normalised raw records of every site mapped to the 12 text fields of a load file.

    ``normalized`` is raw_listings with brand, model and vehicle_class from name
    normalisation. Prices are converted to won (site units handled), the vehicle class
    goes to the trim field, the source becomes the auction house and dates are written
    yyyy-MM-dd. ``price_field`` picks the price (results) or the reserve (schedules).
    """
    numbers, parts = numeric_columns(), compound_columns()
    year = F.regexp_extract(parts["year_part"], r"([0-9]{4})", 1)
    fields = {
        "brand": F.col("brand"), "model": F.col("model"), "trim": F.col("vehicle_class"), "year": F.when(year != "", year),
        "transmission": parts["transmission"], "fuel": parts["fuel"],
        "displacement_cc": numbers["displacement_cc"].cast("string"), "mileage_km": numbers["mileage_km"].cast("string"),
        "color": strip(F.col("color")), "price": numbers[price_field].cast("string"), "auction_house": F.col("source"),
        "auction_date": F.date_format(parse_site_date(F.col("date_text"), F.col("fetched_at"))["auction_date"], "yyyy-MM-dd"),
    }
    return normalized.dropDuplicates(["file_name", "row_no"]).select(
        "file_name", "row_no", *(fields[c].alias(c) for c in LOAD_COLUMNS))


def union_batches(batches: Sequence[DataFrame], preferred: Sequence[str] | None = None,
                  drop: Sequence[str] = ()) -> DataFrame:
    """Append batches with differing columns: preferred (else the first batch's) columns
    first, then the remaining columns sorted; unwanted columns dropped; gaps are null."""
    lead = list(preferred) if preferred is not None else list(batches[0].columns)
    others = sorted({c for b in batches for c in b.columns} - set(lead))
    order = [c for c in lead + others if c not in set(drop)]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    return out.select(*[c for c in order if c in out.columns])


def distinct_listings(schedule: DataFrame, feedback: DataFrame) -> DataFrame:
    """Distinct (house, listing id) pairs from the schedule and feedback, with where each occurs."""
    def side(df, flag):
        return df.select(F.lower(strip(F.col("auction_house"))).alias("auction_house"),
                         strip(F.col("listing_id")).alias("listing_id"),
                         F.lit(flag == "s").alias("in_schedule"), F.lit(flag == "f").alias("in_feedback"))
    u = side(schedule, "s").unionByName(side(feedback, "f")).dropna(subset=["auction_house", "listing_id"])
    return u.groupBy("auction_house", "listing_id").agg(
        F.max("in_schedule").alias("in_schedule"), F.max("in_feedback").alias("in_feedback"))
