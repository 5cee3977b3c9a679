"""Numbers from site text: prices in won, cc, km, years and strict load-file numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number with optional ',' thousands separators.
NUMBER = r"([0-9][0-9,]*)"


def digits_of(col: Column) -> Column:
    """All digits of the text joined, as bigint; null if there are none."""
    d = F.regexp_replace(col, "[^0-9]", "")
    return F.when(d != "", d.try_cast("bigint"))


def first_number(col: Column) -> Column:
    """First number of the text, separators removed, as bigint."""
    m = F.regexp_extract(col, NUMBER, 1)
    return F.when(m != "", F.regexp_replace(m, ",", "").try_cast("bigint"))


def number_before(col: Column, unit: str) -> Column:
    """Number right before a unit (spaces allowed), else the first number of the text."""
    m = F.regexp_extract(col, NUMBER + r"\s*" + unit, 1)
    return F.when(m != "", F.regexp_replace(m, ",", "").try_cast("bigint")).otherwise(first_number(col))


def money_won(col: Column, bare_multiplier: Column | int = 1) -> Column:
    """Price text to won. '*' counts as 0; '만원' multiplies by 10,000; '원' is won;
    a bare number is multiplied by ``bare_multiplier`` (the site's unit)."""
    t = F.translate(col, "*", "0")
    man = F.regexp_extract(t, NUMBER + r"\s*만\s*원", 1)
    won = F.regexp_extract(t, NUMBER + r"\s*원", 1)
    bare = F.regexp_extract(t, NUMBER, 1)
    mult = bare_multiplier if isinstance(bare_multiplier, Column) else F.lit(bare_multiplier)

    def num(s: Column) -> Column:
        return F.regexp_replace(s, ",", "").try_cast("bigint")

    return (
        F.when(t.contains("만원") & (man != ""), F.try_multiply(num(man), F.lit(10000)))
        .when(t.contains("원") & (won != ""), num(won))
        .when(bare != "", F.try_multiply(num(bare), mult.cast("bigint")))
    )


def strict_int(col: Column) -> Column:
    """Integer text with surrounding white space allowed, no decimals or separators."""
    t = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def strict_decimal_trunc(col: Column) -> Column:
    """Decimal text (white space allowed) truncated toward zero; anything else is null."""
    t = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, _trunc_text(t))


def _trunc_text(t: Column) -> Column:
    """Truncate a validated decimal text toward zero without floating-point rounding."""
    int_part = F.regexp_extract(t, r"^([+-]?)([0-9]*)", 2)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    v = F.when(int_part == "", F.lit(0)).otherwise(int_part.try_cast("bigint"))
    return F.when(sign == "-", -v).otherwise(v)


def bround_long(col: Column) -> Column:
    """Round half to even to a whole number."""
    return F.bround(col, 0).cast("bigint")


def first_grouped_number(col: Column) -> Column:
    """The first run of digits and commas, commas removed, as bigint; null when that run
    holds no digit (a lone ',' before the number makes the value null)."""
    m = F.regexp_replace(F.regexp_extract(col, r"([0-9,]+)", 1), ",", "")
    return F.when(m != "", m.try_cast("bigint"))
