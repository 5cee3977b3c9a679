"""Text keys and tidy labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a match key keeps: ASCII digits and letters and precomposed Hangul syllables.
MATCH_KEY_DROP = "[^0-9A-Za-z가-힣]"
# Any Unicode white space, non-breaking space included.
WHITESPACE_RUN = r"(?U)\s+"


def match_key(col: Column) -> Column:
    """Normalised key: keep 0-9, A-Z, a-z and Hangul syllables, upper-cased; null gives ''."""
    return F.upper(F.regexp_replace(F.coalesce(col, F.lit("")), MATCH_KEY_DROP, ""))


def collapse_spaces(col: Column) -> Column:
    """White-space runs to one space, trimmed."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def blank_to_null(col: Column, nan_is_blank: bool = False) -> Column:
    """Trimmed text, null when empty (and when 'nan' in any case if asked)."""
    t = collapse_spaces(col)
    cond = t == ""
    if nan_is_blank:
        cond = cond | (F.lower(t) == "nan")
    return F.when(cond, F.lit(None).cast("string")).otherwise(t)


def tidy_label(col: Column) -> Column:
    """Label of a key/value table: trailing colons dropped; all spaces dropped if it holds Hangul."""
    t = F.regexp_replace(collapse_spaces(col), r"[:：]+$", "")
    t = F.trim(t)
    return F.when(t.rlike("[가-힣]"), F.regexp_replace(t, r"(?U)\s+", "")).otherwise(t)


def first_non_blank(*cols: Column) -> Column:
    """First argument that is neither null nor blank."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def strip(col: Column) -> Column:
    """Surrounding white space removed (any Unicode white space)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
