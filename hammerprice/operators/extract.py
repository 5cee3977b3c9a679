"""Record extraction from stored listing pages.

A page is parsed once, into one nested array of its table rows and their cells. Each site
layout is then read from that array with higher-order functions: rows by their shape, values by the label
before them, the first or last of repeated labels. Nothing but sale notices and enriched listings needs a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.html import parse_page
from hammerprice.functions.numbers import digits_of, first_grouped_number
from hammerprice.functions.text import tidy_label
from hammerprice.session import ensure_checkpoint_dir

CELL_SCHEMA = ("page_id long, table_no int, row_no int, cell_no int, tag string, css_class string, text string, "
               "href string, bold string, after_br string, row_class string, nested boolean")
LINK_SCHEMA = "page_id long, link_no int, href string, onclick string"
PARSE_SCHEMA = ("page_id long, elem string, table_no int, row_no int, cell_no int, tag string, css_class string, "
                "text string, href string, bold string, after_br string, row_class string, nested boolean, link_no int, onclick string, "
                "tables int, error string")


# A task parses pages of about this many characters in all before it hands on what it found.
PARSED_AT_ONCE = 1_000_000


def _few_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same pages in smaller runs: parsed cells take many times the memory of their markup."""
    for pdf in batches:
        read = pd.Series([len(html or "") for html in pdf["html"]], index=pdf.index, dtype="int64").cumsum()
        for _, few in pdf.groupby(read // PARSED_AT_ONCE):
            yield few


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split()[0] for c in PARSE_SCHEMA.split(", ")]
    for pdf in _few_pages(batches):
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            cells, links, tables, err = parse_page(html)
            for c in cells:
                out.append((page_id, "cell", *c, None, None, None, None))
            for link_no, href, onclick in links:
                out.append((page_id, "link", *[None] * 6, href, *[None] * 4, link_no, onclick, None, None))
            out.append((page_id, "page", *[None] * 13, tables, err))
        yield pd.DataFrame(out, columns=cols)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Cells, links and one status row per page, tokenised in Arrow batches per task."""
    return pages.select("page_id", "html").mapInPandas(_parse_batches, PARSE_SCHEMA)


def cells_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("elem") == "cell").select(*[c.split()[0] for c in CELL_SCHEMA.split(", ")])


def links_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("elem") == "link").select("page_id", "link_no", "href", "onclick")


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Pages that fail to parse or hold no table, with the reason."""
    p = parsed.filter(F.col("elem") == "page")
    return p.filter(F.col("error").isNotNull() | (F.col("tables") == 0)).select(
        "page_id", F.coalesce(F.col("error"), F.lit("no_table")).alias("reason"))


def page_cells(pages: DataFrame) -> DataFrame:
    return cells_of(parse_pages(pages)).select(
        "page_id", "table_no", "row_no", "cell_no", "tag", "css_class", "text", "href")


def resolve_url(base: Column, href: Column) -> Column:
    """href resolved against the page URL (absolute, scheme-relative, root-relative or relative)."""
    origin = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.-]*):", 1)
    base_dir = F.regexp_extract(base, r"^([^?#]*/)", 1)
    return (F.when(href.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .when(href.startswith("?"), F.concat(F.regexp_extract(base, r"^([^?#]*)", 1), href))
            .when(href.startswith("#"), F.concat(F.regexp_extract(base, r"^([^#]*)", 1), href))
            .otherwise(F.concat(base_dir, href)))


def page_links(pages: DataFrame) -> DataFrame:
    links = links_of(parse_pages(pages)).join(pages.select("page_id", "url"), "page_id")
    url = resolve_url(F.col("url"), F.col("href"))
    query = F.regexp_extract(F.col("_u"), r"\?([^#]*)", 1)
    pairs = F.filter(F.split(query, "&"), lambda p: p != "")
    kv = F.transform(pairs, lambda p: F.struct(
        F.coalesce(F.try_url_decode(F.regexp_extract(p, r"^([^=]*)", 1)), F.lit("")).alias("k"),
        F.coalesce(F.try_url_decode(F.regexp_extract(p, r"^[^=]*=(.*)$", 1)), F.lit("")).alias("v")))
    keyed = F.filter(F.transform(kv, lambda x, i: F.struct(x["k"].alias("k"), x["v"].alias("v"), i.alias("i"))),
                     lambda x: x["k"] != "")
    first_only = F.filter(keyed, lambda x: F.array_position(F.transform(keyed, lambda y: y["k"]), x["k"]) == x["i"] + 1)
    args = F.regexp_extract_all(F.coalesce(F.col("onclick"), F.lit("")), F.lit(r"""['"]([^'"]*)['"]"""), 1)
    return links.withColumn("_u", url).select(
        "page_id", "link_no", F.col("_u").alias("url"),
        F.map_from_entries(F.transform(first_only, lambda x: F.struct(x["k"], x["v"]))).alias("params"),
        F.slice(args, 1, 8).alias("args"))


def _pages_of(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(F.col("kind") == kind)


ROWS = ("array<struct<table_no int, row_no int, css_class string, nested boolean, first boolean, cells array<struct<"
        "cell_no int, tag string, css_class string, text string, href string, bold string, after_br string>>>>")


def _rows_of_page(html: str | None) -> list[tuple]:
    """The rows of a page by table and position; ``first`` marks the first row of each table."""
    rows: dict[tuple[int, int], tuple] = {}
    for table, row, cell, tag, css, text, href, bold, after_br, row_css, nested in parse_page(html)[0]:
        rows.setdefault((table, row), (row_css, nested, []))[2].append((cell, tag, css, text, href, bold, after_br))
    found, last_table = [], None
    for (table, row), (row_css, nested, cells) in sorted(rows.items(), key=lambda item: item[0]):
        found.append((table, row, row_css, nested, table != last_table, sorted(cells, key=lambda c: c[0])))
        last_table = table
    return found


def _add_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _few_pages(batches):
        yield pdf.assign(rows=[_rows_of_page(html) for html in pdf["html"]])


def page_rows(pages: DataFrame) -> DataFrame:
    """page_id, url, html and the table rows of every page, which is parsed once."""
    return pages.select("page_id", "url", "html").mapInPandas(_add_rows, f"page_id long, url string, html string, rows {ROWS}")


def _next_cells(row: Column) -> Column:
    """The cells of a row, each with the one right after it (a, b)."""
    cells = row["cells"]
    pairs = F.zip_with(cells, F.slice(cells, F.lit(2), F.size(cells)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.filter(pairs, lambda p: p["b"]["cell_no"] == p["a"]["cell_no"] + 1)


def _first_values(pairs: Column) -> Column:
    """A map from (key, value) pairs in which the first pair of a key counts."""
    keys = F.transform(pairs, lambda p: p["key"])
    return F.map_from_entries(F.filter(pairs, lambda p, i: F.array_position(keys, p["key"]) == i + 1))


def result_list_records(pages: DataFrame) -> DataFrame:
    """Records from list-page rows of exactly seven cells (body rows, nested tables excluded)."""
    rows = page_rows(_pages_of(pages, "result_list")).select("page_id", F.explode("rows").alias("r")).select("page_id", "r.*")
    rec = rows.filter(~F.col("nested") & (F.size("cells") == 7) & ~F.exists("cells", lambda c: c["tag"] == "th"))
    info = F.col("cells")[1]
    bold = F.coalesce(info["bold"], F.lit(""))
    parts = F.transform(F.split(F.coalesce(info["after_br"], F.lit("")), r"\|"), lambda x: F.trim(x))
    part = [F.when(F.size(parts) > i, F.nullif(parts[i], F.lit(""))) for i in range(5)]
    entry = F.regexp_extract(F.coalesce(F.col("cells")[6]["href"], F.lit("")), r"[?&]entry_cd=([^&#]*)", 1)
    return rec.select(
        "page_id", "row_no",
        F.nullif(F.split_part(bold, F.lit(" "), F.lit(1)), F.lit("")).alias("brand"),
        F.nullif(F.trim(F.regexp_extract(bold, r"^\S+\s+(.*)$", 1)), F.lit("")).alias("model"),
        *(part[i].alias(name) for i, name in enumerate(["year", "transmission", "fuel", "mileage", "color"])),
        *(F.col("cells")[i]["text"].alias(name) for i, name in [(2, "displacement"), (3, "price"), (4, "status"), (5, "auction_date")]),
        F.nullif(entry, F.lit("")).alias("entry_id"))


# Detail-page labels and the fields they fill.
DETAIL_FIELDS = {"차량명": "name", "연식": "year_text", "주행거리": "mileage_text", "배기량": "displacement_text",
                 "연료/변속기": "fuel_transmission", "색상": "color", "낙찰가": "price_text", "경매종료일": "end_date_text"}


def listing_detail_records(pages: DataFrame) -> DataFrame:
    """The labelled fields of every detail page that has any; the first value of a label counts."""
    def labelled(row: Column) -> Column:
        found = F.filter(_next_cells(row), lambda p: (p["a"]["tag"] == "th") & (p["a"]["css_class"] == "tit")
                         & (p["b"]["tag"] == "td") & (p["b"]["css_class"] == "txt"))
        return F.transform(found, lambda p: F.struct(p["a"]["text"].alias("key"), F.nullif(p["b"]["text"], F.lit("")).alias("value")))

    rec = page_rows(_pages_of(pages, "detail")).select("page_id", "url", _first_values(F.flatten(F.transform("rows", labelled))).alias("v"))
    return rec.filter(F.size("v") > 0).select(
        "page_id", F.nullif(F.regexp_extract("url", r"[?&]entry_cd=([^&#]*)", 1), F.lit("")).alias("entry_id"),
        *(F.try_element_at("v", F.lit(label)).alias(name) for label, name in DETAIL_FIELDS.items()),
        F.map_filter("v", lambda k, _: k.startswith("성능_") | (k == "사고유무")).alias("attributes"))


def _date_after(text: Column, label: str) -> Column:
    m = F.regexp_extract(text, label + r"\s*[:：]?\s*([0-9]{4})[-./년 ]+([0-9]{1,2})[-./월 ]+([0-9]{1,2})", 0)
    y = F.regexp_extract(text, label + r"\s*[:：]?\s*([0-9]{4})[-./년 ]+([0-9]{1,2})[-./월 ]+([0-9]{1,2})", 1)
    mo = F.regexp_extract(text, label + r"\s*[:：]?\s*([0-9]{4})[-./년 ]+([0-9]{1,2})[-./월 ]+([0-9]{1,2})", 2)
    d = F.regexp_extract(text, label + r"\s*[:：]?\s*([0-9]{4})[-./년 ]+([0-9]{1,2})[-./월 ]+([0-9]{1,2})", 3)
    return F.when(m != "", F.try_to_date(F.format_string("%s-%s-%s", y, F.lpad(mo, 2, "0"), F.lpad(d, 2, "0")),
                                         "yyyy-MM-dd"))


def _count_before_times(text: Column, label: str) -> Column:
    m = F.regexp_extract(text, label + r"\s*[:：]?\s*([0-9]+)\s*회", 1)
    return m.try_cast("int")


def inspection_reports(pages: DataFrame) -> DataFrame:
    """Key and value cells of inspection pages, and the dates and damage counts of their notes."""
    def keyed(row: Column) -> Column:
        found = F.filter(_next_cells(row), lambda p: (p["a"]["cell_no"] % 2 == 0) & (p["a"]["text"] != ""))
        return F.transform(found, lambda p: F.struct(p["a"]["text"].alias("key"), p["b"]["text"].alias("value")))

    note = F.regexp_replace(F.regexp_extract(F.col("html"), r"(?s)class=\"note\"[^>]*>(.*?)</", 1), r"<[^>]*>", " ")
    rec = page_rows(_pages_of(pages, "inspection")).select(
        "page_id", _first_values(F.flatten(F.transform("rows", keyed))).alias("fields"), note.alias("note"))
    return rec.select(
        "page_id", F.when(F.size("fields") > 0, F.col("fields")).alias("fields"),
        _date_after(F.col("note"), "최초등록일").alias("first_registration"),
        _date_after(F.col("note"), "검사유효기간").alias("inspection_expiry"),
        _count_before_times(F.col("note"), "내차피해").alias("own_damage"),
        _count_before_times(F.col("note"), "상대차피해").alias("other_damage"))


CASE_NUMBER = r"([0-9]+타경[0-9]+)"


def court_cases(pages: DataFrame) -> DataFrame:
    """The labelled fields of every case page that has any; the last value of a label counts."""
    def labelled(row: Column) -> Column:
        cells = row["cells"]
        said = F.transform(cells, lambda c, i: F.struct(
            c["tag"].alias("tag"), tidy_label(c["text"]).alias("key"),
            F.when(F.trim(c["text"]).rlike("[:：]$"),
                   F.array_join(F.transform(F.slice(cells, i + 2, F.size(cells)), lambda x: x["text"]), " "))
            .otherwise(F.get(cells, i + 1)["text"]).alias("value")))
        return F.filter(said, lambda c: c["tag"] == "th")

    def value(label: str) -> Column:
        return F.try_element_at(F.filter("labels", lambda c: c["key"] == label), F.lit(-1))["value"]

    rec = page_rows(_pages_of(pages, "case")).select("page_id", F.flatten(F.transform("rows", labelled)).alias("labels"))
    year = F.regexp_extract(value("연식"), r"([0-9]{4})", 1)
    case_no = F.regexp_extract(F.coalesce(value("사건번호"), F.lit("")), CASE_NUMBER, 1)
    return rec.filter(F.size("labels") > 0).select(
        "page_id", F.nullif(case_no, F.lit("")).alias("case_number"), value("차명").alias("vehicle_name"),
        year.try_cast("int").alias("year"), digits_of(value("주행거리")).try_cast("int").alias("mileage_km"),
        digits_of(value("최저매각가격")).alias("min_price"))


def bid_rounds(pages: DataFrame) -> DataFrame:
    """One row per round in tables whose header names a round."""
    heads = F.filter("rows", lambda r: r["first"] & F.forall(r["cells"], lambda c: c["tag"] == "th")
                     & F.exists(r["cells"], lambda c: c["text"] == "회차"))
    rows = (page_rows(pages).select("page_id", F.explode(heads).alias("head"), "rows")
            .select("page_id", "head", F.explode(F.filter("rows", lambda r: ~r["first"])).alias("r"))
            .filter(F.col("r.table_no") == F.col("head.table_no")))

    def under(header: str) -> Column:
        places = F.transform(F.filter("head.cells", lambda h: h["text"] == header), lambda h: h["cell_no"])
        return F.get(F.filter("r.cells", lambda c: F.array_contains(places, c["cell_no"])), F.lit(0))["text"]

    day = F.regexp_extract(under("기일"), r"([0-9]{4})[-./]([0-9]{1,2})[-./]([0-9]{1,2})", 0)
    out = rows.select(
        "page_id", digits_of(under("회차")).try_cast("int").alias("round_no"),
        F.try_to_date(F.nullif(F.regexp_replace(day, r"[./]", "-"), F.lit("")), "yyyy-M-d").alias("round_date"),
        digits_of(under("최저가")).alias("min_price"), under("결과").alias("result"))
    return (out.withColumn("winning_bid", F.when(F.trim("result") == "낙찰", F.col("min_price")))
            .filter(F.col("round_no").isNotNull()))


def enrich_listings(pages: DataFrame) -> DataFrame:
    lst = result_list_records(pages).filter(F.col("entry_id").isNotNull())
    det = listing_detail_records(pages).filter(F.col("entry_id").isNotNull())
    # One list record per entry id: the first on the earliest page.
    lst = lst.groupBy("entry_id").agg(F.min_by(F.struct("year", "mileage", "price", "brand", "model"),
                                               F.struct("page_id", "row_no")).alias("l"))
    det = det.groupBy("entry_id").agg(F.min_by(F.struct("name", "year_text", "mileage_text", "price_text",
                                                        "attributes"), "page_id").alias("d"))
    j = lst.join(det, "entry_id")
    list_name = F.nullif(F.concat_ws(" ", F.col("l.brand"), F.col("l.model")), F.lit(""))
    return j.select("entry_id", F.coalesce(F.col("d.name"), list_name).alias("name"),
                    F.coalesce(F.col("d.year_text"), F.col("l.year")).alias("year_text"),
                    F.coalesce(F.col("d.mileage_text"), F.col("l.mileage")).alias("mileage_text"),
                    F.coalesce(F.col("d.price_text"), F.col("l.price")).alias("price_text"),
                    F.col("d.attributes").alias("attributes"))


def pending_pages(pages: DataFrame) -> DataFrame:
    """Detail URLs discovered on list pages that no stored detail page covers, with counts.

    A URL is identified by source and entry id; an empty discovery list is not 'done'.
    """
    links = page_links(_pages_of(pages, "result_list")).join(pages.select("page_id", "source"), "page_id")
    found = links.select("source", F.col("params")["entry_cd"].alias("entry_id"), "url").filter(
        F.col("entry_id").isNotNull() & (F.col("entry_id") != "")).dropDuplicates(["source", "entry_id"])
    fetched = _pages_of(pages, "detail").select(
        "source", F.regexp_extract("url", r"[?&]entry_cd=([^&#]*)", 1).alias("entry_id")).distinct()
    status = found.join(fetched.withColumn("_done", F.lit(True)), ["source", "entry_id"], "left").withColumn(
        "done", F.coalesce("_done", F.lit(False)))
    counts = status.groupBy("source").agg(F.count(F.lit(1)).alias("total"), F.count_if("done").alias("done_count"))
    return status.filter(~F.col("done")).join(counts, "source").select(
        "source", "entry_id", "url", "total", "done_count",
        (F.col("total") - F.col("done_count")).alias("pending"))


# ---------------------------------------------------------------------------
# Public-sale list and detail tables, sale notices and lot sheets.

def _td_rows(pages: DataFrame) -> DataFrame:
    """All table rows with their td cells by position, td count and page URL; header cells are dropped."""
    rows = page_rows(pages).select("page_id", "url", F.explode("rows").alias("r")).select(
        "page_id", "url", "r.table_no", "r.row_no", "r.first", F.filter("r.cells", lambda c: c["tag"] == "td").alias("_td"))
    return rows.withColumn("_n", F.size("_td")).filter("_n > 0")


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda t: t != "")


def _token_slice(tokens: Column, start_from_end: int, stop_from_end: int) -> Column:
    """tokens[-a:-b] with Python slice semantics, joined by spaces."""
    n = F.size(tokens)
    lo, hi = F.greatest(n - start_from_end, F.lit(0)), F.greatest(n - stop_from_end, F.lit(0))
    return F.array_join(F.slice(tokens, lo + 1, F.greatest(hi - lo, F.lit(0))), " ")


def is_history_page(url: Column) -> Column:
    """Result (history) list pages by URL; every other list page uses the open-sale layout."""
    return F.lower(F.coalesce(url, F.lit(""))).rlike(r"result")


def public_sale_rows(pages: DataFrame, history: Column | None = None) -> DataFrame:
    """Rows of six or more td cells of public-sale list tables, in one of two layouts.

    Open sales: item text, bid period, prices and status cells; the reference number is the
    second token of the item cell, open and close times are tokens -5..-4 and -2..-1 of the
    period cell, minimum and estimated prices the first two tokens of the price cell.
    Results: item text, minimum bid, winning bid, bid rate, result and open time cells; the
    reference number is the first token of the item cell. Price-like fields keep the first
    run of digits and commas. ``history`` picks the layout per page (default: by URL).
    """
    history = is_history_page(F.col("url")) if history is None else history
    rows = _td_rows(pages).filter(F.col("_n") >= 6).withColumn("_hist", history)
    td = lambda i: F.col("_td")[i]["text"]
    tok = lambda i: _tokens(td(i))
    num = first_grouped_number
    return rows.select(
        "page_id", "table_no", "row_no",
        F.when(F.col("_hist"), F.lit("history")).otherwise(F.lit("new")).alias("layout"),
        F.when(F.col("_hist"), F.try_element_at(tok(0), F.lit(1))).otherwise(
            F.try_element_at(tok(0), F.lit(2))).alias("reference_num"),
        td(0).alias("item_info_raw"),
        F.when(~F.col("_hist"), td(1)).alias("datetime"),
        F.when(~F.col("_hist"), _token_slice(tok(1), 5, 3)).otherwise(td(5)).alias("open_datetime"),
        F.when(~F.col("_hist"), _token_slice(tok(1), 2, 0)).alias("close_datetime"),
        F.when(~F.col("_hist"), num(td(2))).alias("price"),
        F.when(~F.col("_hist"), num(F.try_element_at(tok(2), F.lit(1)))).otherwise(num(td(1))).alias(
            "minimum_bid_price"),
        F.when(~F.col("_hist"), num(F.try_element_at(tok(2), F.lit(2)))).alias("estimated_price"),
        F.when(~F.col("_hist"), td(3)).alias("status"),
        F.when(F.col("_hist"), num(td(2))).alias("bid_price"),
        F.when(F.col("_hist"), num(td(3))).alias("bid_price_rate"),
        F.when(F.col("_hist"), td(4)).alias("bid_result"))


def public_sale_attributes(pages: DataFrame) -> DataFrame:
    """Header/value pairs of each page's tables as one map.

    In a row the n-th header cell pairs with the n-th value cell; a row of class 'last'
    gives only its first pair. Pairs with an empty header or value are skipped. Within a
    table the first value of a header wins; a later table overrides an earlier one.
    """
    def paired(row: Column) -> Column:
        heads = F.filter(row["cells"], lambda c: c["tag"] == "th")
        values = F.filter(row["cells"], lambda c: c["tag"] == "td")
        last = F.array_contains(F.split(F.coalesce(row["css_class"], F.lit("")), r"\s+"), "last")
        pairs = F.zip_with(heads, values, lambda h, v: F.struct(
            row["table_no"].alias("table_no"), h["text"].alias("key"), v["text"].alias("value")))
        return F.filter(F.when(last, F.slice(pairs, 1, 1)).otherwise(pairs), lambda p: (p["key"] != "") & (p["value"] != ""))

    def counts(p: Column, i: Column) -> Column:
        return ~F.exists(F.transform("pairs", lambda q, j: F.struct(q["table_no"].alias("t"), q["key"].alias("key"), j.alias("j"))),
                         lambda q: (q["key"] == p["key"]) & ((q["t"] > p["table_no"]) | ((q["t"] == p["table_no"]) & (q["j"] < i))))

    rec = page_rows(pages).select("page_id", F.flatten(F.transform("rows", paired)).alias("pairs")).filter(F.size("pairs") > 0)
    return rec.select("page_id", F.map_from_entries(F.array_sort(F.transform(
        F.filter("pairs", counts), lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value"))))).alias("attributes"))


def notice_lots(pages: DataFrame, day: str | None = None) -> DataFrame:
    """A day's sale notices with their lot counts, joined to the lot rows of the stored
    notice pages: winning price and bidder count per linked lot.

    Notice rows (after a table's first row): a link in the first cell, the notice date in
    the second (``day`` as yyyy-MM-dd, or any date), a leading lot count in the third. Lot
    rows (after a table's first row) have seven or more td cells and a link in the second.
    Notices and lots join on the resolved notice URL, so no page's rows meet every other's.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    body = _td_rows(pages).filter(~F.col("first")).checkpoint()
    td = lambda i: F.col("_td")[i]
    date_text = td(1)["text"]
    on_day = (F.coalesce(date_text, F.lit("")).contains(day) if day
              else F.coalesce(date_text, F.lit("")).rlike(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    lead = F.regexp_extract(F.coalesce(td(2)["text"], F.lit("")), r"^([0-9]+)", 1)
    notices = body.filter((F.col("_n") >= 3) & td(0)["href"].isNotNull() & on_day & (lead != "")).select(
        F.col("page_id").alias("notice_list_page_id"), resolve_url(F.col("url"), td(0)["href"]).alias("notice_url"),
        date_text.alias("notice_date_text"), lead.try_cast("int").alias("lot_count"))
    lots = body.filter((F.col("_n") >= 7) & td(1)["href"].isNotNull()).select(
        F.col("page_id").alias("notice_page_id"), F.col("url").alias("notice_url"), "row_no",
        resolve_url(F.col("url"), F.trim(td(1)["href"])).alias("lot_url"),
        td(4)["text"].alias("winning_price_text"), td(5)["text"].alias("bidders_text"))
    return notices.join(lots, "notice_url").select(
        "notice_list_page_id", "notice_url", "notice_date_text", "lot_count", "notice_page_id",
        F.col("row_no").alias("lot_row_no"), "lot_url", "winning_price_text",
        first_grouped_number(F.col("winning_price_text")).alias("winning_price"),
        first_grouped_number(F.col("bidders_text")).try_cast("int").alias("bidders"))


# How the titles of lot sheets begin, without spaces, and the columns their values go to.
LOT_SHEET_TITLES = {"차량순번": "lot_seq", "차량번호": "plate_no", "차량명": "vehicle_name", "모델번호": "model_gear", "모델연도": "model_gear",
                    "주행거리": "mileage", "공고": "notice", "예정가": "planned_price", "색상": "color_displacement", "보관소": "storage",
                    "유의사항": "cautions", "차량설명": "description", "말소등록비": "deregistration_fee"}
LOT_SHEET_COLUMNS = list(dict.fromkeys(LOT_SHEET_TITLES.values()))
# Cell classes of titles and of values, on lot sheets and on stored detail pages.
TITLE_CLASSES, VALUE_CLASSES = ["tit_blue", "tit"], ["tb_cont", "txt"]
BID_PERIOD, ANNOUNCEMENT = "입찰신청 기간", "발표일시"


def _has_class(css: Column, names: list[str]) -> Column:
    classes = F.split(F.coalesce(css, F.lit("")), r"\s+")
    return F.arrays_overlap(classes, F.array(*[F.lit(n) for n in names]))


def lot_sheets(pages: DataFrame) -> DataFrame:
    """The titled values of every lot sheet, the first and last day of its bid period and its announcement.

    A title takes the value that comes next in its row, unless another title stands between. Of two titles before a value the
    first takes it, and of two values of a column the last counts. An announcement without a date keeps its text.
    """
    def titled(row: Column) -> Column:
        marked = F.filter(F.transform(row["cells"], lambda c: F.struct(
            _has_class(c["css_class"], VALUE_CLASSES).alias("is_value"), _has_class(c["css_class"], TITLE_CLASSES).alias("is_title"),
            F.regexp_replace(c["text"], r"\s+", "").alias("title"), c["text"].alias("value"))), lambda c: c["is_value"] | c["is_title"])
        # A title counts if it begins the row or follows a value; its value is the next one.
        begins = F.filter(F.transform(marked, lambda c, i: F.struct(
            (~c["is_value"] & ((i == 0) | F.get(marked, i - 1)["is_value"])).alias("ok"), c["title"].alias("title"),
            F.get(F.filter(F.slice(marked, i + 2, F.size(marked)), lambda v: v["is_value"]), F.lit(0))["value"].alias("value"))),
            lambda c: c["ok"] & c["value"].isNotNull())
        return begins

    def value(column: str) -> Column:
        titles = [title for title, name in LOT_SHEET_TITLES.items() if name == column]
        known = F.filter("titled", lambda c: reduce(or_, [c["title"].startswith(t) for t in titles]))
        return F.try_element_at(known, F.lit(-1))["value"]

    texts = F.flatten(F.transform("rows", lambda r: F.transform(r["cells"], lambda c: c["text"])))
    dated = F.get(F.filter(texts, lambda t: t.contains(BID_PERIOD) | t.contains(ANNOUNCEMENT)), F.lit(0))
    rec = page_rows(pages).select("page_id", F.flatten(F.transform("rows", titled)).alias("titled"), dated.alias("dated"))
    announced = F.regexp_extract("dated", rf"{ANNOUNCEMENT}\s*[:：]?\s*(.*)", 1)
    return rec.filter((F.size("titled") > 0) | F.col("dated").isNotNull()).select(
        "page_id", *(value(c).alias(c) for c in LOT_SHEET_COLUMNS),
        _date_after(F.col("dated"), BID_PERIOD).alias("bid_start_date"),
        _date_after(F.regexp_extract("dated", rf"{BID_PERIOD}[^~]*(~.*)", 1), "~").alias("bid_end_date"),
        F.coalesce(_date_after(F.col("dated"), ANNOUNCEMENT).cast("string"), F.nullif(announced, F.lit(""))).alias("announced"))
