"""Numbers too large for their column stand in one row, made up for the tests; only that row may suffer."""

import datetime as dt
import json

from hammerprice.operators import cleaning, extract

HUGE = "99999999999"


def test_dates_with_huge_parts(spark):
    rows = [("a", 1, f"2025-{HUGE}-01"), ("a", 2, "2025-08-03"), ("a", 3, f"{HUGE}-08-03"), ("a", 4, f"8월 {HUGE}일")]
    raw = spark.createDataFrame(rows, "file_name string, row_no int, date_text string").selectExpr(
        "*", "timestamp'2025-08-05' AS fetched_at")
    found = {r.row_no: r.auction_date for r in cleaning.clean_dates(raw).collect()}
    assert found == {1: None, 2: dt.date(2025, 8, 3), 3: None, 4: None}


def pages(spark, kind, bodies):
    rows = [(i, "x", kind, f"http://site/{i}", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, source string, kind string, url string, html string")


def test_pages_with_huge_numbers(spark):
    case = "<table><tr><th>사건번호</th><td>2025타경7</td></tr><tr><th>주행거리</th><td>{}</td></tr></table>"
    found = extract.court_cases(pages(spark, "case", [case.format("12,000km"), case.format(HUGE)])).collect()
    assert {r.page_id: r.mileage_km for r in found} == {0: 12000, 1: None}
    rounds = "<table><tr><th>회차</th><th>최저가</th></tr><tr><td>{}회</td><td>5,000</td></tr></table>"
    found = extract.bid_rounds(pages(spark, "case", [rounds.format(2), rounds.format(HUGE)])).collect()
    assert [(r.page_id, r.round_no, r.min_price) for r in found] == [(0, 2, 5000)]
    note = "<table><tr><td>a</td><td>b</td></tr></table><p class=\"note\">내차피해 {}회</p>"
    found = extract.inspection_reports(pages(spark, "inspection", [note.format(3), note.format(HUGE)])).collect()
    assert {r.page_id: r.own_damage for r in found} == {0: 3, 1: None}


def request(spark, *bodies):
    return spark.createDataFrame([(f"r{i}", json.dumps(b)) for i, b in enumerate(bodies)], "request_id string, payload string")
