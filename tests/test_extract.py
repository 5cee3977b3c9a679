import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from hammerprice.functions.html import parse_page
from hammerprice.operators import extract
from hammerprice.plans import extract as jobs
from tests.helpers import data_root

PAGE_SCHEMA = "page_id long, source string, kind string, url string, fetched_at timestamp, html string"
T = dt.datetime(2025, 8, 4)


def _pages(spark, rows):
    return spark.createDataFrame([(i, "s", kind, url, T, html) for i, (kind, url, html) in enumerate(rows)],
                                 PAGE_SCHEMA)


def test_parser_nesting_blank_rows_and_truncation():
    html = ("<table><tr><td>a &amp; b</td><td><a href='/x?y=1'>l</a></td></tr><tr><td> </td></tr>"
            "<tr><td>out<table><tr><td>in</td></tr></table>side</td></tr><tr><td>cut")
    cells, links, tables, err = parse_page(html)
    assert err is None and tables == 2
    got = [(t, r, c, text) for t, r, c, _, _, text, *_ in cells]
    assert got == [(0, 0, 0, "a & b"), (0, 0, 1, "l"), (0, 1, 0, "outside"), (0, 2, 0, "cut"), (1, 0, 0, "in")]
    assert cells[1][6] == "/x?y=1" and links == [(0, "/x?y=1", None)]


def _list_row(no, brand, model, info, cc, price, entry):
    return (f"<tr><td>{no}</td><td><b>{brand} {model}</b><br>{info}</td><td>{cc}</td><td>{price}</td><td>낙찰</td>"
            f"<td>2024-05-06</td><td><a href=\"/car/view?entry_cd={entry}&amp;page=1\" "
            f"onclick=\"fnView('{entry}','2024-05-06')\">보기</a></td></tr>")


def test_list_records_round_trip(spark):
    # Made-up lots rendered into a list page; extraction must give them back.
    lots = [(1, "한울", "소린", "2022 | 오토 | 가솔린 | 45,000km | 흰색", "1,598cc", "1,360", "E1"),
            (2, "대륙", "라온 N", "2019 | 수동", "1,368cc", "625", "E2")]
    html = ("<table class='list'><thead><tr><th>번호</th><th>차량정보</th><th>배기량</th><th>낙찰가</th><th>상태</th>"
            "<th>경매일</th><th>상세</th></tr></thead><tbody>" + _list_row(*lots[0]) +
            "<tr><td colspan='7'> </td></tr><tr><td>광고</td><td><table><tr><td>x</td></tr></table></td></tr>" +
            _list_row(*lots[1]) + "</tbody></table>")
    pages = _pages(spark, [("result_list", "https://a.example/result/list?page=1", html)])
    recs = sorted(extract.result_list_records(pages).collect(), key=lambda r: r.row_no)
    assert [(r.brand, r.model, r.year, r.transmission, r.fuel, r.mileage, r.color, r.displacement, r.price,
             r.entry_id) for r in recs] == [
        ("한울", "소린", "2022", "오토", "가솔린", "45,000km", "흰색", "1,598cc", "1,360", "E1"),
        ("대륙", "라온 N", "2019", "수동", None, None, None, "1,368cc", "625", "E2")]
    links = {r.link_no: r for r in extract.page_links(pages).collect()}
    assert links[0].url == "https://a.example/car/view?entry_cd=E1&page=1"
    assert links[0].params == {"entry_cd": "E1", "page": "1"} and links[0].args == ["E1", "2024-05-06"]


def test_detail_inspection_case_rounds(spark):
    detail = ("<table class='detail'><tr><th class='tit'>차량명</th><td class='txt'>한울 소린</td></tr>"
              "<tr><th class='tit'>성능_후드</th><td class='txt'>없음</td></tr>"
              "<tr><th class='tit'>색상</th><td class='txt'></td></tr>"
              "<tr><th class='tit'>차량명</th><td class='txt'>later</td></tr></table>")
    insp = ("<table><tr><td>연식</td><td>2020</td><td>주행거리</td><td>95,400</td></tr></table>"
            "<div class=\"note\">특이사항: 최초등록일 2020-02-01, 검사유효기간 2024-12-31, 내차피해 1회, 상대차피해 0회</div>")
    case = ("<table><tr><th>사건 번호:</th><td>2026타경34212</td><td>(병합)</td></tr><tr><th>차명</th><td>a</td></tr>"
            "<tr><th>차명</th><td>한울 벨루</td></tr><tr><th>주행거리</th><td>3,600 km</td></tr></table>"
            "<table><tr><th>회차</th><th>기일</th><th>최저가</th><th>결과</th></tr>"
            "<tr><td>1회</td><td>2025-03-05</td><td>33,614,000원</td><td>유찰</td></tr>"
            "<tr><td>2회</td><td>2025-04-05</td><td>28,812,000원</td><td>낙찰</td></tr></table>")
    pages = _pages(spark, [("detail", "https://a.example/car/view?entry_cd=E1", detail),
                           ("inspection", "https://a.example/check?car=1", insp),
                           ("case", "https://c.example/case/1", case),
                           ("detail", "https://a.example/car/view?entry_cd=E2", "<p>점검 중입니다</p>")])
    d = extract.listing_detail_records(pages).collect()
    assert len(d) == 1 and d[0].name == "한울 소린" and d[0].color is None and d[0].attributes == {"성능_후드": "없음"}
    i = extract.inspection_reports(pages).collect()[0]
    assert i.fields == {"연식": "2020", "주행거리": "95,400"} and i.first_registration == dt.date(2020, 2, 1)
    assert (i.inspection_expiry, i.own_damage, i.other_damage) == (dt.date(2024, 12, 31), 1, 0)
    c = extract.court_cases(pages).collect()[0]
    assert (c.case_number, c.vehicle_name, c.mileage_km) == ("2026타경34212", "한울 벨루", 3600)
    rounds = sorted((r.round_no, r.min_price, r.winning_bid) for r in extract.bid_rounds(pages).collect())
    assert rounds == [(1, 33614000, None), (2, 28812000, 28812000)]
    rej = {r.page_id: r.reason for r in extract.page_rejects(extract.parse_pages(pages)).collect()}
    assert rej == {3: "no_table"}


def test_jobs_on_stored_pages(spark):
    root = data_root()
    pages = spark.read.parquet(f"{root}/listing_pages.parquet")
    recs = jobs.result_list_records(spark, root)
    assert recs.count() > 0 and recs.filter(F.col("entry_id").isNull()).count() < 0.01 * recs.count()
    assert jobs.listing_detail_records(spark, root).count() <= pages.filter("kind = 'detail'").count()
    assert jobs.enrich_listings(spark, root).count() >= 0
    assert jobs.court_cases(spark, root).filter(F.col("case_number").isNotNull()).count() > 0
    assert jobs.pending_pages(spark, root).count() >= 0


def test_enrich_detail_wins(spark):
    lst = ("<table><tr><th>번호</th><th>차량</th><th>cc</th><th>가</th><th>상태</th><th>일</th><th>상세</th></tr>" +
           _list_row(1, "한울", "소린", "2022 | 오토 | 가솔린 | 45,000km | 흰색", "1,598cc", "1,360", "E1") +
           _list_row(2, "대륙", "라온", "2019 | 수동", "1,368cc", "625", "E2") + "</table>")
    det = ("<table><tr><th class='tit'>연식</th><td class='txt'>2022년형</td></tr>"
           "<tr><th class='tit'>주행거리</th><td class='txt'></td></tr></table>")
    pages = _pages(spark, [("result_list", "https://a.example/list", lst),
                           ("detail", "https://a.example/car/view?entry_cd=E1", det)])
    rows = extract.enrich_listings(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.entry_id, r.name, r.year_text, r.mileage_text, r.price_text) == ("E1", "한울 소린", "2022년형", "45,000km", "1,360")


def test_rows_of_nested_tables_are_no_records(spark):
    cells = "".join(f"<td>{i}</td>" for i in range(7))
    html = f"<table><tr>{cells}</tr><tr><td><table><tr>{cells}</tr></table></td></tr></table>"
    pages = spark.createDataFrame([(1, "result_list", "http://a/b", html)], "page_id long, kind string, url string, html string")
    assert extract.result_list_records(pages).count() == 1


def _big_pages():
    """Made-up pages of 400,000 characters each, as one batch, and one without markup."""
    html = "<table>" + "<tr><td>made up</td></tr>" * 16_000 + "</table>"
    return pd.DataFrame({"page_id": range(6), "url": "u", "html": [html] * 5 + [None]})


def test_cells_of_big_pages_are_handed_on_a_few_pages_at_a_time():
    found = list(extract._parse_batches(iter([_big_pages()])))
    assert max(f["page_id"].nunique() for f in found) <= 3
    assert [len(f) for f in found] and sum(len(f) for f in found) == 5 * 16_001 + 1


def test_rows_of_big_pages_are_handed_on_a_few_pages_at_a_time():
    found = list(extract._add_rows(iter([_big_pages()])))
    assert max(len(f) for f in found) <= 3
    assert [len(rows) for f in found for rows in f["rows"]] == [16_000] * 5 + [0]
