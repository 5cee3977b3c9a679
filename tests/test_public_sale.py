"""Public-sale tables, sale notices and lot sheets, on hand-built pages (all values made up)."""

import datetime as dt

from hammerprice.operators import extract
from hammerprice.plans import extract as jobs
from tests.helpers import data_root

PAGE_SCHEMA = "page_id long, source string, kind string, url string, fetched_at timestamp, html string"
T = dt.datetime(2025, 8, 4)


def _pages(spark, rows):
    return spark.createDataFrame([(i, "s", kind, url, T, html) for i, (kind, url, html) in enumerate(rows)],
                                 PAGE_SCHEMA)


def _tr(*cells, cls=None):
    attr = f" class='{cls}'" if cls else ""
    return f"<tr{attr}>" + "".join(cells) + "</tr>"


def test_public_sale_rows_two_layouts(spark):
    new = ("<table class='op_tbl_type6'><thead><tr><th>물건</th><th>기간</th><th>가격</th><th>상태</th><th>a</th>"
           "<th>b</th></tr></thead><tbody>"
           + _tr("<td>물건관리번호 2024-0101-000001 소형 승용</td>",
                 "<td>입찰기간 2024-10-01 10:00 ~ 2024-10-03 17:00</td>",
                 "<td>1,200,000 1,500,000</td>", "<td>입찰준비중</td>", "<td>x</td>", "<td>y</td>")
           + _tr("<td>short</td>", "<td>x</td>", "<td>-</td>", "<td>s</td>")  # four cells: not a lot row
           + _tr("<td>A</td>", "<td>one two</td>", "<td>9</td>", "<td>s</td>", "<td>x</td>", "<td>y</td>")
           + "</tbody></table>")
    hist = ("<table><tbody>"
            + _tr("<td>2023-0505-000777 화물</td>", "<td>3,000,000원</td>", "<td>3,450,000원</td>",
                  "<td>115%</td>", "<td>낙찰</td>", "<td>2023-05-10 11:00</td>")
            + "</tbody></table>")
    pages = _pages(spark, [("result_list", "https://s.example/op/newList.do", new),
                           ("result_list", "https://s.example/op/moveableResultList.do", hist)])
    got = {(r.page_id, r.row_no): r for r in extract.public_sale_rows(pages).collect()}
    assert len(got) == 3
    a = got[(0, 1)]
    assert (a.layout, a.reference_num, a.open_datetime, a.close_datetime, a.price, a.minimum_bid_price,
            a.estimated_price, a.status) == ("new", "2024-0101-000001", "2024-10-01 10:00", "2024-10-03 17:00",
                                             1200000, 1200000, 1500000, "입찰준비중")
    b = got[(0, 3)]
    # Fewer tokens than positions: empty slices, missing tokens are null.
    assert (b.reference_num, b.open_datetime, b.close_datetime, b.estimated_price) == (None, "", "one two", None)
    h = got[(1, 0)]
    assert (h.layout, h.reference_num, h.minimum_bid_price, h.bid_price, h.bid_price_rate, h.bid_result,
            h.open_datetime) == ("history", "2023-0505-000777", 3000000, 3450000, 115, "낙찰", "2023-05-10 11:00")


def test_public_sale_attributes_first_in_table_later_table_wins(spark):
    t1 = ("<table><tbody>"
          + _tr("<th>차명</th>", "<td>소린</td>", "<th>연식</th>", "<td>2020</td>")
          + _tr("<th>차명</th>", "<td>다른값</td>")            # first value in a table wins
          + _tr("<th>빈값</th>", "<td></td>", "<th>색상</th>", "<td>흰색</td>")
          + _tr("<th>비고</th>", "<td>a</td>", "<th>추가</th>", "<td>b</td>", cls="row last")
          + "</tbody></table>")
    t2 = "<table><tbody>" + _tr("<th>연식</th>", "<td>2021</td>") + "</tbody></table>"
    pages = _pages(spark, [("detail", "https://s.example/d", t1 + t2)])
    [row] = extract.public_sale_attributes(pages).collect()
    assert row.attributes == {"차명": "소린", "연식": "2021", "색상": "흰색", "비고": "a"}


def test_notice_lots_join_on_notice_url(spark):
    notice_list = ("<table class='tb1_1'><tbody>" + _tr("<td>공고</td>", "<td>일자</td>", "<td>대수</td>")
                   + _tr("<td><a href='/notice/view?no=1'>제1차</a></td>", "<td>2024-03-02</td>", "<td>2대</td>")
                   + _tr("<td><a href='/notice/view?no=2'>제2차</a></td>", "<td>2024-03-09</td>", "<td>5대</td>")
                   + "</tbody></table>")
    lot_row = lambda n, price, bidders: _tr(f"<td>{n}</td>", f"<td><a href='lot?p_CarNo={n}'>차{n}</a></td>",
                                            "<td>x</td>", "<td>y</td>", f"<td>{price}</td>", f"<td>{bidders}</td>",
                                            "<td>z</td>")
    lots = ("<table><tbody>" + lot_row(0, "header", "-") + lot_row(1, "1,230,000", "4명") + lot_row(2, "990,000", "1명")
            + _tr("<td>1</td>", "<td>no link</td>", "<td>x</td>", "<td>y</td>", "<td>1</td>", "<td>1</td>",
                  "<td>z</td>")
            + "</tbody></table>")
    pages = _pages(spark, [("result_list", "https://a.example/notice/list", notice_list),
                           ("result_list", "https://a.example/notice/view?no=1", lots),
                           ("result_list", "https://a.example/notice/view?no=2", lots)])
    got = sorted((r.notice_url, r.lot_count, r.lot_url, r.winning_price, r.bidders)
                 for r in extract.notice_lots(pages, "2024-03-02").collect())
    assert got == [("https://a.example/notice/view?no=1", 2, "https://a.example/notice/lot?p_CarNo=1", 1230000, 4),
                   ("https://a.example/notice/view?no=1", 2, "https://a.example/notice/lot?p_CarNo=2", 990000, 1)]
    assert extract.notice_lots(pages).count() == 4


def test_lot_sheet_fields_and_dates(spark):
    sheet = ("<table class='car_info'>"
             + _tr("<td class='car_title'>입찰신청 기간 : 2024년 03월 04일 ~ 2024년 03월 06일 17시 00분 "
                   "발표일시 : 2024년 03월 07일 14시 00분</td>")
             + _tr("<td class='tit_blue'>차량명</td>", "<td class='tb_cont'>소린</td>",
                   "<td class='tit_blue'>모델연도/기어</td>", "<td class='tit_blue'>무시</td>",
                   "<td class='tb_cont'>2020/오토</td>")
             + _tr("<td class='tit_blue'>예 정 가</td>", "<td class='tb_cont'>1,000만원</td>",
                   "<td class='tit_blue'>차량설명(참고)</td>", "<td class='tb_cont'>양호</td>")
             + _tr("<td class='tit_blue'>차량명</td>", "<td class='tb_cont'>소린 플러스</td>",  # later pair wins
                   "<td class='tit_blue'>없는키</td>", "<td class='tb_cont'>x</td>",
                   "<td class='tit_blue'>보관소</td>")                                    # no value after it
             + "</table>")
    closed = ("<table>" + _tr("<td class='car_title'>입찰신청 기간 : 2024년 03월 04일 ~ 2024년 03월 06일 17시 00분 "
                              "발표일시 : 마감 후 공지</td>") + "</table>")
    pages = _pages(spark, [("detail", "https://a.example/lot", sheet), ("detail", "https://a.example/lot2", closed)])
    got = {r.page_id: r for r in extract.lot_sheets(pages).collect()}
    a = got[0]
    # The first of two titles before one value takes it.
    assert (a.vehicle_name, a.model_gear, a.planned_price, a.description, a.storage) == (
        "소린 플러스", "2020/오토", "1,000만원", "양호", None)
    assert (a.bid_start_date, a.bid_end_date, a.announced) == (dt.date(2024, 3, 4), dt.date(2024, 3, 6), "2024-03-07")
    assert got[1].announced == "마감 후 공지" and got[1].vehicle_name is None


def test_jobs_run_on_stored_pages(spark):
    root = data_root()
    pages = spark.read.parquet(f"{root}/listing_pages.parquet")
    assert jobs.public_sale_rows(spark, root).count() > 0
    assert jobs.public_sale_attributes(spark, root).count() <= pages.count()
    assert jobs.lot_sheets(spark, root).filter("vehicle_name IS NOT NULL").count() > 0
    assert jobs.notice_lots(spark, root).columns[:3] == ["notice_list_page_id", "notice_url", "notice_date_text"]
