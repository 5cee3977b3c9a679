"""Extraction jobs over listing_pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hammerprice.operators import extract
from hammerprice.session import run_folder
from hammerprice.sources.tables import Tables


def _pages(spark, root):
    return Tables(spark, root).listing_pages


def page_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells of all stored pages; pages that do not parse or hold no table are written to a new folder, each with its reason."""
    folder = run_folder(spark, "pages")
    parsed = extract.parse_pages(_pages(spark, root)).checkpoint()
    extract.page_rejects(parsed).write.parquet(f"{folder}/rejects")
    return extract.cells_of(parsed).select("page_id", "table_no", "row_no", "cell_no", "tag", "css_class", "text", "href")


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    return extract.page_rejects(extract.parse_pages(_pages(spark, root)))


def page_links(spark: SparkSession, root: str) -> DataFrame:
    return extract.page_links(_pages(spark, root))


def result_list_records(spark: SparkSession, root: str) -> DataFrame:
    return extract.result_list_records(_pages(spark, root))


def listing_detail_records(spark: SparkSession, root: str) -> DataFrame:
    return extract.listing_detail_records(_pages(spark, root))


def inspection_reports(spark: SparkSession, root: str) -> DataFrame:
    return extract.inspection_reports(_pages(spark, root))


def court_cases(spark: SparkSession, root: str) -> DataFrame:
    return extract.court_cases(_pages(spark, root))


def bid_rounds(spark: SparkSession, root: str) -> DataFrame:
    return extract.bid_rounds(_pages(spark, root))


def enrich_listings(spark: SparkSession, root: str) -> DataFrame:
    return extract.enrich_listings(_pages(spark, root))


def pending_pages(spark: SparkSession, root: str) -> DataFrame:
    return extract.pending_pages(_pages(spark, root))


def public_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    return extract.public_sale_rows(_pages(spark, root))


def public_sale_attributes(spark: SparkSession, root: str) -> DataFrame:
    return extract.public_sale_attributes(_pages(spark, root))


def notice_lots(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    return extract.notice_lots(_pages(spark, root), day)


def lot_sheets(spark: SparkSession, root: str) -> DataFrame:
    return extract.lot_sheets(_pages(spark, root))
