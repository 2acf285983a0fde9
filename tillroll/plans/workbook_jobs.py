"""Jobs over the spreadsheet exports (``workbook_files``) and over every source together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import cleaning, feed, metrics
from tillroll.sources import layers, workbooks


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return layers.read_table(spark, folder, "workbook_files")


def workbook_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored cell of every sheet of every workbook."""
    return workbooks.sheet_cells(workbooks.sheet_rows(_files(spark, folder), all_sheets=True))


def workbook_headers(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet headers with trimmed names and the bronze column each one means."""
    return workbooks.headers(workbooks.sheet_rows(_files(spark, folder)))


def workbook_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet values under quantity, customer id or price that cannot be typed."""
    return workbooks.type_errors(workbooks.sheet_rows(_files(spark, folder)))


def land_workbooks(spark: SparkSession, files: DataFrame, bronze: str) -> DataFrame:
    """Land first sheets as typed bronze (replacing earlier output) and read it back."""
    layers.write_bronze(workbooks.to_bronze(workbooks.sheet_rows(files)), bronze)
    return layers.read_bronze(spark, bronze)


def workbook_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Land the first sheet of every workbook as bronze invoice lines."""
    return land_workbooks(spark, _files(spark, folder), f"{layers.work_root(spark, 'workbooks')}/bronze")


def workbook_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily measures over the workbooks: landed as bronze, cleaned, then aggregated."""
    bronze = workbook_to_bronze(spark, folder)
    return metrics.daily_sales(cleaning.clean(bronze))


def all_sources_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily measures over bronze lines, the web-shop feed and the workbooks together.

    The feed (one line per message) and the workbooks are first landed as bronze;
    then the three bronze tables are unioned, cleaned and aggregated in one plan, so a
    customer seen in several sources on one day counts once.
    """
    root = layers.work_root(spark, "all-sources")
    wb = land_workbooks(spark, _files(spark, folder), f"{root}/workbook_bronze")
    feed_path = f"{root}/feed_bronze"
    layers.write_bronze(feed.feed_bronze(layers.read_table(spark, folder, "invoice_feed")), feed_path)
    lines = layers.read_table(spark, folder, "invoice_lines").select(*schemas.BRONZE_COLUMNS)
    bronze = lines.unionByName(layers.read_bronze(spark, feed_path)).unionByName(wb)
    return metrics.daily_sales(cleaning.clean(bronze))
