"""Spreadsheet exports as bronze invoice lines.

The binary files (``path``, ``content``, as Spark's ``binaryFile`` source lists them)
are decoded in parallel, one workbook per task slot, into one record per sheet row:
``(path, sheet_name, sheet_position, row_number, cells, header)`` with ``cells`` a map from
column number to cell text and ``header`` that of the first row, on first-sheet data rows.
Each workbook is so decoded once, with nothing saved or joined.  Header mapping, typing and validation are Spark
expressions over those records.

Cell text follows one convention: strings exactly as stored, numbers as their shortest
decimal text without '.0' when whole, and date-styled serial numbers as
'YYYY-MM-DD HH:MM:SS' (serial 0 = 1899-12-30 00:00, rounded to the second).
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import HEADER_TO_BRONZE, NUMBER_PATTERN
from tillroll.sources import xlsx
from tillroll.sources.workbook_format import ROW_SCHEMA

# The decoder is shipped to the Python workers by value: executors need only the
# standard library, numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(xlsx)

WHOLE_COLUMNS = ("quantity", "customer_id")
NUMBER_COLUMNS = ("price",)
TOTAL_LABEL = "Total"


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """List workbook files with Spark's binary file source (``path``, ``content``, ...)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)


def sheet_rows(files: DataFrame, all_sheets: bool = False, partitions: int | None = None) -> DataFrame:
    """One record per stored sheet row: path, sheet name and position, row number, cells.

    Only the first sheet listed in each workbook is read unless ``all_sheets``.  Each
    workbook is decoded by one task and must fit in its memory.  A table of files
    stored in a few large row groups is first spread over ``partitions`` tasks by path
    (default: the cluster's default parallelism); ``partitions=0`` keeps the input's
    own split, as for a folder read with the binary file source, which already gives
    each task its own files and needs no shuffle of their bytes.
    """
    listing = files.select("path", "content")
    if partitions != 0:
        n = partitions or files.sparkSession.sparkContext.defaultParallelism
        listing = listing.repartition(n, "path")
    return listing.mapInArrow(xlsx.decode_batches(all_sheets), ROW_SCHEMA)


def sheet_cells(rows: DataFrame) -> DataFrame:
    """One row per stored cell: path, sheet, row and column numbers and the cell text."""
    return rows.select(
        "path", "sheet_name", "sheet_position", "row_number", F.explode("cells").alias("column_number", "value")
    )


def _trim(c: Column) -> Column:
    # Outer white space only (spaces, tabs, line breaks); inner spaces stay.
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _bronze_name(trimmed: Column) -> Column:
    expr = F.lit(None).cast("string")
    for header, name in HEADER_TO_BRONZE.items():
        expr = F.when(trimmed == F.lit(header), F.lit(name)).otherwise(expr)
    return expr


def headers(rows: DataFrame) -> DataFrame:
    """First-sheet header cells (row 1): raw and trimmed name and the bronze column meant."""
    cells = sheet_cells(rows.where((F.col("sheet_position") == 1) & (F.col("row_number") == 1)))
    trimmed = _trim(F.col("value"))
    return cells.select(
        "path",
        "column_number",
        F.col("value").alias("raw_name"),
        trimmed.alias("trimmed_name"),
        _bronze_name(trimmed).alias("bronze_name"),
    )


def _column_numbers(header: Column) -> Column:
    """A map from bronze column to its column number, of a row's header.

    Two headers meaning the same column (for example ``Price`` and ``UnitPrice``) make
    the map constructor fail the job, rather than one of them being picked silently.
    """
    named = F.transform(
        F.map_entries(header), lambda h: F.struct(_bronze_name(_trim(h["value"])).alias("name"), h["key"].alias("number"))
    )
    return F.map_from_entries(F.filter(named, lambda h: h["name"].isNotNull()))


def _without_total_label(cells: Column, columns: Column) -> Column:
    """The cells of a row, of a total row without its label.

    A total row holds the text ``Total`` and at most a sum of quantities.  The label stands in
    the sheet's first column, whatever that is, so it is no value of a numeric column.
    """
    quantity = F.try_element_at(columns, F.lit("quantity"))
    total = (F.size(cells) <= 2) & F.forall(
        F.map_entries(cells), lambda c: (_trim(c["value"]) == TOTAL_LABEL) | (c["key"] == quantity)
    )
    return F.when(total, F.map_filter(cells, lambda _, value: _trim(value) != TOTAL_LABEL)).otherwise(cells)


def text_lines(rows: DataFrame) -> DataFrame:
    """First-sheet data rows (row 2 on) as the eight bronze columns, still as text.

    Each row with at least one stored cell gives one line, so a trailing total row is
    kept; absent cells and absent columns are null, and so is a numeric column that
    only holds a total row's label.
    """
    data = rows.where((F.col("sheet_position") == 1) & (F.col("row_number") > 1))
    data = data.withColumn("columns", _column_numbers(F.col("header")))
    numeric = (*WHOLE_COLUMNS, *NUMBER_COLUMNS)
    return data.withColumn("numbers", _without_total_label(F.col("cells"), F.col("columns"))).select(
        "path",
        "row_number",
        *[
            F.try_element_at("numbers" if name in numeric else "cells", F.try_element_at("columns", F.lit(name))).alias(name)
            for name in schemas.BRONZE_COLUMNS
        ],
    )


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _whole(text: Column) -> Column:
    d = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def type_errors(rows: DataFrame) -> DataFrame:
    """First-sheet data cells under quantity, customer id or price that cannot be typed."""
    data = rows.where((F.col("sheet_position") == 1) & (F.col("row_number") > 1))
    # Headers are named once per row, before its cells are listed: a filter on a cell's name
    # would repeat the pattern matches behind that name many times for every cell.
    trimmed = F.transform_values("header", lambda _, name: _trim(name))
    data = data.withColumn("names", F.transform_values(trimmed, lambda _, name: _bronze_name(name)))
    cells = data.select("path", "row_number", "names", F.explode("cells").alias("column_number", "value"))
    named = cells.withColumn("bronze_name", F.try_element_at("names", "column_number"))
    whole, value = F.col("bronze_name").isin(*WHOLE_COLUMNS), F.col("value")
    bad = (whole & _whole(value).isNull()) | (F.col("bronze_name").isin(*NUMBER_COLUMNS) & _number(value).isNull())
    return named.where(bad).select("path", "row_number", "column_number", "bronze_name", "value")


def _fail_unless(typed: Column, text: Column, name: str) -> Column:
    return F.when(
        text.isNotNull() & typed.isNull(),
        F.raise_error(F.concat(F.lit(f"workbook value for {name} cannot be typed: "), text)),
    ).otherwise(typed)


def to_bronze(rows: DataFrame) -> DataFrame:
    """Typed bronze lines from first-sheet rows; a value that cannot be typed fails the job."""
    t = text_lines(rows)
    out = []
    for f in schemas.BRONZE.fields:
        c = F.col(f.name)
        if f.name in WHOLE_COLUMNS:
            out.append(_fail_unless(_whole(c), c, f.name).alias(f.name))
        elif f.name in NUMBER_COLUMNS:
            out.append(_fail_unless(_number(c), c, f.name).alias(f.name))
        else:
            out.append(c.alias(f.name))
    return t.select(*out)


def ingest_workbooks(spark: SparkSession, path: str, all_sheets: bool = False) -> DataFrame:
    """Read a folder of spreadsheet exports as typed bronze lines (first sheets by default).

    With ``all_sheets`` every sheet of every workbook is returned instead, as cells.
    """
    rows = sheet_rows(read_workbook_files(spark, path), all_sheets=all_sheets, partitions=0)
    if all_sheets:
        return sheet_cells(rows)
    return to_bronze(rows)
