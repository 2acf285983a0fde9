"""Helpers that the corpus jobs share: saved intermediate tables and the white space rule."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import layers
from tillroll.sources.warehouse_store import remove_own_folder

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"
#: Column with the stored number of each row.
ROW = "__row"


#: Folders that :func:`saved` wrote, one list for each open :func:`scratch` block.
_written: list[list[str]] = []


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Removes the tables saved inside the block, but for the one saved last, which is its result.

    Nothing that leaves the block may read the others.
    """
    _written.append([])
    try:
        yield
    finally:
        *made, result = _written.pop() or [None]
        remove(spark, made)
        if result and _written:
            _written[-1].append(result)


@contextmanager
def noted() -> Iterator[list[str]]:
    """A list that receives the folders of the tables saved inside the block."""
    _written.append(folders := [])
    try:
        yield folders
    finally:
        _written.pop()


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Delete tables that :func:`saved` wrote in this run."""
    for folder in folders:
        remove_own_folder(spark, folder)


def saved(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back.

    Cuts the lineage, so a lost executor's work is redone from shared files only, and later
    uses read just the columns they need.
    """
    path = layers.work_root(df.sparkSession, name)
    if _written:
        _written[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` saved once with a number for each row in the column :data:`ROW`.

    A number only names the same row again if it is stored: another scan of the same files may
    split them otherwise, as the split follows the cores at hand, and count differently.
    """
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def bits(numbers: DataFrame, number: str = ROW) -> DataFrame:
    """The stored row numbers as one bit a row, 64 rows to a mask, for :func:`flagged`."""
    bit = F.expr(f"shiftleft(1L, cast({number} & 63 AS int))")
    return saved(numbers.groupBy(F.shiftright(number, 6).alias("__block")).agg(F.bit_or(bit).alias("__bits")), "bits")


def flagged(rows: DataFrame, chosen: DataFrame, name: str, number: str = ROW) -> DataFrame:
    """``rows`` with a column that tells whether a row's number is among the :func:`bits`.

    Masks are so much smaller than the rows that Spark sends them to every task for tables of up
    to some ten million rows, and the texts stay where they are; for larger ones it sorts both.
    """
    bit = F.getbit("__bits", F.col(number).bitwiseAND(63).cast("int")) == 1
    out = rows.withColumn("__block", F.shiftright(number, 6)).join(chosen, "__block", "left")
    return out.withColumn(name, F.coalesce(bit, F.lit(False))).drop("__block", "__bits")


def only(rows: DataFrame, chosen: DataFrame, number: str = ROW) -> DataFrame:
    """The rows whose number is among the :func:`bits`."""
    return flagged(rows, chosen, "__chosen", number).where("__chosen").drop("__chosen")


def text_of(column: str) -> Column:
    """The text column, null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
