"""Exact duplicate documents, found by content-defined chunks instead of moving whole texts.

Each text is cut where its own content says so, so copies are cut alike. Distinct chunks get
a short identifier once; a document becomes the ordered list of its identifiers, and equal
lists are equal texts. Only digests and lists are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import ROW, SPACE, bits, numbered, only, saved, scratch, text_of
from tillroll.sources.layers import read_table

#: A chunk ends at the first "vowel, space, a-h" after 1,000 characters, or at 8,000.
CHUNK = r"(?s).{1000,7999}?[aeiou] (?=[a-h])|.{1,8000}"


def normalised(text: Column) -> Column:
    """Each run of white space as one space."""
    return F.regexp_replace(text, SPACE, " ")


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """One row per input row with the class of texts equal up to white space.

    Returns ``row_id``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    The smallest id of a class stays; a null text counts as empty and null ids come last. If
    rows repeat an id within a class, ``kept`` holds for one of them. An empty table gives an
    empty result. ``row_id`` is ``row``, which has to be stored if rows are looked up by it, or
    else a number of this scan.
    """
    text = docs.select(
        (F.monotonically_increasing_id() if row is None else row).alias("row_id"), F.col(id_col).alias("doc_id"), normalised(text_of(text_col)).alias("text")
    )
    cut = text.select("row_id", "doc_id", F.sha2("text", 256).alias("text_sha256"), F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"))
    cut = saved(
        cut.select("row_id", "doc_id", "text_sha256", F.transform("chunks", lambda c: F.struct(F.unhex(F.sha2(c, 256)).alias("digest"), F.octet_length(c).alias("bytes"))).alias("chunks")),
        "chunks",
    )
    parts = cut.select("row_id", F.posexplode("chunks").alias("at", "chunk")).select("row_id", "at", "chunk.*")
    # The identifier stands for one digest and length, so equal identifiers are equal chunks.
    known = saved(parts.select("digest", "bytes").distinct().withColumn("chunk_id", F.monotonically_increasing_id()), "chunk-ids")
    lists = parts.join(known, ["digest", "bytes"]).groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("at", "chunk_id"))).alias("ids"))
    lists = lists.select("row_id", F.col("ids.chunk_id").alias("recipe"))
    rows = saved(
        cut.select("row_id", "doc_id", "text_sha256").join(lists, "row_id", "left").withColumn("recipe", F.coalesce("recipe", F.array().cast("array<bigint>"))),
        "recipes",
    )
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")
    classes = rows.groupBy("recipe").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    return rows.join(classes, "recipe").select(
        "row_id", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row_id") == F.col("first.row_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of a document table without later copies, columns unchanged."""
    rows = numbered(docs)
    with scratch(docs.sparkSession):
        kept = bits(text_classes(rows, row=F.col(ROW)).where("kept"), "row_id")
    return only(rows, kept).drop(ROW)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return text_classes(read_table(spark, folder, "documents")).drop("row_id")
