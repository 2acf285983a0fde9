"""Web pages as WARC records in an archive that stores equal payloads once.

The archive is two tables: ``payloads`` holds each distinct payload under its SHA-256 digest,
``headers`` the exact record header and HTTP header of every page. Joining them gives back the
original records, byte for byte; the digest of each payload is checked as it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import ROW, numbered, saved
from tillroll.sources import layers

#: Equal payloads of fewer bytes are all kept as responses.
LEAST_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def _line(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(END)), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record per row of a table ``page_id, url, html`` under ``path``.

    Of equal payloads of at least :data:`LEAST_REVISIT_BYTES`, the largest ``page_id`` is the
    response and the others revisit it. Null pages are empty; null urls leave their line out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = numbered(rows.select("*", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1"), F.sha2("payload", 256).alias("digest"))).withColumnRenamed(ROW, "row_id")
    keys = rows.drop("payload")
    chosen = saved(keys.groupBy("digest").agg(F.max(F.struct("page_id", "row_id")).alias("response")), "responses")
    stored = rows.select("row_id", "payload").join(chosen.select(F.col("response.row_id").alias("row_id"), "digest"), "row_id")
    stored.select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")

    again = (F.col("bytes") >= LEAST_REVISIT_BYTES) & (F.col("row_id") != F.col("response.row_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes").cast("string"), F.lit(END + END))
    rows = keys.join(chosen, "digest").withColumn("again", again).withColumn("http", http)
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _line("WARC-Refers-To", F.when(F.col("again"), _record_id(F.col("response.page_id")))),
        _line("WARC-Profile", F.when(F.col("again"), PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        _line("Content-Length", F.octet_length("http") + F.when(F.col("again"), 0).otherwise(F.col("bytes"))),
        F.lit(END),
    )
    rows.select("page_id", header.alias("header"), "http", "digest").write.option("compression", "zstd").parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, header, http, payload`` of every record; a revisit has the payload it refers to.

    The record's bytes are header, http, the payload unless it is a revisit, and two line ends.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload differs from its digest")).cast("binary"))
    return spark.read.parquet(f"{path}/headers").join(payloads.select("digest", sound.alias("payload")), "digest").drop("digest")


def record_bytes() -> Column:
    """The bytes of a record as a WARC file holds them."""
    body = F.when(F.col("header").contains(f"WARC-Type: revisit{END}"), F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), F.col("http").cast("binary"), body, F.lit((END + END).encode()))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to an archive and read back, with its payload's size, digest and record type."""
    path = layers.work_root(spark, "archive")
    write_archive(layers.read_table(spark, folder, "pages"), path)
    refers = F.regexp_extract("header", r"\nWARC-Refers-To: <urn:page:(-?\d+)>", 1)
    return read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.regexp_extract("header", r"\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"),
    )
