"""Products: one clean name for each, and which of them are bought together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import SILVER_SQL

#: Percent of all baskets that must hold a pair of products.
PAIR_PERCENT = 1
#: Codes of a basket that one task pairs with the others.
BLOCK_CODES = 256
_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Visible ASCII letters with single spaces between them: text that is clean already.
_PLAIN = r"^[\x21-\x7E]+( [\x21-\x7E]+)*$"


def clean_name(text: Column) -> Column:
    """Text in composed Unicode form with single spaces and none at its ends.

    Spark has no function that composes letters and accents, so texts that aren't plain go
    through Python.
    """

    def clean(texts: pd.Series) -> pd.Series:
        compose = unicodedata.normalize
        return texts.map(lambda t: None if t is None else " ".join(compose("NFC", t).split()))

    plain = text.rlike(_PLAIN)
    return F.when(plain, text).otherwise(F.pandas_udf(clean, "string")(F.when(~plain, text)))


def product_dimension(bronze: DataFrame) -> DataFrame:
    """Per product its most frequent clean name, its number of names and of lines.

    Codes that differ only in the case of a-z are one product. Of equally frequent names the first
    in code-point order counts; null, empty and ``nan`` aren't names. Lines are counted by code and
    description first, so each description is cleaned once and a product on very many lines
    reaches one task as a few counts.
    """
    code = F.translate("stock_code", _SMALL, _CAPITAL).alias("stock_code")
    described = bronze.groupBy(code, "description").agg(F.count("*").alias("n"))
    name = clean_name(F.col("description"))
    named = described.select("stock_code", name.alias("name"), "n").withColumn("name", F.when(~F.col("name").isin("", "nan"), F.col("name")))
    counts = named.groupBy("stock_code", "name").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("less"), "name")))
    return counts.groupBy("stock_code").agg(best["name"].alias("name"), F.count("name").alias("names"), F.sum("n").alias("line_count"))


def bought_together(silver: DataFrame, percent: float = PAIR_PERCENT) -> DataFrame:
    """Pairs of products on at least ``percent`` of all invoices, with support, confidence and lift.

    A pair can't be more frequent than its products, so rare products go before any pair is made.
    A large basket is dealt into blocks of :data:`BLOCK_CODES` codes, and each block is paired with
    the basket in a task of its own.
    """
    items = silver.select("invoice", "stock_code").distinct()
    total = items.select("invoice").distinct().count()
    frequent = items.groupBy("stock_code").agg(F.count("*").alias("with_code")).where(100 * F.col("with_code") >= percent * total)
    kept = items.join(frequent, "stock_code", "left_semi")
    blocks = kept.groupBy("invoice").agg(F.ceil(F.count("*") / BLOCK_CODES).cast("int").alias("blocks"))
    kept = kept.join(blocks, "invoice")
    first = kept.select("invoice", F.col("stock_code").alias("stock_code_a"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    second = kept.select("invoice", F.col("stock_code").alias("stock_code_b"), F.pmod(F.xxhash64("stock_code"), "blocks").cast("int").alias("block"))
    pairs = first.join(second, ["invoice", "block"]).where("stock_code_a < stock_code_b")
    pairs = pairs.groupBy("stock_code_a", "stock_code_b").agg(F.count("*").alias("baskets")).where(100 * F.col("baskets") >= percent * total)
    for side in "ab":
        pairs = pairs.join(frequent.select(F.col("stock_code").alias(f"stock_code_{side}"), F.col("with_code").alias(f"with_{side}")), f"stock_code_{side}")
    confidence = F.col("baskets") / F.col("with_a")
    return pairs.select(
        "stock_code_a",
        "stock_code_b",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence_a_to_b"),
        (F.col("baskets") / F.col("with_b")).alias("confidence_b_to_a"),
        (confidence / (F.col("with_b") / F.lit(total))).alias("lift"),
    )


# Products with their most frequent clean name, as DuckDB SQL.
PRODUCT_DIMENSION_SQL = r"""
WITH cleaned AS (
  SELECT translate(stock_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS stock_code,
         trim(regexp_replace(nfc_normalize(description), '[\s\p{Z}]+', ' ', 'g')) AS name FROM invoice_lines),
counts AS (SELECT stock_code, CASE WHEN name NOT IN ('', 'nan') THEN name END AS name, COUNT(*) AS n FROM cleaned GROUP BY ALL)
SELECT stock_code, FIRST(name ORDER BY name IS NULL, n DESC, name) AS name, COUNT(name) AS names, CAST(SUM(n) AS BIGINT) AS line_count
FROM counts GROUP BY 1
"""

# Pairs of products on one percent of the invoices, as DuckDB SQL.
BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT invoice, stock_code FROM ({SILVER_SQL})),
total AS (SELECT COUNT(DISTINCT invoice) AS n FROM items),
each AS (SELECT stock_code, COUNT(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.stock_code AS a, b.stock_code AS b, COUNT(*) AS n
  FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY 1, 2)
SELECT a AS stock_code_a, b AS stock_code_b, pairs.n AS baskets, pairs.n / total.n AS support, pairs.n / ea.n AS confidence_a_to_b,
       pairs.n / eb.n AS confidence_b_to_a, pairs.n / ea.n / (eb.n / total.n) AS lift
FROM pairs JOIN each ea ON ea.stock_code = a JOIN each eb ON eb.stock_code = b, total WHERE 100 * pairs.n >= total.n
"""
