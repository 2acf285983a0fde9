"""Bronze -> silver cleaning and the side outputs that explain what cleaning drops.

A silver line is a bronze line with a positive quantity and a finite positive price,
plus its line total and parsed invoice time.  Nothing else is filtered: repeated lines
stay, invoice prefixes are ignored and text is never trimmed or recased.  Lines whose
time cannot be read stay in silver (they feed the customer dimension) but never reach
gold.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions import columns as C

# Spreadsheet and legacy header names -> bronze column names.  Both spellings of price
# and customer id occur in exports.
HEADER_TO_BRONZE = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "UnitPrice": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

BRONZE_TYPES = {f.name: f.dataType for f in schemas.BRONZE.fields}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names; inner spaces and values stay."""
    return df.toDF(*[c.strip() for c in df.columns])


def standardize_names(df: DataFrame, mapping: Mapping[str, str] = HEADER_TO_BRONZE) -> DataFrame:
    """Rename known headers to bronze names; other columns keep their names.

    Two headers that mean the same column (for example ``Price`` and ``UnitPrice``)
    are an error rather than a silent choice.
    """
    targets: dict[str, str] = {}
    for c in df.columns:
        name = mapping.get(c)
        if name is None:
            continue
        if name in targets or (name in df.columns and name != c):
            raise ValueError(f"columns {targets.get(name, name)!r} and {c!r} both mean {name!r}")
        targets[name] = c
    return df.withColumnsRenamed({src: dst for dst, src in targets.items() if src != dst})


#: Text of a decimal number; Spark's own casts also take Java suffixes, as in 3D.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _whole_number(c: Column, name: str) -> Column:
    # Through decimal so that text such as '13085.0' is accepted while '1.5' and 'abc'
    # fail instead of being truncated or nulled.
    text = c.cast("string")
    d = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    bad = c.isNotNull() & (d.isNull() | (d != F.floor(d)))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "), c.cast("string")))).otherwise(
        d.cast("long")
    )


def _number(c: Column, name: str) -> Column:
    text = c.cast("string")
    d = F.when(text.rlike(NUMBER_PATTERN) | text.isin("NaN", "Infinity", "-Infinity"), text.try_cast("double"))
    return F.when(
        c.isNotNull() & d.isNull(),
        F.raise_error(F.concat(F.lit(f"{name}: not a number: "), c.cast("string"))),
    ).otherwise(d)


def coerce_types(df: DataFrame, types: Mapping[str, T.DataType] = BRONZE_TYPES) -> DataFrame:
    """Cast every known bronze column that is present; other columns pass through.

    Integer columns must hold whole numbers and numeric columns numbers: anything else
    fails the job with the offending value, rather than landing as null.
    """
    out = []
    for c in df.columns:
        t = types.get(c)
        if t is None:
            out.append(F.col(f"`{c}`"))
        elif isinstance(t, T.LongType | T.IntegerType):
            out.append(_whole_number(F.col(f"`{c}`"), c).cast(t).alias(c))
        elif isinstance(t, T.DoubleType):
            out.append(_number(F.col(f"`{c}`"), c).alias(c))
        else:
            out.append(F.col(f"`{c}`").cast(t).alias(c))
    return df.select(*out)


def to_bronze(df: DataFrame) -> DataFrame:
    """Exactly the eight bronze columns, in order; absent ones are null."""
    return df.select(
        *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(BRONZE_TYPES[c]).alias(c)
            for c in schemas.BRONZE_COLUMNS
        ]
    )


def keep_valid_lines(df: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and a finite price > 0."""
    return df.where(C.is_valid_line())


def derive_line_columns(df: DataFrame) -> DataFrame:
    """Add ``line_total`` and ``invoice_ts`` to bronze columns."""
    return df.withColumns(
        {"line_total": C.line_total(), "invoice_ts": C.invoice_timestamp("invoice_date")}
    )


def clean(bronze: DataFrame) -> DataFrame:
    """Bronze -> silver: valid lines only, with line totals and parsed invoice times."""
    return derive_line_columns(keep_valid_lines(standardize_names(bronze))).select(
        *schemas.SILVER.fieldNames()
    )


def keep_dated_lines(silver: DataFrame) -> DataFrame:
    """Drop silver lines whose invoice time could not be read (on the way to gold)."""
    return silver.where(F.col("invoice_ts").isNotNull())


def rejected_lines(bronze: DataFrame) -> DataFrame:
    """Every bronze line cleaning drops, repeats included, with its first failing test.

    Together with :func:`clean` this partitions bronze: each line lands in exactly one
    of the two outputs.
    """
    return (
        standardize_names(bronze)
        .select(*schemas.BRONZE_COLUMNS)
        .withColumn("reason", C.reject_reason())
        .where(F.col("reason").isNotNull())
    )


def undated_lines(silver: DataFrame) -> DataFrame:
    """Valid lines whose invoice time is unreadable: in the customer dimension, not in gold."""
    return silver.where(F.col("invoice_ts").isNull()).select(
        "invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id", "country"
    )


def project_customers(silver: DataFrame) -> DataFrame:
    """Customer id and country of every silver line, duplicates kept."""
    return silver.select("customer_id", "country")


def drop_incomplete(df: DataFrame, columns: Iterable[str] = ("customer_id", "country")) -> DataFrame:
    """Drop rows where any of the columns is null; empty strings stay."""
    return df.na.drop(how="any", subset=list(columns))


def customer_countries(silver: DataFrame) -> DataFrame:
    """Distinct (customer_id, country) pairs among silver lines, compared exactly."""
    return drop_incomplete(project_customers(silver)).distinct()


# Silver as DuckDB SQL over a view named ``invoice_lines``: the independent statement
# of the cleaning rules that the tests compare :func:`clean` with.
SILVER_SQL = r"""
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CAST(quantity AS DOUBLE) * price AS line_total,
       CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
            THEN TRY_CAST(invoice_date AS TIMESTAMP) END AS invoice_ts
FROM invoice_lines
WHERE quantity > 0 AND price > 0 AND isfinite(price)
"""

# Bronze lines that cleaning drops, with the first failing test, as DuckDB SQL.
REJECTED_LINES_SQL = r"""
SELECT * FROM (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         CASE WHEN quantity IS NULL THEN 'quantity null'
              WHEN quantity <= 0 THEN 'quantity not positive'
              WHEN price IS NULL THEN 'price null'
              WHEN isnan(price) OR isinf(price) THEN 'price not finite'
              WHEN price <= 0 THEN 'price not positive' END AS reason
  FROM invoice_lines)
WHERE reason IS NOT NULL
"""

# Valid lines without a readable invoice time, as DuckDB SQL.
UNDATED_LINES_SQL = f"""
SELECT invoice, stock_code, quantity, invoice_date, price, customer_id, country
FROM ({SILVER_SQL}) WHERE invoice_ts IS NULL
"""

# Distinct customer/country pairs among silver lines, as DuckDB SQL.
CUSTOMER_COUNTRIES_SQL = f"""
SELECT DISTINCT customer_id, country FROM ({SILVER_SQL})
WHERE customer_id IS NOT NULL AND country IS NOT NULL
"""
