"""Column expressions: line arithmetic, invoice times, daily measures and keys.

All of them are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times accepted by the cleaning step: 'YYYY-MM-DD HH:MM:SS', the same with a
# 'T' between date and time, or a bare 'YYYY-MM-DD' (midnight).  Anything else, such as
# 'NaT' or 'DD/MM/YYYY HH:MM', is unreadable.
INVOICE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"

# Reasons a bronze line is dropped by cleaning, in the order they are tested.
REJECT_REASONS = (
    "quantity null",
    "quantity not positive",
    "price null",
    "price not finite",
    "price not positive",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """True for a double that is neither NaN nor infinite; null stays null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def is_valid_line(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """A sale line: quantity > 0 and a finite price > 0.

    In Spark NaN sorts above every number, so ``NaN > 0`` is true; the upper bound
    below +Infinity rejects NaN and infinity in the same comparison.  Null fails both
    comparisons, so the result is never null inside a filter.
    """
    q, p = _col(quantity), _col(price)
    return (q > 0) & (p > 0) & (p < F.lit(float("inf")))


def reject_reason(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """The first cleaning test a line fails, or null when it passes."""
    q, p = _col(quantity), _col(price)
    return (
        F.when(q.isNull(), F.lit(REJECT_REASONS[0]))
        .when(q <= 0, F.lit(REJECT_REASONS[1]))
        .when(p.isNull(), F.lit(REJECT_REASONS[2]))
        .when(~finite(p), F.lit(REJECT_REASONS[3]))
        .when(p <= 0, F.lit(REJECT_REASONS[4]))
    )


def line_total(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Quantity times unit price, as a double, without rounding."""
    return _col(quantity).cast("double") * _col(price)


def invoice_timestamp(text: str | Column = "invoice_date") -> Column:
    """Parse invoice text to a zone-less timestamp, or null when it is not readable.

    Only the shapes in ``INVOICE_TIME_PATTERN`` are read; ``try_cast`` alone would also
    accept partial times and padded text.  Impossible dates such as 30 February give null.
    The result has no time zone, so the invoice day never depends on the session zone.
    """
    t = _col(text)
    return F.when(t.rlike(INVOICE_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def invoice_day(ts: str | Column = "invoice_ts") -> Column:
    """Calendar date of an invoice timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: str | Column = "invoice_ts") -> Column:
    """First day of the calendar month of an invoice timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def _settled(c: Column) -> Column:
    """A measure to 13 significant digits.

    A sum of doubles changes its last digits with the order in which partial sums meet;
    rounding the result once per group makes equal lines give equal measures.
    """
    return F.when(c.isNotNull(), F.format_string("%.12e", c).cast("double"))


def total_sales(line: str | Column = "line_total") -> Column:
    """Gross revenue: the sum of line totals, as a double.

    Whole units are added apart from what is behind the point. Their sum is exact up to 2**53,
    so large totals keep their cents and don't depend on the order of lines either.
    """
    behind = F.nanvl(_col(line) % 1.0, F.lit(0.0))  # nothing is behind the point of infinity
    return F.sum(_col(line) - behind) + _settled(F.sum(behind))


def total_quantity(quantity: str | Column = "quantity") -> Column:
    """Units sold, as a long."""
    return F.sum(_col(quantity)).cast("long")


def avg_price(price: str | Column = "price") -> Column:
    """Mean unit price over lines (not weighted by quantity), as a double."""
    return _settled(F.avg(_col(price)))


def unique_customers(customer: str | Column = "customer_id") -> Column:
    """Exact number of distinct known customers; anonymous lines do not count."""
    return F.count_distinct(_col(customer))


def surrogate_key(namespace: str, *columns: str | Column) -> Column:
    """A stable UUID-shaped key: md5 of the namespace and the columns, as 8-4-4-4-12 hex.

    The same inputs always give the same key, so a replayed load recognises the rows it
    inserted before.  Keys are lower case and 36 characters long.
    """
    # A null part is written as NUL so that (null, 'a') and ('a', null) stay distinct.
    parts = [F.lit(namespace)] + [
        F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in columns
    ]
    h = F.md5(F.concat_ws("|", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
