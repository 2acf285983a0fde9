"""Hand-written invoice lines whose cleaned and aggregated results are worked out by hand.

The lines are made up for the tests; they imitate the dirt of real exports.
"""

from __future__ import annotations

import datetime as dt

from tillroll import schemas

NAN = float("nan")
INF = float("inf")

# (invoice, stock_code, description, quantity, invoice_date, price, customer_id, country)
GOLDEN_LINES = [
    ("1001", "A1", "Mug", 2, "2010-01-04 09:00:00", 2.5, 1, "Ireland"),  # ordinary line
    ("1001", "B2", "Lamp", 10, "2010-01-04 09:00:00", 1.0, 1, "Ireland"),  # mean is unweighted
    ("1001", "A1", "Mug", 2, "2010-01-04 09:00:00", 2.5, 1, "Ireland"),  # duplicate is kept
    ("1002", "A1", "Mug", 1, "2010-01-04T23:59:59", 4.0, None, "Ireland"),  # anonymous, end of day, T form
    ("1003", "B2", None, 3, "2010-01-05", 2.0, 2, "France"),  # date only = midnight
    ("1004", "A1", "Mug", 1, "2010-01-05 10:00:00", 3.0, 2, "Belgium"),  # second country
    ("C1005", "A1", "Mug", -2, "2010-01-05 11:00:00", 2.5, 3, "Spain"),  # return is dropped
    ("1006", "A1", "Mug", 0, "2010-01-05 11:00:00", 2.5, 3, "Spain"),  # zero quantity
    ("1007", "A1", "Mug", None, "2010-01-05 11:00:00", 2.5, 3, "Spain"),  # null quantity
    ("1008", "A1", "Mug", 1, "2010-01-07 11:00:00", 0.0, 3, "Spain"),  # zero price
    ("1009", "A1", "Mug", -1, "2010-01-07 11:00:00", -5.0, 3, "Spain"),  # dropped despite positive product
    ("1010", "A1", "Mug", 1, "2010-01-07 11:00:00", None, 3, "Spain"),  # null price
    ("1011", "A1", "Mug", 4, "NaT", 2.5, 4, "Germany"),  # bad date: a customer, not in gold
    ("1012", "D4", "Pad", 1, "2010-01-06 08:00:00", 0.001, None, "Ireland"),  # sub-cent price
    ("C1013", "E5", "Fee", 1, "2010-01-05 15:00:00", 7.0, 5, None),  # prefix ignored; null country
    ("1014", "A1", "Mug", 1, "2010-01-05 12:00:00", NAN, 6, "Spain"),  # NaN price
    ("1015", "A1", "Mug", 1, "2010-01-05 12:00:00", INF, 6, "Spain"),  # infinite price
    ("1016", "A1", "Mug", 1, "05/01/2010 12:00", 1.0, 7, "Italy"),  # unreadable date shape
]

SILVER_COUNT = 10
UNDATED = {"1011", "1016"}

GOLDEN_GOLD = [
    (dt.date(2010, 1, 4), 24.0, 15, 2.5, 1),
    (dt.date(2010, 1, 5), 16.0, 5, 4.0, 2),
    (dt.date(2010, 1, 6), 0.001, 1, 0.001, 0),
]

GOLDEN_PAIRS = {(1, "Ireland"), (2, "Belgium"), (2, "France"), (4, "Germany"), (7, "Italy")}


def bronze(spark, rows=GOLDEN_LINES):
    return spark.createDataFrame(rows, schemas.BRONZE)
