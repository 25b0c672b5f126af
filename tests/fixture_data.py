"""A 16-line basket fixture with hand-checked results.

Made up for the tests. Households exercise: 1 a tied first day, a retained
coupon trial, a brand switcher and brand pairs; 2 two baskets on one day;
3 one brand in two categories; 4 a repeated line, an orphan product and a
NULL brand; 5 only non-positive sales; 6 NULL sales and zero units.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartwise.sources.schemas import BASKET_LINES, PRODUCT_CATALOG, PROMO_CALENDAR

PRODUCTS = [
    (1, "spaghetti", "pasta", "Alba", "16 OZ"),
    (2, "penne", "pasta", "Borgo", "16 OZ"),
    (3, "marinara", "pasta sauce", "Alba", "24 OZ"),
    (4, "maple syrup", "syrups", "Cedar", "12 OZ"),
    (5, "plain mix", "pancake mixes", None, None),
]

PROMOS = [
    (1, 1, 1, "mailer", "aisle", 1),
    (4, 1, 100, "mailer", None, 1),
]

# upc, sales, units, time, geography, week, household, store, basket, day, coupon
_LINES = [
    (1, "2.00", 1, 900, 1, 1, 1, 1, 101, 1, 1),
    (3, "3.00", 1, 900, 1, 1, 1, 1, 101, 1, 0),
    (1, "2.00", 1, 900, 1, 2, 1, 1, 102, 11, 0),
    (2, "4.00", 2, 900, 1, 5, 1, 1, 103, 31, 1),
    (4, "5.00", 1, 900, 1, 100, 2, 1, 201, 700, 1),
    (4, "5.00", 1, 1800, 1, 100, 2, 1, 202, 700, 0),
    (1, "2.00", 1, 900, 1, 15, 3, 1, 301, 100, 1),
    (3, "3.00", 1, 900, 1, 29, 3, 1, 302, 200, 0),
    (2, "1.50", 1, 900, 1, 104, 4, 1, 401, 728, 0),
    (2, "1.50", 1, 900, 1, 104, 4, 1, 401, 728, 0),
    (99, "1.00", 1, 900, 1, 104, 4, 1, 401, 728, 0),
    (5, "2.50", 1, 900, 1, 104, 4, 1, 401, 728, 0),
    (1, "0.00", 1, 900, 1, 8, 5, 1, 501, 50, 1),
    (2, "-1.00", 1, 900, 1, 8, 5, 1, 501, 50, 0),
    (2, None, 1, 900, 1, 9, 6, 1, 601, 60, 0),
    (2, "2.00", 0, 900, 1, 10, 6, 1, 602, 67, 0),
]


def _loaded(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=6)


LINES = [(*r[:1], Decimal(r[1]) if r[1] is not None else None, *r[2:], _loaded(r[9])) for r in _LINES]


def frames(spark):
    """(lines, catalog, promos) DataFrames of the fixture."""
    return (
        spark.createDataFrame(LINES, BASKET_LINES),
        spark.createDataFrame(PRODUCTS, PRODUCT_CATALOG),
        spark.createDataFrame(PROMOS, PROMO_CALENDAR),
    )
