"""A small hand-built store (made up for the tests): four products, four
customers and twelve sales on the tier, date and promotion boundaries, plus
a few rows that must be quarantined."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom import schemas as S

CATALOG_DOCS = [
    ("a1", 1, "Alpha", "phones", "500"),
    ("a2", 2, "Alpha", "tablets", " 300 "),
    ("a3", 3, "Slate  Mini", "tablets", "199.0"),
    ("a4", 4, "Unsold", "watches", "50"),
    ("a0", 4, "Unsold old", "watches", "45"),
]

CUSTOMERS = [
    (1, "Ann", "Lee", "AnnLee@example.com", "Consumer"),
    (2, "Bo", "Kim", "BoKim@example.com", "Consumer"),
    (3, "Cy", "Roy", "CyRoy@example.com", "Corporate"),
    (4, "Ann", "Lee", "AnnLee@example.com", "Home Office"),
    (4, "Ann", "Lee", "AnnLee@example.com", "Home Office"),
    (5, "Dee", "Fox", "DeeFox@example.com", "Consumer"),
    (5, "Dee", "Fox", "DeeFox2@example.com", "Consumer"),
]


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


_SALES = [
    (1, 1, 1, "500.00", "2023-12-31 23:59:59", "Online", "None", "0"),
    (2, 2, 2, "270.00", "2024-01-01 00:00:00", "In-Store", "Holiday Sale", "10"),
    (2, 2, 2, "270.00", "2024-01-01 00:00:00", "In-Store", "Holiday Sale", "10"),
    (3, 2, 1, "169.15", "2024-01-03 12:00:00", "Mobile App", "Holiday Sale", "15"),
    (3, 2, 3, "199.00", "2024-02-29 08:00:00", "Online", "None", "0"),
    (1, 2, 1, "400.00", "2024-03-02 09:00:00", "Online", "Black Friday", "20"),
    (1, 3, 2, "500.00", "2024-01-03 13:00:00", "Online", "None", "0"),
    (2, 3, 1, "300.00", "2024-02-29 09:00:00", "Mobile App", "None", "0"),
    (3, 3, 1, "159.20", "2024-03-02 10:00:00", "In-Store", "Black Friday", "20"),
    (3, 3, 2, "199.00", "2024-03-02 11:00:00", "Mobile App", "None", "0"),
    (1, 3, 3, "450.00", "2024-03-02 12:00:00", "In-Store", "Holiday Sale", "10"),
    (2, 3, 1, "300.00", "2024-03-02 13:00:00", "Online", "None", "0"),
]

# Rows that cannot enter the star, with the reason they fail first.
_BAD = [
    ((None, 1, 1, "1.00", "2024-01-01 00:00:00", "Online", "None", "0"), "null_value"),
    ((1, 1, 1, "1.00", "2024-01-01 00:00:00", "Mobile App (legacy client v2)", "None", "0"), "too_long"),
    ((1, 1, 1, "123456789.00", "2024-01-01 00:00:00", "Online", "None", "0"), "out_of_range"),
    ((999, 1, 1, "1.00", "2024-01-01 00:00:00", "Online", "None", "0"), "unknown_product"),
    ((1, 5, 1, "1.00", "2024-01-01 00:00:00", "Online", "None", "0"), "unknown_customer"),
]


def _sale(t, landed: str):
    p, c, q, price, ts, ch, code, pct = t
    return (p, c, q, Decimal(price), _ts(ts), ch, code, Decimal(pct), _ts(landed))


def sales_rows():
    rows = [_sale(t, "2024-06-01 00:00:00") for t in _SALES]
    rows += [_sale(t, "2024-06-02 00:00:00") for t, _ in _BAD]
    return rows


BAD_REASONS = sorted(reason for _, reason in _BAD)


def frames(spark):
    return (
        spark.createDataFrame(sales_rows(), S.RAW_SALES),
        spark.createDataFrame(CUSTOMERS, S.CUSTOMERS),
        spark.createDataFrame(CATALOG_DOCS, S.CATALOG_DOCS),
    )
