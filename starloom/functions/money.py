"""Money expressions, exact in decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.text import strip_space


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price, quantity) -> Column:
    """Unit price paid times quantity: decimal(10,2) x int gives decimal(21,2)."""
    return _col(price) * _col(quantity).cast("decimal(10,0)")


def discounted_price(list_price, percent) -> Column:
    """List price less ``percent`` per cent, rounded half-up to the cent.

    Decimal arithmetic keeps it exact; ``round`` on decimals is half-up.
    """
    exact = _col(list_price).cast("decimal(12,2)") * (F.lit(100).cast("decimal(5,2)") - _col(percent))
    return F.round(exact / F.lit(100), 2).cast(S.MONEY)


def fits_money(price) -> Column:
    """True when |price| fits decimal(10,2); null stays null."""
    return F.abs(_col(price)) < F.lit(S.MONEY_LIMIT)


def price_from_text(text) -> Column:
    """Price text with surrounding white space removed, read as a number and
    rounded half-up to decimal(10,2); null when missing or not a number."""
    trimmed = strip_space(text)
    return trimmed.try_cast(S.MONEY)


def revenue_sum(price="product_price", quantity="product_quantity") -> Column:
    """Exact decimal(31,2) revenue sum."""
    return F.sum(line_revenue(price, quantity))
