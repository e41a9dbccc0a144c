"""The shop's three price rules and its markdown price, as column expressions.

* list: the shelf `price`, ignoring promotions (analytics, line amounts).
* promo: `promo_price` when the row is promotional and that price is set
  (listings, price lookup, basket preview).
* promo_or_list: as promo, but a promo price of 0 also falls back to the list
  price (receipt totals, receipt detail, stock report).

A NULL `is_promotional` counts as not promotional everywhere.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.sources.tables import MONEY

# Promotional stock sells at 80% of its list price.
PROMO_FACTOR = Decimal("0.8")

PRICE_RULES = ("list", "promo", "promo_or_list")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_promo(flag: str | Column = "is_promotional") -> Column:
    return F.coalesce(_col(flag), F.lit(False))


def list_price(price: str | Column = "price") -> Column:
    return _col(price)


def promo_rule_price(price="price", promo="promo_price", flag="is_promotional") -> Column:
    promo = _col(promo)
    return F.when(is_promo(flag) & promo.isNotNull(), promo).otherwise(_col(price))


def promo_or_list_price(price="price", promo="promo_price", flag="is_promotional") -> Column:
    promo = _col(promo)
    return (F.when(is_promo(flag) & promo.isNotNull() & (promo != F.lit(0)), promo)
            .otherwise(_col(price)))


def price_by_rule(rule: str, price="price", promo="promo_price", flag="is_promotional") -> Column:
    if rule == "list":
        return list_price(price)
    if rule == "promo":
        return promo_rule_price(price, promo, flag)
    if rule == "promo_or_list":
        return promo_or_list_price(price, promo, flag)
    raise ValueError(f"unknown price rule {rule!r}; expected one of {PRICE_RULES}")


def markdown_price(price: str | Column = "price", factor: Decimal = PROMO_FACTOR) -> Column:
    """round(price x factor, 2), half up, in exact decimal arithmetic."""
    return F.round(_col(price) * F.lit(factor), 2).cast(MONEY)
