"""Exact money arithmetic: decimal sums, half-up rounding and averages to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Value-added tax rate applied to gross receipt totals.
VAT_RATE = Decimal("0.2")

TOTAL = T.DecimalType(38, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_money(c: str | Column) -> Column:
    """A whole number of cents as an exact two-place decimal."""
    return (_col(c).cast("decimal(38,0)") / F.lit(100)).cast(TOTAL)


def round2(c: str | Column) -> Column:
    """Round a decimal to 2 places, half up (Spark rounds decimals HALF_UP)."""
    return F.round(_col(c), 2).cast(TOTAL)


def vat(total: str | Column, rate: Decimal = VAT_RATE) -> Column:
    return round2(_col(total) * F.lit(rate))


def discounted(total: str | Column, discount_percent: str | Column) -> Column:
    """round(total x (1 - discount / 100), 2), half up; NULL when the discount is NULL."""
    factor = F.lit(Decimal(1)) - _col(discount_percent) / F.lit(Decimal(100))
    return round2(_col(total) * factor)


def mean_to_cent(sum_col: str, count_col: str) -> Column:
    """The mean `sum / count` rounded half up to the cent, exactly.

    `sum_col` is a decimal with two places and `count_col` the number of
    values summed. Rounding a decimal average would round twice (Spark keeps
    six places first), so the quotient is taken in integer cents:
    ((2|c| + n) div 2n), negated for a negative c. NULL when the count is 0.
    """
    cents = f"cast({sum_col} * 100 as decimal(38,0))"
    n = f"nullif(cast({count_col} as decimal(38,0)), 0)"
    q = f"((2 * abs({cents}) + {n}) div (2 * {n}))"
    signed = f"case when {cents} < 0 then -{q} else {q} end"
    return F.expr(f"cast({signed} as decimal(38,0)) / 100").cast(TOTAL)
