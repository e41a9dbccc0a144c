"""The shop's value rules for staff and loyalty-card rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staff positions, as stored: cashier and manager.
CASHIER = "Касир"
MANAGER = "Менеджер"
POSITIONS = (CASHIER, MANAGER)

PHONE_TEXT = r"^\+380[0-9]{9}\z"
EMAIL_TEXT = r"^[^@]+@[^@]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_phone(c: str | Column) -> Column:
    """'+380' followed by exactly nine digits."""
    return F.coalesce(_col(c).rlike(PHONE_TEXT), F.lit(False))


def valid_email(c: str | Column) -> Column:
    """Exactly one '@' with non-empty text on both sides."""
    return F.coalesce(_col(c).rlike(EMAIL_TEXT), F.lit(False))


def valid_position(c: str | Column) -> Column:
    return F.coalesce(_col(c).isin(*POSITIONS), F.lit(False))


def is_cashier(c: str | Column = "position") -> Column:
    return F.coalesce(_col(c) == F.lit(CASHIER), F.lit(False))


def completed_years(birth: str | Column, as_of: str | Column) -> Column:
    """Whole years from `birth` to `as_of`.

    The year difference, less one when the (month, day) of `as_of` comes
    before that of `birth`; someone born on 29 February ages on 1 March in
    common years.
    """
    birth, as_of = _col(birth), _col(as_of)
    before = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return (F.year(as_of) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the reasons whose condition is true (NULL conditions count as false)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(r))
                                     for cond, r in checks]))
