"""Typing of text form fields, in the shapes the back-office forms accept.

Each parser returns NULL for text it does not accept, so a caller can tell
an absent value from a rejected one by testing the raw field as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.sources.tables import MONEY, PERCENT

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: str | Column) -> Column:
    """An integer, optionally signed and padded with spaces; else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("long"))


def parse_decimal(c: str | Column, dtype=MONEY) -> Column:
    """A decimal number written with '.', optionally padded; rounded to the type's scale."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("decimal(38,10)")).try_cast(dtype)


def is_negative(c: str | Column) -> Column:
    """Whether the number in a text is below zero, however little."""
    return F.trim(_col(c)).try_cast("decimal(38,10)") < 0


def parse_percent(c: str | Column) -> Column:
    return parse_decimal(c, PERCENT)


def parse_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-m-d (one or two digit month and day); else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def checkbox(c: str | Column) -> Column:
    """A ticked checkbox posts a value; an unticked one posts nothing."""
    return _col(c).isNotNull()
