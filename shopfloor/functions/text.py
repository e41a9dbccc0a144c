"""Display names, address lines and text search, as column expressions.

Searches fold case with Spark's Unicode `lower`, so Cyrillic text matches
regardless of case. Literal searches treat every character as itself;
pattern searches keep the SQL meaning of `%` and `_`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_name(*parts: str | Column) -> Column:
    """Parts joined by one space; NULL when any part is NULL (empty parts kept)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(" "))
        cols.append(_col(p))
    return F.concat(*cols)


def compact_join(sep: str, *parts: str | Column) -> Column:
    """Non-NULL, non-empty parts joined by `sep`; '' when none is left."""
    return F.concat_ws(sep, *[F.nullif(_col(p), F.lit("")) for p in parts])


def short_name(last: str | Column = "last_name", first: str | Column = "first_name") -> Column:
    """'last first' as stored, used by cashier pickers and receipt headers."""
    return F.concat(_col(last), F.lit(" "), _col(first))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def folded(c: str | Column) -> Column:
    return F.lower(_col(c))


def contains_folded(c: str | Column, text: str) -> Column:
    """Case-insensitive literal substring test."""
    return F.contains(folded(c), F.lower(F.lit(text)))


def startswith_folded(c: str | Column, prefix: str) -> Column:
    """Case-insensitive literal prefix test."""
    return F.startswith(folded(c), F.lower(F.lit(prefix)))


def like_pattern(text: str, prefix: str = "%", suffix: str = "%") -> str:
    """A LIKE pattern around user text whose `%` and `_` stay wildcards.

    Backslash is Spark's escape character, so a literal backslash in the
    text is doubled.
    """
    return prefix + text.replace("\\", "\\\\") + suffix


def ilike_contains(c: str | Column, text: str) -> Column:
    return _col(c).ilike(like_pattern(text))
