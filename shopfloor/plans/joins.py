"""Join helpers for keys that are often NULL, and for tables that only look small.

A left join shuffles rows by key, and every row with a NULL key lands in
the same partition although it can never match. Receipts without a loyalty
card are about a third of all receipts, so here such rows skip the join and
are appended with NULL columns from the other side.

Spark judges a table by its compressed files. Baskets of a few megabytes on disk
take twenty times as much as rows, which the driver would collect and send
whole to every executor. Tables that grow with the sales are shuffled instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_join(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """`left.join(right, key, how)`, with the rows of both sides dealt to the tasks by key."""
    return left.join(right.hint("merge"), key, how)


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """`left.join(right, key, "left")`, with NULL-key rows kept out of the shuffle."""
    matched = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    extra = [f for f in right.schema.fields if f.name != key]
    unmatched = left.filter(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unmatched)
