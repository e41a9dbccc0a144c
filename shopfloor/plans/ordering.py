"""Order-dependent computations that stay distributed: numbering and running sums.

A global `row_number()` or a running sum over one big window runs in a
single task, and a window partitioned by a hot key puts that key in one task.
Both are avoided here: rows are range-partitioned on the full ordering, so a
hot key spreads over several blocks, and adaptive execution merges blocks that
turn out small. Each block is tagged with its partition id and checkpointed,
which makes the tags stable on recomputation. Per-block totals (at most one
row per key and block) give each block's offset, and a window inside the block
finishes the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.plans.session import checkpoint_dir

BLOCK = "_block"


def tag_blocks(df: DataFrame, order: Sequence[str | Column], number: int | None = None) -> DataFrame:
    """Range-partition by `order`, into `number` blocks if given, tag rows with their block, and checkpoint the result."""
    checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(*(() if number is None else (number,)), *order)
            .withColumn(BLOCK, F.spark_partition_id())
            .checkpoint(eager=True))


def running_sums(df: DataFrame, order: Sequence[str], values: dict[str, str | Column],
                 keys: Sequence[str] = (), inclusive: bool = True,
                 tagged: bool = False) -> DataFrame:
    """Add running sums of `values` within each `keys` group, in `order`.

    `values` maps an output column to the column summed. With `inclusive`
    the current row counts; otherwise the sum covers earlier rows only.
    `order` must make rows unique within a group. Pass `tagged=True` when
    `df` already came from `tag_blocks` on the same keys and order.
    """
    keys = list(keys)
    src = {out: (F.col(v) if isinstance(v, str) else v) for out, v in values.items()}
    base = df if tagged else tag_blocks(df, [*keys, *order])
    base = base.select("*", *[F.coalesce(c, F.lit(0)).alias(f"_v_{out}") for out, c in src.items()])

    per_block = base.groupBy(*keys, BLOCK).agg(
        *[F.sum(f"_v_{out}").alias(f"_t_{out}") for out in src])
    earlier_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(BLOCK).alias("_b"),
        *[F.coalesce(F.sum(f"_t_{out}").over(earlier_blocks), F.lit(0)).alias(f"_o_{out}")
          for out in src])

    end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(BLOCK, *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    same = F.col(BLOCK) == F.col("_b")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = base.join(offsets, same, "inner")
    return joined.select(
        *[c for c in df.columns if c != BLOCK],
        *[(F.col(f"_o_{out}") + F.coalesce(F.sum(f"_v_{out}").over(in_block), F.lit(0)))
          .alias(out) for out in src])


def number_rows(df: DataFrame, order: Sequence[str], start: Column | int = 1,
                name: str = "n", keys: Sequence[str] = ()) -> DataFrame:
    """Consecutive numbers start, start+1, ... in `order` (within each `keys` group)."""
    counted = running_sums(df, order, {name: F.lit(1)}, keys=keys, inclusive=True)
    first = start if isinstance(start, Column) else F.lit(start)
    return counted.withColumn(name, (F.col(name) - 1 + first).cast("long"))
