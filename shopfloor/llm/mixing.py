"""Mix sources to target weights by proportionate-fair scheduling of blocks.

The output is a row of slots that each take one block of a source's rows. A
source with share w of the weights may place its block i no earlier than slot
i/w and must have placed it by slot (i+1)/w. Serving the block with the
earliest deadline among those released keeps every source less than one block
from its share of the slots so far, at every point and however long the mix.

Releases and deadlines are computed in whole numbers from the exact weights.
The schedule holds one row for each block, and making it takes memory for one
block of each source. Each row finds its slot by its number in its source.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.texts import documents
from shopfloor.plans.ordering import number_rows

BLOCK_ROWS = 16
BLOCKS_IN_BATCH = 50_000
#: From here on, blocks of sources with next to no weight follow each other without waiting.
LAST_WAIT = 1 << 62


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """(source, number of its block, slot) in the order of slots, earliest deadline first.

    Slots that belong to a source without blocks left stay empty when no
    other block is released.
    """
    exact = [Fraction(w) for w in weights]
    unit = lcm(*(w.denominator for w in exact))
    parts = [int(w * unit) for w in exact]
    total = sum(parts)
    waiting = [(0, k, 0) for k, n in enumerate(blocks) if n]
    ready, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, min(waiting[0][0], LAST_WAIT))
        while waiting and (waiting[0][0] <= slot or slot >= LAST_WAIT and not ready):
            _, k, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // parts[k]), k, i))
        _, k, i = heapq.heappop(ready)
        yield k, i, slot
        if i + 1 < blocks[k]:
            heapq.heappush(waiting, ((i + 1) * total // parts[k], k, i + 1))
        slot += 1


def tempered(rows: int, exponent: float = 0.5) -> float:
    """A weight with which large sources count for less than their size."""
    return rows ** exponent


def _plan(batches: Iterator[pa.RecordBatch], weights: Mapping[str, float] | None,
          block_rows: int) -> Iterator[pa.RecordBatch]:
    """The slot of every block of the sources in (source, rows)."""
    sources = sorted(((r["source"], r["rows"]) for b in batches for r in b.to_pylist()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: tempered(n) if weights is None else weights.get(s, 0) for s, n in sources}
    start = 0
    for group, by in (([s for s in sources if weight[s[0]] > 0], weight),
                      ([s for s in sources if not weight[s[0]] > 0], dict(sources))):
        rows, end = [], start
        for k, block, slot in schedule([by[s] for s, _ in group], [-(-n // block_rows) for _, n in group]):
            end = start + slot + 1
            rows.append((group[k][0], block, start + slot))
            if len(rows) == BLOCKS_IN_BATCH:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)
        start = end


def _batch(rows: list[tuple[str | None, int, int]]) -> pa.RecordBatch:
    served, turn, slot = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(served, pa.string()), pa.array(turn, pa.int64()),
                                       pa.array(slot, pa.int64())], ["served", "turn", "slot"])


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(doc_id, source, slot, slot_row): where each document goes in the mix.

    Ordering by slot, then slot_row, gives the mix. Every row gets one place.
    Without `weights`, every source has its tempered weight; null is a source
    like any other. A source that runs out leaves its later slots to others
    or empty, and the rest keep their proportions. Sources that `weights`
    leaves out follow after all others, in proportion to their rows. Within a
    source rows are shuffled by a hash of doc_id. An empty table gives no rows.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("doc_id").alias("shuffle"))
    numbered = number_rows(rows, ["shuffle", "doc_id"], start=0, name="n", keys=["source"])
    plan = (numbered.groupBy("source").agg(F.count("*").alias("rows")).repartition(1)  # one row for each source
            .mapInArrow(lambda batches: _plan(batches, weights, block_rows), "served string, turn long, slot long"))
    return (numbered.withColumn("block", F.floor(F.col("n") / block_rows))
            .join(plan, F.col("source").eqNullSafe(F.col("served")) & (F.col("block") == F.col("turn")))
            .select("doc_id", "source", "slot", (F.col("n") % block_rows).alias("slot_row")))


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The documents in the order of the mix, with `mix_place`, a number that grows in that order.

    No two rows have the same number, and it has gaps. Written out, the files
    in the order of their names hold the mix. Rows that share doc_id and
    source stay together.
    """
    keys = docs.select("doc_id", "source").distinct()
    places = mix(keys, weights).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "slot", "slot_row")
    placed = docs.select(F.struct("*").alias("row"), "doc_id", "source").join(
        places, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    return (placed.orderBy("slot", "slot_row")
            .select("row.*", F.monotonically_increasing_id().alias("mix_place")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix where large sources weigh less than their size."""
    return mix(documents(spark, folder))
