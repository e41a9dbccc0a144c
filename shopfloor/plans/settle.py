"""Exact first-come-first-served admission against limited capacities, in parallel.

Requests arrive in a total order. Each demands amounts of some resources (a
basket demands units of UPCs; a new employee row demands its id and its
email, each of capacity one). A request is accepted when, on every resource,
its demand plus that of the earlier *accepted* requests fits the capacity;
a rejected request uses nothing, so a later one may still fit. One running
sum over all requests would be wrong, because it charges rejected requests.

Undecided requests are cut into blocks of bounded size along the order. Each
block is walked through in one task, with the least and the most that may be
left of every resource when the block begins:

1. a request is rejected if some demand exceeds the most that can be left;
2. it is accepted if every demand fits the least that can be left;
3. else it stays open, and the later ones must reckon with it.

Nothing before the first block is open, so all of it is decided, and a block
decides whole chains of requests that wait for each other. What stays open is
cut into fewer blocks and walked through again. An accepted request left room
for every earlier open one, so its demand can be taken off the capacity at
once. Resources whose total demand fits are never binding and are left out up
front, and each round's state is checkpointed to keep the plan short.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.plans.joins import shuffle_join
from shopfloor.plans.ordering import BLOCK, tag_blocks
from shopfloor.plans.session import checkpoint_dir


log = logging.getLogger(__name__)

#: Demands that one task walks through; at about 100 bytes each, a block takes some 20 MB.
BLOCK_ROWS = 200_000


class Level:
    """The least and the most that can be left of a resource."""

    def __init__(self, least: int, most: int):
        self.least, self.most = least, most

    def enter(self, period: int) -> None:
        """Go on to a later period; a plain capacity has one only."""

    def take(self, amount: int, certain: bool) -> None:
        self.least -= amount
        if certain:
            self.most -= amount


def walk(demands: Iterable[tuple], levels: dict[str, Level]) -> list[tuple]:
    """Decide demands (key, resource, amount, period) in order: (key, accepted) of every request that can be."""
    decided, nothing = [], Level(0, 0)
    for key, group in groupby(demands, itemgetter(0)):
        wanted = [(levels.get(resource, nothing), amount, period) for _, resource, amount, period in group]
        for level, _, period in wanted:
            level.enter(period)
        if any(amount > level.most for level, amount, _ in wanted):
            decided.append((key, False))
            continue
        fits = all(amount <= level.least for level, amount, _ in wanted)
        for level, amount, _ in wanted:
            level.take(amount, fits)
        if fits:
            decided.append((key, True))
    return decided


def cut_blocks(undecided: DataFrame, order: Sequence[str]) -> DataFrame | None:
    """Undecided demands tagged with blocks of about BLOCK_ROWS along the order; None if there are none."""
    rows = undecided.count()
    return tag_blocks(undecided, order, -(-rows // BLOCK_ROWS)) if rows else None


def walk_blocks(blocks: DataFrame, begun: DataFrame, order: Sequence[str], key: str,
                level: Callable[..., Level]) -> DataFrame:
    """Walk through all blocks side by side: (key, accepted) of the requests decided.

    blocks: (key, resource, amount, period, *order) from `cut_blocks`.
    begun: for each block and resource the values that `level` makes a Level from.
    """
    order, values = list(order), [c for c in begun.columns if c not in (BLOCK, "resource")]

    def settle(demands: pd.DataFrame, begun: pd.DataFrame) -> pd.DataFrame:
        levels = {resource: level(*row) for resource, *row in zip(begun["resource"], *[begun[c] for c in values])}
        demands = demands.sort_values([*order, key] if key not in order else order)
        rows = zip(*[demands[c].tolist() for c in (key, "wanted", "amount", "period")])
        return pd.DataFrame(walk(rows, levels), columns=[key, "accepted"])

    kind = blocks.schema[key].dataType.simpleString()
    demands = blocks.select(F.col(BLOCK).alias("_walked"), F.col("resource").alias("wanted"),
                            *dict.fromkeys([key, "amount", "period", *order]))
    return (demands.groupBy("_walked").cogroup(begun.groupBy(BLOCK))
            .applyInPandas(settle, f"{key} {kind}, accepted boolean"))


def settle_in_order(requests: DataFrame, demands: DataFrame, capacity: DataFrame,
                    order: Sequence[str], key: str = "request_id") -> DataFrame:
    """Decide every request: (key, accepted).

    requests: one row per `key` with the `order` columns (unique order).
    demands: (key, resource, amount), amount > 0; several rows per key and
        resource are summed.
    capacity: (resource, capacity); resources absent have capacity 0.
    """
    order = list(order)
    carried = [key] + [c for c in order if c != key]
    checkpoint_dir(requests.sparkSession)
    need = (demands.groupBy(key, "resource").agg(F.sum("amount").alias("amount")))
    cap = capacity.groupBy("resource").agg(F.sum("capacity").alias("capacity"))
    pairs = shuffle_join(shuffle_join(need, requests.select(*carried), key), cap, "resource", "left")
    pairs = pairs.withColumn("capacity", F.coalesce("capacity", F.lit(0))).checkpoint(eager=True)

    # A demand beyond the whole capacity can never be met.
    hopeless = pairs.filter(F.col("amount") > F.col("capacity")).select(key).distinct()
    # Resources whose total demand fits never bind.
    hopeful = shuffle_join(pairs, hopeless, key, "left_anti")
    contested = (hopeful.groupBy("resource")
                 .agg(F.sum("amount").alias("_total"), F.first("capacity").alias("_cap"))
                 .filter(F.col("_total") > F.col("_cap"))
                 .select("resource"))
    live = shuffle_join(hopeful, contested, "resource", "left_semi")

    # status: U undecided, A accepted, R rejected.
    state = live.withColumn("status", F.lit("U")).withColumn("period", F.lit(0)).checkpoint(eager=True)
    rounds = 0
    while (blocks := cut_blocks(state.filter("status = 'U'"), order)) is not None:
        rounds += 1
        taken = F.coalesce(F.sum(F.when(F.col("status") == "A", F.col("amount"))), F.lit(0))
        left = state.groupBy("resource").agg((F.first("capacity") - taken).cast("long").alias("most"))
        earlier = Window.partitionBy("resource").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        claimed = blocks.groupBy("resource", BLOCK).agg(F.sum("amount").alias("_claimed")).withColumn(
            "_claimed", F.coalesce(F.sum("_claimed").over(earlier), F.lit(0)))
        begun = shuffle_join(claimed, left, "resource").select(
            BLOCK, "resource", (F.col("most") - F.col("_claimed")).cast("long").alias("least"), "most")
        verdict = walk_blocks(blocks, begun, order, key, Level).select(
            key, F.when(F.col("accepted"), "A").otherwise("R").alias("_new"))
        state = (shuffle_join(state, verdict, key, "left")
                 .withColumn("status", F.coalesce("_new", "status")).drop("_new")
                 .checkpoint(eager=True))
    log.info("settled in %d rounds", rounds)
    rejected = (hopeless.unionByName(state.filter(F.col("status") == "R").select(key))
                .distinct().withColumn("_rej", F.lit(True)))
    return (shuffle_join(requests.select(key).distinct(), rejected, key, "left")
            .select(key, F.col("_rej").isNull().alias("accepted"))
            .checkpoint(eager=True))
