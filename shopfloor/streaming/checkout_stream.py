"""Checkout as a continuous job: baskets stream in, and so may deliveries and stock forms.

The three sources form one stream of events. Spark's streaming state remembers
which events have come, so a repeated one is dropped however late it comes,
and a batch looks up only the events it holds. Each batch takes the stock that
the batch before left, lets the changes take effect between the baskets by
their times, and writes its receipts, lines, decisions, rejects, sale prices
and the new stock under its number (see `shopfloor.streaming.batches`). A
batch that Spark repeats after a stop finds itself done and changes nothing.

Events may arrive late. With a `lateness`, a batch leaves alone what is newer
than the newest basket less that time, and a later batch or `settle_waiting`
settles it in its proper place. What comes later still meets the stock left then.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators.checkout import checkout
from shopfloor.operators.keys import next_key, receipt_number_base
from shopfloor.operators.live_stock import sales_ledger, stock_changes, without_effect
from shopfloor.plans.joins import shuffle_join
from shopfloor.plans.session import checkpoint_dir
from shopfloor.sources.tables import BASKETS, DELIVERIES, FORM_POSTS, STORE_PRODUCT, Shop
from shopfloor.streaming import batches

#: Each source with its schema, its key and the time at which a row takes effect.
SOURCES = {"baskets": (BASKETS, "basket_id", "ts"), "deliveries": (DELIVERIES, "seq", None),
           "form_posts": (FORM_POSTS, "seq", "posted_at")}
EVENT = ["source", "key", "at", *SOURCES]


@dataclass(frozen=True)
class LiveShop:
    """The shop's tables at the start, the folder of results, and how the stream treats time."""

    shop: Shop
    state: str
    lateness: str = "0 seconds"
    delivered_at: str = "2027-01-04"


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single local file as a glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return path + "*"
    return path


def events(rows: DataFrame, source: str, delivered_at: str) -> DataFrame:
    """Rows of one source as events; deliveries all take effect at `delivered_at`."""
    _, key, at = SOURCES[source]
    return rows.select(
        F.lit(source).alias("source"), F.col(key).alias("key"),
        (F.lit(delivered_at).cast("timestamp_ntz") if at is None else F.col(at)).alias("at"),
        *[(F.struct("*") if name == source else F.lit(None).cast(schema)).alias(name)
          for name, (schema, _, _) in SOURCES.items()])


def _settle(live: LiveShop, batch: int, before: int | None, arrived: DataFrame | None) -> None:
    """Settle what `before` left waiting and what arrived; without arrivals, all that waits."""
    spark, state = live.shop.spark, live.state
    checkpoint_dir(spark)
    if before is None:
        stock, waiting = live.shop.store_product, None
        counters = spark.range(1).select(receipt_number_base(live.shop.receipt).alias("receipt_base"),
                                         next_key(live.shop.receipt_item, "id").alias("line_base")).first()
    else:
        stock = batches.read(spark, state, "store_product", before)
        waiting = batches.read(spark, state, "waiting", before)
        counters = batches.read(spark, state, "counters", before).first()
    receipt_base, line_base = (F.lit(counters[name]) for name in ("receipt_base", "line_base"))
    every = waiting if arrived is None else arrived if waiting is None else waiting.unionByName(arrived)
    every = every.checkpoint()
    ready = F.lit(True)
    if arrived is not None:
        newest = every.filter("source = 'baskets'").select(F.max("at") - F.expr(f"INTERVAL {live.lateness}")).first()[0]
        ready = F.coalesce(F.col("at") <= F.lit(newest).cast("timestamp_ntz"), F.lit(False))
    baskets, deliveries, forms = (every.filter(ready & (F.col("source") == name)).select(f"{name}.*") for name in SOURCES)
    changed = not every.filter(ready & (F.col("source") != "baskets")).isEmpty()
    if changed:  # kept apart from the baskets, as many later steps read them
        deliveries, forms = deliveries.checkpoint(), forms.checkpoint()
    shop = live.shop.replace(store_product=stock, deliveries=deliveries, form_posts=forms)
    steps, malformed = stock_changes(shop, live.delivered_at)
    if changed:
        steps = steps.checkpoint()
    result = checkout(shop, baskets, receipt_base=receipt_base, line_base=line_base, stock=stock,
                      steps=steps if changed else None)
    lines = result.new_lines.checkpoint()
    number = F.substring("receipt_number", 2, 64).cast("long")
    counters = spark.range(1).select(
        F.greatest(result.new_receipts.select(F.max(number)).scalar(), receipt_base).cast("long").alias("receipt_base"),
        F.coalesce(lines.select(F.max("id") + 1).scalar(), line_base).cast("long").alias("line_base"))
    refused = malformed.unionByName(without_effect(shop, steps, result.periods)) if changed else malformed
    decisions = shuffle_join(result.decisions, baskets.select("basket_id", "ts"), "basket_id")
    tables = {"store_product": result.stock, "waiting": every.filter(~ready), "counters": counters,
              "receipt": result.new_receipts, "receipt_item": lines, "checkout_decisions": decisions,
              "rejected_baskets": result.rejected, "rejected_changes": refused}
    if changed:
        tables["sales"] = sales_ledger(lines, result.new_receipts, steps, result.periods)
    batches.write(spark, state, batch, tables)


def settle_batch(live: LiveShop, arrived: DataFrame, number: int) -> None:
    """Settle the stream's batch `number`, once."""
    spark, batch = live.shop.spark, 2 * number  # odd numbers are those of settle_waiting
    if batches.done(spark, live.state, batch) is None:
        before = [b for b in (batch - 1, batch - 2) if b >= 0 and batches.done(spark, live.state, b) is not None]
        _settle(live, batch, before[0] if before else None, arrived)


def settle_waiting(live: LiveShop) -> None:
    """Settle what the stopped stream still holds back for late arrivals."""
    finished = batches.done(live.shop.spark, live.state)
    last = None if finished is None else finished.agg(F.max("batch")).first()[0]
    if last is not None and not batches.read(live.shop.spark, live.state, "waiting", last).isEmpty():
        _settle(live, last + 1, last, None)


def start_checkout_stream(live: LiveShop, sources: dict[str, str], checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over folders of files by source; `baskets` is needed, the others are not.

    Results accumulate in `live.state`, progress in `checkpoint`.
    """
    spark, stream = live.shop.spark, None
    for name, path in sources.items():
        reader = spark.readStream.schema(SOURCES[name][0])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = events(reader.parquet(stream_source_path(path)), name, live.delivered_at)
        stream = rows if stream is None else stream.unionByName(rows)
    writer = (stream.dropDuplicates(["source", "key"]).writeStream
              .foreachBatch(lambda arrived, number: settle_batch(live, arrived, number))
              .option("checkpointLocation", checkpoint).queryName(f"checkout-{uuid.uuid4().hex[:8]}"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_shop(live: LiveShop) -> Shop:
    """The shop after the stream's last batch."""
    spark, finished = live.shop.spark, batches.done(live.shop.spark, live.state)
    if finished is None:
        return live.shop
    last = finished.agg(F.max("batch")).first()[0]
    return live.shop.replace(
        store_product=batches.read(spark, live.state, "store_product", last).select(*STORE_PRODUCT.names),
        **{name: live.shop.table(name).unionByName(batches.read(spark, live.state, name))
           for name in ("receipt", "receipt_item")})


def decisions(live: LiveShop) -> DataFrame:
    """What became of every basket so far: basket_id, ts, accepted, receipt_number, card_number."""
    found = batches.read(live.shop.spark, live.state, "checkout_decisions")
    return found if found is not None else live.shop.spark.createDataFrame(
        [], "basket_id long, accepted boolean, receipt_number string, card_number string, ts timestamp_ntz")


def run_stream(spark: SparkSession, root: str, *sources: str, lateness: str = "0 seconds",
               paths: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> LiveShop:
    """Stream the tables `sources` of the folder `root`, or the `paths` given, until all is settled.

    Results and progress go to a new folder inside the cluster's checkpoint folder.
    """
    base = f"{checkpoint_dir(spark).rstrip('/')}/checkout-stream-{uuid.uuid4().hex}"
    live = LiveShop(Shop.open(spark, root), f"{base}/state", lateness)
    paths = {name: f"{root.rstrip('/')}/{name}.parquet" for name in sources} | (paths or {})
    start_checkout_stream(live, paths, f"{base}/checkpoint",
                          max_files_per_trigger=max_files_per_trigger).awaitTermination()
    settle_waiting(live)
    return live
