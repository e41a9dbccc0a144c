"""Shards of equal size on a consistent-hash ring with virtual nodes and bounded loads.

Each shard has many virtual nodes on the ring, and a document belongs to the
next node clockwise from its own hash. Every node has room for its share of
the rows, in proportion to the stretch it serves. What exceeds the room
continues clockwise to the next node with room left, so shards end up equal,
most documents stay where their hash puts them, and another shard moves few.

Which rows move where follows from counts per node alone. That table has as
many rows as there are virtual nodes, whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.texts import documents
from shopfloor.plans.ordering import number_rows
from shopfloor.plans.session import checkpoint_dir

CELL_BITS = 14
NODES_PER_SHARD = 64


def ring(spark: SparkSession, shards: int, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """(cell, node, shard): which virtual node serves each of the ring's cells.

    A node is named by the cell it sits in. Of nodes in one cell, one counts.
    """
    ids = spark.range(shards * nodes).select(
        F.floor(F.col("id") / nodes).cast("int").alias("shard"),
        F.shiftrightunsigned(F.xxhash64(F.lit("node"), F.col("id")), 64 - CELL_BITS).alias("cell"))
    taken = ids.groupBy("cell").agg(F.min("shard").alias("shard"))
    around = Window.orderBy(F.desc("turn"), F.desc("cell"))
    # The ring twice over, so that the last cells find the first node.
    cells = spark.range(2 << CELL_BITS).select((F.col("id") % (1 << CELL_BITS)).alias("cell"),
                                               (F.col("id") >= 1 << CELL_BITS).alias("turn"))
    found = F.when(F.col("shard").isNotNull(), F.struct(F.col("cell").alias("node"), "shard"))
    return (cells.join(taken, "cell", "left")
            .withColumn("by", F.last(found, True).over(around))
            .filter("not turn").select("cell", "by.node", "by.shard"))


def _rooms(served: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """Per node: the rows whose hash leads there, its room, and its first slot in the shard."""
    total = F.sum("rows").over(Window.partitionBy())
    size = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    upto = Window.partitionBy("shard").orderBy("node")
    cells = F.sum("cells").over(Window.partitionBy("shard"))
    last = F.floor(F.col("size") * F.col("upto") / F.col("of"))
    first = F.floor(F.col("size") * (F.col("upto") - F.col("cells")) / F.col("of"))
    nodes = (served.groupBy("node", "shard").agg(F.count("*").alias("cells"))
             .join(counts, "node", "left").fillna(0, ["rows"]))
    return (nodes.withColumn("size", size).withColumn("upto", F.sum("cells").over(upto))
            .withColumn("of", cells)
            .select("node", "shard", "rows", (last - first).alias("room"), first.alias("base")))


def _moves(rooms: DataFrame) -> DataFrame:
    """(home, pieces): for each node, which of its rows go to which shard and slots.

    Rows beyond a node's room queue up clockwise. The queue is empty after the
    node where the balance of rows and rooms so far is lowest; counted from
    there, the k-th row that moves takes the k-th free place.
    """
    whole, so_far = Window.partitionBy(), Window.partitionBy().orderBy("node")
    stay = F.least("rows", "room")
    start = F.min(F.struct("balance", "node")).over(whole)["node"]
    turned = (rooms.withColumn("stay", stay)
              .withColumn("balance", F.sum(F.col("rows") - F.col("room")).over(so_far))
              .withColumn("start", start)
              .withColumn("place", F.struct(F.col("node") <= F.col("start"), F.col("node")))
              .withColumn("leave", F.col("rows") - F.col("stay"))
              .withColumn("free", F.col("room") - F.col("stay")))
    around = Window.partitionBy().orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    turned = (turned.withColumn("leave_at", F.coalesce(F.sum("leave").over(around), F.lit(0)))
              .withColumn("free_at", F.coalesce(F.sum("free").over(around), F.lit(0))))
    leaving = turned.filter("leave > 0").select(
        F.col("leave_at").alias("at"),
        F.struct("node", (F.col("stay") - F.col("leave_at")).alias("less")).alias("source"),
        F.lit(None).alias("target"))
    free = turned.filter("free > 0").select(
        F.col("free_at").alias("at"), F.lit(None).alias("source"),
        F.struct("shard", (F.col("base") + F.col("stay") - F.col("free_at")).alias("less")).alias("target"))
    steps = Window.partitionBy().orderBy("at")
    pieces = (leaving.unionByName(free).groupBy("at")
              .agg(F.max("source").alias("source"), F.max("target").alias("target"))
              .select("at", F.last("source", True).over(steps).alias("source"),
                      F.last("target", True).over(steps).alias("target"))
              .select(F.col("source.node").alias("home"),
                      (F.col("at") + F.col("source.less")).alias("begin"), F.col("target.shard"),
                      (F.col("target.less") - F.col("source.less")).alias("offset")))
    own = turned.filter("stay > 0").select(
        F.col("node").alias("home"), F.lit(0).cast("long").alias("begin"), "shard",
        F.col("base").alias("offset"))
    return (own.unionByName(pieces).groupBy("home")
            .agg(F.array_sort(F.collect_list(F.struct("begin", "shard", "offset"))).alias("pieces")))


def assign(docs: DataFrame, key: Column, shards: int, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """docs with `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard).

    Shards differ by at most one row. `key` places a row on the ring; equal
    and null keys are placed together and still spread over shards where they
    exceed a node's room. Columns named shard or slot are replaced. An empty
    table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    served = F.broadcast(ring(docs.sparkSession, shards, nodes).checkpoint())  # 2 ** CELL_BITS rows
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    hashed = docs.select(F.struct(*kept).alias("row"), F.xxhash64(key).alias("hash"))
    placed = (hashed.withColumn("cell", F.shiftrightunsigned("hash", 64 - CELL_BITS))
              .join(served.select("cell", "node"), "cell").select("row", "hash", "node"))
    numbered = number_rows(placed, ["hash"], start=0, name="n", keys=["node"])
    counts = (hashed.groupBy(F.shiftrightunsigned("hash", 64 - CELL_BITS).alias("cell")).count()
              .join(served, "cell").groupBy("node").agg(F.sum("count").alias("rows")))
    moves = F.broadcast(_moves(_rooms(served, counts, shards).checkpoint()))  # at most 3 rows for each node
    piece = F.element_at(F.filter("pieces", lambda p: p["begin"] <= F.col("n")), -1)
    return (numbered.join(moves, F.col("node") == F.col("home"))
            .select("row.*", "n", piece.alias("piece"))
            .select(*kept, F.col("piece.shard").alias("shard"),
                    (F.col("n") + F.col("piece.offset")).alias("slot")))


def assign_in_order(docs: DataFrame, key: Column, shards: int, place: str) -> DataFrame:
    """docs with `shard` as `assign` gives it, and `slot` in the order of the column `place`.

    `place` must differ in every row and be stored, not computed anew at each
    reading. It is dropped.
    """
    dealt = assign(docs.select(place, key.alias("key")), F.col("key"), shards).select(place, "shard")
    slots = number_rows(dealt, [place], start=0, name="slot", keys=["shard"])
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return docs.select(*kept).join(slots, place).select(*[c for c in kept if c != place], "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards whose numbers of rows differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign(docs, F.col("doc_id"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
