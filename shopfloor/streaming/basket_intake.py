"""Checkout baskets as the tills post them: a stream of JSON texts turned into basket lines.

Each message travels with its basket_id. The lines of usable messages and the
unusable messages go to one Parquet sink, partitioned by `usable`, so what
can't be used lies aside with its text and reason. Spark's streaming state drops
messages that come again, and its file sink counts every batch once, also
after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MESSAGES = "basket_id long, message string"
LINES = ("basket_id long, line_no long, card_number string, upc string, quantity long, reason string, "
         "message string, usable boolean")
BASKET = "struct<card_number: string, items: array<struct<upc: string, quantity: bigint>>>"


def message_lines(messages: DataFrame) -> DataFrame:
    """One row per posted item of messages(basket_id, message), or one row with a reason.

    'malformed' is a text that isn't one complete JSON object, 'empty' one
    without items. Items stand in posted order, from 1, with their values as posted.
    """
    # Inside an object of our own, text after the end of the message can't go unnoticed.
    wrapped = F.concat(F.lit('{"basket":'), "message", F.lit(',"complete":true}'))
    read = messages.withColumn("m", F.from_json(wrapped, f"basket {BASKET}, complete boolean"))
    basket = F.col("m.basket")
    is_object = F.col("message").rlike(r"^\s*\{") & F.col("m.complete") & basket.isNotNull()
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), "malformed")
              .when(F.coalesce(F.size(basket["items"]), F.lit(0)) <= 0, "empty"))
    rows = read.select("basket_id", "message", basket.alias("basket"), reason.alias("reason"))
    items = F.when(F.col("reason").isNull(), F.col("basket.items"))
    return rows.select("basket_id", "message", "basket", "reason", F.posexplode_outer(items).alias("pos", "item")).select(
        "basket_id", F.coalesce(F.col("pos") + 1, F.lit(0)).cast("long").alias("line_no"),
        F.when(F.col("reason").isNull(), F.col("basket.card_number")).alias("card_number"), "item.upc", "item.quantity",
        "reason", F.when(F.col("reason").isNotNull(), F.col("message")).alias("message"),
        F.col("reason").isNull().alias("usable"))


def start_intake(spark: SparkSession, source: str, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Stream the Parquet files of messages in the folder `source` to the folder `out`."""
    messages = spark.readStream.schema(MESSAGES).parquet(source).dropDuplicates(["basket_id"])
    writer = (message_lines(messages).writeStream.format("parquet").partitionBy("usable")
              .option("path", out).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def taken_in(spark: SparkSession, out: str) -> DataFrame:
    """All lines and unusable messages so far."""
    return spark.read.schema(LINES).parquet(out)
