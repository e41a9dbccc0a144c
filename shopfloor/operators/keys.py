"""Allocation of new keys for whole batches of new rows.

The shop allocates keys one at a time from the current maximum. Here a
batch gets consecutive keys in a given order in one Spark job: the base is a
scalar subquery over the existing table and the offsets come from the
distributed numbering of `shopfloor.plans.ordering`, so no global window
gathers the batch into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.plans.ordering import number_rows
from shopfloor.plans.session import checkpoint_dir
from shopfloor.sources.tables import Shop

RECEIPT_NUMBER_TEXT = r"^R[0-9]+\z"
# First UPC issued when the stock holds none that is purely numeric.
FIRST_UPC = 100000000000
# Loyalty-card numbers are NNNN-NNNN with each half in 1000..9999.
CARD_HALF_LOW, CARD_HALF_COUNT = 1000, 9000
CARD_SPACE = CARD_HALF_COUNT * CARD_HALF_COUNT
# Multiplier and offset of the permutation that spreads issued card numbers;
# the multiplier is coprime with the size of the number space.
CARD_STRIDE, CARD_OFFSET = 48271, 1234567


def next_key(table: DataFrame, key: str) -> Column:
    """max(key) + 1 over the table (1 for an empty table), as a scalar subquery."""
    return table.select((F.coalesce(F.max(key), F.lit(0)) + 1).cast("long")).scalar()


def assign_ids(rows: DataFrame, existing: DataFrame, key: str, order: Sequence[str],
               name: str | None = None) -> DataFrame:
    """Consecutive keys from max(existing key) + 1, in `order`."""
    return number_rows(rows, order, start=next_key(existing, key), name=name or key)


def receipt_number_base(receipts: DataFrame) -> Column:
    """The largest number among receipt numbers 'R' + digits (0 if none), as a scalar.

    Legacy numbers with other shapes are skipped.
    """
    digits = F.when(F.col("receipt_number").rlike(RECEIPT_NUMBER_TEXT),
                    F.substring("receipt_number", 2, 64).try_cast("long"))
    return receipts.select(F.coalesce(F.max(digits), F.lit(0)).cast("long")).scalar()


def assign_receipt_numbers(rows: DataFrame, receipts: DataFrame, order: Sequence[str],
                           base: Column | None = None) -> DataFrame:
    """'R' followed by base + k for the k-th row in `order` (k from 1)."""
    start = (base if base is not None else receipt_number_base(receipts)) + 1
    numbered = number_rows(rows, order, start=start, name="_receipt_seq")
    return numbered.withColumn("receipt_number",
                               F.concat(F.lit("R"), F.col("_receipt_seq").cast("string"))
                               ).drop("_receipt_seq")


def resolve_upcs(shop: Shop, product_ids: DataFrame | None = None) -> DataFrame:
    """For each product: its stock row with the smallest UPC, or a fresh UPC.

    A product without stock gets B + k (k from 0 by ascending id), where B is
    the textually largest existing UPC + 1 when that UPC is all digits, else
    100000000000 (also for empty stock).
    """
    ids = (shop.product.select(F.col("id").alias("product_id")) if product_ids is None
           else product_ids.select("product_id")).distinct()
    stock = shop.store_product
    first = (stock.groupBy("product_id")
             .agg(F.min(F.struct("upc", "price", "expiration_date", "is_promotional"))
                  .alias("_s")))
    known = ids.join(first, "product_id").select(
        "product_id", F.lit(True).alias("exists"), "_s.upc", "_s.price", "_s.expiration_date",
        "_s.is_promotional")
    top = stock.select(F.max("upc")).scalar()
    base = F.when(top.rlike(r"^[0-9]+\z"), top.try_cast("decimal(38,0)") + 1).otherwise(
        F.lit(FIRST_UPC).cast("decimal(38,0)"))
    fresh = number_rows(ids.join(first, "product_id", "left_anti"), ["product_id"], start=0,
                        name="_k")
    fresh = fresh.select(
        "product_id", F.lit(False).alias("exists"),
        (base + F.col("_k")).cast("decimal(38,0)").cast("string").alias("upc"),
        F.lit(None).cast(stock.schema["price"].dataType).alias("price"),
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(None).cast("boolean").alias("is_promotional"))
    return known.unionByName(fresh)


def card_number_of(index: Column) -> Column:
    """The card number at a position of the spread-out sequence of all card numbers."""
    v = F.pmod(index * F.lit(CARD_STRIDE) + F.lit(CARD_OFFSET), F.lit(CARD_SPACE))
    hi = (F.floor(v / CARD_HALF_COUNT) + CARD_HALF_LOW).cast("long")
    lo = (F.pmod(v, F.lit(CARD_HALF_COUNT)) + CARD_HALF_LOW).cast("long")
    return F.concat(hi.cast("string"), F.lit("-"), lo.cast("string"))


def card_number_of_index(index: int) -> str:
    """The same mapping as `card_number_of`, for one position, on the driver."""
    v = (index * CARD_STRIDE + CARD_OFFSET) % CARD_SPACE
    return f"{v // CARD_HALF_COUNT + CARD_HALF_LOW}-{v % CARD_HALF_COUNT + CARD_HALF_LOW}"


def assign_card_numbers(rows: DataFrame, cards: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give each row an unused card number, distinct across the batch.

    Candidates are the first positions of a fixed permutation of all
    81,000,000 numbers. A candidate batch a little larger than the request
    is checked against the cards: the card numbers are joined to the
    candidates (the small side, which adaptive execution can broadcast), and
    the batch doubles until enough candidates are free. Rows and free
    candidates are then paired by rank.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n_rows = rows.count()
    if n_rows == 0:
        return rows.withColumn("card_number", F.lit(None).cast("string"))
    existing = cards.select("card_number")
    wanted = n_rows * 2 + 1000
    while True:
        wanted = min(wanted, CARD_SPACE)
        candidates = spark.range(wanted).select(
            F.col("id").alias("_pos"), card_number_of(F.col("id")).alias("card_number"))
        taken = existing.join(candidates.select("card_number"), "card_number").distinct()
        free = candidates.join(taken, "card_number", "left_anti").checkpoint(eager=True)
        if free.count() >= n_rows:
            break
        if wanted == CARD_SPACE:
            raise ValueError("not enough free card numbers")
        wanted *= 2
    free = number_rows(free, ["_pos"], start=1, name="_rank").select("_rank", "card_number")
    ranked = number_rows(rows, order, start=1, name="_rank")
    return ranked.join(free, "_rank").drop("_rank")


RESOLVE_UPCS_SQL = """
WITH first AS (
  SELECT product_id, min(upc) AS upc FROM store_product GROUP BY product_id),
base AS (
  SELECT CASE WHEN regexp_full_match(max(upc), '[0-9]+') THEN CAST(max(upc) AS HUGEINT) + 1
              ELSE 100000000000 END AS b
  FROM store_product),
fresh AS (
  SELECT p.id AS product_id,
         row_number() OVER (ORDER BY p.id) - 1 AS k
  FROM (SELECT DISTINCT id FROM product) p
  WHERE NOT EXISTS (SELECT 1 FROM store_product s WHERE s.product_id = p.id))
SELECT p.id AS product_id, true AS exists, s.upc, s.price, s.expiration_date, s.is_promotional
FROM (SELECT DISTINCT id FROM product) p
JOIN first f ON f.product_id = p.id
JOIN store_product s ON s.upc = f.upc
UNION ALL
SELECT f.product_id, false, CAST((SELECT b FROM base) + f.k AS VARCHAR),
       CAST(NULL AS DECIMAL(12,2)), CAST(NULL AS DATE), CAST(NULL AS BOOLEAN)
FROM fresh f
"""
