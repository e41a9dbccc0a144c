"""Checkout: settle posted baskets against shelf stock and record the sales.

Baskets are settled one after another by (ts, basket_id). A basket is
accepted or rejected whole. It is rejected when its till user is not a
cashier, when it has no items, when any quantity is not positive, or when on
some UPC its summed quantity exceeds the stock left by earlier *accepted*
baskets (an unknown UPC has stock 0). A rejected basket takes no stock, so
a later, smaller basket may still succeed.

That order dependence is settled exactly and in parallel by
`shopfloor.plans.settle`. Accepted baskets then get receipt numbers
'R' + (M + k) and their lines get ids from max id + 1, in settlement order,
with the distributed numbering of `shopfloor.plans.ordering`. Stock drops by
the units sold, and a row that a sale brings to zero is deleted.

All outputs are returned together, and `CheckoutResult.write` writes them to one
folder, so they become current together or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.validate import CASHIER
from shopfloor.operators.live_stock import closing_stock, settle_between_changes
from shopfloor.operators.keys import assign_receipt_numbers, next_key, receipt_number_base
from shopfloor.plans.joins import shuffle_join
from shopfloor.plans.ordering import number_rows
from shopfloor.plans.settle import settle_in_order
from shopfloor.sources.tables import RECEIPT, RECEIPT_ITEM, STORE_PRODUCT, Shop, write_change

ORDER = ["ts", "basket_id"]
DECISION_COLUMNS = ["basket_id", "accepted", "receipt_number", "card_number"]


@dataclass
class CheckoutResult:
    decisions: DataFrame      # basket_id, accepted, receipt_number, card_number
    new_receipts: DataFrame   # receipt rows of accepted baskets
    new_lines: DataFrame      # receipt_item rows of accepted baskets
    stock: DataFrame          # the full new store_product table
    rejected: DataFrame       # basket_id, reason
    periods: DataFrame | None = None  # stock rows between changes, when there were any

    def tables(self, shop: Shop) -> dict[str, DataFrame]:
        """The full new receipt, line and stock tables."""
        return {"receipt": shop.receipt.unionByName(self.new_receipts),
                "receipt_item": shop.receipt_item.unionByName(self.new_lines),
                "store_product": self.stock}

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the new stock table, the added receipts and lines, the decisions and the rejects to a new folder."""
        write_change(spark, folder, {"store_product": self.stock},
                     {"receipt": self.new_receipts, "receipt_item": self.new_lines,
                      "checkout_decisions": self.decisions, "rejected": self.rejected})


def basket_lines(baskets: DataFrame) -> DataFrame:
    """Posted items in posting order: (basket_id, pos, upc, quantity)."""
    return baskets.select("basket_id", F.posexplode("items").alias("pos", "_item")).select(
        "basket_id", "pos", F.col("_item.upc").alias("upc"),
        F.col("_item.quantity").alias("quantity"))


def deplete_stock(stock: DataFrame, sold: DataFrame, drop_sold_out: bool = True) -> DataFrame:
    """Subtract units sold per UPC; rows a sale brought to zero are deleted.

    Rows that were already at zero stay.
    """
    per_upc = sold.groupBy("upc").agg(F.sum("quantity").alias("_sold"))
    j = shuffle_join(stock, per_upc, "upc", "left")
    left = F.col("quantity") - F.coalesce(F.col("_sold"), F.lit(0))
    out = j.withColumn("quantity", left.cast("long"))
    if drop_sold_out:
        out = out.filter(~(F.col("_sold").isNotNull() & (F.col("_sold") > 0)
                           & (F.col("quantity") == 0)))
    return out.select(*[f.name for f in STORE_PRODUCT.fields])


def checkout(shop: Shop, baskets: DataFrame | None = None,
             receipt_base: Column | None = None, line_base: Column | None = None,
             stock: DataFrame | None = None, steps: DataFrame | None = None) -> CheckoutResult:
    """Settle baskets (copies of a basket_id count once) against the shop's stock.

    With `steps`, the changes made by `live_stock.stock_changes`, the stock also
    changes between baskets.

    `receipt_base` (largest receipt number so far), `line_base` (next line
    id) and `stock` default to values read from the shop tables; a stream
    passes the values left by its previous batch.
    """
    baskets = (shop.baskets if baskets is None else baskets).dropDuplicates(["basket_id"])
    stock = shop.store_product if stock is None else stock

    # Existence tests, so a key listed twice in a table cannot repeat a basket.
    emp = (shop.employee.groupBy(F.col("id").alias("employee_id"))
           .agg(F.bool_or(F.col("position") == F.lit(CASHIER)).alias("_cashier")))
    posted = baskets.select("basket_id", "employee_id", "ts", "card_number", "items").join(emp, "employee_id", "left")
    bad_qty = F.exists("items", lambda item: item["quantity"].isNull() | (item["quantity"] <= 0))
    reason = (F.when(~F.coalesce(F.col("_cashier"), F.lit(False)), F.lit("not a cashier"))
              .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit("no items"))
              .when(bad_qty, F.lit("quantity not positive")))
    # Copies are dropped once; validated heads and their lines are reused by every later step.
    posted = posted.withColumn("_reason", reason).checkpoint(eager=True)
    heads, lines = posted.drop("items"), basket_lines(posted)
    valid = heads.filter(F.col("_reason").isNull()).select("basket_id", "ts")

    demands = (shuffle_join(lines, valid.select("basket_id"), "basket_id", "left_semi")
               .select(F.col("basket_id"), F.col("upc").alias("resource"),
                       F.col("quantity").alias("amount")))
    capacity = stock.select(F.col("upc").alias("resource"), F.col("quantity").alias("capacity"))
    periods = None
    if steps is None:
        verdict = settle_in_order(valid, demands, capacity, ORDER, key="basket_id")
    else:
        verdict, periods = settle_between_changes(valid, demands, stock, steps)

    decided = shuffle_join(heads, verdict, "basket_id", "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    decided = decided.withColumn(
        "_reason", F.coalesce(F.col("_reason"),
                              F.when(~F.col("accepted"), F.lit("not enough stock"))))

    taken = decided.filter(F.col("accepted"))
    # The card table is cut to the posted numbers first; semi-joins never repeat a basket.
    named = taken.filter(F.col("card_number") != "").select("basket_id", "card_number")
    cards = shuffle_join(shop.customer_card.select("card_number"), named, "card_number", "left_semi")
    with_card = (shuffle_join(named, cards, "card_number", "left_semi")
                 .select("basket_id", F.lit(True).alias("_card_exists")))
    accepted = (shuffle_join(taken, with_card, "basket_id", "left")
                .withColumn("card_number",
                            F.when(F.col("_card_exists"), F.col("card_number")))
                .select("basket_id", "employee_id", "ts", "card_number"))
    base = receipt_base if receipt_base is not None else receipt_number_base(shop.receipt)
    numbered = assign_receipt_numbers(accepted, shop.receipt, ORDER, base=base)
    numbered = numbered.checkpoint(eager=True)

    new_receipts = numbered.select(
        "receipt_number", F.col("ts").alias("date"),
        F.col("card_number").alias("customer_card_number"), "employee_id")
    sold = shuffle_join(lines, numbered.select("basket_id", "receipt_number", "ts"), "basket_id")
    first_id = line_base if line_base is not None else next_key(shop.receipt_item, "id")
    new_lines = number_rows(sold, ["ts", "basket_id", "pos"], start=first_id, name="id").select(
        *[f.name for f in RECEIPT_ITEM.fields])
    new_stock = (deplete_stock(stock, sold.select("upc", "quantity")) if periods is None
                 else closing_stock(periods))

    issued = numbered.select("basket_id", "receipt_number", "card_number")
    decisions = (shuffle_join(decided.select("basket_id", "accepted"), issued, "basket_id", "left")
                 .select(*DECISION_COLUMNS))
    rejected = decided.filter(~F.col("accepted")).select("basket_id",
                                                         F.col("_reason").alias("reason"))
    return CheckoutResult(decisions, new_receipts.select(*[f.name for f in RECEIPT.fields]),
                          new_lines, new_stock, rejected, periods)


# Checkout stated one basket at a time: a recursive query carrying the stock
# left after each basket as a map from UPC to quantity.
CHECKOUT_DECISIONS_SQL = """
WITH RECURSIVE
b AS (SELECT basket_id, any_value(employee_id) AS employee_id, any_value(ts) AS ts,
             any_value(card_number) AS card_number, any_value(items) AS items
      FROM baskets GROUP BY basket_id),
r AS (
  SELECT b.basket_id, b.card_number,
         row_number() OVER (ORDER BY b.ts, b.basket_id) AS rn,
         EXISTS (SELECT 1 FROM employee e WHERE e.id = b.employee_id AND e.position = 'Касир')
           AND coalesce(len(b.items), 0) > 0
           AND list_bool_and(list_transform(b.items, lambda x: coalesce(x.quantity > 0, false)))
           AS valid,
         (SELECT map_from_entries(list(struct_pack(k := u.upc, v := u.q)))
          FROM (SELECT x.upc AS upc, sum(x.quantity) AS q
                FROM (SELECT unnest(b.items) AS x) GROUP BY x.upc) u) AS need
  FROM b),
s(rn, stock, accepted) AS (
  SELECT 0, (SELECT map_from_entries(list(struct_pack(k := upc, v := quantity)))
             FROM store_product), NULL::BOOLEAN
  UNION ALL
  SELECT r.rn,
         CASE WHEN f.fits THEN map_from_entries(list_transform(map_entries(s.stock),
              lambda e: struct_pack(k := e.key,
                               v := e.value - coalesce(map_extract_value(r.need, e.key), 0))))
              ELSE s.stock END,
         f.fits
  FROM s JOIN r ON r.rn = s.rn + 1,
  LATERAL (SELECT r.valid AND list_bool_and(list_transform(map_entries(r.need),
           lambda e: e.key IS NOT NULL
                AND coalesce(map_extract_value(s.stock, e.key), 0) >= e.value)) AS fits) f
),
a AS (SELECT r.basket_id, r.card_number, r.rn FROM r JOIN s ON s.rn = r.rn WHERE s.accepted),
m AS (SELECT coalesce(max(TRY_CAST(substr(receipt_number, 2) AS BIGINT)), 0) AS m
      FROM receipt WHERE regexp_full_match(receipt_number, 'R[0-9]+'))
SELECT r.basket_id, coalesce(s.accepted, false) AS accepted,
       CASE WHEN s.accepted THEN
         'R' || CAST((SELECT m FROM m) + (SELECT count(*) FROM a WHERE a.rn <= r.rn) AS VARCHAR)
       END AS receipt_number,
       CASE WHEN s.accepted AND r.card_number <> ''
                 AND EXISTS (SELECT 1 FROM customer_card c WHERE c.card_number = r.card_number)
            THEN r.card_number END AS card_number
FROM r JOIN s ON s.rn = r.rn
"""
