"""Receipt pricing and sales analytics.

Receipt lines store no price: a line is priced from the current stock row of
its UPC, so old receipts are valued at today's prices. Three price rules
exist (see `shopfloor.functions.prices`). The heart of every query here is
one aggregate, lines joined to stock and summed per receipt; it is written
once (`receipt_values`) and reused.

At scale the lines are the largest table. The stock side of the line join is
a dimension (broadcast when its runtime size allows, otherwise a shuffle join
where adaptive execution splits the partition of a popular UPC), and the
per-receipt sum aggregates partially before its shuffle. Joins to the
receipts then reuse the hash partitioning by receipt number.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import prices, text
from shopfloor.functions.money import (TOTAL, cents_to_money, discounted, mean_to_cent, round2,
                                      vat)
from shopfloor.functions.validate import CASHIER
from shopfloor.operators.listings import ordered, receipt_list
from shopfloor.plans.joins import left_join_nullable_key
from shopfloor.plans.session import checkpoint_dir
from shopfloor.sources.tables import Shop


def receipt_values(shop: Shop, rule: str = "list", only: DataFrame | None = None) -> DataFrame:
    """(receipt_number, value): sum of quantity x price over lines whose UPC is in stock.

    Receipts without a priced line do not appear, so a left join gives NULL
    (analytics) or, coalesced, 0 (listings). With `only` (a frame of receipt
    numbers), lines of other receipts are dropped before aggregating; a short
    period's numbers are then broadcast and the lines filtered as they are
    read.
    """
    stock = shop.store_product.select("upc", prices.price_by_rule(rule).alias("_price"))
    lines = shop.receipt_item.select("receipt_number", "upc", "quantity")
    if only is not None:
        lines = lines.join(only.select("receipt_number"), "receipt_number", "left_semi")
    # Sum whole cents as longs: exact like decimals, but without the object
    # arithmetic Spark uses for decimals wider than 18 digits (ANSI mode
    # raises on an overflow rather than wrapping).
    cents = F.col("quantity") * (F.col("_price") * 100).cast("long")
    return (lines.join(stock, "upc")
            .groupBy("receipt_number")
            .agg(F.sum(cents).alias("_cents"))
            .select("receipt_number", cents_to_money("_cents").alias("value")))


def receipt_totals(receipts: DataFrame, shop: Shop, rule: str = "promo_or_list",
                   restrict: bool = False) -> DataFrame:
    """Receipts with total_sum (0 without priced lines) and VAT, 20% of the gross total.

    `restrict` prices only the lines of the given receipts (worth it when
    they are a filtered part of the table).
    """
    values = receipt_values(shop, rule, only=receipts if restrict else None)
    return (receipts.join(values, "receipt_number", "left")
            .withColumn("total_sum", F.coalesce(F.col("value"), F.lit(0)).cast(TOTAL))
            .withColumn("vat", vat("total_sum"))
            .drop("value"))


def receipt_register(shop: Shop, viewer_id: int, employee_id: int | None = None,
                     date_from: str | None = None, date_to: str | None = None,
                     number_prefix: str | None = None, sort: str | None = None,
                     order: str | None = None) -> DataFrame:
    """The receipt listing: scoped and filtered receipts with promo-aware total, VAT
    and the grand total of the period on every row (0 when nothing matches).

    Newest first, unless `sort` names the number, date, employee or total.

    The per-receipt totals are computed once and checkpointed; the grand
    total is a scalar subquery over that checkpoint, so no row passes through
    the Python driver, no window gathers the table, and the lines are not
    aggregated twice.
    """
    checkpoint_dir(shop.spark)
    listed = receipt_list(shop, viewer_id, employee_id, date_from, date_to, number_prefix)
    totals = receipt_totals(listed.select("receipt_number", "date", "employee_id"), shop,
                            restrict=True).checkpoint(eager=True)
    grand = totals.select(F.coalesce(F.sum("total_sum"), F.lit(0)).cast(TOTAL)).scalar()
    listing = totals.select("receipt_number", "date", "employee_id", "total_sum", "vat",
                            grand.alias("grand_total"))
    return ordered(listing, sort, order,
                   {c: c for c in ("receipt_number", "date", "employee_id", "total_sum")},
                   [F.col("date").desc(), F.col("receipt_number")], ["receipt_number"])


def sales_total(shop: Shop, viewer_id: int, employee_id: int | None = None,
                date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """One row: the promo-aware sales total of a period, for one cashier or all."""
    listed = receipt_list(shop, viewer_id, employee_id, date_from, date_to)
    totals = receipt_totals(listed.select("receipt_number"), shop, restrict=True)
    return totals.agg(F.coalesce(F.sum("total_sum"), F.lit(0)).cast(TOTAL).alias("total_sum"))


def daily_sales(shop: Shop, viewer_id: int, date_from: str | None = None,
                date_to: str | None = None) -> DataFrame:
    """Per day and cashier over a period (whole days): receipt count, promo-aware total
    and VAT of that total, as the viewer may see them."""
    listed = receipt_list(shop, viewer_id, None, date_from, date_to)
    totals = receipt_totals(listed.select("receipt_number", "date", "employee_id",
                                          "cashier_name"), shop, restrict=True)
    return (totals.groupBy(F.to_date("date").alias("day"), "employee_id", "cashier_name")
            .agg(F.count(F.lit(1)).alias("receipt_count"),
                 F.sum("total_sum").cast(TOTAL).alias("total_sum"))
            .withColumn("vat", vat("total_sum"))
            .orderBy("day", "employee_id"))


def receipt_settlement(shop: Shop) -> DataFrame:
    """Receipt detail figures: total, VAT, net = total - VAT, and the card-discounted amount.

    Receipts of deleted staff drop out. `discounted` is NULL without a card,
    with a deleted card, or with a NULL discount.
    """
    emp = shop.employee.select(F.col("id").alias("employee_id"))
    receipts = shop.receipt.join(emp, "employee_id", "left_semi").select(
        "receipt_number", F.col("customer_card_number").alias("card_number"))
    totals = receipt_totals(receipts, shop)
    cards = shop.customer_card.select("card_number", "discount_percent")
    return (left_join_nullable_key(totals, cards, "card_number")
            .select("receipt_number", "card_number", F.col("total_sum").alias("total"), "vat",
                    (F.col("total_sum") - F.col("vat")).cast(TOTAL).alias("net"),
                    discounted("total_sum", "discount_percent").alias("discounted")))


def receipt_list_price_totals(shop: Shop) -> DataFrame:
    """Per receipt: total and VAT at list prices, promotions ignored; 0 without priced lines."""
    values = receipt_values(shop, "list")
    return (shop.receipt.select("receipt_number").join(values, "receipt_number", "left")
            .select("receipt_number",
                    round2(F.coalesce(F.col("value"), F.lit(0))).alias("total"))
            .withColumn("vat", vat("total")))


def _per_group_purchases(shop: Shop, group_col: str, distinct: bool = False) -> DataFrame:
    """Per receipt group (card or cashier): receipt count, sum and count of receipt values."""
    values = receipt_values(shop, "list")
    r = shop.receipt.filter(F.col(group_col).isNotNull()).select("receipt_number", group_col)
    count = (F.count_distinct("receipt_number") if distinct else F.count(F.lit(1)))
    return (r.join(values, "receipt_number", "left")
            .groupBy(group_col)
            .agg(count.alias("receipt_count"),
                 F.sum("value").alias("_sum"), F.count("value").alias("_n")))


def customer_statistics(shop: Shop, more_than: int = 1) -> DataFrame:
    """Repeat card customers: receipt count and average list-price purchase per card.

    A receipt's value is NULL when none of its lines is priced; such
    receipts count but stay out of the average. The full name is NULL when
    the middle name is NULL.
    """
    per_card = _per_group_purchases(shop, "customer_card_number").filter(
        F.col("receipt_count") > more_than)
    cards = shop.customer_card.select(
        F.col("card_number").alias("customer_card_number"),
        text.strict_name("last_name", "first_name", "middle_name").alias("full_name"))
    return (per_card.join(cards, "customer_card_number")
            .select(F.col("customer_card_number").alias("card_number"), "full_name",
                    "receipt_count", mean_to_cent("_sum", "_n").alias("average_purchase_sum"))
            .orderBy(F.col("average_purchase_sum").desc_nulls_last(), "card_number"))


def cashier_statistics(shop: Shop, more_than: int = 3) -> DataFrame:
    """Cashiers with more than `more_than` receipts: count and average list-price receipt value.

    Grouped by employee id, so namesakes stay apart; managers never appear.
    """
    per_emp = _per_group_purchases(shop, "employee_id").filter(F.col("receipt_count") > more_than)
    cashiers = shop.employee.filter(F.col("position") == F.lit(CASHIER)).select(
        F.col("id").alias("employee_id"),
        text.strict_name("last_name", "first_name", "middle_name").alias("cashier_name"))
    return (per_emp.join(cashiers, "employee_id")
            .select("employee_id", "cashier_name", "receipt_count",
                    mean_to_cent("_sum", "_n").alias("average_receipt_sum"))
            .orderBy(F.col("average_receipt_sum").desc_nulls_last(), "employee_id"))


def top_customers(shop: Shop, k: int = 5, more_than: int = 1) -> DataFrame:
    """The k cards with the highest average list-price purchase among cards with more than
    one distinct receipt; NULL averages last, ties by card number."""
    per_card = _per_group_purchases(shop, "customer_card_number", distinct=True).filter(
        F.col("receipt_count") > more_than)
    cards = shop.customer_card.select(
        F.col("card_number").alias("customer_card_number"),
        text.strict_name("last_name", "first_name", "middle_name").alias("full_name"))
    out = (per_card.join(cards, "customer_card_number")
           .select(F.col("customer_card_number").alias("card_number"), "full_name",
                   "receipt_count", mean_to_cent("_sum", "_n").alias("avg_purchase_sum"))
           .orderBy(F.col("avg_purchase_sum").desc_nulls_last(), "card_number"))
    return out.limit(k)


def demand_forecast(shop: Shop, month: str, history_months: int = 24) -> DataFrame:
    """Units of each stocked UPC expected to sell in a month (its first day), and those sold.

    Sales per UPC are few and level, so the mean of the months before, up to
    `history_months`, foretells more than the last month alone. A shop with a
    shorter history divides by the calendar months since its first receipt.
    """
    first = F.to_date(F.lit(month))
    since, start, end = (F.to_timestamp_ntz(F.add_months(first, n)) for n in (-history_months, 0, 1))
    receipts = shop.receipt.filter((F.col("date") >= since) & (F.col("date") < end)).select(
        "receipt_number", (F.col("date") >= start).alias("_in_month"))
    sold = (shop.receipt_item.select("receipt_number", "upc", "quantity")
            .join(receipts, "receipt_number").groupBy("upc")
            .agg(F.sum(F.when(F.col("_in_month"), F.col("quantity"))).alias("_actual"),
                 F.sum(F.when(~F.col("_in_month"), F.col("quantity"))).alias("_before")))
    age = F.months_between(first, F.trunc(F.min("date"), "month")).cast("int")
    months = (shop.receipt.filter(F.col("date") < start)
              .select(F.greatest(F.lit(1), F.least(F.lit(history_months), age))).scalar())
    return shop.store_product.select("upc").join(sold, "upc", "left").select(
        "upc", (F.greatest(F.coalesce("_before", F.lit(0)), F.lit(0)) / months).cast("double").alias("forecast_units"),
        F.coalesce("_actual", F.lit(0)).cast("long").alias("actual_units"))


def product_units_sold(shop: Shop, search: str, date_from: str, date_to: str,
                       first_only: bool = False) -> DataFrame:
    """Units sold per product name containing `search` (literal, any case), from
    `date_from` 00:00 up to but excluding `date_to` 00:00.

    Names are grouped as stored. With `first_only`, one row: the smallest
    name, or (NULL, 0) when nothing sold.
    """
    prod = (shop.product.filter(text.contains_folded("name", search))
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name")))
    upcs = shop.store_product.select("upc", "product_id").join(prod, "product_id")
    lo = F.to_timestamp_ntz(F.lit(date_from))
    hi = F.to_timestamp_ntz(F.lit(date_to))
    receipts = shop.receipt.filter((F.col("date") >= lo) & (F.col("date") < hi)).select(
        "receipt_number")
    per_upc = (shop.receipt_item.select("receipt_number", "upc", "quantity")
               .join(upcs.select("upc"), "upc", "left_semi")
               .join(receipts, "receipt_number")
               .groupBy("upc").agg(F.sum("quantity").alias("_q")))
    out = (per_upc.join(upcs, "upc")
           .groupBy("product_name").agg(F.sum("_q").cast("long").alias("total_quantity")))
    if not first_only:
        return out.orderBy("product_name")
    best = out.agg(F.min(F.struct("product_name", "total_quantity")).alias("_b"))
    return best.select(F.col("_b.product_name").alias("product_name"),
                       F.coalesce(F.col("_b.total_quantity"), F.lit(0)).cast("long")
                       .alias("total_quantity"))


def employee_count(shop: Shop) -> DataFrame:
    """Exactly one row: the number of employees (0 means the shop data is empty)."""
    return shop.employee.agg(F.count(F.lit(1)).cast("long").alias("employee_count"))


def product_suggest(shop: Shop, search: str, k: int = 10) -> DataFrame:
    """Up to k distinct in-stock product names containing the text, ascending."""
    if not search:
        return shop.product.select("name").limit(0)
    in_stock = shop.store_product.filter(F.col("quantity") > 0).select(
        F.col("product_id").alias("id"))
    out = (shop.product.filter(text.contains_folded("name", search))
           .join(in_stock, "id", "left_semi").select("name").distinct().orderBy("name"))
    return out.limit(k)


def basket_lines(baskets: DataFrame) -> DataFrame:
    """One row per posted item: (basket_id, pos, upc, quantity); copies of a basket count once."""
    b = baskets.dropDuplicates(["basket_id"])
    return b.select("basket_id", F.posexplode("items").alias("pos", "item")).select(
        "basket_id", "pos", F.col("item.upc").alias("upc"),
        F.col("item.quantity").alias("quantity"))


def basket_consolidate(lines: DataFrame) -> DataFrame:
    """Repeated scans of a UPC in one basket become one line with the summed quantity,
    numbered (from 1) in order of first scan. A window per basket is bounded by the
    basket's own distinct UPCs."""
    merged = lines.groupBy("basket_id", "upc").agg(F.sum("quantity").alias("quantity"),
                                                   F.min("pos").alias("_first"))
    w = Window.partitionBy("basket_id").orderBy("_first")
    return merged.select("basket_id", F.row_number().over(w).alias("line"), "upc",
                         F.col("quantity").cast("long").alias("quantity"))


def basket_quote(shop: Shop, baskets: DataFrame | None = None) -> DataFrame:
    """Price unsaved baskets at shelf (promo) prices, and after the card discount.

    Items whose UPC has no stock row add nothing; an unknown or missing card
    (or a NULL discount) means no discount. Stock levels do not matter.
    """
    baskets = shop.baskets if baskets is None else baskets
    heads = baskets.dropDuplicates(["basket_id"]).select("basket_id", "card_number")
    stock = shop.store_product.select("upc", prices.promo_rule_price().alias("_price"))
    totals = (basket_lines(baskets).join(stock, "upc")
              .groupBy("basket_id")
              .agg(F.sum(F.col("quantity") * F.col("_price")).alias("_total")))
    cards = shop.customer_card.select("card_number", "discount_percent")
    j = (left_join_nullable_key(heads.join(totals, "basket_id", "left"), cards, "card_number")
         .withColumn("total", F.coalesce(F.col("_total"), F.lit(0)).cast(TOTAL)))
    return j.select("basket_id", "total",
                    F.coalesce(discounted("total", "discount_percent"), F.col("total"))
                    .alias("discounted"))


def category_sales(shop: Shop) -> DataFrame:
    """(month, category_number, category_name, units, sales, sales_year_ago) at today's prices.

    Lines whose receipt, stock row, product or category is missing don't count.
    """
    stock = shop.store_product.select("upc", "product_id", prices.price_by_rule("promo_or_list").alias("_price"))
    products = stock.join(shop.product.select(F.col("id").alias("product_id"), "category_number"), "product_id")
    named = products.join(shop.category.select("category_number", F.col("name").alias("category_name")),
                          "category_number").select("upc", "category_number", "category_name", "_price")
    dates = shop.receipt.select("receipt_number", F.trunc("date", "month").alias("month"))
    cents = F.col("quantity") * (F.col("_price") * 100).cast("long")
    monthly = (shop.receipt_item.join(named, "upc").join(dates, "receipt_number")
               .groupBy("month", "category_number", "category_name")
               .agg(F.sum("quantity").alias("units"), F.sum(cents).alias("_cents")))
    year = Window.partitionBy("category_number").orderBy(
        F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    return monthly.select("month", "category_number", "category_name", "units",
                          cents_to_money("_cents").alias("sales"),
                          cents_to_money(F.first("_cents").over(year)).alias("sales_year_ago"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of UPCs that shares a receipt, with the numbers of receipts and the lift.

    A lift of 1 means the two meet as often as two independent purchases would.
    """
    held = lines.select("receipt_number", "upc").distinct()
    receipts = held.select(F.count_distinct("receipt_number")).scalar()
    other = held.select("receipt_number", F.col("upc").alias("upc_b"))
    pairs = (held.withColumnRenamed("upc", "upc_a").join(other, "receipt_number").filter("upc_a < upc_b")
             .groupBy("upc_a", "upc_b").agg(F.count("*").alias("receipts_together")))
    each = held.groupBy("upc").agg(F.count("*").alias("n"))
    return (pairs.join(each.select(F.col("upc").alias("upc_a"), F.col("n").alias("receipts_a")), "upc_a")
            .join(each.select(F.col("upc").alias("upc_b"), F.col("n").alias("receipts_b")), "upc_b")
            .select("upc_a", "upc_b", "receipts_together", "receipts_a", "receipts_b",
                    (F.col("receipts_together") * receipts.cast("double")
                     / (F.col("receipts_a") * F.col("receipts_b").cast("double"))).alias("lift")))


_PROMO_OR_LIST = """CASE WHEN sp.is_promotional AND sp.promo_price IS NOT NULL
  AND sp.promo_price <> 0 THEN sp.promo_price ELSE sp.price END"""

_PROMO_TOTAL = f"""coalesce((SELECT SUM(ri.quantity * {_PROMO_OR_LIST}) FROM receipt_item ri
   JOIN store_product sp ON ri.upc = sp.upc WHERE ri.receipt_number = r.receipt_number), 0)"""

RECEIPT_REGISTER_SQL = f"""
WITH t AS (
  SELECT r.receipt_number, r.date, r.employee_id,
         CAST({_PROMO_TOTAL} AS DECIMAL(38,2)) AS total_sum
  FROM receipt r
  WHERE EXISTS (SELECT 1 FROM employee e WHERE e.id = r.employee_id)
    AND r.date >= TIMESTAMP '2025-01-01 00:00:00' AND r.date < TIMESTAMP '2026-01-01 00:00:00')
SELECT receipt_number, date, employee_id, total_sum,
       CAST(round(total_sum * 0.2, 2) AS DECIMAL(38,2)) AS vat,
       CAST((SELECT coalesce(sum(total_sum), 0) FROM t) AS DECIMAL(38,2)) AS grand_total
FROM t
"""

RECEIPT_SETTLEMENT_SQL = f"""
WITH t AS (
  SELECT r.receipt_number, r.customer_card_number AS card_number,
         CAST({_PROMO_TOTAL} AS DECIMAL(38,2)) AS total
  FROM receipt r WHERE EXISTS (SELECT 1 FROM employee e WHERE e.id = r.employee_id))
SELECT t.receipt_number, t.card_number, t.total,
       CAST(round(t.total * 0.2, 2) AS DECIMAL(38,2)) AS vat,
       CAST(t.total - round(t.total * 0.2, 2) AS DECIMAL(38,2)) AS net,
       CAST(round(t.total * (100 - c.discount_percent) * 0.01, 2) AS DECIMAL(38,2)) AS discounted
FROM t LEFT JOIN customer_card c ON c.card_number = t.card_number
"""

RECEIPT_LIST_PRICE_TOTALS_SQL = """
WITH t AS (
  SELECT r.receipt_number,
         CAST(round(coalesce((SELECT SUM(ri.quantity * sp.price) FROM receipt_item ri
           JOIN store_product sp ON ri.upc = sp.upc
           WHERE ri.receipt_number = r.receipt_number), 0), 2) AS DECIMAL(38,2)) AS total
  FROM receipt r)
SELECT receipt_number, total, CAST(round(total * 0.2, 2) AS DECIMAL(38,2)) AS vat FROM t
"""

PRODUCT_UNITS_SOLD_SQL = """
SELECT p.name AS product_name, CAST(SUM(ri.quantity) AS BIGINT) AS total_quantity
FROM receipt_item ri
JOIN store_product sp ON sp.upc = ri.upc
JOIN product p ON p.id = sp.product_id
JOIN receipt r ON r.receipt_number = ri.receipt_number
WHERE contains(lower(p.name), lower('молоко'))
  AND r.date >= TIMESTAMP '2025-01-01 00:00:00' AND r.date < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY p.name
"""

EMPLOYEE_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS employee_count FROM employee"

PRODUCT_SUGGEST_SQL = """
SELECT DISTINCT p.name FROM product p
WHERE contains(lower(p.name), lower('хліб'))
  AND EXISTS (SELECT 1 FROM store_product sp WHERE sp.product_id = p.id AND sp.quantity > 0)
ORDER BY p.name
LIMIT 10
"""

BASKET_QUOTE_SQL = """
WITH b AS (SELECT basket_id, any_value(card_number) AS card_number, any_value(items) AS items
           FROM baskets GROUP BY basket_id),
lines AS (SELECT b.basket_id, u.item.upc AS upc, u.item.quantity AS quantity
          FROM b, LATERAL (SELECT unnest(b.items) AS item) u),
t AS (SELECT l.basket_id,
             SUM(l.quantity * CASE WHEN sp.is_promotional AND sp.promo_price IS NOT NULL
                 THEN sp.promo_price ELSE sp.price END) AS total
      FROM lines l JOIN store_product sp ON sp.upc = l.upc GROUP BY l.basket_id)
SELECT b.basket_id, CAST(coalesce(t.total, 0) AS DECIMAL(38,2)) AS total,
       CAST(CASE WHEN c.discount_percent IS NULL THEN coalesce(t.total, 0)
            ELSE round(coalesce(t.total, 0) * (100 - c.discount_percent) * 0.01, 2) END
            AS DECIMAL(38,2)) AS discounted
FROM b LEFT JOIN t ON t.basket_id = b.basket_id
LEFT JOIN customer_card c ON c.card_number = b.card_number
"""

SALES_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum({_PROMO_TOTAL}), 0) AS DECIMAL(38,2)) AS total_sum
FROM receipt r
WHERE EXISTS (SELECT 1 FROM employee e WHERE e.id = r.employee_id)
  AND r.date >= TIMESTAMP '2025-01-01 00:00:00' AND r.date < TIMESTAMP '2026-01-01 00:00:00'
"""

BASKET_CONSOLIDATE_SQL = """
WITH b AS (SELECT basket_id, any_value(items) AS items FROM baskets GROUP BY basket_id),
l AS (SELECT b.basket_id, u.pos, u.item.upc AS upc, u.item.quantity AS quantity
      FROM b, LATERAL (SELECT unnest(b.items) AS item,
                              generate_subscripts(b.items, 1) AS pos) u),
m AS (SELECT basket_id, upc, sum(quantity) AS quantity, min(pos) AS first_pos
      FROM l GROUP BY basket_id, upc)
SELECT basket_id, row_number() OVER (PARTITION BY basket_id ORDER BY first_pos) AS line, upc,
       CAST(quantity AS BIGINT) AS quantity
FROM m
"""

DAILY_SALES_SQL = f"""
WITH t AS (
  SELECT CAST(r.date AS DATE) AS day, r.employee_id,
         e.last_name || ' ' || e.first_name AS cashier_name,
         {_PROMO_TOTAL} AS total_sum
  FROM receipt r JOIN employee e ON e.id = r.employee_id
  WHERE r.date >= TIMESTAMP '2025-01-01 00:00:00' AND r.date < TIMESTAMP '2026-01-01 00:00:00')
SELECT day, employee_id, cashier_name, CAST(count(*) AS BIGINT) AS receipt_count,
       CAST(sum(total_sum) AS DECIMAL(38,2)) AS total_sum,
       CAST(round(sum(total_sum) * 0.2, 2) AS DECIMAL(38,2)) AS vat
FROM t GROUP BY day, employee_id, cashier_name
ORDER BY day, employee_id
"""

DEMAND_FORECAST_SQL = """
WITH l AS (SELECT i.upc, i.quantity, r.date FROM receipt_item i JOIN receipt r USING (receipt_number)),
h AS (SELECT greatest(1, least(24, datediff('month', min(date), DATE '2026-12-01'))) AS months
      FROM receipt WHERE date < '2026-12-01')
SELECT s.upc,
       greatest(coalesce(sum(l.quantity) FILTER (l.date >= '2024-12-01' AND l.date < '2026-12-01'), 0), 0)
         / any_value(h.months)::DOUBLE AS forecast_units,
       CAST(coalesce(sum(l.quantity) FILTER (l.date >= '2026-12-01' AND l.date < '2027-01-01'), 0) AS BIGINT)
         AS actual_units
FROM store_product s CROSS JOIN h LEFT JOIN l ON l.upc = s.upc
GROUP BY s.upc
"""

CATEGORY_SALES_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', r.date) AS DATE) AS month, c.category_number, c.name AS category_name,
         CAST(SUM(ri.quantity) AS BIGINT) AS units,
         CAST(SUM(ri.quantity * {_PROMO_OR_LIST}) AS DECIMAL(38,2)) AS sales
  FROM receipt_item ri JOIN receipt r USING (receipt_number) JOIN store_product sp USING (upc)
  JOIN product p ON p.id = sp.product_id JOIN category c USING (category_number)
  GROUP BY ALL)
SELECT m.*, y.sales AS sales_year_ago
FROM m LEFT JOIN m y ON y.category_number = m.category_number AND y.month = m.month - INTERVAL 1 YEAR
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT receipt_number, upc FROM receipt_item),
n AS (SELECT upc, COUNT(*) AS n FROM h GROUP BY upc)
SELECT a.upc AS upc_a, b.upc AS upc_b, COUNT(*) AS receipts_together,
       any_value(na.n) AS receipts_a, any_value(nb.n) AS receipts_b,
       COUNT(*) * (SELECT COUNT(DISTINCT receipt_number) FROM h)::DOUBLE
         / (any_value(na.n) * any_value(nb.n)) AS lift
FROM h a JOIN h b ON a.receipt_number = b.receipt_number AND a.upc < b.upc
JOIN n na ON na.upc = a.upc JOIN n nb ON nb.upc = b.upc
GROUP BY a.upc, b.upc
"""
