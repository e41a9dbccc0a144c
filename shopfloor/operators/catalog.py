"""Joins of the shop tables: catalogues, receipt headers and lines, lookups and
the set-difference questions of the sales-statistics pages.

Every join here is an equi-join. Dimension sides are small and are left to
adaptive execution, which broadcasts them after checking their runtime size
and falls back to a shuffle join otherwise. Fact-side work is cut down before
it shuffles: receipt lines are filtered by semi-joins to small UPC sets and
reduced to distinct keys (with map-side partial aggregation, so a popular UPC
collapses before the exchange) before they meet another big table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import prices, text
from shopfloor.functions.money import TOTAL
from shopfloor.functions.validate import CASHIER, is_cashier
from shopfloor.plans.joins import left_join_nullable_key
from shopfloor.sources.tables import Shop


def product_catalog(shop: Shop) -> DataFrame:
    """Products with their category name; products of missing categories drop out."""
    cat = shop.category.select("category_number", F.col("name").alias("category_name"))
    return shop.product.join(cat, "category_number").select(
        "id", "name", "manufacturer", "specifications", "category_number", "category_name")


def stock_catalog(shop: Shop, with_category: bool = True) -> DataFrame:
    """Stock rows with their product's name, manufacturer, specifications and category."""
    prod = shop.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                               "manufacturer", "specifications", "category_number")
    out = shop.store_product.join(prod, "product_id")
    cols = ["upc", "price", "quantity", "expiration_date", "is_promotional", "promo_price",
            "product_id", "product_name", "manufacturer", "specifications"]
    if with_category:
        cat = shop.category.select("category_number", F.col("name").alias("category_name"))
        return out.join(cat, "category_number").select(*cols, "category_name")
    return out.select(*cols)


def receipt_headers(shop: Shop) -> DataFrame:
    """Receipts with cashier name and, when the card still exists, holder and discount."""
    emp = shop.employee.select(F.col("id").alias("employee_id"),
                               text.short_name().alias("cashier_name"))
    card = shop.customer_card.select(
        F.col("card_number").alias("customer_card_number"),
        text.short_name().alias("card_holder"), "discount_percent")
    return (left_join_nullable_key(shop.receipt.join(emp, "employee_id"), card,
                                   "customer_card_number")
            .select("receipt_number", "date", "employee_id", "cashier_name",
                    "customer_card_number", "card_holder", "discount_percent"))


def receipt_lines(shop: Shop) -> DataFrame:
    """Receipt lines with product and current prices; the amount uses the list price."""
    stock = shop.store_product.select("upc", "price", "is_promotional", "promo_price",
                                      "product_id")
    prod = shop.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (shop.receipt_item.join(stock, "upc").join(prod, "product_id")
            .select("id", "receipt_number", "upc", "product_name", "quantity", "price",
                    "is_promotional", "promo_price",
                    (F.col("quantity") * F.col("price")).cast(TOTAL).alias("line_amount")))


def key_lookup(table: DataFrame, keys: DataFrame, by: str) -> DataFrame:
    """Rows of `table` whose `by` equals one of the requested keys, each row once."""
    return table.join(keys.select(by).dropna().distinct(), by, "left_semi")


def receipt_cards(shop: Shop) -> DataFrame:
    """Card rows of every card number that appears on a receipt."""
    keys = shop.receipt.select(F.col("customer_card_number").alias("card_number"))
    return key_lookup(shop.customer_card, keys, "card_number")


def customer_info(shop: Shop, cards: DataFrame) -> DataFrame:
    """Till card lookup for each requested card number (NULL included).

    status is 'missing' for NULL or '', 'not_found' when no card has exactly
    that number, else 'found' with the trimmed full name and discount. The
    card table is cut to the requested numbers before anything else.
    """
    req = cards.select("card_number").distinct()
    card = key_lookup(shop.customer_card, req, "card_number").select(
        F.col("card_number").alias("_card"),
        text.strip(F.concat_ws(" ", "last_name", "first_name",
                               F.coalesce("middle_name", F.lit("")))).alias("_name"),
        F.col("discount_percent").alias("_discount"), F.lit(True).alias("_found"))
    joined = req.join(card, req["card_number"] == card["_card"], "left")
    missing = F.col("card_number").isNull() | (F.col("card_number") == F.lit(""))
    status = (F.when(missing, F.lit("missing"))
              .when(F.col("_found").isNull(), F.lit("not_found")).otherwise(F.lit("found")))
    found = status == F.lit("found")
    return joined.select("card_number", status.alias("status"),
                         F.when(found, F.col("_name")).alias("full_name"),
                         F.when(found, F.col("_discount")).alias("discount_percent"))


def cashier_check(shop: Shop, ids: DataFrame) -> DataFrame:
    """For each requested employee id: is it a cashier, and does it break the cashiers-only rule?

    Unknown ids are not cashiers but do not break the rule either.
    """
    req = ids.select("employee_id").distinct()
    emp = shop.employee.select(F.col("id").alias("employee_id"), "position",
                               F.lit(True).alias("_known"))
    j = req.join(emp, "employee_id", "left")
    return j.select("employee_id", is_cashier("position").alias("is_cashier"),
                    (F.coalesce(F.col("_known"), F.lit(False)) & ~is_cashier("position"))
                    .alias("violates_cashier_rule"))


def price_lookup(shop: Shop, names: DataFrame) -> DataFrame:
    """For each exact product name: the in-stock row with the smallest UPC and its price."""
    stock = shop.store_product.filter(F.col("quantity") > 0).select(
        "upc", "product_id", prices.promo_rule_price().alias("price"))
    prod = shop.product.select(F.col("id").alias("product_id"), "name")
    best = (stock.join(prod, "product_id")
            .groupBy("name").agg(F.min(F.struct("upc", "price")).alias("_best")))
    req = names.select("name").distinct()
    return req.join(best, "name").select("name", "_best.upc", "_best.price")


def unsold_regular_products(shop: Shop, category_name: str) -> DataFrame:
    """Stock of the named categories never sold, of products with no promotional stock row.

    Rows are not deduplicated: a product with two unsold UPCs appears twice.
    """
    cats = shop.category.filter(F.col("name") == F.lit(category_name)).select(
        "category_number", F.col("name").alias("category"))
    prod = shop.product.join(cats, "category_number").select("id", "name", "manufacturer",
                                                              "category")
    sold = shop.receipt_item.select("upc").distinct()
    promo_products = (shop.store_product.filter(F.col("is_promotional") == F.lit(True))
                      .select(F.col("product_id").alias("id")).distinct())
    stock = shop.store_product.select("upc", F.col("product_id").alias("id"))
    return (stock.join(prod, "id")
            .join(sold, "upc", "left_anti")
            .join(promo_products, "id", "left_anti")
            .select("id", "name", "manufacturer", "category"))


def _category_sellers(shop: Shop, category_number: int) -> DataFrame:
    """Distinct employee ids with a sale from the category."""
    prods = shop.product.filter(F.col("category_number") == F.lit(category_number)).select(
        F.col("id").alias("product_id"))
    upcs = shop.store_product.join(prods, "product_id", "left_semi").select("upc")
    lines = shop.receipt_item.join(upcs, "upc", "left_semi").select("receipt_number").distinct()
    return (shop.receipt.join(lines, "receipt_number", "left_semi")
            .select(F.col("employee_id").alias("id")).distinct())


def cashiers_without_category(shop: Shop, category_number: int = 1, limit: int = 5) -> DataFrame:
    """The first cashiers by id who never sold from the category, including idle ones."""
    cashiers = shop.employee.filter(F.col("position") == F.lit(CASHIER)).select(
        "id", text.strict_name("last_name", "first_name", "middle_name").alias("cashier_name"))
    out = cashiers.join(_category_sellers(shop, category_number), "id", "left_anti")
    out = out.orderBy("id")
    return out.limit(limit) if limit else out


def discount_only_products(shop: Shop, min_discount: float | Decimal = 0.0,
                           limit: int = 5) -> DataFrame:
    """Names of products bought by card holders, none of whom had a discount below the threshold.

    A purchase needs an existing card; a NULL discount counts as below. One
    pass decides every product: per product id, all its purchases must
    pass. Output is distinct by name, ascending.
    """
    threshold = Decimal(str(min_discount))
    cards = shop.customer_card.select(
        F.col("card_number").alias("customer_card_number"),
        F.coalesce(F.col("discount_percent") >= F.lit(threshold), F.lit(False)).alias("_ok"))
    receipts = (shop.receipt.filter(F.col("customer_card_number").isNotNull())
                .select("receipt_number", "customer_card_number")
                .join(cards, "customer_card_number")
                .groupBy("receipt_number").agg(F.bool_and("_ok").alias("_ok"),
                                                F.count(F.lit(1)).alias("_n")))
    per_upc = (shop.receipt_item.select("receipt_number", "upc")
               .join(receipts, "receipt_number")
               .groupBy("upc").agg(F.bool_and("_ok").alias("_ok")))
    stock = shop.store_product.select("upc", F.col("product_id").alias("id"))
    prod = shop.product.select("id", "name")
    per_product = (per_upc.join(stock, "upc").join(prod, "id")
                   .groupBy("id", "name").agg(F.bool_and("_ok").alias("_ok")))
    out = per_product.filter("_ok").select("name").distinct().orderBy("name")
    return out.limit(limit) if limit else out


PRODUCT_CATALOG_SQL = """
SELECT p.id, p.name, p.manufacturer, p.specifications, p.category_number,
       c.name AS category_name
FROM product p JOIN category c ON c.category_number = p.category_number
"""

STOCK_CATALOG_SQL = """
SELECT sp.upc, sp.price, sp.quantity, sp.expiration_date, sp.is_promotional, sp.promo_price,
       sp.product_id, p.name AS product_name, p.manufacturer, p.specifications,
       c.name AS category_name
FROM store_product sp
JOIN product p ON p.id = sp.product_id
JOIN category c ON c.category_number = p.category_number
"""

RECEIPT_HEADERS_SQL = """
SELECT r.receipt_number, r.date, r.employee_id, e.last_name || ' ' || e.first_name AS cashier_name,
       r.customer_card_number, c.last_name || ' ' || c.first_name AS card_holder,
       c.discount_percent
FROM receipt r
JOIN employee e ON e.id = r.employee_id
LEFT JOIN customer_card c ON c.card_number = r.customer_card_number
"""

RECEIPT_LINES_SQL = """
SELECT ri.id, ri.receipt_number, ri.upc, p.name AS product_name, ri.quantity, sp.price,
       sp.is_promotional, sp.promo_price,
       CAST(ri.quantity * sp.price AS DECIMAL(38,2)) AS line_amount
FROM receipt_item ri
JOIN store_product sp ON sp.upc = ri.upc
JOIN product p ON p.id = sp.product_id
"""

RECEIPT_CARDS_SQL = """
SELECT c.* FROM customer_card c
WHERE EXISTS (SELECT 1 FROM receipt r WHERE r.customer_card_number = c.card_number)
"""

CUSTOMER_INFO_SQL = """
SELECT b.card_number,
       CASE WHEN b.card_number IS NULL OR b.card_number = '' THEN 'missing'
            WHEN c.card_number IS NULL THEN 'not_found' ELSE 'found' END AS status,
       CASE WHEN b.card_number <> '' AND c.card_number IS NOT NULL THEN
            trim(c.last_name || ' ' || c.first_name || ' ' || coalesce(c.middle_name, ''))
       END AS full_name,
       CASE WHEN b.card_number <> '' AND c.card_number IS NOT NULL THEN c.discount_percent
       END AS discount_percent
FROM (SELECT DISTINCT card_number FROM baskets) b
LEFT JOIN customer_card c ON c.card_number = b.card_number
"""

CASHIER_CHECK_SQL = """
SELECT b.employee_id,
       coalesce(e.position = 'Касир', false) AS is_cashier,
       coalesce(e.position <> 'Касир', false) AS violates_cashier_rule
FROM (SELECT DISTINCT employee_id FROM baskets) b
LEFT JOIN employee e ON e.id = b.employee_id
"""

PRICE_LOOKUP_SQL = """
WITH cand AS (
  SELECT p.name, sp.upc,
         CASE WHEN sp.is_promotional AND sp.promo_price IS NOT NULL THEN sp.promo_price
              ELSE sp.price END AS price
  FROM store_product sp JOIN product p ON p.id = sp.product_id
  WHERE sp.quantity > 0
)
SELECT c.name, c.upc, c.price FROM cand c
WHERE c.upc = (SELECT min(c2.upc) FROM cand c2 WHERE c2.name = c.name)
"""
