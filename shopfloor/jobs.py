"""Ready-to-run jobs: each takes a Spark session and the folder holding the shop
tables (one Parquet dataset per table) and returns the result DataFrame.

The keyword parameters default to the values the shop's pages use most
(the category searched for, the reporting period, and so on); pass others to
ask other questions. Change jobs return the new state of the changed table;
their full results, including rejected rows with reasons, come from the
operators in `shopfloor.operators.changes` and `shopfloor.operators.checkout`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import (audit, catalog, changes, checkout, derive, keys, listings,
                                 replay, reports, sales, trends)
from shopfloor.operators import live_stock as live_stock_changes
from shopfloor.plans.joins import shuffle_join
from shopfloor.sources.tables import Shop, read_table
from shopfloor.streaming import checkout_stream as streaming_checkout

# The day on which the goods of the delivery forms reach the shelves.
DELIVERED_AT = "2027-01-04"


def _shop(spark: SparkSession, root: str) -> Shop:
    return Shop.open(spark, root)


# --- listings -----------------------------------------------------------------

def category_list(spark: SparkSession, root: str, search: str = "напої") -> DataFrame:
    """Category search: names containing a text (any case), by name."""
    return listings.category_list(_shop(spark, root), search, sort="name", order="asc")


def category_products(spark: SparkSession, root: str, category_number: int = 2) -> DataFrame:
    """One category's products with the category name."""
    return listings.category_products(_shop(spark, root), category_number)


def product_list(spark: SparkSession, root: str, category=6) -> DataFrame:
    """Products of one category with the category name, by name descending."""
    return listings.product_list(_shop(spark, root), category, sort="name", order="desc")


def product_search(spark: SparkSession, root: str, prefix: str = "  гре") -> DataFrame:
    """Products whose name starts with a typed prefix (trimmed, any case)."""
    return listings.product_search(_shop(spark, root), prefix)


def stock_list(spark: SparkSession, root: str, category=2, promo: str = "no",
               min_quantity=10, upc_prefix: str = "482") -> DataFrame:
    """Stock of one category, regular only, with a minimum quantity and UPC prefix, largest quantity first."""
    return listings.stock_list(_shop(spark, root), category, promo, min_quantity, upc_prefix,
                               sort="quantity", order="desc")


def employee_list(spark: SparkSession, root: str, position: str = "Касир") -> DataFrame:
    """Cashiers with full name and address, by surname."""
    return listings.employee_list(_shop(spark, root), position, sort="last_name", order="asc")


def employee_search(spark: SparkSession, root: str, prefix: str = "ко") -> DataFrame:
    """Employees whose surname starts with a typed prefix (any case)."""
    return listings.employee_search(_shop(spark, root), prefix)


def cashier_roster(spark: SparkSession, root: str) -> DataFrame:
    """Id and short name of every cashier, for the cashier picker."""
    return listings.cashier_roster(_shop(spark, root))


def customer_list(spark: SparkSession, root: str) -> DataFrame:
    """All loyalty cards by holder surname, descending."""
    return listings.customer_list(_shop(spark, root), sort="last_name", order="desc")


def customers_by_city(spark: SparkSession, root: str, city_text: str = "ів") -> DataFrame:
    """Loyalty cards whose city contains a text (any case, SQL wildcards kept)."""
    return listings.customers_by_city(_shop(spark, root), city_text)


def customers_by_discount(spark: SparkSession, root: str, value: str = "5") -> DataFrame:
    """Loyalty cards whose discount lies in the whole-percent band of a number."""
    return listings.customers_by_discount(_shop(spark, root), value)


def customer_search(spark: SparkSession, root: str, prefix: str = "мар") -> DataFrame:
    """Loyalty cards whose holder surname starts with a typed prefix (any case)."""
    return listings.customer_search(_shop(spark, root), prefix)


# --- catalogue and lookups ------------------------------------------------------

def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its category name; products of missing categories drop out."""
    return catalog.product_catalog(_shop(spark, root))


def stock_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every stock row with its product's details and category name."""
    return catalog.stock_catalog(_shop(spark, root))


def receipt_headers(spark: SparkSession, root: str) -> DataFrame:
    """Receipts with cashier name and, when the card exists, holder name and discount."""
    return catalog.receipt_headers(_shop(spark, root))


def receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Receipt lines with product and current prices; amounts at list price."""
    return catalog.receipt_lines(_shop(spark, root))


def key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Card rows of every card number that appears on a receipt, looked up at once."""
    return catalog.receipt_cards(_shop(spark, root))


def customer_info(spark: SparkSession, root: str) -> DataFrame:
    """Till card lookup for every card number typed at checkout: name and discount, or why not found."""
    shop = _shop(spark, root)
    return catalog.customer_info(shop, shop.baskets)


def cashier_check(spark: SparkSession, root: str) -> DataFrame:
    """For every till user id: is it a cashier, and does it break the cashiers-only rule."""
    shop = _shop(spark, root)
    return catalog.cashier_check(shop, shop.baskets)


def price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each product name: the in-stock UPC with the smallest code and its shelf price."""
    shop = _shop(spark, root)
    return catalog.price_lookup(shop, shop.product)


def unsold_regular_products(spark: SparkSession, root: str,
                            category_name: str = "Напої") -> DataFrame:
    """Never-sold stock of a named category whose product has no promotional row."""
    return catalog.unsold_regular_products(_shop(spark, root), category_name)


def cashiers_without_category(spark: SparkSession, root: str, category_number: int = 1,
                              limit: int = 5) -> DataFrame:
    """The first five cashiers by id who never sold from a category."""
    return catalog.cashiers_without_category(_shop(spark, root), category_number, limit)


def discount_only_products(spark: SparkSession, root: str, min_discount: float = 0.0,
                           limit: int = 5) -> DataFrame:
    """Names of products bought by card holders, none with a discount below a threshold."""
    return catalog.discount_only_products(_shop(spark, root), min_discount, limit)


# --- sales ----------------------------------------------------------------------

def customer_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Repeat card customers: receipt count and average list-price purchase."""
    return sales.customer_statistics(_shop(spark, root))


def cashier_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Cashiers with more than three receipts: count and average list-price receipt."""
    return sales.cashier_statistics(_shop(spark, root))


def top_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five cards with the highest average list-price purchase among repeat customers."""
    return sales.top_customers(_shop(spark, root), k)


def receipt_register(spark: SparkSession, root: str, viewer_id: int = 100,
                     date_from: str = "2025-01-01", date_to: str = "2025-12-31") -> DataFrame:
    """Receipts of a year as a manager sees them, with totals, VAT and the period total."""
    return sales.receipt_register(_shop(spark, root), viewer_id, None, date_from, date_to)


def receipt_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt: promo-aware total, VAT, net amount and loyalty-discounted amount."""
    return sales.receipt_settlement(_shop(spark, root))


def receipt_list_price_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt: total and VAT at list prices."""
    return sales.receipt_list_price_totals(_shop(spark, root))


def product_units_sold(spark: SparkSession, root: str, search: str = "молоко",
                       date_from: str = "2025-01-01", date_to: str = "2025-07-01") -> DataFrame:
    """Units sold per product name containing a text, end day excluded."""
    return sales.product_units_sold(_shop(spark, root), search, date_from, date_to)


def employee_count(spark: SparkSession, root: str) -> DataFrame:
    """Head count of staff (0 means the shop data is empty)."""
    return sales.employee_count(_shop(spark, root))


def product_suggest(spark: SparkSession, root: str, search: str = "хліб") -> DataFrame:
    """Up to ten in-stock product names containing a typed text, for the till."""
    return sales.product_suggest(_shop(spark, root), search)


def basket_quote(spark: SparkSession, root: str) -> DataFrame:
    """Preview prices of posted baskets: total at shelf prices and after the card discount."""
    return sales.basket_quote(_shop(spark, root))


def table_scan(spark: SparkSession, root: str, name: str = "receipt_item") -> DataFrame:
    """The receipt line table under its fixed schema, failing if the files differ."""
    return read_table(spark, root, name, verify=True)


# --- reports --------------------------------------------------------------------

def report_categories(spark: SparkSession, root: str) -> DataFrame:
    """Printable category report, by name."""
    return reports.report_categories(_shop(spark, root))


def report_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Printable receipts report with totals, VAT and cashier, newest first."""
    return reports.report_receipts(_shop(spark, root))


def report_employees(spark: SparkSession, root: str) -> DataFrame:
    """Printable staff report without passwords."""
    return reports.report_employees(_shop(spark, root))


def report_products(spark: SparkSession, root: str) -> DataFrame:
    """Printable product report, by id."""
    return reports.report_products(_shop(spark, root))


def report_stock(spark: SparkSession, root: str) -> DataFrame:
    """Printable stock report with shelf price and a yes/no promotion label."""
    return reports.report_stock(_shop(spark, root))


def report_customers(spark: SparkSession, root: str) -> DataFrame:
    """Printable loyalty-card report, by surname."""
    return reports.report_customers(_shop(spark, root))


# --- derivations and audits -------------------------------------------------------

def effective_prices(spark: SparkSession, root: str) -> DataFrame:
    """Selling price of each UPC under the list, promo and promo-or-list rules."""
    return derive.effective_prices(_shop(spark, root))


def employee_ages(spark: SparkSession, root: str, as_of: str = "2027-01-01") -> DataFrame:
    """Completed age of every employee on a date, and whether of working age."""
    return derive.employee_ages(_shop(spark, root), as_of)


def stock_markdown(spark: SparkSession, root: str, as_of: str = "2027-01-01") -> DataFrame:
    """Stock table with near-expiry plentiful rows marked down to 80%."""
    return derive.stock_markdown(_shop(spark, root), as_of)


def pack_specifications(spark: SparkSession, root: str) -> DataFrame:
    """Product attributes packed into one sorted JSON text per product."""
    shop = _shop(spark, root)
    return derive.pack_specifications(derive.specification_attributes(shop.product))


def derive_expiry(spark: SparkSession, root: str, delivered_on: str = "2027-01-04") -> DataFrame:
    """Expiry dates of the delivered batches from the delivery day and their category's shelf life."""
    return derive.derive_expiry(derive.delivered_batches(_shop(spark, root), delivered_on))


def derive_emails(spark: SparkSession, root: str, domain: str = "staff.example") -> DataFrame:
    """Lower-case Latin first.last e-mail addresses derived from staff names."""
    return derive.derive_emails(_shop(spark, root).employee, domain)


def row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Staff and card rows breaking the shop's value rules, one row per rule."""
    return audit.row_validation(_shop(spark, root))


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose declared parent is missing, for all six foreign keys."""
    return audit.orphan_audit(_shop(spark, root))


# --- changes from forms (each returns the new state of its table) ----------------------

def employee_add(spark: SparkSession, root: str) -> DataFrame:
    """Staff table after applying every staff add form."""
    return changes.employee_insert(_shop(spark, root)).table


def employee_edit(spark: SparkSession, root: str) -> DataFrame:
    """Staff table after applying every staff edit form."""
    return changes.employee_update(_shop(spark, root)).table


def employee_remove(spark: SparkSession, root: str) -> DataFrame:
    """Staff table after applying every staff delete form."""
    return changes.employee_delete(_shop(spark, root)).table


def card_add(spark: SparkSession, root: str) -> DataFrame:
    """The newly issued cards, one per accepted form."""
    return changes.customer_insert(_shop(spark, root)).table


def card_edit(spark: SparkSession, root: str) -> DataFrame:
    """Card table after applying every card edit form."""
    return changes.customer_update(_shop(spark, root)).table


def card_remove(spark: SparkSession, root: str) -> DataFrame:
    """Card table after applying every card delete form."""
    return changes.customer_delete(_shop(spark, root)).table


def category_add(spark: SparkSession, root: str) -> DataFrame:
    """Category table after applying every category add form."""
    return changes.category_insert(_shop(spark, root)).table


def category_rename(spark: SparkSession, root: str) -> DataFrame:
    """Category table after applying every category edit form."""
    return changes.category_rename(_shop(spark, root)).table


def category_remove(spark: SparkSession, root: str) -> DataFrame:
    """Category table after applying every category delete form (used ones are kept)."""
    return changes.category_delete(_shop(spark, root)).table


def product_add(spark: SparkSession, root: str) -> DataFrame:
    """Product table after applying every product add form."""
    return changes.product_insert(_shop(spark, root)).table


def product_edit(spark: SparkSession, root: str) -> DataFrame:
    """Product table after applying every product edit form."""
    return changes.product_update(_shop(spark, root)).table


def product_remove(spark: SparkSession, root: str) -> DataFrame:
    """Product table after applying every product delete form (stocked ones are kept)."""
    return changes.product_delete(_shop(spark, root)).table


def stock_edit(spark: SparkSession, root: str) -> DataFrame:
    """Stock table after applying every stock edit form."""
    return changes.stock_update(_shop(spark, root)).table


def stock_remove(spark: SparkSession, root: str) -> DataFrame:
    """Stock table after applying every stock delete form."""
    return changes.stock_delete(_shop(spark, root)).table


def stock_restock(spark: SparkSession, root: str) -> DataFrame:
    """Stock table after merging every delivery form row."""
    return changes.stock_upsert(_shop(spark, root)).table


def receipt_remove(spark: SparkSession, root: str) -> DataFrame:
    """Receipt table after applying every receipt delete form (their lines go too)."""
    return changes.receipt_delete(_shop(spark, root)).table


def resolve_upcs(spark: SparkSession, root: str) -> DataFrame:
    """For each product, its stock code and terms, or a fresh UPC for a first delivery."""
    return keys.resolve_upcs(_shop(spark, root))


# --- checkout ---------------------------------------------------------------------------

def checkout_batch(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for every posted basket, settled in arrival-stamp order."""
    return checkout.checkout(_shop(spark, root)).decisions


def checkout_receipts(spark: SparkSession, root: str) -> DataFrame:
    """The receipts and receipt lines that settling every posted basket writes, one row per line."""
    result = checkout.checkout(_shop(spark, root))
    return shuffle_join(result.new_lines, result.new_receipts, "receipt_number").select(
        "id", "receipt_number", "date", "employee_id", "customer_card_number", "upc", "quantity")


def checkout_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same decisions reached by the streaming checkout once every basket has arrived."""
    live = streaming_checkout.run_stream(spark, root, "baskets")
    return streaming_checkout.decisions(live).select(*checkout.DECISION_COLUMNS)


def live_stock(spark: SparkSession, root: str) -> DataFrame:
    """Shelf stock after baskets, deliveries, stock edits and stock deletions streamed in and took effect by their times."""
    live = streaming_checkout.run_stream(spark, root, "baskets", "deliveries", "form_posts", lateness="2 hours")
    return streaming_checkout.current_shop(live).store_product


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every item sold from the posted baskets at the price in force at that moment."""
    shop = _shop(spark, root)
    steps, _ = live_stock_changes.stock_changes(shop, DELIVERED_AT)
    result = checkout.checkout(shop, steps=steps)
    return live_stock_changes.sales_ledger(result.new_lines, result.new_receipts, steps, result.periods)


def form_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every shop table after all submitted forms took effect in the order sent."""
    return replay.replay_forms(_shop(spark, root)).rows()


def demand_forecast(spark: SparkSession, root: str, month: str = "2026-12-01") -> DataFrame:
    """Units of each stocked UPC expected to sell in a month, beside those sold."""
    return sales.demand_forecast(_shop(spark, root), month)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and promo-aware sales of each category by month, beside the same month a year earlier."""
    return sales.category_sales(_shop(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of UPCs that share receipts, with how often and how much more than by chance."""
    return sales.bought_together(_shop(spark, root).receipt_item)


def sales_total(spark: SparkSession, root: str, viewer_id: int = 100,
                date_from: str = "2025-01-01", date_to: str = "2025-12-31") -> DataFrame:
    """One row: the promo-aware sales total of a period (whole days), as a viewer sees it."""
    return sales.sales_total(_shop(spark, root), viewer_id, None, date_from, date_to)


def basket_consolidate(spark: SparkSession, root: str) -> DataFrame:
    """Posted baskets with repeated scans of a UPC merged, lines numbered by first scan."""
    return sales.basket_consolidate(sales.basket_lines(_shop(spark, root).baskets))


def daily_sales(spark: SparkSession, root: str, viewer_id: int = 100,
                date_from: str = "2025-01-01", date_to: str = "2025-12-31") -> DataFrame:
    """Per day and cashier: receipt count, promo-aware total and VAT over a period."""
    return sales.daily_sales(_shop(spark, root), viewer_id, date_from, date_to)


def cashier_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and working day: sales of the week, month and year that end on it."""
    return trends.cashier_trend(_shop(spark, root))


def customer_scores(spark: SparkSession, root: str, as_of: str = "2027-01-01") -> DataFrame:
    """Loyalty cards scored 1 to 5 by how recently, how often and how much they buy."""
    return trends.customer_scores(_shop(spark, root), as_of)


def receipt_pages(spark: SparkSession, root: str) -> DataFrame:
    """The receipts report as numbered pages with page totals and carried-over totals."""
    return reports.receipt_pages(_shop(spark, root))
