"""Printable reports and their export.

A report is an ordinary DataFrame with a fixed column set and order. Export
writes it with a generation stamp in the report's own format (each report
page prints its stamp differently), as CSV, JSON or Parquet, through Spark's
writers, so a large report is written in parallel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import prices, text
from shopfloor.functions.money import TOTAL
from shopfloor.operators.sales import receipt_totals
from shopfloor.plans.ordering import number_rows, running_sums
from shopfloor.sources.tables import Shop

# Stamp formats of the printed reports (Spark datetime patterns).
RECEIPTS_STAMP = "dd.MM.yyyy HH:mm"
EMPLOYEES_STAMP = "dd-MM-yyyy HH:mm:ss"
CUSTOMERS_STAMP = "dd.MM.yyyy"
DEFAULT_STAMP = "dd.MM.yyyy HH:mm"

# Yes / no labels of the stock report's promotion column.
YES_LABEL = "Так"
NO_LABEL = "Ні"


def report_categories(shop: Shop) -> DataFrame:
    """Every category number and name, by name (binary order), ties by number."""
    return shop.category.select("category_number", "name").orderBy("name", "category_number")


def report_receipts(shop: Shop, employee_id: int | None = None, date_from: str | None = None,
                    date_to: str | None = None) -> DataFrame:
    """Receipts with promo-aware total, VAT and cashier name, newest first.

    Receipts of deleted staff drop out; dates, when given, are whole days.
    """
    r = shop.receipt
    if employee_id:
        r = r.filter(F.col("employee_id") == F.lit(employee_id))
    if date_from:
        r = r.filter(F.col("date") >= F.to_timestamp_ntz(F.lit(date_from)))
    if date_to:
        r = r.filter(F.col("date") < F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(date_to)), 1)))
    emp = shop.employee.select(F.col("id").alias("employee_id"),
                               text.short_name().alias("cashier_name"))
    listed = r.join(emp, "employee_id").select("receipt_number", "date", "cashier_name")
    return (receipt_totals(listed, shop)
            .select("receipt_number", "date", "total_sum", "vat", "cashier_name")
            .orderBy(F.col("date").desc(), "receipt_number"))


def receipt_pages(shop: Shop, rows_per_page: int = 40) -> DataFrame:
    """The receipts report cut into numbered pages, each with its total and what the pages before carry over.

    Rows are numbered in range-partitioned blocks, and pages are summed before their totals run on.
    """
    report = report_receipts(shop).withColumnRenamed("date", "_date")
    numbered = number_rows(report, [F.col("_date").desc(), "receipt_number"], start=0, name="_n").checkpoint()
    lines = numbered.withColumn("page", F.floor(F.col("_n") / rows_per_page) + 1)
    pages = lines.groupBy("page").agg(F.sum("total_sum").alias("page_total"))
    carried = running_sums(pages, ["page"], {"carried_over": "page_total"}, inclusive=False)
    return (lines.join(carried, "page").select(
        "page", (F.col("_n") % rows_per_page + 1).cast("int").alias("line"), "receipt_number",
        F.col("_date").alias("date"), "total_sum", "vat", "cashier_name", F.col("page_total").cast(TOTAL).alias("page_total"),
        F.col("carried_over").cast(TOTAL).alias("carried_over")).orderBy("page", "line"))


def report_employees(shop: Shop) -> DataFrame:
    """Staff without passwords: given-name-first full name and an address line."""
    return (shop.employee.select(
        "id",
        text.compact_join(" ", "first_name", "middle_name", "last_name").alias("full_name"),
        "last_name", "first_name", "middle_name", "position", "salary", "birth_date",
        "start_date", "phone", "email",
        F.concat("city", F.lit(", "), "street", F.lit(", "), "postal_code").alias("address"))
        .orderBy("last_name", "first_name", "id"))


def report_products(shop: Shop) -> DataFrame:
    """Id, name, manufacturer and specifications of every product, by id."""
    return shop.product.select("id", "name", "manufacturer", "specifications").orderBy("id")


def report_stock(shop: Shop) -> DataFrame:
    """Stock with product, shelf price, category, quantity and a yes/no promotion label."""
    prod = shop.product.select(F.col("id").alias("product_id"),
                               F.col("name").alias("product_name"), "category_number")
    cat = shop.category.select("category_number", F.col("name").alias("category_name"))
    return (shop.store_product.join(prod, "product_id").join(cat, "category_number")
            .select("upc", "product_name",
                    prices.promo_or_list_price().alias("shelf_price"), "category_name",
                    "quantity",
                    F.when(prices.is_promo(), F.lit(YES_LABEL)).otherwise(F.lit(NO_LABEL))
                    .alias("promo_label"))
            .orderBy("product_name", "upc"))


def report_customers(shop: Shop) -> DataFrame:
    """Loyalty cards with full name, phone, address without empty parts and discount."""
    return (shop.customer_card.select(
        "card_number",
        text.compact_join(" ", "last_name", "first_name", "middle_name").alias("full_name"),
        "phone",
        text.compact_join(", ", "city", "street", "postal_code").alias("address"),
        "discount_percent", "last_name", "first_name")
        .orderBy("last_name", "first_name", "card_number")
        .drop("last_name", "first_name"))


def stamped(report: DataFrame, generated_at: datetime, stamp_format: str = DEFAULT_STAMP,
            column: str = "generated_at") -> DataFrame:
    """The report with its generation stamp, formatted as the printed page shows it."""
    wall_clock = F.to_timestamp_ntz(F.lit(generated_at.strftime("%Y-%m-%d %H:%M:%S")))
    return report.withColumn(column, F.date_format(wall_clock, stamp_format))


def export_report(report: DataFrame, path: str, fmt: str, generated_at: datetime,
                  stamp_format: str = DEFAULT_STAMP) -> str:
    """Write a stamped report to `path` as csv, json or parquet; returns the path.

    A sorted report is range-partitioned by its sort keys, so its part files
    read back in name order give the rows in report order.
    """
    out = stamped(report, generated_at, stamp_format)
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        # Names may carry meaningful leading or trailing spaces; keep them.
        (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
    return path


REPORT_CATEGORIES_SQL = "SELECT category_number, name FROM category ORDER BY name, category_number"

RECEIPT_PAGES_SQL = """
WITH t AS (SELECT i.receipt_number, sum(i.quantity * CASE WHEN is_promotional AND promo_price <> 0 THEN promo_price
                                                     ELSE price END) AS total
           FROM receipt_item i JOIN store_product s ON s.upc = i.upc GROUP BY i.receipt_number),
r AS (SELECT r.receipt_number, r.date, coalesce(t.total, 0)::DECIMAL(38,2) AS total_sum,
             e.last_name || ' ' || e.first_name AS cashier_name,
             row_number() OVER (ORDER BY r.date DESC, r.receipt_number) - 1 AS n
      FROM receipt r JOIN employee e ON e.id = r.employee_id LEFT JOIN t ON t.receipt_number = r.receipt_number)
SELECT n // 40 + 1 AS page, (n % 40 + 1)::INT AS line, receipt_number, date, total_sum,
       round(total_sum * 0.2, 2)::DECIMAL(38,2) AS vat, cashier_name,
       sum(total_sum) OVER (PARTITION BY n // 40)::DECIMAL(38,2) AS page_total,
       coalesce(sum(total_sum) OVER (ORDER BY n // 40 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(38,2)
         AS carried_over
FROM r ORDER BY n
"""

REPORT_RECEIPTS_SQL = """
SELECT r.receipt_number, r.date,
       CAST(coalesce((SELECT SUM(ri.quantity * CASE WHEN sp.is_promotional
              AND sp.promo_price IS NOT NULL AND sp.promo_price <> 0
              THEN sp.promo_price ELSE sp.price END)
            FROM receipt_item ri JOIN store_product sp ON sp.upc = ri.upc
            WHERE ri.receipt_number = r.receipt_number), 0) AS DECIMAL(38,2)) AS total_sum,
       CAST(round(coalesce((SELECT SUM(ri.quantity * CASE WHEN sp.is_promotional
              AND sp.promo_price IS NOT NULL AND sp.promo_price <> 0
              THEN sp.promo_price ELSE sp.price END)
            FROM receipt_item ri JOIN store_product sp ON sp.upc = ri.upc
            WHERE ri.receipt_number = r.receipt_number), 0) * 0.2, 2) AS DECIMAL(38,2)) AS vat,
       e.last_name || ' ' || e.first_name AS cashier_name
FROM receipt r JOIN employee e ON e.id = r.employee_id
ORDER BY r.date DESC, r.receipt_number
"""

REPORT_EMPLOYEES_SQL = """
SELECT id,
       concat_ws(' ', nullif(first_name, ''), nullif(middle_name, ''), nullif(last_name, ''))
         AS full_name,
       last_name, first_name, middle_name, position, salary, birth_date, start_date, phone,
       email, city || ', ' || street || ', ' || postal_code AS address
FROM employee ORDER BY last_name, first_name, id
"""

REPORT_PRODUCTS_SQL = "SELECT id, name, manufacturer, specifications FROM product ORDER BY id"

REPORT_STOCK_SQL = """
SELECT sp.upc, p.name AS product_name,
       CASE WHEN sp.is_promotional AND sp.promo_price IS NOT NULL AND sp.promo_price <> 0
            THEN sp.promo_price ELSE sp.price END AS shelf_price,
       c.name AS category_name, sp.quantity,
       CASE WHEN sp.is_promotional THEN 'Так' ELSE 'Ні' END AS promo_label
FROM store_product sp
JOIN product p ON p.id = sp.product_id
JOIN category c ON c.category_number = p.category_number
ORDER BY p.name, sp.upc
"""

REPORT_CUSTOMERS_SQL = """
SELECT card_number,
       concat_ws(' ', nullif(last_name, ''), nullif(first_name, ''), nullif(middle_name, ''))
         AS full_name,
       phone,
       concat_ws(', ', nullif(city, ''), nullif(street, ''), nullif(postal_code, '')) AS address,
       discount_percent
FROM customer_card ORDER BY last_name, first_name, card_number
"""
