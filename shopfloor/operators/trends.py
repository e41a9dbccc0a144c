"""How cashiers' sales develop, and how customers compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.money import TOTAL
from shopfloor.operators.sales import receipt_totals, receipt_values
from shopfloor.plans.ordering import running_sums
from shopfloor.plans.session import checkpoint_dir
from shopfloor.sources.tables import Shop

SPANS = (7, 30, 365)


def cashier_trend(shop: Shop, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per employee and day with receipts: promo-aware sales of the last 7, 30 and 365 days up to that day.

    Receipts are first added up by day, so the window of even the busiest
    cashier holds one row a day. Receipts of deleted staff drop out.
    """
    staff = shop.employee.select(F.col("id").alias("employee_id"))
    receipts = shop.receipt.select("receipt_number", "date", "employee_id").join(staff, "employee_id", "left_semi")
    days = (receipt_totals(receipts, shop).groupBy("employee_id", F.to_date("date").alias("day"))
            .agg(F.sum("total_sum").alias("total")))
    by_day = Window.partitionBy("employee_id").orderBy(F.datediff("day", F.lit("1970-01-01")))
    return days.select("employee_id", "day", *[
        F.sum("total").over(by_day.rangeBetween(1 - span, 0)).cast(TOTAL).alias(f"last_{span}_days") for span in spans])


def _score(rows: DataFrame, measure: str, more_is_better: bool, name: str) -> DataFrame:
    """Add 1 to 5 by the share of rows that are strictly worse; equal figures get equal scores."""
    rank = F.col(measure) if more_is_better else -F.col(measure)
    figures = rows.groupBy(measure).agg(F.count("*").alias("_rows")).withColumn("_rank", rank)
    worse = running_sums(figures, ["_rank"], {"_worse": "_rows"}, inclusive=False)
    total = rows.select(F.count("*")).scalar()
    return (rows.join(worse.select(measure, "_worse"), measure)
            .withColumn(name, (1 + F.floor(5 * F.col("_worse") / total)).cast("int")).drop("_worse"))


def customer_scores(shop: Shop, as_of: str) -> DataFrame:
    """Cards with receipts before a day, scored 1 to 5 (best) by how recently, how often and how much they buy.

    Purchases count at today's list prices. Each score compares a card with all others.
    """
    checkpoint_dir(shop.spark)
    before = shop.receipt.filter(F.col("date") < F.lit(as_of).cast("timestamp_ntz")).filter(
        F.col("customer_card_number").isNotNull()).select(
        "receipt_number", "date", F.col("customer_card_number").alias("card_number"))
    held = before.join(shop.customer_card.select("card_number"), "card_number", "left_semi")
    cards = (held.join(receipt_values(shop), "receipt_number", "left").groupBy("card_number").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("date"))).cast("long").alias("days_since"),
        F.count("*").alias("receipt_count"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(TOTAL).alias("spent")).checkpoint())
    for measure, more_is_better, name in (("days_since", False, "recency_score"),
                                          ("receipt_count", True, "frequency_score"), ("spent", True, "money_score")):
        cards = _score(cards, measure, more_is_better, name)
    return cards.select("card_number", "days_since", "receipt_count", "spent",
                        "recency_score", "frequency_score", "money_score")


_PRICED = """
p AS (SELECT upc, price, CASE WHEN is_promotional AND promo_price <> 0 THEN promo_price ELSE price END AS shelf
      FROM store_product)"""

CASHIER_TREND_SQL = f"""
WITH {_PRICED},
r AS (SELECT r.employee_id, CAST(r.date AS DATE) AS day,
             coalesce((SELECT sum(i.quantity * p.shelf) FROM receipt_item i JOIN p ON p.upc = i.upc
                       WHERE i.receipt_number = r.receipt_number), 0) AS total
      FROM receipt r WHERE EXISTS (SELECT 1 FROM employee e WHERE e.id = r.employee_id)),
d AS (SELECT employee_id, day, sum(total) AS total FROM r GROUP BY ALL)
SELECT a.employee_id, a.day,
       sum(b.total) FILTER (b.day > a.day - 7)::DECIMAL(38,2) AS last_7_days,
       sum(b.total) FILTER (b.day > a.day - 30)::DECIMAL(38,2) AS last_30_days,
       sum(b.total)::DECIMAL(38,2) AS last_365_days
FROM d a JOIN d b ON b.employee_id = a.employee_id AND b.day <= a.day AND b.day > a.day - 365
GROUP BY a.employee_id, a.day
"""

CUSTOMER_SCORES_SQL = f"""
WITH {_PRICED},
v AS (SELECT i.receipt_number, sum(i.quantity * p.price) AS value FROM receipt_item i JOIN p ON p.upc = i.upc
      GROUP BY i.receipt_number),
c AS (SELECT r.customer_card_number AS card_number, date_diff('day', max(r.date)::DATE, DATE '2027-01-01') AS days_since,
             count(*) AS receipt_count, coalesce(sum(v.value), 0)::DECIMAL(38,2) AS spent
      FROM receipt r LEFT JOIN v ON v.receipt_number = r.receipt_number
      WHERE r.date < TIMESTAMP '2027-01-01' AND r.customer_card_number IN (SELECT card_number FROM customer_card)
      GROUP BY r.customer_card_number),
w AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY days_since DESC) - 1 AS older,
             rank() OVER (ORDER BY receipt_count) - 1 AS rarer, rank() OVER (ORDER BY spent) - 1 AS poorer FROM c)
SELECT card_number, days_since, receipt_count, spent, (1 + 5 * older // n)::INT AS recency_score,
       (1 + 5 * rarer // n)::INT AS frequency_score, (1 + 5 * poorer // n)::INT AS money_score
FROM w
"""
