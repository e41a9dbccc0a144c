"""Audits of the shop tables against rules the database does not enforce.

`row_validation` applies the value rules the staff and card forms check.
`orphan_audit` finds child rows whose declared parent is missing: the shop
declares six foreign keys but never enforces them, and deletions leave
orphans behind on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.text import is_blank
from shopfloor.functions.validate import reasons, valid_email, valid_phone, valid_position
from shopfloor.plans.settle import settle_in_order
from shopfloor.sources.tables import Shop

PERSON_REQUIRED = ("last_name", "first_name", "phone", "city", "street", "postal_code")


def _any_blank(cols) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | is_blank(c)
    return out


def row_validation(shop: Shop) -> DataFrame:
    """One row per failed rule per staff or card row: (table_name, row_key, reason)."""
    e = shop.employee.select(
        F.lit("employee").alias("table_name"), F.col("id").cast("string").alias("row_key"),
        reasons((_any_blank([*PERSON_REQUIRED, "email", "password"]), "blank"),
                (~valid_phone("phone"), "phone"),
                (~valid_position("position"), "position"),
                (~valid_email("email"), "email"),
                (F.col("salary") < 0, "negative")).alias("_r"))
    c = shop.customer_card.select(
        F.lit("customer_card").alias("table_name"), F.col("card_number").alias("row_key"),
        reasons((_any_blank(PERSON_REQUIRED), "blank"),
                (~valid_phone("phone"), "phone"),
                (F.col("discount_percent") < 0, "negative")).alias("_r"))
    return (e.unionByName(c)
            .select("table_name", "row_key", F.explode("_r").alias("reason"))
            .distinct())


def _orphans(child: DataFrame, table: str, key: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of one table whose non-NULL foreign keys have no parent with exactly that value.

    `parents` maps each foreign key to its parents' keys. The table is read once and passes
    through one join for each key. A NULL is replaced by a text of the row's own, so NULLs don't meet in one task.
    """
    rows, lost = child.select(key, *parents), []
    for fk, values in parents.items():
        known = values.select(F.col(values.columns[0]).cast("string").alias(f"_{fk}")).distinct()
        own = F.coalesce(F.col(fk).cast("string"), F.concat(F.lit("\0"), F.col(key).cast("string")))
        rows = rows.withColumn(f"_{fk}", own).join(known.withColumn(f"_has_{fk}", F.lit(True)), f"_{fk}", "left")
        lost.append(F.when(F.col(fk).isNotNull() & F.col(f"_has_{fk}").isNull(), F.struct(
            F.lit(fk).alias("fk_column"), F.col(fk).cast("string").alias("missing_value"))))
    return rows.select(F.lit(table).alias("child_table"), F.col(key).cast("string").alias("child_key"),
                       F.explode(F.array_compact(F.array(*lost))).alias("lost")).select("child_table", "child_key", "lost.*")


def orphan_audit(shop: Shop) -> DataFrame:
    """Child rows with a missing parent, for all six declared foreign keys."""
    stock, product, receipt = shop.store_product, shop.product, shop.receipt
    lines = _orphans(shop.receipt_item, "receipt_item", "id", {
        "upc": stock.select("upc"), "receipt_number": receipt.select("receipt_number")})
    return (lines.unionByName(_orphans(receipt, "receipt", "receipt_number", {
        "employee_id": shop.employee.select("id"), "customer_card_number": shop.customer_card.select("card_number")}))
        .unionByName(_orphans(stock, "store_product", "upc", {"product_id": product.select("id")}))
        .unionByName(_orphans(product, "product", "id", {"category_number": shop.category.select("category_number")})))


_BLANK = "regexp_matches(coalesce({c}, ''), '^\\s*$')"

ROW_VALIDATION_SQL = """
WITH e AS (
  SELECT 'employee' AS table_name, CAST(id AS VARCHAR) AS row_key,
    [CASE WHEN {eb} THEN 'blank' END,
     CASE WHEN NOT coalesce(regexp_full_match(phone, '\\+380[0-9]{{9}}'), false) THEN 'phone' END,
     CASE WHEN coalesce(position NOT IN ('Касир', 'Менеджер'), true) THEN 'position' END,
     CASE WHEN NOT coalesce(regexp_full_match(email, '[^@]+@[^@]+'), false) THEN 'email' END,
     CASE WHEN salary < 0 THEN 'negative' END] AS r
  FROM employee
  UNION ALL
  SELECT 'customer_card', card_number,
    [CASE WHEN {cb} THEN 'blank' END,
     CASE WHEN NOT coalesce(regexp_full_match(phone, '\\+380[0-9]{{9}}'), false) THEN 'phone' END,
     CASE WHEN discount_percent < 0 THEN 'negative' END]
  FROM customer_card)
SELECT DISTINCT table_name, row_key, reason
FROM (SELECT table_name, row_key, unnest(r) AS reason FROM e)
WHERE reason IS NOT NULL
""".format(
    eb=" OR ".join(_BLANK.format(c=c) for c in (*PERSON_REQUIRED, "email", "password")),
    cb=" OR ".join(_BLANK.format(c=c) for c in PERSON_REQUIRED))

ORPHAN_AUDIT_SQL = """
SELECT 'product' AS child_table, CAST(id AS VARCHAR) AS child_key,
       'category_number' AS fk_column, CAST(category_number AS VARCHAR) AS missing_value
FROM product p WHERE category_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category c WHERE c.category_number = p.category_number)
UNION ALL
SELECT 'store_product', upc, 'product_id', CAST(product_id AS VARCHAR)
FROM store_product s WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product p WHERE p.id = s.product_id)
UNION ALL
SELECT 'receipt', receipt_number, 'customer_card_number', customer_card_number
FROM receipt r WHERE customer_card_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_card c WHERE c.card_number = r.customer_card_number)
UNION ALL
SELECT 'receipt', receipt_number, 'employee_id', CAST(employee_id AS VARCHAR)
FROM receipt r WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.id = r.employee_id)
UNION ALL
SELECT 'receipt_item', CAST(id AS VARCHAR), 'receipt_number', receipt_number
FROM receipt_item i WHERE receipt_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM receipt r WHERE r.receipt_number = i.receipt_number)
UNION ALL
SELECT 'receipt_item', CAST(id AS VARCHAR), 'upc', upc
FROM receipt_item i WHERE upc IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_product s WHERE s.upc = i.upc)
"""


def enforce_keys(existing: DataFrame, rows: DataFrame, key: str, unique: tuple[str, ...] = (),
                 required: tuple[str, ...] = (), order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Split new rows into those that may be inserted and rejects with a reason.

    A row is rejected when a required column is NULL, or when its key or a
    unique column's value is held by the table or by an earlier accepted row
    (in `order`). A row rejected for one value does not claim the others, so
    several values are settled in order by the admission engine, each value a
    resource of capacity one. A key alone goes to the first row that names it.
    """
    cols = (key, *unique)
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c} is NULL"))
                                        for c in required]))
    tagged = rows.withColumn("_missing", missing)
    bad = tagged.filter(F.size("_missing") > 0).select(
        "*", F.array_join("_missing", ", ").alias("reason")).drop("_missing")
    ok = tagged.filter(F.size("_missing") == 0).drop("_missing")

    if not unique:
        # Rows that share even their place in the order can't be told apart, so none of them gets the key.
        first = (ok.groupBy(key, order).agg(F.count("*").alias("_n")).filter("_n = 1")
                 .groupBy(key).agg(F.min(order).alias("_first")).join(existing.select(key), key, "left_anti"))
        wins = F.col(key).isNull() | F.coalesce(F.col(order) == F.col("_first"), F.lit(False))
        return _split(ok.join(first, key, "left").withColumn("accepted", wins).drop("_first"), bad)

    def resource(c: str) -> F.Column:
        return F.concat(F.lit(c + ":"), F.col(c).cast("string"))

    taken = None
    for c in cols:
        part = existing.select(resource(c).alias("resource"))
        taken = part if taken is None else taken.unionByName(part)
    demands = None
    for c in cols:
        part = ok.filter(F.col(c).isNotNull()).select(
            F.col(order).alias("request_id"), resource(c).alias("resource"), F.lit(1).alias("amount"))
        demands = part if demands is None else demands.unionByName(part)
    capacity = (demands.select("resource").distinct()
                .join(taken.distinct().withColumn("_taken", F.lit(True)), "resource", "left")
                .select("resource", F.when(F.col("_taken"), 0).otherwise(1).alias("capacity")))
    verdict = settle_in_order(ok.select(F.col(order).alias("request_id"), order), demands,
                              capacity, [order], key="request_id")
    return _split(ok.join(verdict.withColumnRenamed("request_id", order), order), bad)


def _split(decided: DataFrame, bad: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = decided.filter("accepted").drop("accepted")
    clash = (decided.filter(~F.col("accepted")).drop("accepted")
             .withColumn("reason", F.lit("key or unique value already in use")))
    return accepted, bad.unionByName(clash)
