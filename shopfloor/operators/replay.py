"""The next state of the whole shop after every submitted form, in the order they were sent.

Whether a form takes effect depends on what earlier forms left: a product can
be deleted once its last stock row is gone, a category once no product belongs
to it, and an edit needs a row that exists at that moment. Rows are therefore
given the span of `seq` in which they exist. Stock spans decide which products
may go, product spans decide which categories may go, and each table is then
changed once. Staff forms also compete for e-mail addresses, which edits free
again, so they are settled in rounds: each round decides every form that no
earlier undecided form can affect.

New categories, products and cards get numbers that were never used, also when
the row that held the largest one has been deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import coerce
from shopfloor.functions.validate import completed_years
from shopfloor.operators import changes
from shopfloor.operators.changes import (ADULT_AGE, EMPLOYEE_COLUMNS, form_rows, latest, rejects,
                                         replace_rows, split_checked, staff_checks, staff_rows,
                                         union_all)
from shopfloor.plans.ordering import running_sums
from shopfloor.plans.session import checkpoint_dir
from shopfloor.sources.tables import SHOP_TABLES, Shop, write_change

#: The span of a row that was there before the first form and stays after the last.
START, END = -(1 << 63), (1 << 63) - 1


@dataclass
class ReplayResult:
    tables: dict[str, DataFrame]
    rejected: DataFrame

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write every table and the rejected forms to a new folder."""
        write_change(spark, folder, self.tables, {"rejected": self.rejected})

    def rows(self) -> DataFrame:
        """Every row of every table as (table_name, row_key, row), the row as JSON."""
        return union_all(*[
            t.select(F.lit(name).alias("table_name"), F.col(t.columns[0]).cast("string").alias("row_key"),
                     F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
            for name, t in self.tables.items()])


@dataclass
class _Changed:
    """A table after its forms, with the edits that took effect and the keys that went, by seq."""

    table: DataFrame
    edits: DataFrame
    ends: DataFrame
    rejected: DataFrame


def _deletions(shop: Shop, form: str, key: str, parse=None) -> DataFrame:
    target = F.col("target_key")
    return form_rows(shop, form).select("seq", "form", "target_key",
                                        (parse(target) if parse else target).alias(key))


def _change(rows: DataFrame, key: str, edits: DataFrame, deletions: DataFrame) -> _Changed:
    """Apply edits and deletions to rows, each of which exists from its `_from` on.

    The first deletion after a row came removes it; an edit counts while the
    row exists, and the last one that counts gives its values.
    """
    named = edits.select(key).unionByName(deletions.select(key))
    born = (rows.select(key, "_from").join(named, key, "left_semi")
            .groupBy(key).agg(F.min("_from").alias("_from")).checkpoint())
    ends = (deletions.join(born, key).filter(F.col("seq") > F.col("_from"))
            .groupBy(key).agg(F.min("seq").alias("_until")).checkpoint())
    valid = (edits.join(born, key).join(ends, key, "left")
             .filter((F.col("seq") > F.col("_from"))
                     & (F.col("seq") < F.coalesce("_until", F.lit(END))))
             .drop("_from", "_until").checkpoint())
    columns = [c for c in edits.columns if c not in ("seq", "form", "target_key", key)]
    table = (replace_rows(rows.drop("_from"), latest(valid, key), key, columns)
             .join(ends, key, "left_anti").select(*[c for c in rows.columns if c != "_from"]))
    done = valid.select("seq").unionByName(ends.select(F.col("_until").alias("seq")))
    posted = edits.select("seq", "form", "target_key").unionByName(
        deletions.select("seq", "form", "target_key"))
    return _Changed(table, valid, ends, rejects(posted.join(done, "seq", "left_anti"), "no such key"))


def _with_additions(table: DataFrame, added: DataFrame) -> DataFrame:
    return table.withColumn("_from", F.lit(START)).unionByName(
        added.select(*table.columns, F.col("seq").alias("_from")))


def _split_by(rows: DataFrame, refused: Column) -> tuple[DataFrame, DataFrame]:
    refused = F.coalesce(refused, F.lit(False))
    return rows.filter(~refused), rejects(rows.filter(refused), "still referenced")


def _products_out_of_stock(stock: DataFrame, gone: DataFrame, deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The product deletions sent after the last stock row of the product went, and the refused ones."""
    held = (stock.select("upc", F.col("product_id").alias("id")).join(deletions, "id", "left_semi")
            .join(gone, "upc", "left").groupBy("id")
            .agg(F.max(F.coalesce("_until", F.lit(END))).alias("_held")))
    return _split_by(deletions.join(held, "id", "left"), F.col("seq") < F.col("_held"))


def _empty_categories(products: DataFrame, changed: _Changed, deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The category deletions sent while no product belonged to the category, and the refused ones.

    Products enter a category and leave it; a running count per category
    tells how many it held when each deletion was sent.
    """
    key = "category_number"
    touched = changed.edits.select("id").unionByName(changed.ends.select("id"))
    still = products.join(touched, "id", "left_anti").select(key, F.col("_from").alias("at"), F.lit(1).alias("change"))
    moves = (products.join(touched, "id", "left_semi").select("id", key, F.col("_from").alias("at"))
             .unionByName(changed.edits.select("id", key, F.col("seq").alias("at"))))
    following = F.lead("at").over(Window.partitionBy("id").orderBy("at"))
    stays = (moves.withColumn("_next", following).join(changed.ends, "id", "left")
             .select(key, "at", F.coalesce("_next", "_until").alias("left")))
    flow = union_all(still, stays.select(key, "at", F.lit(1).alias("change")),
                     stays.filter("left is not null").select(key, F.col("left").alias("at"), F.lit(-1).alias("change")),
                     deletions.select(key, F.col("seq").alias("at"), F.lit(0).alias("change")))
    totals = (flow.join(deletions.select(key), key, "left_semi")
              .groupBy(key, "at").agg(F.sum("change").alias("change")))
    held = running_sums(totals, ["at"], {"_held": "change"}, keys=[key]).select(
        key, F.col("at").alias("seq"), "_held")
    return _split_by(deletions.join(held, [key, "seq"], "left"), F.col("_held") > 0)


def _staff(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """The staff table after its forms, and the rejects."""
    added, edited = staff_rows(form_rows(shop, "employee_add")), staff_rows(form_rows(shop, "employee_edit"))
    age = completed_years("birth_date", F.to_date("posted_at"))
    new, bad_new = split_checked(added, staff_checks(added) + [(age < ADULT_AGE, "under 18")])
    edits, bad_edits = split_checked(edited, staff_checks(edited))
    gone = _deletions(shop, "employee_delete", "id", coerce.parse_long)
    posted = ["seq", "form", "target_key", *EMPLOYEE_COLUMNS]
    waiting = (new.select(*posted).unionByName(edits.select(*posted))
               .unionByName(gone, allowMissingColumns=True).checkpoint())
    ids, emails = waiting.select("id"), waiting.select("email")
    staff = shop.employee
    concerned = (staff.join(ids, "id", "left_semi")
                 .unionByName(staff.join(ids, "id", "left_anti").join(emails, "email", "left_semi")
                              .select(*staff.columns)).checkpoint())
    others = staff.join(concerned, "id", "left_anti")
    refused = [bad_new, bad_edits]

    decided = None
    while not waiting.isEmpty():
        first_of_id = waiting.groupBy("id").agg(F.min("seq").alias("_first"))
        first_of_email = waiting.groupBy("email").agg(F.min("seq").alias("_first_email"))
        # Who holds an address now, and the first form that may make them give it up.
        holders = (concerned.select("email", "id").join(first_of_id, "id", "left").groupBy("email")
                   .agg(F.min("_first").alias("_moves"), F.min("id").alias("_low"), F.max("id").alias("_high")))
        present = concerned.groupBy("id").agg(F.first("password").alias("_password"), F.lit(True).alias("_present"))
        unknown = F.col("id").isNull()
        ready = (waiting.join(first_of_id, "id", "left").join(first_of_email, "email", "left")
                 .join(holders, "email", "left").join(present, "id", "left")
                 .filter(unknown | ((F.col("seq") == F.col("_first"))
                                    & (F.col("email").isNull() | (F.col("seq") == F.col("_first_email")))
                                    & (F.col("seq") <= F.coalesce("_moves", F.lit(END))))))
        is_there = F.coalesce("_present", F.lit(False))
        taken = F.coalesce((F.col("_low") != F.col("id")) | (F.col("_high") != F.col("id")), F.lit(False))
        reason = (F.when((F.col("form") == "employee_add") & (is_there | taken), "id or email already in use")
                  .when((F.col("form") != "employee_add") & ~is_there, "no such key")
                  .when((F.col("form") == "employee_edit") & taken, "email belongs to another employee"))
        given = F.when((F.col("form") == "employee_edit") & (F.coalesce("password", F.lit("")) == ""),
                       F.col("_password")).otherwise(F.col("password"))
        verdicts = (ready.withColumn("password", given).withColumn("reason", reason)
                    .select(*posted, "reason").checkpoint())
        accepted = verdicts.filter("reason is null")
        concerned = (concerned.join(accepted, "id", "left_anti").select(*EMPLOYEE_COLUMNS)
                     .unionByName(accepted.filter("form <> 'employee_delete'").select(*EMPLOYEE_COLUMNS))
                     .checkpoint())
        no = verdicts.filter("reason is not null").select("seq", "form", "target_key", "reason")
        decided = (no if decided is None else decided.unionByName(no)).checkpoint()
        waiting = waiting.join(verdicts, "seq", "left_anti").checkpoint()
    return (others.select(*EMPLOYEE_COLUMNS).unionByName(concerned.select(*EMPLOYEE_COLUMNS)),
            union_all(*refused, *([] if decided is None else [decided])))


def replay_forms(shop: Shop) -> ReplayResult:
    """Apply every submitted form to every table, as if one after the other by `seq`."""
    checkpoint_dir(shop.spark)
    edits, bad_stock = changes.stock_edits(shop)
    stock = _change(shop.store_product.withColumn("_from", F.lit(START)), "upc", edits,
                    _deletions(shop, "stock_delete", "upc"))

    added, bad_new_products = changes.product_additions(shop)
    products = _with_additions(shop.product, added.checkpoint())
    edits, bad_products = changes.product_edits(shop)
    allowed, stocked = _products_out_of_stock(
        shop.store_product, stock.ends, _deletions(shop, "product_delete", "id", coerce.parse_long))
    product = _change(products, "id", edits, allowed.drop("_held"))

    added, bad_new_categories = changes.category_additions(shop)
    edits, bad_categories = changes.category_edits(shop)
    allowed, used = _empty_categories(
        products, product, _deletions(shop, "category_delete", "category_number", coerce.parse_long))
    category = _change(_with_additions(shop.category, added.checkpoint()), "category_number", edits,
                       allowed.drop("_held"))

    added, bad_new_cards = changes.card_additions(shop)
    edits, bad_cards = changes.card_edits(shop)
    card = _change(_with_additions(shop.customer_card, added.checkpoint()), "card_number", edits,
                   _deletions(shop, "card_delete", "card_number"))

    staff, bad_staff = _staff(shop)
    receipts = changes.receipt_delete(shop)
    tables = {"employee": staff, "category": category.table, "product": product.table,
              "store_product": stock.table, "customer_card": card.table, **receipts.tables}
    return ReplayResult(
        {name: tables[name] for name in SHOP_TABLES},
        union_all(*[r.select("seq", "form", "target_key", "reason") for r in (
            bad_stock, stock.rejected, bad_new_products, bad_products, stocked, product.rejected,
            bad_new_categories, bad_categories, used, category.rejected, bad_new_cards, bad_cards,
            card.rejected, bad_staff, receipts.rejected)]))
