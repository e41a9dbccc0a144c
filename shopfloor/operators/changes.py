"""Validated bulk changes to the shop tables from submitted back-office forms.

The shop applies one form at a time. Here each operator takes every form of
its kind at once (rows of `form_posts`, or of `deliveries` for restocking),
ordered by their unique `seq`, and returns a `ChangeResult`: the complete new
table, the rejected rows with a reason, and every table it changed, ready
to be written together with `ChangeResult.write`. Inputs are never
modified in place.

Common rules: among several valid updates of one key the one with the
largest seq wins; updating or deleting an unknown key changes nothing and is
reported; new keys are allocated in seq order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import coerce, prices
from shopfloor.functions.text import is_blank, strip
from shopfloor.functions.validate import (completed_years, reasons, valid_email, valid_phone,
                                          valid_position)
from shopfloor.operators.audit import enforce_keys
from shopfloor.operators.keys import assign_card_numbers, assign_ids, next_key
from shopfloor.plans.ordering import number_rows
from shopfloor.sources.tables import (CUSTOMER_CARD, DEFAULTS, EMPLOYEE, MONEY, OPTIONAL_COLUMNS,
                                      PERCENT, PRODUCT, SCHEMAS, STORE_PRODUCT, UNIQUE, Shop, write_change)

ADULT_AGE = 18


@dataclass
class ChangeResult:
    """Outcome of a change: the new table, rejected inputs, and what changed: full new
    copies of rewritten tables and, for insert-only changes, just the added rows."""

    table: DataFrame
    rejected: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)

    def apply_to(self, shop: Shop) -> Shop:
        """The shop with this change applied."""
        added = {name: shop.table(name).unionByName(rows) for name, rows in self.appends.items()}
        return shop.replace(**self.tables, **added)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the changed tables, the added rows and the rejects to a new folder."""
        write_change(spark, folder, self.tables, self.appends | {"rejected": self.rejected})


def form_rows(shop: Shop, form: str) -> DataFrame:
    """Posts of one form, one column per form field."""
    return (shop.form_posts.filter(F.col("form") == F.lit(form))
            .select("seq", "posted_at", "form", "target_key", "fields.*"))


def split_checked(rows: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Rows failing no check, and the others as rejects with their reasons."""
    tagged = rows.withColumn("_reasons", reasons(*checks))
    ok = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
    bad = tagged.filter(F.size("_reasons") > 0).select(
        "seq", "form", "target_key", F.array_join("_reasons", ", ").alias("reason"))
    return ok, bad


def rejects(rows: DataFrame, reason: str) -> DataFrame:
    return rows.select("seq", "form", "target_key", F.lit(reason).alias("reason"))


def latest(rows: DataFrame, key: str) -> DataFrame:
    """The row with the largest seq for each key."""
    return rows.groupBy(key).agg(F.max_by(F.struct("*"), "seq").alias("_row")).select("_row.*")


def union_all(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def replace_rows(table: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of `table` with `columns` taken from `updates` where the key matches.

    A match flag is carried so that an update can also write NULL.
    """
    upd = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                         F.lit(True).alias("_hit"))
    j = table.join(upd, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                      if c in columns else F.col(c) for c in table.columns])


def _unknown_keys(rows: DataFrame, table: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key exists in `table` and the unknown ones.

    The table is cut down to the keys that the rows name before it is compared.
    """
    named = table.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(named, key, "left_semi"), rows.join(named, key, "left_anti")


# --- staff ------------------------------------------------------------------------

def split_full_name(c: str | Column) -> tuple[Column, Column, Column]:
    """Trimmed name split on whitespace runs: last, first, and the rest ('' when missing)."""
    parts = F.split(strip(c), r"\s+", 3)
    return (F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit("")),
            F.coalesce(F.get(parts, 2), F.lit("")))


def split_address(c: str | Column) -> tuple[Column, Column, Column, Column]:
    """'city, street, postal' split on commas and trimmed; plus whether it had three parts."""
    parts = F.split(F.col(c) if isinstance(c, str) else c, ",", -1)
    return (F.coalesce(F.size(parts) == 3, F.lit(False)),
            strip(F.get(parts, 0)), strip(F.get(parts, 1)), strip(F.get(parts, 2)))


def staff_rows(rows: DataFrame) -> DataFrame:
    """Staff form fields parsed into employee columns, with validity flags."""
    last, first, middle = split_full_name("full_name")
    three, city, street, postal = split_address("address")
    return rows.select(
        "seq", "posted_at", "form", "target_key",
        coerce.parse_long("target_key").alias("id"),
        last.alias("last_name"), first.alias("first_name"), middle.alias("middle_name"),
        F.col("position"),
        F.when(~coerce.is_negative("salary"), coerce.parse_decimal("salary")).alias("salary"),
        coerce.parse_date("start_date").alias("start_date"),
        coerce.parse_date("birth_date").alias("birth_date"),
        "phone", city.alias("city"), street.alias("street"), postal.alias("postal_code"),
        F.col("password"), F.col("email"),
        is_blank("full_name").alias("_blank_name"), three.alias("_three"))


def staff_checks(r: DataFrame) -> list[tuple[Column, str]]:
    return [
        (F.col("id").isNull(), "id is not an integer"),
        (F.col("_blank_name"), "blank name"),
        (~F.col("_three"), "address needs three parts"),
        (~valid_position("position"), "unknown position"),
        (F.col("salary").isNull(), "salary is not a non-negative number"),
        (F.col("birth_date").isNull() | F.col("start_date").isNull(), "date is not yyyy-m-d"),
        (~valid_phone("phone"), "phone is not +380 and nine digits"),
        (~valid_email("email"), "malformed email"),
    ]


EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE.fields]


def employee_insert(shop: Shop) -> ChangeResult:
    """Add employees from staff forms.

    Beyond the field rules, the employee must be 18 or older at posting, and
    neither the id nor the email (exact text) may be held by the table or by
    an earlier accepted row.
    """
    rows = staff_rows(form_rows(shop, "employee_add"))
    age = completed_years("birth_date", F.to_date("posted_at"))
    ok, bad = split_checked(rows, staff_checks(rows) + [(age < ADULT_AGE, "under 18")])

    emp = shop.employee
    accepted, clash = enforce_keys(emp, ok, "id", unique=("email",))
    accepted, clash = accepted.select(*EMPLOYEE_COLUMNS), rejects(clash, "id or email already in use")
    return ChangeResult(emp.unionByName(accepted), bad.unionByName(clash),
                        appends={"employee": accepted})


def employee_update(shop: Shop) -> ChangeResult:
    """Apply staff edit forms: replace every field by id.

    Validation is that of new staff without the age check; an email held by
    a different employee rejects the edit. The last valid edit per id wins;
    the password changes only when given, else the last given one among
    that id's valid edits, else the old one stays. When the winning edits of
    two ids carry one email, the later is rejected and its id keeps its row.
    """
    emp = shop.employee
    rows = staff_rows(form_rows(shop, "employee_edit"))
    ok, bad = split_checked(rows, staff_checks(rows))
    known, unknown = _unknown_keys(ok, emp, "id")
    owners = emp.select(F.col("email"), F.col("id").alias("_owner"))
    taken = (known.join(owners, "email").filter(F.col("_owner") != F.col("id"))
             .select("seq").distinct())
    valid = known.join(taken, "seq", "left_anti")
    email_taken = rejects(known.join(taken, "seq", "left_semi"), "email belongs to another employee")

    given = valid.filter(F.col("password").isNotNull() & (F.col("password") != F.lit("")))
    last_password = given.groupBy("id").agg(F.max_by("password", "seq").alias("_password"))
    winners = latest(valid, "id").join(last_password, "id", "left")
    first_by_email = winners.groupBy("email").agg(F.min("seq").alias("seq"))
    keep = winners.join(first_by_email, ["email", "seq"], "left_semi")
    dup = rejects(winners.join(first_by_email, ["email", "seq"], "left_anti"),
                   "email used by another edit")
    old_pw = emp.select("id", F.col("password").alias("_old_password"))
    updates = (keep.join(old_pw, "id", "left")
               .withColumn("password", F.coalesce("_password", "_old_password")))
    cols = [c for c in EMPLOYEE_COLUMNS if c != "id"]
    table = replace_rows(emp, updates.select("id", *cols), "id", cols)
    rejected = union_all(bad, rejects(unknown, "unknown id"), email_taken, dup)
    return ChangeResult(table, rejected, {"employee": table})


def delete_by_key(table: DataFrame, rows: DataFrame, key: str, parse=None) -> tuple[DataFrame, DataFrame]:
    """Delete rows whose key is a posted target key; report keys that matched nothing."""
    keys = rows.select("seq", "form", "target_key",
                       (parse(F.col("target_key")) if parse else F.col("target_key")).alias(key))
    _, unmatched = _unknown_keys(keys, table, key)
    return table.join(keys.select(key), key, "left_anti"), rejects(unmatched, "no such key")


def employee_delete(shop: Shop) -> ChangeResult:
    """Delete employees named by staff delete forms; their receipts stay."""
    table, unmatched = delete_by_key(shop.employee, form_rows(shop, "employee_delete"), "id",
                                     coerce.parse_long)
    return ChangeResult(table, unmatched, {"employee": table})


# --- loyalty cards ------------------------------------------------------------------

CARD_COLUMNS = [f.name for f in CUSTOMER_CARD.fields]


def card_additions(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Issue loyalty cards from card forms under fresh, unused card numbers.

    Blank name, phone or address parts reject the row (a blank address part
    would break the table's NOT NULL rule); a blank discount means 0 and a
    blank middle name NULL.
    """
    rows = form_rows(shop, "card_add")
    discount = coerce.parse_percent("discount_percent")
    checks = [(is_blank(c), f"blank {c}") for c in
              ("last_name", "first_name", "phone", "city", "street", "postal_code")]
    checks += [(~valid_phone("phone"), "phone is not +380 and nine digits"),
               (~is_blank("discount_percent") & (discount.isNull() | coerce.is_negative("discount_percent")),
                "discount is not a non-negative number")]
    ok, bad = split_checked(rows, checks)
    ok = ok.select(
        "seq", "last_name", "first_name",
        F.when(is_blank("middle_name"), F.lit(None).cast("string")).otherwise(
            F.col("middle_name")).alias("middle_name"),
        "phone", "city", "street", "postal_code",
        F.when(is_blank("discount_percent"), F.lit(0).cast(PERCENT)).otherwise(discount)
        .cast(PERCENT).alias("discount_percent"))
    return assign_card_numbers(ok, shop.customer_card, ["seq"]).select("seq", *CARD_COLUMNS), bad


def customer_insert(shop: Shop) -> ChangeResult:
    """Issue loyalty cards from card forms, as `card_additions` accepts them."""
    issued, bad = card_additions(shop)
    return ChangeResult(issued, bad, appends={"customer_card": issued.drop("seq")})


def card_edits(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Valid card edits, typed, and the rejects.

    A blank address part is stored as '' and a NULL middle name as ''.
    """
    rows = form_rows(shop, "card_edit").withColumn("card_number", F.col("target_key"))
    discount = coerce.parse_percent("discount_percent")
    checks = [(is_blank(c), f"blank {c}") for c in ("last_name", "first_name", "phone")]
    checks += [(~valid_phone("phone"), "phone is not +380 and nine digits"),
               (discount.isNull() | coerce.is_negative("discount_percent"), "discount is not a non-negative number")]
    ok, bad = split_checked(rows, checks)

    def blank_to_empty(c: str) -> Column:
        return F.when(is_blank(c), F.lit("")).otherwise(F.col(c)).alias(c)

    return ok.select(
        "seq", "form", "target_key", "card_number", "last_name", "first_name",
        F.coalesce("middle_name", F.lit("")).alias("middle_name"), "phone",
        blank_to_empty("city"), blank_to_empty("street"), blank_to_empty("postal_code"),
        discount.alias("discount_percent")), bad


def customer_update(shop: Shop) -> ChangeResult:
    """Apply card edit forms: replace every non-key field of existing cards."""
    ok, bad = card_edits(shop)
    known, unknown = _unknown_keys(ok, shop.customer_card, "card_number")
    cols = [c for c in CARD_COLUMNS if c != "card_number"]
    table = replace_rows(shop.customer_card, latest(known, "card_number"), "card_number", cols)
    return ChangeResult(table, bad.unionByName(rejects(unknown, "unknown card")),
                        {"customer_card": table})


def customer_delete(shop: Shop) -> ChangeResult:
    """Delete cards named by card delete forms; receipts keep their numbers."""
    table, unmatched = delete_by_key(shop.customer_card, form_rows(shop, "card_delete"),
                                     "card_number")
    return ChangeResult(table, unmatched, {"customer_card": table})


# --- categories and products ------------------------------------------------------------

def category_additions(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Categories with non-empty names under the next free numbers, in seq order, and the rejects."""
    rows = form_rows(shop, "category_add")
    ok, bad = split_checked(rows, [(F.col("name").isNull() | (F.col("name") == F.lit("")),
                                     "empty name")])
    return assign_ids(ok.select("seq", "name"), shop.category, "category_number", ["seq"]), bad


def category_insert(shop: Shop) -> ChangeResult:
    """Add categories from submitted forms."""
    new, bad = category_additions(shop)
    added = new.select("category_number", "name")
    return ChangeResult(shop.category.unionByName(added), bad, appends={"category": added})


def category_edits(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Category edits with non-empty names, and the rejects."""
    rows = form_rows(shop, "category_edit").withColumn(
        "category_number", coerce.parse_long("target_key"))
    ok, bad = split_checked(rows, [(F.col("name").isNull() | (F.col("name") == F.lit("")),
                                     "empty name")])
    return ok.select("seq", "form", "target_key", "category_number", "name"), bad


def category_rename(shop: Shop) -> ChangeResult:
    """Set non-empty category names by number; the last valid form per number wins."""
    ok, bad = category_edits(shop)
    known, unknown = _unknown_keys(ok, shop.category, "category_number")
    table = replace_rows(shop.category, latest(known, "category_number"), "category_number", ["name"])
    return ChangeResult(table, bad.unionByName(rejects(unknown, "unknown category")),
                        {"category": table})


def _guarded_delete(table: DataFrame, rows: DataFrame, key: str, users: DataFrame,
                    user_key: str, parse=None) -> tuple[DataFrame, DataFrame]:
    """Delete keys that no row of `users` refers to; refuse and report the others."""
    keys = rows.select("seq", "form", "target_key",
                       (parse(F.col("target_key")) if parse else F.col("target_key")).alias(key))
    in_use, allowed = _unknown_keys(keys, users.select(F.col(user_key).alias(key)), key)
    _, unmatched = _unknown_keys(allowed, table, key)
    return (table.join(allowed.select(key), key, "left_anti"),
            rejects(in_use, "still referenced").unionByName(rejects(unmatched, "no such key")))


def category_delete(shop: Shop) -> ChangeResult:
    """Delete categories named by delete forms unless a product belongs to them."""
    table, rejected = _guarded_delete(shop.category, form_rows(shop, "category_delete"),
                                      "category_number", shop.product, "category_number",
                                      coerce.parse_long)
    return ChangeResult(table, rejected, {"category": table})


PRODUCT_COLUMNS = [f.name for f in PRODUCT.fields]


def _product_checks() -> list[tuple[Column, str]]:
    return [(F.col("name").isNull() | (F.col("name") == F.lit("")), "empty name"),
            (F.col("manufacturer").isNull() | (F.col("manufacturer") == F.lit("")),
             "empty manufacturer"),
            (coerce.parse_long("category_number").isNull(), "category is not an integer")]


def product_additions(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """New products under the next free ids, and the rejects; the category need not exist."""
    ok, bad = split_checked(form_rows(shop, "product_add"), _product_checks())
    new = assign_ids(ok.select("seq", "name", "manufacturer", "specifications",
                               coerce.parse_long("category_number").alias("category_number")),
                     shop.product, "id", ["seq"])
    return new, bad


def product_insert(shop: Shop) -> ChangeResult:
    """Add products from submitted forms."""
    new, bad = product_additions(shop)
    added = new.select(*PRODUCT_COLUMNS)
    return ChangeResult(shop.product.unionByName(added), bad, appends={"product": added})


def product_edits(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Valid product edits, typed, and the rejects."""
    rows = form_rows(shop, "product_edit").withColumn("id", coerce.parse_long("target_key"))
    ok, bad = split_checked(rows, _product_checks())
    return ok.select("seq", "form", "target_key", "id", "name", "manufacturer", "specifications",
                     coerce.parse_long("category_number").alias("category_number")), bad


def product_update(shop: Shop) -> ChangeResult:
    """Replace name, manufacturer, specifications and category of existing products."""
    ok, bad = product_edits(shop)
    known, unknown = _unknown_keys(ok, shop.product, "id")
    cols = ["name", "manufacturer", "specifications", "category_number"]
    table = replace_rows(shop.product, latest(known, "id"), "id", cols)
    return ChangeResult(table, bad.unionByName(rejects(unknown, "unknown product")),
                        {"product": table})


def product_delete(shop: Shop) -> ChangeResult:
    """Delete products named by delete forms unless any stock row (even empty) uses them."""
    table, rejected = _guarded_delete(shop.product, form_rows(shop, "product_delete"), "id",
                                      shop.store_product, "product_id", coerce.parse_long)
    return ChangeResult(table, rejected, {"product": table})


# --- stock --------------------------------------------------------------------------------

STOCK_COLUMNS = [f.name for f in STORE_PRODUCT.fields]


def _stock_terms(price: str, quantity: str, expiry: str) -> tuple[list, Column, Column, Column]:
    """Checks and typed price, quantity and expiry of a stock form."""
    p = coerce.parse_decimal(price)
    q = coerce.parse_long(quantity)
    empty_expiry = F.col(expiry).isNull() | (F.col(expiry) == F.lit(""))
    d = coerce.parse_date(expiry)
    checks = [(p.isNull(), "price is not a decimal number"),
              (q.isNull(), "quantity is not an integer"),
              (coerce.is_negative(price), "negative price"), (q < 0, "negative quantity"),
              (~empty_expiry & d.isNull(), "expiry is not a yyyy-m-d date")]
    return checks, p, q, F.when(~empty_expiry, d)


def promo_terms(price: Column, flag: Column) -> Column:
    """The promo price that goes with a new price: marked down when on promotion, else NULL."""
    return F.when(flag, prices.markdown_price(price)).otherwise(F.lit(None).cast(MONEY))


def stock_edits(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Valid stock edits, typed, and the rejects.

    Quantity 0 keeps the row; an empty expiry clears it; the promo price is
    recomputed. product_id never changes.
    """
    rows = form_rows(shop, "stock_edit").withColumn("upc", F.col("target_key"))
    checks, p, q, d = _stock_terms("price", "quantity", "expiration_date")
    ok, bad = split_checked(rows, checks)
    flag = coerce.checkbox("is_promotional")
    return ok.select(
        "seq", "form", "target_key", "upc", p.alias("price"), q.alias("quantity"), d.alias("expiration_date"),
        flag.alias("is_promotional"), promo_terms(p, flag).alias("promo_price")), bad


def stock_update(shop: Shop) -> ChangeResult:
    """Set price, quantity, expiry and promotion of existing UPCs from stock edit forms."""
    ok, bad = stock_edits(shop)
    known, unknown = _unknown_keys(ok, shop.store_product, "upc")
    cols = ["price", "quantity", "expiration_date", "is_promotional", "promo_price"]
    table = replace_rows(shop.store_product, latest(known, "upc"), "upc", cols)
    return ChangeResult(table, bad.unionByName(rejects(unknown, "unknown upc")),
                        {"store_product": table})


def stock_delete(shop: Shop) -> ChangeResult:
    """Delete stock rows named by stock delete forms, with no guard."""
    table, unmatched = delete_by_key(shop.store_product, form_rows(shop, "stock_delete"), "upc")
    return ChangeResult(table, unmatched, {"store_product": table})


def delivery_rows(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid delivery rows, typed, and the rejects; copies of a row count once.

    _pid is the product and _can_insert tells whether the row could bring a new UPC.
    """
    d = deliveries.dropDuplicates(["seq"])
    d = d.withColumn("form", F.lit("delivery")).withColumn("target_key", F.col("upc"))
    checks, p, q, exp = _stock_terms("price", "quantity", "expiration_date")
    ok, bad = split_checked(d, checks)
    pid = coerce.parse_long("product_id")
    return ok.select(
        "seq", "form", "target_key", "upc", p.alias("price"), q.alias("quantity"),
        exp.alias("expiration_date"), coerce.checkbox("is_promotional").alias("is_promotional"),
        pid.alias("_pid"), (~is_blank("upc") & pid.isNotNull() & (p != 0) & (q != 0)).alias("_can_insert")), bad


def stock_upsert(shop: Shop, deliveries: DataFrame | None = None) -> ChangeResult:
    """Merge delivery form rows into stock, in seq order (copies of a row count once).

    A known UPC, in stock or brought by an earlier accepted row, gains the
    quantity and takes the price, expiry and promotion of its last row; its
    product stays. A new UPC also needs a UPC, an integer product id, and a
    non-zero price and quantity; its rows before the first such row are
    rejected, and that row inserts it. Promo prices of touched rows are
    recomputed.
    """
    ok, bad = delivery_rows(shop.deliveries if deliveries is None else deliveries)
    stock = shop.store_product
    in_stock = stock.select("upc").distinct().withColumn("_known", F.lit(True))
    ok = ok.join(in_stock, "upc", "left")
    first_insert = (ok.filter(F.col("_known").isNull() & F.col("_can_insert"))
                    .groupBy("upc").agg(F.min("seq").alias("_first")))
    ok = ok.join(first_insert, "upc", "left")
    applies = F.col("_known").isNotNull() | (F.col("seq") >= F.col("_first"))
    applied = ok.filter(applies)
    too_early = rejects(ok.filter(~F.coalesce(applies, F.lit(False))),
                         "new UPC needs UPC, product, price and quantity")

    per_upc = applied.groupBy("upc").agg(
        F.sum("quantity").alias("_added"),
        F.max_by(F.struct("price", "expiration_date", "is_promotional"), "seq").alias("_last"),
        F.min_by("_pid", "seq").alias("_pid"))
    terms = per_upc.select(
        "upc", "_added", "_pid", F.col("_last.price").alias("price"),
        F.col("_last.expiration_date").alias("expiration_date"),
        F.col("_last.is_promotional").alias("is_promotional"),
        promo_terms(F.col("_last.price"), F.col("_last.is_promotional")).alias("promo_price"))
    old = stock.select(*[F.col(c).alias(f"_old_{c}") if c != "upc" else F.col(c)
                         for c in STOCK_COLUMNS])
    merged = old.join(terms, "upc", "full")
    touched = F.col("_added").isNotNull()
    table = merged.select(
        "upc",
        *[F.when(touched, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) if c != "quantity"
          else (F.coalesce(F.col("_old_quantity"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0)))
          .alias("quantity")
          for c in ["price", "quantity", "expiration_date", "is_promotional", "promo_price"]],
        F.coalesce(F.col("_old_product_id"), F.col("_pid")).alias("product_id"))
    table = table.select(*STOCK_COLUMNS)
    return ChangeResult(table, bad.unionByName(too_early), {"store_product": table})


# --- rows from elsewhere ------------------------------------------------------------------

def bulk_load(shop: Shop, name: str, rows: DataFrame, order: str = "seq") -> ChangeResult:
    """Add rows exported elsewhere to a table; `order` holds a unique number for each.

    Columns that the rows omit take their declared defaults, else NULL, and
    rows without a whole-number key get the next free ones. Rows that lack a required column, or whose
    key or unique value is in use by the table or by an earlier accepted row, are set aside with a reason.
    """
    fields = SCHEMAS[name].fields
    key, optional = fields[0], OPTIONAL_COLUMNS.get(name, set())
    defaults = DEFAULTS.get(name, {})
    typed = rows.select(order, *[
        (F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in fields])
    if key.dataType.typeName() == "long":
        largest = typed.select(F.coalesce(F.max(key.name), F.lit(0)) + 1).scalar()
        given, open_ = typed.filter(F.col(key.name).isNotNull()), typed.filter(F.col(key.name).isNull())
        start = F.greatest(next_key(shop.table(name), key.name), largest)
        typed = given.unionByName(number_rows(open_.drop(key.name), [order], start=start, name=key.name).select(*given.columns))
    required = tuple(f.name for f in fields if f.name not in optional)
    accepted, refused = enforce_keys(shop.table(name), typed, key.name, UNIQUE.get(name, ()), required, order)
    added = accepted.select(*[f.name for f in fields])
    return ChangeResult(shop.table(name).unionByName(added), refused, appends={name: added})


# --- receipts ----------------------------------------------------------------------------

def receipt_delete(shop: Shop) -> ChangeResult:
    """Delete receipts named by delete forms together with their lines; stock is not restored."""
    rows = form_rows(shop, "receipt_delete")
    receipts, unmatched = delete_by_key(shop.receipt, rows, "receipt_number")
    keys = rows.select(F.col("target_key").alias("receipt_number"))
    lines = shop.receipt_item.join(keys, "receipt_number", "left_anti")
    return ChangeResult(receipts, unmatched, {"receipt": receipts, "receipt_item": lines})


CATEGORY_ADD_SQL = """
SELECT category_number, name FROM category
UNION ALL
SELECT (SELECT coalesce(max(category_number), 0) FROM category)
         + row_number() OVER (ORDER BY seq), fields.name
FROM form_posts WHERE form = 'category_add' AND fields.name IS NOT NULL AND fields.name <> ''
"""

CATEGORY_RENAME_SQL = """
WITH e AS (
  SELECT TRY_CAST(trim(target_key) AS BIGINT) AS k, seq, fields.name AS name
  FROM form_posts
  WHERE form = 'category_edit' AND fields.name IS NOT NULL AND fields.name <> ''
    AND regexp_full_match(target_key, '\\s*[+-]?[0-9]+\\s*')),
w AS (SELECT k, arg_max(name, seq) AS name FROM e GROUP BY k)
SELECT c.category_number, coalesce(w.name, c.name) AS name
FROM category c LEFT JOIN w ON w.k = c.category_number
"""

CATEGORY_REMOVE_SQL = """
SELECT c.* FROM category c
WHERE NOT EXISTS (
  SELECT 1 FROM form_posts f
  WHERE f.form = 'category_delete'
    AND regexp_full_match(f.target_key, '\\s*[+-]?[0-9]+\\s*')
    AND TRY_CAST(trim(f.target_key) AS BIGINT) = c.category_number
    AND NOT EXISTS (SELECT 1 FROM product p WHERE p.category_number = c.category_number))
"""

PRODUCT_ADD_SQL = """
SELECT id, name, manufacturer, specifications, category_number FROM product
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product) + row_number() OVER (ORDER BY seq),
       fields.name, fields.manufacturer, fields.specifications,
       CAST(trim(fields.category_number) AS BIGINT)
FROM form_posts
WHERE form = 'product_add' AND fields.name IS NOT NULL AND fields.name <> ''
  AND fields.manufacturer IS NOT NULL AND fields.manufacturer <> ''
  AND regexp_full_match(fields.category_number, '\\s*[+-]?[0-9]+\\s*')
"""

PRODUCT_EDIT_SQL = """
WITH e AS (
  SELECT TRY_CAST(trim(target_key) AS BIGINT) AS k, seq, fields.name AS name,
         fields.manufacturer AS manufacturer, fields.specifications AS specifications,
         CAST(trim(fields.category_number) AS BIGINT) AS category_number
  FROM form_posts
  WHERE form = 'product_edit' AND regexp_full_match(target_key, '\\s*[+-]?[0-9]+\\s*')
    AND fields.name IS NOT NULL AND fields.name <> ''
    AND fields.manufacturer IS NOT NULL AND fields.manufacturer <> ''
    AND regexp_full_match(fields.category_number, '\\s*[+-]?[0-9]+\\s*')),
w AS (SELECT * FROM e WHERE seq = (SELECT max(seq) FROM e e2 WHERE e2.k = e.k))
SELECT p.id,
       CASE WHEN w.k IS NULL THEN p.name ELSE w.name END AS name,
       CASE WHEN w.k IS NULL THEN p.manufacturer ELSE w.manufacturer END AS manufacturer,
       CASE WHEN w.k IS NULL THEN p.specifications ELSE w.specifications END AS specifications,
       CASE WHEN w.k IS NULL THEN p.category_number ELSE w.category_number END
         AS category_number
FROM product p LEFT JOIN w ON w.k = p.id
"""

PRODUCT_REMOVE_SQL = """
SELECT p.* FROM product p
WHERE NOT EXISTS (
  SELECT 1 FROM form_posts f
  WHERE f.form = 'product_delete'
    AND regexp_full_match(f.target_key, '\\s*[+-]?[0-9]+\\s*')
    AND TRY_CAST(trim(f.target_key) AS BIGINT) = p.id
    AND NOT EXISTS (SELECT 1 FROM store_product s WHERE s.product_id = p.id))
"""

STOCK_REMOVE_SQL = """
SELECT s.* FROM store_product s
WHERE NOT EXISTS (SELECT 1 FROM form_posts f
                  WHERE f.form = 'stock_delete' AND f.target_key = s.upc)
"""

CARD_REMOVE_SQL = """
SELECT c.* FROM customer_card c
WHERE NOT EXISTS (SELECT 1 FROM form_posts f
                  WHERE f.form = 'card_delete' AND f.target_key = c.card_number)
"""

EMPLOYEE_REMOVE_SQL = """
SELECT e.* FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM form_posts f
                  WHERE f.form = 'employee_delete'
                    AND regexp_full_match(f.target_key, '\\s*[+-]?[0-9]+\\s*')
                    AND TRY_CAST(trim(f.target_key) AS BIGINT) = e.id)
"""

RECEIPT_REMOVE_SQL = """
SELECT r.* FROM receipt r
WHERE NOT EXISTS (SELECT 1 FROM form_posts f
                  WHERE f.form = 'receipt_delete' AND f.target_key = r.receipt_number)
"""


# Shapes of accepted form text, as DuckDB regular expressions.
_DEC = "'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*'"
_INT = "'\\s*[+-]?[0-9]+\\s*'"
_DATE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def _sql_decimal(c: str, t: str = "DECIMAL(12,2)") -> str:
    return (f"CASE WHEN regexp_full_match(coalesce({c}, ''), {_DEC}) "
            f"THEN TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,10)) AS {t}) END")


def _sql_long(c: str) -> str:
    return f"CASE WHEN regexp_full_match(coalesce({c}, ''), {_INT}) THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _sql_expiry_ok(c: str) -> str:
    return (f"({c} IS NULL OR {c} = '' OR (regexp_full_match({c}, {_DATE}) "
            f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL))")


def _sql_expiry(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _sql_blank(c: str) -> str:
    return f"regexp_full_match(coalesce({c}, ''), '\\s*')"


STOCK_EDIT_SQL = f"""
WITH e AS (
  SELECT target_key AS upc, seq,
         {_sql_decimal('fields.price')} AS price, {_sql_long('fields.quantity')} AS quantity,
         {_sql_expiry('fields.expiration_date')} AS expiration_date,
         fields.is_promotional IS NOT NULL AS is_promotional,
         {_sql_expiry_ok('fields.expiration_date')} AS expiry_ok
  FROM form_posts WHERE form = 'stock_edit'),
v AS (SELECT * FROM e WHERE price IS NOT NULL AND quantity IS NOT NULL AND price >= 0
        AND quantity >= 0 AND expiry_ok),
w AS (SELECT * FROM v WHERE seq = (SELECT max(seq) FROM v v2 WHERE v2.upc = v.upc))
SELECT s.upc,
       CASE WHEN w.upc IS NULL THEN s.price ELSE w.price END AS price,
       CASE WHEN w.upc IS NULL THEN s.quantity ELSE w.quantity END AS quantity,
       CASE WHEN w.upc IS NULL THEN s.expiration_date ELSE w.expiration_date END AS expiration_date,
       CASE WHEN w.upc IS NULL THEN s.is_promotional ELSE w.is_promotional END AS is_promotional,
       CASE WHEN w.upc IS NULL THEN s.promo_price
            WHEN w.is_promotional THEN CAST(round(w.price * 0.8, 2) AS DECIMAL(12,2)) END
         AS promo_price,
       s.product_id
FROM store_product s LEFT JOIN w ON w.upc = s.upc
"""

CARD_EDIT_SQL = f"""
WITH e AS (
  SELECT target_key AS card_number, seq, fields.last_name AS last_name,
         fields.first_name AS first_name, coalesce(fields.middle_name, '') AS middle_name,
         fields.phone AS phone,
         CASE WHEN {_sql_blank('fields.city')} THEN '' ELSE fields.city END AS city,
         CASE WHEN {_sql_blank('fields.street')} THEN '' ELSE fields.street END AS street,
         CASE WHEN {_sql_blank('fields.postal_code')} THEN '' ELSE fields.postal_code END
           AS postal_code,
         {_sql_decimal('fields.discount_percent', 'DECIMAL(5,2)')} AS discount_percent
  FROM form_posts
  WHERE form = 'card_edit' AND NOT {_sql_blank('fields.last_name')}
    AND NOT {_sql_blank('fields.first_name')} AND NOT {_sql_blank('fields.phone')}
    AND regexp_full_match(coalesce(fields.phone, ''), '\\+380[0-9]{{9}}')),
v AS (SELECT * FROM e WHERE discount_percent IS NOT NULL AND discount_percent >= 0),
w AS (SELECT * FROM v WHERE seq = (SELECT max(seq) FROM v v2 WHERE v2.card_number = v.card_number))
SELECT c.card_number,
       CASE WHEN w.seq IS NULL THEN c.last_name ELSE w.last_name END AS last_name,
       CASE WHEN w.seq IS NULL THEN c.first_name ELSE w.first_name END AS first_name,
       CASE WHEN w.seq IS NULL THEN c.middle_name ELSE w.middle_name END AS middle_name,
       CASE WHEN w.seq IS NULL THEN c.phone ELSE w.phone END AS phone,
       CASE WHEN w.seq IS NULL THEN c.city ELSE w.city END AS city,
       CASE WHEN w.seq IS NULL THEN c.street ELSE w.street END AS street,
       CASE WHEN w.seq IS NULL THEN c.postal_code ELSE w.postal_code END AS postal_code,
       CASE WHEN w.seq IS NULL THEN c.discount_percent ELSE w.discount_percent END
         AS discount_percent
FROM customer_card c LEFT JOIN w ON w.card_number = c.card_number
"""

STOCK_RESTOCK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM deliveries),
p AS (
  SELECT seq, upc, {_sql_decimal('price')} AS price, {_sql_long('quantity')} AS quantity,
         {_sql_expiry('expiration_date')} AS expiration_date,
         is_promotional IS NOT NULL AS is_promotional, {_sql_long('product_id')} AS pid,
         {_sql_blank('upc')} AS blank_upc, {_sql_expiry_ok('expiration_date')} AS expiry_ok
  FROM d),
v AS (SELECT *, EXISTS (SELECT 1 FROM store_product s WHERE s.upc = p.upc) AS known
      FROM p WHERE price IS NOT NULL AND quantity IS NOT NULL AND price >= 0 AND quantity >= 0
        AND expiry_ok),
f AS (SELECT upc, min(seq) AS first_seq FROM v
      WHERE NOT known AND NOT blank_upc AND pid IS NOT NULL AND price <> 0 AND quantity <> 0
      GROUP BY upc),
a AS (SELECT v.* FROM v LEFT JOIN f ON f.upc = v.upc WHERE v.known OR v.seq >= f.first_seq),
last AS (SELECT * FROM a WHERE seq = (SELECT max(seq) FROM a a2 WHERE a2.upc = a.upc)),
firsts AS (SELECT * FROM a WHERE seq = (SELECT min(seq) FROM a a2 WHERE a2.upc = a.upc)),
t AS (SELECT l.upc, (SELECT sum(quantity) FROM a WHERE a.upc = l.upc) AS added,
             l.price, l.expiration_date, l.is_promotional, fi.pid
      FROM last l JOIN firsts fi ON fi.upc = l.upc)
SELECT coalesce(s.upc, t.upc) AS upc,
       CASE WHEN t.upc IS NULL THEN s.price ELSE t.price END AS price,
       CAST(coalesce(s.quantity, 0) + coalesce(t.added, 0) AS BIGINT) AS quantity,
       CASE WHEN t.upc IS NULL THEN s.expiration_date ELSE t.expiration_date END
         AS expiration_date,
       CASE WHEN t.upc IS NULL THEN s.is_promotional ELSE t.is_promotional END AS is_promotional,
       CASE WHEN t.upc IS NULL THEN s.promo_price
            WHEN t.is_promotional THEN CAST(round(t.price * 0.8, 2) AS DECIMAL(12,2)) END
         AS promo_price,
       coalesce(s.product_id, t.pid) AS product_id
FROM store_product s FULL JOIN t ON t.upc = s.upc
"""

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _sql_strip(c: str) -> str:
    return _STRIP.format(c=c)


def _sql_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(coalesce({c}, ''), {_DATE}) "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


EMPLOYEE_EDIT_SQL = f"""
WITH p AS (
  SELECT seq, {_sql_long('target_key')} AS id,
         {_sql_strip("coalesce(fields.full_name, '')")} AS nm,
         string_split(fields.address, ',') AS parts, fields.position AS position,
         {_sql_decimal('fields.salary')} AS salary,
         {_sql_date('fields.birth_date')} AS birth_date,
         {_sql_date('fields.start_date')} AS start_date,
         fields.phone AS phone, fields.email AS email, fields.password AS password
  FROM form_posts WHERE form = 'employee_edit'),
q AS (
  SELECT *, regexp_extract(nm, '^(\\S+)', 1) AS last_name,
         regexp_extract(nm, '^\\S+\\s+(\\S+)', 1) AS first_name,
         regexp_extract(nm, '^\\S+\\s+\\S+\\s+(.*)$', 1) AS middle_name,
         {_sql_strip('parts[1]')} AS city, {_sql_strip('parts[2]')} AS street,
         {_sql_strip('parts[3]')} AS postal_code
  FROM p),
v AS (
  SELECT * FROM q
  WHERE id IS NOT NULL AND nm <> '' AND len(parts) = 3
    AND position IN ('Касир', 'Менеджер') AND salary IS NOT NULL AND salary >= 0
    AND birth_date IS NOT NULL AND start_date IS NOT NULL
    AND regexp_full_match(coalesce(phone, ''), '\\+380[0-9]{{9}}')
    AND regexp_full_match(coalesce(email, ''), '[^@]+@[^@]+')
    AND EXISTS (SELECT 1 FROM employee e WHERE e.id = q.id)
    AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.email = q.email AND e.id <> q.id)),
w AS (SELECT * FROM v WHERE seq = (SELECT max(seq) FROM v v2 WHERE v2.id = v.id)),
pw AS (SELECT id, password FROM v
       WHERE password IS NOT NULL AND password <> ''
         AND seq = (SELECT max(seq) FROM v v2 WHERE v2.id = v.id
                    AND v2.password IS NOT NULL AND v2.password <> '')),
k AS (SELECT * FROM w WHERE seq = (SELECT min(seq) FROM w w2 WHERE w2.email = w.email))
SELECT e.id,
       CASE WHEN k.id IS NULL THEN e.last_name ELSE k.last_name END AS last_name,
       CASE WHEN k.id IS NULL THEN e.first_name ELSE k.first_name END AS first_name,
       CASE WHEN k.id IS NULL THEN e.middle_name ELSE k.middle_name END AS middle_name,
       CASE WHEN k.id IS NULL THEN e.position ELSE k.position END AS position,
       CASE WHEN k.id IS NULL THEN e.salary ELSE k.salary END AS salary,
       CASE WHEN k.id IS NULL THEN e.start_date ELSE k.start_date END AS start_date,
       CASE WHEN k.id IS NULL THEN e.birth_date ELSE k.birth_date END AS birth_date,
       CASE WHEN k.id IS NULL THEN e.phone ELSE k.phone END AS phone,
       CASE WHEN k.id IS NULL THEN e.city ELSE k.city END AS city,
       CASE WHEN k.id IS NULL THEN e.street ELSE k.street END AS street,
       CASE WHEN k.id IS NULL THEN e.postal_code ELSE k.postal_code END AS postal_code,
       CASE WHEN k.id IS NULL THEN e.password ELSE coalesce(pw.password, e.password) END
         AS password,
       CASE WHEN k.id IS NULL THEN e.email ELSE k.email END AS email
FROM employee e LEFT JOIN k ON k.id = e.id LEFT JOIN pw ON pw.id = e.id
"""

EMPLOYEE_ADD_SQL = f"""
WITH RECURSIVE p AS (
  SELECT seq, posted_at, {_sql_long('target_key')} AS id,
         {_sql_strip("coalesce(fields.full_name, '')")} AS nm,
         string_split(fields.address, ',') AS parts, fields.position AS position,
         {_sql_decimal('fields.salary')} AS salary,
         {_sql_date('fields.birth_date')} AS birth_date,
         {_sql_date('fields.start_date')} AS start_date,
         fields.phone AS phone, fields.email AS email, fields.password AS password
  FROM form_posts WHERE form = 'employee_add'),
v AS (
  SELECT *, row_number() OVER (ORDER BY seq) AS rn,
         regexp_extract(nm, '^(\\S+)', 1) AS last_name,
         regexp_extract(nm, '^\\S+\\s+(\\S+)', 1) AS first_name,
         regexp_extract(nm, '^\\S+\\s+\\S+\\s+(.*)$', 1) AS middle_name,
         {_sql_strip('parts[1]')} AS city, {_sql_strip('parts[2]')} AS street,
         {_sql_strip('parts[3]')} AS postal_code
  FROM p
  WHERE id IS NOT NULL AND nm <> '' AND len(parts) = 3
    AND position IN ('Касир', 'Менеджер') AND salary IS NOT NULL AND salary >= 0
    AND birth_date IS NOT NULL AND start_date IS NOT NULL
    AND year(posted_at) - year(birth_date)
        - CASE WHEN 100 * month(posted_at) + day(posted_at)
                    < 100 * month(birth_date) + day(birth_date) THEN 1 ELSE 0 END >= 18
    AND regexp_full_match(coalesce(phone, ''), '\\+380[0-9]{{9}}')
    AND regexp_full_match(coalesce(email, ''), '[^@]+@[^@]+')),
s(rn, ids, emails, accepted) AS (
  SELECT 0, (SELECT list(id) FROM employee), (SELECT list(email) FROM employee), NULL::BOOLEAN
  UNION ALL
  SELECT v.rn,
         CASE WHEN f.ok THEN list_append(s.ids, v.id) ELSE s.ids END,
         CASE WHEN f.ok THEN list_append(s.emails, v.email) ELSE s.emails END,
         f.ok
  FROM s JOIN v ON v.rn = s.rn + 1,
  LATERAL (SELECT NOT list_contains(s.ids, v.id) AND NOT list_contains(s.emails, v.email)
           AS ok) f)
SELECT id, last_name, first_name, middle_name, position, salary, start_date, birth_date, phone,
       city, street, postal_code, password, email
FROM employee
UNION ALL
SELECT v.id, v.last_name, v.first_name, v.middle_name, v.position, v.salary, v.start_date,
       v.birth_date, v.phone, v.city, v.street, v.postal_code, v.password, v.email
FROM v JOIN s ON s.rn = v.rn WHERE s.accepted
"""
