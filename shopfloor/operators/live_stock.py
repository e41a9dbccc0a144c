"""Checkout against stock that deliveries, stock edits and stock deletions change in between.

Every change of a UPC ends one period of its stock and begins the next. Within
a period only sales move the quantity, so a basket fits if on each of its UPCs
the earlier accepted baskets of the period leave enough of what the period
began with. What a period begins with depends in turn on earlier sales: an
edit has no effect on a UPC that sold out before, and a delivery brings such a
UPC back only if it names a product.

Baskets are settled in blocks along their order, as `shopfloor.plans.settle`
describes. A block follows the stock row of every UPC through its periods with
the least and the most that can be left, given the baskets decided so far. It
accepts baskets that fit even in the worst case and rejects those that don't
fit even in the best. Sales are only ever summed, for each UPC and period; a
list is kept of a UPC's changes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import prices
from shopfloor.operators.changes import delivery_rows, form_rows, promo_terms, rejects, stock_edits, union_all
from shopfloor.plans.joins import shuffle_join
from shopfloor.plans.ordering import BLOCK
from shopfloor.plans.session import checkpoint_dir
from shopfloor.plans.settle import Level, cut_blocks, walk_blocks
from shopfloor.sources.tables import STORE_PRODUCT, Shop

DELIVERY, FORM = 0, 1  # which comes first when both happen at one moment
TERMS = ["price", "expiration_date", "is_promotional", "promo_price"]
ROW = "struct<price:decimal(12,2),quantity:bigint,expiration_date:date,is_promotional:boolean," \
      "promo_price:decimal(12,2),product_id:bigint>"
STEP = ["at", "rank", "seq", "kind", *TERMS, "quantity", "new_quantity", "product_id"]


def stock_changes(shop: Shop, delivered_at: str) -> tuple[DataFrame, DataFrame]:
    """Deliveries, stock edits and stock deletions of the shop as steps (upc, at, ...), and the malformed ones.

    All deliveries of a UPC take effect at `delivered_at` as one step. It
    knows what they come to for a UPC in stock (quantity) and, from the first
    row on that could bring a new UPC, for one that isn't (new_quantity and product_id).
    """
    posted = shop.form_posts.select("seq", "posted_at")
    edits, bad_edits = stock_edits(shop)
    edits = edits.join(posted, "seq").select(
        "upc", F.col("posted_at").alias("at"), F.lit(FORM).alias("rank"), "seq", F.lit("edit").alias("kind"),
        *TERMS, "quantity")
    deletions = form_rows(shop, "stock_delete").select(
        F.col("target_key").alias("upc"), F.col("posted_at").alias("at"), F.lit(FORM).alias("rank"), "seq",
        F.lit("delete").alias("kind"))
    rows, bad_deliveries = delivery_rows(shop.deliveries)
    first = F.min(F.when(F.col("_can_insert"), F.col("seq")))
    rows = rows.join(rows.groupBy("upc").agg(first.alias("_first")), "upc")
    brings = F.col("seq") >= F.col("_first")
    deliveries = rows.groupBy("upc").agg(
        F.max_by(F.struct("price", "expiration_date", "is_promotional"), "seq").alias("last"),
        F.sum("quantity").alias("quantity"), F.sum(F.when(brings, F.col("quantity"))).alias("new_quantity"),
        F.min_by("_pid", F.when(brings, F.col("seq"))).alias("product_id"), F.min("seq").alias("seq"))
    deliveries = deliveries.select(
        "upc", F.lit(delivered_at).cast("timestamp_ntz").alias("at"), F.lit(DELIVERY).alias("rank"), "seq",
        F.lit("delivery").alias("kind"), "last.*", promo_terms(F.col("last.price"), F.col("last.is_promotional"))
        .alias("promo_price"), "quantity", "new_quantity", "product_id")
    steps = edits.unionByName(deletions, allowMissingColumns=True).unionByName(deliveries, allowMissingColumns=True)
    return steps.filter("upc IS NOT NULL"), union_all(bad_edits, bad_deliveries)


def _sold(periods: DataFrame) -> DataFrame:
    """(upc, sold): units of accepted and of undecided baskets in each period, as a map."""
    units = F.struct(*[F.coalesce(F.sum(F.when(F.col("status") == s, F.col("amount"))), F.lit(0)).cast("long").alias(name)
                       for s, name in (("A", "taken"), ("U", "open"))])
    return (periods.filter("status != 'R'").groupBy("upc", "period").agg(units.alias("units"))
            .groupBy("upc").agg(F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("sold")))


def _with_sales(step: Column, period: Column) -> Column:
    """A step with the units sold in the period that it ends."""
    units = F.try_element_at(F.col("sold"), period)
    return F.struct(*[step[name].alias(name) for name in STEP],
                    *[F.coalesce(units[name], F.lit(0)).cast("long").alias(name) for name in ("taken", "open")])


class Shelf(Level):
    """What can be left of a UPC whose stock row changes, may be missing (`lack`) or may be there (`have`).

    `low` and `high` bound the quantity of a row that is there. Each period
    begins with its sales decided before, `taken`; `open` are those still undecided.
    """

    def __init__(self, quantity, here, kinds, quantities, brings, new_quantities, taken, open_, period, before):
        self.low = self.high = int(quantity)
        self.lack, self.have = not here, bool(here)
        self.changes = list(zip(kinds, quantities.tolist(), brings, new_quantities.tolist()))
        self.taken, self.period = taken.tolist(), 0
        for units in open_[:period].tolist():
            self._sell(self.taken[self.period], units)
            self._change(*self.changes[self.period])
            self.period += 1
        self._sell(self.taken[self.period], int(before))

    @property
    def least(self) -> int:
        return 0 if self.lack else self.low

    @property
    def most(self) -> int:
        return self.high if self.have else 0

    def enter(self, period: int) -> None:
        while self.period < period:
            self._change(*self.changes[self.period])
            self.period += 1
            self._sell(self.taken[self.period], 0)

    def take(self, amount: int, certain: bool) -> None:
        self._sell(*((amount, 0) if certain else (0, amount)))

    def _sell(self, taken: int, undecided: int) -> None:
        """Whoever buys the last unit takes the row away."""
        left = self.low - taken - undecided
        self.lack = (self.lack and not taken) or (taken + undecided > 0 and left <= 0)
        self.have = self.have and not (taken and self.high == taken)
        self.low, self.high = max(left, 0), self.high - taken

    def _change(self, kind: str, quantity: int, brings: bool, new_quantity: int) -> None:
        """A change, for a row that is there and for one that isn't."""
        returns = self.lack and kind == "delivery" and brings
        stays = self.have and kind != "delete"
        lows, highs = ([quantity if kind == "edit" else q + quantity] if stays else [] for q in (self.low, self.high))
        back = [new_quantity] if returns else []
        self.lack, self.have = (self.lack and not returns) or kind == "delete", stays or returns
        self.low, self.high = min(lows + back, default=0), max(highs + back, default=0)


def _begun(blocks: DataFrame, timelines: DataFrame) -> DataFrame:
    """For each block and UPC what `Shelf` needs: the row, its changes, and the sales before the block."""
    earlier = Window.partitionBy("resource", "period").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    first = (blocks.groupBy("resource", "period", BLOCK).agg(F.sum("amount").alias("units"))
             .withColumn("before", F.coalesce(F.sum("units").over(earlier), F.lit(0)).cast("long"))
             .groupBy("resource", BLOCK).agg(F.min(F.struct("period", "before")).alias("first")))

    def steps(value) -> Column:
        return F.transform("steps", value)

    def sales(name: str) -> Column:
        units = F.transform(F.sequence(F.lit(0), F.size("steps")), lambda i: F.try_element_at(F.col("sold"), i)[name])
        return F.transform(units, lambda n: F.coalesce(n, F.lit(0).cast("long"))).alias(name)

    none = F.lit(0).cast("long")
    shelves = timelines.select(
        F.col("upc").alias("resource"), F.coalesce("row.quantity", none).alias("quantity"), F.col("row").isNotNull().alias("here"),
        steps(lambda s: s["kind"]).alias("kinds"), steps(lambda s: F.coalesce(s["quantity"], none)).alias("quantities"),
        steps(lambda s: s["new_quantity"].isNotNull()).alias("brings"),
        steps(lambda s: F.coalesce(s["new_quantity"], none)).alias("new_quantities"), sales("taken"), sales("open"))
    return shuffle_join(first, shelves, "resource").select(BLOCK, *shelves.columns, "first.period", "first.before")


def _in_period(lines: DataFrame, steps: DataFrame) -> DataFrame:
    """Lines (upc, ts, ...) with the number of changes that their UPC has seen by then."""
    moments = steps.groupBy("upc").agg(F.collect_list("at").alias("moments"))
    seen = F.size(F.filter("moments", lambda at: at <= F.col("ts")))
    return (shuffle_join(lines, moments, "upc", "left")
            .withColumn("period", F.when(F.col("moments").isNull(), 0).otherwise(seen)).drop("moments"))


def settle_between_changes(requests: DataFrame, demands: DataFrame, stock: DataFrame,
                           steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide requests(basket_id, ts) with demands(basket_id, resource, amount), and follow the stock rows.

    Gives (basket_id, accepted) and, for every UPC and period, (upc, period,
    row, found, last): the stock row that the period begins with, null if there is none; whether
    the change before it found a row; and the row that the UPC's last period leaves.
    """
    checkpoint_dir(stock.sparkSession)
    changed = steps.groupBy("upc").agg(F.sort_array(F.collect_list(F.struct(*STEP))).alias("steps"))
    opening = stock.select("upc", F.struct(*[c for c in STORE_PRODUCT.names if c != "upc"]).cast(ROW).alias("row"))
    lines = demands.groupBy("basket_id", F.col("resource").alias("upc")).agg(F.sum("amount").alias("amount"))
    lines = shuffle_join(lines, requests, "basket_id")
    state = _in_period(lines, steps).withColumn("status", F.lit("U")).checkpoint()
    known = (opening.join(changed, "upc", "full").join(state.select("upc").distinct(), "upc", "full")
             .select("upc", "row", F.coalesce("steps", F.array().cast(changed.schema["steps"].dataType)).alias("steps"))
             .checkpoint())
    order = ["ts", "basket_id"]
    while (blocks := cut_blocks(state.filter("status = 'U'").withColumnRenamed("upc", "resource"), order)) is not None:
        begun = _begun(blocks, shuffle_join(known, _sold(state), "upc", "left"))
        verdict = walk_blocks(blocks, begun, order, "basket_id", Shelf).select(
            "basket_id", F.when(F.col("accepted"), "A").otherwise("R").alias("new"))
        state = (shuffle_join(state, verdict, "basket_id", "left")
                 .withColumn("status", F.coalesce("new", "status")).drop("new").checkpoint())
    taken = state.filter("status = 'A'").select("basket_id").distinct().withColumn("accepted", F.lit(True))
    accepted = shuffle_join(requests.select("basket_id"), taken, "basket_id", "left")
    return (accepted.select("basket_id", F.coalesce("accepted", F.lit(False)).alias("accepted")),
            _rows(shuffle_join(known, _sold(state), "upc", "left")).checkpoint())


def _row(terms: Column, quantity: Column, product_id: Column) -> Column:
    return F.struct(terms["price"], quantity, terms["expiration_date"], terms["is_promotional"], terms["promo_price"],
                    product_id).cast(ROW)


def _rows(timelines: DataFrame) -> DataFrame:
    """(upc, period, row, found, last) once all baskets are decided."""
    begun = f"array<struct<row:{ROW},found:boolean>>"

    def sell(row: Column, taken: Column) -> Column:
        """The row after a period's sales; selling the last unit takes it away."""
        left = row["quantity"] - taken
        return F.when(row.isNotNull() & ((taken == 0) | (left > 0)), _row(row, left, row["product_id"]))

    def follow(rows: Column, step: Column) -> Column:
        before = sell(F.element_at(rows, -1)["row"], step["taken"])
        edited, found = step["kind"] == "edit", before.isNotNull()
        quantity = F.when(edited, step["quantity"]).otherwise(before["quantity"] + step["quantity"])
        after = (F.when(found & (step["kind"] != "delete"), _row(step, quantity, before["product_id"]))
                 .when(~found & (step["kind"] == "delivery") & step["new_quantity"].isNotNull(),
                       _row(step, step["new_quantity"], step["product_id"])))
        return F.concat(rows, F.array(F.struct(after, found)).cast(begun))

    steps = F.transform("steps", lambda step, i: _with_sales(step, i))
    rows = F.aggregate(steps, F.array(F.struct("row", F.lit(None))).cast(begun), follow)
    taken = F.coalesce(F.try_element_at(F.col("sold"), F.size("steps"))["taken"], F.lit(0))
    walked = timelines.select("upc", rows.alias("rows"), taken.alias("taken"))
    closing = sell(F.element_at("rows", -1)["row"], F.col("taken"))
    return walked.select("upc", closing.alias("last"), F.posexplode("rows").alias("period", "begun")).select(
        "upc", "period", "begun.*", "last")


def closing_stock(rows: DataFrame) -> DataFrame:
    """The stock table that the periods leave."""
    return rows.filter("period = 0 AND last IS NOT NULL").select("upc", "last.*").select(*STORE_PRODUCT.names)


def without_effect(shop: Shop, steps: DataFrame, rows: DataFrame) -> DataFrame:
    """Forms and delivery rows that met no stock row when they took effect, and could not bring one."""
    number = F.row_number().over(Window.partitionBy("upc").orderBy("at", "rank", "seq"))
    lost = steps.withColumn("period", number).join(rows.filter("NOT found").select("upc", "period"), ["upc", "period"])
    forms = shop.form_posts.join(lost.filter("kind != 'delivery'").select("seq"), "seq", "left_semi")
    delivered, _ = delivery_rows(shop.deliveries)
    first = delivered.filter("_can_insert").groupBy("upc").agg(F.min("seq").alias("_first"))
    early = (delivered.join(lost.filter("kind = 'delivery'").select("upc"), "upc", "left_semi").join(first, "upc", "left")
             .filter("_first IS NULL OR seq < _first"))
    blank = delivered.filter("upc IS NULL")
    return union_all(rejects(forms, "upc not in stock"), *[
        rejects(d, "new UPC needs UPC, product, price and quantity") for d in (early, blank)])


def sales_ledger(lines: DataFrame, receipts: DataFrame, steps: DataFrame, rows: DataFrame) -> DataFrame:
    """New receipt lines with the price at which each was sold: that of the stock row just before the sale."""
    dated = shuffle_join(lines, receipts.select("receipt_number", F.col("date").alias("ts")), "receipt_number")
    price = prices.promo_or_list_price("row.price", "row.promo_price", "row.is_promotional")
    return (shuffle_join(_in_period(dated, steps), rows.select("upc", "period", "row"), ["upc", "period"])
            .withColumn("unit_price", price.cast("decimal(12,2)"))
            .select("id", "receipt_number", F.col("ts").alias("sold_at"), "upc", "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("amount")))
