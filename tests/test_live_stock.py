"""Stock under sales, deliveries, edits and deletions, against a model that takes one change at a time.

Names and password values here are made up for the tests.
"""

import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

import models
from builders import basket, data_root, employee, line, post, receipt, shop, stock
from shopfloor.operators import live_stock
from shopfloor.operators.checkout import checkout
from shopfloor.plans import settle
from shopfloor.sources.tables import STORE_PRODUCT, Shop

T0 = datetime(2027, 1, 1, 9)
DELIVERED = datetime(2027, 1, 4)


def compare(s, rows, delivered_at=DELIVERED):
    """Run the shop `s` and the model over the same `rows` by table name."""
    steps, _ = live_stock.stock_changes(s, delivered_at.isoformat(" "))
    result = checkout(s, steps=steps)
    lines = max([r["id"] for r in rows["receipt_item"]], default=0)
    shelf, accepted, ledger = models.live_stock_model(
        rows["baskets"], rows["deliveries"], rows["form_posts"], rows["employee"], rows["store_product"],
        [r["receipt_number"] for r in rows["receipt"]], lines, delivered_at)
    assert {r.basket_id: r.accepted for r in result.decisions.collect()} == accepted
    assert {r.upc: r.asDict() for r in result.stock.collect()} == shelf
    sold = live_stock.sales_ledger(result.new_lines, result.new_receipts, steps, result.periods).collect()
    assert sorted((r.id, r.receipt_number, r.upc, r.quantity, r.unit_price) for r in sold) == ledger
    return result, steps


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables_match_the_model(spark, scale):
    con, rows = duckdb.connect(), {}
    for name in ("baskets", "deliveries", "form_posts", "employee", "store_product", "receipt", "receipt_item"):
        cur = con.execute(f"SELECT * FROM read_parquet('{data_root(scale)}/{name}.parquet')")
        names = [d[0] for d in cur.description]
        rows[name] = [dict(zip(names, r)) for r in cur.fetchall()]
    compare(Shop.open(spark, data_root(scale)), rows)


@pytest.mark.parametrize("seed", range(4))
def test_scarce_stock_with_many_changes_matches_the_model(spark, seed):
    compare(*scarce_stock(spark, seed), T0 + timedelta(minutes=30))


@pytest.mark.parametrize("seed", [4, 5])
def test_baskets_settled_in_several_blocks_match_the_model(spark, monkeypatch, seed):
    monkeypatch.setattr(settle, "BLOCK_ROWS", 30)
    cut, blocks = live_stock.cut_blocks, []

    def counted(undecided, order):
        found = cut(undecided, order)
        blocks.append(0 if found is None else found.select(settle.BLOCK).distinct().count())
        return found

    monkeypatch.setattr(live_stock, "cut_blocks", counted)
    compare(*scarce_stock(spark, seed), T0 + timedelta(minutes=30))
    assert blocks[0] > 2 and len(blocks) <= blocks[0] + 1


def scarce_stock(spark, seed):
    """A shop where many changes meet little stock, and its rows."""
    pick = random.Random(seed)
    upcs = ["a", "b", "c", "d"]

    def moment():
        return T0 + timedelta(minutes=pick.randrange(60))

    rows = {
        "employee": [employee(101)], "receipt": [receipt("R7", T0)], "receipt_item": [line(4, "R7", "a", 1)],
        "store_product": [stock(u, 2, pick.randrange(12)) for u in upcs[:3]],
        "baskets": [basket(i, moment(), [(pick.choice(upcs), pick.randrange(1, 5)) for _ in range(pick.randrange(1, 4))])
                    for i in range(70)],
        "form_posts": [post(i, "stock_edit", pick.choice(upcs), str(moment()), price="3.55", quantity=str(pick.randrange(9)),
                            is_promotional=pick.choice(["on", None])) for i in range(12)]
        + [post(i, "stock_delete", pick.choice(upcs), str(moment())) for i in range(12, 16)],
        "deliveries": [dict(seq=i, upc=pick.choice(upcs), product_id=pick.choice(["5", "", "6"]), price="4",
                            quantity=str(pick.randrange(6)), expiration_date="2027-3-1", is_promotional=None)
                       for i in range(6)]}
    return shop(spark, **rows), rows


def test_changes_that_find_no_stock_are_reported(spark):
    s = shop(spark, employee=[employee(101)], store_product=[stock("a", 1, 2)],
             baskets=[basket(1, "2027-01-01 10:00", [("a", 2)]), basket(2, "2027-01-01 11:00", [(None, 1)])],
             form_posts=[post(1, "stock_edit", "a", "2027-01-01 10:30:00", price="1", quantity="5"),
                         post(2, "stock_delete", "a", "2027-01-01 10:40:00"), post(3, "category_add", name="x")],
             deliveries=[dict(seq=i, upc="a", product_id=p, price="1", quantity="3") for i, p in enumerate(["", "9", ""])])
    steps, malformed = live_stock.stock_changes(s, str(DELIVERED))
    result = checkout(s, steps=steps)
    lost = live_stock.without_effect(s, steps, result.periods).collect()
    assert sorted((r.form, r.seq) for r in lost) == [("delivery", 0), ("stock_delete", 2), ("stock_edit", 1)]
    assert malformed.isEmpty() and result.stock.columns == STORE_PRODUCT.names
    assert [(r.upc, r.quantity, r.product_id) for r in result.stock.collect()] == [("a", 6, 9)]
    assert [r.basket_id for r in result.rejected.collect()] == [2]
    assert result.decisions.filter(F.col("accepted")).count() == 1
