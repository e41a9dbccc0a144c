"""Checkout and the ordered engines behind it, against one-at-a-time models.

Names, phones, addresses, card numbers and password values here are made up for the tests.
"""

import re
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import models
from builders import basket, card, data_root, employee, line, receipt, shop, stock
from shopfloor.operators.checkout import checkout
from shopfloor.plans.ordering import BLOCK, number_rows, running_sums, tag_blocks
from shopfloor.plans import settle
from shopfloor.plans.settle import settle_in_order

T0 = datetime(2027, 1, 1, 9, 0, 0)


def _run(spark, baskets, stocks, employees=None, cards=(), receipts=(), lines=()):
    s = shop(spark, baskets=baskets, store_product=stocks,
             employee=employees or [employee(101), employee(102, position="Менеджер")],
             customer_card=list(cards), receipt=list(receipts), receipt_item=list(lines))
    return s, checkout(s)


def _model(baskets, stocks, employees=None, cards=(), receipts=(), max_line=0):
    emps = employees or [employee(101), employee(102, position="Менеджер")]
    return models.checkout_model(baskets, emps, stocks, list(cards),
                                 [r["receipt_number"] for r in receipts], max_line)


def test_rejected_basket_leaves_stock_for_later_one(spark):
    baskets = [basket(1, T0, [("a", 3)]),
               basket(2, T0 + timedelta(minutes=1), [("a", 5), ("b", 1)]),  # too much a
               basket(3, T0 + timedelta(minutes=2), [("a", 2)]),
               basket(4, T0 + timedelta(minutes=3), [("a", 1)]),
               basket(5, T0 + timedelta(minutes=4), [("b", 1), ("b", 1)], employee_id=102),
               basket(6, T0 + timedelta(minutes=5), [("b", 0)]),
               basket(7, T0 + timedelta(minutes=6), []),
               basket(8, T0 + timedelta(minutes=7), [("zz", 1)]),
               basket(9, T0 + timedelta(minutes=8), [("b", 1), ("b", 1)], card="1000-0001"),
               basket(9, T0 + timedelta(minutes=8), [("b", 1), ("b", 1)], card="1000-0001"),
               basket(10, T0 + timedelta(minutes=9), [("c", 1)], card=" 1000-0001")]
    stocks = [stock("a", 10, 5), stock("b", 2, 2), stock("c", 1, 0), stock("d", 1, 0)]
    cards = [card("1000-0001")]
    receipts = [receipt("R7", "2026-01-01 10:00:00"), receipt("R12-A", "2026-01-01 10:00:00")]
    lines = [line(40, "R7", "a", 1)]
    s, res = _run(spark, baskets, stocks, cards=cards, receipts=receipts, lines=lines)
    got = {r.basket_id: (r.accepted, r.receipt_number, r.card_number)
           for r in res.decisions.collect()}
    assert got == {1: (True, "R8", None), 2: (False, None, None), 3: (True, "R9", None),
                   4: (False, None, None), 5: (False, None, None), 6: (False, None, None),
                   7: (False, None, None), 8: (False, None, None),
                   9: (True, "R10", "1000-0001"), 10: (False, None, None)}
    new_stock = {r.upc: r.quantity for r in res.stock.collect()}
    assert new_stock == {"c": 0, "d": 0}  # a and b sold out and deleted; c and d were empty
    new_lines = sorted(tuple(r) for r in res.new_lines.collect())
    assert new_lines == [(41, "R8", "a", 3), (42, "R9", "a", 2), (43, "R10", "b", 1),
                         (44, "R10", "b", 1)]
    reasons = {r.basket_id: r.reason for r in res.rejected.collect()}
    assert reasons[5] == "not a cashier" and reasons[6] == "quantity not positive"
    assert reasons[7] == "no items" and reasons[8] == "not enough stock"
    dmodel, smodel, lmodel = _model(baskets, stocks, cards=cards, receipts=receipts, max_line=40)
    assert got == dmodel and sorted(lmodel) == new_lines


upcs = st.sampled_from(["a", "b", "c", "x"])
baskets_strategy = st.lists(
    st.tuples(st.integers(0, 30),
              st.lists(st.tuples(upcs, st.integers(-1, 4)), min_size=0, max_size=4),
              st.sampled_from([101, 101, 101, 102])),
    min_size=1, max_size=14)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(raw=baskets_strategy, qa=st.integers(0, 6), qb=st.integers(0, 6))
def test_checkout_equals_one_at_a_time(spark, raw, qa, qb):
    baskets = [basket(i + 1, T0 + timedelta(minutes=m), items, employee_id=e)
               for i, (m, items, e) in enumerate(raw)]
    stocks = [stock("a", 1, qa), stock("b", 2, qb), stock("c", 3, 1)]
    _, res = _run(spark, baskets, stocks)
    got = {r.basket_id: tuple(r)[1:] for r in res.decisions.collect()}
    dmodel, smodel, lmodel = _model(baskets, stocks)
    assert got == dmodel
    assert {r.upc: r.quantity for r in res.stock.collect()} == smodel
    assert sorted(tuple(r) for r in res.new_lines.collect()) == sorted(lmodel)
    # Stock is conserved and never negative; every distinct basket is decided once.
    before = {x["upc"]: x["quantity"] for x in stocks}
    after = {r.upc: r.quantity for r in res.stock.collect()}
    sold = {}
    for r in res.new_lines.collect():
        sold[r.upc] = sold.get(r.upc, 0) + r.quantity
    assert all(q >= 0 for q in after.values())
    assert all(before[u] - after.get(u, 0) == sold.get(u, 0) for u in before)
    assert len(got) == len({b["basket_id"] for b in baskets})
    rejected = {r.basket_id for r in res.rejected.collect()}
    assert rejected == {k for k, v in got.items() if not v[0]}


def test_running_sums_split_a_hot_key_over_blocks(spark):
    rows = [("hot", i, 1) for i in range(300)] + [("cold", i, 2) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # else so few rows are merged to one block
    try:
        blocks = tag_blocks(df, ["k", "o"]).filter("k = 'hot'").select(BLOCK).distinct().count()
        out = running_sums(df, ["o"], {"s": F.col("v")}, keys=["k"], inclusive=False)
        got = {(r.k, r.o): r.s for r in out.collect()}
        numbered = number_rows(df.filter("k = 'hot'"), ["o"], start=5, name="n")
        numbers = sorted(r.n for r in numbered.collect())
    finally:
        spark.conf.unset(merging)
    assert blocks > 4
    assert got[("hot", 0)] == 0 and got[("hot", 299)] == 299
    assert got[("cold", 9)] == 18
    assert numbers == list(range(5, 305))


def test_settlement_with_unit_capacities(spark):
    # Request 1 is refused for resource y, so it must not hold x against request 2.
    requests = spark.createDataFrame([(1,), (2,), (3,)], "request_id long").withColumn(
        "seq", F.col("request_id"))
    demands = spark.createDataFrame([(1, "x", 1), (1, "y", 1), (2, "x", 1), (3, "x", 1)],
                                    "request_id long, resource string, amount long")
    capacity = spark.createDataFrame([("x", 1), ("y", 0)], "resource string, capacity long")
    got = {r.request_id: r.accepted
           for r in settle_in_order(requests, demands, capacity, ["seq"]).collect()}
    assert got == {1: False, 2: True, 3: False}


@pytest.mark.parametrize("block_rows, rounds", [(settle.BLOCK_ROWS, 1), (60, 6)])
def test_requests_that_wait_for_each_other_settle_in_few_rounds(spark, monkeypatch, caplog, block_rows, rounds):
    # Every request shares one resource with the one before it, so each outcome depends on the last.
    monkeypatch.setattr(settle, "BLOCK_ROWS", block_rows)
    caplog.set_level("INFO", logger=settle.__name__)
    demands = [(i, f"r{i + j}", 1) for i in range(120) for j in (0, 1)]
    requests = spark.createDataFrame([(i, i) for i in range(120)], "request_id long, seq long")
    capacity = spark.createDataFrame([(f"r{i}", 1) for i in range(121)], "resource string, capacity long")
    decided = settle_in_order(requests, spark.createDataFrame(demands, "request_id long, resource string, amount long"),
                              capacity, ["seq"]).collect()
    assert {r.request_id: r.accepted for r in decided} == {i: i % 2 == 0 for i in range(120)}
    assert 1 <= caplog.records[-1].args[0] <= rounds


def _rows(con, root, table):
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checkout_matches_model_on_whole_tables(spark, scale):
    import duckdb
    from shopfloor.sources.tables import Shop
    root = data_root(scale)
    res = checkout(Shop.open(spark, root))
    con = duckdb.connect()
    max_line = con.execute(
        f"SELECT coalesce(max(id), 0) FROM read_parquet('{root}/receipt_item.parquet')").fetchone()[0]
    dmodel, smodel, lmodel = models.checkout_model(
        _rows(con, root, "baskets"), _rows(con, root, "employee"),
        _rows(con, root, "store_product"), _rows(con, root, "customer_card"),
        [r["receipt_number"] for r in _rows(con, root, "receipt")], max_line)
    assert {r.basket_id: tuple(r)[1:] for r in res.decisions.collect()} == dmodel
    assert {r.upc: r.quantity for r in res.stock.collect()} == smodel
    assert sorted(tuple(r) for r in res.new_lines.collect()) == sorted(lmodel)


def test_folding_settled_demand_keeps_decisions(spark):
    baskets = [basket(i, T0 + timedelta(minutes=i), [("a", 1 + i % 3), ("b", 1)])
               for i in range(1, 40)]
    stocks = [stock("a", 1, 20), stock("b", 1, 9)]
    _, res = _run(spark, baskets, stocks)
    assert {r.basket_id: tuple(r)[1:] for r in res.decisions.collect()} == _model(baskets, stocks)[0]


def test_checkout_ignores_input_partitioning(spark):
    baskets = [basket(i, T0 + timedelta(seconds=(i * 37) % 50), [("a", 1 + i % 2), ("b", i % 3 + 1)])
               for i in range(1, 60)]
    stocks = [stock("a", 1, 30), stock("b", 1, 25)]
    s = shop(spark, baskets=baskets, store_product=stocks,
             employee=[employee(101)])
    plain = sorted(tuple(r) for r in checkout(s).decisions.collect())
    spread = s.replace(baskets=s.baskets.repartition(7, "basket_id"))
    assert sorted(tuple(r) for r in checkout(spread).decisions.collect()) == plain


@pytest.fixture()
def checkout_plans(spark, scratch, monkeypatch):
    """The plans of every step of a checkout that reads its tables from files."""
    plans = []

    def note(frame):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())

    kind = type(spark.range(1))
    checkpoint = kind.checkpoint
    # One basket must wait for stock, so that baskets are also settled in order.
    baskets = [basket(i, T0 + timedelta(minutes=i), [("a", 3)], card="1000-0001") for i in range(3)]
    tables = shop(spark, baskets=baskets, store_product=[stock("a", 10, 7)], employee=[employee(101)],
                  customer_card=[card("1000-0001")], receipt=[], receipt_item=[])
    for name in ("baskets", "store_product", "employee", "customer_card"):  # files, which Spark takes for small
        tables.table(name).write.parquet(f"{scratch}/{name}")
        tables = tables.replace(**{name: spark.read.parquet(f"{scratch}/{name}")})
    monkeypatch.setattr(kind, "checkpoint", lambda frame, *args, **named: note(frame) or checkpoint(frame, *args, **named))
    result = checkout(tables)
    for frame in (result.decisions, result.new_lines, result.stock):
        note(frame)
    assert [r.accepted for r in result.decisions.orderBy("basket_id").collect()] == [True, True, False]
    return "\n".join(plans)


def test_checkout_sends_no_table_that_grows_with_sales_through_the_driver(checkout_plans):
    sent = re.findall(r"BroadcastHashJoin \[(\w+)#", checkout_plans)
    assert set(sent) <= {"employee_id", BLOCK}  # the staff, and one row for each block of a numbering


def test_checkout_reads_the_baskets_once(checkout_plans):
    assert len(re.findall(r"FileScan parquet \[basket_id#", checkout_plans)) == 1
