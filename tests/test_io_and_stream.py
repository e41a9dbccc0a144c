"""Sources, sinks, changes written together and the streaming checkout.

Names, phones, addresses, card numbers and password values here are made up for the tests.
"""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import models
from builders import basket, data_root, employee, line, post, receipt, shop, stock
from shopfloor.operators import reports
from shopfloor.operators.checkout import DECISION_COLUMNS, checkout
from shopfloor.sources.tables import BASKETS, DELIVERIES, RECEIPT_ITEM, SchemaMismatch, Shop, read_table, write_change
from shopfloor.streaming import batches, checkout_stream
from shopfloor.streaming.checkout_stream import (LiveShop, current_shop, decisions, events, settle_batch, settle_waiting,
                                                 start_checkout_stream)

T0 = datetime(2027, 1, 1, 9, 0, 0)


def test_table_scan_reads_every_row_and_rejects_other_schemas(spark, scratch):
    root = data_root("sf0.001")
    df = read_table(spark, root, "receipt_item", verify=True)
    assert df.schema == RECEIPT_ITEM
    assert df.count() == spark.read.parquet(f"{root}/receipt_item.parquet").count()
    bad = os.path.join(scratch, "receipt_item.parquet")
    (spark.read.parquet(f"{root}/receipt_item.parquet")
     .withColumn("quantity", F.col("quantity").cast("int")).write.parquet(bad))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "receipt_item", verify=True)


def test_table_scan_stops_at_a_file_without_a_column(spark, scratch):
    lines = spark.read.parquet(f"{data_root('sf0.001')}/receipt_item.parquet")
    path = os.path.join(scratch, "receipt_item.parquet")
    lines.write.parquet(path)
    lines.drop("quantity").write.mode("append").parquet(path)
    with pytest.raises(Exception, match="a file lacks quantity"):
        read_table(spark, scratch, "receipt_item", verify=True).collect()


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_report_export_round_trip(spark, scratch, fmt):
    s = Shop.open(spark, data_root("sf0.001"))
    report = reports.report_categories(s)
    stamp = datetime(2027, 1, 9, 14, 5, 0)
    path = reports.export_report(report, os.path.join(scratch, "categories"), fmt, stamp,
                                 reports.RECEIPTS_STAMP)
    reader = spark.read
    if fmt == "csv":
        reader = (reader.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    back = getattr(reader, fmt)(path)
    assert {r.generated_at for r in back.collect()} == {"09.01.2027 14:05"}
    got = sorted((int(r.category_number), r.name) for r in back.collect())
    assert got == sorted((r.category_number, r.name) for r in report.collect())


def test_an_unfinished_change_cannot_be_read(spark, scratch):
    base = shop(spark, store_product=[stock("a", 1, 7)])
    half, whole = os.path.join(scratch, "half"), os.path.join(scratch, "whole")
    base.store_product.write.parquet(f"{half}/store_product.parquet")  # what a job that died leaves behind
    with pytest.raises(AnalysisException):
        base.after(half)
    write_change(spark, whole, {"store_product": base.store_product.limit(0)}, {"receipt": base.receipt})
    assert base.after(whole).store_product.count() == 0
    with pytest.raises(AnalysisException):  # a change is never written over another
        write_change(spark, whole, {"store_product": base.store_product}, {})


def test_what_an_interrupted_batch_wrote_never_counts(spark, scratch):
    one = spark.range(2).withColumnRenamed("id", "x")
    assert batches.read(spark, scratch, "t") is None
    one.write.parquet(f"{scratch}/t/batch=5/attempt=dead")
    assert batches.done(spark, scratch) is None
    batches.write(spark, scratch, 5, {"t": one})
    batches.write(spark, scratch, 7, {"t": one.limit(1)})
    assert batches.read(spark, scratch, "t").count() == 3
    assert batches.read(spark, scratch, "t", 5).columns == ["x"] and batches.read(spark, scratch, "t", 5).count() == 2


def _baskets(n):
    # Alternating UPCs with scarce stock, so order decides who gets served.
    return [basket(i, T0 + timedelta(minutes=i), [("a" if i % 2 else "b", 1 + i % 3)])
            for i in range(1, n + 1)]


def test_stream_in_order_batches_equal_one_batch_and_replays_change_nothing(spark, scratch):
    rows = _baskets(12)
    s = shop(spark, baskets=rows, store_product=[stock("a", 1, 7), stock("b", 1, 6)],
             employee=[employee(101)])
    expected = sorted(tuple(r) for r in checkout(s).decisions.collect())

    source, live = os.path.join(scratch, "incoming"), LiveShop(s, os.path.join(scratch, "state"))
    all_rows = s.baskets
    parts = [all_rows.filter(F.col("basket_id").between(lo, hi))
             for lo, hi in [(1, 4), (5, 8), (9, 12)]]
    # One copy of basket 3 is delivered again in a later file, and then all of them.
    parts += [all_rows.filter("basket_id = 3"), all_rows]
    for part in parts:
        # Files arrive one at a time; the stream stops and restarts in between.
        part.coalesce(1).write.mode("append").parquet(source)
        start_checkout_stream(live, {"baskets": source}, os.path.join(scratch, "ckpt")).awaitTermination()
    got = sorted(tuple(r)[:4] for r in decisions(live).select(*DECISION_COLUMNS).collect())
    assert got == expected
    numbers = [r[2] for r in got if r[2]]
    assert len(numbers) == len(set(numbers))
    now = current_shop(live)
    assert sorted(r.receipt_number for r in now.receipt.collect()) == sorted(numbers)

    before = sorted(tuple(r) for r in now.store_product.collect())
    settle_batch(live, events(all_rows, "baskets", live.delivered_at), 2)  # a batch that is done, repeated
    assert sorted(tuple(r) for r in current_shop(live).store_product.collect()) == before
    assert decisions(live).count() == len(expected)


def _counted(rows, seen):
    """The same rows, each added to the accumulator `seen` whenever it is worked out."""
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema)


def test_first_batch_reads_the_receipts_so_far_once(spark, scratch):
    s = shop(spark, baskets=_baskets(4), store_product=[stock("a", 1, 7), stock("b", 1, 6)], employee=[employee(101)],
             receipt=[receipt(f"R{i}", T0) for i in (3, 8)], receipt_item=[line(i, "R3", "a", 1) for i in (5, 6, 9)])
    seen = spark.sparkContext.accumulator(0)
    live = LiveShop(s.replace(receipt=_counted(s.receipt, seen), receipt_item=_counted(s.receipt_item, seen)),
                    os.path.join(scratch, "state"))
    settle_batch(live, events(s.baskets, "baskets", live.delivered_at), 0)
    assert seen.value == 5
    assert sorted(r.receipt_number for r in decisions(live).collect()) == ["R10", "R11", "R12", "R9"]


def test_changes_of_a_batch_are_worked_out_once(spark, scratch, monkeypatch):
    s = shop(spark, baskets=_baskets(4), store_product=[stock("a", 1, 7), stock("b", 1, 6)], employee=[employee(101)],
             form_posts=[post(i, "stock_edit", "a", str(T0), price="2", quantity=str(i)) for i in (5, 6, 7)])
    seen, find = spark.sparkContext.accumulator(0), checkout_stream.stock_changes

    def counted(*args):
        steps, malformed = find(*args)
        return _counted(steps, seen), malformed

    monkeypatch.setattr(checkout_stream, "stock_changes", counted)
    live = LiveShop(s, os.path.join(scratch, "state"))
    arrived = events(s.baskets, "baskets", live.delivered_at).unionByName(events(s.form_posts, "form_posts", live.delivered_at))
    settle_batch(live, arrived, 0)
    assert seen.value == 3


def test_late_baskets_forms_and_deliveries_take_their_places_after_restarts(spark, scratch):
    def day(minute, second=0):
        return str(T0 + timedelta(minutes=minute, seconds=second))

    rows = {
        "baskets": _baskets(30), "store_product": [stock("a", 1, 9), stock("b", 1, 6)], "employee": [employee(101)],
        "form_posts": [post(1, "stock_edit", "a", day(8, 30), price="2", quantity="4"),
                       post(2, "stock_delete", "b", day(14, 30)), post(3, "stock_edit", "b", day(20), price="1", quantity="9")],
        "deliveries": [dict(seq=1, upc="b", product_id="3", price="5", quantity="7"),
                       dict(seq=2, upc="a", product_id="", price="5", quantity="1")]}
    s, delivered = shop(spark, **rows), T0 + timedelta(minutes=18)
    live = LiveShop(s, os.path.join(scratch, "state"), "10 minutes", str(delivered))
    folders = {name: os.path.join(scratch, name) for name in ("baskets", "form_posts", "deliveries")}
    moved = F.col("basket_id") + F.when(F.col("basket_id") % 5 == 0, 6).otherwise(0)  # every fifth arrives late
    for name in ("form_posts", "deliveries"):
        s.table(name).coalesce(1).write.parquet(folders[name])
    for part in range(4):
        s.baskets.filter(F.floor(moved / 10) == part).coalesce(1).write.mode("append").parquet(folders["baskets"])
        start_checkout_stream(live, folders, os.path.join(scratch, "ckpt")).awaitTermination()
    assert 0 < decisions(live).count() < 30
    settle_waiting(live)
    settle_waiting(live)
    shelf, accepted, _ = models.live_stock_model(
        rows["baskets"], [dict.fromkeys(DELIVERIES.names) | d for d in rows["deliveries"]], rows["form_posts"],
        rows["employee"], rows["store_product"], [], 0, delivered)
    assert {r.basket_id: r.accepted for r in decisions(live).collect()} == accepted
    assert {r.upc: r.asDict() for r in current_shop(live).store_product.collect()} == shelf


def test_stream_source_schema_is_fixed(spark):
    df = spark.readStream.schema(BASKETS).parquet(data_root("sf0.001"))
    assert df.schema == BASKETS


def test_catalog_init_creates_tables_once(spark, scratch):
    from shopfloor.sources.tables import SHOP_TABLES, init_catalog
    root = os.path.join(scratch, "shop")
    init_catalog(spark, root, date(2027, 1, 1))
    for name in SHOP_TABLES:
        assert read_table(spark, root, name, verify=True).count() == (1 if name == "employee" else 0)
    staff = read_table(spark, root, "employee").collect()[0]
    assert (staff.id, staff.position, staff.start_date) == (100, "Менеджер", date(2027, 1, 1))
    init_catalog(spark, root, date(2027, 1, 1))  # present tables are left alone
    assert read_table(spark, root, "employee").count() == 1


def test_json_baskets_keep_nested_items(spark, scratch):
    from shopfloor.sources.tables import read_baskets_json
    path = os.path.join(scratch, "baskets.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"basket_id": 1, "employee_id": 101, "ts": "2027-01-01T10:00:00", '
                '"card_number": null, "items": [{"upc": "a", "quantity": 2}], "extra": 5}\n')
        f.write('{"basket_id": 2, "employee_id": 101, "ts": "2027-01-01T10:05:00"}\n')
    rows = {r.basket_id: r for r in read_baskets_json(spark, path).collect()}
    assert rows[1].items[0].upc == "a" and rows[1].items[0].quantity == 2
    assert rows[2].items is None
    assert rows[1].ts == datetime(2027, 1, 1, 10, 0, 0)
