"""Jobs whose output is not fixed by a statement: round trips, properties and examples.

Names, phones, addresses, card numbers and password values here are made up for the tests.
"""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from builders import data_root, employee, shop
from shopfloor import jobs
from shopfloor.operators import changes, derive
from shopfloor.sources.tables import Shop


def test_specifications_pack_round_trip(spark):
    s = shop(spark, product=[
        dict(id=1, name="a", manufacturer="m", category_number=1,
             specifications='{"склад": "вода, сіль", "вага": "1 кг", "a\\"b": "x/y"}'),
        dict(id=2, name="b", manufacturer="m", category_number=1, specifications='{"вага": 5}'),
        dict(id=3, name="c", manufacturer="m", category_number=1, specifications="вільний текст"),
        dict(id=4, name="d", manufacturer="m", category_number=1, specifications='{"вага": "1'),
        dict(id=5, name="e", manufacturer="m", category_number=1, specifications=None),
        dict(id=6, name="f", manufacturer="m", category_number=1, specifications='["x"]'),
    ])
    attrs = derive.specification_attributes(s.product)
    packed = {r.product_id: r.specifications
              for r in derive.pack_specifications(attrs).collect()}
    assert set(packed) == {1}
    text = packed[1]
    assert text == '{"a\\"b":"x/y","вага":"1 кг","склад":"вода, сіль"}'
    assert json.loads(text) == {"склад": "вода, сіль", "вага": "1 кг", 'a"b': "x/y"}


def test_specifications_round_trip_on_whole_table(spark):
    s = Shop.open(spark, data_root("sf0.01"))
    attrs = derive.specification_attributes(s.product)
    pairs = {}
    for r in attrs.collect():
        pairs.setdefault(r.product_id, {})[r.key] = r.value
    packed = {r.product_id: r.specifications for r in derive.pack_specifications(attrs).collect()}
    assert set(packed) == set(pairs)
    for pid, text in packed.items():
        assert json.loads(text) == pairs[pid]
        keys = list(json.loads(text))
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_expiry_clamps_to_month_end(spark):
    df = spark.createDataFrame(
        [(date(2027, 1, 31), 1), (date(2028, 1, 31), 1), (date(2027, 8, 31), 1),
         (date(2027, 3, 15), 12)], "delivered_on date, shelf_life_months int")
    got = [r.expiration_date for r in derive.derive_expiry(df).collect()]
    assert got == [date(2027, 2, 28), date(2028, 2, 29), date(2027, 9, 30), date(2028, 3, 15)]


def test_derived_emails_are_latin(spark):
    s = shop(spark, employee=[employee(1, first="Євген", last="Коваль"),
                              employee(2, first="Ярина", last="Зозуля"),
                              employee(3, first="Олексій", last="Згурський"),
                              employee(4, first="Юрій", last="Щербак")])
    got = {r.id: r.derived_email for r in derive.derive_emails(s.employee, "shop.example").collect()}
    assert got == {1: "yevhen.koval@shop.example", 2: "yaryna.zozulia@shop.example",
                   3: "oleksii.zghurskyi@shop.example", 4: "yurii.shcherbak@shop.example"}
    whole = jobs.derive_emails(spark, data_root("sf0.01"))
    assert whole.filter(~F.col("derived_email").rlike(r"^[a-z0-9-]*\.[a-z0-9-]*@")).count() == 0


def test_card_add_on_whole_table(spark):
    root = data_root("sf0.01")
    s = Shop.open(spark, root)
    res = changes.customer_insert(s)
    issued = res.table.collect()
    numbers = [r.card_number for r in issued]
    existing = {r.card_number for r in s.customer_card.select("card_number").collect()}
    assert len(numbers) == len(set(numbers)) and not set(numbers) & existing
    assert all(len(n) == 9 and n[4] == "-" and 1000 <= int(n[:4]) <= 9999
               and 1000 <= int(n[5:]) <= 9999 for n in numbers)
    posted = {r.seq for r in s.form_posts.filter("form = 'card_add'").collect()}
    rejected = {r.seq for r in res.rejected.collect()}
    assert {r.seq for r in issued} | rejected == posted and not rejected & {r.seq for r in issued}
    assert res.apply_to(s).customer_card.count() == len(existing) + len(issued)


def test_stream_equals_batch_on_whole_table(spark):
    root = data_root("sf0.01")
    batch = sorted(tuple(r) for r in jobs.checkout_batch(spark, root).collect())
    stream = sorted(tuple(r) for r in jobs.checkout_stream(spark, root).collect())
    assert stream == batch


@pytest.mark.parametrize("name", ["derive_expiry", "derive_emails", "pack_specifications"])
def test_open_jobs_cover_their_whole_inputs(spark, name):
    root = data_root("sf0.01")
    s = Shop.open(spark, root)
    out = getattr(jobs, name)(spark, root)
    if name == "derive_emails":
        assert out.count() == s.employee.count()
    elif name == "derive_expiry":
        assert out.count() == s.deliveries.select("seq").distinct().count()
        assert out.filter("expiration_date is null").count() == 0
    else:
        assert out.count() == derive.specification_attributes(s.product).select(
            "product_id").distinct().count()
