"""Sales statistics worked out by hand on a small shop. All names and numbers are made up."""

import pytest

from builders import basket, card, employee, line, money, receipt, shop, stock
from shopfloor.functions import coerce, validate
from shopfloor.operators import catalog, checkout, derive, sales


@pytest.fixture(scope="module")
def small(spark):
    return shop(
        spark,
        category=[dict(category_number=1, name="Tea"), dict(category_number=2, name="Bread")],
        product=[dict(id=1, name="Green", manufacturer="m", category_number=1),
                 dict(id=2, name="Rye", manufacturer="m", category_number=2),
                 dict(id=3, name="Black", manufacturer="m", category_number=1)],
        store_product=[stock("a", 10, 5, 1), stock("b", 3, 5, 2), stock("c", 7, 5, 3)],
        employee=[employee(101), employee(102), employee(103, position="Менеджер")],
        customer_card=[card("0001-0001", discount=5), card("0002-0002", discount=None)],
        receipt=[receipt("R1", "2025-01-05 10:00", 101, "0001-0001"),
                 receipt("R2", "2025-01-06 10:00", 101, "0001-0001"),
                 receipt("R3", "2026-01-07 10:00", 101, "0002-0002"),
                 receipt("R4", "2026-01-08 10:00", 101), receipt("R5", "2026-01-09 10:00", 102)],
        receipt_item=[line(1, "R1", "a", 2), line(2, "R1", "b", 1), line(3, "R2", "a", 1),
                      line(4, "R3", "b", 4), line(5, "R4", "a", 1), line(6, "R5", "b", 1)])


def test_repeat_customers(small):
    rows = sales.customer_statistics(small).collect()
    # R1 is worth 2 x 10 + 3 and R2 10; the other card has one receipt.
    assert [(r.card_number, r.receipt_count, r.average_purchase_sum) for r in rows] == [
        ("0001-0001", 2, money("16.50"))]


def test_cashiers_with_more_than_three_receipts(small):
    rows = sales.cashier_statistics(small).collect()
    # 23, 10, 12 and 10.
    assert [(r.employee_id, r.receipt_count, r.average_receipt_sum) for r in rows] == [
        (101, 4, money("13.75"))]


def test_cashiers_who_never_sold_tea(small):
    assert [r.id for r in catalog.cashiers_without_category(small, 1).collect()] == [102]


def test_unsold_tea(small):
    assert [r.id for r in catalog.unsold_regular_products(small, "Tea").collect()] == [3]


def test_month_beside_the_year_before(small):
    rows = {(r.month.isoformat(), r.category_number): (r.units, r.sales, r.sales_year_ago)
            for r in sales.category_sales(small).collect()}
    assert rows == {("2025-01-01", 1): (3, money(30), None), ("2025-01-01", 2): (1, money(3), None),
                    ("2026-01-01", 1): (1, money(10), money(30)), ("2026-01-01", 2): (5, money(15), money(3))}


def test_phone_before_a_line_break_is_no_phone(spark):
    df = spark.createDataFrame([("+380501234567",), ("+380501234567\n",)], "p string")
    assert [r[0] for r in df.select(validate.valid_phone("p")).collect()] == [True, False]


def test_a_little_below_zero_is_negative(spark):
    df = spark.createDataFrame([("-0.004",), ("0",), (" 1.5 ",)], "p string")
    assert [r[0] for r in df.select(coerce.is_negative("p")).collect()] == [True, False, False]


def test_only_whole_json_objects_give_attributes(spark):
    df = spark.createDataFrame([(1, '{"a":"b"}'), (2, "{'a': 'b'}"), (3, '{"a":"b"} tail'), (4, '{"a":"b"},{}'),
                                (5, '{"a":1}'), (6, None), (7, '["a"]')], "id long, specifications string")
    assert [tuple(r) for r in derive.specification_attributes(df).collect()] == [(1, "a", "b")]


def test_checkout_writes_a_line_for_each_posted_item(spark):
    s = shop(spark, employee=[employee(101)], store_product=[stock("a", 1, 5)],
             baskets=[basket(1, "2027-01-01 10:00", [("a", 1), ("a", 2)]),
                      basket(2, "2027-01-01 11:00", [("a", 9)]), basket(3, "2027-01-01 12:00", [("a", 1)])])
    lines = checkout.checkout(s).new_lines.orderBy("id").collect()
    assert [(r.id, r.receipt_number, r.quantity) for r in lines] == [(1, "R1", 1), (2, "R1", 2), (3, "R2", 1)]


def test_best_customers(small):
    assert [(r.card_number, r.receipt_count) for r in sales.top_customers(small).collect()] == [("0001-0001", 2)]


def test_goods_never_bought_without_a_discount(small):
    # The holder of the second card, whose discount is unknown, bought rye bread.
    assert [r.name for r in catalog.discount_only_products(small).collect()] == ["Green"]


def test_forecast_is_the_mean_of_the_months_since_the_first_receipt(small):
    rows = {r.upc: (r.forecast_units, r.actual_units)
            for r in sales.demand_forecast(small, "2026-01-01").collect()}
    assert rows == {"a": (3 / 12, 1), "b": (1 / 12, 5), "c": (0.0, 0)}


def test_receipt_register_sorts_by_a_chosen_column(small):
    def numbers(**kw):
        return [r.receipt_number for r in sales.receipt_register(small, 103, **kw).collect()]
    assert numbers() == ["R5", "R4", "R3", "R2", "R1"]
    assert numbers(sort="total_sum", order="desc") == ["R1", "R3", "R2", "R4", "R5"]
    assert numbers(sort="receipt_number", order="asc") == ["R1", "R2", "R3", "R4", "R5"]


def test_shelf_life_follows_the_category(spark):
    rows = [dict(seq=1, upc="a", product_id="9"), dict(seq=1, upc="a", product_id="9"),
            dict(seq=2, upc="new", product_id="2"), dict(seq=3, upc="odd", product_id="x")]
    s = shop(spark, deliveries=rows, store_product=[stock("a", 1, 1, 1)],
             product=[dict(id=i, name="n", manufacturer="m", category_number=i) for i in (1, 2)])
    batches = derive.delivered_batches(s, "2027-01-31", {1: 1})
    assert {r.seq: str(r.expiration_date) for r in derive.derive_expiry(batches).collect()} == {
        1: "2027-02-28", 2: "2027-07-31", 3: "2027-07-31"}
