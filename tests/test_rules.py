"""Hand-worked cases for the shop's pricing, naming, search and date rules.

Names, phones, addresses, card numbers and password values here are made up for the tests.
"""

from datetime import date
from decimal import Decimal


from builders import card, employee, line, money, receipt, shop, stock
from shopfloor.functions import coerce
from shopfloor.functions.money import mean_to_cent
from shopfloor.operators import catalog, derive, reports, sales


def test_three_price_rules(spark):
    s = shop(spark, store_product=[
        stock("a", 10, 1, promo=True, promo_price=8),
        stock("b", 10, 1, promo=True, promo_price=0),
        stock("c", 10, 1, promo=True, promo_price=None),
        stock("d", 10, 1, promo=None, promo_price=8),
        stock("e", 10, 1, promo=False, promo_price=10),
    ])
    got = {r.upc: (r.list_price, r.promo_price_rule, r.promo_or_list)
           for r in derive.effective_prices(s).collect()}
    assert got == {"a": (money(10), money(8), money(8)),
                   "b": (money(10), money(0), money(10)),
                   "c": (money(10), money(10), money(10)),
                   "d": (money(10), money(10), money(10)),
                   "e": (money(10), money(10), money(10))}


def test_mean_to_cent_rounds_half_up_once(spark):
    df = spark.createDataFrame(
        [(Decimal("0.03"), 2), (Decimal("1.00"), 3), (Decimal("2.00"), 3), (None, 0),
         (Decimal("-0.03"), 2), (Decimal("10.05"), 2)],
        "s decimal(38,2), n long")
    got = [r[0] for r in df.select(mean_to_cent("s", "n")).collect()]
    assert got == [money("0.02"), money("0.33"), money("0.67"), None, money("-0.02"),
                   money("5.03")]


def test_receipt_without_priced_line_counts_but_is_not_averaged(spark):
    s = shop(spark,
             customer_card=[card("1000-0001", middle=None), card("1000-0002")],
             store_product=[stock("u1", "10.00", 5)],
             receipt=[receipt("R1", "2025-01-01 10:00:00", card="1000-0001"),
                      receipt("R2", "2025-01-02 10:00:00", card="1000-0001"),
                      receipt("R3", "2025-01-02 11:00:00", card="1000-0002"),
                      receipt("R4", "2025-01-02 12:00:00", card="1000-0002")],
             receipt_item=[line(1, "R1", "u1", 3), line(2, "R2", "gone", 1),
                           line(3, "R3", "gone", 2)])
    rows = {r.card_number: r for r in sales.customer_statistics(s).collect()}
    assert rows["1000-0001"].receipt_count == 2
    assert rows["1000-0001"].average_purchase_sum == money(30)
    assert rows["1000-0001"].full_name is None  # a NULL middle name makes the name NULL
    assert rows["1000-0002"].average_purchase_sum is None


def test_listing_totals_use_promo_price_and_vat_is_of_gross(spark):
    s = shop(spark,
             employee=[employee(101)],
             customer_card=[card("1000-0001", discount="2.5"), card("1000-0002", discount=None)],
             store_product=[stock("u1", "1037.80", 5), stock("u2", "100.00", 5, promo=True,
                                                             promo_price="80.00")],
             receipt=[receipt("R1", "2025-03-01 10:00:00", card="1000-0001"),
                      receipt("R2", "2025-03-01 11:00:00", card="1000-0002"),
                      receipt("R3", "2025-03-01 12:00:00", card="9999-9999"),
                      receipt("R4", "2025-03-01 12:00:00", employee_id=555)],
             receipt_item=[line(1, "R1", "u1", 1), line(2, "R2", "u2", 2)])
    rows = {r.receipt_number: r for r in sales.receipt_settlement(s).collect()}
    assert set(rows) == {"R1", "R2", "R3"}  # receipts of deleted staff drop out
    assert rows["R1"].total == money("1037.80")
    assert rows["R1"].vat == money("207.56")
    assert rows["R1"].net == money("830.24")
    assert rows["R1"].discounted == money("1011.86")  # 1011.855 rounds half up
    assert rows["R2"].total == money(160) and rows["R2"].discounted is None
    assert rows["R3"].total == money(0) and rows["R3"].discounted is None


def test_register_scopes_cashiers_and_includes_end_day(spark):
    s = shop(spark,
             employee=[employee(101), employee(102), employee(100, position="Менеджер")],
             store_product=[stock("u1", 10, 5)],
             receipt=[receipt("R1", "2025-12-31 23:59:59", employee_id=101),
                      receipt("R2", "2026-01-01 00:00:00", employee_id=101),
                      receipt("R3", "2025-06-01 09:00:00", employee_id=102)],
             receipt_item=[line(1, "R1", "u1", 1), line(2, "R3", "u1", 2)])
    mine = sales.receipt_register(s, 101, None, "2025-01-01", "2025-12-31").collect()
    assert [r.receipt_number for r in mine] == ["R1"]
    assert mine[0].grand_total == money(10)
    every = sales.receipt_register(s, 100, None, "2025-01-01", "2025-12-31").collect()
    assert [r.receipt_number for r in every] == ["R1", "R3"]
    assert {r.grand_total for r in every} == {money(30)}
    none = sales.receipt_register(s, 100, None, "2024-01-01", "2024-01-31")
    assert none.count() == 0
    # A cashier asking for a colleague's receipts still sees only their own.
    asked = sales.receipt_register(s, 101, 102, "2025-01-01", "2025-12-31").collect()
    assert [r.receipt_number for r in asked] == ["R1"]
    # A manager choosing a cashier sees that cashier's receipts.
    chosen = sales.receipt_register(s, 100, 102, "2025-01-01", "2025-12-31").collect()
    assert [r.receipt_number for r in chosen] == ["R3"]


def test_units_sold_excludes_end_day_and_groups_by_name(spark):
    s = shop(spark,
             product=[dict(id=1, name="Молоко 1 л", manufacturer="m", category_number=1),
                      dict(id=2, name="Молоко 1 л", manufacturer="n", category_number=1),
                      dict(id=3, name="МОЛОКО", manufacturer="n", category_number=1)],
             store_product=[stock("a", 1, 1, 1), stock("b", 1, 1, 2), stock("c", 1, 1, 3)],
             receipt=[receipt("R1", "2025-01-01 00:00:00"), receipt("R2", "2025-07-01 00:00:00")],
             receipt_item=[line(1, "R1", "a", 2), line(2, "R1", "b", 3), line(3, "R2", "a", 7),
                           line(4, "R1", "c", 1)])
    got = {r.product_name: r.total_quantity
           for r in sales.product_units_sold(s, "молоко", "2025-01-01", "2025-07-01").collect()}
    assert got == {"Молоко 1 л": 5, "МОЛОКО": 1}
    first = sales.product_units_sold(s, "кефір", "2025-01-01", "2025-07-01", first_only=True)
    assert [tuple(r) for r in first.collect()] == [(None, 0)]


def test_names_and_addresses(spark):
    s = shop(spark, customer_card=[card("1", middle=None, street=""), card("2", middle="")],
             employee=[employee(1, middle=None)])
    rep = {r.card_number: r for r in reports.report_customers(s).collect()}
    assert rep["1"].full_name == "Мороз Анна"
    assert rep["1"].address == "Львів, 79000"
    assert rep["2"].full_name == "Мороз Анна"
    emp = reports.report_employees(s).collect()[0]
    assert emp.full_name == "Олена Іваненко"
    assert "password" not in reports.report_employees(s).columns


def test_age_on_29_february(spark):
    s = shop(spark, employee=[employee(1, birth_date=date(2008, 2, 29)),
                              employee(2, birth_date=date(2009, 1, 1))])
    def ages(day):
        return {r.id: (r.age, r.adult) for r in derive.employee_ages(s, day).collect()}
    assert ages("2026-02-28")[1] == (17, False)
    assert ages("2026-03-01")[1] == (18, True)
    assert ages("2027-01-01")[2] == (18, True)


def test_markdown_candidates(spark):
    s = shop(spark, store_product=[
        stock("a", "9.99", 31, expiry=date(2027, 1, 8)),
        stock("b", 10, 30, expiry=date(2027, 1, 8)),
        stock("c", 10, 31, expiry=date(2027, 1, 9)),
        stock("d", 10, 50, expiry=None),
        stock("e", 10, 50, expiry=date(2026, 12, 1)),
    ])
    got = {r.upc: (r.is_promotional, r.promo_price)
           for r in derive.stock_markdown(s, "2027-01-01").collect()}
    assert got["a"] == (True, money("7.99"))
    assert got["b"] == (False, None) and got["c"] == (False, None) and got["d"] == (False, None)
    assert got["e"] == (True, money(8))


def test_text_field_parsers(spark):
    df = spark.createDataFrame(
        [("2027-2-3", " 12 ", "30.50"), ("2027-02-30", "1.5", "1,5"), ("03.02.2027", "+7", " 2 "),
         ("2027-002-03", "ten", "."), ("", "", "")],
        "d string, i string, m string")
    got = df.select(coerce.parse_date("d"), coerce.parse_long("i"),
                    coerce.parse_decimal("m")).collect()
    assert [tuple(r) for r in got] == [
        (date(2027, 2, 3), 12, money("30.50")),
        (None, None, None),
        (None, 7, money(2)),
        (None, None, None),
        (None, None, None)]


def test_price_lookup_picks_smallest_in_stock_upc(spark):
    s = shop(spark,
             product=[dict(id=1, name="Хліб", manufacturer="m", category_number=1),
                      dict(id=2, name="Хліб", manufacturer="n", category_number=1)],
             store_product=[stock("300", 9, 0, 1), stock("200", 8, 4, 2, promo=True,
                                                          promo_price=6),
                            stock("250", 7, 1, 1)])
    got = [tuple(r) for r in catalog.price_lookup(s, s.product).collect()]
    assert got == [("Хліб", "200", money(6))]


def test_cashier_check_flags(spark):
    s = shop(spark, employee=[employee(1), employee(2, position="Менеджер")])
    ids = spark.createDataFrame([(1,), (2,), (3,)], "employee_id long")
    got = {r.employee_id: (r.is_cashier, r.violates_cashier_rule)
           for r in catalog.cashier_check(s, ids).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (False, False)}


def test_customer_info_statuses(spark):
    s = shop(spark, customer_card=[card("1000-0001", middle=None, last="Мороз ")])
    req = spark.createDataFrame([(None,), ("",), (" 1000-0001",), ("1000-0001",)],
                                "card_number string")
    got = {r.card_number: (r.status, r.full_name) for r in catalog.customer_info(s, req).collect()}
    assert got == {None: ("missing", None), "": ("missing", None),
                   " 1000-0001": ("not_found", None), "1000-0001": ("found", "Мороз  Анна")}


def test_unsold_regular_products_keeps_duplicates(spark):
    s = shop(spark,
             category=[dict(category_number=1, name="Напої"), dict(category_number=2, name="Напої ")],
             product=[dict(id=1, name="Сік", manufacturer="m", category_number=1),
                      dict(id=2, name="Вода", manufacturer="m", category_number=1),
                      dict(id=3, name="Квас", manufacturer="m", category_number=2),
                      dict(id=4, name="Чай", manufacturer="m", category_number=1)],
             store_product=[stock("a", 1, 1, 1), stock("b", 1, 1, 1), stock("c", 1, 1, 1),
                            stock("d", 1, 1, 2), stock("e", 1, 1, 2, promo=True),
                            stock("f", 1, 1, 3)],
             receipt_item=[line(1, "R1", "c", 1)])
    got = sorted(r.id for r in catalog.unsold_regular_products(s, "Напої").collect())
    assert got == [1, 1]


def test_name_styles_and_addresses(spark):
    s = shop(spark, customer_card=[card("1", middle=None, street=""), card("2", middle="")])
    styles = {style: {r.card_number: r.full_name
                      for r in derive.format_names(s.customer_card, style).collect()}
              for style in derive.NAME_STYLES}
    assert styles["strict"] == {"1": None, "2": "Мороз Анна "}
    assert styles["compact"] == {"1": "Мороз Анна", "2": "Мороз Анна"}
    assert styles["given_first"] == {"1": "Анна Мороз", "2": "Анна Мороз"}
    assert styles["short"] == {"1": "Мороз Анна", "2": "Мороз Анна"}
    skip = {r.card_number: r.address for r in derive.format_addresses(s.customer_card).collect()}
    keep = {r.card_number: r.address
            for r in derive.format_addresses(s.customer_card, False, " ").collect()}
    assert skip["1"] == "Львів, 79000" and keep["1"] == "Львів  79000"


def test_enforce_keys_lets_a_refused_row_free_its_other_values(spark):
    from shopfloor.operators.audit import enforce_keys
    existing = spark.createDataFrame([(1, "a@x")], "id long, email string")
    rows = spark.createDataFrame(
        [(1, 2, "a@x"), (2, 2, "b@x"), (3, 3, "b@x"), (4, None, "c@x"), (5, 5, None)],
        "seq long, id long, email string")
    ok, bad = enforce_keys(existing, rows, "id", unique=("email",), required=("id",))
    assert sorted(r.seq for r in ok.collect()) == [2, 5]
    assert sorted(r.seq for r in bad.collect()) == [1, 3, 4]


def test_sized_conf_scales_partitions_with_input():
    from shopfloor.plans.session import sized_conf
    small = sized_conf(10 << 20, cores=8)
    big = sized_conf(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 << 20)


def test_orphan_audit_reports_each_missing_parent(spark):
    from shopfloor.operators import audit
    s = shop(spark,
             category=[dict(category_number=1, name="a")],
             product=[dict(id=1, name="p", manufacturer="m", category_number=1),
                      dict(id=2, name="q", manufacturer="m", category_number=99)],
             store_product=[stock("u1", 1, 1, product_id=1), stock("u2", 1, 1, product_id=7)],
             employee=[employee(101)],
             customer_card=[card("1000-0001")],
             receipt=[receipt("R1", "2025-01-01 10:00:00", card="1000-0001"),
                      receipt("R2", "2025-01-01 10:00:00", card=None),
                      receipt("R3", "2025-01-01 10:00:00", card="9999-9999", employee_id=555)],
             receipt_item=[line(1, "R1", "u1", 1), line(2, "R9", "u1", 1),
                           line(3, "R1", "gone", 1)])
    got = sorted(tuple(r) for r in audit.orphan_audit(s).collect())
    assert got == sorted([
        ("product", "2", "category_number", "99"),
        ("store_product", "u2", "product_id", "7"),
        ("receipt", "R3", "customer_card_number", "9999-9999"),
        ("receipt", "R3", "employee_id", "555"),
        ("receipt_item", "2", "receipt_number", "R9"),
        ("receipt_item", "3", "upc", "gone"),
    ])


def test_row_validation_reasons(spark):
    from shopfloor.operators import audit
    s = shop(spark,
             employee=[employee(1), employee(2, last=" ", phone="0501234567", position="Охорона",
                                             email="a@b@c", salary=money(-1))],
             customer_card=[card("1"), card("2", discount=None, street="\t"),
                            card("3", discount="-0.50", phone="+38050123456")])
    got = sorted(tuple(r) for r in audit.row_validation(s).collect())
    assert got == sorted([
        ("employee", "2", "blank"), ("employee", "2", "phone"), ("employee", "2", "position"),
        ("employee", "2", "email"), ("employee", "2", "negative"),
        ("customer_card", "2", "blank"),
        ("customer_card", "3", "phone"), ("customer_card", "3", "negative"),
    ])
