"""Table changes from form posts and deliveries: new tables and rejected rows.

Names, phones, addresses, card numbers and password values here are made up for the tests.
"""

from datetime import date

import pytest

from builders import card, data_root, employee, money, post, shop, stock
from shopfloor.operators import audit, changes, keys


def _rejected(result):
    return {r.seq: r.reason for r in result.rejected.collect()}


def test_employee_insert_keys_are_claimed_in_seq_order(spark):
    # Names, phones and addresses below are made up for the test.
    base = dict(position="Касир", salary="15000", birth_date="1990-1-2", start_date="2020-01-01",
                phone="+380501112233", address="Київ, вул. Тиха, 1", password="h")
    s = shop(spark,
             employee=[employee(100, email="boss@shop.example")],
             form_posts=[
                 # Rejected for its email, so it must not claim id 200.
                 post(1, "employee_add", "200", full_name="Мороз Іван", email="boss@shop.example",
                      **base),
                 post(2, "employee_add", "200", full_name="  Коваль  Анна  Петрівна Друга ",
                      email="a@shop.example", **base),
                 post(3, "employee_add", "201", full_name="Дуб Ольга", email="a@shop.example",
                      **base),
                 post(4, "employee_add", "202", full_name="Юна Ліна", email="l@shop.example",
                      **{**base, "birth_date": "2010-01-01"}),
                 post(5, "employee_add", "x", full_name="Бук Ян", email="y@shop.example", **base),
                 post(6, "employee_add", "203", full_name="   ", email="z@shop.example", **base),
                 post(7, "employee_add", "204", full_name="Клен Ян", email="k@shop.example",
                      **{**base, "address": "Київ, вул. Тиха"}),
                 post(8, "employee_add", "205", full_name="Клен Ян", email="k@@shop.example",
                      **base),
             ])
    res = changes.employee_insert(s)
    new = {r.id: r for r in res.table.collect()}
    assert set(new) == {100, 200}
    assert (new[200].last_name, new[200].first_name, new[200].middle_name) == (
        "Коваль", "Анна", "Петрівна Друга")
    assert (new[200].city, new[200].street, new[200].postal_code) == ("Київ", "вул. Тиха", "1")
    assert new[200].birth_date == date(1990, 1, 2)
    assert set(_rejected(res)) == {1, 3, 4, 5, 6, 7, 8}


def test_employee_update_password_and_email_rules(spark):
    edit = dict(position="Менеджер", salary="1", birth_date="1990-01-01",
                start_date="2020-01-01", phone="+380501112233", address="Львів, вул. Нова, 2")
    s = shop(spark,
             employee=[employee(1, email="a@x"), employee(2, email="b@x"),
                       employee(3, email="c@x")],
             form_posts=[
                 post(1, "employee_edit", "1", full_name="Нове Ім'я", email="a2@x", password="p1",
                      **edit),
                 post(2, "employee_edit", "1", full_name="Ще Новіше", email="a3@x", password="",
                      **edit),
                 post(3, "employee_edit", "2", full_name="Дуб Ян", email="c@x", password="p",
                      **edit),
                 post(4, "employee_edit", "2", full_name="Дуб Ян", email="same@x", password="p",
                      **edit),
                 post(5, "employee_edit", "3", full_name="Ясен Ян", email="same@x",
                      password="p3", **edit),
                 post(6, "employee_edit", "9", full_name="Ясен Ян", email="n@x", password="p",
                      **edit),
             ])
    res = changes.employee_update(s)
    rows = {r.id: r for r in res.table.collect()}
    assert (rows[1].last_name, rows[1].email, rows[1].password) == ("Ще", "a3@x", "p1")
    assert rows[1].position == "Менеджер"
    assert rows[2].email == "same@x"
    assert rows[3].email == "c@x" and rows[3].password == "hash"  # later duplicate loses
    assert set(_rejected(res)) == {3, 5, 6}


def test_card_insert_issues_fresh_distinct_numbers(spark):
    # Card holders below are made up for the test.
    fields = dict(last_name="Мороз", first_name="Анна", phone="+380671112233", city="Львів",
                  street="вул. Ринок, 2", postal_code="79000")
    existing = [card(keys.card_number_of_index(i)) for i in range(3)]
    s = shop(spark, customer_card=existing, form_posts=[
        post(1, "card_add", discount_percent="", middle_name="  ", **fields),
        post(2, "card_add", discount_percent="7.5", **fields),
        post(3, "card_add", discount_percent="-1", **fields),
        post(4, "card_add", discount_percent="3", **{**fields, "city": " "}),
        post(5, "card_add", discount_percent="abc", **fields),
    ])
    res = changes.customer_insert(s)
    issued = {r.seq: r for r in res.table.collect()}
    assert set(issued) == {1, 2}
    assert issued[1].discount_percent == money(0) and issued[1].middle_name is None
    assert issued[2].discount_percent == money("7.5")
    numbers = {r.card_number for r in issued.values()}
    assert len(numbers) == 2 and not numbers & {c["card_number"] for c in existing}
    for n in numbers:
        hi, lo = n.split("-")
        assert 1000 <= int(hi) <= 9999 and 1000 <= int(lo) <= 9999
    assert set(_rejected(res)) == {3, 4, 5}


def test_card_update_blank_address_becomes_empty(spark):
    s = shop(spark, customer_card=[card("1000-0001"), card("1000-0002")], form_posts=[
        post(1, "card_edit", "1000-0001", last_name="Нова", first_name="Ім'я",
             phone="+380671112233", city=None, street=" ", postal_code="1",
             discount_percent="3"),
        post(2, "card_edit", "1000-0002", last_name="Нова", first_name="Ім'я",
             phone="+380671112233", discount_percent=""),
        post(3, "card_edit", "1000-0009", last_name="Нова", first_name="Ім'я",
             phone="+380671112233", discount_percent="1"),
    ])
    res = changes.customer_update(s)
    rows = {r.card_number: r for r in res.table.collect()}
    r = rows["1000-0001"]
    assert (r.last_name, r.middle_name, r.city, r.street, r.discount_percent) == (
        "Нова", "", "", "", money(3))
    assert rows["1000-0002"].last_name == "Мороз"
    assert set(_rejected(res)) == {2, 3}


def test_category_and_product_inserts_number_from_max(spark):
    s = shop(spark,
             category=[dict(category_number=7, name="Напої")],
             product=[dict(id=10, name="a", manufacturer="b", category_number=7)],
             form_posts=[post(3, "category_add", name="Напої"), post(1, "category_add", name=""),
                         post(2, "category_add", name="Соки"),
                         post(4, "product_add", name="Сік", manufacturer="m",
                              category_number="99"),
                         post(5, "product_add", name="Сік", manufacturer="",
                              category_number="7"),
                         post(6, "product_add", name="Чай", manufacturer="m",
                              category_number="x")])
    cats = sorted(tuple(r) for r in changes.category_insert(s).table.collect())
    assert cats == [(7, "Напої"), (8, "Соки"), (9, "Напої")]
    prods = sorted((r.id, r.name, r.category_number)
                   for r in changes.product_insert(s).table.collect())
    assert prods == [(10, "a", 7), (11, "Сік", 99)]


def test_guarded_deletes(spark):
    s = shop(spark,
             category=[dict(category_number=1, name="a"), dict(category_number=2, name="b")],
             product=[dict(id=1, name="p", manufacturer="m", category_number=1),
                      dict(id=2, name="q", manufacturer="m", category_number=5)],
             store_product=[stock("u", 1, 0, product_id=1)],
             form_posts=[post(1, "category_delete", "1"), post(2, "category_delete", "2"),
                         post(3, "category_delete", "x"), post(4, "product_delete", "1"),
                         post(5, "product_delete", "2")])
    assert sorted(r.category_number for r in changes.category_delete(s).table.collect()) == [1]
    assert sorted(r.id for r in changes.product_delete(s).table.collect()) == [1]


def test_stock_update_sets_terms(spark):
    s = shop(spark, store_product=[stock("u1", 10, 5, expiry=date(2027, 5, 1)),
                                   stock("u2", 10, 5)],
             form_posts=[post(1, "stock_edit", "u1", price="20.00", quantity="0",
                              expiration_date="", is_promotional="on"),
                         post(2, "stock_edit", "u2", price="20.00", quantity="-1",
                              expiration_date=""),
                         post(3, "stock_edit", "u2", price="7", quantity="3",
                              expiration_date="2027-2-30"),
                         post(4, "stock_edit", "zz", price="7", quantity="3")])
    res = changes.stock_update(s)
    rows = {r.upc: r for r in res.table.collect()}
    u1 = rows["u1"]
    assert (u1.price, u1.quantity, u1.expiration_date, u1.is_promotional, u1.promo_price) == (
        money(20), 0, None, True, money(16))
    assert rows["u2"].price == money(10)
    assert set(_rejected(res)) == {2, 3, 4}


def test_stock_upsert_known_new_and_early_rows(spark):
    deliveries = [
        dict(seq=1, upc="u1", product_id="9", price="12.00", quantity="5", expiration_date="",
             is_promotional="on"),
        dict(seq=2, upc="n1", product_id="3", price="5.00", quantity="0", expiration_date=""),
        dict(seq=3, upc="n1", product_id="3", price="5.00", quantity="4",
             expiration_date="2027-3-1"),
        dict(seq=4, upc="n1", product_id="8", price="0", quantity="0", expiration_date=""),
        dict(seq=4, upc="n1", product_id="8", price="0", quantity="0", expiration_date=""),
        dict(seq=5, upc=" ", product_id="3", price="5.00", quantity="4", expiration_date=""),
        dict(seq=6, upc="u1", product_id="1", price="1,5", quantity="4", expiration_date=""),
        dict(seq=7, upc="n2", product_id="abc", price="5.00", quantity="1", expiration_date=""),
    ]
    s = shop(spark, store_product=[stock("u1", 10, 5, product_id=1)], deliveries=deliveries)
    res = changes.stock_upsert(s)
    rows = {r.upc: r for r in res.table.collect()}
    assert (rows["u1"].quantity, rows["u1"].price, rows["u1"].product_id,
            rows["u1"].is_promotional, rows["u1"].promo_price) == (10, money(12), 1, True,
                                                                     money("9.60"))
    n1 = rows["n1"]
    assert (n1.quantity, n1.price, n1.product_id, n1.expiration_date, n1.promo_price) == (
        4, money(0), 3, None, None)
    assert set(rows) == {"u1", "n1"}
    assert set(_rejected(res)) == {2, 5, 6, 7}


def test_receipt_delete_removes_lines_too(spark):
    from builders import line, receipt
    s = shop(spark, receipt=[receipt("R1", "2025-01-01 10:00:00"),
                             receipt("R2", "2025-01-01 10:00:00")],
             receipt_item=[line(1, "R1", "u", 1), line(2, "R2", "u", 1)],
             form_posts=[post(1, "receipt_delete", "R1"), post(2, "receipt_delete", "r2")])
    res = changes.receipt_delete(s)
    assert [r.receipt_number for r in res.tables["receipt"].collect()] == ["R2"]
    assert [r.id for r in res.tables["receipt_item"].collect()] == [2]
    assert set(_rejected(res)) == {2}


def test_resolve_upcs_continues_from_textual_max(spark):
    s = shop(spark,
             product=[dict(id=i, name="p", manufacturer="m", category_number=1) for i in (1, 2, 3)],
             store_product=[stock("900", 1, 1, product_id=1), stock("1000", 2, 1, product_id=1)])
    got = {r.product_id: (r.exists, r.upc) for r in keys.resolve_upcs(s).collect()}
    assert got == {1: (True, "1000"), 2: (False, "901"), 3: (False, "902")}


def _table_rows(root, table):
    import duckdb
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _as_tuples(rows):
    from shopfloor.sources.tables import EMPLOYEE
    cols = [f.name for f in EMPLOYEE.fields]
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staff_changes_match_one_at_a_time_models(spark, scale):
    import models
    from shopfloor.sources.tables import Shop
    root = data_root(scale)
    shop_ = Shop.open(spark, root)
    posts, staff = _table_rows(root, "form_posts"), _table_rows(root, "employee")
    added = [r.asDict() for r in changes.employee_insert(shop_).table.collect()]
    assert _as_tuples(added) == _as_tuples(models.employee_add_model(posts, staff))
    edited = [r.asDict() for r in changes.employee_update(shop_).table.collect()]
    assert _as_tuples(edited) == _as_tuples(models.employee_edit_model(posts, staff))


def test_card_numbers_skip_a_dense_run_of_taken_numbers(spark):
    from builders import frame
    taken = [card(keys.card_number_of_index(i)) for i in range(1500)]
    rows = spark.createDataFrame([(i,) for i in range(1, 6)], "seq long")
    out = keys.assign_card_numbers(rows, frame(spark, "customer_card", taken), ["seq"]).collect()
    numbers = [r.card_number for r in sorted(out, key=lambda r: r.seq)]
    assert numbers == [keys.card_number_of_index(i) for i in range(1500, 1505)]


def test_resolve_upcs_restarts_when_the_top_code_is_not_numeric(spark):
    s = shop(spark,
             product=[dict(id=i, name="p", manufacturer="m", category_number=1) for i in (5, 3)],
             store_product=[stock("482X", 1, 1, product_id=9)])
    got = {r.product_id: r.upc for r in keys.resolve_upcs(s).collect()}
    assert got == {3: "100000000000", 5: "100000000001"}
    empty = shop(spark, product=[dict(id=1, name="p", manufacturer="m", category_number=1)])
    assert [r.upc for r in keys.resolve_upcs(empty).collect()] == ["100000000000"]


def test_bulk_load_fills_defaults_and_sets_faulty_rows_aside(spark):
    s = shop(spark, customer_card=[card("1")], employee=[employee(5, email="a@x")], category=[dict(category_number=3, name="c")])
    cards = spark.createDataFrame(
        [(i, number, "L", first, "p", "c", "s", "z") for i, (number, first) in enumerate(
            [("1", "taken"), ("2", "new"), ("2", "twice"), ("3", None), (None, "no key")])],
        "seq long, card_number string, last_name string, first_name string, phone string, city string, street string, "
        "postal_code string")
    result = changes.bulk_load(s, "customer_card", cards)
    assert [(r.card_number, r.first_name, r.discount_percent) for r in result.appends["customer_card"].collect()] == [
        ("2", "new", money(0))]
    assert {r.seq: r.reason for r in result.rejected.collect()} == {
        0: "key or unique value already in use", 2: "key or unique value already in use",
        3: "first_name is NULL", 4: "card_number is NULL"}
    rows = spark.createDataFrame([(1, None, "x"), (2, 9, "y"), (3, None, "z")], "seq long, category_number long, name string")
    loaded = changes.bulk_load(s, "category", rows).table.collect()
    assert sorted((r.category_number, r.name) for r in loaded) == [(3, "c"), (9, "y"), (10, "x"), (11, "z")]
    staff = spark.createDataFrame([employee(6, email="a@x") | {"seq": 1}, employee(7, email="b@x") | {"seq": 2}],
                                  s.employee.schema.add("seq", "long"))
    assert [r.id for r in changes.bulk_load(s, "employee", staff).appends["employee"].collect()] == [7]


def test_a_key_alone_goes_to_its_first_row_without_settling(spark, monkeypatch):
    monkeypatch.setattr(audit, "settle_in_order", None)
    s = shop(spark, category=[dict(category_number=3, name="c")])
    rows = spark.createDataFrame([(5, 4, "late"), (2, 4, "first"), (1, 3, "held"), (7, 6, "copy"), (7, 6, "copy"), (8, 6, "next")],
                                 "seq long, category_number long, name string")
    loaded = changes.bulk_load(s, "category", rows)
    assert sorted(r.name for r in loaded.appends["category"].collect()) == ["first", "next"]
    assert sorted(r.name for r in loaded.rejected.collect()) == ["copy", "copy", "held", "late"]
