"""The form replay against a model that applies one form at a time.

All names, addresses and forms here are made up for the tests.
"""

import json
import random

import pytest

from builders import card, employee, post, shop, stock
from shopfloor.operators.replay import replay_forms

STAFF = dict(full_name="Коваль Ірина Олегівна", position="Касир", salary="100", birth_date="1990-1-1",
             start_date="2020-1-1", phone="+380501112233", address="Київ, Липова 1, 01001")


def one_by_one(posts, people, categories, products, stocked, cards):
    """The state after each form in turn; dicts by key are changed in place."""
    top_category, top_product = max(categories), max(products)
    for p in sorted(posts, key=lambda p: p["seq"]):
        f, form = p["fields"], p["form"]
        key = p["target_key"]
        number = int(key) if key and key.isdigit() else None
        if form in ("employee_add", "employee_edit"):
            free = all(i == number or e != f["email"] for i, (e, _) in people.items())
            if free and (number in people) == (form == "employee_edit"):
                old = people.get(number, (None, None))[1]
                people[number] = (f["email"], f["password"] or old)
        elif form == "employee_delete":
            people.pop(number, None)
        elif form == "category_add":
            top_category += 1
            categories[top_category] = f["name"]
        elif form == "category_edit" and number in categories:
            categories[number] = f["name"]
        elif form == "category_delete" and number not in {c for _, c in products.values()}:
            categories.pop(number, None)
        elif form == "product_add":
            top_product += 1
            products[top_product] = (f["name"], int(f["category_number"]))
        elif form == "product_edit" and number in products:
            products[number] = (f["name"], int(f["category_number"]))
        elif form == "product_delete" and number not in {i for i, _ in stocked.values()}:
            products.pop(number, None)
        elif form == "stock_edit" and key in stocked:
            stocked[key] = (stocked[key][0], int(f["quantity"]))
        elif form == "stock_delete":
            stocked.pop(key, None)
        elif form == "card_edit" and key in cards:
            cards[key] = f["last_name"]
        elif form == "card_delete":
            cards.pop(key, None)


def random_posts(rng, n):
    posts = []
    for seq in range(1, n + 1):
        form = rng.choice(["employee_add", "employee_edit", "employee_edit", "employee_delete",
                           "category_add", "category_edit", "category_delete", "category_delete",
                           "product_add", "product_edit", "product_edit", "product_delete", "product_delete",
                           "stock_edit", "stock_delete", "card_edit", "card_delete"])
        kind = form.split("_")[0]
        key = {"employee": str(rng.randint(100, 106)), "category": str(rng.randint(1, 7)),
               "product": str(rng.randint(1, 12)), "stock": f"u{rng.randint(1, 9)}",
               "card": f"000{rng.randint(1, 4)}-0000"}[kind]
        fields = {"employee": STAFF | dict(email=f"m{rng.randint(1, 8)}@shop.example",
                                           password=rng.choice(["", f"p{seq}"])),
                  "category": dict(name=f"c{seq}"),
                  "product": dict(name=f"n{seq}", manufacturer="m", category_number=str(rng.randint(1, 7))),
                  "stock": dict(price="1", quantity=str(seq)),
                  "card": dict(last_name=f"l{seq}", first_name="f", phone="+380501112233",
                               discount_percent="1")}[kind]
        if form == "employee_add":
            fields["password"] = f"p{seq}"
        posts.append(post(seq, form, None if form in ("category_add", "product_add") else key, **fields))
    return posts


@pytest.mark.parametrize("seed", [1])
def test_replay_equals_one_form_at_a_time(spark, seed):
    rng = random.Random(seed)
    posts = random_posts(rng, 160)
    people = {i: (f"m{i - 99}@shop.example", "hash") for i in (100, 101, 102)}
    categories = {i: f"c{i}" for i in range(1, 6)}
    products = {i: (f"n{i}", i % 4 + 1) for i in range(1, 9)}
    stocked = {f"u{i}": (i % 5 + 1, 5) for i in range(1, 9)}
    cards = {f"000{i}-0000": "l" for i in (1, 2, 3)}
    s = shop(spark, form_posts=rng.sample(posts, len(posts)),
             employee=[employee(i, email=e) for i, (e, _) in people.items()],
             category=[dict(category_number=i, name=n) for i, n in categories.items()],
             product=[dict(id=i, name=n, manufacturer="m", category_number=c) for i, (n, c) in products.items()],
             store_product=[stock(u, 1, q, product_id=i) for u, (i, q) in stocked.items()],
             customer_card=[card(n, last=l) for n, l in cards.items()])
    result = replay_forms(s)
    one_by_one(posts, people, categories, products, stocked, cards)
    t = result.tables
    assert {r.category_number: r.name for r in t["category"].collect()} == categories
    assert {r.id: (r.name, r.category_number) for r in t["product"].collect()} == products
    assert {r.upc: (r.product_id, r.quantity) for r in t["store_product"].collect()} == stocked
    assert {r.card_number: r.last_name for r in t["customer_card"].collect()} == cards
    assert {r.id: (r.email, r.password) for r in t["employee"].collect()} == people
    rejected = [r.seq for r in result.rejected.collect()]
    assert len(rejected) == len(set(rejected))


def test_product_goes_only_after_its_stock(spark):
    s = shop(spark, product=[dict(id=i, name="n", manufacturer="m", category_number=1) for i in (1, 2)],
             category=[dict(category_number=1, name="c")],
             store_product=[stock("a", 1, 1, product_id=1), stock("b", 1, 1, product_id=2)],
             form_posts=[post(1, "product_delete", "1"), post(2, "stock_delete", "a"),
                         post(3, "stock_delete", "b"), post(4, "product_delete", "2"),
                         post(5, "category_delete", "1")])
    result = replay_forms(s)
    assert [r.id for r in result.tables["product"].collect()] == [1]
    assert result.tables["category"].count() == 1
    assert {r.seq: r.reason for r in result.rejected.collect()} == {
        1: "still referenced", 5: "still referenced"}
    rows = {(r.table_name, r.row_key): json.loads(r.row) for r in result.rows().collect()}
    assert rows["product", "1"]["specifications"] is None
    assert set(rows) == {("product", "1"), ("category", "1")}
