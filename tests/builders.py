"""Build small shop tables in tests; columns not given are NULL.

Names, phones, addresses, card numbers and password values here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from shopfloor.sources.tables import FORM_FIELD_NAMES, SCHEMAS, Shop


DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    names = [f.name for f in schema.fields]
    full = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, schema)


def shop(spark, **tables):
    return Shop.of(spark, **{name: frame(spark, name, rows) for name, rows in tables.items()})


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def employee(id, last="Іваненко", first="Олена", middle="Петрівна", position="Касир",
             email=None, **kw):
    row = dict(id=id, last_name=last, first_name=first, middle_name=middle, position=position,
               salary=money(15000), start_date=date(2020, 1, 1), birth_date=date(1990, 5, 5),
               phone="+380501234567", city="Київ", street="вул. Липова, 1", postal_code="01001",
               password="hash", email=email or f"e{id}@shop.example")
    row.update(kw)
    return row


def card(number, last="Мороз", first="Анна", middle="Іванівна", discount=5, **kw):
    row = dict(card_number=number, last_name=last, first_name=first, middle_name=middle,
               phone="+380671112233", city="Львів", street="вул. Ринок, 2", postal_code="79000",
               discount_percent=None if discount is None else money(discount))
    row.update(kw)
    return row


def stock(upc, price, quantity, product_id=1, promo=False, promo_price=None, expiry=None):
    return dict(upc=upc, price=money(price), quantity=quantity, product_id=product_id,
                is_promotional=promo,
                promo_price=None if promo_price is None else money(promo_price),
                expiration_date=expiry)


def receipt(number, when, employee_id=101, card=None):
    if isinstance(when, str):
        when = datetime.fromisoformat(when)
    return dict(receipt_number=number, date=when, employee_id=employee_id,
                customer_card_number=card)


def line(id, number, upc, quantity):
    return dict(id=id, receipt_number=number, upc=upc, quantity=quantity)


def basket(basket_id, when, items, employee_id=101, card=None):
    if isinstance(when, str):
        when = datetime.fromisoformat(when)
    return dict(basket_id=basket_id, employee_id=employee_id, ts=when, card_number=card,
                items=None if items is None else [dict(upc=u, quantity=q) for u, q in items])


def post(seq, form, target_key=None, posted_at="2027-01-02 10:00:00", **fields):
    unknown = set(fields) - set(FORM_FIELD_NAMES)
    assert not unknown, unknown
    return dict(seq=seq, posted_at=datetime.fromisoformat(posted_at), form=form,
                target_key=target_key, fields={n: fields.get(n) for n in FORM_FIELD_NAMES})
