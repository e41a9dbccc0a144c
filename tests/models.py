"""Plain-Python models of order-dependent jobs, processing one input at a time.

They state the rules in the most direct way and serve as brute-force
references for the distributed operators.
"""

from __future__ import annotations

import re

CASHIER = "Касир"


def checkout_model(baskets, employees, stock, cards, receipts, max_line_id):
    """Settle baskets one at a time; returns decisions {basket_id: (accepted, number, card)},
    new stock {upc: quantity}, and the new lines [(id, receipt_number, upc, quantity)]."""
    positions = {e["id"]: e["position"] for e in employees}
    left = {s["upc"]: s["quantity"] for s in stock}
    card_set = {c["card_number"] for c in cards}
    nums = [int(r[1:]) for r in receipts if r and re.fullmatch(r"R[0-9]+", r)]
    m = max(nums) if nums else 0
    seen, ordered = set(), []
    for b in baskets:
        if b["basket_id"] not in seen:
            seen.add(b["basket_id"])
            ordered.append(b)
    ordered.sort(key=lambda b: (b["ts"], b["basket_id"]))
    decisions, lines, line_id = {}, [], max_line_id
    for b in ordered:
        items = b["items"] or []
        ok = positions.get(b["employee_id"]) == CASHIER and len(items) > 0
        ok = ok and all(i["quantity"] is not None and i["quantity"] > 0 for i in items)
        need = {}
        for i in items:
            need[i["upc"]] = need.get(i["upc"], 0) + (i["quantity"] or 0)
        if ok:
            ok = all(q <= left.get(u, 0) for u, q in need.items())
        if not ok:
            decisions[b["basket_id"]] = (False, None, None)
            continue
        for u, q in need.items():
            left[u] -= q
            if left[u] == 0:
                del left[u]
        m += 1
        number = f"R{m}"
        card = b["card_number"] if b["card_number"] and b["card_number"] in card_set else None
        decisions[b["basket_id"]] = (True, number, card)
        for i in items:
            line_id += 1
            lines.append((line_id, number, i["upc"], i["quantity"]))
    return decisions, left, lines


POSITIONS = ("Касир", "Менеджер")
_INT = re.compile(r"\s*[+-]?[0-9]+\s*")
_DEC = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*")
_DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def _int(text):
    return int(text.strip()) if text is not None and _INT.fullmatch(text) else None


def _money(text):
    from decimal import ROUND_HALF_UP, Decimal
    if text is None or not _DEC.fullmatch(text):
        return None
    return Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _date(text):
    import datetime as dt
    if text is None or not _DATE.fullmatch(text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _staff_fields(post):
    """Parse a staff form as the shop does; None when a field rule fails."""
    f = post["fields"]
    name = (f["full_name"] or "").strip()
    if not name:
        return None
    parts = re.split(r"\s+", name, maxsplit=2)
    last, first, middle = (parts + ["", ""])[:3]
    if f["address"] is None or len(f["address"].split(",")) != 3:
        return None
    city, street, postal = (p.strip() for p in f["address"].split(","))
    salary = _money(f["salary"])
    birth, start = _date(f["birth_date"]), _date(f["start_date"])
    email, phone = f["email"], f["phone"]
    if (_int(post["target_key"]) is None or f["position"] not in POSITIONS or salary is None
            or salary < 0 or birth is None or start is None
            or not (phone and re.fullmatch(r"\+380[0-9]{9}", phone))
            or not (email and re.fullmatch(r"[^@]+@[^@]+", email))):
        return None
    return dict(id=_int(post["target_key"]), last_name=last, first_name=first,
                middle_name=middle, position=f["position"], salary=salary, start_date=start,
                birth_date=birth, phone=phone, city=city, street=street, postal_code=postal,
                password=f["password"], email=email)


def _age(birth, day):
    return day.year - birth.year - ((day.month, day.day) < (birth.month, birth.day))


def employee_add_model(posts, employees):
    """Apply staff add forms one at a time in seq order; returns the new table as dicts."""
    table = [dict(e) for e in employees]
    ids = {e["id"] for e in table}
    emails = {e["email"] for e in table}
    for p in sorted((p for p in posts if p["form"] == "employee_add"), key=lambda p: p["seq"]):
        row = _staff_fields(p)
        if row is None or _age(row["birth_date"], p["posted_at"].date()) < 18:
            continue
        if row["id"] in ids or row["email"] in emails:
            continue
        ids.add(row["id"])
        emails.add(row["email"])
        table.append(row)
    return table


def employee_edit_model(posts, employees):
    """Apply staff edit forms as the batch rules state them; returns the new table."""
    by_id = {e["id"]: dict(e) for e in employees}
    owner = {e["email"]: e["id"] for e in employees}
    valid = {}
    for p in sorted((p for p in posts if p["form"] == "employee_edit"), key=lambda p: p["seq"]):
        row = _staff_fields(p)
        if row is None or row["id"] not in by_id:
            continue
        if row["email"] in owner and owner[row["email"]] != row["id"]:
            continue
        valid.setdefault(row["id"], []).append((p["seq"], row))
    winners = {}
    for i, edits in valid.items():
        seq, row = edits[-1]
        given = [r["password"] for _, r in edits if r["password"]]
        row = dict(row, password=given[-1] if given else by_id[i]["password"])
        winners[i] = (seq, row)
    first_seq = {}
    for i, (seq, row) in winners.items():
        first_seq[row["email"]] = min(seq, first_seq.get(row["email"], seq))
    for i, (seq, row) in winners.items():
        if first_seq[row["email"]] == seq:
            by_id[i] = row
    return list(by_id.values())


def live_stock_model(baskets, deliveries, forms, employees, stock, receipts, max_line_id, delivered_at):
    """Baskets, deliveries, stock edits and deletions one at a time, each on the stock the last one left.

    Returns the closing stock rows by UPC, the decisions {basket_id: accepted} and the ledger
    [(id, receipt_number, upc, quantity, unit_price)].
    """
    from decimal import ROUND_HALF_UP, Decimal

    def terms(row):
        price, quantity, expiry = _money(row["price"]), _int(row["quantity"]), row["expiration_date"]
        day = _date(expiry) if expiry else None
        if price is None or quantity is None or price < 0 or quantity < 0 or (expiry and day is None):
            return None
        promo = row["is_promotional"] is not None
        cut = (price * Decimal("0.8")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if promo else None
        return dict(price=price, quantity=quantity, expiration_date=day, is_promotional=promo, promo_price=cut)

    cashiers = {e["id"] for e in employees if e["position"] == CASHIER}
    shelf = {s["upc"]: dict(s) for s in stock}
    number = max([int(r[1:]) for r in receipts if re.fullmatch(r"R[0-9]+", r)], default=0)
    events = [((delivered_at, 0, d["seq"]), "delivery", d) for d in {d["seq"]: d for d in deliveries}.values()]
    events += [((f["posted_at"], 1, f["seq"]), f["form"], f) for f in forms]
    events += [((b["ts"], 2, b["basket_id"]), "basket", b) for b in {b["basket_id"]: b for b in baskets}.values()]
    accepted, ledger = {}, []
    for _, kind, e in sorted(events, key=lambda event: event[0]):
        if kind == "stock_delete":
            shelf.pop(e["target_key"], None)
        elif kind == "stock_edit" and e["target_key"] in shelf:
            shelf[e["target_key"]].update(terms(e["fields"]) or {})
        elif kind == "delivery" and (new := terms(e)) and e["upc"] is not None:
            row, product = shelf.get(e["upc"]), _int(e["product_id"])
            if row:
                row.update(new, quantity=row["quantity"] + new["quantity"])
            elif e["upc"].strip() and product is not None and new["price"] and new["quantity"]:
                shelf[e["upc"]] = dict(new, upc=e["upc"], product_id=product)
        elif kind == "basket":
            items, need = e["items"] or [], {}
            for i in items:
                if i and i["quantity"] is not None:
                    need[i["upc"]] = need.get(i["upc"], 0) + i["quantity"]
            ok = e["employee_id"] in cashiers and bool(items) and all(
                i and i["upc"] is not None and i["quantity"] is not None and i["quantity"] > 0 for i in items)
            ok = ok and all(u in shelf and q <= shelf[u]["quantity"] for u, q in need.items())
            accepted[e["basket_id"]] = ok
            if not ok:
                continue
            number += 1
            for i in items:
                row = shelf[i["upc"]]
                price = row["promo_price"] if row["is_promotional"] and row["promo_price"] else row["price"]
                ledger.append((max_line_id + len(ledger) + 1, f"R{number}", i["upc"], i["quantity"], price))
            for u, q in need.items():
                shelf[u]["quantity"] -= q
                if not shelf[u]["quantity"]:
                    del shelf[u]
    return shelf, accepted, ledger
