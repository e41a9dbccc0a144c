"""What tills send: searches and baskets as JSON texts. All names and messages here are made up for the tests."""

import os

from builders import shop, stock
from shopfloor.operators.suggestions import suggest_all
from shopfloor.streaming import basket_intake


def test_many_searches_equal_one_search_each(spark):
    names = ["Сир", "сирок", "Сирник 5%", "Молоко 2,5%", "молочний шоколад", "a_b", "a\\b", "aXb", "Хліб", "хлібець"]
    names += [f"Йогурт {i:02d}" for i in range(15)]
    products = [dict(id=i, name=n, manufacturer="x", category_number=1) for i, n in enumerate(names + ["Сир", "Сирна паста"])]
    s = shop(spark, product=products, store_product=[stock(str(i), 1, 1, product_id=i) for i in range(len(names) + 1)]
             + [stock("none", 1, 0, product_id=len(names) + 1)])
    typed = ["с", "СИР", "сирн", "о", "мол%ко", "a_b", "a\\b", "_", "%", "5%", "йогурт", "йогурт 1", "zzz", "хліб", "л_б", "", None]
    found = {}
    asked = spark.createDataFrame([(t, 1) for t in typed + ["с"]], "typed string, name int")
    for r in sorted(suggest_all(s, asked).collect(), key=lambda r: (r.typed, r.place)):
        found.setdefault(r.typed, []).append(r.name)
        assert r.place == len(found[r.typed])

    def like(name, text):
        """Whether the text, % for any letters and _ for one, fits at the start of the name."""
        if not text:
            return True
        if text[0] == "%":
            return any(like(name[i:], text[1:]) for i in range(len(name) + 1))
        return bool(name) and (text[0] in ("_", name[0])) and like(name[1:], text[1:])

    for text in typed:
        fits = sorted({n for n in names if text and like(n.lower(), "%" + text.lower())})
        assert found.get(text, []) == fits[:10], text


def test_messages_become_lines_or_lie_aside(spark, scratch):
    texts = ['{"card_number": " 1 ", "items": [{"upc": "a", "quantity": 0}, {"upc": "a", "quantity": null}], "till": 3}',
             '{"items": [null]}', '{"items": []}', '{"items": null}', '{"card_number": "1"}', '{"items": [{"upc": "a"}]',
             '{"items": [{"upc": "a"}]} {}', '[1]', "null", "", None, ' {"items": [{"upc": "", "quantity": 2}]} ']
    rows = spark.createDataFrame(list(enumerate(texts)), basket_intake.MESSAGES)
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for part in (rows.filter("basket_id < 6"), rows.filter("basket_id > 3"), rows):  # some come twice, after restarts
        part.coalesce(1).write.mode("append").parquet(source)
        basket_intake.start_intake(spark, source, out, os.path.join(scratch, "progress")).awaitTermination()
    found = sorted(((r.basket_id, r.line_no, r.card_number, r.upc, r.quantity, r.reason)
                    for r in basket_intake.taken_in(spark, out).collect()), key=lambda r: r[:2])
    assert found == [(0, 1, " 1 ", "a", 0, None), (0, 2, " 1 ", "a", None, None), (1, 1, None, None, None, None),
                     *[(i, 0, None, None, None, "empty") for i in (2, 3, 4)],
                     *[(i, 0, None, None, None, "malformed") for i in range(5, 11)], (11, 1, None, "", 2, None)]
    aside = {r.basket_id: r.message for r in spark.read.parquet(f"{out}/usable=false").collect()}
    assert aside == {i: texts[i] for i in range(2, 11)}
