"""The command line runs jobs, exports reports and applies changes."""

import os

from builders import data_root
from shopfloor.__main__ import _write, job_names, main
from shopfloor.sources.tables import Shop
from shopfloor.streaming.checkout_stream import LiveShop, decisions


def test_cli_runs_exports_and_applies(spark, scratch):
    assert "customer_statistics" in job_names()
    root = data_root("sf0.001")
    out = os.path.join(scratch, "stats")
    assert main(["run", "customer_statistics", "--tables", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).count() > 0
    rep = os.path.join(scratch, "rep")
    assert main(["report", "report_customers", "--tables", root, "--out", rep,
                 "--format", "json"]) == 0
    assert spark.read.json(rep).select("generated_at").distinct().count() == 1
    sold, rest = os.path.join(scratch, "sold"), os.path.join(scratch, "rest")
    assert main(["apply", "checkout", "--tables", root, "--out", sold]) == 0
    assert main(["apply", "stock_remove", "--tables", root, "--after", sold, "--out", rest]) == 0
    accepted = spark.read.parquet(f"{sold}/checkout_decisions.parquet").filter("accepted").count()
    receipts = Shop.open(spark, root).after(sold, rest).receipt.count()
    assert receipts == spark.read.parquet(f"{root}/receipt.parquet").count() + accepted


def test_cli_writes_a_form_replay(spark, scratch):
    root = data_root("sf0.001")
    out = os.path.join(scratch, "replayed")
    assert main(["apply", "form_replay", "--tables", root, "--out", out]) == 0
    base = Shop.open(spark, root)
    now = base.after(out)
    added = base.form_posts.filter("form = 'card_add'").count()
    assert base.customer_card.count() <= now.customer_card.count() <= (
        base.customer_card.count() + added)


def test_changes_build_on_those_before(spark, scratch):
    root, done = data_root("sf0.001"), []

    def apply(change):
        out = os.path.join(scratch, f"{len(done)}-{change}")
        assert main(["apply", change, "--tables", root, "--after", *done, "--out", out]) == 0
        done.append(out)
        return Shop.open(spark, root).after(*done)

    edited = {r.upc: r for r in apply("stock_edit").store_product.collect()}
    left = {r.upc: r for r in apply("stock_remove").store_product.collect()}
    assert left.keys() < edited.keys() and all(edited[upc] == row for upc, row in left.items())
    first = apply("checkout").receipt.count()
    again = apply("checkout").receipt  # no basket is settled twice
    assert again.count() == first == again.select("receipt_number").distinct().count()


def test_cli_streams_baskets_and_deliveries(spark, scratch):
    root, state = data_root("sf0.001"), os.path.join(scratch, "state")
    assert main(["stream", "--tables", root, "--baskets", f"{root}/baskets.parquet",
                 "--deliveries", f"{root}/deliveries.parquet", "--lateness", "2 hours",
                 "--state", state, "--checkpoint", os.path.join(scratch, "checkpoint")]) == 0
    live = LiveShop(Shop.open(spark, root), state)
    assert decisions(live).count() == Shop.open(spark, root).baskets.select("basket_id").distinct().count()


def test_csv_keeps_spaces(spark, scratch):
    out = os.path.join(scratch, "csv")
    _write(spark.createDataFrame([(" a ",)], "name string"), out, "csv")
    assert " a " in "".join(spark.read.text(out).toPandas()["value"])
