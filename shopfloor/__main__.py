"""Command line: run a job, export a report, or apply a change.

    python -m shopfloor list
    python -m shopfloor run customer_statistics --tables /data/shop --out /tmp/stats --format csv
    python -m shopfloor report report_receipts --tables /data/shop --out /tmp/receipts --format csv
    python -m shopfloor apply stock_edit --tables /data/shop --out /data/monday
    python -m shopfloor apply checkout --tables /data/shop --after /data/monday --out /data/tuesday
    python -m shopfloor stream --tables /data/shop --baskets /data/baskets-in --deliveries /data/deliveries-in \
        --state /data/checkout-state --checkpoint /data/checkout-checkpoint
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from shopfloor import jobs
from shopfloor.operators import changes, checkout, replay, reports
from shopfloor.plans.session import build_session
from shopfloor.sources.tables import CONTENTS, FINISHED, Shop, table_path
from shopfloor.streaming.checkout_stream import SOURCES, LiveShop, settle_waiting, start_checkout_stream

REPORT_STAMPS = {
    "report_receipts": reports.RECEIPTS_STAMP,
    "report_employees": reports.EMPLOYEES_STAMP,
    "report_customers": reports.CUSTOMERS_STAMP,
    "report_categories": reports.DEFAULT_STAMP,
    "report_products": reports.DEFAULT_STAMP,
    "report_stock": reports.DEFAULT_STAMP,
}

CHANGES = {
    "employee_add": changes.employee_insert, "employee_edit": changes.employee_update,
    "employee_remove": changes.employee_delete, "card_add": changes.customer_insert,
    "card_edit": changes.customer_update, "card_remove": changes.customer_delete,
    "category_add": changes.category_insert, "category_rename": changes.category_rename,
    "category_remove": changes.category_delete, "product_add": changes.product_insert,
    "product_edit": changes.product_update, "product_remove": changes.product_delete,
    "stock_edit": changes.stock_update, "stock_remove": changes.stock_delete,
    "stock_restock": changes.stock_upsert, "receipt_remove": changes.receipt_delete,
}


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_"))


def _write(df, path: str, fmt: str) -> None:
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    getattr(writer, fmt)(path)


def _with_decisions(spark, folders: list[str]) -> list[str]:
    """The folders that an earlier checkout wrote."""
    return [folder for folder in folders if not spark.read.schema(CONTENTS).json(f"{folder}/{FINISHED}")
            .filter("name = 'checkout_decisions'").isEmpty()]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopfloor")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the ready-made jobs")
    for name in ("run", "report"):
        p = sub.add_parser(name)
        p.add_argument("job")
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p = sub.add_parser("apply", help="apply a change and write what it changed to a new folder")
    p.add_argument("change", choices=sorted([*CHANGES, "checkout", "form_replay"]))
    p.add_argument("--tables", required=True)
    p.add_argument("--after", nargs="*", default=[], help="folders of the changes made before, oldest first")
    p.add_argument("--out", required=True)
    p = sub.add_parser("stream", help="run the streaming checkout until no basket is waiting")
    for opt in ("--tables", "--baskets", "--state", "--checkpoint"):
        p.add_argument(opt, required=True)
    p.add_argument("--deliveries")
    p.add_argument("--form-posts")
    p.add_argument("--lateness", default="0 seconds", help="how long to hold changes back for late ones")
    p.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    spark = build_session()
    if args.command == "run":
        _write(getattr(jobs, args.job)(spark, args.tables), args.out, args.format)
    elif args.command == "report":
        report = getattr(jobs, args.job)(spark, args.tables)
        reports.export_report(report, args.out, args.format, datetime.now(),
                              REPORT_STAMPS.get(args.job, reports.DEFAULT_STAMP))
    elif args.command == "apply":
        shop = Shop.open(spark, args.tables).after(*args.after)
        if args.change == "checkout":
            baskets = shop.baskets
            for folder in _with_decisions(spark, args.after):
                settled = spark.read.parquet(table_path(folder, "checkout_decisions"))
                baskets = baskets.join(settled, "basket_id", "left_anti")
            result = checkout.checkout(shop, baskets)
        else:
            result = replay.replay_forms(shop) if args.change == "form_replay" else CHANGES[args.change](shop)
        result.write(spark, args.out)
    elif args.command == "stream":
        live = LiveShop(Shop.open(spark, args.tables), args.state, args.lateness)
        given = {name: getattr(args, name) for name in SOURCES if getattr(args, name)}
        query = start_checkout_stream(live, given, args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
        settle_waiting(live)
    return 0


if __name__ == "__main__":
    sys.exit(main())
