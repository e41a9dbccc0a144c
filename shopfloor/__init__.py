"""Supermarket back-office analytics and table changes on Apache Spark.

Start with `shopfloor.jobs` (ready-made jobs over a folder of tables, listed
by `python -m shopfloor list`) or with `shopfloor.sources.tables.Shop` and the
operators in `shopfloor.operators`. Column-level rules live in
`shopfloor.functions`; the distributed building blocks (ordered numbering and
running sums, exact in-order settlement) live in
`shopfloor.plans`; the streaming checkout lives in `shopfloor.streaming`.
"""
