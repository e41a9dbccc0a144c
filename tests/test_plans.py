"""Plan shape of every ready-made job: no Python UDF, no cartesian or nested-loop join,
and the fact tables read only the columns a job needs."""

import contextlib
import inspect
import io

import pytest

from builders import data_root
from shopfloor import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that run a stream rather than return a plan over the tables.
SKIP = {"checkout_stream", "live_stock"}
JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
              and not name.startswith("_") and name not in SKIP)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_steps(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"


def test_statistics_prune_columns_and_push_filters(spark):
    plan = _plan(jobs.sales_total(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<receipt_number:string,date:timestamp_ntz,employee_id:bigint>" in plan
    assert "GreaterThanOrEqual(date,2025-01-01T00:00)" in plan
    lines_scan = "ReadSchema: struct<receipt_number:string,upc:string,quantity:bigint>"
    assert lines_scan in _plan(jobs.customer_statistics(spark, data_root("sf0.001")))


def test_orphan_audit_reads_each_child_table_once(spark):
    plan = _plan(jobs.orphan_audit(spark, data_root("sf0.001")))
    scans = [part.splitlines()[0] for part in plan.split("ReadSchema: ")[1:]]
    assert sum("quantity" not in s and "upc:string" in s and "receipt_number" in s for s in scans) == 1
    assert sum("employee_id" in s for s in scans) == 1


def test_card_lookup_cuts_the_card_table_to_the_requested_numbers(spark):
    plan = _plan(jobs.customer_info(spark, data_root("sf0.001")))
    assert "LeftSemi" in plan
