"""Every dataset against its DuckDB reference SQL, on sf0.01 and on the odd
copy of the tables (NULLs, repeated rows, repeated keys); every plan stays free
of Python UDFs, cartesian products and nested-loop joins."""

from __future__ import annotations

import pytest

from erpflow.plans import (fulfilment, inventory, invoices, orders, planning, purchasing, receiving, reconciliation,
                           refresh, sales, stock_history, vendors)
from erpflow.streaming import feeds

from oracle import assert_matches_sql

MODULES = [invoices, sales, purchasing, inventory, fulfilment, receiving, reconciliation, refresh, feeds, orders, planning,
           stock_history, vendors]
ORDERED = {"top_invoices", "receiving_bin_stock"}


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.startswith("run_") and hasattr(mod, attr[4:].upper() + "_SQL"):
                name = attr[4:]
                out.append(pytest.param(mod, name, id=name))
    return out


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", _pairs())
def test_matches_reference_sql(spark, mod, name, where, root, odd_root):
    data = root if where == "sf0.01" else odd_root
    df = getattr(mod, "run_" + name)(spark, data)
    assert_matches_sql(df, data, getattr(mod, name.upper() + "_SQL"), ordered=name in ORDERED)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan, slow
