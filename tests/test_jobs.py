"""Jobs: reruns change nothing, streams survive restarts, estimates stay in bounds,
and plans stay free of Python UDFs, cartesian products and nested-loop joins."""

from __future__ import annotations

import bisect
import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from erpflow.plans import fulfilment, inventory, invoices, receiving, refresh, sales
from erpflow.plans.history_repair import repair_history
from erpflow.session import job_folder
from erpflow.sources.io import VersionedTable
from erpflow.sources.monthly import MonthlyTable
from erpflow.sources.tables import Tables
from erpflow.streaming import feeds

from builders import table
from oracle import duck, rows_of, sql_rows


def bag(df):
    return Counter(rows_of(df))


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


# ------------------------------------------------------------- storage
def test_versioned_table_switches_after_commit_and_skips_replays(spark):
    t = VersionedTable(spark, os.path.join(scratch(), "t"))
    assert t.read("k int").count() == 0
    t.write(spark.createDataFrame([(1,)], "k int"))
    t.write(spark.createDataFrame([(2,)], "k int"))
    assert [r.k for r in t.read().collect()] == [2]
    t.write(spark.createDataFrame([(3,)], "k int"), version=1)
    assert [r.k for r in t.read().collect()] == [2]


# ------------------------------------------------------------- reruns
@pytest.mark.parametrize("job,first", [(refresh.refresh_invoices, refresh.first_invoice_load),
                                       (refresh.refresh_sales, refresh.first_sales_load),
                                       (refresh.refresh_purchases, refresh.first_purchases_load)],
                         ids=["invoices", "sales", "purchases"])
def test_incremental_rerun_changes_nothing(spark, root, job, first):
    t, base = Tables(spark, root), job_folder(spark, "rerun")
    first(spark, t, base)
    once = bag(job(spark, t, base))
    assert bag(job(spark, t, base)) == once


def test_inventory_and_fulfilment_reruns(spark, root):
    t, base = Tables(spark, root), job_folder(spark, "inventory_rerun")
    once = bag(inventory.refresh_inventory(spark, t, base))
    assert bag(inventory.refresh_inventory(spark, t, base)) == once
    history = fulfilment.timeline_history(spark, job_folder(spark, "fulfilment_rerun"))
    once = bag(fulfilment.refresh_fulfilment(history, t))
    assert bag(fulfilment.refresh_fulfilment(history, t)) == once


def test_a_new_month_leaves_the_closed_positions_alone(spark, root):
    t, base = Tables(spark, root), job_folder(spark, "inventory_months")
    august = bag(inventory.refresh_inventory(spark, t, base, "2021-08-15"))
    local = f"{base.removeprefix('file:')}/position"
    before = files(local)
    both = bag(inventory.refresh_inventory(spark, t, base, "2021-09-15"))
    assert august < both and {d: f for d, f in files(local).items() if d in before} == before


def test_receiving_rerun(spark, root):
    tx = receiving.transactions_at(spark, root)
    base = job_folder(spark, "receiving_rerun")
    history = receiving.movement_history(spark, f"{base}/history")
    history.write(tx.filter(F.col("date_created") < F.lit("2021-09-01").cast("timestamp_ntz")))
    once = bag(receiving.refresh_receiving(history, tx, f"{base}/ledger"))
    assert bag(receiving.refresh_receiving(history, tx, f"{base}/ledger")) == once


def test_a_transaction_keeps_its_rows_from_before_the_window(spark):
    move = dict(location_id=1, bin="REC", transaction_number=5, inv_mast_uid=1)
    rows = [dict(move, quantity=4, date_created="2021-08-30 00:00:00"), dict(move, quantity=-1, date_created="2021-09-02 00:00:00"),
            dict(move, quantity=7, date_created="2021-10-02 00:00:00"), dict(move, transaction_number=6, quantity=2, date_created="2021-08-01 00:00:00")]
    moves = table(spark, "", rows, receiving.BIN_TRANSACTION_COLUMNS)
    history = receiving.movement_history(spark, job_folder(spark, "spanning"))
    history.write(moves.filter("quantity = 4 OR quantity = 2"))
    receiving.refresh_receiving(history, moves, job_folder(spark, "spanning_ledger"))
    assert sorted(float(r.quantity) for r in history.read().collect()) == [-1, 2, 4]


# ------------------------------------------------------------- tables by month
def files(path: str) -> dict[str, set[str]]:
    return {d: {f for f in names if f.endswith(".parquet")} for d, _, names in os.walk(path) if "stored_month=" in d}


def test_a_merge_writes_only_the_months_it_changes(spark):
    path = os.path.join(scratch(), "t")
    t = MonthlyTable(spark, path, "doc string, day date, n int", F.col("day"))
    rows = lambda *r: spark.createDataFrame([(d, day and dt.date.fromisoformat(day), n) for d, day, n in r], "doc string, day date, n int")
    read = lambda: sorted((r.doc, str(r.day), r.n) for r in t.read().collect())
    t.write(rows(("a", "2021-01-05", 1), ("a", "2021-02-05", 2), ("b", "2021-03-01", 3), ("c", "2021-04-01", 4), ("d", None, 5)))
    before = files(path)
    # Document a moves from January and February to March, so both months end up empty or smaller.
    batch = rows(("a", "2021-03-09", 6))
    assert t.replace_by_key(batch, ["doc"]) == ["2021-01", "2021-02", "2021-03"]
    expected = [("a", "2021-03-09", 6), ("b", "2021-03-01", 3), ("c", "2021-04-01", 4), ("d", "None", 5)]
    assert read() == expected
    changed = {d[-7:] for d, names in files(path).items() if before.get(d) != names}
    assert changed == {"2021-01", "2021-02", "2021-03"}
    t.replace_by_key(batch, ["doc"])
    assert read() == expected
    assert t.replace_by_key(rows(), ["doc"]) == [] and read() == expected


def test_invoice_refresh_leaves_old_months_alone_until_branches_are_mapped_anew(spark, root):
    t, base = Tables(spark, root), job_folder(spark, "months")
    refresh.first_invoice_load(spark, t, base)
    refresh.refresh_invoices(spark, t, base)
    local = base.removeprefix("file:")
    before = files(local)
    refresh.refresh_invoices(spark, t, base, as_of="2021-10-01 00:00:00", lookback_days=20)
    changed = {d.split("stored_month=")[1] for d, names in files(local).items() if before.get(d) != names}
    assert changed and min(changed) >= "2021-08" and len({d.split("stored_month=")[1] for d in before}) > 24


# ------------------------------------------------------------- streams
def _land(spark, landing: str, files: dict[str, list[tuple]]) -> None:
    # Made-up feed files for the test.
    for name, rows in files.items():
        df = spark.createDataFrame([(name, *r) for r in rows],
                                   "file_name string, arrived_at string, line_no string, item string, "
                                   "feed_unit string, mapped_unit string, branch_code string, qty_text string")
        (df.write.mode("append").partitionBy("file_name").option("header", True).option("nullValue", "\\N")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(landing))


def test_feed_ingest_loads_each_file_once_across_restarts(spark):
    base = scratch()
    landing, staging, ckpt = f"{base}/landing", f"{base}/staging", f"{base}/ckpt"
    _land(spark, landing, {"in/a.csv": [("2021-01-01 00:00:00", "1", "SKU ", "EA", "", "002", ""),
                                        ("2021-01-01 00:00:00", "2", "X", "EA", None, "002", "1,200")]})
    feeds.ingest_new_files(spark, landing, staging, ckpt, null_value="\\N")
    _land(spark, landing, {"in/b.csv": [("2021-02-01 00:00:00", "1", "Y", "BX", "EA", "003", " -4 ")]})
    feeds.ingest_new_files(spark, landing, staging, ckpt, null_value="\\N")
    out = feeds.ingest_new_files(spark, landing, staging, ckpt, null_value="\\N")
    got = sorted((r.file_name, r.line_no, r.item, r.mapped_unit, r.qty) for r in out.collect())
    assert got == [("in/a.csv", 1, "SKU ", "", 0), ("in/a.csv", 2, "X", None, None), ("in/b.csv", 1, "Y", "EA", -4)]


def test_branch_stock_last_file_wins_per_branch(spark):
    base = scratch()
    landing = f"{base}/landing"
    _land(spark, landing, {"f2.csv": [("2021-02-01 00:00:00", "1", "B", "EA", "EA", "002", "5")],
                           "f1.csv": [("2021-01-01 00:00:00", "1", "A", "EA", "EA", "002", "1"),
                                      ("2021-01-01 00:00:00", "2", "C", "EA", "EA", "003", "2")]})
    out = feeds.branch_stock_stream(spark, landing, f"{base}/target", f"{base}/ckpt", null_value="\\N")
    out = feeds.branch_stock_stream(spark, landing, f"{base}/target", f"{base}/ckpt", null_value="\\N")
    assert sorted((r.branch_code, r.item, r.file_name) for r in out.collect()) == [
        ("002", "B", "f2.csv"), ("003", "C", "f1.csv")]


def test_audit_stream_restart_counts_repeats_once(spark, root):
    base = scratch()
    source = f"{base}/audit"
    audit = Tables(spark, root).audit_trail
    audit.filter(F.col("date_created") < F.lit("2020-06-01").cast("timestamp_ntz")).write.parquet(f"{source}/p1")
    feeds.pick_ship_stream(spark, f"{source}/*", f"{base}/results", f"{base}/ckpt")
    audit.write.parquet(f"{source}/p2")
    out = feeds.pick_ship_stream(spark, f"{source}/*", f"{base}/results", f"{base}/ckpt")
    _, want = sql_rows(root, feeds.AUDIT_PICK_SHIP_STREAM_SQL)
    assert Counter(rows_of(out)) == Counter(want)


def test_line_totals_take_replayed_batches_and_late_rows(spark):
    # Made-up change-log rows for the test.
    base, change = scratch(), dict(key1_cd="order_no", key1_value="1", line_no=None, column_changed="qty_on_pick_tickets", created_by="a")
    land = lambda name, *rows: table(spark, "audit_trail", [change | dict(new_value=v, date_created=f"{d} 00:00:00") | more for v, d, more in rows]).write.parquet(f"{base}/audit/{name}")
    run = lambda: {(r.order_no, r.picks, r.qty_picked, str(r.last_event)[:10]) for r in feeds.pick_ship_stream(spark, f"{base}/audit/*", f"{base}/results", f"{base}/ckpt").collect()}
    land("p1", ("2", "2021-05-01", {}), ("4", "2021-05-01", {"key1_value": "2"}))
    assert run() == {("1", 1, 2.0, "2021-05-01"), ("2", 1, 4.0, "2021-05-01")}
    land("p2", ("3", "2020-01-01", {}), ("2", "2021-05-01", {}))  # a late row and one sent again
    expected = {("1", 2, 5.0, "2021-05-01"), ("2", 1, 4.0, "2021-05-01")}
    assert run() == expected
    folders = sorted(f for f in os.listdir(f"{base}/results") if f.startswith("batch="))
    last = spark.read.schema(feeds.PICK_SHIP_COLUMNS).parquet(f"{base}/results/{folders[-1]}")
    assert [r.order_no for r in last.collect()] == ["1"]  # only the line that changed
    feeds.store_line_totals(spark.createDataFrame(last.collect(), feeds.PICK_SHIP_COLUMNS), f"{base}/results", int(folders[-1].removeprefix("batch=")))
    assert run() == expected


# ------------------------------------------------------------- estimates
def test_approx_customers_within_five_percent(spark, root):
    got = {(r.company, r.month): r.customers for r in invoices.run_approx_customers_monthly(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(root).execute(invoices.APPROX_CUSTOMERS_MONTHLY_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    good = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert good >= 0.95 * len(exact)


def test_pick_to_ship_percentiles_rank_error(spark, root):
    got = fulfilment.run_pick_to_ship_hours(spark, root).collect()
    sql = """
    WITH t AS (SELECT DISTINCT * FROM oe_pick_ticket WHERE delete_flag = 'N' AND ship_date IS NOT NULL
               AND ship_date >= print_date),
    l AS (SELECT DISTINCT order_no, line_no, location_id FROM oe_line)
    SELECT l.location_id, CAST(date_trunc('month', t.print_date) AS DATE),
           list(epoch_us(t.ship_date) - epoch_us(t.print_date) ORDER BY 1)
    FROM t JOIN l ON l.order_no = t.order_no AND l.line_no = t.oe_line_no GROUP BY 1, 2"""
    exact = {(r[0], r[1]): sorted(x / 3.6e9 for x in r[2]) for r in duck(root).execute(sql).fetchall()}
    assert len(got) == len(exact)
    for r in got:
        hours = exact[(r.location_id, r.month)]
        assert r.tickets == len(hours)
        for p, est in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo, hi = bisect.bisect_left(hours, est - 1e-9), bisect.bisect_right(hours, est + 1e-9)
            target = p * len(hours)
            assert lo - 1 - 0.01 * len(hours) <= target <= hi + 0.01 * len(hours) + 1


# ------------------------------------------------------------- plans
PLAN_CHECKED = ["invoices_merged", "sales_merged", "inventory_position", "receiving_ledger",
                "fulfilment_timeline", "bin_running_balance", "top_customer_per_location"]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_in_the_jvm_without_pair_joins(spark, root, name):
    mods = [invoices, sales, inventory, receiving, fulfilment]
    fn = next(getattr(m, "run_" + name) for m in mods if hasattr(m, "run_" + name))
    plan = fn(spark, root)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_date_filters_reach_the_scan(spark, root):
    plan = invoices.run_invoice_lines_a(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "invoice_date" in plan.split("PushedFilters")[1][:400]
    assert "ReadSchema" in plan


def test_branch_stock_ignores_an_older_file_landing_late(spark):
    base = scratch()
    landing = f"{base}/landing"
    _land(spark, landing, {"new.csv": [("2021-02-01 00:00:00", "1", "B", "EA", "EA", "002", "5")]})
    feeds.branch_stock_stream(spark, landing, f"{base}/target", f"{base}/ckpt", null_value="\\N")
    _land(spark, landing, {"old.csv": [("2021-01-01 00:00:00", "1", "A", "EA", "EA", "002", "1"),
                                       ("2021-01-01 00:00:00", "2", "C", "EA", "EA", "004", "2")]})
    out = feeds.branch_stock_stream(spark, landing, f"{base}/target", f"{base}/ckpt", null_value="\\N")
    assert sorted((r.branch_code, r.item, r.file_name) for r in out.collect()) == [
        ("002", "B", "new.csv"), ("004", "C", "old.csv")]


def test_vendor_lead_time_percentiles_rank_error(spark, root):
    from erpflow.plans import purchasing

    got = purchasing.run_vendor_lead_time(spark, root).collect()
    sql = """
    SELECT vendor_id, vendor_name, CAST(date_trunc('month', order_date) AS DATE),
           list(date_diff('day', CAST(order_date AS DATE), CAST(received_date AS DATE)) ORDER BY 1)
    FROM (SELECT DISTINCT * FROM po_line WHERE received_date IS NOT NULL) l
    GROUP BY 1, 2, 3"""
    exact = {(r[0], r[1], r[2]): sorted(r[3]) for r in duck(root).execute(sql).fetchall()}
    assert len(got) == len(exact)
    for r in got:
        days = exact[(r.vendor_id, r.vendor_name, r.month)]
        assert r.lines == len(days) and abs(r.mean_days - sum(days) / len(days)) < 1e-9
        for p, est in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo, hi = bisect.bisect_left(days, est), bisect.bisect_right(days, est)
            assert lo - 1 - 0.01 * len(days) <= p * len(days) <= hi + 0.01 * len(days) + 1


def test_superseded_versions_are_listed_not_deleted(spark):
    t = VersionedTable(spark, os.path.join(scratch(), "t"))
    for i in range(4):
        t.write(spark.createDataFrame([(i,)], "k int"))
    old = t.superseded(keep=2)
    assert [p.rsplit("/", 1)[-1] for p in old] == ["v=000000", "v=000001"]
    assert all(os.path.exists(p.replace("file:", "")) for p in old)
    assert [r.k for r in t.read().collect()] == [3]


def test_a_repaired_history_equals_its_source(spark):
    base = scratch()
    history, removed = (MonthlyTable(spark, f"{base}/{n}", "doc string, day date, price decimal(19,4)", F.col("day")) for n in ("history", "removed"))
    rows = lambda *r: spark.createDataFrame([(d, day and dt.date.fromisoformat(day), price) for d, day, price in r], "doc string, day date, price int").withColumn("price", F.col("price").cast("decimal(19,4)"))
    history.write(rows(("same", "2021-01-01", None), ("same", "2021-01-01", None), ("gone", "2021-02-01", 2), ("moved", "2021-03-01", 3), ("cut", "2021-04-01", 4), ("cut", "2021-04-01", 5)))
    source = rows(("same", "2021-01-01", None), ("moved", "2021-05-01", 3), ("cut", "2021-04-01", 4), ("new", None, 6))
    before = files(f"{base}/history")
    found = repair_history(history, removed, source, "doc", "price").collect()
    assert {(r.doc, r.status, r.history_lines, r.source_lines, int(r.history_amount), int(r.source_amount)) for r in found} == {
        ("gone", "deleted", 1, 0, 2, 0), ("moved", "changed", 1, 1, 3, 3), ("cut", "changed", 2, 1, 9, 4), ("new", "missing", 0, 1, 0, 6)}
    assert set(bag(history.read())) == set(bag(source)) and [r.doc for r in removed.read().collect()] == ["gone"]
    after = files(f"{base}/history")
    january = next(d for d in before if d.endswith("2021-01"))
    assert after[january] == before[january]
    assert repair_history(history, removed, source, "doc", "price").collect() == [] and files(f"{base}/history") == after
