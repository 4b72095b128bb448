"""Planning, order history, stock history, recalls and vendor groups on hand-made rows (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from erpflow.operators.links import linked_groups
from erpflow.plans import orders, planning, stock_history, tracing, vendors
from erpflow.session import job_folder

from builders import table, ts
from oracle import rows_of


def order(no: int, item: int = 1, qty=1, day: str = "2021-01-10", **more) -> dict:
    return dict(order_no=f"{no:010d}", line_no=more.pop("line_no", 1), inv_mast_uid=item, qty_ordered=qty, cancel_flag="N",
                order_date=f"{day} 08:00:00", source_loc_id=110, ship_loc_id=110, customer_id="c", unit_price=2) | more


# ------------------------------------------------------------- forecast
def test_forecast_learns_from_earlier_orders_only(spark):
    rng = random.Random(1)
    lines = [order(1000 * m + 10 * i + k, i, rng.randrange(1, 9) * i, str(dt.date(2019 + m // 12, m % 12 + 1, 1 + k)))
             for m in range(30) for i in (1, 2, 3) for k in range(3)]
    later = [order(1, 2, 10_000, "2021-06-05"), order(2, 9, 5, "2021-07-01")]
    key = lambda df: {(r.inv_mast_uid, str(r.month)): r for r in df.collect()}
    before = key(planning.demand_forecast(table(spark, "oe_line", lines + [lines[0]])))
    after = key(planning.demand_forecast(table(spark, "oe_line", lines[::-1] + later)))
    assert set(before) == set(after) == {(i, f"2021-0{m}-01") for i in (1, 2, 3) for m in (6, 7, 8)}
    for k, r in before.items():
        assert r.forecast == pytest.approx(after[k].forecast) and r.baseline == after[k].baseline and r.forecast >= 0
    assert after[2, "2021-06-01"].actual == before[2, "2021-06-01"].actual + 10_000


def test_forecast_follows_a_season(spark):
    # Every item sells ten times as much in June as in other months.
    lines = [order(100 * i + m, i, 100 if m % 12 == 5 else 10, str(dt.date(2018 + m // 12, m % 12 + 1, 2))) for m in range(41) for i in range(1, 6)]
    found = {r.month.month: r.forecast for r in planning.demand_forecast(table(spark, "oe_line", lines)).collect() if r.inv_mast_uid == 1}
    assert found[6] > 4 * found[7]


def test_forecast_without_history(spark):
    assert planning.demand_forecast(table(spark, "oe_line", [])).collect() == []
    cancelled = table(spark, "oe_line", [order(1, cancel_flag="Y")])
    assert planning.demand_forecast(cancelled).collect() == []


# ------------------------------------------------------------- reordering
def test_replenishment_of_negative_and_missing_stock_and_vendor_ties(spark):
    lines = [order(1, 1, 9, "2021-09-01"), order(1, 1, 9, "2021-09-01"), order(2, 2, 30, "2021-09-30"), order(3, 3, 90, "2021-08-01"),
             order(4, 4, 9, "2021-07-03"), order(5, 4, 9, "2021-07-02"), order(6, 1, 99, "2021-10-01"), order(7, 5, 3, "2021-09-02", cancel_flag="Y")]
    stock = [dict(location_id=110, inv_mast_uid=1, qty_on_hand=-2, qty_allocated=None, primary_supplier_id=7),
             dict(location_id=110, inv_mast_uid=3, qty_on_hand=20, qty_allocated=5, primary_supplier_id=None),
             dict(location_id=110, inv_mast_uid=4, qty_on_hand=3, qty_allocated=0, primary_supplier_id=7)]
    buy = dict(location_id=111, order_date="2021-05-01 00:00:00", received_date="2021-05-09 00:00:00", qty_ordered=5)
    purchases = [dict(buy, inv_mast_uid=2, po_no=5, line_no=1, vendor_id=20), dict(buy, inv_mast_uid=2, po_no=5, line_no=2, vendor_id=21),
                 dict(buy, inv_mast_uid=2, po_no=4, line_no=9, vendor_id=22), dict(buy, inv_mast_uid=3, po_no=6, line_no=1, vendor_id=23, location_id=110, received_date=None)]
    plan = planning.replenishment_plan(table(spark, "oe_line", lines), table(spark, "inv_loc", stock), table(spark, "po_line", purchases),
                                       table(spark, "inv_mast", [dict(inv_mast_uid=1, item_id="A")]))
    assert {(r.inv_mast_uid, r.item_id, r.vendor_id, int(r.demand), int(r.available), int(r.on_order), r.qty_needed) for r in plan.collect()} == {
        (1, "A", 7, 9, -2, 0, 5.0), (2, None, 21, 30, 0, 0, 10.0), (3, None, 23, 90, 15, 5, 10.0)}  # item 4 has exactly what it needs


def test_transfers_use_lanes_within_a_state_first(spark):
    needs = spark.createDataFrame([(1, 7, 0, 100, 0), (2, 7, 0, 10, 0), (3, 7, 90, 0, 5), (4, 7, 91, 0, 0), (5, 7, 0, 500, 0)],
                                  "location_id long, inv_mast_uid long, demand int, available int, on_order int")
    needs = needs.select("location_id", "inv_mast_uid", *(F.col(c).cast("decimal(19,4)") for c in ("demand", "available", "on_order")))
    moves = [(1, 3, False), (2, 3, False), (1, 4, False), (2, 4, True)]
    transfers = spark.createDataFrame([(a, b, 7, Decimal(4), o) for a, b, o in moves],
                                      "from_location_id long, to_location_id long, inv_mast_uid long, quantity decimal(19,4), open boolean")
    places = table(spark, "locations", [dict(location_id=k, state=s) for k, s in zip(range(1, 6), ("TX", "OK", "OK", "TX", "OK"))])
    found = planning.transfer_plan(needs, transfers, places)
    # Location 3 lacks 25, location 4 lacks 31 - 4 under way = 27; location 2 can spare 6; location 5 has no lane.
    assert sorted(map(tuple, found.collect())) == [(7, 1, 3, "CROSS STATE", 19), (7, 1, 4, "IN STATE", 27), (7, 2, 3, "IN STATE", 6)]


# ------------------------------------------------------------- orders
def test_order_line_periods_have_no_gaps_and_changing_values(spark):
    rng = random.Random(2)
    rows = [dict(key1_cd="order_no", key1_value=f"{rng.randrange(3)}", line_no=rng.choice([1, None]), column_changed="qty", new_value=rng.choice(["8", "8.0", None]),
                 date_created=f"2021-01-{rng.randrange(1, 20):02d} 00:00:00", created_by=rng.choice("ab")) for _ in range(150)]
    found = orders.order_line_history(table(spark, "audit_trail", rows + rows[:20] + [dict(rows[0], key1_cd="po_no")])).collect()
    groups: dict = {}
    for r in sorted(found, key=lambda r: r.valid_from):
        groups.setdefault((r.order_no, r.line_no), []).append(r)
    assert len(groups) == len({(r["key1_value"], r["line_no"]) for r in rows})
    for periods in groups.values():
        assert [p.is_current for p in periods] == [False] * (len(periods) - 1) + [True]
        assert all(a.valid_to == b.valid_from and a.value != b.value for a, b in zip(periods, periods[1:]))


def test_the_greatest_value_of_one_instant_counts(spark):
    change = dict(key1_cd="order_no", key1_value="1", line_no=1, column_changed="qty", date_created="2021-01-01 00:00:00", created_by="a")
    rows = [dict(change, new_value="10"), dict(change, new_value="9"), dict(change, new_value="9", created_by="b"), dict(change, new_value=None)]
    found = orders.order_line_history(table(spark, "audit_trail", rows)).collect()
    assert [(r.value, r.changed_by, r.valid_to) for r in found] == [("9", "b", None)]


def test_unbilled_part_invoices_and_tickets_without_a_line(spark):
    ticket = dict(pick_ticket_no=1, order_no="01", oe_line_no=1, ship_date="2021-05-01 00:00:00", delete_flag="N", print_quantity=6)
    tickets = [ticket, ticket, dict(ticket, pick_ticket_no=2, ship_date="2021-04-01 00:00:00", print_quantity=4), dict(ticket, order_no="1"),
               dict(ticket, order_no="02"), dict(ticket, order_no="03", delete_flag="n"), dict(ticket, order_no="04", ship_date=None)]
    bill = dict(invoice_no="I1", order_no="01", oe_line_number=1, invoice_adjustment_type="I", rebilled_flag="N", invoice_date="2021-05-02 00:00:00", qty_shipped=3)
    bills = [bill, bill, dict(bill, invoice_no="I2", qty_shipped="0.5"), dict(bill, invoice_no="I3", rebilled_flag="Y"), dict(bill, order_no="02", qty_shipped=6)]
    lines = [dict(order_no="01", line_no=1, customer_id="c", inv_mast_uid=5, unit_price="1.5")]
    found = orders.unbilled_shipments(table(spark, "oe_pick_ticket", tickets), table(spark, "invoice_line", bills), table(spark, "oe_line", lines)).collect()
    assert {(r.order_no, r.customer_id, str(r.first_ship_date)[:10], float(r.qty_shipped), float(r.qty_invoiced), float(r.qty_unbilled), r.value_unbilled and float(r.value_unbilled))
            for r in found} == {("01", "c", "2021-04-01", 10.0, 3.5, 6.5, 9.75), ("1", None, "2021-05-01", 6.0, 0.0, 6.0, None)}


def test_pairs_equal_a_count_of_all_pairs_in_orders_of_any_length(spark):
    rng = random.Random(3)
    baskets = [{i for i in range(40) if rng.random() < (0.5 if i % 2 == k % 2 else 0.1)} for k in range(60)] + [set(range(40)), {99}]
    lines = [order(k, i, line_no=n) for k, b in enumerate(baskets) for n, i in enumerate([*b, *list(b)[:2]])]
    found = orders.items_bought_together(table(spark, "oe_line", lines), min_orders=9, part=7).collect()
    single, pairs, total = Counter(i for b in baskets for i in b), Counter(p for b in baskets for p in combinations(sorted(b), 2)), len([b for b in baskets if b])
    expected = {(a, b, n) for (a, b), n in pairs.items() if n >= 9 and n * total > single[a] * single[b]}
    assert {(r.item_a, r.item_b, r.orders_both) for r in found} == expected and len(found) == len(expected) > 50
    assert all(r.lift == pytest.approx(r.orders_both * total / single[r.item_a] / single[r.item_b]) for r in found)


# ------------------------------------------------------------- stock
def test_stock_is_aged_by_the_latest_receipts(spark):
    receipt = dict(location_id=1, inv_mast_uid=1, line_no=1, vendor_id=1)
    receipts = [dict(receipt, po_no=1, received_date="2021-09-30 12:00:00", qty_received=4, unit_price=2), dict(receipt, po_no=2, received_date="2021-06-01 00:00:00", qty_received="2.5", unit_price=3),
                dict(receipt, po_no=3, received_date="2020-01-01 00:00:00", qty_received=9, unit_price=1), dict(receipt, po_no=4, received_date="2021-10-02 00:00:00", qty_received=9, unit_price=1),
                dict(receipt, po_no=5, inv_mast_uid=2, received_date="2021-09-30 00:00:00", qty_received=1, unit_price=1)]
    stock = [dict(location_id=1, inv_mast_uid=1, qty_on_hand=7), dict(location_id=1, inv_mast_uid=2, qty_on_hand=3), dict(location_id=1, inv_mast_uid=3, qty_on_hand=-1)]
    found = stock_history.stock_aging(table(spark, "inv_loc", stock), table(spark, "po_line", receipts + receipts[:1]))
    assert {(r.inv_mast_uid, r.age_band, float(r.quantity), r.stock_value and float(r.stock_value)) for r in found.collect()} == {
        (1, "0-90", 4.0, 8.0), (1, "91-180", 2.5, 7.5), (1, "over 365", 0.5, 0.5), (2, "0-90", 1.0, 1.0), (2, "unknown", 2.0, None)}


def test_month_ends_add_up_and_one_month_can_be_replaced(spark):
    move = dict(location_id=1, inv_mast_uid=1, bin="REC", transaction_number=1, created_by="a")
    moves = [dict(move, quantity=q, date_created=f"{d} 00:00:00") for q, d in ((5, "2021-07-02"), (-2, "2021-08-03"), (1, "2021-09-04"), (50, "2021-10-05"), (7, "2021-01-01"))]
    stock = table(spark, "inv_loc", [dict(location_id=1, inv_mast_uid=1, qty_on_hand=3), dict(location_id=2, inv_mast_uid=1, qty_on_hand=-1)])
    found = stock_history.month_end_stock(stock, table(spark, "inv_tran_bin_detail", moves + moves[:1]), first_month="2021-07-01")
    path = job_folder(spark, "month_ends")
    read = lambda df: sorted((r.location_id, r.month.month, *map(int, (r.qty_in, r.qty_out, r.qty_on_hand))) for r in df.collect())
    expected = [(1, 7, 5, 0, 4), (1, 8, 0, 2, 2), (1, 9, 1, 0, 3), (2, 7, 0, 0, -1), (2, 8, 0, 0, -1), (2, 9, 0, 0, -1)]
    assert read(stock_history.store_month_end_stock(found, path)) == expected
    august = found.filter("month = '2021-08-01' AND location_id = 1").withColumn("qty_in", F.col("qty_in") + 1)
    assert read(stock_history.store_month_end_stock(august, path)) == [(1, 8, 1, 2, 2) if r == (1, 8, 0, 2, 2) else r for r in expected if r != (2, 8, 0, 0, -1)]


# ------------------------------------------------------------- recalls and vendors
def test_exposure_follows_transfers_in_time(spark):
    deliveries = spark.createDataFrame([(1, 7, ts("2021-01-10"))], "location_id long, inv_mast_uid long, exposed_from timestamp_ntz")
    moves = [(1, 2, 7, "2021-01-20"), (1, 2, 7, "2021-01-05"), (2, 3, 7, "2021-01-15"), (2, 3, 7, "2021-02-01"), (3, 1, 7, "2021-02-02"), (3, 4, 7, "2021-02-01"), (1, 4, 7, "2021-03-01"), (1, 5, 8, "2021-03-01")]
    transfers = spark.createDataFrame([(a, b, i, ts(d)) for a, b, i, d in moves], "from_location_id long, to_location_id long, inv_mast_uid long, moved_at timestamp_ntz")
    assert {(r.location_id, str(r.exposed_from)[:10]) for r in tracing.exposed_locations(deliveries, transfers).collect()} == {
        (1, "2021-01-10"), (2, "2021-01-20"), (3, "2021-02-01"), (4, "2021-02-01")}


def test_groups_reach_through_long_chains(spark):
    order_of = random.Random(4).sample(range(60), 60)
    links = [(f"{m:02d}", f"v{k + d}") for k, m in enumerate(order_of) for d in (0, 1)] + [("alone", None), ("other", "x"), ("also", "x")]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "member string, value string"), "member", "value").collect()))
    assert found == {f"{k:02d}": "00" for k in range(60)} | {"alone": "alone", "other": "also", "also": "also"}


def test_vendors_of_both_sources_are_one_company(spark):
    line = dict(po_no=1, line_no=1, vendor_id=5, vendor_name="Acme  Pools, Inc.", unit_price="1.5", qty_ordered=3)
    headers = spark.createDataFrame([("01-1", "01", "9", "ACME POOLS"), ("01-2", "01", "9", "Blue Co"), ("02-1", "02", "3", "blue"), ("02-2", "02", "4", " Co")], "ID string, CO_NUM string, VEND_NUM string, VEND_DESC string")
    items = spark.createDataFrame([("01-1!1", Decimal(2)), ("01-1!1", Decimal(2)), ("01-1", Decimal(99)), ("02-1!4", None)], "ID string, EXT_AMT decimal(19,4)")
    found = vendors.vendor_consolidation(table(spark, "po_line", [line, line]), headers, items)
    assert {(r.vendor, r.master_vendor, r.company_vendors, float(r.spend), float(r.company_spend)) for r in found.collect()} == {
        ("A-5", "A-5", 3, 4.5, 6.5), ("B-01-9", "A-5", 3, 2.0, 6.5), ("B-02-3", "A-5", 3, 0.0, 6.5), ("B-02-4", "B-02-4", 1, 0.0, 0.0)}
