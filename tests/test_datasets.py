"""Datasets on small hand-made rows (all values are invented for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from erpflow.plans.fulfilment import fulfilment_timeline
from erpflow.plans.inventory import (inventory_backfill, inventory_position_b, inventory_snapshot_b,
                                     inventory_transfers, transfer_lanes)
from erpflow.plans.invoices import invoice_history_rebuild, invoices_merged
from erpflow.plans.purchasing import primary_vendor, purchase_lines_a, purchase_lines_b, vendor_open_orders
from erpflow.plans.reconciliation import item_cross_reference, item_exceptions
from erpflow.plans.receiving import receiving_bin_stock
from erpflow.plans.sales import sales_pivot_monthly

from builders import table

INVOICE = dict(invoice_no="0000000001", order_no="0000000009", invoice_date="2021-03-01 10:00:00",
               order_date="2021-02-27 09:00:00", branch_id="002", branch_description="Thornbury",
               customer_name="Made-up Pools", class_1id="Retail", invoice_line_type="0",
               invoice_adjustment_type="I", rebilled_flag="N", total_sales=110, freight=4, tax_amount=6)


def test_invoice_net_sales_and_cost(spark):
    lines = table(spark, "invoice_line", [dict(INVOICE, cogs_amount=30), dict(INVOICE, cogs_amount=20)])
    empty_b = table(spark, "b_order_hdr", [])
    rows = invoices_merged(lines, empty_b, excluded_customer=None).collect()
    assert [(r.total_sales, r.total_cost) for r in rows] == [(Decimal("100.0000"), Decimal("50.0000"))]
    no_freight = table(spark, "invoice_line", [dict(INVOICE, cogs_amount=30, freight=None)])
    assert invoices_merged(no_freight, empty_b, None).first().total_sales is None
    nameless = table(spark, "invoice_line", [dict(INVOICE, cogs_amount=30, customer_name=None)])
    assert invoices_merged(nameless, empty_b, None).count() == 0


def test_b_invoices_repair_dates_and_dedupe(spark):
    hdr = dict(ID="01-1", CO_NUM="01", ORD_NUM="1", INV_NUM="77", SEL_WHSE="04", MERCH_AMT=5, TOT_COST=2,
               CUST_TYPE="T", INV_DATE="0000-00-00", ORD_DATE="1210-10-11")
    b = table(spark, "b_order_hdr", [hdr, hdr, dict(hdr, ID="01-2", INV_NUM="")])
    rows = invoices_merged(table(spark, "invoice_line", []), b).collect()
    assert len(rows) == 1
    assert str(rows[0].invoice_date) == "1900-01-01 00:00:00" and str(rows[0].order_date) == "2021-10-11 00:00:00"


def test_pivot_counts_every_line(spark):
    sales = spark.createDataFrame(
        [("A", "SKU1", "2021-01-05 00:00:00", Decimal(10), 1.0)] * 2 + [("A", "SKU1", "2021-01-09 00:00:00", Decimal(20), 2.0)],
        "company string, prod_num string, invoice_date string, extended_price decimal(19,4), qty_shipped double"
    ).withColumn("invoice_date", F.col("invoice_date").cast("timestamp_ntz"))
    row = sales_pivot_monthly(sales).first()
    assert row.sales_2021_01 == Decimal("40") and row.units_2021_01 == 4.0 and row.sales_2021_02 == 0


def test_fulfilment_ordinals(spark):
    line = dict(order_no="0000000001", line_no=1, inv_mast_uid=1, qty_ordered=5, unit_price=1,
                source_loc_id=110, ship_loc_id=110, date_created="2021-09-01 00:00:00", customer_id="c",
                ship2_name="s", taker="t", location_id=110, front_counter="N", cancel_flag="N", completed="N",
                will_call="N", order_date="2021-09-01 00:00:00")
    lines = table(spark, "oe_line", [line, dict(line, line_no=2)])
    tickets = table(spark, "oe_pick_ticket", [
        dict(pick_ticket_no=1, order_no="0000000001", oe_line_no=1, print_date="2021-09-02 00:00:00",
             delete_flag="N", print_quantity=2),
        dict(pick_ticket_no=2, order_no="0000000001", oe_line_no=1, print_date="2021-09-03 00:00:00",
             delete_flag="N", print_quantity=3),
        dict(pick_ticket_no=3, order_no="0000000001", oe_line_no=1, print_date="2021-09-04 00:00:00",
             delete_flag="Y", print_quantity=3)])
    audit = [dict(key1_cd="order_no", key1_value="0000000001", line_no=1, column_changed="qty_on_pick_tickets",
                  new_value=v, date_created=d, created_by="CORP\\pat")
             for v, d in [("2", "2021-09-02 01:00:00"), ("3.0", "2021-09-03 01:00:00"), (" 1", "2021-09-04 01:00:00"),
                          ("n/a", "2021-09-05 01:00:00")]]
    audit += [dict(key1_cd="order_no", key1_value="0000000001", line_no=1, column_changed="qty_invoiced",
                   new_value="5", date_created="2021-09-06 00:00:00", created_by="WH\\sam"),
              dict(key1_cd="order_no", key1_value="0000000001", line_no=2, column_changed="qty_on_pick_tickets",
                   new_value="4", date_created="2021-09-06 00:00:00", created_by="CORP\\pat")]
    out = fulfilment_timeline(lines, table(spark, "audit_trail", audit), tickets, as_of="2021-09-30 00:00:00")
    rows = sorted(out.collect(), key=lambda r: (r.line_no, r.pick_ticket_no or 0))
    assert [(r.line_no, r.pick_ticket_no, r.qty_picked, r.qty_invoiced, r.picker, r.shipper) for r in rows] == [
        (1, 1, 2.0, 5.0, "pat", "WH\\sam"), (1, 2, 3.0, None, "pat", None), (2, None, None, None, None, None)]


def test_receiving_bin_stock_counts_equal_rows_once(spark):
    rows = [dict(location_id=110, bin="REC", transaction_number=i, inv_mast_uid=1, quantity=q,
                 date_created="2021-01-01 00:00:00", created_by="u") for i, q in [(1, 5), (2, 5), (3, -2)]]
    moves = table(spark, "inv_tran_bin_detail", rows)
    items = table(spark, "inv_mast", [dict(inv_mast_uid=1, item_id="SKU", default_selling_unit="EA",
                                           purchase_pricing_unit="EA")])
    locs = table(spark, "locations", [dict(location_id=110, location_name="L")])
    assert receiving_bin_stock(moves, items, locs).first().quantity_on_hand == Decimal("5")


def test_feed_cross_reference_and_exceptions(spark):
    items = table(spark, "inv_mast", [dict(inv_mast_uid=1, item_id="SKU-1", default_selling_unit="EA",
                                           purchase_pricing_unit="EA")])
    base = dict(file_name="f.csv", arrived_at="2021-01-01 00:00:00", item="SKU-1", branch_code="002", qty_text="1")
    feed = table(spark, "item_feed", [dict(base, line_no=i, feed_unit=f, mapped_unit=m)
                                      for i, (f, m) in enumerate([("EA", "EA"), ("BX", "EA"), ("BX", "BX"), ("EA", None)])]
                 + [dict(base, line_no=9, item="sku-1", feed_unit="EA", mapped_unit="EA")])
    xref = {(r.feed_unit, r.mapped_unit) for r in item_cross_reference(feed, items).collect()}
    exc = {(r.item, r.feed_unit, r.mapped_unit) for r in item_exceptions(feed, items).collect()}
    assert xref == {("EA", "EA"), ("BX", "EA")}
    assert exc == {("SKU-1", "BX", "EA"), ("SKU-1", "BX", "BX"), ("sku-1", "EA", "EA")}


def test_primary_vendor_counts_orders_not_lines(spark):
    base = dict(line_no=1, vendor_name="V1", vendor_id=1, location_id=110, branch_id="002", inv_mast_uid=1,
                item_description="d", created_by="u", unit_of_measure="EA", qty_ordered=1, unit_price=1,
                order_date="2021-01-01 00:00:00")
    po = table(spark, "po_line", [dict(base, po_no=1, line_no=i) for i in range(5)]
               + [dict(base, po_no=p, vendor_name="V2", vendor_id=2) for p in (2, 3)])
    items = table(spark, "inv_mast", [dict(inv_mast_uid=1, item_id="SKU", default_selling_unit="EA",
                                           purchase_pricing_unit="EA")])
    assert primary_vendor(po, items).first().vendor_name == "V2"


def test_purchase_buyer_without_domain_is_null(spark):
    po = table(spark, "po_line", [dict(po_no=1, line_no=1, vendor_id=1, vendor_name="V", location_id=110,
                                       branch_id="002", order_date="2021-09-01 00:00:00", inv_mast_uid=1,
                                       item_description="d", supplier_part_no="", created_by="u1",
                                       unit_of_measure="EA", qty_ordered=2, unit_price=Decimal("1.2345"))])
    out = purchase_lines_a(po, table(spark, "inv_mast", []), table(spark, "locations", []),
                           as_of="2021-10-01 00:00:00").collect()
    assert len(out) == 1 and out[0].buyer is None and out[0].ext_price == Decimal("2.46900000")


def b_stock(spark, *rows):
    names = ("CO_NUM", "WHSE_NUM", "PROD_NUM", "WHSE_DESC", "PROD_DESC1", "PROD_DESC2", "PLINE_DESC", "PHY_UOM_CNT", "ONHAND",
             "FST_ACQ_VNM_PY", "FST_ACQ_VNM_CY", "FST_ACQ_VNUM", "QPSO_TOT", "QPST_TOT")
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).withColumn("AVG_COST", F.lit(Decimal("2.0000")))


def b_parts(spark):
    return spark.createDataFrame([("01", "V9", "01", "PRD-1", "VP-1")] * 2,
                                 "CO_NUM string, VEND_NUM string, WHSE_NUM string, PROD_NUM string, VPROD_NUM string")


def test_snapshot_b_allocation_and_vendor(spark):
    pump = ("01", "01", "PRD-1", "Main", "Pump", None, "Pumps", "EA", "10", "", "", "V9", "3", None)
    stock = b_stock(spark, pump, pump, (*pump[:8], "", *pump[9:]), ("02", *pump[1:]), ("01", "13F", *pump[2:]),
                    ("01", "01", "PRD-2", None, None, "Hose", None, "FT", "-7.50", None, "V9", "V9", "", "2"))
    rows = {r.item_id: r for r in inventory_snapshot_b(stock, b_parts(spark), "2021-09-15", "01", ("", "13F")).collect()}
    assert len(rows) == 2
    row = rows["PRD-1"]
    assert (row.qty_allocated, row.qty_available, row.supplier_part_no, row.item_desc, row.location_name) == \
        (0.0, 10.0, "VP-1", "Pump ", "Main")
    row = rows["PRD-2"]
    assert (row.qty_allocated, row.qty_available, row.supplier_part_no, row.item_desc) == (2.0, -9.5, "", " Hose")


def test_position_b_counts_the_month_only(spark):
    stock = b_stock(spark, ("01", "01", "PRD-1", "Main", "Pump", "", "Pumps", "EA", "10", "V9", "", "", "0", "0"))
    snapshot = inventory_snapshot_b(stock, b_parts(spark), "2021-09-15", "01", ("", "13F"))
    sales = spark.sql("SELECT * FROM VALUES (timestamp_ntz'2021-09-30', 4D), (timestamp_ntz'2021-10-01', 9D), (NULL, 9D) "
                      "AS s(invoice_date, qty_ordered)").withColumns({"sales_location_id": F.lit("01"), "prod_num": F.lit("PRD-1")})
    orders = spark.createDataFrame([("01-1", "01", "2021-09-01")] * 2 + [("01-2", "01", "1210-10-11"), ("02-3", "02", "2021-09-02")],
                                   "ID string, CO_NUM string, REC_DATE string")
    lines = spark.createDataFrame([("01-1!1", "5.00"), ("01-1!1", "5.00"), ("01-1!2", ""), ("01-1!3", None), ("01-1", "7"), ("01-2!1", "7"), ("02-3!1", "7")],
                                  "ID string, REC_QTY string").withColumns({"WHSE_NUM": F.lit("01"), "PROD_NUM": F.lit("PRD-1")})
    row, = inventory_position_b(snapshot, sales, orders, lines, ("2021-09-01", "2021-10-01"), "01").collect()
    assert (row.whse_num, row.prod_num, row.qty_sold, row.qty_received) == ("01", "PRD-1", 4.0, 5.0)


def test_transfers_and_lanes(spark):
    hdr = spark.createDataFrame([(1, "2020-05-01 00:00:00", 110, 111, None, "h"), (2, "2019-05-01 00:00:00", 110, 111, None, "h")],
                                "transfer_no long, transfer_date string, from_location_id long, to_location_id long, "
                                "planned_recpt_date string, created_by string"
                                ).withColumn("transfer_date", F.col("transfer_date").cast("timestamp_ntz"))
    line = spark.createDataFrame([(1, 1, Decimal(1), Decimal(2), Decimal(2), "l")] * 2,
                                 "transfer_no long, inv_mast_uid long, unit_quantity decimal(19,4), "
                                 "qty_to_transfer decimal(19,4), qty_transferred decimal(19,4), created_by string")
    locs = table(spark, "locations", [dict(location_id=110, location_name="A"), dict(location_id=111, location_name="B")])
    items = table(spark, "inv_mast", [dict(inv_mast_uid=1, item_id="SKU", default_selling_unit="EA",
                                           purchase_pricing_unit="EA", cost_layers=[Decimal(1), Decimal(2)])])
    tr = inventory_transfers(hdr, line, locs, items)
    rows = tr.collect()
    assert len(rows) == 1 and rows[0].avg_fifo_cost == 1.5 and rows[0].to_location == "B"
    lanes = spark.createDataFrame([("110", "A", "FL", "111", "B", "GA", "1", "DIRECT")],
                                  "`From ID` string, `From Name` string, `From State` string, `To ID` string, "
                                  "`To Name` string, `To State` string, `Touches` string, `LANE TYPE` string")
    assert transfer_lanes(tr, lanes).first().lane_type == "DIRECT"


def test_backfill_assumes_fixed_allocation(spark):
    legacy = spark.createDataFrame([(110, "G", "SKU", "d", Decimal(7))],
                                   "location_id long, item_group string, item_id string, item_desc string, "
                                   "qty_available decimal(19,4)")
    items = table(spark, "inv_mast", [dict(inv_mast_uid=1, item_id="SKU", default_selling_unit="EA",
                                           purchase_pricing_unit="EA", cost_layers=[])])
    row = inventory_backfill(legacy, items, table(spark, "inv_loc", []), table(spark, "locations", []),
                             "2020-08-01").first()
    assert (row.qty_on_hand, row.qty_allocated, row.qty_available, str(row.trans_date)) == (12.0, 5.0, 7.0, "2020-08-01")


def test_history_rebuild_unions_shards(spark):
    shard = table(spark, "invoice_line", [dict(INVOICE, cogs_amount=30)])
    b = table(spark, "b_order_hdr", [dict(ID="1", INV_NUM="9", INV_DATE="2021-01-02", SEL_WHSE="04",
                                          MERCH_AMT=3, TOT_COST=1, CUST_NUM="c")])
    cust = spark.createDataFrame([("c", "Retail")], "CUST_NUM string, CT_DESC string")
    history, merged = invoice_history_rebuild([shard, shard], b, cust)
    assert history.count() == 1
    assert {(r.company, r.channel, r.order_no) for r in merged.collect()} == {("A", "Retail", "0000000009"),
                                                                            ("B", "Retail", None)}


def test_purchase_lines_b_fallbacks(spark):
    line = spark.createDataFrame([("001-9!1", "1", "PRD-1", "VP", "EA", None, None, Decimal(2), Decimal(4), "01", "0000-00-00")],
                                 "ID string, SEQ_NUM string, PROD_NUM string, VPROD_NUM string, UN_MEAS string, "
                                 "ORD_QTY decimal(19,4), REC_QTY decimal(19,4), GRS_COST decimal(19,4), "
                                 "EXT_AMT decimal(19,4), WHSE_NUM string, DEL_DATE string")
    hdr = spark.createDataFrame([("001-9", "001", "S", "9", "101", "B7", "01", "2021-03-01", None)],
                                "ID string, CO_NUM string, PO_TYPE string, PO_NUM string, VEND_NUM string, "
                                "BUYER_NUM string, CENTRAL_WHSE_NUM string, PO_DATE string, REC_DATE string")
    product = spark.createDataFrame([], "CO_NUM string, PROD_NUM string, PLINE_NUM string, PROD_DESC1 string, PROD_DESC2 string")
    cat = spark.createDataFrame([], "CO_NUM string, PLINE_NUM string, PLINE_DESC string")
    vend = spark.createDataFrame([("001", "101", "Vendor One")], "CO_NUM string, VEND_NUM string, VEND_DESC string")
    buyer = spark.createDataFrame([], "CO_NUM string, BUYER_NUM string, BUYER_DESC string")
    row = purchase_lines_b(line, hdr, product, cat, vend, buyer, company="001", start="2021-01-01",
                           warehouse_names={"01": "Made-up Warehouse"}).first()
    assert (row.buyer_name, row.qty_ordered, str(row.promised_del_date), row.location_name, row.vendor_name) == \
        ("B7", 0.0, "1900-01-01", "Made-up Warehouse", "Vendor One")


def test_vendor_feed_replaces_only_mentioned_vendors(spark):
    current = spark.createDataFrame([("V1", "1"), ("V1", "2"), ("V2", "3")], "vendor string, po string")
    feed = spark.createDataFrame([("V1", "9")], "vendor string, po string")
    assert sorted(tuple(r) for r in vendor_open_orders(current, feed).collect()) == [("V1", "9"), ("V2", "3")]


def test_purchases_merged_stacks_both_sources(spark):
    from erpflow.plans.purchasing import PURCHASE_COLUMNS, purchases_merged

    a = spark.createDataFrame([("A", "A", 1, 1)], "company string, erp string, po_no long, line_no long")
    b = spark.createDataFrame([("B", "B", 7, 2)], "company string, erp string, po_no long, line_no long")
    fill = [c.split(" ")[0] for c in PURCHASE_COLUMNS.split(", ") if c.split(" ")[0] not in a.columns]
    a = a.select("*", *[F.lit(None).alias(c) for c in fill])
    b = b.select("*", *[F.lit(None).alias(c) for c in fill])
    rows = sorted((r.company, r.po_no) for r in purchases_merged(a, b).collect())
    assert rows == [("A", 1), ("B", 7)]
