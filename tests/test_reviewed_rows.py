"""Hand-made rows with expected values written out: histories, costs and their odd cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from erpflow.plans.inventory import inventory_transfers
from erpflow.plans.invoices import invoice_history_rebuild
from erpflow.sources.io import VersionedTable

LINE = ("order_no string, invoice_no string, invoice_date timestamp_ntz, branch_description string, order_date timestamp_ntz, "
        "class_1id string, total_sales double, freight double, tax_amount double, cogs_amount double")


def test_rebuilt_history_keeps_every_year_and_undated_headers(spark, tmp_path):
    day = dt.datetime(2018, 12, 30)
    old = spark.createDataFrame([("1", "I1", day, "North", day, "RETAIL", 110.0, 4.0, 6.0, 30.0)] * 2, LINE)
    recent = spark.createDataFrame([("2", "I2", day.replace(year=2021), "North", day, None, 50.0, 0.0, 0.0, 20.0)], LINE)
    headers = spark.createDataFrame([("C", "B1", "", "07", 9.0, 4.0)], "CUST_NUM string, INV_NUM string, INV_DATE string, SEL_WHSE string, MERCH_AMT double, TOT_COST double")
    customers = spark.createDataFrame([("C", "Builder")], "CUST_NUM string, CT_DESC string")
    store = VersionedTable(spark, f"file://{tmp_path}/history")
    _, merged = invoice_history_rebuild([old, recent], headers, customers, store)
    assert {(r.invoice_no, r.invoice_date and r.invoice_date.year, r.total_sales, r.total_cost, r.channel) for r in merged.collect()} == {
        ("I1", 2018, 100.0, 30.0, "RETAIL"), ("I2", 2021, 50.0, 20.0, None), ("B1", None, 9.0, 4.0, "Builder")}
    assert store.read().count() == 2


def test_transfer_cost_is_the_unrounded_layer_mean(spark):
    hdr = spark.sql("SELECT 7L transfer_no, timestamp_ntz'2020-03-01' transfer_date, 110L from_location_id, 111L to_location_id, "
                    "timestamp_ntz'2020-03-05' planned_recpt_date, 'ann' created_by")
    line = spark.sql("SELECT 7L transfer_no, 1L inv_mast_uid, 2.0 unit_quantity, 2.0 qty_to_transfer, 2.0 qty_transferred, 'ann' created_by")
    places = spark.createDataFrame([(110, "A"), (111, "B")], "location_id long, location_name string")
    item = spark.range(1).select(F.lit(1).cast("long").alias("inv_mast_uid"), F.lit("X").alias("item_id"), F.lit("x").alias("item_desc"),
                                 F.expr("array(10, 0, 0)").cast("array<decimal(19,4)>").alias("cost_layers"))
    assert abs(inventory_transfers(hdr, line, places, item).first().avg_fifo_cost - 10 / 3) < 1e-12
