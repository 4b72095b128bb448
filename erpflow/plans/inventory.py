"""Inventory datasets: month-stamped stock snapshots of both sources, the
monthly position with quantities sold and received, stock value, cost
layers, inter-location transfers and their lanes, and the monthly job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.columns import blank_to_zero, concat_text, first_non_blank, key_prefix, normalize_id
from erpflow.functions.dates import as_date, calendar_filter, month_start, strict_date
from erpflow.operators.joins import period_join, role_join
from erpflow.operators.reshape import conform, layer_count, layer_mean, round_half_up
from erpflow.plans.common import B_COMPANY, sql_b_date, sql_b_qty
from erpflow.plans.sales import sales_lines_a, sales_lines_b, sales_lines_b_sql
from erpflow.session import job_folder
from erpflow.sources.io import write_partitions
from erpflow.sources.monthly import MonthlyTable
from erpflow.sources.tables import Tables

# Default run date of the monthly job: mid-month, inside the extracts' range.
INVENTORY_AS_OF = "2021-09-15"
# Warehouses of source B that hold no stock of their own.
B_NO_STOCK = ("", "13F")

SNAPSHOT_COLUMNS = (
    "erp string, location_id string, location_name string, item_group string, item_id string, "
    "item_desc string, supplier_part_no string, unit_of_measure string, avg_fifo_cost decimal(19,4), "
    "qty_on_hand double, qty_allocated double, qty_available double, trans_date date"
)
POSITION_COLUMNS = SNAPSHOT_COLUMNS + ", qty_sold double, qty_received double"
POSITION_B_COLUMNS = (
    "erp string, whse_num string, whse_desc string, prod_category string, prod_num string, prod_desc string, "
    "vend_prod_num string, phy_uom_cnt string, avg_cost decimal(19,4), qty_on_hand double, qty_allocated double, "
    "qty_available double, trans_date date, qty_sold double, qty_received double"
)
REFRESH_COLUMNS = ("location_id string, item_id string, qty_on_hand double, qty_available double, "
                   "trans_date date, qty_sold double, qty_received double")
TRANSFER_COLUMNS = (
    "transfer_no string, transfer_date timestamp_ntz, unit_quantity decimal(19,4), "
    "qty_to_transfer decimal(19,4), qty_transferred decimal(19,4), avg_fifo_cost double, "
    "item_id string, item_desc string, from_location_id string, from_location string, "
    "to_location_id string, to_location string, planned_recpt_date timestamp_ntz, "
    "hdr_created_by string, line_created_by string"
)
LANE_COLUMNS = TRANSFER_COLUMNS + (
    ", from_id string, from_name string, from_state string, to_id string, to_name string, "
    "to_state string, touches string, lane_type string")


def item_costs(inv_mast: DataFrame) -> DataFrame:
    """Per item: number of open cost layers, their plain mean, and the mean
    rounded half up to 2 places (exact decimal arithmetic).  Computed once per
    item, before any join to stock."""
    mean = layer_mean("cost_layers")
    total = F.aggregate(F.filter("cost_layers", lambda x: x.isNotNull()),
                        F.lit(0).cast("decimal(38,4)"), lambda acc, x: acc + x)
    n = layer_count("cost_layers")
    return inv_mast.select("inv_mast_uid", "item_id", n.cast("int").alias("layers"),
                           F.when(n > 0, total.cast("double") / n).alias("avg_cost"),
                           round_half_up(mean, 2).cast("decimal(19,4)").alias("avg_cost_2dp"))


def item_average_cost(inv_mast: DataFrame) -> DataFrame:
    return conform(item_costs(inv_mast), "inv_mast_uid bigint, item_id string, layers int, "
                                         "avg_cost double, avg_cost_2dp decimal(19,4)")


def inventory_snapshot_a(inv_loc: DataFrame, inv_mast: DataFrame, locations: DataFrame,
                         as_of=INVENTORY_AS_OF) -> DataFrame:
    """Stock per A location and item with on-hand or allocated above 0.

    The cost is the mean of the item's layers whatever the location;
    available is on hand less allocated (NULL if either is NULL); the row is
    stamped with the first day of ``as_of``'s month.
    """
    stock = inv_loc.filter((F.col("qty_on_hand") > 0) | (F.col("qty_allocated") > 0))
    items = inv_mast.select(
        "inv_mast_uid", F.col("product_group_id").alias("item_group"), "item_id", "item_desc",
        F.col("purchase_pricing_unit").alias("unit_of_measure"),
        round_half_up(layer_mean("cost_layers"), 2).alias("avg_fifo_cost"))
    loc = locations.select("location_id", "location_name")
    j = stock.join(items, "inv_mast_uid", "left").join(loc, "location_id", "left")
    out = j.select(
        F.lit("A").alias("erp"), F.col("location_id").cast("string").alias("location_id"), "location_name",
        "item_group", "item_id", "item_desc", "supplier_part_no", "unit_of_measure", "avg_fifo_cost",
        "qty_on_hand", "qty_allocated", (F.col("qty_on_hand") - F.col("qty_allocated")).alias("qty_available"),
        month_start(as_date(as_of)).alias("trans_date"))
    return conform(out, SNAPSHOT_COLUMNS).distinct()


def inventory_snapshot_b(whse_stock: DataFrame, vendor_part: DataFrame, as_of, company: str,
                         excluded_warehouses: Sequence[str]) -> DataFrame:
    """Stock per warehouse and product of one B company, where anything is on hand.

    Quantities are text: '' is 0, anything else that is no number NULL.
    Allocated is sales picks plus transfer picks, 0 if either is missing.  The
    vendor is the first non-blank of last year's, this year's and the first
    one; its part number is '' when unknown.  Repeated stock rows count once.
    """
    on_hand = blank_to_zero("ONHAND", "double")
    picks = F.coalesce(blank_to_zero("QPSO_TOT", "double") + blank_to_zero("QPST_TOT", "double"), F.lit(0.0))
    stock = whse_stock.where((F.col("CO_NUM") == company) & ~F.col("WHSE_NUM").isin(list(excluded_warehouses)) & (on_hand != 0)).distinct()
    stock = stock.withColumns({"vendor": first_non_blank("FST_ACQ_VNM_PY", "FST_ACQ_VNM_CY", "FST_ACQ_VNUM"),
                               "on_hand": on_hand, "allocated": picks})
    part_numbers = vendor_part.where(F.col("CO_NUM") == company).select(
        F.col("VEND_NUM").alias("vendor"), "WHSE_NUM", "PROD_NUM", "VPROD_NUM").distinct()
    return conform(stock.join(part_numbers, ["vendor", "WHSE_NUM", "PROD_NUM"], "left").select(
        F.lit("B").alias("erp"), F.col("WHSE_NUM").alias("location_id"), F.col("WHSE_DESC").alias("location_name"),
        F.col("PLINE_DESC").alias("item_group"), F.col("PROD_NUM").alias("item_id"),
        concat_text("PROD_DESC1", F.lit(" "), "PROD_DESC2").alias("item_desc"),
        F.coalesce("VPROD_NUM", F.lit("")).alias("supplier_part_no"), F.col("PHY_UOM_CNT").alias("unit_of_measure"),
        F.col("AVG_COST").alias("avg_fifo_cost"), F.col("on_hand").alias("qty_on_hand"),
        F.col("allocated").alias("qty_allocated"), (F.col("on_hand") - F.col("allocated")).alias("qty_available"),
        month_start(as_date(as_of)).alias("trans_date")), SNAPSHOT_COLUMNS)


def inventory_position_b(snapshot: DataFrame, sales_b: DataFrame, po_hdr: DataFrame, po_line: DataFrame,
                         month: tuple[str, str], company: str) -> DataFrame:
    """B stock with the quantities sold and received in ``month`` (first day, first day of the next), 0 if none.

    A purchase line belongs to the header before the '!' of its ID and was
    received on that header's date, read as written.  Repeated lines count
    once.  Both totals are aggregated before they meet the stock.
    """
    place = ["location_id", "item_id"]
    sold = (sales_b.where(calendar_filter("invoice_date", *month))
            .groupBy(F.col("sales_location_id").alias("location_id"), F.col("prod_num").alias("item_id"))
            .agg(F.sum(F.col("qty_ordered").cast("decimal(19,4)")).alias("qty_sold")))
    arrived = po_hdr.where((F.col("CO_NUM") == company) & calendar_filter(strict_date("REC_DATE").cast("timestamp_ntz"), *month))
    received = (po_line.distinct().withColumn("order", key_prefix("ID", sep="!"))
                .join(arrived.select(F.col("ID").alias("order")), "order", "left_semi")
                .groupBy(F.col("WHSE_NUM").alias("location_id"), F.col("PROD_NUM").alias("item_id"))
                .agg(F.sum(blank_to_zero("REC_QTY")).alias("qty_received")))
    zero = F.lit(0)
    return conform(snapshot.join(sold, place, "left").join(received, place, "left").select(
        "erp", F.col("location_id").alias("whse_num"), F.col("location_name").alias("whse_desc"),
        F.col("item_group").alias("prod_category"), F.col("item_id").alias("prod_num"), F.col("item_desc").alias("prod_desc"),
        F.col("supplier_part_no").alias("vend_prod_num"), F.col("unit_of_measure").alias("phy_uom_cnt"),
        F.col("avg_fifo_cost").alias("avg_cost"), "qty_on_hand", "qty_allocated", "qty_available", "trans_date",
        F.coalesce("qty_sold", zero).alias("qty_sold"), F.coalesce("qty_received", zero).alias("qty_received")), POSITION_B_COLUMNS)


def inventory_backfill(legacy: DataFrame, inv_mast: DataFrame, inv_loc: DataFrame, locations: DataFrame,
                       month, allocated: int = 5) -> DataFrame:
    """Snapshot rows from an old extract that only knows available stock.

    A fixed allocation is assumed: on hand is available plus ``allocated``.
    Part number, unit and cost come from the current masters; ``month`` is
    the month the extract describes.
    """
    items = inv_mast.select("item_id", "inv_mast_uid",
                            F.col("purchase_pricing_unit").alias("unit_of_measure"),
                            round_half_up(layer_mean("cost_layers"), 2).alias("avg_fifo_cost"))
    parts = inv_loc.select("location_id", "inv_mast_uid", "supplier_part_no").distinct()
    loc = locations.select("location_id", F.col("branch_description").alias("location_name"))
    j = (legacy.join(items, "item_id", "left").join(parts, ["location_id", "inv_mast_uid"], "left")
         .join(loc, "location_id", "left"))
    out = j.select(
        F.lit("A").alias("erp"), F.col("location_id").cast("string").alias("location_id"), "location_name",
        "item_group", "item_id", "item_desc", "supplier_part_no", "unit_of_measure", "avg_fifo_cost",
        (F.col("qty_available") + F.lit(allocated)).alias("qty_on_hand"),
        F.lit(allocated).alias("qty_allocated"), "qty_available",
        month_start(as_date(month)).alias("trans_date"))
    return conform(out, SNAPSHOT_COLUMNS).distinct()


def inventory_value_by_location(snapshot: DataFrame) -> DataFrame:
    """Stock value per location: on hand times mean layer cost, exact decimals."""
    qty = F.col("qty_on_hand").cast("decimal(19,4)")
    valued = F.col("qty_on_hand").isNotNull() & F.col("avg_fifo_cost").isNotNull()
    g = snapshot.groupBy("location_id", "location_name").agg(
        F.count("*").alias("items"), F.sum(qty).cast("double").alias("on_hand"),
        F.sum(F.when(valued, qty * F.col("avg_fifo_cost"))).cast("double").alias("value"),
        F.count(F.when(F.col("avg_fifo_cost").isNull(), 1)).alias("unvalued"))
    return conform(g, "location_id string, location_name string, items bigint, on_hand double, "
                      "value double, unvalued bigint")


def monthly_sold(sales_a: DataFrame) -> DataFrame:
    """Quantity ordered per selling location (zeros stripped), item and invoice month."""
    return (sales_a.groupBy(normalize_id("sales_location_id").alias("location_id"),
                            F.col("prod_num").alias("item_id"),
                            month_start("invoice_date").alias("__month"))
            .agg(F.sum(F.col("qty_ordered").cast("decimal(19,4)")).alias("qty_sold")))


def monthly_received(po_line: DataFrame, inv_mast: DataFrame) -> DataFrame:
    """Quantity received per location, item and received month (distinct lines)."""
    items = inv_mast.select("inv_mast_uid", "item_id")
    lines = po_line.filter(F.col("received_date").isNotNull()).distinct()
    return (lines.join(items, "inv_mast_uid", "inner")
            .groupBy(F.col("location_id").cast("string").alias("location_id"), "item_id",
                     month_start("received_date").alias("__month"))
            .agg(F.sum("qty_received").alias("qty_received")))


def inventory_position(snapshot: DataFrame, sales_a: DataFrame, po_line: DataFrame,
                       inv_mast: DataFrame, months: tuple[str, str] | None = None) -> DataFrame:
    """Snapshot rows with that month's quantity sold and received (0 if none).

    Both totals are aggregated before joining, and the snapshot drives: an
    item that sold without a snapshot row is absent.  When the snapshot
    covers known months, ``months=(first day, first day after)`` limits the
    sales and receipts read to them; the range reaches the Parquet scans.
    """
    if months is not None:
        lo, hi = (F.lit(f"{m} 00:00:00").cast("timestamp_ntz") for m in months)
        sales_a = sales_a.filter((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi))
        po_line = po_line.filter((F.col("received_date") >= lo) & (F.col("received_date") < hi))
    out = period_join(snapshot, monthly_sold(sales_a), ["location_id", "item_id"], "trans_date", "qty_sold")
    out = period_join(out, monthly_received(po_line, inv_mast), ["location_id", "item_id"], "trans_date",
                      "qty_received")
    return conform(out, POSITION_COLUMNS)


def month_window(as_of) -> tuple[str, str]:
    """First day of ``as_of``'s month and of the next month, as text."""
    d = dt.date.fromisoformat(str(as_of)[:10]).replace(day=1)
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return d.isoformat(), nxt.isoformat()


def inventory_transfers(transfer_hdr: DataFrame, transfer_line: DataFrame, locations: DataFrame,
                        inv_mast: DataFrame, start="2020-01-01") -> DataFrame:
    """Transfer lines from ``start`` with both location names and the item's
    unrounded mean layer cost; identical lines collapse."""
    hdr = transfer_hdr.filter(calendar_filter("transfer_date", start))
    j = hdr.join(transfer_line.withColumnRenamed("created_by", "line_created_by"), "transfer_no", "inner")
    j = role_join(j, locations, "location_id", {"from_location_id": {"location_name": "from_location"},
                                               "to_location_id": {"location_name": "to_location"}})
    costs = item_costs(inv_mast).select("inv_mast_uid", F.col("avg_cost").alias("avg_fifo_cost"))
    items = inv_mast.select("inv_mast_uid", "item_id", "item_desc").join(costs, "inv_mast_uid")
    j = j.join(items, "inv_mast_uid", "left")
    out = j.select(F.col("transfer_no").cast("string").alias("transfer_no"), "transfer_date", "unit_quantity",
                   "qty_to_transfer", "qty_transferred", "avg_fifo_cost", "item_id", "item_desc",
                   F.col("from_location_id").cast("string").alias("from_location_id"), "from_location",
                   F.col("to_location_id").cast("string").alias("to_location_id"), "to_location",
                   "planned_recpt_date", F.col("created_by").alias("hdr_created_by"), "line_created_by")
    return conform(out, TRANSFER_COLUMNS).distinct()


def transfer_lanes(transfers: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add states, touches and lane type of each directed from/to pair from a lane sheet."""
    sheet = lanes.select(F.col("`From ID`").alias("from_id"), F.col("`From Name`").alias("from_name"),
                         F.col("`From State`").alias("from_state"), F.col("`To ID`").alias("to_id"),
                         F.col("`To Name`").alias("to_name"), F.col("`To State`").alias("to_state"),
                         F.col("`Touches`").alias("touches"), F.col("`LANE TYPE`").alias("lane_type"))
    j = transfers.join(sheet, (transfers["from_location_id"] == sheet["from_id"])
                       & (transfers["to_location_id"] == sheet["to_id"]), "left")
    return conform(j, LANE_COLUMNS)


# ------------------------------------------------------------- monthly job
def refresh_inventory(spark: SparkSession, tables: Tables, base: str, as_of=INVENTORY_AS_OF) -> DataFrame:
    """Monthly inventory job.

    The snapshot at ``as_of`` replaces its month in the snapshot history, and
    the position of that month, with what was sold and received in it, replaces
    the month in the position table.  Closed months keep the quantities they
    were closed with; neither they nor their sales and receipts are read.
    Rerunning with the same ``as_of`` writes the same month with the same rows.
    """
    history_path, month = f"{base}/snapshot_history", month_window(as_of)
    write_partitions(inventory_snapshot_a(tables.inv_loc, tables.inv_mast, tables.locations, as_of), history_path, ["trans_date"])
    history = spark.read.schema(SNAPSHOT_COLUMNS).parquet(history_path).filter(F.col("trans_date") == as_date(month[0]))
    sales_a = sales_lines_a(tables.invoice_line, tables.oe_line, tables.locations, as_of=None, lookback_days=None)
    positions = MonthlyTable(spark, f"{base}/position", POSITION_COLUMNS, F.col("trans_date"))
    positions.write(inventory_position(history, sales_a, tables.po_line, tables.inv_mast, months=month), [str(month[0])[:7]])
    return conform(positions.read(), REFRESH_COLUMNS)


# ------------------------------------------------------------- jobs over a table root
def snapshot_at(spark: SparkSession, root: str, as_of=INVENTORY_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return inventory_snapshot_a(t.inv_loc, t.inv_mast, t.locations, as_of)


def run_item_average_cost(spark: SparkSession, root: str) -> DataFrame:
    return item_average_cost(Tables(spark, root).inv_mast)


def run_inventory_snapshot_a(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_at(spark, root)


def run_inventory_value_by_location(spark: SparkSession, root: str) -> DataFrame:
    return inventory_value_by_location(snapshot_at(spark, root))


def run_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sales_a = sales_lines_a(t.invoice_line, t.oe_line, t.locations, as_of=None, lookback_days=None)
    return inventory_position(snapshot_at(spark, root), sales_a, t.po_line, t.inv_mast,
                              months=month_window(INVENTORY_AS_OF))


def run_inventory_snapshot_b(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory_snapshot_b(t.b_whse_stock, t.b_vendor_part, INVENTORY_AS_OF, B_COMPANY, B_NO_STOCK)


def run_b_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sales_b = sales_lines_b(t.b_order_line, t.b_order_hdr, as_of=None, lookback_days=None)
    return inventory_position_b(run_inventory_snapshot_b(spark, root), sales_b, t.b_po_hdr, t.b_po_line,
                                month_window(INVENTORY_AS_OF), B_COMPANY)


def run_inventory_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_inventory(spark, Tables(spark, root), job_folder(spark, "inventory"))


# ------------------------------------------------------------- reference SQL (DuckDB)
_LAYER_SUM = "list_sum(list_filter(cost_layers, lambda x: x IS NOT NULL))"
_LAYER_N = "coalesce(len(list_filter(cost_layers, lambda x: x IS NOT NULL)), 0)"
# Round half up to cents with integer arithmetic, so the oracle is exact too.
_LAYER_2DP = (f"CASE WHEN {_LAYER_N} > 0 THEN CAST(CAST(((CAST({_LAYER_SUM} * 10000 AS HUGEINT) * 2 "
              f"+ 100 * {_LAYER_N}) // (200 * {_LAYER_N})) AS DECIMAL(38,0)) / 100 AS DECIMAL(19,4)) END")

ITEM_AVERAGE_COST_SQL = f"""
SELECT inv_mast_uid, item_id, CAST({_LAYER_N} AS INTEGER) AS layers,
       CASE WHEN {_LAYER_N} > 0 THEN CAST({_LAYER_SUM} AS DOUBLE) / {_LAYER_N} END AS avg_cost,
       {_LAYER_2DP} AS avg_cost_2dp
FROM inv_mast"""


def inventory_snapshot_a_sql(as_of: str = INVENTORY_AS_OF) -> str:
    return f"""
SELECT DISTINCT 'A' AS erp, CAST(il.location_id AS VARCHAR) AS location_id, l.location_name,
       m.product_group_id AS item_group, m.item_id, m.item_desc, il.supplier_part_no,
       m.purchase_pricing_unit AS unit_of_measure, m.avg_fifo_cost,
       CAST(il.qty_on_hand AS DOUBLE) AS qty_on_hand, CAST(il.qty_allocated AS DOUBLE) AS qty_allocated,
       CAST(il.qty_on_hand - il.qty_allocated AS DOUBLE) AS qty_available,
       CAST(date_trunc('month', DATE '{as_of}') AS DATE) AS trans_date
FROM inv_loc il
LEFT JOIN (SELECT *, {_LAYER_2DP} AS avg_fifo_cost FROM inv_mast) m ON m.inv_mast_uid = il.inv_mast_uid
LEFT JOIN locations l ON l.location_id = il.location_id
WHERE il.qty_on_hand > 0 OR il.qty_allocated > 0"""


INVENTORY_SNAPSHOT_A_SQL = inventory_snapshot_a_sql()

INVENTORY_VALUE_BY_LOCATION_SQL = f"""
SELECT location_id, location_name, count(*) AS items,
       CAST(sum(CAST(qty_on_hand AS DECIMAL(19,4))) AS DOUBLE) AS on_hand,
       CAST(sum(CASE WHEN qty_on_hand IS NOT NULL AND avg_fifo_cost IS NOT NULL
                     THEN CAST(qty_on_hand AS DECIMAL(19,4)) * avg_fifo_cost END) AS DOUBLE) AS value,
       count(*) FILTER (WHERE avg_fifo_cost IS NULL) AS unvalued
FROM ({INVENTORY_SNAPSHOT_A_SQL}) s GROUP BY location_id, location_name"""

_SALES_A_ALL_SQL = """
SELECT DISTINCT i.*, ol.taker, ol.cust_po_no, ol.required_date, ol.front_counter
FROM invoice_line i
JOIN (SELECT DISTINCT order_no, line_no, cust_po_no, required_date, taker, front_counter FROM oe_line) ol
  ON ol.order_no = i.order_no AND ol.line_no = i.oe_line_number
WHERE starts_with(i.gl_revenue_account_no, '4000') AND i.invoice_line_type = '0'
  AND i.invoice_adjustment_type = 'I'"""


def inventory_position_sql(snapshot_sql: str = INVENTORY_SNAPSHOT_A_SQL) -> str:
    # Distinct sales lines in the 36-column layout differ exactly when the
    # invoice line joined to its order line differs, so the distinct input
    # rows carry the same quantities.
    return f"""
WITH s AS ({snapshot_sql}),
sold AS (SELECT regexp_replace(CAST(sales_location_id AS VARCHAR), '^0+', '') AS location_id, item_id,
                CAST(date_trunc('month', invoice_date) AS DATE) AS m,
                sum(CAST(CAST(qty_requested AS DOUBLE) AS DECIMAL(19,4))) AS q
         FROM ({_SALES_A_ALL_SQL}) x GROUP BY 1, 2, 3),
recv AS (SELECT CAST(p.location_id AS VARCHAR) AS location_id, m.item_id,
                CAST(date_trunc('month', p.received_date) AS DATE) AS mo, sum(p.qty_received) AS q
         FROM (SELECT DISTINCT * FROM po_line WHERE received_date IS NOT NULL) p
         JOIN inv_mast m ON m.inv_mast_uid = p.inv_mast_uid GROUP BY 1, 2, 3)
SELECT s.*, CAST(coalesce(sold.q, 0) AS DOUBLE) AS qty_sold, CAST(coalesce(recv.q, 0) AS DOUBLE) AS qty_received
FROM s
LEFT JOIN sold ON sold.location_id = s.location_id AND sold.item_id = s.item_id AND sold.m = s.trans_date
LEFT JOIN recv ON recv.location_id = s.location_id AND recv.item_id = s.item_id AND recv.mo = s.trans_date"""


INVENTORY_POSITION_SQL = inventory_position_sql()

_B_VENDOR = ("CASE WHEN FST_ACQ_VNM_PY <> '' OR FST_ACQ_VNM_PY IS NULL THEN FST_ACQ_VNM_PY "
             "WHEN FST_ACQ_VNM_CY <> '' OR FST_ACQ_VNM_CY IS NULL THEN FST_ACQ_VNM_CY ELSE FST_ACQ_VNUM END")

INVENTORY_SNAPSHOT_B_SQL = f"""
WITH s AS (SELECT DISTINCT *, {_B_VENDOR} AS vendor, {sql_b_qty('ONHAND', 'DOUBLE')} AS q,
                  coalesce({sql_b_qty('QPSO_TOT', 'DOUBLE')} + {sql_b_qty('QPST_TOT', 'DOUBLE')}, 0) AS picks
           FROM b_whse_stock WHERE CO_NUM = '{B_COMPANY}' AND WHSE_NUM NOT IN ('', '13F'))
SELECT 'B' AS erp, s.WHSE_NUM AS location_id, WHSE_DESC AS location_name, PLINE_DESC AS item_group, s.PROD_NUM AS item_id,
       coalesce(PROD_DESC1, '') || ' ' || coalesce(PROD_DESC2, '') AS item_desc, coalesce(v.VPROD_NUM, '') AS supplier_part_no,
       PHY_UOM_CNT AS unit_of_measure, AVG_COST AS avg_fifo_cost, q AS qty_on_hand, picks AS qty_allocated,
       q - picks AS qty_available, CAST(date_trunc('month', DATE '{INVENTORY_AS_OF}') AS DATE) AS trans_date
FROM s LEFT JOIN (SELECT DISTINCT * FROM b_vendor_part) v
  ON v.CO_NUM = s.CO_NUM AND v.VEND_NUM = s.vendor AND v.WHSE_NUM = s.WHSE_NUM AND v.PROD_NUM = s.PROD_NUM
WHERE q <> 0"""

B_INVENTORY_POSITION_SQL = f"""
WITH sold AS (SELECT sales_location_id AS w, prod_num AS p, sum(CAST(qty_ordered AS DECIMAL(19,4))) AS q
              FROM ({sales_lines_b_sql(None)}) b
              WHERE date_trunc('month', invoice_date) = date_trunc('month', DATE '{INVENTORY_AS_OF}') GROUP BY 1, 2),
received AS (SELECT WHSE_NUM AS w, PROD_NUM AS p, sum({sql_b_qty('REC_QTY')}) AS q FROM (SELECT DISTINCT * FROM b_po_line) l
             WHERE strpos(ID, '!') > 0 AND split_part(ID, '!', 1) IN (
                SELECT ID FROM b_po_hdr WHERE CO_NUM = '{B_COMPANY}' AND starts_with(REC_DATE, '{INVENTORY_AS_OF[:8]}'))
             GROUP BY 1, 2)
SELECT erp, location_id AS whse_num, location_name AS whse_desc, item_group AS prod_category, item_id AS prod_num,
       item_desc AS prod_desc, supplier_part_no AS vend_prod_num, unit_of_measure AS phy_uom_cnt, avg_fifo_cost AS avg_cost,
       qty_on_hand, qty_allocated, qty_available, trans_date, CAST(coalesce(sold.q, 0) AS DOUBLE) AS qty_sold,
       CAST(coalesce(received.q, 0) AS DOUBLE) AS qty_received
FROM ({INVENTORY_SNAPSHOT_B_SQL}) s
LEFT JOIN sold ON sold.w = location_id AND sold.p = item_id
LEFT JOIN received ON received.w = location_id AND received.p = item_id"""

INVENTORY_REFRESH_SQL = (f"SELECT location_id, item_id, qty_on_hand, qty_available, trans_date, qty_sold, "
                         f"qty_received FROM ({INVENTORY_POSITION_SQL}) p")


def replace_snapshot_months(batch: DataFrame, path: str) -> DataFrame:
    """Rewrite only the month partitions present in ``batch``; other months stay.

    Applying the same batch twice gives the same table.
    """
    write_partitions(conform(batch, SNAPSHOT_COLUMNS), path, ["trans_date"])
    return conform(batch.sparkSession.read.parquet(path), SNAPSHOT_COLUMNS)
