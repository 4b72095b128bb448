"""Sales datasets: invoiced lines of both sources in one 36-column layout,
their merged reporting table, and monthly, pivoted and per-location reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.columns import blank_to_zero, decode_labels, key_prefix, substring_field
from erpflow.functions.dates import at_midnight, date_lookback, lookback, repair_dates
from erpflow.operators.reshape import conform, monthly_pivot, top_per_group
from erpflow.plans.common import (AS_OF, AS_OF_DATE, B_COMPANY, PIVOT_MONTHS, SALES_COLUMNS, sql_b_date,
                                  sql_b_qty)
from erpflow.session import job_folder
from erpflow.sources.io import publish
from erpflow.sources.tables import Tables

# Front-counter flag of an A order and the channel it stands for.
TRANS_DESC = {"Y": "FRONT COUNTER", "N": "DELIVERY"}

B_SALES_COLUMNS = SALES_COLUMNS.replace("profit_amount decimal(20,4)", "profit_amount decimal(19,4)")


def sales_lines_a(invoice_line: DataFrame, oe_line: DataFrame, locations: DataFrame,
                  as_of=AS_OF, lookback_days: int | None = 60) -> DataFrame:
    """Invoiced A revenue lines (account '4000...', line type '0', adjustment
    'I') that have an order line, with customer, item and branch detail.

    ``lookback_days=None`` takes every date up to ``as_of`` (history loads).
    The order lines are reduced to one row per (order, line) before the
    join, which lets the join reuse that shuffle.
    """
    cond = (F.col("gl_revenue_account_no").startswith("4000") & (F.col("invoice_line_type") == "0")
            & (F.col("invoice_adjustment_type") == "I"))
    if lookback_days is not None:
        cond = cond & lookback("invoice_date", as_of, lookback_days)
    elif as_of is not None:
        cond = cond & (F.col("invoice_date") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    inv = invoice_line.filter(cond)
    ol = (oe_line.select("order_no", F.col("line_no").alias("oe_line_number"), "cust_po_no",
                         "required_date", "taker", "front_counter")
          .dropDuplicates(["order_no", "oe_line_number"]))
    loc = locations.select(F.col("location_id").alias("sales_location_id"),
                           F.col("location_name").alias("sales_location_name"))
    j = inv.join(ol, ["order_no", "oe_line_number"], "inner").join(loc, "sales_location_id", "left")
    out = j.select(
        F.lit("A").alias("company"), F.col("class_1id").alias("customer_type"), "customer_id",
        "customer_name", F.col("bill2_city").alias("customer_city"),
        F.col("bill2_state").alias("customer_state"), F.col("taker").alias("created_by"),
        F.lit(None).cast("string").alias("created_by_name"), "cust_po_no", "order_no",
        F.col("oe_line_number").alias("line_no"), F.col("item_id").alias("prod_num"),
        F.col("item_desc").alias("prod_desc"), F.col("product_group_id").alias("prod_group"),
        "unit_of_measure", F.col("qty_requested").alias("qty_ordered"), "qty_shipped", "unit_price",
        "extended_price", (F.col("extended_price") - F.col("cogs_amount")).alias("profit_amount"),
        "cogs_amount", "tax_amount", F.col("amount_paid").alias("paid_amount"),
        F.col("total_sales").alias("invoice_amount"), "invoice_date", "invoice_no",
        "gl_revenue_account_no", F.col("sales_location_id").cast("string").alias("sales_location_id"),
        "sales_location_name", "branch_id", F.col("branch_description").alias("branch_name"),
        F.col("front_counter").alias("trans_type"),
        decode_labels("front_counter", TRANS_DESC).alias("trans_desc"),
        "order_date", "ship_date", "required_date")
    # With the line number still a number, distinct keeps to the join's partitioning.
    numbered = SALES_COLUMNS.replace("line_no string", "line_no bigint")
    return conform(conform(out, numbered).distinct(), SALES_COLUMNS)


def _dec4(c):
    return F.col(c).cast("decimal(18,4)")


def sales_lines_b(b_order_line: DataFrame, b_order_hdr: DataFrame, as_of=AS_OF_DATE,
                  lookback_days: int | None = 60, company: str = B_COMPANY) -> DataFrame:
    """Order-history lines of one B company with their header (ID before '!').

    Both tables are scoped to the company before the join.  Quantities are
    text: '' is 0 and anything unparseable NULL.  Amounts extend by the
    shipped quantity in exact decimals.
    """
    lines = (b_order_line.filter(F.col("CO_NUM") == company)
             .withColumn("__hid", key_prefix("ID", sep="!")).filter(F.col("__hid").isNotNull())
             .select("__hid", "SEQ_NUM", "PROD_NUM", "UN_MEAS",
                     blank_to_zero("ORD_QTY").alias("__ord_qty"), blank_to_zero("SHP_QTY").alias("__shp_qty"),
                     "NET_PRICE", "PROFIT_EXT", "ACCT_COST", "MISC_GL", "WHSE_NUM"))
    hdr = b_order_hdr.filter(F.col("CO_NUM") == company).withColumn("__inv", repair_dates("INV_DATE"))
    if lookback_days is not None:
        hdr = hdr.filter(date_lookback("__inv", as_of, lookback_days))
    elif as_of is not None:
        hdr = hdr.filter(F.col("__inv") <= F.lit(str(as_of)[:10]).cast("date"))
    j = lines.join(hdr, lines["__hid"] == hdr["ID"], "inner")
    shp = F.col("__shp_qty")
    out = j.select(
        F.lit("B").alias("company"), F.col("CUST_TYPE").alias("customer_type"),
        F.col("CUST_NUM").alias("customer_id"), F.col("CUST_DESC").alias("customer_name"),
        F.lit(None).cast("string").alias("customer_city"), F.lit(None).cast("string").alias("customer_state"),
        F.col("USER_ID").alias("created_by"), F.lit(None).cast("string").alias("created_by_name"),
        F.col("CUST_PO_NUM").alias("cust_po_no"), F.col("ORD_NUM").alias("order_no"),
        F.col("SEQ_NUM").alias("line_no"), F.col("PROD_NUM").alias("prod_num"),
        F.lit(None).cast("string").alias("prod_desc"), F.lit(None).cast("string").alias("prod_group"),
        F.col("UN_MEAS").alias("unit_of_measure"), F.col("__ord_qty").alias("qty_ordered"),
        shp.alias("qty_shipped"), F.col("NET_PRICE").alias("unit_price"),
        (_dec4("NET_PRICE") * shp.cast("decimal(18,4)")).alias("extended_price"),
        F.col("PROFIT_EXT").alias("profit_amount"),
        (_dec4("ACCT_COST") * shp.cast("decimal(18,4)")).alias("cogs_amount"),
        (F.col("INV_AMT") - F.col("TOT_ORD_DOL")).alias("tax_amount"),
        F.col("TOT_ORD_DOL").alias("paid_amount"), F.col("INV_AMT").alias("invoice_amount"),
        at_midnight("__inv").alias("invoice_date"), F.col("INV_NUM").alias("invoice_no"),
        substring_field("MISC_GL", 14, 17).alias("gl_revenue_account_no"),
        F.col("WHSE_NUM").alias("sales_location_id"), F.col("SEL_WHSE").alias("sales_location_name"),
        F.col("SHIP_VIA_NUM").alias("branch_id"), F.lit(None).cast("string").alias("branch_name"),
        F.lit(None).cast("string").alias("trans_type"), F.lit(None).cast("string").alias("trans_desc"),
        at_midnight(repair_dates("ORD_DATE")).alias("order_date"),
        at_midnight(repair_dates("PCK_DATE")).alias("ship_date"),
        at_midnight(repair_dates("REQ_DATE")).alias("required_date"))
    return conform(out, B_SALES_COLUMNS).distinct()


def sales_merged(a_lines: DataFrame, b_lines: DataFrame) -> DataFrame:
    """Both sources' lines under one schema.  Each part is already distinct and
    the parts differ in ``company``, so the union needs no further shuffle."""
    return conform(a_lines, SALES_COLUMNS).unionByName(conform(b_lines, SALES_COLUMNS))


def _qty_exact(c: str = "qty_shipped"):
    # Quantities carry at most 4 decimals: summing them as decimals makes the
    # total independent of row order, then it is published as a double.
    return F.col(c).cast("decimal(19,4)")


def sales_monthly_totals(sales: DataFrame) -> DataFrame:
    """Sales amount, units and lines per company, product and calendar month."""
    g = (sales.filter(F.col("invoice_date").isNotNull())
         .groupBy("company", "prod_num", F.year("invoice_date").alias("year"),
                  F.month("invoice_date").alias("month"))
         .agg(F.sum("extended_price").alias("sales"), F.sum(_qty_exact()).cast("double").alias("units"),
              F.count("*").alias("lines")))
    return conform(g, "company string, prod_num string, year int, month int, sales decimal(29,4), "
                      "units double, lines bigint")


def pivot_columns(months: Sequence[str] = PIVOT_MONTHS) -> str:
    return ", ".join([f"sales_{m} decimal(29,4)" for m in months] + [f"units_{m} double" for m in months])


def sales_pivot_monthly(sales: DataFrame, months: Sequence[str] = PIVOT_MONTHS) -> DataFrame:
    """One row per company and product with sales and units per listed month.

    Every line counts, equal ones included, and empty months are 0 (one
    aggregate of conditional sums, see ``operators.reshape.monthly_pivot``).
    """
    g = monthly_pivot(sales, ["company", "prod_num"], "invoice_date",
                      {"sales": (F.col("extended_price"), "decimal(29,4)"),
                       "units": (_qty_exact(), "double")}, months)
    return conform(g, "company string, prod_num string, " + pivot_columns(months))


def top_customer_per_location(sales: DataFrame) -> DataFrame:
    """Customer with the highest sales per company and selling location.

    Sales are summed per customer first; the best customer per location is
    then an aggregate (ties: smallest customer_id, NULL last), so a location
    holding most of the rows is combined map-side, not sorted in one task.
    """
    per_customer = (sales.groupBy("company", "sales_location_id", "customer_id")
                    .agg(F.coalesce(F.sum("extended_price"), F.lit(0).cast("decimal(29,4)")).alias("sales")))
    best = top_per_group(per_customer, ["company", "sales_location_id"],
                         [("sales", True, True), ("customer_id", False, True)], ["customer_id", "sales"])
    return conform(best, "company string, sales_location_id string, customer_id string, sales decimal(29,4)")


# ------------------------------------------------------------- jobs over a table root
def merged_sales_at(spark: SparkSession, root: str, lookback_days: int | None = 60) -> DataFrame:
    """Merged sales lines; ``lookback_days=None`` covers the whole history up to the run date."""
    t = Tables(spark, root)
    return sales_merged(sales_lines_a(t.invoice_line, t.oe_line, t.locations, lookback_days=lookback_days),
                        sales_lines_b(t.b_order_line, t.b_order_hdr, lookback_days=lookback_days))


def run_sales_lines_a(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_lines_a(t.invoice_line, t.oe_line, t.locations)


def run_sales_lines_b(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_lines_b(t.b_order_line, t.b_order_hdr)


def run_sales_merged(spark: SparkSession, root: str) -> DataFrame:
    """Merged sales, published to two target locations from one computation."""
    base = job_folder(spark, "sales_merged")
    return publish(merged_sales_at(spark, root), [f"{base}/reporting", f"{base}/shared"])


def run_sales_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales_monthly_totals(merged_sales_at(spark, root, lookback_days=None))


def run_sales_pivot_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sales_pivot_monthly(merged_sales_at(spark, root, lookback_days=None))


def run_top_customer_per_location(spark: SparkSession, root: str) -> DataFrame:
    return top_customer_per_location(merged_sales_at(spark, root, lookback_days=None))


# ------------------------------------------------------------- reference SQL (DuckDB)
def sales_lines_a_sql(lookback_days: int | None = 60) -> str:
    period = (f"AND i.invoice_date >= TIMESTAMP '{AS_OF}' - INTERVAL {lookback_days} DAY "
              if lookback_days is not None else "")
    return f"""
WITH ol AS (SELECT DISTINCT order_no, line_no, cust_po_no, required_date, taker, front_counter FROM oe_line)
SELECT DISTINCT 'A' AS company, i.class_1id AS customer_type, i.customer_id, i.customer_name,
       i.bill2_city AS customer_city, i.bill2_state AS customer_state, ol.taker AS created_by,
       CAST(NULL AS VARCHAR) AS created_by_name, ol.cust_po_no, i.order_no,
       CAST(i.oe_line_number AS VARCHAR) AS line_no, i.item_id AS prod_num, i.item_desc AS prod_desc,
       i.product_group_id AS prod_group, i.unit_of_measure, CAST(i.qty_requested AS DOUBLE) AS qty_ordered,
       CAST(i.qty_shipped AS DOUBLE) AS qty_shipped, i.unit_price, i.extended_price,
       CAST(i.extended_price - i.cogs_amount AS DECIMAL(20,4)) AS profit_amount, i.cogs_amount,
       i.tax_amount, i.amount_paid AS paid_amount, i.total_sales AS invoice_amount, i.invoice_date,
       i.invoice_no, i.gl_revenue_account_no, CAST(i.sales_location_id AS VARCHAR) AS sales_location_id,
       l.location_name AS sales_location_name, i.branch_id, i.branch_description AS branch_name,
       ol.front_counter AS trans_type,
       CASE ol.front_counter WHEN 'Y' THEN 'FRONT COUNTER' WHEN 'N' THEN 'DELIVERY' END AS trans_desc,
       i.order_date, i.ship_date, ol.required_date
FROM invoice_line i
JOIN ol ON ol.order_no = i.order_no AND ol.line_no = i.oe_line_number
LEFT JOIN locations l ON l.location_id = i.sales_location_id
WHERE starts_with(i.gl_revenue_account_no, '4000') AND i.invoice_line_type = '0'
  AND i.invoice_adjustment_type = 'I'
  {period}AND i.invoice_date <= TIMESTAMP '{AS_OF}'"""


def sales_lines_b_sql(lookback_days: int | None = 60) -> str:
    period = (f"h.inv_d BETWEEN DATE '{AS_OF_DATE}' - INTERVAL {lookback_days} DAY AND DATE '{AS_OF_DATE}'"
              if lookback_days is not None else f"h.inv_d <= DATE '{AS_OF_DATE}'")
    return f"""
WITH l AS (SELECT *, split_part(ID, '!', 1) AS hid FROM b_order_line WHERE CO_NUM = '{B_COMPANY}' AND strpos(ID, '!') > 0),
h AS (SELECT *, {sql_b_date('INV_DATE')} AS inv_d FROM b_order_hdr WHERE CO_NUM = '{B_COMPANY}')
SELECT DISTINCT 'B' AS company, h.CUST_TYPE AS customer_type, h.CUST_NUM AS customer_id,
       h.CUST_DESC AS customer_name, CAST(NULL AS VARCHAR) AS customer_city, CAST(NULL AS VARCHAR) AS customer_state,
       h.USER_ID AS created_by, CAST(NULL AS VARCHAR) AS created_by_name, h.CUST_PO_NUM AS cust_po_no,
       h.ORD_NUM AS order_no, l.SEQ_NUM AS line_no, l.PROD_NUM AS prod_num, CAST(NULL AS VARCHAR) AS prod_desc,
       CAST(NULL AS VARCHAR) AS prod_group, l.UN_MEAS AS unit_of_measure,
       CAST({sql_b_qty('l.ORD_QTY')} AS DOUBLE) AS qty_ordered, CAST({sql_b_qty('l.SHP_QTY')} AS DOUBLE) AS qty_shipped,
       l.NET_PRICE AS unit_price, CAST(l.NET_PRICE * {sql_b_qty('l.SHP_QTY')} AS DECIMAL(19,4)) AS extended_price,
       l.PROFIT_EXT AS profit_amount, CAST(l.ACCT_COST * {sql_b_qty('l.SHP_QTY')} AS DECIMAL(19,4)) AS cogs_amount,
       CAST(h.INV_AMT - h.TOT_ORD_DOL AS DECIMAL(19,4)) AS tax_amount, h.TOT_ORD_DOL AS paid_amount,
       h.INV_AMT AS invoice_amount, CAST(h.inv_d AS TIMESTAMP) AS invoice_date, h.INV_NUM AS invoice_no,
       substring(l.MISC_GL, 14, 17) AS gl_revenue_account_no, l.WHSE_NUM AS sales_location_id,
       h.SEL_WHSE AS sales_location_name, h.SHIP_VIA_NUM AS branch_id, CAST(NULL AS VARCHAR) AS branch_name,
       CAST(NULL AS VARCHAR) AS trans_type, CAST(NULL AS VARCHAR) AS trans_desc,
       CAST({sql_b_date('h.ORD_DATE')} AS TIMESTAMP) AS order_date,
       CAST({sql_b_date('h.PCK_DATE')} AS TIMESTAMP) AS ship_date,
       CAST({sql_b_date('h.REQ_DATE')} AS TIMESTAMP) AS required_date
FROM l JOIN h ON l.hid = h.ID
WHERE {period}"""


def sales_merged_sql(lookback_days: int | None = 60) -> str:
    return f"""
SELECT * FROM ({sales_lines_a_sql(lookback_days)}) a
UNION
SELECT * REPLACE (CAST(profit_amount AS DECIMAL(20,4)) AS profit_amount) FROM ({sales_lines_b_sql(lookback_days)}) b"""


SALES_LINES_A_SQL = sales_lines_a_sql()
SALES_LINES_B_SQL = sales_lines_b_sql()
SALES_MERGED_SQL = sales_merged_sql()
SALES_HISTORY_SQL = sales_merged_sql(None)

SALES_MONTHLY_TOTALS_SQL = f"""
SELECT company, prod_num, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(sum(extended_price) AS DECIMAL(29,4)) AS sales,
       CAST(sum(CAST(qty_shipped AS DECIMAL(19,4))) AS DOUBLE) AS units, count(*) AS lines
FROM ({SALES_HISTORY_SQL}) s WHERE invoice_date IS NOT NULL
GROUP BY company, prod_num, year(invoice_date), month(invoice_date)"""


def _pivot_sql(months: Sequence[str] = PIVOT_MONTHS) -> str:
    cells = [f"CAST(coalesce(sum(extended_price) FILTER (WHERE strftime(invoice_date, '%Y_%m') = '{m}'), 0) "
             f"AS DECIMAL(29,4)) AS sales_{m}" for m in months]
    cells += [f"CAST(coalesce(sum(CAST(qty_shipped AS DECIMAL(19,4))) FILTER (WHERE strftime(invoice_date, '%Y_%m') = '{m}'), 0) "
              f"AS DOUBLE) AS units_{m}" for m in months]
    in_list = ", ".join(f"'{m}'" for m in months)
    return (f"SELECT company, prod_num, {', '.join(cells)} FROM ({SALES_HISTORY_SQL}) s "
            f"WHERE strftime(invoice_date, '%Y_%m') IN ({in_list}) GROUP BY company, prod_num")


SALES_PIVOT_MONTHLY_SQL = _pivot_sql()

TOP_CUSTOMER_PER_LOCATION_SQL = f"""
WITH c AS (SELECT company, sales_location_id, customer_id,
                  CAST(coalesce(sum(extended_price), 0) AS DECIMAL(29,4)) AS sales
           FROM ({SALES_HISTORY_SQL}) s GROUP BY company, sales_location_id, customer_id)
SELECT company, sales_location_id, customer_id, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY company, sales_location_id
                               ORDER BY sales DESC, customer_id ASC NULLS LAST) AS rn FROM c) r
WHERE rn = 1"""


# ------------------------------------------------------------- service level
def fill_rate_monthly(invoice_line: DataFrame) -> DataFrame:
    """Requested and shipped quantity and their ratio per selling location and invoice month.

    Each distinct invoice line counts once; the rate is NULL when nothing was
    requested.  Computed as one aggregate over the A invoice lines.
    """
    lines = invoice_line.select("invoice_no", "oe_line_number", "sales_location_id", "invoice_date",
                                "qty_requested", "qty_shipped").distinct()
    g = (lines.groupBy("sales_location_id", F.trunc(F.col("invoice_date").cast("date"), "month").alias("month"))
         .agg(F.count("*").alias("lines"), F.sum("qty_requested").alias("requested"),
              F.sum("qty_shipped").alias("shipped")))
    g = g.withColumn("fill_rate", F.when(F.col("requested") != 0,
                                         (F.col("shipped") / F.col("requested")).cast("decimal(12,6)")))
    return conform(g, "sales_location_id bigint, month date, lines bigint, requested decimal(29,4), "
                      "shipped decimal(29,4), fill_rate decimal(12,6)")


def run_fill_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    return fill_rate_monthly(Tables(spark, root).invoice_line)


FILL_RATE_MONTHLY_SQL = """
WITH l AS (SELECT DISTINCT invoice_no, oe_line_number, sales_location_id, invoice_date, qty_requested, qty_shipped
           FROM invoice_line)
SELECT sales_location_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(qty_requested) AS DECIMAL(29,4)) AS requested, CAST(sum(qty_shipped) AS DECIMAL(29,4)) AS shipped,
       CASE WHEN sum(qty_requested) <> 0
            THEN CAST(CAST(sum(qty_shipped) AS DECIMAL(38,10)) / sum(qty_requested) AS DECIMAL(12,6)) END AS fill_rate
FROM l GROUP BY 1, 2"""
