"""Incremental refresh jobs for invoices, sales and purchases.

Each run takes the rows of a lookback window ending at ``as_of`` as the
batch and merges it into per-source history by its document key (all history
rows of a batch document go, the batch rows come in).  Then it brings the
merged reporting tables up to date in two locations.  Histories and reporting
tables are stored by month, and only months that the batch or the rows it
replaces fall in are computed and written again.  A rerun with the same
``as_of`` leaves every table as it was.  The first run loads everything dated
before the window.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.dates import as_date, as_timestamp, repair_dates
from erpflow.operators.incremental import replace_by_key
from erpflow.operators.reshape import conform
from erpflow.plans.common import AS_OF, B_COMPANY, EXCLUDED_CUSTOMER, INVOICE_COLUMNS, SALES_COLUMNS
from erpflow.plans.invoices import MANAGEMENT_COLUMNS, invoices_by_management, invoices_merged, one_header_per_id
from erpflow.plans.purchasing import PURCHASE_COLUMNS, PURCHASES_MERGED_COLUMNS, purchase_lines_a, purchases_merged
from erpflow.plans.sales import B_SALES_COLUMNS, sales_lines_a, sales_lines_b, sales_merged
from erpflow.session import job_folder
from erpflow.sources.io import VersionedTable, run_together
from erpflow.sources.monthly import MonthlyTable, publish_months
from erpflow.sources.schemas import TABLE_SCHEMAS
from erpflow.sources.tables import Tables


def window_start(as_of, lookback_days: int) -> str:
    return (dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=lookback_days)).isoformat(sep=" ")


def reporting_pair(spark: SparkSession, base: str, name: str, columns: str, date: str) -> list[MonthlyTable]:
    return [MonthlyTable(spark, f"{base}/{place}/{name}", columns, F.col(date)) for place in ("reporting", "shared")]


# ------------------------------------------------------------- invoices
def _a_dated(invoice_line: DataFrame, start=None, end=None) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("invoice_date") >= as_timestamp(start))
    if end is not None:
        cond = cond & (F.col("invoice_date") <= as_timestamp(end))
    return invoice_line.filter(cond)


def _b_dated(b_order_hdr: DataFrame, start=None, end=None) -> DataFrame:
    d = repair_dates("INV_DATE")
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= as_date(start))
    if end is not None:
        cond = cond & (d <= as_date(end))
    return b_order_hdr.filter(cond)


def invoice_histories(spark: SparkSession, base: str) -> tuple[MonthlyTable, MonthlyTable]:
    return (MonthlyTable(spark, f"{base}/history/invoice_lines_a", TABLE_SCHEMAS["invoice_line"], F.col("invoice_date")),
            MonthlyTable(spark, f"{base}/history/invoice_headers_b", TABLE_SCHEMAS["b_order_hdr"], repair_dates("INV_DATE")))


def mapping_changed(locations: DataFrame, used: VersionedTable) -> bool:
    """Whether branches were mapped anew since the last run; keeps the mapping for the next one."""
    same = used.exists() and used.read().exceptAll(locations).isEmpty() and locations.exceptAll(used.read()).isEmpty()
    if not same:
        used.write(locations)
    return not same


def refresh_invoices(spark: SparkSession, tables: Tables, base: str, as_of=AS_OF, lookback_days: int = 60,
                     excluded_customer: str | None = EXCLUDED_CUSTOMER) -> DataFrame:
    """Invoice job: A lines replaced by invoice_no, B headers by ID (one batch
    row per ID); merged and management-mapped tables brought up to date.  A
    changed branch mapping applies to all months."""
    start = window_start(as_of, lookback_days)
    a_hist, b_hist = invoice_histories(spark, base)
    a_months, b_months = run_together(
        lambda: a_hist.replace_by_key(_a_dated(tables.invoice_line, start, as_of), ["invoice_no"]),
        lambda: b_hist.replace_by_key(one_header_per_id(_b_dated(tables.b_order_hdr, start, as_of)), ["ID"]))
    months = sorted({*a_months, *b_months})
    merged = reporting_pair(spark, base, "invoices", INVOICE_COLUMNS, "invoice_date")
    mapped = reporting_pair(spark, base, "invoices_by_management", MANAGEMENT_COLUMNS, "invoice_date")

    def map_to_management() -> None:
        remap = mapping_changed(tables.locations, VersionedTable(spark, f"{base}/history/branch_mapping"))
        publish_months(lambda m: invoices_by_management(merged[0].read(m), tables.locations), mapped, None if remap else months)

    publish_months(lambda m: invoices_merged(a_hist.read(m), b_hist.read(m), excluded_customer), merged, months, then=map_to_management)
    return mapped[0].read()


def first_invoice_load(spark: SparkSession, tables: Tables, base: str, as_of=AS_OF, lookback_days: int = 60) -> None:
    """Initial histories: every row dated before the first window."""
    start = window_start(as_of, lookback_days)
    a_hist, b_hist = invoice_histories(spark, base)
    run_together(lambda: a_hist.write(tables.invoice_line.filter(F.col("invoice_date") < as_timestamp(start))),
                 lambda: b_hist.write(one_header_per_id(tables.b_order_hdr.filter(repair_dates("INV_DATE") < as_date(start)))))


# ------------------------------------------------------------- sales
def sales_histories(spark: SparkSession, base: str) -> tuple[MonthlyTable, MonthlyTable]:
    return (MonthlyTable(spark, f"{base}/history/sales_a", SALES_COLUMNS, F.col("invoice_date")),
            MonthlyTable(spark, f"{base}/history/sales_b", B_SALES_COLUMNS, F.col("invoice_date")))


def refresh_sales(spark: SparkSession, tables: Tables, base: str, as_of=AS_OF, lookback_days: int = 60,
                  company: str = B_COMPANY) -> DataFrame:
    """Sales job: both sources' recent lines replace their invoices in per-source
    history (B batch rows once each); the merged table is brought up to date."""
    a_hist, b_hist = sales_histories(spark, base)
    a_batch = sales_lines_a(tables.invoice_line, tables.oe_line, tables.locations, as_of, lookback_days)
    b_batch = sales_lines_b(tables.b_order_line, tables.b_order_hdr, str(as_of)[:10], lookback_days, company)
    merge = partial(replace_by_key, skip_loaded_null_keys=True)
    a_months, b_months = run_together(lambda: a_hist.replace_by_key(a_batch, ["invoice_no"], merge),
                                      lambda: b_hist.replace_by_key(b_batch, ["invoice_no"], merge))
    # Each history holds distinct lines (batches replace whole invoices and an
    # already stored NULL-invoice line is not added twice), and the sources
    # differ in company, so the union needs no distinct.
    return publish_months(lambda m: sales_merged(a_hist.read(m), b_hist.read(m)),
                          reporting_pair(spark, base, "sales", SALES_COLUMNS, "invoice_date"), sorted({*a_months, *b_months}))


def first_sales_load(spark: SparkSession, tables: Tables, base: str, as_of=AS_OF, lookback_days: int = 60,
                     company: str = B_COMPANY) -> None:
    start = window_start(as_of, lookback_days)
    a = sales_lines_a(tables.invoice_line, tables.oe_line, tables.locations, as_of=None, lookback_days=None)
    b = sales_lines_b(tables.b_order_line, tables.b_order_hdr, as_of=None, lookback_days=None, company=company)
    a_hist, b_hist = sales_histories(spark, base)
    run_together(lambda: a_hist.write(a.filter(F.col("invoice_date") < as_timestamp(start))),
                 lambda: b_hist.write(b.filter(F.col("invoice_date") < as_timestamp(start))))


# ------------------------------------------------------------- purchases
PURCHASES_REFRESH_COLUMNS = ("company string, po_no bigint, line_no bigint, vendor_id bigint, prod_num string, "
                             "qty_ordered double, qty_received double, order_date date")


def purchase_history(spark: SparkSession, base: str) -> MonthlyTable:
    return MonthlyTable(spark, f"{base}/history/purchases_a", PURCHASE_COLUMNS, F.col("order_date"))


def refresh_purchases(spark: SparkSession, tables: Tables, base: str, as_of=AS_OF, lookback_days: int = 60) -> DataFrame:
    """Purchasing job: recent A lines replace their whole purchase orders in history;
    the merged purchases table is brought up to date."""
    hist = purchase_history(spark, base)
    months = hist.replace_by_key(purchase_lines_a(tables.po_line, tables.inv_mast, tables.locations, as_of, lookback_days), ["po_no"])
    merged = publish_months(lambda m: purchases_merged(hist.read(m).distinct()),
                            reporting_pair(spark, base, "purchases", PURCHASES_MERGED_COLUMNS, "order_date"), months)
    return conform(merged, PURCHASES_REFRESH_COLUMNS)


def first_purchases_load(spark: SparkSession, tables: Tables, base: str, as_of=AS_OF, lookback_days: int = 60) -> None:
    start = window_start(as_of, lookback_days)
    lines = purchase_lines_a(tables.po_line, tables.inv_mast, tables.locations, as_of=None, lookback_days=None)
    purchase_history(spark, base).write(lines.filter(F.col("order_date") < as_date(start)))


# ------------------------------------------------------------- jobs over a table root
def run_invoice_refresh(spark: SparkSession, root: str) -> DataFrame:
    t, base = Tables(spark, root), job_folder(spark, "invoice_refresh")
    first_invoice_load(spark, t, base)
    return refresh_invoices(spark, t, base)


def run_sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    t, base = Tables(spark, root), job_folder(spark, "sales_refresh")
    first_sales_load(spark, t, base)
    return refresh_sales(spark, t, base)


def run_purchases_refresh(spark: SparkSession, root: str) -> DataFrame:
    t, base = Tables(spark, root), job_folder(spark, "purchases_refresh")
    first_purchases_load(spark, t, base)
    return refresh_purchases(spark, t, base)


# ------------------------------------------------------------- reference SQL (DuckDB)
def _shadow(sql: str, views: dict[str, str]) -> str:
    """Run ``sql`` with some tables replaced by filtered versions of themselves."""
    ctes = ", ".join(f"{name} AS ({body})" for name, body in views.items())
    return f"WITH {ctes} SELECT * FROM ({sql}) q"


def _refresh_sqls():
    from erpflow.plans import purchasing, sales
    from erpflow.plans.common import sql_b_date
    from erpflow.plans.invoices import INVOICES_BY_MANAGEMENT_SQL

    inv = _shadow(INVOICES_BY_MANAGEMENT_SQL, {
        "invoice_line": f"SELECT * FROM main.invoice_line WHERE invoice_date <= TIMESTAMP '{AS_OF}'",
        "b_order_hdr": f"SELECT * FROM main.b_order_hdr WHERE {sql_b_date('INV_DATE')} <= DATE '{AS_OF[:10]}'",
    })
    sal = sales.sales_merged_sql(None)
    cols = ", ".join(c.strip().split(" ")[0] for c in PURCHASES_REFRESH_COLUMNS.split(", "))
    pur = f"SELECT DISTINCT {cols} FROM ({purchasing.purchase_lines_a_sql(AS_OF, None)}) p"
    return inv, sal, pur


INVOICE_REFRESH_SQL, SALES_REFRESH_SQL, PURCHASES_REFRESH_SQL = _refresh_sqls()
