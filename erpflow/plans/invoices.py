"""Invoice datasets: staging extracts of both sources, the merged invoice table
(net sales and cost per invoice), management mapping, history merges, purge
and load checks, and reports over the merged table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.functions.columns import key_prefix, substring_field
from erpflow.functions.dates import (as_timestamp, at_midnight, date_is_invalid,
                                     date_lookback, lookback, month_start, repair_dates, strict_date)
from erpflow.operators.incremental import (batch_landed, delete_where, key_retention, purge_impact,
                                           replace_by_key)
from erpflow.operators.joins import normalized_key_join
from erpflow.operators.reshape import conform
from erpflow.plans.common import (AS_OF, AS_OF_DATE, EXCLUDED_CUSTOMER, EXCLUDED_CUSTOMERS,
                                  EXCLUDED_WAREHOUSES, GL_ACCOUNT, INVOICE_COLUMNS, PURGE_CUTOFF,
                                  sql_b_date)
from erpflow.session import job_folder
from erpflow.sources.io import VersionedTable
from erpflow.sources.tables import Tables

INVOICE_LINE_A_COLUMNS = (
    "invoice_no string, order_no string, oe_line_number bigint, invoice_date timestamp_ntz, "
    "order_date timestamp_ntz, branch_id string, branch_description string, customer_name string, "
    "class_1id string, total_sales decimal(19,4), freight decimal(19,4), tax_amount decimal(19,4), "
    "cogs_amount decimal(19,4), gl_revenue_account_no string, invoice_line_type string, "
    "invoice_adjustment_type string, rebilled_flag string, memo_amount decimal(19,4)"
)
INVOICE_HEADER_B_COLUMNS = (
    "company string, order_no string, invoice_no string, invoice_date date, order_date date, "
    "branch_id string, customer_id string, customer_type string, customer_name string, "
    "merch_amt decimal(19,4), inv_amt decimal(19,4), tot_cost decimal(19,4)"
)
MANAGEMENT_COLUMNS = INVOICE_COLUMNS + (
    ", region string, director string, manager string, state string, time_zone string")
B_HEADER_HISTORY_COLUMNS = (
    "ID string, CO_NUM string, ORD_NUM string, INV_NUM string, CUST_NUM string, "
    "INV_AMT decimal(19,4), MERCH_AMT decimal(19,4), TOT_COST decimal(19,4), "
    "INV_DATE string, ORD_DATE string"
)
B_DATE_COLUMNS = ("ORD_DATE", "INV_DATE", "PCK_DATE", "REQ_DATE")


def _has_invoice(c="INV_NUM"):
    return F.col(c).isNotNull() & (F.col(c) != "")


# ------------------------------------------------------------- staging extracts
def invoice_lines_a(invoice_line: DataFrame, as_of=AS_OF, lookback_days: int = 60) -> DataFrame:
    """Recent A revenue lines (account starting '4000') with the header's memo amount."""
    recent = invoice_line.filter(F.col("gl_revenue_account_no").startswith("4000")
                                 & lookback("invoice_date", as_of, lookback_days))
    return conform(recent, INVOICE_LINE_A_COLUMNS)


def invoice_headers_b(b_order_hdr: DataFrame, as_of=AS_OF_DATE, lookback_days: int = 60,
                      excluded_warehouses: Sequence[str] = EXCLUDED_WAREHOUSES,
                      excluded_customers: Sequence[str] = EXCLUDED_CUSTOMERS) -> DataFrame:
    """Recent B invoice headers, one per distinct header key, less excluded
    warehouses and customers.  Amounts are the group's largest value and the
    customer name its smallest."""
    h = b_order_hdr.withColumns({"__inv": repair_dates("INV_DATE"), "__ord": repair_dates("ORD_DATE")})
    cond = _has_invoice() & date_lookback("__inv", as_of, lookback_days)
    if excluded_warehouses:
        cond = cond & ~F.col("SEL_WHSE").isin(list(excluded_warehouses))
    if excluded_customers:
        cond = cond & ~F.col("CUST_NUM").isin(list(excluded_customers))
    g = (h.filter(cond)
         .groupBy("CO_NUM", "ORD_NUM", "INV_NUM", "__inv", "__ord", "SEL_WHSE", "CUST_NUM", "CUST_TYPE")
         .agg(F.min("CUST_DESC").alias("customer_name"), F.max("MERCH_AMT").alias("merch_amt"),
              F.max("INV_AMT").alias("inv_amt"), F.max("TOT_COST").alias("tot_cost")))
    out = g.select(F.col("CO_NUM").alias("company"), F.col("ORD_NUM").alias("order_no"),
                   F.col("INV_NUM").alias("invoice_no"), F.col("__inv").alias("invoice_date"),
                   F.col("__ord").alias("order_date"), F.col("SEL_WHSE").alias("branch_id"),
                   F.col("CUST_NUM").alias("customer_id"), F.col("CUST_TYPE").alias("customer_type"),
                   "customer_name", "merch_amt", "inv_amt", "tot_cost")
    return conform(out, INVOICE_HEADER_B_COLUMNS)


# ------------------------------------------------------------- merged invoices
def invoice_part_a(invoice_line: DataFrame, excluded_customer: str | None = EXCLUDED_CUSTOMER) -> DataFrame:
    """A: one row per invoice group; sales are header total less freight and
    tax (NULL if any is NULL), cost the sum of line costs."""
    cond = (F.col("customer_name").isNotNull() & (F.col("invoice_line_type") == "0")
            & (F.col("invoice_adjustment_type") == "I") & (F.col("rebilled_flag") == "N"))
    if excluded_customer is not None:
        cond = cond & (F.col("customer_name") != excluded_customer)
    keys = ["order_no", "invoice_no", "invoice_date", "order_date", "branch_id",
            "branch_description", "class_1id"]
    g = (invoice_line.filter(cond).groupBy(*keys)
         .agg((F.max("total_sales") - F.max("freight") - F.max("tax_amount")).alias("total_sales"),
              F.sum("cogs_amount").alias("total_cost")))
    g = g.withColumns({"branch": F.col("branch_description"), "channel": F.col("class_1id"),
                       "company": F.lit("A")})
    return conform(g, INVOICE_COLUMNS)


def invoice_part_b(b_order_hdr: DataFrame) -> DataFrame:
    """B: one row per invoiced header with merchandise amount as sales."""
    h = b_order_hdr.filter(_has_invoice()).select(
        F.col("ORD_NUM").alias("order_no"), F.col("INV_NUM").alias("invoice_no"),
        at_midnight(repair_dates("INV_DATE")).alias("invoice_date"),
        F.col("SEL_WHSE").alias("branch_id"), F.col("SEL_WHSE").alias("branch"),
        at_midnight(repair_dates("ORD_DATE")).alias("order_date"),
        F.col("MERCH_AMT").alias("total_sales"), F.col("TOT_COST").alias("total_cost"),
        F.col("CUST_TYPE").alias("channel"), F.lit("B").alias("company"))
    return conform(h, INVOICE_COLUMNS).distinct()


def invoices_merged(invoice_line: DataFrame, b_order_hdr: DataFrame,
                    excluded_customer: str | None = EXCLUDED_CUSTOMER) -> DataFrame:
    """Net sales and cost per invoice from both sources, identical rows once.

    The A part is already unique per group and the parts differ in
    ``company``, so only the B part needs its own ``distinct``: one shuffle
    per source and none after the union.
    """
    return invoice_part_a(invoice_line, excluded_customer).unionByName(invoice_part_b(b_order_hdr))


def invoices_by_management(invoices: DataFrame, locations: DataFrame) -> DataFrame:
    """Add region, director, manager, state and time zone of the invoice's branch.

    Branch IDs match with leading zeros stripped ('000' strips to ''), branch
    names exactly; several matching locations repeat the invoice.
    """
    loc = locations.select(F.col("default_branch_id").alias("__bid"), F.col("branch_description").alias("__bname"),
                           "region", "director", "manager", "state", "time_zone")
    joined = normalized_key_join(invoices, loc, "branch_id", "__bid", extra=[("branch", "__bname")])
    return conform(joined, MANAGEMENT_COLUMNS)


# ------------------------------------------------------------- reports
def top_invoices(invoices: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest invoices by net sales, ranked 1..n with a total tie-break."""
    order = [F.col("total_sales").desc(), F.col("company").asc_nulls_last(),
             F.col("invoice_no").asc_nulls_last(), F.col("order_no").asc_nulls_last(),
             F.col("invoice_date").asc_nulls_last(), F.col("branch").asc_nulls_last(),
             # Beyond the published ranking keys, fix the order of full ties too.
             F.col("total_cost").asc_nulls_last(), F.col("order_date").asc_nulls_last(),
             F.col("branch_id").asc_nulls_last(), F.col("channel").asc_nulls_last()]
    top = invoices.filter(F.col("total_sales").isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return conform(ranked, "rank int, company string, invoice_no string, order_no string, "
                           "invoice_date timestamp_ntz, branch string, total_sales decimal(19,4), "
                           "total_cost decimal(19,4)")


def branch_margin_monthly(invoices: DataFrame) -> DataFrame:
    """Net sales, cost and margin per company, branch and invoice month."""
    zero = F.lit(0).cast("decimal(29,4)")
    g = (invoices.filter(F.col("invoice_date").isNotNull())
         .groupBy("company", "branch_id", "branch", month_start("invoice_date").alias("month"))
         .agg(F.count("*").alias("invoices"),
              F.coalesce(F.sum("total_sales"), zero).alias("sales"),
              F.coalesce(F.sum("total_cost"), zero).alias("cost")))
    g = g.withColumn("margin", F.col("sales") - F.col("cost"))
    return conform(g, "company string, branch_id string, branch string, month date, invoices bigint, "
                      "sales decimal(29,4), cost decimal(29,4), margin decimal(30,4)")


def invoice_global_totals(invoice_line: DataFrame) -> DataFrame:
    """Row count and amount totals, for reconciling with outside reports."""
    return invoice_line.agg(F.count("*").cast("bigint").alias("row_count"),
                            F.sum("extended_price").alias("extended_price_total"),
                            F.sum("cogs_amount").alias("cogs_total"))


def distinct_invoices_b(b_order_hdr: DataFrame) -> DataFrame:
    """Exact number of distinct invoice numbers per B company (0 when none)."""
    return (b_order_hdr.groupBy(F.col("CO_NUM").alias("company"))
            .agg(F.count_distinct(F.when(_has_invoice(), F.col("INV_NUM"))).alias("invoices")))


def approx_customers_monthly(invoice_line: DataFrame, b_order_hdr: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """Approximate distinct invoiced customers per company and month (HyperLogLog++).

    Sketches merge map-side, so a month holding most customers costs one
    small sketch per task, not a shuffle of its customers.
    """
    a = invoice_line.select(F.lit("A").alias("company"), month_start("invoice_date").alias("month"),
                            F.col("customer_id").alias("customer"))
    inv = strict_date("INV_DATE")
    b = (b_order_hdr.filter(_has_invoice() & inv.isNotNull())
         .select(F.col("CO_NUM").alias("company"), month_start(inv).alias("month"),
                 F.col("CUST_NUM").alias("customer")))
    return (a.unionByName(b).groupBy("company", "month")
            .agg(F.approx_count_distinct("customer", rsd).cast("bigint").alias("customers")))


# ------------------------------------------------------------- purge
def gl_purge_impact(invoice_line: DataFrame, account: str = GL_ACCOUNT, cutoff=PURGE_CUTOFF) -> DataFrame:
    """Rows and amount posted to ``account`` in all, since and before ``cutoff``."""
    return purge_impact(invoice_line, F.col("gl_revenue_account_no") == account, "extended_price",
                        "invoice_date", as_timestamp(cutoff))


def gl_purge(history: DataFrame, account: str = GL_ACCOUNT) -> DataFrame:
    """History without rows posted to ``account``; rows with no account stay."""
    return delete_where(history, F.col("gl_revenue_account_no") == account)


def purge_history(history: VersionedTable, account: str = GL_ACCOUNT) -> DataFrame:
    """Purge the stored history into a new version, then switch readers to it."""
    history.write(gl_purge(history.read(), account))
    return history.read()


# ------------------------------------------------------------- B header history
def one_header_per_id(b_order_hdr: DataFrame) -> DataFrame:
    """One B header per ID: largest INV_AMT, then latest INV_DATE, then greatest
    TOT_COST as text, remaining columns as a final tie-break; identical rows count once."""
    order = [F.col("INV_AMT").desc_nulls_last(), F.col("INV_DATE").desc_nulls_last(),
             F.col("TOT_COST").cast("string").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in b_order_hdr.columns if c not in
              ("ID", "INV_AMT", "INV_DATE", "TOT_COST")]
    w = Window.partitionBy("ID").orderBy(*order)
    return b_order_hdr.distinct().withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def b_header_batch(b_order_hdr: DataFrame) -> DataFrame:
    """Invoiced B headers, one per ID."""
    return one_header_per_id(b_order_hdr.filter(_has_invoice()))


def merge_b_headers(target: DataFrame, batch: DataFrame) -> DataFrame:
    """B header history replaced by ID, one batch row per ID."""
    return replace_by_key(target, b_header_batch(batch), ["ID"])


def b_history_split(b_order_hdr: DataFrame, before: str = "2021-01-01"):
    """Initial history (headers ordered before ``before``, by text) and the batch."""
    target = b_order_hdr.filter(F.col("ORD_DATE") < before)
    batch = b_order_hdr.filter(_has_invoice())
    return target, batch


# ------------------------------------------------------------- B headers and lines
def b_line_header_match(b_order_line: DataFrame, b_order_hdr: DataFrame) -> DataFrame:
    """Each B line with its header's order number through the composite ID."""
    lines = b_order_line.select("ID", "CO_NUM", key_prefix("ID", sep="!").alias("header_id"),
                                substring_field("MISC_GL", 14, 17).alias("account"))
    hdr = b_order_hdr.select(F.col("ID").alias("header_id"), F.col("ORD_NUM").alias("hdr_ord_num")).distinct()
    out = lines.join(hdr, "header_id", "left").withColumn("matched", F.col("hdr_ord_num").isNotNull())
    return conform(out, "ID string, CO_NUM string, header_id string, hdr_ord_num string, "
                        "matched boolean, account string")


B_TYPED_COLUMNS = (
    "ID string, CO_NUM string, ORD_NUM string, INV_NUM string, CUST_NUM string, SEL_WHSE string, "
    "INV_AMT decimal(19,4), MERCH_AMT decimal(19,4), INV_DATE date, ORD_DATE date, "
    "PCK_DATE date, REQ_DATE date"
)


def b_order_hdr_typed(b_order_hdr: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the four text dates; return (valid rows, quarantined rows with a reason).

    A row is valid when ORD_DATE gives a date and no date is malformed.  The
    reason names the first failing column in ORD_DATE, INV_DATE, PCK_DATE,
    REQ_DATE order.  Quarantined rows stay all text.
    """
    reason = F.when(repair_dates("ORD_DATE").isNull(), F.lit("ORD_DATE"))
    for c in B_DATE_COLUMNS[1:]:
        reason = reason.when(date_is_invalid(c), F.lit(c))
    checked = b_order_hdr.withColumn("reason", reason)
    valid = checked.filter(F.col("reason").isNull()).withColumns(
        {c: repair_dates(c) for c in B_DATE_COLUMNS})
    quarantine = checked.filter(F.col("reason").isNotNull())
    quarantine = quarantine.select(*[F.col(c).cast("string").alias(c) for c in b_order_hdr.columns], "reason")
    return conform(valid, B_TYPED_COLUMNS), quarantine


# ------------------------------------------------------------- jobs over a table root
def run_invoices_merged(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoices_merged(t.invoice_line, t.b_order_hdr)


def run_invoice_lines_a(spark: SparkSession, root: str) -> DataFrame:
    return invoice_lines_a(Tables(spark, root).invoice_line)


def run_invoice_headers_b(spark: SparkSession, root: str) -> DataFrame:
    return invoice_headers_b(Tables(spark, root).b_order_hdr)


def run_invoices_by_management(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return invoices_by_management(invoices_merged(t.invoice_line, t.b_order_hdr), t.locations)


def run_top_invoices(spark: SparkSession, root: str) -> DataFrame:
    return top_invoices(run_invoices_merged(spark, root))


def run_branch_margin_monthly(spark: SparkSession, root: str) -> DataFrame:
    return branch_margin_monthly(run_invoices_merged(spark, root))


def run_invoice_global_totals(spark: SparkSession, root: str) -> DataFrame:
    return invoice_global_totals(Tables(spark, root).invoice_line)


def run_distinct_invoices_b(spark: SparkSession, root: str) -> DataFrame:
    return distinct_invoices_b(Tables(spark, root).b_order_hdr)


def run_approx_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_customers_monthly(t.invoice_line, t.b_order_hdr)


def run_gl_purge_impact(spark: SparkSession, root: str) -> DataFrame:
    return gl_purge_impact(Tables(spark, root).invoice_line)


def run_gl_purge(spark: SparkSession, root: str) -> DataFrame:
    """Store the A invoice history, purge the GL account into a new version, read it back."""
    history = VersionedTable(spark, job_folder(spark, "invoice_history"))
    history.write(Tables(spark, root).invoice_line)
    purged = purge_history(history)
    return conform(purged, "invoice_no string, order_no string, oe_line_number bigint, "
                           "invoice_date timestamp_ntz, gl_revenue_account_no string, "
                           "extended_price decimal(19,4), cogs_amount decimal(19,4)")


def _b_history_run(spark: SparkSession, root: str):
    hdr = Tables(spark, root).b_order_hdr
    target, batch = b_history_split(hdr)
    history = VersionedTable(spark, job_folder(spark, "b_invoice_history"))
    history.write(target)
    history.write(merge_b_headers(history.read(), batch))
    return target, b_header_batch(batch), history.read()


def run_invoice_history_upsert_b(spark: SparkSession, root: str) -> DataFrame:
    _, _, merged = _b_history_run(spark, root)
    return conform(merged, B_HEADER_HISTORY_COLUMNS)


def run_invoice_key_retention(spark: SparkSession, root: str) -> DataFrame:
    before, _, after = _b_history_run(spark, root)
    return key_retention(before, after, "ID")


def run_invoice_batch_landed(spark: SparkSession, root: str) -> DataFrame:
    _, kept, after = _b_history_run(spark, root)
    return batch_landed(after, kept, "ID")


def run_b_line_header_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return b_line_header_match(t.b_order_line, t.b_order_hdr)


def run_b_order_hdr_typed(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed headers; invalid ones are written to a quarantine table."""
    valid, quarantine = b_order_hdr_typed(Tables(spark, root).b_order_hdr)
    quarantine.write.mode("overwrite").parquet(job_folder(spark, "b_order_hdr_quarantine"))
    return valid


# ------------------------------------------------------------- reference SQL (DuckDB)
_A_INVOICES_SQL = f"""
SELECT order_no, invoice_no, invoice_date, branch_id, branch_description AS branch, order_date,
       CAST(max(total_sales) - max(freight) - max(tax_amount) AS DECIMAL(19,4)) AS total_sales,
       CAST(sum(cogs_amount) AS DECIMAL(19,4)) AS total_cost, class_1id AS channel, 'A' AS company
FROM invoice_line
WHERE customer_name IS NOT NULL AND customer_name <> '{EXCLUDED_CUSTOMER}' AND invoice_line_type = '0'
  AND invoice_adjustment_type = 'I' AND rebilled_flag = 'N'
GROUP BY order_no, invoice_no, invoice_date, order_date, branch_id, branch_description, class_1id"""

_B_INVOICES_SQL = f"""
SELECT ORD_NUM AS order_no, INV_NUM AS invoice_no, CAST({sql_b_date('INV_DATE')} AS TIMESTAMP) AS invoice_date,
       SEL_WHSE AS branch_id, SEL_WHSE AS branch, CAST({sql_b_date('ORD_DATE')} AS TIMESTAMP) AS order_date,
       MERCH_AMT AS total_sales, TOT_COST AS total_cost, CUST_TYPE AS channel, 'B' AS company
FROM b_order_hdr WHERE INV_NUM IS NOT NULL AND INV_NUM <> ''"""

INVOICES_MERGED_SQL = f"{_A_INVOICES_SQL}\nUNION\n{_B_INVOICES_SQL}"

INVOICE_LINES_A_SQL = f"""
SELECT invoice_no, order_no, oe_line_number, invoice_date, order_date, branch_id, branch_description,
       customer_name, class_1id, total_sales, freight, tax_amount, cogs_amount, gl_revenue_account_no,
       invoice_line_type, invoice_adjustment_type, rebilled_flag, memo_amount
FROM invoice_line
WHERE starts_with(gl_revenue_account_no, '4000')
  AND invoice_date >= TIMESTAMP '{AS_OF}' - INTERVAL 60 DAY AND invoice_date <= TIMESTAMP '{AS_OF}'"""

INVOICE_HEADERS_B_SQL = f"""
WITH h AS (SELECT *, {sql_b_date('INV_DATE')} AS inv_d, {sql_b_date('ORD_DATE')} AS ord_d FROM b_order_hdr)
SELECT CO_NUM AS company, ORD_NUM AS order_no, INV_NUM AS invoice_no, inv_d AS invoice_date,
       ord_d AS order_date, SEL_WHSE AS branch_id, CUST_NUM AS customer_id, CUST_TYPE AS customer_type,
       min(CUST_DESC) AS customer_name, max(MERCH_AMT) AS merch_amt, max(INV_AMT) AS inv_amt,
       max(TOT_COST) AS tot_cost
FROM h
WHERE INV_NUM IS NOT NULL AND INV_NUM <> ''
  AND inv_d BETWEEN DATE '{AS_OF_DATE}' - INTERVAL 60 DAY AND DATE '{AS_OF_DATE}'
  AND SEL_WHSE NOT IN ({", ".join(repr(w) for w in EXCLUDED_WAREHOUSES)})
  AND CUST_NUM NOT IN ({", ".join(repr(c) for c in EXCLUDED_CUSTOMERS)})
GROUP BY CO_NUM, ORD_NUM, INV_NUM, inv_d, ord_d, SEL_WHSE, CUST_NUM, CUST_TYPE"""

INVOICES_BY_MANAGEMENT_SQL = f"""
WITH inv AS ({INVOICES_MERGED_SQL})
SELECT inv.*, l.region, l.director, l.manager, l.state, l.time_zone
FROM inv LEFT JOIN locations l
  ON regexp_replace(l.default_branch_id, '^0+', '') = regexp_replace(inv.branch_id, '^0+', '')
 AND l.branch_description = inv.branch"""

TOP_INVOICES_SQL = f"""
WITH inv AS ({INVOICES_MERGED_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, company NULLS LAST, invoice_no NULLS LAST,
            order_no NULLS LAST, invoice_date NULLS LAST, branch NULLS LAST, total_cost NULLS LAST,
            order_date NULLS LAST, branch_id NULLS LAST, channel NULLS LAST) AS INTEGER) AS rank,
       company, invoice_no, order_no, invoice_date, branch, total_sales, total_cost
FROM inv WHERE total_sales IS NOT NULL
ORDER BY rank LIMIT 100"""

BRANCH_MARGIN_MONTHLY_SQL = f"""
WITH inv AS ({INVOICES_MERGED_SQL})
SELECT company, branch_id, branch, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       count(*) AS invoices,
       CAST(coalesce(sum(total_sales), 0) AS DECIMAL(29,4)) AS sales,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(29,4)) AS cost,
       CAST(coalesce(sum(total_sales), 0) - coalesce(sum(total_cost), 0) AS DECIMAL(30,4)) AS margin
FROM inv WHERE invoice_date IS NOT NULL
GROUP BY company, branch_id, branch, date_trunc('month', invoice_date)"""

INVOICE_GLOBAL_TOTALS_SQL = """
SELECT count(*) AS row_count, CAST(sum(extended_price) AS DECIMAL(29,4)) AS extended_price_total,
       CAST(sum(cogs_amount) AS DECIMAL(29,4)) AS cogs_total
FROM invoice_line"""

DISTINCT_INVOICES_B_SQL = """
SELECT CO_NUM AS company,
       count(DISTINCT CASE WHEN INV_NUM IS NOT NULL AND INV_NUM <> '' THEN INV_NUM END) AS invoices
FROM b_order_hdr GROUP BY CO_NUM"""

APPROX_CUSTOMERS_MONTHLY_EXACT_SQL = """
WITH u AS (
  SELECT 'A' AS company, CAST(date_trunc('month', invoice_date) AS DATE) AS month, customer_id AS customer
  FROM invoice_line
  UNION ALL
  SELECT CO_NUM, CAST(date_trunc('month', CAST(try_strptime(INV_DATE, '%Y-%m-%d') AS DATE)) AS DATE), CUST_NUM
  FROM b_order_hdr
  WHERE INV_NUM IS NOT NULL AND INV_NUM <> '' AND regexp_full_match(INV_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND INV_DATE NOT IN ('0000-00-00', '1606-00-00', '1210-10-11')
    AND try_strptime(INV_DATE, '%Y-%m-%d') IS NOT NULL)
SELECT company, month, count(DISTINCT customer) AS customers FROM u GROUP BY company, month"""

GL_PURGE_IMPACT_SQL = f"""
SELECT count(*) AS rows_all,
       count(*) FILTER (WHERE invoice_date >= TIMESTAMP '{PURGE_CUTOFF}') AS rows_since,
       count(*) FILTER (WHERE invoice_date < TIMESTAMP '{PURGE_CUTOFF}') AS rows_before,
       CAST(coalesce(sum(extended_price), 0) AS DECIMAL(29,4)) AS amount_all,
       CAST(coalesce(sum(extended_price) FILTER (WHERE invoice_date >= TIMESTAMP '{PURGE_CUTOFF}'), 0) AS DECIMAL(29,4)) AS amount_since,
       CAST(coalesce(sum(extended_price) FILTER (WHERE invoice_date < TIMESTAMP '{PURGE_CUTOFF}'), 0) AS DECIMAL(29,4)) AS amount_before
FROM invoice_line WHERE gl_revenue_account_no = '{GL_ACCOUNT}'"""

GL_PURGE_SQL = f"""
SELECT invoice_no, order_no, oe_line_number, invoice_date, gl_revenue_account_no, extended_price, cogs_amount
FROM invoice_line WHERE gl_revenue_account_no IS NULL OR gl_revenue_account_no <> '{GL_ACCOUNT}'"""

_B_KEPT_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY INV_AMT DESC NULLS LAST, INV_DATE DESC NULLS LAST,
         CAST(TOT_COST AS VARCHAR) DESC NULLS LAST, CO_NUM, ORD_NUM, INV_NUM, CUST_NUM, CUST_DESC, CUST_TYPE, CUST_PO_NUM,
         USER_ID, SEL_WHSE, SHIP_VIA_NUM, TOT_ORD_DOL, MERCH_AMT, ORD_DATE, PCK_DATE, REQ_DATE) AS rn
  FROM (SELECT DISTINCT * FROM b_order_hdr WHERE INV_NUM IS NOT NULL AND INV_NUM <> '') d) r
WHERE rn = 1"""

INVOICE_HISTORY_UPSERT_B_SQL = f"""
WITH kept AS ({_B_KEPT_SQL})
SELECT ID, CO_NUM, ORD_NUM, INV_NUM, CUST_NUM, INV_AMT, MERCH_AMT, TOT_COST, INV_DATE, ORD_DATE
FROM b_order_hdr WHERE ORD_DATE < '2021-01-01' AND ID NOT IN (SELECT ID FROM kept)
UNION ALL
SELECT ID, CO_NUM, ORD_NUM, INV_NUM, CUST_NUM, INV_AMT, MERCH_AMT, TOT_COST, INV_DATE, ORD_DATE FROM kept"""

INVOICE_KEY_RETENTION_SQL = f"""
WITH after AS ({INVOICE_HISTORY_UPSERT_B_SQL}),
before AS (SELECT DISTINCT ID FROM b_order_hdr WHERE ORD_DATE < '2021-01-01' AND ID IS NOT NULL)
SELECT count(*) AS keys_before,
       count(*) FILTER (WHERE ID IN (SELECT ID FROM after)) AS keys_retained,
       count(*) - count(*) FILTER (WHERE ID IN (SELECT ID FROM after)) AS keys_lost
FROM before"""

INVOICE_BATCH_LANDED_SQL = f"""
WITH kept AS ({_B_KEPT_SQL}), after AS ({INVOICE_HISTORY_UPSERT_B_SQL})
SELECT (SELECT count(*) FROM kept) AS batch_rows,
       (SELECT count(*) FROM after WHERE ID IN (SELECT ID FROM kept)) AS target_rows,
       (SELECT count(*) FROM kept) = (SELECT count(*) FROM after WHERE ID IN (SELECT ID FROM kept)) AS landed"""

B_LINE_HEADER_MATCH_SQL = """
WITH l AS (SELECT ID, CO_NUM, CASE WHEN strpos(ID, '!') > 0 THEN split_part(ID, '!', 1) END AS header_id,
                  substring(MISC_GL, 14, 17) AS account FROM b_order_line),
h AS (SELECT DISTINCT ID AS header_id, ORD_NUM AS hdr_ord_num FROM b_order_hdr)
SELECT l.ID, l.CO_NUM, l.header_id, h.hdr_ord_num, h.hdr_ord_num IS NOT NULL AS matched, l.account
FROM l LEFT JOIN h ON l.header_id = h.header_id"""


def _sql_date_invalid(c: str) -> str:
    return (f"NOT ({c} IS NULL OR {c} = '' OR {c} IN ('0000-00-00', '1606-00-00', '1210-10-11') "
            f"OR {sql_b_date(c)} IS NOT NULL)")


B_ORDER_HDR_TYPED_SQL = f"""
SELECT ID, CO_NUM, ORD_NUM, INV_NUM, CUST_NUM, SEL_WHSE, INV_AMT, MERCH_AMT,
       {sql_b_date('INV_DATE')} AS INV_DATE, {sql_b_date('ORD_DATE')} AS ORD_DATE,
       {sql_b_date('PCK_DATE')} AS PCK_DATE, {sql_b_date('REQ_DATE')} AS REQ_DATE
FROM b_order_hdr
WHERE {sql_b_date('ORD_DATE')} IS NOT NULL AND NOT ({_sql_date_invalid('INV_DATE')})
  AND NOT ({_sql_date_invalid('PCK_DATE')}) AND NOT ({_sql_date_invalid('REQ_DATE')})"""


# ------------------------------------------------------------- A line history and rebuild
A_HISTORY_COLUMNS = ("invoice_no string, order_no string, oe_line_number bigint, invoice_date timestamp_ntz, "
                     "qty_shipped decimal(19,4), extended_price decimal(19,4), cogs_amount decimal(19,4)")
REBUILD_COLUMNS = ("order_no string, invoice_no string, invoice_date timestamp_ntz, branch string, "
                   "order_date timestamp_ntz, total_sales double, total_cost double, channel string, company string")


def merge_invoice_lines(history: VersionedTable, batch: DataFrame) -> DataFrame:
    """Replace every stored line of each batch invoice by the batch's lines.

    The merge is written as a new version and readers switch to it only once
    it is committed; a NULL invoice number never deletes anything.
    """
    current = history.read()
    history.write(replace_by_key(current, batch.select(*current.columns), ["invoice_no"]))
    return history.read()


def invoice_history_rebuild(year_shards: Sequence[DataFrame], b_invoices: DataFrame,
                            b_customers: DataFrame, store: VersionedTable | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild A invoice history from yearly shards (union, identical rows
    once), then the older nine-column merged table: A rows grouped per
    invoice with no ledger filters, B headers with the customer type's
    description as channel and no order number.  With ``store`` the rebuilt
    history is written there and the merged table built from what was stored.
    Returns (history, merged).
    """
    history = None
    for shard in year_shards:
        history = shard if history is None else history.unionByName(shard)
    history = history.distinct()
    if store is not None:
        store.write(history)
        history = store.read()
    a = (history.groupBy("order_no", "invoice_no", "invoice_date", "branch_description", "order_date", "class_1id")
         .agg((F.max("total_sales") - F.max("freight") - F.max("tax_amount")).alias("total_sales"),
              F.sum("cogs_amount").alias("total_cost"))
         .select("order_no", "invoice_no", "invoice_date", F.col("branch_description").alias("branch"),
                 "order_date", "total_sales", "total_cost", F.col("class_1id").alias("channel"),
                 F.lit("A").alias("company")))
    customers = b_customers.select("CUST_NUM", "CT_DESC")
    b = (b_invoices.join(customers, "CUST_NUM", "left")
         .select(F.lit(None).cast("string").alias("order_no"), F.col("INV_NUM").alias("invoice_no"),
                 at_midnight(repair_dates("INV_DATE")).alias("invoice_date"), F.col("SEL_WHSE").alias("branch"),
                 F.lit(None).cast("timestamp_ntz").alias("order_date"), F.col("MERCH_AMT").alias("total_sales"),
                 F.col("TOT_COST").alias("total_cost"), F.col("CT_DESC").alias("channel"), F.lit("B").alias("company")))
    merged = conform(a, REBUILD_COLUMNS).unionByName(conform(b, REBUILD_COLUMNS).distinct())
    return history, merged
