"""SKU and vendor reports: monthly sales per company and SKU with its primary
or rule-inferred vendor, the same summed per vendor, the SKUs still missing a
vendor ID for manual follow-up, and one vendor master over both sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.functions.columns import any_nonzero
from erpflow.functions.rules import fill_by_lookup, fill_by_prefix_rules
from erpflow.operators.links import linked_groups
from erpflow.operators.reshape import conform
from erpflow.plans.common import PIVOT_MONTHS
from erpflow.plans.sales import pivot_columns
from erpflow.sources.io import materialize
from erpflow.sources.tables import Tables


def sku_report_columns(months: Sequence[str] = PIVOT_MONTHS) -> str:
    return ("company string, vendor_id bigint, vendor_name string, prod_num string, prod_desc string, "
            "prod_group string, " + pivot_columns(months))


def sku_vendor_sales(sales: DataFrame, primary_vendor: DataFrame, rules: DataFrame, lookup: DataFrame,
                     months: Sequence[str] = PIVOT_MONTHS) -> DataFrame:
    """Monthly sales and units per company and SKU with a vendor.

    Rows are the (company, SKU) pairs with a non-zero month cell (cells as
    in the monthly pivot).  Description and group are each the smallest non-NULL value per SKU
    across companies.  The vendor is the SKU's primary vendor; prefix rules
    then fill (or overwrite) the name, and a missing ID is looked up from the
    filled name.
    """
    # One pass over the sales lines: month cells, and each company's smallest
    # description and group; the per-SKU minimum across companies is then
    # taken over that small aggregate.
    label = F.date_format("invoice_date", "yyyy_MM")
    zero = F.lit(0).cast("decimal(29,4)")
    cells = [F.coalesce(F.sum(F.when(label == m, F.col("extended_price"))), zero).alias(f"sales_{m}")
             for m in months]
    cells += [F.coalesce(F.sum(F.when(label == m, F.col("qty_shipped").cast("decimal(19,4)"))), F.lit(0))
              .cast("double").alias(f"units_{m}") for m in months]
    per_sku = sales.groupBy("company", "prod_num").agg(*cells, F.min("prod_desc").alias("__desc"),
                                                       F.min("prod_group").alias("__group"))
    names = [f"sales_{m}" for m in months] + [f"units_{m}" for m in months]
    # At most one row per company for each SKU, so this window is small.
    per_prod = Window.partitionBy("prod_num")
    rows = (per_sku.withColumns({"prod_desc": F.min("__desc").over(per_prod),
                                 "prod_group": F.min("__group").over(per_prod)})
            .filter(any_nonzero(names)).drop("__desc", "__group"))
    pv = primary_vendor.select("company", "prod_num", "vendor_id", "vendor_name")
    # Rows are unique per company and SKU, so the rules apply in one pass.
    j = rows.join(pv, ["company", "prod_num"], "left")
    j = fill_by_prefix_rules(j, rules, row_key=["company", "prod_num"])
    j = fill_by_lookup(j, lookup)
    return conform(j, sku_report_columns(months))


def vendor_sales(sku_report: DataFrame, months: Sequence[str] = PIVOT_MONTHS) -> DataFrame:
    """SKU report summed per company and vendor (NULLs form their own groups)."""
    cells = [f"sales_{m}" for m in months] + [f"units_{m}" for m in months]
    g = (sku_report.groupBy("company", "vendor_id", "vendor_name")
         .agg(F.count("*").alias("skus"), *[F.sum(c).alias(c) for c in cells]))
    return conform(g, "company string, vendor_id bigint, vendor_name string, skus bigint, " + pivot_columns(months))


def unresolved_vendors(sku_report: DataFrame) -> DataFrame:
    """SKU report rows still without a vendor ID, sorted by company and SKU."""
    out = (sku_report.filter(F.col("vendor_id").isNull())
           .select("company", "prod_num", "prod_desc", "vendor_name").orderBy("company", "prod_num"))
    return conform(out, "company string, prod_num string, prod_desc string, vendor_name string")


# ------------------------------------------------------------- one master over both sources
def company_name(c: Column) -> Column:
    """A vendor name for comparing: lower case, no full stops or commas, single blanks, no closing legal form; NULL if empty."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(c), "[.,]", ""), " +", " "))
    return F.nullif(F.regexp_replace(plain, " (inc|corp|co|ltd|llc)$", ""), F.lit(""))


def exact_amount(a: str, b: str) -> Column:
    """Product of two amounts with all 8 decimal places."""
    return F.col(a).cast("decimal(18,4)") * F.col(b).cast("decimal(18,4)")


def vendor_consolidation(po_line: DataFrame, b_po_hdr: DataFrame, b_po_line: DataFrame) -> DataFrame:
    """One row per vendor record of either source, with the company it belongs to and the joint spend.

    Vendors that share a name in any spelling are one company, and so are
    vendors linked through others; its smallest vendor stands for it.  Spend is
    what was ordered: price times quantity in source A, the line amount in B.
    """
    b_vendor = F.concat(F.lit("B-"), "CO_NUM", F.lit("-"), "VEND_NUM")
    a = po_line.select(F.concat(F.lit("A-"), F.col("vendor_id").cast("string")).alias("vendor"), "po_no", "line_no", "vendor_name", "unit_price", "qty_ordered").distinct()
    b = b_po_hdr.select(b_vendor.alias("vendor"), "ID", "VEND_DESC").distinct()
    names = a.select("vendor", company_name(F.col("vendor_name")).alias("name")).unionByName(b.select("vendor", company_name(F.col("VEND_DESC")).alias("name")))
    masters = linked_groups(names.filter("vendor IS NOT NULL"), "vendor", "name")
    lines = b_po_line.filter(F.col("ID").contains("!")).select("ID", "EXT_AMT").distinct().withColumn("ID", F.substring_index("ID", "!", 1))
    amounts = (a.select("vendor", exact_amount("unit_price", "qty_ordered").alias("amount"))
               .unionByName(b.select("vendor", "ID").distinct().join(lines, "ID").select("vendor", F.col("EXT_AMT").cast("decimal(37,8)").alias("amount"))))
    spend = amounts.groupBy("vendor").agg(F.round(F.sum("amount"), 4).cast("decimal(38,4)").alias("spend"))
    zero = F.lit(0).cast("decimal(38,4)")
    each = materialize(masters.join(spend, "vendor", "left").withColumn("spend", F.coalesce("spend", zero)), "vendor_spend")
    companies = each.groupBy("master").agg(F.count("*").alias("company_vendors"), F.sum("spend").alias("company_spend"))
    return conform(each.join(companies, "master").withColumnRenamed("master", "master_vendor"),
                   "vendor string, master_vendor string, company_vendors bigint, spend decimal(38,4), company_spend decimal(38,4)")


def run_vendor_consolidation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_consolidation(t.po_line, t.b_po_hdr, t.b_po_line)


# ------------------------------------------------------------- reference SQL (DuckDB)
def _name_sql(c: str) -> str:
    return (f"nullif(regexp_replace(trim(regexp_replace(replace(replace(lower({c}), '.', ''), ',', ''), ' +', ' ', 'g')), "
            f"' (inc|corp|co|ltd|llc)$', ''), '')")


VENDOR_CONSOLIDATION_SQL = f"""
WITH RECURSIVE
a AS (SELECT DISTINCT 'A-' || vendor_id AS vendor, po_no, line_no, vendor_name, unit_price, qty_ordered FROM po_line),
b AS (SELECT DISTINCT 'B-' || CO_NUM || '-' || VEND_NUM AS vendor, ID, VEND_DESC FROM b_po_hdr),
n AS (SELECT DISTINCT vendor, {_name_sql('vendor_name')} AS name FROM a UNION SELECT vendor, {_name_sql('VEND_DESC')} FROM b),
e AS (SELECT DISTINCT x.vendor AS v, y.vendor AS w FROM n x JOIN n y ON y.name = x.name),
r AS (SELECT vendor AS v, vendor AS w FROM n WHERE vendor IS NOT NULL UNION SELECT r.v, e.w FROM r JOIN e ON e.v = r.w),
m AS (SELECT v AS vendor, min(w) AS master FROM r GROUP BY 1),
l AS (SELECT DISTINCT ID, EXT_AMT FROM b_po_line WHERE contains(ID, '!')),
s AS (SELECT vendor, round(sum(amount), 4) AS spend FROM (
        SELECT vendor, CAST(unit_price AS DECIMAL(18,4)) * CAST(qty_ordered AS DECIMAL(18,4)) AS amount FROM a
        UNION ALL SELECT h.vendor, CAST(l.EXT_AMT AS DECIMAL(36,8)) FROM (SELECT DISTINCT vendor, ID FROM b) h JOIN l ON split_part(l.ID, '!', 1) = h.ID) x GROUP BY 1),
t AS (SELECT m.vendor, m.master, CAST(coalesce(s.spend, 0) AS DECIMAL(38,4)) AS spend FROM m LEFT JOIN s ON s.vendor = m.vendor)
SELECT vendor, master AS master_vendor, count(*) OVER w AS company_vendors, spend, CAST(sum(spend) OVER w AS DECIMAL(38,4)) AS company_spend
FROM t WINDOW w AS (PARTITION BY master)"""
