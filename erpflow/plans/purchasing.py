"""Purchasing datasets: A purchase-order lines in the shared 25-column layout,
the merged purchases table, and the primary vendor of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.columns import strip_domain
from erpflow.functions.dates import lookback
from erpflow.operators.incremental import replace_by_key
from erpflow.operators.reshape import column_names, conform, top_per_group
from erpflow.plans.common import AS_OF, DOMAIN
from erpflow.session import job_folder
from erpflow.sources.io import publish
from erpflow.sources.tables import Tables

PURCHASE_COLUMNS = (
    "company string, erp string, po_type string, po_no bigint, line_no bigint, vendor_id bigint, "
    "vendor_name string, buyer string, buyer_name string, prod_num string, prod_desc string, "
    "prod_group string, supplier_part_no string, unit_of_measure string, qty_ordered double, "
    "qty_received double, unit_price decimal(19,4), ext_price decimal(38,8), location_id string, "
    "location_name string, branch_id string, branch_name string, order_date date, "
    "received_date date, promised_del_date date"
)
PURCHASES_MERGED_COLUMNS = (
    "company string, erp string, po_no bigint, line_no bigint, vendor_id bigint, vendor_name string, "
    "buyer string, prod_num string, qty_ordered double, qty_received double, ext_price decimal(38,8), "
    "location_id string, order_date date, received_date date"
)
PRIMARY_VENDOR_COLUMNS = "company string, prod_num string, vendor_id bigint, vendor_name string, po_count bigint"


def purchase_lines_a(po_line: DataFrame, inv_mast: DataFrame, locations: DataFrame, as_of=AS_OF,
                     lookback_days: int | None = 60, domain: str = DOMAIN) -> DataFrame:
    """Recent A purchase lines that carry a supplier part number ('' kept).

    The buyer is the login without ``domain``; logins in another domain give
    NULL.  ``lookback_days=None`` takes every order date up to ``as_of``.
    """
    cond = F.col("supplier_part_no").isNotNull()
    if lookback_days is not None:
        cond = cond & lookback("order_date", as_of, lookback_days)
    elif as_of is not None:
        cond = cond & (F.col("order_date") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    po = po_line.filter(cond)
    items = inv_mast.select("inv_mast_uid", F.col("item_id").alias("prod_num"),
                            F.col("product_group_id").alias("prod_group"))
    loc = locations.select("location_id", "location_name",
                           F.col("branch_description").alias("branch_name"))
    j = po.join(items, "inv_mast_uid", "left").join(loc, "location_id", "left")
    # Both quantities carry 4 decimals, so an 18-digit product is exact at 8 decimals.
    ext = F.col("unit_price").cast("decimal(18,4)") * F.col("qty_ordered").cast("decimal(18,4)")
    out = j.select(
        F.lit("A").alias("company"), F.lit("A").alias("erp"), "po_type", "po_no", "line_no", "vendor_id",
        "vendor_name", strip_domain("created_by", domain, keep_other=False).alias("buyer"),
        F.lit(None).cast("string").alias("buyer_name"), "prod_num",
        F.col("item_description").alias("prod_desc"), "prod_group", "supplier_part_no", "unit_of_measure",
        "qty_ordered", "qty_received", "unit_price", ext.alias("ext_price"),
        F.col("location_id").cast("string").alias("location_id"), "location_name", "branch_id",
        "branch_name", "order_date", "received_date", F.col("date_due").alias("promised_del_date"))
    return conform(out, PURCHASE_COLUMNS).distinct()


def purchases_merged(a_lines: DataFrame, b_lines: DataFrame | None = None) -> DataFrame:
    """Distinct union of both sources' purchase lines.

    Each part is distinct already and the parts differ in ``company``; source
    B contributes rows only when a B purchase extract is supplied.
    """
    out = conform(a_lines, PURCHASES_MERGED_COLUMNS)
    if b_lines is not None:
        out = out.unionByName(conform(b_lines, PURCHASES_MERGED_COLUMNS))
    return out


def primary_vendor(po_line: DataFrame, inv_mast: DataFrame, company: str = "A") -> DataFrame:
    """Per company and product, the vendor with the most purchase orders.

    A vendor's score counts distinct orders per vendor name and product over
    all companies; the winner is chosen per company, ties to the smallest
    vendor name, then vendor ID.  Repeated lines of one order count once.
    """
    items = inv_mast.select("inv_mast_uid", F.col("item_id").alias("prod_num"))
    orders = (po_line.join(items, "inv_mast_uid", "inner")
              .select(F.lit(company).alias("company"), "vendor_id", "vendor_name", "prod_num", "po_no")
              .distinct())
    score = (orders.select("vendor_name", "prod_num", "po_no").distinct()
             .groupBy("vendor_name", "prod_num").agg(F.count("*").alias("po_count")))
    pairs = orders.select("company", "prod_num", "vendor_id", "vendor_name").distinct()
    scored = pairs.join(score, ["vendor_name", "prod_num"], "inner")
    best = top_per_group(scored, ["company", "prod_num"],
                         [("po_count", True, True), ("vendor_name", False, True), ("vendor_id", False, True)],
                         ["vendor_id", "vendor_name", "po_count"])
    return conform(best, PRIMARY_VENDOR_COLUMNS)


# ------------------------------------------------------------- jobs over a table root
def run_purchase_lines_a(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_lines_a(t.po_line, t.inv_mast, t.locations)


def run_purchases_merged(spark: SparkSession, root: str) -> DataFrame:
    """Merged purchases, published to two target locations from one computation."""
    base = job_folder(spark, "purchases_merged")
    merged = purchases_merged(run_purchase_lines_a(spark, root))
    return publish(merged, [f"{base}/reporting", f"{base}/shared"])


def run_primary_vendor(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return primary_vendor(t.po_line, t.inv_mast)


# ------------------------------------------------------------- reference SQL (DuckDB)
def purchase_lines_a_sql(as_of: str = AS_OF, lookback_days: int | None = 60) -> str:
    period = (f"AND p.order_date >= TIMESTAMP '{as_of}' - INTERVAL {lookback_days} DAY "
              f"AND p.order_date <= TIMESTAMP '{as_of}'" if lookback_days is not None
              else f"AND p.order_date <= TIMESTAMP '{as_of}'")
    return f"""
SELECT DISTINCT 'A' AS company, 'A' AS erp, p.po_type, p.po_no, p.line_no, p.vendor_id, p.vendor_name,
       CASE WHEN starts_with(p.created_by, 'CORP\\') THEN substring(p.created_by, 6) END AS buyer,
       CAST(NULL AS VARCHAR) AS buyer_name, m.item_id AS prod_num, p.item_description AS prod_desc,
       m.product_group_id AS prod_group, p.supplier_part_no, p.unit_of_measure,
       CAST(p.qty_ordered AS DOUBLE) AS qty_ordered, CAST(p.qty_received AS DOUBLE) AS qty_received,
       p.unit_price, CAST(p.unit_price * p.qty_ordered AS DECIMAL(38,8)) AS ext_price,
       CAST(p.location_id AS VARCHAR) AS location_id, l.location_name, p.branch_id,
       l.branch_description AS branch_name, CAST(p.order_date AS DATE) AS order_date,
       CAST(p.received_date AS DATE) AS received_date, CAST(p.date_due AS DATE) AS promised_del_date
FROM po_line p
LEFT JOIN inv_mast m ON m.inv_mast_uid = p.inv_mast_uid
LEFT JOIN locations l ON l.location_id = p.location_id
WHERE p.supplier_part_no IS NOT NULL {period}"""


PURCHASE_LINES_A_SQL = purchase_lines_a_sql()

PURCHASES_MERGED_SQL = (f"SELECT DISTINCT {', '.join(column_names(PURCHASES_MERGED_COLUMNS))} "
                        f"FROM ({PURCHASE_LINES_A_SQL}) p")

PRIMARY_VENDOR_SQL = """
WITH o AS (SELECT DISTINCT 'A' AS company, p.vendor_id, p.vendor_name, m.item_id AS prod_num, p.po_no
           FROM po_line p JOIN inv_mast m ON m.inv_mast_uid = p.inv_mast_uid),
s AS (SELECT vendor_name, prod_num, count(DISTINCT po_no) AS po_count FROM o GROUP BY vendor_name, prod_num),
c AS (SELECT DISTINCT o.company, o.prod_num, o.vendor_id, o.vendor_name, s.po_count
      FROM o JOIN s ON s.vendor_name = o.vendor_name AND s.prod_num = o.prod_num)
SELECT company, prod_num, vendor_id, vendor_name, po_count FROM (
  SELECT *, row_number() OVER (PARTITION BY company, prod_num ORDER BY po_count DESC, vendor_name, vendor_id) AS rn
  FROM c) r WHERE rn = 1"""


# ------------------------------------------------------------- source B and vendor feeds
def purchase_lines_b(po_line_b: DataFrame, po_hdr_b: DataFrame, product: DataFrame, category: DataFrame,
                     vendor: DataFrame, buyer: DataFrame, company: str, start, end=None,
                     warehouse_names: dict[str, str] | None = None, zero_fill: bool = True) -> DataFrame:
    """B purchase-history lines in the shared 25-column layout.

    A line's header is the part of its ID before '!'.  Every dimension is
    joined within the company.  The buyer name falls back to the buyer code;
    known bad delivery dates read as 1900-01-01; warehouse names come from
    the caller's ``warehouse_names`` (unknown codes keep the code).  With
    ``zero_fill`` missing quantities and amounts read as 0.  Orders dated in
    ``[start, end)`` are kept.
    """
    from erpflow.functions.columns import concat_text, decode_labels, key_prefix
    from erpflow.functions.dates import calendar_filter, repair_dates

    names = warehouse_names or {}
    hdr = po_hdr_b.filter((F.col("CO_NUM") == company)).withColumn("__po_date", F.col("PO_DATE").cast("date"))
    hdr = hdr.filter(calendar_filter(F.col("__po_date").cast("timestamp_ntz"), start, end))
    lines = po_line_b.withColumn("__hid", key_prefix("ID", sep="!")).drop("CO_NUM")
    j = lines.join(hdr.withColumnRenamed("ID", "__hid"), "__hid", "inner")
    scoped = ["CO_NUM"]
    j = (j.join(product.select("CO_NUM", "PROD_NUM", "PLINE_NUM", concat_text("PROD_DESC1", F.lit(" "), "PROD_DESC2")
                               .alias("__desc")), [*scoped, "PROD_NUM"], "left")
         .join(category.select("CO_NUM", "PLINE_NUM", "PLINE_DESC"), [*scoped, "PLINE_NUM"], "left")
         .join(vendor.select("CO_NUM", "VEND_NUM", "VEND_DESC"), [*scoped, "VEND_NUM"], "left")
         .join(buyer.select("CO_NUM", "BUYER_NUM", "BUYER_DESC"), [*scoped, "BUYER_NUM"], "left"))

    def measure(c):
        return F.coalesce(F.col(c), F.lit(0)) if zero_fill else F.col(c)

    out = j.select(
        F.lit("B").alias("company"), F.lit("B").alias("erp"), "PO_TYPE",
        # B keeps order, line and vendor numbers as text; the shared layout holds them as numbers.
        F.col("PO_NUM").try_cast("bigint").alias("po_no"), F.col("SEQ_NUM").try_cast("bigint").alias("line_no"),
        F.col("VEND_NUM").try_cast("bigint").alias("vendor_id"), F.col("VEND_DESC").alias("vendor_name"),
        F.col("BUYER_NUM").alias("buyer"), F.coalesce("BUYER_DESC", "BUYER_NUM").alias("buyer_name"),
        F.col("PROD_NUM").alias("prod_num"), F.col("__desc").alias("prod_desc"), F.col("PLINE_DESC").alias("prod_group"),
        F.col("VPROD_NUM").alias("supplier_part_no"), F.col("UN_MEAS").alias("unit_of_measure"),
        measure("ORD_QTY").alias("qty_ordered"), measure("REC_QTY").alias("qty_received"),
        measure("GRS_COST").alias("unit_price"), measure("EXT_AMT").alias("ext_price"),
        F.col("WHSE_NUM").alias("location_id"), decode_labels("WHSE_NUM", names, keep_code=True).alias("location_name"),
        F.col("CENTRAL_WHSE_NUM").alias("branch_id"),
        decode_labels("CENTRAL_WHSE_NUM", names, keep_code=True).alias("branch_name"),
        F.col("__po_date").alias("order_date"), F.col("REC_DATE").cast("date").alias("received_date"),
        repair_dates("DEL_DATE", {"0000-00-00": "1900-01-01", "1606-00-00": "1900-01-01"}).alias("promised_del_date"))
    return conform(out.withColumnRenamed("PO_TYPE", "po_type"), PURCHASE_COLUMNS).distinct()


def vendor_open_orders(current: DataFrame, feed: DataFrame, vendor: str = "vendor") -> DataFrame:
    """A vendor feed replaces every open order of each vendor it mentions;
    vendors absent from the feed keep theirs."""
    return replace_by_key(current, feed.select(*current.columns), [vendor])


# ------------------------------------------------------------- open order follow-up
# Lateness buckets of open purchase lines, in days past the due date.
AGING_BUCKETS = (("not due", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("over 90", 91, None))
AGING_AS_OF = "2021-10-01"


def open_po_aging(po_line: DataFrame, as_of=AGING_AS_OF) -> DataFrame:
    """Open purchase lines (nothing received yet) per vendor, location and lateness bucket.

    Lateness is whole days from the due date to ``as_of``; lines without a
    due date form their own bucket.  Open quantity is ordered less received,
    valued at the unit price; each distinct line counts once.
    """
    lines = po_line.filter(F.col("received_date").isNull()).distinct()
    late = F.datediff(F.lit(str(as_of)[:10]).cast("date"), F.col("date_due").cast("date"))
    bucket = F.when(F.col("date_due").isNull(), F.lit("no due date"))
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (late >= lo)
        if hi is not None:
            cond = cond & (late <= hi)
        bucket = bucket.when(cond, F.lit(name))
    open_qty = F.col("qty_ordered") - F.coalesce(F.col("qty_received"), F.lit(0))
    g = (lines.groupBy("vendor_id", "vendor_name", "location_id", bucket.alias("bucket"))
         .agg(F.count("*").alias("lines"), F.sum(open_qty).alias("open_qty"),
              F.sum(open_qty.cast("decimal(18,4)") * F.col("unit_price").cast("decimal(18,4)")).alias("open_value")))
    return conform(g, "vendor_id bigint, vendor_name string, location_id bigint, bucket string, lines bigint, "
                      "open_qty decimal(30,4), open_value decimal(38,8)")


def run_open_po_aging(spark: SparkSession, root: str) -> DataFrame:
    return open_po_aging(Tables(spark, root).po_line)


OPEN_PO_AGING_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM po_line WHERE received_date IS NULL),
b AS (SELECT *, date_diff('day', CAST(date_due AS DATE), DATE '{AGING_AS_OF}') AS late FROM l)
SELECT vendor_id, vendor_name, location_id,
       CASE WHEN date_due IS NULL THEN 'no due date' WHEN late <= 0 THEN 'not due' WHEN late <= 30 THEN '1-30'
            WHEN late <= 60 THEN '31-60' WHEN late <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       count(*) AS lines, CAST(sum(qty_ordered - coalesce(qty_received, 0)) AS DECIMAL(30,4)) AS open_qty,
       CAST(sum((qty_ordered - coalesce(qty_received, 0)) * unit_price) AS DECIMAL(38,8)) AS open_value
FROM b GROUP BY 1, 2, 3, 4"""


def vendor_lead_time(po_line: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from order to receipt per vendor and order month: line count, mean,
    and approximate median and 90th percentile.

    Each distinct received line counts once.  Percentiles come from mergeable
    sketches, so a vendor with most of the lines is summarised map-side.
    """
    lines = po_line.filter(F.col("received_date").isNotNull()).distinct()
    days = F.datediff(F.col("received_date").cast("date"), F.col("order_date").cast("date"))
    g = (lines.withColumn("__days", days)
         .groupBy("vendor_id", "vendor_name", F.trunc(F.col("order_date").cast("date"), "month").alias("month"))
         .agg(F.count("*").alias("lines"), F.avg("__days").alias("mean_days"),
              F.percentile_approx("__days", 0.5, accuracy).alias("p50_days"),
              F.percentile_approx("__days", 0.9, accuracy).alias("p90_days")))
    return conform(g, "vendor_id bigint, vendor_name string, month date, lines bigint, mean_days double, "
                      "p50_days int, p90_days int")


def run_vendor_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return vendor_lead_time(Tables(spark, root).po_line)
