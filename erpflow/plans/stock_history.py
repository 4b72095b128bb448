"""Stock over time: the age of what lies on the shelves, and month-end stock of
months for which no snapshot was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.functions.dates import as_date, as_timestamp, month_start
from erpflow.operators.reshape import conform
from erpflow.operators.scan import running_total
from erpflow.plans.common import AS_OF_DATE
from erpflow.session import job_folder
from erpflow.sources.io import write_partitions
from erpflow.sources.tables import Tables

KEY = ["location_id", "inv_mast_uid"]
STOCK_TAKEN, FIRST_MONTH = "2021-09-30 23:59:59", "2019-01-01"
MONTH_END_COLUMNS = ("location_id bigint, inv_mast_uid bigint, month date, qty_in decimal(29,4), qty_out decimal(29,4), "
                     "qty_on_hand decimal(29,4)")


def stock_aging(inv_loc: DataFrame, po_line: DataFrame, as_of=AS_OF_DATE) -> DataFrame:
    """Quantity and purchase value of the stock on hand per location, item and age band.

    The units left are taken to be those received last: receipts up to
    ``as_of`` count from the latest back until they cover the stock, the last
    one in part.  Stock that no receipt covers has an unknown age and value.
    """
    stock = inv_loc.distinct().groupBy(*KEY).agg(F.sum("qty_on_hand").alias("on_hand")).filter("on_hand > 0")
    receipts = (po_line.filter((F.col("qty_received") > 0) & (F.col("received_date") < F.date_add(as_date(as_of), 1).cast("timestamp_ntz")))
                .select("po_no", "line_no", *KEY, "received_date", "qty_received", "unit_price").distinct())
    latest_first = [F.col(c).desc_nulls_last() for c in ("received_date", "po_no", "line_no", "qty_received", "unit_price")]
    # Cut by day, so that an item with very many receipts is summed in parallel.
    back = running_total(receipts.join(stock, KEY), KEY, latest_first, {"reached": F.col("qty_received")},
                         split=F.to_date("received_date"), split_descending=True, null_safe=False)
    used = F.least(F.col("qty_received"), F.col("on_hand") - (F.col("reached") - F.col("qty_received")))
    days = F.date_diff(as_date(as_of), F.to_date("received_date"))
    band = F.when(days <= 90, "0-90").when(days <= 180, "91-180").when(days <= 365, "181-365").otherwise("over 365")
    value = F.col("used").cast("decimal(18,4)") * F.col("unit_price").cast("decimal(18,4)")
    aged = (back.withColumns({"used": used, "age_band": band}).filter("used > 0").groupBy(*KEY, "age_band")
            .agg(F.sum("used").alias("quantity"), F.round(F.sum(value), 4).alias("stock_value")))
    covered = aged.groupBy(*KEY).agg(F.sum("quantity").alias("covered"))
    rest = (stock.join(covered, KEY, "left").withColumn("quantity", F.col("on_hand") - F.coalesce("covered", F.lit(0).cast("decimal(29,4)")))
            .filter("quantity > 0").select(*KEY, F.lit("unknown").alias("age_band"), "quantity", F.lit(None).cast("decimal(19,4)").alias("stock_value")))
    layout = "location_id bigint, inv_mast_uid bigint, age_band string, quantity decimal(19,4), stock_value decimal(19,4)"
    return conform(aged, layout).unionByName(conform(rest, layout))


def month_end_stock(inv_loc: DataFrame, moves: DataFrame, as_of=STOCK_TAKEN, first_month=FIRST_MONTH) -> DataFrame:
    """Stock at the end of every month from ``first_month`` to that of ``as_of``, when ``inv_loc`` was taken.

    Today's stock less all later movements.  Movements are summed per month
    first, so a location and item has one row per month, however often it moved.
    """
    zero, q, first = F.lit(0).cast("decimal(29,4)"), F.col("quantity"), as_date(first_month)
    monthly = (moves.filter((F.col("date_created") <= as_timestamp(as_of)) & (F.col("date_created") >= first.cast("timestamp_ntz"))).distinct()
               .groupBy(*KEY, month_start("date_created").alias("month"))
               .agg(F.coalesce(F.sum(F.when(q > 0, q)), zero).alias("qty_in"), F.coalesce(F.sum(F.when(q < 0, -q)), zero).alias("qty_out")))
    months = F.explode(F.sequence(first, F.trunc(as_date(str(as_of)[:10]), "month"), F.expr("INTERVAL 1 MONTH")))
    stock = inv_loc.distinct().groupBy(*KEY).agg(F.sum("qty_on_hand").alias("now")).select(*KEY, "now", months.alias("month"))
    later = Window.partitionBy(*KEY).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    rows = stock.join(monthly, [*KEY, "month"], "left").withColumns({"qty_in": F.coalesce("qty_in", zero), "qty_out": F.coalesce("qty_out", zero)})
    return conform(rows.withColumn("qty_on_hand", F.col("now") - F.coalesce(F.sum(F.col("qty_in") - F.col("qty_out")).over(later), zero)), MONTH_END_COLUMNS)


def store_month_end_stock(months: DataFrame, path: str) -> DataFrame:
    """Write month-end stock with a folder per month, replacing only the months given, and return the whole history."""
    write_partitions(conform(months, MONTH_END_COLUMNS).hint("rebalance", "month"), path, ["month"])
    return conform(months.sparkSession.read.schema(MONTH_END_COLUMNS).parquet(path), MONTH_END_COLUMNS)


# ------------------------------------------------------------- jobs over a table root
def run_stock_aging(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock_aging(t.inv_loc, t.po_line)


def run_month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_month_end_stock(month_end_stock(t.inv_loc, t.inv_tran_bin_detail), job_folder(spark, "month_end_stock"))


# ------------------------------------------------------------- reference SQL (DuckDB)
STOCK_AGING_SQL = f"""
WITH s AS (SELECT location_id, inv_mast_uid, sum(qty_on_hand) AS on_hand FROM (SELECT DISTINCT * FROM inv_loc) x GROUP BY 1, 2 HAVING sum(qty_on_hand) > 0),
r AS (SELECT p.*, s.on_hand, sum(qty_received) OVER (PARTITION BY p.location_id, p.inv_mast_uid
        ORDER BY received_date DESC, po_no DESC NULLS LAST, line_no DESC NULLS LAST, qty_received DESC NULLS LAST, unit_price DESC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached
      FROM (SELECT DISTINCT po_no, line_no, location_id, inv_mast_uid, received_date, qty_received, unit_price FROM po_line
            WHERE qty_received > 0 AND CAST(received_date AS DATE) <= DATE '{AS_OF_DATE}') p
      JOIN s ON s.location_id = p.location_id AND s.inv_mast_uid = p.inv_mast_uid),
u AS (SELECT *, least(qty_received, on_hand - (reached - qty_received)) AS used, DATE '{AS_OF_DATE}' - CAST(received_date AS DATE) AS days FROM r),
a AS (SELECT location_id, inv_mast_uid, CASE WHEN days <= 90 THEN '0-90' WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365' ELSE 'over 365' END AS age_band,
             sum(used) AS quantity, round(sum(CAST(used AS DECIMAL(18,4)) * CAST(unit_price AS DECIMAL(18,4))), 4) AS stock_value FROM u WHERE used > 0 GROUP BY 1, 2, 3),
c AS (SELECT location_id, inv_mast_uid, sum(quantity) AS covered FROM a GROUP BY 1, 2)
SELECT location_id, inv_mast_uid, age_band, CAST(quantity AS DECIMAL(19,4)) AS quantity, CAST(stock_value AS DECIMAL(19,4)) AS stock_value FROM a
UNION ALL
SELECT s.location_id, s.inv_mast_uid, 'unknown', CAST(on_hand - coalesce(covered, 0) AS DECIMAL(19,4)), NULL
FROM s LEFT JOIN c ON c.location_id = s.location_id AND c.inv_mast_uid = s.inv_mast_uid WHERE on_hand > coalesce(covered, 0)"""

MONTH_END_STOCK_SQL = f"""
WITH s AS (SELECT location_id, inv_mast_uid, sum(qty_on_hand) AS now FROM (SELECT DISTINCT * FROM inv_loc) x GROUP BY 1, 2),
d AS (SELECT DISTINCT * FROM inv_tran_bin_detail WHERE date_created <= TIMESTAMP '{STOCK_TAKEN}'),
m AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_MONTH}', DATE '{STOCK_TAKEN[:7]}-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT s.location_id, s.inv_mast_uid, m.month,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0 AND date_created < m.month + INTERVAL 1 MONTH), 0) AS DECIMAL(29,4)) AS qty_in,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0 AND date_created < m.month + INTERVAL 1 MONTH), 0) AS DECIMAL(29,4)) AS qty_out,
       CAST(any_value(now) - coalesce(sum(quantity) FILTER (WHERE date_created >= m.month + INTERVAL 1 MONTH), 0) AS DECIMAL(29,4)) AS qty_on_hand
FROM s CROSS JOIN m LEFT JOIN d ON d.location_id = s.location_id AND d.inv_mast_uid = s.inv_mast_uid AND d.date_created >= m.month
GROUP BY 1, 2, 3"""
