"""Receiving datasets over the bin movement ledger (positive = into the bin,
negative = out): receiving and shipping bin movements, receiving-bin stock,
monthly bin activity, running bin balances, and the receipt-to-issue
allocation ledger with its balance check and refresh job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.dates import as_timestamp, month_start
from erpflow.operators.allocation import allocate_quantities, allocation_totals
from erpflow.operators.joins import changed_keys
from erpflow.operators.reshape import conform
from erpflow.operators.scan import running_total
from erpflow.plans.common import AS_OF, RECEIVING_SINCE
from erpflow.session import job_folder
from erpflow.sources.io import VersionedTable, truncate_reload
from erpflow.sources.monthly import MonthlyTable
from erpflow.sources.tables import Tables

BIN_TRANSACTION_COLUMNS = (
    "location_id bigint, location_name string, bin string, transaction_number bigint, "
    "quantity decimal(19,4), date_created timestamp_ntz, inv_mast_uid bigint, item_id string, "
    "item_desc string, po_number bigint"
)
LEDGER_COLUMNS = (
    "in_record_id bigint, out_record_id bigint, direction string, warehouse_bin_location string, "
    "invt_id bigint, item_id string, item_desc string, quantity decimal(19,4), "
    "crtd_datetime timestamp_ntz, site_id string"
)
REFRESH_LEDGER_COLUMNS = (
    "in_record_id bigint, out_record_id bigint, direction string, warehouse_bin_location string, "
    "invt_id bigint, quantity decimal(19,4), crtd_datetime timestamp_ntz, site_id string"
)
GROUP = ["location_id", "bin", "inv_mast_uid"]
QUEUE_ORDER = ["date_created", "transaction_number", "quantity", "po_number"]


def _items(inv_mast: DataFrame) -> DataFrame:
    return inv_mast.select("inv_mast_uid", "item_id", "item_desc")


def bin_transactions(moves: DataFrame, inv_mast: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct movements in bins whose name contains 'REC' or 'SHIP' (case-sensitive).

    The item master and locations are joined as broadcast dimensions when
    small, so the hot item does not pile into one join task.
    """
    rec_ship = moves.filter(F.col("bin").contains("REC") | F.col("bin").contains("SHIP"))
    loc = locations.select("location_id", "location_name")
    j = rec_ship.join(loc, "location_id", "left").join(_items(inv_mast), "inv_mast_uid", "left")
    return conform(j, BIN_TRANSACTION_COLUMNS).distinct()


def receiving_bin_stock(moves: DataFrame, inv_mast: DataFrame, locations: DataFrame) -> DataFrame:
    """Positive stock and latest receipt date per location, receiving bin and item.

    Rows are grouped by location, bin, item, quantity and time; groups whose
    quantity sums above 0 are kept and count their quantity once (5, 5 and
    -2 at one time give 5).  Sorted by location, bin and item.
    """
    rec = moves.filter(F.col("bin").contains("REC")).join(_items(inv_mast), "inv_mast_uid", "left")
    groups = (rec.groupBy("location_id", "bin", "item_id", "item_desc", "quantity", "date_created")
              .agg(F.sum("quantity").alias("__total")).filter(F.col("__total") > 0))
    per_item = (groups.groupBy("location_id", "bin", "item_id", "item_desc")
                .agg(F.sum("quantity").alias("quantity_on_hand"), F.max("date_created").alias("date_received")))
    loc = locations.select("location_id", "location_name")
    out = per_item.join(loc, "location_id", "left").orderBy("location_id", "bin", "item_id")
    return conform(out, "location_id bigint, location_name string, bin string, item_id string, "
                        "item_desc string, quantity_on_hand decimal(29,4), date_received timestamp_ntz")


def bin_activity_monthly(moves: DataFrame) -> DataFrame:
    """Rows, received, issued and net quantity per location, bin and month."""
    zero = F.lit(0).cast("decimal(29,4)")
    q = F.col("quantity")
    g = (moves.groupBy("location_id", "bin", month_start("date_created").alias("month"))
         .agg(F.count("*").alias("rows"),
              F.coalesce(F.sum(F.when(q > 0, q)), zero).alias("received"),
              F.coalesce(F.sum(F.when(q < 0, -q)), zero).alias("issued")))
    g = g.withColumn("net", F.col("received") - F.col("issued"))
    return conform(g, "location_id bigint, bin string, month date, rows bigint, received decimal(29,4), "
                      "issued decimal(29,4), net decimal(30,4)")


def bin_running_balance(moves: DataFrame) -> DataFrame:
    """Distinct ledger rows with a running balance per location, bin and item.

    Rows are ordered by time, transaction, quantity, login and purchase order
    (NULL first); back-dated rows take their place by time.  Each group is
    cut into days, so a hot item is summed in parallel.
    """
    d = moves.distinct()
    order = [F.col("date_created").asc(), F.col("transaction_number").asc(), F.col("quantity").asc(),
             F.col("created_by").asc(), F.col("po_number").asc_nulls_first()]
    out = running_total(d, GROUP, order, {"balance": F.col("quantity")}, seq="seq",
                        split=F.to_date("date_created"), null_safe=False)
    return conform(out, "location_id bigint, bin string, inv_mast_uid bigint, seq bigint, "
                        "transaction_number bigint, date_created timestamp_ntz, quantity decimal(19,4), "
                        "balance decimal(29,4)")


def receiving_ledger(transactions: DataFrame, since=RECEIVING_SINCE, newest_first: bool = True,
                     keep_remainder: bool = False) -> DataFrame:
    """Every receipt as 'IN', plus every issue split by the receipt it drew on.

    Per location, bin and item, both queues run newest first by default
    (time, transaction, absolute quantity, purchase order), or oldest first.
    A wholly unmatched issue appears once with no receipt; the unmatched
    remainder of a partly matched issue is shown only with ``keep_remainder``.
    """
    moves = allocate_quantities(transactions.filter(F.col("date_created") >= as_timestamp(since)), GROUP, QUEUE_ORDER,
                                newest_first=newest_first, split=F.to_date("date_created"), null_safe=False)

    def entry(source: str, in_id: Column, out_id: Column, direction: str, qty: Column) -> Column:
        return F.struct(in_id.cast("bigint").alias("in_record_id"), out_id.cast("bigint").alias("out_record_id"), F.lit(direction).alias("direction"),
                        *(F.col(source + c).alias(c) for c in ("item_id", "item_desc")), qty.cast("decimal(19,4)").alias("quantity"),
                        F.col(source + "date_created").alias("crtd_datetime"))

    own_id, nothing = F.col("transaction_number"), F.lit(None)
    left_over = (F.col("unmatched") > 0) if keep_remainder else F.col("whole")
    # A movement gives up to two ledger rows, so they come from one pass over the movements.
    entries = F.array(
        F.when(F.col("quantity") > 0, entry("", own_id, F.lit(-1), "IN", F.col("quantity"))),
        F.when(F.col("matched").isNotNull(), entry("issue.", F.col("receipt.transaction_number"), F.col("issue.transaction_number"), "OUT", -F.col("matched"))),
        F.when(left_over, entry("", nothing, own_id, "OUT", -F.col("unmatched"))))
    ledger = moves.select(F.col("bin").alias("warehouse_bin_location"), F.col("inv_mast_uid").alias("invt_id"), F.col("location_id").alias("site_id"),
                          F.inline(F.filter(entries, lambda e: e.isNotNull())))
    return conform(ledger, LEDGER_COLUMNS)


def allocation_balance_check(transactions: DataFrame, since=RECEIVING_SINCE) -> DataFrame:
    """Received, issued and matched totals per site, bin and item of the newest-first ledger."""
    ledger = receiving_ledger(transactions, since)
    moves = transactions.filter(F.col("date_created") >= as_timestamp(since))
    keys = ["site_id", "warehouse_bin_location", "invt_id"]
    m = moves.select(F.col("location_id").cast("string").alias("site_id"),
                     F.col("bin").alias("warehouse_bin_location"), F.col("inv_mast_uid").alias("invt_id"),
                     "quantity").filter(F.col("quantity") != 0)
    matched = (ledger.filter((F.col("direction") == "OUT") & F.col("in_record_id").isNotNull())
               .select(*keys, (-F.col("quantity")).alias("matched")))
    out = allocation_totals(m.filter(F.col("quantity") > 0), matched, m.filter(F.col("quantity") < 0), keys)
    return conform(out, "site_id string, warehouse_bin_location string, invt_id bigint, received decimal(29,4), "
                        "issued decimal(29,4), matched decimal(29,4), balanced boolean")


def whole_transactions(transactions: DataFrame, as_of=AS_OF, lookback_days: int = 30) -> DataFrame:
    """Movements up to ``as_of`` of every transaction that moved something in the lookback window, older ones included."""
    now = as_timestamp(as_of)
    start = as_timestamp(dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=lookback_days))
    past = transactions.filter(F.col("date_created") <= now)
    return changed_keys(past, past.filter(F.col("date_created") >= start), ["transaction_number"])


def movement_history(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, BIN_TRANSACTION_COLUMNS, F.col("date_created"))


def refresh_receiving(history: MonthlyTable, transactions: DataFrame, ledger_path: str, as_of=AS_OF, lookback_days: int = 30,
                      since=RECEIVING_SINCE) -> DataFrame:
    """Merge recent movements into history by transaction number, then truncate
    and reload the ledger table (its schema is kept).

    A transaction is replaced with all of its rows, so none that is older than
    the window gets lost.
    """
    history.replace_by_key(whole_transactions(transactions, as_of, lookback_days), ["transaction_number"])
    ledger = receiving_ledger(history.read(), since)
    return truncate_reload(conform(ledger, REFRESH_LEDGER_COLUMNS), VersionedTable(history.spark, ledger_path))


# ------------------------------------------------------------- jobs over a table root
def transactions_at(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bin_transactions(t.inv_tran_bin_detail, t.inv_mast, t.locations)


def run_bin_transactions(spark: SparkSession, root: str) -> DataFrame:
    return transactions_at(spark, root)


def run_receiving_bin_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return receiving_bin_stock(t.inv_tran_bin_detail, t.inv_mast, t.locations)


def run_bin_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    return bin_activity_monthly(Tables(spark, root).inv_tran_bin_detail)


def run_bin_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return bin_running_balance(Tables(spark, root).inv_tran_bin_detail)


def run_receiving_ledger(spark: SparkSession, root: str) -> DataFrame:
    return receiving_ledger(transactions_at(spark, root))


def run_allocation_oldest_first(spark: SparkSession, root: str) -> DataFrame:
    return receiving_ledger(transactions_at(spark, root), newest_first=False, keep_remainder=True)


def run_allocation_balance_check(spark: SparkSession, root: str) -> DataFrame:
    return allocation_balance_check(transactions_at(spark, root))


def run_receiving_refresh(spark: SparkSession, root: str, as_of=AS_OF, lookback_days: int = 30) -> DataFrame:
    """First load: history before the lookback; then the transactions of the lookback window."""
    tx = transactions_at(spark, root)
    start = as_timestamp(dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=lookback_days))
    base = job_folder(spark, "receiving")
    history = movement_history(spark, f"{base}/movement_history")
    history.write(tx.filter(F.col("date_created") < start))
    return refresh_receiving(history, tx, f"{base}/ledger", as_of, lookback_days)


# ------------------------------------------------------------- reference SQL (DuckDB)
_BIN_TX_SQL = """
SELECT DISTINCT d.location_id, l.location_name, d.bin, d.transaction_number, d.quantity, d.date_created,
       d.inv_mast_uid, m.item_id, m.item_desc, d.po_number
FROM inv_tran_bin_detail d
LEFT JOIN locations l ON l.location_id = d.location_id
LEFT JOIN inv_mast m ON m.inv_mast_uid = d.inv_mast_uid
WHERE (contains(d.bin, 'REC') OR contains(d.bin, 'SHIP'))"""

BIN_TRANSACTIONS_SQL = _BIN_TX_SQL

RECEIVING_BIN_STOCK_SQL = """
WITH r AS (SELECT d.*, m.item_id, m.item_desc FROM inv_tran_bin_detail d
           LEFT JOIN inv_mast m ON m.inv_mast_uid = d.inv_mast_uid WHERE contains(d.bin, 'REC')),
g AS (SELECT location_id, bin, item_id, item_desc, quantity, date_created FROM r
      GROUP BY location_id, bin, item_id, item_desc, quantity, date_created HAVING sum(quantity) > 0)
SELECT g.location_id, l.location_name, g.bin, g.item_id, g.item_desc,
       CAST(sum(g.quantity) AS DECIMAL(29,4)) AS quantity_on_hand, max(g.date_created) AS date_received
FROM g LEFT JOIN locations l ON l.location_id = g.location_id
GROUP BY g.location_id, l.location_name, g.bin, g.item_id, g.item_desc
ORDER BY g.location_id, g.bin, g.item_id"""

BIN_ACTIVITY_MONTHLY_SQL = """
SELECT location_id, bin, CAST(date_trunc('month', date_created) AS DATE) AS month, count(*) AS rows,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS DECIMAL(29,4)) AS received,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS DECIMAL(29,4)) AS issued,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)
            - coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS DECIMAL(30,4)) AS net
FROM inv_tran_bin_detail GROUP BY 1, 2, 3"""

BIN_RUNNING_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM inv_tran_bin_detail)
SELECT location_id, bin, inv_mast_uid,
       row_number() OVER w AS seq, transaction_number, date_created, quantity,
       CAST(sum(quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,4)) AS balance
FROM d
WINDOW w AS (PARTITION BY location_id, bin, inv_mast_uid
             ORDER BY date_created, transaction_number, quantity, created_by, po_number NULLS FIRST)"""


def receiving_ledger_sql(since: str = RECEIVING_SINCE, newest_first: bool = True, keep_remainder: bool = False,
                         source_sql: str = _BIN_TX_SQL) -> str:
    """Interval-overlap form: quadratic per group, used only to check the operator."""
    d = "DESC" if newest_first else "ASC"
    nulls = "NULLS LAST" if newest_first else "NULLS FIRST"
    order = f"date_created {d}, transaction_number {d}, abs(quantity) {d}, po_number {d} {nulls}"
    rest = ("SELECT NULL, o.transaction_number, 'OUT', o.bin, o.inv_mast_uid, o.item_id, o.item_desc, "
            + ("-(o.hi - greatest(o.lo, coalesce(t.tin, 0)))" if keep_remainder else "o.quantity")
            + ", o.date_created, CAST(o.location_id AS VARCHAR) FROM o LEFT JOIN t USING (location_id, bin, inv_mast_uid) "
            + ("WHERE o.hi > coalesce(t.tin, 0)" if keep_remainder else "WHERE o.lo >= coalesce(t.tin, 0)"))
    return f"""
WITH m AS (SELECT * FROM ({source_sql}) s WHERE date_created >= TIMESTAMP '{since}'),
r AS (SELECT *, sum(quantity) OVER (PARTITION BY location_id, bin, inv_mast_uid ORDER BY {order}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi FROM m WHERE quantity > 0),
o0 AS (SELECT *, sum(-quantity) OVER (PARTITION BY location_id, bin, inv_mast_uid ORDER BY {order}
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi FROM m WHERE quantity < 0),
rr AS (SELECT *, hi - quantity AS lo FROM r),
o AS (SELECT *, hi + quantity AS lo FROM o0),
t AS (SELECT location_id, bin, inv_mast_uid, max(hi) AS tin FROM r GROUP BY 1, 2, 3)
SELECT CAST(transaction_number AS BIGINT) AS in_record_id, CAST(-1 AS BIGINT) AS out_record_id, 'IN' AS direction,
       bin AS warehouse_bin_location, inv_mast_uid AS invt_id, item_id, item_desc, quantity,
       date_created AS crtd_datetime, CAST(location_id AS VARCHAR) AS site_id FROM rr
UNION ALL
SELECT rr.transaction_number, o.transaction_number, 'OUT', o.bin, o.inv_mast_uid, o.item_id, o.item_desc,
       CAST(-(least(rr.hi, o.hi) - greatest(rr.lo, o.lo)) AS DECIMAL(19,4)), o.date_created,
       CAST(o.location_id AS VARCHAR)
FROM o JOIN rr ON rr.location_id = o.location_id AND rr.bin = o.bin AND rr.inv_mast_uid = o.inv_mast_uid
WHERE least(rr.hi, o.hi) > greatest(rr.lo, o.lo)
UNION ALL
{rest}"""


RECEIVING_LEDGER_SQL = receiving_ledger_sql()
ALLOCATION_OLDEST_FIRST_SQL = receiving_ledger_sql(newest_first=False, keep_remainder=True)

ALLOCATION_BALANCE_CHECK_SQL = f"""
WITH m AS (SELECT CAST(location_id AS VARCHAR) AS site_id, bin AS warehouse_bin_location, inv_mast_uid AS invt_id,
                  quantity FROM ({_BIN_TX_SQL}) s WHERE date_created >= TIMESTAMP '{RECEIVING_SINCE}'
                  AND quantity <> 0),
g AS (SELECT site_id, warehouse_bin_location, invt_id,
             CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS DECIMAL(29,4)) AS received,
             CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS DECIMAL(29,4)) AS issued
      FROM m GROUP BY 1, 2, 3),
l AS ({RECEIVING_LEDGER_SQL}),
x AS (SELECT site_id, warehouse_bin_location, invt_id, sum(-quantity) AS matched FROM l
      WHERE direction = 'OUT' AND in_record_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.site_id, g.warehouse_bin_location, g.invt_id, g.received, g.issued,
       CAST(coalesce(x.matched, 0) AS DECIMAL(29,4)) AS matched,
       coalesce(x.matched, 0) = least(g.received, g.issued) AS balanced
FROM g LEFT JOIN x USING (site_id, warehouse_bin_location, invt_id)"""

RECEIVING_REFRESH_SQL = f"""
SELECT in_record_id, out_record_id, direction, warehouse_bin_location, invt_id, quantity, crtd_datetime, site_id
FROM ({receiving_ledger_sql(source_sql=_BIN_TX_SQL + f" AND d.date_created <= TIMESTAMP '{AS_OF}'")}) l"""
