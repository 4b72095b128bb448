"""Fulfilment datasets: pick-and-ship timelines of recently changed orders,
numbered pick events, operator activity and print-to-ship hours.

The change log (audit trail) has one row per changed column of an order
line.  A pick is a positive ``qty_on_pick_tickets`` value, a shipment a
positive ``qty_invoiced`` value.  The lookback selects *orders*; all events
of those orders are then used however old, so ordinals stay stable between
runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.columns import parse_number, strip_domain
from erpflow.functions.dates import lookback, month_start
from erpflow.operators.joins import changed_keys
from erpflow.operators.reshape import conform, sequence_events
from erpflow.plans.common import AS_OF, DOMAIN
from erpflow.session import job_folder
from erpflow.sources.monthly import MonthlyTable
from erpflow.sources.tables import Tables

PICK = "qty_on_pick_tickets"
SHIPMENT = "qty_invoiced"

ORDER_LINE_COLUMNS = (
    "order_no string, line_no bigint, inv_mast_uid bigint, qty_ordered decimal(19,4), "
    "unit_price decimal(19,4), cust_po_no string, disposition string, source_loc_id bigint, "
    "ship_loc_id bigint, required_date timestamp_ntz, date_created timestamp_ntz, customer_id string, "
    "ship2_name string, taker string, location_id bigint, carrier_id bigint, front_counter string, "
    "cancel_flag string, completed string, will_call string, order_date timestamp_ntz, "
    "promise_date timestamp_ntz"
)
TIMELINE_COLUMNS = ORDER_LINE_COLUMNS + (
    ", qty_invoiced double, ship_date timestamp_ntz, shipper string, qty_picked double, "
    "pick_date timestamp_ntz, picker string, pick_ticket_no bigint, print_date timestamp_ntz, "
    "print_quantity decimal(19,4), invoice_no string")
TICKET_TIMELINE_COLUMNS = ORDER_LINE_COLUMNS + (
    ", pick_ticket_no bigint, print_date timestamp_ntz, ship_date timestamp_ntz, "
    "print_quantity decimal(19,4), invoice_no string")


def changed_orders(audit_trail: DataFrame, as_of=AS_OF, lookback_days: int = 30) -> DataFrame:
    """Orders touched in the change log within ``[as_of - lookback_days, as_of]``."""
    recent = audit_trail.filter((F.col("key1_cd") == "order_no") & lookback("date_created", as_of, lookback_days))
    return (recent.groupBy(F.col("key1_value").alias("order_no"))
            .agg(F.count("*").alias("changes"), F.max("date_created").alias("last_change")))


def order_events(audit_trail: DataFrame, *columns: str) -> DataFrame:
    """Distinct audit rows of some quantity columns whose value is a number above 0."""
    value = parse_number("new_value")
    return (audit_trail.filter((F.col("key1_cd") == "order_no") & F.col("column_changed").isin(*columns))
            .distinct()
            .withColumn("qty", value).filter(F.col("qty") > 0)
            .select(F.col("key1_value").alias("order_no"), "line_no", "column_changed", "qty", "date_created",
                    "new_value", "created_by"))


def numbered_events(events: DataFrame) -> DataFrame:
    """Number each order line's events of one kind by time, then value, then login."""
    return sequence_events(events, ["order_no", "line_no", "column_changed"],
                           [F.col("date_created"), F.col("new_value"), F.col("created_by")])


def pick_events_numbered(audit_trail: DataFrame) -> DataFrame:
    picks = numbered_events(order_events(audit_trail, PICK))
    out = picks.select("order_no", "line_no", "seq", F.col("qty").alias("qty_picked"),
                       F.col("date_created").alias("pick_date"), F.col("created_by").alias("picker"))
    return conform(out, "order_no string, line_no bigint, seq int, qty_picked double, "
                        "pick_date timestamp_ntz, picker string")


def operator_activity_daily(audit_trail: DataFrame, domain: str = DOMAIN) -> DataFrame:
    """Picks, shipments and quantity per operator (login without ``domain``) and day."""
    g = (order_events(audit_trail, PICK, SHIPMENT).groupBy(strip_domain("created_by", domain).alias("operator"),
                    F.to_date("date_created").alias("day"))
         .agg(F.count(F.when(F.col("column_changed") == PICK, 1)).alias("picks"),
              F.count(F.when(F.col("column_changed") == SHIPMENT, 1)).alias("shipments"),
              F.sum("qty").alias("qty")))
    return conform(g, "operator string, day date, picks bigint, shipments bigint, qty double")


def pick_to_ship_hours(oe_pick_ticket: DataFrame, oe_line: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile print-to-ship hours per location and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a location
    with most of the tickets is summarised map-side; ``accuracy`` bounds the
    rank error at 1/accuracy of the group size.
    """
    tickets = (oe_pick_ticket.filter((F.col("delete_flag") == "N") & F.col("ship_date").isNotNull()
                                     & (F.col("ship_date") >= F.col("print_date"))).distinct())
    lines = oe_line.select("order_no", F.col("line_no").alias("oe_line_no"), "location_id").distinct()
    j = tickets.join(lines, ["order_no", "oe_line_no"], "inner")
    hours = F.timestamp_diff("MICROSECOND", F.col("print_date"), F.col("ship_date")) / F.lit(3.6e9)
    g = (j.withColumn("__h", hours).groupBy("location_id", month_start("print_date").alias("month"))
         .agg(F.count("*").alias("tickets"),
              F.percentile_approx("__h", 0.5, accuracy).alias("p50_hours"),
              F.percentile_approx("__h", 0.9, accuracy).alias("p90_hours")))
    return conform(g, "location_id bigint, month date, tickets bigint, p50_hours double, p90_hours double")


def _changed_lines(oe_line: DataFrame, audit_trail: DataFrame, as_of, lookback_days: int):
    changed = changed_orders(audit_trail, as_of, lookback_days).select("order_no")
    lines = changed_keys(conform(oe_line, ORDER_LINE_COLUMNS).distinct(), changed, ["order_no"])
    return changed, lines


def _live_tickets(oe_pick_ticket: DataFrame) -> DataFrame:
    return (oe_pick_ticket.filter(F.col("delete_flag") == "N").distinct()
            .select("order_no", F.col("oe_line_no").alias("line_no"), "pick_ticket_no", "print_date",
                    "ship_date", "print_quantity", "invoice_no"))


def ticket_timeline(oe_line: DataFrame, audit_trail: DataFrame, oe_pick_ticket: DataFrame,
                    as_of=AS_OF, lookback_days: int = 30) -> DataFrame:
    """Lines of recently changed orders with each undeleted ticket (or one row without)."""
    changed, lines = _changed_lines(oe_line, audit_trail, as_of, lookback_days)
    tickets = changed_keys(_live_tickets(oe_pick_ticket), changed, ["order_no"])
    return conform(lines.join(tickets, ["order_no", "line_no"], "left"), TICKET_TIMELINE_COLUMNS)


def fulfilment_timeline(oe_line: DataFrame, audit_trail: DataFrame, oe_pick_ticket: DataFrame,
                        as_of=AS_OF, lookback_days: int = 30, domain: str = DOMAIN) -> DataFrame:
    """Lines of recently changed orders, each with its nth undeleted ticket and
    the nth pick and nth shipment of the line.

    Tickets are numbered by print date then ticket number; picks and
    shipments by time, value and login.  Picks and shipments attach on the
    ticket's ordinal, so a line without tickets shows neither and events
    beyond the last ticket are not shown.  The changed orders are computed
    once and restrict every input before numbering (numbering is per line,
    so the restriction does not change it).
    """
    changed, lines = _changed_lines(oe_line, audit_trail, as_of, lookback_days)
    tickets = changed_keys(_live_tickets(oe_pick_ticket), changed, ["order_no"])
    tickets = sequence_events(tickets.withColumnRenamed("line_no", "__line"), ["order_no", "__line"],
                              [F.col("print_date"), F.col("pick_ticket_no")], name="__n")
    tickets = tickets.withColumnRenamed("__line", "line_no")

    # Picks and shipments are read and numbered together; a number has at most one of each.
    numbered = numbered_events(changed_keys(order_events(audit_trail, PICK, SHIPMENT), changed, ["order_no"]))
    names = {PICK: ("qty_picked", "pick_date", "picker"), SHIPMENT: ("qty_invoiced", "ship_date", "shipper")}
    values = (F.col("qty"), F.col("date_created"), strip_domain("created_by", domain))
    events = numbered.groupBy("order_no", "line_no", F.col("seq").alias("__n")).agg(
        *[F.max(F.when(F.col("column_changed") == kind, value)).alias(name)
          for kind in names for name, value in zip(names[kind], values)])
    j = (lines.join(tickets.withColumnRenamed("ship_date", "__ticket_ship"), ["order_no", "line_no"], "left")
         .join(events, ["order_no", "line_no", "__n"], "left"))
    return conform(j, TIMELINE_COLUMNS)


def timeline_history(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, TIMELINE_COLUMNS, F.col("order_date"))


def refresh_fulfilment(history: MonthlyTable, tables: Tables, as_of=AS_OF, lookback_days: int = 30) -> DataFrame:
    """Replace every order of the new timeline batch in the stored history, in the months of those orders."""
    history.replace_by_key(fulfilment_timeline(tables.oe_line, tables.audit_trail, tables.oe_pick_ticket, as_of, lookback_days), ["order_no"])
    return history.read()


# ------------------------------------------------------------- jobs over a table root
def run_changed_orders(spark: SparkSession, root: str) -> DataFrame:
    return changed_orders(Tables(spark, root).audit_trail)


def run_pick_events_numbered(spark: SparkSession, root: str) -> DataFrame:
    return pick_events_numbered(Tables(spark, root).audit_trail)


def run_operator_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return operator_activity_daily(Tables(spark, root).audit_trail)


def run_pick_to_ship_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pick_to_ship_hours(t.oe_pick_ticket, t.oe_line)


def run_ticket_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ticket_timeline(t.oe_line, t.audit_trail, t.oe_pick_ticket)


def run_fulfilment_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fulfilment_timeline(t.oe_line, t.audit_trail, t.oe_pick_ticket)


def run_fulfilment_refresh(spark: SparkSession, root: str, as_of=AS_OF, lookback_days: int = 30) -> DataFrame:
    """First run one lookback earlier, then the incremental run at ``as_of``."""
    t = Tables(spark, root)
    history = timeline_history(spark, job_folder(spark, "fulfilment_history"))
    earlier = (dt.datetime.fromisoformat(str(as_of)) - dt.timedelta(days=lookback_days)).isoformat(sep=" ")
    refresh_fulfilment(history, t, earlier, lookback_days)
    return refresh_fulfilment(history, t, as_of, lookback_days)


# ------------------------------------------------------------- reference SQL (DuckDB)
def _changed_sql(as_of: str = AS_OF, days: int = 30) -> str:
    return (f"SELECT DISTINCT key1_value AS order_no FROM audit_trail WHERE key1_cd = 'order_no' "
            f"AND date_created >= TIMESTAMP '{as_of}' - INTERVAL {days} DAY "
            f"AND date_created <= TIMESTAMP '{as_of}'")


CHANGED_ORDERS_SQL = f"""
SELECT key1_value AS order_no, count(*) AS changes, max(date_created) AS last_change
FROM audit_trail WHERE key1_cd = 'order_no'
  AND date_created >= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY AND date_created <= TIMESTAMP '{AS_OF}'
GROUP BY key1_value"""


def _events_sql(column: str) -> str:
    num = "(CASE WHEN regexp_full_match(trim(new_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(new_value) AS DOUBLE) END)"
    return (f"SELECT key1_value AS order_no, line_no, {num} AS qty, date_created, new_value, created_by "
            f"FROM (SELECT DISTINCT * FROM audit_trail WHERE key1_cd = 'order_no' AND column_changed = '{column}') a "
            f"WHERE {num} > 0")


PICK_EVENTS_NUMBERED_SQL = f"""
SELECT order_no, line_no,
       CAST(row_number() OVER (PARTITION BY order_no, line_no ORDER BY date_created, new_value, created_by) AS INTEGER) AS seq,
       qty AS qty_picked, date_created AS pick_date, created_by AS picker
FROM ({_events_sql(PICK)}) p"""

OPERATOR_ACTIVITY_DAILY_SQL = f"""
WITH e AS (SELECT 'pick' AS kind, * FROM ({_events_sql(PICK)}) p
           UNION ALL SELECT 'ship', * FROM ({_events_sql(SHIPMENT)}) s)
SELECT CASE WHEN starts_with(created_by, 'CORP\\') THEN substring(created_by, 6) ELSE created_by END AS operator,
       CAST(date_created AS DATE) AS day, count(*) FILTER (WHERE kind = 'pick') AS picks,
       count(*) FILTER (WHERE kind = 'ship') AS shipments, sum(qty) AS qty
FROM e GROUP BY 1, 2"""

_LINE_COLS = ("order_no, line_no, inv_mast_uid, qty_ordered, unit_price, cust_po_no, disposition, source_loc_id, "
              "ship_loc_id, required_date, date_created, customer_id, ship2_name, taker, location_id, carrier_id, "
              "front_counter, cancel_flag, completed, will_call, order_date, promise_date")

TICKET_TIMELINE_SQL = f"""
WITH c AS ({_changed_sql()}),
l AS (SELECT DISTINCT {_LINE_COLS} FROM oe_line WHERE order_no IN (SELECT order_no FROM c)),
t AS (SELECT DISTINCT order_no, oe_line_no, pick_ticket_no, print_date, ship_date, print_quantity, invoice_no
      FROM (SELECT DISTINCT * FROM oe_pick_ticket WHERE delete_flag = 'N') x)
SELECT l.*, t.pick_ticket_no, t.print_date, t.ship_date, t.print_quantity, t.invoice_no
FROM l LEFT JOIN t ON t.order_no = l.order_no AND t.oe_line_no = l.line_no"""


def fulfilment_timeline_sql(as_of: str = AS_OF, days: int = 30) -> str:
    def ev(column: str) -> str:
        return (f"SELECT *, row_number() OVER (PARTITION BY order_no, line_no ORDER BY date_created, new_value, "
                f"created_by) AS n FROM ({_events_sql(column)}) e")
    strip = "CASE WHEN starts_with({0}, 'CORP\\') THEN substring({0}, 6) ELSE {0} END"
    return f"""
WITH c AS ({_changed_sql(as_of, days)}),
l AS (SELECT DISTINCT {_LINE_COLS} FROM oe_line WHERE order_no IN (SELECT order_no FROM c)),
t AS (SELECT *, row_number() OVER (PARTITION BY order_no, oe_line_no ORDER BY print_date, pick_ticket_no) AS n
      FROM (SELECT DISTINCT * FROM oe_pick_ticket WHERE delete_flag = 'N') x),
p AS ({ev(PICK)}), s AS ({ev(SHIPMENT)})
SELECT l.*, s.qty AS qty_invoiced, s.date_created AS ship_date, {strip.format('s.created_by')} AS shipper,
       p.qty AS qty_picked, p.date_created AS pick_date, {strip.format('p.created_by')} AS picker,
       t.pick_ticket_no, t.print_date, t.print_quantity, t.invoice_no
FROM l LEFT JOIN t ON t.order_no = l.order_no AND t.oe_line_no = l.line_no
LEFT JOIN p ON p.order_no = l.order_no AND p.line_no = l.line_no AND p.n = t.n
LEFT JOIN s ON s.order_no = l.order_no AND s.line_no = l.line_no AND s.n = t.n"""


FULFILMENT_TIMELINE_SQL = fulfilment_timeline_sql()

FULFILMENT_REFRESH_SQL = f"""
WITH h AS ({fulfilment_timeline_sql('2021-09-01 00:00:00')}), b AS ({FULFILMENT_TIMELINE_SQL})
SELECT * FROM h WHERE order_no NOT IN (SELECT order_no FROM b)
UNION ALL SELECT * FROM b"""
