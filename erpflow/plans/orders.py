"""Order datasets: the history of every order line's values, lines shipped but
not billed, and items that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.functions.dates import as_timestamp
from erpflow.operators.reshape import conform
from erpflow.plans.common import AS_OF
from erpflow.plans.planning import order_demand
from erpflow.sources.io import materialize
from erpflow.sources.tables import Tables

# Items of one order that are paired within one task; longer orders are cut into parts of this size.
BASKET_PART = 200


def order_line_history(audit_trail: DataFrame) -> DataFrame:
    """Every value of every changed column of an order line, with the period it held.

    Of several changes at one instant the greatest value counts (then the
    greatest login).  A change to the value that holds already starts no new
    period.  The periods of a column follow each other without gaps, and the
    last one is current.
    """
    keys = ["key1_value", "line_no", "column_changed"]
    changes = audit_trail.filter(F.col("key1_cd") == "order_no")
    # One shuffle and one sort serve all three windows.
    in_time = Window.partitionBy(*keys).orderBy("date_created", "new_value", "created_by")
    last_of_instant = ~F.lead("date_created").over(in_time).eqNullSafe(F.col("date_created"))
    settled = changes.withColumn("__last", last_of_instant).filter("__last")
    starts = settled.withColumn("__starts", (F.row_number().over(in_time) == 1) | ~F.lag("new_value").over(in_time).eqNullSafe(F.col("new_value"))).filter("__starts")
    out = starts.withColumn("valid_to", F.lead("date_created").over(in_time)).withColumnsRenamed(
        {"key1_value": "order_no", "new_value": "value", "date_created": "valid_from", "created_by": "changed_by"})
    return conform(out.withColumn("is_current", F.col("valid_to").isNull()),
                   "order_no string, line_no bigint, column_changed string, value string, valid_from timestamp_ntz, "
                   "valid_to timestamp_ntz, is_current boolean, changed_by string")


def unbilled_shipments(oe_pick_ticket: DataFrame, invoice_line: DataFrame, oe_line: DataFrame, as_of=AS_OF) -> DataFrame:
    """Order lines of which more was shipped than invoiced by ``as_of``, with quantity and value still to bill.

    Tickets and invoices are summed per order line before they meet, whichever
    invoice a ticket names.  A ticket without an order line keeps its row, with
    unknown price and value.
    """
    key, now = ["order_no", "line_no"], as_timestamp(as_of)
    shipped = (oe_pick_ticket.filter((F.col("delete_flag") == "N") & (F.col("ship_date") <= now))
               .select("pick_ticket_no", "order_no", F.col("oe_line_no").alias("line_no"), "ship_date", "print_quantity").distinct()
               .groupBy(*key).agg(F.sum("print_quantity").alias("qty_shipped"), F.min("ship_date").alias("first_ship_date")))
    invoiced = (invoice_line.filter((F.col("invoice_adjustment_type") == "I") & (F.col("rebilled_flag") == "N") & (F.col("invoice_date") <= now))
                .select("invoice_no", "order_no", F.col("oe_line_number").alias("line_no"), F.col("qty_shipped").alias("quantity")).distinct()
                .groupBy(*key).agg(F.sum("quantity").alias("qty_invoiced")))
    # A line sent twice with other values counts once, with its greatest ones.
    lines = oe_line.groupBy(*key).agg(F.max(F.struct("customer_id", "inv_mast_uid", "unit_price")).alias("line")).select(*key, "line.*")
    open_lines = (shipped.join(invoiced, key, "left").withColumn("qty_invoiced", F.coalesce("qty_invoiced", F.lit(0).cast("decimal(29,4)")))
                  .withColumn("qty_unbilled", F.col("qty_shipped") - F.col("qty_invoiced")).filter("qty_unbilled > 0"))
    value = F.round(F.col("qty_unbilled").cast("decimal(18,4)") * F.col("unit_price").cast("decimal(18,4)"), 4)
    return conform(open_lines.join(lines, key, "left").withColumn("value_unbilled", value),
                   "order_no string, line_no bigint, customer_id string, inv_mast_uid bigint, first_ship_date timestamp_ntz, "
                   "qty_shipped decimal(19,4), qty_invoiced decimal(19,4), qty_unbilled decimal(19,4), unit_price decimal(19,4), "
                   "value_unbilled decimal(19,4)")


def items_bought_together(oe_line: DataFrame, min_orders: int = 5, part: int = BASKET_PART) -> DataFrame:
    """Pairs of items ordered together by at least ``min_orders`` orders and more often than chance.

    An item in fewer orders can't be in such a pair, so it goes first.  The
    rest of an order is cut into parts by item; every two parts are paired on
    their own, so a very long order spreads over many tasks and each pair of
    its items still meets once.
    """
    baskets = materialize(order_demand(oe_line, "inv_mast_uid").select("order_no", "inv_mast_uid").distinct(), "baskets")
    orders = baskets.agg(F.count_distinct("order_no")).first()[0]
    items = baskets.groupBy("inv_mast_uid").agg(F.count("*").alias("orders")).filter(F.col("orders") >= min_orders)
    kept = baskets.join(items, "inv_mast_uid")
    parts = kept.groupBy("order_no").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    placed = kept.join(parts, "order_no").withColumn("own", F.pmod(F.hash("inv_mast_uid"), F.col("parts")))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = placed.select("order_no", F.col("own").alias("part_a"), others.alias("part_b"), F.col("inv_mast_uid").alias("item_a"), F.col("orders").alias("orders_a"))
    right = placed.select("order_no", others.alias("part_a"), F.col("own").alias("part_b"), F.col("inv_mast_uid").alias("item_b"), F.col("orders").alias("orders_b"))
    pairs = (left.join(right, ["order_no", "part_a", "part_b"]).filter("item_a < item_b")
             .groupBy("item_a", "item_b", "orders_a", "orders_b").agg(F.count("*").alias("orders_both")).filter(F.col("orders_both") >= min_orders))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * (F.col(b) if isinstance(b, str) else F.lit(b)).cast("decimal(19,0)")
    both, chance = exact("orders_both", orders), exact("orders_a", "orders_b")
    return conform(pairs.filter(both > chance).withColumns({
        "support": F.col("orders_both") / F.lit(orders), "confidence_a_b": F.col("orders_both") / F.col("orders_a"),
        "confidence_b_a": F.col("orders_both") / F.col("orders_b"), "lift": both.cast("double") / chance.cast("double")}),
        "item_a bigint, item_b bigint, orders_a bigint, orders_b bigint, orders_both bigint, support double, "
        "confidence_a_b double, confidence_b_a double, lift double")


# ------------------------------------------------------------- jobs over a table root
def run_order_line_history(spark: SparkSession, root: str) -> DataFrame:
    return order_line_history(Tables(spark, root).audit_trail)


def run_unbilled_shipments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unbilled_shipments(t.oe_pick_ticket, t.invoice_line, t.oe_line)


def run_items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return items_bought_together(Tables(spark, root).oe_line)


# ------------------------------------------------------------- reference SQL (DuckDB)
ORDER_LINE_HISTORY_SQL = """
WITH instants AS (SELECT key1_value, line_no, column_changed, date_created, new_value, created_by FROM audit_trail WHERE key1_cd = 'order_no'
  QUALIFY row_number() OVER (PARTITION BY key1_value, line_no, column_changed, date_created
                             ORDER BY new_value DESC NULLS LAST, created_by DESC NULLS LAST) = 1),
steps AS (SELECT *, lag(new_value) OVER w AS before, row_number() OVER w AS n FROM instants
          WINDOW w AS (PARTITION BY key1_value, line_no, column_changed ORDER BY date_created NULLS FIRST)),
starts AS (SELECT *, lead(date_created) OVER (PARTITION BY key1_value, line_no, column_changed ORDER BY date_created NULLS FIRST) AS valid_to
           FROM steps WHERE n = 1 OR new_value IS DISTINCT FROM before)
SELECT key1_value AS order_no, line_no, column_changed, new_value AS value, date_created AS valid_from, valid_to,
       valid_to IS NULL AS is_current, created_by AS changed_by FROM starts"""

UNBILLED_SHIPMENTS_SQL = f"""
WITH s AS (SELECT order_no, oe_line_no AS line_no, sum(print_quantity) AS qty_shipped, min(ship_date) AS first_ship_date FROM (
             SELECT DISTINCT pick_ticket_no, order_no, oe_line_no, ship_date, print_quantity FROM oe_pick_ticket
             WHERE delete_flag = 'N' AND ship_date <= TIMESTAMP '{AS_OF}') t GROUP BY 1, 2),
i AS (SELECT order_no, oe_line_number AS line_no, sum(qty_shipped) AS qty_invoiced FROM (
        SELECT DISTINCT invoice_no, order_no, oe_line_number, qty_shipped FROM invoice_line
        WHERE invoice_adjustment_type = 'I' AND rebilled_flag = 'N' AND invoice_date <= TIMESTAMP '{AS_OF}') t GROUP BY 1, 2),
l AS (SELECT order_no, line_no, customer_id, inv_mast_uid, unit_price FROM oe_line
      QUALIFY row_number() OVER (PARTITION BY order_no, line_no ORDER BY customer_id DESC NULLS LAST, inv_mast_uid DESC NULLS LAST, unit_price DESC NULLS LAST) = 1)
SELECT s.order_no, s.line_no, l.customer_id, l.inv_mast_uid, s.first_ship_date, CAST(s.qty_shipped AS DECIMAL(19,4)) AS qty_shipped,
       CAST(coalesce(i.qty_invoiced, 0) AS DECIMAL(19,4)) AS qty_invoiced, CAST(s.qty_shipped - coalesce(i.qty_invoiced, 0) AS DECIMAL(19,4)) AS qty_unbilled,
       l.unit_price, CAST(round(CAST(s.qty_shipped - coalesce(i.qty_invoiced, 0) AS DECIMAL(18,4)) * CAST(l.unit_price AS DECIMAL(18,4)), 4) AS DECIMAL(19,4)) AS value_unbilled
FROM s LEFT JOIN i ON i.order_no = s.order_no AND i.line_no = s.line_no
LEFT JOIN l ON l.order_no = s.order_no AND l.line_no = s.line_no
WHERE s.qty_shipped > coalesce(i.qty_invoiced, 0)"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_no, inv_mast_uid AS item FROM oe_line WHERE cancel_flag IS DISTINCT FROM 'Y'),
n AS (SELECT item, count(*) AS orders FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT order_no) AS total FROM b),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders_both FROM b x JOIN b y ON y.order_no = x.order_no AND x.item < y.item GROUP BY 1, 2)
SELECT item_a, item_b, a.orders AS orders_a, c.orders AS orders_b, orders_both, orders_both / total AS support,
       orders_both / a.orders AS confidence_a_b, orders_both / c.orders AS confidence_b_a,
       CAST(orders_both * total AS DOUBLE) / (a.orders * c.orders) AS lift
FROM p JOIN n a ON a.item = item_a JOIN n c ON c.item = item_b CROSS JOIN t
WHERE orders_both >= 5 AND orders_both * total > a.orders * c.orders"""
