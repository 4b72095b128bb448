"""Product recall: where a vendor's faulty deliveries went, through transfers between locations, to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.functions.dates import as_date
from erpflow.operators.reshape import conform
from erpflow.sources.io import materialize

PLACE = ["location_id", "inv_mast_uid"]


def faulty_deliveries(po_line: DataFrame, vendor_id: int, received_from, received_to) -> DataFrame:
    """First receipt per location and item from one vendor within the given days, both included: ``exposed_from``."""
    received = (F.col("received_date") >= as_date(received_from).cast("timestamp_ntz")) & (
        F.col("received_date") < F.date_add(as_date(received_to), 1).cast("timestamp_ntz"))
    return (po_line.filter((F.col("vendor_id") == vendor_id) & (F.col("qty_received") > 0) & received)
            .groupBy(*PLACE).agg(F.min("received_date").alias("exposed_from")))


def exposed_locations(deliveries: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every location that may hold the items, with the earliest time that it can have had them.

    ``transfers`` has from_location_id, to_location_id, inv_mast_uid and
    moved_at.  A transfer passes exposure on if it left no earlier than the
    sender was exposed.  Each round follows transfers from the locations whose
    time became known or earlier in the round before, so the number of rounds
    is at most the longest chain of locations.
    """
    known = frontier = materialize(deliveries.select(*PLACE, "exposed_from"), "exposed_locations")
    moves = materialize(transfers.join(known.select("inv_mast_uid").distinct(), "inv_mast_uid", "left_semi")
                        .select("from_location_id", "to_location_id", "inv_mast_uid", "moved_at").distinct(), "recalled_transfers")
    while True:
        reached = (moves.join(frontier.withColumnRenamed("location_id", "from_location_id"), ["from_location_id", "inv_mast_uid"])
                   .filter("moved_at >= exposed_from").groupBy(F.col("to_location_id").alias("location_id"), "inv_mast_uid")
                   .agg(F.min("moved_at").alias("reached")))
        news = reached.join(known, PLACE, "left").filter("exposed_from IS NULL OR reached < exposed_from")
        frontier = materialize(news.select(*PLACE, F.col("reached").alias("exposed_from")), "exposed_locations")
        if frontier.isEmpty():
            return known
        known = materialize(known.unionByName(frontier).groupBy(*PLACE).agg(F.min("exposed_from").alias("exposed_from")), "exposed_locations")


def recall_trace(exposed: DataFrame, oe_line: DataFrame, oe_pick_ticket: DataFrame, inv_mast: DataFrame) -> DataFrame:
    """Customers and items shipped from an exposed location since its exposure: first shipment, quantity and orders."""
    shipped = (oe_pick_ticket.filter((F.col("delete_flag") == "N") & (F.col("print_quantity") > 0) & F.col("ship_date").isNotNull())
               .select("pick_ticket_no", "order_no", F.col("oe_line_no").alias("line_no"), "ship_date", "print_quantity").distinct())
    lines = (oe_line.select("order_no", "line_no", "customer_id", "inv_mast_uid", F.col("source_loc_id").alias("location_id")).distinct()
             .join(exposed, PLACE))  # few items are recalled, so this is the small side
    out = (shipped.join(lines, ["order_no", "line_no"]).filter("ship_date >= exposed_from").groupBy("customer_id", "inv_mast_uid")
           .agg(F.min("ship_date").alias("first_ship_date"), F.sum("print_quantity").alias("qty_shipped"), F.count_distinct("order_no").alias("orders")))
    return conform(out.join(inv_mast.select("inv_mast_uid", "item_id"), "inv_mast_uid", "left"),
                   "customer_id string, inv_mast_uid bigint, item_id string, first_ship_date timestamp_ntz, qty_shipped decimal(29,4), orders bigint")
