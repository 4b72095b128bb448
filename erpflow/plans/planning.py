"""Planning datasets: a demand forecast per item, what each location should
reorder, and which shortages other locations' surplus can cover first.

Order lines and purchase lines are sometimes sent again.  They are taken once
here, by document and line number with the columns in use, so only those
columns are read and shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.dates import as_date, as_timestamp
from erpflow.operators.reshape import conform
from erpflow.plans.common import AS_OF_DATE
from erpflow.sources.io import materialize
from erpflow.sources.tables import Tables

FORECAST_CUTOFF = "2021-06-01"
FORECAST_MONTHS = 3
# Numbers of past months whose mean the forecast may build on.
LOOKBACKS = (3, 6, 12, 24)


def order_demand(oe_line: DataFrame, *columns: str) -> DataFrame:
    """Order lines that were not cancelled, once each, with the columns asked for."""
    lines = oe_line.filter(~F.col("cancel_flag").eqNullSafe("Y"))
    return lines.select(*dict.fromkeys(["order_no", "line_no", *columns])).distinct()


# ------------------------------------------------------------- forecast
def month_number(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def season_factors(totals: Mapping[int, float], before: int) -> dict[int, float]:
    """Each calendar month's demand over the average month's, from the whole years before month ``before``."""
    years = (before - min(totals, default=before)) // 12
    span = range(before - 12 * years, before)
    mean = sum(totals.get(m, 0) for m in span) / (12 * years) if years else 0
    if mean <= 0:
        return dict.fromkeys(range(12), 1.0)
    return {k: max(sum(totals.get(m, 0) for m in span if m % 12 == k) / years / mean, 0.0) for k in range(12)}


def item_outlook(monthly: DataFrame, totals: Mapping[int, float], start: int) -> DataFrame:
    """Per item ordered before month ``start`` and per month from it: ``actual``, ``baseline`` and every candidate forecast.

    A candidate is the mean of the last n months, as it is (``flat_n``) or
    times the month's season factor (``season_n``).  One pass, one row per item.
    """
    at, q = F.col("at"), F.col("quantity")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, q)), F.lit(0.0))

    known, factors = max(start - min(totals, default=start), 1), season_factors(totals, start)
    means = {n: F.greatest(total((at >= start - n) & (at < start)) / min(n, known), F.lit(0.0)) for n in LOOKBACKS}
    ahead = range(start, start + FORECAST_MONTHS)
    wide = monthly.groupBy("inv_mast_uid").agg(
        F.count(F.when(at < start, 1)).alias("seen"), *(m.alias(f"mean_{n}") for n, m in means.items()),
        *(total(at == m).alias(f"actual_{m}") for m in ahead), *(total(at == m - 12).alias(f"baseline_{m}") for m in ahead))
    months = [F.struct(F.lit(m).alias("at"), F.col(f"actual_{m}").alias("actual"), F.col(f"baseline_{m}").alias("baseline"),
                       *(F.col(f"mean_{n}").alias(f"flat_{n}") for n in LOOKBACKS),
                       *((F.col(f"mean_{n}") * factors[m % 12]).alias(f"season_{n}") for n in LOOKBACKS)) for m in ahead]
    return wide.filter("seen > 0").select("inv_mast_uid", F.inline(F.array(*months)))


def demand_forecast(oe_line: DataFrame, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """Order quantity per item for the three months from ``cutoff`` (the first day of a month).

    Several simple forecasts are tried on the three months before the cutoff,
    using older orders only; the one with the least squared error there is
    then made for the months asked for.  ``baseline`` is the same month a year
    earlier, ``actual`` what was ordered.
    """
    first = dt.date.fromisoformat(str(cutoff)[:10])
    start = first.year * 12 + first.month - 1
    lines = order_demand(oe_line, "inv_mast_uid", "qty_ordered", "order_date").filter("order_date IS NOT NULL")
    monthly = materialize(lines.groupBy("inv_mast_uid", month_number(F.col("order_date")).alias("at"))
                          .agg(F.sum("qty_ordered").cast("double").alias("quantity")), "monthly_demand")
    # One row per calendar month.
    totals = {r["at"]: r["quantity"] or 0.0 for r in monthly.filter(F.col("at") < start).groupBy("at").agg(F.sum("quantity").alias("quantity")).collect()}
    names = [f"{kind}_{n}" for n in reversed(LOOKBACKS) for kind in ("flat", "season")]
    held_back = start - FORECAST_MONTHS
    trial = item_outlook(monthly.filter(F.col("at") < start), {m: q for m, q in totals.items() if m < held_back}, held_back)
    errors = trial.agg(*(F.sum(F.pow(F.col(n) - F.col("actual"), 2)).alias(n) for n in names)).first()
    best = min(names, key=lambda n: errors[n] if errors[n] is not None else 0.0)
    out = item_outlook(monthly, totals, start).withColumns({
        "month": F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1)), "forecast": F.col(best)})
    return conform(out, "inv_mast_uid bigint, month date, forecast double, baseline double, actual double")


# ------------------------------------------------------------- reordering
def location_needs(oe_line: DataFrame, inv_loc: DataFrame, po_line: DataFrame, as_of=AS_OF_DATE, history_days: int = 90) -> DataFrame:
    """Per location and item with demand, stock or open purchase orders: demand, available and on_order, 0 where there is none.

    Demand is what was ordered from the location in the ``history_days``
    before ``as_of``; available is on hand less allocated and may be negative;
    on_order sums purchase lines ordered before ``as_of`` and not received.
    """
    day, zero = as_timestamp(f"{as_of} 00:00:00"), F.lit(0).cast("decimal(19,4)")
    since = as_timestamp(f"{dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=history_days)} 00:00:00")
    recent = oe_line.filter((F.col("order_date") >= since) & (F.col("order_date") < day))
    demand = order_demand(recent, "source_loc_id", "inv_mast_uid", "qty_ordered").select(
        F.col("source_loc_id").alias("location_id"), "inv_mast_uid", F.col("qty_ordered").alias("demand"))
    stock = inv_loc.distinct().select("location_id", "inv_mast_uid", (F.coalesce("qty_on_hand", zero) - F.coalesce("qty_allocated", zero)).alias("available"))
    open_lines = (po_line.filter((F.col("order_date") < day) & F.col("received_date").isNull())
                  .select("po_no", "line_no", "location_id", "inv_mast_uid", F.col("qty_ordered").alias("on_order")).distinct().drop("po_no", "line_no"))
    rows = demand.unionByName(stock, allowMissingColumns=True).unionByName(open_lines, allowMissingColumns=True)
    return rows.groupBy("location_id", "inv_mast_uid").agg(*(F.coalesce(F.sum(c), zero).cast("decimal(19,4)").alias(c) for c in ("demand", "available", "on_order")))


def latest_vendor(po_line: DataFrame, as_of=AS_OF_DATE) -> DataFrame:
    """Per item, the vendor of its latest purchase line before ``as_of`` at any location."""
    latest = F.max(F.struct("order_date", "po_no", "line_no", "vendor_id"))["vendor_id"]
    return po_line.filter(F.col("order_date") < as_timestamp(f"{as_of} 00:00:00")).groupBy("inv_mast_uid").agg(latest.alias("latest_vendor"))


def replenishment_plan(oe_line: DataFrame, inv_loc: DataFrame, po_line: DataFrame, inv_mast: DataFrame, as_of=AS_OF_DATE,
                       history_days: int = 90, cover_days: int = 30) -> DataFrame:
    """What each location should reorder to cover ``cover_days`` of expected demand, and from whom.

    The vendor is the location's primary supplier of the item, else the one of
    the item's latest purchase line.  Quantities are compared exactly.
    """
    needs = location_needs(oe_line, inv_loc, po_line, as_of, history_days).filter(F.col("demand") > 0)
    covered = F.col("available") + F.col("on_order")
    missing = F.col("demand") * cover_days - covered * history_days  # in quantity x days, so without a division
    suppliers = inv_loc.groupBy("location_id", "inv_mast_uid").agg(F.min("primary_supplier_id").alias("supplier"))
    out = (needs.filter(missing > 0).join(suppliers, ["location_id", "inv_mast_uid"], "left")
           .join(latest_vendor(po_line, as_of), "inv_mast_uid", "left").join(inv_mast.select("inv_mast_uid", "item_id"), "inv_mast_uid", "left")
           .withColumns({"vendor_id": F.coalesce("supplier", "latest_vendor"), "expected": (F.col("demand") * cover_days).cast("double") / history_days,
                         "qty_needed": missing.cast("double") / history_days}))
    return conform(out, "location_id bigint, inv_mast_uid bigint, item_id string, vendor_id bigint, demand decimal(19,4), "
                        "available decimal(19,4), on_order decimal(19,4), expected double, qty_needed double")


# ------------------------------------------------------------- transfers
def cover_shortages(lanes: pd.DataFrame) -> Iterator[tuple[int, int, str, int]]:
    """Go through one item's lanes in order; each moves what its sender can spare and its receiver still lacks."""
    surplus, shortage = dict(zip(lanes["from_location_id"], lanes["surplus"])), dict(zip(lanes["to_location_id"], lanes["shortage"]))
    for start, end, kind in zip(lanes["from_location_id"], lanes["to_location_id"], lanes["lane_type"]):
        moved = min(surplus[start], shortage[end])
        if moved > 0:
            surplus[start] -= moved
            shortage[end] -= moved
            yield start, end, kind, moved


def transfer_plan(needs: DataFrame, transfers: DataFrame, locations: DataFrame, history_days: int = 90, cover_days: int = 30) -> DataFrame:
    """Cover locations' expected shortages from other locations' surplus, over lanes that transfers have used.

    ``needs`` is ``location_needs``.  ``transfers`` has from_location_id,
    to_location_id, inv_mast_uid, quantity and ``open`` (still under way).
    Lanes within a state come first, then those with the smallest location
    numbers.  An item's lanes depend on one another, so they are gone through
    together; a group is at most one row per lane between a location with
    surplus and one that is short.
    """
    zero = F.lit(0).cast("decimal(19,4)")
    under_way = transfers.filter("open")
    moves = (under_way.select(F.col("from_location_id").alias("location_id"), "inv_mast_uid", F.col("quantity").alias("leaving"))
             .unionByName(under_way.select(F.col("to_location_id").alias("location_id"), "inv_mast_uid", F.col("quantity").alias("coming")), allowMissingColumns=True)
             .groupBy("location_id", "inv_mast_uid").agg(F.sum("leaving").alias("leaving"), F.sum("coming").alias("coming")))
    value = {c: F.coalesce(c, zero).cast("decimal(24,4)") for c in ("demand", "available", "on_order", "leaving", "coming")}
    days = F.lit(history_days).cast("decimal(6,0)")
    expected = value["demand"] * F.lit(cover_days).cast("decimal(6,0)")
    state = materialize(needs.join(moves, ["location_id", "inv_mast_uid"], "full").select(
        "location_id", "inv_mast_uid",
        F.ceil((expected - (value["available"] + value["on_order"] + value["coming"]) * days) / days).cast("long").alias("shortage"),
        F.floor(((value["available"] - value["leaving"]) * days - expected) / days).cast("long").alias("surplus")), "location_balance")
    places = locations.select("location_id", "state")
    lanes = (transfers.select("from_location_id", "to_location_id").distinct()
             .join(places.toDF("from_location_id", "from_state"), "from_location_id", "left")
             .join(places.toDF("to_location_id", "to_state"), "to_location_id", "left")
             .select("from_location_id", "to_location_id", F.when(F.col("from_state") == F.col("to_state"), "IN STATE").otherwise("CROSS STATE").alias("lane_type")))
    senders = state.filter("surplus > 0").select(F.col("location_id").alias("from_location_id"), "inv_mast_uid", "surplus")
    receivers = state.filter("shortage > 0").select(F.col("location_id").alias("to_location_id"), "inv_mast_uid", "shortage")
    choices = senders.join(lanes, "from_location_id").join(receivers, ["to_location_id", "inv_mast_uid"])

    def plan(item: pd.DataFrame) -> pd.DataFrame:
        ordered = item.sort_values(["lane_type", "from_location_id", "to_location_id"], ascending=[False, True, True])
        out = pd.DataFrame(list(cover_shortages(ordered)), columns=["from_location_id", "to_location_id", "lane_type", "quantity"])
        return out.assign(inv_mast_uid=item["inv_mast_uid"].iloc[0])[["inv_mast_uid", *out.columns]]

    return choices.groupBy("inv_mast_uid").applyInPandas(
        plan, "inv_mast_uid bigint, from_location_id bigint, to_location_id bigint, lane_type string, quantity bigint")


# ------------------------------------------------------------- jobs over a table root
def run_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(Tables(spark, root).oe_line)


def run_replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replenishment_plan(t.oe_line, t.inv_loc, t.po_line, t.inv_mast)


# ------------------------------------------------------------- reference SQL (DuckDB)
def location_needs_sql(as_of: str = AS_OF_DATE, history_days: int = 90) -> str:
    return f"""
SELECT location_id, inv_mast_uid, sum(demand) AS demand, sum(available) AS available, sum(on_order) AS on_order FROM (
  SELECT source_loc_id AS location_id, inv_mast_uid, qty_ordered AS demand, 0 AS available, 0 AS on_order FROM (
    SELECT DISTINCT order_no, line_no, source_loc_id, inv_mast_uid, qty_ordered FROM oe_line
    WHERE cancel_flag IS DISTINCT FROM 'Y' AND order_date < DATE '{as_of}' AND order_date >= DATE '{as_of}' - {history_days}) d
  UNION ALL
  SELECT location_id, inv_mast_uid, 0, coalesce(qty_on_hand, 0) - coalesce(qty_allocated, 0), 0 FROM (SELECT DISTINCT * FROM inv_loc) s
  UNION ALL
  SELECT location_id, inv_mast_uid, 0, 0, qty_ordered FROM (
    SELECT DISTINCT po_no, line_no, location_id, inv_mast_uid, qty_ordered FROM po_line
    WHERE order_date < DATE '{as_of}' AND received_date IS NULL) p) x
GROUP BY 1, 2"""


REPLENISHMENT_PLAN_SQL = f"""
WITH needs AS ({location_needs_sql()}),
supplier AS (SELECT location_id, inv_mast_uid, min(primary_supplier_id) AS vendor_id FROM inv_loc GROUP BY 1, 2),
latest AS (SELECT inv_mast_uid, vendor_id FROM po_line WHERE order_date < DATE '{AS_OF_DATE}'
           QUALIFY row_number() OVER (PARTITION BY inv_mast_uid ORDER BY order_date DESC, po_no DESC NULLS LAST, line_no DESC NULLS LAST, vendor_id DESC NULLS LAST) = 1)
SELECT n.location_id, n.inv_mast_uid, m.item_id, coalesce(s.vendor_id, l.vendor_id) AS vendor_id,
       CAST(demand AS DECIMAL(19,4)) AS demand, CAST(available AS DECIMAL(19,4)) AS available, CAST(on_order AS DECIMAL(19,4)) AS on_order,
       CAST(demand * 30 AS DOUBLE) / 90 AS expected, CAST(demand * 30 - (available + on_order) * 90 AS DOUBLE) / 90 AS qty_needed
FROM needs n LEFT JOIN supplier s ON s.location_id = n.location_id AND s.inv_mast_uid = n.inv_mast_uid
LEFT JOIN latest l ON l.inv_mast_uid = n.inv_mast_uid LEFT JOIN inv_mast m ON m.inv_mast_uid = n.inv_mast_uid
WHERE demand > 0 AND demand * 30 > (available + on_order) * 90"""
