"""Reconciliation of an outside inventory feed against the item master.

Feed rows that match an item and its selling unit become the
cross-reference table written back to the operational database; rows with
an unknown item or disagreeing units become one CSV exception report.  Both
outputs come from the same two DataFrames, with no staging round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.operators.reshape import conform
from erpflow.session import job_folder
from erpflow.sources.io import csv_report, jdbc_overwrite
from erpflow.sources.tables import Tables

FEED_COLUMNS = (
    "file_name string, arrived_at timestamp_ntz, line_no bigint, item string, feed_unit string, "
    "mapped_unit string, branch_code string, qty_text string"
)
CROSS_REFERENCE_COLUMNS = FEED_COLUMNS + ", inv_mast_uid bigint, item_desc string"


def item_cross_reference(feed: DataFrame, inv_mast: DataFrame) -> DataFrame:
    """Feed rows (repeats kept) whose item and mapped unit equal an item's ID
    and selling unit exactly; NULL never matches."""
    items = inv_mast.select(F.col("item_id").alias("item"), F.col("default_selling_unit").alias("mapped_unit"),
                            "inv_mast_uid", "item_desc")
    return conform(feed.join(items, ["item", "mapped_unit"], "inner"), CROSS_REFERENCE_COLUMNS)


def item_exceptions(feed: DataFrame, inv_mast: DataFrame) -> DataFrame:
    """Distinct feed rows with an unknown item, or whose feed unit differs from
    the mapped unit, or whose mapped unit differs from the item's selling unit.

    A comparison with NULL is not a difference, so a NULL unit alone never
    makes an exception; '' is a value.
    """
    items = inv_mast.select(F.col("item_id").alias("__item"),
                            F.col("default_selling_unit").alias("__unit")).distinct()
    j = feed.join(items, feed["item"] == items["__item"], "left")
    unknown = F.col("__item").isNull()
    differs = (F.coalesce(F.col("feed_unit") != F.col("mapped_unit"), F.lit(False))
               | F.coalesce(F.col("mapped_unit") != F.col("__unit"), F.lit(False)))
    return conform(j.filter(unknown | (F.col("__item").isNotNull() & differs)), FEED_COLUMNS).distinct()


def write_cross_reference(xref: DataFrame, jdbc_options: dict[str, str] | None, table: str,
                          path: str | None = None) -> None:
    """Replace the cross-reference table: in the operational database when
    connection options are given, else as a Parquet table at ``path``."""
    if jdbc_options:
        jdbc_overwrite(xref, jdbc_options, table)
    else:
        xref.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------- jobs over a table root
def run_item_cross_reference(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    xref = item_cross_reference(t.item_feed, t.inv_mast)
    path = job_folder(spark, "item_cross_reference")
    write_cross_reference(xref, None, "item_cross_reference", path)
    return conform(spark.read.parquet(path), CROSS_REFERENCE_COLUMNS)


def run_item_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Exception rows, also written as one CSV report with a header."""
    t = Tables(spark, root)
    exceptions = item_exceptions(t.item_feed, t.inv_mast)
    csv_report(exceptions, job_folder(spark, "item_exceptions"))
    return exceptions


# ------------------------------------------------------------- reference SQL (DuckDB)
ITEM_CROSS_REFERENCE_SQL = """
SELECT f.*, m.inv_mast_uid, m.item_desc
FROM item_feed f JOIN inv_mast m ON m.item_id = f.item AND m.default_selling_unit = f.mapped_unit"""

ITEM_EXCEPTIONS_SQL = """
SELECT DISTINCT f.* FROM item_feed f
LEFT JOIN (SELECT DISTINCT item_id, default_selling_unit FROM inv_mast) m ON m.item_id = f.item
WHERE m.item_id IS NULL
   OR coalesce(f.feed_unit <> f.mapped_unit, false) OR coalesce(f.mapped_unit <> m.default_selling_unit, false)"""
