"""Structured Streaming jobs over the inventory feed and the order change log.

* ``ingest_new_files``: loads each feed file as it lands, exactly once, into
  a staging table (file sink with its commit log), typing the quantity and
  keeping the file each row came from.
* ``branch_stock_stream``: each arriving file replaces all stock rows of the
  branches it mentions.  The target is partitioned by branch and only the
  touched partitions are rewritten; a later-arrived file never loses to an
  earlier one, so micro-batch boundaries do not change the result.
* ``pick_ship_stream``: running picked and shipped quantities per order line
  as audit rows arrive; repeated rows count once across restarts, and each
  micro-batch appends the totals of the order lines it changed.

All jobs run with a checkpoint, so a restart neither loses nor repeats input,
and their per-batch writes are idempotent when a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.functions.columns import blank_to_zero, parse_number
from erpflow.operators.reshape import column_names
from erpflow.session import job_folder
from erpflow.sources.io import VersionedTable, path_exists
from erpflow.sources.schemas import FEED_FILE_SCHEMA, TABLE_SCHEMAS

FEED_STAGING_COLUMNS = (
    "file_name string, arrived_at timestamp_ntz, line_no bigint, item string, feed_unit string, "
    "mapped_unit string, branch_code string, qty_text string, qty decimal(19,4)"
)
BRANCH_STOCK_COLUMNS = ("branch_code string, item string, feed_unit string, qty_text string, file_name string, "
                        "arrived_at timestamp_ntz")
PICK_SHIP_COLUMNS = ("order_no string, line_no bigint, picks bigint, shipments bigint, qty_picked double, "
                     "qty_shipped double, last_event timestamp_ntz")


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                     null_value: str | None = None) -> DataFrame:
    """Feed files under ``landing/file_name=<name>/`` as a stream, all text.

    The file name comes from the folder the file lies in; rows are typed
    after reading (``arrived_at`` to a timestamp, ``line_no`` to a number).
    Blanks inside values are kept.  ``null_value`` is the feed's marker for a
    missing value, so that '' stays an empty string.
    """
    reader = (spark.readStream.schema(FEED_FILE_SCHEMA + ", file_name string").option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(landing)
    return raw.select("file_name", F.col("arrived_at").try_cast("timestamp_ntz").alias("arrived_at"),
                      F.col("line_no").try_cast("bigint").alias("line_no"), "item", "feed_unit",
                      "mapped_unit", "branch_code", "qty_text")


def ingest_new_files(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, null_value: str | None = None) -> DataFrame:
    """Append every new feed file to the staging table once; return the table.

    ``qty`` is the trimmed quantity text: '' is 0, a plain signed number its
    value, anything else (such as '1,200') NULL.  Runs until no new file is
    left (``availableNow``); run it again when files arrive.
    """
    rows = (read_feed_stream(spark, landing, max_files_per_trigger, null_value)
            .withColumn("qty", blank_to_zero("qty_text")))
    query = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(staging))
    query.awaitTermination()
    return read_staging(spark, staging)


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    if not path_exists(spark, staging):
        return spark.createDataFrame([], FEED_STAGING_COLUMNS)
    return spark.read.schema(FEED_STAGING_COLUMNS).parquet(staging)


def with_kept_rows(batch: DataFrame, use: Callable[[DataFrame], None]) -> None:
    """Keep a micro-batch's rows while ``use`` reads them several times, instead of computing each time anew."""
    batch.persist()
    try:
        use(batch)
    finally:
        batch.unpersist()


def _stamp(arrived: str = "arrived_at", name: str = "file_name"):
    return F.struct(F.col(arrived).alias("a"), F.col(name).alias("f"))


STAMP_COLUMNS = "branch_code string, arrived_at timestamp_ntz, file_name string"


def apply_branch_files(batch: DataFrame, target: str, batch_id: int) -> None:
    """Replace, per branch, the stored rows by the rows of the latest file in the batch.

    The target is partitioned by ``slot``: the branch code, or for rows with
    no branch a slot per batch so they accumulate.  Only touched slots are
    rewritten (dynamic partition overwrite).  A small stamps table, one row
    per branch naming the file it holds, decides whether an incoming file is
    later than the held one without scanning the target; it is versioned by
    batch, so a replayed batch rewrites the same slots and skips the stamps.
    """
    spark = batch.sparkSession
    stamps = VersionedTable(spark, f"{target.rstrip('/')}_stamps")
    rows = batch.select(*[c.split(" ")[0] for c in BRANCH_STOCK_COLUMNS.split(", ")])
    latest = (rows.filter(F.col("branch_code").isNotNull()).groupBy("branch_code")
              .agg(F.max(_stamp()).alias("__new")))
    held = stamps.read(STAMP_COLUMNS).select("branch_code", _stamp().alias("__held"))
    latest = latest.join(held, "branch_code", "left").filter(
        F.col("__held").isNull() | (F.col("__new") >= F.col("__held")))
    winners = latest.select("branch_code", F.col("__new.a").alias("arrived_at"), F.col("__new.f").alias("file_name"))
    replacing = rows.join(winners, ["branch_code", "arrived_at", "file_name"], "left_semi").withColumn(
        "slot", F.concat(F.lit("b="), F.col("branch_code")))
    loose = rows.filter(F.col("branch_code").isNull()).withColumn("slot", F.lit(f"null-batch-{batch_id:09d}"))
    out = replacing.unionByName(loose)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slot").parquet(target))
    current = stamps.read(STAMP_COLUMNS)
    updated = current.join(winners.select("branch_code"), "branch_code", "left_anti").unionByName(
        winners.select("branch_code", "arrived_at", "file_name"))
    stamps.write(updated, version=batch_id + 1)


def branch_stock_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, null_value: str | None = None) -> DataFrame:
    """Run the per-branch upsert over all landed files; return the target's rows."""
    rows = read_feed_stream(spark, landing, max_files_per_trigger, null_value)
    query = (rows.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda df, batch_id: with_kept_rows(df, lambda kept: apply_branch_files(kept, target, batch_id))).start())
    query.awaitTermination()
    return read_branch_stock(spark, target)


def read_branch_stock(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], BRANCH_STOCK_COLUMNS)
    return (spark.read.schema(BRANCH_STOCK_COLUMNS + ", slot string").parquet(target)
            .select(*[c.split(" ")[0] for c in BRANCH_STOCK_COLUMNS.split(", ")]))


# ------------------------------------------------------------- change log
PICK = "qty_on_pick_tickets"
SHIPMENT = "qty_invoiced"


def pick_ship_events(audit: DataFrame) -> DataFrame:
    """Pick and shipment rows of the change log with a value above 0, each distinct row once.

    Deduplication keeps every distinct row seen in the checkpointed state
    (no watermark: late rows with old dates still count).  Configure the
    RocksDB state store so that state lives on local disk, not in memory.
    """
    value = parse_number("new_value")
    ev = (audit.filter((F.col("key1_cd") == "order_no") & F.col("column_changed").isin(PICK, SHIPMENT))
          .withColumn("__v", value).filter(F.col("__v") > 0))
    return ev.dropDuplicates(audit.columns)


def pick_ship_totals(events: DataFrame) -> DataFrame:
    pick = F.col("column_changed") == PICK
    ship = F.col("column_changed") == SHIPMENT
    return (events.groupBy(F.col("key1_value").alias("order_no"), "line_no")
            .agg(F.count(F.when(pick, 1)).alias("picks"), F.count(F.when(ship, 1)).alias("shipments"),
                 F.coalesce(F.sum(F.when(pick, F.col("__v"))), F.lit(0.0)).alias("qty_picked"),
                 F.coalesce(F.sum(F.when(ship, F.col("__v"))), F.lit(0.0)).alias("qty_shipped"),
                 F.max("date_created").alias("last_event")))


def run_audit_pick_ship_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change log table itself (a glob naming exactly its one file)."""
    base = job_folder(spark, "audit_pick_ship")
    return pick_ship_stream(spark, f"{root.rstrip('/')}/[a]udit_trail.parquet", f"{base}/results", f"{base}/checkpoint")


def store_line_totals(batch: DataFrame, results: str, batch_id: int) -> None:
    """Write the totals of the order lines that a batch changed, in a folder of the batch's own.

    Nothing else is read or written, and a replayed batch writes the same folder again.
    """
    batch.select(*column_names(PICK_SHIP_COLUMNS)).write.mode("overwrite").parquet(f"{results.rstrip('/')}/batch={batch_id}")


def read_line_totals(spark: SparkSession, results: str) -> DataFrame:
    """The newest totals of every order line."""
    names = column_names(PICK_SHIP_COLUMNS)
    if not path_exists(spark, results):
        return spark.createDataFrame([], PICK_SHIP_COLUMNS)
    totals = F.struct(*names[2:])
    return (spark.read.schema(f"{PICK_SHIP_COLUMNS}, batch bigint").parquet(results)
            .groupBy(*names[:2]).agg(F.max_by(totals, "batch").alias("newest")).select(*names[:2], "newest.*"))


def pick_ship_stream(spark: SparkSession, source: str, results: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream audit files from ``source`` (a folder or glob) into a results table.

    Each micro-batch carries the order lines whose totals changed (update
    mode) and appends them; readers take the newest totals per line.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["audit_trail"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = pick_ship_totals(pick_ship_events(reader.parquet(source)))
    query = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).foreachBatch(lambda df, batch_id: store_line_totals(df, results, batch_id)).start())
    query.awaitTermination()
    return read_line_totals(spark, results)


AUDIT_PICK_SHIP_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM audit_trail WHERE key1_cd = 'order_no'
           AND column_changed IN ('qty_on_pick_tickets', 'qty_invoiced')),
v AS (SELECT *, CASE WHEN regexp_full_match(trim(new_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                     THEN TRY_CAST(trim(new_value) AS DOUBLE) END AS q FROM e)
SELECT key1_value AS order_no, line_no,
       count(*) FILTER (WHERE column_changed = 'qty_on_pick_tickets') AS picks,
       count(*) FILTER (WHERE column_changed = 'qty_invoiced') AS shipments,
       coalesce(sum(q) FILTER (WHERE column_changed = 'qty_on_pick_tickets'), 0) AS qty_picked,
       coalesce(sum(q) FILTER (WHERE column_changed = 'qty_invoiced'), 0) AS qty_shipped,
       max(date_created) AS last_event
FROM v WHERE q > 0 GROUP BY key1_value, line_no"""
