"""Exact deduplication as a stream: digests stay in disk-backed state for good.

The state holds, for every digest, the row that stays (the largest document
id), where its content lies (file and row), and the size of its group; it never
expires.  Equal digests are only a hint: the full texts of all hits are compared,
and rows that differ in spite of equal digests are grouped by their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import possibly_in, stored
from erpflow.session import job_folder

# State lies in RocksDB; its many small stores save changes only, and reserve no disk space ahead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def keyed(docs: DataFrame, digest) -> DataFrame:
    """Document id, text, its digest, and the file and row where it lies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), digest(text).alias("digest"),
                       F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))


def track_groups(arriving: DataFrame, folder: str) -> DataFrame:
    """Run the stream over all waiting files and return the newest state of every digest.

    ``arriving`` is a streaming frame with doc_id, digest and place.  Each
    micro-batch is combined within its tasks before rows meet their state, so a
    text with any number of copies adds one row per task.  Calling this again
    with the same ``folder`` takes up only new files.
    """
    spark = arriving.sparkSession
    groups = arriving.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.select("*", F.lit(batch).alias("batch")).write.mode("overwrite").parquet(f"{folder}/groups/{batch:08d}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (groups.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{folder}/progress")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    versions = spark.read.schema("digest string, keeper struct<doc_id long, place struct<file_path string, row_index long>>, group_size long, batch int") \
        .option("recursiveFileLookup", "true").parquet(f"{folder}/groups")
    return versions.groupBy("digest").agg(F.max_by(F.struct("keeper", "group_size"), "batch").alias("g")).select("digest", "g.*")


def deduplicate(spark: SparkSession, path: str, folder: str | None = None, digest=sha256, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files at ``path`` (doc_id, text) and name the row that stays for every row.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text.  A
    missing text counts as empty.  Of equal texts the largest document id stays;
    of rows that repeat even that, the last by file and row.  Rows without an id
    stay only if no copy has one.  An empty table gives an empty result.
    ``folder`` keeps the stream's state and progress between calls.
    """
    folder = folder or job_folder(spark, "exact-dedup")
    source = spark.read.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # As a pattern, the path may name one file as well as a folder.
    arriving = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{parent}/{{{name}}}")
    groups = track_groups(keyed(arriving, digest).drop("text"), folder)
    rows = keyed(source, digest)

    # Compare the full texts of all hits.  Equal ones combine within their task, and texts without copies stay where they are.
    several = stored(groups.where("group_size > 1").select("digest"), "dedup-groups")
    hits = rows.where(possibly_in(several, "digest")(F.col("digest"))).select("digest", "text").distinct()
    clashes = stored(hits.groupBy("digest").count().where("count > 1").select("digest"), "dedup-clashes")
    named = rows.join(groups, "digest")
    if not clashes.isEmpty():
        clashing = stored(rows.join(clashes, "digest", "left_semi"), "dedup-clashing")
        told_apart = clashing.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size"))
        named = named.join(clashes, "digest", "left_anti").unionByName(clashing.join(told_apart, ["digest", "text"]))
    return named.select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("keeper.place")).alias("kept"), "text", "digest")


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays, the number of copies and the text's digest."""
    return deduplicate(spark, f"{root.rstrip('/')}/documents.parquet").select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
