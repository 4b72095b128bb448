"""Sources and sinks: JDBC, CSV, Parquet tables, publishing and safe rewrites.

Parquet folders cannot be updated in place, and overwriting a folder that the
same plan reads leaves it empty on failure.  ``VersionedTable`` therefore
writes each new state to its own folder and readers switch to it only once
Spark has committed it (the ``_SUCCESS`` marker).  Partitioned tables replace
only the partitions a batch touches, using dynamic partition overwrite.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def run_together(*jobs: Callable[[], object]) -> list:
    """Run independent Spark actions at the same time (one thread each).

    Spark schedules jobs from several threads concurrently, so small writes
    that do not depend on each other share the cluster instead of queueing.
    Errors are raised after all jobs have finished.
    """
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


# ---------------------------------------------------------------- JDBC
def jdbc_scan(spark: SparkSession, options: dict[str, str], query: str | None = None,
              table: str | None = None, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Read a source-side query, or a table in parallel ranges of ``partition_column``.

    A ``query`` cannot be split by Spark, so it reads in one task; pass
    ``table`` plus a numeric ``partition_column`` and bounds for parallel reads.
    """
    reader = spark.read.format("jdbc").options(**options)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def jdbc_overwrite(df: DataFrame, options: dict[str, str], table: str,
                   truncate: bool = True) -> None:
    """Replace a database table.  ``truncate`` keeps the table and its grants."""
    (df.write.format("jdbc").options(**options).option("dbtable", table)
     .option("truncate", str(truncate).lower()).mode("overwrite").save())


# ---------------------------------------------------------------- CSV
def csv_scan(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read CSV files with a header row; every column is text unless a schema says otherwise."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_report(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV part file with a header and return the file's path.

    Upstream stages keep their parallelism; only the final write is one task,
    so this is for reports, not for fact tables.  Blanks inside values are
    written as they are (item codes can end in a blank).
    """
    (df.repartition(1).write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    spark = df.sparkSession
    files = [p for p in list_files(spark, path) if p.rsplit("/", 1)[-1].startswith("part-")]
    return files[0] if files else path


# ---------------------------------------------------------------- Parquet
def append_rows(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Insert-select: append rows, optionally conformed to a column list first."""
    if columns is not None:
        df = df.select(*columns)
    df.write.mode("append").parquet(path)


def truncate_reload(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Replace the rows of a table, keep its schema and return its new state.

    When the table exists its schema wins: columns are taken by name and cast
    to the stored types.  Readers see the old rows until the new ones are all
    written, so a failed reload changes nothing.
    """
    if table.exists():
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.read().schema.fields])
    table.write(df)
    return table.read()


def publish(df: DataFrame, targets: list[str]) -> DataFrame:
    """Write one result to several locations, computing it only once.

    Each target is a ``VersionedTable``: the new state becomes visible to
    readers only after its write has committed, so a failed run never leaves
    a reporting table empty.  The first target is written from the plan and
    the others are copied from it, so the plan's shuffles run a single time.
    Returns the first target's new state.
    """
    spark = df.sparkSession
    first, *rest = [VersionedTable(spark, t) for t in targets]
    first.write(df)
    written = first.read()
    if rest:
        run_together(*[lambda t=t: t.write(written) for t in rest])
    return first.read()


def archive_year(df: DataFrame, date_col: str, year: int, path: str) -> None:
    """Backfill one year into a ``year``-partitioned archive; other years stay.

    Rows outside ``[year-01-01, year+1-01-01)`` are dropped with a range
    filter on the raw column, so the predicate reaches the scan.
    """
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    batch = df.filter((F.col(date_col) >= start) & (F.col(date_col) < end))
    batch = batch.withColumn("year", F.lit(year).cast("int"))
    write_partitions(batch, path, ["year"])


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


# ---------------------------------------------------------------- file system
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave a ``_SUCCESS`` file in a folder, as Spark does after a plain write."""
    fs, jpath = _fs(spark, f"{path}/_SUCCESS")
    fs.createNewFile(jpath)


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(jpath)]


class VersionedTable:
    """A Parquet table whose every state lives in its own ``v=NNNNNN`` folder.

    ``write`` never touches the folder being read: it writes the next
    version, and ``read`` returns the newest version that Spark committed.
    A failed write leaves the previous version in place.  With ``version``
    given, a write of an already committed version is skipped, which makes
    replays of a streaming micro-batch idempotent.
    """

    _VERSION = re.compile(r"v=(\d+)$")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> list[int]:
        # One listing call: the commit markers of all versions.
        fs, jpath = _fs(self.spark, f"{self.path}/v=*/_SUCCESS")
        statuses = fs.globStatus(jpath) or []
        out = []
        for st in statuses:
            m = self._VERSION.search(str(st.getPath().getParent().toString()).rstrip("/"))
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def latest_version(self) -> int | None:
        versions = self._committed()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def superseded(self, keep: int = 2) -> list[str]:
        """Folders of committed versions older than the newest ``keep``.

        Versions are never deleted here; a retention job can remove these
        once no reader still uses them.
        """
        versions = self._committed()
        old = versions[:-keep] if keep > 0 else versions
        return [self._folder(v) for v in old]

    def _folder(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        version = self.latest_version()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._folder(version))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        current = self.latest_version()
        if version is None:
            version = 0 if current is None else current + 1
        elif current is not None and version <= current:
            return current
        df.write.mode("overwrite").parquet(self._folder(version))
        return version


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint dir and read it back.

    Used where a plan branches: every consumer then reads the stored rows
    instead of re-running (and re-planning) the shared lineage, and the rows
    survive the loss of the executors that computed them.
    """
    from erpflow.session import job_folder

    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
