"""Tables stored by month, of which a merge rewrites only the months that it changes.

A daily batch touches a few months of a history that spans years.  Rows lie in
a folder per month, and Spark's dynamic partition overwrite replaces exactly
the folders that new rows go to: the rows are staged first and moved in place
when the job commits, so the job may read the table that it writes.  A failed
job leaves the table as it was.  One job at a time may write a table.

Nothing is ever deleted by hand.  A month whose rows all moved elsewhere keeps
a marker row, which readers skip.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.operators.incremental import replace_by_key
from erpflow.operators.reshape import column_names
from erpflow.sources.io import mark_complete, materialize, path_exists, run_together

UNDATED = "undated"


def month_label(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


class MonthlyTable:
    """``columns`` is the layout as DDL; ``date`` gives a row's date, from those columns."""

    def __init__(self, spark: SparkSession, path: str, columns: str, date: Column):
        self.spark, self.path, self.columns, self.date = spark, path.rstrip("/"), columns, date

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def stored(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], f"{self.columns}, is_row boolean, stored_month string")
        return self.spark.read.schema(f"{self.columns}, is_row boolean, stored_month string").parquet(self.path).filter("is_row")

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """All rows, or those of some months; other months' files aren't opened."""
        rows = self.stored()
        if months is not None:
            rows = rows.filter(F.col("stored_month").isin(list(months)))
        return rows.select(*column_names(self.columns))

    def write(self, rows: DataFrame, months: Sequence[str] | None = None, in_months: bool = False) -> None:
        """Replace the months that ``rows`` fall in; with ``months`` given, those, also where no row is left.

        Rows read from another table by month (``in_months``) needn't be shuffled again.
        """
        names = column_names(self.columns)
        rows = rows.select(*names).withColumns({"is_row": F.lit(True), "stored_month": month_label(self.date)})
        if months is not None:
            labels = F.explode(F.array(*map(F.lit, months)) if months else F.array().cast("array<string>"))
            markers = self.spark.range(1).select(F.lit(False).alias("is_row"), labels.alias("stored_month"))
            rows = rows.unionByName(markers, allowMissingColumns=True)
        rows = rows if in_months else rows.hint("rebalance", "stored_month")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stored_month").parquet(self.path))
        mark_complete(self.spark, self.path)  # Spark leaves no marker when it replaces partitions

    def replace_by_key(self, batch: DataFrame, keys: Sequence[str],
                       merge: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = replace_by_key, dropped: DataFrame | None = None) -> list[str]:
        """Merge a batch by document key and return the months rewritten: those of the batch and of the rows it replaces.

        ``dropped`` names further documents to remove.  Of the other months
        only the key columns are read, to see whether a document had rows there.
        """
        keys = list(keys)
        batch = materialize(batch.select(*column_names(self.columns)), "batch")
        named = batch.select(*keys) if dropped is None else batch.select(*keys).union(dropped.select(*keys))
        replaced = self.stored().select(*keys, "stored_month").join(named.distinct(), keys, "left_semi")
        touched = batch.select(month_label(self.date).alias("stored_month")).union(replaced.select("stored_month")).distinct()
        months = sorted(r["stored_month"] for r in touched.collect())  # one row per month
        if months:
            kept = self.read(months) if dropped is None else self.read(months).join(dropped.select(*keys).distinct(), keys, "left_anti")
            self.write(merge(kept, batch, keys), months)
        return months


def publish_months(rows: Callable[[Sequence[str] | None], DataFrame], targets: Sequence[MonthlyTable], months: Sequence[str] | None,
                   then: Callable[[], object] = lambda: None) -> DataFrame:
    """Bring several copies of a reporting table up to date and return the first.

    ``rows(months)`` gives the new rows of some months, or all (None).  They are
    computed once, for the first target, and copied to the others from there.
    ``then`` runs beside the copying, for tables that build on the first.
    """
    first, *rest = targets
    months = months if all(t.exists() for t in targets) else None
    if months == []:
        then()
        return first.read()
    first.write(rows(months), months)
    run_together(then, *[lambda t=t: t.write(first.read(months), months, in_months=True) for t in rest])
    return first.read()
