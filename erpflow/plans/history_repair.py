"""Repair of a stored history that has drifted from its source.

Refresh jobs take recent rows only.  Documents that the source deleted,
corrected or added outside their window stay wrong in the history until a
comparison of the two finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.operators.reshape import conform
from erpflow.sources.io import materialize
from erpflow.sources.monthly import MonthlyTable


def history_differences(history: DataFrame, source: DataFrame, key: str, amount: str) -> DataFrame:
    """One row per document whose rows differ between history and source, compared as sets of whole rows.

    ``status`` is deleted (no rows in the source), missing (none in the
    history) or changed, with the number of rows and the sum of ``amount`` on
    each side.  Repeated rows and their order don't matter; NULL equals NULL.
    """
    sides = (history.select("*", F.lit(1).alias("__stored"), F.lit(0).alias("__sent"))
             .unionByName(source.select("*", F.lit(0).alias("__stored"), F.lit(1).alias("__sent"))))
    rows = sides.groupBy(*history.columns).agg(F.max("__stored").alias("__stored"), F.max("__sent").alias("__sent"))
    zero = F.lit(0).cast("decimal(29,4)")
    total = lambda side: F.coalesce(F.sum(F.when(F.col(side) == 1, F.col(amount))), zero)
    documents = rows.groupBy(key).agg(F.sum("__stored").alias("history_lines"), F.sum("__sent").alias("source_lines"), total("__stored").alias("history_amount"),
                                      total("__sent").alias("source_amount"), F.max((F.col("__stored") != F.col("__sent"))).alias("__differs"))
    status = F.when(F.col("source_lines") == 0, "deleted").when(F.col("history_lines") == 0, "missing").otherwise("changed")
    return conform(documents.filter("__differs").withColumn("status", status), f"{key} string, status string, history_lines bigint, source_lines bigint, "
                                                                               "history_amount decimal(29,4), source_amount decimal(29,4)")


def repair_history(history: MonthlyTable, removed: MonthlyTable, source: DataFrame, key: str, amount: str) -> DataFrame:
    """Make the history equal the source and return what differed.

    Rows of deleted documents move to ``removed``.  Only months in which a
    document differs are written; without differences nothing is.
    """
    found = materialize(history_differences(history.read(), source, key, amount), "history_differences")
    if not found.isEmpty():
        gone = found.filter("status = 'deleted'").select(key)
        removed.replace_by_key(history.read().join(gone, key, "left_semi").distinct(), [key])
        history.replace_by_key(source.join(found.select(key), key, "left_semi").distinct(), [key], dropped=gone)
    return found
