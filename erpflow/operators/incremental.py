"""Incremental merges and load checks.

Each merge is a pure function returning the new table contents; storing the
result safely is the job of ``sources.io`` (new version, then switch).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.operators.reshape import one_per_key


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   null_safe: bool = False, skip_loaded_null_keys: bool = False) -> DataFrame:
    """Delete every target row whose key is in the batch, then add the batch.

    A key names a group: all target rows of a batch invoice go.  A NULL key
    never deletes anything unless ``null_safe`` is set, so NULL-key rows pile
    up when a batch is loaded twice; ``skip_loaded_null_keys`` instead skips
    NULL-key batch rows already present exactly, which keeps reruns
    unchanged without deleting anything.  Running the same batch twice gives
    the same rows for non-NULL keys.
    """
    batch_keys = batch.select(*keys).distinct()
    if null_safe:
        cond = None
        for k in keys:
            c = target[k].eqNullSafe(batch_keys[k])
            cond = c if cond is None else cond & c
        kept = target.join(batch_keys, cond, "left_anti")
    else:
        kept = target.join(batch_keys, list(keys), "left_anti")
    batch = batch.select(*target.columns)
    if skip_loaded_null_keys and not null_safe:
        null_key = None
        for k in keys:
            c = F.col(k).isNull()
            null_key = c if null_key is None else null_key | c
        fresh = batch.filter(~null_key)
        stale = batch.filter(null_key)
        loaded = target.filter(null_key)
        cond = None
        for c in target.columns:
            e = stale[c].eqNullSafe(loaded[c])
            cond = e if cond is None else cond & e
        batch = fresh.unionByName(stale.join(loaded, cond, "left_anti"))
    return kept.unionByName(batch)


def replace_by_key_distinct(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``replace_by_key`` with exact duplicates in the batch loaded once."""
    return replace_by_key(target, batch.distinct(), keys)


def replace_by_key_single(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                          order: Sequence[Column]) -> DataFrame:
    """``replace_by_key`` keeping one batch row per key, the first in ``order``."""
    return replace_by_key(target, one_per_key(batch.distinct(), keys, order), keys)


def replace_month(target: DataFrame, batch: DataFrame, date_col: str) -> DataFrame:
    """Replace the months present in the batch; other months stay."""
    return replace_by_key(target, batch, [date_col])


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Purge rows matching ``condition``; a NULL condition keeps the row."""
    return target.filter(~F.coalesce(condition, F.lit(False)))


def purge_impact(df: DataFrame, condition: Column, measure: str, date_col: str, cutoff: Column) -> DataFrame:
    """Rows and amount a purge would remove, in all, since and before ``cutoff``."""
    hit = F.coalesce(condition, F.lit(False))
    since = hit & (F.col(date_col) >= cutoff)
    before = hit & (F.col(date_col) < cutoff)
    zero = F.lit(0).cast("decimal(29,4)")
    return df.agg(
        F.count(F.when(hit, 1)).alias("rows_all"),
        F.count(F.when(since, 1)).alias("rows_since"),
        F.count(F.when(before, 1)).alias("rows_before"),
        F.coalesce(F.sum(F.when(hit, F.col(measure))), zero).alias("amount_all"),
        F.coalesce(F.sum(F.when(since, F.col(measure))), zero).alias("amount_since"),
        F.coalesce(F.sum(F.when(before, F.col(measure))), zero).alias("amount_before"),
    )


def key_retention(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """How many distinct earlier keys survived a load (``keys_lost`` should be 0)."""
    b = before.select(key).where(F.col(key).isNotNull()).distinct()
    hits = after.select(key).distinct().withColumn("__hit", F.lit(1))
    return (b.join(hits, [key], "left")
            .agg(F.count("*").alias("keys_before"), F.count("__hit").alias("keys_retained"))
            .withColumn("keys_lost", F.col("keys_before") - F.col("keys_retained")))


def batch_landed(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of the target under the batch's keys against the batch size."""
    under = target.join(batch.select(key).distinct(), [key], "left_semi")
    marks = (batch.select(F.lit(1).alias("__b"), F.lit(None).cast("int").alias("__t"))
             .unionByName(under.select(F.lit(None).cast("int").alias("__b"), F.lit(1).alias("__t"))))
    return (marks.agg(F.count("__b").alias("batch_rows"), F.count("__t").alias("target_rows"))
            .withColumn("landed", F.col("batch_rows") == F.col("target_rows")))
