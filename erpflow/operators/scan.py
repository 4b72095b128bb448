"""Running totals per group that stay parallel when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sorts each group in one task,
so a group holding a third of all rows becomes one enormous task.  With a
``split`` column (a coarse key that follows the same order, such as the day
of a timestamp) each group is cut into ordered chunks: totals run inside
each (group, chunk), every chunk's offset is the sum of the earlier chunks'
totals (a small table of one row per group and chunk), and the offset is
added back with an equi-join.  The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  values: Mapping[str, Column], seq: str | None = None,
                  split: Column | None = None, split_descending: bool = False,
                  null_safe: bool = True) -> DataFrame:
    """Add inclusive running sums of ``values`` (and a 1-based ``seq``) per group.

    ``order`` must be a total order within each group.  ``split`` must not
    decrease along ``order`` (not increase if ``split_descending``).  With
    ``null_safe=False`` the keys are known to be non-NULL and the offsets
    join on plain equality, reusing the window's partitioning.
    """
    if split is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        cols = {name: F.sum(expr).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                for name, expr in values.items()}
        if seq:
            cols[seq] = F.row_number().over(w)
        return df.withColumns(cols)

    d = df.withColumn("__split", split)
    wl = Window.partitionBy(*keys, "__split").orderBy(*order)
    local_cols = {f"__loc_{name}": F.sum(expr).over(wl.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                  for name, expr in values.items()}
    local_cols["__loc_n"] = F.row_number().over(wl)
    local = d.withColumns(local_cols)

    totals = d.groupBy(*keys, "__split").agg(*[F.sum(expr).alias(f"__tot_{name}") for name, expr in values.items()],
                                            F.count("*").alias("__tot_n"))
    split_order = F.col("__split").desc() if split_descending else F.col("__split").asc()
    wo = Window.partitionBy(*keys).orderBy(split_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"__o_{k}") for k in keys], F.col("__split").alias("__o_split"),
                            *[F.coalesce(F.sum(f"__tot_{name}").over(wo), F.lit(0)).alias(f"__off_{name}")
                              for name in values],
                            F.coalesce(F.sum("__tot_n").over(wo), F.lit(0)).alias("__off_n"))
    if null_safe:
        cond = None
        for k in keys:
            e = local[k].eqNullSafe(offsets[f"__o_{k}"])
            cond = e if cond is None else cond & e
        cond = cond & local["__split"].eqNullSafe(offsets["__o_split"])
        j = local.join(offsets, cond, "left")
    else:
        offsets = offsets.withColumnsRenamed({f"__o_{k}": k for k in keys} | {"__o_split": "__split"})
        j = local.join(offsets, [*keys, "__split"], "left")
    out_cols = {name: F.col(f"__loc_{name}") + F.col(f"__off_{name}") for name in values}
    if seq:
        out_cols[seq] = F.col("__loc_n") + F.col("__off_n")
    j = j.withColumns(out_cols)
    drop = [c for c in j.columns if c.startswith("__loc_") or c.startswith("__off_") or c.startswith("__o_")
            or c == "__split"]
    return j.drop(*drop)
