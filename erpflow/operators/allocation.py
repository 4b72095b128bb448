"""Receipt-to-issue allocation in set form.

Within a group (site, bin, item) receipts and issues each form a queue.  A
running sum gives every movement an interval ``(lo, hi]`` on its side's
cumulative axis; a receipt and an issue match for the length of the overlap
of their intervals.  This equals pairing quantities unit by unit down both
queues until either runs out.

The overlaps are found in one sorted pass, without comparing pairs.  A
matching pair ends where one of the two does.  So both queues are walked
together from their far end, with the last receipt and the last issue seen
carried along: at each movement's end those two are the pair that ends there,
if they overlap at all.

Quantities are carried as exact integers of 1/10000 units.  The numbered
queues are written once under the checkpoint dir and read back, which cuts
the lineage; the pass reads them twice, once for its chunks' starting pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.operators.scan import running_total
from erpflow.sources.io import materialize

SCALE = 10_000
# Width of one chunk of the cumulative axis: one million units.  A group whose
# total exceeds it is walked in parallel chunks.
POINT_CHUNK = 1_000_000 * SCALE


def _units(c: Column) -> Column:
    return (F.abs(c) * F.lit(SCALE)).cast("long")


def to_quantity(units: Column) -> Column:
    return (units.cast("decimal(38,0)") / F.lit(SCALE)).cast("decimal(19,4)")


def allocate_quantities(moves: DataFrame, keys: Sequence[str], order: Sequence[str], qty: str = "quantity", newest_first: bool = True,
                        split: Column | None = None, null_safe: bool = True, chunk: int = POINT_CHUNK) -> DataFrame:
    """Match issues (negative ``qty``) to receipts (positive), per group of ``keys``.

    ``order`` names the columns that order each queue (applied to the
    absolute quantity where it names ``qty``); it must be total within a
    group.  ``split`` is a coarse key following that order (e.g. the day),
    used to keep a hot group parallel.

    Returns the movements other than 0, each once, with

    * ``receipt`` and ``issue``: the columns of the pair whose overlap ends
      with this movement, and ``matched``, its quantity (all NULL if none
      does); over all movements every matching pair appears exactly once;
    * ``unmatched``: for an issue, the part no receipt covers, and ``whole``,
      true when nothing of it matched (both NULL for a receipt).
    """
    sort = []
    for c in order:
        e = F.abs(F.col(qty)) if c == qty else F.col(c)
        sort.append(e.desc_nulls_last() if newest_first else e.asc_nulls_first())
    columns = [c for c in moves.columns if c not in keys]
    # Both queues are numbered in one pass: the side is part of the group.
    moves = (moves.filter(F.col(qty) != 0)
             .withColumns({"__u": _units(F.col(qty)), "__receipt": F.col(qty) > 0}))
    queues = running_total(moves, [*keys, "__receipt"], sort, {"__hi": F.col("__u")}, split=split, split_descending=newest_first, null_safe=null_safe)
    queues = materialize(queues.withColumns({"__lo": F.col("__hi") - F.col("__u"), "__chunk": F.floor((F.col("__hi") - 1) / F.lit(chunk))}), "allocation_queues")

    pair = F.struct("__hi", "__lo", *columns)
    sides = {"receipt": F.when(F.col("__receipt"), pair), "issue": F.when(~F.col("__receipt"), pair)}
    # What a chunk's walk starts with: the first receipt and issue of the chunks behind it.  One row per group and chunk.
    chunks = queues.groupBy(*keys, "__chunk").agg(*(F.min(c).alias(side) for side, c in sides.items()),
                                                  F.max(F.when(F.col("__receipt"), F.col("__hi"))).alias("__top"))
    behind = Window.partitionBy(*keys).orderBy(F.desc("__chunk")).rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(*(F.col(k).alias(f"__of_{k}") for k in [*keys, "__chunk"]),
                           *(F.last(side, ignorenulls=True).over(behind).alias(f"__next_{side}") for side in sides),
                           F.coalesce(F.max("__top").over(Window.partitionBy(*keys)), F.lit(0)).alias("__received"))
    walk = Window.partitionBy(*keys, "__chunk").orderBy(F.desc("__hi"), F.desc("__receipt")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = queues.withColumns({f"__seen_{side}": F.last(c, ignorenulls=True).over(walk) for side, c in sides.items()})
    same = [walked[k].eqNullSafe(starts[f"__of_{k}"]) if null_safe else walked[k] == starts[f"__of_{k}"] for k in [*keys, "__chunk"]]
    walked = walked.join(starts, reduce(and_, same)).withColumns({side: F.coalesce(f"__seen_{side}", f"__next_{side}") for side in sides})

    overlap = F.col("__hi") - F.greatest(F.col("receipt.__lo"), F.col("issue.__lo"))
    ends_here = F.col("receipt").isNotNull() & F.col("issue").isNotNull() & (overlap > 0)
    uncovered = F.greatest(F.col("__hi") - F.greatest("__lo", "__received"), F.lit(0))
    return walked.select(*keys, *columns, *(F.when(ends_here, F.col(side)).alias(side) for side in sides),
                         F.when(ends_here, to_quantity(overlap)).alias("matched"),
                         F.when(~F.col("__receipt"), to_quantity(uncovered)).alias("unmatched"),
                         F.when(~F.col("__receipt"), F.col("__lo") >= F.col("__received")).alias("whole"))


def allocation_totals(receipts: DataFrame, matches: DataFrame, issues: DataFrame, keys: Sequence[str],
                      qty: str = "quantity") -> DataFrame:
    """Per group: received, issued and matched totals, and whether matched
    equals the smaller side (it always should)."""
    zero = F.lit(0).cast("decimal(29,4)")
    rec = receipts.groupBy(*keys).agg(F.sum(qty).alias("received"))
    iss = issues.groupBy(*keys).agg(F.sum(F.abs(F.col(qty))).alias("issued"))
    mat = matches.groupBy(*keys).agg(F.sum("matched").alias("matched"))
    out = (rec.join(iss, list(keys), "full").join(mat, list(keys), "left")
           .withColumns({"received": F.coalesce("received", zero), "issued": F.coalesce("issued", zero),
                         "matched": F.coalesce("matched", zero)}))
    return out.withColumn("balanced", F.col("matched") == F.least("received", "issued"))

