"""Aggregation, window, top-k and set operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.columns import ColumnLike, col


def conform(df: DataFrame, columns: str) -> DataFrame:
    """Select and cast to an output layout given as ``"name type, name type"``.

    Every dataset ends with this, so both sources union by name into one
    schema and the declared types are the published ones.
    """
    exprs = []
    for part in _split_ddl(columns):
        name, typ = part.strip().split(" ", 1)
        exprs.append(f"CAST(`{name}` AS {typ.strip()}) AS `{name}`")
    return df.selectExpr(*exprs)


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur))
    return parts


def column_names(columns: str) -> list[str]:
    return [p.strip().split(" ", 1)[0] for p in _split_ddl(columns)]


def layer_mean(layers: ColumnLike) -> Column:
    """Unweighted mean of the non-NULL elements of a cost-layer list, exact decimal.

    NULL for a NULL or empty list.  Computed per item, before any join.
    """
    kept = F.filter(col(layers), lambda x: x.isNotNull())
    n = F.size(kept)
    total = F.aggregate(kept, F.lit(0).cast("decimal(38,4)"), lambda acc, x: acc + x)
    return F.when(n > 0, total / n)


def layer_count(layers: ColumnLike) -> Column:
    return F.coalesce(F.size(F.filter(col(layers), lambda x: x.isNotNull())), F.lit(0))


def round_half_up(c: ColumnLike, scale: int) -> Column:
    """Round half up (away from zero) on an exact decimal."""
    return F.round(col(c), scale)


def sequence_events(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number each key's events 1, 2, ... in ``order`` (which should be total).

    Made for keys with few events each, such as order lines; for keys that may
    hold a large share of all rows see ``operators.scan.running_total``.
    """
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool, bool]],
                  payload: Sequence[str]) -> DataFrame:
    """Best row per group as an aggregate, not a window.

    ``order`` lists ``(column, descending, nulls_last)``; descending columns
    must be numeric.  The rank key is packed into a struct and the group's
    minimum struct wins.  Unlike ``row_number`` over a window this combines
    partially before the shuffle, so a group holding a third of all rows
    never lands whole in one task.
    """
    parts = []
    for i, (c, desc, nulls_last) in enumerate(order):
        v = F.col(c)
        parts.append((v.isNull() if nulls_last else v.isNotNull()).alias(f"n{i}"))
        parts.append((-v if desc else v).alias(f"k{i}"))
    packed = F.struct(*parts, *[F.col(p).alias(f"p_{p}") for p in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[f"p_{p}"].alias(p) for p in payload])


def monthly_pivot(df: DataFrame, keys: Sequence[str], date_col: str,
                  measures: dict[str, tuple[Column, str]], months: Sequence[str]) -> DataFrame:
    """One column per listed month (``YYYY_MM``) and measure, in one pass.

    ``measures`` maps a name to ``(expression, output type)``; output columns
    are ``{name}_{YYYY_MM}`` and empty months are 0.  The pivot is one
    aggregate of conditional sums: a single shuffle with map-side combining,
    where ``groupBy().pivot()`` plans two aggregates.  Only keys with a line
    in the listed months appear.
    """
    label = F.date_format(F.col(date_col), "yyyy_MM")
    first, last = (F.lit(f"{m.replace('_', '-')}-01").cast("date") for m in (min(months), max(months)))
    # The range on the raw date reaches the scan, which the formatted month cannot.
    span = (F.col(date_col) >= first.cast("timestamp_ntz")) & (F.col(date_col) < F.add_months(last, 1).cast("timestamp_ntz"))
    inside = df.filter(span & label.isin(list(months))).withColumn("__month", label)
    aggs = []
    for name, (expr, typ) in measures.items():
        for m in months:
            cell = F.sum(F.when(F.col("__month") == m, expr))
            aggs.append(F.coalesce(cell, F.lit(0).cast(typ)).cast(typ).alias(f"{name}_{m}"))
    return inside.groupBy(*keys).agg(*aggs)
