"""Join operators.

Spark chooses broadcast, shuffled-hash or sort-merge joins from statistics
and, with AQE, from the real shuffle sizes at run time; the size up to which a
side is broadcast is ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.columns import normalize_id

def role_join(fact: DataFrame, dim: DataFrame, key: str, roles: dict[str, dict[str, str]]) -> DataFrame:
    """Join one dimension in several roles, e.g. from- and to-location.

    ``roles`` maps a fact column to ``{dim_column: output_name}``.
    """
    out = fact
    for fact_col, columns in roles.items():
        d = dim.select(F.col(key).alias(f"__{fact_col}_key"),
                       *[F.col(c).alias(name) for c, name in columns.items()])
        out = out.join(d, out[fact_col] == d[f"__{fact_col}_key"], "left").drop(f"__{fact_col}_key")
    return out


def normalized_key_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        extra: Sequence[tuple[str, str]] = (), how: str = "left") -> DataFrame:
    """Join after stripping leading zeros from both keys; ``extra`` pairs match exactly."""
    cond = normalize_id(left[left_key]) == normalize_id(right[right_key])
    for lc, rc in extra:
        cond = cond & (left[lc] == right[rc])
    return left.join(right, cond, how)


def any_key_join(left: DataFrame, right: DataFrame, candidates: Sequence[str], key: str,
                 how: str = "left") -> DataFrame:
    """Left join on ``candidate_1 = key OR candidate_2 = key ...`` as equi-joins.

    An OR condition plans a nested-loop join.  Instead each distinct
    combination of candidate values is exploded into one row per candidate,
    equi-joined to ``right`` and joined back, so every step hashes on a key.
    A row of ``right`` that several candidates hit matches once; a missing
    candidate hits nothing and does not keep the others from matching.
    """
    combos = left.select(*candidates).distinct()
    hits = combos.select(*[F.col(c).alias(f"__{c}") for c in candidates],
                         F.explode(F.array_distinct(F.array(*candidates))).alias("__cand"))
    matched = hits.join(right, hits["__cand"] == right[key], "inner").drop("__cand")
    cond = reduce(and_, (left[c].eqNullSafe(matched[f"__{c}"]) for c in candidates))
    return left.join(matched, cond, how).drop(*[f"__{c}" for c in candidates])


def changed_keys(df: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of each document whose key is in ``changed`` (``IN`` as a semi join)."""
    return df.join(changed.select(*keys).distinct(), list(keys), "left_semi")


def period_totals(facts: DataFrame, keys: Sequence[Column], date_col: Column,
                  measure: Column, name: str) -> DataFrame:
    """Sum of ``measure`` per key and month, computed before any join."""
    return (facts.groupBy(*keys, F.trunc(date_col.cast("date"), "month").alias("__month"))
            .agg(F.sum(measure).alias(name)))


def period_join(snapshot: DataFrame, totals: DataFrame, on: Sequence[str], month_col: str,
                measure: str) -> DataFrame:
    """Attach same-month totals to a snapshot; a missing total reads as 0."""
    t = totals.withColumnRenamed("__month", month_col)
    return (snapshot.join(t, [*on, month_col], "left")
            .withColumn(measure, F.coalesce(F.col(measure), F.lit(0).cast(t.schema[measure].dataType))))
