"""Rules passed as data: SKU-prefix vendor rules and a vendor-ID lookup.

A rule is ``(priority, prefix, company, vendor_name, overwrite)``: it names
the vendor of every SKU starting with ``prefix`` (case-sensitive), for one
company or for all when ``company`` is NULL.  Rules apply in priority order
and the first applicable one wins; a rule without ``overwrite`` applies only
where the vendor name is still unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.operators.reshape import top_per_group

RULE_COLUMNS = "priority bigint, prefix string, company string, vendor_name string, overwrite boolean"
LOOKUP_COLUMNS = "company string, vendor_name string, vendor_id bigint"


def fill_by_prefix_rules(df: DataFrame, rules: DataFrame, key: str = "prod_num", company: str = "company",
                         target: str = "vendor_name", row_key: list[str] | None = None) -> DataFrame:
    """Fill (or overwrite) ``target`` from the first applicable prefix rule.

    Instead of one long ``CASE`` per rule, every SKU expands into its
    prefixes (one row per length) and equi-joins the rules on the prefix; the
    lowest priority among the applicable matches wins.  With ``row_key``
    (columns unique per row) this is one pass: rows are exploded, joined and
    folded back per key.  Without it the distinct (company, SKU, name)
    combinations are matched and joined back.
    """
    if row_key:
        return _fill_by_row_key(df, rules, key, company, target, list(row_key))
    rows = df.select(company, key, target).distinct()
    cands = rows.select(company, key, target, F.explode(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(key), F.lit(1))),
                    lambda i: F.substring(F.col(key), 1, i))).alias("__prefix"))
    r = rules.select(F.col("prefix").alias("__prefix"), F.col("priority").alias("__priority"),
                     F.col("company").alias("__rule_company"), F.col("vendor_name").alias("__rule_name"),
                     F.coalesce("overwrite", F.lit(False)).alias("__overwrite"))
    m = cands.join(r, "__prefix", "inner").filter(
        (F.col("__rule_company").isNull() | (F.col("__rule_company") == F.col(company)))
        & (F.col(target).isNull() | F.col("__overwrite")))
    best = top_per_group(m, [company, key, target], [("__priority", False, True)], ["__rule_name"])
    best = best.select(*[F.col(c).alias(f"__b_{c}") for c in (company, key, target)], "__rule_name")
    # The current name is NULL exactly where a rule fills it, so it joins null-safe.
    cond = ((df[company].eqNullSafe(best[f"__b_{company}"])) & (df[key].eqNullSafe(best[f"__b_{key}"]))
            & (df[target].eqNullSafe(best[f"__b_{target}"])))
    out = df.join(best, cond, "left")
    out = out.withColumn(target, F.coalesce(F.col("__rule_name"), F.col(target)))
    return out.drop("__rule_name", f"__b_{company}", f"__b_{key}", f"__b_{target}")


def _rule_side(rules: DataFrame) -> DataFrame:
    return rules.select(F.col("prefix").alias("__prefix"), F.col("priority").alias("__priority"),
                        F.col("company").alias("__rule_company"), F.col("vendor_name").alias("__rule_name"),
                        F.coalesce("overwrite", F.lit(False)).alias("__overwrite"))


def _fill_by_row_key(df: DataFrame, rules: DataFrame, key: str, company: str, target: str,
                     row_key: list[str]) -> DataFrame:
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(F.length(key), F.lit(1))),
                           lambda i: F.substring(F.col(key), 1, i))
    exploded = df.withColumn("__prefix", F.explode(prefixes)).join(_rule_side(rules), "__prefix", "left")
    applies = (F.col("__rule_name").isNotNull()
               & (F.col("__rule_company").isNull() | (F.col("__rule_company") == F.col(company)))
               & (F.col(target).isNull() | F.col("__overwrite")))
    best = F.min(F.when(applies, F.struct(F.col("__priority").alias("p"), F.col("__rule_name").alias("n"))))
    others = [c for c in df.columns if c not in row_key]
    folded = exploded.groupBy(*row_key).agg(best.alias("__best"), *[F.first(c).alias(c) for c in others])
    folded = folded.withColumn(target, F.coalesce(F.col("__best.n"), F.col(target))).drop("__best")
    return folded.select(*df.columns)


def fill_by_lookup(df: DataFrame, lookup: DataFrame, company: str = "company", name: str = "vendor_name",
                   target: str = "vendor_id") -> DataFrame:
    """Fill a NULL ``target`` from the lookup on (company, name); smallest ID if several."""
    lk = (lookup.groupBy(F.col("company").alias(company), F.col("vendor_name").alias(name))
          .agg(F.min("vendor_id").alias("__lookup_id")))
    return (df.join(lk, [company, name], "left")
            .withColumn(target, F.coalesce(F.col(target), F.col("__lookup_id"))).drop("__lookup_id"))
