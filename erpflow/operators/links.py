"""Groups of records that share a value, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.sources.io import materialize


def linked_groups(links: DataFrame, member: str, value: str) -> DataFrame:
    """Name each ``member`` after the smallest member it is linked with: ``member``, ``master``.

    ``links`` has a row per member and value; members with one value belong
    together, and so do members linked through others.  NULL values link
    nothing.  Every round passes the smallest name on through shared values
    and then follows the names themselves, which halves long chains, so rounds
    grow with the logarithm of a chain's length.  Each step is an aggregate
    that combines before its shuffle; no group is gathered.
    """
    links = materialize(links.select(member, value).distinct(), "links")
    names = materialize(links.select(member).distinct().withColumn("master", F.col(member)), "link_groups")
    while True:
        smallest = links.filter(F.col(value).isNotNull()).join(names, member).groupBy(value).agg(F.min("master").alias("near"))
        passed = links.join(smallest, value).groupBy(member).agg(F.min("near").alias("near"))
        closer = names.join(passed, member, "left").select(member, F.col("master").alias("before"), F.coalesce("near", "master").alias("step"))
        further = closer.select(F.col(member).alias("step"), F.col("step").alias("jump"))
        found = materialize(closer.join(further, "step", "left").select(member, "before", F.least("step", "jump").alias("master")), "link_groups")
        names = found.select(member, "master")
        if found.filter("master <> before").isEmpty():
            return names
