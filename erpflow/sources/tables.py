"""Readers for the raw extracts, one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erpflow.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema.

    Only the columns a plan uses are read: Catalyst prunes the rest and pushes
    filters into the Parquet scan.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def missing_columns(spark: SparkSession, root: str, *names: str) -> dict[str, list[str]]:
    """Declared columns that the extracts under ``root`` don't have, per table; empty if all are there.

    Opens one file footer per table, so call it once before a load, not in
    every query.  Without names it looks at every declared table.
    """
    out = {}
    for name in names or TABLE_SCHEMAS:
        found = {c.lower() for c in spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").columns}
        if lost := [f.name for f in StructType.fromDDL(TABLE_SCHEMAS[name]).fields if f.name.lower() not in found]:
            out[name] = lost
    return out


class Tables:
    """Lazy access to the extracts under one root: ``Tables(spark, root).invoice_line``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
