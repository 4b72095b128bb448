"""Small in-memory tables with the declared extract schemas, for hand-made cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from erpflow.sources.schemas import TABLE_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict], schema: str | None = None) -> DataFrame:
    """Rows given as dicts; missing columns are NULL, numbers become decimals where declared."""
    struct = StructType.fromDDL(schema or TABLE_SCHEMAS[name])
    data = []
    for r in rows:
        out = []
        for f in struct.fields:
            v = r.get(f.name)
            if v is not None and isinstance(f.dataType, DecimalType) and not isinstance(v, Decimal):
                v = Decimal(str(v))
            if isinstance(v, str) and f.dataType.typeName() in ("timestamp_ntz", "timestamp"):
                v = dt.datetime.fromisoformat(v)
            if isinstance(v, str) and f.dataType.typeName() == "date":
                v = dt.date.fromisoformat(v)
            out.append(v)
        data.append(tuple(out))
    return spark.createDataFrame(data, struct)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
