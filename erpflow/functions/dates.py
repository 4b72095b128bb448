"""Date expressions: repaired text dates, lookback windows and calendar parts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from erpflow.functions.columns import ColumnLike, col

# Known bad dates in source B and the dates they stand for.
B_DATE_REPAIRS: dict[str, str] = {
    "0000-00-00": "1900-01-01",
    "1606-00-00": "1900-01-01",
    "1210-10-11": "2021-10-11",
}

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _parse_iso(c: Column) -> Column:
    return F.when(c.rlike(ISO_DATE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def repair_dates(c: ColumnLike, replacements: Mapping[str, str] | None = None) -> Column:
    """Text date to ``date``: known bad values are swapped first, then the text
    is parsed as ``YYYY-MM-DD``; blanks and anything unparseable give NULL."""
    c = col(c)
    replacements = B_DATE_REPAIRS if replacements is None else replacements
    out = _parse_iso(c)
    for bad, good in replacements.items():
        out = F.when(c == bad, F.lit(dt.date.fromisoformat(good))).otherwise(out)
    return out


def date_is_invalid(c: ColumnLike, replacements: Mapping[str, str] | None = None) -> Column:
    """True when a text date is neither blank, a known bad value, nor a valid date."""
    c = col(c)
    replacements = B_DATE_REPAIRS if replacements is None else replacements
    known = c.isin(list(replacements)) if replacements else F.lit(False)
    return ~(c.isNull() | (c == "") | known | _parse_iso(c).isNotNull())


def strict_date(c: ColumnLike) -> Column:
    """A text date only when it is a real ``YYYY-MM-DD`` date; sentinels give NULL."""
    c = col(c)
    return F.when(~c.isin(list(B_DATE_REPAIRS)), _parse_iso(c))


def at_midnight(c: ColumnLike) -> Column:
    """A date as a zone-less timestamp at 00:00."""
    return col(c).cast("timestamp_ntz")


def as_timestamp(value) -> Column:
    """A literal zone-less timestamp from text, a date or a datetime."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)[:10]).cast("date")


def shift_date(as_of, n: int, unit: str = "day") -> Column:
    """``as_of`` moved by ``n`` days or months, keeping the time of day."""
    ts = as_timestamp(as_of)
    unit = unit.lower().rstrip("s")
    if unit == "day":
        return ts + F.make_dt_interval(F.lit(n))
    if unit == "month":
        return ts + F.make_ym_interval(F.lit(0), F.lit(n))
    raise ValueError(f"unsupported unit {unit!r}")


def lookback(c: ColumnLike, as_of, n: int, unit: str = "day", bounded: bool = True) -> Column:
    """``c`` within the last ``n`` units before ``as_of``; ``bounded`` also caps at ``as_of``."""
    c = col(c)
    start = shift_date(as_of, -n, unit)
    cond = c >= start
    if bounded:
        cond = cond & (c <= as_timestamp(as_of))
    return cond


def date_lookback(c: ColumnLike, as_of, n_days: int) -> Column:
    """A ``date`` column within ``[as_of - n_days, as_of]`` (whole days)."""
    end = as_date(as_of)
    return (col(c) >= F.date_sub(end, n_days)) & (col(c) <= end)


def calendar_filter(c: ColumnLike, start, end=None) -> Column:
    """Half-open range ``[start, end)`` on the raw column, so it prunes at the scan."""
    cond = col(c) >= as_timestamp(start)
    if end is not None:
        cond = cond & (col(c) < as_timestamp(end))
    return cond


def month_start(c: ColumnLike) -> Column:
    """First day of the month, as a ``date``."""
    return F.trunc(col(c).cast("date"), "month")


def month_label(c: ColumnLike) -> Column:
    """Month name and year, e.g. 'January2021'."""
    return F.date_format(col(c), "MMMMyyyy")
