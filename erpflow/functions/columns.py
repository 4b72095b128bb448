"""Scalar column expressions.  All are built-in Spark expressions (codegen, no UDFs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# A plain signed decimal number: digits with an optional fraction.  Values
# such as '1,200', 'n/a', 'NaN' or '1e3' are not numbers here.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(*columns: ColumnLike, null_as_empty: bool = True) -> Column:
    """Concatenate text.  By default NULL reads as '' (like ``CONCAT``);
    with ``null_as_empty=False`` any NULL makes the result NULL (like ``+``)."""
    if null_as_empty:
        return F.concat(*[F.coalesce(col(c), F.lit("")) for c in columns])
    return F.concat(*[col(c) for c in columns])


def key_prefix(c: ColumnLike, sep: str | None = None, width: int | None = None) -> Column:
    """Parent key of a composite ID: the text before the first ``sep``
    (NULL when ``sep`` is absent), or the first ``width`` characters."""
    c = col(c)
    if sep is not None:
        return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, 1))
    return F.left(c, F.lit(width))


def substring_field(c: ColumnLike, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start+length-1`` (1-based) of a packed field."""
    return F.substring(col(c), start, length)


def strip_domain(c: ColumnLike, domains: str | Sequence[str], keep_other: bool = True) -> Column:
    """Remove a leading ``DOMAIN\\`` from a login.

    Only the listed domains are removed, compared case-sensitively.  Logins
    without one are kept as they are, or become NULL with ``keep_other=False``.
    """
    c = col(c)
    if isinstance(domains, str):
        domains = [domains]
    out = F.lit(None).cast("string") if not keep_other else c
    for domain in reversed(list(domains)):
        out = F.when(c.startswith(domain), F.substring(c, len(domain) + 1, 1 << 30)).otherwise(out)
    return out


def normalize_id(c: ColumnLike, width: int | None = None) -> Column:
    """Strip leading zeros ('010' -> '10', '000' -> ''), or left-pad to ``width``."""
    c = col(c)
    if width is not None:
        return F.lpad(c, width, "0")
    return F.regexp_replace(c, r"^0+", "")


def decode_labels(c: ColumnLike, mapping: Mapping[str, str], fallback: ColumnLike | None = None,
                  keep_code: bool = False) -> Column:
    """Map codes to labels through a literal map.

    Unknown codes give ``fallback`` (a column), the code itself with
    ``keep_code=True``, or NULL.
    """
    c = col(c)
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    label = F.try_element_at(F.create_map(*pairs), c)
    if fallback is not None:
        return F.coalesce(label, col(fallback))
    if keep_code:
        return F.coalesce(label, c)
    return label


def first_non_blank(*columns: ColumnLike) -> Column:
    """First column whose value is not ''.  A NULL stops the search and is returned."""
    cols = [col(c) for c in columns]
    out = cols[-1]
    for c in reversed(cols[:-1]):
        out = F.when(c.isNull() | (c != ""), c).otherwise(out)
    return out


def blank_to_zero(c: ColumnLike, to: str = "decimal(19,4)") -> Column:
    """Text number: '' is 0, text that is not a plain number is NULL, NULL stays NULL."""
    c = col(c)
    trimmed = F.trim(c)
    return (F.when(trimmed == "", F.lit(0).cast(to))
            .when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast(to)))


def parse_number(c: ColumnLike, to: str = "double") -> Column:
    """A plain signed number after trimming blanks, else NULL ('' included)."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast(to))


def any_nonzero(columns: Sequence[ColumnLike]) -> Column:
    """True when any of the measures is non-zero (NULLs count as zero)."""
    out = F.lit(False)
    for c in columns:
        out = out | F.coalesce(col(c) != 0, F.lit(False))
    return out
