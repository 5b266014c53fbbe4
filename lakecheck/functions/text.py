"""Text predicates and labels shared by rules and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_digits(c: Column | str, length: int) -> Column:
    """True when the text is exactly ``length`` ASCII digits."""
    return F.regexp_like(_col(c), F.lit(rf"^[0-9]{{{length}}}\z"))


def is_missing(c: Column | str, is_text: bool) -> Column:
    """Missing value: NULL, or the empty string for a text column. White space counts as present."""
    c = _col(c)
    return (c.isNull() | (c == "")) if is_text else c.isNull()


def joined_label(values: Sequence[Column | str], sep: str = " | ") -> Column:
    """Join values as text; NULL renders as 'None' so no position is skipped."""
    return F.concat_ws(sep, *[F.coalesce(_col(v).cast("string"), F.lit("None")) for v in values])


def null_safe_equal_all(columns: Sequence[str], values: Sequence) -> Column:
    """AND of null-safe equalities ``col <=> value`` for every key."""
    cond = F.lit(True)
    for name, value in zip(columns, values):
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    return cond


def last_day_of_month_text(yyyymm: Column | str) -> Column:
    """yyyyMMdd text of the last day of a yyyyMM month (NULL for malformed months)."""
    first = F.to_date(F.concat(_col(yyyymm), F.lit("01")), "yyyyMMdd")
    return F.date_format(F.last_day(first), "yyyyMMdd")
