"""Shared column rules.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. No Python UDFs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading signed decimal, as a lenient number reader takes it: "12.5 lb" -> 12.5,
# "-.5" -> -0.5; text that does not start with a number gives nothing.
_LEADING_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
# Leading signed integer after leading white space: " 880" -> 880, "1,020" -> 1.
_LEADING_INT = r"^\s*([+-]?[0-9]+)"
# Date layouts accepted on invoices, tried in this order.
INVOICE_DATE_FORMATS = ("yyyy-MM-dd", "MMMM d, yyyy", "MMM d, yyyy", "M/d/yyyy", "M/d/yy")


def js_round(c: Column) -> Column:
    """Round half toward +infinity on doubles: floor(x + 0.5), as a long."""
    return F.floor(c.cast("double") + F.lit(0.5)).cast("long")


# White space trimmed around cells and tags (Spark's plain trim keeps tabs).
WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column) -> Column:
    """Trim all white space, tabs included."""
    return F.btrim(c, F.lit(WHITESPACE))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def lenient_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Drop commas, read the leading signed decimal, round half up to ``scale``.

    Text with no leading number ('$12.50', '(3.00)', '') gives NULL.
    """
    digits = F.regexp_extract(F.regexp_replace(c.cast("string"), ",", ""), _LEADING_DECIMAL, 1)
    wide = empty_to_null(digits).try_cast("decimal(38,10)")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def leading_int(c: Column, cast: str = "int") -> Column:
    """The leading integer of a text or number, else NULL."""
    digits = F.regexp_extract(c.cast("string"), _LEADING_INT, 1)
    return empty_to_null(digits).try_cast(cast)


def invoice_date(c: Column) -> Column:
    """First of the accepted invoice date layouts that parses, else NULL.

    Each text is sent to the layouts its shape can match, so a date is
    parsed once instead of failing through the whole list.
    """
    iso, long_name, short_name, us_long, us_short = INVOICE_DATE_FORMATS
    return (
        F.when(c.rlike(r"^[0-9]{4}-"), F.try_to_date(c, iso))
        .when(c.rlike(r"^[A-Za-z]{4,}"), F.coalesce(F.try_to_date(c, long_name), F.try_to_date(c, short_name)))
        .when(c.rlike(r"^[A-Za-z]"), F.coalesce(F.try_to_date(c, short_name), F.try_to_date(c, long_name)))
        .when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{3,}"), F.try_to_date(c, us_long))
        .when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_date(c, us_short))
    )


def clean_tags(c: Column) -> Column:
    """Comma text to a list: trimmed (tabs too), lower-cased, empties dropped.

    Order and repeats are kept. NULL text gives an empty list.
    """
    parts = F.split(F.coalesce(c, F.lit("")), ",")
    cleaned = F.transform(parts, lambda x: F.lower(trim_ws(x)))
    return F.filter(cleaned, lambda x: x != F.lit(""))


def midnight(date_text: str) -> Column:
    """A date literal as the UTC midnight timestamp."""
    return F.to_timestamp(F.lit(date_text))


def in_midnight_range(ts: Column, start: str | None, end: str | None) -> Column:
    """ts >= start 00:00 and ts <= end 00:00, each bound optional.

    A date-only end compares as midnight, so later times that day fall out.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= midnight(start))
    if end is not None:
        cond = cond & (ts <= midnight(end))
    return cond


def monday(c: Column) -> Column:
    """Monday of the UTC date of ``c``."""
    return F.trunc(F.to_date(c), "week")


def count_when(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_or_zero(c: Column, dtype: str) -> Column:
    """Sum cast to ``dtype``, 0 when every value is NULL or there are no rows."""
    return F.coalesce(F.sum(c).cast(dtype), F.lit(0).cast(dtype))


def json_text(body: Column, path: str) -> Column:
    """A scalar at a JSON path as text (NULL when absent or JSON null)."""
    return F.get_json_object(body, path)


def array_sum(arr: Column, value, dtype: str) -> Column:
    """Sum of ``value(element)`` over an array, as ``dtype``; 0 for a NULL array."""
    zero = F.lit(0).cast(dtype)
    total = F.aggregate(arr, zero, lambda acc, x: (acc + F.coalesce(value(x), zero)).cast(dtype))
    return F.coalesce(total, zero)


def tenths_ratio(num: Column, den: Column, precision: int = 10) -> Column:
    """100 * num / den rounded half away from zero to one decimal, exactly.

    Works on integers (no floating or truncated decimal division), so ties
    are decided on the true value. NULL unless den > 0.
    """
    n = num.cast("decimal(38,0)") * 1000
    d = den.cast("decimal(38,0)")
    mag = F.floor((F.abs(n) * 2 + d) / (d * 2))
    tenths = F.when(n < 0, -mag).otherwise(mag)
    return F.when(den > 0, (tenths / 10).cast(f"decimal({precision},1)"))


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on equal keys where NULL equals NULL; the keys of ``left`` are kept."""
    right = right.withColumnsRenamed({k: f"_same_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_same_{k}")) for k in keys])
    return left.join(right, same, how).drop(*[f"_same_{k}" for k in keys])
