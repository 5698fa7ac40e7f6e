"""Column functions that print values the way the report prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(value) -> Column:
    """A double as the shortest decimal that reads back to it, never in exponent form.

    Integral values end in '.0'.  Spark's cast already gives the shortest digits but
    switches to exponent form outside [1e-3, 1e7); those are rewritten by moving the
    decimal point.  Null and NaN give null.
    """
    v = _col(value)
    text = v.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits_raw = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    digits = F.regexp_replace(digits_raw, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.regexp_extract(text, pattern, 4).try_cast("int") + 1
    n = F.length(digits)
    expanded = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                            F.substr(digits, point + 1)))
    )
    return (F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string"))
            .when(text.contains("E"), F.concat(sign, expanded))
            .otherwise(text))


def number_cell(value) -> Column:
    """A listing cell for a number: plain decimal, or 'nan' for null and NaN."""
    return F.coalesce(plain_number(value), F.lit("nan"))


def text_cell(value) -> Column:
    """A listing cell for text: as stored, 'nan' when missing."""
    return F.coalesce(_col(value), F.lit("nan"))


def date_cell(value) -> Column:
    """A listing cell for a timestamp: 'yyyy-MM-dd', 'NaT' when missing."""
    return F.coalesce(F.date_format(_col(value), "yyyy-MM-dd"), F.lit("NaT"))
