"""Text column functions shared by the jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# White space as str.strip() sees it: Unicode white space plus the separators
# U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(value) -> Column:
    """Remove white space (Unicode, tabs and newlines included) from both ends."""
    return F.regexp_replace(_col(value), rf"(?U)^{_WS}+|{_WS}+$", "")


def norm_symbol(value) -> Column:
    """A ticker as compared across workbooks: trimmed and upper-cased; '' becomes null."""
    s = F.upper(strip_ws(value))
    return F.when(s != "", s)


def norm_direction(value) -> Column:
    """'down', 'up' or another trimmed lower-cased value."""
    return F.lower(strip_ws(value))


def terms(value) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits, in text order."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(value), F.lit(""))),
                                F.lit(r"[\p{L}\p{Nd}]+"), 0)


def direction_sign(value) -> Column:
    """+1 for up, -1 for down, 0 otherwise."""
    d = norm_direction(value)
    return F.when(d == "up", F.lit(1)).when(d == "down", F.lit(-1)).otherwise(F.lit(0))


def pieces(value) -> Column:
    """The words of a text and what stands between them, in text order.

    Words are runs of letters, digits and underscores (Unicode included).  What comes before
    the first word and behind the last one is left out.
    """
    return F.regexp_extract_all(_col(value), F.lit(r"(?U)\w+|(?<=\w)\W++(?=\w)"), 0)


def runs(items: Column, lengths: Column, glue: str) -> Column:
    """Every run of neighbouring items with one of ``lengths``, joined by ``glue``.

    Looking these up in a set or a table finds any number of phrases in one pass.
    """
    def of_length(own, n):
        starts = F.when(F.size(own) >= n, F.sequence(F.lit(1), F.size(own) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.when(n == 1, own).otherwise(F.transform(starts, lambda i: F.array_join(F.slice(own, i, n), glue)))

    # The one-element array makes ``items`` a variable, which is computed once.
    return F.flatten(F.transform(F.array(items), lambda own: F.flatten(F.transform(lengths, lambda n: of_length(own, n)))))


@F.pandas_udf(IntegerType())
def phrases_found(items: pd.Series, phrases: pd.Series) -> pd.Series:
    """How many different ``phrases`` (each a list of items) stand in a list of items.

    Only items that some phrase begins with are looked at further.
    """
    def count(own, wanted) -> int:
        if own is None or wanted is None:
            return 0
        own, known, lengths = list(own), {tuple(p) for p in wanted if p is not None and len(p)}, {}
        for phrase in known:
            lengths.setdefault(phrase[0], set()).add(len(phrase))
        return len({run for i, item in enumerate(own) for n in lengths.get(item, ())
                    if (run := tuple(own[i:i + n])) in known})
    return pd.Series([count(own, wanted) for own, wanted in zip(items, phrases)], dtype="int32")
