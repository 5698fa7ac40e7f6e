"""Workbook ingest: conform signal rows, validate them and profile every sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalscope.functions.text import norm_direction, strip_ws
from signalscope.operators.selection import HEADER_COLUMNS, SIGNAL_COLUMNS, nan_to_null

DOUBLE_COLUMNS = ["reversal_price", "hr1_value", "last_close_price",
                  "expected_magnitude_pct", "remaining_magnitude_pct"]

CONFORMED_COLUMNS = SIGNAL_COLUMNS + ["feed", "as_of"]

# The sentinel the signal sheets use for a missing HR1 value.
HR1_SENTINEL = -500.0


def conform_values(rows: DataFrame) -> DataFrame:
    """Symbol trimmed and upper-cased, name trimmed, direction trimmed and lower-cased,
    NaN in any double turned into null.  Applying it twice changes nothing."""
    return rows.withColumns({
        "symbol": F.upper(strip_ws("symbol")),
        "company_name": strip_ws("company_name"),
        "direction": norm_direction("direction"),
        **{c: nan_to_null(c) for c in DOUBLE_COLUMNS},
    })


def conform_signals(signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """All distinct rows conformed, with ``feed``, ``as_of`` and a quarantine reason.

    ``as_of`` is the day of the snapshot's newest reversal date over all its rows,
    quarantined ones included.  Values are conformed before copies are dropped, so
    already conformed rows (from an earlier load) and raw copies of them coincide.  ``reason`` is null for usable rows and
    ``'missing symbol'`` for rows without a symbol.
    """
    whole = Window.partitionBy("snapshot_id")
    rows = conform_values(signal_rows.select(*SIGNAL_COLUMNS)).distinct()
    conformed = (rows
                 .withColumn("as_of", F.to_date(F.max("reversal_date").over(whole)))
                 .join(workbooks.select("snapshot_id", "feed"), "snapshot_id", "left"))
    reason = F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("missing symbol"))
    return conformed.withColumn("reason", reason)


def usable(conformed: DataFrame) -> DataFrame:
    """Rows that enter the signals table."""
    return conformed.filter(F.col("reason").isNull()).select(*CONFORMED_COLUMNS)


def quarantined(conformed: DataFrame) -> DataFrame:
    """Rows set aside, with the reason."""
    return conformed.filter(F.col("reason").isNotNull()).select(*CONFORMED_COLUMNS, "reason")


def header_lists(workbooks: DataFrame) -> DataFrame:
    """Each workbook's header row, in sheet order (the schema-drift record)."""
    return workbooks.select("snapshot_id", "feed", "sheet_name", "headers")


def signal_quality(signal_rows: DataFrame) -> DataFrame:
    """Per workbook: repeated loads and counts of unusable or suspicious values."""
    per_row = (signal_rows.select(*SIGNAL_COLUMNS)
               .groupBy(*SIGNAL_COLUMNS).agg(F.count("*").alias("copies")))
    sym = strip_ws("symbol")
    mag = F.col("expected_magnitude_pct")

    def count_if(cond):
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    return per_row.groupBy("snapshot_id").agg(
        F.sum("copies").cast("bigint").alias("loaded_rows"),
        F.count("*").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("repeated_rows"),
        count_if(sym.isNull() | (sym == "")).alias("null_symbol"),
        count_if(F.col("reversal_date").isNull()).alias("null_date"),
        count_if(F.col("direction").isNull() | ~F.col("direction").isin("up", "down"))
        .alias("odd_direction"),
        count_if(mag.isNull() | F.isnan(mag)).alias("bad_magnitude"),
        count_if(F.col("hr1_value") == HR1_SENTINEL).alias("hr1_sentinel"),
    )


def workbook_profile(signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per workbook and header: its position, the row count and the filled count."""
    columns = sorted(set(HEADER_COLUMNS.values()))

    def filled(c):
        v = F.col(c)
        ok = v.isNotNull() & ~F.isnan(v) if c in DOUBLE_COLUMNS else v.isNotNull()
        return F.count_if(ok).cast("bigint").alias(c)

    rows = signal_rows.select(*SIGNAL_COLUMNS).distinct()
    counts = rows.groupBy("snapshot_id").agg(
        F.count("*").cast("bigint").alias("rows"), *[filled(c) for c in columns])
    headers = workbooks.select("snapshot_id", F.posexplode("headers").alias("p", "header"))
    by_header = F.create_map(*[x for h, c in HEADER_COLUMNS.items()
                               for x in (F.lit(h), F.col(c))])
    joined = headers.join(counts, "snapshot_id", "left")
    return joined.select(
        "snapshot_id",
        (F.col("p") + 1).cast("int").alias("col_pos"),
        "header",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.try_element_at(by_header, F.col("header")), F.lit(0))
        .cast("bigint").alias("filled"),
    )


def newest_upload(workbooks: DataFrame, by: str | None = "feed") -> DataFrame:
    """The newest ``.xlsx`` workbook by modification time (per ``by`` when given).

    Ties go to the greater snapshot_id.  A max over a struct is a plain aggregate, so a
    feed holding most workbooks is reduced map-side before any shuffle.
    """
    files = workbooks.filter(F.col("file_name").endswith(".xlsx"))
    newest = F.max(F.struct("modified_at", "snapshot_id", "file_name")).alias("w")
    keys = [by] if by else []
    out = files.groupBy(*keys).agg(newest)
    return out.select(*keys, "w.snapshot_id", "w.file_name", "w.modified_at")
