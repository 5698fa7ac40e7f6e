"""Signal selection: each workbook's newest-date rows, big movers and limits.

A workbook (``snapshot_id``) is one spreadsheet, so its distinct rows are bounded by
the sheet format's row limit (1,048,576 rows).  That bound is what makes
per-snapshot windows safe.  Repeated loads are not bounded (a workbook may have been
loaded any number of times), so copies are removed first, keyed by the whole row with a
map-side partial aggregate, before the rows are clustered by snapshot; ranks and top-k
limits then share that one clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalscope.sources.tables import broadcast_text

SIGNAL_COLUMNS = [
    "snapshot_id", "row_no", "symbol", "company_name", "reversal_date", "direction",
    "reversal_price", "hr1_value", "last_close_price", "expected_magnitude_pct",
    "remaining_magnitude_pct", "expected_duration_days", "remaining_days",
]

# The seven columns of the report listing, in listing order.
LISTING_COLUMNS = [
    "symbol", "company_name", "reversal_date", "direction", "reversal_price",
    "hr1_value", "last_close_price",
]

# Workbook header -> signal column.  'Ticker' is the older name of 'Symbol'.
HEADER_COLUMNS = {
    "Symbol": "symbol",
    "Ticker": "symbol",
    "Company Name": "company_name",
    "Reversal Date": "reversal_date",
    "Direction": "direction",
    "Reversal Price": "reversal_price",
    "HR1 Value": "hr1_value",
    "Last Close Price": "last_close_price",
    "Expected Magnitude %": "expected_magnitude_pct",
    "Remaining Magnitude %": "remaining_magnitude_pct",
    "Expected Duration (Days)": "expected_duration_days",
    "Remaining Days": "remaining_days",
}


def _by_row():
    return Window.partitionBy("snapshot_id").orderBy("row_no")


def nan_to_null(col):
    """A double column with NaN turned into null (NaN sorts above every number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def header_flags(workbooks: DataFrame) -> DataFrame:
    """Per snapshot: its feed and, per signal column, whether the sheet has its header.

    Flags are ``has_<column>``; ``has_date`` and ``has_magnitude`` are short names for
    the two headers selection depends on.
    """
    flags = {}
    for header, column in HEADER_COLUMNS.items():
        test = F.array_contains("headers", header)
        flags[column] = test if column not in flags else (flags[column] | test)
    return workbooks.select(
        "snapshot_id",
        "feed",
        *[test.alias(f"has_{column}") for column, test in flags.items()],
    ).withColumn("has_date", F.col("has_reversal_date")) \
     .withColumn("has_magnitude", F.col("has_expected_magnitude_pct"))


def distinct_signals(signal_rows: DataFrame) -> DataFrame:
    """Rows repeated in full count once.

    A full-row distinct is a hash aggregate on the row's values: copies inside a task
    are dropped before the shuffle, and the shuffle spreads a much-copied workbook
    over all tasks.  (Rows equal in ``(snapshot_id, row_no)`` are copies, so this
    is also one row per key.)
    """
    return signal_rows.select(*SIGNAL_COLUMNS).distinct()


def newest_dates(signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """One row per workbook: snapshot_id, its newest reversal timestamp as ``max_date``, and
    whether its sheet has a date column (``dated``, true for a workbook that is not listed)."""
    dated = header_flags(workbooks).select("snapshot_id", F.col("has_date").alias("dated"))
    return (signal_rows.groupBy("snapshot_id").agg(F.max("reversal_date").alias("max_date"))
            .join(dated, "snapshot_id", "left").withColumn("dated", F.coalesce("dated", F.lit(True))))


def latest_rows(signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Distinct rows dated at their snapshot's newest reversal timestamp, with context.

    Whole timestamps are compared; null dates never match, so a snapshot whose dates
    are all null keeps nothing, while a sheet without a 'Reversal Date' header keeps
    every row.  Extra columns: ``max_date``, ``as_of``, ``feed`` and the ``has_*`` header
    flags, true for a snapshot missing from ``workbooks``.

    The newest dates are found first and, when they fit, sent to where the rows are read, so
    only rows that stay are shuffled and compared for copies.
    """
    newest = broadcast_text(newest_dates(signal_rows, workbooks), "snapshot_id")
    rows = (signal_rows.select(*SIGNAL_COLUMNS).join(newest, "snapshot_id")
            .filter((F.col("reversal_date") == F.col("max_date")) | ~F.col("dated"))
            .drop("dated").distinct())
    flags = header_flags(workbooks)
    return (rows.join(flags, "snapshot_id", "left").withColumn("as_of", F.to_date("max_date"))
            .withColumns({c: F.coalesce(c, F.lit(True)) for c in flags.columns if c.startswith("has_")}))


def latest_signals(signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Each workbook's rows dated at its newest reversal timestamp, values unchanged."""
    return latest_rows(signal_rows, workbooks).select(*SIGNAL_COLUMNS)


def with_position(latest: DataFrame) -> DataFrame:
    """``pos``: 1-based place by ``row_no`` within the snapshot."""
    return latest.withColumn("pos", F.row_number().over(_by_row()))


def selected_rows(signal_rows: DataFrame, workbooks: DataFrame, mode: str = "default",
                  limit: int | None = None, k: int = 10) -> DataFrame:
    """The run's selection with every signal column plus ``pos`` and snapshot context.

    ``mode='big_movers'`` keeps the ``k`` largest signed expected magnitudes (NaN and
    null last, ties by ``row_no``), or all rows of a workbook without that column; any
    other mode keeps all latest rows.  ``limit``
    then keeps the first ``limit`` rows in that order.  ``pos`` is the final rank.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    latest = latest_rows(signal_rows, workbooks)
    if mode == "big_movers":
        magnitude = nan_to_null("expected_magnitude_pct")
        order = Window.partitionBy("snapshot_id").orderBy(magnitude.desc_nulls_last(), "row_no")
        ranked = latest.withColumn("pos", F.row_number().over(order))
        ranked = ranked.filter((F.col("pos") <= k) | ~F.col("has_magnitude"))
    else:
        ranked = with_position(latest)
    if limit is not None:
        ranked = ranked.filter(F.col("pos") <= limit)
    return ranked


def listing(selected: DataFrame) -> DataFrame:
    """The report listing: snapshot_id, pos, row_no and the seven listing columns."""
    return selected.select("snapshot_id", F.col("pos").cast("int").alias("pos"), "row_no",
                           *LISTING_COLUMNS)


def report_subset(signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Default mode: every latest-date row in sheet order."""
    return listing(selected_rows(signal_rows, workbooks))


def big_movers(signal_rows: DataFrame, workbooks: DataFrame, k: int = 10) -> DataFrame:
    """Big-movers mode: the ``k`` largest expected moves among the latest-date rows."""
    return listing(selected_rows(signal_rows, workbooks, mode="big_movers", k=k))


def limited_subset(signal_rows: DataFrame, workbooks: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` latest-date rows of each workbook (debug runs use 2)."""
    return listing(selected_rows(signal_rows, workbooks, limit=n))
