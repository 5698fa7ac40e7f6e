"""Selection jobs over the signal archive: what each workbook's report lists.

Each job takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the tables; the
tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalscope.operators import listing as lst
from signalscope.operators import selection as sel
from signalscope.sources.tables import read_table


def load_signals(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The signal rows and the workbook register."""
    return read_table(spark, root, "signal_rows"), read_table(spark, root, "workbooks")


def latest_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's rows dated at its newest reversal timestamp."""
    return sel.latest_signals(*load_signals(spark, root))


def report_subset(spark: SparkSession, root: str) -> DataFrame:
    """Default-mode selection as the seven-column report listing, in sheet order."""
    return sel.report_subset(*load_signals(spark, root))


def big_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook the ten largest expected moves on its newest date."""
    return sel.big_movers(*load_signals(spark, root), k=10)


def limited_subset(spark: SparkSession, root: str) -> DataFrame:
    """Debug-run selection: the first two newest-date rows of each workbook."""
    return sel.limited_subset(*load_signals(spark, root), n=2)


def listing_cells(spark: SparkSession, root: str) -> DataFrame:
    """Report listing cells as text for every default-mode row."""
    return lst.listing_cells(sel.selected_rows(*load_signals(spark, root)))


def subset_json(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's selected rows as the JSON array handed to report prompts."""
    return lst.subset_json(sel.selected_rows(*load_signals(spark, root)))


# Shared SQL: distinct rows with their snapshot's newest date and header flags.
_LATEST_CTE = """
WITH d AS (
  SELECT * FROM signal_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1
), m AS (
  SELECT snapshot_id, max(reversal_date) AS max_date FROM d GROUP BY snapshot_id
), w AS (
  SELECT snapshot_id, list_contains(headers, 'Reversal Date') AS has_date FROM workbooks
), latest AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.snapshot_id ORDER BY d.row_no) AS pos
  FROM d JOIN m ON d.snapshot_id = m.snapshot_id
  LEFT JOIN w ON d.snapshot_id = w.snapshot_id
  WHERE d.reversal_date = m.max_date OR NOT coalesce(w.has_date, true)
)
"""

LATEST_SIGNALS_SQL = _LATEST_CTE + """
SELECT snapshot_id, row_no, symbol, company_name, reversal_date, direction, reversal_price,
       hr1_value, last_close_price, expected_magnitude_pct, remaining_magnitude_pct,
       expected_duration_days, remaining_days
FROM latest
"""

REPORT_SUBSET_SQL = _LATEST_CTE + """
SELECT snapshot_id, CAST(pos AS INTEGER) AS pos, row_no, symbol, company_name, reversal_date,
       direction, reversal_price, hr1_value, last_close_price
FROM latest
"""

BIG_MOVERS_SQL = _LATEST_CTE + """
SELECT snapshot_id, CAST(rk AS INTEGER) AS pos, row_no, symbol, company_name, reversal_date,
       direction, reversal_price, hr1_value, last_close_price
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY snapshot_id
      ORDER BY CASE WHEN isnan(expected_magnitude_pct) THEN NULL
                    ELSE expected_magnitude_pct END DESC NULLS LAST, row_no) AS rk
  FROM latest)
WHERE rk <= 10 OR snapshot_id IN (SELECT snapshot_id FROM workbooks
                                       WHERE NOT list_contains(headers, 'Expected Magnitude %'))
"""

LIMITED_SUBSET_SQL = REPORT_SUBSET_SQL + " WHERE pos <= 2"
