"""Ingest jobs: the conformed signals table, validation counts and sheet profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from signalscope.operators import ingest
from signalscope.plans.selection import load_signals
from signalscope.session import new_job_dir, state_dir
from signalscope.sources.sinks import replace_snapshots
from signalscope.sources.tables import read_table


def ingest_signals(signal_rows: DataFrame, workbooks: DataFrame, out_dir: str) -> DataFrame:
    """Write the conformed table (by ``as_of``), the quarantine and the header lists.

    Re-ingesting a workbook replaces its rows in all three tables.  Returns the stored
    conformed table.
    """
    spark = signal_rows.sparkSession
    state_dir(spark)
    conformed = ingest.conform_signals(signal_rows, workbooks).checkpoint()
    replace_snapshots(spark, ingest.usable(conformed), os.path.join(out_dir, "signals"), ["as_of"], keys=conformed)
    replace_snapshots(spark, ingest.quarantined(conformed),
                      os.path.join(out_dir, "quarantine"), ["as_of"], keys=conformed)
    wanted = conformed.select("snapshot_id").distinct()
    headers = ingest.header_lists(workbooks.join(wanted, "snapshot_id", "left_semi"))
    replace_snapshots(spark, headers, os.path.join(out_dir, "headers"), ["feed"])
    stored = spark.read.schema(ingest.usable(conformed).schema).parquet(os.path.join(out_dir, "signals"))
    return stored.select(*ingest.CONFORMED_COLUMNS)


def workbook_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every received workbook stored in one conformed signals table, with unusable rows and
    header lists in tables beside it (below a new folder for the run)."""
    return ingest_signals(*load_signals(spark, root), new_job_dir(spark, "ingest"))


def signal_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook validation counts."""
    return ingest.signal_quality(read_table(spark, root, "signal_rows"))


def workbook_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook and header: position, row count and filled count."""
    return ingest.workbook_profile(*load_signals(spark, root))


def newest_upload(spark: SparkSession, root: str) -> DataFrame:
    """The newest workbook per feed, as a run without a named file picks it."""
    return ingest.newest_upload(read_table(spark, root, "workbooks"), by="feed")


_WS = "'^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$'"

WORKBOOK_INGEST_SQL = f"""
WITH d AS (
  SELECT * FROM signal_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1
), c AS (
  SELECT d.snapshot_id, row_no,
         upper(regexp_replace(symbol, {_WS}, '', 'g')) AS symbol,
         regexp_replace(company_name, {_WS}, '', 'g') AS company_name,
         reversal_date,
         lower(regexp_replace(direction, {_WS}, '', 'g')) AS direction,
         CASE WHEN isnan(reversal_price) THEN NULL ELSE reversal_price END AS reversal_price,
         CASE WHEN isnan(hr1_value) THEN NULL ELSE hr1_value END AS hr1_value,
         CASE WHEN isnan(last_close_price) THEN NULL ELSE last_close_price END AS last_close_price,
         CASE WHEN isnan(expected_magnitude_pct) THEN NULL ELSE expected_magnitude_pct END
           AS expected_magnitude_pct,
         CASE WHEN isnan(remaining_magnitude_pct) THEN NULL ELSE remaining_magnitude_pct END
           AS remaining_magnitude_pct,
         expected_duration_days, remaining_days, w.feed,
         CAST(max(reversal_date) OVER (PARTITION BY d.snapshot_id) AS DATE) AS as_of
  FROM d LEFT JOIN workbooks w ON d.snapshot_id = w.snapshot_id
)
SELECT * FROM c WHERE symbol IS NOT NULL AND symbol <> ''
"""

SIGNAL_QUALITY_SQL = f"""
WITH r AS (
  SELECT snapshot_id, row_no, count(*) AS copies, any_value(symbol) AS symbol,
         any_value(reversal_date) AS reversal_date, any_value(direction) AS direction,
         any_value(expected_magnitude_pct) AS m, any_value(hr1_value) AS hr1
  FROM signal_rows GROUP BY snapshot_id, row_no
)
SELECT snapshot_id,
       CAST(sum(copies) AS BIGINT) AS loaded_rows,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE symbol IS NULL
            OR regexp_replace(symbol, {_WS}, '', 'g') = '') AS BIGINT) AS null_symbol,
       CAST(count(*) FILTER (WHERE reversal_date IS NULL) AS BIGINT) AS null_date,
       CAST(count(*) FILTER (WHERE direction IS NULL OR direction NOT IN ('up', 'down'))
            AS BIGINT) AS odd_direction,
       CAST(count(*) FILTER (WHERE m IS NULL OR isnan(m)) AS BIGINT) AS bad_magnitude,
       CAST(count(*) FILTER (WHERE hr1 = -500) AS BIGINT) AS hr1_sentinel
FROM r GROUP BY snapshot_id
"""

WORKBOOK_PROFILE_SQL = """
WITH d AS (
  SELECT * FROM signal_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1
), cnt AS (
  SELECT snapshot_id, count(*) AS rows,
         count(symbol) AS symbol, count(company_name) AS company_name,
         count(reversal_date) AS reversal_date, count(direction) AS direction,
         count(*) FILTER (WHERE NOT isnan(reversal_price)) AS reversal_price,
         count(*) FILTER (WHERE NOT isnan(hr1_value)) AS hr1_value,
         count(*) FILTER (WHERE NOT isnan(last_close_price)) AS last_close_price,
         count(*) FILTER (WHERE NOT isnan(expected_magnitude_pct)) AS expected_magnitude_pct,
         count(*) FILTER (WHERE NOT isnan(remaining_magnitude_pct)) AS remaining_magnitude_pct,
         count(expected_duration_days) AS expected_duration_days,
         count(remaining_days) AS remaining_days
  FROM d GROUP BY snapshot_id
), h AS (
  SELECT snapshot_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS col_pos
  FROM workbooks
)
SELECT h.snapshot_id, CAST(h.col_pos AS INTEGER) AS col_pos, h.header,
       CAST(coalesce(cnt.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(CASE h.header
         WHEN 'Symbol' THEN cnt.symbol WHEN 'Ticker' THEN cnt.symbol
         WHEN 'Company Name' THEN cnt.company_name WHEN 'Reversal Date' THEN cnt.reversal_date
         WHEN 'Direction' THEN cnt.direction WHEN 'Reversal Price' THEN cnt.reversal_price
         WHEN 'HR1 Value' THEN cnt.hr1_value WHEN 'Last Close Price' THEN cnt.last_close_price
         WHEN 'Expected Magnitude %' THEN cnt.expected_magnitude_pct
         WHEN 'Remaining Magnitude %' THEN cnt.remaining_magnitude_pct
         WHEN 'Expected Duration (Days)' THEN cnt.expected_duration_days
         WHEN 'Remaining Days' THEN cnt.remaining_days END, 0) AS BIGINT) AS filled
FROM h LEFT JOIN cnt ON h.snapshot_id = cnt.snapshot_id
"""

NEWEST_UPLOAD_SQL = """
SELECT feed, snapshot_id, file_name, modified_at FROM workbooks
WHERE file_name LIKE '%.xlsx'
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, snapshot_id DESC) = 1
"""
