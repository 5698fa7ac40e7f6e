"""Archive-wide jobs: arrivals, daily movers per feed, quantiles and symbol history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalscope.operators import archive
from signalscope.plans.selection import load_signals
from signalscope.sources.tables import read_table


def workbook_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and signal day: how many workbooks came, how, when and how late."""
    rows, wb = load_signals(spark, root)
    return archive.workbook_arrivals(wb, rows)


def feed_day_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day, the ten biggest moves from the newest workbook of that day."""
    return archive.feed_day_movers(*load_signals(spark, root), k=10)


def magnitude_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and fence of expected magnitude per feed and month."""
    return archive.magnitude_quantiles(*load_signals(spark, root))


def distinct_symbols_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct symbols per feed and month."""
    return archive.distinct_symbols(*load_signals(spark, root))


def symbol_history(spark: SparkSession, root: str) -> DataFrame:
    """Signal history per symbol across the whole archive."""
    return archive.symbol_history(read_table(spark, root, "signal_rows"))


def sector_history(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and month: signals, workbooks, down signals, down pressure, mean move."""
    return archive.sector_history(read_table(spark, root, "signal_rows"),
                                  read_table(spark, root, "companies"))


def signal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and signal day, what changed since the feed's previous list."""
    return archive.signal_changes(*load_signals(spark, root))


_SNAPSHOT_DAYS = """
  SELECT snapshot_id, CAST(max(reversal_date) AS DATE) AS as_of
  FROM signal_rows GROUP BY snapshot_id
"""

WORKBOOK_ARRIVALS_SQL = f"""
WITH a AS ({_SNAPSHOT_DAYS})
SELECT w.feed, a.as_of, count(*) AS snapshots, count(w.message_id) AS mailed,
       count(DISTINCT w.file_name) AS distinct_files,
       min(w.received_at) AS first_received, max(w.received_at) AS last_received,
       CAST(date_diff('day', a.as_of, CAST(max(w.received_at) AS DATE)) AS INTEGER) AS delay_days
FROM workbooks w LEFT JOIN a ON w.snapshot_id = a.snapshot_id
GROUP BY w.feed, a.as_of
"""

FEED_DAY_MOVERS_SQL = f"""
WITH a AS ({_SNAPSHOT_DAYS}),
chosen AS (
  SELECT w.feed, a.as_of, w.snapshot_id
  FROM workbooks w JOIN a ON w.snapshot_id = a.snapshot_id
  WHERE a.as_of IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY w.feed, a.as_of
                             ORDER BY w.received_at DESC, w.snapshot_id DESC) = 1
), d AS (
  SELECT * FROM signal_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1
), m AS (SELECT snapshot_id, max(reversal_date) AS max_date FROM d GROUP BY snapshot_id),
h AS (SELECT snapshot_id, list_contains(headers, 'Reversal Date') AS has_date FROM workbooks),
latest AS (
  SELECT d.* FROM d JOIN m ON d.snapshot_id = m.snapshot_id
  LEFT JOIN h ON d.snapshot_id = h.snapshot_id
  WHERE d.reversal_date = m.max_date OR NOT coalesce(h.has_date, true)
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY snapshot_id
      ORDER BY CASE WHEN isnan(expected_magnitude_pct) THEN NULL
                    ELSE expected_magnitude_pct END DESC NULLS LAST, row_no) AS pos
  FROM latest
)
SELECT c.feed, c.as_of, c.snapshot_id, CAST(r.pos AS INTEGER) AS pos, r.row_no, r.symbol,
       r.expected_magnitude_pct
FROM chosen c JOIN ranked r ON c.snapshot_id = r.snapshot_id
WHERE r.pos <= 10 OR r.snapshot_id IN (SELECT snapshot_id FROM workbooks
                                       WHERE NOT list_contains(headers, 'Expected Magnitude %'))
"""

SYMBOL_HISTORY_SQL = """
WITH d AS (
  SELECT * FROM signal_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1
), k AS (
  SELECT nullif(upper(regexp_replace(symbol, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')), '')
           AS sym,
         snapshot_id, CAST(reversal_date AS DATE) AS d,
         lower(regexp_replace(direction, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')) AS dir,
         CASE WHEN isnan(expected_magnitude_pct) THEN NULL ELSE expected_magnitude_pct END AS mag,
         regexp_replace(company_name, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g') AS name
  FROM d
), names AS (
  SELECT sym, name FROM k WHERE sym IS NOT NULL AND name IS NOT NULL
  GROUP BY sym, name
  QUALIFY row_number() OVER (PARTITION BY sym ORDER BY count(*) DESC, name) = 1
)
SELECT k.sym AS symbol, count(DISTINCT snapshot_id) AS snapshots, count(*) AS rows,
       min(d) AS first_day, max(d) AS last_day,
       count(*) FILTER (WHERE dir = 'down') AS down_rows,
       count(*) FILTER (WHERE dir = 'up') AS up_rows,
       avg(mag) AS avg_magnitude, any_value(names.name) AS company_name
FROM k LEFT JOIN names ON k.sym = names.sym
WHERE k.sym IS NOT NULL
GROUP BY k.sym
"""

SECTOR_HISTORY_SQL = """
WITH d AS (
  SELECT * FROM signal_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1
), sec AS (
  SELECT symbol AS sym, arg_min(sector, company_id) AS sector FROM companies GROUP BY symbol
), r AS (
  SELECT d.*, sec.sector,
         coalesce(lower(regexp_replace(d.direction, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')) = 'down',
                  false) AS is_down,
         CASE WHEN isnan(d.expected_magnitude_pct) THEN NULL ELSE d.expected_magnitude_pct END AS mag
  FROM d LEFT JOIN sec
    ON sec.sym = nullif(upper(regexp_replace(d.symbol, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')), '')
  WHERE d.reversal_date IS NOT NULL
)
SELECT sector, date_trunc('month', reversal_date)::DATE AS month, count(*) AS signals,
       count(DISTINCT snapshot_id) AS snapshots, count(*) FILTER (WHERE is_down) AS down_signals,
       CAST(sum(CASE WHEN is_down THEN coalesce(abs(mag), 0) ELSE 0 END) AS DOUBLE) AS pressure,
       avg(mag) AS avg_magnitude
FROM r GROUP BY ALL
"""

_TRIM = "'^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$'"

SIGNAL_CHANGES_SQL = f"""
WITH days AS ({_SNAPSHOT_DAYS}), lists AS (
  SELECT feed, as_of, snapshot_id, headers FROM workbooks JOIN days USING (snapshot_id)
  WHERE as_of IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, as_of ORDER BY received_at DESC, snapshot_id DESC) = 1
), entries AS (
  SELECT feed, as_of, upper(regexp_replace(symbol, {_TRIM}, '', 'g')) AS symbol,
         lower(regexp_replace(direction, {_TRIM}, '', 'g')) AS direction
  FROM (SELECT *, max(reversal_date) OVER (PARTITION BY snapshot_id) AS newest FROM signal_rows) r
  JOIN lists USING (snapshot_id)
  WHERE (reversal_date = newest OR NOT list_contains(headers, 'Reversal Date'))
    AND regexp_replace(symbol, {_TRIM}, '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY feed, as_of, upper(regexp_replace(symbol, {_TRIM}, '', 'g'))
                             ORDER BY row_no) = 1
), steps AS (
  SELECT feed, as_of, lag(as_of) OVER (PARTITION BY feed ORDER BY as_of) AS previous_as_of FROM lists
), later AS (
  SELECT s.*, symbol, direction FROM steps s JOIN entries e ON e.feed = s.feed AND e.as_of = s.as_of
  WHERE previous_as_of IS NOT NULL
), earlier AS (
  SELECT s.*, symbol, direction FROM steps s JOIN entries e ON e.feed = s.feed AND e.as_of = s.previous_as_of
)
SELECT feed, as_of, previous_as_of, symbol,
       CASE WHEN e.feed_in IS NULL THEN 'new' WHEN l.feed_in IS NULL THEN 'dropped' ELSE 'turned' END AS change,
       l.direction AS direction, e.direction AS previous_direction
FROM (SELECT *, 1 AS feed_in FROM later) l
FULL JOIN (SELECT *, 1 AS feed_in FROM earlier) e USING (feed, as_of, previous_as_of, symbol)
WHERE e.feed_in IS NULL OR l.feed_in IS NULL OR l.direction <> e.direction
"""
