"""Jobs that look back on signals and ahead to the next run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.functions.text import strip_ws
from signalscope.operators import backtest, ingest
from signalscope.operators import queries as qry
from signalscope.operators import responses as rsp
from signalscope.plans.ingest import WORKBOOK_INGEST_SQL
from signalscope.plans.news import VALID_REPLIES_CTE, selected_signals
from signalscope.plans.reports import report_prompts
from signalscope.plans.responses import FINAL_RESPONSES_SQL, READ_PROMPTS_SQL
from signalscope.plans.selection import REPORT_SUBSET_SQL, load_signals
from signalscope.session import state_dir
from signalscope.sources.tables import read_table


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every past signal with its later price and whether it came true."""
    state_dir(spark)
    rows, workbooks = load_signals(spark, root)
    conformed = (ingest.usable(ingest.conform_signals(rows, workbooks))
                 .select("snapshot_id", "row_no", "symbol", "reversal_date", "direction", "last_close_price",
                         "expected_duration_days", "as_of").checkpoint())
    return backtest.signal_backtest(conformed, rows, workbooks)


def run_backlog(spark: SparkSession, root: str) -> DataFrame:
    """What every received workbook still lacks before its report is complete: search queries,
    and the prompts without a usable answer."""
    workbooks = read_table(spark, root, "workbooks")
    selected = selected_signals(spark, root).groupBy("snapshot_id").agg(F.count("*").alias("selected_rows"))
    replied = (read_table(spark, root, "query_replies").filter(qry.reply_elements(F.col("reply_text")).isNotNull())
               .select("snapshot_id").distinct().withColumn("replied", F.lit(True)))
    usable = (F.col("status") == "ok") & (strip_ws("response_text") != "")
    answers = (rsp.final_responses(read_table(spark, root, "model_responses")).groupBy("snapshot_id")
               .agg(F.collect_set(F.when(usable, F.col("prompt_no"))).alias("answered")))  # one number a prompt
    prompts = sorted(r.prompt_no for r in report_prompts(spark, root).select("prompt_no").collect())
    none, n = F.array().cast("array<int>"), F.coalesce("selected_rows", F.lit(0).cast("bigint"))
    lacking = F.array_except(F.lit(prompts).cast("array<int>"), F.coalesce("answered", none))
    out = (workbooks.select("snapshot_id", "feed", "received_at")
           .join(selected, "snapshot_id", "left").join(replied, "snapshot_id", "left").join(answers, "snapshot_id", "left")
           .withColumns({"selected_rows": n, "needs_queries": (n > 0) & F.col("replied").isNull(),
                         "missing_prompts": F.when(n > 0, lacking).otherwise(none)}))
    state = (F.when(F.col("selected_rows") == 0, "no_data").when((F.size("missing_prompts") == 0) & ~F.col("needs_queries"), "complete")
             .when(F.col("answered").isNull(), "new").otherwise("partial"))
    return out.select("snapshot_id", "feed", "received_at", "selected_rows", "needs_queries", "missing_prompts", state.alias("state"))


SIGNAL_BACKTEST_SQL = f"""
WITH t AS ({WORKBOOK_INGEST_SQL}), newest AS (
  SELECT snapshot_id, max(reversal_date) AS newest FROM signal_rows GROUP BY ALL
), s AS (
  SELECT t.*, as_of + greatest(expected_duration_days, 1) AS wanted
  FROM t JOIN newest USING (snapshot_id)
  WHERE reversal_date = newest AND direction IN ('up', 'down') AND last_close_price > 0 AND expected_duration_days IS NOT NULL
), p AS (
  SELECT symbol, as_of AS day, last_close_price AS price FROM t LEFT JOIN workbooks w USING (snapshot_id)
  WHERE as_of IS NOT NULL AND last_close_price > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, as_of ORDER BY w.received_at DESC NULLS LAST, snapshot_id DESC, row_no) = 1
)
SELECT snapshot_id, row_no, s.symbol, as_of, direction, p.day AS exit_day, 100 * (price / last_close_price - 1) AS move_pct,
       CASE WHEN direction = 'up' THEN price > last_close_price ELSE price < last_close_price END AS hit
FROM s ASOF LEFT JOIN p ON s.symbol = p.symbol AND s.wanted <= p.day
"""

RUN_BACKLOG_SQL = f"""
WITH {VALID_REPLIES_CTE}, sel AS (
  SELECT snapshot_id, count(*) AS n FROM ({REPORT_SUBSET_SQL}) GROUP BY ALL
), f AS ({FINAL_RESPONSES_SQL}), prompts AS (
  SELECT prompt_no FROM ({READ_PROMPTS_SQL}) WHERE file_name = 'prompts/signal_prompts.txt'
), lacking AS (
  SELECT w.snapshot_id, list(p.prompt_no ORDER BY p.prompt_no) AS missing
  FROM workbooks w CROSS JOIN prompts p LEFT JOIN f ON f.snapshot_id = w.snapshot_id AND f.prompt_no = p.prompt_no
       AND f.status = 'ok' AND regexp_matches(f.response_text, '[^\\s\\x1c-\\x1f]')
  WHERE f.snapshot_id IS NULL GROUP BY ALL
), o AS (
  SELECT w.snapshot_id, w.feed, w.received_at, coalesce(sel.n, 0) AS selected_rows,
         coalesce(sel.n, 0) > 0 AND w.snapshot_id NOT IN (SELECT snapshot_id FROM valid) AS needs_queries,
         CASE WHEN sel.n > 0 THEN coalesce(missing, []) ELSE [] END AS missing_prompts
  FROM workbooks w LEFT JOIN sel USING (snapshot_id) LEFT JOIN lacking USING (snapshot_id)
)
SELECT *, CASE WHEN selected_rows = 0 THEN 'no_data' WHEN len(missing_prompts) = 0 AND NOT needs_queries THEN 'complete'
               WHEN snapshot_id NOT IN (SELECT snapshot_id FROM model_responses) THEN 'new' ELSE 'partial' END AS state
FROM o
"""
