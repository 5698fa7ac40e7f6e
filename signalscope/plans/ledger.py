"""Run-ledger jobs: run history and the daily quality summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalscope.operators import ledger
from signalscope.sources.tables import read_table


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest ledger rows."""
    return ledger.recent_runs(read_table(spark, root, "run_ledger"), n=10)


def ledger_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily run-quality summary from the ledger."""
    return ledger.ledger_daily(read_table(spark, root, "run_ledger"))


RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
       id, input_filename, output_filename, word_count, flesch_kincaid_grade,
       cosine_relevance, relevance_keywords_found, created_at
FROM run_ledger
ORDER BY created_at DESC, id DESC
LIMIT 10
"""

LEDGER_DAILY_SQL = """
SELECT TRY_CAST(substr(created_at, 1, 10) AS DATE) AS day,
       count(*) AS runs,
       count(*) FILTER (WHERE starts_with(output_filename, 'Error_')) AS failed_runs,
       count(DISTINCT input_filename) AS inputs,
       count(word_count) AS scored_runs,
       avg(word_count) AS avg_word_count, avg(flesch_kincaid_grade) AS avg_grade,
       avg(cosine_relevance) AS avg_cosine, avg(relevance_keywords_found) AS avg_keywords_found
FROM run_ledger
GROUP BY ALL
"""
