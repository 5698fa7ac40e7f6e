"""The run ledger: newest runs and a daily quality summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["id", "input_filename", "output_filename", "word_count",
                  "flesch_kincaid_grade", "cosine_relevance", "relevance_keywords_found",
                  "created_at"]


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest ledger rows, ranked.

    ``created_at`` is ISO text and is compared as stored; ties go to the greater id.
    The limit is planned as a top-k (TakeOrderedAndProject), so only ``n`` rows per
    partition travel to the final step.
    """
    top = runs.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(n)
    # The ranking window runs after the limit, over at most n rows in one partition.
    rank = F.row_number().over(Window.orderBy(F.col("created_at").desc(), F.col("id").desc()))
    return top.select(rank.cast("int").alias("rank"), *LEDGER_COLUMNS)


def ledger_daily(runs: DataFrame) -> DataFrame:
    """Per day of ``created_at``: runs, failures, inputs, scored runs and mean metrics."""
    day = F.try_to_date(F.substring("created_at", 1, 10), "yyyy-MM-dd")
    return (runs.withColumn("day", day).groupBy("day").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("output_filename").startswith("Error_")).alias("failed_runs"),
        F.count_distinct("input_filename").alias("inputs"),
        F.count("word_count").alias("scored_runs"),
        F.avg("word_count").alias("avg_word_count"),
        F.avg("flesch_kincaid_grade").alias("avg_grade"),
        F.avg("cosine_relevance").alias("avg_cosine"),
        F.avg("relevance_keywords_found").alias("avg_keywords_found")))
