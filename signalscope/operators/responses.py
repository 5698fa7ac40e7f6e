"""Model calls for report prompts: settling attempts into final responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses of attempts that may be retried (quota, server error, service unavailable).
RETRYABLE = ["quota", "server", "unavailable"]

# Text recorded when every retry of a prompt failed.
EXHAUSTED_TEXT = "Content generation failed due to API errors after multiple retries."


def _final_struct():
    return F.max(F.struct("attempt", "response_id", "status", "response_text", "created_at"))


def final_responses(responses: DataFrame) -> DataFrame:
    """One row per (snapshot_id, prompt_no): the last attempt's status and text.

    The last attempt is the greatest ``attempt``, ties by greater ``response_id``.  A
    missing text becomes the exhausted-retries notice for retryable statuses and ''
    otherwise, so a failure is text in the report rather than a failed job.
    """
    settled = (responses.groupBy("snapshot_id", "prompt_no")
               .agg(F.count("*").cast("int").alias("attempts"), _final_struct().alias("f")))
    text = (F.when(F.col("f.response_text").isNotNull(), F.col("f.response_text"))
            .when(F.col("f.status").isin(*RETRYABLE), F.lit(EXHAUSTED_TEXT))
            .otherwise(F.lit("")))
    return settled.select("snapshot_id", "prompt_no", "attempts",
                          F.col("f.status").alias("status"), text.alias("response_text"),
                          F.col("f.created_at").alias("created_at"))


def generation_outcomes(responses: DataFrame) -> DataFrame:
    """Per prompt: calls, prompts, retried, final ok/failed, empty answers, calls by status."""
    pairs = (responses.groupBy("snapshot_id", "prompt_no")
             .agg(F.count("*").alias("n"), _final_struct().alias("f")))
    per_prompt = pairs.groupBy("prompt_no").agg(
        F.sum("n").cast("bigint").alias("calls"),
        F.count("*").alias("prompts"),
        F.count_if(F.col("n") > 1).alias("retried"),
        F.count_if(F.col("f.status") == "ok").alias("final_ok"),
        F.count_if(F.col("f.status") != "ok").alias("final_failed"),
        F.count_if((F.col("f.status") == "ok")
                   & F.coalesce(F.col("f.response_text") == "", F.lit(True))).alias("empty_ok"))
    by_status = (responses.groupBy("prompt_no", "status").count()
                 .groupBy("prompt_no")
                 .agg(F.map_from_entries(F.collect_list(F.struct("status", "count")))
                      .alias("by_status")))
    return per_prompt.join(by_status, "prompt_no")
