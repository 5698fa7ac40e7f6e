"""Prompt and response jobs: report prompts, settled responses and call health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalscope.operators import responses
from signalscope.sources import prompts
from signalscope.sources.tables import read_table


def read_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Prompt files split into numbered report prompts with their titles."""
    return prompts.read_prompts(read_table(spark, root, "prompt_files"))


def final_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each report prompt's calls settled into one final response and status."""
    return responses.final_responses(read_table(spark, root, "model_responses"))


def generation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Model-call health per prompt."""
    return responses.generation_outcomes(read_table(spark, root, "model_responses"))


READ_PROMPTS_SQL = """
WITH p AS (
  SELECT file_name, unnest(string_split(replace(text, chr(13) || chr(10), chr(10)),
                                        chr(10) || chr(10))) AS piece,
         generate_subscripts(string_split(replace(text, chr(13) || chr(10), chr(10)),
                                          chr(10) || chr(10)), 1) AS i
  FROM prompt_files
), s AS (
  SELECT file_name, i,
         regexp_replace(piece, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g') AS prompt_text
  FROM p
)
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY i) AS INTEGER) AS prompt_no,
       split_part(prompt_text, chr(10), 1) AS title, prompt_text
FROM s WHERE prompt_text <> ''
"""

_FINAL = """
  SELECT *, count(*) OVER (PARTITION BY snapshot_id, prompt_no) AS n
  FROM model_responses
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, prompt_no
                             ORDER BY attempt DESC, response_id DESC) = 1
"""

FINAL_RESPONSES_SQL = f"""
WITH f AS ({_FINAL})
SELECT snapshot_id, prompt_no, CAST(n AS INTEGER) AS attempts, status,
       CASE WHEN response_text IS NOT NULL THEN response_text
            WHEN status IN ('quota', 'server', 'unavailable')
              THEN 'Content generation failed due to API errors after multiple retries.'
            ELSE '' END AS response_text,
       created_at
FROM f
"""

GENERATION_OUTCOMES_SQL = f"""
WITH f AS ({_FINAL}), s AS (
  SELECT prompt_no, map(list(status ORDER BY status), list(c ORDER BY status)) AS by_status
  FROM (SELECT prompt_no, status, count(*) AS c FROM model_responses GROUP BY ALL)
  GROUP BY prompt_no
)
SELECT f.prompt_no, CAST(sum(n) AS BIGINT) AS calls, count(*) AS prompts,
       count(*) FILTER (WHERE n > 1) AS retried,
       count(*) FILTER (WHERE status = 'ok') AS final_ok,
       count(*) FILTER (WHERE status <> 'ok') AS final_failed,
       count(*) FILTER (WHERE status = 'ok' AND coalesce(response_text, '') = '') AS empty_ok,
       any_value(s.by_status) AS by_status
FROM f JOIN s ON f.prompt_no = s.prompt_no
GROUP BY f.prompt_no
"""
