"""Scoring jobs: article text statistics and the per-report metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalscope.functions.readability import with_text_stats
from signalscope.operators import metrics as mt
from signalscope.plans.news import QUERIED_CTE, queried_rows
from signalscope.sources.tables import read_table


def reports(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot in the model responses, its report text."""
    return mt.report_texts(read_table(spark, root, "model_responses"))


def article_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Length and reading grade of every article body."""
    articles = read_table(spark, root, "articles").select("article_id", "body")
    return with_text_stats(articles, "body").select("article_id", "word_count", "grade")


def query_text(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, the text its reports are compared with."""
    return mt.query_text(queried_rows(spark, root))


def keyword_set(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, the keywords whose presence in a report is counted."""
    return mt.keyword_set(queried_rows(spark, root)).select("snapshot_id", "keywords", "n_keywords")


def keyword_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per report, how many of its workbook's keywords occur as whole words."""
    return mt.keyword_coverage(reports(spark, root), mt.keyword_set(queried_rows(spark, root)))


def normalized_terms(spark: SparkSession, root: str) -> DataFrame:
    """Stemmed content terms of every report, with their counts."""
    return mt.normalized_terms(reports(spark, root), ["snapshot_id"], "report", stem=True)


def cosine_relevance(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF cosine between each report and its workbook's query text."""
    return response_metrics(spark, root).select("snapshot_id", "cosine_relevance")


def response_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Word count, reading grade, relevance and keywords of every report."""
    return mt.response_metrics(reports(spark, root), queried_rows(spark, root))


_TOKENS = "'[^\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+'"

_STATS = f"""
WITH t AS (
  SELECT article_id, coalesce(body, '') AS body,
         regexp_extract_all(coalesce(body, ''), {_TOKENS}) AS toks
  FROM articles
), w AS (
  SELECT *, list_filter(toks, lambda x: regexp_matches(x, '[\\p{{L}}\\p{{Nd}}]')) AS words
  FROM t
), s AS (
  SELECT *,
    greatest(1, len(list_filter(string_split_regex(body, '[.!?]'), lambda p:
      len(list_filter(regexp_extract_all(p, {_TOKENS}), lambda x: regexp_matches(x, '[\\p{{L}}\\p{{Nd}}]'))) >= 3)))
      AS sentences,
    list_sum(list_transform(words, lambda x: greatest(1,
      len(regexp_extract_all(regexp_replace(lower(x), '[^a-z]', '', 'g'), '[aeiouy]+'))
      - CASE WHEN regexp_matches(regexp_replace(lower(x), '[^a-z]', '', 'g'), '[b-df-hj-kmnp-tv-z]e$')
             THEN 1 ELSE 0 END))) AS syl
  FROM w
)"""

ARTICLE_TEXT_STATS_SQL = _STATS + """
SELECT article_id, CAST(len(toks) AS BIGINT) AS word_count,
       CASE WHEN len(words) = 0 THEN 0.0
            ELSE 0.39 * len(words) / sentences + 11.8 * syl / len(words) - 15.59 END AS grade
FROM s
"""

QUERY_TEXT_SQL = f"""
WITH {QUERIED_CTE}
SELECT snapshot_id,
       array_to_string(flatten(list(list_filter([search_query, company_name, symbol],
                                                lambda v: v IS NOT NULL AND v <> '')
                                    ORDER BY pos)), ' ') AS query_text
FROM queried GROUP BY snapshot_id
"""

_KEYWORDS = f"""{QUERIED_CTE}, vals AS (
  SELECT snapshot_id, unnest(list_filter([lower(search_query), lower(company_name), lower(symbol)],
                                         lambda v: v IS NOT NULL AND v <> '')) AS v
  FROM queried
), kw AS (
  SELECT snapshot_id, v AS k FROM vals
  UNION
  SELECT snapshot_id, unnest(regexp_extract_all(v, {_TOKENS})) FROM vals
), ks AS (
  SELECT snapshot_id, list_sort(list(DISTINCT k)) AS keywords FROM kw GROUP BY snapshot_id
)"""

KEYWORD_SET_SQL = f"""
WITH {_KEYWORDS}
SELECT q.snapshot_id, coalesce(ks.keywords, CAST([] AS VARCHAR[])) AS keywords,
       CAST(len(coalesce(ks.keywords, CAST([] AS VARCHAR[]))) AS INTEGER) AS n_keywords
FROM (SELECT DISTINCT snapshot_id FROM queried) q LEFT JOIN ks ON q.snapshot_id = ks.snapshot_id
"""

KEYWORD_COVERAGE_SQL = f"""
WITH {_KEYWORDS}, f AS (
  SELECT snapshot_id, prompt_no, coalesce(response_text, '') AS t FROM model_responses
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, prompt_no
                             ORDER BY attempt DESC, response_id DESC) = 1
), r AS (
  SELECT snapshot_id, lower(string_agg(t, chr(10) || chr(10) ORDER BY prompt_no)) AS report
  FROM f GROUP BY snapshot_id
)
SELECT r.snapshot_id, CAST(coalesce(len(ks.keywords), 0) AS INTEGER) AS n_keywords,
       CAST(coalesce(len(list_filter(ks.keywords, lambda k: regexp_matches(r.report,
         CASE WHEN regexp_matches(k, '^[\\p{{L}}\\p{{N}}_]') THEN '(?:^|[^\\p{{L}}\\p{{N}}_])'
              ELSE '[\\p{{L}}\\p{{N}}_]' END
         || regexp_escape(k) ||
         CASE WHEN regexp_matches(k, '[\\p{{L}}\\p{{N}}_]$') THEN '(?:[^\\p{{L}}\\p{{N}}_]|$)'
              ELSE '[\\p{{L}}\\p{{N}}_]' END))), 0) AS INTEGER) AS keywords_found
FROM r LEFT JOIN ks ON r.snapshot_id = ks.snapshot_id
"""
