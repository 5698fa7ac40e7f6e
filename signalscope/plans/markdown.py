"""Markdown jobs over the model responses: blocks, tables and inline markup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalscope.operators import markdown as md
from signalscope.sources.tables import read_table


def markdown_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every response's lines classified into report blocks."""
    return md.markdown_blocks(read_table(spark, root, "model_responses"))


def markdown_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables embedded in responses as padded cells."""
    return md.markdown_tables(read_table(spark, root, "model_responses"))


def inline_markup(spark: SparkSession, root: str) -> DataFrame:
    """Bold and italic markup of every paragraph line."""
    return md.paragraph_markup(read_table(spark, root, "model_responses"))


_LINES = """
lines AS (
  SELECT response_id, generate_subscripts(string_split(response_text, chr(10)), 1) AS line_no,
         unnest(string_split(response_text, chr(10))) AS line
  FROM model_responses WHERE response_text IS NOT NULL
), cl AS (
  SELECT *, starts_with(regexp_replace(line, '^[\\s\\x1c-\\x1f]+', ''), '|') AS is_table,
         CASE WHEN starts_with(line, '# ') THEN 'h1' WHEN starts_with(line, '## ') THEN 'h2'
              WHEN starts_with(line, '### ') THEN 'h3' WHEN starts_with(line, '* ') THEN 'bullet'
              WHEN regexp_full_match(line, '[\\s\\x1c-\\x1f]*') THEN 'blank'
              ELSE 'paragraph' END AS lk
  FROM lines
), nb AS (
  SELECT *, sum(CASE WHEN NOT is_table OR NOT coalesce(prev_table, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY response_id ORDER BY line_no) AS block_no
  FROM (SELECT *, lag(is_table) OVER (PARTITION BY response_id ORDER BY line_no) AS prev_table
        FROM cl)
)"""

_MARKUP = ("regexp_replace(regexp_replace(line, '\\*\\*(.*?)\\*\\*', '<b>\\1</b>', 'g'), "
           "'\\*(.*?)\\*', '<i>\\1</i>', 'g')")

MARKDOWN_BLOCKS_SQL = f"""
WITH {_LINES}
SELECT response_id, CAST(block_no AS INTEGER) AS block_no,
       CASE WHEN any_value(is_table) THEN 'table' ELSE any_value(lk) END AS kind,
       CAST(min(line_no) AS INTEGER) AS first_line, CAST(max(line_no) AS INTEGER) AS last_line,
       CASE WHEN any_value(is_table) THEN NULL
            ELSE any_value(CASE lk WHEN 'h1' THEN substr(line, 3) WHEN 'h2' THEN substr(line, 4)
                                   WHEN 'h3' THEN substr(line, 5)
                                   WHEN 'bullet' THEN '• ' || substr(line, 3)
                                   WHEN 'blank' THEN ''
                                   ELSE {_MARKUP} END) END AS text
FROM nb GROUP BY response_id, block_no
"""

INLINE_MARKUP_SQL = f"""
WITH {_LINES}
SELECT response_id, CAST(line_no AS INTEGER) AS line_no, {_MARKUP} AS markup
FROM cl WHERE NOT is_table AND lk = 'paragraph'
"""

MARKDOWN_TABLES_SQL = f"""
WITH {_LINES}, t AS (
  SELECT response_id, block_no, list(line ORDER BY line_no) AS ls
  FROM nb WHERE is_table GROUP BY response_id, block_no
), t2 AS (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY block_no) AS table_no,
         list_position(list_transform(ls, lambda l:
           regexp_full_match(regexp_replace(l, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g'),
                             '\\|[\\s\\-:|]*')), true) AS sep
  FROM t
), r AS (
  SELECT response_id, table_no,
         CASE WHEN sep IS NOT NULL
              THEN [{{'h': true, 'l': ls[1]}}] || list_transform(ls[sep + 1:], lambda l: {{'h': false, 'l': l}})
              ELSE list_transform(ls, lambda l: {{'h': false, 'l': l}}) END AS rows
  FROM t2
), c AS (
  SELECT response_id, table_no, generate_subscripts(rows, 1) AS row_no, unnest(rows) AS rw
  FROM r
), c2 AS (
  SELECT response_id, table_no, row_no, rw.h AS is_header,
         list_filter(list_transform(string_split(rw.l, '|'), lambda x:
             regexp_replace(x, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')), lambda x: x <> '') AS cells
  FROM c
), w AS (
  SELECT *, greatest(1, max(len(cells)) OVER (PARTITION BY response_id, table_no)) AS width FROM c2
), p AS (
  SELECT response_id, table_no, row_no, is_header,
         cells || list_transform(range(width - len(cells)), lambda x: '') AS cells
  FROM w
)
SELECT response_id, CAST(table_no AS INTEGER) AS table_no, CAST(row_no AS INTEGER) AS row_no,
       is_header, CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no, unnest(cells) AS value
FROM p
"""
