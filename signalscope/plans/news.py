"""News jobs: search queries, article matches, news status, digests and their parsing."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.operators import digest as dig
from signalscope.operators import news
from signalscope.operators import queries as qry
from signalscope.operators import selection as sel
from signalscope.plans.selection import load_signals
from signalscope.session import new_job_dir, state_dir
from signalscope.sources.sinks import replace_snapshots, write_documents
from signalscope.sources.tables import only_keys, read_table


@dataclass
class NewsContext:
    """The selected rows with their queries, and their article matches."""
    queried: DataFrame
    articles: DataFrame
    matches: DataFrame
    top: DataFrame


def selected_signals(spark: SparkSession, root: str, mode: str = "default",
                     limit: int | None = None, snapshots: DataFrame | None = None) -> DataFrame:
    """Selected signal rows; ``snapshots`` (a table with ``snapshot_id``) restricts them to
    those workbooks."""
    rows, wb = load_signals(spark, root)
    if snapshots is not None:
        rows = only_keys(rows, snapshots, "snapshot_id")
    return sel.selected_rows(rows, wb, mode=mode, limit=limit)


def queried_rows(spark: SparkSession, root: str, mode: str = "default",
                 limit: int | None = None, snapshots: DataFrame | None = None,
                 replies: DataFrame | None = None) -> DataFrame:
    """Selected signal rows with ``search_query`` and ``source``.

    ``replies`` stand in for the stored ``query_replies``, for jobs that add to them.
    """
    selected = selected_signals(spark, root, mode, limit, snapshots)
    parsed = qry.parse_query_replies(read_table(spark, root, "query_replies") if replies is None else replies)
    return qry.attach_queries(selected, qry.query_lookup(parsed))


def news_context(spark: SparkSession, root: str, mode: str = "default",
                 limit: int | None = None, snapshots: DataFrame | None = None,
                 materialize: bool = False, replies: DataFrame | None = None) -> NewsContext:
    """Selected rows with queries, and their matches.

    The selected rows feed the size check of the query-term table, the broadcast
    side of the term join and the fan-out of matches to rows, so they are
    checkpointed once (to the shared checkpoint folder) rather than recomputed for
    each use.  ``materialize`` also checkpoints the matches and top matches, for
    jobs that reuse them many times.
    """
    state_dir(spark)
    queried = queried_rows(spark, root, mode, limit, snapshots, replies).checkpoint()
    articles = read_table(spark, root, "articles")
    matches = news.query_matches(queried, articles, days_back=7, lang="en")
    if materialize:
        matches = matches.checkpoint()
    top = news.top_query_matches(matches, k=5)
    if materialize:
        top = top.checkpoint()
    return NewsContext(queried, articles, matches, top)


def parsed_replies(spark: SparkSession, root: str) -> DataFrame:
    """The model's symbol-to-query replies as rows; malformed replies give nothing."""
    parsed = qry.parse_query_replies(read_table(spark, root, "query_replies"))
    return parsed.select("reply_id", "snapshot_id", "pos", "symbol", "search_query")


def derived_queries(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based search string for every listed company."""
    return qry.derived_queries(read_table(spark, root, "companies"))


def brand_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Each listed company's brand name as model replies give it, and how many English articles
    it finds, against those that the rule-based name finds."""
    state_dir(spark)
    names = qry.brand_names(read_table(spark, root, "companies"), qry.parse_query_replies(read_table(spark, root, "query_replies"))).checkpoint()
    both = names.select("search_query").union(names.select("rule_query"))
    counts = news.article_counts(both, read_table(spark, root, "articles")).checkpoint()
    of_rule = counts.withColumnsRenamed({"search_query": "rule_query", "articles": "rule_articles"})
    return (names.join(counts, "search_query", "left").join(of_rule, "rule_query", "left").fillna(0, ["articles", "rule_articles"])
            .select("company_id", "search_query", "source", "votes", "share", "articles", "rule_articles"))


def search_queries(spark: SparkSession, root: str) -> DataFrame:
    """A news search query for every selected signal row."""
    return queried_rows(spark, root).select("snapshot_id", "row_no", "pos", "symbol",
                                            "search_query", "source")


def news_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every last-week English article matching a selected row's query."""
    ctx = news_context(spark, root)
    return news.row_matches(ctx.queried, ctx.matches)


def top_articles(spark: SparkSession, root: str) -> DataFrame:
    """The five most relevant matching articles per selected row."""
    ctx = news_context(spark, root)
    return news.top_articles(ctx.queried, ctx.top, ctx.articles)


def news_status(spark: SparkSession, root: str) -> DataFrame:
    """One news outcome per selected row."""
    ctx = news_context(spark, root)
    return news.news_status(ctx.queried, ctx.matches, k=5)


def news_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: companies with news, without, and articles used."""
    ctx = news_context(spark, root, materialize=True)
    return news.news_coverage(news.news_status(ctx.queried, ctx.matches), ctx.queried, ctx.top)


def digests(ctx: NewsContext) -> DataFrame:
    """Digest text per snapshot (snapshot_id, as_of, digest)."""
    status = news.news_status(ctx.queried, ctx.matches).join(
        ctx.queried.select("snapshot_id", "row_no", "as_of"), ["snapshot_id", "row_no"])
    return dig.render_digests(status, dig.article_blocks(ctx.top, ctx.articles))


def write_digests(ctx: NewsContext, out_dir: str) -> DataFrame:
    """Store one digest per signal day and workbook in ``out_dir/documents`` and one row per
    company (ok or no_news, articles used) in ``out_dir/outcomes``; a rerun replaces both.
    Returns the digests of this run, without opening each workbook's file again."""
    spark = ctx.queried.sparkSession
    written = digests(ctx).checkpoint()
    write_documents(written.select("snapshot_id", "as_of", F.lit("digest").alias("kind"),
                                   F.col("digest").alias("text")), os.path.join(out_dir, "documents"))
    days = ctx.queried.select("snapshot_id", "row_no", "as_of")
    outcomes = news.news_status(ctx.queried, ctx.matches).join(days, ["snapshot_id", "row_no"])
    replace_snapshots(spark, outcomes, os.path.join(out_dir, "outcomes"), ["as_of"])
    return written.select("snapshot_id", "as_of", "digest")


def news_digest_run(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook, the daily news digest of its selected companies, stored with each
    company's outcome below a new folder for the run."""
    return write_digests(news_context(spark, root, materialize=True), new_job_dir(spark, "digests"))


def digest_articles(spark: SparkSession, root: str) -> DataFrame:
    """Saved digests parsed back into article rows."""
    return dig.digest_articles(read_table(spark, root, "news_digests"))


def digest_sections(spark: SparkSession, root: str) -> DataFrame:
    """Saved digests parsed into one status row per company section."""
    return dig.digest_sections(read_table(spark, root, "news_digests"))


# --- SQL statements of the same results ------------------------------------------

# SQL block: every element of every valid query reply (fences removed, a JSON array
# of objects holding both keys), as ``parsed``.
VALID_REPLIES_CTE = """
replies AS (
  SELECT reply_id, snapshot_id, received_at,
         regexp_replace(replace(replace(reply_text, '```json', ''), '```', ''),
                        '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g') AS body
  FROM query_replies
), arrays AS (
  SELECT reply_id, snapshot_id, received_at, CAST(json_extract(body, '$[*]') AS JSON[]) AS el
  FROM replies
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), valid AS (
  SELECT * FROM arrays
  WHERE len(el) = 0 OR list_bool_and(list_transform(el, lambda e:
        json_type(e) = 'OBJECT' AND json_exists(e, '$.Symbol')
        AND json_exists(e, '$.SearchQuery')))
), parsed AS (
  SELECT reply_id, snapshot_id, received_at, i AS pos,
         json_extract_string(el[i], '$.Symbol') AS symbol,
         json_extract_string(el[i], '$.SearchQuery') AS search_query
  FROM valid, range(1, len(el) + 1) t(i)
)"""

PARSED_REPLIES_SQL = f"""
WITH {VALID_REPLIES_CTE}
SELECT reply_id, snapshot_id, CAST(pos AS INTEGER) AS pos, symbol, search_query FROM parsed
"""

DERIVED_QUERIES_SQL = """
WITH c AS (
  SELECT company_id, symbol, company_name,
         regexp_replace(regexp_replace(company_name, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g'),
                        '\\s+', ' ', 'g') AS collapsed
  FROM companies
), s AS (
  SELECT *, regexp_replace(collapsed,
    '(?i)(?:(?:^|[,\\s]+)(?:&\\s*Co\\.|Inc\\.|Inc|Incorporated|Corp\\.|Corp|Corporation|Co\\.|Co|Company|plc|Ltd\\.|Ltd|N\\.V\\.|SA))+$',
    '') AS stripped
  FROM c
)
SELECT company_id, symbol, company_name,
       CASE WHEN stripped = '' THEN collapsed ELSE stripped END AS search_query
FROM s
"""

BRAND_ALIASES_SQL = f"""
WITH {VALID_REPLIES_CTE}, rule AS ({DERIVED_QUERIES_SQL}), ballots AS (
  SELECT DISTINCT reply_id, upper(regexp_replace(symbol, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')) AS key,
         regexp_replace(search_query, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g') AS text
  FROM parsed WHERE regexp_matches(search_query, '[\\p{{L}}\\p{{Nd}}]')
), votes AS (SELECT key, text, count(*) AS n FROM ballots GROUP BY ALL
), won AS (
  SELECT key, text, n, sum(n) OVER (PARTITION BY key) AS total FROM votes
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, text) = 1
), named AS (
  SELECT company_id, coalesce(text, r.search_query) AS search_query, r.search_query AS rule_query,
         CASE WHEN text IS NULL THEN 'rule' ELSE 'reply' END AS source, coalesce(n, 0) AS votes, n / total AS share
  FROM rule r LEFT JOIN won ON won.key = upper(regexp_replace(r.symbol, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g'))
), one AS (
  SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, article_id) = 1
), held AS (
  SELECT DISTINCT article_id,
         unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(body, '')), '[\\p{{L}}\\p{{Nd}}]+')) AS term
  FROM one WHERE lang = 'en'
), wanted AS (
  SELECT q, unnest(ts) AS term, len(ts) AS size FROM (
    SELECT q, list_distinct(regexp_extract_all(lower(q), '[\\p{{L}}\\p{{Nd}}]+')) AS ts
    FROM (SELECT search_query AS q FROM named UNION SELECT rule_query FROM named))
), counts AS (
  SELECT q, count(*) AS n FROM (
    SELECT q, article_id FROM wanted JOIN held USING (term) GROUP BY q, article_id, size HAVING count(*) = size)
  GROUP BY q
)
SELECT company_id, search_query, source, votes, share, coalesce(a.n, 0) AS articles, coalesce(b.n, 0) AS rule_articles
FROM named LEFT JOIN counts a ON a.q = search_query LEFT JOIN counts b ON b.q = rule_query
"""

# SQL block: the default selection with each row's search query, as ``queried``.
QUERIED_CTE = f"""
{VALID_REPLIES_CTE}, d AS (
  SELECT * FROM signal_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1
), m AS (
  SELECT snapshot_id, max(reversal_date) AS max_date FROM d GROUP BY snapshot_id
), w AS (
  SELECT snapshot_id, list_contains(headers, 'Reversal Date') AS has_date FROM workbooks
), latest AS (
  SELECT d.*, CAST(m.max_date AS DATE) AS as_of,
         row_number() OVER (PARTITION BY d.snapshot_id ORDER BY d.row_no) AS pos
  FROM d JOIN m ON d.snapshot_id = m.snapshot_id
  LEFT JOIN w ON d.snapshot_id = w.snapshot_id
  WHERE d.reversal_date = m.max_date OR NOT coalesce(w.has_date, true)
), lookup AS (
  SELECT snapshot_id, symbol, search_query AS reply_query FROM parsed
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, symbol
                             ORDER BY received_at DESC, reply_id DESC, pos DESC) = 1
), queried AS (
  SELECT l.*,
         CASE WHEN k.reply_query IS NOT NULL THEN k.reply_query
              WHEN l.company_name IS NOT NULL THEN l.company_name ELSE '' END AS search_query,
         CASE WHEN k.reply_query IS NOT NULL THEN 'reply'
              WHEN l.company_name IS NOT NULL THEN 'name' ELSE 'none' END AS source
  FROM latest l LEFT JOIN lookup k ON l.snapshot_id = k.snapshot_id AND l.symbol = k.symbol
)"""

SEARCH_QUERIES_SQL = f"""
WITH {QUERIED_CTE}
SELECT snapshot_id, row_no, CAST(pos AS INTEGER) AS pos, symbol, search_query, source
FROM queried
"""

# SQL block: matches per distinct (search_query, as_of) as ``qm`` and ranked as
# ``ranked``.
MATCHED_CTE = f"""{QUERIED_CTE}, q AS (
  SELECT DISTINCT search_query, as_of,
         list_distinct(regexp_extract_all(lower(search_query), '[\\p{{L}}\\p{{Nd}}]+')) AS qt
  FROM queried WHERE as_of IS NOT NULL
), a AS (
  SELECT article_id, published_at, CAST(published_at AS DATE) AS day,
         regexp_extract_all(lower(coalesce(title, '')), '[\\p{{L}}\\p{{Nd}}]+') AS tt,
         regexp_extract_all(lower(coalesce(body, '')), '[\\p{{L}}\\p{{Nd}}]+') AS bt
  FROM articles WHERE lang = 'en'
), qm AS (
  SELECT q.search_query, q.as_of, a.article_id, a.published_at,
         CAST(list_sum(list_transform(q.qt, lambda t:
              3 * len(list_filter(a.tt, lambda x: x = t)) + len(list_filter(a.bt, lambda x: x = t))))
              AS BIGINT) AS score
  FROM q JOIN a ON a.day BETWEEN q.as_of - INTERVAL 7 DAY AND q.as_of
  WHERE len(q.qt) > 0 AND list_has_all(a.tt || a.bt, q.qt)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search_query, as_of
                               ORDER BY score DESC, published_at DESC, article_id) AS rank
  FROM qm
)"""

NEWS_MATCHES_SQL = f"""
WITH {MATCHED_CTE}
SELECT r.snapshot_id, r.row_no, qm.article_id, qm.score, qm.published_at
FROM queried r JOIN qm ON r.search_query = qm.search_query AND r.as_of = qm.as_of
"""

TOP_ARTICLES_SQL = f"""
WITH {MATCHED_CTE}
SELECT r.snapshot_id, r.row_no, CAST(k.rank AS INTEGER) AS rank, k.article_id, k.score,
       ar.title, ar.source_name, ar.url
FROM queried r JOIN ranked k ON r.search_query = k.search_query AND r.as_of = k.as_of
JOIN articles ar ON ar.article_id = k.article_id
WHERE k.rank <= 5
"""

NEWS_STATUS_SQL = f"""
WITH {MATCHED_CTE}, c AS (SELECT search_query, as_of, count(*) AS n FROM qm GROUP BY ALL)
SELECT r.snapshot_id, r.row_no, CAST(r.pos AS INTEGER) AS pos, r.symbol, r.search_query,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'ok' ELSE 'no_news' END AS status,
       CAST(least(coalesce(c.n, 0), 5) AS INTEGER) AS n_articles
FROM queried r LEFT JOIN c ON r.search_query = c.search_query AND r.as_of = c.as_of
"""

NEWS_COVERAGE_SQL = f"""
WITH {MATCHED_CTE}, c AS (SELECT search_query, as_of, count(*) AS n FROM qm GROUP BY ALL),
s AS (
  SELECT r.snapshot_id, count(*) AS rows,
         count(*) FILTER (WHERE coalesce(c.n, 0) > 0) AS ok_rows,
         count(*) FILTER (WHERE coalesce(c.n, 0) = 0) AS no_news_rows,
         CAST(sum(least(coalesce(c.n, 0), 5)) AS BIGINT) AS articles
  FROM queried r LEFT JOIN c ON r.search_query = c.search_query AND r.as_of = c.as_of
  GROUP BY r.snapshot_id
), u AS (
  SELECT r.snapshot_id, count(DISTINCT k.article_id) AS distinct_articles
  FROM queried r JOIN ranked k ON r.search_query = k.search_query AND r.as_of = k.as_of
  WHERE k.rank <= 5 GROUP BY r.snapshot_id
)
SELECT s.*, CAST(coalesce(u.distinct_articles, 0) AS BIGINT) AS distinct_articles
FROM s LEFT JOIN u ON s.snapshot_id = u.snapshot_id
"""
