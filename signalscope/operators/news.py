"""News matching: each selected company's search query against the article corpus.

An article matches a query when it is English, published in the week up to the
snapshot's signal day, and contains every query term in its title or body.  Work is
done once per distinct query, not per signal row, because the same company recurs
across workbooks (one symbol holds about a tenth of all rows).

Each article is cut to the terms that any query uses, one row each.  A query is then
looked up by its rarest term only, on ``(term, day)``, so a common word in many queries
pairs nothing by itself; for the pairs found, the weights of the other terms are fetched
by article.  A query that several signal days share is matched once and its matches are
dealt to the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalscope.functions.text import terms
from signalscope.session import state_dir
from signalscope.sources.tables import broadcast_text

QUERY_KEY = ["search_query", "as_of"]
MATCH_COLUMNS = ["search_query", "as_of", "article_id", "score", "published_at"]


def earliest_per_url(articles: DataFrame) -> DataFrame:
    """Per URL the copy fetched first (ties: smaller article_id)."""
    best = F.min(F.struct("fetched_at", "article_id", "title", "source_name", "lang",
                          "published_at")).alias("b")
    return (articles.groupBy("url").agg(best)
            .select("url", "b.article_id", "b.title", "b.source_name", "b.lang",
                    "b.published_at", "b.fetched_at"))


def query_terms(queried: DataFrame) -> DataFrame:
    """Distinct queries with their distinct terms; empty queries are dropped."""
    q = (queried.select(*QUERY_KEY).filter(F.col("as_of").isNotNull()).distinct()
         .withColumn("terms", F.array_distinct(terms("search_query"))))
    return q.filter(F.size("terms") > 0)


def candidate_articles(articles: DataFrame, first_day, last_day, lang: str = "en") -> DataFrame:
    """Articles in ``lang`` published from ``first_day`` to ``last_day`` (dates), with
    their ``day``.  The bounds are literals, so the scan can skip files by them."""
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    published = F.col("published_at")
    return (articles.filter((F.col("lang") == lang) & (published >= start) & (published < end))
            .withColumn("day", F.to_date("published_at")))


def weighted_tokens(articles: DataFrame) -> DataFrame:
    """(article_id, day, published_at, term, w): every title token (w = 3) and body
    token (w = 1), exploded where the article is read."""
    def tagged(column, weight):
        return F.transform(terms(column), lambda t: F.struct(t.alias("term"), F.lit(weight).alias("w")))

    return (articles.select("article_id", "day", "published_at",
                            F.explode(F.concat(tagged("title", 3), tagged("body", 1))).alias("tok"))
            .select("article_id", "day", "published_at", "tok.term", "tok.w"))


def _term_weights(articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(article_id, day, published_at, term, w): each article's terms of ``vocabulary`` with
    the summed weight of their occurrences."""
    return (weighted_tokens(articles).join(vocabulary, "term", "left_semi")
            .groupBy("article_id", "day", "published_at", "term").agg(F.sum("w").alias("w")))


def _anchored(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Queries with their rarest term in ``index`` as ``anchor``; a query with a term that
    no article holds can match nothing and is left out."""
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    return (queries.select("search_query", "terms").distinct()
            .select("search_query", "terms", F.explode("terms").alias("term"))
            .join(frequency, "term")
            .groupBy("search_query", "terms")
            .agg(F.min(F.struct("n", "term")).alias("rarest"), F.count("*").alias("held"))
            .filter(F.col("held") == F.size("terms"))
            .select("search_query", "terms", F.col("rarest.term").alias("anchor")))


def candidate_pairs(queries: DataFrame, index: DataFrame, days_back: int = 7) -> DataFrame:
    """Each article with each query whose rarest term it holds, in the query's days, and that
    term's weight as ``w``."""
    wanted = (queries.select(*QUERY_KEY, F.explode(F.sequence(F.date_sub("as_of", days_back), "as_of")).alias("day"))
              .groupBy("search_query", "day").agg(F.collect_list("as_of").alias("as_ofs"))
              .join(_anchored(queries, index), "search_query").withColumnRenamed("anchor", "term"))
    return index.join(wanted, ["term", "day"])


def with_all_terms(pairs: DataFrame, index: DataFrame, keep: list[str]) -> DataFrame:
    """The pairs (search_query, terms, article_id, w, ...) whose article holds all terms, with
    ``score``, the summed weight of the terms, and the columns ``keep`` of the pairs."""
    found = ["search_query", "article_id", *keep]
    single = pairs.filter(F.size("terms") == 1).select(*found, F.col("w").alias("score"))
    others = (pairs.filter(F.size("terms") > 1)
              .select(*found, F.size("terms").alias("n"), F.explode("terms").alias("term"))
              .join(index.select("article_id", "term", "w"), ["article_id", "term"])
              .groupBy("search_query", "article_id")
              .agg(*[F.first(c).alias(c) for c in keep], F.sum("w").alias("score"),
                   (F.count("*") == F.first("n")).alias("complete"))
              .filter("complete").select(*found, "score"))
    return single.union(others)


def article_counts(queries: DataFrame, articles: DataFrame) -> DataFrame:
    """(search_query, articles): in how many English articles each query's terms all occur, on
    any day; queries without terms or matches give no row.  Of articles with the same URL, the
    one fetched first counts.

    A query of one term takes that term's count; only the others are matched with articles.
    """
    state_dir(queries.sparkSession)
    q = (queries.select("search_query").distinct()
         .withColumn("terms", F.array_distinct(terms("search_query"))).filter(F.size("terms") > 0))
    vocabulary = q.select(F.explode("terms").alias("term")).distinct()
    english = articles.filter("lang = 'en'").withColumn("day", F.to_date("published_at"))
    counted = earliest_per_url(articles).select("article_id")  # joined to terms, not to texts
    index = (_term_weights(english, broadcast_text(vocabulary, "term"))
             .join(counted, "article_id", "left_semi").checkpoint())
    frequency = index.groupBy("term").agg(F.count("*").alias("articles"))
    single = (q.filter(F.size("terms") == 1).select("search_query", F.col("terms")[0].alias("term"))
              .join(frequency, "term").select("search_query", "articles"))
    pairs = index.join(_anchored(q.filter(F.size("terms") > 1), index).withColumnRenamed("anchor", "term"), "term")
    return single.union(with_all_terms(pairs, index, []).groupBy("search_query").agg(F.count("*").alias("articles")))


def query_matches(queried: DataFrame, articles: DataFrame, days_back: int = 7,
                  lang: str = "en") -> DataFrame:
    """Per distinct (search_query, as_of): every matching article with its score.

    score = sum over distinct query terms of 3 * title count + body count.  The term weights
    serve the term frequencies and both lookups, so they are checkpointed; the article texts
    are read once.
    """
    state_dir(queried.sparkSession)
    q = query_terms(queried)
    vocabulary = q.select(F.explode("terms").alias("term")).distinct()
    vocabulary = broadcast_text(vocabulary, "term")
    dates = q.agg(F.date_sub(F.min("as_of"), days_back).alias("first"), F.max("as_of").alias("last")).first()
    index = _term_weights(candidate_articles(articles, dates["first"], dates["last"], lang), vocabulary).checkpoint()
    matched = with_all_terms(candidate_pairs(q, index, days_back), index, ["as_ofs", "published_at"])
    return matched.select("search_query", F.explode("as_ofs").alias("as_of"), "article_id", "score",
                          "published_at").select(*MATCH_COLUMNS)


def top_query_matches(matches: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best matches per query: score, then newer, then smaller article_id.

    Planned as a window group limit, which keeps only ``k`` rows per query on each
    map task before the shuffle, so a query with very many matches stays cheap.
    """
    order = Window.partitionBy(*QUERY_KEY).orderBy(
        F.col("score").desc(), F.col("published_at").desc(), F.col("article_id"))
    return (matches.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def match_counts(matches: DataFrame) -> DataFrame:
    """Number of matches per query."""
    return matches.groupBy(*QUERY_KEY).agg(F.count("*").alias("matches"))


def row_matches(queried: DataFrame, matches: DataFrame) -> DataFrame:
    """Every matching (row, article)."""
    return (queried.select("snapshot_id", "row_no", *QUERY_KEY)
            .join(matches, QUERY_KEY)
            .select("snapshot_id", "row_no", "article_id", "score", "published_at"))


def news_status(queried: DataFrame, matches: DataFrame, k: int = 5) -> DataFrame:
    """One outcome per selected row: 'ok' with matches, else 'no_news'; articles used."""
    counts = match_counts(matches)
    joined = queried.join(counts, QUERY_KEY, "left")
    n = F.coalesce(F.col("matches"), F.lit(0))
    return joined.select(
        "snapshot_id", "row_no", F.col("pos").cast("int").alias("pos"), "symbol", "search_query",
        F.when(n > 0, F.lit("ok")).otherwise(F.lit("no_news")).alias("status"),
        F.least(n, F.lit(k)).cast("int").alias("n_articles"))


def top_articles(queried: DataFrame, top: DataFrame, articles: DataFrame) -> DataFrame:
    """The best matches of every selected row with the article's title, source and url."""
    details = articles.select("article_id", "title", "source_name", "url")
    per_query = top.join(details, "article_id")
    return (queried.select("snapshot_id", "row_no", *QUERY_KEY)
            .join(per_query, QUERY_KEY)
            .select("snapshot_id", "row_no", "rank", "article_id", "score", "title",
                    "source_name", "url"))


def news_coverage(status: DataFrame, queried: DataFrame, top: DataFrame) -> DataFrame:
    """Per snapshot: rows, rows with and without news, articles used, distinct articles."""
    per_snapshot = status.groupBy("snapshot_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("status") == "ok").alias("ok_rows"),
        F.count_if(F.col("status") == "no_news").alias("no_news_rows"),
        F.sum("n_articles").cast("bigint").alias("articles"))
    used = (queried.select("snapshot_id", *QUERY_KEY).distinct()
            .join(top.select(*QUERY_KEY, "article_id"), QUERY_KEY)
            .groupBy("snapshot_id").agg(F.count_distinct("article_id").alias("distinct_articles")))
    return (per_snapshot.join(used, "snapshot_id", "left")
            .withColumn("distinct_articles", F.coalesce("distinct_articles", F.lit(0)).cast("bigint")))
