"""Search queries, news matching, digests and digest parsing."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, data_root, duck, spark_rows
from signalscope.operators import news
from signalscope.operators import queries as qry
from signalscope.plans import news as jobs


@pytest.mark.parametrize("job,sql", [
    (jobs.parsed_replies, jobs.PARSED_REPLIES_SQL),
    (jobs.derived_queries, jobs.DERIVED_QUERIES_SQL),
    (jobs.search_queries, jobs.SEARCH_QUERIES_SQL),
    (jobs.news_matches, jobs.NEWS_MATCHES_SQL),
    (jobs.top_articles, jobs.TOP_ARTICLES_SQL),
    (jobs.news_status, jobs.NEWS_STATUS_SQL),
    (jobs.news_coverage, jobs.NEWS_COVERAGE_SQL),
    (jobs.brand_aliases, jobs.BRAND_ALIASES_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_derive_query_examples(spark):
    names = ["Apple Inc.", "Microsoft Corporation", "Chase & Co.", "Vora Holdings Inc.",
             "  Big   Energy  ", "Inc.", "Tesco", "Foo Co., Inc.", "Bar, Ltd", "Baz N.V.", "Qux SA",
             "ÉCOLE plc"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(qry.derive_query(df.name)).collect()]
    assert got == ["Apple", "Microsoft", "Chase", "Vora Holdings", "Big Energy", "Inc.", "Tesco",
                   "Foo", "Bar", "Baz", "Qux", "ÉCOLE"]


def test_brand_names_are_voted_for(spark):
    companies = spark.createDataFrame([(1, " abc", "Alphabet Inc."), (2, "XY", "Xylo plc"), (3, "Z", None)],
                                      "company_id bigint, symbol string, company_name string")
    votes = [(1, "ABC", "Google"), (1, "abc ", " Google "), (2, "ABC", "google"), (3, "ABC", "google"), (4, "ABC", "Google"),
             (5, "ABC", "..."), (5, "ABC", None), (6, "Z", "Zed")]
    parsed = spark.createDataFrame(votes, "reply_id bigint, symbol string, search_query string")
    got = sorted(tuple(r) for r in qry.brand_names(companies, parsed).collect())
    assert got == [(1, "Google", "reply", 2, 0.5, "Alphabet"), (2, "Xylo", "rule", 0, None, "Xylo"), (3, "Zed", "reply", 1, 1.0, None)]


def test_reply_validation(spark):
    # made-up model replies: fenced, prose, lone object, wrong key, empty array
    replies = [
        (1, '```json\n[{"Symbol": "CVX", "SearchQuery": "Chevron"}]\n```'),
        (2, 'Here you go: [{"Symbol": "A", "SearchQuery": "x"}]'),
        (3, '{"Symbol": "A", "SearchQuery": "x"}'),
        (4, '[{"Ticker": "A", "SearchQuery": "x"}]'),
        (5, '[]'),
        (6, '  ```\n[{"Symbol": "A", "SearchQuery": null}, {"Symbol": "A", "SearchQuery": "b"}]```  '),
        (7, '[{"Symbol": "A", "SearchQuery": "x"}'),
    ]
    df = spark.createDataFrame([(i, "s", dt.datetime(2025, 1, 1), t) for i, t in replies],
                               "reply_id bigint, snapshot_id string, received_at timestamp_ntz, reply_text string")
    got = sorted((r.reply_id, r.pos, r.symbol, r.search_query)
                 for r in qry.parse_query_replies(df).collect())
    assert got == [(1, 1, "CVX", "Chevron"), (6, 1, "A", None), (6, 2, "A", "b")]
    lookup = {r.symbol: r.reply_query for r in qry.query_lookup(qry.parse_query_replies(df)).collect()}
    assert lookup == {"CVX": "Chevron", "A": "b"}


def test_matching_rules(spark):
    queried = spark.createDataFrame(
        [("s", 1, 1, "AAA", "Acme Rockets", dt.date(2025, 1, 10)),
         ("s", 2, 2, "BBB", "", dt.date(2025, 1, 10))],
        "snapshot_id string, row_no bigint, pos int, symbol string, search_query string, as_of date")
    # made-up articles around one query's window
    arts = spark.createDataFrame([
        (1, "Acme rockets soar", "ACME again", "en", dt.datetime(2025, 1, 3, 9)),   # first day
        (2, "Acme news", "more rockets", "en", dt.datetime(2025, 1, 10, 23)),       # last day
        (3, "Acme rockets", None, "de", dt.datetime(2025, 1, 5)),                    # wrong language
        (4, "Acme rockets", None, "en", dt.datetime(2025, 1, 2, 23)),               # too early
        (5, "Acme", "no second term", "en", dt.datetime(2025, 1, 5)),               # a term missing
        (6, None, "acme-rockets", "en", dt.datetime(2025, 1, 6)),                   # body only
    ], "article_id bigint, title string, body string, lang string, published_at timestamp_ntz")
    m = {r.article_id: r.score for r in news.query_matches(queried, arts).collect()}
    assert m == {1: 3 + 1 + 3, 2: 3 + 1, 6: 2}
    status = {r.row_no: (r.status, r.n_articles) for r in
              news.news_status(queried, news.query_matches(queried, arts)).collect()}
    assert status == {1: ("ok", 3), 2: ("no_news", 0)}


def test_shuffle_path_equals_broadcast_path(spark, sf001, monkeypatch):
    ctx = jobs.news_context(spark, sf001)
    broadcast = news.query_matches(ctx.queried, ctx.articles)
    monkeypatch.setattr(news, "broadcast_text", lambda df, column: df)
    shuffled = news.query_matches(ctx.queried, ctx.articles)
    assert spark_rows(broadcast) == spark_rows(shuffled)


def test_long_query_needs_every_term(spark):
    words = [f"w{i}" for i in range(70)]
    queried = spark.createDataFrame(
        [("s", 1, 1, "LONG", " ".join(words), dt.date(2025, 1, 10))],
        "snapshot_id string, row_no bigint, pos int, symbol string, search_query string, as_of date")
    arts = spark.createDataFrame([
        (1, None, " ".join(words), "en", dt.datetime(2025, 1, 9)),
        (2, None, " ".join(words[:-1]), "en", dt.datetime(2025, 1, 9)),
        (3, None, " ".join(words[1:] + words[:1] * 2), "en", dt.datetime(2025, 1, 9)),
    ], "article_id bigint, title string, body string, lang string, published_at timestamp_ntz")
    got = {r.article_id: r.score for r in news.query_matches(queried, arts).collect()}
    assert got == {1: 70, 3: 71}


def test_common_term_pairs_only_what_can_match(spark):
    """Every company is some 'Holdings' and every article says so: the pairs compared stay
    those of the rare word."""
    day = dt.date(2025, 1, 10)
    queried = spark.createDataFrame(
        [("s", i, i, f"S{i}", f"name{i} Holdings", day) for i in range(50)],
        "snapshot_id string, row_no bigint, pos int, symbol string, search_query string, as_of date")
    arts = spark.createDataFrame(
        [(i, f"name{i} of Holdings", "holdings", "en", dt.datetime(2025, 1, 9)) for i in range(50)],
        "article_id bigint, title string, body string, lang string, published_at timestamp_ntz")
    queries = news.query_terms(queried)
    vocabulary = queries.selectExpr("explode(terms) AS term").distinct()
    index = news._term_weights(news.candidate_articles(arts, day - dt.timedelta(7), day), vocabulary)
    assert news.candidate_pairs(queries, index).count() == 50
    assert {(r.search_query, r.article_id, r.score) for r in news.query_matches(queried, arts).collect()} == {
        (f"name{i} Holdings", i, 7) for i in range(50)}
