"""Physical plans: no nested-loop or cartesian joins, top-k limits before shuffles,
pruned scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from signalscope.operators import news as matching
from signalscope.plans import archive, news, selection
from signalscope.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_news_matching_is_an_equi_join(spark, sf001):
    plan = _plan(news.news_matches(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_article_scan_is_bounded_by_dates_and_columns(spark, sf001):
    articles = read_table(spark, sf001, "articles")
    week = matching.candidate_articles(articles, dt.date(2025, 1, 3), dt.date(2025, 1, 10))
    plan = _plan(matching.weighted_tokens(week))
    pushed, = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert "GreaterThanOrEqual(published_at,2025-01-03" in pushed and "LessThan(published_at,2025-01-11" in pushed
    read, = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "body" in read and "description" not in read and "author" not in read


def test_top_k_is_limited_per_group_before_the_final_rank(spark, sf001):
    # big_movers keeps whole workbooks that lack the magnitude column, so it has no such limit.
    assert "WindowGroupLimit" in _plan(selection.limited_subset(spark, sf001))
    assert "WindowGroupLimit" in _plan(news.top_articles(spark, sf001))
    assert "NestedLoopJoin" not in _plan(selection.big_movers(spark, sf001))


def test_hot_key_aggregates_combine_map_side(spark, sf001):
    plan = _plan(archive.symbol_history(spark, sf001))
    assert "NestedLoopJoin" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") >= 4
