"""Jobs without a SQL statement, checked against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest

from conftest import data_root
from signalscope.plans import news as news_jobs
from signalscope.plans import selection as sel_jobs

OK = re.compile(r"^## News for (.*?) \((.*)\)$", re.S)
NO_NEWS = re.compile(r"^## No news found for (.*?) \((.*)\)$", re.S)
ERROR = re.compile(r"^Error fetching news for (.*?): (.*)$", re.S)
ARTICLE = re.compile(r"^- \*\*(.*)\*\* \((.*)\) - (\d{4}-\d{2}-\d{2})$", re.S)


def _parse(path, text):
    lines = text.split("\n")
    first = re.fullmatch(r"News Summary generated on (\d{4}-\d{2}-\d{2})", lines[0])
    as_of = None
    if first:
        try:
            as_of = dt.date.fromisoformat(first.group(1))
        except ValueError:
            as_of = None
    sections, articles = [], []
    current = None
    for i, line in enumerate(lines):
        for status, pattern in (("ok", OK), ("no_news", NO_NEWS), ("error", ERROR)):
            m = pattern.match(line)
            if m:
                current = {"path": path, "as_of": as_of, "section_no": len(sections) + 1,
                           "symbol": m.group(1), "status": status, "n_articles": 0,
                           "query": m.group(2) if status != "error" else None,
                           "message": m.group(2) if status == "error" else None, "arts": 0}
                sections.append(current)
                break
        else:
            if current is None:
                continue
            if current["status"] == "ok" and line.startswith("- **"):
                current["n_articles"] += 1
            m = ARTICLE.match(line)
            nxt = lines[i + 1] if i + 1 < len(lines) else None
            if current["status"] == "ok" and m and nxt is not None and nxt.startswith("  "):
                try:
                    day = dt.date.fromisoformat(m.group(3))
                except ValueError:
                    continue
                current["arts"] += 1
                articles.append((path, current["section_no"], current["arts"], current["symbol"],
                                 current["query"], m.group(1), m.group(2), day, nxt.lstrip(" ")))
    return sections, articles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_parsing(spark, scale):
    root = data_root(scale)
    rows = spark.read.parquet(f"{root}/news_digests.parquet").select("path", "text").collect()
    want_sections, want_articles = [], []
    for r in rows:
        s, a = _parse(r.path, r.text)
        want_sections += [(x["path"], x["as_of"], x["section_no"], x["symbol"], x["query"],
                           x["status"], x["n_articles"], x["message"]) for x in s]
        want_articles += a
    got_sections = [tuple(r) for r in news_jobs.digest_sections(spark, root).collect()]
    got_articles = [tuple(r) for r in news_jobs.digest_articles(spark, root).collect()]
    assert sorted(got_sections, key=repr) == sorted(want_sections, key=repr)
    assert sorted(got_articles, key=repr) == sorted(want_articles, key=repr)


def _cell(v, present):
    if not present:
        return ""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "nan"
    if isinstance(v, float):
        text = repr(v)
        if "e" in text:
            text = format(v, "f").rstrip("0")
            text = text + "0" if text.endswith(".") else text
        return text
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_cells_and_json(spark, scale):
    root = data_root(scale)
    rows, wb = sel_jobs.load_signals(spark, root)
    headers = {r.snapshot_id: set(r.headers) for r in wb.select("snapshot_id", "headers").collect()}
    subset = sel_jobs.report_subset(spark, root)
    full = {(r.snapshot_id, r.row_no): r for r in sel_jobs.latest_signals(spark, root).collect()}
    cells = {(r.snapshot_id, r.pos): r for r in sel_jobs.listing_cells(spark, root).collect()}
    for r in subset.collect():
        h = headers.get(r.snapshot_id, None)

        def has(*names):
            return h is None or any(n in h for n in names)

        c = cells[(r.snapshot_id, r.pos)]
        date = "NaT" if r.reversal_date is None else r.reversal_date.strftime("%Y-%m-%d")
        assert c.symbol == _cell(r.symbol, has("Symbol", "Ticker"))
        assert c.company_name == _cell(r.company_name, has("Company Name"))
        assert c.reversal_date == (date if has("Reversal Date") else "")
        assert c.direction == _cell(r.direction, has("Direction"))
        assert c.reversal_price == _cell(r.reversal_price, has("Reversal Price"))
        assert c.hr1_value == _cell(r.hr1_value, has("HR1 Value"))
        assert c.last_close_price == _cell(r.last_close_price, has("Last Close Price"))
    blocks = {r.snapshot_id: r for r in sel_jobs.subset_json(spark, root).collect()}
    by_snapshot = {}
    for (snap, row_no), r in full.items():
        by_snapshot.setdefault(snap, []).append(r)
    assert set(blocks) == set(by_snapshot)
    for snap, rs in by_snapshot.items():
        records = json.loads(blocks[snap].subset_json)
        rs.sort(key=lambda x: x.row_no)
        assert blocks[snap].n_rows == len(rs) == len(records)
        for rec, r in zip(records, rs):
            assert rec["Symbol"] == r.symbol
            mag = r.expected_magnitude_pct
            assert rec["Expected Magnitude %"] == (None if mag is None or math.isnan(mag) else mag)
            when = r.reversal_date
            assert rec["Reversal Date"] == (None if when is None else when.strftime("%Y-%m-%d %H:%M:%S"))


def test_digest_text_from_status_and_top_articles(spark, sf001):
    status = news_jobs.news_status(spark, sf001).collect()
    top = news_jobs.top_articles(spark, sf001).collect()
    queried = {(r.snapshot_id, r.row_no): r.as_of for r in
               news_jobs.queried_rows(spark, sf001).select("snapshot_id", "row_no", "as_of").collect()}
    published = {r.article_id: r.published_at for r in
                 spark.read.parquet(f"{sf001}/articles.parquet").select("article_id", "published_at").collect()}
    arts = {}
    for a in top:
        arts.setdefault((a.snapshot_id, a.row_no), []).append(a)
    rows = {}
    for s in status:
        rows.setdefault(s.snapshot_id, []).append(s)
    want = {}
    for snap, rs in rows.items():
        rs.sort(key=lambda r: r.pos)
        as_of = queried[(snap, rs[0].row_no)]
        text = f"News Summary generated on {as_of or ''}\n" + "=" * 50 + "\n\n"
        for r in rs:
            symbol = r.symbol if r.symbol is not None else "Unknown"
            if r.status == "ok":
                text += f"\n## News for {symbol} ({r.search_query})\n"
                for a in sorted(arts[(snap, r.row_no)], key=lambda a: a.rank):
                    day = published[a.article_id].strftime("%Y-%m-%d")
                    text += f"- **{a.title or ''}** ({a.source_name or ''}) - {day}\n  {a.url or ''}\n"
            else:
                text += f"\n## No news found for {symbol} ({r.search_query})\n"
        want[snap] = text
    got = {r.snapshot_id: r.digest for r in news_jobs.news_digest_run(spark, sf001).collect()}
    assert got == want
