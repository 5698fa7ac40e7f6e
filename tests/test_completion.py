"""Search queries from a model client: who is asked, how often, and what the answers do."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from signalscope.operators import generation as gen
from signalscope.plans import completion
from signalscope.plans import news as news_jobs
from signalscope.plans.completion import NORMALIZE_PROMPT


class Namer:
    """Made-up client: notes every call in a folder, names companies by their first word and
    fails for good where a company's name begins with a letter of ``fail``."""

    def __init__(self, notes: str, fail: str = "", broken: str = ""):
        self.notes, self.fail, self.broken = notes, fail, broken

    def __call__(self, request: dict, attempt: int) -> str:
        with open(os.path.join(self.notes, f"{abs(hash(request['snapshot_id']))}-{attempt}-{os.getpid()}-{len(os.listdir(self.notes))}"), "w"):
            pass
        rows = json.loads(request["request_text"].removeprefix(NORMALIZE_PROMPT))
        first = (rows[0]["Company Name"] or "?")[0].upper()
        if first in self.fail:
            raise gen.GenerationError("server")
        if first in self.broken:
            return "[{"
        return json.dumps([{"Symbol": r["Symbol"], "SearchQuery": (r["Company Name"] or "").split(" ")[0]} for r in rows if r["Symbol"]])


def test_only_open_workbooks_are_asked_and_only_once(spark, sf0001, tmp_path):
    requests = completion.open_requests(spark, sf0001).checkpoint()
    n = requests.count()
    assert n > 0
    notes, store = tmp_path / "calls", str(tmp_path / "replies")
    notes.mkdir()

    def run(fail="", broken=""):
        before = len(os.listdir(notes))
        rows = completion.complete_queries(spark, sf0001, requests, lambda: Namer(str(notes), fail, broken), store,
                                           sleep=lambda s: None).checkpoint()
        return rows, len(os.listdir(notes)) - before

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ?"
    rows, calls = run(fail=letters)
    assert calls == 3 * n  # each request three times in all
    assert rows.filter("asked and source = 'reply'").count() == 0  # company names instead
    rows, calls = run(broken=letters)
    assert calls == n and rows.filter("asked and source = 'reply'").count() == 0
    rows, calls = run()
    assert calls == n
    named = rows.filter("asked and symbol is not null")
    assert named.count() > 0 and named.filter("source <> 'reply' or search_query like '% %'").count() == 0
    again, calls = run()
    assert calls == 0
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.collect()))

    stored = (news_jobs.search_queries(spark, sf0001).join(news_jobs.news_status(spark, sf0001).select(
        "snapshot_id", "row_no", "status", "n_articles"), ["snapshot_id", "row_no"]))
    columns = ["snapshot_id", "row_no", "symbol", "search_query", "source", "status", "n_articles"]
    settled = rows.filter(~F.col("asked")).select(*columns)
    assert settled.exceptAll(stored.select(*columns)).count() == 0 and rows.count() == stored.count()
