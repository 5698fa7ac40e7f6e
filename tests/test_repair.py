"""Failed lookups in saved digests are done again, and only they change."""

from __future__ import annotations

import re
import shutil
from collections import Counter

from signalscope.plans import news as news_jobs
from signalscope.plans.repair import repair_digests

LINE = re.compile(r"Error fetching news for (.*?): (.*)", re.S)


def test_repaired_digests_match_a_plain_repair(spark, sf0001, tmp_path):
    saved = {}
    for r in spark.read.parquet(f"{sf0001}/workbook_digests.parquet").collect():
        saved[r.snapshot_id] = max(saved.get(r.snapshot_id, ()), (r.saved_at, r.path, r.text))
    sections = {r.snapshot_id: r.digest for r in news_jobs.news_digest_run(spark, sf0001).collect()}
    rows = {}
    for r in sorted(news_jobs.search_queries(spark, sf0001).collect(), key=lambda r: r.pos):
        rows.setdefault((r.snapshot_id, (r.symbol or "Unknown").strip().upper() if r.symbol is not None else None), r)

    found = {r.snapshot_id: r for r in repair_digests(spark, sf0001, str(tmp_path / "out")).collect()}
    assert found.keys() == saved.keys()
    seen = Counter()
    for snapshot, (_, _, text) in saved.items():
        want, n = [], Counter()
        for line in text.split("\n"):
            m = LINE.fullmatch(line)
            if m:
                n["errors"] += 1
                row = rows.get((snapshot, m[1].strip().upper()))
                n["still_failed"] += row is None
                if row is not None:
                    parts = sections[snapshot].split("\n\n")[row.pos:]  # the header ends in a blank line too
                    head, *articles = parts[0].lstrip("\n").rstrip("\n").split("\n")
                    n["found" if head.startswith("## News") else "no_news"] += 1
                    kind = "News for" if head.startswith("## News") else "No news found for"
                    line = "\n".join([f"## {kind} {m[1]} ({row.search_query or ''})", *articles])
            want.append(line)
        r = found[snapshot]
        assert r.text == "\n".join(want)
        assert [r.errors, r.found, r.no_news, r.still_failed] == [n[k] for k in ("errors", "found", "no_news", "still_failed")]
        seen += n
    assert seen["errors"] and seen["found"] + seen["no_news"]

    outcomes = Counter(r.status for r in spark.read.parquet(str(tmp_path / "out" / "outcomes")).collect())
    assert outcomes["error"] == seen["still_failed"]

    # repairing the repaired digests changes nothing
    again = tmp_path / "again"
    shutil.copytree(sf0001, again, ignore=shutil.ignore_patterns("workbook_digests*", "documents*", "pages*", "lineitem*"))
    again.chmod(0o755)  # the stored tables may be read-only, and the copy takes over their folder's mode
    (spark.createDataFrame([("p", s, saved[s][0], r.text) for s, r in found.items()],
                           "path string, snapshot_id string, saved_at timestamp_ntz, text string")
     .write.parquet(str(again / "workbook_digests.parquet")))
    twice = {r.snapshot_id: r for r in repair_digests(spark, str(again), str(tmp_path / "out")).collect()}
    assert all(twice[s].text == r.text and twice[s].found == 0 for s, r in found.items())
