"""What jobs leave behind: one ledger, moved documents, landing names, complete reports."""

from __future__ import annotations

import datetime as dt

from signalscope.operators import ledger as history
from signalscope.operators import mail
from signalscope.plans import reports
from signalscope.sources.tables import read_table


def test_one_ledger_for_earlier_and_new_runs(spark, sf0001, tmp_path):
    path = str(tmp_path / "runs")
    added = reports.score_reports(spark, sf0001, path)
    new = {r.snapshot_id for r in added.collect()}
    assert reports.score_reports(spark, sf0001, path).count() == 0
    stored = spark.read.parquet(path)
    earlier = read_table(spark, sf0001, "run_ledger")
    assert stored.count() == earlier.count() + len(new) == stored.select("id").distinct().count()
    carried = stored.filter("snapshot_id IS NULL").select(*earlier.columns)
    assert carried.exceptAll(earlier).isEmpty() and earlier.exceptAll(carried).isEmpty()
    newest = history.recent_runs(stored).orderBy("rank").limit(min(len(new), 10)).collect()
    assert {r.input_filename for r in newest} <= {r.input_filename for r in added.collect()}
    assert history.ledger_daily(stored).filter("day IS NULL").isEmpty()


def test_landed_names_are_taken(spark):
    """A message that arrives late does not get the name that a newer one was saved under."""
    schema = "message_id string, file_name string, received_at timestamp_ntz"
    landed = spark.createDataFrame([("new", "a.xlsx", dt.datetime(2025, 1, 2))], schema)
    late = spark.createDataFrame([("old", "a.xlsx", dt.datetime(2025, 1, 1)),
                                  ("other", "b.xlsx", dt.datetime(2025, 1, 1))], schema)
    names = {r.message_id: r.landing_name for r in mail.landing_names(late, landed).collect()}
    assert names == {"old": "a_20250101000000.xlsx", "other": "b.xlsx"}
