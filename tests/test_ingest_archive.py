"""Ingest, validation, profiles and archive statistics."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duck, spark_rows
from signalscope.operators import ingest
from signalscope.plans import archive as archive_jobs
from signalscope.plans import ingest as ingest_jobs
from signalscope.plans.selection import load_signals


@pytest.mark.parametrize("job,sql", [
    (ingest_jobs.workbook_ingest, ingest_jobs.WORKBOOK_INGEST_SQL),
    (ingest_jobs.signal_quality, ingest_jobs.SIGNAL_QUALITY_SQL),
    (ingest_jobs.workbook_profile, ingest_jobs.WORKBOOK_PROFILE_SQL),
    (ingest_jobs.newest_upload, ingest_jobs.NEWEST_UPLOAD_SQL),
    (archive_jobs.workbook_arrivals, archive_jobs.WORKBOOK_ARRIVALS_SQL),
    (archive_jobs.feed_day_movers, archive_jobs.FEED_DAY_MOVERS_SQL),
    (archive_jobs.symbol_history, archive_jobs.SYMBOL_HISTORY_SQL),
    (archive_jobs.sector_history, archive_jobs.SECTOR_HISTORY_SQL),
    (archive_jobs.signal_changes, archive_jobs.SIGNAL_CHANGES_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r.feed, r.month): r for r in archive_jobs.magnitude_quantiles_approx(spark, sf001).collect()}
    con = duck(sf001)
    groups = con.execute("""
        WITH d AS (SELECT * FROM signal_rows
                   QUALIFY row_number() OVER (PARTITION BY snapshot_id, row_no) = 1)
        SELECT w.feed, date_trunc('month', d.reversal_date)::DATE AS month,
               list(d.expected_magnitude_pct ORDER BY d.expected_magnitude_pct) AS v
        FROM d JOIN workbooks w USING (snapshot_id)
        WHERE d.reversal_date IS NOT NULL AND d.expected_magnitude_pct IS NOT NULL
          AND NOT isnan(d.expected_magnitude_pct)
        GROUP BY ALL""").fetchall()
    assert len(groups) == len(got)
    for feed, month, values in groups:
        r = got[(feed, month)]
        n = len(values)
        assert r.n == n
        for p, q in ((25, r.p25), (50, r.p50), (75, r.p75)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        assert abs(r.upper_fence - (r.p75 + 1.5 * (r.p75 - r.p25))) < 1e-9


def test_distinct_symbols_close(spark, sf001):
    got = {(r.feed, r.month): r for r in archive_jobs.distinct_symbols_approx(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT w.feed, date_trunc('month', s.reversal_date)::DATE,
               count(DISTINCT upper(trim(s.symbol))), count(*)
        FROM signal_rows s JOIN workbooks w USING (snapshot_id)
        WHERE s.reversal_date IS NOT NULL AND nullif(upper(trim(s.symbol)), '') IS NOT NULL
        GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for feed, month, n, rows in exact:
        r = got[(feed, month)]
        assert r.rows == rows and abs(r.approx_symbols - n) <= 0.05 * n


def test_ingest_writes_and_reruns(spark, sf0001):
    rows, wb = load_signals(spark, sf0001)
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest_jobs.ingest_signals(rows, wb, out)
    expected = spark_rows(ingest.usable(ingest.conform_signals(rows, wb)))
    assert spark_rows(first) == expected
    # loading the same rows again, and one workbook again on its own, changes nothing
    ingest_jobs.ingest_signals(rows, wb, out)
    one = rows.select("snapshot_id").first()[0]
    again = ingest_jobs.ingest_signals(rows.filter(F.col("snapshot_id") == one), wb, out)
    assert spark_rows(again) == expected
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.filter("reason IS NULL").count() == 0
    headers = spark.read.parquet(f"{out}/headers")
    assert headers.count() == wb.join(rows.select("snapshot_id").distinct(), "snapshot_id").count()
