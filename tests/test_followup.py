"""Past signals against later prices, and what the next run still has to do."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, data_root, duck
from signalscope.operators import backtest
from signalscope.plans import followup as jobs


@pytest.mark.parametrize("job,sql", [
    (jobs.signal_backtest, jobs.SIGNAL_BACKTEST_SQL),
    (jobs.run_backlog, jobs.RUN_BACKLOG_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_first_price_on_or_after_the_day(spark):
    day = lambda n: dt.date(2025, 1, n)
    prices = spark.createDataFrame([("A", day(3), 1.0), ("A", day(5), 2.0), ("B", day(4), 9.0)], "symbol string, day date, price double")
    wanted = spark.createDataFrame([(s, day(n)) for s, n in [("A", 1), ("A", 3), ("A", 4), ("A", 4), ("A", 6), ("C", 1)]], "symbol string, day date")
    got = sorted((r.symbol, r.day.day, r.exit_price) for r in backtest.prices_from(wanted, prices).collect())
    assert got == [("A", 1, 1.0), ("A", 3, 1.0), ("A", 4, 2.0), ("A", 6, None), ("C", 1, None)]
