"""Selection: newest-date rows, big movers, limits, listing cells and JSON block."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import assert_same, duck, spark_rows
from signalscope.operators import listing as lst
from signalscope.operators import selection as sel
from signalscope.plans import selection as jobs

ALL_HEADERS = ["Symbol", "Company Name", "Reversal Date", "Direction", "Reversal Price",
               "HR1 Value", "Last Close Price", "Expected Magnitude %",
               "Remaining Magnitude %", "Expected Duration (Days)", "Remaining Days"]
SIGNAL_SCHEMA = ("snapshot_id string, row_no bigint, symbol string, company_name string, "
                 "reversal_date timestamp_ntz, direction string, reversal_price double, "
                 "hr1_value double, last_close_price double, expected_magnitude_pct double, "
                 "remaining_magnitude_pct double, expected_duration_days int, remaining_days int")
WB_SCHEMA = "snapshot_id string, feed string, headers array<string>"


def signals(spark, rows):
    full = [(r + (None,) * 13)[:13] for r in rows]
    return spark.createDataFrame(full, SIGNAL_SCHEMA)


def day(d, h=0):
    return dt.datetime.fromisoformat(d) + dt.timedelta(hours=h)


@pytest.fixture
def four_rows(spark):
    rows = [
        ("s", 1, "A", "A Co", day("2025-07-18"), "down", 1.0, 2.0, 3.0, 5.0),
        ("s", 2, "B", "B Co", day("2025-07-17"), "up", 1.0, 2.0, 3.0, 3.0),
        ("s", 3, "C", "C Co", day("2025-07-18"), "down", 1.0, 2.0, 3.0, 2.0),
        ("s", 4, "D", "D Co", day("2025-07-10"), "up", 1.0, 2.0, 3.0, 10.0),
    ]
    return signals(spark, rows), spark.createDataFrame([("s", "DOW30", ALL_HEADERS)], WB_SCHEMA)


def symbols(df):
    return [r.symbol for r in df.orderBy("pos").collect()]


def test_default_keeps_latest_date(four_rows):
    assert symbols(sel.report_subset(*four_rows)) == ["A", "C"]


def test_big_movers_filters_date_first(four_rows):
    assert symbols(sel.big_movers(*four_rows)) == ["A", "C"]


def test_limits(four_rows):
    assert symbols(sel.limited_subset(*four_rows, n=1)) == ["A"]
    assert symbols(sel.limited_subset(*four_rows, n=0)) == []
    with pytest.raises(ValueError):
        sel.selected_rows(*four_rows, limit=-1)


def test_without_date_header_keeps_all(spark, four_rows):
    rows, _ = four_rows
    wb = spark.createDataFrame([("s", "DOW30", ["Symbol", "Expected Magnitude %"])], WB_SCHEMA)
    assert symbols(sel.big_movers(rows, wb)) == ["D", "A", "B", "C"]


def test_nan_null_ties_and_times(spark):
    rows = [
        ("s", 5, "NAN", None, day("2025-01-02"), "up", None, None, None, float("nan")),
        ("s", 1, "NUL", None, day("2025-01-02"), "up", None, None, None, None),
        ("s", 3, "T2", None, day("2025-01-02"), "up", None, None, None, 5.0),
        ("s", 2, "T1", None, day("2025-01-02"), "up", None, None, None, 5.0),
        ("s", 4, "NEG", None, day("2025-01-02"), "up", None, None, None, -9.0),
        ("s", 6, "LATE", None, day("2025-01-01", 15), "up", None, None, None, 99.0),
        ("s", 6, "LATE", None, day("2025-01-01", 15), "up", None, None, None, 99.0),
        ("t", 1, "X", None, None, "up", None, None, None, 1.0),
    ]
    wb = spark.createDataFrame([("s", "F", ALL_HEADERS), ("t", "F", ALL_HEADERS)], WB_SCHEMA)
    got = symbols(sel.big_movers(signals(spark, rows), wb))
    assert got == ["T1", "T2", "NEG", "NUL", "NAN"]
    # a time of day on the newest day is a different timestamp
    rows2 = [("u", 1, "A", None, day("2025-01-02"), "up"), ("u", 2, "B", None, day("2025-01-02", 15), "up")]
    wb2 = spark.createDataFrame([("u", "F", ALL_HEADERS)], WB_SCHEMA)
    assert symbols(sel.report_subset(signals(spark, rows2), wb2)) == ["B"]


def test_empty_input(spark):
    empty = signals(spark, [])
    wb = spark.createDataFrame([], WB_SCHEMA)
    assert sel.report_subset(empty, wb).count() == 0
    assert sel.report_subset(empty, wb).columns == ["snapshot_id", "pos", "row_no",
                                                    *sel.LISTING_COLUMNS]


def test_listing_cells_format(spark):
    rows = [("s", 1, "BRK.B", "Berk", day("2025-03-04"), "down", 12345678.9, -500.0, 1e-4, 1.0),
            ("s", 2, None, None, day("2025-03-04"), None, float("nan"), None, 3.5, 1.0)]
    wb = spark.createDataFrame([("s", "F", ["Symbol", "Reversal Date", "Reversal Price",
                                            "HR1 Value", "Last Close Price"])], WB_SCHEMA)
    cells = lst.listing_cells(sel.selected_rows(signals(spark, rows), wb)).orderBy("pos").collect()
    assert cells[0].asDict() == {"snapshot_id": "s", "pos": 1, "symbol": "BRK.B", "company_name": "",
                                 "reversal_date": "2025-03-04", "direction": "",
                                 "reversal_price": "12345678.9", "hr1_value": "-500.0",
                                 "last_close_price": "0.0001"}
    assert cells[1].symbol == "nan" and cells[1].reversal_price == "nan"


def test_subset_json_order_and_nulls(spark):
    rows = [("s", 2, "B", "B Co", day("2025-03-04"), "down", float("nan"), None, 1.5, 2.0, None, 3, -1),
            ("s", 1, "A", "A Co", day("2025-03-04"), "up", 1.0, 2.0, 3.0, 4.0, 5.0, 6, 7)]
    wb = spark.createDataFrame([("s", "F", ALL_HEADERS)], WB_SCHEMA)
    out = lst.subset_json(sel.selected_rows(signals(spark, rows), wb)).collect()[0]
    records = json.loads(out.subset_json)
    assert out.n_rows == 2 and [r["Symbol"] for r in records] == ["A", "B"]
    assert records[1]["Reversal Price"] is None and records[1]["HR1 Value"] is None
    assert records[0]["Reversal Date"] == "2025-03-04 00:00:00"
    assert records[0]["Expected Duration (Days)"] == 6


@pytest.mark.parametrize("job,sql", [
    (jobs.latest_signals, jobs.LATEST_SIGNALS_SQL),
    (jobs.report_subset, jobs.REPORT_SUBSET_SQL),
    (jobs.big_movers, jobs.BIG_MOVERS_SQL),
    (jobs.limited_subset, jobs.LIMITED_SUBSET_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale):
    from conftest import data_root
    root = data_root(scale)
    n = assert_same(job(spark, root), duck(root), sql)
    assert n > 0


def test_each_snapshot_alone(spark, sf001):
    rows, wb = jobs.load_signals(spark, sf001)
    one = rows.select("snapshot_id").distinct().orderBy("snapshot_id").first()[0]
    alone = sel.latest_signals(rows.filter(rows.snapshot_id == one), wb)
    together = sel.latest_signals(rows, wb).filter(f"snapshot_id = '{one}'")
    assert spark_rows(alone) == spark_rows(together)


def test_result_survives_repartitioning(spark, sf001):
    rows, wb = jobs.load_signals(spark, sf001)
    base = spark_rows(sel.big_movers(rows, wb))
    for n in (1, 7):
        assert spark_rows(sel.big_movers(rows.repartition(n), wb.repartition(3))) == base
    doubled = rows.unionByName(rows)
    assert spark_rows(sel.big_movers(doubled, wb)) == base
