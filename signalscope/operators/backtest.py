"""Past signals held against the prices that later workbooks report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_prices(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """(symbol, day, price): one closing price a day, from the workbook received last (then the
    greater snapshot_id, then the smaller row_no)."""
    last = F.max(F.struct("received_at", "snapshot_id", (-F.col("row_no")).alias("up"), "last_close_price"))
    return (rows.filter("as_of is not null and last_close_price > 0")
            .join(workbooks.select("snapshot_id", "received_at"), "snapshot_id", "left")
            .groupBy("symbol", F.col("as_of").alias("day")).agg(last.alias("l"))
            .select("symbol", "day", F.col("l.last_close_price").alias("price")))


def prices_from(wanted: DataFrame, prices: DataFrame) -> DataFrame:
    """Each distinct (symbol, day) with the first price on or after that day.

    Both sides have one row per symbol and day, so a symbol's window is bounded by the days on
    record, however many signals name it.
    """
    asked = wanted.select("symbol", "day").distinct()
    events = (prices.select("symbol", "day", F.lit(False).alias("asked"), F.struct("day", "price").alias("exit"))
              .unionByName(asked.withColumns({"asked": F.lit(True), "exit": F.lit(None)})))
    later = Window.partitionBy("symbol").orderBy(F.desc("day"), "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("exit", F.last("exit", ignorenulls=True).over(later)).filter("asked")
            .select("symbol", "day", F.col("exit.day").alias("exit_day"), F.col("exit.price").alias("exit_price")))


def signal_backtest(rows: DataFrame, signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Whether each signal's price had moved its way once its expected duration was over.

    ``rows`` are the conformed rows.  Signals are those dated at their workbook's newest
    timestamp over all its ``signal_rows``, with a direction, a price and a duration.  A
    signal's exit is its symbol's first price after that time; without one the outcome is null.
    """
    newest = signal_rows.groupBy("snapshot_id").agg(F.max("reversal_date").alias("newest"))
    signals = (rows.join(newest, "snapshot_id")
               .filter("reversal_date = newest and direction in ('up', 'down') and last_close_price > 0 and expected_duration_days is not null")
               .withColumn("day", F.date_add("as_of", F.greatest("expected_duration_days", F.lit(1)))))
    exits = prices_from(signals, daily_prices(rows, workbooks))
    move = 100 * (F.col("exit_price") / F.col("last_close_price") - 1)
    return (signals.join(exits, ["symbol", "day"], "left").withColumn("move_pct", move)
            .select("snapshot_id", "row_no", "symbol", "as_of", "direction", "exit_day", "move_pct",
                    F.when(F.col("direction") == "up", F.col("move_pct") > 0).otherwise(F.col("move_pct") < 0).alias("hit")))
