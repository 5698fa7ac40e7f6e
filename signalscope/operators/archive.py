"""Statistics over the whole signal archive: arrivals, daily movers, quantiles, history.

These group by feed, month or symbol, where one key can hold a large share of all
rows (one symbol holds about a tenth of them).  Every aggregate used here combines
map-side first (sums, min/max, sketches), so a hot key never gathers its raw rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalscope.functions.text import norm_direction, norm_symbol, strip_ws
from signalscope.operators import selection as sel
from signalscope.sources.tables import bounded_broadcast


def snapshot_days(signal_rows: DataFrame) -> DataFrame:
    """Per snapshot with signal rows: ``as_of``, the day of its newest reversal date."""
    return (signal_rows.groupBy("snapshot_id")
            .agg(F.to_date(F.max("reversal_date")).alias("as_of")))


def workbook_arrivals(workbooks: DataFrame, signal_rows: DataFrame) -> DataFrame:
    """Per feed and signal day: workbooks received, by mail, files, first/last, delay."""
    wb = workbooks.join(snapshot_days(signal_rows), "snapshot_id", "left")
    out = wb.groupBy("feed", "as_of").agg(
        F.count("*").alias("snapshots"),
        F.count("message_id").alias("mailed"),
        F.count_distinct("file_name").alias("distinct_files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return out.withColumn("delay_days",
                          F.datediff(F.to_date("last_received"), "as_of").cast("int"))


def newest_per_day(workbooks: DataFrame, signal_rows: DataFrame) -> DataFrame:
    """Per feed and signal day, the snapshot received last (resent copies lose)."""
    dated = (workbooks.select("snapshot_id", "feed", "received_at")
             .join(snapshot_days(signal_rows).filter(F.col("as_of").isNotNull()), "snapshot_id"))
    return (dated.groupBy("feed", "as_of")
            .agg(F.max(F.struct("received_at", "snapshot_id")).alias("w"))
            .select("feed", "as_of", "w.snapshot_id"))


def feed_day_movers(signal_rows: DataFrame, workbooks: DataFrame, k: int = 10) -> DataFrame:
    """Per feed and day, the ``k`` biggest expected moves of the newest workbook."""
    chosen = newest_per_day(workbooks, signal_rows)
    rows = signal_rows.join(chosen.select("snapshot_id"), "snapshot_id", "left_semi")
    movers = sel.selected_rows(rows, workbooks, mode="big_movers", k=k)
    return movers.join(chosen, ["snapshot_id", "feed", "as_of"]).select(
        "feed", "as_of", "snapshot_id", F.col("pos").cast("int").alias("pos"), "row_no",
        "symbol", "expected_magnitude_pct")


def _month(col: str = "reversal_date"):
    return F.trunc(F.to_date(col), "month")


def magnitude_quantiles(signal_rows: DataFrame, workbooks: DataFrame,
                        accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and upper outlier fence of expected magnitude per feed
    and month.  The quantile sketch's rank error is at most n / accuracy."""
    rows = sel.distinct_signals(signal_rows).join(
        workbooks.select("snapshot_id", "feed"), "snapshot_id")
    mag = F.col("expected_magnitude_pct")
    values = (rows.filter(F.col("reversal_date").isNotNull() & mag.isNotNull() & ~F.isnan(mag))
              .select("feed", _month().alias("month"), mag.alias("v")))
    q = values.groupBy("feed", "month").agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(
        "feed", "month", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        (F.col("q")[2] + 1.5 * (F.col("q")[2] - F.col("q")[0])).alias("upper_fence"))


def distinct_symbols(signal_rows: DataFrame, workbooks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per feed and month (HyperLogLog++, ``rsd`` error)."""
    rows = signal_rows.join(workbooks.select("snapshot_id", "feed"), "snapshot_id")
    sym = norm_symbol("symbol")
    values = (rows.filter(F.col("reversal_date").isNotNull() & sym.isNotNull())
              .select("feed", _month().alias("month"), sym.alias("s")))
    return values.groupBy("feed", "month").agg(
        F.approx_count_distinct("s", rsd).cast("double").alias("approx_symbols"),
        F.count("*").alias("rows"))


def symbol_history(signal_rows: DataFrame) -> DataFrame:
    """Per symbol across the archive: workbooks, days, direction mix, mean move, name."""
    rows = sel.distinct_signals(signal_rows)
    sym = norm_symbol("symbol")
    name = strip_ws("company_name")
    direction = norm_direction("direction")
    mag = sel.nan_to_null("expected_magnitude_pct")
    keyed = rows.select(sym.alias("symbol"), "snapshot_id", F.to_date("reversal_date").alias("d"),
                        direction.alias("dir"), mag.alias("mag"), name.alias("name"))
    return (keyed.filter(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(
                F.count_distinct("snapshot_id").alias("snapshots"),
                F.count("*").alias("rows"),
                F.min("d").alias("first_day"),
                F.max("d").alias("last_day"),
                F.count_if(F.col("dir") == "down").alias("down_rows"),
                F.count_if(F.col("dir") == "up").alias("up_rows"),
                F.avg("mag").alias("avg_magnitude"),
                F.mode("name", deterministic=True).alias("company_name")))


def sector_history(signal_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and month over the whole archive: signals, workbooks, down signals,
    down pressure (summed absolute expected move of down signals) and mean move.

    Rows are distinct signal rows with a date; the sector comes from the listing
    master by exact symbol (trimmed, upper-cased), unmatched rows forming the null
    sector.  The listing master is broadcast only after a bounded count.
    """
    sectors = bounded_broadcast(
        companies.groupBy(F.col("symbol").alias("sym"))
        .agg(F.min_by("sector", "company_id").alias("sector")), 1_000_000)
    rows = (sel.distinct_signals(signal_rows).filter(F.col("reversal_date").isNotNull())
            .withColumn("sym", norm_symbol("symbol"))
            .join(sectors, "sym", "left"))
    down = F.coalesce(norm_direction("direction") == "down", F.lit(False))
    mag = sel.nan_to_null("expected_magnitude_pct")
    return rows.groupBy("sector", _month().alias("month")).agg(
        F.count("*").alias("signals"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count_if(down).alias("down_signals"),
        F.sum(F.when(down, F.coalesce(F.abs(mag), F.lit(0.0))).otherwise(F.lit(0.0)))
        .alias("pressure"),
        F.avg(mag).alias("avg_magnitude"))


def signal_changes(signal_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Symbols that are new, dropped or turned in direction since the feed's previous list.

    A feed's list of a signal day is the workbook received last.  Each list's entries are
    sent to its own day and to the day of the next list, where one aggregate per symbol
    compares the two, so a list is never joined with another.
    """
    by_day = Window.partitionBy("feed").orderBy("as_of")  # one row per feed and calendar day
    lists = newest_per_day(workbooks, signal_rows).select(
        "snapshot_id", F.col("feed").alias("list_feed"), F.col("as_of").alias("day"),
        F.lag("as_of").over(by_day).alias("previous"), F.lead("as_of").over(by_day).alias("next"))
    symbol, direction = F.upper(strip_ws("symbol")), F.lower(strip_ws("direction"))
    chosen = signal_rows.join(lists.select("snapshot_id"), "snapshot_id", "left_semi")
    entries = (sel.latest_rows(chosen, workbooks)
               .select("snapshot_id", "row_no", symbol.alias("symbol"), direction.alias("direction"))
               .filter(F.col("symbol") != "").groupBy("snapshot_id", "symbol")
               .agg(F.min(F.struct("row_no", "direction")).alias("e"))
               .select("snapshot_id", "symbol", "e.direction").join(lists, "snapshot_id"))
    side = F.explode(F.array(
        F.struct(F.col("day").alias("as_of"), F.col("previous").alias("previous_as_of"), F.lit(True).alias("later")),
        F.struct(F.col("next").alias("as_of"), F.col("day").alias("previous_as_of"), F.lit(False).alias("later"))))
    pairs = (entries.select(F.col("list_feed").alias("feed"), "symbol", "direction", side.alias("s"))
             .select("feed", "symbol", "direction", "s.*")
             .filter(F.col("as_of").isNotNull() & F.col("previous_as_of").isNotNull())
             .groupBy("feed", "as_of", "previous_as_of", "symbol").agg(
                 F.bool_or("later").alias("is_in"), F.bool_or(~F.col("later")).alias("was_in"),
                 F.max(F.when(F.col("later"), F.col("direction"))).alias("direction"),
                 F.max(F.when(~F.col("later"), F.col("direction"))).alias("previous_direction")))
    change = (F.when(~F.col("was_in"), "new").when(~F.col("is_in"), "dropped")
              .when(F.col("direction") != F.col("previous_direction"), "turned"))
    return (pairs.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("feed", "as_of", "previous_as_of", "symbol", "change", "direction", "previous_direction"))
