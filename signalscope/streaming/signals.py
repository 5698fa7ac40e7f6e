"""Streaming workbook ingest into the conformed signals table.

A workbook's rows may span batches and replayed rows may arrive later.  Each batch
is merged per snapshot: the snapshot's stored rows (usable and quarantined, read
from the date partitions an index names for it) are joined with the new ones,
deduplicated by ``(snapshot_id, row_no)``, conformed, and the snapshot's ``as_of``
is recomputed over all its rows; the snapshot then replaces its earlier rows in
both tables.  Replays therefore write nothing twice,
and late rows move a snapshot to its new date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.operators import ingest
from signalscope.operators.selection import SIGNAL_COLUMNS
from signalscope.session import new_job_dir, state_dir
from signalscope.sources.sinks import read_if_exists, replace_snapshots
from signalscope.sources.tables import bounded_broadcast, read_table, stream_table
from signalscope.streaming.common import run_available


INDEX_BUCKETS = 64


def _stored_rows(spark: SparkSession, path: str, keys: DataFrame, dates: DataFrame | None):
    """Stored rows of the snapshots in ``keys``, reading only their date partitions."""
    stored = read_if_exists(spark, path)
    if stored is None:
        return None
    if dates is not None:
        dated = stored.join(bounded_broadcast(dates.filter(F.col("as_of").isNotNull()), 100_000),
                            "as_of", "left_semi")
        stored = dated.unionByName(stored.filter(F.col("as_of").isNull()))
    return stored.select(*SIGNAL_COLUMNS).join(keys, "snapshot_id", "left_semi")


def merge_batch(batch: DataFrame, workbooks: DataFrame, out_dir: str) -> None:
    """Merge one batch of signal rows into the conformed and quarantine tables.

    A small index (snapshot_id -> as_of, bucketed by snapshot) tells which date
    partitions hold a snapshot's stored rows, so only those partitions are read.
    """
    spark = batch.sparkSession
    state_dir(spark)
    signals_path = os.path.join(out_dir, "signals")
    quarantine_path = os.path.join(out_dir, "quarantine")
    index_path = os.path.join(out_dir, "snapshot_dates")
    rows = batch.select(*SIGNAL_COLUMNS)
    keys = rows.select("snapshot_id").distinct()
    index = read_if_exists(spark, index_path)
    dates = None if index is None else (index.join(keys, "snapshot_id", "left_semi")
                                        .select("as_of").distinct())
    for path in (signals_path, quarantine_path):
        stored = _stored_rows(spark, path, keys, dates)
        if stored is not None:
            rows = rows.unionByName(stored)
    conformed = ingest.conform_signals(rows, workbooks).checkpoint()
    bucket = F.pmod(F.xxhash64("snapshot_id"), F.lit(INDEX_BUCKETS)).cast("int").alias("bucket")
    new_dates = conformed.select("snapshot_id", "as_of").distinct()
    if index is not None:
        # Before any table changes, the index lists both the old and the new dates,
        # so a crash part-way never hides stored rows from the next merge.
        both = (index.join(keys, "snapshot_id", "left_semi").select("snapshot_id", "as_of")
                .unionByName(new_dates).distinct())
        replace_snapshots(spark, both.select("snapshot_id", "as_of", bucket), index_path, ["bucket"])
    replace_snapshots(spark, ingest.usable(conformed), signals_path, ["as_of"], keys=conformed)
    replace_snapshots(spark, ingest.quarantined(conformed), quarantine_path, ["as_of"], keys=conformed)
    replace_snapshots(spark, new_dates.select("snapshot_id", "as_of", bucket), index_path, ["bucket"])


def run_signal_intake(signal_stream: DataFrame, workbooks: DataFrame, out_dir: str) -> DataFrame:
    """Merge everything available in the stream; return the conformed table."""
    run_available(signal_stream, lambda batch, _: merge_batch(batch, workbooks, out_dir),
                  os.path.join(out_dir, "checkpoint"))
    spark = signal_stream.sparkSession
    return spark.read.parquet(os.path.join(out_dir, "signals")).select(*ingest.CONFORMED_COLUMNS)


def signal_stream(spark: SparkSession, root: str) -> DataFrame:
    """signal_rows read as a stream into the conformed signals table (fresh state)."""
    return run_signal_intake(stream_table(spark, root, "signal_rows"),
                             read_table(spark, root, "workbooks"), new_job_dir(spark, "signals"))
