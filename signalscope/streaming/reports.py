"""Streaming form of the scheduled job: every newly admitted workbook gets its report.

The intake stream hands over each admitted workbook in one batch only.  The batch's workbooks
are run through the daily report job, which writes their digests and reports and appends one
ledger row each.  Spark repeats a batch that a stop cut short, and the ledger is keyed by the
workbook, so a replayed batch or a restart adds no row.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalscope.plans.reports import LEDGER_SCHEMA, reported_runs, run_reports
from signalscope.session import new_job_dir
from signalscope.sources.sinks import read_if_exists
from signalscope.sources.tables import stream_table
from signalscope.streaming.common import run_available
from signalscope.streaming.intake import admit_batch, new_attachments


def report_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, state: str,
                 client_factory: Callable[[], object] | None = None) -> None:
    """Register one batch of new attachments and report each of their workbooks.

    The reports are made in ``spark``: a stream's own session plans without adaptive
    execution, which the joins of the report job rely on.
    """
    new = admit_batch(batch, batch_id, os.path.join(state, "intake"), spark)
    if not new.isEmpty():
        run_reports(spark, root, os.path.join(state, "run"), client_factory=client_factory,
                    snapshots=new.select("snapshot_id"))


def run_report_stream(spark: SparkSession, root: str, mailbox_stream: DataFrame, state: str,
                      client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Process everything available; return the ledger rows written so far."""
    run_available(new_attachments(mailbox_stream),
                  lambda batch, n: report_batch(spark, batch, n, root, state, client_factory),
                  os.path.join(state, "checkpoint"))
    stored = read_if_exists(spark, os.path.join(state, "run", "ledger"))
    if stored is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return reported_runs(stored)


def report_stream(spark: SparkSession, root: str) -> DataFrame:
    """Mail read as a stream; each admitted workbook reported once (fresh state)."""
    return run_report_stream(spark, root, stream_table(spark, root, "mailbox"),
                             new_job_dir(spark, "report_stream"))
