"""The scheduled mail job: admit tagged mail, report on it, then retire the mail.

Steps, each safe to repeat:

1. admit unread DOW30 messages with an accepted workbook attachment and register
   them under unique landing names (the register is keyed by message id);
2. run the daily report job for every registered workbook without a ledger row;
3. only then retire the messages whose workbook has a ledger row (the ids to mark
   read) and record where their files are archived.

A crash between steps leaves work pending that the next run picks up; nothing is
admitted, reported or retired twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.operators import mail
from signalscope.plans.reports import run_reports
from signalscope.session import new_job_dir
from signalscope.sources.sinks import append_new, read_if_exists
from signalscope.sources.tables import read_table


def run_mailbox(spark: SparkSession, root: str, state: str, tag: str = "DOW30",
                client_factory: Callable[[], object] | None = None,
                archive_dir: str = "archive") -> DataFrame:
    """One run of the scheduled job over the mailbox table; returns the message states."""
    landed_path = os.path.join(state, "landed")
    ledger_path = os.path.join(state, "run", "ledger")
    landed = read_if_exists(spark, landed_path)
    admitted = mail.attachment_intake(read_table(spark, root, "mailbox"), tag, landed)
    append_new(spark, admitted, landed_path, "message_id")
    register = spark.read.parquet(landed_path)
    ledger = read_if_exists(spark, ledger_path)
    pending = register if ledger is None else register.join(
        ledger.select("snapshot_id"), "snapshot_id", "left_anti")
    if not pending.isEmpty():
        run_reports(spark, root, os.path.join(state, "run"), client_factory=client_factory,
                    snapshots=pending.select("snapshot_id"))
    ledger = read_if_exists(spark, ledger_path)
    reported = (register.join(ledger.select("snapshot_id", "run_id"), "snapshot_id")
                if ledger is not None else register.limit(0).withColumn("run_id", F.lit(None)))
    retired = reported.select(
        "message_id", "snapshot_id",
        F.concat(F.lit(archive_dir.rstrip("/") + "/"), F.col("landing_name")).alias("archived_as"),
        F.localtimestamp().alias("retired_at"))
    append_new(spark, retired, os.path.join(state, "retired"), "message_id")
    done = spark.read.parquet(os.path.join(state, "retired")).select("message_id", "archived_as")
    return (register.join(done, "message_id", "left")
            .select("message_id", "snapshot_id", "landing_name", "archived_as",
                    F.when(F.col("archived_as").isNotNull(), "reported")
                    .otherwise("pending").alias("status")))


def mailbox_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled job over the whole mailbox, with fresh state."""
    return run_mailbox(spark, root, new_job_dir(spark, "mailbox_run"))
