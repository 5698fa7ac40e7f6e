"""Streaming mail intake: admit each tagged message once across batches and restarts.

Spark's keyed state store remembers which messages came by, so a batch holds only messages
that are new, and its cost does not grow with the mailbox's history.  Each batch is stored in
a folder of its own in the register of admitted messages, which a replay of the batch
overwrites; so repeated fetches, replayed batches and restarts admit nothing twice.  Landing
names are derived from the register as a whole (the earliest message for a name keeps it), so
the result does not depend on how the mailbox was split into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from signalscope.operators import mail
from signalscope.session import new_job_dir
from signalscope.sources.tables import stream_table
from signalscope.streaming.common import run_available

REGISTER_SCHEMA = "message_id string, received_at timestamp_ntz, file_name string, snapshot_id string"
REGISTER_COLUMNS = ["message_id", "received_at", "file_name", "snapshot_id"]


def new_attachments(mailbox_stream: DataFrame, tag: str = "DOW30") -> DataFrame:
    """The stream of accepted workbook attachments, each message's once."""
    return mail.extract_attachments(mail.filter_mail(mailbox_stream, tag)).select(*REGISTER_COLUMNS)


def admit_batch(batch: DataFrame, batch_id: int, state: str, spark: SparkSession | None = None) -> DataFrame:
    """Register one batch of ``new_attachments``; returns what is stored of it, read by
    ``spark`` (by default, the batch's own session)."""
    path = os.path.join(state, "landed", f"batch={batch_id}")
    batch.write.mode("overwrite").parquet(path)
    return (spark or batch.sparkSession).read.schema(REGISTER_SCHEMA).parquet(path)


def admitted(spark: SparkSession, state: str) -> DataFrame:
    """Every admitted message with its landing name."""
    register = spark.read.schema(REGISTER_SCHEMA).parquet(os.path.join(state, "landed"))
    return mail.landing_names(register).select(*mail.INTAKE_COLUMNS)


def run_arrivals(mailbox_stream: DataFrame, state: str, tag: str = "DOW30") -> DataFrame:
    """Admit everything available in the stream, then return the whole register."""
    run_available(new_attachments(mailbox_stream, tag), lambda batch, n: admit_batch(batch, n, state),
                  os.path.join(state, "checkpoint"))
    return admitted(mailbox_stream.sparkSession, state)


def arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """The mailbox read as a stream and admitted once per message (fresh state)."""
    state = new_job_dir(spark, "arrivals")
    return run_arrivals(stream_table(spark, root, "mailbox"), state)
