"""Streams: mail intake, article corpus, signal ingest and the report stream.

Each test splits a table into several files, streams some of them, stops, adds the
rest (with replayed rows) and restarts from the checkpoint; the final state must
equal the batch job over the whole table.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import spark_rows
from signalscope.operators import ingest, mail
from signalscope.plans import scheduled
from signalscope.plans.selection import load_signals
from signalscope.streaming import articles as art
from signalscope.streaming import intake, signals
from signalscope.streaming import reports as rstream


def _split(df, parts, folder, order_col=None):
    """Write ``df`` as ``parts`` files (by a hash of all columns) plus a replay file."""
    os.makedirs(folder, exist_ok=True)
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        part_dir = tempfile.mkdtemp(prefix="part-")
        keyed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(part_dir)
        src = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"_stage_{i:03d}.parquet")
        shutil.copy(os.path.join(part_dir, src), target)
        paths.append(target)
    replay_dir = tempfile.mkdtemp(prefix="replay-")
    df.limit(50).coalesce(1).write.mode("overwrite").parquet(replay_dir)
    src = [f for f in os.listdir(replay_dir) if f.endswith(".parquet")][0]
    replay = os.path.join(folder, f"_stage_{parts:03d}.parquet")
    shutil.copy(os.path.join(replay_dir, src), replay)
    return paths + [replay]


def _release(staged, folder, upto):
    """Move the first ``upto`` staged files into the streamed folder."""
    for path in staged[:upto]:
        name = os.path.basename(path).replace("_stage_", "part-")
        target = os.path.join(folder, name)
        if not os.path.exists(target):
            shutil.copy(path, target)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("pathGlobFilter", "part-*.parquet").parquet(folder)


def test_arrival_stream_equals_batch(spark, sf001):
    box = spark.read.parquet(f"{sf001}/mailbox.parquet")
    folder = tempfile.mkdtemp(prefix="mail-")
    staged = _split(box, 3, folder)
    state = tempfile.mkdtemp(prefix="arrivals-")
    _release(staged, folder, 2)
    intake.run_arrivals(_stream(spark, folder, box.schema), state)
    _release(staged, folder, len(staged))
    final = intake.run_arrivals(_stream(spark, folder, box.schema), state)
    assert spark_rows(final) == spark_rows(mail.attachment_intake(box))
    again = intake.run_arrivals(_stream(spark, folder, box.schema), state)
    assert again.count() == final.count()


def test_article_stream_keeps_earliest_copy(spark, sf001):
    arts = spark.read.parquet(f"{sf001}/articles.parquet")
    folder = tempfile.mkdtemp(prefix="articles-")
    staged = _split(arts, 3, folder)
    state = tempfile.mkdtemp(prefix="corpus-")
    _release(staged, folder, 1)
    art.run_article_intake(_stream(spark, folder, arts.schema), state)
    _release(staged, folder, len(staged))
    final = art.run_article_intake(_stream(spark, folder, arts.schema), state)
    want = art.earliest_per_url(arts).select(*art.CORPUS_COLUMNS)
    assert spark_rows(final) == spark_rows(want)
    assert final.groupBy("url").count().filter("count > 1").count() == 0


def test_signal_stream_equals_batch_ingest(spark, sf0001):
    rows, wb = load_signals(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="signals-")
    staged = _split(rows, 3, folder)
    out = tempfile.mkdtemp(prefix="ingest-")
    _release(staged, folder, 1)
    signals.run_signal_intake(_stream(spark, folder, rows.schema), wb, out)
    _release(staged, folder, len(staged))
    final = signals.run_signal_intake(_stream(spark, folder, rows.schema), wb, out)
    want = ingest.usable(ingest.conform_signals(rows, wb))
    assert spark_rows(final) == spark_rows(want)


def test_report_stream_and_scheduled_job(spark, sf0001):
    box = spark.read.parquet(f"{sf0001}/mailbox.parquet")
    folder = tempfile.mkdtemp(prefix="mail-")
    staged = _split(box, 2, folder)
    state = tempfile.mkdtemp(prefix="rstream-")
    _release(staged, folder, 1)
    rstream.run_report_stream(spark, sf0001, _stream(spark, folder, box.schema), state)
    _release(staged, folder, len(staged))
    ledger = rstream.run_report_stream(spark, sf0001, _stream(spark, folder, box.schema), state)
    assert ledger.groupBy("snapshot_id").count().filter("count > 1").count() == 0
    job_state = tempfile.mkdtemp(prefix="sched-")
    first = scheduled.run_mailbox(spark, sf0001, job_state)
    second = scheduled.run_mailbox(spark, sf0001, job_state)
    assert spark_rows(first.drop("archived_as")) == spark_rows(second.drop("archived_as"))
    reported = {r.snapshot_id for r in first.filter("status = 'reported'").collect()}
    assert reported == {r.snapshot_id for r in ledger.collect()}


def test_streamed_reports_are_planned_adaptively(spark, sf0001, monkeypatch):
    adaptive = []
    monkeypatch.setattr(rstream, "run_reports", lambda session, *args, **options: adaptive.append(
        (session.conf.get("spark.sql.adaptive.enabled"), options["snapshots"].sparkSession is session)))
    box = spark.read.parquet(f"{sf0001}/mailbox.parquet")
    folder = tempfile.mkdtemp(prefix="mail-")
    _release(_split(box, 1, folder), folder, 1)
    rstream.run_report_stream(spark, sf0001, _stream(spark, folder, box.schema), tempfile.mkdtemp(prefix="rstream-"))
    assert adaptive == [("true", True)]
