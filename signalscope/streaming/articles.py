"""Streaming news intake: one corpus row per URL, the earliest fetch winning.

Each batch keeps, per URL, its earliest copy (fetched_at, then smaller article_id)
and merges it into the corpus, which is partitioned by a hash bucket of the URL.
New URLs are appended; a URL whose stored copy loses to an earlier fetch arriving
late is replaced by rewriting only its bucket.  Nothing is dropped for lateness, and
a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.operators.news import earliest_per_url
from signalscope.session import new_job_dir, state_dir
from signalscope.sources.sinks import read_if_exists, replace_snapshots
from signalscope.sources.tables import stream_table
from signalscope.streaming.common import run_available

CORPUS_COLUMNS = ["url", "article_id", "title", "source_name", "lang", "published_at",
                  "fetched_at"]
BUCKETS = 64


def merge_batch(batch: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Merge one batch of articles into the corpus at ``path``."""
    spark = batch.sparkSession
    state_dir(spark)
    bucket = F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int").alias("bucket")
    best = earliest_per_url(batch)
    old = read_if_exists(spark, path)
    if old is None:
        best.select(*CORPUS_COLUMNS, bucket).write.mode("append").partitionBy("bucket").parquet(path)
        return
    existing = old.select(*CORPUS_COLUMNS).join(best.select("url"), "url", "left_semi")
    winners = earliest_per_url(existing.unionByName(best.select(*CORPUS_COLUMNS)))
    changed = winners.join(existing.select("url", "article_id"), ["url", "article_id"],
                           "left_anti").checkpoint()
    if changed.isEmpty():
        return
    replaced = changed.join(existing.select("url"), "url", "left_semi")
    if replaced.isEmpty():
        changed.select(*CORPUS_COLUMNS, bucket).write.mode("append").partitionBy("bucket").parquet(path)
    else:
        replace_snapshots(spark, changed.select(*CORPUS_COLUMNS, bucket), path, ["bucket"], key="url")


def corpus(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CORPUS_COLUMNS)


def run_article_intake(article_stream: DataFrame, state: str) -> DataFrame:
    """Merge everything available in the stream; return the corpus."""
    path = os.path.join(state, "corpus")
    run_available(article_stream, lambda batch, _: merge_batch(batch, path),
                  os.path.join(state, "checkpoint"))
    return corpus(article_stream.sparkSession, path)


def article_stream(spark: SparkSession, root: str) -> DataFrame:
    """The articles table read as a stream into a one-copy-per-URL corpus (fresh state)."""
    return run_article_intake(stream_table(spark, root, "articles"),
                              new_job_dir(spark, "articles"))
