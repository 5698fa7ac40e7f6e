"""Repair of saved news digests whose lookups failed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.functions.text import strip_ws
from signalscope.operators import digest as dig
from signalscope.operators import news
from signalscope.operators.archive import snapshot_days
from signalscope.plans.news import queried_rows
from signalscope.session import new_job_dir, state_dir
from signalscope.sources.sinks import replace_snapshots, write_documents
from signalscope.sources.tables import read_table


def _company(symbol: str):
    return F.upper(strip_ws(symbol))


def looked_up_again(spark: SparkSession, root: str, failed: DataFrame) -> DataFrame:
    """Each failed lookup (snapshot_id, place, symbol) with its outcome now and its section.

    The company is the workbook's first selected row with that symbol; without one the
    outcome stays ``error`` and the section is null.  Only these companies' queries are
    matched with the news.
    """
    rows = queried_rows(spark, root, snapshots=failed).filter("symbol is not null")
    first = (rows.groupBy("snapshot_id", _company("symbol").alias("company"))
             .agg(F.min(F.struct("pos", "row_no", *news.QUERY_KEY)).alias("r"))
             .select("snapshot_id", "company", F.lit(True).alias("listed"), *[f"r.{c}" for c in news.QUERY_KEY]))
    wanted = failed.withColumn("company", _company("symbol")).join(first, ["snapshot_id", "company"], "left").checkpoint()
    articles = read_table(spark, root, "articles")
    top = news.top_query_matches(news.query_matches(wanted.filter("listed"), articles))
    found = wanted.join(dig.article_blocks(top, articles), news.QUERY_KEY, "left")
    section = dig.news_section(F.col("block").isNotNull(), F.col("symbol"), F.col("search_query"), F.col("block"))
    return found.select(
        "snapshot_id", "place",
        F.when(F.col("listed").isNull(), "error").when(F.col("block").isNull(), "no_news").otherwise("ok").alias("status"),
        F.when(F.col("listed"), F.regexp_replace(section, "\\n$", "")).alias("line"))


def repair_digests(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Each workbook's newest saved digest with failed lookups done again.

    The repaired texts are stored in ``out_dir/documents`` and the outcome of every company
    in them (ok, no_news or error) in ``out_dir/outcomes``; a rerun replaces both.  A digest
    that is repaired already comes out unchanged.
    """
    state_dir(spark)
    saved = (read_table(spark, root, "workbook_digests").groupBy("snapshot_id")
             .agg(F.max(F.struct("saved_at", "path", "text")).alias("d")).select("snapshot_id", "d.text"))
    again = looked_up_again(spark, root, dig.failed_lookups(saved).checkpoint()).checkpoint()
    repaired = dig.replace_lines(saved, again.filter("line is not null").select("snapshot_id", "place", "line"))
    dated = repaired.join(snapshot_days(read_table(spark, root, "signal_rows")), "snapshot_id", "left").checkpoint()
    write_documents(dated.select("snapshot_id", "as_of", F.lit("digest").alias("kind"), "text"), os.path.join(out_dir, "documents"))
    outcomes = dig.digest_sections(dated.select(F.col("snapshot_id").alias("path"), "text")).withColumnRenamed("path", "snapshot_id")
    replace_snapshots(spark, outcomes, os.path.join(out_dir, "outcomes"), ["as_of"], keys=dated)
    count = lambda status: F.count_if(F.col("status") == status).cast("int")
    counts = again.groupBy("snapshot_id").agg(
        F.count("*").cast("int").alias("errors"), count("ok").alias("found"), count("no_news").alias("no_news"),
        count("error").alias("still_failed"))
    return (dated.join(counts, "snapshot_id", "left").fillna(0, ["errors", "found", "no_news", "still_failed"])
            .select("snapshot_id", "errors", "found", "no_news", "still_failed", "text"))


def digest_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repaired digests, stored below a new folder for the run."""
    return repair_digests(spark, root, new_job_dir(spark, "repaired"))
