"""Report jobs: model requests, inference, reports, the document archive, the ledger
and the daily end-to-end run."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.operators import analyses as an
from signalscope.operators import generation as gen
from signalscope.operators import listing as lst
from signalscope.operators import metrics as mt
from signalscope.operators import queries as qry
from signalscope.operators import reports as rep
from signalscope.operators import responses as rsp
from signalscope.operators import selection as sel
from signalscope.operators.archive import snapshot_days
from signalscope.plans.analyses import aligned_rows
from signalscope.plans.completion import normalization_requests, open_requests, with_answers
from signalscope.plans.metrics import response_metrics
from signalscope.plans.news import NewsContext, digests, news_context
from signalscope.plans.selection import load_signals
from signalscope.session import new_job_dir
from signalscope.sources import prompts as prm
from signalscope.sources.sinks import append_new, keyed_id, read_documents, read_if_exists, write_documents
from signalscope.sources.tables import read_table

PROMPT_FILE = "prompts/signal_prompts.txt"

def report_prompts(spark: SparkSession, root: str, prompt_file: str = PROMPT_FILE) -> DataFrame:
    """The numbered report prompts of one prompt file."""
    files = read_table(spark, root, "prompt_files").filter(F.col("file_name") == prompt_file)
    return prm.read_prompts(files)


def requests_for(ctx: NewsContext, prompts: DataFrame, primer: str = "") -> DataFrame:
    subset = lst.subset_json(ctx.queried)
    return rep.prompt_requests(digests(ctx), subset, prompts, primer)


def prompt_requests(spark: SparkSession, root: str) -> DataFrame:
    """One model request per workbook and report prompt."""
    return requests_for(news_context(spark, root), report_prompts(spark, root))


def generate_reports(requests: DataFrame, client_factory: Callable[[], object],
                     **options) -> DataFrame:
    """Answer report requests with a caller-supplied client (see operators.generation)."""
    return gen.generate(requests, client_factory, **options)


def report_generation(spark: SparkSession, root: str) -> DataFrame:
    """Answer every report request; here the client replays the recorded model calls,
    so retries, exhausted quotas and failures follow the recorded attempts."""
    requests = gen.with_recorded_calls(prompt_requests(spark, root),
                                       read_table(spark, root, "model_responses"))
    return gen.generate(requests, gen.ReplayClient, attempts=3, sleep=lambda seconds: None)


def name_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Ask the model for each workbook's search queries and attach the parsed lookup.

    The client replays each workbook's latest recorded reply; a workbook without a
    reply, or with a malformed one, falls back to company names.
    """
    selected = sel.selected_rows(*load_signals(spark, root))
    replies = read_table(spark, root, "query_replies")
    latest = (replies.groupBy("snapshot_id")
              .agg(F.max(F.struct("received_at", "reply_id", "reply_text")).alias("r"))
              .select("snapshot_id", F.array(F.struct(
                  F.lit("ok").alias("status"), F.col("r.reply_text").alias("response_text")))
                  .alias("recorded")))
    requests = normalization_requests(selected).join(latest, "snapshot_id", "left")
    answers = gen.generate(requests, gen.ReplayClient, attempts=3, sleep=lambda seconds: None)
    ok = answers.filter(F.col("status") == "ok").select(
        "snapshot_id", F.col("response_text").alias("reply_text"),
        F.col("created_at").alias("received_at"), F.lit(0).cast("bigint").alias("reply_id"))
    lookup = qry.query_lookup(qry.parse_query_replies(ok))
    return qry.attach_queries(selected, lookup).select(
        "snapshot_id", "row_no", "pos", "symbol", "company_name", "search_query", "source")


def _sections_from_responses(spark: SparkSession, root: str) -> DataFrame:
    titles = report_prompts(spark, root).select("prompt_no", "title")
    final = rsp.final_responses(read_table(spark, root, "model_responses"))
    return final.join(titles, "prompt_no", "left").select(
        "snapshot_id", "prompt_no", "title", "response_text", "created_at")


def assemble_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook's report from its listing and its settled model responses."""
    ctx_rows = _selected(spark, root)
    sections = _sections_from_responses(spark, root)
    days = snapshot_days(read_table(spark, root, "signal_rows"))
    snapshots = (sections.groupBy("snapshot_id").agg(F.max("created_at").alias("generated_at"))
                 .join(days, "snapshot_id", "left"))
    cells = lst.listing_cells(ctx_rows)
    return rep.assemble_reports(snapshots, cells, sections.drop("created_at")).select(
        "snapshot_id", "as_of", "report_md", "report_text")


def _selected(spark: SparkSession, root: str) -> DataFrame:
    return sel.selected_rows(*load_signals(spark, root))


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Digest and report text per snapshot: (snapshot_id, kind, text, as_of)."""
    days = snapshot_days(read_table(spark, root, "signal_rows"))
    digest_docs = digests(news_context(spark, root)).select(
        "snapshot_id", F.lit("digest").alias("kind"), F.col("digest").alias("text"))
    report_docs = mt.report_texts(read_table(spark, root, "model_responses")).select(
        "snapshot_id", F.lit("report").alias("kind"), F.col("report").alias("text"))
    return digest_docs.unionByName(report_docs).join(days, "snapshot_id", "left")


def archive_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write documents by as_of and snapshot_id (a rerun replaces what it writes) and
    return the stored table."""
    write_documents(docs, path)
    return read_documents(spark, path)


def document_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every digest and report stored by date and workbook, in a fresh archive."""
    return archive_documents(spark, documents(spark, root), new_job_dir(spark, "documents"))


LEDGER_SCHEMA = ("snapshot_id string, run_id string, input_filename string, output_filename string, "
                 "word_count bigint, flesch_kincaid_grade double, cosine_relevance double, "
                 "relevance_keywords_found bigint, created_at timestamp_ntz")

HISTORY_COLUMNS = ["run_key", "id", "input_filename", "output_filename", "word_count",
                   "flesch_kincaid_grade", "cosine_relevance", "relevance_keywords_found", "created_at"]

LEDGER_COLUMNS = ["snapshot_id", "run_id", "input_filename", "output_filename", "word_count",
                  "flesch_kincaid_grade", "cosine_relevance", "relevance_keywords_found",
                  "created_at"]


def ledger_rows(metrics: DataFrame, workbooks: DataFrame, days: DataFrame) -> DataFrame:
    """One ledger row per scored report; run_id depends only on the snapshot."""
    run_id = keyed_id("snapshot_id")
    rows = (metrics.join(workbooks.select("snapshot_id", "file_name"), "snapshot_id", "left")
            .join(days, "snapshot_id", "left"))
    output = F.concat(F.lit("reports/Reversal_Report-"),
                      F.coalesce(F.col("as_of").cast("string"), F.lit("undated")),
                      F.lit("-"), run_id, F.lit(".md"))
    return rows.select(
        "snapshot_id", run_id.alias("run_id"), F.col("file_name").alias("input_filename"),
        output.alias("output_filename"), F.col("word_count").cast("bigint").alias("word_count"),
        F.col("grade").alias("flesch_kincaid_grade"), "cosine_relevance",
        F.col("keywords_found").cast("bigint").alias("relevance_keywords_found"),
        F.localtimestamp().alias("created_at"))


def open_ledger(spark: SparkSession, earlier: DataFrame, ledger_path: str) -> None:
    """Carry earlier runs (columns of ``run_ledger``) into the ledger, unchanged.

    The ledger has those columns, so run history reads it too, and ``run_key``: the id of
    an earlier run, the workbook of a later one (whose ``snapshot_id`` and ``run_id`` are set).
    """
    none = F.lit(None).cast("string")
    rows = earlier.select(F.col("id").cast("string").alias("run_key"), none.alias("snapshot_id"),
                          none.alias("run_id"), *HISTORY_COLUMNS[1:])
    append_new(spark, rows, ledger_path, "run_key")


def append_ledger(spark: SparkSession, rows: DataFrame, ledger_path: str) -> DataFrame:
    """Append ledger rows of workbooks that have none; a replay appends nothing.

    New rows get ids above all stored ones and a creation time as ISO text.  Returns what
    was appended, with the time as a timestamp.
    """
    stored = read_if_exists(spark, ledger_path)
    last = (stored.agg(F.max("id")).first()[0] if stored is not None else None) or 0
    numbered = (rows.withColumn("run_key", F.col("snapshot_id"))
                .withColumn("id", F.monotonically_increasing_id() + F.lit(last + 1))
                .withColumn("created_at", F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))
    added = append_new(spark, numbered.select("run_key", "snapshot_id", "run_id", *HISTORY_COLUMNS[1:]),
                       ledger_path, "run_key")
    return reported_runs(added)


def reported_runs(ledger: DataFrame) -> DataFrame:
    """The ledger rows of scored workbooks, without runs carried in from before."""
    return (ledger.filter(F.col("snapshot_id").isNotNull())
            .withColumn("created_at", F.col("created_at").cast("timestamp_ntz")).select(*LEDGER_COLUMNS))


def score_reports(spark: SparkSession, root: str, ledger_path: str) -> DataFrame:
    """Score every report and append one row each to the ledger that holds all earlier runs."""
    open_ledger(spark, read_table(spark, root, "run_ledger"), ledger_path)
    rows = ledger_rows(response_metrics(spark, root), read_table(spark, root, "workbooks"),
                       snapshot_days(read_table(spark, root, "signal_rows")))
    return append_ledger(spark, rows, ledger_path)


def report_ledger_run(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows that scoring every report adds."""
    return score_reports(spark, root, os.path.join(new_job_dir(spark, "ledger"), "runs"))


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger after scoring: earlier runs and one row per scored report."""
    path = os.path.join(new_job_dir(spark, "ledger"), "runs")
    score_reports(spark, root, path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


# --- the daily run ---------------------------------------------------------------

ANALYSIS_SECTIONS = [
    (1, "Sector pressure review",
     ["sector", "signals", "down_signals", "pressure", "down_share", "top_driver", "rank"],
     ["rank", "sector"]),
    (2, "Company risk and catalysts",
     ["symbol", "n_articles", "alignment", "risk", "potential"], ["row_no"]),
    (3, "Expected move check",
     ["symbol", "remaining_ratio", "alignment", "verdict", "flagged"], ["row_no"]),
    (4, "Setup ranking", ["rank", "symbol", "score", "alignment"], ["rank"]),
    (5, "Outlier review", ["symbol", "kind", "value", "fence", "label"], ["row_no", "kind"]),
]


def analysis_sections(spark: SparkSession, root: str, ctx: NewsContext, snapshots: DataFrame) -> DataFrame:
    """The five report sections of each of ``snapshots``, computed from the signals and news
    without a model; a section that nothing was found for says so."""
    aligned, query_tags = aligned_rows(spark, root, ctx, materialize=True)
    tables = {
        1: an.sector_pressure(aligned, read_table(spark, root, "companies"), query_tags),
        2: an.risk_scores(aligned),
        3: an.move_validation(aligned),
        4: an.top_setups(aligned),
        5: an.signal_outliers(aligned),
    }
    parts = [rep.table_section(tables[no], no, title, cols, order)
             for no, title, cols, order in ANALYSIS_SECTIONS]
    found = reduce(DataFrame.unionByName, parts).drop("title")
    expected = snapshots.select("snapshot_id", F.explode(F.array(*[
        F.struct(F.lit(no).alias("prompt_no"), F.lit(title).alias("title"))
        for no, title, _, _ in ANALYSIS_SECTIONS])).alias("s")).select("snapshot_id", "s.*")
    return (expected.join(found, ["snapshot_id", "prompt_no"], "left")
            .withColumn("response_text", F.coalesce("response_text", F.lit("None found."))))


def run_reports(spark: SparkSession, root: str, out_dir: str, mode: str = "default",
                limit: int | None = None, client_factory: Callable[[], object] | None = None,
                primer: str = "", snapshots: DataFrame | None = None, attempts: int = 3,
                calls_at_once: int | None = None) -> DataFrame:
    """Daily batch over every workbook: selection, queries, news, digest, sections,
    report, metrics and ledger.

    Digests and reports are written to ``out_dir/documents`` (by as_of and
    snapshot), and one ledger row per report is appended to ``out_dir/ledger``; rerunning
    replaces documents and adds no ledger rows.  ``snapshots`` restricts the run to those
    workbooks.

    With a ``client_factory``, the model first names search queries for workbooks that have
    none and then answers the report prompts.  Its answers are kept in ``out_dir/queries`` and
    ``out_dir/answers`` before use, and a rerun asks only for what these lack.  A failed call
    is tried ``attempts`` times in all; ``calls_at_once`` caps how many run at a time.
    A workbook without selected rows gets a report that says so.
    Returns one status row per workbook.
    """
    calls, replies = {"attempts": attempts, "partitions": calls_at_once}, None
    if client_factory is not None:
        requests = open_requests(spark, root, mode=mode, limit=limit, snapshots=snapshots)
        replies = with_answers(read_table(spark, root, "query_replies"), requests, client_factory,
                               os.path.join(out_dir, "queries"), **calls)
    ctx = news_context(spark, root, mode, limit, snapshots, materialize=True, replies=replies)
    days = snapshot_days(read_table(spark, root, "signal_rows"))
    wanted = (read_table(spark, root, "workbooks") if snapshots is None else snapshots).select("snapshot_id").distinct()
    if client_factory is None:
        # Their blocks, their tables and their Markdown are each read from the sections.
        sections = analysis_sections(spark, root, ctx, wanted).checkpoint()
    else:
        prompts = report_prompts(spark, root)
        answers = gen.generate_once(requests_for(ctx, prompts, primer), client_factory,
                                    os.path.join(out_dir, "answers"), **calls)
        sections = (answers
                    .join(prompts.select("prompt_no", "title"), "prompt_no", "left")
                    .select("snapshot_id", "prompt_no", "title", "response_text"))
    dated = wanted.join(days, "snapshot_id", "left").withColumn("generated_at", F.localtimestamp())
    reports = rep.assemble_reports(dated, lst.listing_cells(ctx.queried), sections).checkpoint()
    digest_docs = digests(ctx).select("snapshot_id", F.lit("digest").alias("kind"),
                                      F.col("digest").alias("text"), "as_of")
    report_docs = reports.select("snapshot_id", F.lit("report").alias("kind"),
                                 F.col("report_text").alias("text"), "as_of")
    write_documents(digest_docs.unionByName(report_docs), os.path.join(out_dir, "documents"))
    scored = mt.response_metrics(reports.select("snapshot_id", F.col("report_text").alias("report")),
                                 ctx.queried)
    ledger = ledger_rows(scored, read_table(spark, root, "workbooks"), days)
    open_ledger(spark, read_table(spark, root, "run_ledger"), os.path.join(out_dir, "ledger"))
    append_ledger(spark, ledger, os.path.join(out_dir, "ledger"))
    stored = spark.read.parquet(os.path.join(out_dir, "ledger"))
    counts = ctx.queried.groupBy("snapshot_id").agg(F.count("*").alias("rows"))
    return (wanted.join(counts, "snapshot_id", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
            .join(days, "snapshot_id", "left")
            .join(stored.select("snapshot_id", "run_id", "output_filename", "word_count",
                                "flesch_kincaid_grade", "cosine_relevance",
                                "relevance_keywords_found"), "snapshot_id", "left")
            .withColumn("status", F.when(F.col("run_id").isNotNull(), "completed")
                        .otherwise("failed")))


def report_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily batch for every workbook, into a fresh output folder."""
    return run_reports(spark, root, new_job_dir(spark, "report_run"))
