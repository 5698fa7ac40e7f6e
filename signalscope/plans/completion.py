"""Search queries for workbooks that the model has not named companies for yet.

New workbooks arrive without a reply.  Each is put to the model client once; the answers are
kept in a store, which is looked up before every call, so neither a rerun nor a restarted job
asks again.  Where the client keeps failing, company names serve as queries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.operators import generation as gen
from signalscope.operators import news
from signalscope.operators import queries as qry
from signalscope.plans.news import news_context, selected_signals
from signalscope.sources.tables import read_table

# Request asking the model for search strings (one per workbook).
NORMALIZE_PROMPT = (
    "Below is a JSON array of listed companies. For each one, write the words a reader would type to "
    "find news about it: leave out legal endings and add the brand people know it by. Answer with a "
    "JSON array only, one object per company, with the keys Symbol (copied from the input) and "
    "SearchQuery.\n\nCompanies: ")


def normalization_requests(selected: DataFrame) -> DataFrame:
    """One request per workbook listing its selected companies as JSON."""
    listing = F.to_json(F.transform(
        F.array_sort(F.collect_list(F.struct("pos", "symbol", "company_name"))),
        lambda r: F.struct(r["symbol"].alias("Symbol"), r["company_name"].alias("Company Name"))),
        {"ignoreNullFields": "false"})
    return (selected.groupBy("snapshot_id")
            .agg(F.concat(F.lit(NORMALIZE_PROMPT), listing)
                 .alias("request_text"))
            .withColumn("prompt_no", F.lit(0)))


def open_requests(spark: SparkSession, root: str, **selection) -> DataFrame:
    """One request for each workbook with selected rows that has no valid reply."""
    replies = read_table(spark, root, "query_replies")
    return normalization_requests(qry.without_reply(selected_signals(spark, root, **selection), replies))


def with_answers(replies: DataFrame, requests: DataFrame, client_factory: Callable[[], object],
                 store: str, **options) -> DataFrame:
    """``replies`` and, in the same columns, the client's answers to ``requests``.

    Only an answer that parses settles a request; others are asked again by the next run.
    """
    valid = (F.col("status") == "ok") & qry.reply_elements(F.col("response_text")).isNotNull()
    answers = gen.generate_once(requests, client_factory, store, settled=valid, **options)
    columns = ["reply_id", "snapshot_id", "received_at", "reply_text"]
    return replies.select(*columns).unionByName(answers.filter(F.col("status") == "ok").select(
        F.lit(0).cast("bigint").alias("reply_id"), "snapshot_id", F.col("created_at").alias("received_at"),
        F.col("response_text").alias("reply_text")))


def complete_queries(spark: SparkSession, root: str, requests: DataFrame, client_factory: Callable[[], object],
                     store: str, **options) -> DataFrame:
    """Every selected row with its search query, whether its workbook was put to the client
    (``asked``), and the outcome of its news lookup."""
    requests = requests.checkpoint()
    replies = with_answers(read_table(spark, root, "query_replies"), requests, client_factory, store, **options)
    ctx = news_context(spark, root, replies=replies)
    asked = requests.select("snapshot_id", F.lit(True).alias("asked"))
    found = news.news_status(ctx.queried, ctx.matches).select("snapshot_id", "row_no", "status", "n_articles")
    return (ctx.queried.join(found, ["snapshot_id", "row_no"]).join(asked, "snapshot_id", "left")
            .select("snapshot_id", "row_no", "symbol", F.coalesce("asked", F.lit(False)).alias("asked"),
                    "search_query", "source", "status", "n_articles"))
