"""Reruns, partial replies and workbooks without a magnitude column."""

from __future__ import annotations

import datetime as dt
import uuid

from signalscope.operators.queries import parse_query_replies
from signalscope.operators.reports import prompt_requests
from signalscope.operators.selection import selected_rows


def stored(spark, path):
    return sorted((r.snapshot_id, str(r.as_of), r.v) for r in spark.read.parquet(path).collect())


def test_void_replies_give_no_rows(spark):
    good = '[{"Symbol": "A", "SearchQuery": "a"}]'
    texts = [good, f"```json\n{good}\n```", good.replace('"', "'"), good + " and [more]",
             '["{\\"Symbol\\": \\"A\\", \\"SearchQuery\\": \\"a\\"}"]', good + "]", "[]", None, '{"Symbol": "A", "SearchQuery": "a"}']
    replies = spark.createDataFrame([(i, "s", dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)],
                                    "reply_id long, snapshot_id string, received_at timestamp_ntz, reply_text string")
    assert sorted(r.reply_id for r in parse_query_replies(replies).collect()) == [0, 1]


def test_big_movers_without_magnitudes_keep_every_row(spark, sf0001):
    signals = spark.read.parquet(f"{sf0001}/signal_rows.parquet")
    books = spark.read.parquet(f"{sf0001}/workbooks.parquet")
    one = books.limit(1).selectExpr("* except (snapshot_id, headers)", "'made-up' as snapshot_id",
                                    "array('Symbol', 'Reversal Date') as headers").select(*books.columns)
    rows = signals.limit(1).selectExpr("* except (snapshot_id, row_no, reversal_date)", "'made-up' as snapshot_id",
                                       "explode(sequence(1L, 12L)) as row_no",
                                       "timestamp_ntz'2024-01-02 00:00:00' as reversal_date").select(*signals.columns)
    assert selected_rows(rows, one, mode="big_movers").count() == 12


def test_any_number_of_prompts(spark):
    digests = spark.createDataFrame([("a", "news")], "snapshot_id string, digest string")
    subset = spark.createDataFrame([("a", "[]")], "snapshot_id string, subset_json string")
    prompts = spark.range(1001).selectExpr("cast(id as int) as prompt_no", "'t' as title", "'do' as prompt_text")
    assert prompt_requests(digests, subset, prompts).count() == 1001
