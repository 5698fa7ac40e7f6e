"""Mail intake, ledger history, prompt files and settled model responses."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import assert_same, data_root, duck
from signalscope.operators import mail
from signalscope.plans import ledger, responses
from signalscope.sources import prompts

MAILBOX_SCHEMA = ("message_id string, thread_id string, received_at timestamp_ntz, sender string, "
                  "subject string, labels array<string>, parts array<struct<part_no:int, "
                  "content_type:string, file_name:string, size_bytes:bigint>>, snippet string")


@pytest.mark.parametrize("job,sql", [
    (ledger.recent_runs, ledger.RECENT_RUNS_SQL),
    (ledger.ledger_daily, ledger.LEDGER_DAILY_SQL),
    (responses.read_prompts, responses.READ_PROMPTS_SQL),
    (responses.final_responses, responses.FINAL_RESPONSES_SQL),
    (responses.generation_outcomes, responses.GENERATION_OUTCOMES_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert assert_same(job(spark, root), duck(root), sql) > 0


def _msg(mid, when, subject, labels, parts):
    return (mid, "t" + mid, when, "desk@example.org", subject, labels,
            [(i, ct, fn, 10) for i, (ct, fn) in enumerate(parts)], None)


def test_attachment_rules_and_names(spark):
    # made-up messages: repeated fetch, upper-case extension, read mail, no subject,
    # unnamed spreadsheet part and a CSV named like a workbook
    t0 = dt.datetime(2025, 1, 2, 9, 30, 5)
    x = mail.XLSX_TYPE
    rows = [
        _msg("a", t0, "[dow30] list", ["UNREAD"], [("text/plain", None), (x, "s.xlsx")]),
        _msg("a", t0, "[dow30] list", ["UNREAD"], [("text/plain", None), (x, "s.xlsx")]),
        _msg("b", t0 + dt.timedelta(days=1), "DOW30", ["UNREAD"], [(x, "S.XLSX"), (x, "s.xlsx")]),
        _msg("c", t0, "DOW30", ["INBOX"], [(x, "s.xlsx")]),
        _msg("d", t0, None, ["UNREAD"], [(x, "s.xlsx")]),
        _msg("e", t0, "DOW30", ["UNREAD"], [(x, None), ("text/csv", "s.xlsx")]),
    ]
    box = spark.createDataFrame(rows, MAILBOX_SCHEMA)
    got = {r.message_id: r for r in mail.attachment_intake(box).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].landing_name == "s.xlsx"
    assert got["b"].landing_name == "s_20250103093005.xlsx"
    assert got["b"].snapshot_id == "b/s.xlsx"
    parts = {r.message_id: r.part_no for r in mail.extract_attachments(mail.distinct_messages(box)).collect()}
    assert parts == {"a": 1, "b": 1, "c": 0, "d": 0}


def test_prompt_blocks(spark):
    # made-up prompt files: CRLF, extra blank lines, trailing spaces, blank-only file
    files = spark.createDataFrame(
        [("a.txt", "One  \r\nDo one.\r\n\r\n\r\nTwo\r\nDo two.\r\n"), ("b.txt", "\n\n  \n\n")],
        "file_name string, text string")
    got = [(r.file_name, r.prompt_no, r.title, r.prompt_text)
           for r in prompts.read_prompts(files).orderBy("file_name", "prompt_no").collect()]
    assert got == [("a.txt", 1, "One  ", "One  \nDo one."), ("a.txt", 2, "Two", "Two\nDo two.")]
