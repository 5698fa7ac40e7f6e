"""Model requests, batch inference, report assembly, archive, ledger and the daily run."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from conftest import spark_rows
from signalscope.operators import generation as gen
from signalscope.operators import responses as rsp
from signalscope.plans import reports as jobs
from signalscope.plans.news import news_context


def test_backoff_is_clamped():
    assert [gen.backoff_seconds(a) for a in (1, 2, 3, 4, 5, 6)] == [5, 5, 8, 16, 32, 60]


class Flaky:
    """Made-up client: fails with the given statuses, then answers."""

    def __init__(self, statuses):
        self.statuses = statuses

    def __call__(self, request, attempt):
        if attempt <= len(self.statuses):
            raise gen.GenerationError(self.statuses[attempt - 1], "boom")
        return f"answer to {request['prompt_no']}"


def test_answer_retries_and_failures():
    waits = []
    assert gen.answer(Flaky(["quota", "server"]), {"prompt_no": 1}, sleep=waits.append) == \
        (3, "ok", "answer to 1")
    assert waits == [5, 5]
    assert gen.answer(Flaky(["quota"] * 3), {"prompt_no": 1}, sleep=waits.append) == \
        (3, "quota", rsp.EXHAUSTED_TEXT)
    assert gen.answer(Flaky(["failed"]), {"prompt_no": 1}, sleep=waits.append) == (1, "failed", "boom")


def test_generate_in_tasks(spark):
    requests = spark.createDataFrame([("s", i, f"q{i}") for i in range(1, 6)],
                                     "snapshot_id string, prompt_no int, request_text string")
    out = gen.generate(requests, lambda: Flaky(["unavailable"]), partitions=2,
                       sleep=lambda s: None).collect()
    assert sorted((r.prompt_no, r.attempts, r.status) for r in out) == [(i, 2, "ok") for i in range(1, 6)]


def test_prompt_requests_shape(spark, sf001):
    req = jobs.prompt_requests(spark, sf001)
    ctx = news_context(spark, sf001)
    n_snap = ctx.queried.select("snapshot_id").distinct().count()
    assert req.count() == n_snap * 5
    row = req.orderBy("snapshot_id", "prompt_no").first()
    assert row.request_text.startswith("\n        You are a financial analyst.\n        CONTEXT: \n")
    assert len(row.news_summary) <= 10_000
    assert f"\n        DATA: {row.data_json}\n        TASK: {row.task}\n        " in row.request_text
    assert isinstance(json.loads(row.data_json), list)


def test_replayed_generation_settles_like_recorded_calls(spark, sf001):
    answers = jobs.report_generation(spark, sf001)
    final = rsp.final_responses(jobs.read_table(spark, sf001, "model_responses"))
    joined = answers.alias("a").join(final.alias("f"), ["snapshot_id", "prompt_no"])
    assert joined.count() > 0
    # with up to three recorded attempts the replay ends in the recorded final status
    same = joined.filter("f.attempts <= 3").filter(
        "a.status = f.status OR (f.status = 'ok' AND a.status = 'ok')")
    assert same.count() == joined.filter("f.attempts <= 3").count()


def test_name_normalization_falls_back(spark, sf001):
    out = jobs.name_normalization(spark, sf001)
    assert out.filter(F.col("search_query").isNull()).count() == 0
    assert set(r.source for r in out.select("source").distinct().collect()) <= {"reply", "name", "none"}


def test_assemble_reports(spark, sf001):
    reports = jobs.assemble_reports(spark, sf001).collect()
    assert reports
    r = reports[0]
    assert r.report_md.startswith("# Signal report for ")
    assert "Written with the help of a language model" in r.report_text
    assert "Generated on: " in r.report_text


def test_document_archive_rerun_replaces(spark, sf0001):
    docs = jobs.documents(spark, sf0001)
    path = tempfile.mkdtemp(prefix="docs-") + "/documents"
    first = spark_rows(jobs.archive_documents(spark, docs, path))
    second = spark_rows(jobs.archive_documents(spark, docs, path))
    assert first == second and sum(first.values()) == docs.count()
    keys = jobs.archive_documents(spark, docs, path).groupBy("snapshot_id", "kind").count()
    assert keys.filter("count > 1").count() == 0


def test_ledger_replay_adds_nothing(spark, sf0001):
    from signalscope.plans.metrics import response_metrics
    from signalscope.operators.archive import snapshot_days
    rows = jobs.ledger_rows(response_metrics(spark, sf0001), jobs.read_table(spark, sf0001, "workbooks"),
                            snapshot_days(jobs.read_table(spark, sf0001, "signal_rows")))
    path = tempfile.mkdtemp(prefix="ledger-") + "/runs"
    first = jobs.append_ledger(spark, rows, path).count()
    assert first == response_metrics(spark, sf0001).count()
    assert jobs.append_ledger(spark, rows, path).count() == 0
    assert spark.read.parquet(path).count() == first


def test_daily_run_with_and_without_client(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    status = jobs.run_reports(spark, sf0001, out)
    assert status.filter("status = 'completed'").count() == status.count() > 0
    again = jobs.run_reports(spark, sf0001, out)
    assert jobs.reported_runs(spark.read.parquet(f"{out}/ledger")).count() == status.count() == again.count()
    out2 = tempfile.mkdtemp(prefix="run-")

    class Echo:
        """Made-up client answering with a fixed Markdown table."""

        def __call__(self, request, attempt):
            return "## Answer\n| a | b |\n|---|---|\n| 1 | 2 |"

    status2 = jobs.run_reports(spark, sf0001, out2, client_factory=Echo)
    assert status2.filter("status = 'completed'").count() == status2.count()
    docs = spark.read.parquet(f"{out2}/documents").filter("kind = 'report'").first().text
    assert "Answer" in docs and "1 2" in docs


def test_report_sections_are_computed_once(spark, sf0001, tmp_path, monkeypatch):
    computed, sections_of = spark.sparkContext.accumulator(0), jobs.analysis_sections

    def counted(*args):
        def note(batches):
            for batch in batches:
                computed.add(batch.num_rows)
                yield batch
        sections = sections_of(*args)
        return sections.mapInArrow(note, sections.schema)

    monkeypatch.setattr(jobs, "analysis_sections", counted)
    two = spark.read.parquet(f"{sf0001}/workbooks.parquet").select("snapshot_id").orderBy("snapshot_id").limit(2)
    jobs.run_reports(spark, sf0001, str(tmp_path), snapshots=two)
    assert computed.value == 2 * len(jobs.ANALYSIS_SECTIONS)
