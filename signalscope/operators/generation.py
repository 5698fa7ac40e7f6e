"""Batch model inference over a request table with a caller-supplied client.

``generate`` runs in ``mapInPandas``: each task builds one client from the factory
and answers its requests, retrying failed calls with clamped exponential backoff.
A call that still fails becomes a status and a text in the output, never a failed
job.  Task retries repeat calls, so callers store the output before using it, as
``generate_once`` does, which also asks nothing twice; the request partition count caps
how many calls run at once.

A client is any callable ``client(request: dict, attempt: int) -> str``; it raises
``GenerationError(status, message)`` for a failed call.  ``request`` holds the
request row (``request_text`` and every other column).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalscope.operators.responses import EXHAUSTED_TEXT, RETRYABLE
from signalscope.sources.sinks import keyed_id, read_if_exists

OUTPUT_SCHEMA = ("snapshot_id string, prompt_no int, attempts int, status string, "
                 "response_text string, created_at timestamp_ntz")


class GenerationError(Exception):
    """A failed model call; ``status`` is 'quota', 'server', 'unavailable' or 'failed'."""

    def __init__(self, status: str, message: str = ""):
        super().__init__(message or status)
        self.status = status
        self.message = message or status


def backoff_seconds(attempt: int, multiplier: float = 2.0, low: float = 5.0,
                    high: float = 60.0) -> float:
    """Wait after the ``attempt``-th failed call: multiplier * 2^(attempt-1), clamped."""
    return min(high, max(low, multiplier * 2 ** (attempt - 1)))


def answer(client, request: dict, attempts: int = 3,
           retry_on: Callable[[str], bool] = lambda s: s in RETRYABLE,
           sleep: Callable[[float], None] = time.sleep) -> tuple[int, str, str]:
    """(attempts used, status, text) for one request."""
    for attempt in range(1, attempts + 1):
        try:
            return attempt, "ok", client(request, attempt)
        except GenerationError as err:
            status, message = err.status, err.message
        except Exception as err:  # an unexpected client error ends the request
            status, message = "failed", f"The model client failed: {err}"
        if not retry_on(status) or attempt == attempts:
            text = EXHAUSTED_TEXT if retry_on(status) else message
            return attempt, status, text
        sleep(backoff_seconds(attempt))
    raise AssertionError("unreachable")


def generate(requests: DataFrame, client_factory: Callable[[], object], attempts: int = 3,
             partitions: int | None = None,
             retry_on: Callable[[str], bool] = lambda s: s in RETRYABLE,
             sleep: Callable[[float], None] = time.sleep, keep: tuple[str, ...] = ()) -> DataFrame:
    """Answer every request (snapshot_id, prompt_no, request_text, ...).

    ``partitions`` caps concurrency: at most that many clients call at once.  ``keep``
    names text columns of the requests that the answers carry on.
    """
    schema = "".join(f"{c} string, " for c in keep) + OUTPUT_SCHEMA
    if partitions:
        requests = requests.repartition(partitions, "snapshot_id", "prompt_no")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                used, status, text = answer(client, request, attempts, retry_on, sleep)
                out.append((*[request[c] for c in keep], request["snapshot_id"], int(request["prompt_no"]),
                            used, status, text, dt.datetime.now()))
            yield pd.DataFrame(out, columns=[*keep, "snapshot_id", "prompt_no", "attempts", "status",
                                             "response_text", "created_at"])

    return requests.mapInPandas(run, schema)


def generate_once(requests: DataFrame, client_factory: Callable[[], object], store: str,
                  settled: Column | None = None, **options) -> DataFrame:
    """Answer every request, asking the client only for those without a settled answer in
    ``store``.

    A request is known by its workbook, number and text, so a changed one is asked again.
    An answer is settled when its status is 'ok' or, if given, when ``settled`` holds for it.
    All new answers are appended to the store before any is used.  Returns the settled or
    else the latest answer of each request.
    """
    spark = requests.sparkSession
    settled = F.coalesce(F.col("status") == "ok" if settled is None else settled, F.lit(False))
    requests = requests.withColumn("request_id", keyed_id("snapshot_id", "prompt_no", "request_text"))
    earlier = read_if_exists(spark, store)
    unanswered = requests if earlier is None else requests.join(
        earlier.filter(settled).select("request_id"), "request_id", "left_anti")
    generate(unanswered, client_factory, keep=("request_id",), **options).write.mode("append").parquet(store)
    answer_ = F.struct(settled.alias("settled"), "created_at", "attempts", "status", "response_text")
    return (spark.read.parquet(store).join(requests.select("request_id"), "request_id", "left_semi")
            .groupBy("snapshot_id", "prompt_no", "request_id").agg(F.max(answer_).alias("a"))
            .select("snapshot_id", "prompt_no", "a.attempts", "a.status", "a.response_text", "a.created_at"))


class ReplayClient:
    """Answers from recorded call attempts carried on the request row.

    The row's ``recorded`` column is the list of (status, response_text) of earlier
    calls for the same request, in attempt order; attempt ``n`` replays the ``n``-th.
    Without a recording the call fails as 'unavailable'.
    """

    def __call__(self, request: dict, attempt: int) -> str:
        recorded = request.get("recorded")
        if recorded is None or attempt > len(recorded):
            raise GenerationError("unavailable", "no recorded answer")
        call = recorded[attempt - 1]
        status, text = call["status"], call["response_text"]
        if status != "ok":
            raise GenerationError(status, text or status)
        return text or ""


def with_recorded_calls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach each request's recorded attempts (ordered) as ``recorded``."""
    calls = (responses.groupBy("snapshot_id", "prompt_no")
             .agg(F.array_sort(F.collect_list(F.struct("attempt", "response_id", "status",
                                                       "response_text"))).alias("recorded")))
    return requests.join(calls, ["snapshot_id", "prompt_no"], "left")
