"""Text statistics, keyword coverage, term normalisation and relevance."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duck
from signalscope.functions.readability import reading_grade, word_count
from signalscope.functions.stemming import STOP_WORDS, porter_stem
from signalscope.operators import metrics as mt
from signalscope.plans import metrics as jobs


@pytest.mark.parametrize("job,sql", [
    (jobs.article_text_stats, jobs.ARTICLE_TEXT_STATS_SQL),
    (jobs.query_text, jobs.QUERY_TEXT_SQL),
    (jobs.keyword_set, jobs.KEYWORD_SET_SQL),
    (jobs.keyword_coverage, jobs.KEYWORD_COVERAGE_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_counts_and_grade(spark):
    df = spark.createDataFrame([("The cat sat on the mat.",), ("",), (None,), ("a b\x1cc  d",)],
                               "t string")
    got = [(r.w, round(r.g, 2)) for r in
           df.select(word_count("t").alias("w"), reading_grade("t").alias("g")).collect()]
    assert got == [(6, -1.45), (0, 0.0), (0, 0.0), (4, round(0.39 * 4 + 11.8 - 15.59, 2))]


def test_porter_examples():
    examples = {"caresses": "caress", "ponies": "poni", "motoring": "motor", "hopping": "hop",
                "happy": "happi", "generalizations": "gener", "oscillators": "oscil",
                "replacement": "replac", "adoption": "adopt", "controll": "control"}
    assert {w: porter_stem(w) for w in examples} == examples


def _brute_cosine(report_terms, query_terms):
    """TF-IDF with smoothed IDF fitted on the two documents, L2-normalised."""
    a, b = Counter(report_terms), Counter(query_terms)
    vocab = set(a) | set(b)
    idf = {t: math.log(3 / (1 + (t in a) + (t in b))) + 1 for t in vocab}
    va = {t: a[t] * idf[t] for t in vocab}
    vb = {t: b[t] * idf[t] for t in vocab}
    dot = sum(va[t] * vb[t] for t in vocab)
    return dot / (math.sqrt(sum(v * v for v in va.values())) * math.sqrt(sum(v * v for v in vb.values())))


@pytest.mark.parametrize("report,query", [
    ("stock stock oil", "stock bank"),
    ("apple rose sharply after earnings", "apple earnings apple"),
    ("banks fell", "banks fell"),
    ("oil rose", "bank fell"),
])
def test_cosine_matches_brute_force(spark, report, query):
    docs = spark.createDataFrame([("s", report, query)], "snapshot_id string, r string, q string")
    rt = mt.normalized_terms(docs, ["snapshot_id"], "r", stem=False)
    qt = mt.normalized_terms(docs, ["snapshot_id"], "q", stem=False)
    got = mt.cosine_relevance(rt, qt).first().cosine_relevance

    def kept(text):
        return [w for w in text.split() if w not in STOP_WORDS and len(w) > 1]

    assert got == pytest.approx(_brute_cosine(kept(report), kept(query)), abs=1e-9)
    if report == "stock stock oil":
        assert got == pytest.approx(0.474331, abs=1e-6)


def test_normalisation_rules(spark):
    docs = spark.createDataFrame([("s", "Sherwin-Williams is down 3% and cannot gonna ALL")],
                                 "snapshot_id string, t string")
    terms = {r.term for r in mt.normalized_terms(docs, ["snapshot_id"], "t", stem=False).collect()}
    assert terms == {"sherwinwilliams", "gon", "na"}
    assert "all" in STOP_WORDS and "down" in STOP_WORDS


def test_report_metrics_cases(spark):
    queried = spark.createDataFrame(
        [("s1", 1, "AAPL", "Apple Inc.", "Apple"), ("s2", 1, "C", None, ""), ("s3", 1, "X", "Xco", "Xco")],
        "snapshot_id string, pos int, symbol string, company_name string, search_query string")
    reports = spark.createDataFrame(
        [("s1", "Apple Inc. (AAPL) fell."), ("s2", "C rose"), ("s3", "")],
        "snapshot_id string, report string")
    got = {r.snapshot_id: r for r in mt.response_metrics(reports, queried).collect()}
    s1 = got["s1"]
    assert s1.word_count == 4 and s1.n_keywords == 4 and s1.keywords_found == 2
    assert list(s1.keywords) == ["aapl", "apple", "apple inc.", "inc."]
    assert got["s2"].cosine_relevance == 0.0 and got["s2"].keywords_found == 0
    assert got["s2"].keywords is None
    s3 = got["s3"]
    assert (s3.word_count, s3.grade, s3.cosine_relevance, s3.keywords_found) == (0, 0.0, 0.0, 0)


def test_every_report_scored(spark, sf001):
    metrics = jobs.response_metrics(spark, sf001)
    n = jobs.reports(spark, sf001).count()
    assert metrics.count() == n
    assert metrics.filter(F.col("cosine_relevance").isNull()).count() == 0
    assert metrics.filter((F.col("cosine_relevance") < 0) | (F.col("cosine_relevance") > 1.0000001)).count() == 0


def test_keywords_of_many_lengths_are_found_in_a_long_text(spark):
    words = [f"w{i}" for i in range(20_000)]
    inside = [" ".join(words[i:i + i % 300 + 1]) for i in range(300)]
    rows = spark.createDataFrame([(" ".join(words), [*inside, "w1 w3", "w19999 w0"]), (None, ["w1"])], "text string, keywords array<string>")
    assert [r[0] for r in rows.select(mt.keywords_found("text", F.col("keywords"))).collect()] == [300, 0]
