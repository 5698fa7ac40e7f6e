"""Headline tags and the deterministic signal analyses."""

from __future__ import annotations

import pytest
from signalscope.operators.companies import named_companies


def test_headlines_name_companies(spark):
    companies = spark.createDataFrame(
        [(1, "ABC", "Acme Steel Inc."), (2, "ACM", "ACME"), (3, "XY", "Other Steel plc"), (4, "ABC", "Twin"), (5, "Z", "--- Inc."), (6, "Q", None)],
        "company_id bigint, symbol string, company_name string")
    titles = ["Acme steel rises", "Steel of Acme", "acme: STEEL, acme-steel (ABC)", "(abc) and (ABC", "((XY) up", None, "", "--- Inc.", "Steelacme"]
    articles = spark.createDataFrame(list(enumerate(titles)), "article_id bigint, title string")
    got = sorted(tuple(r) for r in named_companies(articles, companies).collect())
    assert got == [(0, 1), (0, 2), (1, 2), (2, 1), (2, 2), (2, 4), (4, 3)]
