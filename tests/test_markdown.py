"""Markdown blocks, tables and inline markup of model responses."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_root, duck
from signalscope.operators import markdown as md
from signalscope.plans import markdown as jobs


@pytest.mark.parametrize("job,sql", [
    (jobs.markdown_blocks, jobs.MARKDOWN_BLOCKS_SQL),
    (jobs.inline_markup, jobs.INLINE_MARKUP_SQL),
    (jobs.markdown_tables, jobs.MARKDOWN_TABLES_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert assert_same(job(spark, root), duck(root), sql) > 0


TEXT = "\n".join([
    "# Title", "**Buy** *now*", "* keep **stars**", "| A | B | C |", "|---|---|---|",
    "| 1 |   | 3 |", "#### deep", "", "| x | y |", "| 1 | 2 | 3 |", "- dash", "  | last |",
])


@pytest.fixture
def response(spark):
    return spark.createDataFrame([(1, TEXT), (2, None)], "response_id bigint, response_text string")


def test_blocks(response):
    got = [(r.block_no, r.kind, r.first_line, r.last_line, r.text)
           for r in md.markdown_blocks(response).orderBy("block_no").collect()]
    assert got == [
        (1, "h1", 1, 1, "Title"),
        (2, "paragraph", 2, 2, "<b>Buy</b> <i>now</i>"),
        (3, "bullet", 3, 3, "• keep **stars**"),
        (4, "table", 4, 6, None),
        (5, "paragraph", 7, 7, "#### deep"),
        (6, "blank", 8, 8, ""),
        (7, "table", 9, 10, None),
        (8, "paragraph", 11, 11, "- dash"),
        (9, "table", 12, 12, None),
    ]


def test_tables(response):
    rows = md.markdown_tables(response).orderBy("table_no", "row_no", "col_no").collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_no, {}).setdefault((r.row_no, r.is_header), []).append(r.value)
    assert by_table[1] == {(1, True): ["A", "B", "C"], (2, False): ["1", "3", ""]}
    assert by_table[2] == {(1, False): ["x", "y", ""], (2, False): ["1", "2", "3"]}
    assert by_table[3] == {(1, False): ["last"]}


def test_inline_markup_rules(spark):
    df = spark.createDataFrame([("**a** and *b* and ** ** and ****",)], "t string")
    assert df.select(md.inline_markup("t")).first()[0] == "<b>a</b> and <i>b</i> and <b> </b> and <b></b>"
