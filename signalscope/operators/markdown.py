"""Model responses as report blocks: headings, bullets, paragraphs and tables.

Each response's lines are classified on their own; adjacent table lines (stripped
line starts with '|') form one table block.  Block numbering is a running sum over
the lines of one response, so the window is bounded by a single response text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalscope.functions.text import strip_ws

# Separator row of a Markdown table, e.g. '|---|:--:|'.
SEPARATOR = r"^\|[\s\-:|]*$"


def inline_markup(text) -> F.Column:
    """Shortest '**x**' to '<b>x</b>', then shortest '*x*' to '<i>x</i>'."""
    c = F.col(text) if isinstance(text, str) else text
    bold = F.regexp_replace(c, r"(?s)\*\*(.*?)\*\*", "<b>$1</b>")
    return F.regexp_replace(bold, r"(?s)\*(.*?)\*", "<i>$1</i>")


def response_lines(responses: DataFrame, key: str = "response_id", text: str = "response_text"):
    """(key, line_no, line, is_table) for every line of every non-null text."""
    lines = (responses.filter(F.col(text).isNotNull())
             .select(key, F.posexplode(F.split(text, "\n")).alias("i", "line")))
    return lines.select(key, (F.col("i") + 1).cast("int").alias("line_no"), "line",
                        strip_ws("line").startswith("|").alias("is_table"))


def line_kind(line="line") -> F.Column:
    l = F.col(line)
    return (F.when(l.startswith("# "), "h1").when(l.startswith("## "), "h2")
            .when(l.startswith("### "), "h3").when(l.startswith("* "), "bullet")
            .when(strip_ws(l) == "", "blank").otherwise("paragraph"))


def line_text(line="line", kind="kind") -> F.Column:
    l, k = F.col(line), F.col(kind)
    return (F.when(k == "h1", F.substr(l, F.lit(3))).when(k == "h2", F.substr(l, F.lit(4)))
            .when(k == "h3", F.substr(l, F.lit(5)))
            .when(k == "bullet", F.concat(F.lit("• "), F.substr(l, F.lit(3))))
            .when(k == "blank", F.lit(""))
            .otherwise(inline_markup(l)))


def markdown_blocks(responses: DataFrame, key: str = "response_id",
                    text: str = "response_text") -> DataFrame:
    """(key, block_no, kind, first_line, last_line, text) per block."""
    lines = response_lines(responses, key, text)
    by_line = Window.partitionBy(key).orderBy("line_no")
    starts = ~F.col("is_table") | ~F.coalesce(F.lag("is_table").over(by_line), F.lit(False))
    numbered = (lines.withColumn("block_no", F.sum(starts.cast("int")).over(by_line).cast("int"))
                .withColumn("kind", F.when(F.col("is_table"), "table").otherwise(line_kind())))
    blocks = numbered.groupBy(key, "block_no").agg(
        F.first("kind").alias("kind"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min_by("line", "line_no").alias("line"))
    return blocks.select(key, "block_no", "kind", "first_line", "last_line",
                         F.when(F.col("kind") == "table", F.lit(None).cast("string"))
                         .otherwise(line_text()).alias("text"))


def paragraph_markup(responses: DataFrame, key: str = "response_id",
                     text: str = "response_text") -> DataFrame:
    """(key, line_no, markup) for every paragraph line."""
    lines = response_lines(responses, key, text)
    return (lines.filter(~F.col("is_table") & (line_kind() == "paragraph"))
            .select(key, "line_no", inline_markup("line").alias("markup")))


def _cells(line):
    return F.filter(F.transform(F.split(line, r"\|"), lambda c: strip_ws(c)), lambda c: c != "")


def markdown_tables(responses: DataFrame, key: str = "response_id", text: str = "response_text",
                    keep_empty: bool = False) -> DataFrame:
    """Embedded tables as cells (key, table_no, row_no, is_header, col_no, value).

    Cells are split on '|' and stripped; empty cells are dropped unless
    ``keep_empty``, which shifts later cells left as the report renderer does.  With a
    separator row, the first line is the header and the rows after the separator are
    the body; lines in between are lost.  Rows are padded with '' to the table's
    widest row.
    """
    lines = response_lines(responses, key, text)
    by_line = Window.partitionBy(key).orderBy("line_no")
    starts = ~F.col("is_table") | ~F.coalesce(F.lag("is_table").over(by_line), F.lit(False))
    numbered = lines.withColumn("block_no", F.sum(starts.cast("int")).over(by_line))
    tables = (numbered.filter("is_table")
              .groupBy(key, "block_no")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("ls")))
    tables = tables.withColumn(
        "table_no", F.row_number().over(Window.partitionBy(key).orderBy("block_no")).cast("int"))
    lines_only = F.transform("ls", lambda s: s["line"])
    sep = F.array_position(F.transform(lines_only, lambda l: strip_ws(l).rlike(SEPARATOR)), True)
    rows = F.when(sep > 0, F.concat(
        F.array(F.struct(F.lit(True).alias("is_header"), F.element_at(lines_only, 1).alias("line"))),
        F.transform(F.slice(lines_only, sep + 1, F.size(lines_only)),
                    lambda l: F.struct(F.lit(False).alias("is_header"), l.alias("line")))
    )).otherwise(F.transform(lines_only, lambda l: F.struct(F.lit(False).alias("is_header"),
                                                             l.alias("line"))))
    if keep_empty:
        def cells(line):
            parts = F.transform(F.split(line, r"\|"), lambda c: strip_ws(c))
            n = F.size(parts)
            return F.slice(parts, 2, n - 2)
    else:
        cells = _cells
    with_cells = tables.select(key, "table_no", F.transform(rows, lambda r: F.struct(
        r["is_header"].alias("is_header"), cells(r["line"]).alias("cells"))).alias("rows"))
    width = F.greatest(F.lit(1), F.array_max(F.transform("rows", lambda r: F.size(r["cells"]))))
    padded = with_cells.select(key, "table_no", width.alias("w"), F.posexplode("rows").alias("i", "r"))
    padded = padded.select(
        key, "table_no", (F.col("i") + 1).cast("int").alias("row_no"),
        F.col("r.is_header").alias("is_header"),
        F.concat(F.col("r.cells"), F.array_repeat(F.lit(""), F.col("w") - F.size("r.cells")))
        .alias("cells"))
    return padded.select(key, "table_no", "row_no", "is_header",
                         F.posexplode("cells").alias("c", "value")) \
        .select(key, "table_no", "row_no", "is_header",
                (F.col("c") + 1).cast("int").alias("col_no"), "value")
