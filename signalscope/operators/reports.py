"""Report requests and report assembly.

A report has a dated title, the listing table of the selected rows (or 'No data
available.'), one titled section per prompt answer, and a notice that the content
was created with artificial intelligence, with the time it was generated.  Reports
are emitted as Markdown and as plain text (the text that is scored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalscope.operators import markdown as md

# Characters of primer and digest given to the model with each prompt.
CONTEXT_CHARS = 10_000

LISTING_HEADERS = ["Symbol", "Company Name", "Reversal Date", "Direction", "Reversal Price",
                   "HR1 Value", "Last Close Price"]
LISTING_CELLS = ["symbol", "company_name", "reversal_date", "direction", "reversal_price",
                 "hr1_value", "last_close_price"]

TITLE = "Signal report for "
LISTING_HEADING = "Selected signals"
NO_DATA = "No data available."
ANALYSIS_HEADING = "Analysis"
AI_NOTICE = "Written with the help of a language model"


def request_text(primer, news_summary, data_json, task) -> F.Column:
    """The model request: role line, primer, news digest, data block and task."""
    pad = "\n        "
    return F.concat(F.lit(pad + "You are a financial analyst." + pad + "CONTEXT: "), primer,
                    F.lit(pad + "NEWS SUMMARY: "), news_summary,
                    F.lit(pad + "DATA: "), data_json,
                    F.lit(pad + "TASK: "), task, F.lit(pad))


def prompt_requests(digests: DataFrame, subset: DataFrame, prompts: DataFrame,
                    primer: str = "") -> DataFrame:
    """One request per snapshot with a digest and per prompt of the prompt file.

    Every snapshot gets every prompt, so the prompts travel as one row of an array.  Digest and primer
    are cut to 10,000 characters; the data block is never cut.
    """
    base = digests.join(subset.select("snapshot_id", "subset_json"), "snapshot_id", "left")
    asked = prompts.agg(F.array_sort(F.collect_list(F.struct(
        "prompt_no", "title", F.col("prompt_text").alias("task")))).alias("prompts"))
    exploded = base.crossJoin(asked).select("snapshot_id", "digest", "subset_json", F.explode("prompts").alias("p"))
    news_summary = F.substring(F.coalesce("digest", F.lit("")), 1, CONTEXT_CHARS)
    data_json = F.coalesce("subset_json", F.lit("[]"))
    cut_primer = F.lit(primer[:CONTEXT_CHARS])
    return exploded.select(
        "snapshot_id", F.col("p.prompt_no").alias("prompt_no"), F.col("p.title").alias("title"),
        news_summary.alias("news_summary"), data_json.alias("data_json"),
        F.col("p.task").alias("task"),
        request_text(cut_primer, news_summary, data_json, F.col("p.task")).alias("request_text"))


def _listing_block(cells: DataFrame) -> DataFrame:
    """Per snapshot: the Markdown listing table and its plain-text form."""
    def md_row(values):
        return F.concat(F.lit("| "), F.concat_ws(" | ", *values), F.lit(" |"))

    header_md = "| " + " | ".join(LISTING_HEADERS) + " |\n|" + "---|" * len(LISTING_HEADERS)
    row_md = md_row([F.col(c) for c in LISTING_CELLS])
    row_txt = F.concat_ws(" ", *[F.col(c) for c in LISTING_CELLS])
    ordered = F.array_sort(F.collect_list(F.struct("pos", row_md.alias("m"), row_txt.alias("t"))))
    return cells.groupBy("snapshot_id").agg(
        F.concat(F.lit(header_md + "\n"), F.array_join(F.transform(ordered, lambda r: r["m"]), "\n"))
        .alias("listing_md"),
        F.concat(F.lit(" ".join(LISTING_HEADERS) + "\n"),
                 F.array_join(F.transform(ordered, lambda r: r["t"]), "\n")).alias("listing_text"))


def _section_texts(sections: DataFrame) -> DataFrame:
    """Per snapshot: the titled sections in prompt order, as Markdown and as text.

    Each answer is rendered through the block classifier, so headings, bullets and
    inline markup take the report's forms, and each table block is replaced by its
    cells, one table row per line.
    """
    key = F.concat_ws("\u0001", "snapshot_id", F.col("prompt_no").cast("string"))
    keyed = sections.withColumn("section_key", key)
    blocks = md.markdown_blocks(keyed, key="section_key", text="response_text")
    blocks = blocks.withColumn("table_no", F.when(F.col("kind") == "table", F.count(
        F.when(F.col("kind") == "table", 1)).over(
        Window.partitionBy("section_key").orderBy("block_no"))).cast("int"))
    cells = md.markdown_tables(keyed, key="section_key", text="response_text")
    row_text = (cells.groupBy("section_key", "table_no", "row_no")
                .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("col_no", "value"))),
                                              lambda c: c["value"]), " ").alias("row_text")))
    table_text = (row_text.groupBy("section_key", "table_no")
                  .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_no", "row_text"))),
                                                lambda r: r["row_text"]), "\n").alias("table_text")))
    rendered = blocks.join(table_text, ["section_key", "table_no"], "left")
    block_text = F.coalesce(F.col("text"), F.col("table_text"), F.lit(""))
    body = (rendered.groupBy("section_key")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                F.struct("block_no", block_text.alias("t")))), lambda b: b["t"]), "\n")
                .alias("body_text")))
    joined = keyed.join(body, "section_key", "left")
    title = F.coalesce("title", F.lit("Prompt"))
    md_section = F.concat(F.lit("### "), title, F.lit("\n\n"), F.coalesce("response_text", F.lit("")))
    txt_section = F.concat_ws("\n", title, F.coalesce("body_text", F.lit("")))
    ordered = F.array_sort(F.collect_list(F.struct("prompt_no", md_section.alias("m"),
                                                   txt_section.alias("t"))))
    return joined.groupBy("snapshot_id").agg(
        F.array_join(F.transform(ordered, lambda s: s["m"]), "\n\n").alias("sections_md"),
        F.array_join(F.transform(ordered, lambda s: s["t"]), "\n\n").alias("sections_text"))


def assemble_reports(snapshots: DataFrame, cells: DataFrame, sections: DataFrame) -> DataFrame:
    """One report per snapshot: ``report_md`` and ``report_text``.

    ``snapshots``: snapshot_id, as_of, generated_at.  ``cells``: listing_cells rows.
    ``sections``: snapshot_id, prompt_no, title, response_text.
    """
    listing = _listing_block(cells)
    body = _section_texts(sections)
    rows = snapshots.join(listing, "snapshot_id", "left").join(body, "snapshot_id", "left")
    title = F.concat(F.lit(TITLE), F.coalesce(F.col("as_of").cast("string"), F.lit("")))
    stamp = F.concat(F.lit("Generated on: "),
                     F.date_format("generated_at", "yyyy-MM-dd HH:mm:ss"))
    report_md = F.concat_ws(
        "\n\n", F.concat(F.lit("# "), title), F.lit("## " + LISTING_HEADING),
        F.coalesce("listing_md", F.lit(NO_DATA)), F.lit("## " + ANALYSIS_HEADING),
        F.coalesce("sections_md", F.lit("")), F.concat(F.lit("*"), F.lit(AI_NOTICE), F.lit("*")),
        F.concat(F.lit("*"), stamp, F.lit("*")))
    report_text = F.concat_ws(
        "\n", title, F.lit(LISTING_HEADING), F.coalesce("listing_text", F.lit(NO_DATA)),
        F.lit(ANALYSIS_HEADING), F.coalesce("sections_text", F.lit("")), F.lit(AI_NOTICE), stamp)
    return rows.select("snapshot_id", "as_of", "generated_at", report_md.alias("report_md"),
                       report_text.alias("report_text"))


def table_section(rows: DataFrame, prompt_no: int, title: str, columns: list[str],
                  order: list[str]) -> DataFrame:
    """A section answering a prompt with a Markdown table of ``rows`` per snapshot.

    Used for the deterministic analyses when no model client is given.  Doubles are
    printed with four decimals; a snapshot without rows gets 'None found.'.
    """
    def cell(c):
        dtype = dict(rows.dtypes)[c]
        v = F.col(c)
        if dtype in ("double", "float"):
            v = F.format_number(v, 4)
        return F.coalesce(v.cast("string"), F.lit(""))

    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[cell(c) for c in columns]), F.lit(" |"))
    header = "| " + " | ".join(columns) + " |\n|" + "---|" * len(columns) + "\n"
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], line.alias("l"))))
    return rows.groupBy("snapshot_id").agg(
        F.lit(prompt_no).cast("int").alias("prompt_no"),
        F.lit(title).alias("title"),
        F.concat(F.lit(header), F.array_join(F.transform(ordered, lambda r: r["l"]), "\n"))
        .alias("response_text"))
