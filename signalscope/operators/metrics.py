"""Report scoring: length, readability, keyword coverage and TF-IDF relevance.

A report is compared with its workbook's query text (every selected company's
search query, name and symbol).  Relevance is the cosine between their TF-IDF
vectors with the IDF fitted on that pair alone, which has a closed form: with
document count 2 and smoothed IDF ``ln((1 + 2) / (1 + df)) + 1``, a term in both
texts weighs 1 and a term in one text weighs ``u = 1 + ln 1.5``, so

    cosine = sum_shared(a*b) / ( sqrt(sum_shared(a^2) + u^2 * sum_report_only(a^2))
                               * sqrt(sum_shared(b^2) + u^2 * sum_query_only(b^2)) )

for term counts ``a`` (report) and ``b`` (query).  All sums are integer counts, so the
result does not depend on partitioning, and everything is a join plus aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalscope.functions.readability import TOKEN, with_text_stats
from signalscope.functions.stemming import content_words, porter_stem_udf
from signalscope.functions.text import phrases_found, pieces

IDF_ONE_SIDED = 1.0 + math.log(1.5)


def report_texts(responses: DataFrame) -> DataFrame:
    """Per snapshot, its report: each prompt's last attempt's text in prompt order,
    joined by blank lines (a missing text counts as '')."""
    final = (responses.groupBy("snapshot_id", "prompt_no")
             .agg(F.max(F.struct("attempt", "response_id", "response_text")).alias("f")))
    parts = F.array_sort(F.collect_list(F.struct(
        "prompt_no", F.coalesce(F.col("f.response_text"), F.lit("")).alias("t"))))
    return (final.groupBy("snapshot_id")
            .agg(F.array_join(F.transform(parts, lambda p: p["t"]), "\n\n").alias("report")))


def _nonempty(*cols):
    return F.filter(F.array(*cols), lambda v: v.isNotNull() & (v != ""))


def query_text(queried: DataFrame) -> DataFrame:
    """Per snapshot: each row's search query, name and symbol in pos order, spaced."""
    parts = F.array_sort(F.collect_list(F.struct(
        "pos", _nonempty(F.col("search_query"), F.col("company_name"), F.col("symbol")).alias("p"))))
    return (queried.groupBy("snapshot_id")
            .agg(F.array_join(F.flatten(F.transform(parts, lambda s: s["p"])), " ")
                 .alias("query_text")))


def keyword_set(queried: DataFrame) -> DataFrame:
    """Per snapshot: distinct lower-cased values and their words, sorted by code point."""
    values = _nonempty(F.lower("search_query"), F.lower("company_name"), F.lower("symbol"))
    per_row = F.concat(values, F.flatten(F.transform(
        values, lambda v: F.regexp_extract_all(v, F.lit(TOKEN), 0))))
    out = queried.groupBy("snapshot_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(per_row)))).alias("keywords"))
    return out.withColumn("n_keywords", F.size("keywords").cast("int"))


def keywords_found(text, keywords) -> F.Column:
    """How many keywords occur in the lower-cased text between word boundaries.

    A keyword stands between boundaries exactly where its words and the signs between, before
    and behind them are neighbours in the text, so these pieces are looked up in the text's.
    """
    in_pieces = F.transform(keywords, lambda k: F.regexp_extract_all(k, F.lit(r"(?U)\w+|\W+"), 0))
    return phrases_found(pieces(F.lower(text)), in_pieces)


def keyword_coverage(reports: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per report: its workbook's keyword count and how many occur as whole words."""
    joined = reports.join(keywords, "snapshot_id", "left")
    return joined.select(
        "snapshot_id",
        F.coalesce("n_keywords", F.lit(0)).cast("int").alias("n_keywords"),
        keywords_found(F.col("report"), F.col("keywords")).alias("keywords_found"))


def content_word_rows(docs: DataFrame, key: list[str], text: str) -> DataFrame:
    """(key..., word): every content word of each document, in no particular order."""
    return docs.select(*key, F.explode(content_words(text)).alias("word"))


def stems(words: DataFrame) -> DataFrame:
    """(word, term) for the distinct words of one or more word tables.

    Stemming runs once per distinct word, in an Arrow-batched pandas UDF; the
    vocabulary of a language is bounded, however many documents there are.
    """
    return words.select("word").distinct().withColumn("term", porter_stem_udf("word"))


def term_counts(words: DataFrame, key: list[str], stemmed: DataFrame | None) -> DataFrame:
    """(key..., term, tf) from word rows, through the stem table when given.

    Terms shorter than two letters are dropped, as a two-character token pattern
    would.
    """
    if stemmed is not None:
        words = words.join(stemmed, "word").drop("word")
    else:
        words = words.withColumnRenamed("word", "term")
    return (words.filter(F.length("term") >= 2)
            .groupBy(*key, "term").agg(F.count("*").alias("tf")))


def normalized_terms(docs: DataFrame, key: list[str], text: str, stem: bool = True) -> DataFrame:
    """(key..., term, tf): normalised, optionally stemmed terms of each document."""
    words = content_word_rows(docs, key, text)
    return term_counts(words, key, stems(words) if stem else None)


def cosine_relevance(report_terms: DataFrame, query_terms: DataFrame,
                     key: str = "snapshot_id") -> DataFrame:
    """Per key: TF-IDF cosine of the report and query term counts (IDF on the pair).

    Keys missing on either side get no row; callers treat them as 0.0.
    """
    a = report_terms.select(key, "term", F.col("tf").alias("a"))
    b = query_terms.select(key, "term", F.col("tf").alias("b"))
    both = a.join(b, [key, "term"], "full_outer")
    u2 = IDF_ONE_SIDED ** 2
    sums = both.groupBy(key).agg(
        F.sum(F.col("a") * F.col("b")).alias("dot"),
        F.sum(F.when(F.col("b").isNotNull(), F.col("a") ** 2)).alias("a_shared"),
        F.sum(F.when(F.col("b").isNull(), F.col("a") ** 2)).alias("a_only"),
        F.sum(F.when(F.col("a").isNotNull(), F.col("b") ** 2)).alias("b_shared"),
        F.sum(F.when(F.col("a").isNull(), F.col("b") ** 2)).alias("b_only"),
        F.count("a").alias("n_a"), F.count("b").alias("n_b"))
    norm_a = F.sqrt(F.coalesce("a_shared", F.lit(0.0)) + u2 * F.coalesce("a_only", F.lit(0.0)))
    norm_b = F.sqrt(F.coalesce("b_shared", F.lit(0.0)) + u2 * F.coalesce("b_only", F.lit(0.0)))
    cosine = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0),
                    F.coalesce(F.col("dot"), F.lit(0.0)) / (norm_a * norm_b)).otherwise(F.lit(0.0))
    return sums.select(key, cosine.cast("double").alias("cosine_relevance"),
                       (F.col("n_a") > 0).alias("report_has_terms"),
                       (F.col("n_b") > 0).alias("query_has_terms"))


def response_metrics(reports: DataFrame, queried: DataFrame, stem: bool = True) -> DataFrame:
    """Per report: word count, grade, relevance cosine, keywords and keywords found.

    When the report or the query text has no term after normalisation the cosine is
    0.0, no keyword is counted and the keyword list is null.
    """
    qtext = query_text(queried)
    kw = keyword_set(queried)
    key = ["snapshot_id"]
    r_words = content_word_rows(reports, key, "report")
    q_words = content_word_rows(qtext, key, "query_text")
    stemmed = stems(r_words.unionByName(q_words)) if stem else None
    cos = cosine_relevance(term_counts(r_words, key, stemmed), term_counts(q_words, key, stemmed))
    rows = with_text_stats(reports.join(kw, "snapshot_id", "left").join(cos, "snapshot_id", "left"),
                           "report")
    scored = F.coalesce(F.col("report_has_terms") & F.col("query_has_terms"), F.lit(False))
    return rows.select(
        "snapshot_id", "word_count", "grade",
        F.when(scored, F.col("cosine_relevance")).otherwise(F.lit(0.0)).alias("cosine_relevance"),
        F.coalesce("n_keywords", F.lit(0)).cast("int").alias("n_keywords"),
        F.when(scored, keywords_found(F.col("report"), F.col("keywords"))).otherwise(F.lit(0))
        .cast("int").alias("keywords_found"),
        F.when(scored, F.col("keywords")).alias("keywords"))
