"""Listed companies named in headlines.

Company names and symbols make a dictionary of phrases.  Every run of neighbouring words in a
headline that is as long as some phrase is looked up in it, so the work does not depend on how
many companies begin with the same word, and a hot company is only a large group of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalscope.functions.text import runs, terms
from signalscope.operators.queries import derive_query
from signalscope.sources.tables import broadcast_text


def company_phrases(companies: DataFrame) -> DataFrame:
    """(company_id, phrase): the words of each company's name without its legal form, spaced,
    and its symbol in round brackets."""
    name = F.array_join(terms(derive_query(F.col("company_name"))), " ")
    return (companies.select("company_id", F.explode(F.array(name, F.concat(F.lit("("), "symbol", F.lit(")")))).alias("phrase"))
            .filter("phrase <> ''").distinct())


def named_companies(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """(article_id, company_id) once for every company that a headline names.

    A name counts when its words stand next to each other in order, in any case; a symbol in
    round brackets exactly.  Companies that share a name or symbol are all named.
    """
    phrases = company_phrases(companies).checkpoint()
    longest = phrases.filter(~F.startswith("phrase", F.lit("("))).agg(F.collect_set(F.size(F.split("phrase", " ")))).first()[0]
    lengths = F.lit(sorted(longest)).cast("array<int>")
    symbols = F.transform(F.regexp_extract_all("title", F.lit(r"\(([^()]*)\)"), 1), lambda s: F.concat(F.lit("("), s, F.lit(")")))
    found = (articles.filter("title is not null")
             .select("article_id", F.explode(F.array_distinct(F.concat(runs(terms("title"), lengths, " "), symbols))).alias("phrase")))
    return found.join(broadcast_text(phrases, "phrase"), "phrase").select("article_id", "company_id").distinct()


def company_days(articles: DataFrame, companies: DataFrame, tags: DataFrame) -> DataFrame:
    """Per company and day of publication: how many articles name it in their headline, how
    many of them in a good or bad tone, and from how many sources."""
    details = articles.select("article_id", "source_name", F.to_date("published_at").alias("day"))
    tone = tags.select("article_id", "tone")
    rows = named_companies(articles, companies).join(details, "article_id").join(tone, "article_id")
    per_source = rows.groupBy("company_id", "day", "source_name").agg(
        F.count("*").alias("n"), F.count_if(F.col("tone") == 1).alias("good"), F.count_if(F.col("tone") == -1).alias("bad"))
    return per_source.groupBy("company_id", "day").agg(
        F.sum("n").alias("articles"), F.sum("good").alias("positive"), F.sum("bad").alias("negative"), F.count("*").alias("sources"))
