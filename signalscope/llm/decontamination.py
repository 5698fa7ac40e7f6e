"""Benchmark decontamination by winnowing, in DataFrame expressions only.

A text's fingerprints are the smallest hashes of GRAM words in every window of
``SPAN - GRAM + 1`` grams, so two texts that share any SPAN words in a row share a
fingerprint.  Documents that share one with a benchmark item are then compared exactly:
every run of SPAN words of an item (the whole item, if it is shorter) that occurs in the
document marks its words as hit.

Null texts and texts without words have nothing to hit.  An item's empty id counts as an
id like any other.  Rows that repeat whole get the same result each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.llm.shared import row_key, staged
from signalscope.sources.tables import bounded_broadcast

SPAN, GRAM = 10, 5
BROADCAST_ROWS = 1_000_000  # of one or two numbers each

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def with_words(df: DataFrame) -> DataFrame:
    """``df`` with ``words``: hashes of the words of ``text`` (letters, digits and all
    characters beyond ASCII; A-Z in lower case)."""
    found = F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), _BREAKS), "")
    return df.withColumn("words", F.transform(found, lambda w: F.xxhash64(w)))


def _runs(words: Column, length: int) -> Column:
    """A hash of ``length`` words for each position that has as many."""
    runs = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, length)]))
    return F.slice(runs, F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(0)))


def with_fingerprints(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the fingerprints of ``words`` as array ``name``."""
    g = f"{name}_grams"
    least = F.transform(g, lambda h, i: F.least(h, *[F.get(F.col(g), i + k) for k in range(1, SPAN - GRAM + 1)]))
    return df.withColumn(g, _runs(F.col("words"), GRAM)).withColumn(name, F.array_distinct(least)).drop(g)


def _occurrences(df: DataFrame, length: int, keep: list[str]) -> DataFrame:
    """``keep``, position and hash of every run of ``length`` words."""
    return (df.select(*keep, F.posexplode(_runs(F.col("words"), length)).alias("at", "run"))
            .select(*keep, F.lit(length).alias("length"), "at", "run"))


def _shared_runs(spark: SparkSession, docs: DataFrame, prints: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(_row, _spans, items): for each document row that an item's run occurs in, the
    [at, to) word ranges of the runs and the ids of the items.

    ``docs`` has (_row, text) and ``prints`` (_row, _prints), the rows' fingerprints.
    """
    items = with_words(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text"))
    items = staged(spark, items.where(F.size("words") > 0).select("item", "words"), "items")
    short = [r[0] for r in items.where(F.size("words") < SPAN).select(F.size("words").alias("n")).distinct().collect()]

    long_items = items.where(F.size("words") >= SPAN)
    known = with_fingerprints(long_items, "f").select(F.explode("f").alias("f")).distinct()
    near = [prints.select("_row", F.explode("_prints").alias("f"))
            .join(bounded_broadcast(known, BROADCAST_ROWS), "f", "left_semi").select("_row")]
    whole = [_occurrences(items.where(F.size("words") == n), n, ["item"]) for n in short]
    near += [_occurrences(with_words(docs), n, ["_row"])
             .join(bounded_broadcast(w.select("run").distinct(), BROADCAST_ROWS), "run", "left_semi").select("_row")
             for n, w in zip(short, whole)]
    suspects = staged(spark, reduce(DataFrame.union, near).distinct(), "suspects")

    runs = reduce(DataFrame.union, whole, _occurrences(long_items, SPAN, ["item"])).select("item", "length", "run").distinct()
    checked = with_words(docs.join(bounded_broadcast(suspects, BROADCAST_ROWS), "_row", "left_semi"))
    places = reduce(DataFrame.union, [_occurrences(checked, n, ["_row"]) for n in [SPAN, *short]])
    hits = places.join(bounded_broadcast(runs, BROADCAST_ROWS), ["length", "run"])
    return hits.groupBy("_row").agg(
        F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("length")).alias("to")))).alias("_spans"),
        F.array_sort(F.collect_set("item")).alias("items"))


def covered(spans: Column) -> Column:
    """How many words sorted ranges cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda s, r: F.struct(
        F.greatest(s["end"], r["to"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), r["to"] - F.greatest(s["end"], r["at"]))).alias("n")), lambda s: s["n"])


def decontaminate(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, with n_words, n_hit, items and contaminated."""
    docs = docs.withColumn("_row", row_key())
    rows = with_fingerprints(with_words(docs).drop("text").withColumn("n_words", F.size("words").cast("long")), "_prints")
    rows = staged(spark, rows.drop("words"), "prints")
    found = _shared_runs(spark, docs.select("_row", "text"), rows.select("_row", "_prints"), benchmark)
    return (rows.drop("_prints").join(found, "_row", "left")
            .withColumn("n_hit", F.coalesce(covered(F.col("_spans")), F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", F.col("n_hit") > 0).drop("_row", "_spans"))
