"""A corpus pipeline: each stage keeps, changes or encodes what the stage before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.llm import decontamination, language_id, near_dedup, personal_data, piece_lattice
from signalscope.llm.shared import staged
from signalscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels teach; those without one go."""
    model = language_id.fit(docs.select("text", "lang"))
    return language_id.identify(docs, model, [*docs.columns]).where(
        F.col("lang_pred") != language_id.UNDETERMINED).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (80 percent alike or more): the one with the smallest id."""
    columns = docs.columns
    found = near_dedup.near_duplicates(spark, docs, percent=80).where("kept").select("row").distinct()
    rows = docs.withColumn("row", near_dedup.row_key()).join(found, "row", "left_semi")
    return rows.dropDuplicates(["row"]).select(*columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of words with a benchmark item."""
    found = decontamination.decontaminate(
        spark, docs.select("doc_id", "text"), read_table(spark, sf_dir, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the kind of each personal identifier in its place."""
    found = personal_data.personal_data(spark, docs)
    text = personal_data.masked(F.col("text"), F.col("spans"))
    return (found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the SentencePiece ids of each text, with the hash of the text that they
    decode to and whether it is the same."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_lattice.there_and_back(docs, piece_lattice.vocabulary(model_file))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), "pipeline")
    return docs
