"""The corpus jobs: each takes ``(spark, root)``, reads whole tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.llm import (byte_pairs, centroids, decontamination, language_id, license_notices, license_scan, near_dedup,
                            personal_data, phrase_fingerprint, piece_lattice, repeated_text, source_divergence, toxicity)
from signalscope.sources.tables import read_table


def fold(of: int):
    """A document's fold: crc32 of its id as text, modulo ``of``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the three folds that are not held out."""
    docs = read_table(spark, root, "documents")
    model = language_id.fit(docs.where(fold(4) != 2).select("text", "lang"))
    found = language_id.identify(docs, model, ["doc_id"])
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the four folds that are not held out."""
    docs = read_table(spark, root, "documents")
    taught = docs.where(fold(5) != 0)
    languages = language_id.fit_averages(taught.select("text", "lang"))
    labels = read_table(spark, root, "labels")
    model = toxicity.fit(toxicity.labelled_texts(taught, labels), languages)
    return toxicity.score(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Phrase fingerprints of every document before and after an edit."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return phrase_fingerprint.fingerprint_edits(read_table(spark, root, "documents"), parts)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies; the smallest id of a group is kept."""
    found = near_dedup.near_duplicates(spark, read_table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that recur anywhere."""
    return repeated_text.remove_repeats(spark, read_table(spark, root, "documents")).drop("kept")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in runs that it shares with a benchmark."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.decontaminate(spark, docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers.

    The counts and the digest cover the spans that their form gives away; ``spans`` lists
    those that contexts reveal as well.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.personal_data(spark, docs)
    counts = [F.size(personal_data.of_kind("base", k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notice that each document carries, if any."""
    return license_scan.scan(read_table(spark, root, "documents"), license_notices.notices())


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and what decoding them gives.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    vocab = piece_lattice.vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = piece_lattice.there_and_back(read_table(spark, root, "documents"), vocab)
    return found.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "decoded_sha256", "exact")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding with its cluster, and how far the members are from its centroid."""
    assigned, centers = centroids.cluster(spark, read_table(spark, root, "embeddings"))
    return centroids.with_inertia(spark, assigned, centers)


def source_word_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language,
    and the words that it uses more than the language does."""
    return source_divergence.divergence(spark, read_table(spark, root, "documents"))


def document_byte_pairs(spark: SparkSession, root: str, file: str | None = None) -> DataFrame:
    """Byte-pair ids of every document and what decoding them gives, as hashes.

    ``file`` defaults to ``byte_bpe_50k.json`` in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    vocab = byte_pairs.vocabulary(file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return byte_pairs.there_and_back(read_table(spark, root, "documents"), vocab)
