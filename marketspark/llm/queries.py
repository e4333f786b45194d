"""The corpus operators over whole landed tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import (decontamination, divergence, fill_in_middle, language, lines, mixing, near_text, near_vectors,
                             personal_data, toxicity)
from marketspark.llm.tables import landed


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    return near_text.near_duplicates(landed(spark, data_dir, "documents"))


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return lines.without_boilerplate(landed(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mixed(landed(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents contain benchmark items."""
    return decontamination.leaks(landed(spark, data_dir, "documents"), landed(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones."""
    docs = landed(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = language.train(docs.where(~held_out))
    return (language.with_language(docs.select("doc_id", "text"), network)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data, with a digest of the spans found by pattern."""
    found = personal_data.personal_data(landed(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in personal_data.KINDS],
                        F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.concat("base", "context")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way, and which one of each group stays."""
    return near_vectors.near_duplicates(landed(spark, data_dir, "embeddings"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and rearranged for fill-in-the-middle training, with digests of output and text."""
    fim = F.col("fim")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle.fill_in_middle(landed(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", fim.units.alias("n"), fim.form.alias("form"), fim.prefix_chars.alias("prefix_chars"),
        fim.middle_chars.alias("middle_chars"), digest(fim.output).alias("output_sha256"),
        digest(fill_in_middle.restored(fim.output, fim.form)).alias("restored_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set a source apart."""
    return divergence.source_divergence(landed(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = landed(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    machine = toxicity.train(docs, landed(spark, data_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, machine, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
