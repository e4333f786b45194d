"""A corpus pipeline: documents in, a cleaned and mixed training corpus out.

`STAGES` lists the steps in order; each takes (spark, docs, data_dir) and returns a DataFrame. `run` applies
them to the landed documents, writing each step's result as Parquet for the next one to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import decontamination, language, lines, mixing, near_text
from marketspark.llm.tables import broadcast_if_small, landed
from marketspark.session import materialize

# Below this probability of its best language a text counts as none; chance is 0.25 with four languages.
MIN_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognisable language; null texts and texts without letters go."""
    network = language.train(docs)
    labelled = language.with_language(docs, network, "_language", "_language_score")
    return labelled.where((F.col("_language") != language.UNKNOWN) & (F.col("_language_score") >= MIN_LANGUAGE_SCORE)
                          ).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines that many sources share; documents that held nothing else go."""
    cleaned = lines.without_boilerplate(docs, removed="_lines_removed").where("_lines_removed = 0 or trim(text) != ''")
    size = F.when(F.col("_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long").alias("n_chars")
    return cleaned.select(*[size if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates; of repeated rows, one."""
    groups = materialize(near_text.near_duplicates(docs))
    gone = materialize(groups.where("not kept").select("doc_id").distinct())
    repeated = broadcast_if_small(materialize(
        groups.where("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")))
    docs = docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(*docs.columns)
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, landed(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: documents repeated towards the target weights of their sources, in random order."""
    return mixing.mixed(docs)


STAGES = [
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = landed(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
