"""Removal of boilerplate lines by the number of distinct sites that carry them.

Sites of a line are counted with HyperLogLog sketches, which merge in the aggregation; only lines whose
estimate lies near the threshold are counted exactly. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import broadcast_if_small
from marketspark.session import materialize

MIN_SITES = 9
# Sketches of 2**8 registers have a standard error of 6.5 %; the band of exact counts is four times that.
SKETCH_BITS = 8
BAND = 0.26


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first): hashes of lines (line, site, at) on min_sites sites or more, and their first place."""
    # A line on n sites occurs n times at least, so rarer lines need no sketch.
    often = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("at").alias("first")).where(F.col("n") >= min_sites)
    often = broadcast_if_small(materialize(often.select("line", "first")))
    seen = lines.join(often, "line").groupBy("line", "first").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    spread = materialize(seen.select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
                         .where(F.col("sites") >= min_sites * (1 - BAND)))
    near = spread.where(F.col("sites") <= min_sites * (1 + BAND))
    exact = (lines.join(broadcast_if_small(near.select("line", "first")), "line").select("line", "first", "site").distinct()
             .groupBy("line", "first").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > min_sites * (1 + BAND)).unionByName(exact).select("line", "first")


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, removed: str = "lines_removed") -> DataFrame:
    """docs (doc_id, text, source, ...) with cleaned texts, and the number of lines taken from each.

    A line, compared without outer blanks, is boilerplate when it occurs under min_sites sources or more.
    Its first occurrence (smallest doc_id, then text, then position) stays and all others go, so nothing is lost from
    the corpus. Blank lines stay. Null texts stay null; a null source is no site; rows without a doc_id
    are counted but not changed. Rows that share a doc_id are cleaned each by its own text; wholly repeated rows are
    changed alike. Other columns pass through, whatever their names; `removed` must not be among them.
    """
    if removed.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"docs already has the column {removed}")
    own = F.xxhash64("text")
    lines = materialize(
        docs.select("doc_id", own.alias("own"), F.col("source").alias("site"),
                    F.posexplode(F.split("text", "\n")).alias("place", "words"))
        .withColumn("words", F.btrim("words", F.lit(" \t\r"))).where("words != ''")
        .select(F.xxhash64("words").alias("line"), "site", F.struct("doc_id", "own", "place").alias("at")))
    found = broadcast_if_small(materialize(boilerplate_lines(lines.where("at.doc_id is not null"), min_sites)))
    gone = (lines.join(found, "line").where("at != first").groupBy("at.doc_id", "at.own")
            .agg(F.collect_set("at.place").alias("places")))
    # Rows travel as one column, so that no name of theirs can clash.
    rows = docs.select("doc_id", own.alias("own"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = F.filter(F.split("row.text", "\n"), lambda line, place: ~F.array_contains("places", place))
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return rows.join(gone, ["doc_id", "own"], "left").select(
        *[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).alias(removed))
