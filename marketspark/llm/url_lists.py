"""Captures checked against dated URL lists: what was listed at the time of the fetch counts.

Every entry of a list says from when on a host, with its subdomains, or a URL prefix is listed or no longer is.
Successive entries for one target make validity intervals, and a capture is blocked if one of its targets has an
interval that holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketspark.llm.tables import broadcast_if_small
from marketspark.session import materialize


def target(url: Column) -> Column:
    """host/path of a URL in lower case, without scheme, user, port, query, fragment and outer slashes or dots."""
    plain = F.regexp_replace(F.lower(F.btrim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    plain = F.regexp_replace(plain, r"^[^/@]*@|(?<=^[^/:]{1,255}):[0-9]*(?=/|$)", "")
    return F.regexp_replace(F.regexp_replace(plain, r"^([^/]*?)\.+(?=/|$)", "$1"), r"/+$", "")


def targets(place: Column, most: int) -> Column:
    """What a list may name to cover a target: its parent domains and the prefixes of its path, of up to `most` parts."""
    def parts(text: Column, mark: str, side: int) -> Column:
        own = F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit(""))) + 1
        return F.transform(F.sequence(F.lit(1), F.least(F.lit(most), own)), lambda k: F.call_function("substring_index", text, F.lit(mark), k * side))
    return F.array_distinct(F.concat(parts(F.substring_index(place, "/", 1), ".", -1), parts(place, "/", 1)))


def validity(entries: DataFrame) -> DataFrame:
    """(target, since, until) in which a target is listed, from entries (pattern, listed_at, listed).

    An entry holds until the next one for its target. Of entries with the same time, one that lists wins. Entries
    without a pattern, time or decision are ignored.
    """
    dated = (entries.select(target(F.col("pattern")).alias("target"), "listed_at", "listed")
             .where("target != '' and listed_at is not null and listed is not null")
             .groupBy("target", "listed_at").agg(F.max("listed").alias("listed")))
    until = F.lead("listed_at").over(Window.partitionBy("target").orderBy("listed_at"))
    return dated.withColumn("until", until).where("listed").select("target", F.col("listed_at").alias("since"), "until")


def checked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, blocked, listed_as, listed_since) for every distinct capture.

    listed_as is the longest target listed at the time. A capture without a URL or time is not blocked, and an empty
    list blocks nothing. No more parts of a URL are looked up than the longest list entry has, so a very long URL costs
    no more than a short one. Repeated captures give one row.
    """
    captures = captures.select("page_id", "url", "fetched_at").distinct()
    listed = broadcast_if_small(materialize(validity(entries)), 200_000)
    parts = lambda mark: F.max(F.size(F.split("target", mark)))
    most = max(x or 1 for x in listed.agg(parts(r"\."), parts("/")).first())
    named = captures.withColumn("target", F.explode(F.array(target(F.coalesce("url", F.lit(""))))))
    named = named.withColumn("target", F.explode(targets(F.col("target"), most)))
    hit = named.join(listed, "target").where(
        (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    best = hit.groupBy("page_id", "url", "fetched_at").agg(F.max(F.struct(F.length("target"), "target", "since")).alias("hit"))
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("page_id", "url", "fetched_at")]
    return captures.alias("c").join(best.alias("h"), same, "left").select(
        "c.page_id", "c.url", "c.fetched_at", F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.target").alias("listed_as"), F.col("hit.since").alias("listed_since"))
