"""Large daily moves: detection, context, event study and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions import series


def significant_events(daily: DataFrame, threshold: float = 0.03) -> DataFrame:
    """Daily bars whose return exceeds `threshold` in absolute value, labelled up or down."""
    return daily.where(F.abs("r") > threshold).select(
        "symbol", F.to_date("timestamp").alias("event_date"), F.round(F.col("r") * 100, 2).alias("return_pct"),
        F.col("close").alias("close_price"),
        F.when(F.col("r") > 0, "SPIKE_UP").otherwise("SPIKE_DOWN").alias("event_type"))


def event_study(daily: DataFrame, threshold: float = 0.03, span: int = 3, limit: int | None = None) -> DataFrame:
    """Mean return over up to `span` bars before and after each large move; both sides must exist."""
    f = series.framed(daily.select("symbol", "timestamp", "pos", "r"), "pos", before=span, after=span)
    w = series.block_window(["symbol"], "pos")
    f = (f.withColumn("avg_before", F.avg("r").over(w.rowsBetween(-span, -1)))
          .withColumn("avg_after", F.avg("r").over(w.rowsBetween(1, span))))
    ev = series.unframe(f).where((F.abs("r") > threshold) & F.col("avg_before").isNotNull()
                                 & F.col("avg_after").isNotNull())
    ev = ev.select("symbol", F.to_date("timestamp").alias("event_date"), F.col("r").alias("event_return"),
                   "avg_before", "avg_after")
    if limit is not None:
        ev = ev.orderBy("event_date", "symbol").limit(limit)
    return ev


def top_moves(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k largest moves by absolute return; ties by symbol, then time."""
    order = [F.abs("r").desc(), F.col("symbol").asc(), F.col("timestamp").asc()]
    top = daily.where(F.col("r").isNotNull()).orderBy(*order).limit(k)
    # The ranking window runs over at most k rows left by the top-k sort.
    rn = F.row_number().over(Window.orderBy(*order))
    return top.select(rn.alias("rn"), "symbol", F.to_date("timestamp").alias("date"), "r",
                      (F.col("r") * 100).alias("return_pct"), "close")


def event_context(daily: DataFrame, threshold: float = 0.03, days: int = 5) -> DataFrame:
    """Bars of the same symbol within `days` calendar days of each large move, both sides inclusive.

    The interval join is an equi-join: each event is expanded to its 2*days+1
    calendar dates and joined on (symbol, date).
    """
    bars = daily.select("symbol", F.to_date("timestamp").alias("bar_date"), "close", "r")
    events = (daily.where(F.abs("r") > threshold)
              .select("symbol", F.to_date("timestamp").alias("event_date"), F.col("r").alias("event_return"))
              .withColumn("day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
              .withColumn("bar_date", F.date_add("event_date", F.col("day_offset"))))
    return events.join(bars, ["symbol", "bar_date"], "inner").select(
        "symbol", "event_date", "event_return", "bar_date", F.col("day_offset").cast("int"), "close", "r")


def volume_spikes(daily: DataFrame, factor: float = 2.0, k: int = 20) -> DataFrame:
    """Bars with volume above `factor` times the symbol's mean volume, largest first, top k."""
    avg = daily.groupBy("symbol").agg(F.avg("volume").alias("avg_volume"))
    cand = daily.join(avg, "symbol").where(F.col("volume") > factor * F.col("avg_volume"))
    order = [F.col("volume").desc(), F.col("symbol").asc(), F.col("timestamp").asc()]
    top = cand.orderBy(*order).limit(k)
    rn = F.row_number().over(Window.orderBy(*order))
    return top.select(rn.alias("rn"), "symbol", "timestamp", "volume", "avg_volume",
                      (F.col("volume") / F.col("avg_volume")).alias("ratio"))
