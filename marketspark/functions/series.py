"""Ordered-series helpers that never put a whole series into one task.

A bar series (one symbol and timeframe) can be long, and one symbol may hold a
large share of a table. Instead of a window partitioned by the series key, the
helpers here work on bounded slices:

* `sequence` numbers each series and finds each row's predecessor. Windows run
  per (series, time bucket); a small per-bucket summary (row count and last
  value, one row per bucket) is stitched across buckets with a window over the
  summary and joined back on the bucket key.
* `framed` prepares rows for sliding frames of a fixed number of rows. Rows are
  cut into blocks of consecutive positions and each block gets copies of the
  few neighbouring rows its frames reach into, so a window partitioned by
  (series, block) is exact for the block's own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 2048


def time_bucket(ts: Column | str, timeframe: Column | str | None = None) -> Column:
    """A bounded slice of a series: calendar year for daily bars, month for hourly, day otherwise."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if timeframe is None:
        return F.date_trunc("year", ts)
    tf = F.col(timeframe) if isinstance(timeframe, str) else timeframe
    return (F.when(tf == "1day", F.date_trunc("year", ts))
            .when(tf == "1hour", F.date_trunc("month", ts))
            .otherwise(F.date_trunc("day", ts)))


def sequence(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
             carry: Sequence[str] = (), pos: str = "pos", length: str | None = "n") -> DataFrame:
    """Add each row's 1-based position in its series, the series length and `prev_<c>` for `carry`.

    `order` must be unique within a series. The previous row of the first row of a
    bucket is the last row of the nearest earlier non-empty bucket.
    """
    keys = list(keys)
    b = "_bucket"
    data = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(order)
    data = data.withColumn("_pos_in", F.row_number().over(w))
    for c in carry:
        data = data.withColumn(f"_lag_{c}", F.lag(c).over(w))

    last = F.max(F.struct(F.col(order).alias("o"), *[F.col(c).alias(c) for c in carry]))
    summary = data.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_cnt"), last.alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(b)
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summary = summary.withColumn("_prev_last", F.lag("_last").over(ws))
    if length:
        summary = summary.withColumn("_len", F.sum("_cnt").over(Window.partitionBy(*keys)))
    summary = summary.drop("_cnt", "_last")

    out = data.join(summary, on=[*keys, b], how="inner")
    out = out.withColumn(pos, F.col("_offset") + F.col("_pos_in"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_pos_in") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")))
    if length:
        out = out.withColumnRenamed("_len", length)
    drop = [b, "_pos_in", "_offset", "_prev_last", *[f"_lag_{c}" for c in carry]]
    return out.drop(*drop)


def framed(df: DataFrame, pos: str, before: int, after: int = 0, block: int | None = None) -> DataFrame:
    """Copy rows into position blocks so frames of `before` rows back and `after` ahead stay in one block.

    Adds `_blk` and `_halo`. Partition windows by (series keys, `_blk`), order by `pos`,
    then keep rows where `_halo` is false.
    """
    size = max(block or DEFAULT_BLOCK, before, after, 1)
    p0 = F.col(pos) - 1
    blk = F.floor(p0 / size).cast("long")
    off = p0 - blk * size
    own = F.array(F.struct(blk.alias("b"), F.lit(False).alias("h")))
    nxt = F.when(off >= size - before, F.array(F.struct((blk + 1).alias("b"), F.lit(True).alias("h"))))
    prv = F.when((off < after) & (blk > 0), F.array(F.struct((blk - 1).alias("b"), F.lit(True).alias("h"))))
    empty = F.array().cast("array<struct<b:long,h:boolean>>")
    copies = F.concat(own, F.coalesce(nxt, empty), F.coalesce(prv, empty))
    return (df.withColumn("_copy", F.explode(copies))
              .withColumn("_blk", F.col("_copy.b")).withColumn("_halo", F.col("_copy.h")).drop("_copy"))


def frame_window(keys: Sequence[str], pos: str, before: int, after: int = 0):
    """Window over a framed DataFrame: rows from `before` back to `after` ahead in one series."""
    return Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(-before, after)


def block_window(keys: Sequence[str], pos: str):
    return Window.partitionBy(*keys, "_blk").orderBy(pos)


def unframe(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_halo")).drop("_blk", "_halo")
