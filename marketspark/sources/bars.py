"""Cleaning of landed bar rows into de-duplicated bar series.

Two views are used throughout:

* canonical bars: every timeframe, symbol trimmed and upper-cased, timeframe
  trimmed and lower-cased, NaN read as NULL, one row per (symbol, timeframe,
  timestamp) - the row loaded first (earliest `inserted_at`, then smallest
  `source_file`) wins;
* daily bars: `1day` rows with a finite close above 0, one per (symbol,
  timestamp) under the same rule, with the simple return `r` against the
  symbol's previous daily close.

De-duplication is an aggregate, so repeated copies of a bar collapse map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.columns import is_finite_positive, nan_to_null, norm_symbol, norm_timeframe
from marketspark.functions.series import sequence, time_bucket
from marketspark.session import materialize

PRICE_COLS = ["open", "high", "low", "close", "adj_close"]
VALUE_COLS = ["open", "high", "low", "close", "adj_close", "volume", "asset_class", "index_membership",
              "data_source"]


def first_loaded(df: DataFrame, keys: list[str], values: list[str],
                 order: tuple[str, ...] = ("inserted_at", "source_file")) -> DataFrame:
    """One row per key: the row with the smallest `order` tuple.

    Rows that tie on `order` (the same file loaded twice, one copy damaged) go to the
    copy with fewer missing values, then to the smallest values, so the choice never
    depends on row order.
    """
    missing = sum((F.col(c).isNull().cast("int") for c in values), F.lit(0))
    picked = F.min(F.struct(*[F.col(c) for c in order], missing.alias("_missing"),
                            *[F.col(c) for c in values])).alias("_w")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col("_w")[c].alias(c) for c in (*order, *values)])


def canonical_bars(raw: DataFrame, timeframe: str | None = None) -> DataFrame:
    """De-duplicated bars of every timeframe (or only `timeframe`), NaN prices as NULL."""
    df = raw.select(
        norm_symbol("symbol").alias("symbol"), norm_timeframe("timeframe").alias("timeframe"), "timestamp",
        *[nan_to_null(c).alias(c) for c in PRICE_COLS], "volume", "asset_class", "index_membership",
        "data_source", "inserted_at", "source_file")
    df = df.where(F.col("symbol").isNotNull() & F.col("timeframe").isNotNull())
    if timeframe is not None:
        df = df.where(F.col("timeframe") == timeframe.strip().lower())
    return first_loaded(df, ["symbol", "timeframe", "timestamp"], VALUE_COLS)


DAILY_COLS = ["open", "high", "low", "close", "volume"]


def daily_bars(raw: DataFrame) -> DataFrame:
    """De-duplicated daily bars with a finite close above 0 (no returns yet).

    Only the columns the daily analytics use are read, so the scan prunes the rest.
    """
    df = raw.where(is_finite_positive("close") & (norm_timeframe("timeframe") == "1day")
                   & F.col("symbol").isNotNull())
    df = df.select(norm_symbol("symbol").alias("symbol"), "timestamp",
                   *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")], "volume",
                   "inserted_at", "source_file")
    return first_loaded(df, ["symbol", "timestamp"], DAILY_COLS)


def daily_series(raw: DataFrame) -> DataFrame:
    """Daily bars with `pos` (1-based position), `n` (bars of the symbol), `prev_close` and `r`.

    r = close / previous daily close - 1, NULL on a symbol's first bar. The de-duplicated
    bars are written once to the shared checkpoint folder: the numbering reads them twice
    (windows per slice and the per-slice summary), and recomputing the de-duplication
    shuffle for the second read would double the costliest step.
    """
    d = materialize(daily_bars(raw))
    d = sequence(d, ["symbol"], "timestamp", time_bucket("timestamp"), carry=["close"])
    return d.withColumn("r", F.col("close") / F.col("prev_close") - 1)


def with_bar_returns(bars: DataFrame, keys=("symbol", "timeframe")) -> DataFrame:
    """Add `returns` and `log_returns` along each series (columns `timestamp`, `close`).

    Both are NULL on the first bar and when either close is NULL or not above 0.
    """
    # The numbering reads its input twice; a written copy keeps upstream de-duplication from running twice.
    s = sequence(materialize(bars), list(keys), "timestamp", time_bucket("timestamp", "timeframe"), carry=["close"],
                 pos="_seq", length=None)
    ok = (F.col("close") > 0) & (F.col("prev_close") > 0)
    ratio = F.col("close") / F.col("prev_close")
    return (s.withColumn("returns", F.when(ok, ratio - 1))
             .withColumn("log_returns", F.when(ok, F.log(ratio)))
             .drop("_seq", "prev_close"))
