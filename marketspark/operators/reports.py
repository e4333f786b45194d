"""Bar-table reports: coverage, counts, summaries, latest prices, ad-hoc queries and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OHLCV = ["open", "high", "low", "close", "volume"]

PERIOD_DAYS = {"1M": 30, "3M": 90, "1Y": 365, "5Y": 1825}


def normalize_asset_class(c="asset_class"):
    """Lower-cased class; NULL or 'n/a' in any case becomes 'N/A'."""
    low = F.lower(F.col(c))
    return F.when(low.isNull() | (low == "n/a"), F.lit("N/A")).otherwise(low)


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Bar count, first and last time and whole-day span per symbol and timeframe."""
    agg = bars.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    span = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(86_400_000_000)).cast("int")
    return agg.withColumn("span_days", span)


def record_counts(bars: DataFrame) -> DataFrame:
    """Counts in total, by asset class, by timeframe and by symbol and timeframe, in one pass."""
    b = bars.select("symbol", "timeframe", normalize_asset_class().alias("asset_class"))
    g = (b.groupingSets([(), ("asset_class",), ("timeframe",), ("symbol", "timeframe")],
                        "asset_class", "timeframe", "symbol")
         .agg(F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_gid")))
    # grouping_id bits follow (asset_class, timeframe, symbol); a set bit means "not grouped".
    level = (F.when(F.col("_gid") == 7, "total").when(F.col("_gid") == 3, "asset_class")
             .when(F.col("_gid") == 5, "timeframe").otherwise("symbol_timeframe"))
    return g.select(level.alias("level"), "asset_class", "timeframe", "symbol", "records")


def table_summary(bars: DataFrame, timeframe: str | None = None) -> DataFrame:
    """Row count, distinct symbols with their sorted list and overall time range, as one row."""
    b = bars if timeframe is None else bars.where(F.col("timeframe") == timeframe.strip().lower())
    # The distinct symbol list is bounded by the symbol universe, not by rows.
    syms = b.select("symbol").distinct()
    counts = b.agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"),
                   F.max("timestamp").alias("last_ts"))
    n_syms = syms.agg(F.count(F.lit(1))).scalar()
    lst = syms.agg(F.coalesce(F.sort_array(F.collect_list("symbol")), F.array().cast("array<string>"))).scalar()
    return counts.select("rows", n_syms.alias("symbols"), lst.alias("symbol_list"), "first_ts", "last_ts")


def bar_count_leaders(bars: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the most bars over all timeframes, ties by symbol."""
    counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("symbol").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rn"), "symbol", "records")


def latest_market_prices(bars: DataFrame, timeframe: str = "1day") -> DataFrame:
    """Bars stamped at the latest time present anywhere in the timeframe."""
    b = bars.where(F.col("timeframe") == timeframe)
    latest = b.agg(F.max("timestamp").alias("timestamp"))
    return b.join(latest, "timestamp", "left_semi").select("symbol", "timestamp", *OHLCV)


def latest_symbol_prices(bars: DataFrame, timeframe: str = "1day", mode: str = "own") -> DataFrame:
    """Each symbol's last bar (`own`), or every bar stamped at any symbol's last time (`any`)."""
    b = bars.where(F.col("timeframe") == timeframe)
    if mode == "own":
        last = b.groupBy("symbol").agg(F.max(F.struct("timestamp", *OHLCV)).alias("_l"))
        return last.select("symbol", *[F.col("_l")[c].alias(c) for c in ["timestamp", *OHLCV]])
    if mode == "any":
        lasts = b.groupBy("symbol").agg(F.max("timestamp").alias("timestamp")).select("timestamp").distinct()
        return b.join(lasts, "timestamp", "left_semi").select("symbol", "timestamp", *OHLCV)
    raise ValueError("mode must be 'own' or 'any'")


def query_bars(bars: DataFrame, symbols=None, timeframe=None, start=None, end=None, limit: int = 100) -> DataFrame:
    """Optional symbol list, timeframe and inclusive time bounds; newest first, first `limit` rows."""
    b = bars
    if symbols is not None:
        b = b.where(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    if timeframe is not None:
        b = b.where(F.col("timeframe") == timeframe.strip().lower())
    if start is not None:
        b = b.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        b = b.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    order = [F.col("timestamp").desc(), F.col("symbol").asc(), F.col("timeframe").asc()]
    top = b.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rn"), "symbol", "timeframe",
                      "timestamp", *OHLCV)


def lookback_bars(bars: DataFrame, as_of, period="1M", timeframe: str = "1day") -> DataFrame:
    """Bars of the timeframe with as_of - period <= timestamp <= as_of."""
    days = PERIOD_DAYS[period] if isinstance(period, str) and period in PERIOD_DAYS else int(period)
    t1 = F.lit(as_of).cast("timestamp")
    t0 = t1 - F.make_dt_interval(F.lit(days))
    return (bars.where((F.col("timeframe") == timeframe) & (F.col("timestamp") >= t0) & (F.col("timestamp") <= t1))
            .select("symbol", "timestamp", *OHLCV))


def last_n_bars(bars: DataFrame, n: int = 5, timeframe: str = "1day") -> DataFrame:
    """The latest n bars of every symbol in the timeframe (rn 1 is the latest).

    The `row_number() <= n` filter lets Spark keep only n rows per symbol in each
    task before the shuffle (window group limit), so long series never move whole.
    """
    b = bars.where(F.col("timeframe") == timeframe)
    rn = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("timestamp").desc()))
    return b.withColumn("rn", rn).where(F.col("rn") <= n).select(
        "symbol", F.col("rn").cast("int"), "timestamp", *OHLCV)


BUCKET_UNIT = {"1hour": "hour", "1day": "day"}


def resample_bars(bars: DataFrame, source: str = "1min", target: str = "1hour") -> DataFrame:
    """Downsample: first open, highest high, lowest low, last close, summed volume per UTC bucket."""
    unit = BUCKET_UNIT[target]
    b = bars.where(F.col("timeframe") == source).withColumn("_bucket", F.date_trunc(unit, "timestamp"))
    agg = b.groupBy("symbol", "_bucket").agg(
        F.min(F.struct("timestamp", "open"))["open"].alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max(F.struct("timestamp", "close"))["close"].alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))
    return agg.select("symbol", F.lit(target).alias("timeframe"), F.col("_bucket").alias("timestamp"),
                      "open", "high", "low", "close", F.col("volume").cast("long"), "bars")


def top_k(df: DataFrame, by, k: int, ascending: bool = False, tie_break=("symbol",)) -> DataFrame:
    """Leaderboard: the k rows with the largest (or smallest) `by`, ties broken by `tie_break`, with rn."""
    key = F.col(by) if isinstance(by, str) else by
    order = [key.asc_nulls_last() if ascending else key.desc_nulls_last(), *[F.col(c).asc() for c in tie_break]]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rn"), *df.columns)
