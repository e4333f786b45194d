"""Per-symbol risk and return statistics over daily bar series.

Every operator takes the output of `sources.bars.daily_series` (columns symbol,
timestamp, open, high, low, close, volume, pos, n, prev_close, r) and returns a
DataFrame. Aggregates are grouped by symbol, so Spark combines partial results
map-side; no operator gathers a whole series into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import SQRT_252, TRADING_DAYS, nan_to_null, pearson
from marketspark.functions.rolling_frames import ROLLING_STATS_SCHEMA, make_rolling_stats
from marketspark.functions import series

ANNUAL = SQRT_252 * 100


def align_with_benchmark(daily: DataFrame, benchmark: str = "SPY") -> DataFrame:
    """Each non-benchmark return next to the benchmark's return at the same timestamp (both present).

    The benchmark side has one row per trading day; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    bench = (daily.where((F.col("symbol") == benchmark) & F.col("r").isNotNull())
             .select("timestamp", F.col("r").alias("m")))
    stocks = daily.where((F.col("symbol") != benchmark) & F.col("r").isNotNull())
    return stocks.join(bench, "timestamp", "inner")


def beta(daily: DataFrame, benchmark: str = "SPY", min_obs: int = 0) -> DataFrame:
    """Beta, correlation and R squared of each symbol's daily return against the benchmark's."""
    pairs = align_with_benchmark(daily, benchmark)
    agg = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("r", "m").alias("cov"), F.var_samp("m").alias("var_m"),
        F.stddev_samp("r").alias("sd_r"), F.stddev_samp("m").alias("sd_m"))
    corr = pearson("cov", "sd_r", "sd_m")
    return (agg.where((F.col("n") >= 1) & (F.col("n") >= min_obs))
            .select("symbol",
                    F.when(F.col("var_m") > 0, F.col("cov") / F.col("var_m")).alias("beta"),
                    corr.alias("correlation"), (corr * corr).alias("r_squared"),
                    F.col("n").cast("int").alias("observations")))


def capm(daily: DataFrame, benchmark: str = "SPY", min_obs: int = 30) -> DataFrame:
    """Least-squares fit r = alpha + beta * m per symbol, in one aggregation pass."""
    pairs = align_with_benchmark(daily, benchmark)
    agg = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("r", "m").alias("sxx"), F.regr_sxy("r", "m").alias("sxy"),
        F.regr_syy("r", "m").alias("syy"), F.regr_avgx("r", "m").alias("mx"), F.regr_avgy("r", "m").alias("my"))
    b = F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    out = agg.where(F.col("n") >= min_obs).withColumn("beta", b)
    ss_res = F.greatest(F.col("syy") - F.col("beta") * F.col("sxy"), F.lit(0.0))
    out = out.withColumn("alpha", F.col("my") - F.col("beta") * F.col("mx")).withColumn("ss_res", ss_res)
    return out.select(
        "symbol", "alpha", "beta",
        F.when(F.col("syy") != 0, 1 - F.col("ss_res") / F.col("syy")).otherwise(F.lit(0.0)).alias("r_squared"),
        F.sqrt(F.col("ss_res") / F.col("n")).alias("rmse"),
        (F.col("alpha") * TRADING_DAYS * 100).alias("annual_alpha_pct"),
        F.col("n").cast("int").alias("observations"))


def volatility_metrics(daily: DataFrame, since=None) -> DataFrame:
    """Annualised volatility and mean return in percent, and the Sharpe ratio (no risk-free rate)."""
    d = daily.where(F.col("r").isNotNull())
    if since is not None:
        d = d.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    agg = d.groupBy("symbol").agg(F.count("r").alias("n"), F.stddev_samp("r").alias("sd"), F.avg("r").alias("mu"))
    return agg.select(
        "symbol", (F.col("sd") * ANNUAL).alias("annual_volatility_pct"),
        (F.col("mu") * TRADING_DAYS * 100).alias("annual_return_pct"),
        F.when(F.col("sd") > 0, F.col("mu") / F.col("sd") * SQRT_252).alias("sharpe_ratio"),
        F.col("n").cast("int").alias("observations"))


def _last_close():
    return F.max(F.struct("timestamp", "close"))["close"]


def _first_close():
    return F.min(F.struct("timestamp", "close"))["close"]


def symbol_metrics(daily: DataFrame, tail: int = 30, min_bars: int = 20) -> DataFrame:
    """Volatility over all returns and over the last `tail`, mean volume, last close and range."""
    in_tail = F.col("pos") > F.col("n") - tail
    agg = daily.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_records"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"),
        F.stddev_samp("r").alias("sd"), F.stddev_samp(F.when(in_tail, F.col("r"))).alias("sd_tail"),
        F.avg("volume").alias("avg_vol"), _last_close().alias("last"),
        (F.max("close") - F.min("close")).alias("rng"))
    ok = F.col("total_records") >= min_bars
    vol = F.col("sd") * ANNUAL
    vol_tail = F.when(F.col("total_records") >= tail, F.col("sd_tail") * ANNUAL).otherwise(vol)
    return agg.select(
        "symbol", "total_records", F.to_date("t0").alias("first_date"), F.to_date("t1").alias("last_date"),
        F.when(ok, vol).alias("volatility_pct"), F.when(ok, vol_tail).alias("volatility_30d_pct"),
        F.when(ok, F.col("avg_vol").cast("long")).alias("avg_volume"),
        F.when(ok, F.col("last")).alias("latest_price"), F.when(ok, F.col("rng")).alias("price_range"))


def monthly_metrics(daily: DataFrame, tail: int = 21, min_bars: int = 20) -> DataFrame:
    """Volatility over the last `tail` returns and over all, mean volume, last close, 1-month change."""
    in_tail = F.col("pos") > F.col("n") - tail
    base = F.col("pos") == F.col("n") - 20
    agg = daily.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.stddev_samp(F.when(in_tail, F.col("r"))).alias("sd_tail"),
        F.stddev_samp("r").alias("sd"), F.avg("volume").alias("avg_vol"), _last_close().alias("last"),
        F.max(F.when(base, F.col("close"))).alias("base_close"))
    ok = F.col("bars") >= min_bars
    change = F.when(F.col("bars") > 21, (F.col("last") / F.col("base_close") - 1) * 100).otherwise(F.lit(0.0))
    return agg.select(
        "symbol", "bars", F.when(ok, F.col("sd_tail") * ANNUAL).alias("volatility_monthly_pct"),
        F.when(ok, F.col("sd") * ANNUAL).alias("volatility_annual_pct"),
        F.when(ok, F.col("avg_vol").cast("long")).alias("avg_volume"),
        F.when(ok, F.col("last")).alias("latest_price"), F.when(ok, change).alias("price_change_1m_pct"))


def performance_metrics(daily: DataFrame, min_bars: int = 30) -> DataFrame:
    """Volatility as a fraction, mean volume, high-low range, total return and Sharpe ratio."""
    agg = daily.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.stddev_samp("r").alias("sd"), F.avg("r").alias("mu"),
        F.avg("volume").alias("avg_volume"), (F.max("high") - F.min("low")).alias("price_range"),
        _first_close().alias("first"), _last_close().alias("last"))
    vol = F.col("sd") * SQRT_252
    return agg.where(F.col("bars") >= min_bars).select(
        "symbol", "bars", vol.alias("volatility"), "avg_volume", "price_range",
        ((F.col("last") - F.col("first")) / F.col("first")).alias("total_return"),
        F.when(F.col("sd") > 0, F.col("mu") * TRADING_DAYS / vol).otherwise(F.lit(0.0)).alias("sharpe_ratio"))


def recent_report(daily: DataFrame, last: int = 30) -> DataFrame:
    """Records and date range, with last price, volatility and mean volume over the last `last` bars.

    Returns inside the window only: the oldest bar of the window has none, so at
    most `last - 1` returns enter the volatility.
    """
    in_win = F.col("pos") > F.col("n") - last
    r_in = F.col("pos") > F.col("n") - last + 1
    agg = daily.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"),
        _last_close().alias("last"), F.stddev_samp(F.when(r_in, F.col("r"))).alias("sd"),
        F.avg(F.when(in_win, F.col("volume"))).alias("avg_vol"))
    return agg.select(
        "symbol", "records", F.to_date("t0").alias("first_date"), F.to_date("t1").alias("last_date"),
        F.round("last", 2).alias("latest_price"), F.round(F.col("sd") * ANNUAL, 2).alias("volatility_30d"),
        F.col("avg_vol").cast("long").alias("avg_volume_30d"))


def price_volume_stats(daily: DataFrame, since=None) -> DataFrame:
    """Mean, spread and range of close, volume totals and the annualised deviation of price."""
    d = daily
    if since is not None:
        d = d.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    agg = d.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.avg("close").alias("avg_close"), F.stddev_samp("close").alias("std_close"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.sum("volume").alias("total_volume"), F.avg("volume").alias("avg_volume"))
    return agg.select(
        "symbol", "bars", "avg_close", "std_close", "min_close", "max_close",
        (F.col("max_close") - F.col("min_close")).alias("close_range"), F.col("total_volume").cast("long"),
        "avg_volume", (F.col("std_close") * ANNUAL).alias("close_std_annualized_pct"))


def monthly_high_low(daily: DataFrame) -> DataFrame:
    """Highest high and lowest low per symbol and UTC calendar month."""
    return (daily.groupBy("symbol", F.trunc(F.to_date("timestamp"), "month").alias("month"))
            .agg(F.max("high").alias("month_high"), F.min("low").alias("month_low"),
                 F.count(F.lit(1)).alias("bars")))


def return_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each symbol's returns (rank error about 1/accuracy).

    percentile_approx keeps a mergeable sketch per group, so long histories and hot
    symbols are combined map-side. Each reported value is one of the inputs.
    """
    probs = F.array(*[F.lit(p) for p in (0.01, 0.05, 0.5, 0.95, 0.99)])
    agg = daily.where(F.col("r").isNotNull()).groupBy("symbol").agg(
        F.count("r").alias("n"), F.percentile_approx("r", probs, accuracy).alias("q"))
    return agg.select("symbol", "n", *[F.col("q")[i].alias(name) for i, name in
                                       enumerate(["q01", "q05", "q50", "q95", "q99"])])


def rolling_volatility(daily: DataFrame, window: int = 20) -> DataFrame:
    """Rolling annualised volatility of r over the bar and the `window - 1` before it."""
    f = series.framed(daily.select("symbol", "timestamp", "pos", "r"), "pos", before=window - 1)
    w = series.frame_window(["symbol"], "pos", window - 1)
    f = f.withColumn("_cnt", F.count("r").over(w)).withColumn("_sd", F.stddev_samp("r").over(w))
    out = series.unframe(f)
    return out.select("symbol", "timestamp", "r",
                      F.when(F.col("_cnt") == window, F.col("_sd") * SQRT_252).alias("rolling_volatility"))


def latest_volatility(daily: DataFrame, window: int = 252) -> DataFrame:
    """Rolling volatility at each symbol's latest bar where a full window of returns exists.

    Every daily bar after the first carries a return, so the latest defined frame is
    the one ending at the last bar, and only when the series has more than `window`
    bars. That is a filtered aggregate; no window function is needed.
    """
    in_frame = F.col("pos") > F.col("n") - window
    agg = daily.groupBy("symbol").agg(
        F.count(F.when(in_frame, F.col("r"))).alias("cnt"), F.stddev_samp(F.when(in_frame, F.col("r"))).alias("sd"),
        F.max("timestamp").alias("t1"))
    full = F.col("cnt") == window
    return agg.select("symbol", F.when(full, F.round(F.col("sd") * SQRT_252, 4)).alias("latest_volatility"),
                      F.when(full, F.to_date("t1")).alias("as_of_date"))


def moving_averages(daily: DataFrame, windows=(20, 50)) -> DataFrame:
    """Simple moving averages of close over up to n bars; partial frames at the start count."""
    longest = max(windows)
    f = series.framed(daily.select("symbol", "timestamp", "pos", "close"), "pos", before=longest - 1)
    for n in windows:
        f = f.withColumn(f"sma_{n}", F.avg("close").over(series.frame_window(["symbol"], "pos", n - 1)))
    return series.unframe(f).select("symbol", "timestamp", "close", *[f"sma_{n}" for n in windows])


def crossover_backtest(daily: DataFrame, fast: int = 20, slow: int = 50, block: int | None = None) -> DataFrame:
    """Result per symbol of holding it only after days whose fast average of close lies above the slow one.

    Trading starts with the bar after the `slow`-th. Growth is summed as logarithms per block of positions;
    a summary of each block (growth, highest and lowest point, deepest fall) gives the drawdown of the whole
    history, so no symbol is read by a single task.
    """
    # Two bars more than the slow frame needs, for the signals of the two bars before.
    f = series.framed(daily.select("symbol", "pos", "close", "r"), "pos", before=slow + 1, block=block)
    mean = lambda n: F.avg("close").over(series.frame_window(["symbol"], "pos", n - 1))
    order = series.block_window(["symbol"], "pos")
    f = f.withColumn("_up", mean(fast) - mean(slow) > 1e-9 * mean(slow))
    held = (F.col("pos") > slow) & F.lag("_up").over(order)
    before = (F.col("pos") > slow + 1) & F.lag("_up", 2).over(order)
    f = f.withColumn("held", held).withColumn("entry", held & ~before)
    f = f.where(~F.col("_halo") & (F.col("pos") > slow)).withColumn("g", F.when(F.col("held"), F.col("r")).otherwise(0.0))
    f = f.withColumn("level", F.sum(F.log1p("g")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    f = f.withColumn("fall", F.col("level") - F.greatest(F.lit(0.0), F.max("level").over(
        order.rowsBetween(Window.unboundedPreceding, 0))))
    blocks = f.groupBy("symbol", "_blk").agg(
        F.sum(F.log1p("g")).alias("growth"), F.max("level").alias("top"), F.min("level").alias("low"), F.min("fall").alias("fall"))
    earlier = Window.partitionBy("symbol").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("growth").over(earlier), F.lit(0.0)))
    blocks = blocks.withColumn("peak", F.greatest(F.lit(0.0), F.max(F.col("start") + F.col("top")).over(earlier)))
    falls = blocks.groupBy("symbol").agg(
        F.min(F.least("fall", F.col("start") + F.col("low") - F.col("peak"))).alias("fall"))
    totals = f.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("held").alias("days_held"), F.count_if("entry").alias("entries"),
        F.expm1(F.sum(F.log1p("g"))).alias("strategy_return"), F.expm1(F.sum(F.log1p("r"))).alias("hold_return"),
        F.avg("g").alias("mu"), F.stddev_samp("g").alias("sd"))
    return totals.join(falls, "symbol").select(
        "symbol", "days", "days_held", "entries", "strategy_return", "hold_return",
        F.when(F.col("sd") > 0, F.col("mu") / F.col("sd") * SQRT_252).alias("sharpe_ratio"),
        F.expm1("fall").alias("max_drawdown"))


def rolling_statistics(daily: DataFrame, windows=(30, 90, 252)) -> DataFrame:
    """Full-frame statistics of returns per symbol, bar and window length.

    Mean, sample deviation, Sharpe ratio, 5th percentile (linear interpolation),
    population skewness and excess kurtosis, and the largest drawdown of close
    within the frame. Rows are cut into position blocks with a halo of the previous
    `max(windows) - 1` rows; each block is evaluated with vectorised numpy over its
    matrix of frames (`functions.rolling_frames`), since Spark would re-read every
    long sliding frame row by row.
    """
    longest = max(windows)
    f = series.framed(daily.select("symbol", "timestamp", "pos", "r", "close"), "pos", before=longest - 1)
    out = f.groupBy("symbol", "_blk").applyInPandas(make_rolling_stats(tuple(windows)), ROLLING_STATS_SCHEMA)
    stats = ["mean_return", "std_dev", "sharpe_ratio", "var_95", "skewness", "kurtosis", "max_drawdown"]
    return out.select("symbol", "timestamp", "window_days", *[nan_to_null(c).alias(c) for c in stats])