"""Analytics jobs over the landed bar table: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding the landed tables as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.operators import events, features, funds as fund_ops, pairs as pair_ops, portfolio, reports, risk
from marketspark.sources.bars import canonical_bars, daily_bars, daily_series, with_bar_returns
from marketspark.session import materialize, run_folder
from marketspark.sources.tables import read_table


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(read_table(spark, data_dir, "bars"))


def _daily_reused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series checkpointed once, for jobs that read it many times."""
    return materialize(_daily(spark, data_dir))


def _canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_bars(read_table(spark, data_dir, "bars"))


# Returns and windows -----------------------------------------------------------------

def with_returns(spark, data_dir):
    bars = _canonical(spark, data_dir).select("symbol", "timeframe", "timestamp", "close")
    return with_bar_returns(bars).select("symbol", "timeframe", "timestamp", "close", "returns", "log_returns")


def rolling_volatility(spark, data_dir, window: int = 20):
    return risk.rolling_volatility(_daily(spark, data_dir), window)


def latest_volatility(spark, data_dir, window: int = 252):
    return risk.latest_volatility(_daily(spark, data_dir), window)


def moving_averages(spark, data_dir, windows=(20, 50)):
    return risk.moving_averages(_daily(spark, data_dir), windows)


def crossover_backtest(spark, data_dir):
    return risk.crossover_backtest(_daily_reused(spark, data_dir))


def rolling_statistics(spark, data_dir, windows=(30, 90, 252)):
    return risk.rolling_statistics(_daily(spark, data_dir), windows)


def last_n_bars(spark, data_dir, n: int = 5, timeframe: str = "1day"):
    return reports.last_n_bars(_canonical(spark, data_dir), n, timeframe)


def lookback_bars(spark, data_dir, as_of="2026-12-31 00:00:00", period="1M", timeframe: str = "1day"):
    return reports.lookback_bars(_canonical(spark, data_dir), as_of, period, timeframe)


# Risk statistics ---------------------------------------------------------------------

def beta(spark, data_dir, benchmark: str = "SPY", min_obs: int = 0):
    return risk.beta(_daily(spark, data_dir), benchmark, min_obs)


def capm(spark, data_dir, benchmark: str = "SPY", min_obs: int = 30):
    return risk.capm(_daily(spark, data_dir), benchmark, min_obs)


def volatility_metrics(spark, data_dir, since=None):
    return risk.volatility_metrics(_daily(spark, data_dir), since)


def symbol_metrics(spark, data_dir, tail: int = 30, min_bars: int = 20):
    return risk.symbol_metrics(_daily(spark, data_dir), tail, min_bars)


def monthly_metrics(spark, data_dir, tail: int = 21, min_bars: int = 20):
    return risk.monthly_metrics(_daily(spark, data_dir), tail, min_bars)


def performance_metrics(spark, data_dir, min_bars: int = 30):
    return risk.performance_metrics(_daily(spark, data_dir), min_bars)


def price_volume_stats(spark, data_dir, since=None):
    return risk.price_volume_stats(_daily(spark, data_dir), since)


def monthly_high_low(spark, data_dir):
    return risk.monthly_high_low(_daily(spark, data_dir))


def return_quantiles_approx(spark, data_dir):
    return risk.return_quantiles_approx(_daily(spark, data_dir))


# Events ------------------------------------------------------------------------------

def significant_events(spark, data_dir, threshold: float = 0.03):
    return events.significant_events(_daily(spark, data_dir), threshold)


def event_study(spark, data_dir, threshold: float = 0.03, span: int = 3, limit=None):
    return events.event_study(_daily(spark, data_dir), threshold, span, limit)


def top_moves(spark, data_dir, k: int = 10):
    return events.top_moves(_daily(spark, data_dir), k)


def event_context(spark, data_dir, threshold: float = 0.03, days: int = 5):
    return events.event_context(_daily(spark, data_dir), threshold, days)


def volume_spikes(spark, data_dir, factor: float = 2.0, k: int = 20):
    return events.volume_spikes(_daily(spark, data_dir), factor, k)


# Pairs -------------------------------------------------------------------------------

def correlation_pairs(spark, data_dir, min_obs: int = 10):
    return pair_ops.correlation_pairs(_daily(spark, data_dir), min_obs)


def high_correlation_pairs(spark, data_dir, threshold: float = 0.8):
    return pair_ops.high_correlation_pairs(_daily(spark, data_dir), threshold)


def correlation_matrix(spark, data_dir, symbols=None, value: str = "returns"):
    return pair_ops.correlation_matrix(_daily(spark, data_dir), symbols, value)


def pair_spread(spark, data_dir, min_obs: int = 30):
    return pair_ops.pair_spread(_daily(spark, data_dir), min_obs)


def pair_half_life(spark, data_dir, min_obs: int = 30):
    return pair_ops.pair_half_life(_daily(spark, data_dir), min_obs)


def pair_signals(spark, data_dir, min_corr=0.7, min_z=1.5, max_half_life=30, min_obs=30):
    return pair_ops.pair_signals(_daily(spark, data_dir), min_corr, min_z, max_half_life, min_obs)


def pair_backtest(spark, data_dir, window: int = 30, min_corr: float = 0.7, min_z: float = 1.5):
    return pair_ops.pair_backtest(_daily(spark, data_dir), window, min_corr, min_z)


def rolling_correlation(spark, data_dir, windows=(30, 90, 252), pairs: list[tuple[str, str]] | None = None):
    """Rolling correlations of all pairs, or only of the given symbol `pairs`, in either order."""
    chosen = pairs and spark.createDataFrame([sorted(p) for p in pairs], "symbol1 string, symbol2 string")
    return pair_ops.rolling_correlation(_daily(spark, data_dir), windows, chosen)


def correlated_pair_prices(spark, data_dir, min_corr: float = 0.9):
    return pair_ops.correlated_pair_prices(_daily(spark, data_dir), min_corr)


# Joined views ------------------------------------------------------------------------

def bars_with_metrics(spark, data_dir, benchmark: str = "SPY"):
    """Daily bars of symbols that have both a beta row and a volatility row, with those metrics."""
    daily = _daily_reused(spark, data_dir)
    b = risk.beta(daily, benchmark).select("symbol", "beta", "r_squared")
    v = risk.volatility_metrics(daily).select("symbol", "annual_volatility_pct", "sharpe_ratio")
    # One row per symbol on both sides; adaptive execution broadcasts them when small.
    return (daily.select("symbol", "timestamp", "close", "volume").join(b, "symbol").join(v, "symbol")
            .select("symbol", "timestamp", "close", "volume", "beta", "r_squared", "annual_volatility_pct",
                    "sharpe_ratio"))


def master_view(spark, data_dir, since="2026-12-01 00:00:00", limit: int = 100, benchmark: str = "SPY"):
    """Recent daily bars with beta, volatility and correlation to the benchmark, newest first."""
    daily = _daily_reused(spark, data_dir)
    b = risk.beta(daily, benchmark).select("symbol", "beta", "r_squared")
    v = risk.volatility_metrics(daily).select("symbol", "annual_volatility_pct", "sharpe_ratio")
    c = pair_ops.correlation_with(daily, benchmark).withColumnRenamed("correlation", "corr_with_spy")
    recent = daily.where(F.col("timestamp") >= F.lit(since).cast("timestamp")).select("symbol", "timestamp", "close",
                                                                                       "volume")
    j = recent.join(b, "symbol", "left").join(v, "symbol", "left").join(c, "symbol", "left")
    order = [F.col("timestamp").desc(), F.col("symbol").asc()]
    top = j.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rn"), "symbol", "timestamp", "close", "volume",
                      "beta", "r_squared", "annual_volatility_pct", "sharpe_ratio", "corr_with_spy")


def screen_symbols(spark, data_dir, max_fee=None, index=None, min_beta=None, max_beta=None, min_r_squared=None,
                   min_sharpe=None, max_volatility=None, benchmark: str = "SPY"):
    """Symbols passing every given bound on fee, index, beta, R squared, Sharpe ratio and volatility."""
    daily = _daily_reused(spark, data_dir)
    syms = daily.select("symbol").distinct()
    b = risk.beta(daily, benchmark).select("symbol", "beta", "r_squared")
    v = risk.volatility_metrics(daily).select("symbol", "annual_volatility_pct", "sharpe_ratio")
    f = fund_ops.clean_funds(read_table(spark, data_dir, "funds")).select("symbol", "expense_ratio", "index_tracked")
    j = syms.join(b, "symbol", "left").join(v, "symbol", "left").join(f, "symbol", "left")
    conds = []
    if max_fee is not None:
        conds.append(F.col("expense_ratio") <= max_fee)
    if index is not None:
        conds.append(F.lower("index_tracked") == index.lower())
    if min_beta is not None:
        conds.append(F.col("beta") >= min_beta)
    if max_beta is not None:
        conds.append(F.col("beta") <= max_beta)
    if min_r_squared is not None:
        conds.append(F.col("r_squared") >= min_r_squared)
    if min_sharpe is not None:
        conds.append(F.col("sharpe_ratio") >= min_sharpe)
    if max_volatility is not None:
        conds.append(F.col("annual_volatility_pct") <= max_volatility)
    for c in conds:
        j = j.where(F.coalesce(c, F.lit(False)))
    return j.select("symbol", "beta", "r_squared", "annual_volatility_pct", "sharpe_ratio", "expense_ratio",
                    "index_tracked")


def analytics_summary(spark, data_dir, benchmark: str = "SPY"):
    """One-row overview: symbols, date range, mean beta and counts of alphas, correlations, signals, events."""
    daily = _daily_reused(spark, data_dir)
    base = daily.agg(F.countDistinct("symbol").alias("symbols"), F.to_date(F.min("timestamp")).alias("first_date"),
                     F.to_date(F.max("timestamp")).alias("last_date"))
    pairs_m = risk.align_with_benchmark(daily, benchmark)
    b = pairs_m.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("r", "m").alias("cov"),
                                      F.var_samp("m").alias("var_m"))
    b = b.where(F.col("n") >= 20).select(
        F.when(F.col("var_m") > 0, F.col("cov") / F.col("var_m")).otherwise(F.lit(0.0)).alias("beta"))
    has_bench = daily.where(F.col("symbol") == benchmark).select(F.lit(1.0).alias("beta")).limit(1)
    avg_beta = b.unionByName(has_bench).agg(F.avg("beta")).scalar()
    alphas = risk.capm(daily, benchmark).agg(F.count_if(F.col("alpha") > 0)).scalar()
    high = pair_ops.high_correlation_pairs(daily).agg(F.count(F.lit(1))).scalar()
    sig = pair_ops.pair_signals(daily).agg(F.count(F.lit(1))).scalar()
    ev = events.significant_events(daily).agg(F.count(F.lit(1))).scalar()
    # Each count is a one-row scalar subquery attached to the one-row base aggregate.
    return base.select(F.col("symbols").cast("long"), "first_date", "last_date", avg_beta.alias("avg_beta"),
                       alphas.cast("long").alias("positive_alphas"), high.cast("long").alias("high_correlations"),
                       sig.cast("long").alias("signals"), ev.cast("long").alias("events"))


def minimum_variance_portfolio(spark, data_dir, benchmark: str = "SPY", window: int = 252):
    """The long-only mix of all current symbols with the least volatility over the last trading year."""
    return portfolio.minimum_variance_portfolio(materialize(daily_bars(read_table(spark, data_dir, "bars"))), benchmark, window)


# Table reports -----------------------------------------------------------------------

def symbol_coverage(spark, data_dir):
    return reports.symbol_coverage(_canonical(spark, data_dir))


def record_counts(spark, data_dir):
    return reports.record_counts(_canonical(spark, data_dir))


def table_summary(spark, data_dir, timeframe=None):
    return reports.table_summary(_canonical(spark, data_dir), timeframe)


def bar_count_leaders(spark, data_dir, k: int = 10):
    return reports.bar_count_leaders(_canonical(spark, data_dir), k)


def latest_market_prices(spark, data_dir, timeframe: str = "1day"):
    return reports.latest_market_prices(_canonical(spark, data_dir), timeframe)


def latest_symbol_prices(spark, data_dir, timeframe: str = "1day", mode: str = "own"):
    return reports.latest_symbol_prices(_canonical(spark, data_dir), timeframe, mode)


def query_bars(spark, data_dir, symbols=None, timeframe=None, start=None, end=None, limit: int = 100):
    return reports.query_bars(_canonical(spark, data_dir), symbols, timeframe, start, end, limit)


def resample_bars(spark, data_dir, source: str = "1min", target: str = "1hour"):
    return reports.resample_bars(_canonical(spark, data_dir), source, target)


# Funds -------------------------------------------------------------------------------

def fund_scorecard(spark, data_dir):
    return fund_ops.fund_scorecard(_daily(spark, data_dir), read_table(spark, data_dir, "funds"))


def index_summary(spark, data_dir):
    return fund_ops.index_summary(fund_scorecard(spark, data_dir))


def cheapest_fund_per_index(spark, data_dir):
    return fund_ops.cheapest_fund_per_index(fund_scorecard(spark, data_dir))


def rank_funds(spark, data_dir):
    m = risk.symbol_metrics(_daily(spark, data_dir))
    return fund_ops.rank_funds(m, read_table(spark, data_dir, "funds"))


def rank_by_type(spark, data_dir, top_stocks: int = 5):
    m = risk.symbol_metrics(_daily(spark, data_dir))
    return fund_ops.rank_by_type(m, read_table(spark, data_dir, "funds"), top_stocks)


# Predictive models -------------------------------------------------------------------

def model_features(spark, data_dir, horizon: int = 5, test_share: float = 0.2):
    """The training table of daily features, labels and splits, written with one folder per split."""
    path = f"{run_folder(spark, 'model_features')}/training"
    rows = features.model_features(_daily(spark, data_dir), horizon, test_share)
    rows.write.partitionBy("split").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def volatility_forecast(spark, data_dir):
    """Forecasts for the held-out dates; their error and that of the last volatility go to the run folder's `errors`."""
    found = materialize(features.volatility_forecast(_daily(spark, data_dir)))
    features.forecast_errors(found).write.json(f"{run_folder(spark, 'volatility_forecast')}/errors")
    return found
