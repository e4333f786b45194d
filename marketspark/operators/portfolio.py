"""The long-only portfolio of least variance.

The covariance matrix of all symbols is never built. Spark computes every symbol's covariance with the present
portfolio; the few symbols that would lower its variance most join a small problem, which is solved exactly. When no
symbol is left that would, the portfolio is the best one of all symbols.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.session import materialize

TRADING_DAYS = 252
# Symbols that join the small problem in one step, and the gain in volatility (as a share) not worth another step.
JOINING, TOLERANCE = 60, 1e-5
OUTPUT = "symbol string, weight double, portfolio_volatility_pct double, portfolio_sharpe double"


def aligned_returns(daily: DataFrame, benchmark: str, window: int) -> DataFrame | None:
    """(symbol, returns): changes of each symbol's latest close between the benchmark's last window + 1 dates.

    Only symbols with a bar at or before the first date and one on the last, whose returns are not all equal. None if
    the benchmark has under three dates.
    """
    dates = [r.timestamp for r in daily.where(F.col("symbol") == benchmark).select("timestamp").distinct()
             .orderBy(F.desc("timestamp")).limit(window + 1).collect()][::-1]
    if len(dates) < 3:
        return None
    n, time = len(dates), F.col("timestamp")
    # A close counts from the first date at or after it.
    place = F.when(time <= dates[0], 0).otherwise(F.size(F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d < time)))
    closes = (daily.where(time <= dates[-1]).withColumn("place", place).groupBy("symbol", "place")
              .agg(F.max(F.struct("timestamp", "close")).alias("last")))
    closes = closes.groupBy("symbol").agg(F.max("last.timestamp").alias("latest"), F.min("place").alias("earliest"),
                                          F.collect_list("place").alias("places"), F.collect_list("last.close").alias("closes"))

    @F.pandas_udf("array<double>")
    def changes(places: pd.Series, closes: pd.Series) -> pd.Series:
        out = []
        for at, known in zip(places, closes):
            prices, seen = np.zeros(n), np.zeros(n, np.int64)
            prices[at], seen[at] = known, at
            prices = prices[np.maximum.accumulate(seen)]
            out.append(prices[1:] / prices[:-1] - 1)
        return pd.Series(out)

    rows = closes.where((F.col("earliest") == 0) & (F.col("latest") == dates[-1]))
    return (materialize(rows.select("symbol", changes("places", "closes").alias("returns")))
            .where(F.array_min("returns") < F.array_max("returns")))


def least_variance_weights(returns: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Weights, at least 0 with sum 1, of the columns of centred returns whose weighted sum is shortest.

    With a row of ones below the returns and a target of 1 there, this is a least-squares problem without negative
    weights up to a common factor. Columns enter one by one and leave when their weight would turn negative. `start`
    holds weights of an earlier solution, or zeros.
    """
    scale = np.sqrt((returns**2).sum(axis=0).min()) or 1.0
    a = np.vstack([returns / scale, np.ones(returns.shape[1])])
    target, last = np.append(np.zeros(len(returns)), 1.0), np.inf
    weights, inside = start.copy(), start > 0
    if not inside.any():
        inside[(returns**2).sum(axis=0).argmin()] = True
    while True:
        while inside.any():
            best = np.zeros_like(weights)
            best[inside] = np.linalg.lstsq(a[:, inside], target, rcond=None)[0]
            low = inside & (best <= 0)
            if not low.any():
                break
            # Move towards the best weights until the first one reaches 0, and leave that column out.
            steps = np.where(low, weights / np.maximum(weights - best, 1e-300), np.inf)
            weights = np.maximum(weights + steps.min() * (best - weights), 0)
            inside &= weights > 0
            inside[steps.argmin()], weights[steps.argmin()] = False, 0
        length = ((a @ best - target) ** 2).sum()
        if length >= last * (1 - 1e-12):
            break
        weights, last = best, length
        gain = np.where(inside, 0, a.T @ (target - a @ weights))
        if gain.max() <= 1e-13:
            break
        inside[gain.argmax()] = True
    return weights / weights.sum()


def minimum_variance_portfolio(daily: DataFrame, benchmark: str = "SPY", window: int = 252) -> DataFrame:
    """Weight of every symbol in the long-only mix of least volatility, with its yearly volatility and Sharpe ratio.

    daily has one close above 0 for each symbol and timestamp. The volatility is within TOLERANCE of the least.
    """
    spark = daily.sparkSession
    series = aligned_returns(daily, benchmark, window)
    if series is None:
        return spark.createDataFrame([], OUTPUT)
    mean = F.aggregate("returns", F.lit(0.0), lambda s, x: s + x) / F.size("returns")
    centred = materialize(series.withColumn("mean", mean).withColumn("moves", F.transform("returns", lambda x: x - F.col("mean"))))

    def closest(to: list[float] | None) -> list:
        """The symbols with the least covariance with a portfolio's moves, or with the least variance."""
        other = F.array(*[F.lit(float(x)) for x in to]) if to is not None else F.col("moves")
        product = F.aggregate(F.zip_with("moves", other, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        return centred.select("symbol", "mean", "moves", product.alias("product")).orderBy("product", "symbol").limit(JOINING).collect()

    held, weights, before = {r.symbol: r for r in closest(None)}, {}, math.inf
    if not held:
        return spark.createDataFrame([], OUTPUT)
    while True:
        names = sorted(held)
        moves = np.array([held[s].moves for s in names]).T
        found = least_variance_weights(moves, np.array([weights.get(s, 0.0) for s in names]))
        weights = {s: float(w) for s, w in zip(names, found) if w > 0}
        total = moves @ found
        square = float(total @ total)
        joining = closest(total.tolist())
        # No mix can have a volatility below the present one times this ratio.
        if joining[0]["product"] >= square * (1 - TOLERANCE) or square >= before * (1 - 1e-9):
            break
        before, held = square, {s: held[s] for s in weights} | {r.symbol: r for r in joining}
    deviation = math.sqrt(square / (len(total) - 1))
    average = sum(w * held[s]["mean"] for s, w in weights.items())
    sharpe = average / deviation * math.sqrt(TRADING_DAYS) if deviation else None
    known = spark.createDataFrame(list(weights.items()), "symbol string, weight double")
    return centred.select("symbol").join(F.broadcast(known), "symbol", "left").select(
        "symbol", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.lit(deviation * math.sqrt(TRADING_DAYS) * 100).alias("portfolio_volatility_pct"),
        F.lit(sharpe).cast("double").alias("portfolio_sharpe"))
