"""The least-variance portfolio against another solver, and cross-venue quotes against a sequential fold."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketspark.operators import books, portfolio
from marketspark.plans import analytics
from marketspark.session import materialize
from marketspark.sources.bars import daily_bars
from marketspark.sources.tables import read_table


def returns_by_hand(bars: pd.DataFrame, benchmark: str, window: int) -> pd.DataFrame:
    """Returns of every current symbol between the benchmark's last dates, by reindexing a price table."""
    prices = bars.pivot(index="timestamp", columns="symbol", values="close").sort_index()
    dates = prices.index[prices[benchmark].notna()][-window - 1:]
    current = prices.loc[dates[-1]].notna()
    prices = prices.ffill().loc[dates, current]
    prices = prices.loc[:, prices.iloc[0].notna()]
    returns = (prices / prices.shift() - 1).iloc[1:]
    return returns.loc[:, returns.max() > returns.min()]


def least_volatility(returns: np.ndarray) -> float:
    """Least standard deviation of a long-only mix, by moving weight between two columns at a time."""
    cov = np.cov(returns, rowvar=False)
    w = np.full(len(cov), 1 / len(cov))
    for _ in range(200_000):
        g = cov @ w
        to, held = g.argmin(), np.flatnonzero(w > 0)
        of = held[g[held].argmax()]
        if g[of] - g[to] < 1e-9 * (w @ g):
            break
        step = min(w[of], (g[of] - g[to]) / (cov[of, of] + cov[to, to] - 2 * cov[of, to]))
        w[of], w[to] = w[of] - step, w[to] + step
    return float(np.sqrt(w @ cov @ w))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_landed_bars(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = daily_bars(read_table(spark, data_dir, "bars")).select("symbol", "timestamp", "close").toPandas()
    returns = returns_by_hand(bars, "SPY", 252)
    got = analytics.minimum_variance_portfolio(spark, data_dir).toPandas().set_index("symbol")
    assert set(got.index) == set(returns.columns) and (got.weight >= 0).all() and abs(got.weight.sum() - 1) < 1e-9
    mix = returns.to_numpy() @ got.weight[returns.columns].to_numpy()
    volatility = mix.std(ddof=1) * np.sqrt(252) * 100
    assert np.allclose(got.portfolio_volatility_pct, volatility)
    assert np.allclose(got.portfolio_sharpe, mix.mean() / mix.std(ddof=1) * np.sqrt(252))
    assert volatility <= 1.001 * least_volatility(returns.to_numpy()) * np.sqrt(252) * 100


def test_more_symbols_than_join_at_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    days = pd.bdate_range("2025-01-01", periods=80)
    market = rng.standard_normal(80) * 0.01
    rows = []
    for k in range(150):
        price = 100 * np.cumprod(1 + market * rng.uniform(0, 1.5) + rng.standard_normal(80) * rng.uniform(0.004, 0.02))
        rows += [(f"S{k}", d, float(p)) for d, p in zip(days.to_pydatetime(), price) if rng.random() < 0.9 or d in (days[0], days[-1]) or k == 0]
    monkeypatch.setattr(portfolio, "JOINING", 5)
    got = portfolio.minimum_variance_portfolio(spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double"), "S0", 60).toPandas()
    best = least_volatility(returns_by_hand(pd.DataFrame(rows, columns=["symbol", "timestamp", "close"]), "S0", 60).to_numpy())
    assert len(got) == 150 and (got.weight > 0).sum() > 5
    assert got.portfolio_volatility_pct[0] <= 1.001 * best * np.sqrt(252) * 100


def test_too_few_dates(spark):
    daily = spark.createDataFrame([("SPY", datetime(2025, 1, day), float(day)) for day in (1, 2)],
                                  "symbol string, timestamp timestamp, close double")
    assert portfolio.minimum_variance_portfolio(daily).isEmpty()


def test_cross_venue_quotes_against_a_fold(spark, odd_dir):
    quotes = books.book_quotes(books.decode_book_updates(read_table(spark, odd_dir, "messages"), read_table(spark, odd_dir, "symbol_map")))
    # A few quotes get prices that do not count.
    price = lambda c, k: F.when(F.col("msg_offset") % 11 == k, None).when(F.col("msg_offset") % 13 == k, 0.0).otherwise(F.round(c, 0)).alias(c)
    frame = materialize(quotes.select("msg_offset", "symbol", "recv_ts", "exchange", price("best_bid", 1), price("best_ask", 2)))
    rows = frame.toPandas()
    latest, want = {}, {}
    for r in rows.sort_values("msg_offset").itertuples():
        held = latest.setdefault(r.symbol, {})
        held[r.exchange] = (r.best_bid, r.best_ask)
        bid = max(((p, [-ord(c) for c in v], v) for v, (p, _) in held.items() if p > 0), default=(None, None, None))
        ask = min(((p, v) for v, (_, p) in held.items() if p > 0), default=(None, None))
        spread = (ask[0] - bid[0]) / ((ask[0] + bid[0]) / 2) * 10000 if bid[0] and ask[0] else None
        want[r.msg_offset] = (r.symbol, len(held), bid[0], bid[2], *ask, spread)
    assert any(v[1] > 1 for v in want.values())
    for width in (None, 7, 400):
        got = books.cross_venue_quotes(frame, width).drop("recv_ts").collect()
        assert {r.msg_offset: tuple(r)[1:] for r in got} == want and len(got) == len(want)
