"""Joined views, screens and the correlation matrix against direct computations.

Betas, volatilities and symbol metrics come from SQL, so no value passes through the code under test.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketspark.plans import analytics, analytics_sql
from marketspark.sources.bars import daily_series
from marketspark.sources.tables import read_table
from tests.helpers import assert_same_rows, duck

SINCE = "2026-12-01 00:00:00"


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sql_rows(data_dir, query, *columns):
    """symbol -> the named columns of a reference query."""
    found = duck(data_dir).execute(query)
    names = [c[0] for c in found.description]
    rows = [dict(zip(names, row)) for row in found.fetchall()]
    return {row["symbol"]: tuple(row[c] for c in columns) for row in rows}


def betas(data_dir):
    return sql_rows(data_dir, analytics_sql.BETA_SQL, "beta", "r_squared")


def volatilities(data_dir):
    return sql_rows(data_dir, analytics_sql.VOLATILITY_METRICS_SQL, "annual_volatility_pct", "sharpe_ratio")


def funds_of(spark, data_dir):
    return {r.symbol.strip().upper(): r for r in read_table(spark, data_dir, "funds").collect()}


def returns_by_symbol(daily):
    found: dict[str, dict] = {}
    last = {}
    for r in sorted(daily, key=lambda r: (r.symbol, r.timestamp)):
        days = found.setdefault(r.symbol, {})
        if r.symbol in last:
            days[r.timestamp] = r.close / last[r.symbol] - 1
        last[r.symbol] = r.close
    return found


def correlation(x, y):
    shared = sorted(x.keys() & y.keys())
    a, b = (np.array([s[t] for t in shared]) for s in (x, y))
    if len(shared) < 2 or not a.std() or not b.std():
        return None, len(shared)
    return float(np.corrcoef(a, b)[0, 1]), len(shared)


def test_correlation_matrix(spark, data_dir):
    series = returns_by_symbol(daily_series(read_table(spark, data_dir, "bars")).collect())
    want = [(a, b, *correlation(series[a], series[b])) for a in series for b in series]
    assert_same_rows(analytics.correlation_matrix(spark, data_dir).collect(), want, rel=1e-7)


def test_bars_with_metrics(spark, data_dir):
    beta, volatility = betas(data_dir), volatilities(data_dir)
    want = [(r.symbol, r.timestamp, r.close, r.volume, *beta[r.symbol], *volatility[r.symbol])
            for r in daily_series(read_table(spark, data_dir, "bars")).collect() if r.symbol in beta and r.symbol in volatility]
    assert_same_rows(analytics.bars_with_metrics(spark, data_dir).collect(), want, rel=1e-7)


def test_master_view(spark, data_dir):
    daily = daily_series(read_table(spark, data_dir, "bars")).collect()
    beta, volatility = betas(data_dir), volatilities(data_dir)
    found = duck(data_dir).execute(analytics_sql.CORRELATION_PAIRS_SQL)
    names = [c[0] for c in found.description]
    pairs = [dict(zip(names, row)) for row in found.fetchall()]
    with_spy = {({p["symbol1"], p["symbol2"]} - {"SPY"}).pop(): p["correlation"]
                for p in pairs if "SPY" in (p["symbol1"], p["symbol2"])}
    recent = [r for r in daily if str(r.timestamp) >= SINCE]
    recent.sort(key=lambda r: (-r.timestamp.timestamp(), r.symbol))
    want = [(n, r.symbol, r.timestamp, r.close, r.volume, *beta.get(r.symbol, (None, None)),
             *volatility.get(r.symbol, (None, None)), with_spy.get(r.symbol)) for n, r in enumerate(recent[:40], 1)]
    assert_same_rows(analytics.master_view(spark, data_dir, since=SINCE, limit=40).collect(), want, rel=1e-7)


def test_screen_symbols(spark, data_dir):
    symbols = {r.symbol for r in daily_series(read_table(spark, data_dir, "bars")).select("symbol").distinct().collect()}
    beta, volatility, funds = betas(data_dir), volatilities(data_dir), funds_of(spark, data_dir)
    rows = []
    for s in symbols:
        fund = funds.get(s)
        rows.append((s, *beta.get(s, (None, None)), *volatility.get(s, (None, None)),
                     fund and fund.expense_ratio, fund and fund.index_tracked))
    assert_same_rows(analytics.screen_symbols(spark, data_dir).collect(), rows, rel=1e-7)
    known = sorted(r[3] for r in rows if r[3] is not None)
    bound = (known[len(known) // 2 - 1] + known[len(known) // 2]) / 2
    calm = [r for r in rows if r[3] is not None and r[3] <= bound and r[1] is not None and r[1] >= 0.2]
    assert_same_rows(analytics.screen_symbols(spark, data_dir, max_volatility=bound, min_beta=0.2).collect(), calm, rel=1e-7)
    cheap = [r for r in rows if r[5] is not None and r[5] <= 0.2 and (r[6] or "").lower() == "s&p 500"]
    assert_same_rows(analytics.screen_symbols(spark, data_dir, max_fee=0.2, index="s&p 500").collect(), cheap, rel=1e-7)


def test_rank_by_type(spark, data_dir):
    metrics = sql_rows(data_dir, analytics_sql.SYMBOL_METRICS_SQL, "volatility_pct", "volatility_30d_pct")
    funds = funds_of(spark, data_dir)
    known = {s: m for s, m in metrics.items() if m[0] is not None}
    fee = lambda s: math.inf if funds[s].expense_ratio is None else funds[s].expense_ratio
    etfs = sorted((s for s in known if s in funds), key=lambda s: (-known[s][0], fee(s), s))
    stocks = sorted((s for s in known if s not in funds), key=lambda s: (-known[s][0], s))[:5]
    want = [("ETF", n, s, *known[s], funds[s].expense_ratio) for n, s in enumerate(etfs, 1)]
    want += [("Stock", n, s, *known[s], None) for n, s in enumerate(stocks, 1)]
    assert_same_rows(analytics.rank_by_type(spark, data_dir).collect(), want, rel=1e-7)
