"""Small hand-built inputs with values worked out from the formulas."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from marketspark import schemas
from marketspark.operators import books, events, risk
from marketspark.sources.bars import daily_series

DAYS = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4, 5, 8)]
SPY = [100, 102, 101, 105, 104, 108]
AAA = [50, 52, 51, 55, 53, 57]
LOADED = dt.datetime(2024, 2, 1)


def raw_bars(spark, series: dict[str, list[float]], days=DAYS, extra=()):
    rows = []
    for sym, closes in series.items():
        for d, c in zip(days, closes):
            rows.append((f"etf/{sym}_1day_x_y.csv", sym, "etf", "N/A", "1day", d, float(c), float(c) + 1,
                         float(c) - 1, float(c), None, 1000, "FMP", LOADED))
    rows.extend(extra)
    return spark.createDataFrame(rows, schemas.RAW_BARS)


@pytest.fixture(scope="module")
def daily(spark):
    return daily_series(raw_bars(spark, {"SPY": SPY, "AAA": AAA})).cache()


def test_returns(daily):
    got = [r.r for r in daily.where("symbol = 'SPY'").orderBy("timestamp").collect()]
    want = [None, 0.02, -0.009804, 0.039604, -0.009524, 0.038462]
    assert got[0] is None
    assert got[1:] == pytest.approx(want[1:], abs=1e-6)


def test_beta_and_capm(daily):
    b = risk.beta(daily).where("symbol = 'AAA'").first()
    assert (b.beta, b.correlation, b.r_squared, b.observations) == (
        pytest.approx(2.157214, abs=1e-6), pytest.approx(0.992457, abs=1e-6), pytest.approx(0.984971, abs=1e-6), 5)
    c = risk.capm(daily, min_obs=2).where("symbol = 'AAA'").first()
    assert c.alpha == pytest.approx(-0.006309, abs=1e-6)
    assert c.rmse == pytest.approx(0.005832, abs=1e-6)
    assert c.beta == pytest.approx(b.beta, rel=1e-9)


def test_volatility_metrics(daily):
    v = risk.volatility_metrics(daily).where("symbol = 'SPY'").first()
    assert round(v.annual_volatility_pct, 2) == 38.84
    assert round(v.annual_return_pct, 2) == 396.84
    assert round(v.sharpe_ratio, 2) == 10.22


def test_significant_events(daily):
    ev = events.significant_events(daily).groupBy("symbol", "event_type").count().collect()
    got = {(r.symbol, r.event_type): r["count"] for r in ev}
    assert got == {("SPY", "SPIKE_UP"): 2, ("AAA", "SPIKE_UP"): 3, ("AAA", "SPIKE_DOWN"): 1}


def test_constant_series_gives_nulls(spark):
    d = daily_series(raw_bars(spark, {"SPY": SPY, "FLAT": [10] * 6}))
    b = risk.beta(d).where("symbol = 'FLAT'").first()
    assert b.beta == 0.0 and b.correlation is None and b.r_squared is None
    v = risk.volatility_metrics(d).where("symbol = 'FLAT'").first()
    assert v.sharpe_ratio is None


def test_first_loaded_row_wins_and_nan_close_is_dropped(spark):
    # Made-up repeated loads of one bar: the earlier load wins; a NaN close never enters.
    later = ("b.csv", "SPY", "etf", "N/A", "1day", DAYS[0], 1.0, 1.0, 1.0, 999.0, None, 1, "FMP",
             dt.datetime(2024, 3, 1))
    nan_row = ("a.csv", " spy", "etf", "N/A", "1DAY ", DAYS[1], 1.0, 1.0, 1.0, float("nan"), None, 1, "FMP",
               dt.datetime(2023, 1, 1))
    d = daily_series(raw_bars(spark, {"SPY": SPY}, extra=[later, nan_row]))
    rows = {r.timestamp: r.close for r in d.collect()}
    assert rows[DAYS[0]] == 100.0 and rows[DAYS[1]] == 102.0 and len(rows) == 6


def _frame(offset, bids, asks, snapshot=False):
    return (offset, "binance", "btcusdt", dt.datetime(2026, 12, 30, 13, 0, offset),
            json.dumps({"data": {"E": 1798635600000 + offset, "u": offset, "b": bids, "a": asks}}))


def test_delta_book_quotes(spark):
    # A made-up sequence of depth deltas for one book.
    msgs = spark.createDataFrame([
        _frame(1, [["100", "1"], ["99", "2"]], [["101", "1"], ["102", "3"]]),
        _frame(2, [["100", "0"]], []),
        _frame(3, [], [["101", "0"], ["102", "0"]]),
        _frame(4, [], [["98", "1"]]),
    ], schemas.MESSAGES)
    smap = spark.createDataFrame([("binance", "BTC-USD", "btcusdt")], schemas.SYMBOL_MAP)
    q = books.book_quotes(books.decode_book_updates(msgs, smap)).orderBy("msg_offset").collect()
    got = [(r.best_bid, r.best_ask, r.mid_price, None if r.spread_bps is None else round(r.spread_bps, 6)) for r in q]
    assert got == [(100.0, 101.0, 100.5, 99.502488), (99.0, 101.0, 100.0, 200.0), (99.0, None, None, None),
                   (99.0, 98.0, 98.5, -101.522843)]
    assert q[0].base == "BTC" and q[0].quote == "USDT" and q[0].region == "GLOBAL"


def test_symbol_spellings(spark):
    cases = [("upbit", "KRW-BTC", "BTC", "KRW", "BTC-KRW", "KR"), ("bithumb", "BTC_KRW", "BTC", "KRW", "BTC-KRW", "KR"),
             ("coinone", "btc-krw", "BTC", "KRW", "BTC-KRW", "KR"), ("korbit", "btc_krw", "BTC", "KRW", "BTC-KRW", "KR"),
             ("binance", "btcusdt", "BTC", "USDT", "BTC-USD", "GLOBAL"), ("okx", "BTC-USDT", "BTC", "USDT", "BTC-USD", "GLOBAL"),
             ("bybit", "BTCUSDT", "BTC", "USDT", "BTC-USD", "GLOBAL"), ("okx", "a-b-c", "a-b-c", "", "a-b-c", "GLOBAL")]
    smap = spark.createDataFrame([(c[0], "X", c[1]) for c in cases], schemas.SYMBOL_MAP)
    msgs = spark.createDataFrame([], schemas.MESSAGES)
    got = {(r.exchange, r.venue_symbol): (r.base, r.quote, r.symbol, r.region)
           for r in books.normalize_symbols(smap, msgs).collect()}
    for ex, vs, *want in cases:
        assert got[(ex, vs)] == tuple(want)


def test_unparsable_frames_never_fail(spark):
    # Made-up broken and control frames.
    msgs = spark.createDataFrame([
        (1, "binance", "btcusdt", dt.datetime(2026, 12, 30), '{"data": {"b": [["1", "2"'),
        (2, "bybit", "BTCUSDT", dt.datetime(2026, 12, 30), '{"op": "pong"}'),
        (3, "okx", None, dt.datetime(2026, 12, 30), '{"event": "subscribe", "arg": {"channel": "books5"}}'),
        (4, "upbit", None, dt.datetime(2026, 12, 30), 'not json'),
    ], schemas.MESSAGES)
    assert books.decode_frames(msgs).count() == 0


def test_map_spellings_normalise_to_map_symbols(spark, small_dir):
    from marketspark.sources.tables import read_table

    smap = read_table(spark, small_dir, "symbol_map")
    norm = books.normalize_symbols(smap, spark.createDataFrame([], schemas.MESSAGES))
    joined = smap.join(norm.withColumnRenamed("symbol", "unified"), ["exchange", "venue_symbol"])
    rows = joined.collect()
    assert len(rows) == smap.count()
    assert all(r.unified == r.symbol for r in rows)
