"""Scheduled jobs: updates of existing tables, fetch alerts, and reports against direct computations."""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from marketspark.operators import risk
from marketspark.plans import analytics, ingest, jobs
from marketspark.sources.bars import daily_series
from marketspark.sources.results import append_run, read_results
from marketspark.sources.tables import read_table
from tests.helpers import assert_same_rows

PAYLOADS = "payload_id long, symbol string, endpoint string, timeframe string, status_code int, fetched_at timestamp, source string, body string"
ENVELOPE = "historical-price-full"


def envelope(payload_id, symbol, bars, status=200, day=1, endpoint=ENVELOPE, timeframe="1day"):
    """A vendor response made up for the test; `bars` may also be its raw text."""
    body = bars if isinstance(bars, str) or bars is None else json.dumps({"symbol": symbol, "historical": bars})
    return (payload_id, symbol, endpoint, timeframe, status, dt.datetime(2026, 1, day), "FMP", body)


def bar(date, open_=10.0, high=12.0, low=9.0, close=11.0, volume=5):
    return {"date": date, "open": open_, "high": high, "low": low, "close": close, "volume": volume}


def test_validated_update_loads_a_symbol_whole_or_not_at_all(spark, small_dir, tmp_path):
    table = jobs.new_dated_table(spark, small_dir)
    stored = {(r.symbol, r.date): r.close for r in spark.table(table).collect()}
    symbol, known = min(stored)
    payloads = spark.createDataFrame([
        envelope(1, symbol, [bar(str(known)), bar("1999-01-04"), bar("1999-01-05")]),
        envelope(2, symbol, [bar("1999-01-05", close=11.5)], day=2),
        envelope(3, "MIXED", [bar("1999-01-04"), bar("1999-01-05", high=1.0), bar("1999-01-06", close="n/a")]),
        envelope(4, "FAILED", [bar("1999-01-04")], status=500),
    ], PAYLOADS)
    first = {r.symbol: r for r in jobs.update_validated_bars(spark, table, payloads, str(tmp_path / "a")).collect()}
    count = sum(s == symbol for s, _ in stored)
    assert tuple(first[symbol])[1:6] == (3, 0, True, 2, count + 2)
    assert first[symbol].first_date == dt.date(1999, 1, 4)
    assert tuple(first["MIXED"])[1:] == (3, 2, False, 0, 0, None, None)
    assert tuple(first["FAILED"])[1:] == (0, 0, False, 0, 0, None, None)
    rules = {(r.symbol, r.rule) for r in spark.read.json(str(tmp_path / "a" / "rejected")).collect()}
    assert rules == {("MIXED", "high_below_open_close"), ("MIXED", "type")}
    again = jobs.update_validated_bars(spark, table, payloads, str(tmp_path / "b")).collect()
    assert all(r.added == 0 and r.records == first[r.symbol].records for r in again)
    after = {(r.symbol, r.date): r.close for r in spark.table(table).collect()}
    assert after == stored | {(symbol, dt.date(1999, 1, 4)): 11.0, (symbol, dt.date(1999, 1, 5)): 11.0}


def test_second_nightly_run_adds_nothing(spark, odd_dir):
    table = jobs.new_daily_table(spark, odd_dir)
    before = spark.table(table).count()
    first = jobs.nightly_fund_update(spark, odd_dir, days=4000, table=table).collect()
    size = spark.table(table).count()
    second = jobs.nightly_fund_update(spark, odd_dir, days=4000, table=table).collect()
    assert spark.table(table).count() == size >= before
    assert_same_rows(second, first)
    assert sum(r.records for r in first) == size


def test_daily_report_values(spark, odd_dir):
    history: dict[str, list] = {}
    for r in daily_series(read_table(spark, odd_dir, "bars")).orderBy("timestamp").collect():
        history.setdefault(r.symbol, []).append(r)
    want = []
    for symbol, bars in history.items():
        last = bars[-30:]
        returns = [b.close / a.close - 1 for a, b in zip(last, last[1:])]
        volumes = [b.volume for b in last if b.volume is not None]
        want.append((symbol, len(bars), bars[0].timestamp.date(), bars[-1].timestamp.date(), round(last[-1].close, 2),
                     round(statistics.stdev(returns) * math.sqrt(252) * 100, 2) if len(returns) > 1 else None,
                     int(sum(volumes) / len(volumes)) if volumes else None))
    assert_same_rows(jobs.daily_report(spark, odd_dir).collect(), want, rel=2e-4)


def test_analytics_tables_keep_earlier_runs(spark, small_dir, tmp_path):
    first = {r.table: r.rows for r in jobs.analytics_tables_refresh(spark, small_dir, results_dir=str(tmp_path)).collect()}
    second = {r.table: r.rows for r in jobs.analytics_tables_refresh(spark, small_dir, results_dir=str(tmp_path)).collect()}
    assert second == {table: 2 * rows for table, rows in first.items()} and first["beta_results"] > 0


def test_backtest_is_the_same_for_every_block_size(spark, small_dir):
    daily = daily_series(read_table(spark, small_dir, "bars"))
    assert_same_rows(risk.crossover_backtest(daily, 5, 9, block=11).collect(), risk.crossover_backtest(daily, 5, 9).collect())


def test_rolling_correlation_of_chosen_pairs(spark, small_dir):
    every = analytics.rolling_correlation(spark, small_dir).collect()
    a, b = every[0].symbol1, every[0].symbol2
    got = analytics.rolling_correlation(spark, small_dir, pairs=[(b, a)]).collect()
    assert_same_rows(got, [r for r in every if (r.symbol1, r.symbol2) == (a, b)])


def test_failed_run_leaves_no_rows_in_any_table(spark, tmp_path):
    rows = spark.range(3)
    broken = rows.select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    folder = str(tmp_path)
    append_run(spark, folder, {"a": rows, "b": rows}, "monday")
    with pytest.raises(Exception):
        append_run(spark, folder, {"a": rows, "b": broken}, "tuesday")
    assert [read_results(spark, folder, t).count() for t in "ab"] == [3, 3]
    for _ in range(2):
        append_run(spark, folder, {"a": rows, "b": rows}, "tuesday")
        assert [read_results(spark, folder, t).count() for t in "ab"] == [6, 6]


def number(value):
    """A price in a vendor response, quoted or not; None when it is no number."""
    try:
        return None if isinstance(value, bool) else float(value)
    except (TypeError, ValueError):
        return None


def closes_of(spark, data_dir):
    """symbol -> date -> (close, volume) of the daily responses, the first fetched one winning."""
    found: dict[str, dict] = {}
    rows = read_table(spark, data_dir, "payloads").where(F.col("endpoint") == ENVELOPE).collect()
    for p in sorted(rows, key=lambda p: (p.fetched_at, p.payload_id)):
        try:
            bars = json.loads(p.body)["historical"] if p.status_code == 200 else []
        except (TypeError, ValueError, KeyError):
            continue
        for b in bars:
            if number(b.get("close")) is not None:
                volume = number(b.get("volume"))
                found.setdefault(p.symbol.strip().upper(), {}).setdefault(
                    b["date"], (number(b["close"]), None if volume is None else int(volume)))
    return found


def volatility(closes):
    returns = [b / a - 1 for a, b in zip(closes, closes[1:])]
    return statistics.stdev(returns) * math.sqrt(252)


def test_fund_loads_rank_by_volatility_and_keep_a_table_up_to_date(spark, small_dir):
    funds = {r.symbol.strip().upper() for r in read_table(spark, small_dir, "funds").collect()}
    series = {s: [v for _, v in sorted(days.items())] for s, days in closes_of(spark, small_dir).items()}

    daily = jobs.new_daily_table(spark, small_dir)
    got = jobs.fund_profile_load(spark, small_dir, table=daily).collect()
    size = spark.table(daily).count()
    assert_same_rows(jobs.fund_profile_load(spark, small_dir, table=daily).collect(), got)
    assert spark.table(daily).count() == size == spark.table(daily).select("symbol", "timestamp").distinct().count()
    assert {r.symbol for r in got} == funds
    for r in got:
        closes = [c for c, _ in series.get(r.symbol, [])]
        if len(closes) < 20:
            assert r.volatility_annual is None and r.latest_price is None
        else:
            want = volatility(closes), volatility(closes[-31:]), max(closes) - min(closes), closes[-1]
            have = r.volatility_annual, r.volatility_30d, r.price_range, r.latest_price
            assert have == pytest.approx(want, abs=0.0051) and r.total_records == len(closes)

    histories = ingest.new_history_table(spark, small_dir)
    ranked = jobs.fund_metrics_load(spark, small_dir, table=histories).collect()
    assert_same_rows(jobs.fund_metrics_load(spark, small_dir, table=histories).collect(), ranked)
    stocks = {s: volatility([c for c, _ in v]) for s, v in series.items() if s not in funds and len(v) >= 20}
    assert [r.symbol for r in ranked if r.type == "Stock"] == sorted(stocks, key=lambda s: (-round(100 * stocks[s], 2), s))[:5]
    stored = {r.symbol: r["count"] for r in spark.table(histories).groupBy("symbol").count().collect()}
    assert all(stored[s] == len(v) for s, v in series.items())


def test_minute_update_trims_an_existing_table_for_good(spark, odd_dir):
    table = ingest.new_bar_table(spark, "minutes")

    def stored(keep_days):
        jobs.minute_bar_update(spark, odd_dir, keep_days=keep_days, table=table).collect()
        return sorted(tuple(r) for r in spark.table(table).select(*ingest.KEY).collect())

    every = stored(30)
    assert len(set(every)) == len(every)
    recent = [r for r in every if r[1] != "1min" or r[2] >= dt.datetime(2026, 12, 30)]
    assert len(recent) < len(every)
    assert stored(1) == recent
    # A longer period later brings no trimmed bar back.
    assert stored(30) == recent
