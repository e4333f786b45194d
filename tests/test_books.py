"""Book state against a plain sequential replay of the same decoded updates."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from marketspark.operators import books
from marketspark.session import materialize
from marketspark.sources.tables import read_table


@pytest.fixture(scope="module")
def updates(spark, odd_dir):
    u = books.decode_book_updates(read_table(spark, odd_dir, "messages"), read_table(spark, odd_dir, "symbol_map"))
    return u.cache()


def test_update_intervals(updates):
    tops = books.replay_books(updates, 1)
    got = {r.msg_offset: r.interval_s for r in books.update_intervals(tops).collect()}
    rows = sorted(tops.where("exchange NOT IN ('binance', 'okx')").collect(), key=lambda r: r.msg_offset)
    last, want = {}, {}
    for r in rows:
        k = (r.exchange, r.symbol)
        gap = 0.0 if k not in last else (r.recv_ts - last[k]).total_seconds()
        last[k] = r.recv_ts
        if r.bids and r.asks:
            want[r.msg_offset] = gap
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_spread_quantiles_rank_error(updates):
    quotes = books.book_quotes(updates)
    rows = quotes.where("spread_bps IS NOT NULL").collect()
    by_book = {}
    for r in rows:
        by_book.setdefault((r.exchange, r.symbol), []).append(r.spread_bps)
    for r in books.spread_quantiles_approx(quotes).collect():
        vals = sorted(by_book[(r.exchange, r.symbol)])
        assert r.n == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            # Tied values share one value; some rank inside the tie must be within the error.
            below = sum(1 for x in vals if x < v) / len(vals)
            upto = sum(1 for x in vals if x <= v) / len(vals)
            slack = 0.01 + 1 / len(vals)
            assert below <= p + slack and upto >= p - slack


def test_opening_books_do_not_grow_with_depth(spark):
    """Made-up book to which every update adds ten levels that never change again."""
    level = "struct(cast({} as double) as price, 1D as qty)"
    side = lambda price: F.expr(f"transform(sequence(0, 9), k -> {level.format(price)})")
    updates = spark.range(200).select(
        F.col("id").alias("msg_offset"), F.lit("binance").alias("exchange"), F.lit("A-USD").alias("symbol"),
        F.lit("AUSDT").alias("venue_symbol"), F.col("id").alias("seq"), F.current_timestamp().alias("event_ts"),
        F.current_timestamp().alias("recv_ts"), F.lit(False).alias("is_snapshot"),
        side("5000 - 10 * id - k").alias("bids"), side("6000 + 10 * id + k").alias("asks"))
    opening = books.opening_levels(updates, 10, F.lit(1), F.lit(1))
    # At most one level of each side and earlier chunk, where whole books would be 38,000.
    assert opening.count() <= 2 * sum(range(20))
    tops = books.replay_delta_books(updates, 1, 10).select(F.col("bids")[0].price, F.col("asks")[0].price).distinct().collect()
    assert [tuple(r) for r in tops] == [(5000.0, 6000.0)]


def test_halving_ranges_cover_every_interval_once(spark):
    pairs = spark.range(1, 41).withColumnRenamed("id", "first").crossJoin(spark.range(1, 41).withColumnRenamed("id", "last")).where("first <= last")
    for r in pairs.withColumn("ranges", books.halving_ranges(F.col("first"), F.col("last"))).collect():
        assert sorted(k for x in r.ranges for k in range(x.start, x.stop + 1)) == list(range(r.first, r.last + 1))


def test_last_level_of_a_repeated_price_wins_in_a_snapshot(spark):
    """Made-up snapshots: without a repeated price, with one, and with both signs of zero."""
    sides = [[(2.0, 1.0), (3.0, 1.0)], [(2.0, 1.0), (3.0, 1.0), (2.0, 5.0)], [(0.0, 1.0), (3.0, 1.0), (-0.0, 4.0)], []]
    start = datetime.datetime(2026, 1, 1)
    updates = spark.createDataFrame(
        [(k, "upbit", "A-KRW", "KRW-A", k, start, start, True, levels, levels) for k, levels in enumerate(sides)],
        "msg_offset long, exchange string, symbol string, venue_symbol string, seq long, event_ts timestamp, recv_ts timestamp, "
        f"is_snapshot boolean, bids {books.LEVELS_TYPE}, asks {books.LEVELS_TYPE}")
    got = {r.msg_offset: ([tuple(x) for x in r.bids], [tuple(x) for x in r.asks]) for r in books.replay_books(updates).collect()}
    want = [[(2.0, 1.0), (3.0, 1.0)], [(2.0, 5.0), (3.0, 1.0)], [(0.0, 4.0), (3.0, 1.0)], []]
    assert got == {k: (levels[::-1], levels) for k, levels in enumerate(want)}


@pytest.fixture(scope="module")
def thinning_book(spark):
    """Made-up book of 12 levels a side, of which every later update removes the best."""
    start = datetime.datetime(2026, 1, 1)
    frames = [([(100.0 - k, 1.0) for k in range(12)], [(101.0 + k, 1.0) for k in range(12)])]
    frames += [([(100.0 - k, 0.0)], [(101.0 + k, 0.0)]) for k in range(12)]
    return spark.createDataFrame(
        [(k, "binance", "A-USD", "AUSDT", k, start, start, False, *sides) for k, sides in enumerate(frames)],
        "msg_offset long, exchange string, symbol string, venue_symbol string, seq long, event_ts timestamp, recv_ts timestamp, "
        f"is_snapshot boolean, bids {books.LEVELS_TYPE}, asks {books.LEVELS_TYPE}")


def test_removed_levels_expose_those_behind_them(thinning_book):
    got = {r.msg_offset: ([x.price for x in r.bids], [x.price for x in r.asks]) for r in books.replay_books(thinning_book, 3, 4).collect()}
    assert got == {k: ([100.0 - p for p in range(k, 12)][:3], [101.0 + p for p in range(k, 12)][:3]) for k in range(13)}


def test_cross_venue_quotes_follow_a_thinning_book(thinning_book):
    quotes = books.cross_venue_quotes(books.book_quotes(thinning_book, width=4), width=5).collect()
    got = {r.msg_offset: (r.venues, r.best_bid, r.best_ask) for r in quotes}
    assert got == {k: (1, 100.0 - k, 101.0 + k) for k in range(12)} | {12: (1, None, None)}


def test_replay_writes_only_returned_levels_of_snapshots(thinning_book, monkeypatch):
    """Made-up frames of a venue that sends whole books, the first with 12 levels a side."""
    written = []
    monkeypatch.setattr(books, "materialize", lambda frames: written.append(materialize(frames)) or written[-1])
    snapshots = thinning_book.withColumns({"exchange": F.lit("upbit"), "is_snapshot": F.lit(True)})
    first = books.replay_books(snapshots, 3).where("msg_offset = 0").first()
    assert ([x.price for x in first.bids], [x.price for x in first.asks]) == ([100.0, 99.0, 98.0], [101.0, 102.0, 103.0])
    assert tuple(written[0].agg(F.max(F.size("bids")), F.max(F.size("asks"))).first()) == (3, 3)
