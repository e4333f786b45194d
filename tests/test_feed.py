"""Feed monitoring and order costs against plain loops over the same frames and books."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketspark.operators import books, feed
from marketspark.plans import books as jobs
from marketspark.sources.tables import read_table
from tests.helpers import assert_same_rows


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_feed_health_accounts_for_every_frame(spark, odd_dir):
    messages = read_table(spark, odd_dir, "messages")
    frames = sorted(messages.collect(), key=lambda m: m.msg_offset)
    known = {u.msg_offset: u for u in books.decode_book_updates(messages, read_table(spark, odd_dir, "symbol_map")).collect()}
    decoded = {u.msg_offset for u in books.decode_frames(messages).collect() if u.venue_symbol is not None}
    want, last = {}, {}
    for m in frames:
        row = want.setdefault((m.exchange, hour(m.recv_ts)), [0, 0, 0, 0, 0, 0, None, None])
        row[0] += 1
        if m.msg_offset in known:
            u = known[m.msg_offset]
            row[1] += 1
            row[5] += last.get((m.exchange, u.symbol)) == m.payload
            last[m.exchange, u.symbol] = m.payload
            delay = (m.recv_ts - u.event_ts).total_seconds()
            row[7] = delay if row[7] is None else max(row[7], delay)
        else:
            row[2 if m.msg_offset in decoded else 4 if is_json(m.payload) else 3] += 1
    before = {}
    for m in sorted(frames, key=lambda m: m.recv_ts):
        if m.exchange in before:
            row, gap = want[m.exchange, hour(m.recv_ts)], (m.recv_ts - before[m.exchange]).total_seconds()
            row[6] = gap if row[6] is None else max(row[6], gap)
        before[m.exchange] = m.recv_ts
    assert_same_rows(jobs.feed_health(spark, odd_dir).collect(), [(*k, *v) for k, v in want.items()])


def cost(levels, other, amount, sign):
    """Cost in basis points of walking `levels`, or None if they do not fill the order."""
    levels, other = ([(x.price, x.qty) for x in side if x.price > 0 and x.qty > 0] for side in (levels, other))
    if not levels or not other or sum(p * q for p, q in levels) < amount:
        return None
    left, taken = amount, 0.0
    for p, q in levels:
        part = min(q, left / p)
        taken, left = taken + part, left - part * p
        if left <= 0:
            break
    return sign * 10000 * (amount / taken / ((levels[0][0] + other[0][0]) / 2) - 1)


def test_execution_costs_equal_a_walk_along_each_book(spark, odd_dir):
    updates = books.decode_book_updates(read_table(spark, odd_dir, "messages"), read_table(spark, odd_dir, "symbol_map"))
    want = {}
    for r in books.replay_books(updates, jobs.WHOLE_BOOK).collect():
        amount = {"USD": 1000.0, "KRW": 1_000_000.0}.get(r.symbol.rsplit("-", 1)[-1])
        if amount:
            for side, sign, levels, other in (("buy", 1, r.asks, r.bids), ("sell", -1, r.bids, r.asks)):
                want.setdefault((r.exchange, r.symbol, side, hour(r.recv_ts)), []).append(cost(levels, other, amount, sign))
    rows = []
    for key, costs in want.items():
        filled = [c for c in costs if c is not None]
        rows.append((*key, len(costs), len(filled), sum(filled) / len(filled) if filled else None, max(filled, default=None)))
    assert any(r[5] for r in rows)
    assert_same_rows(jobs.execution_costs(spark, odd_dir).collect(), rows, rel=1e-6)


def test_order_takes_the_last_level_in_part(spark):
    book = "array(struct(10D as price, 1D as qty), struct(20D as price, 2D as qty))"
    amounts = {"first": 5.0, "both": 20.0, "all": 50.0, "more": 50.1}
    row = spark.sql(f"select {book} as levels").select(
        *[feed.taken_quantity(F.col("levels"), F.lit(amount)).alias(name) for name, amount in amounts.items()]).first()
    assert row.asDict() == {"first": 0.5, "both": 1.5, "all": 3.0, "more": None}
