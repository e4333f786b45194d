"""Order-book jobs over the landed feed (`messages`) and subscription map (`symbol_map`)."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketspark.operators import books, feed
from marketspark.session import materialize
from marketspark.sources.tables import read_table

REPLAY_COLUMNS = ["msg_offset", "exchange", "symbol", "seq", "event_ts", "recv_ts", "bids", "asks"]
WHOLE_BOOK = books.WHOLE_BOOK


def _updates(spark, data_dir):
    return books.decode_book_updates(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "symbol_map"))


def normalize_symbols(spark, data_dir):
    return books.normalize_symbols(read_table(spark, data_dir, "symbol_map"), read_table(spark, data_dir, "messages"))


def _decoder(exchange):
    def decode(spark, data_dir):
        return books.decode_frames(read_table(spark, data_dir, "messages"), (exchange,))
    decode.__name__ = f"decode_{exchange}_updates"
    decode.__doc__ = f"Decoded book updates of {exchange} frames."
    return decode


decode_binance_updates = _decoder("binance")
decode_okx_updates = _decoder("okx")
decode_bybit_updates = _decoder("bybit")
decode_upbit_updates = _decoder("upbit")
decode_bithumb_updates = _decoder("bithumb")
decode_coinone_updates = _decoder("coinone")
decode_korbit_updates = _decoder("korbit")


def decode_book_updates(spark, data_dir):
    return _updates(spark, data_dir)


def current_books(spark, data_dir):
    return books.current_books(_updates(spark, data_dir))


def replay_books(spark, data_dir, depth: int = 20):
    return books.replay_books(_updates(spark, data_dir), depth).select(*REPLAY_COLUMNS)


def update_intervals(spark, data_dir, exclude=("binance", "okx")):
    """Receipt intervals of two-sided books; excluded venues are never replayed."""
    updates = _updates(spark, data_dir).where(~F.col("exchange").isin(*exclude))
    tops = materialize(books.replay_books(updates, depth=1))
    return books.update_intervals(tops, exclude)


def book_quotes(spark, data_dir):
    """Best bid, ask, mid and spread after every update (the batch form of the live quote stream)."""
    return books.book_quotes(_updates(spark, data_dir))


def cross_venue_quotes(spark, data_dir):
    """Best bid and ask over all venues after every order-book update, to find price gaps between venues."""
    return books.cross_venue_quotes(book_quotes(spark, data_dir))


def spread_quantiles_approx(spark, data_dir):
    return books.spread_quantiles_approx(book_quotes(spark, data_dir))


def feed_health(spark, data_dir):
    """Frames of every venue and hour by kind, with repeats, the longest silence and the worst delay."""
    return feed.feed_health(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "symbol_map"))


def execution_costs(spark, data_dir):
    """What a market order would have cost on every order book, by side and hour."""
    return feed.execution_costs(_updates(spark, data_dir))
