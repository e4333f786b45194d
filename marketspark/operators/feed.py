"""Monitoring of the order-book feed, and what orders would have cost on the books it carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions import series
from marketspark.functions.columns import parse_json
from marketspark.operators import books
from marketspark.session import materialize

# Amounts an order is worth, by the currency a symbol ends in.
ORDER_AMOUNTS = {"USD": 1000.0, "KRW": 1_000_000.0}


def hour_of(time: str = "recv_ts") -> Column:
    return F.date_trunc("hour", time).alias("hour")


def seconds_between(earlier: str, later: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def classified_frames(messages: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Every received frame with its `kind`; updates also with their symbol, event time and a digest of the payload.

    Kinds: `update`, `unknown_symbol` (an update of a market that is not subscribed), `unparsable` (not JSON) and `other`.
    """
    updates = books.decode_frames(messages).where("venue_symbol is not null")
    known = books.decode_book_updates(messages, symbol_map).select("msg_offset", "symbol", "event_ts")
    found = updates.select("msg_offset", F.lit(True).alias("decoded")).join(known, "msg_offset", "left")
    is_json = parse_json("payload", "string").isNotNull() | (F.trim("payload") == "null")
    kind = (F.when(F.col("symbol").isNotNull(), "update").when(F.col("decoded"), "unknown_symbol")
            .when(F.coalesce(is_json, F.lit(False)), "other").otherwise("unparsable"))
    return messages.select("msg_offset", "exchange", "recv_ts", "payload").join(found, "msg_offset", "left").select(
        "msg_offset", "exchange", "recv_ts", "symbol", "event_ts", kind.alias("kind"), F.sha2("payload", 256).alias("digest"))


def feed_health(messages: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Frames of each venue and hour by kind, with repeated updates, the longest silence and the worst delay.

    An update is repeated if its payload is that of the book's update before it. A silence counts in the hour in which
    it ends. Both look one row back in minutes of the feed, so a busy venue is spread over many tasks.
    """
    frames = materialize(classified_frames(messages, symbol_map))
    minute = F.date_trunc("minute", "recv_ts")
    updates = series.sequence(frames.where("kind = 'update'"), ["exchange", "symbol"], "msg_offset",
                              F.floor(F.col("msg_offset") / 100_000), carry=["digest"], length=None)
    repeated = updates.where("digest = prev_digest").groupBy("exchange", hour_of()).agg(F.count("*").alias("repeated"))
    gaps = series.sequence(frames.drop("digest"), ["exchange"], "recv_ts", minute, carry=["recv_ts"], length=None)
    kinds = {"updates": "update", "unknown_symbol": "unknown_symbol", "unparsable": "unparsable", "other": "other"}
    counts = gaps.groupBy("exchange", hour_of()).agg(
        F.count("*").alias("frames"), *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()],
        F.max(seconds_between("prev_recv_ts", "recv_ts")).alias("longest_silence_s"),
        F.max(F.when(F.col("kind") == "update", seconds_between("event_ts", "recv_ts"))).alias("worst_delay_s"))
    return counts.join(repeated, ["exchange", "hour"], "left").select(
        "exchange", "hour", "frames", *kinds, F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
        "longest_silence_s", "worst_delay_s")


def taken_quantity(levels: Column, amount: Column) -> Column:
    """Quantity that `amount` buys or sells along `levels`, best first; NULL if they hold less than that."""
    def step(done, level):
        value = level["price"] * level["qty"]
        full = done["value"] + value >= amount
        part = (amount - done["value"]) / level["price"]
        return F.when(done["value"] >= amount, done).otherwise(F.struct(
            F.when(full, amount).otherwise(done["value"] + value).alias("value"),
            (done["qty"] + F.when(full, part).otherwise(level["qty"])).alias("qty")))

    nothing = F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("qty"))
    return F.aggregate(levels, nothing, step, lambda done: F.when(done["value"] >= amount, done["qty"]))


def order_quantities(updates: DataFrame, amounts: dict[str, float] = ORDER_AMOUNTS) -> DataFrame:
    """Best prices after each update of every book, and the quantities that a buy and a sell order take there.

    Only levels with price and quantity above 0 count. Symbols quoted in currencies without an amount are left out.
    """
    amount = F.element_at(F.create_map(*[F.lit(x) for pair in amounts.items() for x in pair]), F.element_at(F.split("symbol", "-"), -1))
    updates = materialize(updates.where(F.col("symbol").contains("-") & amount.isNotNull()))
    is_delta = F.col("exchange").isin(*books.DELTA_VENUES)
    columns = ["exchange", "symbol", "recv_ts", "amount", "best_bid", "best_ask", "buy_qty", "sell_qty"]
    real = lambda side: F.filter(side, lambda x: (x["price"] > 0) & (x["qty"] > 0)).alias(side)
    whole = books.snapshot_tops(updates.where(~is_delta), books.WHOLE_BOOK).select("exchange", "symbol", "recv_ts", amount.alias("amount"), real("bids"), real("asks"))
    whole = whole.withColumns({
        "best_bid": F.get("bids", 0)["price"], "sell_qty": taken_quantity(F.col("bids"), F.col("amount")),
        "best_ask": F.get("asks", 0)["price"], "buy_qty": taken_quantity(F.col("asks"), F.col("amount"))})
    delta = books.without_seeds(books.replay_orders(updates.where(is_delta), amount))
    return whole.select(*columns).unionByName(delta.select(*columns))


def execution_costs(updates: DataFrame, amounts: dict[str, float] = ORDER_AMOUNTS) -> DataFrame:
    """Cost over the mid price, in basis points, of a market order on every book, by side and hour.

    An order fills if both sides have levels and its own side is worth the amount.
    """
    orders = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(sign).alias("sign"), F.col(f"{side}_qty").alias("qty"))
                       for side, sign in (("buy", 1), ("sell", -1))])
    rows = order_quantities(updates, amounts).select(
        "exchange", "symbol", hour_of(), "amount", ((F.col("best_bid") + F.col("best_ask")) / 2).alias("mid"), F.inline(orders))
    cost = F.col("sign") * 10000 * (F.col("amount") / F.col("qty") / F.col("mid") - 1)
    return rows.withColumn("cost", cost).groupBy("exchange", "symbol", "side", "hour").agg(
        F.count("*").alias("updates"), F.count("cost").alias("filled"), F.avg("cost").alias("mean_cost_bps"),
        F.max("cost").alias("worst_cost_bps"))
