"""Order books from multi-venue depth feeds: symbol normalisation, decoding, book state and quotes.

Every venue's frame decoder is a column expression over one `messages` row, so
all seven venues are decoded in a single scan. Book state has two forms:

* `current_books` is an aggregation: the last update of every (book, side,
  price) since the book's last snapshot, fully parallel;
* `replay_books` emits the top of the book after every frame. Snapshot frames
  carry the whole book and need no state. Delta books are replayed in bounded
  chunks of consecutive offsets: what a chunk needs of its opening book is derived
  with aggregations over the preceding chunks, then the chunk is replayed in Python
  (a cogrouped `applyInArrow`), so a busy book is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions import series
from marketspark.functions.book_state import make_order_replayer, make_top_replayer
from marketspark.functions.columns import epoch_ms_to_ts, parse_json, to_long_trunc, to_number
from marketspark.session import materialize, spread_small_input

KOREAN_VENUES = ("upbit", "bithumb", "coinone", "korbit")
DELTA_VENUES = ("binance", "bybit")
VENUES = ("binance", "okx", "bybit", "upbit", "bithumb", "coinone", "korbit")
BOOK = ["exchange", "symbol"]
# As a depth: every level of the book.
WHOLE_BOOK = 2**31 - 1

UPDATE_FIELDS = ["venue_symbol", "event_ts", "seq", "is_snapshot", "bids", "asks"]
UPDATE_COLUMNS = ["msg_offset", "exchange", "venue_symbol", "event_ts", "recv_ts", "seq", "is_snapshot", "bids", "asks"]
LEVELS_TYPE = "array<struct<price:double,qty:double>>"


# Symbols -----------------------------------------------------------------------------

def split_venue_symbol(exchange: Column, venue_symbol: Column) -> Column:
    """struct(base, quote, symbol) for a venue's spelling of a market."""
    s = F.upper(venue_symbol)
    dash, under = F.split(s, "-"), F.split(s, "_")
    two_dash, two_under = F.size(dash) == 2, F.size(under) == 2

    def out(base, quote, sym):
        return F.struct(base.alias("base"), quote.alias("quote"), sym.alias("symbol"))

    def pair(base, quote):
        return out(base, quote, F.concat_ws("-", base, quote))

    usd_base = F.substring(s, 1, F.length(s) - 4)
    fallback = out(venue_symbol, F.lit(""), venue_symbol)
    return (F.when((exchange == "upbit") & two_dash, pair(F.get(dash, 1), F.get(dash, 0)))
            .when(exchange.isin("bithumb", "korbit") & two_under, pair(F.get(under, 0), F.get(under, 1)))
            .when((exchange == "coinone") & two_dash, pair(F.get(dash, 0), F.get(dash, 1)))
            .when(exchange.isin("binance", "bybit") & s.endswith("USDT"),
                  out(usd_base, F.lit("USDT"), F.concat(usd_base, F.lit("-USD"))))
            .when((exchange == "okx") & two_dash & (F.get(dash, 1) == "USDT"),
                  out(F.get(dash, 0), F.lit("USDT"), F.concat(F.get(dash, 0), F.lit("-USD"))))
            .otherwise(fallback))


def region(exchange: Column, quote: Column) -> Column:
    return F.when(exchange.isin(*KOREAN_VENUES) | (quote == "KRW"), "KR").otherwise("GLOBAL")


def normalize_symbols(symbol_map: DataFrame, messages: DataFrame) -> DataFrame:
    """Base, quote, unified symbol and region of every venue spelling seen in the map or the feed."""
    pairs = (symbol_map.select("exchange", "venue_symbol")
             .unionByName(messages.select("exchange", "venue_symbol"))
             .where(F.col("exchange").isNotNull() & F.col("venue_symbol").isNotNull()).distinct())
    p = pairs.withColumn("_s", split_venue_symbol(F.col("exchange"), F.col("venue_symbol")))
    return p.select("exchange", "venue_symbol", F.col("_s.base").alias("base"), F.col("_s.quote").alias("quote"),
                    F.col("_s.symbol").alias("symbol"), region(F.col("exchange"), F.col("_s.quote")).alias("region"))


# Frame decoders ----------------------------------------------------------------------

def _levels(pairs: Column) -> Column:
    """[price, qty, ...] text arrays to typed levels; levels that do not parse are dropped."""
    typed = F.transform(pairs, lambda l: F.struct(to_number(F.get(l, 0)).alias("price"),
                                                  to_number(F.get(l, 1)).alias("qty")))
    return F.filter(typed, lambda l: l["price"].isNotNull() & l["qty"].isNotNull())


def _obj_levels(objs: Column) -> Column:
    typed = F.transform(objs, lambda o: F.struct(to_number(o["price"]).alias("price"), to_number(o["qty"]).alias("qty")))
    return F.filter(typed, lambda l: l["price"].isNotNull() & l["qty"].isNotNull())


def _ts(ms: Column, recv_ts: Column) -> Column:
    return F.coalesce(epoch_ms_to_ts(ms), recv_ts)


def _update(venue_symbol, event_ts, seq, is_snapshot, bids, asks) -> Column:
    return F.struct(venue_symbol.cast("string").alias("venue_symbol"), event_ts.alias("event_ts"),
                    seq.alias("seq"), F.lit(is_snapshot) if isinstance(is_snapshot, bool) else is_snapshot,
                    bids.alias("bids"), asks.alias("asks")).cast(
        f"struct<venue_symbol:string,event_ts:timestamp,seq:bigint,is_snapshot:boolean,"
        f"bids:{LEVELS_TYPE},asks:{LEVELS_TYPE}>")


def _seq(c: Column) -> Column:
    return to_long_trunc(c)


LV = "array<array<string>>"
CO = "array<struct<price:string,qty:string>>"

# The fields each venue's frames are read with (JSON keys match case-sensitively).
FRAME_SCHEMAS = {
    "binance": f"struct<data:struct<E:string,u:string,b:{LV},a:{LV}>>",
    "okx": f"struct<event:string,arg:struct<channel:string,instId:string>,"
           f"data:array<struct<bids:{LV},asks:{LV},ts:string,seqId:string>>>",
    "bybit": f"struct<retCode:string,result:struct<b:{LV},a:{LV},ts:string,u:string>,"
             f"topic:string,data:struct<b:{LV},a:{LV},u:string,t:string>>",
    "upbit": "struct<type:string,code:string,timestamp:string,orderbook_units:"
             "array<struct<ask_price:string,bid_price:string,ask_size:string,bid_size:string>>>",
    "bithumb": f"struct<type:string,content:struct<symbol:string,datetime:string,bids:{LV},asks:{LV}>>",
    "coinone": f"struct<response_type:string,channel:string,topic:struct<quote_currency:string,"
               f"target_currency:string>,data:struct<timestamp:string,bids:{CO},asks:{CO}>>",
    "korbit": f"struct<channel:string,data:struct<timestamp:string,bids:{LV},asks:{LV}>>",
}


def binance_update(j: Column, venue_symbol: Column, recv_ts: Column) -> Column:
    """Depth delta: data.b / data.a, seq data.u, time data.E."""
    d = j["data"]
    ok = d.isNotNull() & d["b"].isNotNull() & d["a"].isNotNull()
    return F.when(ok, _update(venue_symbol, _ts(d["E"], recv_ts), _seq(d["u"]), False, _levels(d["b"]), _levels(d["a"])))


def okx_update(j: Column, payload: Column, recv_ts: Column) -> Column:
    """books5 snapshot from data[0]; frames with an event key, other channels or empty data are skipped."""
    first = F.get(j["data"], 0)
    ok = (j["event"].isNull() & (j["arg"]["channel"] == "books5") & (F.size(j["data"]) > 0)
          & first["bids"].isNotNull() & first["asks"].isNotNull() & ~F.coalesce(F.array_contains(F.json_object_keys(payload), "event"), F.lit(False)))
    return F.when(ok, _update(j["arg"]["instId"], _ts(first["ts"], recv_ts), F.coalesce(_seq(first["seqId"]), F.lit(0)),
                              True, _levels(first["bids"]), _levels(first["asks"])))


def bybit_update(j: Column, venue_symbol: Column, recv_ts: Column) -> Column:
    """REST seed (retCode 0 with result) replaces the book; orderbook.* topics are deltas."""
    r, d = j["result"], j["data"]
    seed_ok = (j["retCode"] == "0") & r.isNotNull() & r["b"].isNotNull() & r["a"].isNotNull()
    delta_ok = j["topic"].startswith("orderbook.") & d.isNotNull() & d["b"].isNotNull() & d["a"].isNotNull()
    delta_ts = _ts(d["t"], recv_ts)
    return (F.when(seed_ok, _update(venue_symbol, _ts(r["ts"], recv_ts), _seq(r["u"]), True, _levels(r["b"]),
                                    _levels(r["a"])))
            .when(delta_ok, _update(venue_symbol, delta_ts,
                                    F.coalesce(_seq(d["u"]), F.unix_millis(delta_ts)), False, _levels(d["b"]),
                                    _levels(d["a"]))))


def upbit_update(j: Column, recv_ts: Column) -> Column:
    """Snapshot of orderbook_units: one bid and one ask per unit, zero or absent prices dropped."""
    units = j["orderbook_units"]

    def side(price, size):
        typed = F.transform(units, lambda u: F.struct(to_number(u[price]).alias("price"), to_number(u[size]).alias("qty")))
        return F.filter(typed, lambda l: l["price"].isNotNull() & (l["price"] != 0) & l["qty"].isNotNull())

    ok = (j["type"] == "orderbook") & units.isNotNull()
    return F.when(ok, _update(j["code"], _ts(j["timestamp"], recv_ts), _seq(j["timestamp"]), True,
                              side("bid_price", "bid_size"), side("ask_price", "ask_size")))


def bithumb_update(j: Column, recv_ts: Column) -> Column:
    c = j["content"]
    ok = (j["type"] == "orderbookdepth") & c.isNotNull() & (F.coalesce(F.length(c["symbol"]), F.lit(0)) > 0) \
        & c["bids"].isNotNull() & c["asks"].isNotNull()
    return F.when(ok, _update(c["symbol"], _ts(c["datetime"], recv_ts), _seq(c["datetime"]), True,
                              _levels(c["bids"]), _levels(c["asks"])))


def coinone_update(j: Column, recv_ts: Column) -> Column:
    t, d = j["topic"], j["data"]
    ok = ((j["response_type"] == "DATA") & (j["channel"] == "ORDERBOOK") & t["target_currency"].isNotNull()
          & t["quote_currency"].isNotNull() & d["bids"].isNotNull() & d["asks"].isNotNull())
    sym = F.concat_ws("-", t["target_currency"], t["quote_currency"])
    return F.when(ok, _update(sym, _ts(d["timestamp"], recv_ts), _seq(d["timestamp"]), True, _obj_levels(d["bids"]),
                              _obj_levels(d["asks"])))


def korbit_update(j: Column, recv_ts: Column) -> Column:
    d = j["data"]
    ok = j["channel"].startswith("orderbook:") & d["bids"].isNotNull() & d["asks"].isNotNull()
    sym = F.substring(j["channel"], len("orderbook:") + 1, 1 << 20)
    return F.when(ok, _update(sym, _ts(d["timestamp"], recv_ts), _seq(d["timestamp"]), True, _levels(d["bids"]),
                              _levels(d["asks"])))


def parse_frames(messages: DataFrame, exchanges=VENUES) -> DataFrame:
    """Parse every frame once, with its venue's schema, into column `j_<venue>` (NULL for other venues)."""
    ex = F.col("exchange")
    return messages.select("msg_offset", "exchange", "venue_symbol", "recv_ts", "payload",
                           *[F.when(ex == v, parse_json("payload", FRAME_SCHEMAS[v])).alias(f"j_{v}")
                             for v in exchanges])


def venue_update(exchanges=VENUES) -> Column:
    """The decoded update of a parsed frame of any venue (NULL when the frame carries none)."""
    ex, vs, ts, payload = F.col("exchange"), F.col("venue_symbol"), F.col("recv_ts"), F.col("payload")
    builders = {
        "binance": lambda j: binance_update(j, vs, ts),
        "okx": lambda j: okx_update(j, payload, ts),
        "bybit": lambda j: bybit_update(j, vs, ts),
        "upbit": lambda j: upbit_update(j, ts),
        "bithumb": lambda j: bithumb_update(j, ts),
        "coinone": lambda j: coinone_update(j, ts),
        "korbit": lambda j: korbit_update(j, ts),
    }
    expr = None
    for v in exchanges:
        branch = builders[v](F.col(f"j_{v}"))
        expr = F.when(ex == v, branch) if expr is None else expr.when(ex == v, branch)
    return expr


def decode_frames(messages: DataFrame, exchanges=VENUES) -> DataFrame:
    """Decoded updates of the given venues, in the common update schema, from one scan."""
    m = parse_frames(spread_small_input(messages.where(F.col("exchange").isin(*exchanges))), exchanges)
    # Frames without an update are dropped by exploding a 0- or 1-element array rather than by a
    # filter, which the optimizer would push below the parse and evaluate once per referenced field.
    u = m.select("msg_offset", "exchange", "recv_ts",
                 F.explode(F.array_compact(F.array(venue_update(exchanges)))).alias("u"))
    return u.select("msg_offset", "exchange", *[F.col(f"u.{c}").alias(c) for c in UPDATE_FIELDS], "recv_ts") \
        .select(*UPDATE_COLUMNS)


def decode_book_updates(messages: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """All venues' updates with the unified symbol; frames of unknown symbols are dropped.

    The subscription map has one row per venue and market. Spark broadcasts it while its size is under the
    session's broadcast threshold.
    """
    sm = (symbol_map.select("exchange", F.upper(F.trim("venue_symbol")).alias("_vs"), "symbol")
          .groupBy("exchange", "_vs").agg(F.min("symbol").alias("symbol")))
    u = decode_frames(messages).withColumn("_vs", F.upper(F.trim("venue_symbol")))
    return u.join(sm, ["exchange", "_vs"], "inner").drop("_vs").select(*UPDATE_COLUMNS, "symbol")


# Book state --------------------------------------------------------------------------

def level_events(updates: DataFrame) -> DataFrame:
    """One row per level of every update: book, side, price, qty, offset, position and snapshot flag."""
    sides = F.array(F.struct(F.lit("bid").alias("side"), F.col("bids").alias("levels")),
                    F.struct(F.lit("ask").alias("side"), F.col("asks").alias("levels")))
    e = updates.select(*BOOK, "msg_offset", "is_snapshot", F.explode(sides).alias("s"))
    e = e.select(*BOOK, "msg_offset", "is_snapshot", F.col("s.side").alias("side"),
                 F.posexplode("s.levels").alias("pos", "lv"))
    return e.select(*BOOK, "side", F.col("lv.price").alias("price"), F.col("lv.qty").alias("qty"), "msg_offset",
                    "pos", "is_snapshot")


def _sorted_side(levels: Column, side: str) -> Column:
    return F.sort_array(levels, asc=(side == "ask"))


def current_books(updates: DataFrame) -> DataFrame:
    """Every book after all its updates, full depth: bids by price descending, asks ascending."""
    books = updates.groupBy(*BOOK).agg(
        F.max("msg_offset").alias("last_offset"),
        F.max(F.when(F.col("is_snapshot"), F.col("msg_offset"))).alias("_snap"))
    # What came before a book's last snapshot is left out before its levels are expanded.
    recent = updates.join(books.select(*BOOK, "_snap"), BOOK).where(
        F.col("_snap").isNull() | (F.col("msg_offset") >= F.col("_snap")))
    last = level_events(recent).groupBy(*BOOK, "side", "price").agg(
        F.max(F.struct("msg_offset", "pos", "qty", "is_snapshot")).alias("l"))
    live = last.where(F.col("l.is_snapshot") | (F.col("l.qty") != 0))
    lv = F.struct(F.col("price"), F.col("l.qty").alias("qty"))
    sides = live.groupBy(*BOOK).agg(
        F.collect_list(F.when(F.col("side") == "bid", lv)).alias("bids"),
        F.collect_list(F.when(F.col("side") == "ask", lv)).alias("asks"))
    out = books.join(sides, BOOK, "left")
    empty = F.array().cast(LEVELS_TYPE)
    return out.select(*BOOK, "last_offset",
                      _sorted_side(F.coalesce("bids", empty), "bid").alias("bids"),
                      _sorted_side(F.coalesce("asks", empty), "ask").alias("asks"))


def _dedup_last(levels: Column) -> Column:
    """Keep the last level of each repeated price within one frame side.

    Levels are compared with each other only if a price is repeated, or is 0, which may have two signs.
    """
    prices = levels["price"]
    distinct = (F.size(F.array_distinct(prices)) == F.size(levels)) & ~F.array_contains(prices, F.lit(0.0))
    return F.when(distinct, levels).otherwise(
        F.filter(levels, lambda l, i: ~F.exists(F.slice(levels, i + 2, F.greatest(F.size(levels), F.lit(1))),
                                                lambda x: x["price"] == l["price"])))


def _snapshot_top(side: str, depth: int) -> Column:
    """The best `depth` levels of a snapshot frame's side, best first."""
    return F.slice(_sorted_side(_dedup_last(F.col(f"{side}s")), side), 1, depth)


def snapshot_tops(updates: DataFrame, depth: int) -> DataFrame:
    """Top of book after snapshot frames: the frame itself is the book."""
    return updates.select("msg_offset", *BOOK, "venue_symbol", "seq", "event_ts", "recv_ts",
                          _snapshot_top("bid", depth).alias("bids"), _snapshot_top("ask", depth).alias("asks"))


KEPT_SCHEMA = ("msg_offset long, exchange string, symbol string, venue_symbol string, seq long, event_ts timestamp, "
               "recv_ts timestamp, is_snapshot boolean")


def offset_chunk_width(updates: DataFrame, target_rows: int | None = None) -> int:
    """Width of offset ranges holding about `target_rows` frames each (from min, max and count).

    By default a chunk holds a quarter of an even share per core, between 2,000 and
    200,000 frames, so a busy book is spread over several tasks without making the
    opening books (one per book and chunk) dominate.
    """
    r = updates.agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"),
                    F.count(F.lit(1)).alias("n")).first()
    if not r or not r["n"]:
        return 1
    if target_rows is None:
        cores = updates.sparkSession.sparkContext.defaultParallelism
        target_rows = min(200_000, max(2_000, r["n"] // (4 * cores)))
    span = r["hi"] - r["lo"] + 1
    return max(1, int(math.ceil(span * target_rows / r["n"])))


def halving_ranges(first: Column, last: Column) -> Column:
    """The numbers `first` to `last` as few ranges (start, stop), each one of the halves, quarters, ... of a power of two.

    Intervals that overlap share such ranges: of n numbers, each lies in about log2(n) of them, whatever the intervals.
    """
    def at_both_ends(k):
        size = F.pow(F.lit(2), k).cast("long")
        low, high = F.ceil(first / size), F.floor((last + 1) / size)
        of = lambda i: F.struct((i * size).alias("start"), (i * size + size - 1).alias("stop"))
        return F.array(F.when((low % 2 == 1) & (low < high), of(low)), F.when((high % 2 == 1) & (low + low % 2 < high), of(high - 1)))

    sizes = F.sequence(F.lit(0), F.ceil(F.log2(last - first + 2)).cast("int"))
    return F.array_compact(F.flatten(F.transform(sizes, at_both_ends)))


def opening_levels(updates: DataFrame, width: int, weight: Column, enough: Column) -> DataFrame:
    """(exchange, symbol, chunk, side, price, qty): what is needed of each chunk's opening book to replay the chunk.

    A chunk is the book's frames within one range of `width` offsets. Its opening book holds, for each price, the last
    value set before, if no snapshot came after it and it was not a removal (snapshot levels stay even at 0). Levels
    that the chunk changes are all needed. Of the others, which stay as they are, only the best can matter: those
    with less than `enough` of `weight` before them. So the opening books don't grow with the depth of the book, and
    all of them together hardly faster than the number of chunks.
    """
    chunk = F.floor(F.col("msg_offset") / F.lit(width)).cast("long")
    # One row per (book, chunk with frames): dense index, last chunk, own last snapshot and the next chunk with one.
    chunks = updates.groupBy(*BOOK, chunk.alias("chunk")).agg(F.max(F.when(F.col("is_snapshot"), F.col("msg_offset"))).alias("snap"))
    of_book = Window.partitionBy(*BOOK)
    chunks = chunks.withColumn("idx", F.row_number().over(of_book.orderBy("chunk"))).withColumn("until", F.coalesce(
        F.min(F.when(F.col("snap").isNotNull(), F.col("idx"))).over(of_book.orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)),
        F.max("idx").over(of_book)))
    last = level_events(updates).groupBy(*BOOK, "side", "price", chunk.alias("chunk")).agg(
        F.max(F.struct("msg_offset", "pos", "qty", "is_snapshot")).alias("l")).join(chunks, [*BOOK, "chunk"])
    changed_next = F.lead("idx").over(Window.partitionBy(*BOOK, "side", "price").orderBy("idx"))
    held = last.withColumn("next", changed_next).where(
        (F.col("l.is_snapshot") | (F.col("l.qty") != 0)) & (F.col("snap").isNull() | (F.col("l.msg_offset") >= F.col("snap")))
    ).select(*BOOK, "side", "price", F.col("l.qty").alias("qty"), "idx", "next", "until")
    changed = held.where("next <= until").select(*BOOK, "side", "price", "qty", F.col("next").alias("idx"))
    # Levels held over the same chunks compete with each other in all of them.
    same_chunks = held.withColumn("until", F.least("until", F.col("next") - 1)).where("until > idx")

    def best(levels: DataFrame, *same: str) -> DataFrame:
        best_first = Window.partitionBy(*BOOK, "side", *same).orderBy(F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price")))
        before = F.coalesce(F.sum(weight).over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return levels.withColumn("before", before).where(F.col("before") < enough).select(*BOOK, "side", "price", "qty", *same)

    # There are many such intervals of chunks. Cut at common places, they compete with each other too.
    ranges = best(same_chunks, "idx", "until").select(
        *BOOK, "side", "price", "qty", F.inline(halving_ranges(F.col("idx") + 1, F.col("until"))))
    unchanged = best(ranges, "start", "stop").select(*BOOK, "side", "price", "qty", F.explode(F.sequence("start", "stop")).alias("idx"))
    return changed.unionByName(unchanged).join(chunks.select(*BOOK, "idx", "chunk"), [*BOOK, "idx"]).drop("idx")


def replay_chunks(updates: DataFrame, width: int, opening: DataFrame, replayer, schema: str) -> DataFrame:
    """Rows of `replayer` for every chunk of every book, given what is needed of its opening book."""
    frames = updates.withColumn("chunk", F.floor(F.col("msg_offset") / F.lit(width)).cast("long"))
    # Both sides descend from the same updates; re-alias the state side so its grouping keys are its own.
    keys = {c: f"o_{c}" for c in (*BOOK, "chunk")}
    return (opening.select([F.col(c).alias(keys.get(c, c)) for c in opening.columns]).groupBy(*keys.values())
            .cogroup(frames.groupBy(*keys)).applyInArrow(replayer, schema))


def replay_delta_books(updates: DataFrame, depth: int = 20, width: int | None = None) -> DataFrame:
    """Top of book after every frame of delta venues, replayed chunk by chunk."""
    width = width or offset_chunk_width(updates)
    opening = opening_levels(updates, width, F.lit(1), F.lit(depth))
    return replay_chunks(updates, width, opening, make_top_replayer(depth), f"{KEPT_SCHEMA}, bids {LEVELS_TYPE}, asks {LEVELS_TYPE}")


def replay_orders(updates: DataFrame, amount: Column, width: int | None = None) -> DataFrame:
    """Best prices of delta books after every frame, and the quantities that orders worth `amount` take.

    `amount` depends on the symbol alone. A quantity is NULL if its side is worth less.
    """
    width = width or offset_chunk_width(updates)
    value = F.when((F.col("price") > 0) & (F.col("qty") > 0), F.col("price") * F.col("qty")).otherwise(0.0)
    # A little more than the amount, as sums in another order differ in their last digits.
    opening = opening_levels(updates, width, value, amount * 1.01)
    return replay_chunks(updates.withColumn("amount", amount), width, opening, make_order_replayer(),
                         f"{KEPT_SCHEMA}, amount double, best_bid double, sell_qty double, best_ask double, buy_qty double")


def without_seeds(replayed: DataFrame) -> DataFrame:
    """Replayed rows of delta books less bybit's seeds, which change the book but are no updates."""
    return replayed.where(~((F.col("exchange") == "bybit") & F.col("is_snapshot"))).drop("is_snapshot")


def replay_books(updates: DataFrame, depth: int = 20, width: int | None = None) -> DataFrame:
    """Top `depth` levels of every book after every update; bybit seeds change the book but emit no row.

    Rows keep the frame's venue_symbol next to the unified symbol. A batch input is
    checkpointed first, since the replay reads it several times. Snapshot venues need no
    replay, so only the levels that are returned are written for them.
    """
    is_delta = F.col("exchange").isin(*DELTA_VENUES)
    updates = materialize(updates.withColumns({
        f"{side}s": F.when(is_delta, F.col(f"{side}s")).otherwise(_snapshot_top(side, depth)) for side in ("bid", "ask")}))
    snap = updates.where(~is_delta)
    delta = without_seeds(replay_delta_books(updates.where(is_delta), depth, width))
    cols = ["msg_offset", "exchange", "symbol", "venue_symbol", "seq", "event_ts", "recv_ts", "bids", "asks"]
    return snap.select(*cols).unionByName(delta.select(*cols))


def quote_metrics(books: DataFrame) -> DataFrame:
    """Best bid and ask, mid price and spread in basis points of each book row."""
    bid = F.get("bids", 0)["price"]
    ask = F.get("asks", 0)["price"]
    ok = bid.isNotNull() & ask.isNotNull() & (bid != 0) & (ask != 0)
    mid = F.when(ok, (bid + ask) / 2)
    spread = F.when(ok & (mid != 0), (ask - bid) / mid * 10000)
    return books.withColumn("best_bid", bid).withColumn("best_ask", ask).withColumn("mid_price", mid) \
        .withColumn("spread_bps", spread)


def book_quotes(updates: DataFrame, depth: int = 1, width: int | None = None) -> DataFrame:
    """One quote row per update (bybit seeds excepted) with symbol parts, region and spread."""
    q = quote_metrics(replay_books(updates, depth, width))
    parts = split_venue_symbol(F.col("exchange"), F.col("venue_symbol"))
    q = q.withColumn("_p", parts)
    return q.select("msg_offset", "exchange", "symbol", F.col("_p.base").alias("base"),
                    F.col("_p.quote").alias("quote"), region(F.col("exchange"), F.col("_p.quote")).alias("region"),
                    "seq", "event_ts", "recv_ts", "best_bid", "best_ask", "mid_price", "spread_bps")


def cross_venue_quotes(quotes: DataFrame, width: int | None = None) -> DataFrame:
    """The best bid and ask over all venues after every quote of a symbol, and who quotes them.

    A venue's quote holds until its next one. Quotes are worked off in blocks of `width` offsets: what each venue
    quoted last before a block comes from a summary with one row for each symbol and block, so a symbol with very
    many quotes is spread over many tasks. A price that is NULL or not above 0 does not count; equal prices go to the
    alphabetically first venue.
    """
    venues, sides = sorted(VENUES), ("best_bid", "best_ask")
    # A price that does not count is 0 from here on, and NULL stands for no quote. Plain numbers are much cheaper to carry along than structs.
    quotes = materialize(quotes.select("msg_offset", "symbol", "recv_ts", "exchange", *[
        F.when(F.col(side) > 0, F.col(side)).otherwise(0.0).alias(side) for side in sides]))
    width = width or offset_chunk_width(quotes)
    q = quotes.withColumn("block", F.floor(F.col("msg_offset") / F.lit(width)))
    of = lambda v, column: F.when(F.col("exchange") == v, F.col(column))
    held = {(v, side): f"{side}_{v}" for v in venues for side in sides}
    last = q.groupBy("symbol", "block").agg(*[F.max_by(of(v, side), of(v, "msg_offset")).alias(name) for (v, side), name in held.items()])
    earlier = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opening = last.select("symbol", "block", *[F.last(name, ignorenulls=True).over(earlier).alias(f"opening_{name}") for name in held.values()])
    so_far = Window.partitionBy("symbol", "block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, 0)
    now = q.join(opening, ["symbol", "block"]).select("msg_offset", "symbol", "recv_ts", *[
        F.coalesce(F.last(of(v, side), ignorenulls=True).over(so_far), f"opening_{name}").alias(name) for (v, side), name in held.items()])
    prices = lambda side: [F.nullif(F.col(held[v, side]), F.lit(0.0)) for v in venues]
    best = now.withColumn("best_bid", F.greatest(*prices("best_bid"))).withColumn("best_ask", F.least(*prices("best_ask")))
    first = lambda side: F.coalesce(*[F.when(F.col(held[v, side]) == F.col(side), v) for v in venues])
    quoting = sum((F.col(held[v, "best_bid"]).isNotNull().cast("int") for v in venues), F.lit(0))
    spread = (F.col("best_ask") - F.col("best_bid")) / ((F.col("best_ask") + F.col("best_bid")) / 2) * 10000
    return best.select("msg_offset", "symbol", "recv_ts", quoting.alias("venues"), "best_bid", first("best_bid").alias("bid_exchange"),
                       "best_ask", first("best_ask").alias("ask_exchange"), spread.alias("spread_bps"))


def update_intervals(tops: DataFrame, exclude=("binance", "okx"), width: int | None = None) -> DataFrame:
    """Seconds since each book's previous row (0 at first), reported only for two-sided books."""
    t = tops.where(~F.col("exchange").isin(*exclude))
    width = width or offset_chunk_width(t)
    bucket = F.floor(F.col("msg_offset") / F.lit(width))
    s = series.sequence(t.select(*BOOK, "msg_offset", "recv_ts", "bids", "asks"), BOOK, "msg_offset", bucket,
                        carry=["recv_ts"], length=None)
    gap = (F.unix_micros("recv_ts") - F.unix_micros("prev_recv_ts")) / 1e6
    return (s.where((F.size("bids") > 0) & (F.size("asks") > 0))
            .select("msg_offset", *BOOK, "recv_ts", F.coalesce(gap, F.lit(0.0)).alias("interval_s")))


def spread_quantiles_approx(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentile spread per book (mergeable sketches; rank error ~1/accuracy)."""
    q = quotes.where(F.col("spread_bps").isNotNull())
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = q.groupBy(*BOOK).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("spread_bps", probs, accuracy)
                               .alias("p"))
    return agg.select(*BOOK, "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))
