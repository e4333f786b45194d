"""Decoders for landed vendor HTTP responses (the `payloads` table).

Bodies are parsed with `from_json`; every numeric field is read as text first and
converted with `try_cast`, so quoted and unquoted numbers both work and a bad
value becomes NULL. A body that does not parse, or has the wrong shape, yields
no rows and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.columns import epoch_ms_to_ts, norm_symbol, opens_with, parse_json, to_long_trunc, to_number
from marketspark.session import spread_small_input

ENVELOPE = "historical-price-full"
CHART_PREFIX = "historical-chart/"
KLINES = "api/v3/klines"
PROFILE_ENDPOINTS = ("etf-info", "profile")

ENVELOPE_FIELDS = ["date", "open", "high", "low", "close", "adjClose", "volume", "unadjustedVolume", "change",
                   "changePercent", "vwap"]
ENVELOPE_SCHEMA = ("struct<symbol:string, historical:array<struct<"
                   + ", ".join(f"{f}:string" for f in ENVELOPE_FIELDS) + ">>>")
CHART_SCHEMA = "struct<date:string, open:string, high:string, low:string, close:string, volume:string>"

# Kline timeframe spellings and the unified names they map to.
KLINE_TIMEFRAMES = {"1m": "1min", "1min": "1min", "1h": "1hour", "1hour": "1hour", "1d": "1day", "1day": "1day"}


def parses(body) -> F.Column:
    """True when the text is valid JSON."""
    return F.coalesce(parse_json(body, "string").isNotNull(), F.lit(False))


def is_object(body) -> F.Column:
    return parses(body) & opens_with(body, "{")


def is_array(body) -> F.Column:
    return parses(body) & opens_with(body, "[")


def map_kline_timeframe(c) -> F.Column:
    c = F.trim(c)
    expr = F.lit(None).cast("string")
    for k, v in KLINE_TIMEFRAMES.items():
        expr = F.when(c == k, F.lit(v)).otherwise(expr)
    return expr


def decode_bar_envelopes(payloads: DataFrame) -> DataFrame:
    """One row per element of `historical` in status-200 daily envelopes."""
    # Malformed bodies parse to NULL fields and yield no bars, so each body is parsed once.
    p = spread_small_input(payloads.where((F.col("endpoint") == ENVELOPE) & (F.col("status_code") == 200)))
    p = p.where(opens_with("body", "{")).select(
        "payload_id", "fetched_at", F.col("symbol").alias("req_symbol"), parse_json("body", ENVELOPE_SCHEMA).alias("j"))
    e = p.select("payload_id", "fetched_at", "req_symbol", F.col("j.symbol").alias("body_symbol"),
                 F.explode("j.historical").alias("b")).where(F.col("b").isNotNull())
    return e.select(
        "payload_id", "fetched_at", norm_symbol(F.coalesce("body_symbol", "req_symbol")).alias("symbol"),
        F.to_date(F.try_to_timestamp(F.col("b.date"), F.lit("yyyy-MM-dd"))).alias("date"),
        *[to_number(F.col(f"b.{f}")).alias(n) for f, n in
          [("open", "open"), ("high", "high"), ("low", "low"), ("close", "close"), ("adjClose", "adj_close")]],
        to_long_trunc(F.col("b.volume")).alias("volume"),
        to_long_trunc(F.col("b.unadjustedVolume")).alias("unadjusted_volume"),
        to_number(F.col("b.change")).alias("change"), to_number(F.col("b.changePercent")).alias("change_percent"),
        to_number(F.col("b.vwap")).alias("vwap"))


def decode_bar_arrays(payloads: DataFrame) -> DataFrame:
    """One row per object in status-200 intraday chart arrays; the symbol comes from the request."""
    p = spread_small_input(payloads.where(F.col("endpoint").isin(CHART_PREFIX + "1hour", CHART_PREFIX + "1min")
                                          & (F.col("status_code") == 200)))
    e = p.where(opens_with("body", "[")).select(
        "payload_id", "symbol", "endpoint", F.explode(parse_json("body", "array<string>")).alias("raw"))
    e = e.where(opens_with("raw", "{")).withColumn("b", F.from_json("raw", CHART_SCHEMA))
    return e.select(
        "payload_id", norm_symbol("symbol").alias("symbol"),
        F.element_at(F.split("endpoint", "/"), -1).alias("timeframe"),
        F.try_to_timestamp(F.col("b.date"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("timestamp"),
        *[to_number(F.col(f"b.{c}")).alias(c) for c in ("open", "high", "low", "close")],
        to_long_trunc(F.col("b.volume")).alias("volume"))


def decode_klines(payloads: DataFrame) -> DataFrame:
    """One row per kline (array of at least 6 values): open time in ms, then OHLCV."""
    p = spread_small_input(payloads.where((F.col("endpoint") == KLINES) & (F.col("status_code") == 200)))
    e = p.where(opens_with("body", "[")).select(
        "payload_id", "symbol", "timeframe", F.explode(parse_json("body", "array<string>")).alias("raw"))
    e = e.where(opens_with("raw", "[")).withColumn("v", F.from_json("raw", "array<string>"))
    e = e.where(F.size("v") >= 6)
    return e.select(
        "payload_id", norm_symbol("symbol").alias("symbol"), map_kline_timeframe(F.col("timeframe")).alias("timeframe"),
        epoch_ms_to_ts(F.get("v", 0)).alias("timestamp"),
        *[to_number(F.get("v", i)).alias(c) for i, c in enumerate(["open", "high", "low", "close", "volume"], 1)],
        to_long_trunc(F.get("v", 8)).alias("trades"))


def decoded_bars(payloads: DataFrame) -> DataFrame:
    """All bar-bearing payloads in one shape, before validation and de-duplication.

    Columns: payload_id, fetched_at, source, symbol, timeframe, timestamp, open, high, low,
    close, volume (truncated integer).
    """
    meta = payloads.select("payload_id", "fetched_at", "source")
    env = decode_bar_envelopes(payloads).select(
        "payload_id", "symbol", F.lit("1day").alias("timeframe"),
        F.to_timestamp(F.col("date")).alias("timestamp"), "open", "high", "low", "close", "volume")
    arr = decode_bar_arrays(payloads).select("payload_id", "symbol", "timeframe", "timestamp", "open", "high", "low",
                                             "close", "volume")
    kl = decode_klines(payloads).select(
        "payload_id", "symbol", "timeframe", "timestamp", "open", "high", "low", "close",
        F.when(~F.isnan("volume") & (F.abs("volume") < 9.2e18), F.col("volume").cast("long")).alias("volume"))
    bars = env.unionByName(arr).unionByName(kl)
    # One row per payload on the right; adaptive execution broadcasts it when small.
    return bars.join(meta, "payload_id")


def payload_rejections(payloads: DataFrame) -> DataFrame:
    """Payloads that carry no usable bars, with the reason: (payload_id, symbol, endpoint, reason)."""
    ep = F.col("endpoint")
    bar_endpoint = (ep == ENVELOPE) | ep.startswith(CHART_PREFIX) | (ep == KLINES)
    env_ok = (ep == ENVELOPE) & is_object(F.col("body"))
    arr_ok = (ep != ENVELOPE) & is_array(F.col("body"))
    reason = (F.when(~bar_endpoint, "not_a_bar_endpoint")
              .when(F.col("status_code") != 200, F.concat(F.lit("status_"), F.col("status_code").cast("string")))
              .when(F.col("body").isNull(), "empty_body")
              .when(~parses(F.col("body")), "unparsable_body")
              .when(~(env_ok | arr_ok), "wrong_shape"))
    return (payloads.select("payload_id", "symbol", "endpoint", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def profile_fees(payloads: DataFrame) -> DataFrame:
    """(symbol, endpoint, fetched_at, payload_id, fee, company_name) for status-200 profile payloads with a fee.

    The fee is the first element's expenseRatio, else managementFee; 0, NULL, absent and
    non-numeric values count as missing.
    """
    p = payloads.where(F.col("endpoint").isin(*PROFILE_ENDPOINTS) & (F.col("status_code") == 200)
                       & is_array(F.col("body")))
    first = F.get(F.from_json("body", "array<struct<companyName:string, expenseRatio:string, managementFee:string>>"), 0)
    p = p.withColumn("f", first)

    def fee(c):
        v = to_number(c)
        return F.when(~F.isnan(v) & (v != 0), v)

    p = p.select(norm_symbol("symbol").alias("symbol"), "endpoint", "fetched_at", "payload_id",
                 F.coalesce(fee(F.col("f.expenseRatio")), fee(F.col("f.managementFee"))).alias("fee"),
                 F.col("f.companyName").alias("company_name"))
    return p.where(F.col("fee").isNotNull())


def decode_fund_profiles(payloads: DataFrame, funds: DataFrame) -> DataFrame:
    """Each fund's fee and name: etf-info, else profile, else the static fee; names follow the payload used."""
    fees = profile_fees(payloads)
    latest = fees.groupBy("symbol", "endpoint").agg(
        F.max(F.struct("fetched_at", "payload_id", "fee", "company_name")).alias("l"))
    wide = latest.groupBy("symbol").agg(
        F.max(F.when(F.col("endpoint") == "etf-info", F.col("l"))).alias("etf"),
        F.max(F.when(F.col("endpoint") == "profile", F.col("l"))).alias("prof"))
    f = funds.select(norm_symbol("symbol").alias("symbol"), "name", "expense_ratio", "index_tracked")
    j = f.join(wide, "symbol", "left")
    src = (F.when(F.col("etf").isNotNull(), "etf-info").when(F.col("prof").isNotNull(), "profile")
           .when(F.col("expense_ratio").isNotNull(), "static"))
    used = F.when(F.col("etf").isNotNull(), F.col("etf")).otherwise(F.col("prof"))
    return j.select(
        "symbol", F.coalesce(used["company_name"], F.col("name")).alias("name"),
        F.coalesce(F.col("etf.fee"), F.col("prof.fee"), F.col("expense_ratio")).alias("expense_ratio"),
        src.alias("fee_source"), "index_tracked")
