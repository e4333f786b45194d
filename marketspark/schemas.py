"""Explicit schemas of the landed tables and of the tables the jobs write."""

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed inputs.
UNIVERSE = _struct(("symbol", S), ("name", S), ("asset_class", S), ("index_membership", S),
                   ("sector", S), ("industry", S), ("timeframes", S), ("years", I), ("priority", I))
FUNDS = _struct(("symbol", S), ("name", S), ("expense_ratio", D), ("index_tracked", S))
SYMBOL_MAP = _struct(("exchange", S), ("symbol", S), ("venue_symbol", S))
PAYLOADS = _struct(("payload_id", L), ("source", S), ("endpoint", S), ("symbol", S), ("timeframe", S),
                   ("status_code", I), ("fetched_at", TS), ("body", S))
RAW_BARS = _struct(("source_file", S), ("symbol", S), ("asset_class", S), ("index_membership", S),
                   ("timeframe", S), ("timestamp", TS), ("open", D), ("high", D), ("low", D), ("close", D),
                   ("adj_close", D), ("volume", L), ("data_source", S), ("inserted_at", TS))
MESSAGES = _struct(("msg_offset", L), ("exchange", S), ("venue_symbol", S), ("recv_ts", TS), ("payload", S))

TABLES = {
    "universe": UNIVERSE,
    "funds": FUNDS,
    "symbol_map": SYMBOL_MAP,
    "payloads": PAYLOADS,
    "bars": RAW_BARS,
    "messages": MESSAGES,
}

# The canonical 16-column bar table.
CANONICAL_BARS = _struct(("symbol", S), ("asset_class", S), ("index_membership", S), ("timestamp", TS),
                         ("timeframe", S), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
                         ("adj_close", D), ("vwap", D), ("returns", D), ("log_returns", D),
                         ("data_source", S), ("inserted_at", TS))
CANONICAL_COLUMNS = [f.name for f in CANONICAL_BARS.fields]

# One price level of an order book.
LEVEL = T.StructType([T.StructField("price", D, True), T.StructField("qty", D, True)])
LEVELS = T.ArrayType(LEVEL, True)
