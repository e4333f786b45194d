"""The hand-kept symbol list: de-duplication, fetch planning and per-symbol metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import expected_age, norm_symbol

ASSET_CLASSES = ("stock", "etf", "commodity", "crypto")
UNIVERSE_COLS = ["name", "asset_class", "index_membership", "sector", "industry", "timeframes", "years", "priority"]


def clean_universe(universe: DataFrame) -> DataFrame:
    """One line per trimmed, upper-cased symbol: the lowest priority, then the highest years, NULLs last.

    The list has one line per symbol (plus a few repeats), so the aggregate is over
    symbols, not rows of market data.
    """
    u = universe.withColumn("symbol", norm_symbol("symbol")).where(F.col("symbol").isNotNull())
    # Sort key: priority ascending with NULL last, years descending with NULL last.
    key = F.struct(F.col("priority").isNull().alias("p_null"), F.col("priority").alias("p"),
                   F.col("years").isNull().alias("y_null"), (-F.col("years")).alias("y_neg"))
    best = F.min(F.struct(key.alias("k"), *[F.col(c) for c in UNIVERSE_COLS]))
    return u.groupBy("symbol").agg(best.alias("_b")).select("symbol", *[F.col("_b")[c].alias(c) for c in UNIVERSE_COLS])


def expand_universe(universe: DataFrame, as_of, priority: int | None = None, limit: int | None = None,
                    years: int | None = None) -> DataFrame:
    """One fetch request per kept symbol and timeframe, with source and date range."""
    u = clean_universe(universe)
    if priority is not None:
        u = u.where(F.col("priority") <= priority)
    if limit is not None:
        u = u.orderBy("symbol").limit(limit)
    yrs = F.lit(years) if years is not None else F.col("years")
    u = u.withColumn("_years", yrs).where(F.col("_years").isNotNull() & F.col("asset_class").isin(*ASSET_CLASSES))
    tfs = F.array_distinct(F.filter(F.transform(F.split("timeframes", ","), lambda t: F.lower(F.trim(t))),
                                    lambda t: t != ""))
    e = u.select("symbol", "asset_class", "_years", F.explode(tfs).alias("timeframe"))
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, F.col("_years") * 365)
    capped = F.when((F.col("timeframe") == "1min") & (F.col("asset_class") != "crypto"),
                    F.greatest(start, F.date_sub(end, 365))).otherwise(start)
    return e.select("symbol", "asset_class", "timeframe",
                    F.when(F.col("asset_class") == "crypto", "Binance").otherwise("FMP").alias("source"),
                    capped.alias("start_date"), end.alias("end_date"))


def symbol_metadata(universe: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Attributes, first and last bar, bar counts per timeframe and activity of every listed symbol."""
    u = clean_universe(universe)
    agg = bars.groupBy("symbol").agg(
        F.min("timestamp").alias("data_start_date"), F.max("timestamp").alias("data_end_date"),
        F.count_if(F.col("timeframe") == "1min").alias("total_records_1min"),
        F.count_if(F.col("timeframe") == "1hour").alias("total_records_1hour"),
        F.count_if(F.col("timeframe") == "1day").alias("total_records_1day"),
        F.max(F.when(F.col("timeframe") == "1day", F.col("timestamp"))).alias("_last_daily"))
    day = F.lit(as_of).cast("date")
    active = F.coalesce(F.datediff(day, F.to_date("_last_daily")) <= expected_age(day) + 1, F.lit(False))
    j = u.join(agg, "symbol", "left")
    return j.select(
        "symbol", "name", "sector", "industry", "asset_class", "index_membership", "data_start_date", "data_end_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("total_records_1min", "total_records_1hour", "total_records_1day")],
        active.alias("is_active"))


def trading_calendar(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """Every date of the wanted ranges for crypto and other series, with the number of `expected` dates up to it.

    Crypto is expected every day, the rest from Monday to Friday without holidays: dates between the first and the last
    stored daily bar of wanted symbols on which none of them has one. One row per kind and date.
    """
    span = wanted.agg(F.min("start_date").alias("a"), F.max("end_date").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b")).alias("date"))
    listed = wanted.where("not crypto").select("symbol").distinct()
    traded = stored.where("timeframe = '1day'").join(listed, "symbol", "left_semi").select("date").distinct()
    first, last = (traded.agg(end("date")).scalar() for end in (F.min, F.max))
    days = days.join(traded.withColumn("traded", F.lit(True)), "date", "left")
    holiday = F.col("traded").isNull() & F.coalesce(F.col("date").between(first, last), F.lit(False))
    days = days.select("date", F.explode(F.array(F.lit(True), F.lit(False))).alias("crypto"),
                       (~holiday & (F.weekday("date") < 5)).alias("open"))
    days = days.select("crypto", "date", (F.col("crypto") | F.col("open")).alias("expected"))
    so_far = Window.partitionBy("crypto").orderBy("date")
    return days.withColumn("number", F.sum(F.col("expected").cast("long")).over(so_far))


def backfill_plan(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Missing date ranges of every requested series, as fetch requests.

    `requests` are the rows of `expand_universe`, `bars` stored bars with symbol, timeframe and timestamp. Expected dates
    are numbered, so a run of missing ones is a gap between the numbers of two stored dates; missing dates are never
    listed one by one. Weekends and holidays do not break a run.
    """
    wanted = requests.withColumn("crypto", F.col("asset_class") == "crypto").where("start_date <= end_date")
    stored = bars.select("symbol", "timeframe", F.to_date("timestamp").alias("date")).distinct()
    calendar = trading_calendar(wanted, stored)
    at = lambda name, *more: calendar.select("crypto", F.col("date").alias(name), *more)
    key = ["symbol", "timeframe", "source", "crypto"]
    # The expected date before each range and the one after it close the gaps at its ends.
    ends = (wanted.join(at("start_date", (F.col("number") - F.col("expected").cast("long")).alias("before")), ["crypto", "start_date"])
            .join(at("end_date", (F.col("number") + 1).alias("after")), ["crypto", "end_date"])
            .select(*key, F.explode(F.array("before", "after")).alias("number")))
    held = (wanted.join(stored, ["symbol", "timeframe"]).where("date between start_date and end_date")
            .join(calendar.where("expected"), ["crypto", "date"]).select(*key, "number"))
    previous = F.lag("number").over(Window.partitionBy(*key).orderBy("number"))
    gaps = ends.unionByName(held).withColumn("previous", previous).where("number > previous + 1").select(
        *key, (F.col("previous") + 1).alias("first"), (F.col("number") - 1).alias("last"))
    numbered = lambda number, date: calendar.where("expected").select("crypto", F.col("number").alias(number), F.col("date").alias(date))
    return gaps.join(numbered("first", "from_date"), ["crypto", "first"]).join(numbered("last", "to_date"), ["crypto", "last"]).select(
        "symbol", "timeframe", "source", "from_date", "to_date", (F.col("last") - F.col("first") + 1).alias("days"))
