"""Training rows for predictive models, and a volatility forecast learned from all symbols' histories.

Features of a row use its own and earlier bars only. Rows are held out by time: the latest timestamps are kept for
testing, and a row is learned from only if the bars its target is made of all come before them.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions import series
from marketspark.functions.columns import SQRT_252
from marketspark.session import materialize

FORECAST_BARS = 21
# Lengths over which the forecast looks at a symbol's past moves.
LOOKBACKS = (5, 21, 63, 252)
# Moves below this size count as this size where a logarithm is taken.
LEAST_MOVE = 1e-5


def held_out_from(rows: DataFrame, share: float) -> datetime.datetime | None:
    """The first of the last floor(share x n) distinct timestamps of `rows`; None if there are none."""
    times = rows.select("timestamp").distinct()
    held = int(Decimal(str(share)) * times.count())
    return times.orderBy(F.col("timestamp").desc()).offset(held - 1).first()[0] if held else None


def model_features(daily: DataFrame, horizon: int = 5, test_share: float = 0.2) -> DataFrame:
    """Features at each close from a symbol's 51st bar on, the return of the next `horizon` bars, and a split by time.

    `split` is `predict` without a label, `test` for the latest `test_share` of timestamps, `train` if the label was
    known before those, and `gap` for the rows between.
    """
    rows = series.framed(daily.select("symbol", "timestamp", "pos", "close", "volume", "r"), "pos", before=50, after=horizon)
    order = series.block_window(["symbol"], "pos")
    last = lambda n: series.frame_window(["symbol"], "pos", n - 1)
    change = lambda n: F.col("close") / F.lag("close", n).over(order) - 1
    usual_volume = F.avg("volume").over(order.rowsBetween(-20, -1))
    rows = rows.select(
        "symbol", "timestamp", "pos", "_halo", "_blk", F.col("r").alias("return_1"), change(5).alias("return_5"),
        change(20).alias("return_20"), F.stddev_samp("r").over(last(20)).alias("volatility_20"),
        (F.avg("close").over(last(20)) / F.avg("close").over(last(50))).alias("trend"),
        F.when(usual_volume > 0, F.col("volume") / usual_volume).alias("volume_ratio"),
        (F.lead("close", horizon).over(order) / F.col("close") - 1).alias("label"),
        F.lead("timestamp", horizon).over(order).alias("_known"))
    rows = materialize(series.unframe(rows).where("pos > 50").drop("pos"))
    market = rows.groupBy("timestamp").agg(F.avg("return_20").alias("_market"))
    first = F.lit(held_out_from(rows, test_share)).cast("timestamp")
    split = (F.when(F.col("label").isNull(), "predict").when(F.col("timestamp") >= first, "test")
             .when(first.isNull() | (F.col("_known") < first), "train").otherwise("gap"))
    return rows.join(market, "timestamp").select(
        "symbol", "timestamp", "return_1", "return_5", "return_20", "volatility_20", "trend", "volume_ratio",
        (F.col("return_20") - F.col("_market")).alias("relative_20"), "label", split.alias("split"))


def forecast_rows(daily: DataFrame) -> DataFrame:
    """Every bar from a symbol's 64th on with its volatility before (`guess`) and after (`actual`), and `features`.

    Features are logarithms: the typical move over each lookback (as far as history goes), and the mean over all symbols
    of the 21-bar one at that timestamp. `_known` is the time at which `actual` is complete.
    """
    rows = series.framed(daily.select("symbol", "timestamp", "pos", "r"), "pos", before=max(LOOKBACKS) - 1, after=FORECAST_BARS)
    order = series.block_window(["symbol"], "pos")
    last = lambda n: series.frame_window(["symbol"], "pos", n - 1)
    known = F.lead("timestamp", FORECAST_BARS).over(order)
    moves = {f"move_{n}": F.log(F.greatest(F.sqrt(F.avg(F.col("r") * F.col("r")).over(last(n))), F.lit(LEAST_MOVE)))
             for n in LOOKBACKS}
    rows = rows.select(
        "symbol", "timestamp", "pos", "_halo", "_blk", known.alias("_known"), *[m.alias(c) for c, m in moves.items()],
        (F.stddev_samp("r").over(last(FORECAST_BARS)) * SQRT_252 * 100).alias("guess"),
        F.when(known.isNotNull(), F.stddev_samp("r").over(order.rowsBetween(1, FORECAST_BARS)) * SQRT_252 * 100).alias("actual"))
    rows = materialize(series.unframe(rows).where("pos > 63").drop("pos"))
    market = rows.groupBy("timestamp").agg(F.avg("move_21").alias("move_market"))
    return VectorAssembler(inputCols=[*moves, "move_market"], outputCol="features").transform(rows.join(market, "timestamp"))


def volatility_forecast(daily: DataFrame) -> DataFrame:
    """Forecast of each symbol's volatility over its next 21 bars, for the latest fifth of timestamps.

    A linear model of the logarithm is fitted to rows whose outcome was known before those timestamps. Without such
    rows the forecast is the volatility of the last 21 bars.
    """
    rows = forecast_rows(daily)
    first = held_out_from(rows, 0.2)
    held = rows.where(F.col("timestamp") >= F.lit(first).cast("timestamp"))
    past = materialize(rows.where((F.col("_known") < F.lit(first).cast("timestamp")) & (F.col("actual") > 0))
                       .select("features", F.log("actual").alias("target")))
    columns = ["symbol", "timestamp", "forecast", "guess", "actual"]
    if past.isEmpty():
        return held.withColumn("forecast", F.col("guess")).select(*columns)
    model = LinearRegression(labelCol="target", regParam=1e-4).fit(past)
    return model.transform(held).withColumn("forecast", F.exp("prediction")).select(*columns)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean square of the logarithmic error of `forecast` and of `guess`, where all three values are above 0."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.log(F.col(c) / F.col("actual")), 2))).alias(f"{c}_error")
    return forecasts.where("forecast > 0 and guess > 0 and actual > 0").agg(F.count("*").alias("n"), error("forecast"), error("guess"))
