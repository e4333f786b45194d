"""The volatility forecast: better than the last volatility on later dates, and blind to what comes after a row."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketspark.operators import features
from marketspark.sources.bars import daily_series
from marketspark.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_forecast_beats_the_last_volatility(spark, mid_dir):
    found = features.volatility_forecast(daily_series(read_table(spark, mid_dir, "bars")))
    error = features.forecast_errors(found).first()
    assert error.n >= 300 and error.forecast_error <= 0.9 * error.guess_error
    assert found.where("forecast is null or isnan(forecast)").isEmpty()


def test_later_closes_change_no_earlier_forecast(spark, mid_dir):
    bars = read_table(spark, mid_dir, "bars")
    before = features.volatility_forecast(daily_series(bars))
    middle = before.agg(F.percentile(F.unix_micros("timestamp"), F.lit(0.5))).first()[0]
    early = F.unix_micros("timestamp") <= middle
    changed = bars.withColumn("close", F.when(early, F.col("close")).otherwise(F.col("close") * (1 + F.rand(3))))
    columns = ["symbol", "timestamp", "forecast", "guess"]
    assert_same_rows(features.volatility_forecast(daily_series(changed)).where(early).select(*columns).collect(),
                     before.where(early).select(*columns).collect())


def test_short_histories_fall_back_to_the_last_volatility(spark):
    rows = spark.range(70).select(
        F.lit("A").alias("symbol"), F.timestamp_seconds(F.col("id") * 86400).alias("timestamp"), (F.col("id") + 1).alias("pos"),
        (F.sin("id") / 100).alias("r"))
    found = features.volatility_forecast(rows).collect()
    assert len(found) == 1 and found[0].forecast == found[0].guess > 0 and found[0].actual is None
    assert features.volatility_forecast(rows.where("pos < 60")).isEmpty()
