"""The bounded-slice helpers against plain whole-series windows, with slices small enough to matter."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketspark.functions import series
from marketspark.plans import analytics, analytics_sql
from marketspark.sources.bars import daily_bars
from marketspark.sources.tables import read_table
from tests.helpers import assert_same_rows, duck


def test_sequence_with_many_buckets(spark, odd_dir):
    d = daily_bars(read_table(spark, odd_dir, "bars"))
    got = series.sequence(d, ["symbol"], "timestamp", F.date_trunc("week", "timestamp"), carry=["close"])
    w = Window.partitionBy("symbol").orderBy("timestamp")
    want = d.select("symbol", "timestamp", F.row_number().over(w).alias("pos"),
                    F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"),
                    F.lag("close").over(w).alias("prev_close"))
    assert_same_rows(got.select("symbol", "timestamp", "pos", "n", "prev_close").collect(), want.collect())


@pytest.mark.parametrize("query,sql", [
    ("rolling_volatility", "ROLLING_VOLATILITY_SQL"),
    ("moving_averages", "MOVING_AVERAGES_SQL"),
    ("event_study", "EVENT_STUDY_SQL"),
    ("rolling_statistics", "ROLLING_STATISTICS_SQL"),
    ("rolling_correlation", "ROLLING_CORRELATION_SQL"),
])
def test_frames_across_small_blocks(spark, odd_dir, monkeypatch, query, sql):
    # Blocks of a few dozen rows force every frame type across block edges and halos.
    monkeypatch.setattr(series, "DEFAULT_BLOCK", 23)
    got = getattr(analytics, query)(spark, odd_dir).collect()
    want = duck(odd_dir).execute(getattr(analytics_sql, sql)).fetchall()
    assert_same_rows(got, want, rel=1e-7)
