"""Streams equal their batch counterparts across several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile
import time

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from marketspark.plans import ingest
from marketspark.sources.tables import read_table
from marketspark.streaming import bars as bar_stream
from tests.helpers import assert_same_rows


def split_into_files(df, folder, parts, order):
    """Write `df` as `parts` files in `order`, one file per micro-batch."""
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_bar_stream_equals_batch_ingest(spark, odd_dir):
    payloads = read_table(spark, odd_dir, "payloads")
    universe = read_table(spark, odd_dir, "universe")
    work = tempfile.mkdtemp(prefix="bar-stream-")
    src = os.path.join(work, "payloads")
    # Later fetches arrive first, so earlier fetches must replace bars already stored.
    split_into_files(payloads, src, 3, F.col("fetched_at").desc())
    out = os.path.join(work, "out")
    bar_stream.start_bar_stream(spark, src, out, max_files_per_trigger=1).awaitTermination()
    bar_stream.start_bar_stream(spark, src, out, max_files_per_trigger=1).awaitTermination()
    got = bar_stream.bar_table(spark, out, universe).collect()
    want = ingest.ingest_bars(payloads, universe).collect()
    assert_same_rows(got, want)


class HeldState:
    """State of one book between micro-batches, held in memory."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value
