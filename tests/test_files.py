"""Bar files written by the export job read back through the file readers and conform to the bar table."""

from __future__ import annotations

import os

import pytest

from marketspark.plans import ingest
from marketspark.sources.tables import read_table
from tests.helpers import assert_same_rows


def write_files(raw, folder):
    """Landed rows as one file for each source file, in four column layouts, some with bad values added."""
    for k, (name, part) in enumerate(sorted(raw.toPandas().groupby("source_file"))):
        path = os.path.join(folder, os.path.splitext(name)[0])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        part = part.drop(columns="source_file").rename(columns={"timestamp": "date", "adj_close": "adjClose"} if k % 4 > 1 else {})
        part = part[part.columns[::-1]] if k % 2 else part
        part = part.dropna(axis=1, how="all")
        if k % 5 == 0 and "symbol" in part and "=" not in part["symbol"].iloc[0]:
            part = part.drop(columns="symbol")
        if name.endswith(".csv"):
            part.to_csv(f"{path}.csv", index=False)
        else:
            part.to_parquet(f"{path}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_files_of_different_layouts_load_once(spark, mid_dir, tmp_path):
    raw = read_table(spark, mid_dir, "bars")
    write_files(raw, str(tmp_path))
    want = ingest.canonical_from_files(raw).collect()
    table = ingest.new_bar_table(spark, "test_files")
    for _ in range(2):
        assert_same_rows(ingest.bar_file_load(spark, str(tmp_path), table).collect(), want)
