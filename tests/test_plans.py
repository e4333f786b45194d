"""Plan checks: no cartesian products, no row-at-a-time Python, and pruned scans."""

from __future__ import annotations

import pytest

from marketspark.plans import analytics, books, ingest

QUERIES = [
    (analytics, "beta"), (analytics, "capm"), (analytics, "correlation_pairs"), (analytics, "pair_signals"),
    (analytics, "event_context"), (analytics, "volume_spikes"), (analytics, "master_view"),
    (analytics, "rolling_statistics"), (analytics, "rolling_correlation"), (analytics, "table_summary"),
    (analytics, "analytics_summary"), (ingest, "load_audit"), (ingest, "data_quality_scores"),
    (books, "current_books"), (books, "decode_book_updates"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES)
def test_no_cartesian_or_row_udf(spark, small_dir, module, name):
    plan = plan_of(getattr(module, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, (name, bad)


def test_daily_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(analytics.beta(spark, small_dir))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for line in scans:
        cols = line.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
        assert len(cols) <= 5, line


def test_rolling_correlations_shuffle_series_not_rows_of_pairs(spark, small_dir):
    plan = plan_of(analytics.rolling_correlation(spark, small_dir))
    assert "Join" not in plan and "Window" not in plan
