"""The daily analytics against independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import pytest

from marketspark.plans import analytics, analytics_sql, ingest
from tests.helpers import assert_same_rows, duck

CASES = [
    ("beta", "BETA_SQL"),
    ("capm", "CAPM_SQL"),
    ("significant_events", "SIGNIFICANT_EVENTS_SQL"),
    ("volatility_metrics", "VOLATILITY_METRICS_SQL"),
    ("symbol_metrics", "SYMBOL_METRICS_SQL"),
    ("rolling_volatility", "ROLLING_VOLATILITY_SQL"),
    ("moving_averages", "MOVING_AVERAGES_SQL"),
    ("correlation_pairs", "CORRELATION_PAIRS_SQL"),
    ("pair_half_life", "PAIR_HALF_LIFE_SQL"),
    ("event_study", "EVENT_STUDY_SQL"),
    ("symbol_coverage", "SYMBOL_COVERAGE_SQL"),
    ("monthly_high_low", "MONTHLY_HIGH_LOW_SQL"),
    ("crossover_backtest", "CROSSOVER_BACKTEST_SQL"),
    ("rolling_statistics", "ROLLING_STATISTICS_SQL"),
    ("rolling_correlation", "ROLLING_CORRELATION_SQL"),
    ("gate_valid_symbols", "GATE_VALID_SYMBOLS_SQL"),
    ("freshness", "FRESHNESS_SQL"),
    ("table_summary", "TABLE_SUMMARY_SQL"),
    ("query_bars", "QUERY_BARS_SQL"),
    ("lookback_bars", "LOOKBACK_BARS_SQL"),
    ("resample_bars", "RESAMPLE_BARS_SQL"),
    ("index_summary", "INDEX_SUMMARY_SQL"),
    ("cheapest_fund_per_index", "CHEAPEST_FUND_PER_INDEX_SQL"),
    ("rank_funds", "RANK_FUNDS_SQL"),
    ("with_returns", "WITH_RETURNS_SQL"),
    ("last_n_bars", "LAST_N_BARS_SQL"),
    ("latest_market_prices", "LATEST_MARKET_PRICES_SQL"),
    ("latest_symbol_prices", "LATEST_SYMBOL_PRICES_SQL"),
    ("record_counts", "RECORD_COUNTS_SQL"),
    ("bar_count_leaders", "BAR_COUNT_LEADERS_SQL"),
    ("top_moves", "TOP_MOVES_SQL"),
    ("volume_spikes", "VOLUME_SPIKES_SQL"),
    ("price_volume_stats", "PRICE_VOLUME_STATS_SQL"),
    ("monthly_metrics", "MONTHLY_METRICS_SQL"),
    ("performance_metrics", "PERFORMANCE_METRICS_SQL"),
    ("latest_volatility", "LATEST_VOLATILITY_SQL"),
    ("high_correlation_pairs", "HIGH_CORRELATION_PAIRS_SQL"),
    ("pair_spread", "PAIR_SPREAD_SQL"),
    ("event_context", "EVENT_CONTEXT_SQL"),
    ("integrity_report", "INTEGRITY_REPORT_SQL"),
    ("fund_scorecard", "FUND_SCORECARD_SQL"),
    ("model_features", "MODEL_FEATURES_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    job = getattr(analytics, query, None) or getattr(ingest, query)
    got = job(spark, data_dir).collect()
    want = duck(data_dir).execute(getattr(analytics_sql, sql)).fetchall()
    assert_same_rows(got, want, rel=1e-7)
