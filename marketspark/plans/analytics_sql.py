"""Independent SQL statements of the bar analytics, written for DuckDB over the landed tables.

Each constant is a complete statement over views named after the landed tables
(`bars`, `funds`). Tests run them in DuckDB and compare with the Spark jobs.
They use plain whole-partition windows: simple to read, and independent of the
bounded-slice technique the Spark jobs use.
"""

# Daily bars: 1day rows with a finite close above 0, first-loaded row per (symbol, timestamp),
# with the simple return r against the previous daily close.
# First-loaded row per key; copies that tie on load time and file go to the one with fewer
# missing values, then to the smallest values (NULL first), as the Spark jobs do.
TIE_BREAK = """inserted_at, source_file,
    (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
      + (adj_close IS NULL)::INT + (volume IS NULL)::INT + (asset_class IS NULL)::INT
      + (index_membership IS NULL)::INT + (data_source IS NULL)::INT,
    open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST,
    volume NULLS FIRST, asset_class NULLS FIRST, index_membership NULLS FIRST, data_source NULLS FIRST"""

# Daily bars consider only the columns the daily analytics read.
DAILY_TIE_BREAK = """inserted_at, source_file,
    (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT + (volume IS NULL)::INT,
    open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST"""

DAILY_BARS_CTE = """
WITH src AS (
  SELECT upper(trim(symbol)) AS symbol, "timestamp" AS ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close, volume,
         asset_class, index_membership, data_source, inserted_at, source_file
  FROM bars
  WHERE lower(trim(timeframe)) = '1day' AND symbol IS NOT NULL AND isfinite(close) AND close > 0
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY """ + DAILY_TIE_BREAK + """) AS rn FROM src
  ) WHERE rn = 1
), daily AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS r,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM dedup
)
"""

# Canonical bars: every timeframe, NaN prices read as NULL, first-loaded row per key.
CANONICAL_BARS_CTE = """
WITH src AS (
  SELECT upper(trim(symbol)) AS symbol, lower(trim(timeframe)) AS timeframe, "timestamp" AS ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, asset_class, index_membership, data_source, inserted_at, source_file
  FROM bars WHERE symbol IS NOT NULL AND timeframe IS NOT NULL
), canon AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY """ + TIE_BREAK + """) AS rn
    FROM src
  ) WHERE rn = 1
)
"""

BETA_SQL = DAILY_BARS_CTE + """
, m AS (SELECT ts, r AS m FROM daily WHERE symbol = 'SPY' AND r IS NOT NULL),
p AS (SELECT d.symbol, d.r, m.m FROM daily d JOIN m USING (ts) WHERE d.symbol <> 'SPY' AND d.r IS NOT NULL),
a AS (SELECT symbol, count(*) AS n, covar_samp(r, m) AS cov, var_samp(m) AS var_m,
             stddev_samp(r) AS sd_r, stddev_samp(m) AS sd_m FROM p GROUP BY symbol)
SELECT symbol,
       CASE WHEN var_m > 0 THEN cov / var_m END AS beta,
       CASE WHEN sd_r > 0 AND sd_m > 0 THEN cov / (sd_r * sd_m) END AS correlation,
       CASE WHEN sd_r > 0 AND sd_m > 0 THEN power(cov / (sd_r * sd_m), 2) END AS r_squared,
       CAST(n AS INTEGER) AS observations
FROM a
"""

CAPM_SQL = DAILY_BARS_CTE + """
, m AS (SELECT ts, r AS x FROM daily WHERE symbol = 'SPY' AND r IS NOT NULL),
p AS (SELECT d.symbol, d.r AS y, m.x FROM daily d JOIN m USING (ts) WHERE d.symbol <> 'SPY' AND d.r IS NOT NULL),
mu AS (SELECT symbol, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM p GROUP BY symbol),
s AS (SELECT p.symbol, any_value(n) AS n, any_value(mx) AS mx, any_value(my) AS my,
             sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx, sum((y - my) * (y - my)) AS syy
      FROM p JOIN mu USING (symbol) GROUP BY p.symbol),
b AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx ELSE 0 END AS beta FROM s WHERE n >= 30),
f AS (SELECT b.*, my - beta * mx AS alpha FROM b),
r AS (SELECT f.symbol, sum(power(p.y - f.alpha - f.beta * p.x, 2)) AS ss_res
      FROM f JOIN p USING (symbol) GROUP BY f.symbol)
SELECT symbol, alpha, beta,
       CASE WHEN syy <> 0 THEN 1 - ss_res / syy ELSE 0 END AS r_squared,
       sqrt(ss_res / n) AS rmse, alpha * 252 * 100 AS annual_alpha_pct, CAST(n AS INTEGER) AS observations
FROM f JOIN r USING (symbol)
"""

SIGNIFICANT_EVENTS_SQL = DAILY_BARS_CTE + """
SELECT symbol, CAST(ts AS DATE) AS event_date, round(100 * r, 2) AS return_pct, close AS close_price,
       CASE WHEN r > 0 THEN 'SPIKE_UP' ELSE 'SPIKE_DOWN' END AS event_type
FROM daily WHERE abs(r) > 0.03
"""

VOLATILITY_METRICS_SQL = DAILY_BARS_CTE + """
SELECT symbol, stddev_samp(r) * sqrt(252) * 100 AS annual_volatility_pct, avg(r) * 252 * 100 AS annual_return_pct,
       CASE WHEN stddev_samp(r) > 0 THEN avg(r) / stddev_samp(r) * sqrt(252) END AS sharpe_ratio,
       CAST(count(r) AS INTEGER) AS observations
FROM daily WHERE r IS NOT NULL GROUP BY symbol
"""

SYMBOL_METRICS_SQL = DAILY_BARS_CTE + """
, a AS (
  SELECT symbol, count(*) AS total_records, min(ts) AS t0, max(ts) AS t1, stddev_samp(r) AS sd,
         stddev_samp(r) FILTER (WHERE pos > n - 30) AS sd_tail, avg(volume) AS av,
         arg_max(close, ts) AS last, max(close) - min(close) AS rng
  FROM daily GROUP BY symbol)
SELECT symbol, total_records, CAST(t0 AS DATE) AS first_date, CAST(t1 AS DATE) AS last_date,
       CASE WHEN total_records >= 20 THEN sd * sqrt(252) * 100 END AS volatility_pct,
       CASE WHEN total_records >= 20 THEN
         CASE WHEN total_records >= 30 THEN sd_tail ELSE sd END * sqrt(252) * 100 END AS volatility_30d_pct,
       CASE WHEN total_records >= 20 THEN CAST(trunc(av) AS BIGINT) END AS avg_volume,
       CASE WHEN total_records >= 20 THEN last END AS latest_price,
       CASE WHEN total_records >= 20 THEN rng END AS price_range
FROM a
"""

ROLLING_VOLATILITY_SQL = DAILY_BARS_CTE + """
SELECT symbol, ts AS "timestamp", r,
       CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w * sqrt(252) END AS rolling_volatility
FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGES_SQL = DAILY_BARS_CTE + """
SELECT symbol, ts AS "timestamp", close,
       avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
       avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50
FROM daily
"""

CORRELATION_PAIRS_SQL = DAILY_BARS_CTE + """
, p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.r AS x, b.r AS y
        FROM daily a JOIN daily b ON a.ts = b.ts AND a.symbol < b.symbol
        WHERE a.r IS NOT NULL AND b.r IS NOT NULL)
SELECT symbol1, symbol2,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation,
       CAST(count(*) AS INTEGER) AS observations
FROM p GROUP BY symbol1, symbol2 HAVING count(*) >= 10
"""

PAIR_HALF_LIFE_SQL = DAILY_BARS_CTE + """
, p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.ts, a.close / b.close AS ratio
        FROM daily a JOIN daily b ON a.ts = b.ts AND a.symbol < b.symbol),
q AS (SELECT *, lag(ratio) OVER (PARTITION BY symbol1, symbol2 ORDER BY ts) AS prev,
             row_number() OVER (PARTITION BY symbol1, symbol2 ORDER BY ts) AS t,
             count(*) OVER (PARTITION BY symbol1, symbol2) AS n FROM p),
s AS (SELECT symbol1, symbol2, any_value(n) AS n, regr_sxy(ratio - prev, prev) AS sxy, regr_sxx(ratio - prev, prev) AS sxx
      FROM q WHERE t >= 3 GROUP BY symbol1, symbol2),
l AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx ELSE 0 END AS lam FROM s WHERE n >= 30)
SELECT symbol1, symbol2, CAST(n - 2 AS INTEGER) AS points, lam AS "lambda",
       CASE WHEN lam < 0 AND n > 11 THEN -ln(2) / lam END AS half_life
FROM l
"""

EVENT_STUDY_SQL = DAILY_BARS_CTE + """
, w AS (SELECT *, avg(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS avg_before,
               avg(r) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS avg_after
        FROM daily)
SELECT symbol, CAST(ts AS DATE) AS event_date, r AS event_return, avg_before, avg_after
FROM w WHERE abs(r) > 0.03 AND avg_before IS NOT NULL AND avg_after IS NOT NULL
"""

SYMBOL_COVERAGE_SQL = CANONICAL_BARS_CTE + """
SELECT symbol, timeframe, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor(date_diff('microsecond', min(ts), max(ts)) / 86400000000.0) AS INTEGER) AS span_days
FROM canon GROUP BY symbol, timeframe
"""

MONTHLY_HIGH_LOW_SQL = DAILY_BARS_CTE + """
SELECT symbol, CAST(date_trunc('month', ts) AS DATE) AS month,
       max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS month_high,
       min(CASE WHEN isnan(low) THEN NULL ELSE low END) AS month_low, count(*) AS bars
FROM daily GROUP BY 1, 2
"""

WITH_RETURNS_SQL = CANONICAL_BARS_CTE + """
, l AS (SELECT symbol, timeframe, ts, close,
               lag(close) OVER (PARTITION BY symbol, timeframe ORDER BY ts) AS prev FROM canon)
SELECT symbol, timeframe, ts AS "timestamp", close,
       CASE WHEN close > 0 AND prev > 0 THEN close / prev - 1 END AS returns,
       CASE WHEN close > 0 AND prev > 0 THEN ln(close / prev) END AS log_returns
FROM l
"""

LAST_N_BARS_SQL = CANONICAL_BARS_CTE + """
SELECT symbol, CAST(rn AS INTEGER) AS rn, ts AS "timestamp", open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM canon WHERE timeframe = '1day'
) WHERE rn <= 5
"""

LATEST_MARKET_PRICES_SQL = CANONICAL_BARS_CTE + """
SELECT symbol, ts AS "timestamp", open, high, low, close, volume FROM canon
WHERE timeframe = '1day' AND ts = (SELECT max(ts) FROM canon WHERE timeframe = '1day')
"""

LATEST_SYMBOL_PRICES_SQL = CANONICAL_BARS_CTE + """
SELECT symbol, ts AS "timestamp", open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM canon WHERE timeframe = '1day'
) WHERE rn = 1
"""

RECORD_COUNTS_SQL = CANONICAL_BARS_CTE + """
, c AS (SELECT symbol, timeframe,
               CASE WHEN asset_class IS NULL OR lower(asset_class) = 'n/a' THEN 'N/A' ELSE lower(asset_class) END AS ac
        FROM canon)
SELECT 'total' AS level, NULL AS asset_class, NULL AS timeframe, NULL AS symbol, count(*) AS records FROM c
UNION ALL SELECT 'asset_class', ac, NULL, NULL, count(*) FROM c GROUP BY ac
UNION ALL SELECT 'timeframe', NULL, timeframe, NULL, count(*) FROM c GROUP BY timeframe
UNION ALL SELECT 'symbol_timeframe', NULL, timeframe, symbol, count(*) FROM c GROUP BY symbol, timeframe
"""

BAR_COUNT_LEADERS_SQL = CANONICAL_BARS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY records DESC, symbol) AS INTEGER) AS rn, symbol, records FROM (
  SELECT symbol, count(*) AS records FROM canon GROUP BY symbol
) ORDER BY records DESC, symbol LIMIT 10
"""

TOP_MOVES_SQL = DAILY_BARS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, symbol, ts) AS INTEGER) AS rn, symbol, CAST(ts AS DATE) AS date,
       r, 100 * r AS return_pct, close
FROM daily WHERE r IS NOT NULL ORDER BY abs(r) DESC, symbol, ts LIMIT 10
"""

VOLUME_SPIKES_SQL = DAILY_BARS_CTE + """
, a AS (SELECT symbol, avg(volume) AS avg_volume FROM daily GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY d.volume DESC, d.symbol, d.ts) AS INTEGER) AS rn, d.symbol, d.ts AS "timestamp",
       d.volume, a.avg_volume, d.volume / a.avg_volume AS ratio
FROM daily d JOIN a USING (symbol) WHERE d.volume > 2 * a.avg_volume
ORDER BY d.volume DESC, d.symbol, d.ts LIMIT 20
"""

PRICE_VOLUME_STATS_SQL = DAILY_BARS_CTE + """
SELECT symbol, count(*) AS bars, avg(close) AS avg_close, stddev_samp(close) AS std_close, min(close) AS min_close,
       max(close) AS max_close, max(close) - min(close) AS close_range, CAST(sum(volume) AS BIGINT) AS total_volume,
       avg(volume) AS avg_volume, stddev_samp(close) * sqrt(252) * 100 AS close_std_annualized_pct
FROM daily GROUP BY symbol
"""

MONTHLY_METRICS_SQL = DAILY_BARS_CTE + """
, a AS (SELECT symbol, count(*) AS bars, stddev_samp(r) FILTER (WHERE pos > n - 21) AS sd_tail, stddev_samp(r) AS sd,
               avg(volume) AS av, arg_max(close, ts) AS last, max(close) FILTER (WHERE pos = n - 20) AS base
        FROM daily GROUP BY symbol)
SELECT symbol, bars,
       CASE WHEN bars >= 20 THEN sd_tail * sqrt(252) * 100 END AS volatility_monthly_pct,
       CASE WHEN bars >= 20 THEN sd * sqrt(252) * 100 END AS volatility_annual_pct,
       CASE WHEN bars >= 20 THEN CAST(trunc(av) AS BIGINT) END AS avg_volume,
       CASE WHEN bars >= 20 THEN last END AS latest_price,
       CASE WHEN bars >= 20 THEN CASE WHEN bars > 21 THEN (last / base - 1) * 100 ELSE 0 END END AS price_change_1m_pct
FROM a
"""

PERFORMANCE_METRICS_SQL = DAILY_BARS_CTE + """
, a AS (SELECT symbol, count(*) AS bars, stddev_samp(r) AS sd, avg(r) AS mu, avg(volume) AS avg_volume,
               max(CASE WHEN isnan(high) THEN NULL ELSE high END) - min(CASE WHEN isnan(low) THEN NULL ELSE low END)
                 AS price_range,
               arg_min(close, ts) AS first, arg_max(close, ts) AS last
        FROM daily GROUP BY symbol)
SELECT symbol, bars, sd * sqrt(252) AS volatility, avg_volume, price_range, (last - first) / first AS total_return,
       CASE WHEN sd > 0 THEN mu * 252 / (sd * sqrt(252)) ELSE 0 END AS sharpe_ratio
FROM a WHERE bars >= 30
"""

LATEST_VOLATILITY_SQL = DAILY_BARS_CTE + """
, a AS (SELECT symbol, count(r) FILTER (WHERE pos > n - 252) AS c, stddev_samp(r) FILTER (WHERE pos > n - 252) AS sd,
               max(ts) AS t1 FROM daily GROUP BY symbol)
SELECT symbol, CASE WHEN c = 252 THEN round(sd * sqrt(252), 4) END AS latest_volatility,
       CASE WHEN c = 252 THEN CAST(t1 AS DATE) END AS as_of_date
FROM a
"""

HIGH_CORRELATION_PAIRS_SQL = DAILY_BARS_CTE + """
, p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.r AS x, b.r AS y
        FROM daily a JOIN daily b ON a.ts = b.ts AND a.symbol < b.symbol
        WHERE a.r IS NOT NULL AND b.r IS NOT NULL),
c AS (SELECT symbol1, symbol2,
             CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
                  THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation,
             CAST(count(*) AS INTEGER) AS observations
      FROM p GROUP BY symbol1, symbol2)
SELECT * FROM c WHERE abs(correlation) > 0.8
"""

PAIR_SPREAD_SQL = DAILY_BARS_CTE + """
, p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.ts, a.close AS x, b.close AS y, a.close / b.close AS ratio
        FROM daily a JOIN daily b ON a.ts = b.ts AND a.symbol < b.symbol),
s AS (SELECT symbol1, symbol2, count(*) AS n,
             CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
                  THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS price_correlation,
             avg(ratio) AS mean_ratio, stddev_samp(ratio) AS std_ratio, arg_max(ratio, ts) AS current_ratio
      FROM p GROUP BY symbol1, symbol2)
SELECT symbol1, symbol2, CAST(n AS INTEGER) AS observations, price_correlation, mean_ratio, std_ratio, current_ratio,
       CASE WHEN std_ratio <> 0 THEN (current_ratio - mean_ratio) / std_ratio ELSE 0 END AS z_score
FROM s WHERE n >= 30
"""

EVENT_CONTEXT_SQL = DAILY_BARS_CTE + """
SELECT e.symbol, CAST(e.ts AS DATE) AS event_date, e.r AS event_return, CAST(b.ts AS DATE) AS bar_date,
       CAST(date_diff('day', CAST(e.ts AS DATE), CAST(b.ts AS DATE)) AS INTEGER) AS day_offset, b.close, b.r
FROM daily e JOIN daily b ON e.symbol = b.symbol
  AND CAST(b.ts AS DATE) BETWEEN CAST(e.ts AS DATE) - INTERVAL 5 DAY AND CAST(e.ts AS DATE) + INTERVAL 5 DAY
WHERE abs(e.r) > 0.03
"""

INTEGRITY_REPORT_SQL = CANONICAL_BARS_CTE + """
, f AS (SELECT *, open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AS present FROM canon)
SELECT symbol, count(*) AS total_records,
       count(*) FILTER (WHERE present AND open > 0 AND high > 0 AND low > 0 AND close > 0) AS valid_prices,
       count(*) FILTER (WHERE volume >= 0) AS valid_volumes,
       count(*) FILTER (WHERE present AND high >= greatest(open, close) AND low <= least(open, close)) AS valid_ohlc,
       100.0 * count(*) FILTER (WHERE present AND open > 0 AND high > 0 AND low > 0 AND close > 0) / count(*)
         AS price_rate,
       100.0 * count(*) FILTER (WHERE volume >= 0) / count(*) AS volume_rate,
       100.0 * count(*) FILTER (WHERE present AND high >= greatest(open, close) AND low <= least(open, close))
         / count(*) AS ohlc_rate,
       avg(close) AS avg_close, min(volume) AS min_volume, max(volume) AS max_volume
FROM f GROUP BY symbol
"""

FUND_SCORECARD_SQL = DAILY_BARS_CTE + """
, f AS (SELECT upper(trim(symbol)) AS symbol, expense_ratio, index_tracked FROM funds
        WHERE expense_ratio IS NOT NULL AND index_tracked IS NOT NULL),
a AS (SELECT d.symbol, round_even(stddev_samp(r), 4) AS volatility_daily, round_even(avg(r), 4) AS avg_daily_return,
             round_even(avg(volume), 4) AS avg_volume, round_even(arg_min(close, ts), 4) AS first_price,
             round_even(arg_max(close, ts), 4) AS last_price
      FROM daily d JOIN f USING (symbol) GROUP BY d.symbol),
s AS (SELECT a.symbol, f.index_tracked, f.expense_ratio, volatility_daily, avg_daily_return, avg_volume, first_price,
             last_price, volatility_daily * sqrt(252) AS volatility_annual, avg_daily_return * 252 AS annual_return,
             (last_price / first_price - 1) * 100 AS total_return,
             volatility_daily * sqrt(252) / (f.expense_ratio + 0.01) AS score
      FROM a JOIN f USING (symbol))
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, symbol) AS INTEGER) AS rn, * FROM s
"""

ROLLING_STATISTICS_SQL = DAILY_BARS_CTE + """
, w AS (SELECT d.*, s.n_days FROM daily d CROSS JOIN (VALUES (30), (90), (252)) s(n_days)),
f AS (SELECT a.symbol, a.ts, a.n_days, b.r, b.close, b.pos AS bpos, a.pos AS apos
      FROM w a JOIN daily b ON a.symbol = b.symbol AND b.pos BETWEEN a.pos - a.n_days + 1 AND a.pos),
g AS (SELECT symbol, ts, n_days, count(r) AS c, avg(r) AS mean_return, stddev_samp(r) AS std_dev,
             stddev_pop(r) AS sdp, quantile_cont(r, 0.05) AS var_95, skewness(r) AS skew_s, kurtosis_pop(r) AS kurt,
             count(*) AS frame_rows, list(close ORDER BY bpos) AS closes
      FROM f GROUP BY symbol, ts, n_days)
SELECT symbol, ts AS "timestamp", CAST(n_days AS INTEGER) AS window_days, mean_return, std_dev,
       CASE WHEN std_dev > 0 THEN mean_return / std_dev * sqrt(252) END AS sharpe_ratio, var_95,
       CASE WHEN sdp > 0 THEN skew_s * (c - 2) / sqrt(c * (c - 1)) END AS skewness,
       CASE WHEN sdp > 0 THEN kurt END AS kurtosis,
       list_min(list_transform(list_zip(closes, range(1, len(closes) + 1)),
                               lambda p: p[1] / list_max(closes[1:p[2]]) - 1)) AS max_drawdown
FROM g WHERE c = n_days AND frame_rows = n_days
"""

ROLLING_CORRELATION_SQL = DAILY_BARS_CTE + """
, p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.ts, a.r AS x, b.r AS y
        FROM daily a JOIN daily b ON a.ts = b.ts AND a.symbol < b.symbol
        WHERE a.r IS NOT NULL AND b.r IS NOT NULL),
w AS (SELECT *, count(*) OVER f30 AS c30, covar_samp(x, y) OVER f30 AS cov30, stddev_samp(x) OVER f30 AS sx30,
             stddev_samp(y) OVER f30 AS sy30,
             count(*) OVER f90 AS c90, covar_samp(x, y) OVER f90 AS cov90, stddev_samp(x) OVER f90 AS sx90,
             stddev_samp(y) OVER f90 AS sy90,
             count(*) OVER f252 AS c252, covar_samp(x, y) OVER f252 AS cov252, stddev_samp(x) OVER f252 AS sx252,
             stddev_samp(y) OVER f252 AS sy252
      FROM p
      WINDOW f30 AS (PARTITION BY symbol1, symbol2 ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
             f90 AS (PARTITION BY symbol1, symbol2 ORDER BY ts ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
             f252 AS (PARTITION BY symbol1, symbol2 ORDER BY ts ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
SELECT symbol1, symbol2, ts AS date,
       CASE WHEN c30 = 30 AND sx30 > 0 AND sy30 > 0 THEN cov30 / (sx30 * sy30) END AS correlation_30d,
       CASE WHEN c90 = 90 AND sx90 > 0 AND sy90 > 0 THEN cov90 / (sx90 * sy90) END AS correlation_90d,
       CASE WHEN c252 = 252 AND sx252 > 0 AND sy252 > 0 THEN cov252 / (sx252 * sy252) END AS correlation_252d,
       CASE WHEN c30 = 30 THEN cov30 END AS covariance_30d
FROM w
"""

GATE_VALID_SYMBOLS_SQL = """
WITH r AS (
  SELECT upper(trim(symbol)) AS symbol,
         CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                   OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN false
              ELSE NOT (open <= 0 OR high < greatest(open, close) OR low > least(open, close) OR volume < 0)
         END AS ok
  FROM bars WHERE symbol IS NOT NULL)
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE ok) AS valid_rows,
       100.0 * count(*) FILTER (WHERE ok) / count(*) AS valid_rate,
       count(*) FILTER (WHERE ok) = count(*) AS passes
FROM r GROUP BY symbol
"""

FRESHNESS_SQL = CANONICAL_BARS_CTE + """
, l AS (SELECT symbol, timeframe, max(ts) AS last_bar FROM canon GROUP BY symbol, timeframe),
a AS (SELECT *, CAST(date_diff('day', CAST(last_bar AS DATE), DATE '2026-12-31') AS INTEGER) AS age_days,
             CASE isodow(DATE '2026-12-31') WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS expected_age FROM l)
SELECT symbol, timeframe, last_bar, age_days, expected_age, age_days <= expected_age + 1 AS fresh,
       age_days > expected_age AS warning
FROM a
"""

TABLE_SUMMARY_SQL = CANONICAL_BARS_CTE + """
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols, list_sort(list(DISTINCT symbol)) AS symbol_list,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM canon
"""

QUERY_BARS_SQL = CANONICAL_BARS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, symbol, timeframe) AS INTEGER) AS rn, symbol, timeframe,
       ts AS "timestamp", open, high, low, close, volume
FROM canon ORDER BY ts DESC, symbol, timeframe LIMIT 100
"""

LOOKBACK_BARS_SQL = CANONICAL_BARS_CTE + """
SELECT symbol, ts AS "timestamp", open, high, low, close, volume FROM canon
WHERE timeframe = '1day' AND ts BETWEEN TIMESTAMPTZ '2026-12-31 00:00:00+00' - INTERVAL 30 DAY
                                    AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""

RESAMPLE_BARS_SQL = CANONICAL_BARS_CTE + """
SELECT symbol, '1hour' AS timeframe, date_trunc('hour', ts) AS "timestamp", first(open ORDER BY ts) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY ts) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS bars
FROM canon WHERE timeframe = '1min' GROUP BY symbol, date_trunc('hour', ts)
"""

INDEX_SUMMARY_SQL = "WITH card AS (" + FUND_SCORECARD_SQL + """)
SELECT index_tracked, count(*) AS funds, avg(total_return) AS mean_total_return,
       quantile_cont(volatility_annual, 0.0) AS min_volatility, quantile_cont(volatility_annual, 0.25) AS q1_volatility,
       quantile_cont(volatility_annual, 0.5) AS median_volatility,
       quantile_cont(volatility_annual, 0.75) AS q3_volatility, quantile_cont(volatility_annual, 1.0) AS max_volatility
FROM card GROUP BY index_tracked
"""

CHEAPEST_FUND_PER_INDEX_SQL = "WITH card AS (" + FUND_SCORECARD_SQL + """)
SELECT index_tracked, symbol, expense_ratio, volatility_annual, score FROM (
  SELECT *, row_number() OVER (PARTITION BY index_tracked ORDER BY expense_ratio, score DESC NULLS LAST, symbol) AS k
  FROM card) WHERE k = 1
"""

RANK_FUNDS_SQL = "WITH m AS (" + SYMBOL_METRICS_SQL + """),
f AS (SELECT upper(trim(symbol)) AS symbol, name, index_tracked, expense_ratio FROM funds)
SELECT CAST(row_number() OVER (ORDER BY m.volatility_pct DESC NULLS LAST, f.expense_ratio NULLS LAST, f.symbol)
            AS INTEGER) AS rank,
       f.symbol, f.name, f.index_tracked, m.volatility_pct, f.expense_ratio
FROM f LEFT JOIN m USING (symbol)
"""

CROSSOVER_BACKTEST_SQL = DAILY_BARS_CTE + """
, a AS (SELECT symbol, ts, r, row_number() OVER w AS p,
               avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS fast,
               avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS slow
        FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY ts))
, h AS (SELECT *, p > 50 AND lag(fast - slow > 1e-9 * slow) OVER (PARTITION BY symbol ORDER BY ts) AS held FROM a)
, e AS (SELECT *, CASE WHEN held THEN r ELSE 0 END AS g,
               held AND NOT lag(held) OVER (PARTITION BY symbol ORDER BY ts) AS entry FROM h)
, q AS (SELECT *, product(1 + g) OVER (PARTITION BY symbol ORDER BY ts) AS equity FROM e WHERE p > 50)
, m AS (SELECT *, greatest(1, max(equity) OVER (PARTITION BY symbol ORDER BY ts)) AS peak FROM q)
SELECT symbol, count(*) AS days, count(*) FILTER (held) AS days_held, count(*) FILTER (entry) AS entries,
       product(1 + g) - 1 AS strategy_return, product(1 + r) - 1 AS hold_return,
       CASE WHEN stddev_samp(g) > 0 THEN avg(g) / stddev_samp(g) * sqrt(252) END AS sharpe_ratio,
       min(equity / peak - 1) AS max_drawdown
FROM m GROUP BY symbol
"""

MODEL_FEATURES_SQL = DAILY_BARS_CTE + """, f AS (
  SELECT symbol, ts, pos, r AS return_1, close / lag(close, 5) OVER s - 1 AS return_5,
         close / lag(close, 20) OVER s - 1 AS return_20,
         stddev_samp(r) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility_20,
         avg(close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
           / avg(close) OVER (s ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS trend,
         avg(volume) OVER (s ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual, volume,
         lead(close, 5) OVER s / close - 1 AS label, lead(ts, 5) OVER s AS known
  FROM daily WINDOW s AS (PARTITION BY symbol ORDER BY ts)
), kept AS (
  SELECT *, dense_rank() OVER (ORDER BY ts DESC) AS age FROM f WHERE pos >= 51
), cut AS (
  SELECT min(ts) AS first FROM kept WHERE age <= (SELECT count(DISTINCT ts) // 5 FROM kept)
)
SELECT symbol, ts AS "timestamp", return_1, return_5, return_20, volatility_20, trend,
       CASE WHEN usual > 0 THEN volume / usual END AS volume_ratio,
       return_20 - avg(return_20) OVER (PARTITION BY ts) AS relative_20, label,
       CASE WHEN label IS NULL THEN 'predict' WHEN ts >= first THEN 'test'
            WHEN first IS NULL OR known < first THEN 'train' ELSE 'gap' END AS split
FROM kept, cut
"""
