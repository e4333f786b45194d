"""Scheduled jobs: nightly fund updates, fund loads and the analytics runs that write result tables.

Each job takes (spark, data_dir, ...) with the landed tables in `data_dir`, writes
its outputs under a fresh run folder below the session's shared checkpoint
directory and returns its main result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions import series
from marketspark.functions.columns import SQRT_252, norm_symbol
from marketspark.operators import events, funds as fund_ops, pairs, quality, risk
from marketspark.plans import analytics, ingest
from marketspark.session import materialize, run_folder
from marketspark.sources import payloads as pl, store
from marketspark.sources.bars import daily_bars, daily_series, first_loaded
from marketspark.sources.results import append_run, read_results
from marketspark.sources.tables import read_table

AS_OF = ingest.AS_OF
ANNUAL_PCT = SQRT_252 * 100
MINUTES_FROM = "minute_bars_from"


def write_csv(df: DataFrame, path: str) -> None:
    """A report as one headed CSV file (reports are one row per symbol or fund)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def with_simple_returns(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Add pos, n, prev_close and r (NULL on the first bar or after a zero close) to daily bars."""
    s = series.sequence(bars, [key], "timestamp", series.time_bucket("timestamp"), carry=["close"])
    return s.withColumn("r", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1))


def fund_symbols(funds: DataFrame) -> DataFrame:
    return funds.select(norm_symbol("symbol").alias("symbol")).distinct()


def fetched_bars(payloads: DataFrame, numeric=("close",)) -> DataFrame:
    """Status-200 daily envelope bars with the given fields numeric; first fetch wins per (symbol, date)."""
    e = pl.decode_bar_envelopes(payloads).where(F.col("date").isNotNull())
    for c in numeric:
        e = e.where(F.col(c).isNotNull() & ~F.isnan(c))
    e = e.withColumn("timestamp", F.to_timestamp("date"))
    return first_loaded(e, ["symbol", "timestamp"], ["open", "high", "low", "close", "adj_close", "volume", "date"],
                        order=("fetched_at", "payload_id"))


# Nightly report ------------------------------------------------------------------------

def daily_report(spark, data_dir, as_of=AS_OF):
    """Per symbol: records and date range, with last price, volatility and mean volume of the last 30 bars."""
    report = risk.recent_report(daily_series(read_table(spark, data_dir, "bars")))
    write_csv(report, f"{run_folder(spark, 'daily_report')}/daily_report_{as_of}.csv")
    return report


def new_daily_table(spark, data_dir) -> str:
    """Create a table of the landed daily bars for `nightly_fund_update` to keep up to date; returns its name."""
    stored = daily_bars(read_table(spark, data_dir, "bars")).select("symbol", "timestamp", "open", "high", "low", "close",
                                                                    "volume")
    return store.create_table(spark, store.table_name("nightly_daily"), f"{run_folder(spark, 'nightly_daily')}/bars",
                              stored.withColumn("period", F.date_format("timestamp", "yyyy")), partition_cols=["period"])


def nightly_fund_update(spark, data_dir, as_of=AS_OF, days: int = 5, table: str | None = None):
    """Add newly fetched fund bars not yet stored, then report the last 30 bars of every symbol.

    `table` names the stored daily table to update; without it, one is made from the landed bars.
    """
    folder = run_folder(spark, "nightly_fund_update")
    name = table or new_daily_table(spark, data_dir)
    day = F.lit(as_of).cast("date")
    fetched = fetched_bars(read_table(spark, data_dir, "payloads"), ("open", "high", "low", "close"))
    fetched = fetched.join(fund_symbols(read_table(spark, data_dir, "funds")), "symbol", "left_semi")
    fetched = fetched.where((F.col("date") >= F.date_sub(day, days)) & (F.col("date") <= day))
    fetched = fetched.select("symbol", "timestamp", "open", "high", "low", "close", "volume") \
        .withColumn("period", F.date_format("timestamp", "yyyy"))
    store.append_unseen(spark, name, fetched, ["symbol", "timestamp"], partition_cols=["period"])
    bars = with_simple_returns(spark.table(name).drop("period"))
    report = risk.recent_report(bars)
    write_csv(report, f"{folder}/nightly_report_{as_of}.csv")
    return report


def update_validated_bars(spark, table: str, payloads: DataFrame, report_folder: str) -> DataFrame:
    """Load the fetched daily bars of fully valid symbols into the stored table (symbol, date, ..., period).

    A symbol loads whole or not at all, and stored bars never change, so a second run adds nothing. The rules
    that kept symbols out are written to `report_folder`/rejected. Returns, per symbol stored or fetched, the
    fetched, invalid and added bars, and the count and date range of its history read back from the table.
    """
    checked = materialize(quality.checked_daily_bars(payloads))
    verdicts = materialize(quality.fetch_verdicts(payloads, checked))
    (checked.join(verdicts.where("not loaded").select("symbol"), "symbol", "left_semi")
     .select("symbol", F.explode("errors").alias("rule")).groupBy("symbol", "rule").count()
     .write.json(f"{report_folder}/rejected"))
    passing = checked.join(verdicts.where("loaded").select("symbol"), "symbol", "left_semi").drop("errors")
    added = store.append_unseen(spark, table, passing.withColumn("period", F.date_format("date", "yyyy")),
                                ["symbol", "date"], partition_cols=["period"])
    history = spark.table(table).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    fetched = verdicts.select("symbol", F.col("rows").alias("fetched"), (F.col("rows") - F.col("valid_rows")).alias("invalid"),
                              "loaded")
    report = (fetched.join(added.groupBy("symbol").agg(F.count(F.lit(1)).alias("added")), "symbol", "left")
              .join(history, "symbol", "full").fillna(0, ["fetched", "invalid", "added", "records"]).fillna(False, ["loaded"]))
    return report.select("symbol", "fetched", "invalid", "loaded", "added", "records", "first_date", "last_date")


def new_dated_table(spark, data_dir) -> str:
    """Create a table of the landed daily bars, one per symbol and UTC date, for `update_validated_bars`."""
    bars = ingest.stored_daily(read_table(spark, data_dir, "bars")).withColumn("date", F.to_date("timestamp"))
    bars = bars.groupBy("symbol", "date").agg(
        F.min(F.struct("timestamp", "open", "high", "low", "close", "volume")).alias("b")).select("symbol", "date", "b.*")
    return store.create_table(
        spark, store.table_name("validated_daily"), f"{run_folder(spark, 'validated_daily')}/bars",
        bars.drop("timestamp").withColumn("period", F.date_format("date", "yyyy")), partition_cols=["period"])


def validated_bar_update(spark, data_dir, table: str | None = None):
    """Update stored daily bars from landed responses, all or nothing per symbol, and verify each history.

    `table` names the stored table to update; without it, one is made from the landed bars.
    """
    return update_validated_bars(spark, table or new_dated_table(spark, data_dir), read_table(spark, data_dir, "payloads"),
                                 run_folder(spark, "validated_bar_update"))


# Minute and monthly update -------------------------------------------------------------

def month_metrics(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Monthly metrics of fetched fund bars, rounded to 2 places (NULL under `min_bars` bars)."""
    m = risk.monthly_metrics(with_simple_returns(bars), tail=21, min_bars=min_bars)
    return m.select("symbol", F.round("volatility_monthly_pct", 2).alias("volatility_monthly"),
                    F.round("volatility_annual_pct", 2).alias("volatility_annual"), "avg_volume",
                    F.round("latest_price", 2).alias("latest_price"),
                    F.round("price_change_1m_pct", 2).alias("price_change_1m"))


def minute_bar_update(spark, data_dir, as_of=AS_OF, keep_days: int = 30, table: str | None = None):
    """Store new daily fund bars and minute bars, trim old minute bars, rank funds by 1-month volatility.

    `table` names the stored bar table to update; without it, one is made from the landed bars. Minute bars
    of days that were trimmed once are not stored again, even if `keep_days` grows.
    """
    folder = run_folder(spark, "minute_bar_update")
    payloads = read_table(spark, data_dir, "payloads")
    funds = read_table(spark, data_dir, "funds")
    name = table
    if name is None:
        name = ingest.new_bar_table(spark, "minute_bar_update")
        ingest.load_bar_files(spark, read_table(spark, data_dir, "bars"), name)
    day = F.lit(as_of).cast("date")
    fetched = fetched_bars(payloads, ("open", "high", "low", "close")).join(fund_symbols(funds), "symbol", "left_semi")
    month = fetched.where((F.col("date") >= F.date_sub(day, 30)) & (F.col("date") <= day))
    minute = ingest.ingest_bars(payloads, read_table(spark, data_dir, "universe")).where(F.col("timeframe") == "1min")
    cols = spark.table(name).columns

    def conform(df, timeframe):
        out = df.withColumn("timeframe", F.lit(timeframe))
        for c, t in (("asset_class", "string"), ("index_membership", "string"), ("adj_close", "double"),
                     ("vwap", "double"), ("returns", "double"), ("log_returns", "double"), ("data_source", "string")):
            if c not in out.columns:
                out = out.withColumn(c, F.lit(None).cast(t))
        out = out.withColumn("inserted_at", F.current_timestamp()).withColumn(
            "period", store.period_of("timeframe", "timestamp"))
        return out.select(*cols)

    store.append_unseen(spark, name, conform(fetched.drop("date"), "1day"), ingest.KEY)
    # Trim minute bars before midnight of as_of - keep_days: whole day partitions leave the catalog unread.
    # Their files stay, so a bar appended to such a day would bring them back.
    cutoff = spark.range(1).select(F.date_format(F.date_sub(day, keep_days), "yyyy-MM-dd")).first()[0]
    known = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    cutoff = max(cutoff, known.get(MINUTES_FROM, cutoff))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{MINUTES_FROM}' = '{cutoff}')")
    store.append_unseen(spark, name, conform(minute, "1min").where(F.col("period") >= cutoff), ingest.KEY)
    old = [p for p in store.list_partitions(spark, name) if p["timeframe"] == "1min" and p["period"] < cutoff]
    store.drop_partitions(spark, name, old)
    exports = conform(fetched.drop("date"), "1day").unionByName(conform(minute, "1min")).drop("period")
    ingest.export_bars_to(exports.withColumn("asset_class", F.coalesce("asset_class", F.lit("N/A"))),
                          f"{folder}/exports")
    metrics = month_metrics(month.select("symbol", "timestamp", "open", "high", "low", "close", "volume"))
    f = fund_ops.clean_funds(funds).select("symbol", "name", "expense_ratio")
    j = f.join(metrics, "symbol", "left")
    rank = F.row_number().over(Window.orderBy(F.col("volatility_monthly").desc_nulls_last(),
                                              F.col("expense_ratio").asc_nulls_last(), F.col("symbol").asc()))
    out = j.select(rank.alias("rank"), "symbol", "name", "expense_ratio", "volatility_monthly", "volatility_annual",
                   "avg_volume", "latest_price", "price_change_1m")
    write_csv(out, f"{folder}/fund_ranking_{as_of}.csv")
    return out


# Fund downloads and loads --------------------------------------------------------------

def fund_history_download(spark, data_dir):
    """Each fund's decoded daily history with fund facts, daily return and 20-day volatility, exported."""
    funds = fund_ops.clean_funds(read_table(spark, data_dir, "funds"))
    bars = fetched_bars(read_table(spark, data_dir, "payloads")).join(funds.select("symbol"), "symbol", "left_semi")
    s = with_simple_returns(bars)
    f = series.framed(s, "pos", before=19)
    w = series.frame_window(["symbol"], "pos", 19)
    f = f.withColumn("_cnt", F.count("r").over(w)).withColumn("_sd", F.stddev_samp("r").over(w))
    s = series.unframe(f)
    out = s.join(funds, "symbol").select(
        "date", "symbol", F.col("name").alias("etf_name"), "index_tracked", "expense_ratio", "open", "high", "low",
        "close", "adj_close", "volume", F.col("r").alias("daily_return"),
        F.when(F.col("_cnt") == 20, F.col("_sd") * SQRT_252).alias("volatility_20d"))
    folder = run_folder(spark, "fund_history_download")
    staged = materialize(out)
    per_fund = staged.repartition("symbol")
    per_fund.write.mode("overwrite").option("header", True).partitionBy("symbol").csv(f"{folder}/per_fund/csv")
    per_fund.write.mode("overwrite").partitionBy("symbol").parquet(f"{folder}/per_fund/parquet")
    staged.write.mode("overwrite").option("header", True).csv(f"{folder}/combined/csv")
    staged.write.mode("overwrite").parquet(f"{folder}/combined/parquet")
    return staged


def load_metrics(bars: DataFrame) -> DataFrame:
    """Five-year load metrics per symbol, rounded to 2 places, NULL under 20 bars."""
    m = risk.symbol_metrics(with_simple_returns(bars), tail=30, min_bars=20)
    return m.select("symbol", F.round("volatility_pct", 2).alias("volatility"),
                    F.round("volatility_30d_pct", 2).alias("volatility_30d"), "avg_volume",
                    F.round("latest_price", 2).alias("latest_price"), "total_records", "first_date", "last_date")


def fund_metrics_load(spark, data_dir, table: str | None = None):
    """Decode daily bars, compute metrics, replace stored histories, and rank funds and stocks.

    `table` names the published histories to update; without it, they are made from the landed bars.
    """
    folder = run_folder(spark, "fund_metrics_load")
    payloads = read_table(spark, data_dir, "payloads")
    bars = fetched_bars(payloads).select("symbol", "timestamp", "open", "high", "low", "close", "volume")
    bars = materialize(store.by_partition(bars, ["symbol"]))
    ingest.replace_histories(spark, table or ingest.new_history_table(spark, data_dir), bars)
    bars.write.mode("overwrite").option("header", True).partitionBy("symbol").csv(f"{folder}/exports/csv")
    bars.write.mode("overwrite").partitionBy("symbol").parquet(f"{folder}/exports/parquet")
    m = load_metrics(bars)
    f = fund_ops.clean_funds(read_table(spark, data_dir, "funds")).select("symbol", "name", "expense_ratio")
    j = m.join(f.withColumn("_fund", F.lit(True)), "symbol", "left")
    etf = j.where(F.col("_fund").isNotNull())
    etf_rank = F.row_number().over(Window.orderBy(F.col("volatility").desc_nulls_last(),
                                                  F.col("expense_ratio").asc_nulls_last(), F.col("symbol").asc()))
    cols = ["name", "expense_ratio", "volatility", "volatility_30d", "avg_volume", "latest_price", "total_records",
            "first_date", "last_date"]
    etfs = etf.select(F.lit("ETF").alias("type"), etf_rank.alias("rank"), "symbol", *cols)
    order = [F.col("volatility").desc(), F.col("symbol").asc()]
    stocks = (j.where(F.col("_fund").isNull() & F.col("volatility").isNotNull()).orderBy(*order).limit(5)
              .select(F.lit("Stock").alias("type"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "symbol", *cols))
    write_csv(etfs, f"{folder}/etf_ranking.csv")
    write_csv(stocks, f"{folder}/stock_ranking.csv")
    return etfs.unionByName(stocks)


def fund_profile_load(spark, data_dir, table: str | None = None):
    """Settle each fund's fee from profiles, compute risk metrics from its bars, and rank the funds.

    Fetched bars not yet stored are added to the daily table `table`, or to one made from the landed bars.
    """
    folder = run_folder(spark, "fund_profile_load")
    payloads = read_table(spark, data_dir, "payloads")
    funds = read_table(spark, data_dir, "funds")
    profiles = pl.decode_fund_profiles(payloads, funds)
    bars = fetched_bars(payloads).join(fund_symbols(funds), "symbol", "left_semi").select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume")
    store.append_unseen(spark, table or new_daily_table(spark, data_dir),
                        bars.withColumn("period", F.date_format("timestamp", "yyyy")), ["symbol", "timestamp"],
                        partition_cols=["period"])
    s = with_simple_returns(bars)
    in_tail = F.col("pos") > F.col("n") - 30
    agg = s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_records"), F.stddev_samp("r").alias("sd"),
        F.stddev_samp(F.when(in_tail, F.col("r"))).alias("sd30"), F.avg("volume").alias("av"),
        (F.max("close") - F.min("close")).alias("rng"), F.max(F.struct("timestamp", "close"))["close"].alias("last"))
    ok = F.col("total_records") >= 20
    m = agg.select("symbol", F.when(ok, F.round(F.col("sd") * SQRT_252, 4)).alias("volatility_annual"),
                   F.when(ok, F.round(F.col("sd30") * SQRT_252, 4)).alias("volatility_30d"),
                   F.when(ok, F.col("av").cast("long")).alias("avg_volume"),
                   F.when(ok, F.round("rng", 2)).alias("price_range"), F.when(ok, F.round("last", 2)).alias("latest_price"),
                   "total_records")
    j = profiles.join(m, "symbol", "left")
    rank = F.row_number().over(Window.orderBy(F.col("volatility_annual").desc_nulls_last(),
                                              F.col("expense_ratio").asc_nulls_last(), F.col("symbol").asc()))
    out = j.select(rank.alias("rank"), "symbol", "name", "expense_ratio", "volatility_annual", "volatility_30d",
                   "avg_volume", "price_range", "latest_price", F.col("total_records").cast("long"))
    write_csv(out, f"{folder}/fund_ranking.csv")
    return out


# Analytics runs ------------------------------------------------------------------------

def analytics_tables_refresh(spark, data_dir, calculated_at=None, results_dir: str | None = None, run: str | None = None):
    """Recompute beta, pair correlations, volatility metrics and events; append each to its result table.

    The tables lie in `results_dir` and keep the rows of earlier runs; without it, a new folder is used. Read them
    with `sources.results.read_results`: a run counts in all four tables or in none. Repeating a run under the same
    name `run` after it has succeeded adds nothing. Returns the row count of each table after this run.
    """
    folder = results_dir or run_folder(spark, "analytics_tables_refresh")
    daily = materialize(daily_series(read_table(spark, data_dir, "bars")))
    stamp = F.lit(calculated_at).cast("timestamp") if calculated_at else F.current_timestamp()
    results = {
        "beta_results": risk.beta(daily).select(
            "symbol", F.round("beta", 3).alias("beta"), F.round("r_squared", 3).alias("r_squared"),
            F.round("correlation", 3).alias("correlation"), "observations"),
        "correlation_matrix": pairs.correlation_pairs(daily, min_obs=1).select(
            "symbol1", "symbol2", F.round("correlation", 3).alias("correlation"), "observations"),
        "volatility_metrics": risk.volatility_metrics(daily).select(
            "symbol", F.round("annual_volatility_pct", 2).alias("annual_volatility_pct"),
            F.round("annual_return_pct", 2).alias("annual_return_pct"), F.round("sharpe_ratio", 2).alias("sharpe_ratio"),
            "observations"),
        "significant_events": events.significant_events(daily).select(
            "symbol", F.col("event_date").cast("timestamp").alias("event_date"), "return_pct", "close_price",
            "event_type"),
    }
    stamped = {t: df.withColumn("detected_at" if t == "significant_events" else "calculated_at", stamp)
               for t, df in results.items()}
    append_run(spark, folder, stamped, run)
    counts = [read_results(spark, folder, t).groupBy().count().select(F.lit(t).alias("table"), F.col("count").alias("rows"))
              for t in results]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def analytics_report(spark, data_dir):
    """Comprehensive analysis run written as result files; returns the one-row summary."""
    folder = run_folder(spark, "analytics_report")
    daily = materialize(daily_series(read_table(spark, data_dir, "bars")))
    results = {
        "beta": risk.beta(daily, min_obs=20),
        "capm": risk.capm(daily),
        "correlation_matrix": pairs.correlation_matrix(daily),
        "high_correlations": pairs.high_correlation_pairs(daily),
        "pair_spreads": pairs.pair_spread(daily),
        "pair_signals": pairs.pair_signals(daily),
        "events": events.significant_events(daily),
        "event_study": events.event_study(daily),
    }
    for name, df in results.items():
        df.write.mode("overwrite").option("header", True).csv(f"{folder}/{name}")
    summary = analytics.analytics_summary(spark, data_dir)
    write_csv(summary, f"{folder}/summary")
    return summary


def fund_analysis_dashboard(spark, data_dir):
    """Score funds from the newest fund export, mark each index's cheapest fund and summarise indexes.

    Returns the scorecard with the index summary and a cheapest-fund flag attached.
    """
    folder = run_folder(spark, "fund_analysis_dashboard")
    funds = read_table(spark, data_dir, "funds")
    snap = ingest.latest_export_snapshot(spark, data_dir)
    snap = snap.join(fund_symbols(funds).withColumnRenamed("symbol", "series_symbol"), "series_symbol", "left_semi")
    daily = daily_series(snap.drop("series_symbol", "series_timeframe"))
    card = materialize(fund_ops.fund_scorecard(daily, funds))
    cheapest = fund_ops.cheapest_fund_per_index(card)
    summary = fund_ops.index_summary(card)
    write_csv(card, f"{folder}/scorecard")
    write_csv(cheapest, f"{folder}/cheapest")
    write_csv(summary, f"{folder}/index_summary")
    flag = cheapest.select("symbol", F.lit(True).alias("cheapest_in_index"))
    return (card.join(flag, "symbol", "left").fillna(False, ["cheapest_in_index"])
            .join(summary.select("index_tracked", "funds", "mean_total_return", "median_volatility"), "index_tracked",
                  "left"))

