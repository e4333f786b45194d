"""Ingest and storage jobs: payloads and bar files into the canonical bar table, and table upkeep.

Each job takes (spark, data_dir, ...) where `data_dir` holds the landed tables,
writes whatever it stores under a fresh folder below the session's shared
checkpoint directory, and returns a DataFrame describing the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from marketspark import schemas
from marketspark.functions.columns import expected_age, nan_to_null, norm_symbol, norm_timeframe
from marketspark.operators import quality, reports, universe as uni
from marketspark.session import materialize, run_folder
from marketspark.sources import payloads as pl, store
from marketspark.sources.files import (combine_bars, conform_bars, file_name_parts, read_bars_csv, read_bars_parquet,
                                       with_typical_price)
from marketspark.sources.bars import canonical_bars, first_loaded, with_bar_returns
from marketspark.sources.tables import read_table

KEY = ["symbol", "timeframe", "timestamp"]
AS_OF = "2026-12-31"


# Canonical bars from landed bar files -------------------------------------------------

def file_bar_keys() -> list[Column]:
    """Symbol and timeframe of a landed bar-file row; the file's name fills in for missing ones."""
    name_sym, name_tf, _ = file_name_parts(F.col("source_file"))
    return [F.coalesce(norm_symbol("symbol"), name_sym).alias("symbol"),
            F.coalesce(norm_timeframe("timeframe"), name_tf).alias("timeframe")]


def canonical_from_files(raw: DataFrame) -> DataFrame:
    """Landed bar-file rows to the 16-column canonical table, one row per bar key."""
    df = raw.select(
        *file_bar_keys(), "timestamp",
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close", "adj_close")], "volume",
        "asset_class", "index_membership", "data_source", "inserted_at", "source_file")
    df = df.where(F.col("symbol").isNotNull() & F.col("timeframe").isNotNull())
    values = ["open", "high", "low", "close", "adj_close", "volume", "asset_class", "index_membership", "data_source"]
    d = first_loaded(df, KEY, values)
    return conform_bars(with_bar_returns(with_typical_price(d)))


def new_bar_table(spark: SparkSession, job: str) -> str:
    """Create an empty canonical bar table."""
    folder = run_folder(spark, job)
    name = store.table_name(job)
    rows = spark.createDataFrame([], schemas.CANONICAL_BARS)
    store.create_table(spark, name, f"{folder}/bars", rows.withColumn("period", store.period_of("timeframe", "timestamp")))
    return name


def load_bar_files(spark: SparkSession, raw: DataFrame, name: str) -> DataFrame:
    """Append the canonical form of landed bar-file rows to table `name`; returns the rows added."""
    canon = canonical_from_files(raw).withColumn("period", store.period_of("timeframe", "timestamp"))
    return store.append_unseen(spark, name, canon, KEY)


def bar_file_load(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load a folder of exported bar files, CSV and Parquet with any column layouts, and verify the counts.

    Bars go into `table`, or a new one. Stored bars win, so loading the same files a second time adds nothing. The
    counts of stored rows in total, by asset class, by timeframe and by symbol and timeframe must be those from before
    plus what was added; they are written to the run folder. Returns the table.
    """
    name = table or new_bar_table(spark, "bar_file_load")
    raw = combine_bars(*[read(spark, folder) for read in (read_bars_csv, read_bars_parquet)])
    before = materialize(reports.record_counts(spark.table(name)))
    added = reports.record_counts(load_bar_files(spark, materialize(raw), name))
    counts = materialize(load_counts(before, added, reports.record_counts(spark.table(name))))
    wrong = counts.where("records != stored_before + added").limit(5).collect()
    if wrong:
        raise RuntimeError(f"stored counts differ from what was loaded: {wrong}")
    counts.write.parquet(f"{run_folder(spark, 'bar_file_load')}/counts")
    return spark.table(name).select(*schemas.CANONICAL_COLUMNS)


def load_counts(before: DataFrame, added: DataFrame, after: DataFrame) -> DataFrame:
    """Records of each group of record_counts after a load, next to those before it and those it added."""
    group = ["level", "asset_class", "timeframe", "symbol"]
    parts = combine_bars(after, before.withColumnRenamed("records", "stored_before"), added.withColumnRenamed("records", "added"))
    return parts.groupBy(*group).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records", "stored_before", "added")])


# Canonical bars from vendor payloads -------------------------------------------------

def ingest_candidates(payloads: DataFrame) -> DataFrame:
    """Decoded bars with a rejection reason (NULL when acceptable)."""
    bars = pl.decoded_bars(payloads)
    price_ok = F.lit(True)
    for c in ("open", "high", "low", "close"):
        price_ok = price_ok & F.col(c).isNotNull() & ~F.isnan(c)
    reason = (F.when(~price_ok, "missing_or_non_numeric_price").when(F.col("symbol").isNull(), "missing_symbol")
              .when(F.col("timeframe").isNull(), "unknown_timeframe")
              .when(F.col("timestamp").isNull(), "unparsable_time"))
    return bars.withColumn("reason", reason)


def ingest_bars(payloads: DataFrame, universe: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Accepted payload bars as canonical rows: first fetch wins per key, typical price and returns."""
    cand = candidates if candidates is not None else ingest_candidates(payloads)
    acc = cand.where(F.col("reason").isNull())
    d = first_loaded(acc, KEY, ["open", "high", "low", "close", "volume", "source"],
                     order=("fetched_at", "payload_id"))
    u = uni.clean_universe(universe).select("symbol", F.col("asset_class").alias("_ac"),
                                            F.col("index_membership").alias("_im"))
    d = d.join(u, "symbol", "left")
    d = d.select(*KEY, "open", "high", "low", "close", "volume",
                 ((F.col("high") + F.col("low") + F.col("close")) / 3).alias("vwap"),
                 F.col("source").alias("data_source"), F.coalesce("_ac", F.lit("N/A")).alias("asset_class"),
                 F.coalesce("_im", F.lit("N/A")).alias("index_membership"))
    d = with_bar_returns(d)
    return d.select(*KEY, "open", "high", "low", "close", "volume", "vwap", "returns", "log_returns", "data_source",
                    "asset_class", "index_membership")


def quarantine(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejected payloads, rejected bars), each with a reason."""
    bad_payloads = pl.payload_rejections(payloads)
    bad_bars = ingest_candidates(payloads).where(F.col("reason").isNotNull())
    return bad_payloads, bad_bars


def bar_ingest(spark, data_dir):
    """Decode landed payloads into a new bar table, quarantining rejects, and return the stored table.

    The run folder also receives the quarantine tables and the load audit.
    """
    payloads = read_table(spark, data_dir, "payloads")
    universe = read_table(spark, data_dir, "universe")
    # Bodies are decoded once; quarantine, audit and the load all read the decoded candidates.
    candidates = materialize(ingest_candidates(payloads))
    bars = ingest_bars(payloads, universe, candidates)
    folder = run_folder(spark, "bar_ingest")
    pl.payload_rejections(payloads).write.mode("overwrite").parquet(f"{folder}/quarantine/payloads")
    candidates.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/quarantine/bars")
    name = store.table_name("bar_ingest")
    store.create_table(spark, name, f"{folder}/bars", bars.limit(0).withColumn("period", store.period_of("timeframe",
                                                                                                        "timestamp")))
    audit = quality.load_audit(candidates, spark.table(name).drop("period"))
    audit.write.mode("overwrite").parquet(f"{folder}/audit")
    store.append_unseen(spark, name, bars.withColumn("period", store.period_of("timeframe", "timestamp")), KEY)
    return spark.table(name).drop("period").select(*bars.columns)


def load_audit(spark, data_dir):
    """Inserted, skipped and rejected counts for loading the payload bars into the landed bar table."""
    payloads = read_table(spark, data_dir, "payloads")
    return quality.load_audit(ingest_candidates(payloads), read_table(spark, data_dir, "bars"))


def append_new_bars(spark, data_dir):
    """Merge payload bars into the bar-file table: unseen keys are appended, stored rows win.

    Returns every row of the table after the merge with its origin.
    """
    raw = read_table(spark, data_dir, "bars")
    name = new_bar_table(spark, "append_new_bars")
    load_bar_files(spark, raw, name)
    incoming = ingest_bars(read_table(spark, data_dir, "payloads"), read_table(spark, data_dir, "universe"))
    inc = incoming.select(*KEY, "open", "high", "low", "close", "volume", "vwap", "returns", "log_returns",
                          "data_source", "asset_class", "index_membership",
                          F.lit(None).cast("double").alias("adj_close"),
                          F.current_timestamp().alias("inserted_at"))
    inc = inc.withColumn("period", store.period_of("timeframe", "timestamp"))
    added = store.append_unseen(spark, name, inc, KEY).select(*KEY).withColumn("_new", F.lit(True))
    table = spark.table(name)
    out = table.join(added, KEY, "left")
    return out.select(*KEY, "open", "high", "low", "close", "volume",
                      F.when(F.col("_new").isNotNull(), "incoming").otherwise("stored").alias("origin"))


# Replacement, retention and exports --------------------------------------------------

def stored_daily(raw: DataFrame) -> DataFrame:
    d = raw.where((norm_timeframe("timeframe") == "1day") & F.col("symbol").isNotNull()) \
        .withColumn("symbol", norm_symbol("symbol"))
    return first_loaded(d, ["symbol", "timestamp"], ["open", "high", "low", "close", "volume"]).select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume")


def fetched_daily(payloads: DataFrame) -> DataFrame:
    """Daily envelope bars with numeric prices; the first fetch wins per (symbol, day)."""
    e = pl.decode_bar_envelopes(payloads).where(F.col("date").isNotNull())
    for c in ("open", "high", "low", "close"):
        e = e.where(F.col(c).isNotNull() & ~F.isnan(c))
    e = e.withColumn("timestamp", F.to_timestamp("date"))
    return first_loaded(e, ["symbol", "timestamp"], ["open", "high", "low", "close", "volume", "adj_close", "date"],
                        order=("fetched_at", "payload_id"))


HISTORY = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "origin"]
HISTORY_BUCKETS = 64


def with_history_bucket(bars: DataFrame, origin: str) -> DataFrame:
    """Daily bars as rows of a history table, which is partitioned by a hash of the symbol."""
    return bars.withColumn("origin", F.lit(origin)).select(
        *HISTORY, F.pmod(F.xxhash64("symbol"), F.lit(HISTORY_BUCKETS)).cast("int").alias("bucket"))


def new_history_table(spark: SparkSession, data_dir: str) -> str:
    """Publish the landed daily bars as a view for `replace_histories` to keep up to date; returns its name."""
    stored = with_history_bucket(stored_daily(read_table(spark, data_dir, "bars")), "stored")
    return store.publish(spark, store.table_name("daily_history"), run_folder(spark, "daily_history"), stored, ["bucket"])


def replace_histories(spark: SparkSession, view: str, fetched: DataFrame) -> None:
    """Swap the whole stored history of every fetched symbol for its fetched bars; others are untouched.

    Only the hash buckets of the fetched symbols are written again. The view changes over once all is stored,
    so a failed run leaves it as it was.
    """
    incoming = materialize(with_history_bucket(fetched, "incoming"))
    parts = store.touched_partitions(incoming, ["bucket"])
    if not parts:
        return
    stored = spark.table(view).where(store.partition_filter(parts, ["bucket"]))
    keep = stored.join(incoming.select("symbol").distinct(), "symbol", "left_anti")
    store.publish_partitions(spark, view, run_folder(spark, "daily_history"), keep.unionByName(incoming), parts, ["bucket"])


def replace_symbol_history(spark, data_dir, table: str | None = None):
    """Swap each re-fetched symbol's daily history for its newly fetched bars; others are untouched.

    `table` names the published histories to update; without it, they are made from the landed bars.
    """
    name = table or new_history_table(spark, data_dir)
    replace_histories(spark, name, fetched_daily(read_table(spark, data_dir, "payloads")))
    return spark.table(name).select(*HISTORY)


def apply_retention(spark, data_dir, as_of=AS_OF, days: int = 30, symbol: str | None = None):
    """Landed bar rows left after trimming old minute bars (all symbols, or only `symbol`)."""
    raw = read_table(spark, data_dir, "bars")
    folder = run_folder(spark, "apply_retention")
    name = store.table_name("retention")
    rows = raw.withColumn("timeframe_key", F.coalesce(norm_timeframe("timeframe"), F.lit("unknown")))
    rows = rows.withColumn("period", F.date_format("timestamp", "yyyy-MM-dd"))
    store.create_table(spark, name, f"{folder}/bars", rows, partition_cols=["timeframe_key", "period"])
    _retain(spark, name, as_of, days, symbol)
    return spark.table(name).select(*[f.name for f in schemas.RAW_BARS.fields])


def _retain(spark, name, as_of, days, symbol):
    """Trim minute bars before midnight of as_of - days, for all symbols or one.

    With no symbol, whole minute partitions before the cutoff are dropped from the
    catalog unread. With a symbol, only those partitions are rewritten without its
    rows, and partitions left empty are dropped.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    cutoff_day = spark.range(1).select(F.date_format(cutoff, "yyyy-MM-dd")).first()[0]
    cols = ["timeframe_key", "period"]
    old = [p for p in store.list_partitions(spark, name) if p["timeframe_key"] == "1min" and p["period"] < cutoff_day]
    if not old:
        return
    if symbol is None:
        store.drop_partitions(spark, name, old, cols)
        return
    table = spark.table(name)
    target = symbol.strip().upper()
    old_scope = (F.col("timeframe_key") == "1min") & F.col("period").isin([p["period"] for p in old])
    # Only partitions that hold the symbol's rows are rewritten; the lookup reads one column of old partitions.
    hit = {r["period"] for r in table.where(old_scope & (norm_symbol("symbol") == target))
           .select("period").distinct().collect()}
    if not hit:
        return
    scope = table.where((F.col("timeframe_key") == "1min") & F.col("period").isin(sorted(hit)))
    kept = materialize(scope.where(F.coalesce(norm_symbol("symbol") != target, F.lit(True))))
    nonempty = {r["period"] for r in kept.select("period").distinct().collect()}
    if nonempty:
        store.overwrite_partitions(name, kept)
    store.drop_partitions(spark, name, [p for p in old if p["period"] in hit and p["period"] not in nonempty], cols)


EXPORT_PARTITIONS = ["asset_class", "symbol", "timeframe"]
CSV_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_bars_to(bars: DataFrame, path: str) -> None:
    """Write canonical bars as headed CSV and Snappy Parquet, each partitioned by class, symbol, timeframe.

    Dynamic partition overwrite replaces only the partitions being written.
    """
    bars = store.by_partition(bars, EXPORT_PARTITIONS)
    (bars.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .option("timestampFormat", CSV_TS).partitionBy(*EXPORT_PARTITIONS).csv(f"{path}/csv"))
    (bars.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*EXPORT_PARTITIONS).parquet(f"{path}/parquet"))


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Both exported copies read back with the canonical schema, with a `format` column."""
    schema = schemas.CANONICAL_BARS
    data_cols = [f for f in schema.fields if f.name not in EXPORT_PARTITIONS]
    full = T.StructType(data_cols + [schema[c] for c in EXPORT_PARTITIONS])
    csv = (spark.read.schema(full).option("header", True).option("timestampFormat", CSV_TS)
           .csv(f"{path}/csv").withColumn("format", F.lit("csv")))
    pq = spark.read.schema(full).parquet(f"{path}/parquet").withColumn("format", F.lit("parquet"))
    return csv.unionByName(pq).select("format", *schemas.CANONICAL_COLUMNS)


def export_bars(spark, data_dir):
    """Export the canonical bar-file rows as CSV and Parquet and read both back."""
    folder = run_folder(spark, "export_bars")
    canon = materialize(canonical_from_files(read_table(spark, data_dir, "bars")))
    export_bars_to(canon, folder)
    return read_exports(spark, folder)


def latest_export_snapshot(spark, data_dir):
    """Rows of only the newest stamped export file of each series."""
    raw = read_table(spark, data_dir, "bars")
    name_sym, name_tf, stamp = file_name_parts(F.col("source_file"))
    r = raw.withColumn("series_symbol", F.coalesce(norm_symbol("symbol"), name_sym)) \
        .withColumn("series_timeframe", F.coalesce(norm_timeframe("timeframe"), name_tf)) \
        .withColumn("_stamp", stamp)
    files = r.select("series_symbol", "series_timeframe", "source_file", "_stamp").distinct()
    newest = files.groupBy("series_symbol", "series_timeframe").agg(
        F.max(F.struct("_stamp", "source_file"))["source_file"].alias("source_file"))
    keys = ["series_symbol", "series_timeframe", "source_file"]
    out = r.join(newest, keys, "left_semi").drop("_stamp").distinct()
    return out.select(*[f.name for f in schemas.RAW_BARS.fields], "series_symbol", "series_timeframe")


# Schema harmonisation ----------------------------------------------------------------

TIME_ALIASES = ["date", "datetime", "ts", "timestamp"]
REQUIRED = ["symbol", "close"]
HARMONIZED = ["symbol", "time", "open", "high", "low", "close", "volume", "adj_close", "etf_name", "index_tracked",
              "expense_ratio"]


def harmonize_frames(frames: dict[str, DataFrame]) -> tuple[DataFrame | None, list[tuple[str, list[str]]]]:
    """Merge bar frames with conflicting column names into one schema.

    Time comes from the first present of date, datetime, ts, timestamp; adj_close from
    adj_close, else adjClose. Frames lacking symbol, a time column or close are rejected
    whole and reported with what they miss.
    """
    accepted, rejected = [], []
    for name, df in frames.items():
        cols = set(df.columns)
        missing = [c for c in REQUIRED if c not in cols]
        if not any(t in cols for t in TIME_ALIASES):
            missing.append("time")
        if missing:
            rejected.append((name, missing))
            continue
        time = F.coalesce(*[F.col(t).cast("timestamp") for t in TIME_ALIASES if t in cols])
        adj = [F.col(c) for c in ("adj_close", "adjClose") if c in cols]

        def pick(c, dtype):
            return (F.col(c).cast(dtype) if c in cols else F.lit(None).cast(dtype)).alias(c)

        accepted.append(df.select(
            F.lit(name).alias("frame"), F.col("symbol").cast("string"), time.alias("time"),
            pick("open", "double"), pick("high", "double"), pick("low", "double"), pick("close", "double"),
            pick("volume", "long"), (F.coalesce(*adj) if adj else F.lit(None)).cast("double").alias("adj_close"),
            pick("etf_name", "string"), pick("index_tracked", "string"), pick("expense_ratio", "double")))
    out = None
    for a in accepted:
        out = a if out is None else out.unionByName(a)
    return out, rejected


def schema_variants(raw: DataFrame, funds: DataFrame) -> dict[str, DataFrame]:
    """The bar-table layouts found in the wild, each built from the landed daily rows."""
    d = raw.where(norm_timeframe("timeframe") == "1day")
    basic = d.select("symbol", F.col("timestamp").alias("date"), "open", "high", "low", "close", "volume", "timestamp")
    f = funds.select(norm_symbol("symbol").alias("_s"), F.col("name").alias("etf_name"), "index_tracked",
                     "expense_ratio")
    wide = d.join(f, norm_symbol(d.symbol) == f._s, "inner").select(
        "timestamp", "symbol", "etf_name", "index_tracked", "expense_ratio", "open", "high", "low", "close",
        "adj_close", "volume")
    return {
        "basic": basic,
        "adjusted": d.select(
            "symbol", F.col("timestamp").alias("date"), "open", "high", "low", "close", "volume", "timestamp",
            F.col("adj_close").alias("adjClose")),
        "demo": d.select("symbol", F.col("timestamp").alias("date"), "open", "high", "low", "close", "volume",
                         "timestamp", "adj_close"),
        "fund-wide": wide,
        "minute-style": d.select("symbol", F.col("timestamp").alias("datetime"), "open", "high", "low", "close",
                                 "volume", "timestamp"),
        "no_close": d.select("symbol", F.col("timestamp").alias("date"), "open", "high", "low", "volume", "timestamp"),
    }


def harmonize_bar_schemas(spark, data_dir):
    """Merge the six bar layouts into one schema; the frame without close is rejected and reported."""
    frames = schema_variants(read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "funds"))
    out, rejected = harmonize_frames(frames)
    folder = run_folder(spark, "harmonize_bar_schemas")
    spark.createDataFrame([(n, m) for n, m in rejected], "frame string, missing array<string>") \
        .write.mode("overwrite").json(f"{folder}/rejected")
    return out


# Payload decoders and checks ---------------------------------------------------------

def decode_bar_envelopes(spark, data_dir):
    return pl.decode_bar_envelopes(read_table(spark, data_dir, "payloads"))


def decode_bar_arrays(spark, data_dir):
    return pl.decode_bar_arrays(read_table(spark, data_dir, "payloads"))


def decode_klines(spark, data_dir):
    return pl.decode_klines(read_table(spark, data_dir, "payloads"))


def decode_fund_profiles(spark, data_dir):
    return pl.decode_fund_profiles(read_table(spark, data_dir, "payloads"), read_table(spark, data_dir, "funds"))


def validate_payloads(spark, data_dir):
    return quality.validate_payloads(read_table(spark, data_dir, "payloads"))


def validate_bars(spark, data_dir):
    return quality.validate_bars(read_table(spark, data_dir, "bars"))


def gate_valid_symbols(spark, data_dir):
    return quality.gate_valid_symbols(read_table(spark, data_dir, "bars"))


def expand_universe(spark, data_dir, as_of=AS_OF, priority=None, limit=None, years=None):
    return uni.expand_universe(read_table(spark, data_dir, "universe"), as_of, priority, limit, years)


def _canonical(spark, data_dir):
    return canonical_bars(read_table(spark, data_dir, "bars"))


def integrity_report(spark, data_dir):
    return quality.integrity_report(_canonical(spark, data_dir))


def freshness(spark, data_dir, as_of=AS_OF):
    return quality.freshness(_canonical(spark, data_dir), as_of)


def data_quality_scores(spark, data_dir, as_of=AS_OF):
    return quality.data_quality_scores(_canonical(spark, data_dir), as_of)


def symbol_metadata(spark, data_dir, as_of=AS_OF):
    return uni.symbol_metadata(read_table(spark, data_dir, "universe"), _canonical(spark, data_dir), as_of)


def demo_validation_run(spark, data_dir, as_of=AS_OF):
    """Validate daily payloads and their rows, load only fully valid symbols, report integrity and freshness.

    The bars of loaded symbols are stored in a new table partitioned by year.
    """
    payloads = read_table(spark, data_dir, "payloads")
    checked = materialize(quality.checked_daily_bars(payloads))
    verdicts = materialize(quality.fetch_verdicts(payloads, checked))
    passing = checked.join(verdicts.where("loaded").select("symbol"), "symbol", "left_semi").drop("errors")
    store.create_table(spark, store.table_name("validated_daily"), f"{run_folder(spark, 'demo_validation_run')}/bars",
                       passing.withColumn("period", F.date_format("date", "yyyy")), partition_cols=["period"])
    day = F.lit(as_of).cast("date")
    age = F.datediff(day, F.col("last_date"))
    return verdicts.select(
        "symbol", "payload_valid", "rows", "valid_rows",
        F.when(F.col("rows") > 0, F.col("valid_rows") / F.col("rows")).alias("valid_rate"), "loaded", "last_date",
        age.alias("age_days"), (age <= expected_age(day) + 1).alias("fresh"))


def fetch_alerts(spark, data_dir):
    """Wanted bar series whose latest vendor response failed or that were never fetched."""
    return quality.fetch_alerts(read_table(spark, data_dir, "universe"), read_table(spark, data_dir, "payloads"))


def backfill_plan(spark, data_dir, as_of=AS_OF):
    """Date ranges that the symbol list asks for and the bar files lack, as fetch requests."""
    stored = read_table(spark, data_dir, "bars").select(*file_bar_keys(), "timestamp").distinct()
    return uni.backfill_plan(expand_universe(spark, data_dir, as_of), materialize(stored))
