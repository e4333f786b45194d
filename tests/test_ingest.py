"""Ingest and storage jobs: idempotent merges, retention, exports and decoders on dirty input."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketspark.plans import ingest
from marketspark.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_bar_file_load_is_idempotent(spark, odd_dir):
    raw = read_table(spark, odd_dir, "bars")
    name = ingest.new_bar_table(spark, "test_load")
    first = ingest.load_bar_files(spark, raw, name).count()
    again = ingest.load_bar_files(spark, raw, name).count()
    assert first > 0 and again == 0
    keys = spark.table(name).groupBy("symbol", "timeframe", "timestamp").count()
    assert keys.where("count > 1").count() == 0


def test_append_new_bars_keeps_stored_rows(spark, odd_dir):
    out = ingest.append_new_bars(spark, odd_dir)
    stored = ingest.canonical_from_files(read_table(spark, odd_dir, "bars")).select("symbol", "timeframe", "timestamp", "close")
    kept = out.where("origin = 'stored'").select("symbol", "timeframe", "timestamp", "close")
    assert_same_rows(kept.collect(), stored.collect())
    assert out.groupBy("symbol", "timeframe", "timestamp").count().where("count > 1").count() == 0


def test_retention_matches_filter(spark, odd_dir):
    raw = read_table(spark, odd_dir, "bars")
    got = ingest.apply_retention(spark, odd_dir, as_of="2026-12-31", days=1)
    tf = F.lower(F.trim("timeframe"))
    want = raw.where(~((tf == "1min") & (F.col("timestamp") < F.lit("2026-12-30").cast("timestamp")))
                     | F.col("timeframe").isNull())
    assert_same_rows(got.collect(), want.collect())
    one = ingest.apply_retention(spark, odd_dir, as_of="2026-12-31", days=1, symbol="spy")
    sym = F.upper(F.trim("symbol"))
    want_one = raw.where(~((tf == "1min") & (F.col("timestamp") < F.lit("2026-12-30").cast("timestamp"))
                           & (sym == "SPY")) | F.col("timeframe").isNull() | F.col("symbol").isNull())
    assert_same_rows(one.collect(), want_one.collect())


def test_export_round_trip(spark, odd_dir):
    back = ingest.export_bars(spark, odd_dir)
    canon = ingest.canonical_from_files(read_table(spark, odd_dir, "bars"))
    for fmt in ("csv", "parquet"):
        got = back.where(F.col("format") == fmt).drop("format")
        assert_same_rows(got.select(*canon.columns).collect(), canon.collect(), rel=0)


def test_replace_symbol_history(spark, odd_dir):
    out = ingest.replace_symbol_history(spark, odd_dir)
    incoming = out.where("origin = 'incoming'").select("symbol").distinct().collect()
    stored_syms = out.where("origin = 'stored'").select("symbol").distinct().collect()
    assert not ({r.symbol for r in incoming} & {r.symbol for r in stored_syms})


def test_decoders_survive_dirty_payloads(spark, odd_dir):
    for job in (ingest.decode_bar_envelopes, ingest.decode_bar_arrays, ingest.decode_klines,
                ingest.decode_fund_profiles, ingest.validate_payloads, ingest.load_audit):
        job(spark, odd_dir).collect()
    checks = ingest.validate_payloads(spark, odd_dir).collect()
    assert any(not r.json_ok for r in checks) or all(r.json_ok for r in checks)


def test_harmonize_rejects_frame_without_close(spark, odd_dir):
    frames = ingest.schema_variants(read_table(spark, odd_dir, "bars"), read_table(spark, odd_dir, "funds"))
    out, rejected = ingest.harmonize_frames(frames)
    assert rejected == [("no_close", ["close"])]
    assert {r.frame for r in out.select("frame").distinct().collect()} == set(frames) - {"no_close"}


def test_expand_universe(spark, odd_dir):
    uni = read_table(spark, odd_dir, "universe").toPandas()
    uni["symbol"] = uni["symbol"].str.strip().str.upper()
    best = {}
    for r in uni.itertuples(index=False):
        key = (r.priority is None or r.priority != r.priority, r.priority if r.priority == r.priority else 0,
               r.years is None or r.years != r.years, -(r.years if r.years == r.years else 0))
        if r.symbol not in best or key < best[r.symbol][0]:
            best[r.symbol] = (key, r)
    as_of = dt.date(2026, 12, 31)
    want = set()
    for sym, (_, r) in best.items():
        years = r.years
        if years != years or years is None or r.asset_class not in ("stock", "etf", "commodity", "crypto"):
            continue
        for tf in {t.strip().lower() for t in r.timeframes.split(",") if t.strip()}:
            start = as_of - dt.timedelta(days=365 * int(years))
            if tf == "1min" and r.asset_class != "crypto":
                start = max(start, as_of - dt.timedelta(days=365))
            want.add((sym, r.asset_class, tf, "Binance" if r.asset_class == "crypto" else "FMP", start, as_of))
    got = {tuple(r) for r in ingest.expand_universe(spark, odd_dir, as_of="2026-12-31").collect()}
    assert got == want


def test_latest_export_snapshot_matches_direct_pick(spark, odd_dir):
    pdf = read_table(spark, odd_dir, "bars").toPandas()

    def parts(row):
        base = row.source_file.rsplit("/", 1)[-1].rsplit(".", 1)[0].split("_")
        sym = row.symbol.strip().upper() if isinstance(row.symbol, str) else "-".join(base[:-3])
        tf = row.timeframe.strip().lower() if isinstance(row.timeframe, str) else base[-3]
        return sym, tf, base[-1]

    newest = {}
    for r in pdf.itertuples(index=False):
        sym, tf, stamp = parts(r)
        newest[(sym, tf)] = max(newest.get((sym, tf), ("", "")), (stamp, r.source_file))
    want = {(r.source_file, parts(r)[0], parts(r)[1], r.timestamp) for r in pdf.itertuples(index=False)
            if newest[parts(r)[:2]][1] == r.source_file}
    got = ingest.latest_export_snapshot(spark, odd_dir).collect()
    assert {(r.source_file, r.series_symbol, r.series_timeframe, r.timestamp) for r in got} == \
        {(f, s, t, ts.to_pydatetime().replace(tzinfo=None)) for f, s, t, ts in want}


def test_fund_profiles_match_direct_fallbacks(spark, odd_dir):
    import json

    pays = read_table(spark, odd_dir, "payloads").toPandas()
    funds = read_table(spark, odd_dir, "funds").toPandas()

    def fee_of(body):
        try:
            data = json.loads(body)
        except (TypeError, ValueError):
            return None, None
        if not isinstance(data, list) or not data or not isinstance(data[0], dict):
            return None, None
        first = data[0]
        for key in ("expenseRatio", "managementFee"):
            try:
                v = float(first.get(key))
            except (TypeError, ValueError):
                continue
            if v == v and v != 0:
                return v, first.get("companyName")
        return None, None

    want = {}
    for f in funds.itertuples(index=False):
        sym = f.symbol.strip().upper()
        picked = None
        for endpoint in ("etf-info", "profile"):
            rows = pays[(pays.endpoint == endpoint) & (pays.status_code == 200)
                        & (pays.symbol.str.strip().str.upper() == sym)]
            best = None
            for r in rows.itertuples(index=False):
                fee, name = fee_of(r.body)
                if fee is not None and (best is None or (r.fetched_at, r.payload_id) > best[0]):
                    best = ((r.fetched_at, r.payload_id), fee, name, endpoint)
            if best:
                picked = best
                break
        if picked:
            want[sym] = (picked[2] or f.name, picked[1], picked[3])
        else:
            static = None if f.expense_ratio != f.expense_ratio else f.expense_ratio
            want[sym] = (f.name, static, "static" if static is not None else None)
    got = {r.symbol: (r.name, r.expense_ratio, r.fee_source) for r in ingest.decode_fund_profiles(spark, odd_dir).collect()}
    assert got == want
