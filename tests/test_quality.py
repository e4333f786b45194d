"""Quality reports against direct pandas computations over the same canonical bars."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from marketspark.plans import ingest
from marketspark.sources.tables import read_table


def _weekdays(a: dt.date, b: dt.date) -> list[dt.date]:
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1) if (a + dt.timedelta(days=i)).weekday() < 5]


def test_freshness_expectation(spark, odd_dir):
    rows = ingest.freshness(spark, odd_dir, as_of="2027-01-03").collect()
    assert rows and all(r.expected_age == 2 for r in rows)
    for r in rows:
        age = (dt.date(2027, 1, 3) - r.last_bar.date()).days
        assert r.age_days == age and r.fresh == (age <= 3) and r.warning == (age > 2)


def test_validate_payloads_matches_json_module(spark, odd_dir):
    import json

    pays = read_table(spark, odd_dir, "payloads").toPandas()
    got = {r.payload_id: r for r in ingest.validate_payloads(spark, odd_dir).collect()}
    for p in pays.itertuples(index=False):
        body = p.body if isinstance(p.body, str) else None
        try:
            data = json.loads(body) if body is not None else None
            ok = body is not None
        except ValueError:
            data, ok = None, False
        if p.endpoint == "historical-price-full":
            shape = ok and isinstance(data, dict) and "symbol" in data and "historical" in data
            hist = data.get("historical") if shape else None
            records = len(hist) if isinstance(hist, list) else 0
        elif p.endpoint.startswith("historical-chart/") or p.endpoint in ("api/v3/klines", "etf-info", "profile"):
            shape = ok and isinstance(data, list)
            records = len(data) if shape else 0
        else:
            shape, records = False, 0
        r = got[p.payload_id]
        assert (r.json_ok, r.shape_ok, r.records) == (ok, shape, records), p.payload_id
        assert r.bytes == (len(body.encode("utf-8")) if body is not None else 0)
        assert r.valid == (p.status_code == 200 and ok and shape and records > 0)
