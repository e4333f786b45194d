"""The backfill plan against a walk over every expected date."""

from __future__ import annotations

import datetime

from marketspark.plans import ingest
from tests.helpers import assert_same_rows

DAY = datetime.timedelta(days=1)


def walked(requests, bars):
    """Runs of missing dates, one date at a time."""
    stored = {}
    for b in bars:
        stored.setdefault((b.symbol, b.timeframe), set()).add(b.timestamp.date())
    listed = {r.symbol for r in requests if r.asset_class != "crypto"}
    traded = set().union(*[dates for (symbol, tf), dates in stored.items() if tf == "1day" and symbol in listed], set())
    for r in requests:
        run, date = [], r.start_date
        while date <= r.end_date:
            holiday = traded and min(traded) < date < max(traded) and date not in traded
            if r.asset_class == "crypto" or (date.weekday() < 5 and not holiday):
                if date not in stored.get((r.symbol, r.timeframe), ()):
                    run.append(date)
                elif run:
                    yield r.symbol, r.timeframe, r.source, run[0], run[-1], len(run)
                    run = []
            date += DAY
        if run:
            yield r.symbol, r.timeframe, r.source, run[0], run[-1], len(run)


def test_plan_lists_every_missing_range(spark, odd_dir):
    requests = ingest.expand_universe(spark, odd_dir).collect()
    want = list(walked(requests, ingest.canonical_from_files(ingest.read_table(spark, odd_dir, "bars")).collect()))
    assert len(want) > len(requests) / 2
    assert_same_rows(ingest.backfill_plan(spark, odd_dir).collect(), want)
