"""Reports and projections of the feed, stated again in plain Python on the odd tables."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

import brute
from tapeline.__main__ import JOBS
from tapeline.plans import archive, landed, publish, records, reports
from tapeline.session import new_work_dir
from tapeline.streaming.ingest import batch_route_metrics_query
from table_rows import read_rows

EPOCH = datetime(1970, 1, 1)
MINUTE = 60_000
QUARANTINED = ("bad_encoding", "malformed", "foreign", "missing_data")


def key_of(row) -> tuple:
    return row["topic"], row["partition"], row["offset"]


@pytest.fixture(scope="module")
def trades(odd_records):
    return brute.valid_trades(odd_records)


@pytest.fixture(scope="module")
def watched(trades, odd_watchlist):
    return list(brute.watched(trades, odd_watchlist).values())


def test_trade_arrays_keep_nulls_order_and_empty_frames(spark, odd_dir, odd_records):
    expected = []
    for r in odd_records:
        if brute.route_value(r["value"]) == "trade":
            data = [e or {} for e in brute.trades_of(brute.decode(r["value"]))]
            expected.append((*key_of(r), "trade", *([e.get(f) for e in data] for f in "cpstv")))
    found = [tuple(r) for r in records.project_trade_arrays_query(spark, odd_dir).collect()]
    assert sorted(map(repr, found)) == sorted(repr((*e[:5], [p if p is None else float(p) for p in e[5]], *e[6:8], [v if v is None else float(v) for v in e[8]])) for e in expected)
    assert any(e[5] == [] for e in expected) and any(None in e[5] for e in expected)


def test_expanded_structs(spark, odd_dir, odd_records):
    rows = publish.expand_struct_query(spark, odd_dir)
    assert rows.columns == ["topic", "partition", "offset", "frame_type", "trades", "corrupt_text"]
    sizes = sorted((*key_of(r), len(brute.trades_of(brute.decode(r["value"])))) for r in odd_records if brute.route_value(r["value"]) == "trade")
    found = [(*key_of(r), len(r.trades)) for r in rows.where("frame_type = 'trade' AND trades IS NOT NULL AND corrupt_text IS NULL").collect()]
    assert sorted(found) == sizes


def test_daily_vwap(spark, odd_dir, watched):
    sums = defaultdict(lambda: [0.0, 0.0])
    for t in watched:
        day = sums[t["symbol"], (EPOCH + timedelta(milliseconds=t["t"])).date()]
        day[0] += t["price"] * t["volume"]
        day[1] += t["volume"]
    found = {(r.symbol, r.day): (r.vwap, r.total_volume) for r in reports.symbol_vwap_daily_query(spark, odd_dir).collect()}
    assert found.keys() == sums.keys()
    for key, (value, volume) in sums.items():
        assert found[key] == pytest.approx((value / volume if volume else None, volume))


def bar(trades: list[dict]) -> tuple:
    """Open, high, low, close, volume, average price and count."""
    if not trades:
        return (*[None] * 6, 0)
    trades = sorted(trades, key=brute.order_key)
    prices, volume = [t["price"] for t in trades], sum(t["volume"] for t in trades)
    value = sum(t["price"] * t["volume"] for t in trades)
    return prices[0], max(prices), min(prices), prices[-1], volume, value / volume if volume else None, len(trades)


def test_bars_that_backfilled_trades_change(spark, odd_dir, watched):
    minutes = defaultdict(list)
    for t in watched:
        minutes[t["symbol"], t["t"] // MINUTE].append(t)
    expected = {
        key: (*bar([t for t in ts if t["topic"] == "md.trades"]), *bar(ts))
        for key, ts in minutes.items()
        if any(t["topic"] != "md.trades" for t in ts)
    }
    rows = reports.bar_restatements_query(spark, odd_dir).collect()
    found = {(r.symbol, int(r.minute.astimezone(timezone.utc).timestamp() * 1000) // MINUTE): tuple(r)[2:] for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(expected) > 0
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_return_correlation(spark, odd_dir, watched):
    closes = defaultdict(dict)
    for t in sorted(watched, key=brute.order_key):
        closes[t["symbol"]][t["t"] // MINUTE] = t["price"]
    returns = {}
    for symbol, bars in closes.items():
        last, returns[symbol] = None, {}
        for minute in range(min(bars), max(bars) + 1):
            close = bars.get(minute, last)
            if last is not None and last > 0:
                returns[symbol][minute] = close / last - 1
            last = close
    expected = {}
    for a in returns:
        for b in returns:
            shared = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(shared) >= 2:
                x, y = (np.array([returns[s][m] for m in shared]) for s in (a, b))
                expected[a, b] = (len(shared), np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else None)
    found = {(r.symbol_a, r.symbol_b): (r.n_minutes, r.correlation) for r in reports.return_correlation_query(spark, odd_dir).collect()}
    assert found.keys() == expected.keys() and expected
    for pair, (n, value) in expected.items():
        assert found[pair][0] == n and found[pair][1] == (value if value is None else pytest.approx(value, abs=1e-9))


def test_quarantine_by_day(spark, odd_dir, odd_records):
    keys = defaultdict(dict)
    for r in odd_records:
        route = brute.route_value(r["value"])
        if route in QUARANTINED:
            keys[route, r["timestamp"].date()][key_of(r)] = r["key"]
    expected = {k: (len(v), len(set(v.values()) - {None})) for k, v in keys.items()}
    rows = archive.quarantine_daily_report_query(spark, odd_dir).collect()
    assert {(r.route, r.day): (r.n_records, r.n_keys) for r in rows} == expected and len(rows) == len(expected)


def test_fields_of_trade_objects(spark, odd_dir, odd_records):
    seen = defaultdict(dict)
    for r in odd_records:
        if brute.route_value(r["value"]) == "trade":
            for pos, e in enumerate(brute.trades_of(brute.decode(r["value"]))):
                for name in e or {}:
                    seen[name][*key_of(r), pos] = r["timestamp"]
    rows = archive.trade_field_profile_query(spark, odd_dir).collect()
    expected = {name: (len(times), min(times.values()).timestamp(), max(times.values()).timestamp()) for name, times in seen.items()}
    assert {r.field: (r.n_trades, r.first_time.timestamp(), r.last_time.timestamp()) for r in rows} == expected


def test_batch_metrics_count_every_stored_row(spark, odd_dir, odd_records, odd_watchlist):
    rows = batch_route_metrics_query(spark, odd_dir).collect()
    routes = [brute.route_value(r["value"]) for r in odd_records]
    assert sum(r.n_rows for r in rows) == len(odd_records)
    for route in set(routes):
        assert sum(r[f"n_{route}"] for r in rows) == routes.count(route)
    symbols = {w["symbol"] for w in odd_watchlist} - {None}
    elements = [e for *_, e in brute.flat_trades(odd_records)]
    assert sum(r.trades_rejected for r in rows) == sum(brute.reject_reason(e) is not None for e in elements)
    assert sum(r.trades_kept for r in rows) == sum(brute.reject_reason(e) is None and e["s"] in symbols for e in elements)


def test_landed_lines_that_are_no_trade_frames(spark, odd_dir):
    lines = read_rows(odd_dir, "landed_frames")
    out = new_work_dir(spark, "landed")
    landed.run_landed_ingest(landed.load_lines(spark, odd_dir), out)
    expected = {
        (r["file_name"], r["line_no"], r["value"], route)
        for r in lines
        for route in [brute.route_text(r["value"].removeprefix("﻿"))]
        if route in QUARANTINED
    }
    found = [tuple(r) for r in landed.read_landed(spark, out, "quarantine").collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert json.loads(landed.read_landed(spark, out, "trades").toJSON().first())["symbol"]


def test_the_command_line_offers_every_job():
    assert {"live_offset_gaps", "bars_refresh", "quarantine_recovery", "ohlcv_bars", "watched_trades"} <= JOBS.keys()
