"""Trade reports against brute-force Python over the odd tables (nulls, replays, repeated keys)."""

from __future__ import annotations

import collections
import datetime as dt
import math

import brute
import pytest
from pyspark.sql import functions as F

from tapeline.plans import ingest, reports
from tapeline.sources.tables import load_records, load_watchlist

UTC = dt.timezone.utc


def ts(ms: int) -> dt.datetime:
    """Naive UTC datetime of epoch milliseconds."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def naive(x: dt.datetime | None) -> dt.datetime | None:
    if x is None:
        return None
    return x.astimezone(UTC).replace(tzinfo=None) if x.tzinfo else x


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


@pytest.fixture(scope="module")
def all_valid(odd_records):
    return brute.valid_trades(odd_records)


@pytest.fixture(scope="module")
def watched_valid(all_valid, odd_watchlist):
    return brute.watched(all_valid, odd_watchlist)


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return load_records(spark, odd_dir)


@pytest.fixture(scope="module")
def watched_df(spark, odd_dir, records):
    df = ingest.watched_trades_of(spark, records, load_watchlist(spark, odd_dir)).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def all_df(records):
    df = ingest.all_trades(records).cache()
    yield df
    df.unpersist()


def test_watched_trades_rows(watched_df, watched_valid):
    got = {(r.topic, r.partition, r.offset, r.pos): r for r in watched_df.collect()}
    assert set(got) == set(watched_valid)
    for k, exp in watched_valid.items():
        r = got[k]
        assert (r.symbol, r.price, r.volume) == (exp["symbol"], exp["price"], exp["volume"])
        assert naive(r.event_time) == ts(exp["t"])
        assert (list(r.conditions) if r.conditions is not None else None) == exp["conditions"]


def test_flat_watched_trades(spark, odd_dir, watched_valid):
    rows = ingest.watched_trades(spark, odd_dir).collect()
    assert len(rows) == len(watched_valid)
    for r in rows:
        exp = watched_valid[(r.topic, r.partition, r.offset, r.pos)]
        c = exp["conditions"]
        assert r.conditions == (None if c is None else ",".join("" if x is None else x for x in c))
        assert r.event_time == ts(exp["t"])


def test_trades_per_minute(watched_df, watched_valid):
    exp = collections.defaultdict(lambda: [0, 0.0])
    for tr in watched_valid.values():
        m = ts(tr["t"] // 60000 * 60000)
        exp[(tr["symbol"], m)][0] += 1
        exp[(tr["symbol"], m)][1] += tr["volume"]
    got = {(r.symbol, naive(r.minute)): (r.n_trades, r.total_volume) for r in reports.trades_per_minute(watched_df).collect()}
    assert set(got) == set(exp)
    for k, (n, v) in exp.items():
        assert got[k][0] == n and close(got[k][1], v)


def _bars(trades):
    groups = collections.defaultdict(list)
    for tr in trades.values():
        groups[(tr["symbol"], tr["t"] // 60000 * 60000)].append(tr)
    out = {}
    for (sym, m), trs in groups.items():
        trs.sort(key=brute.order_key)
        vol = sum(t["volume"] for t in trs)
        pv = sum(t["price"] * t["volume"] for t in trs)
        out[(sym, ts(m))] = (
            trs[0]["price"], max(t["price"] for t in trs), min(t["price"] for t in trs), trs[-1]["price"],
            vol, pv / vol if vol != 0 else None, len(trs),
        )
    return out


def test_ohlcv_bars(watched_df, watched_valid):
    exp = _bars(watched_valid)
    got = {
        (r.symbol, naive(r.minute)): (r.open, r.high, r.low, r.close, r.volume, r.vwap, r.n_trades)
        for r in reports.ohlcv_bars(watched_df).collect()
    }
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert g[:4] == e[:4] and g[6] == e[6]
        assert close(g[4], e[4]) and close(g[5], e[5])


def test_filled_minute_bars(watched_df, watched_valid):
    bars = _bars(watched_valid)
    per_symbol = collections.defaultdict(list)
    for (sym, m), b in bars.items():
        per_symbol[sym].append((m, b))
    exp = {}
    for sym, items in per_symbol.items():
        items.sort()
        by_minute = dict(items)
        m, last = items[0][0], items[-1][0]
        prev_close = None
        while m <= last:
            if m in by_minute:
                b = by_minute[m]
                exp[(sym, m)] = (b[0], b[1], b[2], b[3], b[4], b[5], b[6], False)
                prev_close = b[3]
            else:
                exp[(sym, m)] = (prev_close, prev_close, prev_close, prev_close, 0.0, None, 0, True)
            m += dt.timedelta(minutes=1)
    got = {
        (r.symbol, naive(r.minute)): (r.open, r.high, r.low, r.close, r.volume, r.vwap, r.n_trades, r.filled)
        for r in reports.filled_minute_bars(reports.ohlcv_bars(watched_df)).collect()
    }
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert g[:4] == e[:4] and g[6:] == e[6:] and close(g[4], e[4]) and close(g[5], e[5])


def test_sliding_volume(watched_df, watched_valid):
    exp = collections.defaultdict(lambda: [0, 0.0])
    for tr in watched_valid.values():
        m = tr["t"] // 60000 * 60000
        for k in range(5):
            start = ts(m - k * 60000)
            exp[(tr["symbol"], start)][0] += 1
            exp[(tr["symbol"], start)][1] += tr["volume"]
    got = {(r.symbol, naive(r.window_start)): (r.n_trades, r.total_volume, naive(r.window_end))
           for r in reports.sliding_volume(watched_df).collect()}
    assert set(got) == set(exp)
    for k, (n, v) in exp.items():
        assert got[k][0] == n and close(got[k][1], v) and got[k][2] == k[1] + dt.timedelta(minutes=5)


def test_activity_sessions(watched_df, watched_valid):
    per_symbol = collections.defaultdict(list)
    for tr in watched_valid.values():
        per_symbol[tr["symbol"]].append((tr["t"], tr["volume"]))
    exp = {}
    for sym, items in per_symbol.items():
        items.sort()
        start = prev = items[0][0]
        n, vol = 0, 0.0
        for t, v in items:
            if t - prev > 300_000:
                exp[(sym, ts(start))] = (ts(prev), n, vol)
                start, n, vol = t, 0, 0.0
            n += 1
            vol += v
            prev = t
        exp[(sym, ts(start))] = (ts(prev), n, vol)
    got = {(r.symbol, naive(r.session_start)): (naive(r.session_end), r.n_trades, r.total_volume)
           for r in reports.activity_sessions(watched_df).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        assert got[k][:2] == e[:2] and close(got[k][2], e[2])


def test_price_jumps(watched_df, watched_valid):
    per_symbol = collections.defaultdict(list)
    for tr in watched_valid.values():
        per_symbol[tr["symbol"]].append(tr)
    exp = {}
    for trs in per_symbol.values():
        trs.sort(key=brute.order_key)
        for prev, cur in zip(trs, trs[1:]):
            pp = prev["price"]
            if pp > 0 and abs(cur["price"] - pp) > 0.05 * pp:
                exp[(cur["topic"], cur["partition"], cur["offset"], cur["pos"])] = (pp, (cur["price"] - pp) / pp)
    got = {(r.topic, r.partition, r.offset, r.pos): (r.prev_price, r.change_ratio)
           for r in reports.price_jumps(watched_df).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        assert got[k][0] == e[0] and close(got[k][1], e[1])


def test_price_jumps_across_bucket_edges(spark):
    # Made-up trades: the previous trade of a symbol lies in an earlier second, or far earlier.
    rows = [
        ("md.trades", 0, 1, 0, "A", 1000, 10.0),
        ("md.trades", 0, 2, 0, "A", 1999, 10.4),
        ("md.trades", 0, 3, 0, "A", 2000, 11.0),
        ("md.trades", 0, 4, 0, "A", 90_000_000, 9.0),
        ("md.trades", 0, 5, 0, "A", 90_000_000, 9.0),
        ("md.trades", 0, 4, 1, "B", 5, 0.0),
        ("md.trades", 0, 4, 2, "B", 6, 5.0),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, pos int, symbol string, t long, price double")
    df = df.withColumn("event_time", F.timestamp_millis("t")).drop("t")
    got = sorted((r.offset, r.pos, r.prev_price) for r in reports.price_jumps(df).collect())
    assert got == [(3, 0, 10.4), (4, 0, 11.0)]


def test_last_trade_per_symbol(all_df, all_valid):
    best = {}
    for tr in all_valid.values():
        if tr["symbol"] not in best or brute.order_key(tr) > brute.order_key(best[tr["symbol"]]):
            best[tr["symbol"]] = tr
    got = {r.symbol: r for r in reports.last_trade_per_symbol(all_df).collect()}
    assert set(got) == set(best)
    for sym, tr in best.items():
        r = got[sym]
        assert (r.topic, r.partition, r.offset, r.pos, r.price) == (tr["topic"], tr["partition"], tr["offset"], tr["pos"], tr["price"])


def test_daily_summary_and_top_symbols(all_df, all_valid):
    exp = collections.defaultdict(lambda: [0, 0.0, 0.0, math.inf, -math.inf, None, None])
    for tr in all_valid.values():
        day = ts(tr["t"]).date()
        e = exp[(tr["symbol"], day)]
        e[0] += 1
        e[1] += tr["volume"]
        e[2] += tr["price"] * tr["volume"]
        e[3] = min(e[3], tr["price"])
        e[4] = max(e[4], tr["price"])
        e[5] = min(e[5] or tr["t"], tr["t"])
        e[6] = max(e[6] or tr["t"], tr["t"])
    got = {(r.symbol, r.day): r for r in reports.daily_summary(all_df).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        r = got[k]
        assert r.n_trades == e[0] and close(r.total_volume, e[1]) and close(r.notional, e[2])
        assert (r.min_price, r.max_price) == (e[3], e[4])
        assert (naive(r.first_time), naive(r.last_time)) == (ts(e[5]), ts(e[6]))
    per_day = collections.defaultdict(list)
    for (sym, day), e in exp.items():
        per_day[day].append((-e[2], sym))
    top = set()
    for day, items in per_day.items():
        for rank, (_, sym) in enumerate(sorted(items)[:10], start=1):
            top.add((day, rank, sym))
    got_top = {(r.day, r.rank, r.symbol) for r in reports.top_symbols_by_notional(all_df).collect()}
    assert got_top == top


def test_volume_quantiles_within_rank_error(all_df, all_valid):
    per_symbol = collections.defaultdict(list)
    for tr in all_valid.values():
        per_symbol[tr["symbol"]].append(tr["volume"])
    for r in reports.volume_quantiles(all_df).collect():
        vols = per_symbol[r.symbol]
        n = len(vols)
        assert r.n_trades == n
        for q, val in ((0.5, r.p50_volume), (0.99, r.p99_volume)):
            assert val in vols
            assert sum(v < val for v in vols) <= (q + 0.01) * n
            assert sum(v <= val for v in vols) >= (q - 0.01) * n


def test_distinct_symbols_approx(all_df, all_valid):
    exact = collections.defaultdict(set)
    for tr in all_valid.values():
        exact[(tr["topic"], ts(tr["t"]).date())].add(tr["symbol"])
    got = {(r.topic, r.day): r.approx_symbols for r in reports.distinct_symbols_approx(all_df).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        assert got[k] > 0 and abs(got[k] - len(s)) <= max(1, 0.05 * len(s))


def test_backfill_overlap(all_df, all_valid):
    live = {(t["symbol"], t["t"], t["price"], t["volume"]) for t in all_valid.values() if t["topic"] == "md.trades"}
    exp = collections.defaultdict(lambda: [0, 0])
    for t in all_valid.values():
        if t["topic"] == "md.trades.backfill":
            exp[t["symbol"]][0] += 1
            exp[t["symbol"]][1] += (t["symbol"], t["t"], t["price"], t["volume"]) in live
    got = {r.symbol: [r.n_backfill, r.n_matched] for r in reports.backfill_overlap(all_df).collect()}
    assert got == dict(exp)


def test_condition_code_counts(all_df, all_valid):
    occ = collections.Counter()
    trades = collections.Counter()
    symbols = collections.defaultdict(set)
    for t in all_valid.values():
        codes = t["conditions"] or []
        for c in codes:
            occ[c] += 1
        for c in set(codes):
            trades[c] += 1
            symbols[c].add(t["symbol"])
    got = {r.code: (r.n_occurrences, r.n_trades, r.n_symbols) for r in reports.condition_code_counts(all_df).collect()}
    assert got == {c: (occ[c], trades[c], len(symbols[c])) for c in occ}


def test_late_trades_and_latency(spark, records, all_valid):
    def delay(t):
        rt = naive(t["record_time"])
        us = (rt - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        return us // 1000 - t["t"]

    exp = {k: delay(t) for k, t in all_valid.items() if delay(t) > 60_000}
    got = {(r.topic, r.partition, r.offset, r.pos): r.delay_ms for r in reports.late_trades(records).collect()}
    assert got == exp
    per_topic = collections.defaultdict(list)
    for t in all_valid.values():
        per_topic[t["topic"]].append(delay(t))
    for r in reports.ingest_latency_quantiles(records).collect():
        ds = per_topic[r.topic]
        assert r.n_trades == len(ds)
        for q, val in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert val in ds
            assert sum(d < val for d in ds) <= (q + 0.01) * len(ds)
            assert sum(d <= val for d in ds) >= (q - 0.01) * len(ds)


def test_watchlist_coverage_and_unwatched(spark, odd_dir, all_df, all_valid, odd_watchlist):
    symbols = {w["symbol"] for w in odd_watchlist if w["symbol"] is not None}
    wl = load_watchlist(spark, odd_dir)
    cov = {r.symbol: (r.n_trades, r.total_volume, r.first_time is None) for r in reports.watchlist_coverage(spark, all_df, wl).collect()}
    assert set(cov) == symbols
    for s in symbols:
        trs = [t for t in all_valid.values() if t["symbol"] == s]
        assert cov[s][0] == len(trs) and close(cov[s][1], sum(t["volume"] for t in trs)) and cov[s][2] == (not trs)
    unw = {r.symbol: r.n_trades for r in reports.unwatched_symbols(spark, all_df, wl).collect()}
    exp = collections.Counter(t["symbol"] for t in all_valid.values() if t["symbol"] not in symbols)
    assert unw == dict(exp)


def test_reject_reason_counts(records, odd_records):
    exp = collections.Counter()
    seen = set()
    for topic, partition, offset, pos, e in brute.flat_trades(odd_records):
        key = (topic, partition, offset, pos)
        reason = brute.reject_reason(e)
        if reason is None or key in seen:
            continue
        seen.add(key)
        exp[((e or {}).get("s"), reason)] += 1
    got = {(r.symbol, r.reject_reason): r.n_trades for r in reports.reject_reason_counts(records).collect()}
    assert got == dict(exp)


def _trades_at(spark, *times: str):
    rows = [("t", 0, i, 0, "A", 1.0 + i, 2.0, at) for i, at in enumerate(times)]
    names = "topic string, partition int, offset long, pos int, symbol string, price double, volume double, at string"
    return spark.createDataFrame(rows, names).withColumn("event_time", F.to_timestamp("at")).drop("at")


def test_quiet_minutes_are_filled_across_days(spark):
    trades = _trades_at(spark, "2020-01-01 23:59:10", "2020-01-04 00:01:00")
    filled = reports.filled_minute_bars(reports.ohlcv_bars(trades))
    got = filled.agg(F.count("*"), F.countDistinct("minute"), F.count_if("filled"), F.max("minute")).first()
    assert tuple(got)[:3] == (2 * 1440 + 3, 2 * 1440 + 3, 2 * 1440 + 1)
    assert naive(got[3]) == dt.datetime(2020, 1, 4, 0, 1)


def test_sessions_break_at_gaps_under_a_minute(spark):
    trades = _trades_at(spark, "2020-01-01 00:00:00", "2020-01-01 00:00:05", "2020-01-01 00:00:11", "2020-01-01 00:00:12")
    assert sorted(r.n_trades for r in reports.activity_sessions(trades, 5).collect()) == [2, 2]
    assert sorted(r.n_trades for r in reports.activity_sessions(trades, 0).collect()) == [1, 1, 1, 1]


def test_replays_are_dropped_on_narrow_rows(spark, odd_dir):
    plan = reports.trades_per_minute_query(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("conditions" in line or "price" in line for line in shuffled)
    latest = reports.last_trade_per_symbol_query(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert latest.count("Exchange hashpartitioning") == 1
