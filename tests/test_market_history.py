"""Queries on the order of trades in time, against plain Python on the odd tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

import brute
from tapeline.plans import periods, prices, replay, upkeep, watchlist_review

EPOCH = datetime(1970, 1, 1)


def ms(time: datetime) -> int:
    return round(time.replace(tzinfo=timezone.utc).timestamp() * 1000)


def ident(row) -> tuple:
    return row["topic"], row["partition"], row["offset"], row["pos"]


@pytest.fixture(scope="module")
def trades(odd_records):
    return brute.valid_trades(odd_records)


@pytest.fixture(scope="module")
def watched(trades, odd_watchlist):
    return brute.watched(trades, odd_watchlist)


def test_reference_price(spark, odd_dir, trades, watched):
    reference = sorted((brute.order_key(t), t["price"]) for t in trades.values() if t["symbol"] == "ORBX")
    found = {ident(r): r for r in prices.asof_reference_price_query(spark, odd_dir).collect()}
    assert found.keys() == watched.keys()
    for key, trade in watched.items():
        earlier = [(k[0], p) for k, p in reference if k[0] < trade["t"]]
        time, price = earlier[-1] if earlier else (None, None)
        row = found[key]
        assert (row.ref_price, row.ref_time and ms(row.ref_time)) == (price, time)
        assert row.price_ratio == (trade["price"] / price if price else None)


@pytest.mark.parametrize("half_life, bucket", [(300_000, 10_000), (40, 7)])
def test_running_average(spark, odd_dir, watched, half_life, bucket):
    by_symbol = defaultdict(list)
    for key, trade in watched.items():
        by_symbol[trade["symbol"]].append((brute.order_key(trade), key, trade["price"]))
    expected = {}
    for rows in by_symbol.values():
        total = weight = last = 0
        for order, key, price in sorted(rows):
            age = 0.5 ** ((order[0] - last) / half_life) if weight else 0
            total, weight, last = total * age + price, weight * age + 1, order[0]
            expected[key] = total / weight
    source = prices.watched_trades_of(spark, prices.load_records(spark, odd_dir), prices.load_watchlist(spark, odd_dir))
    found = {ident(r): r.avg_price for r in prices.running_average(source, half_life, bucket).collect()}
    assert found == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("pause_minutes, least", [(90, 3), (45, 2)])
def test_trades_in_quarantine_bursts(spark, odd_dir, odd_records, odd_watchlist, watched, pause_minutes, least):
    times = defaultdict(dict)
    for r in odd_records:
        if brute.route_value(r["value"]) in ("bad_encoding", "malformed", "foreign", "missing_data"):
            times[r["topic"]][r["partition"], r["offset"]] = r["timestamp"]
    expected = {}
    for topic, found in times.items():
        runs = []
        for time in sorted(found.values()):
            if runs and time - runs[-1][-1] <= timedelta(minutes=pause_minutes):
                runs[-1].append(time)
            else:
                runs.append([time])
        for run in runs:
            if len(run) >= least:
                for key, t in watched.items():
                    if t["topic"] == topic and run[0] <= t["record_time"] <= run[-1]:
                        expected[key] = (t["record_time"], run[0], run[-1], len(run))
    records = periods.load_records(spark, odd_dir)
    rows = periods.trades_in_bursts(spark, records, [w["symbol"] for w in odd_watchlist], pause_minutes * 60, least).collect()
    utc = timezone.utc
    found = {ident(r): (*[r[c].astimezone(utc) for c in ("record_time", "burst_start", "burst_end")], r.n_quarantined) for r in rows}
    expected = {k: (*[t if t.tzinfo else t.replace(tzinfo=utc) for t in v[:3]], v[3]) for k, v in expected.items()}
    assert len(rows) == len(found) and found == expected and expected


def test_feed_outages(spark, odd_dir, odd_records, trades):
    times = sorted({r["timestamp"] for r in odd_records if r["topic"] == "md.trades"})
    expected = []
    for start, end in zip(times, times[1:]):
        if end - start > timedelta(seconds=60):
            inside = [t["symbol"] for t in trades.values() if t["topic"] != "md.trades" and start.timestamp() * 1000 < t["t"] < end.timestamp() * 1000]
            expected.append((start.timestamp(), end.timestamp(), len(inside), len(set(inside))))
    rows = periods.feed_outages_query(spark, odd_dir).collect()
    found = sorted((r.outage_start.timestamp(), r.outage_end.timestamp(), r.n_backfilled, r.n_symbols) for r in rows)
    assert found == expected and expected


def one_edit(a: str, b: str) -> bool:
    """Whether one added, removed, replaced or swapped character turns ``a`` into ``b``."""
    letters = set(b)
    for i in range(len(a) + 1):
        if a[:i] + a[i + 1 :] == b or (i + 1 < len(a) and a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b):
            return True
        if any(b in (a[:i] + c + a[i:], a[:i] + c + a[i + 1 :]) for c in letters):
            return True
    return False


def test_near_misses(spark):
    # Invented symbols, one pair for each kind of edit.
    traded = ["ABCD", "ABCD", "ABDC", "BCD", "ABXCD", "AXCD", "abce", "ZZ", "Éa", "a b", "X"]
    listed = ["abcd", "ABCE", "éa", "Ea", "ab", "ba ", "", "ZZ", "Q", None, "abcd"]
    frame = spark.createDataFrame([(s,) for s in traded], "symbol string")
    rows = watchlist_review.near_misses(spark, frame, spark.createDataFrame([(s,) for s in listed], "symbol string")).collect()

    def low(s):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)

    expected = {
        (w, t, 0 if low(w) == low(t) else 1, traded.count(t), t in listed)
        for w in set(listed) - {None} - set(traded)
        for t in traded
        if low(w) == low(t) or one_edit(low(w), low(t))
    }
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_near_misses_of_the_feed(spark, odd_dir, trades, odd_watchlist):
    found = {(r.watched, r.traded) for r in watchlist_review.watchlist_near_misses_query(spark, odd_dir).collect()}
    symbols = {t["symbol"] for t in trades.values()}
    silent = {w["symbol"] for w in odd_watchlist} - symbols - {None}
    assert {(w, t) for w in silent for t in symbols if w.lower() == t.lower()} <= found


def test_bars_refresh(spark, odd_dir, odd_records, watched):
    from tapeline.plans.reports import ohlcv_bars_query

    rows = upkeep.bars_refresh_query(spark, odd_dir).collect()
    bars = {tuple(r) for r in ohlcv_bars_query(spark, odd_dir).collect()}
    found = {tuple(r)[1:-1] for r in rows}
    assert len(rows) == len(bars) and {b[:6] + b[8:] for b in found} == {b[:6] + b[8:] for b in bars}
    latest = max(r["timestamp"] for r in odd_records).date()
    changed = {(EPOCH + timedelta(milliseconds=t["t"])).date() for t in watched.values() if t["record_time"].date() == latest}
    assert all(r.refreshed == (r.day in changed) for r in rows) and 0 < len({r.day for r in rows if r.refreshed})


def test_a_load_that_runs_again_changes_no_bar(spark, odd_dir, tmp_path):
    source = upkeep.watched_trades_of(spark, upkeep.load_records(spark, odd_dir), upkeep.load_watchlist(spark, odd_dir))
    source = source.select("topic", "partition", "offset", "pos", "symbol", "price", "volume", "event_time")
    root = str(tmp_path)
    upkeep.refresh_bars(source, root, "a")
    before = {tuple(r)[1:6] for r in spark.read.parquet(f"{root}/bars").collect()}
    upkeep.refresh_bars(source.where("partition = 0"), root, "b")
    upkeep.refresh_bars(source.where("partition = 0"), root, "b")
    assert {tuple(r)[1:6] for r in spark.read.parquet(f"{root}/bars").collect()} == before


def test_replay_tape(spark, odd_dir, watched, tmp_path):
    ordered = sorted(watched.values(), key=brute.order_key)
    expected = [(i + 1, t["t"] - ordered[max(i - 1, 0)]["t"], *ident(t)) for i, t in enumerate(ordered)]
    assert sorted(tuple(r)[:6] for r in replay.trade_replay_tape_query(spark, odd_dir).collect()) == expected
    source = replay.watched_trades_of(spark, replay.load_records(spark, odd_dir), replay.load_watchlist(spark, odd_dir))
    path = str(tmp_path / "tape")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    replay.write_replay_tape(source, path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folders = sorted((tmp_path / "tape").glob("range=*"), key=lambda f: int(f.name.removeprefix("range=")))
    read = [seq for folder in folders for file in sorted(folder.glob("*.parquet")) for seq in pq.ParquetFile(file).read()["seq"].to_pylist()]
    assert read == list(range(1, len(ordered) + 1)) and len(folders) > 1


def test_size_quantiles(spark, odd_dir, trades):
    sizes = defaultdict(list)
    for t in trades.values():
        sizes[t["symbol"], (EPOCH + timedelta(milliseconds=t["t"])).date()].append(t["volume"])
    rows = upkeep.daily_sketch_table_query(spark, odd_dir).collect()
    assert {(r.symbol, r.day) for r in rows} == set(sizes) and len(rows) == len(sizes)
    for r in rows:
        span = [v for k in range(3) for v in sizes.get((r.symbol, r.day - timedelta(days=k)), [])]
        assert r.n_trades == len(span)
        for q, value in ((0.5, r.p50_volume), (0.99, r.p99_volume)):
            assert value in span
            assert sum(v < value for v in span) <= (q + 0.01) * len(span)
            assert sum(v <= value for v in span) >= (q - 0.01) * len(span)
