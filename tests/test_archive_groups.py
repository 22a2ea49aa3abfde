"""Archive health, landed-line and consumer-group jobs against brute-force Python on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt

import brute
import pytest
from table_rows import read_rows

from tapeline.plans import archive, groups, landed
from tapeline.sources.tables import load_records, load_table


def micros(x: dt.datetime) -> int:
    x = x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
    return (x - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return load_records(spark, odd_dir)


@pytest.fixture(scope="module")
def unique(odd_records):
    """One row per record identity."""
    return {(r["topic"], r["partition"], r["offset"]): r for r in odd_records}


def test_duplicate_records(records, odd_records):
    counts = collections.Counter((r["topic"], r["partition"], r["offset"]) for r in odd_records)
    got = {(r.topic, r.partition, r.offset): r.copies for r in archive.duplicate_records(records).collect()}
    assert got == {k: n for k, n in counts.items() if n > 1}


def test_partition_offset_ranges(records, odd_records, unique):
    exp = {}
    for (topic, part, off), r in unique.items():
        e = exp.setdefault((topic, part), [off, off, 0, 0, r["timestamp"], r["timestamp"]])
        e[0], e[1] = min(e[0], off), max(e[1], off)
        e[2] += 1
    for r in odd_records:
        e = exp[(r["topic"], r["partition"])]
        e[3] += 1
        e[4], e[5] = min(e[4], r["timestamp"]), max(e[5], r["timestamp"])
    got = {(r.topic, r.partition): [r.first_offset, r.last_offset, r.n_records, r.n_rows, r.first_time, r.last_time]
           for r in archive.partition_offset_ranges(records).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert g[:4] == e[:4] and micros(g[4]) == micros(e[4]) and micros(g[5]) == micros(e[5])


def _per_partition(unique):
    parts = collections.defaultdict(list)
    for (topic, part, off), r in unique.items():
        parts[(topic, part)].append((off, micros(r["timestamp"])))
    for v in parts.values():
        v.sort()
    return parts


def test_offset_gaps(records, unique):
    exp = set()
    for (topic, part), items in _per_partition(unique).items():
        for (a, _), (b, _) in zip(items, items[1:]):
            if b - a > 1:
                exp.add((topic, part, a + 1, b - 1, b - a - 1))
    got = {(r.topic, r.partition, r.gap_start, r.gap_end, r.missing) for r in archive.offset_gaps(records).collect()}
    assert got == exp


def test_timestamp_disorder(records, unique):
    exp = {}
    for key, items in _per_partition(unique).items():
        backs = [p - c for (_, p), (_, c) in zip(items, items[1:]) if c < p]
        exp[key] = (len(items), len(backs), max(backs, default=0))
    got = {(r.topic, r.partition): (r.n_records, r.n_backsteps, r.max_backstep_us)
           for r in archive.timestamp_disorder(records).collect()}
    assert got == exp


def test_route_counts_and_sizes(records, odd_records, unique):
    rows = collections.Counter((r["topic"], brute.route_value(r["value"])) for r in odd_records)
    recs = collections.Counter((k[0], brute.route_value(r["value"])) for k, r in unique.items())
    got = {(r.topic, r.route): (r.n_rows, r.n_records) for r in archive.route_counts(records).collect()}
    assert got == {k: (rows[k], recs[k]) for k in rows}
    assert sum(v[0] for v in got.values()) == len(odd_records)
    sizes = collections.defaultdict(list)
    for k, r in unique.items():
        sizes[(k[0], brute.route_value(r["value"]))].append(None if r["value"] is None else len(r["value"]))
    for r in archive.payload_size_stats(records).collect():
        s = sizes[(r.topic, r.route)]
        known = [x for x in s if x is not None]
        assert r.n_records == len(s)
        assert (r.min_bytes, r.max_bytes, r.total_bytes) == (
            (min(known), max(known), sum(known)) if known else (None, None, None)
        )


def test_frame_histogram_and_reversals(records, unique):
    hist = collections.Counter()
    rev = {}
    for k, r in unique.items():
        if brute.route_value(r["value"]) != "trade":
            continue
        data = brute.trades_of(brute.decode(r["value"]))
        hist[(k[0], len(data))] += 1
        ts = [e["t"] for e in data if e and e.get("t") is not None]
        drops = [a - b for a, b in zip(ts, ts[1:]) if b < a]
        if drops:
            rev[k] = (len(data), len(drops), max(d for d in drops if d < 2**63))
    got_hist = {(r.topic, r.n_elements): r.n_frames for r in archive.frame_trade_histogram(records).collect()}
    assert got_hist == dict(hist)
    got_rev = {(r.topic, r.partition, r.offset): (r.n_elements, r.n_reversals, r.max_backstep_ms)
               for r in archive.frame_time_reversals(records).collect()}
    assert got_rev == rev


def _latest(commits):
    best = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        rank = (c["committed_at"], c["committed_offset"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, c)
    return {k: v[1] for k, v in best.items()}


def test_resume_points_and_lag(spark, odd_dir, records, odd_records):
    commits = read_rows(odd_dir, "group_offsets")
    latest = _latest(commits)
    table = load_table(spark, odd_dir, "group_offsets")
    got = {(r.group_id, r.topic, r.partition): r for r in groups.resume_points(table).collect()}
    assert set(got) == set(latest)
    for k, c in latest.items():
        mine = [x["committed_offset"] for x in commits if (x["group_id"], x["topic"], x["partition"]) == k]
        r = got[k]
        assert (r.resume_offset, r.n_commits, r.max_offset, r.moved_back) == (
            c["committed_offset"], len(mine), max(mine), c["committed_offset"] < max(mine)
        )
    ends = {}
    for r in odd_records:
        k = (r["topic"], r["partition"])
        ends[k] = max(ends.get(k, -1), r["offset"] + 1)
    lag = {(r.group_id, r.topic, r.partition): (r.committed_offset, r.log_end_offset, r.lag)
           for r in groups.consumer_lag(table, records).collect()}
    for k, c in latest.items():
        end = ends.get((k[1], k[2]))
        assert lag[k] == (c["committed_offset"], end, None if end is None else end - c["committed_offset"])


def test_scan_from(spark, odd_dir, records, odd_records):
    commits = read_rows(odd_dir, "group_offsets")
    starts = {(k[1], k[2]): c["committed_offset"] for k, c in _latest(commits).items() if k[0] == "ingest-spark"}
    table = load_table(spark, odd_dir, "group_offsets")
    got = groups.scan_from(records, groups.group_start_offsets(table, "ingest-spark"))
    exp = collections.Counter(
        (r["topic"], r["partition"], r["offset"]) for r in odd_records
        if r["offset"] >= starts.get((r["topic"], r["partition"]), -(2**63))
    )
    assert collections.Counter((r.topic, r.partition, r.offset) for r in got.collect()) == exp
    everything = groups.scan_from(records, groups.group_start_offsets(table, "no-such-group"))
    assert everything.count() == len(odd_records)


def test_landed_routes_and_trades(spark, odd_dir):
    lines = read_rows(odd_dir, "landed_frames")
    table = load_table(spark, odd_dir, "landed_frames")

    def route(v):
        return brute.route_text(v[1:] if v.startswith("\ufeff") else v)

    n_lines = collections.Counter(route(r["value"]) for r in lines)
    n_files = collections.defaultdict(set)
    for r in lines:
        n_files[route(r["value"])].add(r["file_name"])
    got = {r.route: (r.n_lines, r.n_files) for r in landed.landed_route_counts(table).collect()}
    assert got == {k: (n, len(n_files[k])) for k, n in n_lines.items()}
    exp = set()
    for r in lines:
        text = r["value"][1:] if r["value"].startswith("\ufeff") else r["value"]
        if brute.route_text(text) != "trade":
            continue
        for pos, e in enumerate(brute.trades_of(text)):
            if brute.reject_reason(e) is None:
                exp.add((r["file_name"], r["line_no"], pos, e["s"], float(e["p"])))
    routed = landed.route_lines(table)
    got_trades = {(r.file_name, r.line_no, r.pos, r.symbol, r.price) for r in landed.line_trades(routed).collect()}
    assert got_trades == exp


def test_kafka_starting_offsets_from_commits(spark, odd_dir):
    import json

    commits = read_rows(odd_dir, "group_offsets")
    starts = {(k[1], k[2]): c["committed_offset"] for k, c in _latest(commits).items() if k[0] == "ingest-spark"}
    table = load_table(spark, odd_dir, "group_offsets")
    doc = json.loads(groups.kafka_starting_offsets(groups.group_start_offsets(table, "ingest-spark")))
    assert {(t, int(p)): o for t, parts in doc.items() for p, o in parts.items()} == starts


def test_scan_from_earliest_and_latest(records, odd_records):
    assert groups.scan_from_position(records, "earliest").count() == len(odd_records)
    assert groups.scan_from_position(records, "latest").count() == 0
    with pytest.raises(ValueError):
        groups.scan_from_position(records, "middle")
