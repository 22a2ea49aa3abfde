"""Recovered and republished trades against plain Python, and repeated relays."""

from __future__ import annotations

import datetime as dt
import json

import brute
from pyspark.sql import functions as F

from tapeline.plans import repair
from tapeline.schemas import RECORD_SCHEMA
from tapeline.sources.tables import load_lines, load_records
from tapeline.streaming.republish import trade_republish_stream_query


def recovered(rows) -> set[tuple]:
    """Identity, route and values of each valid trade in malformed and foreign records."""
    found = set()
    for r in rows:
        route = brute.route_value(r["value"])
        if route not in ("malformed", "foreign"):
            continue
        try:
            obj = brute.parse_text(brute.decode(r["value"]))
        except brute._Bad:
            continue
        elements = [obj]
        if route == "malformed":
            elements = obj.get("data") if obj.get("type") == "trade" and isinstance(obj.get("data"), list) else []
        for pos, e in enumerate(elements):
            if isinstance(e, dict) and brute._trade_ok(e) and brute.reject_reason(e) is None:
                codes = None if e.get("c") is None else tuple(e["c"])
                found.add((r["topic"], r["partition"], r["offset"], pos, e["s"], float(e["p"]), float(e["v"]), e["t"], codes, route))
    return found


def rows_of(df) -> list[tuple]:
    rows = df.withColumn("event_time", F.unix_millis("event_time")).collect()
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


def test_recovered_trades_match_plain_python(spark, odd_dir, odd_records):
    got = rows_of(repair.quarantine_recovery_query(spark, odd_dir))
    assert len(got) == len(set(got))
    assert set(got) == recovered(odd_records)


def test_one_bad_element_costs_no_other(spark):
    good = '{"c":null,"p":1.5,"s":"A","t":5,"v":2}'
    # Deliberately broken frames, made up for this test.
    texts = [
        '{"type":"trade","data":[%s,{"p":"1","s":"A","t":5,"v":2},7,null,%s]}' % (good, good),
        '{"type":"trade","data":[%s,%s]}' % (json.dumps(good), good),
        '{"type":"trade","data":[{"p":1,"s":"A","t":5.0,"v":2},{"p":1,"s":"B","t":5,"v":2,"x":{"y":1,"y":2}}]}',
        '{"type":"trade","data":[%s,3]} tail' % good,
        '{"type":1,"data":[%s]}' % good,
        good,
        '{"p":1,"s":["A"],"t":5,"v":2}',
        '{"type":"trade","data":[%s]}' % good,
    ]
    now = dt.datetime(2024, 1, 1)
    rows = [
        {"key": None, "value": t.encode(), "topic": "x", "partition": 0, "offset": i, "timestamp": now, "timestampType": 0}
        for i, t in enumerate(texts)
    ]
    records = spark.createDataFrame([tuple(r[c] for c in RECORD_SCHEMA.names) for r in rows], RECORD_SCHEMA)
    got = rows_of(repair.recovered_trades(records.union(records)))
    assert len(got) == len(set(got))
    assert set(got) == recovered(rows)
    assert {(r[2], r[3]) for r in got} >= {(0, 0), (0, 4), (1, 1), (5, 0)}


def test_relaying_missing_lines_leaves_none(spark, odd_dir):
    lines, records = load_lines(spark, odd_dir), load_records(spark, odd_dir)
    missing = repair.undelivered_lines(lines, records)
    added = missing.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("md.trades").alias("topic"), F.lit(999).alias("partition"),
        F.xxhash64("file_name", "line_no").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    assert missing.count() > 0
    assert repair.undelivered_lines(lines, records.unionByName(added)).count() == 0


def test_republished_trades_read_back(spark, odd_dir, odd_records, odd_watchlist):
    want = brute.watched(brute.valid_trades(odd_records), odd_watchlist)
    got = trade_republish_stream_query(spark, odd_dir).collect()
    assert len(got) == len(want)
    for r in got:
        trade, value = want[tuple(r)[:4]], json.loads(bytes(r["value"]).decode())
        assert bytes(r["key"]).decode() == trade["symbol"]
        assert value == {"c": trade["conditions"], "p": trade["price"], "s": trade["symbol"], "t": trade["t"], "v": trade["volume"]}
