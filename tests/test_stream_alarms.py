"""Streams that report missing records and unconfirmed trades, against plain Python, over several micro-batches."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import brute
from tapeline.sources.records import read_archive
from tapeline.streaming.common import run_until_done
from tapeline.streaming.confirmation import confirmation_stream, confirmations
from tapeline.streaming.consumers import topic_console_query
from tapeline.streaming.gaps import offset_gaps_stream, standing_gaps

NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def shuffled(spark, odd_dir, tmp_path_factory):
    """The odd records in random order, in six files, with live records sent again hours later or earlier."""
    path = str(tmp_path_factory.mktemp("archive") / "records")
    records = spark.read.parquet(f"{odd_dir}/feed_records.parquet").sample(0.97, seed=3)
    again = records.where("topic = 'md.trades' AND offset % 3 = 0").withColumn("topic", F.lit("md.trades.backfill"))
    again = again.withColumn("timestamp", F.col("timestamp") + F.expr("make_interval(0, 0, 0, 0, CAST(offset % 5 * 15 - 1 AS INT))"))
    records.union(again).repartition(6).write.parquet(path)
    return path


def test_a_backlog_runs_in_bounded_batches(spark, shuffled, tmp_path):
    stream = read_archive(spark, shuffled, True, options={"maxBytesPerTrigger": "1"})
    query = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path)).trigger(**NOW).start()
    run_until_done(query)
    assert len([p for p in query.recentProgress if p.numInputRows]) == 6


def test_one_file_is_streamed_by_uri(spark, odd_dir, odd_records):
    assert topic_console_query(spark, f"file://{odd_dir}").count() == len(odd_records)


@pytest.mark.parametrize("patience", [600, 7200])
def test_gaps_that_stay_open(spark, shuffled, tmp_path, patience):
    times = defaultdict(dict)
    for r in spark.read.parquet(shuffled).collect():
        times[r.topic, r.partition][r.offset] = r.timestamp
    expected = set()
    for key, seen in times.items():
        offsets = sorted(seen)
        for a, b in zip(offsets, offsets[1:]):
            if b > a + 1 and max(seen.values()) >= seen[b] + timedelta(seconds=patience):
                expected.add((*key, a + 1, b - 1, b - a - 1, seen[b]))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    source = read_archive(spark, shuffled, True, options={"maxFilesPerTrigger": "1"})
    for trigger in ({"once": True}, NOW):  # a restart goes on from the stored state
        run_until_done(offset_gaps_stream(source, out, checkpoint, patience, trigger))
    found = [tuple(r) for r in standing_gaps(spark, out).collect()]
    assert len(found) == len(expected) and set(found) == expected and expected


def test_backfilled_trades_and_their_live_partners(spark, shuffled, tmp_path):
    trades = brute.valid_trades([r.asDict() for r in spark.read.parquet(shuffled).collect()])
    live = defaultdict(list)
    for key, t in trades.items():
        if t["topic"] == "md.trades":
            live[t["symbol"], t["t"], t["price"], t["volume"]].append((t["record_time"], key[1:]))
    expected = set()
    for key, t in trades.items():
        if t["topic"] == "md.trades.backfill":
            partners = [
                k for time, k in live[t["symbol"], t["t"], t["price"], t["volume"]]
                if timedelta(0) <= t["record_time"] - time <= timedelta(hours=48)
            ]
            expected |= {(*key, *partner) for partner in partners or [(None, None, None)]}
    out = str(tmp_path / "out")
    source = read_archive(spark, shuffled, True, options={"maxFilesPerTrigger": "2"})
    run_until_done(confirmation_stream(source, out, str(tmp_path / "checkpoint"), trigger=NOW))
    found = [(*r[:4], *r[8:]) for r in confirmations(spark, out).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {e[4] is None for e in expected} == {True, False}
