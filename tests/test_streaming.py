"""Streams over several micro-batches and restarts equal the batch results.

The odd record archive is cut into four files in archive order; each stream
reads them one file per micro-batch, is stopped after the first two files
and restarted from its checkpoint after the other two arrive.  Replayed
copies of a record can fall into different batches.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeline.operators.routing import parse_records
from tapeline.plans import archive, ingest, reports
from tapeline.schemas import RECORD_SCHEMA
from tapeline.sinks.writers import audit_status
from tapeline.sources.records import read_archive
from tapeline.sources.tables import load_records, load_watchlist
from tapeline.streaming import consumers, relay, state
from tapeline.streaming import ingest as stream_ingest
from tapeline.streaming.common import latest_rows, run_until_done

PIECES = 4
ONE_FILE = {"maxFilesPerTrigger": "1"}
NOW = {"availableNow": True}


def _cut(src: str, n: int) -> list:
    table = pq.read_table(src)
    step = -(-table.num_rows // n)
    return [table.slice(i * step, step) for i in range(n)]


class Landing:
    """A folder that receives the pieces of a table one by one."""

    def __init__(self, folder: str, pieces: list):
        self.folder = folder
        self.pieces = pieces
        os.makedirs(folder, exist_ok=True)

    def land(self, start: int, stop: int) -> None:
        for i in range(start, stop):
            pq.write_table(self.pieces[i], os.path.join(self.folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def landing(tmp_path, odd_dir):
    return Landing(str(tmp_path / "records"), _cut(os.path.join(odd_dir, "feed_records.parquet"), PIECES))


def _run_twice(landing, start):
    """Run ``start(stream)`` over two pieces, then again from the checkpoint over all four."""
    landing.land(0, 2)
    run_until_done(start())
    landing.land(2, PIECES)
    run_until_done(start())


def _stream(spark, landing):
    return read_archive(spark, landing.folder, streaming=True, options=ONE_FILE)


def test_ingest_stream_equals_batch(spark, tmp_path, odd_dir, landing):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    watchlist = load_watchlist(spark, odd_dir)
    _run_twice(
        landing,
        lambda: stream_ingest.trade_ingest_stream(spark, _stream(spark, landing), watchlist, out, ck, NOW),
    )
    got = stream_ingest.read_ingest_table(spark, out, "trades")
    expected = ingest.watched_trades_of(spark, load_records(spark, odd_dir), watchlist)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    quarantine = stream_ingest.read_ingest_table(spark, out, "quarantine")
    assert quarantine.count() == ingest.quarantine_of(parse_records(load_records(spark, odd_dir))).count()
    metrics = spark.read.parquet(os.path.join(out, "metrics"))
    assert metrics.select("batch_id").distinct().count() == PIECES
    assert metrics.agg(F.sum("trades_kept")).first()[0] == expected.count()


def test_batch_metrics_read_the_trades_to_store_once(spark):
    # Invented trades: repeated rows, null symbols, and valid and rejected trades in and outside the watchlist.
    trades = [("A", None), ("A", None), ("B", None), (None, "missing_s"), (None, "missing_s"), ("A", "missing_p"), ("B", "missing_p")]
    checked = spark.createDataFrame(trades, "symbol string, reject_reason string")
    symbols = F.broadcast(spark.createDataFrame([("A",), ("C",)], "symbol string"))
    stored = stream_ingest.watched_or_rejected(checked, symbols)
    assert stored.columns == checked.columns
    assert collections.Counter(map(tuple, stored.collect())) == collections.Counter(t for t in trades if t != ("B", None))
    metrics = stream_ingest._batch_metrics(spark.createDataFrame([("trade",), (None,)], "route string"), stored, 7)
    row = metrics.first()
    assert (row.batch_id, row.n_rows, row.n_trade, row.trades_kept, row.trades_rejected) == (7, 2, 1, 2, 4)
    plan = metrics._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 3  # records, trades and symbols, each once


def test_dedupe_stream_emits_each_record_once(spark, tmp_path, odd_dir, landing):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_twice(landing, lambda: state.dedupe_records_stream(_stream(spark, landing), out, ck, NOW))
    got = spark.read.parquet(out)
    ids = [tuple(r) for r in got.select("topic", "partition", "offset").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {tuple(r) for r in load_records(spark, odd_dir).select("topic", "partition", "offset").collect()}


def test_live_route_counts_equal_batch(spark, tmp_path, odd_dir, landing):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_twice(landing, lambda: state.route_counts_stream(_stream(spark, landing), out, ck, NOW))
    got = {(r.topic, r.route): (r.n_rows, r.n_records) for r in state.current_route_counts(spark, out).collect()}
    exp = {(r.topic, r.route): (r.n_rows, r.n_records) for r in archive.route_counts(load_records(spark, odd_dir)).collect()}
    assert got == exp


def test_live_bars_and_last_trade_equal_batch(spark, tmp_path, odd_dir, landing):
    watchlist = load_watchlist(spark, odd_dir)
    bars_out, bars_ck = str(tmp_path / "bars"), str(tmp_path / "bars_ck")
    last_out, last_ck = str(tmp_path / "last"), str(tmp_path / "last_ck")
    landing.land(0, 2)
    run_until_done(state.ohlcv_stream(spark, _stream(spark, landing), watchlist, bars_out, bars_ck, NOW))
    run_until_done(state.last_trade_stream(_stream(spark, landing), last_out, last_ck, NOW))
    landing.land(2, PIECES)
    run_until_done(state.ohlcv_stream(spark, _stream(spark, landing), watchlist, bars_out, bars_ck, NOW))
    run_until_done(state.last_trade_stream(_stream(spark, landing), last_out, last_ck, NOW))
    records = load_records(spark, odd_dir)
    bars = latest_rows(spark.read.parquet(bars_out), ["symbol", "minute"])
    exp_bars = reports.ohlcv_bars(ingest.watched_trades_of(spark, records, watchlist))
    key = ["symbol", "minute", "open", "high", "low", "close", "n_trades"]
    assert bars.count() == exp_bars.count()
    assert bars.select(*key).exceptAll(exp_bars.select(*key)).count() == 0
    last = latest_rows(spark.read.parquet(last_out), ["symbol"])
    exp_last = reports.last_trade_per_symbol(ingest.all_trades(records))
    assert last.select(*exp_last.columns).exceptAll(exp_last).count() == 0
    assert last.count() == exp_last.count()
    newest = spark.read.parquet(last_out).groupBy("batch_id").count().orderBy(F.desc("batch_id")).first()
    assert newest["count"] == exp_last.count(), "each micro-batch stores every symbol"


def test_group_consumer_prints_each_record_once(spark, tmp_path, odd_dir, landing, odd_records):
    root = str(tmp_path / "groups")
    _run_twice(landing, lambda: consumers.group_consumer(_stream(spark, landing), root, "desk", trigger=NOW))
    lines = spark.read.parquet(os.path.join(root, "groups", "desk", "out", "lines"))
    assert lines.count() == len(odd_records)
    got = collections.Counter((r.topic, r.partition, r.offset) for r in lines.collect())
    assert got == collections.Counter((r["topic"], r["partition"], r["offset"]) for r in odd_records)
    text = spark.read.text(os.path.join(root, "groups", "desk", "out", "text"))
    assert text.count() >= len(odd_records)
    run_until_done(consumers.group_consumer(_stream(spark, landing), root, "fresh", trigger=NOW))
    again = spark.read.parquet(os.path.join(root, "groups", "fresh", "out", "lines"))
    assert again.count() == len(odd_records)


def test_record_line_format(spark):
    # Made-up record: a null key and a value with invalid bytes and a newline.
    df = spark.createDataFrame(
        [(None, bytearray(b"\xffA\xfe\nz")), (bytearray(b"k"), bytearray(b""))], "key binary, value binary"
    ).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    lines = [r.line for r in consumers.record_lines(df).collect()]
    assert lines == ["key=null value=�A�\nz", "key=k value="]


def test_topic_console_hands_over_every_row(spark, tmp_path, landing, odd_records):
    tap = str(tmp_path / "tap")
    _run_twice(
        landing,
        lambda: consumers.topic_console(_stream(spark, landing), str(tmp_path / "ck"), tap_dir=tap, trigger=NOW),
    )
    assert spark.read.parquet(tap).count() == len(odd_records)


def test_frame_relay_publishes_audits_and_resumes(spark, tmp_path, odd_dir):
    lines_landing = Landing(str(tmp_path / "lines"), _cut(os.path.join(odd_dir, "landed_frames.parquet"), PIECES))
    sink = {"format": "parquet", "path": str(tmp_path / "published")}
    audit = str(tmp_path / "audit")

    def start():
        stream = spark.readStream.schema(spark.read.parquet(os.path.join(odd_dir, "landed_frames.parquet")).schema)
        stream = stream.option("maxFilesPerTrigger", "1").parquet(lines_landing.folder)
        return relay.frame_relay(stream, sink, audit, str(tmp_path / "ck"), echo=False, trigger=NOW)

    lines_landing.land(0, 2)
    run_until_done(start())
    lines_landing.land(2, PIECES)
    run_until_done(start())
    published = spark.read.parquet(sink["path"])
    source = spark.read.parquet(os.path.join(odd_dir, "landed_frames.parquet"))
    assert published.count() == source.count()
    expected = source.select("file_name", "line_no", F.col("value").cast("binary").alias("value"))
    assert published.select("file_name", "line_no", "value").exceptAll(expected).count() == 0
    assert published.where(F.col("key").isNotNull()).count() == 0
    rows = audit_status(spark, audit)
    assert rows.where("status = 'ok'").agg(F.sum("n_rows")).first()[0] == source.count()
    assert rows.count() == PIECES


def test_failed_delivery_is_audited_and_fails_the_batch(spark, tmp_path):
    # Made-up lines; the destination path is an existing plain file, so the write fails.
    blocker = tmp_path / "not-a-folder"
    blocker.write_text("x")
    src = tmp_path / "lines"
    src.mkdir()
    spark.createDataFrame([("a",), ("b",)], "value string").write.parquet(str(src / "batch"))
    stream = spark.readStream.schema("value string").parquet(str(src / "batch"))
    sink = {"format": "parquet", "path": str(blocker)}
    audit = str(tmp_path / "audit")
    query = relay.frame_relay(stream, sink, audit, str(tmp_path / "ck"), echo=False, trigger=NOW)
    with pytest.raises(Exception):
        run_until_done(query)
    statuses = [r.status for r in audit_status(spark, audit).collect()]
    assert statuses == ["failed"]


def test_watermarked_counts_never_exceed_batch_counts(spark, tmp_path, odd_dir, landing):
    watchlist = load_watchlist(spark, odd_dir)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_twice(
        landing,
        lambda: state.watermarked_minute_counts_stream(
            spark, _stream(spark, landing), watchlist, out, ck, trigger=NOW
        ),
    )
    got = {(r.symbol, r.minute): r.n_trades for r in spark.read.parquet(out).where("not dated_ahead").collect()}
    exact = {
        (r.symbol, r.minute): r.n_trades
        for r in reports.trades_per_minute(ingest.watched_trades_of(spark, load_records(spark, odd_dir), watchlist)).collect()
    }
    assert got
    assert all(n <= exact[k] for k, n in got.items())


def test_landed_file_stream_equals_batch(spark, tmp_path, odd_dir):
    from tapeline.plans import landed

    rows = pq.read_table(os.path.join(odd_dir, "landed_frames.parquet")).to_pylist()
    files = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        files[r["file_name"]].append(r["value"])
    names = sorted(files)
    folder = tmp_path / "landing"
    folder.mkdir()

    def land(subset):
        for i, name in subset:
            (folder / f"feed-{i:03d}.jsonl").write_text("\n".join(files[name]) + "\n", encoding="utf-8")

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    half = len(names) // 2
    land(list(enumerate(names))[:half])
    run_until_done(landed.landed_ingest_stream(spark, str(folder), out, ck, 1, NOW))
    land(list(enumerate(names))[half:])
    run_until_done(landed.landed_ingest_stream(spark, str(folder), out, ck, 1, NOW))
    got = spark.read.parquet(os.path.join(out, "trades"))
    # Lines are renumbered within each landed file, so compare per file position.
    table = spark.read.parquet(os.path.join(odd_dir, "landed_frames.parquet"))
    expected = landed.line_trades(landed.route_lines(table))
    assert got.count() == expected.count()
    key = ["pos", "symbol", "price", "volume", "event_time"]
    assert got.select(*key).exceptAll(expected.select(*key)).count() == 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == landed.line_quarantine(landed.route_lines(table)).count()
    written = {f"feed-{i:03d}.jsonl": files[name] for i, name in enumerate(names)}
    for r in got.collect():
        text = written[os.path.basename(r.file_name)][r.line_no - 1]
        element = json.loads(text.lstrip("\ufeff"))["data"][r.pos]
        assert element["s"] == r.symbol and float(element["p"]) == r.price


def test_tee_sink_replayed_batch_leaves_each_row_once(spark, tmp_path):
    from tapeline.sinks.writers import tee_sink, write_records

    # Made-up lines; the second destination fails on its first delivery, then works.
    src = tmp_path / "lines"
    spark.createDataFrame([(f"line {i}",) for i in range(50)], "value string").write.parquet(str(src / "a"))
    first = {"format": "parquet", "path": str(tmp_path / "first")}
    second = {"format": "parquet", "path": str(tmp_path / "second")}
    flag = tmp_path / "failed-once"

    def flaky(batch, batch_id):
        if not flag.exists():
            flag.write_text("x")
            raise RuntimeError("delivery refused")
        write_records(batch, second, batch_id)

    def start():
        stream = spark.readStream.schema("value string").parquet(str(src / "a"))
        handlers = [lambda b, i: write_records(b, first, i), flaky]
        return tee_sink(stream, handlers, str(tmp_path / "ck"), NOW)

    with pytest.raises(Exception):
        run_until_done(start())
    run_until_done(start())
    for sink in (first, second):
        rows = [r.value for r in spark.read.parquet(sink["path"]).collect()]
        assert sorted(rows) == sorted(f"line {i}" for i in range(50))


def test_console_prints_twenty_truncated_rows(spark, capsys):
    from tapeline.sinks.writers import console_sink

    df = spark.createDataFrame([("x" * 40, i) for i in range(30)], "text string, n int")
    console_sink(df)
    out = capsys.readouterr().out
    assert "only showing top 20 rows" in out
    assert "x" * 40 not in out and "x" * 17 + "..." in out


def test_frame_scan_numbers_lines_across_splits(spark, tmp_path):
    from tapeline.sources.frames import frame_scan

    # Made-up landing files, cut into many small input splits.
    expected = {}
    for f in range(3):
        lines = [f"line {f}-{i} " + "x" * (i % 37) for i in range(400)] + ["", "\ufeff{}", "last\r"]
        (tmp_path / f"feed-{f}.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
        expected[f"feed-{f}.jsonl"] = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = frame_scan(spark, str(tmp_path))
        assert scanned.select("file_name").distinct().count() == 3
        got = collections.defaultdict(dict)
        for r in scanned.collect():
            got[os.path.basename(r.file_name)][r.line_no] = r.value
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for name, lines in expected.items():
        assert [got[name][i + 1] for i in range(len(lines))] == lines
        assert len(got[name]) == len(lines)


def test_apply_handler_runs_user_code_per_row_and_per_batch(spark, tmp_path):
    from tapeline.schemas import RECORD_SCHEMA
    from tapeline.sinks.writers import apply_handler

    # Made-up records; the handlers leave one marker file per row and one per batch.
    src = tmp_path / "records"
    rows = [(None, bytearray(f'{{"type":"ping","n":{i}}}', "utf-8"), "t", 0, i, None, 0) for i in range(25)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(str(src / "a"))
    marks = tmp_path / "marks"
    marks.mkdir()
    folder = str(marks)

    def per_row(row):
        with open(os.path.join(folder, f"row-{row['offset']}"), "w") as fh:
            fh.write("x")

    stream = read_archive(spark, str(src / "a"), streaming=True)
    run_until_done(apply_handler(stream, per_row, str(tmp_path / "ck1"), per_row=True, trigger=NOW))
    assert sorted(os.listdir(folder)) == sorted(f"row-{i}" for i in range(25))

    seen = []
    stream = read_archive(spark, str(src / "a"), streaming=True)
    run_until_done(apply_handler(stream, lambda df, batch_id: seen.append(df.count()), str(tmp_path / "ck2"), trigger=NOW))
    assert sum(seen) == 25


def test_trade_dated_far_ahead_drops_no_true_trades(spark, tmp_path):
    """The payloads are made up for the test: one trade a minute, the first also dated in year 9999."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    folder = str(tmp_path / "in")
    for i in range(40):
        at = start + dt.timedelta(minutes=i)
        times = [int(at.timestamp() * 1000)] + ([253402300000000] if i == 0 else [])
        data = ",".join(f'{{"p":1,"s":"A","t":{t},"v":1}}' for t in times)
        value = bytearray(f'{{"data":[{data}],"type":"trade"}}', "utf-8")
        row = spark.createDataFrame([(None, value, "md.trades", 0, i, at, 0)], RECORD_SCHEMA)
        if i % 10 == 0:
            batch = row
        else:
            batch = batch.union(row)
        if i % 10 == 9:
            batch.coalesce(1).write.mode("append").parquet(folder)
    records = read_archive(spark, folder, streaming=True, options={"maxFilesPerTrigger": "1"})
    out = str(tmp_path / "out")
    run_until_done(state.watermarked_minute_counts_stream(spark, records, ["A"], out, str(tmp_path / "ck"), trigger=NOW))
    rows = spark.read.parquet(out).collect()
    assert sum(r.n_trades for r in rows if r.dated_ahead) == 1
    assert sum(r.n_trades for r in rows if not r.dated_ahead) >= 28
