"""Publishing round trips, idempotent merges, rerun-safe ingest and plan shape."""

from __future__ import annotations

import json

from table_rows import read_rows
from tapeline.plans import ingest, merge
from tapeline.schemas import RECORD_COLUMNS
from tapeline.sinks.writers import keyed_records, keyless_records, write_records
from tapeline.sources.tables import load_records, load_table, load_watchlist


def test_adhoc_records_round_trip(spark, tmp_path, odd_dir):
    fields = ["Type", "Name", "Location", "Event"]
    rows = read_rows(odd_dir, "adhoc_records")
    sink = {"format": "parquet", "path": str(tmp_path / "adhoc")}
    write_records(keyed_records(load_table(spark, odd_dir, "adhoc_records"), "msg_key", fields), sink)
    published = spark.read.parquet(sink["path"]).collect()
    got = [
        (None if r.key is None else bytes(r.key).decode(), tuple(json.loads(bytes(r.value))[f] for f in fields))
        for r in published
    ]
    exp = [(r["msg_key"], tuple(r[f] for f in fields)) for r in rows]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
    for r in published:
        assert set(json.loads(bytes(r.value))) == set(fields)


def test_keyless_records_keep_bytes(spark):
    # Made-up lines: a byte order mark, a blank line and a cut-off frame.
    lines = ['\ufeff{"type":"ping"}', "", '{"data":[']
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [(r.key, bytes(r.value)) for r in keyless_records(df).collect()]
    assert got == [(None, s.encode()) for s in lines]


def test_merges_are_idempotent(spark, tmp_path, odd_dir):
    records = load_records(spark, odd_dir)
    archive = str(tmp_path / "archive")
    merge.merge_records(spark, records.where("partition % 2 = 0"), archive)
    merge.merge_records(spark, records, archive)
    merge.merge_records(spark, records, archive)
    stored = merge.read_table(spark, archive, RECORD_COLUMNS)
    distinct = records.distinct()
    assert stored.count() == distinct.count()
    assert stored.exceptAll(distinct).count() == 0
    trades = str(tmp_path / "trades")
    merge.merge_trades(spark, records, trades)
    merge.merge_trades(spark, records, trades)
    table = spark.read.parquet(trades).drop("part")
    assert table.count() == ingest.all_trades(records).count()
    assert table.groupBy("topic", "partition", "offset", "pos").count().where("count > 1").count() == 0


def test_ingest_rerun_leaves_tables_unchanged(spark, tmp_path, odd_dir):
    records, watchlist = load_records(spark, odd_dir), load_watchlist(spark, odd_dir)
    out = ingest.run_trade_ingest(spark, records, watchlist, str(tmp_path / "ingest"))
    first = {name: spark.read.parquet(path).collect() for name, path in vars(out).items()}
    ingest.run_trade_ingest(spark, records, watchlist, str(tmp_path / "ingest"))
    for name, path in vars(out).items():
        again = spark.read.parquet(path).collect()
        assert sorted(map(repr, again)) == sorted(map(repr, first[name])), name
    assert len(first["quarantine"]) > 0 and len(first["rejects"]) > 0


def _plan(df) -> str:
    """Physical plan text; cached frames of other tests are dropped first so they cannot stand in."""
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_is_parsed_once_and_watchlist_broadcast(spark, odd_dir):
    trades = ingest.watched_trades(spark, odd_dir)
    plan = _plan(trades)
    assert plan.count("from_json(") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_reads_only_needed_columns(spark, odd_dir):
    from tapeline.plans import archive

    plan = _plan(archive.duplicate_records(load_records(spark, odd_dir)))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "value" not in read_schema and "key" not in read_schema


def test_filter_on_parsed_column_does_not_reparse(spark, odd_dir):
    from tapeline.plans import archive

    plan = _plan(archive.frame_time_reversals(load_records(spark, odd_dir)))
    assert plan.count("from_json(") == 1


def test_spread_only_when_under_split(spark, odd_dir):
    records = load_records(spark, odd_dir)
    assert records.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    big = load_records(spark, odd_dir, streaming=False).repartition(64)
    from tapeline.sources.records import spread

    assert spread(big).rdd.getNumPartitions() == 64


def test_price_jumps_shuffle_trades_by_symbol_and_second(spark, odd_dir):
    from tapeline.plans import reports

    plan = _plan(reports.price_jumps_query(spark, odd_dir))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line]
    # Trades move to tasks by (symbol, second); only per-bucket summaries go by symbol alone.
    assert any("symbol" in e and "_bucket" in e for e in exchanges)


def test_one_pass_ingest_tables_equal_their_separate_forms(spark, tmp_path, odd_dir):
    from tapeline.operators.routing import parse_records

    records, watchlist = load_records(spark, odd_dir), load_watchlist(spark, odd_dir)
    out_dir = str(tmp_path / "ingest")
    ingest.run_trade_ingest(spark, records, watchlist, out_dir)
    routed = parse_records(records)
    separate = {
        "trades": ingest.watched_trades_of(spark, records, watchlist),
        "rejects": ingest.rejects_of(routed),
        "quarantine": ingest.quarantine_of(routed),
    }
    for name, expected in separate.items():
        got = ingest.read_ingest_table(spark, out_dir, name)
        assert got.columns == expected.columns, name
        assert got.count() == expected.count(), name
        assert got.exceptAll(expected).count() == 0, name
