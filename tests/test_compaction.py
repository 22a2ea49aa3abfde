"""Merging the small files of the ingest stream's trades table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import brute
from tapeline.operators.watchlist import watchlist_symbols
from tapeline.plans.ingest import all_trades
from tapeline.schemas import RECORD_ID, TRADE_COLUMNS
from tapeline.sources.tables import load_records, load_watchlist
from tapeline.streaming import compaction
from tapeline.streaming.ingest import IngestBatchWriter


def rows(table) -> list[str]:
    return sorted(map(repr, table.select(*TRADE_COLUMNS).collect()))


def files(table: Path) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for path in table.glob("trades/*/*/*.parquet"):
        found.setdefault(path.parent.name, set()).add(str(path))
    return found


def with_file(table):
    return table.withColumn("file", F.input_file_name())


@pytest.fixture
def write_batch(spark, odd_dir, tmp_path):
    """Writes a fifth of the archive as a micro-batch of the stream."""
    records = load_records(spark, odd_dir).dropDuplicates(RECORD_ID)
    writer = IngestBatchWriter(watchlist_symbols(spark, load_watchlist(spark, odd_dir)), str(tmp_path / "ingest"))
    return lambda n: writer(records.where(F.pmod(F.xxhash64(*RECORD_ID), F.lit(5)) == n), n)


def test_merges_each_day_and_survives_a_stop(spark, tmp_path, write_batch, monkeypatch):
    ingest, table = str(tmp_path / "ingest"), str(tmp_path / "table")
    stream = lambda: rows(spark.read.parquet(f"{ingest}/trades"))
    read = lambda: compaction.read_trades(spark, ingest, table)
    for n in range(3):
        write_batch(n)
    assert rows(read()) == stream()
    assert compaction.compact_trades(spark, ingest, table)
    first = files(Path(table))
    assert rows(read()) == stream() and all(len(f) == 1 for f in first.values())
    assert not compaction.compact_trades(spark, ingest, table) and files(Path(table)) == first

    write_batch(3)
    assert rows(read()) == stream()
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_trades(spark, ingest, table)
    assert rows(read()) == stream()
    assert compaction.compact_trades(spark, ingest, table)
    assert rows(read()) == stream()
    placed = [(r.day, r.file) for r in with_file(read()).select("day", "file").distinct().collect()]
    assert len(placed) == len({day for day, _ in placed})
    assert read().where(F.col("day") != F.col("event_time").cast("date")).isEmpty()


def test_large_days_get_several_files_and_are_not_rewritten(spark, tmp_path, write_batch):
    ingest, table = str(tmp_path / "ingest"), str(tmp_path / "table")
    for n in range(4):
        write_batch(n)
    compaction.compact_trades(spark, ingest, table, file_bytes=4_000)
    large = set().union(*[of_day for of_day in files(Path(table)).values() if len(of_day) > 1])
    write_batch(4)
    compaction.compact_trades(spark, ingest, table, file_bytes=4_000)
    after = compaction.read_trades(spark, ingest, table)
    read = {r.file.removeprefix("file://") for r in with_file(after).select("file").distinct().collect()}
    assert large and large <= read
    assert rows(after) == rows(spark.read.parquet(f"{ingest}/trades"))


def test_query_holds_the_watched_trades(spark, odd_dir, odd_records, odd_watchlist):
    found = compaction.trade_table_compaction_query(spark, odd_dir)
    assert found.columns == ["day", *TRADE_COLUMNS]
    watched = brute.watched(brute.valid_trades(odd_records), odd_watchlist)
    assert sorted((r.topic, r.partition, r.offset, r.pos) for r in found.collect()) == sorted(watched)
    expected = all_trades(load_records(spark, odd_dir)).join(found.select("topic", "partition", "offset", "pos"), ["topic", "partition", "offset", "pos"])
    assert rows(found) == rows(expected)
