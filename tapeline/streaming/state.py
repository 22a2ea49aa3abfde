"""Stateful streams: replay removal, live counters, live bars and the live last trade.

State lives in the checkpoint's state store, partitioned by key across the
cluster, so a restart resumes with it and no key's state sits on the driver.
Results are stored per micro-batch (``updates/batch_id=<n>``);
the current value of a key is its row from the latest batch that emitted it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.routing import ROUTE, parse_records
from tapeline.operators.trades import valid_trades
from tapeline.operators.watchlist import MAX_BROADCAST_SYMBOLS, watchlist_symbols
from tapeline.plans.reports import TRADE_ORDER, ohlcv_bars
from tapeline.schemas import RECORD_COLUMNS, RECORD_ID, TRADE_ID
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records, load_watchlist
from tapeline.streaming.common import latest_rows, run_until_done, write_updates
from tapeline.streaming.ingest import unique_records

Trigger = Mapping[str, object] | None


def _start(df: DataFrame, checkpoint: str, mode: str, handler, trigger: Trigger) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def dedupe_records_stream(
    records: DataFrame, out_path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Append each record once to a Parquet table, dropping replayed copies.

    The file sink commits each batch with the checkpoint, so output is
    exactly-once across restarts.
    """
    writer = (
        unique_records(records)
        .select(*RECORD_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(out_path)


def route_counts_stream(
    records: DataFrame, updates_path: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Running rows and distinct records per topic and route, emitted after each micro-batch.

    Rows count every stored copy; records pass the replay removal first.  Both
    counts come from one streaming aggregation over a union tagged by kind,
    so the counters share one query and one checkpoint.  No watermark: a late
    row is never dropped, and counts never decrease.
    """
    routed = parse_records(records).select(*RECORD_ID, ROUTE)
    rows = routed.select("topic", ROUTE, F.lit("rows").alias("kind"))
    firsts = unique_records(routed).select("topic", ROUTE, F.lit("records").alias("kind"))
    counts = rows.unionByName(firsts).groupBy("topic", ROUTE, "kind").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, checkpoint, "update", write_updates(updates_path), trigger)


def current_route_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Latest counters per topic and route from the stored updates."""
    latest = latest_rows(spark.read.parquet(updates_path), ["topic", ROUTE, "kind"])
    return latest.groupBy("topic", ROUTE).agg(
        F.max(F.when(F.col("kind") == "rows", F.col("n"))).alias("n_rows"),
        F.max(F.when(F.col("kind") == "records", F.col("n"))).alias("n_records"),
    )


def _stream_trades(records: DataFrame) -> DataFrame:
    return valid_trades(parse_records(records))


def ohlcv_stream(
    spark: SparkSession,
    records: DataFrame,
    watchlist,
    updates_path: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """One-minute bars per watched symbol, re-emitted whenever a trade changes them.

    Replayed records are dropped before parsing, so each trade counts once.
    Late trades update their old minute; bar state is kept per
    ``(symbol, minute)`` without a watermark.
    """
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), MAX_BROADCAST_SYMBOLS)
    trades = _stream_trades(unique_records(records)).join(symbols, "symbol", "left_semi")
    return _start(ohlcv_bars(trades), checkpoint, "update", write_updates(updates_path), trigger)


def last_trade_stream(records: DataFrame, updates_path: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Latest valid trade of every symbol by trade time, stored whole after each micro-batch.

    ``max_by`` over the trade order is idempotent, so replayed copies need no
    removal, and a trade that happened earlier never replaces a later one.
    """
    trades = _stream_trades(records)
    payload = F.struct("event_time", "price", "volume", "topic", "partition", "offset", "pos")
    order = F.struct(*[F.col(c) for c in TRADE_ORDER])
    latest = trades.groupBy("symbol").agg(F.max_by(payload, order).alias("_t")).select("symbol", "_t.*")
    return _start(latest, checkpoint, "complete", write_updates(updates_path), trigger)


def watermarked_minute_counts_stream(
    spark: SparkSession,
    records: DataFrame,
    watchlist,
    out_path: str,
    checkpoint: str,
    delay: str = "10 minutes",
    max_ahead: str = "1 hour",
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append-mode trade counts and volume per watched symbol and minute.

    A minute is emitted once the event-time watermark (the latest trade time
    seen minus ``delay``) passes its end; trades older than the watermark
    are dropped, which is the point of this job: bounded state and final,
    append-only rows.  Replayed trades within the watermark count once.

    A trade dated more than ``max_ahead`` after its record was logged would
    push the watermark past all true trades.  Such trades are counted under
    the minute of their record, in rows of their own where ``dated_ahead`` is true.
    """
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), MAX_BROADCAST_SYMBOLS)
    keep = [*RECORD_ID, "timestamp"]
    trades = valid_trades(parse_records(records), keep).join(symbols, "symbol", "left_semi")
    logged = F.coalesce("timestamp", F.current_timestamp())
    ahead = F.col("event_time") > logged + F.expr(f"INTERVAL {max_ahead}")
    dated = trades.withColumn("dated_ahead", ahead).withColumn(
        "counted_at", F.when(F.col("dated_ahead"), logged).otherwise(F.col("event_time"))
    )
    counted = (
        dated.withWatermark("counted_at", delay)
        .dropDuplicatesWithinWatermark(TRADE_ID)
        .groupBy(F.window("counted_at", "1 minute"), "symbol", "dated_ahead")
        .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("volume").alias("total_volume"))
        .select("symbol", F.col("window.start").alias("minute"), "n_trades", "total_volume", "dated_ahead")
    )
    writer = (
        counted.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(out_path)


# Query entry points: each runs its stream over the archive to the end.

_AVAILABLE_NOW = {"availableNow": True}


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    work = new_work_dir(spark, job)
    return join_path(work, "out"), join_path(work, "checkpoint")


def stream_dedupe_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass each archived record on once; returns the appended table."""
    out, ck = _paths(spark, "stream_dedupe_records")
    run_until_done(dedupe_records_stream(load_records(spark, tables_dir, True), out, ck, _AVAILABLE_NOW))
    return spark.read.parquet(out).select(*RECORD_COLUMNS)


def live_route_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running route counters over the record stream; returns the final counters."""
    out, ck = _paths(spark, "live_route_counts")
    run_until_done(route_counts_stream(load_records(spark, tables_dir, True), out, ck, _AVAILABLE_NOW))
    return current_route_counts(spark, out)


def live_ohlcv_bars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live minute bars over the record stream; returns the latest bar per key."""
    out, ck = _paths(spark, "live_ohlcv_bars")
    query = ohlcv_stream(
        spark, load_records(spark, tables_dir, True), load_watchlist(spark, tables_dir), out, ck, _AVAILABLE_NOW
    )
    run_until_done(query)
    return latest_rows(spark.read.parquet(out), ["symbol", "minute"])


def live_last_trade_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live last trade per symbol; returns the latest row per symbol."""
    out, ck = _paths(spark, "live_last_trade")
    run_until_done(last_trade_stream(load_records(spark, tables_dir, True), out, ck, _AVAILABLE_NOW))
    return latest_rows(spark.read.parquet(out), ["symbol"])


def watermarked_minute_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode per-minute counts with a ten-minute watermark; returns the emitted rows."""
    out, ck = _paths(spark, "watermarked_minute_counts")
    query = watermarked_minute_counts_stream(
        spark, load_records(spark, tables_dir, True), load_watchlist(spark, tables_dir), out, ck,
        trigger=_AVAILABLE_NOW,
    )
    run_until_done(query)
    return spark.read.parquet(out)
