"""Republish single trades as keyed records, so that consumers can follow one symbol."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators.routing import parse_records
from tapeline.operators.trades import valid_trades
from tapeline.operators.watchlist import watchlist_filter
from tapeline.schemas import TRADE_ID
from tapeline.session import join_path, new_work_dir
from tapeline.sinks.writers import tee_sink, write_records
from tapeline.sources.tables import load_records, load_watchlist
from tapeline.streaming.common import run_until_done
from tapeline.streaming.ingest import unique_records


def trade_records(trades: DataFrame) -> DataFrame:
    """Each trade as a record: its symbol as key, the feed's JSON trade object as value.

    The identity of the trade stays beside them; null conditions are written as JSON null.
    """
    fields = F.struct(
        F.col("conditions").alias("c"),
        F.col("price").alias("p"),
        F.col("symbol").alias("s"),
        F.unix_millis("event_time").alias("t"),
        F.col("volume").alias("v"),
    )
    value = F.to_json(fields, {"ignoreNullFields": "false"})
    return trades.select(*TRADE_ID, F.col("symbol").cast("binary").alias("key"), value.cast("binary").alias("value"))


def trade_republish_stream(
    spark: SparkSession,
    records: DataFrame,
    watchlist,
    sink: Mapping[str, str],
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start publishing each valid trade of a watched symbol once; returns the running query.

    Replayed records are dropped however late they come.  A failed write fails the batch, and a
    restart from ``checkpoint`` writes that batch again in its place.
    """
    trades = watchlist_filter(spark, valid_trades(parse_records(unique_records(records))), watchlist)
    publish = [lambda batch, batch_id: write_records(batch, sink, batch_id)]
    return tee_sink(trade_records(trades), publish, checkpoint, trigger)


def trade_republish_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the watched trades of the archive to a record folder; returns its records."""
    work = new_work_dir(spark, "trade_republish_stream")
    sink = {"format": "parquet", "path": join_path(work, "records")}
    records, watchlist = load_records(spark, tables_dir, streaming=True), load_watchlist(spark, tables_dir)
    checkpoint = join_path(work, "checkpoint")
    run_until_done(trade_republish_stream(spark, records, watchlist, sink, checkpoint, {"availableNow": True}))
    return spark.read.parquet(sink["path"]).select(*TRADE_ID, "key", "value")
