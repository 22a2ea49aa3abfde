"""The ingest job as a checkpointed stream over a record source.

Records pass a streaming de-duplication on ``(topic, partition, offset)``
first, whose state lives in the checkpoint, so a replayed record is dropped
however far apart its copies arrive and across restarts.  Each micro-batch is
then parsed once and written by ``IngestBatchWriter``: valid watched trades,
rejected trades, quarantined records and one metrics row, each to
``<table>/batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its own output.  Late trades are never dropped: no watermark applies.

For large state, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.routing import FRAME, ROUTE, only_routes, parse_records
from tapeline.operators.trades import flatten_trades, trade_rows, typed_trades, validate_trades
from tapeline.operators.watchlist import MAX_BROADCAST_SYMBOLS, watchlist_symbols
from tapeline.plans.ingest import QUARANTINE_COLUMNS, REJECT_COLUMNS
from tapeline.schemas import QUARANTINE_ROUTES, RECORD_ID, ROUTES, TRADE_COLUMNS
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records, load_watchlist
from tapeline.streaming.common import batch_folder, run_until_done

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        *[T.StructField(f"n_{route}", T.LongType()) for route in ROUTES],
        T.StructField("trades_kept", T.LongType()),
        T.StructField("trades_rejected", T.LongType()),
    ]
)


def unique_records(records: DataFrame) -> DataFrame:
    """A record stream with replayed copies dropped, keyed on ``(topic, partition, offset)``.

    The seen identities are kept in the checkpointed state store, so copies
    are dropped however far apart they arrive.
    """
    return records.dropDuplicates(RECORD_ID)


def watched_or_rejected(checked: DataFrame, symbols: DataFrame) -> DataFrame:
    """The validated trades that an ingest stores: valid ones of watched symbols, and rejects of any symbol."""
    watched = symbols.select("symbol", F.lit(True).alias("_watched"))  # each symbol once, so no trade repeats
    marked = checked.join(watched, "symbol", "left")
    return marked.where(F.col("_watched") | F.col("reject_reason").isNotNull()).select(*checked.columns)


@dataclass
class IngestBatchWriter:
    """Writes one micro-batch of unique records to the ingest tables."""

    symbols: DataFrame
    out_dir: str

    def table(self, name: str) -> str:
        return join_path(self.out_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = parse_records(batch).select(
            *RECORD_ID,
            "key",
            F.when(F.col(ROUTE).isin(*QUARANTINE_ROUTES), F.col("value")).alias("value"),
            "timestamp",
            ROUTE,
            F.when(F.col(ROUTE) == "trade", F.col(FRAME)).alias(FRAME),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        checked = watched_or_rejected(validate_trades(flatten_trades(routed)), self.symbols).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trades = trade_rows(typed_trades(checked))
            trades.write.mode("overwrite").parquet(batch_folder(self.table("trades"), batch_id))
            # Records arrive here once each (replays were dropped upstream), so
            # rejects and quarantine need no de-duplication of their own.
            rejects = checked.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
            rejects.write.mode("overwrite").parquet(batch_folder(self.table("rejects"), batch_id))
            quarantine = only_routes(routed, *QUARANTINE_ROUTES).select(*QUARANTINE_COLUMNS)
            quarantine.write.mode("overwrite").parquet(batch_folder(self.table("quarantine"), batch_id))
            metrics = _batch_metrics(routed, checked, batch_id)
            metrics.write.mode("overwrite").parquet(batch_folder(self.table("metrics"), batch_id))
        finally:
            checked.unpersist()
            routed.unpersist()


def _batch_metrics(routed: DataFrame, checked: DataFrame, batch_id: int) -> DataFrame:
    """One row per batch, from its records and its ``watched_or_rejected`` trades.

    Each part is a single-row aggregate, so the cross join is 1 x 1.
    """
    per_route = routed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(ROUTE) == route).alias(f"n_{route}") for route in ROUTES],
    )
    per_trade = checked.agg(
        F.count_if(F.col("reject_reason").isNull()).alias("trades_kept"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("trades_rejected"),
    )
    return per_route.crossJoin(per_trade).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")


def route_metrics_stream(
    spark: SparkSession, records: DataFrame, watchlist, out_path: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Store what each micro-batch of a record stream holds, every stored copy of a record counted.

    One row per batch: rows read, rows on each route, and trades that an ingest would keep and reject.
    """
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), MAX_BROADCAST_SYMBOLS)

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = parse_records(batch).select(*RECORD_ID, ROUTE, FRAME).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            checked = watched_or_rejected(validate_trades(flatten_trades(routed)), symbols)
            metrics = _batch_metrics(routed, checked, batch_id)
            metrics.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))
        finally:
            routed.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def trade_ingest_stream(
    spark: SparkSession,
    records: DataFrame,
    watchlist,
    out_dir: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start the ingest stream; returns the running query (await or stop it).

    ``records`` is a streaming record frame (Kafka or an archive folder) and
    ``watchlist`` a static frame, list or YAML path.  Output tables go under
    ``out_dir``; progress and de-duplication state under ``checkpoint``.
    """
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), MAX_BROADCAST_SYMBOLS)
    writer = unique_records(records).writeStream.foreachBatch(IngestBatchWriter(symbols, out_dir))
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingest_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table written by the ingest stream, over all its batch folders."""
    return spark.read.parquet(join_path(out_dir, name)).drop("batch_id")


def trade_ingest_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream over the archive to the end; returns the trades table."""
    work = new_work_dir(spark, "trade_ingest_stream")
    out, records = join_path(work, "out"), load_records(spark, tables_dir, streaming=True)
    watchlist = load_watchlist(spark, tables_dir)
    run_until_done(trade_ingest_stream(spark, records, watchlist, out, join_path(work, "checkpoint"), {"availableNow": True}))
    return read_ingest_table(spark, out, "trades").select(*TRADE_COLUMNS)


def batch_route_metrics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows, routes and trades of each micro-batch of the archive; returns one row per batch."""
    work = new_work_dir(spark, "batch_route_metrics")
    out, records = join_path(work, "metrics"), load_records(spark, tables_dir, streaming=True)
    watchlist = load_watchlist(spark, tables_dir)
    run_until_done(route_metrics_stream(spark, records, watchlist, out, join_path(work, "checkpoint"), {"availableNow": True}))
    return spark.read.schema(METRICS_SCHEMA).parquet(out).select(*METRICS_SCHEMA.fieldNames())
