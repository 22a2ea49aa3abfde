"""Doubtful periods of the feed: bursts of broken records and silences of the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.operators.routing import only_routes, parse_records
from tapeline.operators.sequences import time_runs, within_periods
from tapeline.operators.trades import valid_trades
from tapeline.operators.watchlist import watchlist_filter
from tapeline.plans.ingest import all_trades
from tapeline.plans.reports import LIVE_TOPIC
from tapeline.schemas import QUARANTINE_ROUTES, RECORD_ID, TRADE_ID
from tapeline.sources.tables import load_records, load_watchlist


def quarantine_bursts(records: DataFrame, pause_seconds: int = 600, least_records: int = 3) -> DataFrame:
    """Runs of quarantined records of a topic without a longer pause: ``topic, start, end, n_quarantined``."""
    bad = only_routes(parse_records(records), *QUARANTINE_ROUTES).select(*RECORD_ID, "timestamp").distinct()
    runs = time_runs(bad, ["topic"], "timestamp", pause_seconds).where(F.col("n") >= least_records)
    return runs.withColumnRenamed("n", "n_quarantined")


def trades_in_bursts(
    spark: SparkSession, records: DataFrame, watchlist, pause_seconds: int = 600, least_records: int = 3
) -> DataFrame:
    """Valid trades of watched symbols logged while their topic had a burst of quarantined records.

    The time of the record counts, not that of the trade.  Replayed copies give one row.
    """
    keep = [*RECORD_ID, "timestamp"]
    trades = watchlist_filter(spark, valid_trades(parse_records(records), keep), watchlist)
    trades = trades.select(*TRADE_ID, "symbol", F.col("timestamp").alias("record_time"))
    bursts = quarantine_bursts(records, pause_seconds, least_records)
    found = within_periods(trades, "record_time", bursts, ["topic"], bin_seconds=pause_seconds).distinct()
    return found.withColumnsRenamed({"start": "burst_start", "end": "burst_end"})


def feed_outages(records: DataFrame, trades: DataFrame, silence_seconds: int = 60, live_topic: str = LIVE_TOPIC) -> DataFrame:
    """Periods longer than ``silence_seconds`` without a record on the live topic, and what other topics hold for them.

    ``n_backfilled`` and ``n_symbols`` count the trades of other topics, and their symbols, that happened
    strictly within the outage.
    """
    live = time_runs(records.where(F.col("topic") == live_topic), ["topic"], "timestamp", silence_seconds)
    following = F.lead("start").over(Window.partitionBy("topic").orderBy("start"))
    outages = live.select(F.col("end").alias("start"), following.alias("end")).where("end IS NOT NULL")
    missed = within_periods(trades.where(F.col("topic") != live_topic), "event_time", outages)
    missed = missed.where("event_time > start AND event_time < end").groupBy("start", "symbol").agg(F.count("*").alias("n"))
    missed = missed.groupBy("start").agg(F.sum("n").alias("n"), F.count("*").alias("symbols"))
    return outages.join(missed, "start", "left").select(
        F.col("start").alias("outage_start"), F.col("end").alias("outage_end"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_backfilled"), F.coalesce("symbols", F.lit(0)).cast("long").alias("n_symbols"),
    )


def trades_in_quarantine_bursts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched trades logged while many records of their topic were being quarantined."""
    return trades_in_bursts(spark, load_records(spark, tables_dir), load_watchlist(spark, tables_dir))


def feed_outages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of the live topic of over a minute, with the backfilled trades of each."""
    records = load_records(spark, tables_dir)
    return feed_outages(records, all_trades(records, ["symbol", "event_time"]))
