"""Derived tables that are kept up to date by day: minute bars and summaries of trade sizes.

Both tables are partitioned by the UTC day of trade time.  A load replaces the days that it touches and
leaves the files of all others alone, so it can be stopped and run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.payloads import utc_day
from tapeline.operators.trades import distinct_trades
from tapeline.plans.ingest import all_trades, watched_trades_of
from tapeline.plans.reports import ohlcv_bars
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records, load_watchlist

BAR_COLUMNS = ["symbol", "minute", "open", "high", "low", "close", "volume", "vwap", "n_trades"]
#: Size of the summaries: their rank error stays well below 1%.
SKETCH_SIZE = 1000


def _replace_days(table: DataFrame, path: str) -> None:
    """Write ``table``, which has a column ``day``, in place of the stored days that it holds."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def refresh_bars(trades: DataFrame, root: str, load: str) -> None:
    """Add the trades of one load to the bars under ``root``; only the days of these trades are recomputed.

    The trades go to a table of their own, by load and day, from which the other trades of those days are
    read.  A load that runs again, or trades that come again in another load, change no bar.  Each stored
    day names the load that last changed it.
    """
    spark, kept = trades.sparkSession, join_path(root, "trades")
    dated = trades.withColumn("day", utc_day("event_time"))
    dated.write.mode("overwrite").partitionBy("day").parquet(join_path(kept, f"load={load}"))
    stored = spark.read.schema(dated.schema.add("load", "string")).parquet(kept)
    days = [row.day for row in stored.where(F.col("load") == load).select("day").distinct().collect()]  # one value a day
    if days:
        of_days = distinct_trades(stored.where(F.col("day").isin(days)).select(*trades.columns))
        bars = ohlcv_bars(of_days).select(utc_day("minute").alias("day"), *BAR_COLUMNS, F.lit(load).alias("load"))
        _replace_days(bars, join_path(root, "bars"))


def store_size_sketches(trades: DataFrame, path: str) -> None:
    """Summarise the trade sizes of each symbol and day; ``trades`` holds all trades of the days in it."""
    sketches = trades.groupBy("symbol", utc_day("event_time").alias("day")).agg(
        F.count("*").alias("n_trades"), F.kll_sketch_agg_double("volume", SKETCH_SIZE).alias("sizes")
    )
    _replace_days(sketches, path)


def size_quantiles(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Median and 99th percentile of a symbol's trade sizes over ``days`` days up to each day with a trade.

    Answered from the stored summaries alone; the values are sizes that occurred.
    """
    spans = sketches.withColumn("until", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    spans = spans.select("symbol", "n_trades", "sizes", (F.col("until") == 0).alias("own"), F.date_add("day", F.col("until")).alias("day"))
    merged = spans.groupBy("symbol", "day").agg(
        F.sum("n_trades").alias("n_trades"), F.kll_merge_agg_double("sizes", SKETCH_SIZE).alias("sizes"), F.max("own").alias("own")
    )
    quantiles = {name: F.kll_sketch_get_quantile_double("sizes", F.lit(q)) for name, q in (("p50_volume", 0.5), ("p99_volume", 0.99))}
    return merged.where("own").select("symbol", "day", "n_trades", *[q.alias(name) for name, q in quantiles.items()])


def bars_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars of watched symbols after two loads, of the latest UTC day of record time and of all before it."""
    root = new_work_dir(spark, "bars_refresh")
    records, watchlist = load_records(spark, tables_dir), load_watchlist(spark, tables_dir)
    latest = records.agg(F.max(utc_day("timestamp"))).first()[0]
    is_new = utc_day("timestamp") == F.lit(latest).cast("date")
    for load, part in (("before", records.where(~is_new)), ("latest", records.where(is_new))):
        refresh_bars(watched_trades_of(spark, part, watchlist, ["symbol", "price", "volume", "event_time"]), root, load)
    schema = "symbol string, minute timestamp, open double, high double, low double, close double, volume double, vwap double, n_trades bigint, load string, day date"
    bars = spark.read.schema(schema).parquet(join_path(root, "bars"))
    return bars.select("day", *BAR_COLUMNS, (F.col("load") == "latest").alias("refreshed"))


def daily_sketch_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-size quantiles over three days for each symbol and day, from stored daily summaries."""
    path = new_work_dir(spark, "daily_sketch_table")
    store_size_sketches(all_trades(load_records(spark, tables_dir), ["symbol", "volume", "event_time"]), path)
    return size_quantiles(spark.read.parquet(path))
