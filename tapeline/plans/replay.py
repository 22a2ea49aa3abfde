"""Write recorded trades as one numbered sequence, to play a market back to consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.plans.ingest import watched_trades_of
from tapeline.plans.reports import TRADE_ORDER
from tapeline.schemas import TRADE_ID
from tapeline.session import new_work_dir, stored
from tapeline.sources.tables import load_records, load_watchlist

TAPE_COLUMNS = ["seq", "wait_ms", *TRADE_ID, "symbol", "price", "volume", "event_time"]


def write_replay_tape(trades: DataFrame, path: str) -> None:
    """Write ``trades`` in the order they happened, numbered from 1, with the wait since the trade before.

    Trades are sorted into ranges of time, one folder each (``range=0``, ``range=1``, ...): read in that order,
    the rows of the files follow one another.  Only a range's size and last time are needed to number the next.
    """
    ranged = trades.repartitionByRange(*TRADE_ORDER).withColumn("range", F.spark_partition_id())
    ranged = stored(ranged.withColumn("ms", F.unix_millis("event_time")), "replay_tape")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranged.groupBy("range").agg(F.count("*").alias("n"), F.max("ms").alias("last"))
    starts = starts.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.max("last").over(before).alias("last"))
    order = Window.partitionBy("range").orderBy(*TRADE_ORDER)
    seq = F.col("earlier") + F.row_number().over(order)
    wait = F.coalesce(F.col("ms") - F.coalesce(F.lag("ms").over(order), "last"), F.lit(0))
    tape = ranged.join(F.broadcast(starts), "range").withColumns({"seq": seq, "wait_ms": wait})
    tape.select(*TAPE_COLUMNS, "range").write.partitionBy("range").parquet(path)


def trade_replay_tape_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the watched trades as a replay tape and return it."""
    path = new_work_dir(spark, "trade_replay_tape")
    trades = watched_trades_of(spark, load_records(spark, tables_dir), load_watchlist(spark, tables_dir))
    write_replay_tape(trades, path)
    return spark.read.parquet(path).select(*TAPE_COLUMNS)
