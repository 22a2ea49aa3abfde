"""Check backfilled trades against the live topic while both are streamed.

Live and backfilled trades of equal content meet in a join of two streams, whose state keeps every trade:
a partner may arrive at any time.  Backfilled trades are also stored on their own, so those without a
partner can be told at any moment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.operators.routing import parse_records
from tapeline.operators.trades import valid_trades
from tapeline.plans.reports import BACKFILL_TOPIC, LIVE_TOPIC
from tapeline.schemas import RECORD_ID, TRADE_ID
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records
from tapeline.streaming.common import run_until_done

CONTENT = ["symbol", "event_time", "price", "volume"]
LIVE_ID = ["live_partition", "live_offset", "live_pos"]


def confirmation_stream(
    records: DataFrame, out_path: str, checkpoint: str, hours: int = 48, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append every backfilled trade, and once more for each live trade of equal content logged before it.

    The live record is at most ``hours`` older than the backfilled one.  Replayed records repeat their rows;
    ``confirmations`` reads each once.
    """
    trades = valid_trades(parse_records(records), [*RECORD_ID, "timestamp"])
    backfilled = trades.where(F.col("topic") == BACKFILL_TOPIC).select(*TRADE_ID, *CONTENT, "timestamp")
    live = trades.where(F.col("topic") == LIVE_TOPIC).select(
        *[F.col(c).alias(f"_{c}") for c in CONTENT], F.col("timestamp").alias("live_time"),
        *[F.col(c.removeprefix("live_")).alias(c) for c in LIVE_ID],
    )
    equal = [F.col(c) == F.col(f"_{c}") for c in CONTENT]
    in_time = F.col("live_time").between(F.col("timestamp") - F.expr(f"INTERVAL {hours} HOURS"), F.col("timestamp"))
    pairs = backfilled.join(live, [*equal, in_time]).select(*TRADE_ID, *CONTENT, *LIVE_ID)
    alone = backfilled.select(*TRADE_ID, *CONTENT, *[F.lit(None).cast(live.schema[c].dataType).alias(c) for c in LIVE_ID])
    writer = pairs.unionByName(alone).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start(out_path)


def confirmations(spark: SparkSession, out_path: str) -> DataFrame:
    """Backfilled trades with each of their live partners, or with nulls if they have none so far."""
    partners = F.array_compact(F.collect_set(F.when(F.col("live_offset").isNotNull(), F.struct(*LIVE_ID))))
    trades = spark.read.parquet(out_path).groupBy(*TRADE_ID, *CONTENT).agg(partners.alias("partners"))
    return trades.select(*TRADE_ID, *CONTENT, F.explode_outer("partners").alias("live")).select(*TRADE_ID, *CONTENT, "live.*")


def backfill_confirmation_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled trades and their live partners, once the whole archive has been streamed."""
    work = new_work_dir(spark, "backfill_confirmation_stream")
    out, records = join_path(work, "trades"), load_records(spark, tables_dir, streaming=True)
    run_until_done(confirmation_stream(records, out, join_path(work, "checkpoint"), trigger={"availableNow": True}))
    return confirmations(spark, out)
