"""Prices seen against other prices: a reference symbol's last price, and a running average.

Both depend on the trades before each trade, however far back, and both spread a busy symbol over
many tasks: trades are handled in short buckets of time, and only small summaries pass between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.operators.routing import parse_records
from tapeline.operators.sequences import latest_before
from tapeline.operators.trades import trade_rows, valid_trades
from tapeline.plans.ingest import watched_trades_of
from tapeline.plans.reports import TRADE_ORDER
from tapeline.schemas import TRADE_ID
from tapeline.session import stored
from tapeline.sources.tables import load_records, load_watchlist

PRICE_COLUMNS = ["symbol", "price", "event_time"]


def against_reference(trades: DataFrame, reference: DataFrame) -> DataFrame:
    """Each trade with the price and time of the last reference trade that happened strictly before it.

    Of several reference trades at that time, the one with the greatest identity counts; replayed copies
    change nothing.  ``price_ratio`` is null without a reference price or when that is 0.
    """
    latest = F.max_by("price", F.struct(*TRADE_ID)).alias("ref_price")
    prices = reference.groupBy("event_time").agg(latest)
    prices = prices.select("event_time", F.struct("ref_price", F.col("event_time").alias("ref_time")).alias("reference"))
    found = latest_before(trades.select(*TRADE_ID, *PRICE_COLUMNS), prices, "event_time", "reference", "reference")
    ratio = F.when(F.col("ref_price") != 0, F.col("price") / F.col("ref_price"))
    return found.select(*TRADE_ID, "symbol", "event_time", "price", "reference.*").withColumn("price_ratio", ratio)


def running_average(trades: DataFrame, half_life_ms: int = 300_000, bucket_ms: int = 10_000) -> DataFrame:
    """Each trade with ``avg_price``, the mean price of its symbol so far in which recent trades weigh most.

    A trade weighs half as much for every ``half_life_ms`` that has passed since.  Weighted sums of prices
    and of weights are kept as of the start of a bucket, where a trade ``d`` later weighs ``2 ** (d / half-life)``.
    Sums of earlier buckets are added after ageing them: first within ranges of 128 half-lives, then over
    the last nine ranges, beyond which every weight is 0 in floating point.
    """
    half_life = float(half_life_ms)
    bucket_ms = min(bucket_ms, half_life_ms)
    per_range = max(1, 128 * half_life_ms // bucket_ms)
    ms = F.unix_millis("event_time")
    rows = stored(trades.select(*TRADE_ID, *PRICE_COLUMNS).withColumn("bucket", F.floor(ms / bucket_ms)), "running_average")
    order = Window.partitionBy("symbol", "bucket").orderBy(*TRADE_ORDER)
    weight = F.pow(F.lit(2.0), (ms - F.col("bucket") * bucket_ms) / half_life)
    rows = rows.withColumns({
        "prices": F.sum(weight * F.col("price")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "weights": F.sum(weight).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "is_last": F.lead(F.lit(1)).over(order).isNull(),
    })

    buckets = rows.where("is_last").select("symbol", "bucket", "prices", "weights")
    buckets = buckets.withColumn("range", F.floor(F.col("bucket") / per_range))
    since = F.pow(F.lit(2.0), (F.col("bucket") - F.col("range") * per_range) * bucket_ms / half_life)
    buckets = stored(buckets.select("symbol", "range", "bucket", since.alias("growth"), *[(F.col(c) * since).alias(c) for c in ("prices", "weights")]), "running_average")
    earlier = Window.partitionBy("symbol", "range").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = buckets.groupBy("symbol", "range").agg(F.sum("prices").alias("prices"), F.sum("weights").alias("weights"))
    before = Window.partitionBy("symbol").orderBy("range").rowsBetween(-9, -1)
    past = ranges.withColumn("past", F.collect_list(F.struct("range", "prices", "weights")).over(before))

    def aged(name: str) -> F.Column:
        def add(total: F.Column, old: F.Column) -> F.Column:
            age = (F.col("range") - old["range"]) * per_range * bucket_ms / half_life
            return total + old[name] * F.pow(F.lit(2.0), -age)

        return F.aggregate("past", F.lit(0.0), add).alias(f"old_{name}")

    past = past.select("symbol", "range", aged("prices"), aged("weights"))
    carried = buckets.join(past, ["symbol", "range"]).select(
        "symbol", "bucket",
        *[((F.coalesce(F.sum(c).over(earlier), F.lit(0.0)) + F.col(f"old_{c}")) / F.col("growth")).alias(f"old_{c}") for c in ("prices", "weights")],
    )
    average = (F.col("prices") + F.col("old_prices")) / (F.col("weights") + F.col("old_weights"))
    return rows.join(carried, ["symbol", "bucket"]).select(*TRADE_ID, "symbol", "event_time", "price", average.alias("avg_price"))


def asof_reference_price_query(spark: SparkSession, tables_dir: str, reference: str = "ORBX") -> DataFrame:
    """Watched trades against the last earlier price of a reference symbol."""
    records = load_records(spark, tables_dir)
    watched = watched_trades_of(spark, records, load_watchlist(spark, tables_dir), PRICE_COLUMNS)
    of_reference = trade_rows(valid_trades(parse_records(records)), PRICE_COLUMNS).where(F.col("symbol") == reference)
    return against_reference(watched, of_reference)


def running_price_average_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed price of each watched symbol at every trade, with a half-life of five minutes."""
    return running_average(watched_trades_of(spark, load_records(spark, tables_dir), load_watchlist(spark, tables_dir), PRICE_COLUMNS))
