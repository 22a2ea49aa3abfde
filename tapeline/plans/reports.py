"""Market reports over the trade table: bars, summaries, rankings, quantiles.

Every report starts from distinct valid trades (all symbols, or the watched
ones) and aggregates with Spark's built-in functions.  Aggregations are
partial first (map-side), so a symbol holding a large share of the trades
still ends as one small row per task before the shuffle.  Reports that need a
per-symbol order either pre-aggregate to minutes first or use
``previous_in_order``, so no task ever holds all trades of one symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.functions.payloads import epoch_millis_floor, utc_day, utc_minute
from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.routing import parse_records
from tapeline.operators.sequences import previous_in_order, time_runs
from tapeline.operators.trades import distinct_trades, flatten_trades, typed_trades, valid_trades, validate_trades
from tapeline.operators.watchlist import MAX_BROADCAST_SYMBOLS, watchlist_symbols
from tapeline.plans.ingest import all_trades, watched_trades_of
from tapeline.schemas import RECORD_ID, TRADE_ID
from tapeline.sources.tables import load_records, load_watchlist

LIVE_TOPIC = "md.trades"
BACKFILL_TOPIC = "md.trades.backfill"

# Order of trades within a symbol: trade time, then identity (topic by code point).
TRADE_ORDER = ["event_time", "topic", "partition", "offset", "pos"]


def _order_key() -> F.Column:
    return F.struct(*[F.col(c) for c in TRADE_ORDER])


def trades_per_minute(trades: DataFrame) -> DataFrame:
    """Count and volume of trades per symbol and UTC minute of trade time."""
    return trades.groupBy("symbol", utc_minute("event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("volume").alias("total_volume")
    )


def ohlcv_bars(trades: DataFrame) -> DataFrame:
    """One-minute open, high, low, close, volume, VWAP and count per symbol.

    Open and close are the first and last trade by ``TRADE_ORDER``; VWAP is
    null when the minute's volume is zero.
    """
    bars = trades.groupBy("symbol", utc_minute("event_time").alias("minute")).agg(*_bar_sums())
    return bars.select("symbol", "minute", *_bar_values())


def _bar_sums(prefix: str = "", only: F.Column | None = None) -> list[F.Column]:
    """Aggregates of one bar, over the trades where ``only`` holds if it is given."""

    def of(value: F.Column) -> F.Column:
        return value if only is None else F.when(only, value)

    price, volume, order = of(F.col("price")), F.col("volume"), of(_order_key())
    return [
        F.min_by("price", order).alias(f"{prefix}open"),
        F.max(price).alias(f"{prefix}high"),
        F.min(price).alias(f"{prefix}low"),
        F.max_by("price", order).alias(f"{prefix}close"),
        F.sum(of(volume)).alias(f"{prefix}volume"),
        F.sum(price * volume).alias(f"_{prefix}pv"),
        F.count(of(F.lit(1))).alias(f"{prefix}n_trades"),
    ]


def _bar_values(prefix: str = "") -> list[F.Column]:
    """Columns of a bar from its aggregates; the average price is null without volume."""
    volume = F.col(f"{prefix}volume")
    vwap = F.when(volume != 0, F.col(f"_{prefix}pv") / volume).alias(f"{prefix}vwap")
    plain = [F.col(f"{prefix}{c}") for c in ("open", "high", "low", "close", "volume")]
    return [*plain, vwap, F.col(f"{prefix}n_trades")]


def bar_restatements(trades: DataFrame, live_topic: str = LIVE_TOPIC) -> DataFrame:
    """Minute bars that trades of other topics change: live trades only (``old_``), all trades (``new_``).

    A minute without live trades has ``old_n_trades`` 0 and nulls in the other ``old_`` columns.
    """
    live = F.col("topic") == live_topic
    bars = trades.groupBy("symbol", utc_minute("event_time").alias("minute")).agg(
        *_bar_sums("old_", live), *_bar_sums("new_")
    )
    changed = bars.where(F.col("new_n_trades") > F.col("old_n_trades"))
    return changed.select("symbol", "minute", *_bar_values("old_"), *_bar_values("new_"))


def return_correlation(filled_bars: DataFrame) -> DataFrame:
    """Correlation of one-minute returns for each pair of symbols with two or more minutes in common.

    A minute's return is its close over the close before, less 1, where that close is above 0.
    The correlation is null when either symbol's returns are all equal in the shared minutes.
    Symbols meet minute by minute and are summed per pair before the shuffle, so the pairs of a
    minute are never stored.
    """
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("minute"))
    value = F.when(before > 0, F.col("close") / before - 1)
    returns = filled_bars.select("symbol", "minute", value.alias("r")).where(F.col("r").isNotNull())
    a = returns.select(F.col("symbol").alias("symbol_a"), "minute", F.col("r").alias("a"))
    b = returns.select(F.col("symbol").alias("symbol_b"), "minute", F.col("r").alias("b"))
    pairs = a.join(b, "minute").where(F.col("symbol_a") < F.col("symbol_b"))
    sums = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.covar_pop("a", "b").alias("_ab"),
        F.stddev_pop("a").alias("_a"),
        F.stddev_pop("b").alias("_b"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("_vary"),
    )
    spread = F.col("_a") * F.col("_b")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_ab") / spread))
    correlation = F.when(F.col("_vary") & (spread > 0), bounded)
    return sums.where("n_minutes >= 2").select("symbol_a", "symbol_b", "n_minutes", correlation.alias("correlation"))


def daily_vwap(trades: DataFrame) -> DataFrame:
    """Volume and volume-weighted price per symbol and UTC day of trade time; null price without volume."""
    sums = trades.groupBy("symbol", utc_day("event_time").alias("day")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("_pv"), F.sum("volume").alias("total_volume")
    )
    vwap = F.when(F.col("total_volume") != 0, F.col("_pv") / F.col("total_volume"))
    return sums.select("symbol", "day", vwap.alias("vwap"), "total_volume")


def filled_minute_bars(bars: DataFrame) -> DataFrame:
    """Minute bars with every minute present between a symbol's first and last bar.

    A quiet minute repeats the previous bar's close as open, high, low and
    close, with volume 0.0, null VWAP, no trades and ``filled`` true.  Each bar
    expands to itself plus the quiet minutes up to the next bar, so the window
    runs over bars (one per minute), not trades.  A gap expands to days and
    each day to minutes, so a gap of any length fits.
    """
    minute, day = F.lit(60_000).cast("long"), F.lit(86_400_000).cast("long")
    nxt = F.lead("minute").over(Window.partitionBy("symbol").orderBy("minute"))
    with_next = bars.select(
        "*",
        F.unix_millis("minute").alias("_first"),
        F.coalesce(F.unix_millis(nxt) - minute, F.unix_millis("minute")).alias("_last"),
    )
    by_day = with_next.select("*", F.explode(F.sequence("_first", "_last", day)).alias("_from"))
    until = F.least(F.col("_from") + day - minute, F.col("_last"))
    expanded = by_day.select("*", F.explode(F.sequence("_from", until, minute)).alias("_ms"))
    quiet = F.col("_ms") > F.col("_first")
    close = F.col("close")
    return expanded.select(
        "symbol",
        F.timestamp_millis("_ms").alias("minute"),
        F.when(quiet, close).otherwise(F.col("open")).alias("open"),
        F.when(quiet, close).otherwise(F.col("high")).alias("high"),
        F.when(quiet, close).otherwise(F.col("low")).alias("low"),
        close.alias("close"),
        F.when(quiet, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        F.when(~quiet, F.col("vwap")).alias("vwap"),
        F.when(quiet, F.lit(0).cast("long")).otherwise(F.col("n_trades")).alias("n_trades"),
        quiet.alias("filled"),
    )


def sliding_volume(trades: DataFrame, length_minutes: int = 5) -> DataFrame:
    """Traded volume per symbol over windows of ``length_minutes`` sliding by one minute.

    Trades are first summed per minute; each minute then feeds the windows
    that contain it, so the expansion is per minute, not per trade.
    """
    per_minute = trades_per_minute(trades)
    back = F.sequence(F.lit(0), F.lit(length_minutes - 1))
    expanded = per_minute.select(
        "symbol",
        "n_trades",
        "total_volume",
        F.explode(back).alias("_k"),
        "minute",
    ).select(
        "symbol",
        "n_trades",
        "total_volume",
        F.timestamp_add("MINUTE", -F.col("_k"), F.col("minute")).alias("window_start"),
    )
    windows = expanded.groupBy("symbol", "window_start").agg(
        F.sum("n_trades").alias("n_trades"), F.sum("total_volume").alias("total_volume")
    )
    return windows.select(
        "symbol",
        "window_start",
        F.timestamp_add("MINUTE", F.lit(length_minutes), F.col("window_start")).alias("window_end"),
        "n_trades",
        "total_volume",
    )


def activity_sessions(trades: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Split each symbol's trading into sessions separated by gaps over ``gap_seconds``."""
    runs = time_runs(trades, ["symbol"], "event_time", gap_seconds, total_volume=F.col("volume"))
    return runs.select(
        "symbol", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
        F.col("n").alias("n_trades"), "total_volume",
    )


def price_jumps(trades: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Trades whose price moves more than ``threshold`` from the symbol's previous trade.

    The previous trade is found per symbol in ``TRADE_ORDER``, split into
    one-second buckets so one busy symbol spreads over many tasks.
    """
    seconds = F.floor(F.unix_millis(F.col("event_time")) / 1000)
    with_prev = previous_in_order(
        trades.select("topic", "partition", "offset", "pos", "symbol", "event_time", "price"),
        keys=["symbol"],
        order=TRADE_ORDER,
        value="price",
        bucket=seconds,
        out="prev_price",
    )
    prev = F.col("prev_price")
    jumps = with_prev.where(
        (prev > 0) & (F.abs(F.col("price") - prev) > F.lit(threshold) * prev)
    )
    return jumps.select(
        "topic",
        "partition",
        "offset",
        "pos",
        "symbol",
        "event_time",
        "price",
        "prev_price",
        ((F.col("price") - prev) / prev).alias("change_ratio"),
    )


def last_trade_per_symbol(trades: DataFrame) -> DataFrame:
    """The latest trade of each symbol by trade time, ties by greatest identity."""
    payload = F.struct("event_time", "price", "volume", "topic", "partition", "offset", "pos")
    latest = trades.groupBy("symbol").agg(F.max_by(payload, _order_key()).alias("_t"))
    return latest.select("symbol", "_t.*")


def daily_summary(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: count, volume, notional, price range, first and last time."""
    return trades.groupBy("symbol", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("volume").alias("total_volume"),
        F.sum(F.col("price") * F.col("volume")).alias("notional"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def top_symbols_by_notional(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` symbols by traded value on each UTC day, ranked without gaps."""
    daily = trades.groupBy("symbol", utc_day("event_time").alias("day")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("notional")
    )
    w = Window.partitionBy("day").orderBy(F.col("notional").desc(), F.col("symbol").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("day", "rank", "symbol", "notional")


def volume_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 99th percentile of trade volume per symbol.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1 / accuracy``; its sketch merges map-side.
    """
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    agg = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("_q"))
    return agg.select(
        "symbol", "n_trades", F.col("_q")[0].alias("p50_volume"), F.col("_q")[1].alias("p99_volume")
    )


def distinct_symbols_approx(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct symbols per topic and UTC day (HyperLogLog++).

    Each task first drops the repeats among its own trades, so the sketches see few rows.
    """
    symbols = trades.select("topic", utc_day("event_time").alias("day"), "symbol").distinct()
    return symbols.groupBy("topic", "day").agg(
        F.approx_count_distinct("symbol", rsd).alias("approx_symbols")
    )


def backfill_overlap(trades: DataFrame) -> DataFrame:
    """Per symbol, backfilled trades and how many repeat a live trade in content.

    Content is symbol, trade time, price and volume.  One aggregation on the
    content key marks whether a live copy exists, so no join is needed.
    """
    by_content = trades.groupBy("symbol", "event_time", "price", "volume").agg(
        F.count_if(F.col("topic") == BACKFILL_TOPIC).alias("n_backfill"),
        F.max(F.col("topic") == LIVE_TOPIC).alias("has_live"),
    )
    with_backfill = by_content.where(F.col("n_backfill") > 0)
    return with_backfill.groupBy("symbol").agg(
        F.sum("n_backfill").alias("n_backfill"),
        F.sum(F.when(F.col("has_live"), F.col("n_backfill")).otherwise(0)).alias("n_matched"),
    )


def condition_code_counts(trades: DataFrame) -> DataFrame:
    """Occurrences of each condition code, trades and symbols that carry it.

    Each trade contributes its distinct codes with their multiplicity, so
    trade counts need no distinct aggregation; symbols are counted after a
    partial aggregation on ``(code, symbol)``.
    """
    per_trade = trades.where(F.size("conditions") > 0).select(
        "symbol",
        F.explode(
            F.transform(
                F.array_distinct("conditions"),
                lambda code: F.struct(
                    code.alias("code"),
                    F.size(F.filter("conditions", lambda x: x.eqNullSafe(code))).alias("occ"),
                ),
            )
        ).alias("_c"),
    )
    by_symbol = per_trade.groupBy(F.col("_c.code").alias("code"), "symbol").agg(
        F.sum("_c.occ").alias("occ"), F.count(F.lit(1)).alias("trades")
    )
    return by_symbol.groupBy("code").agg(
        F.sum("occ").cast("long").alias("n_occurrences"),
        F.sum("trades").cast("long").alias("n_trades"),
        F.count(F.lit(1)).alias("n_symbols"),
    )


def _delay_ms() -> F.Column:
    return epoch_millis_floor("record_time") - F.unix_millis(F.col("event_time"))


def late_trades(records: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Valid trades whose record reached the log more than ``threshold_ms`` after the trade."""
    keep = [*RECORD_ID, "timestamp"]
    trades = typed_trades(validate_trades(flatten_trades(parse_records(records), keep), keep), keep)
    late = trades.select(
        *TRADE_ID,
        "symbol",
        "event_time",
        F.col("timestamp").alias("record_time"),
    ).withColumn("delay_ms", _delay_ms())
    return late.where(F.col("delay_ms") > threshold_ms).distinct()


def ingest_latency_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trade count and approximate p50, p90, p99 of log delay per topic."""
    trades = valid_trades(parse_records(records), [*RECORD_ID, "timestamp"]).withColumnRenamed("timestamp", "record_time")
    trades = trades.select(*TRADE_ID, _delay_ms().alias("delay_ms")).distinct()
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    agg = trades.groupBy("topic").agg(F.count(F.lit(1)).alias("n_trades"), q.alias("_q"))
    return agg.select(
        "topic",
        "n_trades",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
    )


def watchlist_coverage(spark: SparkSession, trades: DataFrame, watchlist) -> DataFrame:
    """Per watched symbol: trade count, first and last time, volume; zero for silent symbols."""
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), MAX_BROADCAST_SYMBOLS)
    stats = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("volume").alias("total_volume"),
    )
    joined = symbols.join(stats, "symbol", "left")
    return joined.select(
        "symbol",
        F.coalesce("n_trades", F.lit(0).cast("long")).alias("n_trades"),
        "first_time",
        "last_time",
        F.coalesce("total_volume", F.lit(0.0)).alias("total_volume"),
    )


def unwatched_symbols(spark: SparkSession, trades: DataFrame, watchlist) -> DataFrame:
    """Symbols that trade but are not on the watchlist, with trade count and volume."""
    per_symbol = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("volume").alias("total_volume")
    )
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), MAX_BROADCAST_SYMBOLS)
    return per_symbol.join(symbols, "symbol", "left_anti")


def reject_reason_counts(records: DataFrame) -> DataFrame:
    """Rejected trades per symbol and reason, each trade identity counted once."""
    checked = validate_trades(flatten_trades(parse_records(records)))
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(
        *TRADE_ID, "symbol", "reject_reason"
    ).distinct()
    return rejected.groupBy("symbol", "reject_reason").agg(F.count(F.lit(1)).alias("n_trades"))


# Query entry points: each takes the folder of input tables.


def _watched(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return watched_trades_of(spark, load_records(spark, tables_dir), load_watchlist(spark, tables_dir), columns)


def _all(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return all_trades(load_records(spark, tables_dir), columns)


def trades_per_minute_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and volume of watched trades per symbol and UTC minute."""
    return trades_per_minute(_watched(spark, tables_dir, "symbol", "volume", "event_time"))


def ohlcv_bars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per watched symbol."""
    return ohlcv_bars(_watched(spark, tables_dir, "symbol", "price", "volume", "event_time"))


def filled_minute_bars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars per watched symbol with quiet minutes filled."""
    return filled_minute_bars(ohlcv_bars(_watched(spark, tables_dir, "symbol", "price", "volume", "event_time")))


def sliding_volume_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute volume per watched symbol, sliding by one minute."""
    return sliding_volume(_watched(spark, tables_dir, "symbol", "volume", "event_time"))


def symbol_activity_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions of each watched symbol."""
    return activity_sessions(_watched(spark, tables_dir, "symbol", "volume", "event_time"))


def price_jumps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched trades that move more than five percent from the previous trade."""
    return price_jumps(_watched(spark, tables_dir, "symbol", "price", "event_time"))


def last_trade_per_symbol_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid trade of every symbol."""
    # Replayed copies do not change the result, so they stay.
    return last_trade_per_symbol(valid_trades(parse_records(load_records(spark, tables_dir))))


def symbol_daily_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-symbol summary of valid trades."""
    return daily_summary(_all(spark, tables_dir, "symbol", "price", "volume", "event_time"))


def top_symbols_by_notional_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten symbols with the largest traded value per UTC day."""
    return top_symbols_by_notional(_all(spark, tables_dir, "symbol", "price", "volume", "event_time"))


def volume_quantiles_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile trade size per symbol."""
    return volume_quantiles(_all(spark, tables_dir, "symbol", "volume"))


def distinct_symbols_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct traded symbols per topic and day."""
    # Replayed copies do not change the result, so they stay.
    return distinct_symbols_approx(valid_trades(parse_records(load_records(spark, tables_dir))))


def backfill_overlap_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many backfilled trades repeat a live trade in content."""
    return backfill_overlap(_all(spark, tables_dir, "symbol", "price", "volume", "event_time"))


def condition_code_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each condition code occurs on valid trades."""
    return condition_code_counts(_all(spark, tables_dir, "symbol", "conditions"))


def late_trades_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades logged more than a minute after they happened."""
    return late_trades(load_records(spark, tables_dir))


def ingest_latency_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate log delay quantiles per topic."""
    return ingest_latency_quantiles(load_records(spark, tables_dir))


def watchlist_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of every watched symbol, including silent ones."""
    trades = _watched(spark, tables_dir, "symbol", "volume", "event_time")
    return watchlist_coverage(spark, trades, load_watchlist(spark, tables_dir))


def unwatched_symbols_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded symbols missing from the watchlist."""
    return unwatched_symbols(spark, _all(spark, tables_dir, "symbol", "volume"), load_watchlist(spark, tables_dir))


def reject_reason_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected trades per symbol and reason."""
    return reject_reason_counts(load_records(spark, tables_dir))


def bar_restatements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars of watched symbols that backfilled trades change, with old and new values."""
    return bar_restatements(_watched(spark, tables_dir, "symbol", "price", "volume", "event_time"))


def return_correlation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of one-minute returns for every pair of watched symbols."""
    return return_correlation(filled_minute_bars_query(spark, tables_dir))


def symbol_vwap_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume-weighted price per watched symbol."""
    return daily_vwap(_watched(spark, tables_dir, "symbol", "price", "volume", "event_time"))
