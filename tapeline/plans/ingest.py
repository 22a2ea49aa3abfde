"""Batch ingest: archived feed records in, typed and validated trades out.

The plan is one pipeline per input partition (scan, decode, parse, route,
explode, validate, watchlist semi join against a size-checked broadcast) and
one shuffle, on trade identity, to collapse replayed copies.  Filters and
projections run before that shuffle so it only moves the narrow rows that
survive them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.functions.payloads import millis_to_timestamp, string_list, utc_wall_clock, variant_string
from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.routing import FRAME, ROUTE, only_routes, parse_records
from tapeline.operators.trades import (
    distinct_trades,
    flatten_trades,
    reject_reason,
    trade_rows,
    valid_trades,
    validate_trades,
)
from tapeline.operators.watchlist import MAX_BROADCAST_SYMBOLS, watchlist_filter, watchlist_symbols
from tapeline.schemas import QUARANTINE_ROUTES, RECORD_ID, ROUTE_TRADE, TRADE_COLUMNS, TRADE_ID
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records, load_watchlist

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "route"]
REJECT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "pos",
    "symbol",
    "price",
    "volume",
    "t",
    "conditions",
    "reject_reason",
]


def all_trades(records: DataFrame, columns: Sequence[str] = TRADE_COLUMNS) -> DataFrame:
    """Distinct valid trades of every symbol, in trade table columns.

    ``columns`` names those to keep beside the trade identity; fewer columns
    make the shuffle that drops replayed copies smaller.

    One row per ``(topic, partition, offset, pos)`` whose reject reason is null;
    replayed copies give one row.  This is the trade table that the reports
    aggregate.
    """
    return distinct_trades(trade_rows(valid_trades(parse_records(records)), columns))


def watched_trades_of(
    spark: SparkSession, records: DataFrame, watchlist, columns: Sequence[str] = TRADE_COLUMNS
) -> DataFrame:
    """Distinct valid trades whose symbol is on the watchlist exactly as written.

    ``columns`` as in ``all_trades``.
    """
    trades = watchlist_filter(spark, valid_trades(parse_records(records)), watchlist)
    return distinct_trades(trade_rows(trades, columns))


def quarantine_of(routed: DataFrame) -> DataFrame:
    """Records that cannot become trades and need a look, once each, with their route."""
    bad = only_routes(routed, *QUARANTINE_ROUTES)
    return bad.select(*QUARANTINE_COLUMNS).distinct()


def rejects_of(routed: DataFrame) -> DataFrame:
    """Trades that fail validation, once per trade identity, with their reason."""
    checked = validate_trades(flatten_trades(routed))
    return checked.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS).distinct()


# Output tables of the batch ingest: the columns each one keeps.
INGEST_TABLES = {
    "trades": TRADE_COLUMNS,
    "rejects": REJECT_COLUMNS,
    "quarantine": QUARANTINE_COLUMNS,
}
TABLE = "table"
INGEST_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("t", T.LongType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField(TABLE, T.StringType()),
    ]
)


def ingest_rows(spark: SparkSession, records: DataFrame, watchlist) -> DataFrame:
    """All rows of the three ingest tables in one frame, tagged by ``table``, once each.

    One generator over the parsed records yields a row per trade element and
    a single row for a record without trades.  Each row lands in at most one
    table: ``trades`` (valid, watched symbol), ``rejects`` (failed a check) or
    ``quarantine`` (a record routed bad_encoding, malformed, foreign or
    missing_data).  Valid trades of other symbols belong to no table.  The
    watchlist is joined with a size-checked broadcast, and one distinct over
    all columns removes replayed copies of every table at once.
    """
    routed = parse_records(records)
    elements = F.when(F.col(ROUTE) == ROUTE_TRADE, F.col(f"{FRAME}.data"))
    # Only quarantined records keep their bytes, so none are copied onto trades.
    quarantined = F.col(ROUTE).isin(*QUARANTINE_ROUTES)
    exploded = routed.select(
        *RECORD_ID,
        F.when(quarantined, F.col("key")).alias("key"),
        F.when(quarantined, F.col("value")).alias("value"),
        "timestamp", ROUTE,
        F.posexplode_outer(elements).alias("pos", "_element"),
    )
    e = F.col("_element")
    fields = exploded.select(
        *RECORD_ID, "key", "value", "timestamp", ROUTE,
        F.col("pos").cast("int").alias("pos"),
        string_list(e["c"]).alias("conditions"),
        e["p"].alias("price"),
        variant_string(e["s"]).alias("symbol"),
        e["t"].alias("t"),
        e["v"].alias("volume"),
    ).withColumn("reject_reason", reject_reason(F.col("price"), F.col("symbol"), F.col("t"), F.col("volume")))
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), MAX_BROADCAST_SYMBOLS)
    marked = fields.join(symbols.select(F.col("symbol").alias("_watched")), F.col("symbol") == F.col("_watched"), "left")
    element = F.col("pos").isNotNull()
    table = (
        F.when(~element & F.col(ROUTE).isin(*QUARANTINE_ROUTES), F.lit("quarantine"))
        .when(element & F.col("reject_reason").isNull() & F.col("_watched").isNotNull(), F.lit("trades"))
        .when(element & F.col("reject_reason").isNotNull(), F.lit("rejects"))
    )
    tagged = marked.withColumn(TABLE, table).where(F.col(TABLE).isNotNull())

    def only(name: str, column: str) -> F.Column:
        keep = column in INGEST_TABLES[name]
        return F.when(F.col(TABLE) == name, F.col(column)) if keep else None

    columns = []
    for field in INGEST_SCHEMA.fields:
        if field.name == TABLE:
            columns.append(F.col(TABLE))
            continue
        if field.name == "event_time":
            value = F.when(F.col(TABLE) == "trades", millis_to_timestamp(F.col("t")))
        else:
            parts = [only(name, field.name) for name in INGEST_TABLES]
            parts = [p for p in parts if p is not None]
            value = F.coalesce(*parts) if len(parts) > 1 else parts[0]
        columns.append(value.cast(field.dataType).alias(field.name))
    return tagged.select(*columns).distinct()


@dataclass(frozen=True)
class IngestOutput:
    """Folders written by one ingest run: one partition of the output per table."""

    trades: str
    rejects: str
    quarantine: str


def read_ingest_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table of a batch ingest output, with its own columns."""
    rows = spark.read.schema(INGEST_SCHEMA).parquet(out_dir)
    return rows.where(F.col(TABLE) == name).select(*INGEST_TABLES[name])


def run_trade_ingest(
    spark: SparkSession,
    records: DataFrame,
    watchlist,
    out_dir: str,
) -> IngestOutput:
    """Write the three tables of the batch ingest under ``out_dir`` in one pass.

    ``trades`` holds the valid trades of watched symbols, ``rejects`` the
    trades that fail validation and ``quarantine`` the records routed
    bad_encoding, malformed, foreign or missing_data.  The archive is scanned
    and parsed once, shuffled once and written once, partitioned by table;
    the output is replaced, so a rerun on the same input leaves it unchanged.
    Read a table with ``read_ingest_table``.
    """
    ingest_rows(spark, records, watchlist).write.mode("overwrite").partitionBy(TABLE).parquet(out_dir)
    return IngestOutput(**{name: join_path(out_dir, f"{TABLE}={name}") for name in INGEST_TABLES})


def trade_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest job over ``feed_records`` and ``watchlist``; returns the written trades table."""
    out_dir = new_work_dir(spark, "trade_ingest_batch")
    run_trade_ingest(spark, load_records(spark, tables_dir), load_watchlist(spark, tables_dir), out_dir)
    return read_ingest_table(spark, out_dir, "trades")


def flat_trade_columns(trades: DataFrame) -> DataFrame:
    """Trades with scalar columns only, for comparison with other engines.

    ``event_time`` becomes the UTC wall-clock time without a zone, and
    ``conditions`` the codes joined by commas (a null code as the empty string,
    an empty list as the empty string, a null list stays null).
    """
    codes = F.transform(F.col("conditions"), lambda c: F.coalesce(c, F.lit("")))
    return trades.select(
        *TRADE_ID,
        "symbol",
        "price",
        "volume",
        utc_wall_clock(F.col("event_time")).alias("event_time"),
        F.array_join(codes, ",").alias("conditions"),
    )


def watched_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which trades occurred in the watched symbols, as flat scalar columns."""
    records = load_records(spark, tables_dir)
    trades = watched_trades_of(spark, records, load_watchlist(spark, tables_dir))
    return flat_trade_columns(trades)
