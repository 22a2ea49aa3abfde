"""Publishing and delivery jobs over the given tables, plus per-operator entry points.

Each function takes the folder of input tables and returns what its
operator produced: published records read back, JSON values, text lines,
audit rows or handler output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.payloads import encode_record, format_record
from tapeline.operators.routing import FRAME, ROUTE, parse_records
from tapeline.operators.trades import expand_struct, flatten_trades, trade_rows, typed_trades, validate_trades
from tapeline.operators.watchlist import watchlist_filter
from tapeline.plans.records import envelopes
from tapeline.schemas import ADHOC_FIELDS, RECORD_ID, ROUTES
from tapeline.session import join_path, new_work_dir
from tapeline.sinks.writers import (
    AuditedWrite,
    apply_handler,
    audit_status,
    keyed_records,
    keyless_records,
    tee_sink,
    write_records,
)
from tapeline.sources.records import topic_scan
from tapeline.sources.tables import load_records, load_table, load_watchlist, stream_table, table_path
from tapeline.streaming.common import batch_folder, run_until_done

LINE_ID = ["file_name", "line_no"]
_AVAILABLE_NOW = {"availableNow": True}


def _landed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "landed_frames")


def topic_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived record with the fixed record schema."""
    return topic_scan(spark, table_path(tables_dir, "feed_records"))


def topic_publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each landed line byte for byte as a keyless record; returns the records read back."""
    sink = {"format": "parquet", "path": join_path(new_work_dir(spark, "topic_publish"), "records")}
    lines = load_table(spark, tables_dir, "landed_frames")
    write_records(keyless_records(lines, "value", LINE_ID), sink)
    return spark.read.parquet(sink["path"]).select(*LINE_ID, "key", "value")


def keyed_publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each ad-hoc row as a keyed JSON record; returns the records read back."""
    sink = {"format": "parquet", "path": join_path(new_work_dir(spark, "keyed_publish"), "records")}
    write_records(keyed_records(load_table(spark, tables_dir, "adhoc_records"), "msg_key", ADHOC_FIELDS), sink)
    return spark.read.parquet(sink["path"]).select("key", "value")


def encode_record_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON text of each ad-hoc row, nulls written out, beside its key."""
    rows = load_table(spark, tables_dir, "adhoc_records")
    return rows.select("msg_key", encode_record(*ADHOC_FIELDS).alias("value"))


def format_record_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key=K value=V`` text line of every archived record."""
    records = load_records(spark, tables_dir)
    return records.select(*RECORD_ID, format_record("key", "value").alias("line"))


def expand_struct_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed frame of each record lifted into top-level columns."""
    packed = envelopes(load_records(spark, tables_dir)).select(
        *RECORD_ID, F.struct("frame_type", "trades", "corrupt_text").alias(FRAME)
    )
    return expand_struct(packed, FRAME, RECORD_ID)


def watchlist_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades of watched symbols, replayed copies still included."""
    routed = parse_records(load_records(spark, tables_dir))
    trades = trade_rows(typed_trades(validate_trades(flatten_trades(routed))))
    return watchlist_filter(spark, trades, load_watchlist(spark, tables_dir))


def delivery_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the landed lines with an audited write; returns the audit rows."""
    work = new_work_dir(spark, "delivery_audit")
    sink = {"format": "parquet", "path": join_path(work, "records")}
    audit = join_path(work, "audit")
    records = keyless_records(_landed_stream(spark, tables_dir), "value", LINE_ID)
    query = tee_sink(records, [AuditedWrite(sink, audit)], join_path(work, "checkpoint"), _AVAILABLE_NOW)
    run_until_done(query)
    return audit_status(spark, audit)


def tee_sink_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the landed lines to two record folders in one pass; returns the first folder."""
    work = new_work_dir(spark, "tee_sink")
    first = {"format": "parquet", "path": join_path(work, "first")}
    second = {"format": "parquet", "path": join_path(work, "second")}
    records = keyless_records(_landed_stream(spark, tables_dir), "value", LINE_ID)
    handlers = [
        lambda batch, batch_id: write_records(batch, first, batch_id),
        lambda batch, batch_id: write_records(batch, second, batch_id),
    ]
    run_until_done(tee_sink(records, handlers, join_path(work, "checkpoint"), _AVAILABLE_NOW))
    return spark.read.parquet(first["path"]).select(*LINE_ID, "key", "value")


class RouteCounter:
    """Example handler: writes the rows per topic and route of each micro-batch."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = parse_records(batch).groupBy("topic", ROUTE).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            batch_folder(self.out_dir, batch_id)
        )


def apply_handler_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a per-batch handler over the record stream; returns what the handler wrote."""
    work = new_work_dir(spark, "apply_handler")
    out = join_path(work, "counts")
    query = apply_handler(
        load_records(spark, tables_dir, streaming=True),
        RouteCounter(out),
        join_path(work, "checkpoint"),
        trigger=_AVAILABLE_NOW,
    )
    run_until_done(query)
    counts = spark.read.parquet(out).drop("batch_id")
    return counts.where(F.col(ROUTE).isin(*ROUTES)).groupBy("topic", ROUTE).agg(F.sum("n_rows").alias("n_rows"))
