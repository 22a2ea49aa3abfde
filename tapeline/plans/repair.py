"""Repair jobs: recover trades from quarantined records and relay lines that were never published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.functions.payloads import parse_bare_trade, string_list, trade_objects, trade_strings_ok, variant_string
from tapeline.operators.routing import ROUTE, TEXT, only_routes, parse_records
from tapeline.operators.trades import typed_trades, validate_trades
from tapeline.plans.reports import LIVE_TOPIC
from tapeline.schemas import CORRUPT_FIELD, RECORD_ID, ROUTE_FOREIGN, ROUTE_MALFORMED, TRADE_COLUMNS
from tapeline.session import join_path, new_work_dir
from tapeline.sinks.writers import keyless_records, write_records
from tapeline.sources.tables import load_lines, load_records

LINE_ID = ["file_name", "line_no"]


def recovered_trades(records: DataFrame) -> DataFrame:
    """Valid trades inside quarantined records, each once, with the route of their record.

    A malformed record gives those elements of its trade frame that are sound by themselves; a
    foreign record gives the trade that was sent without an envelope.  Trades of sound frames never
    occur here, so the result can be appended to the trade table.
    """
    routed = only_routes(parse_records(records), ROUTE_MALFORMED, ROUTE_FOREIGN)
    candidates = F.when(F.col(ROUTE) == ROUTE_FOREIGN, F.array(TEXT)).otherwise(trade_objects(TEXT))
    keep = [*RECORD_ID, ROUTE]
    parsed = routed.select(*keep, F.posexplode(candidates).alias("pos", "_text")).select(
        *keep, "pos", F.inline(F.array(F.struct(parse_bare_trade("_text").alias("_trade"))))
    )
    trade = F.col("_trade")
    sound = parsed.where(trade.isNotNull() & trade[CORRUPT_FIELD].isNull() & trade_strings_ok(trade))
    flat = sound.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        string_list(trade["c"]).alias("c"),
        trade["p"].alias("p"),
        variant_string(trade["s"]).alias("s"),
        trade["t"].alias("t"),
        trade["v"].alias("v"),
    )
    return typed_trades(validate_trades(flat, keep), keep).select(*TRADE_COLUMNS, ROUTE).distinct()


def undelivered_lines(lines: DataFrame, records: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Landed lines without a keyless record of the same bytes on ``topic``.

    Each record accounts for one line: of equal lines the first ones, by file name and line number,
    count as delivered.  Equal lines are numbered within their file, and files by running totals, so
    a line that fills many files is spread over as many tasks.
    """
    digest = F.sha2(F.col("value").cast("binary"), 256).alias("_digest")
    in_file = Window.partitionBy("_digest", "file_name").orderBy("line_no")
    numbered = lines.select(*LINE_ID, F.col("value").cast("binary").alias("value"), digest).withColumn(
        "_n", F.row_number().over(in_file)
    )
    sent = records.where((F.col("topic") == topic) & F.col("key").isNull() & F.col("value").isNotNull())
    sent = sent.select("partition", "offset", digest).distinct().groupBy("_digest").agg(F.count(F.lit(1)).alias("_sent"))
    earlier_files = Window.partitionBy("_digest").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    per_file = lines.groupBy(digest, "file_name").agg(F.count(F.lit(1)).alias("_lines"))
    left = per_file.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier_files), F.lit(0))).join(sent, "_digest")
    left = left.select("_digest", "file_name", (F.col("_sent") - F.col("_before")).alias("_left"))
    joined = numbered.join(left, ["_digest", "file_name"], "left")
    return joined.where(F.col("_n") > F.coalesce("_left", F.lit(0))).select(*LINE_ID, "value")


# Query entry points: each takes the folder of input tables.


def quarantine_recovery_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the valid trades of quarantined records; returns the written table."""
    path = join_path(new_work_dir(spark, "quarantine_recovery"), "trades")
    recovered_trades(load_records(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def relay_repair_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed lines that never reached the live topic; returns the published records."""
    missing = undelivered_lines(load_lines(spark, tables_dir), load_records(spark, tables_dir))
    sink = {"format": "parquet", "path": join_path(new_work_dir(spark, "relay_repair"), "records")}
    write_records(keyless_records(missing, "value", LINE_ID), sink)
    return spark.read.parquet(sink["path"]).select(*LINE_ID, "value")
