"""Jobs over feed lines landed as text files.

Each line is routed by the record rules applied to its text, after removing
one byte order mark at the very start.  Lines are identified by
``(file_name, line_no)``; identical lines at different numbers stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.payloads import millis_to_timestamp, string_list, variant_string
from tapeline.operators.routing import FRAME, ROUTE, TEXT, only_routes, parse_records
from tapeline.operators.trades import flatten_trades, reject_reason, typed_trades, validate_trades
from tapeline.plans.ingest import TABLE
from tapeline.schemas import ROUTE_FOREIGN, ROUTE_MALFORMED, ROUTE_MISSING_DATA, ROUTE_TRADE
from tapeline.session import join_path, new_work_dir
from tapeline.sources.frames import line_stream, number_lines, strip_bom
from tapeline.sources.tables import load_lines

LINE_ID = ["file_name", "line_no"]
LANDED_QUARANTINE_ROUTES = [ROUTE_MALFORMED, ROUTE_FOREIGN, ROUTE_MISSING_DATA]
LANDED_TRADE_COLUMNS = [
    "file_name",
    "line_no",
    "pos",
    "symbol",
    "price",
    "volume",
    "event_time",
    "conditions",
]


LANDED_SCHEMA = (
    "file_name string, line_no int, pos int, symbol string, price double, volume double, event_time timestamp,"
    " conditions array<string>, value string, route string, table string"
)


def route_lines(lines: DataFrame) -> DataFrame:
    """Landed lines (``file_name, line_no, value``) with ``text``, parsed frame and ``route``."""
    return parse_records(lines, value="value", text=strip_bom(F.col("value")))


def line_trades(routed: DataFrame) -> DataFrame:
    """Valid trades of lines routed trade, identified by ``file_name, line_no, pos``."""
    return typed_trades(validate_trades(flatten_trades(routed, LINE_ID), LINE_ID), LINE_ID).select(
        *LANDED_TRADE_COLUMNS
    )


def line_quarantine(routed: DataFrame) -> DataFrame:
    """Lines routed malformed, foreign or missing_data, with their route."""
    bad = only_routes(routed, *LANDED_QUARANTINE_ROUTES)
    return bad.select(*LINE_ID, F.col("value"), ROUTE)


def landed_route_counts(lines: DataFrame) -> DataFrame:
    """Per route: lines (repeats included) and distinct files with such a line."""
    per_file = route_lines(lines).groupBy(ROUTE, "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(ROUTE).agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


LANDED_TABLES = {"trades": LANDED_TRADE_COLUMNS, "quarantine": [*LINE_ID, "value", ROUTE]}


def run_landed_ingest(lines: DataFrame, out_dir: str) -> None:
    """Write valid trades and quarantined lines under ``out_dir``, partitioned by table; see ``read_landed``.

    One generator gives a row per trade, and a row without a trade for every other line, so the lines are
    read, parsed and written once.
    """
    routed = route_lines(lines)
    bad = F.col(ROUTE).isin(*LANDED_QUARANTINE_ROUTES)
    elements = F.when(F.col(ROUTE) == ROUTE_TRADE, F.col(f"{FRAME}.data"))
    rows = routed.select(*LINE_ID, F.when(bad, F.col("value")).alias("value"), ROUTE, F.posexplode_outer(elements).alias("pos", "_e"))
    e = F.col("_e")
    fields = {"conditions": string_list(e["c"]), "price": e["p"], "symbol": variant_string(e["s"]), "t": e["t"], "volume": e["v"]}
    rows = rows.withColumns(fields)
    reason = reject_reason(*[F.col(c) for c in ("price", "symbol", "t", "volume")])
    table = F.when(F.col("pos").isNotNull() & reason.isNull(), F.lit("trades")).when(F.col("pos").isNull() & bad, F.lit("quarantine"))
    tagged = rows.withColumns({"event_time": millis_to_timestamp("t"), TABLE: table}).where(F.col(TABLE).isNotNull())
    columns = dict.fromkeys([c for names in LANDED_TABLES.values() for c in names])
    tagged.select(*columns, TABLE).write.mode("overwrite").partitionBy(TABLE).parquet(out_dir)


def read_landed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The ``trades`` or the ``quarantine`` table that ``run_landed_ingest`` has written."""
    return spark.read.schema(LANDED_SCHEMA).parquet(out_dir).where(F.col(TABLE) == name).select(*LANDED_TABLES[name])


class LandedBatchWriter:
    """Writes the valid trades and quarantined lines of one micro-batch of landed lines."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = route_lines(number_lines(batch)).drop(TEXT).persist()
        try:
            for name, rows in (("trades", line_trades(routed)), ("quarantine", line_quarantine(routed))):
                rows.write.mode("overwrite").parquet(join_path(self.out_dir, name, f"batch_id={int(batch_id)}"))
        finally:
            routed.unpersist()


def landed_ingest_stream(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Ingest landed feed files as a stream that picks up new files as they land.

    Lines are read with their file and input split (``line_stream``),
    numbered within each micro-batch (``number_lines``), routed, and written
    per micro-batch to ``out_dir/trades`` and
    ``out_dir/quarantine`` under the batch id, so a replayed batch replaces
    its own output.  Returns the running query.
    """
    lines = line_stream(spark, landing, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(LandedBatchWriter(out_dir)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Query entry points: each takes the folder of input tables.


def landed_frame_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed feed lines; returns the written trades table."""
    out_dir = new_work_dir(spark, "landed_frame_ingest")
    run_landed_ingest(load_lines(spark, tables_dir), out_dir)
    return read_landed(spark, out_dir, "trades")


def landed_route_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and files per route in the landed feed files."""
    return landed_route_counts(load_lines(spark, tables_dir))
