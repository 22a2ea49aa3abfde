"""Producer jobs: relay landed feed lines and publish ad-hoc rows as records.

The relay publishes every landed line unchanged as one keyless record, echoes
it to the console and writes one audit row per batch.  It runs as a
checkpointed stream over the landing area, so a restart publishes only the
lines added since.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.schemas import ADHOC_FIELDS
from tapeline.session import join_path, new_work_dir
from tapeline.sinks.writers import AuditedWrite, echo_lines, keyed_records, keyless_records, tee_sink, write_records
from tapeline.sources.tables import load_table, stream_table
from tapeline.streaming.common import run_until_done

Trigger = Mapping[str, object] | None
LINE_ID = ["file_name", "line_no"]


def frame_relay(
    lines: DataFrame,
    sink: Mapping[str, str],
    audit_path: str,
    checkpoint: str,
    echo: bool = True,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish each line of a line stream as a keyless record, echo it, and audit each batch.

    ``lines`` is a stream with ``value`` (the line) and any identifying
    columns, which are kept beside ``key`` and ``value`` in folder sinks.
    A failed write records a failed audit row and fails the batch, so a
    restart replays it.
    """
    keep = [c for c in lines.columns if c != "value"]
    records = keyless_records(lines, "value", keep)
    handlers = [AuditedWrite(sink, audit_path)]
    if echo:
        handlers.append(lambda batch, _id: echo_lines(batch.select(F.col("value").cast("string"))))
    return tee_sink(records, handlers, checkpoint, trigger)


def publish_keyed(df: DataFrame, key: str, sink: Mapping[str, str], cols=ADHOC_FIELDS) -> None:
    """Write each row once as a keyed JSON record; a failed delivery fails the write."""
    write_records(keyed_records(df, key, cols), sink)


# Query entry points.


def frame_relay_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the landed lines as records; returns the published records with their line identity."""
    work = new_work_dir(spark, "frame_relay")
    lines = stream_table(spark, tables_dir, "landed_frames")
    sink = {"format": "parquet", "path": join_path(work, "records")}
    query = frame_relay(
        lines, sink, join_path(work, "audit"), join_path(work, "checkpoint"),
        echo=True, trigger={"availableNow": True},
    )
    run_until_done(query)
    return spark.read.parquet(sink["path"]).select(*LINE_ID, "key", "value")


def adhoc_publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each ad-hoc row as a keyed JSON record; returns the published records."""
    work = new_work_dir(spark, "adhoc_publish")
    sink = {"format": "parquet", "path": join_path(work, "records")}
    publish_keyed(load_table(spark, tables_dir, "adhoc_records"), "msg_key", sink)
    return spark.read.parquet(sink["path"]).select("key", "value")

