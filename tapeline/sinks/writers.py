"""Destinations: Kafka topics, record folders, the console and user code.

A destination is described by a mapping: ``{"format": "kafka",
"bootstrap_servers": ..., "topic": ...}`` for a topic, or ``{"format":
"parquet", "path": ...}`` for a record folder (any file format works).
Rows written to a destination carry ``key`` and ``value`` as binary, in the
record layout, so a folder written here reads back with the record schema.

For streams, writes happen per micro-batch.  A folder write goes to
``<path>/batch_id=<n>`` with overwrite, so a replayed batch replaces its own
output and never duplicates it.  Kafka writes are at-least-once, as Kafka's
producer is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.payloads import encode_record
from tapeline.session import join_path

BatchHandler = Callable[[DataFrame, int], None]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def keyless_records(frames: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Frames as records without a key: ``value`` byte for byte as binary."""
    return frames.select(
        *keep, F.lit(None).cast("binary").alias("key"), F.col(value).cast("binary").alias("value")
    )


def keyed_records(df: DataFrame, key: str, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows as keyed records: ``key`` as UTF-8 bytes, ``value`` the JSON object of ``cols``.

    Null fields are written as JSON null, so every field is present.
    """
    return df.select(
        *keep,
        F.col(key).cast("binary").alias("key"),
        encode_record(*cols).cast("binary").alias("value"),
    )


def write_records(records: DataFrame, sink: Mapping[str, str], batch_id: int | None = None) -> None:
    """Write a table of records (``key``, ``value`` and any extra columns) to a destination.

    A failed delivery raises, so a stream's batch fails and is replayed on restart.
    """
    spec = dict(sink)
    fmt = spec.pop("format", "parquet")
    if fmt == "kafka":
        writer = (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", spec.pop("bootstrap_servers"))
            .option("topic", spec.pop("topic"))
        )
        for k, v in spec.items():
            writer = writer.option(k, v)
        writer.save()
        return
    path = spec.pop("path")
    target = path if batch_id is None else join_path(path, f"batch_id={batch_id}")
    writer = records.write.format(fmt).mode("overwrite")
    for k, v in spec.items():
        writer = writer.option(k, v)
    writer.save(target)


def read_written(spark: SparkSession, sink: Mapping[str, str]) -> DataFrame:
    """Read back a record folder written by ``write_records`` (batch folders included)."""
    spec = dict(sink)
    return spark.read.format(spec.get("format", "parquet")).load(spec["path"])


def show_batch(df: DataFrame, num_rows: int = 20, truncate: bool = True) -> None:
    """Print rows the way Spark's console sink does: ``num_rows`` of them, truncated."""
    df.show(num_rows, truncate=truncate)


def console_sink(
    df: DataFrame,
    num_rows: int = 20,
    truncate: bool = True,
    checkpoint: str | None = None,
) -> StreamingQuery | None:
    """Print a table, or start printing the new rows of each micro-batch of a stream.

    Spark's console defaults apply: 20 rows per batch, truncated.
    """
    if not df.isStreaming:
        show_batch(df, num_rows, truncate)
        return None
    writer = (
        df.writeStream.format("console")
        .outputMode("append")
        .option("numRows", str(num_rows))
        .option("truncate", str(truncate).lower())
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def echo_lines(df: DataFrame, column: str = "value") -> None:
    """Print every value of ``column`` on the executors' standard output, one line each.

    The console echo of a relay: each task prints its own rows, so nothing is
    gathered on the driver however large the batch.
    """

    def _print(rows) -> None:
        for row in rows:
            print(row[0])

    df.select(column).foreachPartition(_print)


@dataclass
class AuditedWrite:
    """A batch handler that writes records and stores one audit row per batch.

    The audit row holds the batch id, row count, value bytes, ``ok`` or
    ``failed`` and the error text.  A failure is recorded and then re-raised,
    so the batch fails and is replayed after a restart.
    """

    sink: Mapping[str, str]
    audit_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stats = batch.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("n_bytes"),
        ).first()
        status, error = "ok", None
        try:
            write_records(batch, self.sink, batch_id)
        except Exception as exc:
            status, error = "failed", str(exc)
            raise
        finally:
            spark = batch.sparkSession
            row = [(int(batch_id), int(stats["n_rows"]), int(stats["n_bytes"]), status, error)]
            audit = spark.createDataFrame(row, AUDIT_SCHEMA)
            audit.write.mode("overwrite").parquet(
                join_path(self.audit_path, f"batch-{int(batch_id):012d}-{status}")
            )


def tee(handlers: Sequence[BatchHandler]) -> BatchHandler:
    """One batch handler that runs several in order on the same persisted batch."""

    def _run(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            for handler in handlers:
                handler(cached, batch_id)
        finally:
            cached.unpersist()

    return _run


def tee_sink(
    stream: DataFrame,
    handlers: Sequence[BatchHandler],
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Send every micro-batch of ``stream`` to several handlers in order.

    Not atomic across handlers: a replayed batch runs all of them again, so
    each handler should be idempotent per batch id (folder writes are).
    """
    writer = stream.writeStream.foreachBatch(tee(handlers)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def apply_handler(
    stream: DataFrame,
    handler: Callable | None,
    checkpoint: str,
    per_row: bool = False,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Run user code on every record of a stream for its side effects.

    ``handler(batch_df, batch_id)`` runs per micro-batch; with ``per_row`` it
    is called as ``handler(row)`` on the executors instead.  Without a handler,
    each batch is printed like the console sink.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if per_row and handler is not None:
        writer = writer.foreach(handler)
    else:
        writer = writer.foreachBatch(handler or (lambda df, _id: show_batch(df)))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def audit_status(spark: SparkSession, audit_path: str) -> DataFrame:
    """Audit rows written by ``AuditedWrite`` (one per batch and outcome)."""
    reader = spark.read.schema(AUDIT_SCHEMA).option("recursiveFileLookup", "true")
    return reader.parquet(audit_path)
