"""Reading a topic as a stream: console printing and named consumer groups.

A consumer group is a checkpoint folder named after the group: a group
without progress starts at the earliest record, a restart continues after the
last processed batch, and a group with a new name reads everything again.
Unlike a broker-side group, one checkpoint serves one running query.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.payloads import format_record
from tapeline.schemas import RECORD_COLUMNS
from tapeline.session import join_path, new_work_dir
from tapeline.sinks.writers import show_batch
from tapeline.sources.tables import load_records
from tapeline.streaming.common import batch_folder, run_until_done

Trigger = Mapping[str, object] | None
_AVAILABLE_NOW = {"availableNow": True}


def group_checkpoint(root: str, group_id: str) -> str:
    """Checkpoint folder holding the progress of consumer group ``group_id``."""
    return join_path(root, "groups", group_id)


def resume_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    root: str,
    group_id: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, with progress kept per group name under ``root``."""
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", group_checkpoint(root, group_id)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def record_lines(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, line`` with ``line`` = ``key=K value=V`` for each record."""
    return records.select("topic", "partition", "offset", format_record("key", "value").alias("line"))


class LineDump:
    """Default consumer handler: writes each batch's lines as a text dump and as a table.

    Both go to ``<folder>/batch_id=<n>`` with overwrite, so a replayed batch
    replaces its own output.
    """

    def __init__(self, out_dir: str):
        self.text_dir = join_path(out_dir, "text")
        self.table_dir = join_path(out_dir, "lines")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("line").write.mode("overwrite").text(batch_folder(self.text_dir, batch_id))
        batch.write.mode("overwrite").parquet(batch_folder(self.table_dir, batch_id))


def group_consumer(
    records: DataFrame,
    root: str,
    group_id: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """A named group prints each record's key and value as a text line.

    ``records`` should start at the earliest offset; the group's checkpoint
    then decides where a restart resumes.  ``handler`` replaces the default
    dump under ``<root>/groups/<group_id>/out``.
    """
    out = join_path(root, "groups", group_id, "out")
    sink = handler or LineDump(out)
    return resume_stream(record_lines(records), sink, join_path(root, "progress"), group_id, trigger)


class ConsoleTap:
    """Prints each micro-batch like the console sink and, optionally, keeps the rows it was handed."""

    def __init__(self, num_rows: int = 20, truncate: bool = True, tap_dir: str | None = None):
        self.num_rows = num_rows
        self.truncate = truncate
        self.tap_dir = tap_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        show_batch(batch, self.num_rows, self.truncate)
        if self.tap_dir:
            batch.write.mode("overwrite").parquet(batch_folder(self.tap_dir, batch_id))


def topic_console(
    records: DataFrame,
    checkpoint: str,
    num_rows: int = 20,
    truncate: bool = True,
    tap_dir: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Print the raw records of a topic stream in append mode, nothing parsed."""
    writer = (
        records.select(*RECORD_COLUMNS)
        .writeStream.outputMode("append")
        .foreachBatch(ConsoleTap(num_rows, truncate, tap_dir))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Query entry points: each runs its stream over the archive to the end.


def topic_console_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the record stream to the console; returns the rows handed to it."""
    work = new_work_dir(spark, "topic_console")
    tap = join_path(work, "printed")
    query = topic_console(
        load_records(spark, tables_dir, True), join_path(work, "checkpoint"), tap_dir=tap, trigger=_AVAILABLE_NOW
    )
    run_until_done(query)
    return spark.read.parquet(tap).select(*RECORD_COLUMNS)


def group_consumer_print_query(spark: SparkSession, tables_dir: str, group_id: str = "printer") -> DataFrame:
    """One group reads the topic from the earliest offset; returns its printed lines."""
    root = new_work_dir(spark, "group_consumer_print")
    run_until_done(group_consumer(load_records(spark, tables_dir, True), root, group_id, trigger=_AVAILABLE_NOW))
    lines = spark.read.parquet(join_path(root, "groups", group_id, "out", "lines"))
    return lines.select("topic", "partition", "offset", F.col("line"))
