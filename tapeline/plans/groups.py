"""Consumer-group positions: resume points, lag, and readers that start from them.

A group's position on a partition is its latest commit: greatest
``committed_at``, ties broken by the greatest ``committed_offset``.  A reset
to an earlier offset counts, because a consumer resumes where it last
committed.  All of these aggregate per ``(group, topic, partition)`` with
partial aggregation; the only join with the record archive is against a
per-partition table, broadcast only after its size is checked.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.joins import broadcast_if_small
from tapeline.schemas import RECORD_COLUMNS
from tapeline.sources.records import read_kafka
from tapeline.sources.tables import load_records, load_table

# The position that Kafka takes for the earliest record of a partition.
EARLIEST = -2

GROUP_KEY = ["group_id", "topic", "partition"]

# Past this many partitions the start table is joined with a shuffle.
MAX_BROADCAST_PARTITIONS = 2_000_000


def _latest_commit() -> F.Column:
    order = F.struct("committed_at", "committed_offset")
    return F.max_by(F.struct("committed_offset", "committed_at"), order)


def resume_points(commits: DataFrame) -> DataFrame:
    """Per group and partition: resume offset and time, commit count, highest offset, moved back."""
    agg = commits.groupBy(*GROUP_KEY).agg(
        _latest_commit().alias("_latest"),
        F.count(F.lit(1)).alias("n_commits"),
        F.max("committed_offset").alias("max_offset"),
    )
    return agg.select(
        *GROUP_KEY,
        F.col("_latest.committed_offset").alias("resume_offset"),
        F.col("_latest.committed_at").alias("resumed_at"),
        "n_commits",
        "max_offset",
        (F.col("_latest.committed_offset") < F.col("max_offset")).alias("moved_back"),
    )


def log_end_offsets(records: DataFrame) -> DataFrame:
    """One past the largest stored offset of each partition."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's latest commit is behind the end of each partition."""
    latest = commits.groupBy(*GROUP_KEY).agg(_latest_commit().alias("_latest")).select(
        *GROUP_KEY, F.col("_latest.committed_offset").alias("committed_offset")
    )
    joined = latest.join(log_end_offsets(records), ["topic", "partition"], "left")
    return joined.select(
        *GROUP_KEY,
        "committed_offset",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
    )


def group_start_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Start offset of ``group_id`` on each partition it committed on."""
    mine = commits.where(F.col("group_id") == group_id)
    return mine.groupBy("topic", "partition").agg(
        _latest_commit()["committed_offset"].alias("start_offset")
    )


def reader_start_offsets(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Start of a new reader that continues ``group_id``, for every stored partition of ``topic``.

    Partitions on which the group never committed start at ``EARLIEST``.
    """
    partitions = records.where(F.col("topic") == topic).select("topic", "partition").distinct()
    starts = partitions.join(group_start_offsets(commits, group_id), ["topic", "partition"], "left")
    return starts.select("topic", "partition", F.coalesce("start_offset", F.lit(EARLIEST)).alias("start_offset"))


def scan_from(records: DataFrame, starts: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_PARTITIONS) -> DataFrame:
    """Records at or after a per-partition start offset; partitions without a start read from the earliest.

    ``starts`` has ``topic, partition, start_offset``.  For a Kafka source the
    same positions go to ``startingOffsets`` instead; this is the archive form.
    """
    small = broadcast_if_small(starts, max_broadcast_rows)
    joined = records.join(small, ["topic", "partition"], "left")
    kept = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return kept.select(*RECORD_COLUMNS)


def scan_from_position(records: DataFrame, start: str | DataFrame) -> DataFrame:
    """Records from ``earliest`` (everything), ``latest`` (nothing stored yet) or per-partition starts.

    ``latest`` starts one past each partition's last stored offset, so a
    reader started there sees only records added later.
    """
    if isinstance(start, DataFrame):
        return scan_from(records, start)
    if start == "earliest":
        return records.select(*RECORD_COLUMNS)
    if start == "latest":
        ends = log_end_offsets(records).withColumnRenamed("log_end_offset", "start_offset")
        return scan_from(records, ends)
    raise ValueError(f"start must be 'earliest', 'latest' or a frame of start offsets, not {start!r}")


def kafka_starting_offsets(starts: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON for the start offsets of ``group_start_offsets``.

    Kafka's reader takes the positions as one option string on the driver, with
    an entry for every partition; ``-2`` stands for the earliest offset, where
    partitions without a start begin.
    """
    rows = starts.select("topic", "partition", "start_offset").collect()
    positions: dict[str, dict[str, int]] = {}
    for r in rows:
        positions.setdefault(r["topic"], {})[str(r["partition"])] = EARLIEST if r["start_offset"] is None else int(r["start_offset"])
    return json.dumps(positions, sort_keys=True)


def continue_group(
    spark: SparkSession, bootstrap_servers: str, topic: str, starts: DataFrame, streaming: bool = True
) -> DataFrame:
    """Read a Kafka topic from the positions of ``reader_start_offsets``."""
    return read_kafka(spark, bootstrap_servers, topic, streaming, kafka_starting_offsets(starts))


# Query entry points: each takes the folder of input tables.


def group_resume_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group would resume on each partition."""
    return resume_points(load_table(spark, tables_dir, "group_offsets"))


def consumer_lag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind each partition's end."""
    return consumer_lag(load_table(spark, tables_dir, "group_offsets"), load_records(spark, tables_dir))


def scan_from_query(spark: SparkSession, tables_dir: str, group_id: str = "ingest-spark") -> DataFrame:
    """Records a new reader of ``group_id`` would read, starting at the group's commits."""
    starts = group_start_offsets(load_table(spark, tables_dir, "group_offsets"), group_id)
    return scan_from(load_records(spark, tables_dir), starts)


def group_start_offsets_query(
    spark: SparkSession, tables_dir: str, group_id: str = "ingest-spark", topic: str = "md.trades"
) -> DataFrame:
    """Start positions with which a new reader of a topic continues a consumer group."""
    commits = load_table(spark, tables_dir, "group_offsets")
    return reader_start_offsets(load_records(spark, tables_dir), commits, group_id, topic)
