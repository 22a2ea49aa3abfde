"""Idempotent merges into keyed tables: the record archive and the trades table.

Without a table format that offers MERGE, a merge here is an anti join of the
incoming rows against the keys already stored, followed by an append of the
rows that are new.  Existing rows are never rewritten, merging the same input
again adds nothing, and a partial rerun adds only what is missing.  The anti
join reads only the key columns of the stored table, and only those inside
the offset ranges the incoming rows cover.

The appended part is written to its own folder under the table, so a failed
merge leaves no half-visible data: its folder never got Spark's commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.joins import broadcast_if_small
from tapeline.plans.groups import MAX_BROADCAST_PARTITIONS
from tapeline.plans.ingest import all_trades
from tapeline.schemas import RECORD_COLUMNS, RECORD_ID, TRADE_COLUMNS, TRADE_ID
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records


def _stored_keys(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame | None:
    try:
        return spark.read.parquet(table).select(*key)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _in_incoming_ranges(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored keys inside the offset range each incoming partition covers.

    Keys start with ``(topic, partition, offset)``, so a stored key outside
    its partition's incoming offset range cannot match.  The ranges hold one
    row per partition and are broadcast after a size check; the filter then
    runs in the scan, and only overlapping keys reach the anti join's shuffle.
    """
    ranges = incoming.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    small = broadcast_if_small(ranges, MAX_BROADCAST_PARTITIONS)
    inside = stored.join(small, ["topic", "partition"]).where(F.col("offset").between(F.col("_lo"), F.col("_hi")))
    return inside.drop("_lo", "_hi")


def merge_into(spark: SparkSession, incoming: DataFrame, table: str, key: Sequence[str]) -> None:
    """Append the rows of ``incoming`` whose key is not yet in ``table``, as one new part.

    ``incoming`` must hold one row per key or exact copies only (replays);
    copies collapse before the append.  ``key`` starts with ``topic,
    partition, offset``.  The incoming rows are read twice (for their offset
    ranges and for the append), so they are checkpointed first when the
    session has a checkpoint folder.
    """
    new_rows = incoming.distinct()
    stored = _stored_keys(spark, table, key)
    if stored is not None:
        if spark.sparkContext.getCheckpointDir():
            new_rows = new_rows.checkpoint()
        new_rows = new_rows.join(_in_incoming_ranges(stored, new_rows), list(key), "left_anti")
    part = join_path(table, f"part={uuid.uuid4().hex}")
    new_rows.write.mode("errorifexists").parquet(part)


def read_table(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """A merged table, without its part folders' column."""
    return spark.read.parquet(table).select(*columns)


def merge_records(spark: SparkSession, records: DataFrame, archive: str) -> None:
    """Upsert records into a record archive keyed by ``(topic, partition, offset)``."""
    merge_into(spark, records.select(*RECORD_COLUMNS), archive, RECORD_ID)


def merge_trades(spark: SparkSession, records: DataFrame, table: str) -> None:
    """Merge all valid trades of ``records`` into a trades table keyed by trade identity."""
    merge_into(spark, all_trades(records), table, TRADE_ID)


# Query entry points.


def record_archive_merge_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed records into an empty archive and return it."""
    archive = join_path(new_work_dir(spark, "record_archive_merge"), "archive")
    merge_records(spark, load_records(spark, tables_dir), archive)
    return read_table(spark, archive, RECORD_COLUMNS)


def trade_table_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all valid trades into an empty trades table and return it."""
    table = join_path(new_work_dir(spark, "trade_table_upsert"), "trades")
    merge_trades(spark, load_records(spark, tables_dir), table)
    return read_table(spark, table, TRADE_COLUMNS)
