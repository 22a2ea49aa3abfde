"""Alarms for records that stay missing from a topic.

Each partition keeps the ranges of offsets seen so far in the stream's state.  A gap between two ranges
is reported once the partition has a record that is later than the one above the gap by the patience.
If missing records still arrive, the report is withdrawn or gives way to reports on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records
from tapeline.streaming.common import latest_rows, run_until_done, write_updates

REPORT = "topic string, partition int, gap_start bigint, gap_end bigint, open_since_us bigint, stands boolean"
STATE = "ranges binary, reported binary, newest bigint"


def merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Join ranges that overlap or touch; rows are ``first, last, time of the first``."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    begins = np.flatnonzero(np.concatenate(([True], ranges[1:, 0] > reach[:-1] + 1)))
    return np.stack([ranges[begins, 0], np.maximum.reduceat(ranges[:, 1], begins), ranges[begins, 2]], 1)


def offset_gaps_stream(
    records: DataFrame, updates_path: str, checkpoint: str, patience_seconds: int = 600, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Store reports on gaps, and their withdrawals, as the stream runs; see ``standing_gaps``.

    Records may arrive in any order and any number of times; none is too late.
    """
    patience = patience_seconds * 1_000_000

    def update(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges, reported, newest = state.get if state.exists else (b"", b"", -(2**63))
        ranges, reported = (np.frombuffer(x, np.int64).reshape(-1, 3) for x in (ranges, reported))
        for part in rows:
            seen = part[["offset", "offset", "time"]].to_numpy(np.int64)
            ranges, newest = merge_ranges(np.concatenate([ranges, seen])), max(newest, int(seen[:, 2].max()))
        gaps = np.stack([ranges[:-1, 1] + 1, ranges[1:, 0] - 1, ranges[1:, 2]], 1)
        gaps = gaps[gaps[:, 2] <= newest - patience]
        state.update((ranges.tobytes(), gaps.tobytes(), newest))
        old, new = ({tuple(gap) for gap in rows_.tolist()} for rows_ in (reported, gaps))
        starts = {gap[0] for gap in new}
        changes = [(*key, *gap, True) for gap in new - old] + [(*key, *gap, False) for gap in old - new if gap[0] not in starts]
        yield pd.DataFrame(changes, columns=["topic", "partition", "gap_start", "gap_end", "open_since_us", "stands"])

    narrow = records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("time"))
    changes = narrow.groupBy("topic", "partition").applyInPandasWithState(update, REPORT, STATE, "update", "NoTimeout")
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_updates(updates_path))
    return (writer.trigger(**trigger) if trigger else writer).start()


def standing_gaps(spark: SparkSession, updates_path: str) -> DataFrame:
    """The reports that have not been withdrawn: ``topic, partition, gap_start, gap_end, missing, open_since``."""
    latest = latest_rows(spark.read.parquet(updates_path), ["topic", "partition", "gap_start"]).where("stands")
    missing = F.col("gap_end") - F.col("gap_start") + 1
    return latest.select(
        "topic", "partition", "gap_start", "gap_end", missing.alias("missing"), F.timestamp_micros("open_since_us").alias("open_since")
    )


def live_offset_gaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets still missing ten minutes after a later record, once the whole archive has been streamed."""
    work = new_work_dir(spark, "live_offset_gaps")
    updates = join_path(work, "reports")
    records = load_records(spark, tables_dir, streaming=True)
    run_until_done(offset_gaps_stream(records, updates, join_path(work, "checkpoint"), trigger={"availableNow": True}))
    return standing_gaps(spark, updates)
