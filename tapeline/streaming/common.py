"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.session import join_path


def batch_folder(table: str, batch_id: int) -> str:
    """Folder holding one micro-batch's output of a table."""
    return join_path(table, f"batch_id={int(batch_id)}")


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with an ``availableNow`` or ``once`` trigger, re-raising its error."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise error


def write_updates(table: str):
    """Batch handler that stores the updated rows of each micro-batch under its batch id."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(table, batch_id))

    return _write


def latest_rows(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """The last emitted row per key from update-mode output stored per batch id."""
    rest = [c for c in updates.columns if c not in key and c != "batch_id"]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
    return latest.select(*key, "_row.*")
