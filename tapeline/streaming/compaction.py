"""Upkeep of the trades table that the ingest stream leaves in many small files.

A compaction copies finished micro-batches into a table of large files by UTC day. Its last step appends
one row to ``commits``, which names the folders that make up the table and the last batch in them. Until
then readers see the state before, so a run can stop anywhere and simply be started again. Nothing is deleted:
folders that the last commit doesn't name, and the batches that it includes, are no longer read by anyone
who starts after it and can be removed by the storage's own rules. Only one compaction of a table may run at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.payloads import utc_day
from tapeline.schemas import TRADE_COLUMNS, TRADE_ID
from tapeline.session import join_path, new_work_dir
from tapeline.sources.tables import load_records, load_watchlist
from tapeline.streaming.common import run_until_done
from tapeline.streaming.ingest import METRICS_SCHEMA, trade_ingest_stream

FILE_BYTES = 128 << 20
COMMIT_SCHEMA = "version bigint, last_batch bigint, parts array<struct<generation string, day string, bytes bigint>>"
_NO_COMMIT = Row(version=0, last_batch=-1, parts=[])


def _last_commit(spark: SparkSession, table: str) -> Row:
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(join_path(table, "commits"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return _NO_COMMIT
    return commits.orderBy(F.desc("version")).first() or _NO_COMMIT


def _commit(spark: SparkSession, table: str, version: int, last_batch: int, parts: Sequence[Row]) -> None:
    """Make a new state visible: one row in one file, which appears as a whole or not at all."""
    row = spark.createDataFrame([(version, last_batch, [tuple(p) for p in parts])], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(join_path(table, "commits"))


def _stream_trades(spark: SparkSession, ingest_dir: str) -> DataFrame:
    trades = spark.read.parquet(join_path(ingest_dir, "trades"))
    return trades.select("batch_id", utc_day("event_time").alias("day"), *TRADE_COLUMNS)


def _with_parts(trades: DataFrame, table: str, parts: Sequence[Row]) -> DataFrame:
    """``trades`` (with ``day``) and the compacted trades of ``parts``."""
    if not parts:
        return trades
    root = join_path(table, "trades")
    folders = [join_path(root, f"generation={p.generation}", f"day={p.day}") for p in parts]
    stored = trades.sparkSession.read.schema(trades.schema).option("basePath", root).parquet(*folders)
    return stored.select(*trades.columns).unionByName(trades)


def _file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Length of every Parquet file under ``path`` with its partition values; no file is opened."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).drop("content")


def compact_trades(spark: SparkSession, ingest_dir: str, table: str, file_bytes: int = FILE_BYTES) -> bool:
    """Merge the batches that the ingest stream finished since the last run; false when there are none.

    ``ingest_dir`` is the stream's output folder. A day gets as many files as its size asks for, one if it
    fits into ``file_bytes``; sizes are estimated from the files merged. Of the days that get new trades only
    what fills less than a file is written again, so a late trade doesn't rewrite a large day.
    """
    last = _last_commit(spark, table)
    # The stream stores a batch's metrics after its trades, so these batches are whole.
    metrics = spark.read.schema(METRICS_SCHEMA).parquet(join_path(ingest_dir, "metrics"))
    finished = metrics.agg(F.max("batch_id")).first()[0]
    if finished is None or finished <= last.last_batch:
        return False
    is_new = F.col("batch_id").between(last.last_batch + 1, finished)
    trades = _stream_trades(spark, ingest_dir).where(is_new).drop("batch_id")
    counts = {r.day: r.n for r in trades.groupBy(F.col("day").cast("string").alias("day")).agg(F.count("*").alias("n")).collect()}
    small = [p for p in last.parts if p.day in counts and p.bytes < file_bytes]
    parts = [p for p in last.parts if p not in small]
    if counts:
        new_bytes = _file_sizes(spark, join_path(ingest_dir, "trades")).where(is_new).agg(F.sum("length")).first()[0]
        row_bytes, plan, n_files = new_bytes / sum(counts.values()), [], 0
        for day, n in counts.items():
            size = n * row_bytes + sum(p.bytes for p in small if p.day == day)
            plan.append((day, n_files, math.ceil(size / file_bytes)))
            n_files += plan[-1][2]
        files = spark.createDataFrame(plan, "day string, first int, n int").withColumn("day", F.col("day").cast("date"))
        placed = _with_parts(trades, table, small).join(F.broadcast(files), "day")  # one row a day
        file = (F.col("first") + F.pmod(F.xxhash64(*TRADE_ID), F.col("n"))).cast("int")
        generation = uuid.uuid4().hex
        path = join_path(table, "trades", f"generation={generation}")
        placed.repartitionById(n_files, file).drop("first", "n").write.partitionBy("day").parquet(path)
        sizes = _file_sizes(spark, path).groupBy(F.col("day").cast("string").alias("day")).agg(F.sum("length").alias("bytes"))
        parts += sizes.select(F.lit(generation).alias("generation"), "day", "bytes").collect()
    _commit(spark, table, last.version + 1, finished, parts)
    return True


def read_trades(spark: SparkSession, ingest_dir: str, table: str) -> DataFrame:
    """All trades of the ingest stream with their ``day``, each once: the compacted ones and the batches since."""
    last = _last_commit(spark, table)
    since = _stream_trades(spark, ingest_dir).where(F.col("batch_id") > last.last_batch)
    return _with_parts(since.drop("batch_id"), table, last.parts)


def trade_table_compaction_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archive as a stream, merge the files of its trades table by day and return the table."""
    work = new_work_dir(spark, "trade_table_compaction")
    ingest_dir, table = join_path(work, "ingest"), join_path(work, "compacted")
    records, watchlist = load_records(spark, tables_dir, streaming=True), load_watchlist(spark, tables_dir)
    run_until_done(trade_ingest_stream(spark, records, watchlist, ingest_dir, join_path(work, "checkpoint"), {"availableNow": True}))
    compact_trades(spark, ingest_dir, table)
    return read_trades(spark, ingest_dir, table)
