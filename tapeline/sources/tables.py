"""Loading the named input tables of a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.records import read_archive, spread, stream_files


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir`` (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream table ``name``, whether it is one file or a folder of files."""
    schema = load_table(spark, tables_dir, name).schema
    return stream_files(spark.readStream.schema(schema), table_path(tables_dir, name))


def load_lines(spark: SparkSession, tables_dir: str, min_partitions: int | None = None) -> DataFrame:
    """The landed feed lines of ``tables_dir``, spread over at least ``min_partitions`` tasks for parsing."""
    return spread(load_table(spark, tables_dir, "landed_frames"), min_partitions)


def load_records(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """The archived feed records of ``tables_dir`` with the fixed record schema.

    A stream reads them as they lie, without a shuffle.
    """
    return read_archive(spark, table_path(tables_dir, "feed_records"), streaming)


def load_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist table of ``tables_dir``, read as it is: it is small and only broadcast."""
    return spark.read.parquet(table_path(tables_dir, "watchlist"))
