"""Readers of raw feed frames landed as text: one frame per line.

The feed socket delivers frames that nobody has parsed yet.  Landed as
newline-delimited files they are read line by line, unchanged; a stream over
the landing folder picks up new files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BOM = "﻿"


def number_lines(lines: DataFrame, file_col: str = "_file", block_col: str = "_block") -> DataFrame:
    """Number the lines of a line-per-row table read from text files: ``file_name, line_no, value``.

    ``lines`` must come straight from a text scan, with each row's file and
    the start offset of its input split.  Rows of one split arrive in file
    order, so a row's number is the count of lines in the file's earlier
    splits plus its place in its own split.  Only one row per split is
    aggregated and windowed per file; the lines themselves are never grouped
    by file, so a large file is read and numbered by many tasks.
    """
    with_id = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = with_id.groupBy(file_col, block_col).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = with_id.join(starts, [file_col, block_col])
    line = F.col("value")
    return numbered.select(
        F.col(file_col).alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.when(line.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(line).alias("value"),
    )


def frame_scan(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed feed lines as ``file_name, line_no, value``.

    ``file_name`` is the source file's URI and ``line_no`` the 1-based line
    number.  Lines are kept exactly, blank ones included, without their line
    break (``\n``, or ``\r\n``).  A table read splits large files like any
    text scan and numbers lines with ``number_lines``.  A stream picks up new
    files as they land (``max_files_per_trigger`` bounds each micro-batch) and
    reads each landed file whole to number its lines, landing files being a
    few thousand lines.
    """
    if not streaming:
        raw = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path)
        return number_lines(
            raw.select(
                "value",
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"),
            )
        )
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("_content"))
    content = F.col("_content")
    parts = F.split(content, "\n", -1)
    lines = F.when(content.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = files.select("file_name", F.posexplode(lines).alias("_index", "_line"))
    line = F.col("_line")
    return exploded.select(
        "file_name",
        (F.col("_index") + 1).cast("int").alias("line_no"),
        F.when(line.endswith("\r"), F.expr("substring(_line, 1, length(_line) - 1)")).otherwise(line).alias("value"),
    )


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines with their file and input split, to number per micro-batch.

    Each micro-batch holds whole files, so ``number_lines`` applied to a batch
    gives the same numbers as a table read, while large files are still
    split across tasks.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def strip_bom(text: Column | str) -> Column:
    """Text without one U+FEFF at its very start, as some files begin with a byte order mark."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.startswith(_BOM), F.substring(t, F.lit(2), F.length(t))).otherwise(t)
