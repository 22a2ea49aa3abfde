"""Readers of log records: a Kafka topic or an archive of the same columns.

Both give Spark's Kafka record layout (``key, value, topic, partition, offset,
timestamp, timestampType``), as a table or as a stream, so every job downstream
is the same code for either source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapeline.schemas import RECORD_COLUMNS, RECORD_SCHEMA


# Bytes of new files that one micro-batch of a file stream takes at most, unless the caller sets a bound.
BATCH_BYTES = 1 << 30


def stream_files(reader: DataStreamReader, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream one file or a folder of files from any path that Spark can read.

    A stream source takes a folder or a pattern, so the path goes in as a pattern
    that matches it alone.  A backlog runs in several micro-batches of bounded size.
    """
    options = dict(options or {})
    if not {"maxfilespertrigger", "maxbytespertrigger"} & {name.lower() for name in options}:
        options["maxBytesPerTrigger"] = str(BATCH_BYTES)
    path = path.rstrip("/")
    return reader.format(fmt).options(**options).load(f"{path[:-1]}[{path[-1]}]")


def read_archive(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read archived records (files with the record schema) as a table or a stream.

    The fixed record schema is applied on read; extra columns in the files are
    ignored.  ``options`` go to the reader, e.g. ``maxFilesPerTrigger`` to
    set the size of each micro-batch (``BATCH_BYTES`` otherwise).  A table read is spread over at
    least ``min_partitions`` tasks (see ``spread``); a stream is spread to
    ``min_partitions`` tasks per micro-batch only when it is given, for
    sources that land few large files.
    """
    if streaming:
        records = stream_files(spark.readStream.schema(RECORD_SCHEMA), path, fmt, options).select(*RECORD_COLUMNS)
        # A stream's split count is only known per micro-batch; spread when asked.
        return records.repartition(min_partitions) if min_partitions else records
    records = spark.read.format(fmt).schema(RECORD_SCHEMA).options(**(options or {})).load(path).select(*RECORD_COLUMNS)
    return spread(records, min_partitions)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table over at least ``min_partitions`` tasks when its scan yields fewer.

    Parsing payloads is the CPU-heavy step and runs in the scan's tasks.  A
    few large, unsplittable files (one row group each) would leave most cores
    idle, so such a scan is spread round-robin first, like Kafka's
    ``minPartitions``.  A large input already has more splits than cores and
    is returned unchanged, without a shuffle.  The default is the cluster's
    default parallelism.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all partitions of one Kafka topic as raw records.

    ``starting_offsets`` is ``earliest``, ``latest`` (streams only) or Kafka's
    JSON form of per-partition offsets.  A stream restarted from a checkpoint
    resumes from the checkpoint instead.  Needs the
    ``spark-sql-kafka-0-10`` connector on the classpath.
    """
    base = spark.readStream if streaming else spark.read
    reader = (
        base.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def topic_scan(
    spark: SparkSession,
    source: Mapping[str, str] | str,
    streaming: bool = False,
) -> DataFrame:
    """Read one topic's records from a Kafka source or a record archive.

    ``source`` is an archive path, or a mapping with ``format`` (``kafka`` or a
    file format), plus ``path`` for files or ``bootstrap_servers`` and
    ``topic`` for Kafka; other keys are reader options.
    """
    if isinstance(source, str):
        return read_archive(spark, source, streaming)
    src = dict(source)
    fmt = src.pop("format", "parquet")
    if fmt == "kafka":
        servers = src.pop("bootstrap_servers")
        topic = src.pop("topic")
        start = src.pop("startingOffsets", "earliest")
        return read_kafka(spark, servers, topic, streaming, start, src)
    path = src.pop("path")
    return read_archive(spark, path, streaming, fmt, src)
