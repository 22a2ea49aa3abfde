"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.session import new_work_dir


#: Whether Spark removes the shuffle files of a query as soon as the query ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Cuts the lineage: what follows reads files that outlive any executor. Nothing needs the shuffle
    files of the write any more, so they go when it ends. Otherwise they stay until the driver
    collects its garbage, and those of many steps fill the disks.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, job)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_fields(schema: T.StructType, more: str) -> T.StructType:
    """``schema`` followed by the columns that a DDL string names."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(more).fields])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids, chosen by checksum."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def total_bytes(docs: DataFrame) -> int:
    """Bytes of all texts, to size the shards of a shuffle."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, counts: DataFrame, deal_by: Column, most_hot: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Add ``key_part`` to both sides of a join, so that joining on ``key`` and ``key_part`` splits frequent keys.

    ``counts`` has ``key`` and ``copies``, the number of ``rows`` with that key. A key that holds more than
    one row in ``most_hot`` is dealt by ``deal_by`` to parts of about that share, and its rows of ``table``
    are repeated for each part. Such keys are fewer than ``most_hot``, whatever the size of the input, so
    they are broadcast.
    """
    share = max((counts.agg(F.sum("copies")).first()[0] or 0) / most_hot, 1)
    hot = counts.where(F.col("copies") > share).select(
        F.col(key).alias("hot key"), F.ceil(F.col("copies") / share).cast("int").alias("parts")
    )
    parts = F.coalesce("parts", F.lit(1))

    def with_parts(side: DataFrame, part: Column) -> DataFrame:
        return side.join(F.broadcast(hot), F.col(key) == F.col("hot key"), "left").select(*side.columns, part.alias("key_part"))

    dealt = with_parts(rows, F.pmod(F.xxhash64(deal_by), parts).cast("int"))
    return dealt, with_parts(table, F.explode(F.sequence(F.lit(0), parts - 1)))
