"""Mix the sources of a corpus to target weights without sorting documents.

Every document has a fixed hash. A source that should give ``c`` whole copies and a fraction more
takes ``c`` copies of every document and one more of those whose hash lies below a threshold. The
threshold comes from histograms: words summed by source and hash bucket show in which bucket the
budget ends, and only that bucket is split again by the next bits of the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that one histogram resolves, and how often the last bucket is split.
BUCKET_BITS, LEVELS = 12, 3


def source_targets(sizes: DataFrame, weights: list[float], total: float, most_copies: float) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size``.

    Sources, in code point order with null last, take the weights in turn and share ``total`` times
    all words. A target stops at ``most_copies`` times its source's size, and the excess goes to the
    others by weight: the targets are ``min(limit, level * weight)`` for one common level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    # Sources reach their limits in the order of limit per weight. The level is set by the first
    # source that stays below its own: what the limits before it leave, by the weights from it on.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(total))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("place", F.row_number().over(fill)).withColumn(
        "level",
        (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    )
    below = F.col("level") * F.col("weight") < F.col("most")
    rows = rows.withColumn("level", F.min(F.when(below, F.struct("place", "level"))).over(everything)["level"])
    target = F.when(F.col("level").isNull(), F.col("most")).otherwise(
        F.least("most", F.col("level") * F.col("weight"))
    )
    return rows.select("source", "source_size", target.alias("target"))


def _bucket(level: int) -> Column:
    """The bits of the hash that the histogram of ``level`` counts by."""
    shift = 64 - BUCKET_BITS * (level + 1)
    return F.shiftrightunsigned("hash", shift).bitwiseAND((1 << BUCKET_BITS) - 1)


def _hash(seed: int) -> Column:
    """The fixed hash of a document."""
    return F.xxhash64(F.lit(seed), "doc_id")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id, source, size, hash`` of every document, written once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    return stored(docs.select("doc_id", "source", size, _hash(seed).alias("hash")), "mix_sizes")


def _plan(rows: DataFrame, weights: list[float], total: float, most_copies: float) -> DataFrame:
    """What the mix takes of each source: ``whole`` copies, and one more of hashes below ``edge``."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, total, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = stored(plan.withColumn("edge", F.lit(0).cast("long")), "mix_plan")

    for level in range(LEVELS):
        # Only rows whose leading bits equal the edge found so far can still be on either side.
        inside = rows.join(plan.select(F.col("source").alias("s"), "edge"), F.col("source").eqNullSafe(F.col("s")))
        if level:
            inside = inside.where(F.shiftrightunsigned("hash", 64 - BUCKET_BITS * level) == F.col("edge"))
        bars = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket")
        bars = bars.withColumn("below", F.sum("words").over(upto) - F.col("words"))
        reached = bars.join(plan.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s")))
        reached = reached.where(F.col("below") <= F.col("left")).groupBy("source").agg(
            F.max(F.struct("bucket", "below")).alias("last")
        )
        step = plan.join(reached.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
        plan = stored(
            step.select(
                "source",
                "source_size",
                "target",
                "whole",
                (F.col("left") - F.coalesce("last.below", F.lit(0))).alias("left"),
                (F.shiftleft("edge", BUCKET_BITS) + F.coalesce("last.bucket", F.lit(0))).alias("edge"),
            ),
            "mix_plan",
        )
    return plan


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows``, which have ``source`` and ``hash``, with their source's plan and ``copies``, how often each is taken."""
    below = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS) < F.col("edge")
    joined = rows.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    return joined.withColumn("copies", F.col("whole") + below.cast("int"))


def mix_sources(
    docs: DataFrame, weights: list[float], total: float = 1.5, most_copies: float = 2.0, seed: int = 17
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every document.

    ``size`` is the number of words, 0 for a null text. ``copies`` says how often the mix takes the
    document. The copies depend only on ``doc_id``, ``seed`` and the histograms, so reruns agree;
    rows that repeat a ``doc_id`` or have none are taken alike. An empty table gives an empty mix.
    """
    rows = _sized(docs, seed)
    plan = _plan(rows, weights, total, most_copies)
    return _copies(rows, plan).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(
    docs: DataFrame, weights: list[float], total: float = 1.5, most_copies: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it, in their own columns.

    The plan of a source is all that a document needs, so the texts aren't shuffled.
    """
    plan = _plan(_sized(docs, seed), weights, total, most_copies)
    whole_rows = docs.select("source", _hash(seed).alias("hash"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    taken = _copies(whole_rows, plan).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 3, 1, 2 in turn and share 150% of all words."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), [3, 1, 2])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
