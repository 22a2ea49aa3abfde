"""Show how the filters of a corpus interact, before their order is fixed.

Every document gets one bit per filter that it fails. Whether its text occurs under a smaller id is
found by a semi join of the table with itself; the other filters look at one text at a time. The
documents are then counted by combination of bits. Those few counts tell what each filter removes in
every order of the filters, so no order is ever run on the documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, split_hot_keys, stored
from tapeline.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
#: Most hashes of repeated texts that are broadcast; beyond it they are joined by a shuffle.
MOST_BROADCAST_HASHES = 1_000_000


def text_filters(text: Column) -> dict[str, Column]:
    """Filter letter -> whether a text fails it.

    A: under 100 words. B: fewer than 80% of the words are distinct, case-sensitively. C: over 10% of
    the characters are capitals A-Z. D: holds any of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeats(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``doc_id, text, hash, ...``) whose text also occurs under a smaller id.

    ``hashes`` holds the ``hash`` of every row. Only texts whose hash occurs twice are compared, each
    with one row per different text: the one with the smallest id. Rows without an id are no repeats.
    """
    counts = stored(hashes.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1"), "repeats")
    twice = texts.join(broadcast_if_small(counts.select("hash"), MOST_BROADCAST_HASHES), "hash", "left_semi")
    first = twice.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
    rows, first = split_hot_keys(twice, first, "hash", counts, F.col("doc_id"))
    rows, first = rows.alias("rows"), first.alias("first")
    same = [F.col(f"rows.{c}") == F.col(f"first.{c}") for c in ("hash", "key_part", "text")]
    return rows.join(first, [*same, F.col("first_id") < F.col("doc_id")], "left_semi").drop("key_part")


def filter_orders(spark: SparkSession, letters: str) -> DataFrame:
    """``filter_order, step, bit, before`` for every step of every order; ``before`` holds the bits of earlier steps."""
    rows = [
        ("".join(order), step + 1, 1 << letters.index(letter), sum(1 << letters.index(x) for x in order[:step]))
        for order in permutations(letters)
        for step, letter in enumerate(order)
    ]
    return spark.createDataFrame(rows, "filter_order string, step int, bit int, before int")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], repeat_filter: str = "E") -> DataFrame:
    """What each filter does at each step of each order of the filters, per ``lang`` of the documents.

    ``docs`` has ``doc_id, text, lang``, and ``filters`` maps letters to conditions on ``text``, true for a
    text that fails. ``repeat_filter`` names one filter more, failed by texts that also occur under a smaller
    id. ``labels`` has ``doc_id, quality, toxic``; a document is good or toxic if any of its labels is 1.

    Columns: ``part`` (the language), ``filter_order``, ``step``, and numbers of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail it, but went before), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (of those removed), and ``shapley``, what its filter removes summed over
    all orders. A null text is empty and a null language is the part ``''``. Rows that repeat an id all count;
    no other column of ``docs`` is used. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    letters = "".join([*filters, repeat_filter])
    bits = sum((fails.cast("int") * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = stored(texts.select("doc_id", "hash", "part", bits.alias("bits"), F.lit(1).alias("rows")), "filter_audit")

    same_text = repeats(texts, rows).select("doc_id", "hash", "part", F.lit(1 << len(filters)).alias("bits"), F.lit(0).alias("rows"))
    by_text = rows.union(same_text).groupBy("doc_id", "hash", "part").agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    known = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")])
    marks = [F.coalesce(c, F.lit(False)).alias(c) for c in ("quality", "toxic")]
    counts = by_text.join(known, "doc_id", "left").groupBy("part", "bits", *marks).agg(F.sum("rows").alias("rows"))

    # A step's effect depends on its filter and on which filters came before, not on their order.
    orders = F.broadcast(filter_orders(docs.sparkSession, letters))
    steps = [(1 << i, before) for i in range(len(letters)) for before in range(1 << len(letters)) if not before >> i & 1]
    step = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before")) for bit, before in steps]))
    cases = counts.withColumn("at", step).select("*", "at.*")

    def number(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)

    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    earlier = F.col("bits").bitwiseAND(F.col("before")) != 0
    effects = cases.groupBy("part", "bit", "before").agg(
        number(~fails & ~earlier, "kept"),
        number(fails & ~earlier, "removed"),
        number(fails & earlier, "redundant"),
        number(F.col("bits") == F.col("bit"), "unique_fails"),
        number(fails & ~earlier & F.col("quality"), "good_lost"),
        number(fails & ~earlier & F.col("toxic"), "toxic_lost"),
    )
    report = effects.join(orders, ["bit", "before"])
    report = report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit")))
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return report.select("part", "filter_order", "step", *numbers)


def filter_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of five filters on the documents of each language, at each step of all 120 orders."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit_filters(docs, labels, text_filters(F.col("text")))
