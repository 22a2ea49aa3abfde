"""Prepare a text corpus: filter, de-duplicate, mix and pack it in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, in the columns of
``documents``; the last returns the packed pieces. ``run`` writes the result of each stage as
Parquet in the shared work folder and reads it again for the next, so a lost executor costs no more
than the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import mixing, near_duplicates, packing, quality, repeated_text
from tapeline.llm.common import read_table, stored


def _own_names(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with names that no operator uses for all but ``doc_id`` and ``text``, and the way back."""
    names = {c: c if c in ("doc_id", "text") else f"own {c}" for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(old) for old, new in names.items()]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier finds more likely bad than good."""
    labels = quality.training_labels(read_table(spark, tables_dir, "labels"), "quality")
    model = quality.train(docs.select("doc_id", "text"), labels)
    renamed, columns = _own_names(docs)
    return quality.with_score(renamed, model).where("score >= 0.5").select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, and repeated rows once.

    Rows repeat when id and text are equal. Left in, they would be each other's repeated text.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = docs.join(groups.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
    known = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    return known.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; documents left without words go."""
    renamed, columns = _own_names(docs)
    cut = repeated_text.remove_repeats(renamed)
    # A cut can leave some bytes of a character; those are no text.
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).where((F.col("n_removed") == 0) | F.col("text").rlike(mixing.WORD)).select(columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 3, 1, 2 in turn."""
    return mixing.mixed_documents(docs, [3, 1, 2])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 words."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_text),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
