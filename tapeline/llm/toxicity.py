"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Filters of several widths slide over the words of a text, each keeps its strongest response
anywhere in the text, and a logistic output weighs those responses. The network is trained with
numpy on a bounded sample; whole texts of any length are scored on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import held_out, read_table, stored
from tapeline.llm.quality import training_labels, with_score
from tapeline.llm.text import LOWER, Words, batches

WIDTHS = (1, 2, 3)
#: Words are told apart by so many bits of their hash.
SLOT_BITS = 24

#: Lower case, with ASCII punctuation read as white space.
PLAIN = LOWER.copy()
PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot of every word and the index of the first word of each text."""
    words = Words(np.take(PLAIN, data), offsets)
    return (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32), words.first


@dataclass
class ToxicityModel:
    """``slots`` are the words with an embedding of their own; row 0 of ``vectors`` is any other word."""

    slots: np.ndarray
    vectors: np.ndarray
    filters: dict[int, np.ndarray]  # by width: position, dimension, filter
    shifts: dict[int, np.ndarray]
    output: np.ndarray
    bias: float

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "tables"}

    def _tables(self) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Embedding row of every slot, and each embedding's response to every filter position."""
        if not hasattr(self, "tables"):
            rows = np.zeros(1 << SLOT_BITS, np.uint16)
            rows[self.slots] = np.arange(1, len(self.slots) + 1)
            self.tables = rows, {w: np.einsum("vd,pdf->pvf", self.vectors, k) for w, k in self.filters.items()}
        return self.tables

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each text between 0 and 1. A text without words has empty responses."""
        slots, first = word_slots(data, offsets)
        rows, responses = self._tables()
        ids, starts = pad(rows[slots], first)
        pooled = np.concatenate(
            [
                np.maximum(
                    np.maximum.reduceat(own_windows(sum(part[p][ids[p : len(ids) - w + 1 + p]] for p in range(w)), starts, w), starts)
                    + self.shifts[w],
                    0,
                )
                for w, part in responses.items()
            ],
            axis=1,
        )
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -50, 50)))


def pad(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put as many blanks behind each text as the widest filter has positions.

    Returns the ids and the start of each text. Every text has a window of blanks alone.
    """
    gap = max(WIDTHS)
    own = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.zeros(len(ids) + gap * (len(first) - 1), ids.dtype)
    out[np.arange(len(ids)) + gap * own] = ids
    return out, first[:-1] + gap * np.arange(len(first) - 1)


def own_windows(response: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """``response`` without the windows of ``width`` words that reach into the next text."""
    for back in range(1, width):
        response[starts[1:] - back] = -np.inf
    return response


def fit(
    texts: list[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    dim: int = 8,
    n_filters: int = 8,
    epochs: int = 20,
    rate: float = 0.1,
    batch: int = 32,
    least: int = 4,
    dropped: float = 0.7,
    seed: int = 1,
) -> ToxicityModel:
    """Train on word slots by stochastic gradient descent with steps scaled per parameter.

    Words in fewer than ``least`` texts share one fixed blank embedding, and in each pass every word
    is blanked with chance ``dropped``, so that no text is learned by heart.
    """
    random = np.random.default_rng(seed)
    slots, seen_in = np.unique(np.concatenate([*map(np.unique, texts), np.zeros(0, np.int32)]), return_counts=True)
    order = np.argsort(-seen_in, kind="stable")[: np.iinfo(np.uint16).max - 1]
    slots = np.sort(slots[order][seen_in[order] >= least])
    table = np.zeros(1 << SLOT_BITS, np.uint16)
    table[slots] = np.arange(1, len(slots) + 1)
    texts = [table[t] for t in texts]

    p = {"vectors": random.normal(0, 0.3, (len(slots) + 1, dim)), "output": random.normal(0, 0.3, n_filters * len(WIDTHS))}
    p["vectors"][0] = 0
    p |= {w: random.normal(0, 0.3, (w, dim, n_filters)) for w in WIDTHS}
    p |= {-w: np.zeros(n_filters) for w in WIDTHS}
    p["bias"] = np.zeros(1)
    seen = {k: np.full_like(v, 1e-3) for k, v in p.items()}
    for epoch in range(epochs if len(labels) else 0):
        shuffled = random.permutation(len(labels))
        for k in range(0, len(shuffled), batch):
            own = shuffled[k : k + batch]
            first = np.concatenate(([0], np.cumsum([len(texts[i]) for i in own])))
            ids = np.concatenate([texts[i] for i in own])
            ids, starts = pad(ids * (random.random(len(ids)) >= dropped), first)
            change = {name: np.zeros_like(v) for name, v in p.items()}
            embedded, pooled, where = p["vectors"][ids], [], {}
            for w in WIDTHS:
                n = len(ids) - w + 1
                response = own_windows(sum(embedded[j : n + j] @ p[w][j] for j in range(w)), starts, w)
                best = np.maximum.reduceat(response, starts)
                row = np.repeat(np.arange(len(own)), np.diff(np.append(starts, n)))
                # The first place of each text where a filter responds most strongly.
                at = [np.flatnonzero(response[:, f] == best[row, f]) for f in range(n_filters)]
                where[w] = np.stack([x[np.searchsorted(x, starts)] for x in at], 1)
                pooled.append(np.maximum(best + p[-w], 0))
            pooled = np.concatenate(pooled, 1)
            odds = pooled @ p["output"] + p["bias"]
            wrong = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels[own]) * weights[own] / len(own)
            change["output"], change["bias"] = pooled.T @ wrong, wrong.sum(keepdims=True)
            pull = np.outer(wrong, p["output"]) * (pooled > 0)
            for i, w in enumerate(WIDTHS):
                part = pull[:, i * n_filters : (i + 1) * n_filters]
                change[-w] = part.sum(0)
                for j in range(w):
                    at = ids[where[w] + j]
                    change[w][j] = np.einsum("bf,bfd->df", part, p["vectors"][at])
                    np.add.at(change["vectors"], at, part[:, :, None] * p[w][j].T[None])
            change["vectors"][0] = 0
            for name, value in p.items():
                seen[name] += change[name] ** 2
                value -= rate * change[name] / np.sqrt(seen[name])
    return ToxicityModel(
        slots,
        p["vectors"].astype(np.float32),
        {w: p[w].astype(np.float32) for w in WIDTHS},
        {w: p[-w].astype(np.float32) for w in WIDTHS},
        p["output"],
        float(p["bias"][0]),
    )


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, longest: int = 100_000, **options) -> ToxicityModel:
    """Fit on at most ``sample`` documents of each class of ``labels`` (``doc_id, label`` with 0 or 1).

    The sample is the rows with the smallest id hashes, less those of over ``longest`` bytes; it is
    weighted so that the classes count as often as in all labels. Rows with a null id or label are
    not used.
    """
    usable = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    totals = {row.label: row["count"] for row in usable.groupBy("label").count().collect()}
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = chosen[0].union(chosen[1])

    def slots(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for _, _, data, offsets in batches(batch["text"]):
                ids, first = word_slots(data, offsets)
                found += [ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch["label"].cast(pa.int32()), pa.array(found, pa.binary())], ["label", "words"])

    rows = docs.join(F.broadcast(chosen), "doc_id").where(F.octet_length("text") <= longest).select("label", "text")
    rows = rows.mapInArrow(slots, "label int, words binary").toPandas().sort_values(["words", "label"], ignore_index=True)
    weight = {k: totals[k] / n for k, n in rows.label.value_counts().items()}
    weights = rows.label.map(weight).to_numpy(np.float64)
    weights /= weights.mean() if len(weights) else 1
    return fit([np.frombuffer(w, np.int32) for w in rows.words], rows.label.to_numpy(np.int64), weights, **options)


def language_thresholds(scored: DataFrame, labels: DataFrame, steps: int = 100) -> DataFrame:
    """``lang, threshold``: per language, the score from which marking documents has the best F1.

    ``scored`` has ``doc_id, lang, score``. Languages without a labelled toxic document get none.
    """
    rows = scored.join(labels, "doc_id").groupBy("lang", F.floor(F.col("score") * steps).alias("bin"))
    rows = rows.agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    # A document marked at one bin is marked at all lower ones, so each bin counts for every threshold up to it.
    rows = rows.withColumn("at", F.explode(F.expr("sequence(0L, bin)"))).groupBy("lang", "at")
    rows = rows.agg(F.sum("toxic").alias("hits"), F.sum("n").alias("marked"))
    all_toxic = rows.where("at = 0").select("lang", F.col("hits").alias("all_toxic"))
    rows = rows.join(all_toxic, "lang").where("all_toxic > 0")
    f1 = 2 * F.col("hits") / (F.col("marked") + F.col("all_toxic"))
    return rows.groupBy("lang").agg((F.max_by("at", F.struct(f1, "at")) / steps).alias("threshold"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the mark at a fixed and at its language's threshold."""
    docs = read_table(spark, tables_dir, "documents")
    labels = training_labels(read_table(spark, tables_dir, "labels"), "toxic")
    model = train(docs.select("doc_id", "text"), labels)
    scored = stored(with_score(docs.select("doc_id", "lang", "text"), model).drop("text"), "toxicity")
    limits = language_thresholds(scored, labels)
    marked = scored.join(limits, "lang", "left")
    return marked.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False)).alias("toxic_in_language"),
    )
