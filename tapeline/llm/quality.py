"""Document quality classifier on learned subword vectors.

Every word and every character n-gram of a word has a learned vector, found by hash. A word that
only repeats the one before it counts as a special feature instead. A document is the average of
the vectors of all its features, and a softmax over two classes gives its score. The model is small and trained with numpy where the job starts, on a bounded sample of labelled
documents; the features of the sample and all scores are computed on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import held_out, read_table, with_fields
from tapeline.llm.text import Words, batches, prefix_hashes, span_hashes

BUCKET_BITS = 17
GRAM_SIZES = (3, 4, 5)
#: Bucket of a word that repeats the word before it, and for how many features it counts.
REPEAT, REPEAT_WEIGHT = 0, 10


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words.

    Returns the buckets, the distinct word that each belongs to, and for every word in the texts
    which distinct word it is. The last one stands for any repetition of the word before.
    """
    _, chosen, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    again = np.zeros(len(which), bool)
    again[1:] = which[1:] == which[:-1]
    again[words.first[:-1][words.first[:-1] < len(which)]] = False
    which = np.where(again, len(chosen), which)
    length = words.ends[chosen] - words.starts[chosen]
    # Each word between two marks, so that n-grams tell its start and end from its middle.
    begin = np.concatenate(([0], np.cumsum(length + 2)))
    text = np.full(begin[-1], 1, np.uint8)
    owner = np.repeat(np.arange(len(chosen)), length)
    within = np.arange(len(owner)) - np.repeat(begin[:-1] - 2 * np.arange(len(chosen)), length)
    text[begin[owner] + 1 + within] = words.data[words.starts[chosen][owner] + within]
    sums = prefix_hashes(text)
    spans = [(begin[:-1], begin[1:], np.arange(len(chosen)))]
    position_owner = np.repeat(np.arange(len(chosen)), length + 2)
    for size in GRAM_SIZES:
        at = np.flatnonzero(np.arange(len(text)) + size < begin[position_owner + 1])
        spans.append((at, at + size, position_owner[at]))
    buckets = [span_hashes(sums, a, b) >> np.uint64(64 - BUCKET_BITS) for a, b, _ in spans]
    buckets.append(np.full(REPEAT_WEIGHT, REPEAT, np.uint64))
    owners = [*(s[2] for s in spans), np.full(REPEAT_WEIGHT, len(chosen))]
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), which


def document_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct feature buckets of each text with their share of all its features."""
    words = Words(data, offsets)
    buckets, owner, which = _word_features(words)
    order = np.argsort(owner, kind="stable")
    buckets, begin = buckets[order], np.searchsorted(owner[order], np.arange(owner.max() + 2))
    for a, b in zip(words.first[:-1], words.first[1:]):
        own, times = np.unique(which[a:b], return_counts=True)
        sizes = begin[own + 1] - begin[own]
        at = np.repeat(begin[own] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        ids, back = np.unique(buckets[at], return_inverse=True)
        share = np.bincount(back, np.repeat(times, sizes), minlength=len(ids))
        yield ids.astype(np.int32), (share / max(share.sum(), 1)).astype(np.float32)


@dataclass
class QualityModel:
    """Per feature bucket, what it adds to the log odds of class 1 when it fills a whole document."""

    evidence: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each text between 0 and 1. A text without words has the score of the bias."""
        words = Words(data, offsets)
        buckets, owner, which = _word_features(words)
        of_word = np.bincount(owner, self.evidence[buckets])[which]
        features = np.bincount(owner)[which]
        total = np.concatenate(([0.0], np.cumsum(of_word)))[words.first]
        count = np.concatenate(([0], np.cumsum(features)))[words.first]
        odds = np.diff(total) / np.maximum(np.diff(count), 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(
    documents: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    dim: int = 4,
    epochs: int = 6,
    rate: float = 0.1,
    batch: int = 16,
    least: int = 10,
    seed: int = 1,
) -> QualityModel:
    """Train feature vectors and the softmax together by stochastic gradient descent.

    Steps are scaled by the running size of each feature's gradients, so rare features learn too.
    Features of fewer than ``least`` documents keep a zero vector, so none is learned by heart.
    """
    random = np.random.default_rng(seed)
    in_docs = np.bincount(np.concatenate([*(ids for ids, _ in documents), np.zeros(0, np.int32)]), minlength=1 << BUCKET_BITS)
    known = np.flatnonzero(in_docs >= least)
    place = np.zeros(1 << BUCKET_BITS, np.int32)
    place[known] = np.arange(len(known))
    documents = [(place[ids[keep]], share[keep]) for ids, share in documents for keep in [in_docs[ids] >= least]]
    vectors = random.uniform(-0.1, 0.1, (len(known), dim))
    output, bias = random.normal(0, 0.5, (dim, 2)), np.zeros(2)
    seen_v, seen_o, seen_b = np.full(len(known), 1e-6), np.full((dim, 2), 1e-2), np.full(2, 1e-2)
    for epoch in range(epochs if len(labels) else 0):
        step = rate * (1 - epoch / epochs)
        order = random.permutation(len(labels))
        for k in range(0, len(order), batch):
            own = order[k : k + batch]
            ids, back = np.unique(np.concatenate([documents[i][0] for i in own]), return_inverse=True)
            shares = np.zeros((len(own), len(ids)))
            shares[np.repeat(np.arange(len(own)), [len(documents[i][0]) for i in own]), back] = np.concatenate(
                [documents[i][1] for i in own]
            )
            hidden = shares @ vectors[ids]
            odds = hidden @ output + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            wrong = odds / odds.sum(1, keepdims=True)
            wrong[np.arange(len(own)), labels[own]] -= 1
            pull = shares.T @ (wrong @ output.T)
            for value, seen, change in ((output, seen_o, hidden.T @ wrong), (bias, seen_b, wrong.sum(0))):
                seen += change**2
                value -= step * change / np.sqrt(seen)
            seen_v[ids] += (pull**2).mean(1)
            vectors[ids] -= step * pull / np.sqrt(seen_v[ids])[:, None]
    evidence = np.zeros(1 << BUCKET_BITS, np.float32)
    evidence[known] = vectors @ (output[:, 1] - output[:, 0])
    return QualityModel(evidence, float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample: int = 2500, **options) -> QualityModel:
    """Fit on at most ``sample`` documents of ``labels`` (``doc_id, label`` with label 0 or 1).

    The sample is the rows with the smallest id hashes. Rows with a null id or label are not used;
    without any labelled document every score is 0.5.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [x for _, _, data, offsets in batches(batch["text"]) for x in document_features(data, offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch["label"].cast(pa.int32()), *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))],
                ["label", "ids", "share"],
            )

    rows = docs.join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = rows.mapInArrow(features, "label int, ids binary, share binary").toPandas()
    rows = rows.sort_values(["ids", "share", "label"], ignore_index=True)  # the same order on every run
    pairs = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(rows.ids, rows.share)]
    return fit(pairs, rows.label.to_numpy(np.int64), **options)


def with_score(docs: DataFrame, model) -> DataFrame:
    """``docs`` with ``score``; a null text counts as empty. Other columns pass through untouched;
    a ``score`` that ``docs`` already has is replaced.

    ``model`` has a ``score(data, offsets)`` method that works on runs of whole texts.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [shared.value.score(data, offsets) for _, _, data, offsets in batches(batch.column(0))]
            scores = pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*batch.schema.names[1:], "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns]
    texts = docs.select(F.col("text").alias("text to score"), *kept)
    return texts.mapInArrow(score, with_fields(docs.schema, "score double"))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, label`` of the labelled documents that are not held out."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(column).alias("label"))


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, training_labels(read_table(spark, tables_dir, "labels"), "quality"))
    scored = with_score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
