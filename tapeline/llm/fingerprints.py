"""SimHash fingerprints of documents, and a search for all fingerprints that differ in few bits.

The distinct words of a text vote on 256 bits by the signs of their hashes, so texts that share much of
their weight get fingerprints that agree in most bits. Two fingerprints that differ in at most 7 bits
agree on at least one of eight blocks of 32 bits: eight tables, each keyed by another block, bring
together all that have to be compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, split_hot_keys, stored, total_bytes
from tapeline.llm.text import LOWER, Words, batches, mix
from tapeline.operators.joins import broadcast_if_small

BITS = 256
#: Bytes of text in one range of neighbouring documents.
RANGE_BYTES = 16 << 20
#: Words whose votes are counted at once.
VOTES_AT_ONCE = 1 << 13


def simhash(texts: pa.Array) -> np.ndarray:
    """Fingerprints of texts, one row of ``BITS / 8`` bytes each; zeros for a text without words.

    A-Z count as lower case. A word weighs its length in bytes times ``1 + ln(count)``: frequent words are
    mostly short, and a word that a text repeats should not outvote the others. Weights are whole numbers,
    so equal texts get equal fingerprints wherever they are computed.
    """
    found = np.zeros((len(texts), BITS // 8), np.uint8)
    for first, last, data, offsets in batches(texts):
        words = Words(np.take(LOWER, data), offsets)
        row = np.repeat(np.arange(last - first), np.diff(words.first))
        order = np.lexsort((words.hashes, row))
        row, hashes, length = row[order], words.hashes[order], (words.ends - words.starts)[order]
        new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)]))
        count = np.diff(np.append(new, len(row)))
        row, hashes = row[new], hashes[new]
        weight = np.rint(16 * np.minimum(length[new], 64) * (1 + np.log(count))).astype(np.int32)
        votes = np.zeros((last - first, BITS), np.int64)
        for at in range(0, len(row), VOTES_AT_ONCE):
            part = slice(at, at + VOTES_AT_ONCE)
            seeds = np.arange(BITS // 64, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            signs = np.unpackbits(mix(hashes[part, None] + seeds).view(np.uint8), axis=1)
            texts_here, start = np.unique(row[part], return_index=True)
            yes = np.add.reduceat(signs * weight[part, None], start, dtype=np.int64)
            votes[texts_here] += 2 * yes - np.add.reduceat(weight[part], start, dtype=np.int64)[:, None]
        found[first:last] = np.packbits(votes > 0, axis=1)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of fingerprints."""
    return 1 - np.bitwise_count(a ^ b).sum(1) / BITS


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, and how it stands up to an edit of half the text.

    ``docs`` has ``doc_id, text``; a null text is empty. Columns: ``doc_id``, ``n_chars``, ``edited_sha256`` and
    ``edited_fingerprint`` of the text edited with the next document's (see ``edited``), ``fingerprint``, and the
    likeness of ``fingerprint`` to the edited text's (``near_edited``) and to the next document's (``near_next``).
    The next document is the one with the next larger id, after the last the first. Rows that share an id
    follow each other by text, and rows without an id come last.

    Documents are dealt to ranges of neighbouring ids. The first one of each range also goes to the range
    before, where it is the last one's next.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = total_bytes(docs) // RANGE_BYTES + 1
    by_range = ids.select("id").repartitionByRange(ranges, "id").groupBy(F.spark_partition_id()).agg(F.min("id"))
    starts = np.array(sorted(row[1] for row in by_range.collect()), np.int64)  # one number a range

    @F.pandas_udf("array<int>")
    def ranges_of(id: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, id, "right") - 1
        begins = starts[own] == id.to_numpy()
        return pd.Series([[a, (a - 1) % len(starts)] if b else [a] for a, b in zip(own.tolist(), begins)])

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["borrowed"].to_pylist(), table["id"].to_pylist(), table["text"].to_pylist(), table["doc_id"].to_pylist()),
                      key=lambda row: row[:3])
        n = sum(not row[0] for row in rows)
        texts = [row[2] for row in rows[: n + 1]]
        changed = [edited(*pair) for pair in zip(texts, texts[1:])]
        own, new = simhash(pa.array(texts, pa.large_string())), simhash(pa.array(changed, pa.large_string()))
        return pa.table({
            "doc_id": pa.array([row[3] for row in rows[:n]], pa.int64()),
            "n_chars": pa.array([len(text) for text in texts[:n]], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in changed],
            "fingerprint": pa.array([row.tobytes() for row in own[:n]], pa.binary()),
            "edited_fingerprint": pa.array([row.tobytes() for row in new], pa.binary()),
            "near_edited": likeness(own[:n], new),
            "near_next": likeness(own[:n], own[1:]),
        })

    dealt = ids.select("*", F.posexplode(ranges_of("id")).alias("borrowed", "range"))
    return dealt.groupBy("range").applyInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary,"
        " near_edited double, near_next double",
    )


def _pairs(ends: np.ndarray, at_once: int = 1 << 20):
    """All pairs of rows in the same run, in blocks; ``ends`` holds the end of each row's run."""
    partners = ends - np.arange(len(ends)) - 1
    total = np.cumsum(partners)
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(total, total[first] - partners[first] + at_once, "right")))
        count = partners[first:last]
        left = np.repeat(np.arange(first, last), count)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        first = last


def count_near(fingerprints: DataFrame, radius: int = 7, block_rows: int = 4096, group_rows: int = 100_000) -> DataFrame:
    """``fingerprint, copies, n_near`` for each different value of ``fingerprints`` (a binary column).

    ``copies`` rows have the value and ``n_near`` other rows one that differs from it in at most ``radius`` bits,
    equal ones included. ``radius`` is below the number of blocks, ``BITS / 32``. Nulls are left out.

    Each value goes to one table per block of 32 bits, under that block. A block value that many fingerprints
    share is compared in pairs of parts of about ``block_rows``, so no task holds all of them.
    """
    tables = BITS // 32
    if radius >= tables:
        raise ValueError(f"a radius of {radius} needs more than {tables} blocks")
    values = fingerprints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count("*").alias("copies"))
    values = stored(values, "fingerprints")
    blocks = F.array(*[F.substring("fingerprint", 4 * i + 1, 4) for i in range(tables)])
    members = values.select("*", F.posexplode(blocks).alias("table", "block"))
    shared = members.groupBy("table", "block").agg(F.count("*").alias("n")).where(F.col("n") > block_rows)
    shared = shared.select("table", "block", F.ceil(F.col("n") / block_rows).cast("int").alias("parts"))
    members = members.join(broadcast_if_small(stored(shared, "fingerprints"), 1_000_000), ["table", "block"], "left")
    parts = F.coalesce("parts", F.lit(1))
    members = members.withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    groups = values.count() * tables // group_rows + 1
    members = members.select(
        "fingerprint", "copies", "table", "part", (low != high).alias("across"),
        F.xxhash64("table", "block", low, high).alias("run"),
    ).withColumn("group", F.pmod("run", F.lit(groups)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("run")
        run, copies, where = (table[c].to_numpy() for c in ("run", "copies", "table"))
        part, across = table["part"].to_numpy(), table["across"].to_numpy()
        bits = np.frombuffer(b"".join(table["fingerprint"].to_pylist()), np.uint32).reshape(len(table), tables)
        near = np.zeros(len(table), np.int64)
        for a, b in _pairs(np.searchsorted(run, run, "right")):
            differ = bits[a] ^ bits[b]
            # A pair counts in the first table in which it meets, and parts that meet others only across.
            met = (where[a] == where[b]) & ((differ == 0).argmax(1) == where[a]) & ~(across[a] & (part[a] == part[b]))
            close = met & (np.bitwise_count(differ).sum(1) <= radius)
            np.add.at(near, a[close], copies[b[close]])
            np.add.at(near, b[close], copies[a[close]])
        some = np.flatnonzero(near)
        return pa.table({"fingerprint": table["fingerprint"].take(pa.array(some)), "near": near[some]})

    found = members.groupBy("group").applyInArrow(compare, "fingerprint binary, near bigint")
    near = found.groupBy("fingerprint").agg(F.sum("near").alias("near"))
    n_near = F.coalesce("near", F.lit(0)) + F.col("copies") - 1
    return values.join(near, "fingerprint", "left").select("fingerprint", "copies", n_near.alias("n_near"))


def fingerprints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, its likeness to an edited text and how many others lie within 7 bits."""
    docs = stored(fingerprint_documents(read_table(spark, tables_dir, "documents")), "fingerprints")
    near = stored(count_near(docs), "fingerprints")
    rows, near = split_hot_keys(docs, near, "fingerprint", near, F.col("doc_id"))
    found = rows.join(near, ["fingerprint", "key_part"])
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"), F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited", "near_next", "n_near",
    )
