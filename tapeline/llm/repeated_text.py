"""Exact removal of repeated passages with suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts somewhere else in the
corpus. Sorting all suffixes of a corpus at once is neither possible in a task nor needed:

1. Every window of ``length`` bytes has an anchor, the k-gram in it with the smallest hash. Equal
   windows have equal anchors at the same place, so only windows that share an anchor can be equal.
   Consecutive windows with one anchor form a run (`find_runs`).
2. Runs are dealt by anchor. Anchors that occur once are done. Runs of equal bytes repeat each other
   and are kept once (`compare_runs`).
3. The remaining runs of each anchor, which differ somewhere, are compared by a suffix array of
   their texts. Only suffixes not larger than their successor are sorted; the others follow from them
   in one scan over the buckets. Neighbours in the array with a common prefix of ``length`` bytes
   are repeats (`suffix_order`, `repeated_starts`).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, stored, total_bytes, with_fields
from tapeline.llm.text import batches, prefix_hashes, span_hashes

#: Bytes of text whose runs are compared in one group of a shuffle.
SHARD_BYTES = 32 << 20
#: Bytes of text that one suffix array covers, when anchors are rare enough.
ARRAY_BYTES = 1 << 20
#: With more runs than this, an anchor's windows are split by their distance from the anchor, into
#: parts of at most SPLIT windows, and by the bytes that all windows of a part have.
MOST_RUNS, SPLIT = 2000, 8
#: Windows that the runs of an anchor may bring together in one part; for more runs, parts are smaller.
PART_WINDOWS = 400_000

RUN = np.dtype([("hash", "<u8"), ("digest", "<u8"), ("start", "<i4"), ("more", "<i2"), ("lead", "<i2"), ("row", "<i4")])


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Runs of windows with one anchor: anchor hash, digest of the run's bytes, its first window's
    start in its text, how many windows follow, the anchor's distance from the start, and the text."""
    gram = min(32, length)
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, RUN)
    sums = prefix_hashes(data)
    at = np.arange(len(data) - gram + 1)
    hashes = span_hashes(sums, at, at + gram)
    # The place fills the low bits, so the smallest value tells where it is and ties go to the left.
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    least = (hashes >> bits << bits) | at.astype(np.uint64)
    span, width = length - gram + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width : span - width + n])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[1:][row]
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    end = np.append(np.flatnonzero(new | ~inside), n)
    last = end[np.searchsorted(end, first, "right")] - 1
    runs = np.zeros(len(first), RUN)
    runs["hash"], runs["digest"] = hashes[anchor[first]], span_hashes(sums, first, last + length)
    runs["start"], runs["more"] = first - offsets[row[first]], last - first
    runs["lead"], runs["row"] = anchor[first] - first, row[first]
    return runs


def compare_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order the runs by anchor and digest, and sort them out.

    Returns the order, which of the ordered runs equal another one, and, for those to compare by
    their texts, how many different runs their anchor has (0 for all others).
    """
    order = np.lexsort([runs["digest"], runs["hash"]])
    runs = runs[order]
    anchor = np.ones(len(runs) + 1, bool)
    anchor[1:-1] = runs["hash"][1:] != runs["hash"][:-1]
    text = anchor.copy()
    text[1:-1] |= runs["digest"][1:] != runs["digest"][:-1]
    different = np.add.reduceat(text[:-1], np.flatnonzero(anchor[:-1])) if len(runs) else np.zeros(0, int)
    different = different[np.cumsum(anchor[:-1]) - 1]
    return order, ~(text[:-1] & text[1:]), np.where(text[:-1] & (different > 1), different, 0)


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions of a text in the order of their suffixes, up to ``depth`` bytes.

    The text must not hold the byte 0 and must go on for ``depth`` bytes behind the last position
    that is sorted.
    """
    falls = np.zeros(len(text), bool)
    falls[:-1] = text[:-1] > text[1:]
    # A suffix larger than its successor takes its place from it, so the successor is needed too.
    needed = wanted.copy()
    fresh = np.flatnonzero(needed & falls) + 1
    while len(fresh := fresh[~needed[fresh]]):
        needed[fresh] = True
        fresh = fresh[falls[fresh]] + 1
    rising = np.flatnonzero(needed & ~falls)
    strings = np.ascontiguousarray(sliding_window_view(text, depth)[rising]).view(f"S{depth}").ravel()
    rising = rising[np.argsort(strings, kind="stable")]
    edges = np.searchsorted(text[rising], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for letter in range(1, 256):
        # What starts with this letter and falls comes before what rises, and is complete by now.
        bucket = np.concatenate([*induced[letter], rising[edges[letter] : edges[letter + 1]]])
        if len(bucket):
            out.append(bucket)
            before = bucket[bucket > 0] - 1
            before = before[needed[before] & (text[before] > letter)]
            letters = text[before]
            for larger in np.unique(letters):
                induced[larger].append(before[letters == larger])
    found = np.concatenate([*out, np.zeros(0, np.int64)])
    return found[wanted[found]]


def repeated_starts(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Marks the wanted positions whose next ``length`` bytes also follow another wanted position."""
    order = suffix_order(text, wanted, length)
    windows, repeated = sliding_window_view(text, length), np.zeros(len(text), bool)
    for i in range(0, len(order) - 1, 1 << 16):
        a, b = order[i : i + (1 << 16)], order[i + 1 : i + 1 + (1 << 16)]
        same = (windows[a[: len(b)]] == windows[b]).all(1)
        repeated[a[: len(b)][same]] = repeated[b[same]] = True
    return repeated


def _compare_texts(table: pa.Table, length: int) -> pa.Table:
    """Spans of repeated windows among runs given with their texts."""
    table = table.take(pa.array(np.argsort(table["anchor"].to_numpy(), kind="stable")))
    anchors = table["anchor"].to_numpy()
    ids, start, more = (table[c].to_numpy() for c in ("doc_id", "start", "more"))
    texts = table["text"].to_pylist()
    ends = np.cumsum([0, *map(len, texts)])
    groups = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
    found_id, found_start, found_bytes, first = [ids[:0]], [start[:0]], [start[:0]], 0
    while first < len(texts):
        # Whole anchors, of about ARRAY_BYTES together.
        last = groups[max(np.searchsorted(ends[groups], ends[first] + ARRAY_BYTES, "right") - 1, np.searchsorted(groups, first, "right"))]
        joined = b"".join(texts[first:last]) + bytes(2 * length + 256)
        text = np.frombuffer(joined, np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
        at = ends[first:last] - ends[first]
        count = more[first:last].astype(np.int64) + 1
        run = np.repeat(np.arange(last - first), count)
        places = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + at[run]
        wanted = np.zeros(len(text), bool)
        wanted[places] = True
        hit = repeated_starts(text, wanted, length)[places]
        edge = np.ones(len(hit) + 1, bool)
        edge[1:-1] = (hit[1:] != hit[:-1]) | (run[1:] != run[:-1])
        edge = np.flatnonzero(edge)
        a, b = edge[:-1][hit[edge[:-1]]], edge[1:][hit[edge[:-1]]]
        found_id.append(ids[first:last][run[a]])
        found_start.append((start[first:last][run[a]] + places[a] - at[run[a]]).astype(np.int32))
        found_bytes.append((b - a - 1 + length).astype(np.int32))
        first = last
    return pa.table({"doc_id": np.concatenate(found_id), "start": np.concatenate(found_start), "n": np.concatenate(found_bytes)})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, spans`` (an array of ``start, n``): bytes of each text covered by repeated strings.

    Spans may overlap. Documents without any are left out.
    """
    bits = max(0, (total_bytes(docs) // SHARD_BYTES).bit_length())

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids = batch["doc_id"].to_numpy()
            for first, last, data, offsets in batches(batch["text"]):
                runs = find_runs(data, offsets, length)
                order, equal, _ = compare_runs(runs)
                runs = runs[order]
                # Of equal runs in one task, one goes on for all. The others are known to repeat.
                again = np.zeros(len(runs), bool)
                again[1:] = equal[1:] & (runs["hash"][1:] == runs["hash"][:-1]) & (runs["digest"][1:] == runs["digest"][:-1])
                # An anchor has the smallest hash of many, so only its last bits are evenly spread.
                shard = (runs["hash"] & np.uint64((1 << bits) - 1)).astype(np.int32)
                shard[again] = runs["row"][again] & ((1 << bits) - 1)
                by_shard = np.argsort(shard, kind="stable")
                edges = np.searchsorted(shard[by_shard], np.arange((1 << bits) + 1))
                out = []
                for k in np.flatnonzero(np.diff(edges)):
                    own = by_shard[edges[k] : edges[k + 1]]
                    rows_here, place = np.unique(runs["row"][own], return_inverse=True)
                    part = runs[own]
                    part["row"] = place
                    flags = equal[own].astype(np.uint8) + again[own]
                    out.append((np.int32(k), ids[first:last][rows_here].tobytes(), part.tobytes(), flags.tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["shard", "ids", "runs", "flags"])

    def compare(table: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x.as_buffer(), np.int64) for x in table["ids"]]
        parts = [np.frombuffer(x.as_buffer(), RUN) for x in table["runs"]]
        who = np.concatenate([i[p["row"]] for i, p in zip(ids, parts)])
        flags = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["flags"]])
        runs = np.concatenate(parts)
        known, sent = np.flatnonzero(flags == 2), np.flatnonzero(flags < 2)
        order, equal, different = compare_runs(runs[sent])
        order = sent[order]
        equal |= flags[order] == 1
        some = equal | (different > 0)
        keep = np.concatenate([known, order[some]])
        equal = np.concatenate([np.ones(len(known), bool), equal[some]])
        different = np.concatenate([np.zeros(len(known), int), different[some]])
        runs = runs[keep]
        return pa.table(
            {
                "doc_id": who[keep], "start": runs["start"], "more": runs["more"], "lead": runs["lead"],
                "anchor": runs["hash"].view(np.int64), "equal": equal, "different": different.astype(np.int32),
            }
        )

    sent = docs.mapInArrow(send, "shard int, ids binary, runs binary, flags binary")
    runs = sent.groupBy("shard").applyInArrow(
        compare, "doc_id bigint, start int, more smallint, lead smallint, anchor bigint, equal boolean, different int"
    )
    runs = stored(runs, "repeated_text")
    open_runs = runs.where("different > 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "more", "lead", "anchor", "equal", "different")).alias("runs")
    )

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"].to_pylist()):
                text = memoryview(text.as_buffer())
                for run in own:
                    start, end = run["start"], run["start"] + run["more"] + 1
                    # Equal windows are equally far from their anchor, so a frequent one can be split by that.
                    # They also agree in the bytes that all windows of a part have, which spreads a line amid many texts.
                    frequent = run["different"] > MOST_RUNS
                    step = max(1, min(SPLIT, length, PART_WINDOWS // run["different"])) if frequent else length
                    anchor = start + run["lead"]
                    while start < end:
                        part = (anchor - start) // step
                        stop = min(end, anchor - part * step + 1)
                        key = run["anchor"]
                        if frequent:
                            common = text[anchor - part * step : anchor - (part + 1) * step + 1 + length]
                            name = blake2b(common, digest_size=8, key=b"%d %d" % (key, part)).digest()
                            key = int.from_bytes(name, "little", signed=True)
                        out.append((key, doc_id, start, stop - start - 1, bytes(text[start : stop - 1 + length])))
                        start = stop
            for i in range(0, len(out), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[i : i + 4096]), (pa.int64(), pa.int64(), pa.int32(), pa.int16(), pa.binary()))],
                    ["anchor", "doc_id", "start", "more", "text"],
                )

    texts = docs.join(open_runs, "doc_id").select("doc_id", "text", "runs")
    texts = texts.mapInArrow(cut, "anchor bigint, doc_id bigint, start int, more smallint, text binary")
    shards = F.pmod(F.xxhash64("anchor"), F.lit(4 << bits)).alias("shard")
    compared = texts.groupBy(shards).applyInArrow(lambda t: _compare_texts(t, length), "doc_id bigint, start int, n int")
    equal = runs.where("equal").select("doc_id", "start", (F.col("more") + length).cast("int").alias("n"))
    return equal.union(compared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every copy of a repeated string goes, the first one too; strings overlap freely and are judged
    on the input. Texts are UTF-8 bytes, matches never cross documents, and null texts are empty.
    ``n_spans`` counts the maximal removed runs. Ids (``doc_id``) are distinct integers: rows with a
    null id are kept whole, and rows that repeat an id lose the spans of all of them. Other columns
    pass through; those that have the name of an added one are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    spans = repeated_spans(texts, length).withColumnRenamed("doc_id", "spans of").withColumnRenamed("spans", "spans to remove")

    def remove(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, own in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if own.is_valid:
                    start, n = own.values.field("start").to_numpy(), own.values.field("n").to_numpy()
                    np.add.at(depth, np.minimum(start, len(data)), 1)
                    np.add.at(depth, np.minimum(start + n, len(data)), -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
            kept, size, removed, runs = zip(*out) if out else ((), (), (), ())
            added = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (size, removed, runs))]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *added], [*batch.schema.names[2:], "kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.join(spans, F.col("doc_id").cast("long") == F.col("spans of"), "left")
    joined = joined.select(F.col("text").alias("text to cut"), "spans to remove", *(F.col(f"`{c}`") for c in docs.columns))
    return joined.mapInArrow(remove, with_fields(docs.schema, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))


def repeated_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes take from every document, with a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
