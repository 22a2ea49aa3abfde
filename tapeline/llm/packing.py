"""Pack documents into training sequences of a fixed length.

Best fit: each piece goes to the open bin whose free space it fills most closely. Two pieces of one
source or of one group of duplicates never share a bin. Documents are dealt to groups of bounded
size by hash, and every group is packed on its own.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, stored
from tapeline.llm.mixing import WORD


def best_fit(sizes: Iterable[int], sources: Iterable, clusters: Iterable, capacity: int) -> list[int]:
    """Bin number of every item; an item of size 0 takes room in no bin but still gets one.

    Bins are kept by free space, and bins of equal space by the bitmap of the sources in them. The
    search starts at the least space that holds the item and goes up to the next larger one until a
    bin has neither the item's source nor its cluster. Items of common sources come first, larger
    ones before smaller, so that the most constrained ones open the bins that the others fill.
    """
    sizes, sources, clusters = list(sizes), list(sources), list(clusters)
    often = Counter(sources)
    source_bit = {s: 1 << i for i, s in enumerate(often)}
    repeated = [c for c, n in Counter(clusters).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    order = sorted(range(len(sizes)), key=lambda i: (-often[sources[i]], source_bit[sources[i]], -sizes[i], i))

    open_bins: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(capacity + 1)]
    spaces = 0  # a bit for each amount of free space that some bin has
    held: list[int] = []  # bitmap of the clusters in each bin
    bins_with: Counter = Counter()
    placed = [0] * len(sizes)
    for i in order:
        size, source, cluster = sizes[i], source_bit[sources[i]], cluster_bit.get(clusters[i], 0)
        found = None
        above = spaces >> size << size if bins_with[source] < len(held) else 0
        while above and found is None:
            space = (above & -above).bit_length() - 1
            above &= above - 1
            for inside, bins in open_bins[space].items():
                if not inside & source:
                    at = next((k for k in range(len(bins) - 1, -1, -1) if not held[bins[k]] & cluster), None)
                    if at is not None:
                        found = space, inside, bins.pop(at)
                        break
        if found is None:
            found = capacity, 0, len(held)
            held.append(0)
        space, inside, number = found
        if inside in open_bins[space] and not open_bins[space][inside]:
            del open_bins[space][inside]
        if not open_bins[space]:
            spaces &= ~(1 << space)
        open_bins[space - size][inside | source].append(number)
        spaces |= 1 << (space - size)
        held[number] |= cluster
        bins_with[source] += 1
        placed[i] = number
    return placed


def pack_documents(docs: DataFrame, capacity: int = 2048, group_rows: int = 10_000) -> DataFrame:
    """``doc_id, piece, first_word, n_words, bin_id`` for every piece of every document.

    A document of more than ``capacity`` words is cut into pieces of ``capacity`` words and a rest.
    Null and empty texts have one piece of no words. Duplicates are documents with the same words;
    a null source is a source of its own. ``group_rows`` bounds what one task packs at a time.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Texts that differ in white space alone are copies too.
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    rows = stored(docs.select("doc_id", "source", n_words.alias("size"), F.xxhash64(words).alias("cluster")), "pack_sizes")
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("int")
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
    first = F.col("piece").cast("long") * capacity
    rows = rows.select(
        "doc_id", "piece", first.alias("first_word"), F.least(F.col("size") - first, F.lit(capacity)).alias("n_words"),
        F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("no_source"), "cluster",
    )
    groups = max(1, math.ceil(rows.count() / group_rows))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(groups)).cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        order = np.lexsort([table[c].fill_null(-1).to_numpy() for c in ("cluster", "piece", "doc_id")])
        table = table.take(pa.array(order))
        sources = list(zip(table["source"].to_pylist(), table["no_source"].to_pylist()))
        bins = best_fit(table["n_words"].to_pylist(), sources, table["cluster"].to_pylist(), capacity)
        number = np.array(bins, np.int64) + (table["group"].to_numpy().astype(np.int64) << 32)
        return table.select(["doc_id", "piece", "first_word", "n_words"]).append_column("bin_id", pa.array(number))

    ids = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("group").applyInArrow(pack, f"doc_id {ids}, piece int, first_word bigint, n_words bigint, bin_id bigint")


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 words."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
