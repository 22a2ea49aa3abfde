"""Approximate nearest neighbours by inner product on a pruned proximity graph.

Vectors are dealt to shards. Each shard has a directed graph: a greedy search from a few spread-out
vectors proposes neighbours for every vector, and pruning keeps those that no kept neighbour is much
nearer to, so edges lead in diverse directions. A query walks every shard's graph with a beam of
candidates, and the shards' best results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, stored, with_fields
from tapeline.llm.vectors import matrix, usable


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` from the row of ``b`` at the same place."""
    return ((a - b) ** 2).sum(-1)


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best points found for each query, nearest first, and their squared distances.

    All queries move at once: each expands its nearest unexpanded candidate until none is left.
    Missing results are -1. ``edges`` holds the neighbours of each point, -1 where there is none.
    """
    n = len(queries)
    found = np.full((n, width), -1)
    far = np.full((n, width), np.inf, np.float32)
    done = np.ones((n, width), bool)
    starts = starts[:width]
    gap = squared_distances(queries[:, None], points[starts])
    order = np.argsort(gap, 1, kind="stable")
    found[:, : len(starts)], done[:, : len(starts)] = starts[order], False
    far[:, : len(starts)] = np.take_along_axis(gap, order, 1)
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for "no neighbour"
    seen[:, starts] = seen[:, -1:] = True
    live = np.arange(n)
    while len(live):
        best = done[live].argmin(1)  # the nearest, as candidates are kept in order
        done[live, best] = True
        near = edges[found[live, best]]
        known = seen[live[:, None], near]
        seen[live[:, None], near] = True
        new = np.flatnonzero(~known)
        gap = np.full(near.shape, np.inf, np.float32)
        gap.put(new, squared_distances(points.take(near.take(new), 0), queries.take(live.take(new // near.shape[1]), 0)))
        # Only queries that found something nearer than their last candidate get a new list.
        better = (gap < far[live, -1:]).any(1)
        row = live[better]
        ids = np.concatenate([found[row], near[better]], 1)
        gaps = np.concatenate([far[row], gap[better]], 1)
        flags = np.concatenate([done[row], known[better]], 1)
        order = np.argsort(gaps, 1, kind="stable")[:, :width] + np.arange(len(row))[:, None] * gaps.shape[1]
        found[row], far[row], done[row] = ids.take(order), gaps.take(order), flags.take(order)
        live = live[~done[live].all(1)]
    return found, far


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point in ``own``, chosen from its candidates.

    The nearest candidate is kept, those that it is nearer to than the point itself by the factor
    ``slack`` are dropped, and so on. Candidates of -1, the point itself and repeats don't count.
    """
    candidates = np.sort(candidates, 1)
    valid = (candidates >= 0) & (candidates != own[:, None])
    valid[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    # Seen from the point itself, so that tight clusters lose no digits.
    away = points[candidates] - points[own][:, None]
    gap = (away**2).sum(2)
    between = gap[:, :, None] + gap[:, None, :] - 2 * away @ away.transpose(0, 2, 1)
    gap[~valid] = np.inf
    kept, row = np.full((len(own), degree), -1), np.arange(len(own))
    for k in range(degree):
        best = gap.argmin(1)
        some = np.isfinite(gap[row, best])
        if not some.any():
            break
        kept[some, k] = candidates[some, best[some]]
        gap[row, best] = np.inf
        gap[slack**2 * between[row, best] <= gap] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = 24, width: int = 48, slack: float = 1.2, batch: int = 256, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every point (-1 where there are fewer than ``degree``) and the points to start from.

    Each start is the point farthest from those before it, so that a dense cluster can't hold a
    search back from the rest.
    """
    random, n = np.random.default_rng(seed), len(points)
    starts = [int(((points - points.mean(0)) ** 2).sum(1).argmin())]
    apart = np.full(n, np.inf)
    while len(starts) < min(32, n):
        apart = np.minimum(apart, ((points - points[starts[-1]]) ** 2).sum(1))
        starts.append(int(apart.argmax()))
    starts = np.unique(starts)
    edges = random.integers(0, n, (n, degree)) if n > 1 else np.full((n, degree), -1)
    for again, relaxed in enumerate((1.0, slack)) if n > 1 else ():
        order = random.permutation(n)
        for own in (order[i : i + batch] for i in range(0, n, batch)):
            found, _ = beam_search(points, edges, starts, points[own], width)
            edges[own] = prune(points, own, np.concatenate([found, edges[own]], 1), degree, relaxed)
            # The chosen neighbours get edges back; the fullest lists are pruned again.
            to, back = edges[own].ravel(), np.repeat(own, degree)
            to, back = to[to >= 0], back[to >= 0]
            if again:  # all lists are pruned by now, so those that get nothing new would stay the same
                new = (edges[to] != back[:, None]).all(1)
                to, back = to[new], back[new]
            order_to = np.argsort(to, kind="stable")
            to, back = to[order_to], back[order_to]
            targets, first, many = np.unique(to, return_index=True, return_counts=True)
            for part in np.array_split(np.argsort(many, kind="stable"), len(targets) // batch + 1):
                if len(part):
                    extra = np.full((len(part), many[part].max()), -1)
                    place = np.arange(extra.shape[1]) < many[part][:, None]
                    extra[place] = back[(first[part][:, None] + np.arange(extra.shape[1]))[place]]
                    target = targets[part]
                    edges[target] = prune(points, target, np.concatenate([edges[target], extra], 1), degree, relaxed)
    return edges, starts


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 5000, width: int = 96, query_rows: int = 20_000
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors of largest inner product.

    Both tables have ``vec_id, embedding``; a query is never its own result. Ties go to the smaller
    id. Vectors that can't be compared (see ``usable``) take no part on either side, and repeated
    ids count once. With fewer than ``k`` candidates all are returned.
    """
    rows = usable(vectors).dropDuplicates(["vec_id"])
    # Equal vectors are one point. Of its ids only the k + 1 smallest can be among k results.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    points = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    points = stored(points.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "neighbours")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = points.agg(F.count("*"), F.max(squares)).first()
    shards = max(1, math.ceil(n / shard_rows))
    points = points.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))

    def lifted(raw: np.ndarray) -> np.ndarray:
        """One more component makes all vectors equally long; then the nearest has the largest product."""
        rest = np.sqrt(np.maximum(longest - (raw**2).sum(1, keepdims=True), 0))
        return (np.concatenate([raw, rest], 1) / math.sqrt(longest)).astype(np.float32)

    def build(table: pa.Table) -> pa.Table:
        edges, starts = build_graph(lifted(matrix(table["embedding"])))
        table = table.append_column("place", pa.array(np.arange(len(table)), pa.int32()))
        table = table.append_column("start", pa.array(np.isin(np.arange(len(table)), starts)))
        offsets = np.arange(0, edges.size + 1, edges.shape[1], dtype=np.int32)
        return table.append_column("edges", pa.ListArray.from_arrays(offsets, edges.ravel().astype(np.int32)))

    schema = with_fields(points.schema, "place int, start boolean, edges array<int>")
    index = stored(points.groupBy("shard").applyInArrow(build, schema), "neighbours")

    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "neighbours")
    parts = max(1, math.ceil(asked.count() / query_rows))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(graph: pa.Table, wanted: pa.Table) -> pa.Table:
        graph = graph.take(pa.array(np.argsort(graph["place"].to_numpy())))
        raw, edges = matrix(graph["embedding"]), matrix(graph["edges"]) if len(graph) else None
        query, row, point, score = matrix(wanted["embedding"]), [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        for i in range(0, len(wanted) if len(graph) else 0, 256):
            own = query[i : i + 256]
            length = np.linalg.norm(own, axis=1, keepdims=True)
            flat = np.concatenate([own / length, np.zeros((len(own), 1))], 1).astype(np.float32)
            found, _ = beam_search(lifted(raw), edges, np.flatnonzero(graph["start"].to_numpy()), flat, width)
            found = found[:, : k + 1]
            at, _ = np.nonzero(found >= 0)
            row.append(at + i)
            point.append(found[found >= 0])
            score.append((own[at] * raw[point[-1]]).sum(1))
        ids = graph["ids"].combine_chunks().take(pa.array(np.concatenate(point), pa.int64()))
        asked_by = wanted["vec_id"].combine_chunks().take(pa.array(np.concatenate(row), pa.int64()))
        return pa.table({"query_id": asked_by, "ids": ids, "score": np.concatenate(score)})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    hits = index.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part"))
    hits = hits.applyInArrow(search, f"query_id {id_type}, ids array<{id_type}>, score double")
    hits = hits.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
