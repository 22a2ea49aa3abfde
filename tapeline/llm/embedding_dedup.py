"""Near-duplicate removal on embeddings.

Spherical k-means gives each vector a home, its nearest cell, and makes it a member of all cells almost
as near, so that close vectors on either side of a border meet. The vectors at home in a cell are
compared with its members by matrix products, in blocks. Linked vectors form groups, and one vector of
each group is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.common import read_table, stored, with_fields
from tapeline.llm.graph import components
from tapeline.llm.vectors import matrix, usable


def spherical_kmeans(sample: np.ndarray, k: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """``k`` unit vectors that are the directions of the mean of the unit vectors nearest to them."""
    random = np.random.default_rng(seed)
    centres = sample[random.choice(len(sample), min(k, len(sample)), replace=False)]
    for _ in range(rounds):
        own = np.concatenate([np.argmax(part @ centres.T, 1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        order = np.argsort(own, kind="stable")
        filled, start = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(sample[order], start)
        length = np.linalg.norm(sums, axis=1)
        centres[filled[length > 0]] = sums[length > 0] / length[length > 0, None]
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # else squares of tiny or huge components are lost
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicates(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    margin: float = 0.3,
    cell_rows: int = 1000,
    most_cells: int = 4096,
    home_rows: int = 3000,
    member_rows: int = 8000,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` is the number of other vectors found with a cosine of ``least_cosine`` or more. A
    vector is a member of every cell whose centre is within ``margin`` of its nearest one by cosine; that
    is over four standard deviations of how far the two members of a barely linked pair lie apart in
    one direction of 64. Centres are fitted on at most 16 vectors a cell and ``most_cells`` cells. A task
    compares about ``home_rows`` vectors with ``member_rows`` members, so none holds a whole cell.
    Vectors that can't be compared (see ``usable``) and rows without an id have no links and are kept.
    Repeated ids count as one.
    """
    rows = stored(usable(vectors.where("vec_id IS NOT NULL")).dropDuplicates(["vec_id"]), "near_duplicates")
    # Equal vectors are compared once, with their number.
    distinct = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("chosen"), F.count("*").alias("copies")), "near_duplicates")
    n = distinct.count()
    k = min(most_cells, n // cell_rows + 1)
    sample = distinct.orderBy(F.xxhash64("chosen")).limit(16 * max(k, 64)).select("embedding").toArrow()["embedding"]
    centres = spherical_kmeans(_unit(matrix(sample)), k) if n else np.zeros((1, 1))
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, len(batch), 2048)):
                near = _unit(matrix(part["embedding"])) @ shared.value.T
                home = near.argmax(1)
                row, cell = np.nonzero(near >= near.max(1, keepdims=True) - margin)
                cells = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32), cell.astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home, pa.int32()), cells], [*part.schema.names, "home", "cells"])

    placed = stored(distinct.mapInArrow(assign, with_fields(distinct.schema, "home int, cells array<int>")), "near_duplicates")
    members = placed.select("chosen", "copies", "embedding", F.explode("cells").alias("cell"), F.lit(False).alias("at_home"))
    homes = placed.select("chosen", "copies", "embedding", F.col("home").alias("cell"), F.lit(True).alias("at_home"))
    sizes = placed.select("home", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / home_rows).cast("int").alias("home_blocks"),
        F.ceil(F.count("*") / member_rows).cast("int").alias("member_blocks"),
    )
    # Each pair of blocks is one task; a row goes to every pair that holds its block.
    rows_of_cells = homes.union(members).join(F.broadcast(sizes), "cell")  # sizes has at most most_cells rows
    own, other = (F.when(F.col("at_home"), F.col(a)).otherwise(F.col(b)) for a, b in (("home_blocks", "member_blocks"), ("member_blocks", "home_blocks")))
    rows_of_cells = rows_of_cells.withColumn("own", F.pmod(F.xxhash64("chosen"), own).cast("int")).where(other > 0)
    rows_of_cells = rows_of_cells.withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
    home_block, member_block = (F.when(F.col("at_home") == x, F.col("own")).otherwise(F.col("other")) for x in (True, False))
    rows_of_cells = rows_of_cells.select("chosen", "copies", "embedding", "at_home", "cell", home_block.alias("home_block"), member_block.alias("member_block"))

    def compare(table: pa.Table) -> pa.Table:
        unit, at_home = _unit(matrix(table["embedding"])), table["at_home"].to_numpy()
        copies, ids = table["copies"].to_numpy(), table["chosen"].to_numpy()
        homes, members = np.flatnonzero(at_home), np.flatnonzero(~at_home)
        found = []
        for part in np.array_split(homes, len(homes) // 500 + 1):
            linked = unit[part] @ unit[members].T >= least_cosine
            linked &= ids[part, None] != ids[members]
            count = linked @ copies[members]
            found.append((ids[part[count > 0]], ids[part[count > 0]], count[count > 0]))
            # One link to the least vector of each local group keeps the groups connected.
            x, y = np.nonzero(linked)
            x, y, least = part[x], members[y], ids.copy()
            while True:
                before = least.copy()
                np.minimum.at(least, x, before[y])
                np.minimum.at(least, y, before[x])
                if (least == before).all():
                    break
            some = np.flatnonzero(least != ids)
            found.append((ids[some], least[some], np.zeros(len(some), np.int64)))
        return pa.table(dict(zip(("chosen", "least", "links"), map(np.concatenate, zip(*found)))))

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = rows_of_cells.groupBy("cell", "home_block", "member_block").applyInArrow(compare, f"chosen {id_type}, least {id_type}, links bigint")
    found = stored(found, "near_duplicates")
    groups = components(found.select(F.col("chosen").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("chosen").agg(F.sum("links").alias("links"))
    by_vector = distinct.join(links, "chosen", "left").join(groups.withColumnRenamed("node", "chosen"), "chosen", "left")
    by_vector = by_vector.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "chosen").alias("component_id"),
    )
    by_row = rows.join(by_vector, "embedding").drop("embedding")
    return (
        vectors.select("vec_id")
        .join(by_row, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def embedding_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and whether it is kept for every embedding, at a cosine of 0.9."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
