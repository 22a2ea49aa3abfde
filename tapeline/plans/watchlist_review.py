"""Repair a watchlist: traded symbols that a silent entry may be a misspelling of."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.watchlist import watchlist_symbols
from tapeline.plans.ingest import all_trades
from tapeline.session import stored
from tapeline.sources.tables import load_records, load_watchlist


def _lower(symbol: str) -> Column:
    """A symbol with A to Z in lower case and everything else as it is."""
    return F.translate(symbol, string.ascii_uppercase, string.ascii_lowercase)


def _without_one(text: str) -> Column:
    """The text itself and the text without each one of its characters."""
    length = F.length(text)
    cut = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)),
    )
    return F.array_distinct(F.concat(F.array(text), F.when(length > 0, cut).otherwise(F.array())))


def _swapped(a: str, b: str) -> Column:
    """Whether exchanging two neighbouring characters turns ``a`` into ``b``."""
    length = F.length(a)
    swapped = F.exists(
        F.sequence(F.lit(1), length - 1),
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, length)
        ) == F.col(b),
    )
    return F.when(length > 1, swapped).otherwise(False)


def near_misses(spark: SparkSession, trades: DataFrame, watchlist) -> DataFrame:
    """Watched symbols without trades beside the traded symbols that are at most one edit away.

    ``edits`` is 0 if only the case of A to Z differs, and 1 if adding, removing or replacing a character or
    swapping two neighbours makes them equal.  Two texts one edit apart are equal after removing at most one
    character from each, so symbols meet under what is left of them and are never compared in all pairs.
    """
    traded = stored(trades.groupBy(F.col("symbol").alias("traded")).agg(F.count("*").alias("n_trades")), "near_misses")
    watched = watchlist_symbols(spark, watchlist).select(F.col("symbol").alias("watched"))
    silent = watched.join(traded, F.col("watched") == F.col("traded"), "left_anti")
    a = silent.withColumn("a", _lower("watched")).withColumn("rest", F.explode(_without_one("a")))
    b = traded.withColumn("b", _lower("traded")).withColumn("rest", F.explode(_without_one("b")))
    pairs = a.join(b, "rest").select("watched", "traded", "a", "b", "n_trades").distinct()
    edits = F.when(F.col("a") == F.col("b"), 0).when((F.levenshtein("a", "b") == 1) | _swapped("a", "b"), 1)
    pairs = pairs.withColumn("edits", edits).where("edits IS NOT NULL")
    listed = watched.select(F.col("watched").alias("traded"), F.lit(True).alias("listed"))
    return pairs.join(listed, "traded", "left").select(
        "watched", "traded", "edits", "n_trades", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def watchlist_near_misses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent entries of the watchlist with the traded symbols that they may be misspellings of."""
    return near_misses(spark, all_trades(load_records(spark, tables_dir), ["symbol"]), load_watchlist(spark, tables_dir))
