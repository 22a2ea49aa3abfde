"""Watchlist handling: which symbols a job keeps.

Symbols are opaque, case-sensitive strings: ``vlnx`` does not cover ``VLNX``
and ``DUNM `` (trailing space) does not cover ``DUNM``.  Null entries cover
nothing and repeated entries never repeat a trade, because the filter is a
semi join on the distinct non-null symbols.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.joins import broadcast_if_small
from tapeline.schemas import WATCHLIST_SCHEMA

# Watchlists are hand-kept lists; past this many symbols the filter falls back
# to a shuffle join instead of broadcasting the list.
MAX_BROADCAST_SYMBOLS = 1_000_000


def load_watchlist_yaml(spark: SparkSession, path: str) -> DataFrame:
    """Symbols listed under ``subscriptions`` in a YAML file; none if the key is missing."""
    import yaml

    with open(path, encoding="utf-8") as fh:
        doc = yaml.load(fh, Loader=yaml.BaseLoader) or {}  # keeps every entry as it is written
    entries = doc.get("subscriptions") or []
    return spark.createDataFrame([(s,) for s in entries if s], WATCHLIST_SCHEMA)


def watchlist_symbols(
    spark: SparkSession, watchlist: DataFrame | Iterable[str] | str
) -> DataFrame:
    """Distinct non-null symbols of a watchlist given as a DataFrame, a list or a YAML path."""
    if isinstance(watchlist, DataFrame):
        df = watchlist.select("symbol")
    elif isinstance(watchlist, str):
        df = load_watchlist_yaml(spark, watchlist)
    else:
        df = spark.createDataFrame([(s,) for s in watchlist], WATCHLIST_SCHEMA)
    return df.where(F.col("symbol").isNotNull()).distinct()


def watchlist_filter(
    spark: SparkSession,
    trades: DataFrame,
    watchlist: DataFrame | Iterable[str] | str,
    max_broadcast_rows: int = MAX_BROADCAST_SYMBOLS,
) -> DataFrame:
    """Keep the trades whose symbol equals a watched symbol exactly.

    The symbol list is broadcast only after counting it against
    ``max_broadcast_rows``; a longer list is joined with a shuffle.  Works for
    a streaming ``trades`` frame too (stream-static semi join).
    """
    symbols = broadcast_if_small(watchlist_symbols(spark, watchlist), max_broadcast_rows)
    return trades.join(symbols, on="symbol", how="left_semi").select(*trades.columns)
