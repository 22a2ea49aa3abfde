"""From routed records to typed, validated trade rows.

``flatten_trades`` turns each trade frame into one row per element, keeping the
element's index ``pos`` so that a trade is identified by
``(topic, partition, offset, pos)``.  ``validate_trades`` gives each row a
reject reason.  ``valid_trades`` keeps the good rows in the output shape, and
``distinct_trades`` collapses replayed copies of a record.

Nothing here shuffles except ``distinct_trades``, which is meant to run last,
after filters and projections have made the rows as narrow as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.payloads import millis_to_timestamp, string_list, variant_string
from tapeline.operators.routing import FRAME, ROUTE
from tapeline.schemas import MAX_EPOCH_MILLIS, RECORD_ID, ROUTE_TRADE, TRADE_COLUMNS, TRADE_ID

_ELEMENT = "_element"


def expand_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of a struct column to top-level columns, in schema order."""
    return df.select(*keep, f"{column}.*")


def flatten_trades(routed: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """One row per element of ``data`` of every record routed ``trade``.

    Columns: ``keep`` + ``pos, c, p, s, t, v``.  ``pos`` is the 0-based index;
    an absent field is null and a null element gives a row with all five null.
    Empty arrays and records on other routes give no rows.  The route test
    sits inside the generator so the payload is parsed once.
    """
    frames = F.when(F.col(ROUTE) == ROUTE_TRADE, F.col(f"{FRAME}.data"))
    exploded = routed.select(*keep, F.posexplode(frames).alias("pos", _ELEMENT))
    e = F.col(_ELEMENT)
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        string_list(e["c"]).alias("c"),
        e["p"].alias("p"),
        variant_string(e["s"]).alias("s"),
        e["t"].alias("t"),
        e["v"].alias("v"),
    )


def reject_reason(p: Column, s: Column, t: Column, v: Column) -> Column:
    """First failing check of a flattened trade, null for a valid trade.

    Zero and negative prices and volumes are valid: the feed sets no bounds.
    """
    return (
        F.when(p.isNull(), F.lit("missing_p"))
        .when(s.isNull(), F.lit("missing_s"))
        .when(t.isNull(), F.lit("missing_t"))
        .when(v.isNull(), F.lit("missing_v"))
        .when(~t.between(0, MAX_EPOCH_MILLIS), F.lit("t_out_of_range"))
    )


def validate_trades(flat: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Flattened trades with ``reject_reason`` and the feed fields under output names.

    Columns: ``keep`` + ``pos, symbol, price, volume, t, conditions, reject_reason``.
    """
    return flat.select(
        *keep,
        "pos",
        F.col("s").alias("symbol"),
        F.col("p").alias("price"),
        F.col("v").alias("volume"),
        "t",
        F.col("c").alias("conditions"),
        reject_reason(F.col("p"), F.col("s"), F.col("t"), F.col("v")).alias("reject_reason"),
    )


def typed_trades(checked: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Valid trades in output shape: ``keep + pos, symbol, price, volume, event_time, conditions``."""
    good = checked.where(F.col("reject_reason").isNull())
    return good.select(
        *keep,
        "pos",
        "symbol",
        "price",
        "volume",
        millis_to_timestamp(F.col("t")).alias("event_time"),
        "conditions",
    )


def valid_trades(routed: DataFrame, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Valid trades of routed records, replayed copies still included."""
    return typed_trades(validate_trades(flatten_trades(routed, keep), keep), keep)


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade identity.

    Every column of a trade row is a function of its record, and replayed
    copies of a record are equal in every column, so a distinct over all
    columns keeps exactly one row per ``(topic, partition, offset, pos)``.
    It plans as a hash aggregation (no sort, unlike keeping the first row per
    key), combines copies map-side, and its shuffle spreads evenly whatever
    the symbol skew.
    """
    return trades.distinct()


def trade_rows(trades: DataFrame, columns: Sequence[str] = TRADE_COLUMNS) -> DataFrame:
    """Trades projected to their identity and ``columns``, in trade table order."""
    return trades.select(*[c for c in TRADE_COLUMNS if c in TRADE_ID or c in columns])
