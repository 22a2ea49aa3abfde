"""Route every record so that bad or foreign payloads never stop a job.

A record takes the first route that holds:

``bad_encoding``  the value is not null and not valid UTF-8;
``empty``         the value is null, or its text is empty or JSON white space;
``malformed``     the text is not exactly one JSON object, or a known field has
                  the wrong JSON type (``type`` or ``s`` not a string, ``data``
                  not an array of objects or nulls, ``c`` not an array of
                  strings and nulls, ``p``/``v`` not numbers, ``t`` not a 64-bit
                  integer); JSON null is allowed everywhere;
``foreign``       no ``type`` field, or ``type`` is null;
``control``       ``type`` is not exactly ``trade``;
``missing_data``  ``data`` is absent or null;
``trade``         otherwise, an empty ``data`` array included.

The payload is decoded and parsed once per record; everything after that reads
the parsed struct, so the route costs one JSON pass and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.payloads import (
    decode_value,
    is_bad_encoding,
    is_blank_json,
    is_json_string_or_null,
    is_one_frame,
    parse_envelope,
    trade_strings_ok,
    variant_string,
)
from tapeline.schemas import (
    ROUTE_BAD_ENCODING,
    ROUTE_CONTROL,
    ROUTE_EMPTY,
    ROUTE_FOREIGN,
    ROUTE_MALFORMED,
    ROUTE_MISSING_DATA,
    ROUTE_TRADE,
    TRADE_FRAME_TYPE,
)

# Internal column names added by ``parse_records``.
TEXT = "text"
FRAME = "frame"
ROUTE = "route"
FRAME_TYPE = "frame_type"

_PARSED = "_parsed"


def route_of(value: Column, text: Column, parsed: Column) -> Column:
    """Route of a record from its binary value, decoded text and parsed payload."""
    frame = F.get(parsed["frames"], F.lit(0))
    type_v = frame["type"]
    malformed = (
        ~is_one_frame(parsed, text)
        | ~is_json_string_or_null(type_v)
        | ~F.coalesce(F.forall(frame["data"], trade_strings_ok), F.lit(True))
    )
    foreign = type_v.isNull() | F.is_variant_null(type_v)
    return (
        F.when(is_bad_encoding(value), F.lit(ROUTE_BAD_ENCODING))
        .when(value.isNull() | is_blank_json(text), F.lit(ROUTE_EMPTY))
        .when(malformed, F.lit(ROUTE_MALFORMED))
        .when(foreign, F.lit(ROUTE_FOREIGN))
        .when(variant_string(type_v) != TRADE_FRAME_TYPE, F.lit(ROUTE_CONTROL))
        .when(frame["data"].isNull(), F.lit(ROUTE_MISSING_DATA))
        .otherwise(F.lit(ROUTE_TRADE))
    )


def parse_records(records: DataFrame, value: str = "value", text: Column | None = None) -> DataFrame:
    """Add ``text``, the checked ``frame`` struct and ``route`` to each record.

    ``value`` names the binary payload column.  A caller that already holds
    text (landed feed lines) passes it as ``text``; the value column is then
    only tested for null.  All input columns are kept.
    """
    decoded = text if text is not None else decode_value(F.col(value))
    with_text = records.withColumn(TEXT, decoded)
    # The parse runs inside a one-row generator: its output is a new column
    # that the optimizer cannot inline into later filters or projections, so
    # each payload is parsed exactly once whatever the query does next.
    parsed = with_text.select(
        "*", F.inline(F.array(F.struct(parse_envelope(F.col(TEXT)).alias(_PARSED))))
    )
    return parsed.select(
        *with_text.columns,
        F.get(F.col(_PARSED)["frames"], F.lit(0)).alias(FRAME),
        route_of(F.col(value), F.col(TEXT), F.col(_PARSED)).alias(ROUTE),
    )


def only_routes(routed: DataFrame, *routes: str) -> DataFrame:
    """Rows of ``routed`` whose route is one of ``routes``.

    The route expression is evaluated once per row, in a generator, rather
    than repeated in a pushed-down filter and again in the projection.
    """
    keep = F.when(F.col(ROUTE).isin(*routes), F.array(F.lit(True)))
    return routed.select("*", F.explode(keep).alias("_on_route")).drop("_on_route")


def route_records(records: DataFrame) -> DataFrame:
    """Each record's identity and route: ``topic, partition, offset, route``.

    One row per input row, replayed copies included.
    """
    return parse_records(records).select("topic", "partition", "offset", ROUTE)
