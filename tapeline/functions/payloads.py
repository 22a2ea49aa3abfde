"""Column expressions over record payloads and trade fields.

Every function returns a ``Column`` built from Spark's own SQL functions, so it
runs inside whole-stage code generation on tables and streams alike.  None of
them raises on bad input: invalid bytes, broken JSON and out-of-range times
become nulls or flags that the routing step turns into a route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.schemas import (
    ADHOC_FIELDS,
    CHECKED_TRADE_DDL,
    CORRUPT_FIELD,
    JSON_OPTIONS,
    MAX_EPOCH_MILLIS,
    RAW_FRAMES_DDL,
    SEALED_FRAMES_DDL,
    TRADE_FRAME_TYPE,
    VARIANT_FRAMES_DDL,
)

_MILLIS_PER_MINUTE = 60_000
_MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str = "value") -> Column:
    """UTF-8 text of a binary value; null when the value is null or not valid UTF-8.

    The text is exact: no trimming or normalisation, the empty string for zero
    bytes.  Invalid bytes give null rather than an error, so one bad record
    cannot stop a job.
    """
    return F.try_validate_utf8(_col(value).cast("string"))


def is_bad_encoding(value: Column | str = "value") -> Column:
    """True when a non-null binary value is not valid UTF-8."""
    v = _col(value)
    return v.isNotNull() & ~F.is_valid_utf8(v.cast("string"))


def lenient_text(value: Column | str) -> Column:
    """Text of a binary value with each invalid UTF-8 sequence shown as U+FFFD.

    Invalid input is replaced by the maximal-subpart rule of the Unicode
    standard, so ``FF 41 FE`` reads as U+FFFD, ``A``, U+FFFD.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_envelope(text: Column | str = "text") -> Column:
    """Parse a payload's text into its ``frames``, with ``seal`` and ``_corrupt``.

    A frame has ``data`` (array of trade structs whose ``c`` elements and ``s``
    are VARIANT) and ``type`` (VARIANT).  The JSON reader ignores whatever
    follows the first value, so the text is read as the elements of an array
    that is followed by a hash of the text: the hash is only reached when the
    whole text was read.  Blank text gives no frames and null text gives null;
    see ``is_one_frame``.
    """
    return _parse_sealed(_col(text), SEALED_FRAMES_DDL)


def _parse_sealed(text: Column, schema: str) -> Column:
    seal = F.xxhash64(text).cast("string")
    return F.from_json(F.concat(F.lit('{"frames":['), text, F.lit('],"seal":'), seal, F.lit("}")), schema, JSON_OPTIONS)


def trade_objects(text: Column | str = "text") -> Column:
    """JSON text of each element of a trade frame's ``data``; null for elements that are no objects.

    Null unless the text is exactly one JSON object of type ``trade`` with an array.  Unlike
    ``parse_envelope`` this reads each element on its own, so a bad one doesn't void the others.
    """
    t = _col(text)
    parsed = _parse_sealed(t, RAW_FRAMES_DDL)
    frame = F.get(parsed["frames"], F.lit(0))
    # A string element reads as its content, which may look like an object: ask for its JSON type.
    kinds = F.get(_parse_sealed(t, VARIANT_FRAMES_DDL)["frames"], F.lit(0))["data"]

    def if_object(element: Column, i: Column) -> Column:
        is_object = F.schema_of_variant(F.get(kinds, i)).startswith("OBJECT")
        return F.when(element.startswith("{") & F.coalesce(is_object, F.lit(True)), element)

    is_trade = is_one_frame(parsed, t) & (F.try_variant_get(frame["type"], "$", "string") == TRADE_FRAME_TYPE)
    return F.when(is_trade, F.transform(frame["data"], if_object))


def field_names(text: Column | str = "text") -> Column:
    """Per non-null trade object of a frame, the distinct names of its top-level fields."""
    data = F.from_json(_col(text), "struct<data: array<map<string, string>>>", JSON_OPTIONS)["data"]
    return F.transform(F.filter(data, lambda trade: trade.isNotNull()), lambda trade: F.array_distinct(F.map_keys(trade)))


def is_one_frame(parsed: Column, text: Column) -> Column:
    """True when ``parse_envelope`` read all of ``text`` as exactly one object of the expected shape."""
    return (
        parsed[CORRUPT_FIELD].isNull()
        & parsed["seal"].eqNullSafe(F.xxhash64(text))
        & F.coalesce(F.size(parsed["frames"]) == 1, F.lit(False))
        & F.get(parsed["frames"], F.lit(0)).isNotNull()
    )


def is_blank_json(text: Column) -> Column:
    """True when text is null, empty or JSON white space only."""
    return text.isNull() | (F.ltrim(text, F.lit(" \t\n\r")) == "")


def parse_bare_trade(text: Column | str = "text") -> Column:
    """Parse text that holds one bare trade object, with the same checks."""
    return F.from_json(_col(text), CHECKED_TRADE_DDL, JSON_OPTIONS)


def is_json_string_or_null(v: Column) -> Column:
    """True when a VARIANT holds a JSON string or JSON null, or is SQL null."""
    return v.isNull() | F.schema_of_variant(v).isin("STRING", "VOID")


def variant_string(v: Column) -> Column:
    """String held by a VARIANT that is known to be a string or null."""
    return F.variant_get(v, "$", "string")


def string_list(c: Column) -> Column:
    """Array of VARIANT strings as ``array<string>``; order and null elements kept."""
    return F.transform(c, variant_string)


def trade_strings_ok(trade: Column) -> Column:
    """True when a trade's symbol is a string or null and its codes are strings or nulls.

    A null trade element is fine.  Numbers, booleans, objects and arrays in
    these fields make the frame malformed.
    """
    codes_ok = F.coalesce(F.forall(trade["c"], is_json_string_or_null), F.lit(True))
    return trade.isNull() | (is_json_string_or_null(trade["s"]) & codes_ok)


def typed_trade(trade: Column) -> Column:
    """Checked trade struct as the typed ``struct<c, p, s, t, v>`` of the feed."""
    return F.when(
        trade.isNotNull(),
        F.struct(
            string_list(trade["c"]).alias("c"),
            trade["p"].alias("p"),
            variant_string(trade["s"]).alias("s"),
            trade["t"].alias("t"),
            trade["v"].alias("v"),
        ),
    )


def millis_to_timestamp(ms: Column | str) -> Column:
    """Exact timestamp of epoch milliseconds; null when null or outside years 0 to 9999.

    Integer arithmetic throughout: no rounding through floating point, and no
    overflow error for values such as ``Long.MAX_VALUE``.
    """
    m = _col(ms)
    return F.when(m.between(0, MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time of a timestamp as TIMESTAMP_NTZ, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_minute(ts: Column | str) -> Column:
    """Start of the UTC minute holding a timestamp, computed on epoch milliseconds."""
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(F.floor(ms / _MILLIS_PER_MINUTE) * _MILLIS_PER_MINUTE)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ms = F.unix_millis(_col(ts))
    return F.date_from_unix_date(F.floor(ms / _MILLIS_PER_DAY).cast("int"))


def epoch_millis_floor(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, microseconds truncated toward negative infinity."""
    return F.unix_millis(_col(ts))


def encode_record(*cols: str) -> Column:
    """JSON object of the given columns, writing nulls out as JSON null."""
    names = list(cols) or ADHOC_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def format_record(key: Column | str = "key", value: Column | str = "value") -> Column:
    """One text line ``key=K value=V`` for a record.

    ``K`` and ``V`` are the UTF-8 text of key and value, invalid sequences shown
    as U+FFFD, the word ``null`` for a null and the empty string for zero bytes.
    """
    k = F.coalesce(lenient_text(key), F.lit("null"))
    v = F.coalesce(lenient_text(value), F.lit("null"))
    return F.concat(F.lit("key="), k, F.lit(" value="), v)
