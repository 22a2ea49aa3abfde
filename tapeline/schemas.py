"""Fixed schemas, JSON options and constants shared by every job.

The feed is schemaless on the wire, so every reader applies these schemas on
read.  A *record* is one log message (Kafka's record layout), a *frame* is one
feed message ``{"data": [trade, ...], "type": "trade"}`` and a *trade* is one
element of ``data``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spark's Kafka record layout; archived record folders use the same columns.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Identity of a record in the log, and of a trade inside a record.
RECORD_ID = ["topic", "partition", "offset"]
TRADE_ID = ["topic", "partition", "offset", "pos"]

# One trade as the feed declares it: conditions, price, symbol, epoch millis, volume.
TRADE_SCHEMA = T.StructType(
    [
        T.StructField("c", T.ArrayType(T.StringType())),
        T.StructField("p", T.DoubleType()),
        T.StructField("s", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("data", T.ArrayType(TRADE_SCHEMA)),
        T.StructField("type", T.StringType()),
    ]
)

CORRUPT_FIELD = "_corrupt"

# Schema used to read a frame while checking it.  Numbers and arrays are typed,
# so the JSON reader flags a wrongly typed price, time, volume or data array in
# the corrupt field.  The string fields are read as VARIANT because the reader
# would otherwise turn a number or object into its JSON text without complaint;
# keeping the variant lets the route test the real JSON type.
# The frames of a payload sit in an array that a seal closes (``parse_envelope``).
SEALED_FRAMES_DDL = (
    "struct<frames: array<struct<"
    "data: array<struct<c: array<variant>, p: double, s: variant, t: bigint, v: double>>, type: variant>>, "
    f"seal: bigint, {CORRUPT_FIELD}: string>"
)
# The same with each element of ``data`` as its JSON text, or as a VARIANT.
RAW_FRAMES_DDL, VARIANT_FRAMES_DDL = (
    f"struct<frames: array<struct<data: array<{element}>, type: variant>>, seal: bigint, {CORRUPT_FIELD}: string>"
    for element in ("string", "variant")
)
# Same idea for a bare trade object sent without an envelope.
CHECKED_TRADE_DDL = (
    "struct<c: array<variant>, p: double, s: variant, t: bigint, v: double, "
    f"{CORRUPT_FIELD}: string>"
)

# JSON reader options: keep bad rows, flag them, and accept only standard JSON.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}

# Frame type that carries trades; any other type is a control message.
TRADE_FRAME_TYPE = "trade"

# Routes, in the order they are tested.
ROUTE_BAD_ENCODING = "bad_encoding"
ROUTE_EMPTY = "empty"
ROUTE_MALFORMED = "malformed"
ROUTE_FOREIGN = "foreign"
ROUTE_CONTROL = "control"
ROUTE_MISSING_DATA = "missing_data"
ROUTE_TRADE = "trade"
ROUTES = [
    ROUTE_BAD_ENCODING,
    ROUTE_EMPTY,
    ROUTE_MALFORMED,
    ROUTE_FOREIGN,
    ROUTE_CONTROL,
    ROUTE_MISSING_DATA,
    ROUTE_TRADE,
]
# Routes whose records are set aside for a person to look at.
QUARANTINE_ROUTES = [ROUTE_BAD_ENCODING, ROUTE_MALFORMED, ROUTE_FOREIGN, ROUTE_MISSING_DATA]

# Reject reasons of a flattened trade, in the order they are tested.
REJECT_REASONS = ["missing_p", "missing_s", "missing_t", "missing_v", "t_out_of_range"]

# Largest epoch millisecond that is still a timestamp in year 9999.
MAX_EPOCH_MILLIS = 253402300799999

# Columns of a typed, validated trade row.
TRADE_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "pos",
    "symbol",
    "price",
    "volume",
    "event_time",
    "conditions",
]

WATCHLIST_SCHEMA = T.StructType([T.StructField("symbol", T.StringType())])

# Fields of an ad-hoc record published with a key.
ADHOC_FIELDS = ["Type", "Name", "Location", "Event"]
