"""Column expressions: payload decoding and parsing, time conversion, record text."""

from tapeline.functions.payloads import (
    decode_value,
    encode_record,
    epoch_millis_floor,
    format_record,
    is_bad_encoding,
    lenient_text,
    millis_to_timestamp,
    parse_bare_trade,
    parse_envelope,
    utc_day,
    utc_minute,
    utc_wall_clock,
)

__all__ = [
    "decode_value",
    "encode_record",
    "epoch_millis_floor",
    "format_record",
    "is_bad_encoding",
    "lenient_text",
    "millis_to_timestamp",
    "parse_bare_trade",
    "parse_envelope",
    "utc_day",
    "utc_minute",
    "utc_wall_clock",
]
