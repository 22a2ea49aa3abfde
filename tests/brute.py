"""Plain-Python statement of the routing and validation rules, for tests.

Each function works on one record at a time with the standard ``json``
module, so it is slow but easy to check by eye.  Tests run the Spark jobs and
this code on the same rows and compare.
"""

from __future__ import annotations

import json
import re

MAX_MS = 253402300799999
_INT64 = (-(2**63), 2**63 - 1)


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def _is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _is_int64(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and _INT64[0] <= x <= _INT64[1]


def _trade_ok(e) -> bool:
    if e is None:
        return True
    if not isinstance(e, dict):
        return False
    c = e.get("c")
    if c is not None and not (isinstance(c, list) and all(x is None or isinstance(x, str) for x in c)):
        return False
    for f in ("p", "v"):
        if e.get(f) is not None and not _is_num(e[f]):
            return False
    if e.get("s") is not None and not isinstance(e["s"], str):
        return False
    if e.get("t") is not None and not _is_int64(e["t"]):
        return False
    return True


def parse_text(text: str):
    """The JSON object of a text, or raise ``_Bad`` when it is not exactly one strict object."""
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except (ValueError, _Bad) as exc:
        raise _Bad(str(exc)) from exc
    if not isinstance(obj, dict):
        raise _Bad("not an object")
    return obj


def route_text(text: str | None, value_is_null: bool = False) -> str:
    """Route of a decoded record text (see the routing rules of the library)."""
    if value_is_null or text is None:
        return "empty"
    if re.fullmatch(r"[ \t\n\r]*", text):
        return "empty"
    try:
        obj = parse_text(text)
    except _Bad:
        return "malformed"
    typ = obj.get("type")
    if typ is not None and not isinstance(typ, str):
        return "malformed"
    data = obj.get("data")
    if data is not None:
        if not isinstance(data, list) or not all(_trade_ok(e) for e in data):
            return "malformed"
    if typ is None:
        return "foreign"
    if typ != "trade":
        return "control"
    if data is None:
        return "missing_data"
    return "trade"


def decode(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def route_value(value: bytes | None) -> str:
    """Route of a binary record value."""
    if value is None:
        return "empty"
    text = decode(value)
    if text is None:
        return "bad_encoding"
    return route_text(text)


def trades_of(text: str) -> list[dict | None]:
    """Trade elements of a text routed ``trade``."""
    return parse_text(text)["data"]


def reject_reason(e: dict | None) -> str | None:
    e = e or {}
    if e.get("p") is None:
        return "missing_p"
    if e.get("s") is None:
        return "missing_s"
    t = e.get("t")
    if t is None:
        return "missing_t"
    if e.get("v") is None:
        return "missing_v"
    if not (0 <= t <= MAX_MS):
        return "t_out_of_range"
    return None


def flat_trades(records):
    """(topic, partition, offset, pos, element) for each trade element of each trade record."""
    for r in records:
        if route_value(r["value"]) != "trade":
            continue
        for pos, e in enumerate(trades_of(decode(r["value"]))):
            yield r["topic"], r["partition"], r["offset"], pos, e


def valid_trades(records) -> dict[tuple, dict]:
    """Distinct valid trades keyed by (topic, partition, offset, pos)."""
    out: dict[tuple, dict] = {}
    for r in records:
        if route_value(r["value"]) != "trade":
            continue
        for pos, e in enumerate(trades_of(decode(r["value"]))):
            if reject_reason(e) is not None:
                continue
            key = (r["topic"], r["partition"], r["offset"], pos)
            out[key] = {
                "topic": r["topic"],
                "partition": r["partition"],
                "offset": r["offset"],
                "pos": pos,
                "symbol": e["s"],
                "price": float(e["p"]),
                "volume": float(e["v"]),
                "t": e["t"],
                "conditions": e.get("c"),
                "record_time": r["timestamp"],
            }
    return out


def watched(trades: dict[tuple, dict], watchlist) -> dict[tuple, dict]:
    """Trades whose symbol equals a non-null watchlist symbol exactly."""
    symbols = {w["symbol"] for w in watchlist if w["symbol"] is not None}
    return {k: v for k, v in trades.items() if v["symbol"] in symbols}


def order_key(tr: dict) -> tuple:
    """Trade order within a symbol: time, then identity."""
    return (tr["t"], tr["topic"], tr["partition"], tr["offset"], tr["pos"])
