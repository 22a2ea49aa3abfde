"""Property: any frame of well-typed trades written as JSON routes as a trade frame and flattens back exactly."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapeline.operators.routing import parse_records
from tapeline.operators.trades import flatten_trades, validate_trades
from tapeline.schemas import RECORD_SCHEMA

# Made-up trades: arbitrary symbols (colons, spaces, non-ASCII), codes with nulls, any in-range time.
codes = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=4)), max_size=4))
prices = st.one_of(st.integers(-10**6, 10**6), st.floats(allow_nan=False, allow_infinity=False, width=64))
trade = st.fixed_dictionaries(
    {
        "c": codes,
        "p": prices,
        "s": st.text(min_size=1, max_size=12),
        "t": st.integers(0, 253402300799999),
        "v": prices,
    }
)
frame = st.lists(st.one_of(st.none(), trade), max_size=6)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frame, min_size=1, max_size=30))
def test_frames_round_trip(spark, frames):
    rows = [
        (None, bytearray(json.dumps({"data": f, "type": "trade"}, ensure_ascii=False), "utf-8"), "t", 0, i, None, 0)
        for i, f in enumerate(frames)
    ]
    routed = parse_records(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert {r.route for r in routed.select("route").collect()} == {"trade"}
    flat = validate_trades(flatten_trades(routed)).collect()
    got = {(r.offset, r.pos): r for r in flat}
    expected = {(i, pos): e for i, f in enumerate(frames) for pos, e in enumerate(f)}
    assert set(got) == set(expected)
    for key, e in expected.items():
        r = got[key]
        if e is None:
            assert r.reject_reason == "missing_p" and r.symbol is None
            continue
        assert r.reject_reason is None
        assert (r.symbol, r.t) == (e["s"], e["t"])
        assert r.price == float(e["p"]) and r.volume == float(e["v"])
        assert (list(r.conditions) if r.conditions is not None else None) == e["c"]


# Made-up payloads: JSON objects over the feed's keys with values of any JSON type.
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**64), 2**64), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=5),
)
json_values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from("cpstvx"), inner, max_size=3)),
    max_leaves=8,
)
element = st.one_of(json_values, st.dictionaries(st.sampled_from(["c", "p", "s", "t", "v", "x"]), json_values, max_size=6))
payload = st.dictionaries(
    st.sampled_from(["type", "data", "x"]),
    st.one_of(json_values, st.sampled_from(["trade", "ping"]), st.lists(element, max_size=4)),
    max_size=3,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=60))
def test_routes_of_any_object_match_the_plain_rules(spark, payloads):
    import brute

    texts = [json.dumps(p) for p in payloads]
    rows = [(None, bytearray(t, "utf-8"), "t", 0, i, None, 0) for i, t in enumerate(texts)]
    routed = parse_records(spark.createDataFrame(rows, RECORD_SCHEMA))
    got = {r.offset: r.route for r in routed.select("offset", "route").collect()}
    assert got == {i: brute.route_text(t) for i, t in enumerate(texts)}
    reasons = {(r.offset, r.pos): r.reject_reason for r in validate_trades(flatten_trades(routed)).collect()}
    expected = {
        (i, pos): brute.reject_reason(e)
        for i, t in enumerate(texts)
        if brute.route_text(t) == "trade"
        for pos, e in enumerate(brute.trades_of(t))
    }
    assert reasons == expected


# Made-up raw payloads: arbitrary bytes, valid UTF-8 text and near-JSON fragments.
raw_values = st.one_of(
    st.binary(max_size=24),
    st.text(max_size=24).map(lambda t: t.encode("utf-8")),
    st.sampled_from([b'{"type":"trade","data":[', b"\xef\xbb\xbf{}", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b" \t\r\n"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_values, min_size=1, max_size=60))
def test_any_bytes_route_without_failing(spark, values):
    import brute

    rows = [(None, bytearray(v), "t", 0, i, None, 0) for i, v in enumerate(values)]
    routed = parse_records(spark.createDataFrame(rows, RECORD_SCHEMA))
    got = {r.offset: r.route for r in routed.select("offset", "route").collect()}
    assert got == {i: brute.route_value(v) for i, v in enumerate(values)}
