"""Routing, parsing and validation of single records, on made-up payloads and on the odd tables."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from tapeline.operators.routing import parse_records
from tapeline.operators.trades import flatten_trades, validate_trades
from tapeline.plans.records import bare_trades, decoded_records, envelopes, foreign_records, trade_times
from tapeline.schemas import RECORD_SCHEMA

# Made-up feed payloads covering each route and reject reason.
G = '{"c":null,"p":10.5,"s":"EQ0","t":1704067200123,"v":2}'
CASES = [
    ('{"data":[<G>],"type":"trade"}', "trade", [None]),
    ('{"data":[<G>,<G>],"type":"trade"}', "trade", [None, None]),
    ('{"data":[<G>,{"c":["7",null],"p":3,"s":"FX DESK:2","t":1704067200001,"v":0.0004}],"type":"trade"}', "trade", [None, None]),
    ('{"data":[{"c":[],"p":0,"s":"EQ0","t":1,"v":1,"x":9}],"type":"trade"}', "trade", [None]),
    ('{"data":[],"type":"trade"}', "trade", []),
    ('{"data":[null,<G>],"type":"trade"}', "trade", ["missing_p", None]),
    ('{"data":[{"s":"EQ0","t":1,"v":1}],"type":"trade"}', "trade", ["missing_p"]),
    ('{"data":[{"p":1,"t":1,"v":1}],"type":"trade"}', "trade", ["missing_s"]),
    ('{"data":[{"p":1,"s":"EQ0","v":1}],"type":"trade"}', "trade", ["missing_t"]),
    ('{"data":[{"p":1,"s":"EQ0","t":1}],"type":"trade"}', "trade", ["missing_v"]),
    ('{"data":[{"p":1,"s":"EQ0","t":9223372036854775807,"v":1}],"type":"trade"}', "trade", ["t_out_of_range"]),
    ('{"data":[{"p":1,"s":"EQ0","t":-5,"v":1}],"type":"trade"}', "trade", ["t_out_of_range"]),
    ('{"data":[{"p":1,"s":"EQ0","t":253402300800000,"v":1}],"type":"trade"}', "trade", ["t_out_of_range"]),
    ('{"data":[{"p":1,"s":"EQ0","t":253402300799999,"v":1}],"type":"trade"}', "trade", [None]),
    ('{"data":[{"p":null,"s":"EQ0","t":1,"v":1}],"type":"trade"}', "trade", ["missing_p"]),
    ('{\n  "type": "trade",\n  "data": [<G>]\n}\n', "trade", [None]),
    ('{"type":"trade"}', "missing_data", []),
    ('{"data":null,"type":"trade"}', "missing_data", []),
    ('{"type":"status"}', "control", []),
    ('{"type":"Trade","data":[]}', "control", []),
    ('{"type":"ping"}', "control", []),
    (G, "foreign", []),
    ('{"Type":"note","Name":"n"}', "foreign", []),
    ('{"type":null,"data":[]}', "foreign", []),
    ('{}', "foreign", []),
    ("{'Type': 'note', 'Name': 'n'}", "malformed", []),
    ('{"data":[<G>', "malformed", []),
    ('{"data":[{"p":"abc","s":"EQ0","t":1,"v":1},<G>],"type":"trade"}', "malformed", []),
    ('{"data":[{"p":"1.5","s":"EQ0","t":1,"v":1}],"type":"trade"}', "malformed", []),
    ('{"data":[{"p":NaN,"s":"EQ0","t":1,"v":1}],"type":"trade"}', "malformed", []),
    ('[{"type":"trade"}]', "malformed", []),
    ('{"data":[],"type":5}', "malformed", []),
    ('{"data":[{"p":1,"s":5,"t":1,"v":1}],"type":"trade"}', "malformed", []),
    ('{"data":[{"c":[1],"p":1,"s":"A","t":1,"v":1}],"type":"trade"}', "malformed", []),
    ('{"data":[{"c":"x","p":1,"s":"A","t":1,"v":1}],"type":"trade"}', "malformed", []),
    ('{"data":[{"p":1,"s":"A","t":1.5,"v":1}],"type":"trade"}', "malformed", []),
    ('{"data":[{"p":1,"s":"A","t":9223372036854775808,"v":1}],"type":"trade"}', "malformed", []),
    ('{"data":[{"p":1,"s":"A","t":1,"v":true}],"type":"trade"}', "malformed", []),
    ('{"data":[1],"type":"trade"}', "malformed", []),
    ('{"data":{},"type":"trade"}', "malformed", []),
    ('{"data":[],"type":"trade"} xyz', "malformed", []),
    ('{"data":[],"type":"trade"}{"data":[],"type":"trade"}', "malformed", []),
    ('{"data":[],"type":"trade"},{"data":[],"type":"trade"}', "malformed", []),
    ('{"data":[],"type":"trade"} junk}', "malformed", []),
    ('{"data":[],"type":"trade"}],"seal":1}', "malformed", []),
    ('{"data":[],"type":"trade"},', "malformed", []),
    (' {"data":[],"type":"trade"}\r\n', "trade", []),
    ('\ufeff{"data":[],"type":"trade"}', "malformed", []),
    ("null", "malformed", []),
    ("5", "malformed", []),
    ("", "empty", []),
    ("  \n\t ", "empty", []),
]


def _expand(text: str) -> str:
    return text.replace("<G>", G)


def _nkey(row: tuple) -> tuple:
    return tuple((v is not None, v if v is not None else 0) for v in row)


def _records(spark, payloads):
    rows = [
        (None, v, "md.trades", 0, i, None, 0)
        for i, v in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.fixture(scope="module")
def case_records(spark):
    payloads = [bytearray(_expand(c[0]), "utf-8") for c in CASES]
    payloads += [None, bytearray(b"\xffA")]
    return _records(spark, payloads)


def _expected():
    out = [(c[1], c[2]) for c in CASES]
    return out + [("empty", []), ("bad_encoding", [])]


def test_routes_of_edge_cases(case_records):
    routes = {r["offset"]: r["route"] for r in parse_records(case_records).select("offset", "route").collect()}
    assert [routes[i] for i in range(len(routes))] == [e[0] for e in _expected()]


def test_reject_reasons_in_position_order(case_records):
    checked = validate_trades(flatten_trades(parse_records(case_records))).collect()
    by_record: dict[int, list] = {}
    for r in sorted(checked, key=lambda r: (r["offset"], r["pos"])):
        by_record.setdefault(r["offset"], []).append(r["reject_reason"])
    expected = {i: e[1] for i, e in enumerate(_expected()) if e[1]}
    assert by_record == expected


def test_brute_router_agrees_on_edge_cases():
    for text, route, _ in CASES:
        assert brute.route_value(_expand(text).encode()) == route, text


def test_routes_match_brute_force_on_odd_tables(spark, odd_dir, odd_records):
    from tapeline.sources.tables import load_records

    got = parse_records(load_records(spark, odd_dir)).select("topic", "partition", "offset", "value", "route")
    spark_routes = sorted((r.topic, r.partition, r.offset, r.route) for r in got.collect())
    expected = sorted((r["topic"], r["partition"], r["offset"], brute.route_value(r["value"])) for r in odd_records)
    assert spark_routes == expected


def test_flattened_fields_match_brute_force(spark, odd_dir, odd_records):
    from tapeline.sources.tables import load_records

    flat = flatten_trades(parse_records(load_records(spark, odd_dir))).collect()
    got = sorted(
        ((r.topic, r.partition, r.offset, r.pos, r.p, r.s, r.t, r.v, tuple(r.c) if r.c is not None else None)
         for r in flat),
        key=_nkey,
    )
    expected = []
    for topic, partition, offset, pos, e in brute.flat_trades(odd_records):
        e = e or {}
        p = float(e["p"]) if e.get("p") is not None else None
        v = float(e["v"]) if e.get("v") is not None else None
        c = tuple(e["c"]) if e.get("c") is not None else None
        expected.append((topic, partition, offset, pos, p, e.get("s"), e.get("t"), v, c))
    assert got == sorted(expected, key=_nkey)


def test_decode_keeps_text_exactly(spark):
    # Made-up values: a newline, an empty value, invalid bytes and a null.
    df = _records(spark, [bytearray("a\nb é".encode()), bytearray(b""), bytearray(b"\xff\xfe"), None])
    texts = [r.text for r in decoded_records(df).orderBy("offset").collect()]
    assert texts == ["a\nb é", "", None, None]


def test_envelope_columns_by_route(spark):
    df = _records(
        spark,
        [
            bytearray(f'{{"data":[null,{G}],"type":"trade"}}', "utf-8"),
            bytearray(b'{"data":[{'),
            bytearray(b'{"type":"ping"}'),
            None,
        ],
    )
    rows = {r.offset: r for r in envelopes(df).collect()}
    assert rows[0].frame_type == "trade" and rows[0].trades[0] is None and rows[0].trades[1].p == 10.5
    assert rows[1].frame_type is None and rows[1].trades is None and rows[1].corrupt_text == '{"data":[{'
    assert rows[2].frame_type == "ping" and rows[2].trades is None and rows[2].corrupt_text is None
    assert rows[3].frame_type is None and rows[3].corrupt_text is None


def test_bare_trades_and_foreign_records(spark):
    df = _records(
        spark,
        [
            bytearray(G, "utf-8"),
            bytearray(b'{"Type":"note","Name":"N","Event":"say \\"hi\\""}'),
            bytearray(b'{"other":1}'),
            bytearray(b"{'Type': 'note'}"),
        ],
    )
    bare = bare_trades(df).collect()
    assert [(r.offset, r.symbol, r.price, r.t) for r in bare] == [(0, "EQ0", 10.5, 1704067200123)]
    adhoc = foreign_records(df).collect()
    assert [(r.offset, r.Type, r.Name, r.Location, r.Event) for r in adhoc] == [(1, "note", "N", None, 'say "hi"')]


def test_millis_to_timestamp_is_exact_and_never_fails(spark):
    df = _records(
        spark,
        [bytearray(f'{{"data":[{{"p":1,"s":"A","t":{t},"v":1}}],"type":"trade"}}', "utf-8")
         for t in [0, 1704067200123, 253402300799999, 253402300800000, -5, 9223372036854775807]],
    )
    got = {r.offset: r.event_time for r in trade_times(df).select("offset", F.unix_millis("event_time").alias("event_time")).collect()}
    assert got == {0: 0, 1: 1704067200123, 2: 253402300799999, 3: None, 4: None, 5: None}
